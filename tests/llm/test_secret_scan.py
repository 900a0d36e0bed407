"""Tests for secret detection and redaction. All keys, tokens and passwords are fake."""

import random
import re
import string
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, expr, lit, when

from farelake.llm.expressions import prefix_sums
from farelake.llm.queries import leaked_secrets, read_documents
from farelake.llm.secret_examples import fit_synthetic_model
from farelake.llm.secret_scan import (
    MASK,
    fit_secret_model,
    list_findings,
    redact_secrets,
    scan_secrets,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, prose
from tests.support.compare import assert_same_rows, plan

HEX = "0123456789abcdef"
MIXED = string.ascii_letters + string.digits


def random_string(alphabet, size, seed):
    return "".join(random.Random(f"{size} {seed}").choices(alphabet, k=size))


def secrets(seed):
    """Return ``(template, secret)`` pairs, where each template has a placeholder for its secret."""
    pem_body = "\n".join(
        random_string(MIXED + "+/", size, seed) for size in (64, 65, 66, 10)
    )
    escaped_body = pem_body.replace("\n", r"\n")
    encryption_headers = (
        f"Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,{random_string(HEX, 32, seed)}"
    )
    return [
        ('token = "{}"', random_string(HEX, 40, seed)),
        ("export AWS_SECRET_ACCESS_KEY={}", random_string(MIXED + "+/", 40, seed)),
        (
            "log in with {} today",
            "AKIA" + random_string(string.ascii_uppercase + "234567", 16, seed),
        ),
        ("git clone with {}", "ghp_" + random_string(MIXED, 36, seed)),
        ('"apiKey": "{}",', random_string(MIXED, 32, seed)),
        ("mysql://app:{}@db.internal.example/app", random_string(MIXED, 14, seed)),
        (
            "{}",
            f"-----BEGIN RSA PRIVATE KEY-----\n{pem_body}\n-----END RSA PRIVATE KEY-----",
        ),
        (
            "{}",
            f"-----BEGIN RSA PRIVATE KEY-----\n{encryption_headers}\n\n{pem_body}\n-----END RSA PRIVATE KEY-----",
        ),
        (
            r'"private_key": "{}\n",',
            rf"-----BEGIN PRIVATE KEY-----\n{escaped_body}\n-----END PRIVATE KEY-----",
        ),
        (
            "DB_PASSWORD={}",
            f"{random_string(MIXED, 3, seed)}@{random_string(MIXED, 7, seed)}&{random_string(MIXED, 2, seed)}",
        ),
        ("Server=db;Pwd={};User Id=app", random_string(MIXED, 12, seed)),
        ("'password' => '{}',", random_string(MIXED, 11, seed)),
        ("password  =\t{}", random_string(MIXED, 13, seed)),
        ("<password>{}</password>", random_string(MIXED, 12, seed)),
    ]


def make_non_secret_texts(seed):
    return [
        f"fixed in commit {random_string(HEX, 40, seed)}",
        f'sha256 = "{random_string(HEX, 64, seed)}"',
        f"order {random_string(string.digits, 16, seed)} has shipped",
        "request_id: "
        + "-".join(random_string(HEX, size, seed) for size in (8, 4, 4, 4, 12)),
        'api_key = "YOUR_API_KEY"',
        "the Donaudampfschifffahrtsgesellschaft and its internationalisation",
        "class AbstractConnectionManagerFactory, see https://example.org/user-guide/getting-started",
        f"watch https://video.example/watch?v={random_string(MIXED, 11, seed)}",
        f"contact: jane.doe{seed}@example.com",
        f"use DefaultSessionHandlerService{seed} instead",
    ]


@pytest.fixture(scope="module")
def model(documents):
    return fit_synthetic_model(documents([prose(seed, 500) for seed in range(20)]))


def test_locates_and_masks_unseen_secrets_with_few_false_positives(documents, model):
    secret_cases = [case for seed in range(30) for case in secrets(seed)]
    non_secret_lines = [
        line for seed in range(30) for line in make_non_secret_texts(seed)
    ]
    lines = [
        template.format(secret) for template, secret in secret_cases
    ] + non_secret_lines
    texts = [
        f"é😀 {prose(seed, 20)} {line}\n{prose(seed, 10)}"
        for seed, line in enumerate(lines)
    ]
    rows_by_id = collect_by_id(scan_secrets(documents(texts), model))
    true_positives = [
        rows_by_id[doc_id].text == texts[doc_id].replace(secret, MASK)
        and [span[:2] for span in rows_by_id[doc_id].secrets]
        == [(texts[doc_id].index(secret), len(secret))]
        for doc_id, (_, secret) in enumerate(secret_cases)
    ]
    true_negatives = [
        rows_by_id[doc_id].text == texts[doc_id] and not rows_by_id[doc_id].secrets
        for doc_id in range(len(secret_cases), len(texts))
    ]
    assert all(row.n_candidates >= 1 for row in rows_by_id.values())
    assert sum(true_positives) >= 0.98 * len(secret_cases)
    assert sum(true_negatives) >= 0.98 * len(non_secret_lines)


def test_model_learns_path_features_from_labelled_findings(documents):
    docs_df = documents(
        [f"value {random_string(HEX, 40, seed)} ends" for seed in range(300)]
    )
    docs_df = docs_df.withColumn(
        "source", expr("if(doc_id % 2 = 0, 'deploy/.env', 'tests/data.py')")
    )
    label = when(col("doc_id") < 200, col("doc_id") % 2 == 0)
    model = fit_secret_model(
        list_findings(docs_df).withColumn("is_secret", label), training_findings=150
    )
    assert_same_rows(
        scan_secrets(docs_df, model).select("doc_id", "n_secrets"),
        [(doc_id, 1 - doc_id % 2) for doc_id in range(300)],
    )


def test_model_without_labels_treats_all_candidates_as_secrets(documents):
    docs_df = documents(["an extraordinarilylongword"])
    model = fit_secret_model(
        list_findings(docs_df).withColumn("is_secret", lit(None).cast("boolean"))
    )
    assert scan_secrets(docs_df, model, path_column=None).first().text == f"an {MASK}"


def test_preserves_edge_case_texts_and_scans_long_text_in_full(documents, model):
    secret_lines = [f'token = "{random_string(HEX, 40, seed)}"' for seed in range(3000)]
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 300_000,
        "\n".join([prose(0, 200_000), *secret_lines]),
    ]
    rows_by_id = collect_by_id(scan_secrets(documents(texts), model))
    assert [rows_by_id[doc_id].text for doc_id in range(len(texts) - 1)] == [
        text or "" for text in texts[:-1]
    ]
    last_row = rows_by_id[len(texts) - 1]
    assert last_row.n_secrets == 3000
    assert [span.start for span in last_row.secrets] == [
        match.start() for match in re.finditer("[0-9a-f]{40}", texts[-1])
    ]


def test_redaction_preserves_rows_and_columns_without_python_udfs_or_shuffles(
    documents, unruly, model
):
    docs_df = unruly.union(documents([None]))
    assert_same_rows(redact_secrets(docs_df, model), docs_df)
    assert scan_secrets(unruly, model).count() == 6
    assert not re.search("Python|Arrow|Exchange", plan(scan_secrets(unruly, model)))


def test_empty_input_returns_no_rows(documents):
    assert (
        scan_secrets(documents([]), fit_synthetic_model(documents([]))).collect() == []
    )


def test_prefix_sums_carry_across_block_boundaries(table):
    arrays = [list(range(size)) for size in (0, 1, 255, 256, 257, 600)]
    result_df = table("numbers array<int>", [(numbers,) for numbers in arrays]).select(
        prefix_sums(col("numbers"))
    )
    assert_same_rows(result_df, [([0, *accumulate(numbers)],) for numbers in arrays])


def test_query_masks_only_secret_tokens_in_sample_data(spark, sample_dir):
    doc_rows = read_documents(spark, sample_dir).collect()
    expected = [
        (row.doc_id, *re.subn('(?i)(?<=")[0-9a-f]{40}(?=")', MASK, row.text))
        for row in doc_rows
    ]
    assert sum(count for *_, count in expected) > 5
    assert_same_rows(
        leaked_secrets(spark, sample_dir).select("doc_id", "text", "n_secrets"),
        expected,
    )
