"""Find and redact credentials, in built-in functions only.

A generous pattern proposes candidates. A random forest, trained on labelled findings, removes the false ones
by their length, character transitions, dictionary coverage, the document's path and the neighbouring words.
A *finding* is a ``candidate`` with the text ``before`` and ``after`` it and the ``path`` of its document.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    desc,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    left,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from farelake.llm.documents import doc_id, whole_text
from farelake.llm.expressions import let, prefix_sums
from farelake.llm.forest import Forest, fit_forest
from farelake.sources.workspace import materialize

MASK = "[SECRET]"
MAX_TRAINING_FINDINGS = 20_000
DICTIONARY_SIZE = 2000
CONTEXT_CHARS = 40

# A private key, also with the header lines of an encrypted one, or with line breaks escaped as in JSON.
_KEY_GAP = r"(?:\s|\\[nr])*+"
_PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
    rf"(?:{_KEY_GAP}(?:(?:Proc-Type|DEK-Info): [\w,-]++|[A-Za-z0-9+/=]{{16,}}+))*+"
    rf"(?:{_KEY_GAP}[A-Za-z0-9+/=]*+{_KEY_GAP}-----END [A-Z ]{{0,20}}PRIVATE KEY-----)?"
)
_OPERATOR = r"(?:[:=]|=>)[ \t]{0,3}"
_QUOTED_VALUE = rf"""(?<=["'])(?<={_OPERATOR}.)[^\s"']{{6,}}+(?=["'])"""
# A password may be short and hold the signs that end other values, unless another setting follows them.
_PASSWORD = (
    r"(?<=(?i:password|passwd|pwd)(?:[ \t]{0,3}[:=][ \t]{0,3}|>))"
    r"""(?:[^\s"'`,;&<>()]|[,;&](?=\w)(?![\w ]{1,30}=)){6,}+"""
)
_BARE_VALUE = rf"""(?<={_OPERATOR})(?!//)[^\s"'`@,;&<>()]{{8,}}+"""
_LONG_TOKEN = r"(?<![\w+/-])[\w+/-]{16,}+(?:\.[\w-]{16,}+){0,2}={0,2}(?![\w+/-])"
# The two tests before the group spare most places in a text the costly looks behind.
CANDIDATE_PATTERN = rf"{_PRIVATE_KEY}|(?<!\w)(?=\S{{6}})(?:{_QUOTED_VALUE}|{_PASSWORD}|{_BARE_VALUE}|{_LONG_TOKEN})"

# Words of code and configuration that a corpus of prose may lack.
COMMON_WORDS = (
    "access account admin api application auth base client config connection data default development file get"
    " handler host index key local manager name password path production public request response secret server"
    " service session set settings string test token type user value version"
).split()

# How the credentials of well-known issuers begin.
_ISSUER_PREFIX = r"^(?:AKIA|ASIA|AIza|gh[opsur]_|github_pat_|glpat-|xox[abpr]-|[sr]k_live_|sk-|hf_|npm_|eyJ|-----BEGIN)"
_PLACEHOLDER = (
    r"(?i)example|your|change.?me|dummy|placeholder|redacted|xxxx|\*\*\*|0{8}|^[$%<{\[]"
)
_SECRET_WORD = r"(?i)token|secret|passw|pwd|key|credential|bearer|auth|://[^\s/:]+:$"
_HARMLESS_WORD = r"(?i)sha-?\d|md5|hash|commit|checksum|digest|etag|revision|uuid|(?<![a-z])id\b|base64|public"
_ASSIGNMENT = r"""[:=>][ \t]*["']?$"""
_CONFIG_PATH = (
    r"(?i)\.(?:env|ini|ya?ml|toml|properties|pem|conf)\b|config|credential|secret"
)
_HARMLESS_PATH = r"(?i)test|example|sample|fixture|docs?/|\.md$|lock|\.sum$"


@dataclass(frozen=True)
class SecretModel:
    """A forest, and the dictionary that its features were computed with."""

    forest: Forest
    dictionary: Sequence[str]


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_column: str | None = "source",
    min_probability: float = 0.5,
) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``n_candidates``, ``n_secrets``, ``secrets`` and ``text``.

    A candidate is a secret if its probability is ``min_probability`` or more. ``secrets`` has the ``start`` and
    ``length`` of each in code points, and its ``probability``. In ``text`` each is replaced by ``MASK``, so the
    result holds no secret itself. A null text or path counts as empty. Rows are independent, so repeated rows
    and missing ids pass through. Nothing is shuffled.
    Texts of any length are scanned whole, other columns are ignored, and an empty table gives no rows.
    """
    scan = _build_scan_result(model, path_column, min_probability)
    # A generator computes its argument once, however many of the columns are used or filtered on.
    return docs.select(doc_id(), inline(array(scan)))


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    path_column: str | None = "source",
    min_probability: float = 0.5,
) -> DataFrame:
    """All rows and columns of ``docs``, with ``text`` as ``scan_secrets`` gives it, except that null stays null."""
    return docs.withColumn(
        "text",
        when(
            isnotnull("text"),
            _build_scan_result(model, path_column, min_probability)["text"],
        ),
    )


def list_findings(docs: DataFrame, path_column: str | None = "source") -> DataFrame:
    """Every candidate as a finding with its ``doc_id``. Add a boolean ``is_secret`` to train on them."""
    text = whole_text()
    findings = let(
        _pieces(text),
        lambda pieces: _build_findings(pieces, _path_or_empty(path_column)),
    )
    return docs.select(doc_id(), inline(findings))


def fit_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str] = COMMON_WORDS,
    training_findings: int = MAX_TRAINING_FINDINGS,
) -> SecretModel:
    """Train on at most ``training_findings`` findings with a boolean ``is_secret``, chosen by their hash.

    Findings with a null label are left out, and other nulls count as empty. With no labelled finding at all,
    the model takes every candidate for a secret.
    """
    parts = ("candidate", "before", "after", "path")
    labelled = findings.select(
        *map(whole_text, parts), col("is_secret").alias("label")
    ).dropna()
    sample = labelled.orderBy(xxhash64(*parts), "label").limit(training_findings)
    features = _extract_features(struct(*parts), dictionary)
    return SecretModel(
        fit_forest(materialize(sample.select(features.alias("features"), "label"))),
        dictionary,
    )


def build_corpus_dictionary(docs: DataFrame, words: int = DICTIONARY_SIZE) -> list[str]:
    """``COMMON_WORDS`` and the most frequent lower-case ``words`` of all texts, whatever their language."""
    found = regexp_extract_all(whole_text(), lit(r"(?<!\S)[a-z]{3,12}+(?!\S)"), 0)
    counts = docs.select(explode(found).alias("word")).groupBy("word").count()
    return sorted(
        {row.word for row in counts.orderBy(desc("count"), "word").take(words)}.union(
            COMMON_WORDS
        )
    )


def _build_scan_result(
    model: SecretModel, path_column: str | None, min_probability: float
) -> Column:
    """A struct with the result columns of ``scan_secrets``."""

    def report(pieces: Column, probabilities: Column) -> Column:
        candidates = pieces["candidates"]
        gaps = pieces["gaps"]

        def spans(ends: Column) -> Column:
            def span(candidate: Column, i: Column) -> Column:
                length = F.length(candidate).cast("long").alias("length")
                return struct(
                    (ends[i + 1] - length).alias("start"),
                    length,
                    probabilities[i].alias("probability"),
                )

            return F.filter(
                transform(candidates, span),
                lambda found: found["probability"] >= min_probability,
            )

        def shown(gap: Column, i: Column) -> Column:
            is_secret = get(probabilities, i) >= min_probability
            return concat_ws(
                "", gap, when(is_secret, MASK).otherwise(get(candidates, i))
            )

        strides = transform(
            candidates, lambda candidate, i: F.length(gaps[i]) + F.length(candidate)
        )
        n_secrets = size(
            F.filter(probabilities, lambda probability: probability >= min_probability)
        )
        return struct(
            size(candidates).cast("long").alias("n_candidates"),
            n_secrets.cast("long").alias("n_secrets"),
            let(prefix_sums(strides), spans).alias("secrets"),
            array_join(transform(gaps, shown), "").alias("text"),
        )

    def judged(pieces: Column) -> Column:
        findings = _build_findings(pieces, _path_or_empty(path_column))
        scored = transform(
            findings,
            lambda finding: model.forest.probability(
                _extract_features(finding, model.dictionary)
            ),
        )
        return let(scored, lambda probabilities: report(pieces, probabilities))

    return let(_pieces(whole_text()), judged)


def _pieces(text: Column) -> Column:
    """The ``candidates`` of a text, and the ``gaps`` before, between and after them."""
    candidates = regexp_extract_all(text, lit(CANDIDATE_PATTERN), 0)

    def with_gaps(found: Column) -> Column:
        gaps = when(size(found) > 0, split(text, CANDIDATE_PATTERN)).otherwise(
            array(text)
        )
        return struct(found.alias("candidates"), gaps.alias("gaps"))

    return let(candidates, with_gaps)


def _build_findings(pieces: Column, path: Column) -> Column:
    """The context before a candidate reaches into the previous one, which may be the name that it is assigned to."""
    candidates = pieces["candidates"]
    gaps = pieces["gaps"]
    width = lit(CONTEXT_CHARS)

    def finding(candidate: Column, i: Column) -> Column:
        before = right(concat_ws("", get(candidates, i - 1), gaps[i]), width)
        after = left(gaps[i + 1], width)
        return struct(
            candidate.alias("candidate"),
            before.alias("before"),
            after.alias("after"),
            path.alias("path"),
        )

    return transform(candidates, finding)


def _extract_features(finding: Column, dictionary: Iterable[str]) -> Column:
    candidate, before, after, path = (
        finding[name] for name in ("candidate", "before", "after", "path")
    )
    length = greatest(F.length(candidate), lit(1))
    word_before = regexp_extract(before, r"(\S*[A-Za-z0-9]:?)\W*$", 1)

    def share(pattern: str) -> Column:
        return regexp_count(candidate, lit(pattern)) / length

    features = [
        length,
        size(array_distinct(split(candidate, ""))),
        share("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+"),
        share("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        share("[a-z](?=[A-Z])"),
        share("[0-9]"),
        share("[^A-Za-z0-9]"),
        1
        - F.length(regexp_replace(candidate, _build_dictionary_pattern(dictionary), ""))
        / length,
        candidate.rlike(_ISSUER_PREFIX),
        candidate.rlike(_PLACEHOLDER),
        path.rlike(_CONFIG_PATH),
        path.rlike(_HARMLESS_PATH),
        before.rlike(_ASSIGNMENT),
        *(
            words.rlike(kind)
            for words in (word_before, before, after)
            for kind in (_SECRET_WORD, _HARMLESS_WORD)
        ),
    ]
    return array(*(feature.cast("double") for feature in features))


def _build_dictionary_pattern(dictionary: Iterable[str]) -> str:
    """A pattern for the longest word at a place. Grouping by first letter spares it most of the words."""
    ordered = sorted(
        {word.lower() for word in dictionary if word},
        key=lambda word: (word[0], -len(word), word),
    )
    groups = [
        f"{re.escape(letter)}(?:{'|'.join(re.escape(word[1:]) for word in words)})"
        for letter, words in groupby(ordered, lambda word: word[0])
    ]
    return f"(?i){'|'.join(groups)}"


def _path_or_empty(path_column: str | None) -> Column:
    return whole_text(path_column) if path_column else lit("")
