"""Synthetic labelled findings to bootstrap the secret classifier when no reviewed findings are available.

All values are generated from hashes and dictionary words; none is a real credential. They cover common key formats
and typical false positives. Train on reviewed rows from ``list_findings`` to learn corpus-specific formats.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    base64,
    col,
    concat,
    initcap,
    inline,
    left,
    lit,
    overlay,
    pmod,
    regexp_replace,
    replace,
    reverse,
    right,
    sequence,
    sha2,
    split,
    struct,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from farelake.llm.secret_scan import (
    CONTEXT_CHARS,
    SecretModel,
    build_corpus_dictionary,
    fit_secret_model,
)

NUM_EXAMPLES = 6000

_SECRET_NAMES = (
    "token",
    "api_key",
    "secret",
    "password",
    "client_secret",
    "ACCESS_TOKEN",
    "authToken",
    "DB_PASSWORD",
)
_PASSWORD_NAMES = ("password", "passwd", "Pwd", "DB_PASSWORD")
_DIGEST_NAMES = (
    "sha256",
    "md5",
    "commit",
    "checksum",
    "etag",
    "request_id",
    "uuid",
    "revision",
    "public_key",
    "id",
)
_OTHER_NAMES = (
    "name",
    "title",
    "Note",
    "class",
    "path",
    "author",
    "date",
    "keywords",
    "href",
)
_OPERATORS = (' = "', "=", ": ", '": "', "='", " = ", "' => '", ":\t")
_PLACEHOLDERS = (
    "your_api_key_here",
    "changeme",
    "${ACCESS_TOKEN}",
    "<password>",
    "{{secret}}",
    "********",
    "x" * 32,
)
_PATHS = ("", "crawl", "src/client.py", "notes.txt")
_SECRET_PATHS = (
    *_PATHS,
    *_PATHS,
    ".env",
    "config/production.yaml",
    "tests/test_login.py",
)
_HARMLESS_PATHS = (
    *_PATHS,
    *_PATHS,
    "package-lock.json",
    "docs/example.md",
    "config/app.toml",
)
_WORDS_PER_EXAMPLE = 12


def fit_synthetic_model(docs: DataFrame) -> SecretModel:
    """Train a model on ``generate_synthetic_findings`` output, using a dictionary built from ``docs``."""
    dictionary = build_corpus_dictionary(docs)
    return fit_secret_model(
        generate_synthetic_findings(docs.sparkSession, dictionary), dictionary
    )


def generate_synthetic_findings(
    spark: SparkSession,
    dictionary: Sequence[str],
    count: int = NUM_EXAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Generate ``count`` findings labelled with ``is_secret``, building prose and identifiers from ``dictionary``."""
    vocabulary = split(lit(" ".join(dictionary)), " ")
    positions = sequence(lit(1), lit(_WORDS_PER_EXAMPLE))
    base_df = spark.range(count, numPartitions=1).select(
        xxhash64("id", lit(seed)).alias("id")
    )
    base_df = base_df.withColumns(
        {
            "noise": sha2(col("id").cast("string"), 512),
            "words": transform(
                positions,
                lambda pos: vocabulary[pmod(F.hash("id", pos), lit(len(dictionary)))],
            ),
        }
    )
    prose = concat(
        array_join(F.slice("words", 5, 5), " "),
        _choose_by_hash("gap", " ", " ", ".\n", ", "),
    )
    templates = [
        struct(
            value.alias("candidate"),
            concat(prose, prefix).alias("before"),
            lit(is_secret).alias("is_secret"),
        )
        for is_secret, value, prefix in _finding_templates()
    ]
    suffix = _choose_by_hash(
        "sequel", *[array_join(F.slice("words", 10, 3), " ")] * 4, "token = ", "id: "
    )
    path = when(col("is_secret"), _choose_by_hash("path", *_SECRET_PATHS)).otherwise(
        _choose_by_hash("path", *_HARMLESS_PATHS)
    )
    # The lambda forces interpreted evaluation; codegen for this expression would exceed the JVM method size limit.
    selected_finding = transform(
        array("id"), lambda _: _choose_by_hash("kind", *templates)
    )
    return base_df.select("id", "words", inline(selected_finding)).select(
        "candidate",
        right("before", lit(CONTEXT_CHARS)).alias("before"),
        concat(lit(" "), suffix).alias("after"),
        path.alias("path"),
        "is_secret",
    )


def _finding_templates() -> list[tuple[bool, Column, Column]]:
    """Return the ``(is_secret, value, prefix)`` templates, which are sampled with equal probability."""
    words, no_prefix = col("words"), lit("")
    base64_chars = regexp_replace(base64(unhex("noise")), r"[\s=]", "")
    alnum = translate(base64_chars, "+/", "qZ")
    digits = translate("noise", "abcdef", "135792")
    hex_string = _vary_case(left("noise", _choose_by_hash("hex", 32, 40, 64)))
    token = left(
        _choose_by_hash("alphabet", alnum, base64_chars),
        _choose_by_hash("length", 20, 24, 32, 40, 64),
    )
    uuid = regexp_replace(
        left("noise", lit(32)), "(.{8})(.{4})(.{4})(.{4})(.+)", "$1-$2-$3-$4-$5"
    )
    password = _choose_by_hash(
        "password",
        left(alnum, _choose_by_hash("short", 10, 12, 16)),
        overlay(
            left(alnum, _choose_by_hash("short", 10, 14, 20)),
            _choose_by_hash("sign", "@", "&", "!"),
            _choose_by_hash("place", 2, 5, 9),
        ),
        _concat_parts(
            initcap(words[0]),
            left(digits, _choose_by_hash("digits", 2, 4)),
            _choose_by_hash("sign", "!", "#", ""),
        ),
    )
    provider_key = _choose_by_hash(
        "issuer",
        _concat_parts("AKIA", upper(left(alnum, lit(16)))),
        _concat_parts(
            _choose_by_hash(
                "prefix", "ghp_", "AIza", "sk-", "sk_live_", "glpat-", "hf_"
            ),
            left(alnum, lit(36)),
        ),
        _concat_parts("xoxb-", left(digits, lit(12)), "-", left(alnum, lit(24))),
        _concat_parts(
            "eyJ",
            left(alnum, lit(33)),
            ".eyJ",
            reverse(alnum),
            ".",
            right(alnum, lit(43)),
        ),
        _concat_parts(
            "-----BEGIN PRIVATE KEY-----\n",
            base64_chars,
            "\n",
            reverse(base64_chars),
            "\n-----END PRIVATE KEY-----",
        ),
    )
    name_parts = F.slice(words, 1, _choose_by_hash("parts", 2, 3, 4))
    identifier = _choose_by_hash(
        "wordlike",
        _vary_case(array_join(F.slice(words, 1, 4), "")),
        _vary_case(
            left(
                translate("noise", "0123456789", "tnsrhlioue"),
                _choose_by_hash("letters", 10, 16, 20, 28, 40),
            )
        ),
        _vary_case(
            regexp_replace(
                array_join(name_parts, " "),
                lit(" "),
                _choose_by_hash("joint", "_", "-", "/", "."),
            )
        ),
        replace(initcap(array_join(name_parts, " ")), lit(" ")),
    )
    number = _choose_by_hash(
        "number",
        left(digits, _choose_by_hash("figures", 8, 13, 16, 19)),
        regexp_replace(left(digits, lit(16)), r"(\d{4})(?=\d)", "$1-"),
        _concat_parts("com/", words[0], "/", left(digits, lit(4)), "/", words[1]),
    )
    name_groups = (_SECRET_NAMES, _DIGEST_NAMES, _OTHER_NAMES)
    secret_prefix, digest_prefix, other_prefix = (
        _concat_parts(
            _choose_by_hash("name", *names), _choose_by_hash("operator", *_OPERATORS)
        )
        for names in name_groups
    )
    auth_prefix = _choose_by_hash(
        "header", "Authorization: Bearer ", "--token ", "my API key is "
    )
    password_prefix = _concat_parts(
        _choose_by_hash("name", *_PASSWORD_NAMES),
        _choose_by_hash("operator", *_OPERATORS),
    )
    url_prefix = _concat_parts(
        "https://",
        words[2],
        ".com/",
        words[3],
        _choose_by_hash("parameter", "?v=", "?p=", "?a=1&ref=", "?list="),
    )
    numbered_identifier = _concat_parts(
        identifier, left(digits, _choose_by_hash("digits", 1, 2, 4))
    )
    return [
        (
            True,
            provider_key,
            _choose_by_hash(
                "lead", no_prefix, secret_prefix, other_prefix, auth_prefix
            ),
        ),
        (
            True,
            token,
            _choose_by_hash(
                "lead", secret_prefix, secret_prefix, auth_prefix, no_prefix
            ),
        ),
        (
            True,
            _choose_by_hash("shape", hex_string, hex_string, uuid),
            _choose_by_hash("lead", secret_prefix, secret_prefix, auth_prefix),
        ),
        (
            True,
            password,
            _choose_by_hash(
                "lead",
                secret_prefix,
                secret_prefix,
                _concat_parts("postgres://", words[1], ":"),
            ),
        ),
        (True, password, password_prefix),
        (False, left(alnum, _choose_by_hash("short", 8, 11, 12, 16)), url_prefix),
        (
            False,
            numbered_identifier,
            _choose_by_hash("lead", no_prefix, other_prefix, "contact: "),
        ),
        (
            False,
            _choose_by_hash("shape", hex_string, uuid),
            _choose_by_hash("lead", digest_prefix, digest_prefix, "commit ", no_prefix),
        ),
        (
            False,
            token,
            _choose_by_hash("lead", digest_prefix, "data:image/png;base64,"),
        ),
        (
            False,
            _choose_by_hash(
                "placeholder",
                *_PLACEHOLDERS,
                _concat_parts(left(provider_key, lit(13)), "EXAMPLE"),
            ),
            secret_prefix,
        ),
        (False, identifier, no_prefix),
        (
            False,
            identifier,
            _choose_by_hash(
                "lead", other_prefix, secret_prefix, "the key ", "a password "
            ),
        ),
        (
            False,
            _choose_by_hash("shape", number, number, "-" * 24),
            _choose_by_hash("lead", no_prefix, no_prefix, other_prefix, digest_prefix),
        ),
    ]


def _choose_by_hash(salt: str, *options: Column | str | int) -> Column:
    """Select one of ``options`` deterministically by hashing ``salt`` with the row's ``id``."""
    return array(*map(lit, options))[pmod(F.hash(lit(salt), "id"), lit(len(options)))]


def _vary_case(text: Column) -> Column:
    return _choose_by_hash("case", text, text, initcap(text), upper(text))


def _concat_parts(*parts: Column | str) -> Column:
    return concat(*map(lit, parts))
