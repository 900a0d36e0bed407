"""Exact deduplication by chunk recipes, in built-in functions only.

A text is cut into chunks where its content says so, and described by its recipe: the ordered list of its chunks'
identifiers. Each task sends each of its distinct chunks through one shuffle, which verifies that an identifier
stands for one chunk only. From then on only recipes move, however long the documents are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    get,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    posexplode,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
)

from farelake.llm.documents import doc_id, text_hash, whole_text
from farelake.llm.expressions import let
from farelake.llm.hot_groups import salted_lookup_join, join_group_aggregates
from farelake.sources.workspace import materialize

CHUNK_WORDS = 128
IDENTIFIER_BYTES = 16

# Every run of white space but a lone space, which needs no replacing.
_IRREGULAR_WHITESPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
_REPEATS_PER_STEP = 1 << 16
_ENTRY_TYPES = {
    "doc_id": "bigint",
    "text_hash": "bigint",
    "text_sha256": "string",
    "recipe": "array<binary>",
    "chunk": "string",
}


def find_exact_duplicates(
    docs: DataFrame,
    chunk_words: int = CHUNK_WORDS,
    identifier_bytes: int = IDENTIFIER_BYTES,
) -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are the same once every run of white space is one space; null equals empty. The
    smallest id of a group is kept. A row without an id is kept only if none in its group has one, and
    ``text_hash`` settles ties. Repeats of a row all count in ``group_size`` and share its verdict.
    Texts of any length are compared whole, other columns are ignored, and an empty table gives no rows.

    Chunks have ``chunk_words`` words on average. Neither that nor ``identifier_bytes`` changes the result.
    """
    chunked = docs.select(
        doc_id(), text_hash(), normalize_whitespace().alias("text")
    ).select(
        "doc_id",
        "text_hash",
        sha2("text", 256).alias("text_sha256"),
        content_defined_chunks(col("text"), chunk_words).alias("chunks"),
    )
    precedence = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    totals = [F.min(precedence).alias("first"), F.sum("repeats").alias("group_size")]
    recipes = _build_verified_recipes(chunked, identifier_bytes)
    grouped = join_group_aggregates(
        recipes,
        "recipe",
        ["doc_id", "text_hash"],
        totals,
        col("group_size") > 1,
        "left",
    )
    first = coalesce("first", precedence)
    return _explode_repeats(grouped).select(
        "doc_id",
        first["doc_id"].alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        first.eqNullSafe(precedence).alias("kept"),
        "text_sha256",
        "text_hash",
    )


def normalize_whitespace() -> Column:
    """The text with every run of white space as one space."""
    return regexp_replace(whole_text(), _IRREGULAR_WHITESPACE, " ")


def content_defined_chunks(text: Column, chunk_words: int = CHUNK_WORDS) -> Column:
    """Cut at the spaces whose two neighbouring words hash to zero. Joined by spaces, the chunks are the text."""

    def chunks(words: Column) -> Column:
        def is_cut(place: Column) -> Column:
            anchored = (
                F.hash(get(words, place - 1), get(words, place)) % chunk_words == 0
            )
            return anchored | (place == 0) | (place == size(words))

        def between(cuts: Column) -> Column:
            ends = F.slice(cuts, 2, size(cuts))
            return transform(
                ends,
                lambda end, i: array_join(
                    F.slice(words, cuts[i] + 1, end - cuts[i]), " "
                ),
            )

        return let(F.filter(sequence(lit(0), size(words)), is_cut), between)

    return let(split(text, " "), chunks)


def _build_verified_recipes(chunked: DataFrame, identifier_bytes: int) -> DataFrame:
    """The distinct documents with their ``repeats`` and a ``recipe`` that is equal only for equal texts."""

    def identifier(chunk: Column) -> Column:
        return unhex(substring(sha2(chunk, 256), 1, 2 * identifier_bytes))

    # Recipes and chunks go through the same aggregation, so that the texts are read and cut only once.
    names = {name: col(name) for name in ("doc_id", "text_hash", "text_sha256")}
    document = _build_entry(**names, recipe=transform("chunks", identifier))
    entries = concat(
        array(document), transform("chunks", lambda chunk: _build_entry(chunk=chunk))
    )
    distinct = (
        chunked.select(inline(entries))
        .groupBy(*_ENTRY_TYPES)
        .agg(count("*").alias("repeats"))
    )
    stored = materialize(
        distinct.withColumn("identifier", identifier(col("chunk"))).drop("chunk")
    )

    recipes = stored.filter(isnull("identifier")).drop("identifier")
    clashes = (
        stored.filter(isnotnull("identifier"))
        .groupBy("identifier")
        .count()
        .filter("count > 1")
    )
    if not clashes.count():
        return recipes
    # Where different chunks got one identifier, the recipes that use it also spell the chunk out.
    uses = chunked.select("text_sha256", posexplode("chunks").alias("place", "chunk"))
    doubtful = uses.join(
        clashes, identifier(col("chunk")) == col("identifier"), "left_semi"
    )
    in_order = sort_array(collect_set(struct("place", "chunk")))
    literals = doubtful.groupBy("text_sha256").agg(in_order.alias("text"))
    spelled = salted_lookup_join(
        recipes, "text_sha256", ["doc_id", "text_hash"], literals, "left"
    )
    return materialize(
        spelled.withColumn("recipe", struct("recipe", "text")).drop("text")
    )


def _explode_repeats(rows: DataFrame) -> DataFrame:
    """Every row ``repeats`` times. Two steps keep the arrays short, however often a row was there."""
    left = explode(sequence("repeats", lit(1), lit(-_REPEATS_PER_STEP)))
    now = explode(sequence(lit(1), least("left", lit(_REPEATS_PER_STEP))))
    return rows.withColumn("left", left).withColumn("repeat", now)


def _build_entry(**values: Column) -> Column:
    return struct(
        *(
            values.get(name, lit(None)).cast(kind).alias(name)
            for name, kind in _ENTRY_TYPES.items()
        )
    )
