"""Quality filtering by weak supervision, in built-in functions only.

Rules vote that a text is good or bad, or abstain. Their accuracies are learned from the whole corpus, and a
document is kept by its probability of being good, so that one failed rule need not cost a sound text.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    col,
    concat,
    concat_ws,
    exp,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from farelake.llm.documents import WORD_PATTERN, doc_id, text_hash, whole_text
from farelake.llm.expressions import let
from farelake.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from farelake.sources.workspace import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# This many rules give at most 3 ** 12 patterns of votes, whatever the number of documents.
MAX_RULES = 12

# The commonest function words of English, German, French and Spanish.
FUNCTION_WORDS = (
    *("the", "of", "and", "to", "in", "is", "that", "with"),
    *("der", "die", "und", "den", "von", "zu", "das", "mit"),
    *("de", "la", "le", "et", "les", "des", "un", "du"),
    *("que", "el", "en", "y", "los", "se", "las", "del"),
)


@dataclass(frozen=True)
class Rule:
    """Two SQL conditions on the columns of ``text_statistics``. Where neither holds, the rule abstains."""

    name: str
    good: str
    bad: str

    def vote(self) -> Column:
        return when(expr(self.bad), BAD).when(expr(self.good), GOOD).otherwise(ABSTAIN)


RULES = (
    Rule("symbols", "n_symbols < 0.02 * n_words", "n_symbols > 0.1 * n_words"),
    Rule("letters", "n_letters > 0.92 * word_chars", "n_letters < 0.75 * word_chars"),
    Rule(
        "plain_words", "n_plain_words > 0.9 * n_words", "n_plain_words < 0.75 * n_words"
    ),
    Rule("capitals", "n_capitals < 0.1 * n_letters", "n_capitals > 0.4 * n_letters"),
    Rule(
        "word_length",
        "word_chars > 4 * n_words AND word_chars < 7 * n_words",
        "word_chars > 12 * n_words",
    ),
    Rule("function_words", "n_function_words >= 4", "n_function_words < 2"),
    Rule(
        "vocabulary",
        "n_distinct_words > pow(n_words, 0.8)",
        "n_distinct_words < pow(n_words, 0.6)",
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words < 0.15 * n_words",
        "n_repeat_words > 0.5 * n_words",
    ),
    Rule(
        "repeated_lines", "n_dup_lines < 0.1 * n_lines", "n_dup_lines > 0.4 * n_lines"
    ),
    Rule(
        "sentence_ends",
        "n_ended_lines > 0.9 * n_lines",
        "n_ended_lines < 0.3 * n_lines",
    ),
)

_SYMBOL = r"[#*$%&|<>]"
_NON_LETTER = r"[^\p{L}\p{M}]"
# Letters with inner hyphens or apostrophes, and the punctuation that prose puts around a word.
_PLAIN_WORD = r"""["'(\[«“‘„¿¡]?\p{L}[\p{L}\p{M}'’-]*+["')\]»”’.,;:]{0,2}[!?]?"""
# The space before any other word. Trying the commonest shape first spares most words the long pattern.
_BEFORE_OTHER_WORD = rf" (?!\p{{L}}++[.,]? )(?!{_PLAIN_WORD} )(?=[^ ])"
_LINE_END = r"""[.!?…。]["')»”’]?\s*+\z"""
_POSITION_BITS = 32


def score_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """One row for each row of ``docs``, with its base counts, ``base_failed``, ``kept`` and ``quality``.

    ``base_failed`` marks texts of under ``MIN_WORDS`` words, null and empty ones included, and those with over
    ``MAX_REPEAT_PERCENT`` of their words in repeated phrases. They are never kept. The others are kept if
    ``quality``, the probability of being good, is ``min_probability`` or more. ``objections`` names the rules
    that voted against. Repeated rows and rows without an id are counted and judged like any other.
    Texts of any length are counted whole, other columns are ignored, and an empty table gives no rows.

    Texts are read once and never shuffled; only their counts are stored.
    """
    statistics = materialize(text_statistics(docs))
    quality = _posterior(fit_rules(statistics, rules), rules)
    words = col("n_words")
    base_failed = (words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * words
    )
    return statistics.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        (~base_failed & (quality >= min_probability)).alias("kept"),
        quality.alias("quality"),
        concat_ws(",", *(when(rule.vote() == BAD, rule.name) for rule in rules)).alias(
            "objections"
        ),
        "text_hash",
    )


def fit_rules(statistics: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Learn the accuracies of ``rules`` from their votes on every row of ``statistics``."""
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(
            f"there must be between 1 and {MAX_RULES} rules, got {len(rules)}"
        )
    patterns = (
        statistics.groupBy(array(*(rule.vote() for rule in rules))).count().collect()
    )
    return fit_label_model(
        {tuple(votes): count for votes, count in patterns}, len(rules)
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """The bigint counts that rules can use, beside ``doc_id`` and ``text_hash``.

    Lines count if they have a word; ``n_dup_lines`` are those equal to an earlier one. ``n_repeat_words`` are
    the words in any three-word window that the text has more than once. ``n_function_words`` counts kinds.
    """
    text = whole_text()
    words = col("words")
    lines = col("lines")
    characters = col("characters")
    parts = docs.select(
        doc_id(),
        text_hash(),
        regexp_extract_all(text, lit(WORD_PATTERN), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)).alias(
            "lines"
        ),
    ).withColumn("characters", array_join(words, ""))
    spaced = concat(lit(" "), array_join(words, " "), lit(" "))
    counts = {
        "n_words": size(words),
        "word_chars": length(characters),
        "n_symbols": regexp_count(characters, lit(_SYMBOL)),
        "n_letters": length(characters) - regexp_count(characters, lit(_NON_LETTER)),
        "n_capitals": regexp_count(characters, lit(r"\p{Lu}")),
        "n_plain_words": size(words) - regexp_count(spaced, lit(_BEFORE_OTHER_WORD)),
        "n_distinct_words": size(array_distinct(words)),
        "n_function_words": size(array_intersect(words, lit(list(FUNCTION_WORDS)))),
        "n_repeat_words": let(words, _count_repeated_words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_ended_lines": size(F.filter(lines, lambda line: line.rlike(_LINE_END))),
    }
    return parts.select(
        "doc_id",
        "text_hash",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def _count_repeated_words(words: Column) -> Column:
    """Sorting numbers that hold a window's hash and place finds the suspects; only those are compared as text."""

    def window(place: Column) -> list[Column]:
        return [words[place], words[place + 1], words[place + 2]]

    def spelled(number: Column) -> Column:
        place = number.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *window(place)).alias("phrase"), place.alias("place")
        )

    firsts = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    numbers = transform(
        firsts,
        lambda _, place: shiftleft(xxhash64(*window(place)), _POSITION_BITS) + place,
    )
    suspects = _filter_duplicate_entries(
        numbers, lambda number: shiftright(number, _POSITION_BITS)
    )
    repeats = _filter_duplicate_entries(
        transform(suspects, spelled), lambda suspect: suspect["phrase"]
    )
    covered = transform(
        repeats, lambda repeat: sequence(repeat["place"], repeat["place"] + 2)
    )
    return size(array_distinct(flatten(covered)))


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """The entries that, once sorted, lie next to one with the same key."""

    def among(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda entry, i: key(entry).isin(
                *(key(get(ordered, i + by)) for by in (-1, 1))
            ),
        )

    return let(sort_array(entries), among)


def _posterior(model: LabelModel, rules: Sequence[Rule]) -> Column:
    log_odds = lit(model.prior_log_odds())
    for rule, evidence in zip(rules, model.evidence()):
        log_odds += lit([evidence[vote] for vote in (BAD, ABSTAIN, GOOD)])[
            rule.vote() - BAD
        ]
    return 1 / (1 + exp(-log_odds))
