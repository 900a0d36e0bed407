"""Join a large fact table to a dimension.

All strategies return the same rows as ``fact.join(dimension, on, how)``, with the fact columns in
their original order followed by the non-key dimension columns. ``lookup_join`` chooses between the
two strategies that tolerate any skew. Right and full joins are not supported: when a dimension row
is replicated across tasks, no single task can determine that it is unmatched.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnull,
    least,
    lit,
    signum,
    when,
    zeroifnull,
)

from farelake.functions.keys import all_of
from farelake.operators.frequencies import grand_total, compare_key_counts
from farelake.operators.salting import (
    DEFAULT_SALTS,
    add_salt,
    apply_salt_plan,
    expand_salts,
    with_row_tag,
    drop_null_keys,
)
from farelake.plans.sizing import (
    HASH_TABLE_BYTES,
    fits_broadcast,
    fits_hash_tables,
    row_bytes,
    get_shuffle_partitions,
    get_shuffle_parallelism,
)
from farelake.sources.workspace import materialize

Join = Callable[[DataFrame, DataFrame, Sequence[str], str], DataFrame]

# Sampling one row in this many estimates any key large enough to cause a straggler to within a few percent.
WEIGHED_ONE_IN = 64

# A dimension row adds one extra unit of weight per this many bytes.
_BYTES_PER_WEIGHT = 1024
_FILTERING_JOINS = ("left_semi", "left_anti")
_JOIN_TYPES = ("inner", "left", *_FILTERING_JOINS)
_SALT = "_join_salt"
_TAG = "_join_tag"
_SPLIT_FACT = "_split_fact"


def lookup_join(
    fact: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    tag: Column | None = None,
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """Broadcast the dimension if its measured size is within the limit, otherwise use ``balanced_join``.

    The limit is ``broadcast_bytes``, which defaults to the session's broadcast threshold.
    """
    dimension = _validate_and_prune_dimension(fact, dimension, on, how)
    return choose_join_strategy(dimension, broadcast_bytes, tag)(
        fact, dimension, on, how
    )


def choose_join_strategy(
    dimension: DataFrame, broadcast_bytes: int | None = None, tag: Column | None = None
) -> Join:
    """Return the join function ``lookup_join`` would use, so a dimension can be sized once for several joins."""
    if fits_broadcast(dimension, broadcast_bytes):
        return broadcast_join
    return partial(balanced_join, tag=tag, weighed_one_in=WEIGHED_ONE_IN)


def broadcast_join(
    fact: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Broadcast the dimension to avoid shuffling the fact table. The caller must ensure it is small enough."""
    return _join(
        fact,
        broadcast(_validate_and_prune_dimension(fact, dimension, on, how)),
        on,
        how,
    )


def balanced_join(
    fact: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    tag: Column | None = None,
    weighed_one_in: int = 1,
) -> DataFrame:
    """Run a shuffle join that salts only the hot keys, with a salt count sized for each key.

    A planning pass over the join keys weights each key by its input and output rows. For each hot
    key, the side with more rows is split and the other is replicated, which handles skew on either
    side. Fact rows with a null key are spread across partitions, and hot keys that the join would
    discard are filtered out before the shuffle. See ``with_row_tag`` for ``tag``.

    The planning pass samples one in ``weighed_one_in`` fact rows to reduce its cost. Sampling only
    affects task balance: every row is joined regardless of which keys are salted.
    """
    dimension = _validate_and_prune_dimension(fact, dimension, on, how)
    salt_plan, splits_dimension, method = _plan_salts(
        fact, dimension, on, how, weighed_one_in
    )
    salted_fact = _salt_fact(fact, salt_plan, on, tag)
    if how in _FILTERING_JOINS:
        dimension = dimension.distinct()
    if not splits_dimension:
        salted_dimension = apply_salt_plan(dimension, salt_plan, on, _SALT)
        return _join(
            salted_fact, salted_dimension.hint(method), [*on, _SALT], how
        ).drop(_SALT, _SPLIT_FACT)

    split_by = when(~_fact_is_split(), col(_TAG))
    salted_dimension = apply_salt_plan(
        with_row_tag(dimension, _TAG), salt_plan, on, _SALT, split_by
    )
    joined = _join(salted_fact, salted_dimension.hint(method), [*on, _SALT], how)
    # Fact rows are replicated only for keys that have matches, so unmatched replicas are safe to drop.
    return joined.filter(_fact_is_split() | col(_TAG).isNotNull()).drop(
        _SALT, _TAG, _SPLIT_FACT
    )


def salted_join(
    fact: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    tag: Column | None = None,
    salts: int = DEFAULT_SALTS,
    keep_salt: str | None = None,
) -> DataFrame:
    """Run a shuffle join that splits every key across the same number of salts.

    This needs no planning pass over the fact table, but replicates the whole dimension ``salts`` times. See
    ``with_row_tag`` for ``tag``. If ``keep_salt`` is set, the salt is returned under that name after the fact
    columns. A hash join avoids sorting the fact table but cannot spill, so it is used only if the dimension's
    measured size is small enough.
    """
    salt_col = keep_salt or _SALT
    keys = [*on, salt_col]
    expanded = expand_salts(
        _validate_and_prune_dimension(fact, dimension, on, how), salt_col, salts
    )
    method = "shuffle_hash" if fits_hash_tables(expanded, keys) else "merge"
    return _join(
        add_salt(fact, salt_col, salts, tag), expanded.hint(method), keys, how
    ).drop(_SALT)


def shuffle_join(
    fact: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    method: str = "merge",
) -> DataFrame:
    """Run an unsalted shuffle join with the join hint ``method``, relying on AQE alone to handle skew."""
    return _join(
        fact,
        _validate_and_prune_dimension(fact, dimension, on, how).hint(method),
        on,
        how,
    )


def compute_join_cardinality(
    fact: DataFrame, dimension: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return an inner join's ``fact_rows``, ``matches`` and ``output_rows`` per fact key without running it."""
    counts = compare_key_counts(fact, drop_null_keys(dimension, on), on).filter(
        col("left_rows") > 0
    )
    return counts.select(
        *on,
        col("left_rows").alias("fact_rows"),
        col("right_rows").alias("matches"),
        (col("left_rows") * col("right_rows")).alias("output_rows"),
    )


def _plan_salts(
    fact: DataFrame, dimension: DataFrame, on: Sequence[str], how: str, one_in: int
) -> tuple[DataFrame, bool, str]:
    """Compute in one pass the salt plan, whether any key splits the dimension, and the join hint.

    A key is hot if its weight exceeds one task's share of the join, so there are fewer hot keys than tasks. The
    dimension is not sampled, so keys that produce no output are known exactly. They get zero salts.

    A hash join avoids sorting the fact table but cannot spill. It is used if the dimension's largest salted key
    plus twice its mean partition size, including replicated rows, fits in ``HASH_TABLE_BYTES``.
    """
    salts = col("salts")
    key_bytes = col("dimension_bytes")
    split_fact = col(_SPLIT_FACT)
    bytes_per_salt = when(split_fact, key_bytes).otherwise(key_bytes / salts)
    partition_bytes = F.max(bytes_per_salt) + 2 * F.sum(
        bytes_per_salt * salts
    ) / get_shuffle_partitions(fact.sparkSession)
    metrics = Observation()
    weights = _compute_key_weights(fact, dimension, on, how, one_in).observe(
        metrics,
        partition_bytes.alias("partition_bytes"),
        bool_or((salts > 1) & ~split_fact).alias("splits"),
    )
    has_output = {"left": lit(True), "left_anti": key_bytes == 0}.get(
        how, key_bytes > 0
    )
    hot_keys = weights.filter(salts > 1).select(
        *on, when(has_output, salts).otherwise(0).alias("salts"), split_fact
    )
    salt_plan = materialize(hot_keys)
    fits_in_memory = (metrics.get["partition_bytes"] or 0) <= HASH_TABLE_BYTES
    return (
        salt_plan,
        bool(metrics.get["splits"]),
        "shuffle_hash" if fits_in_memory else "merge",
    )


def _compute_key_weights(
    fact: DataFrame, dimension: DataFrame, on: Sequence[str], how: str, one_in: int
) -> DataFrame:
    """Return each key with the number of ``salts`` its weight requires, the side to split and ``dimension_bytes``."""
    fact_sample = drop_null_keys(fact, on).select(*on).sample(1 / one_in, seed=0)
    dimension_sizes = drop_null_keys(dimension, on).select(
        *on, row_bytes(dimension.schema).alias("_bytes")
    )
    row_count = count("_bytes")
    key_bytes = F.sum("_bytes")
    if how in _FILTERING_JOINS:
        row_count = signum(row_count)
        key_bytes = F.max("_bytes")
    counts = (
        fact_sample.unionByName(dimension_sizes, allowMissingColumns=True)
        .groupBy(*on)
        .agg(
            (count_if(isnull("_bytes")) * float(one_in)).alias("fact_rows"),
            row_count.cast("double").alias("dimension_rows"),
            zeroifnull(key_bytes).alias("dimension_bytes"),
        )
    )
    fact_rows = col("fact_rows")
    dimension_rows = col("dimension_rows")
    # The weight references every aggregate column, so computing its total can reuse the same shuffle.
    weight = (
        fact_rows
        + col("dimension_bytes") / _BYTES_PER_WEIGHT
        + (fact_rows + 1) * dimension_rows
    )
    tasks_needed = (
        weight
        * get_shuffle_parallelism(fact.sparkSession)
        / grand_total(counts, weight)
    )
    # Cap the salt count at the split side's row count to avoid replicating the other side unnecessarily.
    salts = ceil(least(tasks_needed, greatest(fact_rows, dimension_rows)))
    return counts.withColumns(
        {"salts": salts, _SPLIT_FACT: fact_rows >= dimension_rows}
    )


def _salt_fact(
    fact: DataFrame, salt_plan: DataFrame, on: Sequence[str], tag: Column | None
) -> DataFrame:
    """Split or replicate hot-key rows according to the plan. Rows with a null key use their row tag as the salt."""
    split_by = when(_fact_is_split(), col(_TAG))
    salted = apply_salt_plan(
        with_row_tag(fact, _TAG, tag),
        salt_plan,
        on,
        _SALT,
        split_by,
        keep=[_SPLIT_FACT],
    )
    keys_not_null = all_of(col(key).isNotNull() for key in on)
    return salted.withColumn(
        _SALT, when(keys_not_null, col(_SALT)).otherwise(col(_TAG))
    ).drop(_TAG)


def _fact_is_split() -> Column:
    """Return false only for hot keys with more dimension rows than fact rows, where the fact side is replicated."""
    return coalesce(col(_SPLIT_FACT), lit(True))


def _validate_and_prune_dimension(
    fact: DataFrame, dimension: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Validate the join arguments and prune the dimension to the columns the join needs."""
    if how not in _JOIN_TYPES:
        raise ValueError(f"how must be one of {', '.join(_JOIN_TYPES)}, got {how}")
    if isinstance(on, str) or not on:
        raise ValueError(f"on must list at least one column, got {on!r}")
    if how in _FILTERING_JOINS:
        return dimension.select(*on)
    if shared_cols := set(fact.columns).intersection(dimension.columns).difference(on):
        raise ValueError(
            f"both sides have columns outside the key: {', '.join(sorted(shared_cols))}"
        )
    return dimension


def _join(
    fact: DataFrame, dimension: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    dimension_cols = [name for name in dimension.columns if name not in on]
    return fact.join(dimension, list(on), how).select(*fact.columns, *dimension_cols)
