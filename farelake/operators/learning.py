"""Models fitted by aggregation, so each task shuffles one row per group regardless of group size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    lit,
    min_by,
    posexplode,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from farelake.operators.frequencies import count_by_key
from farelake.operators.joins import choose_join_strategy
from farelake.sources.workspace import materialize

MAX_SQUARED_CORRELATION = 0.999999

# Sentinel for null features, outside the 32-bit int range.
_NULL_BAND = 1 << 32


def fit_linear_regression(
    df: DataFrame, by: Sequence[str], outcome: Column, x1: Column, x2: Column
) -> DataFrame:
    """Fit ``outcome = intercept + first_slope * x1 + second_slope * x2`` per group by least squares.

    Also returns ``row_count``, ``mean_outcome`` and ``rmse``. Rows with a null outcome or feature
    are ignored. The fit is null if a feature is constant or the two are nearly collinear. It is
    solved from centred moments, which stay numerically stable for any number of rows.
    """
    points = df.select(*by, outcome.alias("y"), x1.alias("a"), x2.alias("b")).dropna(
        subset=["y", "a", "b"]
    )
    moments = points.groupBy(*by).agg(
        count("*").alias("row_count"),
        ((F.min("a") < F.max("a")) & (F.min("b") < F.max("b"))).alias("both_vary"),
        *(avg(name).alias(name) for name in "yab"),
        *(
            covar_pop(*pair).alias(pair)
            for pair in ("aa", "ab", "bb", "ay", "by", "yy")
        ),
    )
    y, a, b, aa, ab, bb, ay, b_y, yy = map(
        col, ("y", "a", "b", "aa", "ab", "bb", "ay", "by", "yy")
    )
    is_solvable = col("both_vary") & (ab * ab <= MAX_SQUARED_CORRELATION * aa * bb)
    determinant = when(is_solvable, aa * bb - ab * ab)
    first_slope = try_divide(ay * bb - b_y * ab, determinant)
    second_slope = try_divide(b_y * aa - ay * ab, determinant)
    residual_variance = yy - first_slope * ay - second_slope * b_y
    return moments.select(
        *by,
        "row_count",
        y.alias("mean_outcome"),
        (y - first_slope * a - second_slope * b).alias("intercept"),
        first_slope.alias("first_slope"),
        second_slope.alias("second_slope"),
        sqrt(when(residual_variance < 0, 0.0).otherwise(residual_variance)).alias(
            "rmse"
        ),
    )


@dataclass(frozen=True)
class MajorityClassifier:
    """Predicts the most frequent label among training rows with the same feature values.

    Features are integer buckets or flags, ordered from most to least informative; null is treated
    as its own value. If too few training rows match on all features, the model backs off by dropping
    trailing features one at a time, down to none, so every row gets a label seen in training.
    """

    features: Mapping[str, Column]
    cells: DataFrame

    @classmethod
    def fit(
        cls, df: DataFrame, label: str, features: Sequence[Column], min_rows: int = 3
    ) -> MajorityClassifier:
        """Train on the labelled rows of ``df`` in a single scan. Ties resolve to the smallest label."""
        feature_cols = {
            f"_feature_{index}": coalesce(feature.cast("int"), lit(_NULL_BAND))
            for index, feature in enumerate(features)
        }
        training_df = df.filter(col(label).isNotNull()).withColumns(feature_cols)
        label_counts = (
            count_by_key(training_df, [*feature_cols, label])
            .select(
                posexplode(array(*_feature_prefix_hashes(list(feature_cols)))).alias(
                    "_depth", "_cell"
                ),
                label,
                "row_count",
            )
            .groupBy("_depth", "_cell", label)
            .agg(F.sum("row_count").alias("votes"))
        )
        majority_labels = label_counts.groupBy("_depth", "_cell").agg(
            min_by(label, struct(-col("votes"), label)).alias("_label"),
            F.sum("votes").alias("votes"),
        )
        has_support = (col("votes") >= min_rows) | (col("_depth") == 0)
        return cls(
            feature_cols,
            materialize(majority_labels.filter(has_support).select("_cell", "_label")),
        )

    def predict(
        self, df: DataFrame, name: str, broadcast_bytes: int | None = None
    ) -> DataFrame:
        """Add the predicted label as column ``name``; it is null only if there were no training rows.

        See ``lookup_join`` for ``broadcast_bytes``.
        """
        join = choose_join_strategy(self.cells, broadcast_bytes)
        join_keys = {
            f"_label_{depth}": key
            for depth, key in enumerate(_feature_prefix_hashes(list(self.features)))
        }
        scored = df.withColumns(self.features)
        for label_col, key in join_keys.items():
            scored = join(
                scored.withColumn("_cell", key),
                self.cells.toDF("_cell", label_col),
                ["_cell"],
                "left",
            )
        return scored.select(*df.columns, coalesce(*reversed(join_keys)).alias(name))


def _feature_prefix_hashes(features: Sequence[str]) -> list[Column]:
    """Hash each prefix of ``features``, from empty to complete, for use as a fast lookup key."""
    return [
        xxhash64(lit(depth), *features[:depth]) for depth in range(len(features) + 1)
    ]
