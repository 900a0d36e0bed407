import numpy as np
import pytest
from pyspark.sql.functions import col

from farelake.operators.flows import compute_pagerank
from farelake.operators.learning import MajorityClassifier, fit_linear_regression
from tests.support.compare import assert_same_rows, rows, settings

POINT_SCHEMA = "key string, y double, a double, b double"


def fit(df):
    return fit_linear_regression(df, ["key"], col("y"), col("a"), col("b"))


def test_regression_matches_least_squares_with_large_feature_offset(table):
    rng = np.random.default_rng(3)
    a = rng.normal(1e6, 2, 500)
    b = rng.normal(-40, 5, 500)
    y = 3 + 2.5 * (a - 1e6) - 0.5 * b + rng.normal(0, 1, 500)
    (intercept, coef_a, coef_b), (residual_sum_squares,), *_ = np.linalg.lstsq(
        np.column_stack([np.ones(500), a - 1e6, b]), y
    )
    points = [("far", *point) for point in zip(y, a, b)] + [("far", 1e9, None, 1.0)]
    expected = (
        y.mean(),
        intercept - coef_a * 1e6,
        coef_a,
        coef_b,
        np.sqrt(residual_sum_squares / 500),
    )
    assert rows(fit(table(POINT_SCHEMA, points))) == [
        ("far", 500, *(pytest.approx(value, rel=1e-8) for value in expected))
    ]


def test_regression_returns_null_coefficients_for_constant_or_collinear_features(table):
    points = [("constant", n, 0.1, n) for n in range(9)] + [
        ("collinear", n, n / 3, n * 7) for n in range(9)
    ]
    expected = [
        (*group, 4.0, None, None, None, None)
        for group in (("constant", 9), ("collinear", 9), ("one", 1))
    ]
    assert_same_rows(fit(table(POINT_SCHEMA, [*points, ("one", 4, 1, 2)])), expected)


def test_perfect_fit_has_zero_rmse(table):
    points = [
        ("exact", 1 + 0.3 * a + 0.7 * b, a, b) for a in range(9) for b in range(7)
    ]
    assert rows(fit(table(POINT_SCHEMA, points)))[0][3:] == pytest.approx(
        (1, 0.3, 0.7, 0), abs=1e-7
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", -1])
def test_classifier_falls_back_to_coarser_feature_groups(spark, table, broadcast_limit):
    schema = "a int, b int, label string"
    training_rows = (
        [(1, 1, "fine")] * 3
        + [(1, 2, "coarse")] * 4
        + [(1, 3, "rare"), (1, 3, None), (1, 3, None)]
    )
    training_rows += [(None, None, "tie z"), (None, None, "tie a")] * 2 + [
        (2, 1, "common")
    ] * 9
    model = MajorityClassifier.fit(
        table(schema, training_rows), "label", [col("a"), col("b")]
    )
    expected = [
        (1, 1, "fine"),
        (1, 3, "coarse"),
        (1, 9, "coarse"),
        (None, None, "tie a"),
        (9, 1, "common"),
    ] * 2
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert_same_rows(
            model.predict(table(schema, expected).drop("label"), "label"), expected
        )


def test_classifier_without_training_labels_predicts_null(table):
    model = MajorityClassifier.fit(
        table("a int, label bigint", [(1, None)]), "label", [col("a")]
    )
    predictions_df = model.predict(table("a int", [(1,)]), "label")
    assert (predictions_df.dtypes[-1], rows(predictions_df)) == (
        ("label", "bigint"),
        [(1, None)],
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", -1])
def test_pagerank_matches_power_iteration(spark, table, broadcast_limit):
    edges = (
        [(0, node) for node in range(12)]
        + [(node, 0) for node in range(1, 8)] * 3
        + [(3, 3), (4, 5), (12, 1)]
    )
    transitions = np.zeros((13, 13))
    for src, dst in edges:
        transitions[src, dst] += 1
    transitions[transitions.sum(axis=1) == 0] = 1
    scores = np.full(13, 1 / 13)
    for _ in range(3):
        scores = 0.1 / 13 + 0.9 * scores @ (
            transitions / transitions.sum(axis=1, keepdims=True)
        )
    df = table("start int, end int", [*edges, (None, 50), (51, None)])
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert_same_rows(
            compute_pagerank(df, "start", "end", iterations=3, damping=0.9),
            enumerate(scores.tolist()),
        )
