import math
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from farelake.operators.schema import (
    SchemaMismatch,
    TargetSchema,
    count_unconvertible,
    first_conversion_error,
    harmonize,
    lowercase_columns,
    union_all,
)
from tests.support.compare import assert_same_rows, rows, settings

NOON = datetime(2023, 1, 31, 12)
TARGET_SCHEMA = TargetSchema(
    StructType()
    .add("id", LongType())
    .add("started", TimestampNTZType())
    .add("fee", DoubleType()),
    optional=frozenset({"fee"}),
    aliases={"Start.Time": "started"},
)


@pytest.mark.parametrize("case_sensitive", [False, True])
@pytest.mark.parametrize(
    ("schema", "row", "expected"),
    [
        (
            "id bigint, started timestamp_ntz, fee double",
            (1, NOON, 1.5),
            (1, NOON, 1.5),
        ),
        ("id int, started timestamp_ntz, fee float", (1, NOON, 1.5), (1, NOON, 1.5)),
        (
            "ID double, Started string, FEE int",
            (2.7, "2023-01-31T12:00:00", 3),
            (2, NOON, 3.0),
        ),
        (
            "note string, started timestamp_ntz, id bigint",
            ("dropped", NOON, 1),
            (1, NOON, None),
        ),
        (
            "id string, `start.time` string",
            ("x", "2023-01-31 12:00:00"),
            (None, NOON, None),
        ),
    ],
)
def test_harmonize_conforms_sources_to_target_schema(
    spark, table, case_sensitive, schema, row, expected
):
    with settings(spark, {"spark.sql.caseSensitive": case_sensitive}):
        harmonized_df = harmonize(table(schema, [row]), TARGET_SCHEMA)
        assert harmonized_df.schema == TARGET_SCHEMA.fields
        assert (
            rows(harmonized_df)
            == rows(harmonize(harmonized_df, TARGET_SCHEMA))
            == [expected]
        )


def test_passthrough_columns_follow_target_columns(table):
    df = table(
        "batch int, id int, started timestamp_ntz, tags array<string>",
        [(9, 1, NOON, ["a"])],
    )
    assert rows(harmonize(df, TARGET_SCHEMA, keep=["tags", "batch"])) == [
        (1, NOON, None, ["a"], 9)
    ]


def test_timestamp_cast_uses_session_time_zone(table):
    target = TargetSchema(
        StructType().add("text", TimestampType()).add("clock", TimestampType())
    )
    df = harmonize(
        table("text string, clock timestamp_ntz", [("2023-01-31 12:00:00", NOON)]),
        target,
    )
    assert [timestamp.isoformat() for timestamp in rows(df)[0]] == [
        "2023-01-31T17:00:00+00:00"
    ] * 2


def test_error_lists_missing_required_columns(table):
    with pytest.raises(SchemaMismatch, match="missing: id, started"):
        harmonize(table("fee double", []), TARGET_SCHEMA)


def test_rejects_columns_mapped_to_same_target(table):
    with pytest.raises(SchemaMismatch, match="both started and start.time"):
        harmonize(
            table("id int, started string, `start.time` string", []), TARGET_SCHEMA
        )


def test_strict_conversion_rejects_invalid_values_but_allows_nulls(table):
    schema = "id string, started timestamp_ntz"
    assert_same_rows(
        harmonize(
            table(schema, [("1", NOON), (None, NOON)]), TARGET_SCHEMA, strict=True
        ),
        [(1, NOON, None), (None, NOON, None)],
    )
    with pytest.raises(
        PySparkException, match="id holds a value that is no bigint: n/a"
    ):
        harmonize(table(schema, [("n/a", NOON)]), TARGET_SCHEMA, strict=True).collect()


def test_conversion_error_reports_first_failing_column(table):
    df = table(
        "started string, id double", [("soon", math.nan), ("soon", 1.0), (None, None)]
    )
    reasons = df.select(
        first_conversion_error(df.schema, TARGET_SCHEMA, {"started": "bad_time"})
    ).collect()
    assert [reason for (reason,) in reasons] == ["bad_id", "bad_time", None]


def test_unconvertible_values_are_counted_per_column(table):
    df = table(
        "id double, started string",
        [(math.nan, ""), (1e30, ""), (-1e30, " x"), (1.0, None)],
    )
    expected = [
        ("id", "NaN", 1),
        ("id", "out_of_range", 2),
        ("started", "", 2),
        ("started", " x", 1),
    ]
    assert_same_rows(count_unconvertible(df, TARGET_SCHEMA), expected)


def test_type_widening_has_no_unconvertible_values(table):
    assert (
        rows(
            count_unconvertible(
                table("id int, started timestamp_ntz", [(1, NOON)]), TARGET_SCHEMA
            )
        )
        == []
    )


def test_lowercase_columns(table):
    assert lowercase_columns(table("VendorID int, `Zone.Name` string", [])).columns == [
        "vendorid",
        "zone.name",
    ]
    with pytest.raises(SchemaMismatch, match="differ only in case"):
        lowercase_columns(table("a int, b int", []).toDF("fee", "Fee"))


def test_union_all_matches_by_name_and_keeps_duplicates(table):
    df = table("a int, b int", [(1, 2)])
    reordered_df = table("b int, a int", [(2, 1)])
    assert rows(union_all([df, reordered_df] * 5 + [reordered_df])) == [(1, 2)] * 11
    with pytest.raises(ValueError, match="no frames"):
        union_all([])
