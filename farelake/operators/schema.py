"""Conform tables to a target schema, handling drift in column names, order and types."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    create_map,
    explode,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import DataType, StructType

from farelake.functions.conversion import (
    is_safe_cast,
    convert,
    describe_unconvertible,
    is_unconvertible,
)


class SchemaMismatch(ValueError):
    """Raised when a table cannot be conformed to the target schema."""


@dataclass(frozen=True)
class ColumnMapping:
    """Maps a source column to the target schema. Fields for a side that lacks the column are ``None``.

    ``action`` is ``keep`` or ``convert`` for a column in both schemas, ``fill`` (optional) or
    ``missing`` (required) for one absent from the source, and ``drop`` for one absent from the target.
    """

    name: str
    action: str
    source_name: str | None = None
    source_type: DataType | None = None
    target_type: DataType | None = None

    @property
    def can_fail(self) -> bool:
        """Whether the column may contain values that cannot be converted to the target type."""
        return self.action == "convert" and not is_safe_cast(
            self.source_type, self.target_type
        )

    def raw(self) -> Column:
        """Return the unconverted source column."""
        return col("`" + self.source_name.replace("`", "``") + "`")

    def converted(self) -> Column:
        """Return the column converted to the target type, with null where conversion fails."""
        return convert(self.raw(), self.source_type, self.target_type)

    def fails(self) -> Column:
        """Return a predicate that is true where the value cannot be converted."""
        return is_unconvertible(self.raw(), self.source_type, self.target_type)


@dataclass(frozen=True)
class TargetSchema:
    """The schema that every harmonised table conforms to.

    Name matching is case-insensitive. ``optional`` columns may be absent from the source, and
    ``aliases`` maps alternative column names to names in ``fields``.
    """

    fields: StructType
    optional: frozenset[str] = frozenset()
    aliases: Mapping[str, str] = field(default_factory=dict)

    def match(self, source: StructType) -> list[ColumnMapping]:
        """Map a source schema to the target: target columns in order, followed by extra source columns."""
        canonical_names = {name.lower(): name for name in self.fields.names}
        canonical_names.update(
            (alias.lower(), name) for alias, name in self.aliases.items()
        )
        matched, extras = {}, []
        for column in source:
            name = canonical_names.get(column.name.lower())
            if name is None:
                extras.append(
                    ColumnMapping(
                        column.name.lower(), "drop", column.name, column.dataType
                    )
                )
            elif name in matched:
                raise SchemaMismatch(
                    f"both {matched[name].name} and {column.name} stand for {name}"
                )
            else:
                matched[name] = column

        mappings = []
        for target in self.fields:
            if column := matched.get(target.name):
                action = "keep" if column.dataType == target.dataType else "convert"
                mappings.append(
                    ColumnMapping(
                        target.name,
                        action,
                        column.name,
                        column.dataType,
                        target.dataType,
                    )
                )
            else:
                action = "fill" if target.name in self.optional else "missing"
                mappings.append(
                    ColumnMapping(target.name, action, target_type=target.dataType)
                )
        return mappings + extras

    def missing(self, source: StructType) -> list[str]:
        """Return the sorted names of required columns missing from the source schema."""
        return sorted(
            mapping.name
            for mapping in self.match(source)
            if mapping.action == "missing"
        )


def harmonize(
    df: DataFrame, target: TargetSchema, keep: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Project a batch or streaming DataFrame onto the target schema, followed by the ``keep`` columns.

    Missing optional columns are filled with nulls. Unconvertible values become null, or fail the
    job if ``strict`` is set. Raises ``SchemaMismatch`` if a required column is missing.
    """
    if missing := target.missing(df.schema):
        raise SchemaMismatch(f"required columns are missing: {', '.join(missing)}")
    column_exprs, renames = {}, {}
    for mapping in target.match(df.schema):
        if mapping.action == "fill":
            column_exprs[mapping.name] = lit(None).cast(mapping.target_type)
        elif mapping.action != "drop":
            renames[mapping.source_name] = mapping.name
            if mapping.can_fail:
                column_exprs[mapping.source_name] = (
                    _convert_or_raise(mapping) if strict else mapping.converted()
                )
    converted = df.withColumns(column_exprs) if column_exprs else df
    renamed = converted.toDF(*(renames.get(name, name) for name in converted.columns))
    return renamed.to(StructType([*target.fields, *(df.schema[name] for name in keep)]))


def first_conversion_error(
    source: StructType, target: TargetSchema, reasons: Mapping[str, str] | None = None
) -> Column:
    """Return the reason a row fails conversion, or null if it converts.

    Reports the first failing column in target schema order. The reason is looked up in ``reasons``
    and defaults to ``bad_<column name>``.
    """
    failures = [
        when(mapping.fails(), (reasons or {}).get(mapping.name, f"bad_{mapping.name}"))
        for mapping in target.match(source)
        if mapping.can_fail
    ]
    return coalesce(*failures, lit(None).cast("string"))


def count_unconvertible(df: DataFrame, target: TargetSchema) -> DataFrame:
    """Count the values that ``harmonize`` would set to null: ``column_name``, ``raw_value`` and ``row_count``.

    Reads only the columns whose conversion can fail.
    """
    map_entries = []
    for mapping in target.match(df.schema):
        if mapping.can_fail:
            description = describe_unconvertible(mapping.raw(), mapping.source_type)
            map_entries += [lit(mapping.name), when(mapping.fails(), description)]
    invalid_values = create_map(*map_entries).cast("map<string, string>")
    return (
        df.filter(first_conversion_error(df.schema, target).isNotNull())
        .select(explode(invalid_values).alias("column_name", "raw_value"))
        .filter(col("raw_value").isNotNull())
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("row_count"))
    )


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lowercase every column name. Raises ``SchemaMismatch`` if two names would collide."""
    names = [name.lower() for name in df.columns]
    if len(set(names)) < len(names):
        raise SchemaMismatch(f"column names differ only in case: {df.columns}")
    return df.toDF(*names)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns in any order, keeping duplicate rows."""
    dfs = list(dfs)
    if not dfs:
        raise ValueError("there are no frames to stack")
    if len(dfs) == 1:
        return dfs[0]
    # Union as a balanced tree so plan analysis is not quadratic in the number of inputs.
    midpoint = len(dfs) // 2
    return union_all(dfs[:midpoint]).unionByName(union_all(dfs[midpoint:]))


def _convert_or_raise(mapping: ColumnMapping) -> Column:
    """Convert the column, failing the job on an unconvertible value and including that value in the error."""
    message_prefix = lit(
        f"{mapping.source_name} holds a value that is no {mapping.target_type.simpleString()}: "
    )
    error = raise_error(concat(message_prefix, mapping.raw().cast("string")))
    return coalesce(mapping.converted(), when(mapping.raw().isNotNull(), error))
