"""Raw-to-curated transformations: type casting, deduplication, trimming and projection."""

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_json, lit, trim

from tierlake.functions.text import (
    decimal_number,
    empty_as_null,
    fill_default,
    first_non_null,
    trimmed_or_null,
)
from tierlake.functions.utc import resolve_run_time
from tierlake.spec import CuratedColumn, DatasetSpec


def project(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the given columns, in order."""
    return df.select(*columns)


def conform(df: DataFrame, column_exprs: Mapping[str, Column]) -> DataFrame:
    """Select the given expressions in order, aliased to their keys, and drop all other columns."""
    return df.select(*(expr.alias(name) for name, expr in column_exprs.items()))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop duplicate rows, treating nulls as equal. Deduplicates map-side before the shuffle."""
    return df.distinct()


def trim_strings(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim leading and trailing spaces from the given columns."""
    return df.withColumns({name: trim(name) for name in columns})


def coerce_numeric(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast the given string columns to double; values that are not decimal numbers become null."""
    return df.withColumns({name: decimal_number(name) for name in columns})


def add_run_timestamp(
    df: DataFrame, output_col: str, run_time: datetime | None = None
) -> DataFrame:
    """Add the run timestamp as a literal, so every action on the result sees the same value."""
    return df.withColumn(output_col, lit(resolve_run_time(run_time)))


def _field_cast_exprs(df: DataFrame, spec: DatasetSpec) -> dict[str, Column]:
    """Return cast expressions for the string columns that the spec declares as another type."""

    def cast_field(name: str, declared_type: str) -> Column:
        if declared_type == "double":
            return decimal_number(name)
        return (
            from_json(name, declared_type)
            if "<" in declared_type
            else col(name).try_cast(declared_type)
        )

    return {
        name: cast_field(name, spec.fields[name])
        for name, current_type in df.dtypes
        if current_type == "string"
        and spec.fields.get(name, current_type) != current_type
    }


def coerce_fields(df: DataFrame, spec: DatasetSpec) -> DataFrame:
    """Cast string fields to their declared types; invalid values become null."""
    return df.withColumns(_field_cast_exprs(df, spec))


def curated_column_exprs(df: DataFrame, spec: DatasetSpec) -> dict[str, Column]:
    """Return the expression that derives each curated column from the raw fields of `df`."""
    cast_exprs = _field_cast_exprs(df, spec)

    def build_expr(column: CuratedColumn) -> Column:
        source_names = column.sources or [column.name]
        is_string = all(spec.fields[name] == "string" for name in source_names)
        if is_string:
            sources = map(
                trimmed_or_null if column.blank_as_null else trim, source_names
            )
        else:
            sources = (cast_exprs.get(name, name) for name in source_names)
        value = first_non_null(*sources)
        if column.default is not None:
            value = fill_default(value, column.default)
        # Partition paths cannot distinguish an empty string from null, so normalize it to null.
        return (
            empty_as_null(value)
            if is_string and column.name in spec.partition_by
            else value
        )

    return {column.name: build_expr(column) for column in spec.columns}


def clean(df: DataFrame, spec: DatasetSpec, keep: Iterable[str] = ()) -> DataFrame:
    """Transform raw records into the curated columns, followed by the columns in `keep`."""
    return conform(
        df, curated_column_exprs(df, spec) | {name: col(name) for name in keep}
    )


def clean_distinct(
    df: DataFrame, spec: DatasetSpec, keep: Iterable[str] = ()
) -> DataFrame:
    """Deduplicate raw records, then clean them.

    Deduplication runs after casting but before trimming, so records that differ only in leading or
    trailing spaces are both kept.
    """
    keep = list(keep)
    typed_df = coerce_fields(project(df, [*spec.fields, *keep]), spec)
    return clean(distinct_rows(typed_df), spec, keep)
