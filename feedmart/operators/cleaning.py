"""Row-level schema alignment, cleaning and validation. None of these operations shuffle."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions.text import strip_whitespace
from feedmart.schemas import Schema


def add_missing_columns(rows: DataFrame, schema: Schema) -> DataFrame:
    """Add any missing ``schema`` columns as typed nulls."""
    existing = set(rows.columns)
    missing = {
        name: F.lit(None).cast(dtype)
        for name, dtype in schema.items()
        if name not in existing
    }
    return rows.withColumns(missing) if missing else rows


def drop_extra_columns(rows: DataFrame, schema: Schema) -> DataFrame:
    """Select only the columns in ``schema``, in schema order."""
    return rows.select(*schema)


def strip_text(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim leading and trailing Unicode whitespace from the given columns."""
    return rows.withColumns({name: strip_whitespace(F.col(name)) for name in columns})


def blank_to_null(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace empty strings with null in the given columns."""
    return rows.withColumns({name: F.nullif(name, F.lit("")) for name in columns})


def cast_integers(rows: DataFrame, schema: Schema) -> DataFrame:
    """Cast strings to integers, allowing padding and leading zeros.

    Invalid or overflowing values become null.
    """
    return rows.withColumns(
        {name: F.col(name).try_cast(dtype) for name, dtype in schema.items()}
    )


def first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule whose failure condition is true, or null if all pass."""
    return F.coalesce(*(F.when(condition, name) for name, condition in rules.items()))
