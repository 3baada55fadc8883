"""Data quality checks. Each returns its violations; ``run_checks`` counts them all in one job."""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedmart.functions.dates import date_literal
from feedmart.operators.joins import lookup_join
from feedmart.operators.ranges import repeat_rows
from feedmart.operators.reshaping import (
    any_of,
    literal_rows,
    build_struct,
    explode_cases,
    union_by_name,
)
from feedmart.sources.scratch import checkpoint_eagerly

Models = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check(ABC):
    """An expectation on one column of one model. Nulls fail only the ``NotNull`` check."""

    name: ClassVar[str]
    model: str
    column: str

    @abstractmethod
    def violations(self, models: Models) -> DataFrame:
        """Return one row per failure, or an empty DataFrame if the check passes."""


@dataclass(frozen=True)
class RowCheck(Check):
    """A check that evaluates each row independently; violations are the failing rows."""

    @abstractmethod
    def offends(self) -> Column:
        """Return a predicate that is true for rows that fail the check."""

    def violations(self, models: Models) -> DataFrame:
        return models[self.model].filter(self.offends())


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Check that the column contains no nulls."""

    name = "not_null"

    def offends(self) -> Column:
        return F.col(self.column).isNull()


@dataclass(frozen=True)
class NotFuture(RowCheck):
    """Check that no date is later than ``today``."""

    name = "not_future"
    today: date

    def offends(self) -> Column:
        return F.col(self.column) > date_literal(self.today)


@dataclass(frozen=True)
class ValueCheck(Check):
    """A check whose failure count can be computed from value frequencies."""

    @abstractmethod
    def suspects(self, models: Models) -> DataFrame:
        """Return the candidate values to count, with ``own`` false for those from another model."""

    def failures_of_value(self, own: Column, others: Column) -> Column:
        """Return a value's failure count, given its candidate counts in this and other models."""
        return F.lit(1)

    def _own(self, df: DataFrame, own: bool = True) -> DataFrame:
        return df.select(self.column, F.lit(own).alias("own"))


@dataclass(frozen=True)
class Unique(ValueCheck):
    """Check that values are unique; violations are the duplicates with their ``occurrences``."""

    name = "unique"

    def violations(self, models: Models) -> DataFrame:
        return _count_occurrences(models[self.model], self.column).filter(
            F.col("occurrences") > 1
        )

    def suspects(self, models: Models) -> DataFrame:
        return self._own(models[self.model])

    def failures_of_value(self, own: Column, others: Column) -> Column:
        return F.when(own > 1, 1)


@dataclass(frozen=True)
class AcceptedValues(ValueCheck):
    """Check that only ``values`` occur; violations are other values with their ``occurrences``."""

    name = "accepted_values"
    values: tuple

    def violations(self, models: Models) -> DataFrame:
        return _count_occurrences(self.suspects(models), self.column)

    def suspects(self, models: Models) -> DataFrame:
        return self._own(
            models[self.model].filter(~F.col(self.column).isin(*self.values))
        )


@dataclass(frozen=True)
class InRange(ValueCheck):
    """Check that values are in ``[low, high]``; violations are the distinct out-of-range values."""

    name = "in_range"
    low: float
    high: float

    def violations(self, models: Models) -> DataFrame:
        return self.suspects(models).select(self.column).distinct()

    def suspects(self, models: Models) -> DataFrame:
        return self._own(
            models[self.model].filter(~F.col(self.column).between(self.low, self.high))
        )


@dataclass(frozen=True)
class Relationship(ValueCheck):
    """Check referential integrity against the same column of ``parent``.

    Violations are the orphaned rows. Keys on both sides are deduplicated before the join.
    """

    name = "relationships"
    parent: str

    def violations(self, models: Models) -> DataFrame:
        child_keys = models[self.model].select(self.column).dropna().distinct()
        parent_keys = models[self.parent].select(self.column).distinct()
        orphan_keys = checkpoint_eagerly(
            child_keys.join(parent_keys, self.column, "left_anti")
        )
        return lookup_join(models[self.model], orphan_keys, self.column, "left_semi")

    def suspects(self, models: Models) -> DataFrame:
        return self._own(models[self.model]).union(
            self._own(models[self.parent], own=False)
        )

    def failures_of_value(self, own: Column, others: Column) -> Column:
        return F.when(others == 0, own)


@dataclass(frozen=True)
class Reconciles(Check):
    """Check that the column equals ``rate`` times ``basis`` in ``parent``, joined on ``key``.

    Violations are ``(key, actual, expected)``, one per mismatched pair of rows.
    """

    name = "reconciles"
    parent: str
    key: str
    basis: str
    rate: int

    def violations(self, models: Models) -> DataFrame:
        actual, expected = self._amounts(models)
        expected_counts = _count_occurrences(expected, self.key, "amount").toDF(
            self.key, "expected", "pairs"
        )
        joined = lookup_join(
            actual.toDF(self.key, "actual"),
            checkpoint_eagerly(expected_counts),
            self.key,
        )
        return repeat_rows(joined.filter(F.col("actual") != F.col("expected")), "pairs")

    def failures(self, models: Models) -> DataFrame:
        """Count ``failures`` per key as total pairs minus matching pairs, avoiding a join."""
        actual, expected = self._amounts(models)
        combined = union_by_name(
            [
                actual.withColumn("own", F.lit(1)),
                expected.withColumn("theirs", F.lit(1)),
            ]
        )
        matching_pairs = F.sum(F.col("own") * F.col("theirs"))
        return (
            combined.dropna(subset=[self.key, "amount"])
            .groupBy(self.key, "amount")
            .agg(F.count("own").alias("own"), F.count("theirs").alias("theirs"))
            .groupBy(self.key)
            .agg((F.sum("own") * F.sum("theirs") - matching_pairs).alias("failures"))
            .filter(F.col("failures") > 0)
        )

    def _amounts(self, models: Models) -> tuple[DataFrame, DataFrame]:
        expected = F.col(self.basis).cast("bigint") * self.rate
        return (
            models[self.model].select(self.key, F.col(self.column).alias("amount")),
            models[self.parent].select(self.key, expected.alias("amount")),
        )


def run_checks(checks: Sequence[Check], models: Models) -> DataFrame:
    """Run the checks and return one summary row for each.

    Output columns are ``model``, ``check_name``, ``column_name``, ``failures`` and ``passed``.
    All row checks of a model share one scan, and all value checks share one shuffle. Each scan
    reads only the columns it needs.
    """
    row_checks = defaultdict(dict)
    value_checks = {}
    failure_counts = []
    for check_id, check in enumerate(checks):
        if isinstance(check, RowCheck):
            row_checks[check.model][check_id] = check.offends()
        elif isinstance(check, ValueCheck):
            value_checks[check_id] = check
        else:
            failure_counts.append(
                check.failures(models).select(
                    F.lit(check_id).alias("number"), "failures"
                )
            )
    failure_counts += [
        _count_row_failures(models[model], predicates)
        for model, predicates in row_checks.items()
    ]
    if value_checks:
        failure_counts.append(_count_value_failures(value_checks, models))

    metadata_cols = ["model", "check_name", "column_name"]
    metadata_rows = [
        (i, check.model, check.name, check.column) for i, check in enumerate(checks)
    ]
    metadata_df = literal_rows(
        failure_counts[0].sparkSession, ["number", *metadata_cols], metadata_rows
    )
    failures = F.zeroifnull(F.sum("failures"))
    return (
        union_by_name([metadata_df, *failure_counts])
        .groupBy("number")
        .agg(
            *(F.max(name).alias(name) for name in metadata_cols),
            failures.alias("failures"),
            (failures == 0).alias("passed"),
        )
        .drop("number")
    )


def _count_row_failures(df: DataFrame, predicates: Mapping[int, Column]) -> DataFrame:
    cases = [
        (predicate, build_struct(number=F.lit(check_id), failures=F.lit(1)))
        for check_id, predicate in predicates.items()
    ]
    return df.filter(any_of(predicates.values())).select(explode_cases(cases))


def _count_value_failures(
    checks: Mapping[int, ValueCheck], models: Models
) -> DataFrame:
    candidates = union_by_name(
        check.suspects(models).selectExpr(
            f"{check_id} AS number", f"CAST(`{check.column}` AS string) AS value", "own"
        )
        for check_id, check in checks.items()
    )
    failure_exprs = (
        F.when(
            F.col("number") == check_id,
            check.failures_of_value(F.col("own"), F.col("others")),
        )
        for check_id, check in checks.items()
    )
    return (
        candidates.dropna(subset="value")
        .groupBy("number", "value")
        .agg(F.count_if("own").alias("own"), F.count_if(~F.col("own")).alias("others"))
        .select("number", F.coalesce(*failure_exprs).alias("failures"))
    )


def _count_occurrences(df: DataFrame, *columns: str) -> DataFrame:
    return (
        df.dropna(subset=columns)
        .groupBy(*columns)
        .agg(F.count("*").alias("occurrences"))
    )
