"""Summarise a batch's integer keys as a few ranges to enable file skipping in scans."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Span = tuple[int, int]

# Sparse keys are bucketed into about 2 ** _SPAN_BITS spans.
_SPAN_BITS = 5


def key_span(key: Column | str) -> Column:
    """Aggregate to a struct of the minimum and maximum key, or null if there are no keys."""
    return F.when(
        F.count(key) > 0, F.struct(F.min(key).alias("low"), F.max(key).alias("high"))
    )


def refine_spans(df: DataFrame, key: str, span: Span, key_count: int) -> list[Span]:
    """Split ``span`` into spans that cover the same ``key_count`` keys but exclude large gaps.

    Otherwise, one old key in a batch of new ones could widen the span to the whole table.
    """
    low, high = span
    if high - low <= 2 * key_count:
        return [span]
    bucket = F.shiftright(key, max((high - low).bit_length() - _SPAN_BITS, 0))
    bucket_spans = (
        df.dropna(subset=key).groupBy(bucket).agg(key_span(key).alias("span"))
    )
    return sorted(row.span for row in bucket_spans.collect())


def compute_key_spans(df: DataFrame, key: str) -> list[Span]:
    """Return a few spans covering all keys (empty if there are none). Scans ``df`` up to twice."""
    span, key_count = df.agg(key_span(key), F.count(key)).first()
    return refine_spans(df, key, span, key_count) if key_count else []


def in_spans(key: str, spans: Sequence[Span]) -> Column:
    """Build a predicate for keys in any of the spans that can be pushed down to file statistics."""
    predicates = (f"`{key}` >= {low} AND `{key}` <= {high}" for low, high in spans)
    return F.expr(" OR ".join(predicates) or "false")
