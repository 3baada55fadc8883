"""Key and measure expressions for the fact table."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cost per title letter, and the inclusive ranges of the view and review measures.
EUROS_PER_LETTER = 5
VIEWS_RANGE = (0, 10000)
REVIEWS_RANGE = (1, 10)

DEFAULT_SEED = 42


def unit_cost(letter_count: Column, rate: int = EUROS_PER_LETTER) -> Column:
    """Compute the cost of a title in euros from its letter count."""
    return letter_count * rate


def synthetic_views(key: Column, seed: int = DEFAULT_SEED) -> Column:
    """Generate a synthetic view count, uniform over ``VIEWS_RANGE``, as the feed provides none."""
    return _hash_to_range(key, f"views:{seed}", *VIEWS_RANGE).cast("int")


def synthetic_review_score(key: Column, seed: int = DEFAULT_SEED) -> Column:
    """Generate a synthetic score with one decimal place, uniform over ``REVIEWS_RANGE``."""
    low, high = REVIEWS_RANGE
    tenths = _hash_to_range(key, f"reviews:{seed}", low * 10, high * 10).cast(
        "decimal(3,0)"
    )
    return (tenths * F.lit("0.1").cast("decimal(1,1)")).cast("decimal(3,1)")


def _hash_to_range(key: Column, salt: str, low: int, high: int) -> Column:
    """Hash the key into ``[low, high]``; deterministic across retries, rebuilds and row order."""
    return (
        F.pmod(F.xxhash64(key.cast("bigint"), F.lit(salt)), F.lit(high - low + 1)) + low
    )


def surrogate_key(*parts: Column) -> Column:
    """Concatenate the parts with hyphens, treating nulls as empty strings."""
    return F.concat_ws(
        "-", *(F.coalesce(part.cast("string"), F.lit("")) for part in parts)
    )


def to_tenths(score: Column) -> Column:
    """Convert a one-decimal score to integer tenths, which sum exactly and faster than decimals."""
    return (score * 10).cast("int")


def round_down(value: Column, width: int) -> Column:
    """Round ``value`` down to a multiple of ``width``."""
    floored = F.floor(value).cast("bigint")
    return floored - F.pmod(floored, F.lit(width))
