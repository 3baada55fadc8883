"""Strict parsing of JSON objects stored in a string column."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_JSON_OBJECT_START_PATTERN = r'\A[ \t\r\n]*\{[ \t\r\n]*"'

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}

# Randomly generated at import time, so it cannot appear in previously written input.
_SENTINEL = uuid4().hex

# Matches a digit before a decimal point or exponent. Anchored to avoid retrying at each position.
_MAYBE_FLOAT_PATTERN = r"\A(?>\D*)(?:(?>\d+)(?![.eE][-+\d])(?>\D*))*+\d"
# From the previous match, captures the text up to the next unquoted float, then the float itself.
_NEXT_FLOAT_PATTERN = (
    r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?=\s*+[,\]}])"
)
_WRAPPED = f'$1"<{_SENTINEL}$2>{_SENTINEL}"'
_WRAPPING = f'"?<{_SENTINEL}|>{_SENTINEL}"?'


def with_json_object(
    df: DataFrame, output_col: str, text: Column, keys: Sequence[str] | None = None
) -> DataFrame:
    """Parse ``text`` into ``output_col``; null unless it is exactly one non-empty JSON object.

    The result is a struct with a string field for each of ``keys``. JSON strings are unescaped,
    and other values become compact JSON with their original number formatting. Without ``keys``
    the result is a map that shows which keys are present and which of them are null.

    By itself ``from_json`` ignores trailing content and returns partial results for malformed
    input. Parsing the text inside an envelope, followed by a sentinel it cannot forge, detects
    both without an extra pass. ``from_json`` also reformats floats as doubles, so in the few
    records that contain them, floats are wrapped in sentinel-delimited strings.

    The result is produced by a generator because Spark inlines an ordinary expression into every
    filter that references it, which would parse each record several times.
    """
    sentinel_key = keys[0] if keys else "seal"
    wrapped_sentinel = f"{_SENTINEL} wrapped"

    def build_envelope(payload: Column, sentinel: str) -> Column:
        return F.concat(
            F.lit('{"items":['),
            payload,
            F.lit(f',{{"{sentinel_key}":"{sentinel}"}}]}}'),
        )

    envelope = build_envelope(text, _SENTINEL)
    sql_type = "map<string, string>"
    if keys:
        float_envelope = build_envelope(
            F.regexp_replace(text, _NEXT_FLOAT_PATTERN, _WRAPPED), wrapped_sentinel
        )
        envelope = F.when(text.rlike(_MAYBE_FLOAT_PATTERN), float_envelope).otherwise(
            envelope
        )
        sql_type = f"struct<{', '.join(f'`{key}`: string' for key in keys)}>"
    parsed_envelope = F.from_json(
        F.when(
            text.startswith('{"') | text.rlike(_JSON_OBJECT_START_PATTERN), envelope
        ),
        f"items array<{sql_type}>, broken string",
        _STRICT_JSON_OPTIONS,
    )

    def extract_payload(parsed: Column) -> Column:
        payload = F.get(parsed["items"], 0)
        sentinel = F.when(
            parsed["broken"].isNull(), F.get(parsed["items"], 1)[sentinel_key]
        )
        result = F.when(sentinel == _SENTINEL, payload)
        values = [
            F.regexp_replace(payload[key], _WRAPPING, "").alias(key)
            for key in keys or ()
        ]
        return (
            result.when(sentinel == wrapped_sentinel, F.struct(*values))
            if keys
            else result
        )

    return df.withColumn(
        output_col, F.explode(F.transform(F.array(parsed_envelope), extract_payload))
    )


def rebalance_scan(df: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores if it would leave at least half of them idle.

    Parsing costs far more than reading, and row groups and compressed text files are not
    splittable. A scan with at least one file per core, as any large scan has, is left unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= num_cores:
        return df
    nonempty_partition_count = df.select(F.spark_partition_id().alias("task")).agg(
        F.size(F.collect_set("task"))
    )
    return (
        df.repartition(num_cores)
        if 2 * nonempty_partition_count.first()[0] <= num_cores
        else df
    )
