"""Build the data dictionary from the catalog metadata of each published model."""

from collections import defaultdict
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedmart.operators.reshaping import literal_rows, union_by_name
from feedmart.plans.marts.publishing import MARTS
from feedmart.plans.quality.suite import get_all_checks
from feedmart.schemas import RAW, STAGING_VIEW
from feedmart.sources.warehouse import Warehouse

# Maps each model's name in the data dictionary to its name in the catalog.
MODELS = {
    "raw": RAW.name,
    STAGING_VIEW: STAGING_VIEW,
    **{mart.name: mart.name for mart in MARTS},
}

_DICTIONARY_COLUMNS = (
    "model",
    "column_name",
    "column_no",
    "data_type",
    "materialized",
    "checks",
    "model_description",
    "column_description",
)


def data_dictionary(warehouse: Warehouse) -> DataFrame:
    """Return one row per model column, with its type, description and data quality checks."""
    catalog = warehouse.spark.catalog
    checks = defaultdict(list)
    entries = []
    row_counts = []
    for check in get_all_checks(date.today()):
        checks[check.model, check.column].append(check.name)
    for model, name in MODELS.items():
        full_name = warehouse.full_name(name)
        table = catalog.getTable(full_name)
        kind = "view" if table.tableType == "VIEW" else "table"
        for ordinal, column in enumerate(catalog.listColumns(full_name), 1):
            check_names = ",".join(sorted(checks[model, column.name])) or None
            descriptions = table.description, column.description
            entries.append(
                (
                    model,
                    column.name,
                    ordinal,
                    column.dataType,
                    kind,
                    check_names,
                    *descriptions,
                )
            )
        df = warehouse.spark.table(full_name)
        row_counts.append(
            df.agg(F.lit(model).alias("model"), F.count("*").alias("model_rows"))
        )
    return (
        literal_rows(warehouse.spark, _DICTIONARY_COLUMNS, entries)
        .withColumn("column_no", F.col("column_no").cast("int"))
        .join(union_by_name(row_counts), "model")
        .select(*_DICTIONARY_COLUMNS[:5], "model_rows", *_DICTIONARY_COLUMNS[5:])
    )
