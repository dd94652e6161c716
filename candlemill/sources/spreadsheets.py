"""Read and write UTF-8 CSV files for spreadsheets, using display labels as column headers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill.sources.delimited import LOSSLESS_CSV_OPTIONS
from candlemill.tables import to_ddl

# With any other line separator, the CSV codec would rewrite line breaks inside quoted fields.
_CSV_OPTIONS = {**LOSSLESS_CSV_OPTIONS, "header": "true", "lineSep": "\n"}


def write_labelled_csv(df: DataFrame, path: str, labels: Mapping[str, str]) -> None:
    """Write the columns in ``labels`` to a new folder. Nulls and empty strings are written alike."""
    labelled = df.select([F.col(name).alias(label) for name, label in labels.items()])
    labelled.write.options(**_CSV_OPTIONS).csv(path, emptyValue="")


def read_labelled_csv(
    spark: SparkSession, path: str, labels: Mapping[str, str]
) -> DataFrame:
    """Read labelled CSV files as strings and restore the column names. Empty fields become null."""
    schema = to_ddl(dict.fromkeys(labels.values(), "string"))
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    return reader.csv(path, schema=schema).toDF(*labels)
