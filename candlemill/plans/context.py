"""Shared job context: default dates and helpers for opening the target warehouse."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import SparkSession

from candlemill.session import new_scratch_path
from candlemill.sources.warehouse import Warehouse
from candlemill.tables import Table

# Job results never depend on the system clock, so calls that omit dates are reproducible.
# The CLI passes the current date and time explicitly.
DEFAULT_AS_OF = date(2025, 6, 30)
DEFAULT_RUN_TIME = datetime(2025, 7, 15)


def open_target(spark: SparkSession, target: str | None) -> Warehouse:
    """Open the target warehouse, defaulting to a new path in the shared scratch directory."""
    return Warehouse(spark, target or new_scratch_path(spark, "target"))


def open_seeded_target(
    spark: SparkSession, source: str, target: str | None, *tables: Table
) -> Warehouse:
    """Open the target warehouse and seed any missing ``tables`` from ``source``.

    Plain Parquet exports, and all tables in a dry run, are linked and read in place. Other tables
    are copied because the source's retention job does not track references from the target.
    """
    warehouse = open_target(spark, target)
    source_warehouse = Warehouse(spark, source)
    missing_tables = [
        table
        for table in tables
        if not warehouse.holds(table) and source_warehouse.holds(table)
    ]
    if missing_tables:
        with warehouse.release() as release:
            for table in missing_tables:
                is_export = all(
                    path.endswith(".parquet")
                    for path in source_warehouse.folders(table.name)
                )
                if is_export or not target:
                    release.link(table, source_warehouse)
                else:
                    release.replace(table, source_warehouse.read(table))
    return warehouse
