"""Replay historical data through a streaming job to backfill its tables and state.

The job can then resume from the same checkpoint and process new files in the same landing folders.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from functools import partial
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlemill.session import run_concurrently, materialize
from candlemill.sources.folders import Folder
from candlemill.sources.warehouse import Warehouse
from candlemill.streaming.runner import read_landing_stream
from candlemill.tables import Table


def get_landing_dir(spark: SparkSession, target: str, table: Table) -> str:
    """Return the folder that a target's streams watch for new files of ``table``."""
    return Folder(spark, target).create(f"landing/{table.name}")


def backfill(
    spark: SparkSession,
    source: str,
    target: str,
    arrival: Mapping[Table, str],
    start_query: Callable[..., StreamingQuery],
    batches: int,
) -> Warehouse:
    """Land source tables in consecutive periods, run the job on each, and return the target.

    The job stops and restarts between periods. Rerunning an interrupted or completed backfill
    lands only the rows that have not landed yet, including any added to the source since.

    Args:
        arrival: Maps each table to stream to the date or timestamp column that orders its rows,
            nulls last.
        start_query: Starts the job, given one stream per table.
        batches: Target number of periods, of roughly equal size.
    """
    source_warehouse = Warehouse(spark, source)
    root = Folder(spark, target)
    staging_tasks = [
        partial(
            _stage_pending_periods,
            root,
            table,
            source_warehouse.read(table),
            column,
            batches,
        )
        for table, column in arrival.items()
    ]
    pending_periods = run_concurrently(spark, *staging_tasks)
    streams = [
        read_landing_stream(spark, get_landing_dir(spark, target, table), table)
        for table in arrival
    ]

    for period_paths in list(zip_longest(*pending_periods)) or [()]:
        for path in filter(None, period_paths):
            _, table_name, run_dir, period_dir = path.split("/")
            root.rename(
                path, f"landing/{table_name}/{run_dir}-{period_dir.replace('=', '-')}"
            )
        start_query(*streams).awaitTermination()
    return Warehouse(spark, target)


def _stage_pending_periods(
    root: Folder, table: Table, rows: DataFrame, column: str, batches: int
) -> list[str]:
    """Stage rows not yet staged or landed, partitioned by period, and return all pending folders."""
    staging_dir = f"_waiting/{table.name}"
    period_glob = f"{staging_dir}/cut-*/period=*"
    existing_paths = root.matching(period_glob) + root.matching(
        f"landing/{table.name}/[!_.]*"
    )
    if existing_paths:
        reader = rows.sparkSession.read.schema(table.ddl).option(
            "recursiveFileLookup", True
        )
        rows = materialize(
            rows.exceptAll(reader.parquet(*map(root.path, existing_paths))), "unlanded"
        )
    if not (existing_paths and rows.isEmpty()):
        day = F.unix_date(F.col(column).cast("date"))
        probabilities = [index / batches for index in range(1, batches)]
        cutoffs = probabilities and rows.select(day.alias("day")).approxQuantile(
            "day", probabilities, 0.01
        )
        period = sum(
            (F.when(day <= cutoff, 0).otherwise(1) for cutoff in cutoffs), F.lit(0)
        )
        temp_dir = f"{staging_dir}/draft-{uuid.uuid4().hex}"
        with_period = rows.withColumn("period", F.format_string("%05d", period))
        with_period.write.partitionBy("period").parquet(root.path(temp_dir))
        root.rename(
            temp_dir,
            f"{staging_dir}/cut-{len(root.matching(f'{staging_dir}/cut-*')):05d}",
        )
    return root.matching(period_glob)
