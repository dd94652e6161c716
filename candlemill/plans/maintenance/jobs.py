"""Jobs that modify stored tables.

Change requests are read from the source and applied to the target table, which is seeded from the
source if it does not exist yet. Each job commits its output and quarantine tables atomically.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlemill import tables
from candlemill.operators import (
    asof,
    cleaning,
    master_list,
    price_changes,
    reports,
    series,
)
from candlemill.operators.edits import next_id
from candlemill.operators.incremental import first_changed_days
from candlemill.plans import stages
from candlemill.plans.context import DEFAULT_RUN_TIME, open_seeded_target, open_target
from candlemill.session import run_concurrently, materialize
from candlemill.sources.warehouse import MergeResult, Transaction, Warehouse, read_table
from candlemill.tables import (
    BAR_KEY,
    DAILY_PRICES,
    DERIVED_PRICE_FIELDS,
    HANDLED_CORRECTIONS,
    HANDLED_STOCK_CHANGES,
    MARKET_OVERVIEW,
    OHLCV,
    PENDING_REPAIRS,
    PRICE_ARCHIVE,
    PRICE_CORRECTIONS,
    RAW_PRICES,
    REJECTED_CORRECTIONS,
    REJECTED_STOCK_CHANGES,
    REJECTED_BARS,
    STOCK_CHANGES,
    STOCK_FACT_TABLES,
    STOCKS,
    Table,
)

MAX_STOCK_ID_KEY = "highest_stock_id"


def insert_stocks(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Insert the requested stocks with new ids and defaults; return all stocks sorted by symbol."""
    changes = read_table(spark, source, STOCK_CHANGES)
    warehouse = open_target(spark, target)
    with warehouse.release() as txn:
        if not warehouse.holds(STOCKS):
            txn.replace(STOCKS, read_table(spark, source, STOCKS))
        stocks = txn.read(STOCKS)
        max_id = _get_max_stock_id(txn, Warehouse(spark, source))
        inserted, rejected = master_list.insert_stocks(
            stocks, changes, max_id, run_time
        )
        run_concurrently(
            spark,
            lambda: txn.append(STOCKS, inserted),
            lambda: txn.append(REJECTED_STOCK_CHANGES, rejected),
        )
    return reports.list_stocks(warehouse.read(STOCKS))


def update_stocks(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Apply the requested updates, timestamp the updated rows and return the stocks table."""
    changes = read_table(spark, source, STOCK_CHANGES)
    warehouse = open_seeded_target(spark, source, target, STOCKS)
    updated, rejected = master_list.update_stocks(
        warehouse.read(STOCKS), changes, run_time
    )
    with warehouse.release() as txn:
        run_concurrently(
            spark,
            lambda: txn.replace(STOCKS, updated),
            lambda: txn.append(REJECTED_STOCK_CHANGES, rejected),
        )
    return warehouse.read(STOCKS)


def delete_stocks_cascade(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Delete the requested stocks, cascading to their prices, indicators and company overviews.

    Returns the row counts per table and stock before and after the delete.
    """
    affected_tables = (STOCKS, *STOCK_FACT_TABLES)
    changes = read_table(spark, source, STOCK_CHANGES)
    warehouse = open_seeded_target(spark, source, target, *affected_tables)
    before = {table: warehouse.read(table) for table in affected_tables}
    to_delete = materialize(
        master_list.stocks_to_delete(before[STOCKS], changes), "deleted-stocks"
    )
    remaining = {
        table: series.exclude_stocks(df, to_delete, row_id=table.id_column)
        for table, df in before.items()
    }
    with warehouse.release() as txn:
        txn.marks[MAX_STOCK_ID_KEY] = _get_max_stock_id(txn, Warehouse(spark, source))
        run_concurrently(
            spark, *(partial(txn.replace, *item) for item in remaining.items())
        )

    tagged_dfs = [
        df.select(F.lit(table.name), "stock_id", F.lit(is_old))
        for table in affected_tables
        for df, is_old in ((before[table], True), (warehouse.read(table), False))
    ]
    return (
        reduce(DataFrame.union, tagged_dfs)
        .toDF("table_name", "stock_id", "is_old")
        .groupBy("table_name", "stock_id")
        .agg(
            F.count_if("is_old").alias("rows_before"),
            F.count_if(~F.col("is_old")).alias("rows_after"),
        )
    )


def replay_stock_changes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Apply the change feed's inserts, updates and cascading deletes in time order, exactly once.

    Returns the final stocks with their fact table row counts, flagging those inserted by this run.
    """
    warehouse = open_seeded_target(
        spark, source, target, STOCKS, *STOCK_FACT_TABLES, HANDLED_STOCK_CHANGES
    )
    handled = warehouse.read_or_empty(HANDLED_STOCK_CHANGES)
    changes = read_table(spark, source, STOCK_CHANGES).join(
        handled, "change_id", "left_anti"
    )
    with warehouse.release() as txn:
        max_id = _get_max_stock_id(txn, Warehouse(spark, source))
        txn.marks[MAX_STOCK_ID_KEY] = max_id
        replay = master_list.replay_changes(
            warehouse.read(STOCKS), changes, max_id, run_time
        )
        deleted = materialize(replay.deleted, "deleted-stocks")

        def cascade_delete(table: Table) -> None:
            df = warehouse.read(table)
            txn.replace(
                table, series.exclude_stocks(df, deleted, row_id=table.id_column)
            )

        run_concurrently(
            spark,
            lambda: txn.replace(STOCKS, replay.stocks),
            lambda: txn.append(REJECTED_STOCK_CHANGES, replay.refused),
            lambda: txn.append(HANDLED_STOCK_CHANGES, changes),
            *(
                partial(cascade_delete, table)
                for table in ([] if deleted.isEmpty() else STOCK_FACT_TABLES)
            ),
        )

    stocks = warehouse.read(STOCKS).withColumn("is_new", F.col("stock_id") > max_id)
    for table, name in zip(
        STOCK_FACT_TABLES, ("price_rows", "indicator_rows", "overview_rows")
    ):
        counts = warehouse.read(table).groupBy("stock_id").agg(F.count("*").alias(name))
        stocks = stocks.join(counts, "stock_id", "left").fillna({name: 0})
    return stocks


def apply_price_corrections(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Apply corrections in request order, and return all bars with this run's correction count.

    The job is idempotent: each request is processed only once. Stocks with a changed close are
    queued for ``repair_indicators``.
    """
    seed_tables = (DAILY_PRICES, HANDLED_CORRECTIONS, PENDING_REPAIRS)
    warehouse = open_seeded_target(spark, source, target, *seed_tables)
    handled = warehouse.read_or_empty(HANDLED_CORRECTIONS)
    pending = read_table(spark, source, PRICE_CORRECTIONS).join(
        handled, "correction_id", "anti"
    )
    prices = warehouse.read_around(DAILY_PRICES, pending)
    corrected, rejected = price_changes.apply_corrections(prices, pending, run_time)
    with warehouse.release() as txn:
        merge_result, *_ = run_concurrently(
            spark,
            lambda: txn.merge(
                DAILY_PRICES, corrected.drop("stored_close"), ["price_id"]
            ),
            lambda: txn.append(REJECTED_CORRECTIONS, rejected),
            lambda: txn.append(
                HANDLED_CORRECTIONS, pending.select("correction_id").distinct()
            ),
            lambda: txn.append(PENDING_REPAIRS, first_changed_days(corrected)),
        )
    all_bars = _with_merge_column(merge_result, "corrections_applied", 0)
    return all_bars.select(
        "price_id", *BAR_KEY, *OHLCV, "corrections_applied", "updated_at"
    )


def upsert_daily_prices(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Upsert the raw bars into the stored prices, and return all bars with their merge outcome.

    Unlike a full reload, this preserves history that predates the extracted bars.
    """
    raw = read_table(spark, source, RAW_PRICES)
    warehouse = open_seeded_target(spark, source, target, STOCKS, DAILY_PRICES)
    stocks = warehouse.read(STOCKS)
    valid = cleaning.valid_bars(raw)
    first_id = next_id(warehouse.read(DAILY_PRICES), "price_id")
    existing = warehouse.read_around(DAILY_PRICES, valid)
    upserts = price_changes.compute_bar_upserts(
        existing, stocks, valid, first_id, run_time
    )
    rejected = cleaning.filter_invalid_bars(raw, stocks=stocks)
    with warehouse.release() as txn:
        merge_result, _ = run_concurrently(
            spark,
            lambda: txn.merge(DAILY_PRICES, upserts, ["price_id"]),
            lambda: txn.append(REJECTED_BARS, rejected),
        )
    all_bars = _with_merge_column(merge_result, "outcome", "UNCHANGED")
    return all_bars.drop(*DERIVED_PRICE_FIELDS)


def refresh_price_fields(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Recompute the stored returns and price changes, which corrections and upserts leave stale.

    A value that overflows its column is set to null; ``rejected_price_fields`` keeps the original.
    """
    warehouse = open_seeded_target(spark, source, target, DAILY_PRICES)
    with warehouse.release() as txn:
        stages.refresh_price_fields(txn, warehouse.read(DAILY_PRICES))
    return warehouse.read(DAILY_PRICES)


def refresh_market_overview(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Populate the 52-week range and 50 and 200-bar moving averages of every company snapshot."""
    warehouse = open_seeded_target(spark, source, target, MARKET_OVERVIEW, DAILY_PRICES)
    overview = warehouse.read(MARKET_OVERVIEW)
    prices = warehouse.read(DAILY_PRICES)
    with warehouse.release() as txn:
        txn.replace(MARKET_OVERVIEW, asof.refresh_overview(overview, prices, run_time))
    return warehouse.read(MARKET_OVERVIEW).select(
        "overview_id", "stock_id", "overview_date", *asof.OVERVIEW_FIGURES, "updated_at"
    )


def archive_sorted_prices(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Archive prices partitioned by year and sorted by stock and date; return yearly totals."""
    year = F.year("price_date")
    # Range partitioning gives evenly sized files with few stocks each, however large a year is.
    partitioned = read_table(spark, source, DAILY_PRICES).repartitionByRange(
        year, *BAR_KEY
    )
    with open_target(spark, target).release() as txn:
        archive = txn.replace(PRICE_ARCHIVE, partitioned).read()
    stock_count = F.count_distinct("stock_id").alias("stock_count")
    totals = reports.compute_control_totals(
        archive, year.alias("price_year"), stock_count
    )
    return totals.select(
        "price_year",
        "bar_count",
        "stock_count",
        "first_date",
        "last_date",
        "close_total",
        "volume_total",
    )


def compact_tables(
    spark: SparkSession, source: str, *, most_folders: int = 8
) -> DataFrame:
    """Compact, in place, the monthly partitions and small tables fragmented by repeated appends.

    Returns each table's folder count before and after compaction.
    """
    warehouse = Warehouse(spark, source)
    all_tables = [value for value in vars(tables).values() if isinstance(value, Table)]
    before = {
        t: len(warehouse.folders(t.name)) for t in all_tables if warehouse.holds(t)
    }
    with warehouse.release() as txn:
        for table in before:
            txn.compact(table, most_folders)
    rows = [
        (t.name, count, len(warehouse.folders(t.name))) for t, count in before.items()
    ]
    return spark.createDataFrame(
        rows, "table_name string, folders_before int, folders_after int"
    )


def _get_max_stock_id(txn: Transaction, source: Warehouse) -> int:
    """Return the highest stock id ever assigned or still referenced by a fact table."""
    warehouses = (txn.warehouse, source)
    id_dfs = [txn.read(STOCKS).select("stock_id")]
    for table in STOCK_FACT_TABLES:
        warehouse = txn.warehouse if txn.warehouse.holds(table) else source
        id_dfs.append(warehouse.read_or_empty(table).select("stock_id"))
    current_max = next_id(reduce(DataFrame.union, id_dfs), "stock_id") - 1
    return max(current_max, *(w.mark(MAX_STOCK_ID_KEY) or 0 for w in warehouses))


def _with_merge_column(
    merge_result: MergeResult, column: str, default: object
) -> DataFrame:
    """Return the full merged table, filling ``column`` with ``default`` for unchanged rows."""
    unchanged = merge_result.unchanged.read().withColumn(column, F.lit(default))
    return unchanged.unionByName(merge_result.changed.read())
