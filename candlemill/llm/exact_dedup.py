"""Exact deduplication of an append-only table using stateful streaming.

The keyed state is stored in RocksDB and never expires. For each digest it holds the id of the first
document seen and a locator (file and row) for its content. No text is stored in the state. When a
later row matches a digest, both texts are fetched by locator and compared in full, so hash
collisions never merge different texts. Duplicates are counted before the shuffle and the comparison
uses a salted join, so very large duplicate groups do not cause skew.

Every row is recorded in a ledger exactly once; ``decisions`` derives the result from that ledger.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlemill.llm.corpus import null_to_empty, session_settings, settle, sparse_join
from candlemill.operators.skew import salted_join
from candlemill.session import new_scratch_path
from candlemill.sources.warehouse import Transaction, Warehouse
from candlemill.streaming.runner import publish_batches
from candlemill.tables import Table

_LOCATOR_TYPE = "struct<file:string,row:bigint>"
# ``holder`` locates the first row with the digest. ``other_text`` is null unless the bytes differ.
LEDGER = Table(
    "dedup_ledger",
    {
        "doc_id": "bigint",
        "locator": _LOCATOR_TYPE,
        "digest": "string",
        "holder": _LOCATOR_TYPE,
        "holder_id": "bigint",
        "other_text": "string",
    },
)

_TEXT_SCHEMA = "doc_id bigint, text string"
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.maxMemoryUsageMB": "256",
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
}


def _identity(text: Column) -> Column:
    return text


def _sha256(text: Column) -> Column:
    return F.sha2(text, 256)


@dataclass(frozen=True)
class Deduplicator:
    """Deduplicates an append-only Parquet table: files may be added but never modified.

    Attributes:
        table: A Parquet file or directory with ``doc_id`` and ``text``; null text counts as empty.
        target: The directory for the state and the ledger. Must be accessible to every executor.
        normalise: The normalisation applied to texts before they are hashed and compared.
        digest: Hashes a normalised text to the string used as the state key.
    """

    spark: SparkSession
    table: str
    target: str
    normalise: Callable[[Column], Column] = _identity
    digest: Callable[[Column], Column] = _sha256

    def start(
        self, files_per_batch: int = 10_000, interval: str | None = None
    ) -> StreamingQuery:
        """Process all new files and stop, or keep running if a trigger ``interval`` is given."""
        reader = self.spark.readStream.schema(_TEXT_SCHEMA).options(
            recursiveFileLookup=True,
            maxFileAge="36500d",
            maxFilesPerTrigger=files_per_batch,
        )
        # The streaming file source accepts a single file only if its path is a glob pattern.
        parent, slash, name = self.table.rstrip("/").rpartition("/")
        rows = self._located(reader.parquet(f"{parent}{slash}{{{name}}}"))
        batch_time = F.unix_micros(F.current_timestamp()).alias("batch")
        hashed_rows = rows.select(
            self.digest(F.col("text")).alias("digest"),
            "locator.file",
            F.struct(batch_time, "doc_id", "locator").alias("arrival"),
        )
        # The second grouping set lists the input files of each micro-batch.
        updates = hashed_rows.groupingSets(
            [["digest"], ["file"]], "digest", "file"
        ).agg(F.min("arrival").alias("first"), F.count("*").alias("copies"))
        # One-off runs unload their state stores so that none stay open on the executors.
        unload_settings = {
            f"{_STATE_STORE_PREFIX}.unloadOnCommit": str(interval is None).lower()
        }
        with session_settings(self.spark, _STATE_SETTINGS | unload_settings):
            return publish_batches(
                updates, self.target, "exact_dedup", self._record, "update", interval
            )

    def decisions(self, keep_largest_id: bool = False) -> DataFrame:
        """Return the keep or drop decision for every row processed so far.

        Exactly one row is kept per distinct text: the one with the smallest id, or the largest if
        ``keep_largest_id`` is set. A row with a null id is kept only if all ids in its group are
        null. Fully identical rows are treated like any other duplicates.

        Returns:
            ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``locator``.
        """
        ledger = Warehouse(self.spark, self.target).read_or_empty(LEDGER)
        rows = ledger.select(
            "doc_id",
            "digest",
            "locator",
            F.struct("holder", "other_text").alias("group"),
        )
        precedence = F.col("doc_id") if keep_largest_id else F.bitwise_not("doc_id")
        groups = rows.groupBy("group").agg(
            F.max(F.struct(precedence.alias("precedence"), "doc_id", "locator")).alias(
                "keeper"
            ),
            F.count("*").alias("group_size"),
        )
        return salted_join(rows, groups, ["group"], row_id="locator").select(
            "doc_id",
            F.col("keeper.doc_id").alias("keep_id"),
            "group_size",
            (F.col("locator") == F.col("keeper.locator")).alias("kept"),
            "digest",
            "locator",
        )

    def survivors(self, keep_largest_id: bool = False) -> DataFrame:
        """Return the table with all its columns, excluding the rows that ``decisions`` drops."""
        dropped = (
            self.decisions(keep_largest_id)
            .filter(~F.col("kept"))
            .select("locator", "kept")
        )
        table = self.spark.read.option("recursiveFileLookup", True).parquet(self.table)
        rows = table.select(F.struct("*").alias("row"), _locator(table))
        flagged = sparse_join(rows, settle(dropped, "dropped"), ["locator"], "left")
        return flagged.filter(F.col("kept").isNull()).select("row.*")

    def _record(self, transaction: Transaction, updates: DataFrame) -> None:
        """Verify a micro-batch's digest matches by text and append all its rows to the ledger."""
        updates = settle(updates, "digests")
        batch_time_by_file = dict(
            updates.select("file", "first.batch").dropna().collect()
        )
        for batch_time in set(batch_time_by_file.values()):
            if batch_time <= (transaction.warehouse.mark("last_batch_time") or 0):
                raise RuntimeError(
                    "The clock went back, so later rows would displace holders."
                )
            transaction.marks["last_batch_time"] = batch_time
        first_seen = updates.filter(F.col("file").isNull()).select(
            "first.*", "digest", "copies"
        )
        is_new = F.col("locator.file").isin(list(batch_time_by_file))

        reader = updates.sparkSession.read.schema(_TEXT_SCHEMA).option(
            "recursiveFileLookup", True
        )
        source = self._located(reader.parquet(self.table))
        matches = (
            source.filter(is_new)
            .select("locator")
            .join(first_seen, "locator", "left_anti")
        )
        matched_originals = first_seen.filter(F.col("copies") > 1).select(
            "locator", F.col("digest").alias("holds")
        )
        locators = settle(
            matched_originals.unionByName(matches, allowMissingColumns=True), "locators"
        )
        # Safe to collect: like Spark's own file listing, this has at most one row per file.
        paths = [
            row.file for row in locators.select("locator.file").distinct().collect()
        ]
        texts = sparse_join(
            source.filter(F.col("locator.file").isin(paths)), locators, ["locator"]
        )
        texts = settle(texts, "contents")

        originals = texts.filter(F.col("holds").isNotNull()).selectExpr(
            "holds AS digest",
            "locator AS holder",
            "doc_id AS holder_id",
            "text AS original",
        )
        matches = texts.filter(F.col("holds").isNull())
        matches = matches.withColumn("digest", self.digest(F.col("text")))
        verified = salted_join(
            matches, originals, ["digest"], "left", "locator"
        ).withColumns(
            {
                "holder": F.coalesce(
                    "holder", F.raise_error("A file of the table has changed.")
                ),
                "other_text": F.when(F.col("text") != F.col("original"), F.col("text")),
            }
        )
        new_originals = first_seen.filter(is_new).selectExpr(
            "*", "locator AS holder", "doc_id AS holder_id"
        )
        transaction.append(
            LEDGER, verified.unionByName(new_originals, allowMissingColumns=True)
        )

    def _located(self, df: DataFrame) -> DataFrame:
        text = self.normalise(null_to_empty("text"))
        return df.select("doc_id", text.alias("text"), _locator(df))


def deduplicate(
    spark: SparkSession, table: str, normalise: Callable[[Column], Column] = _identity
) -> Deduplicator:
    """Deduplicate a table in a one-off run, with fresh state in the shared scratch directory."""
    deduplicator = Deduplicator(
        spark, table, new_scratch_path(spark, "exact-dedup"), normalise
    )
    deduplicator.start().awaitTermination()
    return deduplicator


def _locator(df: DataFrame) -> Column:
    metadata = df.metadataColumn("_metadata")
    fields = metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    return F.struct(*fields).alias("locator")
