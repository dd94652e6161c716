"""Mixing sources to target weights on a low-discrepancy schedule. Built-in functions only.

Each source's documents are shuffled, anew for every pass over it, and cut into blocks of equally
many words. Slot ``i`` of the mix goes to the source in whose share of the unit interval the
``i``-th van der Corput point falls, and a source's ``n``-th slot gets its ``n``-th block. Any
stretch of the schedule therefore holds the sources in nearly their target proportions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlemill.llm.corpus import (
    WHITESPACE,
    NON_WHITESPACE,
    passthrough_columns,
    with_doc_key,
    settle,
    split_words,
)
from candlemill.operators.skew import salted_join

# A running total cuts each source into stretches, and only their totals meet in one window.
_MAX_RANGE_BUCKETS = 1 << 16
_DOCUMENTS_PER_BUCKET = 64
_SLOTS_PER_BUCKET = 256
_INTERVAL_CELLS = 1024


@dataclass(frozen=True)
class Mixture:
    """A planned mix. Sizes and positions count words.

    Attributes:
        documents: The input, as ``corpus.keyed`` tells documents apart.
        sizes: ``doc_key``, ``doc_id``, ``source``, ``source_key`` and ``size`` of each.
        sources: A row per source, with its ``source_size``, ``weight`` and ``target``.
        schedule: The mix, to be read by ``slot`` and ``position``: ``n_words`` words from
            ``first_word`` on of ``doc_id``, in pass ``epoch`` over its ``source``. Only a source's
            last block may be short, and slot numbers have gaps once sources run out.
    """

    documents: DataFrame
    sizes: DataFrame
    sources: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return every document's ``size``, its source's size and target, and the words taken."""
        taken = self.schedule.groupBy(F.col("doc_id").alias("doc_key")).agg(
            F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot")
        )
        targets = self.sources.select("source_key", "source_size", "target")
        rows = self.sizes.join(taken, "doc_key", "left")
        return (
            salted_join(rows, targets, ["source_key"], "left", "doc_id")
            .fillna(0, ["source_size", "target", "taken"])
            .select(
                "doc_id",
                "size",
                "source_size",
                "target",
                "taken",
                "source",
                "first_slot",
            )
        )

    def texts(self, shard_words: int = 4_000_000) -> DataFrame:
        """Return a row per use of a document, with its ``epoch`` and the ``slot`` where it starts.

        Rows come in the schedule's order, and each partition is one stretch of it. So every file
        written from them holds the sources in proportion, and can be trained on as it is. The one
        document at which a source reaches its target is cut after the last word taken.

        Args:
            shard_words: About how many words a partition holds at most. No document is split.
        """
        last_slot, total = (
            self.schedule.agg(F.max("slot"), F.sum("n_words")).fillna(0).first()
        )
        cores = self.schedule.sparkSession.sparkContext.defaultParallelism
        shards = max(-(-total // shard_words), cores)
        uses = self.schedule.groupBy(F.col("doc_id").alias("doc_key"), "epoch").agg(
            F.min("slot").alias("slot"),
            F.min_by("position", "slot").alias("position"),
            F.sum("n_words").alias("taken"),
        )
        uses = uses.join(self.sizes.select("doc_key", "size"), "doc_key")
        others = passthrough_columns(
            self.documents.columns, ("doc_key", "text", "epoch", "slot")
        )
        rows = self.documents.select("doc_key", "text", F.struct(*others).alias("row"))
        spaced_words = F.split("text", f"(?<={NON_WHITESPACE})(?={WHITESPACE})")
        cut = F.array_join(F.slice(spaced_words, 1, F.col("taken").cast("int")), "")
        shard = _int_divide(F.col("slot") * shards, last_slot + 1).cast("int")
        sharded = rows.join(uses, "doc_key").repartitionById(shards, shard)
        return sharded.sortWithinPartitions("slot", "position").select(
            "row.*",
            F.when(F.col("taken") < F.col("size"), cut)
            .otherwise(F.col("text"))
            .alias("text"),
            "epoch",
            "slot",
        )


def weights_by_name(weights: Mapping[str | None, float]) -> Column:
    """Weigh sources by name. One that is not named weighs 0, and so stays out of the mix."""
    weight = F.lit(0.0)
    for name, value in weights.items():
        weight = F.when(F.col("source").eqNullSafe(name), float(value)).otherwise(
            weight
        )
    return weight


def round_robin_weights(*weights: float) -> Column:
    """Give the sources, by code point and null last, the weights over and over."""
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    return F.lit([float(weight) for weight in weights])[turn % len(weights)]


def mix_sources(
    docs: DataFrame,
    weight: Column,
    total_share: float = 1.0,
    most_epochs: int = 1,
    block_words: int = 2048,
    seed: int = 0,
    keep: Sequence[str] = (),
) -> Mixture:
    """Plan a mix of ``total_share`` times the corpus's words, shared among its sources by weight.

    No target exceeds ``most_epochs`` times its source's size; the excess goes to the other sources
    by weight. Each source gives its target, rounded to a word. Null is a source like any other.
    Documents without words or without a key count for nothing and are never taken. The plan
    depends on the rows and the seed alone, not on their order or partitioning.

    Args:
        docs: ``doc_id``, ``text`` and ``source``.
        weight: An expression over a row per source, which has ``source`` and ``source_size``.
            Null and negative weights count as 0.
        keep: Further columns that ``Mixture.texts`` is to return.
    """
    if total_share < 0 or most_epochs < 1 or block_words < 1:
        raise ValueError(
            "total_share must not be negative, nor the other limits below 1."
        )
    documents = with_doc_key(docs, ("source", *keep))
    sizes = documents.select(
        "doc_key",
        "doc_id",
        "source",
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("null")).alias("source_key"),
        F.size(split_words("text")).cast("long").alias("size"),
    )
    sizes = settle(sizes, "sizes")
    named = sizes.filter(F.col("doc_key").isNotNull())
    sources = settle(
        _allocate_targets(named, weight, total_share, most_epochs, block_words),
        "sources",
    )
    pieces = _build_shuffled_blocks(named, sources, block_words, seed)
    schedule = pieces.join(_assign_slots(sources), ["source_key", "block"]).select(
        "slot", "position", "source", "doc_id", "epoch", "first_word", "n_words"
    )
    return Mixture(documents, sizes, sources, settle(schedule, "schedule"))


def _allocate_targets(
    sizes: DataFrame,
    weight: Column,
    total_share: float,
    most_epochs: int,
    block_words: int,
) -> DataFrame:
    """Share the words among the sources. The windows here hold one row per source."""
    sources = sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    sources = sources.withColumn("weight", weight.cast("double"))
    sources = sources.withColumn("weight", F.greatest("weight", F.lit(0.0)))
    cap = F.when(F.col("weight") > 0, F.col("source_size") * most_epochs).otherwise(0)

    # Suppose that all sources which fill up sooner are full, and the rest share what is left.
    # The words per unit of weight that are really reached are the most that any such guess gives.
    everything = Window.partitionBy()
    by_room = Window.orderBy(F.try_divide(cap, "weight"), "source_key")
    sooner = by_room.rowsBetween(Window.unboundedPreceding, -1)
    later = Window.orderBy(F.try_divide(cap, "weight").desc(), F.desc("source_key"))
    wanted = F.sum("source_size").over(everything) * total_share
    left = wanted - F.coalesce(F.sum(cap).over(sooner), F.lit(0))
    level = F.coalesce(F.max("guess").over(everything), F.lit(0.0))
    return (
        sources.withColumn("guess", F.try_divide(left, F.sum("weight").over(later)))
        .withColumn("target", F.least(cap.cast("double"), level * F.col("weight")))
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn(
            "blocks", _int_divide(F.col("quota") + block_words - 1, block_words)
        )
        .withColumn(
            "blocks_through", F.sum("blocks").over(Window.orderBy("source_key"))
        )
        .drop("guess")
    )


def _build_shuffled_blocks(
    sizes: DataFrame, sources: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Lay each source's passes end to end up to its quota; a row per document and block."""
    epochs = _int_divide(
        F.col("quota") + F.col("source_size") - 1, F.col("source_size")
    )
    stretches = F.least(
        F.ceil(F.col("documents") / _DOCUMENTS_PER_BUCKET), F.lit(_MAX_RANGE_BUCKETS)
    )
    plans = sources.filter(F.col("quota") > 0).select(
        "source_key",
        "quota",
        epochs.cast("int").alias("epochs"),
        stretches.alias("stretches"),
    )
    uses = (
        salted_join(
            sizes.filter(F.col("size") > 0), plans, ["source_key"], row_id="doc_id"
        )
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("epochs") - 1)))
        .withColumn("draw", F.xxhash64(F.lit(seed), "epoch", "doc_id"))
        .withColumn(
            "stretch", F.col("epoch") * F.col("stretches") + F.pmod("draw", "stretches")
        )
    )
    laid = _with_prefix_sum(uses, F.col("size"), ["draw", "doc_id"], "start")

    start = F.col("start")
    end = F.least(start + F.col("size"), "quota")
    touched = F.sequence(
        _int_divide(start, block_words), _int_divide(end - 1, block_words)
    )
    block_start = F.col("block") * block_words
    piece_start = F.greatest(start, block_start)
    return (
        laid.filter(start < F.col("quota"))
        .withColumn("block", F.explode(touched))
        .withColumn("position", piece_start - block_start)
        .withColumn("first_word", piece_start - start)
        .withColumn("n_words", F.least(end, block_start + block_words) - piece_start)
    )


def _assign_slots(sources: DataFrame) -> DataFrame:
    """Give each ``slot`` a source, and its rank among that source's slots as ``block``.

    The first 2^m points are evenly spaced. With at least as many of them as there are blocks, every
    source is sure to get a slot for each of its blocks.
    """
    blocks = sources.agg(F.sum("blocks")).first()[0] or 0
    bits = max(blocks - 1, 1).bit_length()
    mirrored = F.conv(F.reverse(F.lpad(F.bin("slot"), bits, "0")), 2, 10).cast(
        "decimal(19,0)"
    )
    cell_width = blocks // _INTERVAL_CELLS + 1
    points = (
        sources.sparkSession.range(1 << bits)
        .toDF("slot")
        .withColumn("point", _int_divide(mirrored * blocks, 1 << bits))
        .withColumn("cell", _int_divide(F.col("point"), cell_width))
    )
    lower = F.col("blocks_through") - F.col("blocks")
    upper = F.col("blocks_through") - 1
    cells = F.sequence(_int_divide(lower, cell_width), _int_divide(upper, cell_width))
    intervals = sources.filter(F.col("blocks") > 0).select(
        "source_key", "blocks", "blocks_through", F.explode(cells).alias("cell")
    )
    stretch_width = max(_SLOTS_PER_BUCKET, (1 << bits) // _MAX_RANGE_BUCKETS)
    slots = (
        points.join(intervals, "cell")
        .filter(F.col("point").between(lower, upper))
        .select(
            "source_key",
            "slot",
            _int_divide(F.col("slot"), stretch_width).alias("stretch"),
        )
    )
    return _with_prefix_sum(slots, F.lit(1), ["slot"], "block").drop("stretch")


def _with_prefix_sum(
    rows: DataFrame, amount: Column, order: Sequence[str], name: str
) -> DataFrame:
    """Add the sum of ``amount`` over a source's earlier rows, by ``stretch`` and then ``order``."""
    stretch = ["source_key", "stretch"]
    through = F.sum("total").over(Window.partitionBy("source_key").orderBy("stretch"))
    shifts = rows.groupBy(*stretch).agg(F.sum(amount).alias("total"))
    shifts = shifts.select(*stretch, (through - F.col("total")).alias("shift"))
    within = F.sum(amount).over(Window.partitionBy(*stretch).orderBy(*order))
    shifted = rows.join(shifts, stretch).withColumn(
        name, F.col("shift") + within - amount
    )
    return shifted.drop("shift")


def _int_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
