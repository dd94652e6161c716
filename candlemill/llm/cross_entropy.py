"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

A target trigram model is trained on the target documents and a background model on all documents.
Both use the same vocabulary, order and smoothing, and the background counts are scaled to the
target size instead of being sampled. Each order is smoothed with the next lower order:

    P(w | u v) = (count(u v w) + prior * P(w | v)) / (count(u v) + prior).

Scoring is leave-one-out: a document's own bigrams and trigrams are excluded from both models so
that they do not bias its score. N-grams stay partitioned by their last two words, and each bucket
is joined to the unigram counts of its words, so all lookups for a token are local to one bucket.
Words and n-grams are identified by 64-bit hashes but shuffled as ids, which are more compact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.arrays import (
    find_sorted,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
    hash_to_buckets,
    to_lists,
)
from candlemill.llm.corpus import (
    with_doc_key,
    select_keyed_documents,
    settle,
    temporary_checkpoint,
)
from candlemill.llm.counting import ENTRIES_PER_BUCKET, KeyCounts, lookup_counts
from candlemill.llm.packets import (
    PACKET_SCHEMA,
    Batches,
    to_bucketed_packets,
    partition_by_bucket,
    pack,
    iter_packet_rows,
    unpack,
)
from candlemill.llm.text import iter_blocks
from candlemill.llm.vocabulary import (
    ANY,
    END,
    FIRST_WORD,
    START,
    EncodedCorpus,
    encode_corpus,
)

# Losses are summed as fixed-point integers so that the result is independent of summation order.
_UNITS_PER_BIT = 1 << 24
_LOSS_SCHEMA = "doc_id long, n_tokens long, target_loss double, background_loss double"
_COUNT_SCHEMA = f"{PACKET_SCHEMA}, totals array<long>"


def cross_entropy_difference(
    docs: DataFrame, vocabulary_size: int | None = None, prior: float = 500.0
) -> DataFrame:
    """Score each document by its cross-entropy difference between the target and background models.

    Tokens are the words with A to Z lower-cased, plus an end token. A null or empty text has only
    the end token. The vocabulary contains every word that occurs in multiple documents and more
    than once in the target; all other words map to a single unknown token. Without target documents
    both models are uniform and every score is 0.

    Args:
        docs: DataFrame with ``doc_id``, ``text`` and ``is_target`` (null is treated as false). To
            use text from outside the corpus as the target, add it as target rows with distinct ids.
        vocabulary_size: Maximum vocabulary size, unlimited by default. Set it for coarser models.
            Keeps the words most frequent in the target; ties are kept or dropped together.
        prior: Smoothing weight of the next lower order, in tokens.

    Returns:
        One row per document, as identified by ``corpus.with_doc_key``: ``doc_id``, ``n_tokens``,
        ``target_loss`` and ``background_loss`` in bits per token, and ``score``, the target loss
        minus the background loss. Lower scores are more similar to the target. Documents with a
        null key have null metrics.
    """
    if (vocabulary_size or 0) < 0 or prior <= 0:
        raise ValueError("Use a vocabulary size of 0 or more and a prior above 0.")
    documents = with_doc_key(docs, ["is_target"]).fillna({"is_target": False})
    corpus = encode_corpus(
        select_keyed_documents(documents, "is_target"), vocabulary_size
    )
    models = _NgramModels.of(corpus, prior)
    with temporary_checkpoint(_count_ngrams(corpus.texts, models), "ngrams") as ngrams:
        counts = _with_unigrams(ngrams, corpus)
    losses = lookup_counts(
        KeyCounts(counts, models.id_bits, models.buckets),
        corpus.texts,
        models.trigrams,
        models.losses,
        models.mean_losses,
        _LOSS_SCHEMA,
    )
    unscored = documents.filter(F.col("doc_key").isNull()).select("doc_id")
    score = F.col("target_loss") - F.col("background_loss")
    return losses.unionByName(unscored, allowMissingColumns=True).withColumn(
        "score", score
    )


def _count_ngrams(texts: DataFrame, models: _NgramModels) -> DataFrame:
    """Count the bigrams and trigrams that occur in multiple documents.

    Returns:
        One row per ``bucket``: ``packet`` holds the n-gram keys with their target and overall
        counts, ``totals`` the number of lookup entries, and ``words`` the distinct ids of those
        entries' last two words.
    """

    def count_per_block(batches: Batches) -> Iterator[np.ndarray]:
        for block in iter_blocks(batches):
            routing_key, _, first_word, word, doc_counts, _, is_target = (
                models.trigrams(block)
            )
            word_ids = first_word, models.last_id(routing_key), word
            counts = _sum_by_trigram(
                [
                    np.stack(
                        (
                            *word_ids,
                            doc_counts * is_target,
                            doc_counts,
                            np.ones_like(doc_counts),
                        )
                    )
                ]
            )
            yield np.vstack((models.bucket_of(*counts[1:3]), counts))

    def aggregate_buckets(batches: Batches) -> Batches:
        for bucket, rows in groupby(iter_packet_rows(batches), itemgetter(0)):
            partials, n_buffered = [], 0
            for _, packet in rows:
                partials.append(unpack(packet)[1:])
                n_buffered += partials[-1].shape[1]
                # Frequent trigrams appear once per block, so aggregate early to limit memory use.
                if n_buffered > ENTRIES_PER_BUCKET:
                    partials = [_sum_by_trigram(partials)]
                    n_buffered = 0
            partials = [_sum_by_trigram(partials)]
            trigrams = partials[0].compress(partials[0][-1] > 1, axis=1)
            partials[0][0] = ANY
            bigrams = _sum_by_trigram(partials)
            shared_ngrams = np.hstack(
                (trigrams, bigrams.compress(bigrams[-1] > 1, axis=1))
            )
            word_ids = np.sort(pc.unique(bigrams[1:3].ravel()))
            row = {
                "bucket": [bucket],
                "packet": [
                    _pack_counts(
                        np.vstack((_keys(*shared_ngrams[:3]), shared_ngrams[3:5]))
                    )
                ],
                "totals": [[bigrams[-1].sum()]],
                "words": to_lists(word_ids, [len(word_ids)]),
            }
            yield pa.record_batch(row)

    packets = to_bucketed_packets(texts, count_per_block, itemgetter(0), models.buckets)
    return partition_by_bucket(packets).mapInArrow(
        aggregate_buckets, f"{_COUNT_SCHEMA}, words array<long>"
    )


def _with_unigrams(ngrams: DataFrame, corpus: EncodedCorpus) -> DataFrame:
    """Add the unigram counts of each bucket's ``words`` and of the reserved ids to its packet."""
    reserved_counts = np.vstack((np.arange(FIRST_WORD), corpus.reserved))

    def merge_counts(ngram_table: pa.Table, unigram_table: pa.Table) -> pa.Table:
        word_counts = np.hstack(
            (
                reserved_counts,
                [np.asarray(unigram_table[name]) for name in ("id", "target", "all")],
            )
        )
        wildcards = np.full_like(word_counts[0], ANY)
        unigrams = np.vstack(
            (_keys(wildcards, wildcards, word_counts[0]), word_counts[1:])
        )
        merged_packet = _pack_counts(
            np.hstack((unpack(ngram_table["packet"][0].as_py()), unigrams))
        )
        return pa.table(
            [ngram_table["bucket"], [merged_packet], ngram_table["totals"]],
            ngram_table.column_names,
        )

    # Each bucket looks up a word only once, so frequent words do not skew the join.
    lookups = ngrams.select(
        F.col("bucket").alias("asker"), F.explode("words").alias("id")
    )
    unigram_counts = lookups.join(corpus.vocabulary.select("id", "target", "all"), "id")
    cogrouped = (
        ngrams.drop("words").groupBy("bucket").cogroup(unigram_counts.groupBy("asker"))
    )
    return settle(cogrouped.applyInArrow(merge_counts, _COUNT_SCHEMA), "counts")


@dataclass(frozen=True)
class _NgramModels:
    """Model parameters sent to every task. Arrays have one row per model: target, background.

    Attributes:
        scale: Scaling factor applied to each model's counts.
        documents: Number of documents each model was trained on.
        unigram_total: Sum of the scaled and smoothed unigram counts, equal for both models.
        id_bits: Number of bits needed to store a vocabulary id.
    """

    scale: np.ndarray
    documents: np.ndarray
    unigram_total: int
    id_bits: int
    dtype: np.dtype
    buckets: int
    prior: float

    @classmethod
    def of(cls, corpus: EncodedCorpus, prior: float) -> _NgramModels:
        """Derive the parameters of both models from the corpus totals."""
        target_tokens, total_tokens = corpus.tokens.tolist()
        scale = target_tokens / np.maximum(corpus.tokens[:, None], 1)
        parallelism = corpus.texts.sparkSession.sparkContext.defaultParallelism
        n_buckets = max(total_tokens // ENTRIES_PER_BUCKET + 1, parallelism)
        n_docs = corpus.reserved[:, [END]]
        unigram_total = target_tokens + corpus.n_ids - END
        return cls(
            scale,
            n_docs,
            unigram_total,
            corpus.n_ids.bit_length(),
            corpus.dtype,
            n_buckets,
            prior,
        )

    def bucket_of(self, prev_word: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Return the bucket of the n-grams that end in these two words."""
        return hash_to_buckets(mix64(prev_word) + word.view(np.uint64), self.buckets)

    def last_id(self, values: np.ndarray) -> np.ndarray:
        """Extract the word id from the low bits of each value."""
        return values & (1 << self.id_bits) - 1

    def trigrams(self, block: pa.RecordBatch) -> np.ndarray:
        """Return one entry per distinct trigram in each document.

        The array's rows are the routing key (bucket in the high bits, middle word id in the low
        bits), ``doc_id``, the first and last word ids, the within-document counts of the trigram
        and of its trailing bigram, and the ``is_target`` flag.
        """
        doc_lengths = np.asarray(pc.binary_length(block["text"])) // self.dtype.itemsize
        offsets = lengths_to_offsets(doc_lengths + 3)
        ids = np.full(offsets[-1], START)
        word_ids = np.frombuffer(b"".join(block["text"].to_pylist()), self.dtype)
        ids[concat_ranges(offsets[:-1] + 2, doc_lengths)] = word_ids
        ids[offsets[1:] - 1] = END

        positions, rows = concat_ranges(offsets[:-1], doc_lengths + 1), parent_indices(
            doc_lengths + 1
        )
        bigram_keys = _keys(rows, ids[positions + 1], ids[positions + 2])
        order = np.argsort(bigram_keys)
        bigram_starts, doc_bigram_counts = find_runs(bigram_keys[order])
        trigram_keys = np.sort(
            parent_indices(doc_bigram_counts) << self.id_bits | ids[positions[order]]
        )
        starts, doc_trigram_counts = find_runs(trigram_keys)
        bigram_indices = trigram_keys[starts] >> self.id_bits
        first_word = self.last_id(trigram_keys[starts])
        token_indices = order[bigram_starts[bigram_indices]]
        positions, rows = positions[token_indices], rows[token_indices]
        prev_word = ids[positions + 1]
        word = ids[positions + 2]
        doc_ids, is_target = (
            np.asarray(block[name])[rows] for name in ("doc_id", "is_target")
        )
        routing_key = self.bucket_of(prev_word, word) << self.id_bits | prev_word
        return np.stack(
            (
                routing_key,
                doc_ids,
                first_word,
                word,
                doc_trigram_counts,
                doc_bigram_counts[bigram_indices],
                is_target,
            )
        )

    def losses(self, entries: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Aggregate the entries per document: ``doc_id``, token count, both losses, target flag.

        A trigram's denominator needs the count of its first two words, which is stored in another
        bucket. Each token's loss therefore uses the denominator of the next token instead.
        """
        keys = _keys(entries[2], self.last_id(entries[0]), entries[3])
        order = np.argsort(keys)
        (
            routing_key,
            doc_ids,
            first_word,
            word,
            doc_trigram_counts,
            doc_bigram_counts,
            is_target,
        ) = entries.take(order, axis=1)
        keys = keys[order]
        prev_word = self.last_id(routing_key)
        in_model = np.stack((is_target, np.ones_like(is_target)))

        def get_leave_one_out_counts(
            lookup_keys: np.ndarray, doc_counts: np.ndarray
        ) -> np.ndarray:
            positions = find_sorted(counts[0], lookup_keys)
            matched = np.flatnonzero(positions >= 0)
            other_counts = np.zeros(in_model.shape)
            other_counts[:, matched] = (
                counts[1:, positions[matched]] - (doc_counts * in_model)[:, matched]
            )
            return other_counts * self.scale

        def get_unigram_counts(ids: np.ndarray) -> np.ndarray:
            encoded = pa.array(ids).dictionary_encode()
            wildcards = np.full(len(encoded.dictionary), ANY)
            positions = find_sorted(
                counts[0], _keys(wildcards, wildcards, np.asarray(encoded.dictionary))
            )
            return (counts[1:, positions] * self.scale).take(
                np.asarray(encoded.indices), axis=1
            )

        bigram_counts = get_leave_one_out_counts(
            keys - first_word + ANY, doc_bigram_counts
        )
        bigram_prob = bigram_counts + self.prior * (
            (get_unigram_counts(word) + 1) / self.unigram_total
        )
        bigram_prob /= get_unigram_counts(prev_word) + self.prior
        numerator = (
            get_leave_one_out_counts(keys, doc_trigram_counts)
            + self.prior * bigram_prob
        )
        next_denominator = np.where(word == END, 1, bigram_counts + self.prior)
        loss_units = np.rint(
            np.log2(next_denominator / numerator) * _UNITS_PER_BIT
        ).astype(np.int64)

        order = np.argsort(doc_ids)
        starts, _ = find_runs(doc_ids[order])
        sums = np.add.reduceat(
            np.vstack((doc_trigram_counts, loss_units * doc_trigram_counts)).take(
                order, axis=1
            ),
            starts,
            axis=1,
        )
        return np.vstack((doc_ids[order[starts]], sums, is_target[order[starts]]))

    def mean_losses(self, partial_losses: np.ndarray) -> pa.RecordBatch:
        """Return each document's mean losses per token, including its first token's denominator."""
        starts, _ = find_runs(partial_losses[0])
        doc_ids = partial_losses[0, starts]
        is_target = partial_losses[4, starts]
        n_tokens, *loss_units = np.add.reduceat(partial_losses[1:4], starts, axis=1)
        n_other_docs = self.documents - np.stack((is_target, np.ones_like(is_target)))
        loss_bits = np.array(loss_units) / _UNITS_PER_BIT + np.log2(
            n_other_docs * self.scale + self.prior
        )
        names = ["doc_id", "n_tokens", "target_loss", "background_loss"]
        return pa.record_batch([doc_ids, n_tokens, *(loss_bits / n_tokens)], names)


def _keys(
    first_word: np.ndarray, prev_word: np.ndarray, word: np.ndarray
) -> np.ndarray:
    """Hash n-grams to 64-bit keys.

    The first word id is added after hashing, so keys with the same trailing bigram stay close.
    """
    return mix64(mix64(prev_word) + word.view(np.uint64)).view(np.int64) + first_word


def _sum_by_trigram(partials: list[np.ndarray]) -> np.ndarray:
    """Sum counts grouped by trigram (the first three rows). Clears ``partials`` to free memory."""
    counts = np.concatenate(partials, axis=1)
    partials.clear()
    keys = _keys(*counts[:3])
    order = np.argsort(keys)
    starts, _ = find_runs(keys[order])
    summed = np.empty((len(counts), len(starts)), np.int64)
    summed[:3] = counts[:3].take(order[starts], axis=1)
    for row in range(3, len(counts)):
        np.add.reduceat(counts[row, order], starts, out=summed[row])
    return summed


def _pack_counts(counts: np.ndarray) -> bytes:
    return pack(counts.take(np.argsort(counts[0]), axis=1))
