"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile ranks the most frequent character n-grams of length one to three. A text is assigned the
language whose profile has the smallest out-of-place distance to the text's own top n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.llm.arrays import (
    find_sorted,
    list_sums,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from candlemill.llm.corpus import map_texts, settle
from candlemill.llm.text import iter_blocks
from candlemill.operators.skew import top_n_per_key

UNDETERMINED = "und"
MOST_LANGUAGES = 500

_LETTER = regex.compile(r"\p{L}")
_CODE_POINT_BITS = 21
_BLOCK_BYTES = 512 << 10


@dataclass(frozen=True)
class LanguageProfiles:
    """The rank of each n-gram in each language.

    Attributes:
        grams: The encoded n-grams of all profiles, in ascending order.
        ranks: A matrix with one row per language and one column per n-gram, plus a column for
            unknown n-grams. The rank is -1 if the n-gram is missing from the profile.
        size: The maximum profile length, which is also the penalty for a missing n-gram.
        coverage: The fraction of each language's n-gram occurrences covered by its profile.
    """

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    size: int
    coverage: np.ndarray


def fit_language_profiles(docs: DataFrame, size: int = 1000) -> LanguageProfiles:
    """Build a profile of the ``size`` most frequent n-grams in ``text`` for each ``lang``.

    Rows with no language or no letters are ignored, duplicate rows are counted every time, and
    frequency ties are broken by code point.

    Raises:
        ValueError: If there are more than ``MOST_LANGUAGES`` languages. The limit bounds the size
            of the profiles sent to tasks.
    """

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, 2 * _BLOCK_BYTES):
            languages = block["lang"].dictionary_encode()
            ngrams = _NgramCounts(block["text"], np.asarray(languages.indices))
            # Code 0 is a sentinel for the language's total n-gram count, so it always ranks first.
            starts, lengths = find_runs(ngrams.owners)
            for lang_ids, codes, counts in (
                (ngrams.owners, ngrams.codes(), ngrams.counts),
                (ngrams.owners[starts], 0 * starts, list_sums(ngrams.counts, lengths)),
            ):
                columns = [languages.dictionary.take(lang_ids), codes, counts]
                yield pa.record_batch(columns, ["lang", "gram", "uses"])

    labelled = docs.select("lang", "text").dropna()
    partial_counts = labelled.mapInArrow(
        count_ngrams, "lang string, gram long, uses long"
    )
    totals = partial_counts.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))
    top_ngrams = top_n_per_key(totals, ["lang"], [F.desc("uses"), "gram"], size + 1)
    top_ngrams = settle(top_ngrams, "profiles")
    if top_ngrams.select("lang").distinct().count() > MOST_LANGUAGES:
        raise ValueError(f"The lang column holds more than {MOST_LANGUAGES} languages.")

    sort_keys = [("lang", "ascending"), ("uses", "descending"), ("gram", "ascending")]
    table = top_ngrams.toArrow().sort_by(sort_keys)
    lang_totals = np.asarray(table.filter(pc.field("gram") == 0)["uses"])
    table = table.filter(pc.field("gram") != 0)
    languages = table["lang"].combine_chunks().dictionary_encode()
    rows = np.asarray(languages.indices)
    codes, columns = np.unique(np.asarray(table["gram"]), return_inverse=True)
    ranks = np.full(
        (len(languages.dictionary), len(codes) + 1), -1, np.min_scalar_type(-size)
    )
    ranks[rows, columns] = concat_ranges(0, find_runs(rows)[1])
    coverage = np.bincount(rows, table["uses"]) / lang_totals
    return LanguageProfiles(
        tuple(languages.dictionary.to_pylist()), codes, ranks, size, coverage
    )


def identify_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    max_ngrams: int = 300,
    min_score: float = 0.65,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Predict the language of each row's ``text`` independently, without a shuffle.

    Args:
        max_ngrams: The number of top n-grams in a text's profile, counted over the full text.
        min_score: The acceptance threshold for a language whose profile has full coverage. It is
            scaled by the squared coverage, because texts in scripts with many characters match
            fewer profile n-grams and rank those matches less reliably.

    Returns:
        The columns in ``keep``; ``lang_pred``, the nearest language, with ties broken by name;
        ``score``, 1 minus the normalised distance; and ``accepted``, whether the score meets the
        threshold. These are ``und``, 0 and false if the text is null or has no letters, or if
        there are no profiles.
    """
    thresholds = np.append(min_score * profiles.coverage**2, np.inf)
    labels = np.array([*profiles.languages, UNDETERMINED], object)

    def predict_block(block: pa.RecordBatch) -> list:
        ngrams = _NgramCounts(block["text"], np.arange(len(block)))
        top_indices, lengths = ngrams.most_frequent(max_ngrams, len(block))
        doc_ranks = concat_ranges(0, lengths)
        columns = find_sorted(profiles.grams, ngrams.codes(top_indices))
        best_ids = np.full(len(block), -1)
        best_scores = np.full(len(block), -1.0)
        for lang_id, ranks in enumerate(profiles.ranks):
            lang_ranks = ranks[columns]
            rank_diffs = np.where(
                lang_ranks < 0, profiles.size, np.abs(lang_ranks - doc_ranks)
            )
            distance = list_sums(np.minimum(rank_diffs, profiles.size), lengths)
            score = 1 - distance / (np.maximum(lengths, 1) * profiles.size)
            is_better = (score > best_scores) & (lengths > 0)
            best_ids[is_better], best_scores[is_better] = lang_id, score[is_better]
        return [
            labels[best_ids],
            np.maximum(best_scores, 0),
            best_scores >= thresholds[best_ids],
        ]

    output_schema = "lang_pred string, score double, accepted boolean"
    return map_texts(docs, predict_block, output_schema, keep, block_bytes=_BLOCK_BYTES)


class _NgramCounts:
    """N-gram counts per owner (a text or a language), sorted by owner and then n-gram.

    Letters are lower-cased. Any other character is a word boundary, which may start or end an
    n-gram. A compact per-block alphabet lets each owner and n-gram be packed into one integer key,
    so counting takes a single sort.
    """

    def __init__(self, texts: pa.Array, owner_ids: np.ndarray):
        raw = texts.cast(pa.binary()).fill_null(b"").to_pylist()
        padded = [f" {text.decode(errors='replace')} " for text in raw]
        code_points = np.frombuffer(
            f"{''.join(padded)}  ".encode("utf-32-le"), np.int32
        )
        char_counts = np.bincount(code_points)
        present = np.flatnonzero(char_counts)
        case_folded = [
            ord(c.lower()[0] if _LETTER.match(c) else " ") for c in map(chr, present)
        ]
        # Symbol 0 pads short n-grams, and symbol 1 is the word boundary.
        self._alphabet = np.unique([0, *case_folded])
        base = len(self._alphabet)
        dtype = (
            np.uint32 if (int(owner_ids.max()) + 1) * base**3 < 1 << 32 else np.uint64
        )
        symbol_lookup = np.zeros(len(char_counts), dtype)
        symbol_lookup[present] = np.searchsorted(self._alphabet, case_folded)
        symbols = symbol_lookup[code_points]
        is_letter = symbols > 1

        unigrams = np.repeat(
            owner_ids.astype(dtype) * dtype(base**3), list(map(len, padded))
        )
        unigrams += symbols[:-2] * dtype(base**2)
        bigrams = unigrams + symbols[1:-1] * dtype(base)
        trigrams = bigrams + symbols[2:]
        first_is_letter = is_letter[:-2]
        second_is_letter = is_letter[1:-1]
        keys = np.concatenate(
            (
                unigrams[first_is_letter],
                bigrams[first_is_letter | second_is_letter],
                trigrams[second_is_letter],
            )
        )
        keys.sort()
        starts, self.counts = find_runs(keys)
        self._keys = keys[starts]
        self.owners = (self._keys // dtype(base**3)).astype(np.int64)

    def codes(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Return n-grams as packed code points, which are comparable across blocks."""
        keys, codes = self._keys[indices], 0
        for position in range(3):
            keys, symbols = np.divmod(keys, keys.dtype.type(len(self._alphabet)))
            codes = codes | self._alphabet[symbols] << _CODE_POINT_BITS * position
        return codes

    def most_frequent(self, limit: int, n_owners: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of each owner's top n-grams in rank order, and the number per owner."""
        max_count = self.counts.max(initial=0)
        index_bits = len(self.counts).bit_length()
        sort_keys = (self.owners * max_count + max_count - self.counts) << index_bits
        sort_keys |= np.arange(len(sort_keys))
        sort_keys.sort()
        n_distinct = np.bincount(self.owners, minlength=n_owners)
        lengths = np.minimum(n_distinct, limit)
        return (
            sort_keys[concat_ranges(lengths_to_offsets(n_distinct)[:-1], lengths)]
            & (1 << index_bits) - 1,
            lengths,
        )
