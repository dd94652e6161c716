"""Byte-pair encoding (BPE) and decoding for vocabularies with an end-of-word suffix.

Token ids match those of the ``tokenizers`` library for the same file, with no added special tokens,
truncation or padding. Each task encodes a distinct word once; see ``merges`` for the algorithm.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from tokenizers import Regex, Tokenizer, pre_tokenizers

from candlemill.llm.arrays import (
    find_sorted,
    from_lists,
    list_sums,
    lengths_to_offsets,
    split_by_budget,
    to_lists,
)
from candlemill.llm.corpus import passthrough_columns, map_texts
from candlemill.llm.merges import MergeTable
from candlemill.llm.text import Words

_MAX_CACHED_WORDS = 300_000
_MAX_CACHED_BYTES = 32 << 20
_TOKENS_PER_BLOCK = 1 << 20

# The normalizers that a supported tokenizer file must specify.
_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
# Printable Latin characters, which never compose and are stable across Unicode versions.
_PLAIN_TEXT_PATTERN = re.compile("[!-~\xa1-ɏ]*")


class Vocabulary:
    """A tokenizer file loaded once and serialized to tasks, so executors need no file access."""

    def __init__(self, path: str):
        """Load a ``tokenizers`` JSON file.

        Raises:
            ValueError: If it is not a byte-level BPE that lowercases, drops whitespace and uses an
                end-of-word suffix. These are required to encode words independently.
        """
        spec = json.loads(
            Tokenizer.from_str(Path(path).read_text(encoding="utf-8")).to_str()
        )
        if not _is_supported(spec):
            raise ValueError(
                f"{path} is not a lower-casing byte-level BPE with word ends."
            )
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self._plain_pieces = regex.compile(pattern)
        self._splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        self._normalizer = Tokenizer.from_file(str(path)).normalizer
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        longest_first = map(re.escape, sorted(self._special, key=len, reverse=True))
        self._any_special = re.compile(f"({'|'.join(longest_first) or '(?!)'})")

        vocab = spec["model"]["vocab"]
        suffix = spec["model"]["end_of_word_suffix"]
        characters = _byte_characters()
        self._inner_symbol = np.array([vocab[char] for char in characters], np.int32)
        self._last_symbol = np.array(
            [vocab[char + suffix] for char in characters], np.int32
        )
        merges = [
            (vocab[a], vocab[b], vocab[a + b]) for a, b in spec["model"]["merges"]
        ]
        self.merges = MergeTable(
            np.array(merges).reshape(-1, 3), max(vocab.values()) + 1
        )
        by_id = sorted(
            (token_id, token) for token, token_id in {**vocab, **self._special}.items()
        )
        self._ids = np.array([token_id for token_id, _ in by_id])
        self._tokens = pa.array([token for _, token in by_id])

    def encode_words(self, words: list[str]) -> pa.ListArray:
        """Return the token ids of each word. Words may contain punctuation and special tokens."""
        pieces_by_word = [self._pieces(word) for word in words]
        pieces = pa.array(
            [piece for group in pieces_by_word for piece in group], pa.string()
        )
        pieces = pieces.dictionary_encode()
        ids = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        return _concat_list_groups(
            ids, np.array([len(group) for group in pieces_by_word], np.int64)
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to space-separated tokens, skipping unknown and null ids."""
        values = np.asarray(pc.list_flatten(ids).fill_null(-1))
        lengths = np.asarray(pc.list_value_length(ids).fill_null(0))
        id_to_index = find_sorted(self._ids, np.arange(self._ids[-1] + 2))
        indices = id_to_index[np.clip(values, -1, len(id_to_index) - 1)]
        is_known = indices >= 0
        tokens = to_lists(
            self._tokens.take(indices[is_known]), list_sums(is_known, lengths)
        )
        return pc.binary_join(tokens, " ")

    def _pieces(self, word: str) -> list[str]:
        """Normalize and pre-tokenize a word. Special tokens stay intact and get a space prefix."""
        if _PLAIN_TEXT_PATTERN.fullmatch(word) and not self._any_special.search(word):
            return self._plain_pieces.findall(word.lower())
        pieces = []
        for part in self._any_special.split(word):
            if part in self._special:
                pieces.append(f" {part}")
            else:
                normalized = self._normalizer.normalize_str(part)
                pieces += [
                    piece for piece, _ in self._splitter.pre_tokenize_str(normalized)
                ]
        return pieces

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        special_pieces = pa.array([f" {token}" for token in self._special], pa.string())
        special_indices = np.asarray(pc.index_in(pieces, special_pieces).fill_null(-1))
        # A one-byte placeholder encodes to one token, later overwritten with the special token id.
        pieces = pc.if_else(special_indices >= 0, " ", pieces)
        lengths = np.asarray(pc.binary_length(pieces)).astype(np.int64)
        data = np.frombuffer(pieces.buffers()[2], np.uint8, lengths.sum())
        symbols = self._inner_symbol[data]
        last_indices = lengths_to_offsets(lengths)[1:] - 1
        symbols[last_indices] = self._last_symbol[data[last_indices]]
        tokens, counts = self.merges.encode(symbols, lengths)
        for index, token_id in enumerate(self._special.values()):
            tokens[lengths_to_offsets(counts)[:-1][special_indices == index]] = token_id
        return to_lists(tokens, counts)


class _Encoder:
    """Encodes blocks of texts, with a bounded word cache shared across blocks."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        words, num_cached = Words(texts), len(self._words)
        indexed = pa.concat_arrays([self._words, words.strings()]).dictionary_encode()
        new_words = [
            word.decode(errors="replace")
            for word in indexed.dictionary[num_cached:].to_pylist()
        ]
        ids = pa.concat_arrays([self._ids, self._vocabulary.encode_words(new_words)])
        cache_bytes = indexed.dictionary.nbytes + ids.nbytes
        if num_cached < _MAX_CACHED_WORDS and cache_bytes < _MAX_CACHED_BYTES:
            self._words, self._ids = indexed.dictionary, ids
        return _concat_list_groups(ids.take(indexed.indices[num_cached:]), words.counts)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize the ``text`` of each row independently, without a shuffle.

    Returns:
        The columns in ``keep``, plus ``ids``, which is empty for null or blank text. Special
        tokens that appear in the text map to their own ids, and invalid UTF-8 bytes are treated as
        U+FFFD. ``with_decoded`` adds the ``decoded`` column of ``decode`` in the same pass.
    """
    encoder = _Encoder(vocabulary)

    def encode_block(block: pa.RecordBatch) -> list:
        ids = encoder(block["text"])
        return [ids, vocabulary.decode(ids)] if with_decoded else [ids]

    result_schema = (
        "ids array<int>, decoded string" if with_decoded else "ids array<int>"
    )
    return map_texts(docs, encode_block, result_schema, keep)


def decode(
    df: DataFrame, vocabulary: Vocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode the ``ids`` of each row, without a shuffle.

    Returns:
        The columns in ``keep``, plus ``decoded``: the raw vocabulary tokens, including special
        tokens, joined by spaces. This matches the behavior of a tokenizer file with no decoder.
        Unknown and null ids are skipped, and a null list decodes to an empty string.
    """
    keep_cols = passthrough_columns(keep, ["decoded"])
    input_df = df.select(*dict.fromkeys([*keep_cols, "ids"]))

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in split_by_budget(
                from_lists(batch["ids"])[1], _TOKENS_PER_BLOCK
            ):
                block = batch[row_slice]
                columns = [
                    *block.select(keep_cols).columns,
                    vocabulary.decode(block["ids"]),
                ]
                yield pa.record_batch(columns, [*keep_cols, "decoded"])

    schema = StructType([input_df.schema[name] for name in keep_cols]).add(
        "decoded", "string"
    )
    return input_df.mapInArrow(decode_batches, schema)


def _concat_list_groups(lists: pa.ListArray, group_sizes: np.ndarray) -> pa.ListArray:
    """Concatenate each group of ``group_sizes[i]`` consecutive lists into one list."""
    values, lengths = from_lists(lists)
    return to_lists(values, list_sums(lengths, group_sizes))


def _byte_characters() -> list[str]:
    """Return the byte-to-Unicode table: visible bytes map to themselves, the rest to U+0100 up."""
    substitutes = map(chr, range(256, 512))
    return [
        c if c.isprintable() and c != " " else next(substitutes)
        for c in map(chr, range(256))
    ]


def _is_supported(spec: dict) -> bool:
    model = spec["model"]
    steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
    model_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
    special_options = ("single_word", "lstrip", "rstrip", "normalized")
    return (
        model["type"] == "BPE"
        and bool(model["end_of_word_suffix"])
        and not any(model[option] for option in model_options)
        and (spec["normalizer"] or {}).get("normalizers") == _NORMALIZERS
        and [step["type"] for step in steps] == ["Split", "ByteLevel"]
        and (steps[0]["behavior"], steps[0]["invert"]) == ("Removed", True)
        and not (steps[1]["add_prefix_space"] or steps[1]["use_regex"])
        and not any(
            token[option]
            for token in spec["added_tokens"]
            for option in special_options
        )
        and spec["decoder"] is None
    )
