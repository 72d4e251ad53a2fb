"""Byte-pair encoding and decoding with contiguous rank arrays.

Each word is stored as an array of tokens and a parallel array of merge ranks for adjacent pairs.
Encoding repeatedly merges the lowest-ranked pair and recomputes the two neighboring ranks. Each
distinct word in a batch is encoded once, and the merge step is vectorized across all words with
the same token count, as rows of one matrix.
"""

import heapq
import json
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    list_array,
    concat_ranges,
    struct_array,
)
from tallyhouse.llm.pre_tokens import PreTokenizer, from_symbols, to_symbols
from tallyhouse.llm.tasks import make_arrow_udf, decoded, make_text_udf

# Scanning is quadratic in word length, so longer words keep their ranks in a heap.
_MAX_SCAN_WORD_LENGTH = 128
_NO_MERGE = 2**32 - 1
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


class BytePairTokenizer:
    """Spark UDFs that encode and decode text with a byte-level BPE ``tokenizer.json``.

    Rows are processed independently, so extra columns, duplicate rows and empty tables need no
    special handling. No special tokens are added, but any in the text map to a single id each.
    Null text is treated as empty and yields no ids. Texts and words are never truncated.
    """

    def __init__(self, spark: SparkSession, tokenizer_path: str):
        self._merges = spark.sparkContext.broadcast(MergeTable(tokenizer_path))

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids. Merges of equal rank are applied left to right."""
        return make_text_udf(self._bound(MergeTable.encode), "array<int>")(text)

    def decode(self, ids: Column | str) -> Column:
        """Decode ids to text, skipping null and unknown ids. Invalid UTF-8 becomes U+FFFD."""
        return make_arrow_udf(self._bound(MergeTable.decode), "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning a struct of ``ids`` and ``decoded`` text."""
        return_type = "struct<ids: array<int>, decoded: string>"
        return make_text_udf(self._bound(MergeTable.round_trip), return_type)(text)

    def _bound(self, method: Callable) -> Callable:
        merges = self._merges
        return lambda values: method(merges.value, values)


class MergeTable:
    """A BPE vocabulary and its ranked merges, applied to one batch of texts at a time."""

    def __init__(self, tokenizer_path: str):
        tokenizer = Tokenizer.from_file(tokenizer_path)
        model = json.loads(tokenizer.to_str())["model"]
        if model["type"] != "BPE" or any(
            model.get(option) for option in _UNSUPPORTED_OPTIONS
        ):
            raise ValueError(
                f"the model must be BPE and set none of {_UNSUPPORTED_OPTIONS}"
            )
        self._splitter = PreTokenizer(tokenizer)

        vocab, merges = model["vocab"], model["merges"]
        self._byte_ids = np.array(
            [vocab[c] for c in to_symbols(bytes(range(256)))], np.int32
        )
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges]
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )

        id_bytes = {id_: from_symbols(symbols) for symbols, id_ in vocab.items()}
        id_bytes |= {
            id_: text.encode() for text, id_ in self._splitter.special_ids.items()
        }
        # All unknown ids map to an empty sentinel entry at the end.
        self._spellings = pa.array(
            [id_bytes.get(id_, b"") for id_ in range(max(id_bytes) + 2)]
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        words, indices, offsets = self._splitter.split_all(texts)
        tokens, starts, counts = self._encode_words(words)
        ids = tokens[concat_ranges(starts[indices], counts[indices])]
        return list_array(ids, lengths_to_offsets(counts[indices])[offsets])

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unk_id = len(self._spellings) - 1
        token_bytes = self._spellings.take(
            np.where((ids < 0) | (ids > unk_id), unk_id, ids)
        )
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        joined = pc.binary_join(
            list_array(token_bytes, lengths_to_offsets(lengths)), b""
        )
        return pa.array(decoded(joined), pa.string())

    def round_trip(self, texts: list[str]) -> pa.StructArray:
        """Return each text's token ids along with the text decoded from them."""
        ids = self.encode(texts)
        return struct_array(ids=ids, decoded=self.decode(ids))

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a flat array of token ids, plus each word's start offset and token count."""
        tokens = self._byte_ids[
            np.frombuffer("".join(words.to_pylist()).encode(), np.uint8)
        ]
        counts = pc.binary_length(words).to_numpy().copy()
        starts = lengths_to_offsets(counts)[:-1]
        special_ids = self._splitter.special_ids
        for word_idx in np.flatnonzero(
            pc.is_in(words, pa.array(special_ids, pa.string()))
        ):
            tokens[starts[word_idx]], counts[word_idx] = (
                special_ids[words[word_idx].as_py()],
                1,
            )

        long_words = np.flatnonzero(counts > _MAX_SCAN_WORD_LENGTH)
        self._merge_short_words(tokens, starts, counts)
        for word_idx in long_words:
            word_tokens = tokens[starts[word_idx] : starts[word_idx] + counts[word_idx]]
            merged = self._merge_long_word(word_tokens)
            word_tokens[: len(merged)], counts[word_idx] = merged, len(merged)
        return tokens, starts, counts

    def _merge_short_words(
        self, ids: np.ndarray, starts: np.ndarray, counts: np.ndarray
    ) -> None:
        """Merge in place. Each step adds words of the current width, then drops a matrix column."""
        max_width = counts[counts <= _MAX_SCAN_WORD_LENGTH].max(initial=0)
        active_words = np.empty(0, np.int64)
        tokens = np.empty((0, max_width), np.int32)
        ranks = np.empty((0, max_width), np.uint32)
        for width in range(max_width, 0, -1):
            columns = np.arange(width)
            new_words = np.flatnonzero(counts == width)
            new_tokens = ids[starts[new_words, None] + columns]
            new_ranks = np.full(new_tokens.shape, _NO_MERGE, np.uint32)
            new_ranks[:, :-1] = self._ranks(new_tokens[:, :-1], new_tokens[:, 1:])
            active_words = np.concatenate((active_words, new_words))
            tokens = np.vstack((tokens, new_tokens))
            ranks = np.vstack((ranks, new_ranks))

            pos = ranks.argmin(axis=1)
            done = ranks[np.arange(len(active_words)), pos] == _NO_MERGE
            ids[starts[active_words[done], None] + columns] = tokens[done]
            counts[active_words[done]] = width
            active_words = active_words[~done]
            tokens, ranks = self._delete_boundary(
                tokens[~done], ranks[~done], pos[~done]
            )

    def _delete_boundary(
        self, tokens: np.ndarray, ranks: np.ndarray, pos: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each row's token at ``pos`` with the next, and recompute the adjacent ranks."""
        rows = np.arange(len(pos))
        width = tokens.shape[1] - 1
        tokens[rows, pos] = self._merged[ranks[rows, pos]]
        ranks[rows, pos] = _NO_MERGE
        mask = np.arange(width + 1) != pos[:, None] + 1
        tokens = tokens[mask].reshape(len(pos), width)
        ranks = ranks[mask].reshape(len(pos), width)
        for boundary in (pos - 1, pos):
            row = np.flatnonzero((boundary >= 0) & (boundary < width - 1))
            left = boundary[row]
            ranks[row, left] = self._ranks(tokens[row, left], tokens[row, left + 1])
        return tokens, ranks

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        # get_indexer returns -1 for a missing pair, which wraps to _NO_MERGE when cast to uint32.
        pairs = left.astype(np.int64) << 32 | right
        return (
            self._pairs.get_indexer(pairs.ravel())
            .astype(np.uint32)
            .reshape(pairs.shape)
        )

    def _merge_long_word(self, ids: np.ndarray) -> list[int]:
        tokens, end = ids.tolist(), len(ids)
        ranks = [*self._ranks(ids[:-1], ids[1:]).tolist(), _NO_MERGE]
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != _NO_MERGE
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            tokens[pos], tokens[right] = int(self._merged[rank]), None
            ranks[pos] = ranks[right] = _NO_MERGE
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < end:
                    pair = tokens[left] << 32 | tokens[next_pos[left]]
                    ranks[left] = (
                        self._pairs.get_loc(pair) if pair in self._pairs else _NO_MERGE
                    )
                    if ranks[left] != _NO_MERGE:
                        heapq.heappush(heap, (ranks[left], left))
        return [token for token in tokens if token is not None]
