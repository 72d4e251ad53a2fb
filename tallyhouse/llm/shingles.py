"""Compute word shingles per document, dropping those that appear in only one document.

Most shingles in a corpus occur once and cannot contribute to any overlap. To find them, documents
are partitioned into chunks and shingles into shards. Each chunk sends its local document counts to
the shards and gets back each shingle's corpus-wide frequency. Even a hot shingle is therefore sent
only once per chunk, and as a few bytes in a packed array rather than as a row.

In a large corpus, an all-to-all shuffle would shrink the packed arrays to single shingles. Each
task therefore has a bounded fan-out, and intermediate tasks merge and forward what they receive.
With the defaults, two hops support 280 TB of text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    chained,
    list_array,
    parent_indices,
    run_starts,
)
from tallyhouse.llm.frames import KEY_TYPE, document_key
from tallyhouse.llm.tasks import (
    map_batches,
    map_cogroups,
    map_groups,
    chunk_slices,
    utf8,
)
from tallyhouse.session import get_shuffle_partitions

# Estimated per-row overhead, added to the text length when sizing chunks.
_ROW_BYTES = 100

_REQUEST_SCHEMA = "task bigint, sender bigint, shingles binary, documents binary"
_RESPONSE_SCHEMA = "task bigint, sender bigint, commonness binary"
_SETS_SCHEMA = f"key {KEY_TYPE}, rows bigint, size bigint, shared array<bigint>"


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of the text's ``width``-word shingles.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``width`` words yields a single shingle, and a text with no words yields none.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    hashes = word_hashes
    for offset in range(1, min(width, len(word_hashes))):
        hashes = chained(hashes[:-1], word_hashes[offset:])
    hashes.sort()
    return hashes[run_starts(hashes)]


def shared_shingles(
    docs: DataFrame,
    width: int,
    min_shared_ratio: float,
    chunk_bytes: int = 4 * 2**20,
    max_fan_out: int = 8192,
) -> DataFrame:
    """Return each row's ``key``, shingle set ``size`` and ``shared`` shingles.

    ``shared`` contains every shingle that also appears in another row, plus occasional false
    positives, sorted rarest first in a globally consistent order. It is empty if it would cover
    less than ``min_shared_ratio`` of the set.
    """
    texts = docs.select(document_key().alias("key"), utf8("text").alias("text"))
    total_bytes = (
        texts.agg(F.sum(F.length("text").cast("bigint") + _ROW_BYTES)).first()[0] or 0
    )
    n_chunks = max(
        math.ceil(total_bytes / chunk_bytes), get_shuffle_partitions(docs.sparkSession)
    )
    hops = max(math.ceil(math.log(n_chunks, max_fan_out)), 1)
    counter = _ShingleCounter(
        width, min_shared_ratio, hops, fan_out=math.ceil(n_chunks ** (1 / hops))
    )

    texts = map_batches(
        texts, _collapse_duplicate_rows, f"key {KEY_TYPE}, text binary, rows bigint"
    )
    texts = texts.withColumn("task", F.pmod(F.xxhash64("key"), F.lit(counter.tasks)))
    responses = counter.answers_to(
        map_groups(texts, ["task"], counter.ask, _REQUEST_SCHEMA), hop=1
    )
    sets_df = map_cogroups(texts, responses, ["task"], counter.sets, _SETS_SCHEMA)
    return sets_df.withColumn("rows", F.explode(F.sequence(F.lit(1), "rows"))).drop(
        "rows"
    )


def _collapse_duplicate_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate and count rows per batch slice, as all duplicates would hash to one chunk."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"]):
            keys = pa.Table.from_struct_array(batch["key"][row_slice])
            indexed = keys.append_column(
                "row", pa.array(np.arange(row_slice.start, row_slice.stop))
            )
            groups = indexed.group_by(keys.column_names, use_threads=False)
            groups = groups.aggregate([("row", "min"), ("row", "count")])
            deduplicated = batch.take(groups["row_min"].combine_chunks())
            yield deduplicated.append_column(
                "rows", groups["row_count"].combine_chunks()
            )


@dataclass(frozen=True)
class _ShingleCounter:
    """Distributed document frequency counter. Chunk, relay and shard ids lie in ``[0, tasks)``."""

    width: int
    least_share: float
    hops: int
    fan_out: int

    @property
    def tasks(self) -> int:
        """Number of tasks per stage."""
        return self.fan_out**self.hops

    def ask(self, chunk: pa.Table) -> pa.Table:
        """Build the frequency requests for a chunk's distinct shingles."""
        sets = self._sets_of(chunk)
        duplicate_sets = [
            sets[row] for row in np.flatnonzero(chunk["rows"].to_numpy() > 1)
        ]
        distinct, doc_counts = np.unique(
            np.concatenate(sets + duplicate_sets), return_counts=True
        )
        return self._addressed(chunk, distinct, doc_counts, hop=1)

    def answers_to(self, questions: DataFrame, hop: int) -> DataFrame:
        """Return a log-scaled document frequency byte per requested shingle (0 = one document)."""
        if hop == self.hops:
            return map_groups(questions, ["task"], _count_frequencies, _RESPONSE_SCHEMA)

        def relay(requests: pa.Table) -> pa.Table:
            distinct, doc_counts, _ = _merged(requests, np.uint64)
            return self._addressed(requests, distinct, doc_counts, hop + 1)

        responses = self.answers_to(
            map_groups(questions, ["task"], relay, _REQUEST_SCHEMA), hop + 1
        )
        return map_cogroups(
            questions, responses, ["task"], _relay_responses, _RESPONSE_SCHEMA
        )

    def sets(self, chunk: pa.Table, answers: pa.Table) -> pa.Table:
        """Return the chunk's rows with their shared shingles."""
        sets = self._sets_of(chunk)
        sizes = np.array([*map(len, sets)])
        shingles = np.concatenate(sets)
        doc_idx = parent_indices(sizes)
        log_freqs = _merge_responses(answers)[
            np.unique(shingles, return_inverse=True)[1]
        ]

        is_shared = log_freqs > 0
        shared_counts = np.bincount(doc_idx[is_shared], minlength=len(sizes))
        shared_counts[shared_counts < np.floor(self.least_share * sizes)] = 0
        selected = np.flatnonzero(is_shared & (shared_counts > 0)[doc_idx])
        selected = selected[
            np.argsort(doc_idx[selected] << 8 | log_freqs[selected], kind="stable")
        ]
        shared = list_array(
            shingles[selected].view(np.int64), lengths_to_offsets(shared_counts)
        )
        columns = {
            "key": chunk["key"],
            "rows": chunk["rows"],
            "size": sizes,
            "shared": shared,
        }
        return pa.table(columns)

    def _sets_of(self, chunk: pa.Table) -> list[np.ndarray]:
        return [shingle_set(text, self.width) for text in chunk["text"].to_pylist()]

    def _addressed(
        self,
        task_rows: pa.Table,
        shingles: np.ndarray,
        doc_counts: np.ndarray,
        hop: int,
    ) -> pa.Table:
        """Pack sorted shingles into one request per destination task.

        The high 32 bits of a hash select the shard, which then needs only the low 32 bits. Each
        hop shifts one more base-``fan_out`` digit of the shard id into the task id.
        """
        sender = task_rows["task"][0].as_py()
        shard_ids = ((shingles >> 32) * self.tasks >> 32).astype(np.int64)
        digits = shard_ids // self.fan_out ** (self.hops - hop) % self.fan_out
        starts = run_starts(digits)
        offsets = np.append(starts, len(digits))
        payload = shingles.astype(np.uint32) if hop == self.hops else shingles
        return pa.table(
            {
                "task": sender * self.fan_out % self.tasks + digits[starts],
                "sender": np.full(len(starts), sender),
                "shingles": _pack_slices(payload, offsets),
                "documents": _pack_slices(
                    doc_counts.clip(max=2**32 - 1).astype(np.uint32), offsets
                ),
            }
        )


def _merged(
    questions: pa.Table, dtype: type
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge requests into distinct shingles, summed document counts and inverse indices."""
    distinct, inverse = np.unique(
        _unpack_slices(questions["shingles"], dtype), return_inverse=True
    )
    return (
        distinct,
        np.bincount(inverse, _unpack_slices(questions["documents"], np.uint32)),
        inverse,
    )


def _count_frequencies(questions: pa.Table) -> pa.Table:
    _, doc_counts, inverse = _merged(questions, np.uint32)
    return _build_responses(
        questions, np.ceil(4 * np.log2(doc_counts)).astype(np.uint8)[inverse]
    )


def _relay_responses(questions: pa.Table, answers: pa.Table) -> pa.Table:
    _, _, inverse = _merged(questions, np.uint64)
    return _build_responses(questions, _merge_responses(answers)[inverse])


def _build_responses(questions: pa.Table, log_freqs: np.ndarray) -> pa.Table:
    offsets = lengths_to_offsets(
        pc.binary_length(questions["documents"]).to_numpy() // 4
    )
    responses = questions.select(["sender", "task"]).rename_columns(["task", "sender"])
    return responses.append_column("commonness", _pack_slices(log_freqs, offsets))


def _merge_responses(answers: pa.Table) -> np.ndarray:
    """Return the log-scaled frequencies of the sorted, distinct shingles a task requested."""
    return _unpack_slices(answers.sort_by("sender")["commonness"], np.uint8)


def _pack_slices(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each slice between consecutive offsets into one binary value."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _unpack_slices(packed: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), dtype)
