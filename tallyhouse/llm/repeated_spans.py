"""Exact substring deduplication: remove all repeated spans from a corpus by suffix sorting.

A window is the first ``min_bytes`` of a suffix. The full suffix array is never built. Identical
windows have identical anchors, so suffixes are partitioned by anchor and each task sorts its
partition by bucket-pointer refinement. Each round has three steps:

1. Count the anchors. Only their hashes are shuffled, and most turn out to be unique.
2. Extract the runs of windows whose anchor is not unique, and shuffle their bytes by anchor.
3. Sort the suffixes. Windows that end up in the same bucket are exact duplicates.

An anchor with too much text for one task is salted across several. Each task emits its local
duplicates and forwards one copy of each distinct window. The next round uses longer anchors on
those, which separates texts that only share boilerplate. Results never rely on window hashes.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    lengths_to_offsets,
    list_array,
    parent_indices,
    concat_ranges,
    run_starts,
    struct_array,
)
from tallyhouse.llm.frames import (
    KEY_TYPE,
    document_key,
    materialise,
    materialised,
    pack_row,
    unpack_row,
)
from tallyhouse.llm.suffix_buckets import (
    MAX_ANCHORED_BYTES,
    anchored_runs,
    bucket_pointers,
)
from tallyhouse.llm.tasks import make_arrow_udf, map_batches, chunk_slices, utf8
from tallyhouse.operators.columns import with_computed_once

_RUNS_SCHEMA = (
    f"key {KEY_TYPE}, offset bigint, "
    "runs array<struct<anchor: bigint, start: bigint, bytes: bigint, sightings: bigint>>"
)
_SEGMENTS_SCHEMA = (
    f"key {KEY_TYPE}, offset bigint, bucket bigint, salted boolean, data binary"
)
# Each row is a repeated span if data is null, and otherwise a segment for the next round.
_MATCHES_SCHEMA = f"key {KEY_TYPE}, start bigint, end bigint, data binary"
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
_REMAINDER_TYPE = f"struct<removed: {_SPANS_TYPE}, kept_bytes: binary, text: string>"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, task_bytes: int = 2**19
) -> DataFrame:
    """Remove from ``text`` every span of at least ``min_bytes`` that also occurs elsewhere.

    All occurrences are removed, including overlapping ones and those within one document. Matches
    never cross document boundaries. ``text`` is replaced by the remainder, dropping any character
    split by a span boundary. Adds ``n_bytes`` (the input size), ``removed`` (the maximal spans, as
    ``start`` and exclusive ``end``) and ``kept_bytes`` (the exact remaining bytes).

    Text that is null, empty or shorter than ``min_bytes`` is unchanged, and null has no bytes.
    Long texts are not truncated. Each input row yields one output row regardless of ``doc_id``, and
    duplicate rows count as repeats. ``task_bytes`` is roughly how much text is sorted at once.

    Empty input returns no rows. Other columns are preserved unless an added one has the same name.
    """
    if not 1 <= 8 * min_bytes <= task_bytes <= MAX_ANCHORED_BYTES:
        raise ValueError(
            f"task_bytes must be from 8 times min_bytes up to {MAX_ANCHORED_BYTES}"
        )
    packed = pack_row(docs, key=document_key())
    joined = packed.join(
        _find_repeated_spans(docs, min_bytes, task_bytes), "key", "left"
    )

    has_repeats = F.col("spans").isNotNull()
    data = utf8("row.text")
    remainder = make_arrow_udf(_remove_spans, _REMAINDER_TYPE)(
        F.when(has_repeats, data), "spans"
    )
    return unpack_row(
        with_computed_once(joined, "left", remainder),
        {
            "text": F.when(has_repeats, F.col("left.text")).otherwise(
                F.col("row.text")
            ),
            "n_bytes": F.length(data).cast("bigint"),
            "removed": F.col("left.removed"),
            "kept_bytes": F.when(has_repeats, F.col("left.kept_bytes")).otherwise(data),
        },
    )


@materialised
def _find_repeated_spans(docs: DataFrame, window: int, task_bytes: int) -> DataFrame:
    """Return ``key`` and sorted, possibly overlapping ``spans`` for each document with repeats."""
    pieces = docs.select(
        document_key().alias("key"),
        F.lit(0).cast("bigint").alias("offset"),
        utf8("text").alias("data"),
    ).filter(F.length("data") >= window)
    search = _SpanSearchRound(window, window // 3 + 1, task_bytes)
    spans = []
    while not spans or not pieces.isEmpty():
        matches = search.findings(pieces)
        spans.append(matches.filter(F.col("data").isNull()))
        pieces = matches.select("key", F.col("start").alias("offset"), "data").dropna()
        search = replace(
            search, anchor_bytes=window - (window - search.anchor_bytes) // 4
        )
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end"))).alias("spans")
    return reduce(DataFrame.union, spans).groupBy("key").agg(sorted_spans)


@dataclass(frozen=True)
class _SpanSearchRound:
    """One search round over pieces: rows of document ``key``, byte ``offset`` and ``data``."""

    window: int
    anchor_bytes: int
    task_bytes: int

    @materialised
    def findings(self, pieces: DataFrame) -> DataFrame:
        """Return the repeated spans confirmed in this round and the segments for the next."""
        candidates = pieces.join(self._runs_to_sort(pieces), ["key", "offset"])
        segments = map_batches(candidates, self._cut, _SEGMENTS_SCHEMA)
        partitioned = segments.repartition("bucket").sortWithinPartitions("bucket")
        return map_batches(partitioned, self._sort, _MATCHES_SCHEMA)

    @materialised
    def _runs_to_sort(self, pieces: DataFrame) -> DataFrame:
        runs = materialise(map_batches(pieces, self._anchor, _RUNS_SCHEMA))
        runs = runs.select("key", "offset", F.inline("runs"))
        repeated_anchors = (
            runs.groupBy("anchor")
            .agg(F.sum("sightings").alias("sightings"), F.sum("bytes").alias("bytes"))
            .filter(F.col("sightings") > 1)
            .select("anchor", F.ceil(F.col("bytes") / self.task_bytes).alias("salts"))
        )
        salt = F.pmod(F.xxhash64("key", "offset", "start"), "salts")
        bucket = F.xxhash64("anchor", salt)
        is_salted = F.col("salts") > 1
        run = F.struct(
            "start", "bytes", bucket.alias("bucket"), is_salted.alias("salted")
        )
        candidate_runs = runs.join(materialise(repeated_anchors), "anchor")
        return candidate_runs.groupBy("key", "offset").agg(
            F.collect_set(run).alias("runs")
        )

    def _anchor(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in chunk_slices(batch["data"]):
                runs_by_row = [
                    self._runs_of(data) for data in batch["data"][rows].to_pylist()
                ]
                anchor, start, size, occurrences = np.hstack(runs_by_row)
                runs = struct_array(
                    anchor=anchor, start=start, bytes=size, sightings=occurrences
                )
                runs = list_array(
                    runs, lengths_to_offsets([r.shape[1] for r in runs_by_row])
                )
                yield batch[rows].select(["key", "offset"]).append_column("runs", runs)

    def _runs_of(self, data: bytes) -> np.ndarray:
        """Return one column per run. Long data is chunked to keep runs well below a task's size."""
        runs = []
        stride = self.task_bytes // 8
        overlap = self.window - 1
        for offset in range(0, len(data) - overlap, stride):
            chunk = data[offset : offset + stride + overlap]
            anchors, starts, occurrences = anchored_runs(
                chunk, self.window, self.anchor_bytes
            )
            sizes = np.diff(starts, append=len(chunk) - overlap) + overlap
            runs.append(np.array((anchors, starts + offset, sizes, occurrences)))
        return np.hstack(runs)

    def _cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_drop_excess_duplicates, batches):
            for rows in chunk_slices(batch["data"]):
                pieces = batch[rows]
                texts, runs = pieces["data"].to_pylist(), pieces["runs"].flatten()
                row_ids = parent_indices(pieces["runs"].value_lengths().to_numpy())
                starts = runs.field("start").to_numpy()
                ranges = np.column_stack(
                    (row_ids, starts, starts + runs.field("bytes").to_numpy())
                )
                yield pa.record_batch(
                    {
                        "key": pieces["key"].take(row_ids),
                        "offset": pieces["offset"].to_numpy()[row_ids] + starts,
                        "bucket": runs.field("bucket"),
                        "salted": runs.field("salted"),
                        "data": [
                            texts[row][start:end] for row, start, end in ranges.tolist()
                        ],
                    }
                )

    def _sort(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_bucket(batches, self.task_bytes):
            encoded = batch["data"].dictionary_encode()
            codes = encoded.indices.to_numpy()
            offsets = batch["offset"].to_numpy()
            spans, is_needed = self._repeats(
                encoded.dictionary.to_pylist(), np.bincount(codes)
            )

            span_counts = np.bincount(spans[:, 0], minlength=len(is_needed))
            rows = parent_indices(span_counts[codes])
            spans = spans[
                concat_ranges(
                    lengths_to_offsets(span_counts)[codes], span_counts[codes]
                )
            ]
            starts = offsets[rows] + spans[:, 1]
            ends = offsets[rows] + spans[:, 2]
            names = ["key", "start", "end", "data"]
            null_data = pa.nulls(len(rows), pa.binary())
            yield pa.record_batch(
                [batch["key"].take(rows), starts, ends, null_data], names
            )

            forwarded = batch.take(np.unique(codes, return_index=True)[1][is_needed])
            forwarded = forwarded.filter(forwarded["salted"])
            yield forwarded.select(["key", "offset", "offset", "data"]).rename_columns(
                names
            )

    def _repeats(
        self, segments: list[bytes], counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (segment, start, end) repeats and a mask of segments covering all distinct windows."""
        sizes = np.array([*map(len, segments)])
        offsets = lengths_to_offsets(sizes)
        window_counts = sizes - self.window + 1
        segment_ids = parent_indices(window_counts)
        starts = concat_ranges(offsets[:-1], window_counts)
        buckets = bucket_pointers(b"".join(segments), self.window)[starts]

        first_segment = np.full(offsets[-1], len(segments))
        np.minimum.at(first_segment, buckets, segment_ids)
        is_needed = np.bincount(first_segment[buckets], minlength=len(segments)) > 0

        repeated = np.flatnonzero(
            np.bincount(buckets, counts[segment_ids])[buckets] > 1
        )
        segment_ids = segment_ids[repeated]
        starts = starts[repeated]
        # This sum is constant across consecutive windows of the same segment.
        first_idx = run_starts(starts - np.arange(len(starts)) + segment_ids)
        span_starts = starts[first_idx] - offsets[segment_ids[first_idx]]
        span_ends = (
            span_starts + np.diff(first_idx, append=len(starts)) + self.window - 1
        )
        return (
            np.column_stack((segment_ids[first_idx], span_starts, span_ends)),
            is_needed,
        )


def _drop_excess_duplicates(pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Keep at most two copies of a row: salting cannot separate them, and two detect a repeat."""
    counts, keep_mask = Counter(), []
    columns = [*pieces["key"].flatten(), pieces["offset"]]
    for row_key in zip(*(column.to_pylist() for column in columns), strict=True):
        counts[row_key] += 1
        keep_mask.append(counts[row_key] <= 2)
    return pieces if all(keep_mask) else pieces.filter(keep_mask)


def _rebatch_by_bucket(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch bucket-sorted segments to about ``size`` bytes without splitting a bucket."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        bucket_starts = run_starts(batch["bucket"].to_numpy())
        byte_offsets = lengths_to_offsets(pc.binary_length(batch["data"]).to_numpy())[
            bucket_starts
        ]
        boundaries = bucket_starts[run_starts(byte_offsets // size)].tolist()
        for start, stop in zip(boundaries, boundaries[1:], strict=False):
            yield batch[start:stop]
        pending = batch[boundaries[-1] :]
    if pending is not None:
        yield pending


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    """Merge overlapping or adjacent spans and remove them from each text. Spans must be sorted."""
    counts = spans.value_lengths().fill_null(0).to_numpy()
    starts, ends = (field.to_numpy() for field in spans.flatten().flatten())
    # Offset each text's spans past those of the previous text to merge them all in one pass.
    row_ids = parent_indices(counts)
    max_ends = np.maximum.accumulate(ends + (row_ids << 32))
    is_first = starts + (row_ids << 32) > np.concatenate(([-1], max_ends))[:-1]
    starts, ends = starts[is_first], max_ends[np.roll(is_first, -1)] & 0xFFFFFFFF
    offsets = np.searchsorted(row_ids[is_first], np.arange(len(texts) + 1))

    kept_bytes = [None] * len(texts)
    decoded = [None] * len(texts)
    for row in np.flatnonzero(counts).tolist():
        data, idx = texts[row].as_py(), slice(offsets[row], offsets[row + 1])
        parts = [
            data[a:b]
            for a, b in zip([0, *ends[idx]], [*starts[idx], None], strict=True)
        ]
        kept_bytes[row] = b"".join(parts)
        decoded[row] = "".join(part.decode(errors="ignore") for part in parts)
    return struct_array(
        removed=list_array(struct_array(start=starts, end=ends), offsets),
        kept_bytes=pa.array(kept_bytes, pa.binary()),
        text=pa.array(decoded, pa.string()),
    )
