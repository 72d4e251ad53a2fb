"""Count tokens per document without materialising token ids.

A tokenizer's model encodes each pre-token independently, so a text's token count is the sum of
frequency times subword count (``pieces``) over its pre-tokens. Each distinct pre-token in the
corpus is tokenized once and joined to the per-document frequencies. The most frequent pre-tokens
would be hot keys in that join, so they are broadcast and joined map-side; the rest are shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import list_array, parent_indices, struct_array
from tallyhouse.llm.frames import materialise
from tallyhouse.llm.pre_tokens import PreTokenizer, to_symbols
from tallyhouse.llm.tasks import decoded, map_batches, chunk_slices, make_text_udf, utf8

_MAX_BROADCAST_TOKEN_BYTES = 32

_FREQUENCIES_SCHEMA = (
    "doc_id bigint, n_bytes bigint, common_tokens bigint, "
    "rare array<struct<pre_token: string, frequency: bigint>>"
)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, max_broadcast: int = 500_000
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` using a byte-level ``tokenizer.json``.

    No special tokens are added, and a special token in the text counts as one token. Null or empty
    text has 0 bytes and 0 tokens, and long text is not truncated. Each input row yields one output
    row, including duplicates and rows with a null id. At most ``max_broadcast`` pre-tokens are
    broadcast; this limit does not affect the counts.

    Empty input returns no rows. Other columns are ignored regardless of their names.
    """
    sc = docs.sparkSession.sparkContext
    tokenizer = Tokenizer.from_file(tokenizer_path)
    splitter = PreTokenizer(tokenizer)
    texts = docs.select(F.col("doc_id").cast("bigint"), utf8("text").alias("text"))

    vocabulary = materialise(
        _build_vocabulary(texts, splitter, sc.broadcast(tokenizer))
    )
    common = sc.broadcast(_most_frequent_pre_tokens(vocabulary, max_broadcast))
    frequencies = map_batches(
        texts, partial(_count_pre_tokens, splitter, common), _FREQUENCIES_SCHEMA
    )
    indexed_df = materialise(
        frequencies.withColumn("row_no", F.monotonically_increasing_id())
    )

    rare_token_counts = (
        indexed_df.select("row_no", F.inline("rare"))
        .join(vocabulary, "pre_token")
        .groupBy("row_no")
        .agg(F.sum(F.col("frequency") * F.col("pieces")).alias("rare_tokens"))
    )
    n_tokens = F.col("common_tokens") + F.coalesce("rare_tokens", F.lit(0))
    return indexed_df.join(rare_token_counts, "row_no", "left").select(
        "doc_id", "n_bytes", n_tokens.alias("n_tokens")
    )


def _build_vocabulary(
    texts: DataFrame, splitter: PreTokenizer, tokenizer: Broadcast
) -> DataFrame:
    """Return each distinct ``pre_token`` with its ``occurrences`` and subword count, ``pieces``."""

    def count_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunk_slices(batch["text"]):
                distinct, indices, _ = splitter.split_all(
                    decoded(batch["text"][row_slice])
                )
                yield pa.record_batch(
                    {"pre_token": distinct, "occurrences": np.bincount(indices)}
                )

    def count_pieces(pre_tokens: list[str]) -> pa.Array:
        tokenize = tokenizer.value.model.tokenize
        counts = (
            (
                1
                if word in splitter.special_ids
                else len(tokenize(to_symbols(word.encode())))
            )
            for word in pre_tokens
        )
        return pa.array(counts, pa.int32())

    return (
        map_batches(
            texts.select("text"),
            count_occurrences,
            "pre_token string, occurrences bigint",
        )
        .groupBy("pre_token")
        .agg(F.sum("occurrences").alias("occurrences"))
        .withColumn("pieces", make_text_udf(count_pieces, "int")("pre_token"))
    )


def _most_frequent_pre_tokens(vocabulary: DataFrame, limit: int) -> pa.Table:
    """Select short pre-tokens by the lowest power-of-two frequency cutoff that fits ``limit``."""
    candidates = vocabulary.filter(
        F.octet_length("pre_token") <= _MAX_BROADCAST_TOKEN_BYTES
    )
    bit_length = F.length(F.bin("occurrences"))
    min_bits, cumulative_count = 64, 0
    for bits, count in sorted(
        candidates.groupBy(bit_length).count().collect(), reverse=True
    ):
        cumulative_count += count
        if cumulative_count <= limit:
            min_bits = bits
    return (
        candidates.filter(bit_length >= min_bits)
        .select("pre_token", "pieces")
        .toArrow()
    )


def _count_pre_tokens(
    splitter: PreTokenizer, common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's token count for broadcast pre-tokens and frequencies for the rest."""
    for batch in batches:
        for row_slice in chunk_slices(batch["text"]):
            texts = batch["text"][row_slice]
            distinct, indices, offsets = splitter.split_all(decoded(texts))
            pairs = parent_indices(np.diff(offsets)) << 32 | indices
            pairs, frequency = np.unique(pairs, return_counts=True)
            doc_idx = pairs >> 32
            pre_token_idx = pairs & 0xFFFFFFFF

            piece_counts = _lookup_piece_counts(distinct, common.value)[pre_token_idx]
            is_rare = piece_counts < 0
            common_counts = np.bincount(
                doc_idx, frequency * piece_counts * ~is_rare, len(texts)
            )
            pre_token_idx = pre_token_idx[is_rare]
            frequency = frequency[is_rare]
            rare = struct_array(
                pre_token=distinct.take(pre_token_idx), frequency=frequency
            )
            rare_offsets = np.searchsorted(doc_idx[is_rare], np.arange(len(texts) + 1))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "n_bytes": pc.binary_length(texts).cast(pa.int64()),
                    "common_tokens": common_counts.astype(np.int64),
                    "rare": list_array(rare, rare_offsets),
                }
            )


def _lookup_piece_counts(pre_tokens: pa.Array, common: pa.Table) -> np.ndarray:
    """Return the subword count of each distinct pre-token, or -1 if it is not in ``common``."""
    indices = pc.index_in(common["pre_token"], pre_tokens)
    counts = np.full(len(pre_tokens), -1)
    counts[indices.drop_null().to_numpy()] = (
        common["pieces"].filter(indices.is_valid()).to_numpy()
    )
    return counts
