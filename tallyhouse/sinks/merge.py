"""Merge-on-read tables that keep one row per key.

A merge deduplicates the incoming rows and appends them as a new layer without reading stored data,
so its cost depends only on its input. Reads deduplicate across layers. Once a partition has many
layers, the newest are compacted; a large older layer is included only when they approach its size.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.folders import Folder
from tallyhouse.operators.aggregates import keep_first, keep_last
from tallyhouse.sinks.store import TableStore, Table

_MAX_LAYERS = 8
# A layer is compacted with the newer ones if it is at most this multiple of their combined size.
_COMPACTION_RATIO = 2


@dataclass(frozen=True, eq=False, kw_only=True)
class MergedTable(Table):
    """A table that keeps the last or first row per key, by ``order``, across all merges."""

    keys: Sequence[str]
    order: Sequence[str]
    last_wins: bool = True

    def resolve(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the last row if ``last_wins`` and otherwise the first."""
        return (keep_last if self.last_wins else keep_first)(df, self.keys, self.order)


def merge_into(store: TableStore, table: MergedTable, incoming: DataFrame) -> None:
    """Upsert rows within the caller's transaction. Each key must map to a single partition.

    Stored rows retain their ``order`` columns and are ranked against new rows, so merges are
    idempotent and the result does not depend on how rows are batched or the order they arrive in.
    """
    merge_rule = {
        "keys": table.keys,
        "order": table.order,
        "last_wins": table.last_wins,
    }
    store.notes.setdefault("merged", {})[table.name] = merge_rule
    partitions_to_compact = [
        layers for layers in store.layers(table) if len(layers) >= _MAX_LAYERS
    ]
    if partitions_to_compact:
        store.compact(
            table,
            [
                path
                for layers in partitions_to_compact
                for path in _select_layers_to_compact(store, layers)
            ],
        )
    store.append(table, table.resolve(table.conform(incoming)))


def get_stored_tables(store: TableStore) -> dict[str, Table]:
    """Return the store's tables by name, restoring the merge rule of each merged table."""
    tables = store.tables()
    for name, merge_rule in store.notes.get("merged", {}).items():
        tables[name] = MergedTable(name, tables[name].columns, **merge_rule)
    return tables


def _select_layers_to_compact(
    store: TableStore, layers: Sequence[str]
) -> Sequence[str]:
    sizes = [Folder(store.spark, path).size() for path in layers]
    start = len(layers) - 2
    while start > 0 and sizes[start - 1] <= _COMPACTION_RATIO * sum(sizes[start:]):
        start -= 1
    return layers[start:]
