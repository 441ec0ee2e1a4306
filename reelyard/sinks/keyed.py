"""Merge-on-read upserts, whose cost scales with the size of the changes rather than the table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from reelyard.operators.ranking import latest
from reelyard.operators.sizing import fits_broadcast, is_small
from reelyard.sinks.warehouse import Namespace, TableVersion


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, which ``pick`` selects by ``order`` from all rows ever merged.

    The selection depends only on row values, so merges are idempotent and independent of arrival
    order and batching. That also makes it safe for a stream to replay a batch.

    It is stored as ``<name>_base`` and ``<name>_changes``, which :meth:`read` combines. A merge appends
    to the changes, which are compacted into the base only when they exceed ``rewrite_share`` of its row count.
    """

    namespace: Namespace
    name: str
    keys: Sequence[str]
    order: Sequence[str]
    pick: Callable[[DataFrame, Sequence[str], Sequence[str]], DataFrame] = latest
    rewrite_share: float = 0.25
    max_change_folders: int = 16

    def exists(self) -> bool:
        return self._base in self.namespace.tables()

    def create(self, schema: StructType) -> Self:
        """Create an empty table if none exists, so that it can be read before the first merge."""
        if not self.exists():
            self._commit_base(TableVersion([], schema.jsonValue(), 0))
        return self

    def read(self) -> DataFrame:
        """Return the current row for each key. If the changed keys can be broadcast, unchanged rows skip the shuffle."""
        tables = self.namespace.tables()
        scan = self.namespace.warehouse.scan
        base = scan(tables[self._base])
        if not tables[self._changes].rows:
            return base
        changes = scan(tables[self._changes])
        key = struct(*self.keys)
        changed_keys = changes.select(key.alias("_changed"))
        if is_small(base) or not fits_broadcast(changed_keys):
            return self._winners(base.unionByName(changes))
        matched, unmatched = (
            base.join(changed_keys, key == col("_changed"), how)
            for how in ("left_semi", "left_anti")
        )
        return unmatched.unionByName(self._winners(matched.unionByName(changes)))

    def merge(self, df: DataFrame) -> None:
        """Upsert ``df`` by key. The first merge creates the table."""
        tables = self.namespace.tables()
        scan = self.namespace.warehouse.scan
        base = tables.get(self._base)
        if base is None or not base.rows:
            self._rewrite(df)
            return

        new_changes = self.namespace.draft(self._changes, self._winners(df))
        changes = tables[self._changes].extended_by(new_changes)
        if changes.rows > self.rewrite_share * base.rows:
            self._rewrite(scan(base.extended_by(changes)))
        elif len(changes.folders) > self.max_change_folders:
            self.namespace.replace({self._changes: self._winners(scan(changes))})
        elif new_changes.rows:
            self.namespace.commit({self._changes: changes})

    @property
    def _base(self) -> str:
        return f"{self.name}_base"

    @property
    def _changes(self) -> str:
        return f"{self.name}_changes"

    def _winners(self, df: DataFrame) -> DataFrame:
        return self.pick(df, self.keys, self.order)

    def _rewrite(self, df: DataFrame) -> None:
        self._commit_base(self.namespace.draft(self._base, self._winners(df)))

    def _commit_base(self, base: TableVersion) -> None:
        self.namespace.commit(
            {self._base: base, self._changes: TableVersion([], base.schema, 0)}
        )
