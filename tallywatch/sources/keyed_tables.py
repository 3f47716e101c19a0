"""Keyed tables for incrementally updated state, such as running totals or address labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from tallywatch.sources.tables import MAX_APPENDS, CommitMarkers, Table

_KEY, _LAYERS = "key", "layers"


class KeyedTable:
    """A merge-on-read table that exposes the latest row for each key.

    Each upsert appends a delta layer containing only its own rows, regardless of table size.
    Layers are merged at read time and compacted once there are too many.

    Args:
        schema: DDL schema for a new table. If omitted, the table must already exist.
        key: primary key columns for a new table. Keys are compared with null-safe equality.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        key: Sequence[str] = (),
    ) -> None:
        self._changes = Table(
            spark, path, schema and f"{schema}, _layer int, _removed boolean"
        )
        if not is_keyed(self._changes):
            if not key:
                raise ValueError(f"the table at {path} has no key")
            self._changes.set_marks({_KEY: ",".join(key), _LAYERS: 0})
        self.key = self._changes.marks[_KEY].split(",")

    @property
    def layers(self) -> int:
        """The number of delta layers to merge on read."""
        return self._changes.marks[_LAYERS]

    def has(self, marks: CommitMarkers | None) -> bool:
        """Return whether an upsert with these markers has been committed."""
        return self._changes.has(marks)

    def read(
        self, matching: DataFrame | None = None, where: Column | None = None
    ) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys.

        Args:
            matching: keep only rows whose key columns match a row of this DataFrame.
            where: a predicate applied before the merge. Once a row satisfies it, all later rows
                for that key must too.
        """
        df = self._changes.read(matching)
        if where is not None:
            df = df.filter(where | col("_removed").isNotNull())
        if self.layers > 1:
            latest_row = max_by(struct(*df.columns), "_layer")
            df = df.groupBy(*self.key).agg(latest_row.alias("row")).select("row.*")
        return _drop_tombstones(df)

    def unmerged(self, matching: DataFrame | None = None) -> DataFrame:
        """Read without merging layers. Avoids a shuffle but may include superseded rows."""
        return _drop_tombstones(self._changes.read(matching))

    def written_with(self, marks: CommitMarkers) -> DataFrame:
        """Return the rows written by the upsert with these commit markers."""
        return _drop_tombstones(self._changes.written_with(marks))

    def upsert(
        self,
        updates_df: DataFrame,
        removed: DataFrame | None = None,
        marks: CommitMarkers | None = None,
        max_layers: int = MAX_APPENDS,
    ) -> None:
        """Insert or update rows and delete the keys in ``removed``.

        Each key may appear at most once across both inputs.
        """
        if self.has(marks):
            return
        if removed is not None:
            tombstones_df = removed.select(*self.key, lit(True).alias("_removed"))
            updates_df = updates_df.unionByName(tombstones_df, allowMissingColumns=True)
        layer = self.layers + 1
        updates_df = updates_df.withColumn("_layer", lit(layer))
        self._changes.append(updates_df, {**(marks or {}), _LAYERS: layer})
        if layer > max_layers:
            self.compact()

    def compact(self) -> None:
        """Merge all delta layers into one."""
        self._changes.replace(self.read().withColumn("_layer", lit(1)), {_LAYERS: 1})


def is_keyed(table: Table) -> bool:
    """Return whether the table stores the change log of a ``KeyedTable``."""
    return _KEY in table.marks


def open_table(spark: SparkSession, path: str) -> Table | KeyedTable:
    """Open an existing table as a ``KeyedTable`` if it has a key, otherwise as a ``Table``."""
    table = Table(spark, path)
    return KeyedTable(spark, path) if is_keyed(table) else table


def _drop_tombstones(changes_df: DataFrame) -> DataFrame:
    return changes_df.filter(col("_removed").isNull()).drop("_layer", "_removed")
