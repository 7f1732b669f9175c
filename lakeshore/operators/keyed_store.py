"""Tables with one row per key, of which a change rewrites only the parts it touches.

A store is a table partitioned by a value computed from each row's key: by
default one of a fixed number of hash buckets, else an expression such as the
month of a date.  A small delivery reads and writes the parts of its own keys
and leaves all other files as they are.

A stop between the catalog operations of one change leaves each part old or new.
All changes here can be repeated, so running the same change again completes it.
One writer at a time is assumed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.operators.prices import latest_per_key
from lakeshore.tables import Warehouse

PART = "_part"

#: Buckets of a new store.  A bucket should fit a few files: give large stores more of them.
BUCKETS = 16
_BUCKETS_NOTE = "keyed_store.buckets"


class KeyedStore:
    """One stored table with at most one row per key; created empty if absent.

    ``part`` computes a row's part from key columns (NULL: a part of its own).
    The number of hash buckets is fixed when the table is created.
    """

    def __init__(self, wh: Warehouse, table: str, schema: T.StructType, keys: list[str],
                 part: Column | None = None, buckets: int = BUCKETS):
        self.wh, self.table, self.keys = wh, table, keys
        self.columns = schema.fieldNames()
        wh.create_table(table, T.StructType(schema.fields + [T.StructField(PART, T.StringType())]),
                        partition_by=[PART], properties={_BUCKETS_NOTE: str(buckets)})
        noted = wh.properties(table).get(_BUCKETS_NOTE)
        if noted is None:
            raise ValueError(f"{table} exists and isn't a keyed store")
        value = F.pmod(F.xxhash64(*keys), F.lit(int(noted))) if part is None else part
        self._part = F.coalesce(value.cast("string"), F.lit("none"))

    def rows(self) -> DataFrame:
        return self.wh.read(self.table).select(*self.columns)

    def sharing_parts(self, parts: list[str]) -> DataFrame:
        """The stored rows of some parts; no other file is read."""
        return self.wh.read(self.table).where(F.col(PART).isin(parts))

    def parts_of(self, rows: DataFrame) -> list[str]:
        """The parts that hold the keys of ``rows``: at most as many as the store has."""
        return [part for part, in rows.select(self._part).distinct().collect()]

    def is_empty(self) -> bool:
        return not self.wh.has_partitions(self.table)

    def fill(self, rows: DataFrame) -> list[str]:
        """Store the first rows of an empty store (one per key), which are read once."""
        written = self.wh.overwrite_partitions(self.table, rows.select(*self.columns, self._part.alias(PART)))
        return [part[PART] for part in written]

    def put(self, rows: DataFrame, replacing: DataFrame | None = None) -> list[str]:
        """Store ``rows`` (one per key) in place of the rows that have the same keys.

        Keys of ``replacing`` (default: ``rows``), which holds those of ``rows``, lose their
        stored row; those without a new row vanish.  Both are read more than once, so pass
        stored or persisted rows.  Returns the parts that were rewritten.
        """
        gone = (rows if replacing is None else replacing).select(*self.keys)
        parts = self.parts_of(gone)
        if not parts:
            return []
        kept = self._without(self.sharing_parts(parts), gone)
        written = self.wh.overwrite_partitions(
            self.table, kept.unionByName(rows.select(*self.columns, self._part.alias(PART))))
        for part in set(parts) - {part[PART] for part in written}:
            self.wh.drop_partition(self.table, {PART: part})
        return parts

    def keep_latest(self, rows: DataFrame, order: list[str]) -> list[str]:
        """Upsert: each key keeps the row, stored or new, that is greatest in ``order``.

        Repeated and out-of-order deliveries give the same store, and keys that don't
        change cost no writing.  Returns the parts that were rewritten.
        """
        values = [c for c in self.columns if c not in self.keys]
        newest = latest_per_key(rows, self.keys, order, values)
        if self.is_empty():
            return self.fill(newest)
        delivered = self._kept(newest, "delivery")
        stored = self.sharing_parts(self.parts_of(delivered)).select(*self.keys, *order)
        changed = self._without(delivered, stored, F.struct(*[F.col(f"_s_{c}").alias(c) for c in order])
                                >= F.struct(*order))
        return self.put(self._kept(changed, "changes"))

    def _kept(self, rows: DataFrame, label: str) -> DataFrame:
        return self.wh.spark.read.schema(rows.schema).parquet(self.wh.write_scratch(rows, label))

    def _without(self, rows: DataFrame, others: DataFrame, condition: Column | None = None) -> DataFrame:
        """The rows whose key isn't among ``others``, or only where ``condition`` fails; NULL keys are equal."""
        renamed = others.select(*[F.col(c).alias(f"_s_{c}") for c in others.columns])
        match = F.lit(True) if condition is None else condition
        for key in self.keys:
            match = match & F.col(key).eqNullSafe(F.col(f"_s_{key}"))
        return rows.join(renamed, match, "left_anti")
