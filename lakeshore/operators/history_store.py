"""A stored type-2 history in two parts: open versions by key, closed ones append-only.

A snapshot run compares its source with the open versions only.  It writes the
versions that it closes, each run to its own partition of the closed table, and
rewrites the buckets of open versions that change.  Closed versions are never
read or written again.  A view joins both parts to the full history.

A run takes effect in one catalog operation, which notes the finished changes
beside the open table; before it, the history is unchanged.  What follows can
be repeated, so the next run, or ``finish``, completes a run that was stopped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.operators import history
from lakeshore.operators.keyed_store import BUCKETS, KeyedStore
from lakeshore.tables import Warehouse, new_load_id

VERSION_FIELDS = [T.StructField("scd_id", T.StringType())] + [
    T.StructField(c, T.TimestampNTZType()) for c in ("updated_at", "valid_from", "valid_to")]
_PENDING = "history.pending_run"


class HistoryStore:
    """The history of one source: ``layer.name`` is the view that readers use."""

    def __init__(self, wh: Warehouse, layer: str, name: str, source: T.StructType, key: str,
                 updated_at: str = "ts", buckets: int = BUCKETS):
        self.wh, self.key, self.updated_at = wh, key, updated_at
        self.schema = T.StructType(source.fields + VERSION_FIELDS)
        self.open = KeyedStore(wh, wh.table(layer, f"{name}_open"), self.schema, [key], buckets=buckets)
        self.closed = wh.create_append_table(wh.table(layer, f"{name}_closed"), self.schema)
        self.view = wh.create_view(wh.table(layer, name), [self.open.table, self.closed], self.schema.fieldNames())

    def versions(self) -> DataFrame:
        return self.wh.read(self.view)

    def snapshot(self, source: DataFrame, run_ts: dt.datetime | None = None, hard_deletes: bool = False) -> None:
        """One run over ``source``, by the rules of :func:`lakeshore.operators.history.snapshot`."""
        self.finish()
        if self.open.is_empty():  # nothing to close; a run stopped here is completed by running it again
            self.open.fill(history.snapshot(None, source, self.key, self.updated_at, run_ts, hard_deletes))
            return
        changes = history.snapshot(self.open.rows(), source, self.key, self.updated_at, run_ts=run_ts,
                                   hard_deletes=hard_deletes, changes_only=True)
        run = new_load_id()
        path = f"{self.wh.root}/runs/{run}"
        changes.withColumn("closed", F.col("valid_to").isNotNull()).write.partitionBy("closed").parquet(path)
        self.wh.set_properties(self.open.table, {_PENDING: f"{run} {path}"})
        self.finish()

    def finish(self) -> None:
        """Complete the last run if it was stopped after its changes had been noted."""
        pending = self.wh.properties(self.open.table).get(_PENDING)
        if not pending:
            return
        run, path = pending.split(" ", 1)
        changes = self.wh.spark.read.schema(T.StructType(self.schema.fields + [T.StructField("closed", T.BooleanType())])) \
            .parquet(path)
        self._add_closed(run, changes.where("closed"))
        self.open.put(changes.where(~F.col("closed")), replacing=changes)
        self.wh.set_properties(self.open.table, {_PENDING: ""})

    def _add_closed(self, run: str, versions: DataFrame) -> None:
        if versions.take(1):
            self.wh.commit([self.wh.stage(self.closed, versions, run)])
