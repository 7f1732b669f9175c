"""A catalog-backed table store with atomic replace and atomic append.

Tables are external Parquet tables in Spark's catalog, one database per layer
(for example ``raw`` and ``analytics``).  Data files are never rewritten in
place:

* **replace** writes the new contents to a fresh folder and then points the
  table at it with ``ALTER TABLE ... SET LOCATION``; a job that fails while
  writing leaves the table exactly as it was;
* **append** (tables partitioned by ``_load_id``) writes each load to its own
  fresh folder first, for every table of the load, and only then registers the
  folders as partitions; bad data or a failed job therefore changes nothing;
* **partition overwrite** (tables partitioned by a business key such as a date)
  writes the new partitions to a fresh folder and then points the table at them,
  one by one, so that a stop leaves each partition old or new, never empty;
* **delete** rewrites only the partitions that hold matching rows.

The partition registrations of one multi-table load are separate catalog
operations; a crash between them is visible (one writer is assumed).
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.session import scratch_path

LOAD_ID = "_load_id"
_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def new_load_id() -> str:
    return uuid.uuid4().hex


@dataclass
class StagedLoad:
    """Rows of one load written to their own folder, not yet visible."""

    table: str
    load_id: str
    location: str


class Warehouse:
    """Tables of one warehouse under ``root``; database names start with ``namespace``."""

    def __init__(self, spark: SparkSession, root: str, namespace: str = "lakeshore"):
        if not _NAME.match(namespace):
            raise ValueError(f"bad namespace {namespace!r}")
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> "Warehouse":
        """A new, empty warehouse under the session's checkpoint folder."""
        tag = uuid.uuid4().hex[:10]
        return cls(spark, scratch_path(spark, label), f"{label}_{tag}")

    # ------------------------------------------------------------------ names
    def table(self, layer: str, name: str) -> str:
        """Qualified name of ``layer.name``; creates the layer's database if absent."""
        if not (_NAME.match(layer) and _NAME.match(name)):
            raise ValueError(f"bad table name {layer}.{name}")
        db = f"{self.namespace}_{layer}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/{layer}'")
        return f"{db}.{name}"

    def _home(self, table: str) -> str:
        db, name = table.split(".")
        layer = db[len(self.namespace) + 1:]
        return f"{self.root}/{layer}/{name}"

    def _fresh(self, table: str, kind: str) -> str:
        return f"{self._home(table)}/{kind}-{uuid.uuid4().hex}"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(table)

    def read(self, table: str) -> DataFrame:
        return self.spark.table(table)

    def partition_columns(self, table: str) -> list[str]:
        return [c.name for c in self.spark.catalog.listColumns(table) if c.isPartition]

    # ---------------------------------------------------------------- create
    def create_table(self, table: str, schema: T.StructType, replace: bool = False,
                     partition_by: list[str] | None = None, properties: dict[str, str] | None = None) -> str:
        """Create an empty table; with ``replace`` an existing one is replaced by
        an empty one (its load history goes with it), else it is kept."""
        if self.exists(table):
            if not replace:
                return table
            self.spark.sql(f"DROP TABLE {table}")
        location = self._fresh(table, "v")
        parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        self.spark.sql(f"CREATE TABLE {table} ({_ddl(schema)}) USING parquet{parts} "
                       f"LOCATION '{location}'" + (f" TBLPROPERTIES ({_pairs(properties)})" if properties else ""))
        return table

    def set_properties(self, table: str, properties: dict[str, str]) -> None:
        """Note facts about a table beside it in the catalog, in one step."""
        self.spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ({_pairs(properties)})")

    def properties(self, table: str) -> dict[str, str]:
        return {r["key"]: r["value"] for r in self.spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}

    def create_append_table(self, table: str, schema: T.StructType, replace: bool = False) -> str:
        """A table that grows by atomic loads, partitioned by ``_load_id``."""
        full = T.StructType([f for f in schema.fields if f.name != LOAD_ID]
                            + [T.StructField(LOAD_ID, T.StringType())])
        return self.create_table(table, full, replace=replace, partition_by=[LOAD_ID])

    def create_view(self, view: str, tables: list[str], columns: list[str]) -> str:
        """Let readers see some columns of one or more stored tables under one name."""
        if not self.exists(view):
            names = ", ".join(f"`{c}`" for c in columns)
            self.spark.sql(f"CREATE VIEW {view} AS " + " UNION ALL ".join(f"SELECT {names} FROM {t}" for t in tables))
        return view

    # --------------------------------------------------------------- replace
    def replace_table(self, table: str, df: DataFrame) -> str:
        """Replace a table's rows (and schema) with ``df`` in one step."""
        location = self._fresh(table, "v")
        df.write.mode("errorifexists").parquet(location)
        if self.exists(table) and not self.partition_columns(table) and self.read(table).dtypes == df.dtypes:
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        else:
            # Other columns need another table; it is complete before the old one goes.
            new = f"{table}_{uuid.uuid4().hex[:8]}"
            self.spark.sql(f"CREATE TABLE {new} ({_ddl(df.schema)}) USING parquet LOCATION '{location}'")
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")
            self.spark.sql(f"ALTER TABLE {new} RENAME TO {table}")
        self.spark.catalog.refreshTable(table)
        return table

    def create_dealt_table(self, table: str, df: DataFrame, key: str, parts: int) -> str:
        """Create a table of ``df`` whose rows are dealt by ``key`` into ``parts`` files.

        Steps that compare the rows of one key read it without a shuffle.
        """
        df.repartition(parts, key).write.bucketBy(parts, key).option("path", self._fresh(table, "v")).saveAsTable(table)
        return table

    def materialize(self, df: DataFrame, table: str, kind: str = "view") -> DataFrame:
        """Keep a model as ``ephemeral`` (composed into its readers' plans),
        ``view`` (a temporary view named after the table) or ``table``
        (stored, replacing the previous contents); returns the model."""
        if kind == "ephemeral":
            return df
        if kind == "view":
            df.createOrReplaceTempView(table.split(".")[-1])
            return df
        if kind == "table":
            self.replace_table(table, df)
            return self.read(table)
        raise ValueError(f"unknown materialization {kind!r}")

    # ---------------------------------------------------------------- append
    def stage(self, table: str, df: DataFrame, load_id: str) -> StagedLoad:
        """Write one load's rows to a fresh folder without making them visible."""
        columns = [f.name for f in self.read(table).schema.fields if f.name != LOAD_ID]
        location = self._fresh(table, f"load-{load_id}")
        df.select(*columns).write.mode("errorifexists").parquet(location)
        return StagedLoad(table, load_id, location)

    def commit(self, staged: list[StagedLoad]) -> None:
        """Make staged loads visible, each as one new partition.

        A load id that is already registered is left as it is, so committing
        the same deterministic load id twice (a retried stream batch) adds
        its rows once.
        """
        for s in staged:
            self.spark.sql(f"ALTER TABLE {s.table} ADD IF NOT EXISTS PARTITION ({LOAD_ID}='{s.load_id}') "
                           f"LOCATION '{s.location}'")
        for table in {s.table for s in staged}:
            self.spark.catalog.refreshTable(table)

    def write_scratch(self, df: DataFrame, label: str) -> str:
        """Write rows that several later steps read to a fresh folder of the checkpoint storage."""
        path = scratch_path(self.spark, label)
        df.write.parquet(path)
        return path

    def append(self, table: str, df: DataFrame, load_id: str | None = None) -> str:
        load_id = load_id or new_load_id()
        self.commit([self.stage(table, df, load_id)])
        return load_id

    def atomic_load(self, frames_by_table: dict[str, DataFrame], load_id: str | None = None) -> str:
        """Append to several tables so that a failure in any write changes none."""
        load_id = load_id or new_load_id()
        staged = [self.stage(t, df, load_id) for t, df in frames_by_table.items()]
        self.commit(staged)
        return load_id

    # ----------------------------------------------------- partition overwrite
    def overwrite_partitions(self, table: str, df: DataFrame) -> list[dict]:
        """Replace exactly the partitions present in ``df``, and return their values.

        The new partitions are complete in a fresh folder before the table points at
        them, one catalog operation each (a table without partitions gets all in one).
        Whenever a run stops, every partition holds either its old or its new rows.
        """
        parts = self.partition_columns(table)
        root = self._fresh(table, "p")
        # Rebalancing on the partition columns writes one file per small
        # partition; adaptive execution splits a partition that is too large.
        columns = [f.name for f in self.read(table).schema.fields]
        df.select(*columns).hint("rebalance", *parts).write.mode("errorifexists").partitionBy(*parts).parquet(root)
        written = self.spark.read.schema(self.read(table).schema).parquet(root)
        folder = F.regexp_extract("_metadata.file_path", "^(.*)/[^/]*$", 1)
        places = [(dict(zip(parts, values)), location)
                  for *values, location in written.select(*parts, folder).distinct().collect()]
        if self.has_partitions(table):
            for values, location in places:
                self._point_partition(table, values, location)
        elif places:
            self.spark.sql(f"ALTER TABLE {table} ADD " + " ".join(
                f"PARTITION ({_spec(values)}) LOCATION '{location}'" for values, location in places))
        self.spark.catalog.refreshTable(table)
        return [values for values, _ in places]

    def has_partitions(self, table: str) -> bool:
        return bool(self.spark.sql(f"SHOW PARTITIONS {table}").take(1))

    def _point_partition(self, table: str, values: dict, location: str) -> None:
        """Let one partition, new or not, consist of the files in ``location``."""
        self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION ({_spec(values)}) LOCATION '{location}'")
        self.spark.sql(f"ALTER TABLE {table} PARTITION ({_spec(values)}) SET LOCATION '{location}'")

    def drop_partition(self, table: str, values: dict) -> None:
        """Take one partition out of a table, if it is there."""
        self.spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({_spec(values)})")
        self.spark.catalog.refreshTable(table)

    # ---------------------------------------------------------------- delete
    def delete_rows(self, table: str, predicate: Column | None = None) -> None:
        """Delete all rows, or those where ``predicate`` is true (NULL keeps the row).

        The table and its definition stay.  In a partitioned table only the
        partitions holding matching rows are rewritten.
        """
        parts = self.partition_columns(table)
        current = self.read(table)
        if not parts:
            kept = current.limit(0) if predicate is None \
                else current.where(~F.coalesce(predicate, F.lit(False)))
            location = self._fresh(table, "v")
            kept.write.mode("errorifexists").parquet(location)
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
            self.spark.catalog.refreshTable(table)
            return
        if predicate is None:
            specs = [r[0] for r in self.spark.sql(f"SHOW PARTITIONS {table}").collect()]
            for spec in specs:
                self.spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({_spec_sql(spec)})")
            self.spark.catalog.refreshTable(table)
            return
        hit = F.coalesce(predicate, F.lit(False))
        affected = [tuple(r) for r in current.where(hit).select(*parts).distinct().collect()]
        if not affected:
            return
        match = F.lit(False)
        for values in affected:
            cond = F.lit(True)
            for c, v in zip(parts, values):
                cond = cond & F.col(c).eqNullSafe(F.lit(v))
            match = match | cond
        root = self._fresh(table, "rewrite")
        kept = current.where(match & ~hit)
        kept.write.mode("errorifexists").partitionBy(*parts).parquet(root)
        survivors = {tuple(r) for r in self.spark.read.parquet(root).select(*parts).distinct().collect()} \
            if kept.take(1) else set()
        for values in affected:
            spec = ", ".join(f"{c}='{v}'" for c, v in zip(parts, values))
            if values in survivors:
                path = "/".join(f"{c}={v}" for c, v in zip(parts, values))
                self.spark.sql(f"ALTER TABLE {table} PARTITION ({spec}) SET LOCATION '{root}/{path}'")
            else:
                self.spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({spec})")
        self.spark.catalog.refreshTable(table)


def _pairs(properties: dict[str, str]) -> str:
    return ", ".join(f"'{key}'='{value}'" for key, value in properties.items())


def _spec(values: dict) -> str:
    """A partition's values as SQL names them."""
    return ", ".join(f"{c}={'NULL' if v is None else repr(str(v))}" for c, v in values.items())


def _spec_sql(spec: str) -> str:
    """``a=1/b=x`` (as SHOW PARTITIONS prints it) to ``a='1', b='x'``."""
    return ", ".join(f"{k}='{v}'" for k, v in (p.split("=", 1) for p in spec.split("/")))
