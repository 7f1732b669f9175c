"""Loading staged files into append tables, once or forced.

Every loaded row carries its file's identity (``_file_path``, ``_file_size``,
``_file_modified_at``), and each table has a companion record of loaded files.
Rows and file records of one load are staged first and committed together, so
a failed load changes nothing.  If a run stops after committing rows but
before recording their files, the next run repairs the record from the rows'
own file identity instead of loading those files again.

Deleting rows keeps the record of loaded files; replacing the table clears it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeshore.tables import LOAD_ID, Warehouse, new_load_id

FILE_COLS = ["_file_path", "_file_size", "_file_modified_at"]
LOADED_FILES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("file_size", T.LongType()),
    T.StructField("modified_at", T.TimestampNTZType()),
    T.StructField("n_rows", T.LongType()),
])


def loaded_files_table(table: str) -> str:
    return f"{table}__loaded_files"


def stamp_file_identity(records: DataFrame) -> DataFrame:
    """Rename a record's ``file_path, file_size, modified_at`` to the stamp columns."""
    return (records.withColumnRenamed("file_path", "_file_path")
            .withColumnRenamed("file_size", "_file_size")
            .withColumnRenamed("modified_at", "_file_modified_at"))


def create_load_table(wh: Warehouse, table: str, schema: T.StructType, replace: bool = False) -> None:
    """Create an append table with file stamps, and its loaded-files record."""
    stamped = T.StructType(list(schema.fields) + [
        T.StructField("_file_path", T.StringType()),
        T.StructField("_file_size", T.LongType()),
        T.StructField("_file_modified_at", T.TimestampNTZType()),
        T.StructField("_line_no", T.LongType()),
    ])
    wh.create_append_table(table, stamped, replace=replace)
    wh.create_append_table(loaded_files_table(table), LOADED_FILES_SCHEMA, replace=replace)


#: Begins the load ids of :func:`copy_into`.
COPY_PREFIX = "copy-"


@dataclass
class LoadReport:
    load_id: str | None
    files_loaded: DataFrame


def _load_ids(wh: Warehouse, table: str) -> set[str]:
    """Load ids registered for a table (catalog metadata only)."""
    rows = wh.spark.sql(f"SHOW PARTITIONS {table}").collect()
    return {r[0].split("=", 1)[1] for r in rows}


def repair_loaded_files(wh: Warehouse, table: str, others: tuple[str, ...] = ()) -> list[str]:
    """Finish or discard loads that stopped between two commits.

    A load commits ``others`` first, then ``table``, and the record of its files
    last.  Without rows in ``table`` it is discarded from the others and its
    files load again; otherwise only the record is missing and is written now,
    from the files of all its tables.  Partition metadata alone tells which
    loads these are, and only their partitions are scanned.
    """
    record_table = loaded_files_table(table)
    committed = _load_ids(wh, table)
    for other in others:
        for load_id in _load_ids(wh, other) - committed:
            if load_id.startswith(COPY_PREFIX):
                wh.spark.sql(f"ALTER TABLE {other} DROP IF EXISTS PARTITION ({LOAD_ID}='{load_id}')")
                wh.spark.catalog.refreshTable(other)
    missing = sorted(committed - _load_ids(wh, record_table))
    for load_id in missing:
        rows = wh.read(table).where(F.col(LOAD_ID) == load_id).select(*FILE_COLS, F.lit(1).alias("own"))
        for other in others:
            held = wh.read(other)
            if set(FILE_COLS) <= set(held.columns):
                rows = rows.unionByName(held.where(F.col(LOAD_ID) == load_id).select(*FILE_COLS, F.lit(0).alias("own")))
        files = (rows.groupBy(*FILE_COLS).agg(F.sum("own").cast("long").alias("n_rows"))
                 .select(F.col("_file_path").alias("file_path"), F.col("_file_size").alias("file_size"),
                         F.col("_file_modified_at").alias("modified_at"), "n_rows"))
        wh.append(record_table, files, load_id=load_id)
    return missing


def pending_files(wh: Warehouse, table: str, files: DataFrame, others: tuple[str, ...] = ()) -> DataFrame:
    """Files that ``table`` hasn't loaded yet, after mending loads that stopped half-way."""
    repair_loaded_files(wh, table, others)
    identity = ["file_path", "file_size", "modified_at"]
    return files.join(wh.read(loaded_files_table(table)).select(*identity), identity, "left_anti")


def copy_into(wh: Warehouse, table: str, records: DataFrame, files: DataFrame,
              force: bool = False, extra: dict[str, DataFrame] | None = None,
              also: dict[str, DataFrame] | None = None) -> LoadReport:
    """Append parsed records of staged files to ``table``.

    ``records`` are stamped rows (the table's columns plus ``FILE_COLS`` and
    ``_line_no``); ``files`` lists the staged files (``file_path, file_size,
    modified_at``).  Without ``force`` files already recorded for the table are
    skipped.  ``extra`` adds more tables (such as a quarantine) to the same
    atomic load; their rows are restricted to the same files.  ``also`` adds
    tables whose rows are appended as given (such as summaries of this load).
    """
    record_table = loaded_files_table(table)
    if not force:
        files = pending_files(wh, table, files, (*(extra or {}), *(also or {})))
    new_files = files.select(F.col("file_path").alias("_file_path"),
                             F.col("file_size").alias("_file_size"),
                             F.col("modified_at").alias("_file_modified_at"))
    rows = records.join(new_files, FILE_COLS, "left_semi")
    counts = (rows.groupBy(*FILE_COLS).agg(F.count(F.lit(1)).alias("n_rows")))
    file_rows = (new_files.join(counts, FILE_COLS, "left")
                 .select(F.col("_file_path").alias("file_path"), F.col("_file_size").alias("file_size"),
                         F.col("_file_modified_at").alias("modified_at"),
                         F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows")))
    if not file_rows.take(1):
        return LoadReport(None, file_rows)
    load_id = COPY_PREFIX + new_load_id()
    staged = []
    for t, df in (extra or {}).items():
        staged.append(wh.stage(t, df.join(new_files, FILE_COLS, "left_semi"), load_id))
    for t, df in (also or {}).items():
        staged.append(wh.stage(t, df, load_id))
    staged += [wh.stage(table, rows, load_id), wh.stage(record_table, file_rows, load_id)]
    wh.commit(staged)  # in this order: see repair_loaded_files
    return LoadReport(load_id, file_rows)


def rows_per_file(wh: Warehouse, table: str) -> DataFrame:
    """(file_path, file_size, modified_at, rows_in_table) for every file in the table."""
    return (wh.read(table).groupBy(*FILE_COLS).agg(F.count(F.lit(1)).alias("rows_in_table"))
            .select(F.col("_file_path").alias("file_path"), F.col("_file_size").alias("file_size"),
                    F.col("_file_modified_at").alias("modified_at"), "rows_in_table"))


__all__ = ["copy_into", "create_load_table", "pending_files", "repair_loaded_files", "rows_per_file",
           "stamp_file_identity", "loaded_files_table", "LOAD_ID", "FILE_COLS"]
