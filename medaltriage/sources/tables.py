"""Reading the input tables and writing the jobs' own tables.

Input tables live as ``{root}/{name}.parquet``.  A table that the jobs write is made of folders
below ``{warehouse}/{name}``, and the warehouse keeps a small list of commits: each names the
folders it added to tables and the folders it replaced.  Readers take the folders that nothing
replaced.  So a write that fails changes nothing, an append keeps its rows while another job
rewrites the table, and one commit can change several tables at once.  Everything goes through
Spark's readers and writers, so any storage that Spark reaches can serve as the warehouse.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

COMMIT = "id string, added array<struct<name:string,folder:string,rows:long,bucket:string>>, replaced array<string>"
#: Hash buckets of tables that are updated by key.  A table may be given another number at any
#: time; its next update then lays it out anew.
BUCKETS = 16


def source_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """An input table ``name`` under ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def live_folders(spark: SparkSession, warehouse: str) -> dict[str, list[Row]]:
    """Per table of the warehouse, its current folders and their rows.

    Of two rewrites of the same folders the first counts; the other changes nothing, and neither
    does a commit whose id was there before."""
    try:
        commits = (spark.read.schema(COMMIT).json(f"{warehouse.rstrip('/')}/table-commits")
                   .select("*", "_metadata.file_modification_time").collect())
    except AnalysisException as failure:
        if failure.getCondition() != "PATH_NOT_FOUND":
            raise
        return {}
    gone, seen, live = set(), set(), {}
    for commit in sorted(commits, key=lambda c: (c.file_modification_time, c.id)):
        if commit.id not in seen and gone.isdisjoint(commit.replaced):
            seen.add(commit.id)
            gone.update(commit.replaced)
            for added in commit.added:
                live.setdefault(added.name, []).append(added)
    return {name: [f for f in folders if f.folder not in gone] for name, folders in live.items()}


def _load(spark: SparkSession, warehouse: str, folders: list[str], fmt: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read.format(fmt)
    return (reader.schema(schema) if schema else reader).load([f"{warehouse.rstrip('/')}/{folder}" for folder in folders])


def scan_table(spark: SparkSession, warehouse: str, name: str, fmt: str = "parquet") -> DataFrame:
    """A table this library wrote, read back by name."""
    folders = live_folders(spark, warehouse).get(name)
    if not folders:
        raise LookupError(f"no table {name} in {warehouse}")
    return _load(spark, warehouse, [f.folder for f in folders], fmt)


def table_exists(spark: SparkSession, warehouse: str, name: str) -> bool:
    return name in live_folders(spark, warehouse)


def _store(df: DataFrame, warehouse: str, name: str, fmt: str, partition_by: list[str] | None = None) -> Row:
    """Writes rows into a new folder that no reader knows of yet."""
    counted, folder = Observation(), f"{name}/data-{uuid.uuid4().hex[:12]}"
    writer = df.observe(counted, F.count(F.lit(1)).alias("rows")).write.format(fmt)
    (writer.partitionBy(*partition_by) if partition_by else writer).save(f"{warehouse.rstrip('/')}/{folder}")
    return Row(name=name, folder=folder, rows=counted.get.get("rows", 0), bucket=None)


def _commit(spark: SparkSession, warehouse: str, added: list[Row], replaced: list[str], once: str | None = None) -> bool:
    """Makes stored folders part of their tables; False if another job replaced the same ones first."""
    entry = spark.createDataFrame([(once or uuid.uuid4().hex, added, replaced)], COMMIT)
    entry.coalesce(1).write.mode("append").json(f"{warehouse.rstrip('/')}/table-commits")
    return not replaced or added[0].folder in {f.folder for f in live_folders(spark, warehouse).get(added[0].name, [])}


def ensure_table(spark: SparkSession, warehouse: str, name: str, schema: StructType, fmt: str = "parquet") -> None:
    """Create an empty table with ``schema`` if none exists; existing rows survive."""
    if not table_exists(spark, warehouse, name):
        append_table(spark.createDataFrame([], schema), warehouse, name, fmt)


def append_table(df: DataFrame, warehouse: str, name: str, fmt: str = "parquet") -> None:
    """Add ``df``'s rows to a table, creating it when absent."""
    _commit(df.sparkSession, warehouse, [_store(df, warehouse, name, fmt)], [])


def append_once(rows: dict[str, DataFrame], warehouse: str, once: str) -> None:
    """Add rows to several tables in one commit named ``once``; a commit of that name made
    earlier counts instead.  So a micro-batch that is repeated after a stop adds nothing twice."""
    stored = [_store(df, warehouse, name, "parquet") for name, df in rows.items()]
    _commit(next(iter(rows.values())).sparkSession, warehouse, stored, [], once)


def overwrite_table(df: DataFrame, warehouse: str, name: str, fmt: str = "parquet",
                    partition_by: list[str] | None = None) -> DataFrame:
    """Replace whatever a table holds with ``df``, and return the written rows.  For rows
    computed from the table itself use :func:`rewrite_table`, which loses no appended row.
    Replaced folders stay on storage until they are removed by hand."""
    spark, stored = df.sparkSession, _store(df, warehouse, name, fmt, partition_by)
    while not _commit(spark, warehouse, [stored], [f.folder for f in live_folders(spark, warehouse).get(name, [])]):
        pass
    return _load(spark, warehouse, [stored.folder], fmt, df.schema)


def rewrite_table(spark: SparkSession, warehouse: str, name: str, change: Callable[[DataFrame], dict[str, DataFrame]],
                  start: DataFrame | None = None, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Replace a table's rows with what ``change`` makes of them.

    ``change`` returns rows by table name: those of ``name`` replace the old ones, those of other
    tables are appended to them in the same commit, so a job that is stopped and run again adds
    nothing twice.  Rows that other jobs append meanwhile stay; if another job rewrote the table
    meanwhile, ``change`` runs again on the new rows.  An absent table starts from ``start``.
    Returns the written rows by table name."""
    while True:
        folders = [f.folder for f in live_folders(spark, warehouse).get(name, [])]
        rows = change(_load(spark, warehouse, folders, fmt) if folders or start is None else start)
        stored = [_store(df, warehouse, table, fmt) for table, df in sorted(rows.items(), key=lambda r: r[0] != name)]
        if _commit(spark, warehouse, stored, folders):
            return {s.name: _load(spark, warehouse, [s.folder], fmt, rows[s.name].schema) for s in stored}


def update_table(spark: SparkSession, warehouse: str, name: str, key: str, changed: DataFrame,
                 change: Callable[[DataFrame], DataFrame], start: DataFrame, buckets: int = BUCKETS) -> None:
    """Like :func:`rewrite_table`, for changes to few keys of a table kept in hash buckets of ``key``.

    Only the buckets that hold keys of ``changed`` are read and written again, and rows appended
    since the last update, which thereby move into buckets.  ``change`` gets these rows."""
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    touched = {f"{r.bucket} of {buckets}" for r in changed.select(bucket.alias("bucket")).distinct().collect()}
    while True:
        live = live_folders(spark, warehouse).get(name, [])
        kept = {f"{i} of {buckets}" for i in range(buckets)} - touched
        old = [f.folder for f in live if f.bucket not in kept]
        rows = change(_load(spark, warehouse, old, "parquet", start.schema) if old else start.limit(0) if live else start)
        # Rebalanced, so that each bucket gets few files, and a large one is written by several tasks.
        whole = _store(rows.withColumn("_bucket", bucket).hint("rebalance", "_bucket"), warehouse, name, "parquet", ["_bucket"])
        counts = (spark.read.schema("_bucket int").parquet(f"{warehouse.rstrip('/')}/{whole.folder}").groupBy("_bucket").count().collect()
                  if whole.rows else [])
        added = [Row(name=name, folder=f"{whole.folder}/_bucket={r._bucket}", rows=r["count"], bucket=f"{r._bucket} of {buckets}") for r in counts]
        if _commit(spark, warehouse, added or [_store(start.limit(0), warehouse, name, "parquet")], old):
            return


def run_sql(spark: SparkSession, text: str, args: dict | None = None,
            views: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run SQL over named DataFrames with bound parameters (never spliced values)."""
    for view, frame in (views or {}).items():
        frame.createOrReplaceTempView(view)
    return spark.sql(text, args=args)
