"""Typed scans of the extract and writes of new snapshots.

A data set is a folder holding one Parquet file or folder per table, named
``<table>.parquet``.  Snapshots written by the change jobs use the same layout,
so any job can read the output of another.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from trencher.sources import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of the extract with its fixed schema.

    The schema is declared, not inferred, so Catalyst knows the column types
    before touching the files and prunes unread columns at the scan.
    """
    schema = schemas.TABLES.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def load_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read a table from an operational database in parallel ranges of a numeric key.

    Each of ``partitions`` tasks reads one slice of ``[lower, upper]``, so
    the database is never read through a single connection; rows outside
    the bounds land in the first and last slices.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower))
        .option("upperBound", str(upper))
        .option("numPartitions", str(partitions))
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()


def load_tables(spark: SparkSession, root: str, *names: str) -> tuple[DataFrame, ...]:
    return tuple(load_table(spark, root, n) for n in names)


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables, named in ``spark.checkpoint.dir``."""
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        raise ValueError("start the session with spark.checkpoint.dir set to a folder that all executors share")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def path_status(spark: SparkSession, path: str) -> str | None:
    """``file`` or ``folder``, or None if nothing is there; asks the path's own file system."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not system.exists(location):
        return None
    return "file" if system.getFileStatus(location).isFile() else "folder"


def new_output_folder(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder, one per run of a job."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, root: str, name: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as table ``name`` under ``root`` and return it read back.

    Reading the written files back cuts the lineage: later stages restart from
    the files, not from the whole plan, when an executor is lost.  The default
    mode refuses to overwrite, because a snapshot must never replace a path
    that is still being read.
    """
    path = table_path(root, name)
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def export_report(df: DataFrame, path: str, fmt: str = "json") -> str:
    """Write report rows with NULL fields kept, as JSON lines or Parquet."""
    writer = df.write.mode("errorifexists")
    if fmt == "json":
        writer.option("ignoreNullFields", "false").json(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown export format: {fmt}")
    return path
