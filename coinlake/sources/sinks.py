"""Table sinks: hour-partitioned marts with partition-level refresh, date
folders replaced on rerun, append loads and quarantine tables.

Tables are plain Parquet folders. Dynamic partition overwrite replaces only
the partitions present in the written data; it is not atomic across
partitions, so each table has one writer at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

HOUR_FOLDER_FORMAT = "yyyy-MM-dd'T'HH"


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a readable table (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def ensure_table(spark: SparkSession, path: str, schema: StructType, partition_by: list[str] | None = None) -> None:
    """Create an empty table with ``schema`` at ``path`` if none exists."""
    if table_exists(spark, path):
        return
    writer = spark.createDataFrame([], schema).write.mode("ignore")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def with_hour_partition(df: DataFrame, time_col: str, part_col: str) -> DataFrame:
    """Add the hour partition column (``yyyy-MM-ddTHH`` of ``time_col``)."""
    return df.withColumn(part_col, F.date_format(F.date_trunc("hour", F.col(time_col)), HOUR_FOLDER_FORMAT))


def writer_tasks(df: DataFrame) -> int:
    """Tasks for a partitioned write: at least the shuffle width, and at
    least four per core, fixed so adaptive execution does not merge a
    many-folder write into a handful of tasks that open files one by one."""
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(shuffle, 4 * spark.sparkContext.defaultParallelism)


def write_hour_partitioned(
    df: DataFrame, path: str, time_col: str, part_col: str, cluster_by: str = "symbol", replace_all: bool = False,
    files_per_hour: int = 1,
) -> None:
    """Write ``df`` partitioned by the hour of ``time_col``, rows ordered by
    ``cluster_by`` inside each file so Parquet row groups skip by symbol.

    Each hour is written by ``files_per_hour`` tasks (symbols hashed across
    them), one file each; raise it when an hour holds more than a task
    should write. ``replace_all`` rewrites the table; otherwise only the hour
    partitions in ``df`` are replaced and every other stored partition is
    untouched.
    """
    out = with_hour_partition(df, time_col, part_col)
    keys = [F.col(part_col)]
    if files_per_hour > 1:
        keys.append(F.pmod(F.xxhash64(F.col(cluster_by)), F.lit(files_per_hour)))
    out = out.repartition(writer_tasks(out), *keys).sortWithinPartitions(part_col, cluster_by)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "static" if replace_all else "dynamic")
        .partitionBy(part_col)
        .parquet(path)
    )


def write_date_folders(df: DataFrame, path: str, date_col: str = "snapshot_date") -> None:
    """Write one folder per date; a rerun replaces only the dates it writes.
    Rows are balanced by size, so a large date is written by several tasks."""
    (
        df.hint("rebalance", date_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_col)
        .parquet(path)
    )


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to a table without deduplication."""
    df.write.mode("append").parquet(path)


def read_back(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)



def write_quarantine(rejects: DataFrame, path: str) -> DataFrame:
    """Append reject rows (with a ``reason`` column) to the quarantine table
    at ``path``, partitioned by reason, and return the per-reason counts of
    this write."""
    rejects.write.mode("append").partitionBy("reason").parquet(path)
    spark = rejects.sparkSession
    stored = spark.read.schema(rejects.schema).parquet(path)
    return stored.groupBy("reason").agg(F.count(F.lit(1)).alias("rows"))
