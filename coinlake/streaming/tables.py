"""Small tables that a stream keeps current and that survive a kill at any moment.

A micro-batch changes no stored file. It writes its rows to a folder of its own,
``changes-<batch>``, which counts from the moment that Spark marks it complete, and
which only a retry of the same batch replaces. Every ``MERGE_EVERY`` batches all rows
so far are merged into ``all-<batch>``, and readers start from the newest of these.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MERGE_EVERY = 50


class StreamTable:
    """``merge`` reduces rows to those that the table needs. It may see them in
    any order, and rows that it has merged before."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.schema, self.merge = spark, path, schema, merge
        self._written: list[tuple[int, str]] = []

    def write(self, changes: DataFrame, batch_id: int) -> None:
        """Store a micro-batch; for use with ``foreachBatch``."""
        merging = (batch_id + 1) % MERGE_EVERY == 0
        rows = self.merge(changes.unionByName(self._rows(batch_id)) if merging else changes)
        folder = f"{self.path}/{'all' if merging else 'changes'}-{batch_id}"
        rows.write.mode("overwrite").option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(folder)
        self._written.append((batch_id, folder))
        if merging:
            self._remove_before(batch_id - MERGE_EVERY)

    def read(self) -> DataFrame:
        """The current table."""
        return self.merge(self._rows())

    def _rows(self, before: float = float("inf")) -> DataFrame:
        """Stored rows of the complete batches with a lower number than ``before``."""
        found = []
        root, fs = self._hadoop(self.path)
        for status in fs.listStatus(root) if fs.exists(root) else []:
            kind, _, number = status.getPath().getName().partition("-")
            folder = f"{self.path}/{kind}-{number}"
            if number.isdigit() and int(number) < before and fs.exists(self._hadoop(f"{folder}/_SUCCESS")[0]):
                found.append((int(number), kind, folder))
        start = max((number for number, kind, _ in found if kind == "all"), default=-1)
        folders = [folder for number, _, folder in found if number >= start]
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)

    def _remove_before(self, batch_id: int) -> None:
        """Remove merged folders that this run has written. Those since the
        merge before the last stay, as a reader may still hold them."""
        for number, folder in self._written:
            if number < batch_id:
                path, fs = self._hadoop(folder)
                fs.delete(path, True)
        self._written = [(number, folder) for number, folder in self._written if number >= batch_id]

    def _hadoop(self, path: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())


def newest_by_count(keys: list[str], count: str) -> Callable[[DataFrame], DataFrame]:
    """Merge for running totals: as counts only grow, the row with the largest
    ``count`` is the newest of its key."""

    def merge(rows: DataFrame) -> DataFrame:
        newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*[c for c in rows.columns if c not in keys]), count).alias("__row"))
        return newest.select(*[c if c in keys else F.col("__row")[c].alias(c) for c in rows.columns])

    return merge
