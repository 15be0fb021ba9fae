"""Reading the raw tables under their fixed schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coinlake import schemas
from coinlake.session import prepare, table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan raw table ``name`` under ``data_dir`` with its declared schema.

    The schema is given, never inferred; columns a plan does not use are
    pruned at the scan and filters are pushed into the Parquet reader.
    """
    prepare(spark)
    schema = schemas.nullable(schemas.TABLES[name])
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


class Tables:
    """Lazy access to the raw tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = prepare(spark)
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return read_table(self.spark, self.data_dir, name)
        raise AttributeError(name)
