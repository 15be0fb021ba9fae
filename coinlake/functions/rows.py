"""Row selection over computed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def rows_where(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """Rows of ``df`` meeting ``condition``, projected to ``columns``.

    A plain ``where`` on computed columns is pushed below the projection that
    computes them, so an expensive expression (a JSON parse) runs once for the
    filter and again for the output. Emitting each kept row from a generator
    (an array of zero or one struct) evaluates everything once per row and
    stays inside whole-stage code generation.
    """
    row = F.struct(*[F.col(c) for c in columns])
    row_type = df.select(row.alias("r")).schema["r"].dataType
    empty = F.array().cast(T.ArrayType(row_type))
    return df.select(F.inline(F.when(condition, F.array(row)).otherwise(empty)))
