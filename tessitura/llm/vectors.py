"""Columns of vectors: which can be compared, and how tasks read them as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """True for vectors with at least one component, all of them finite numbers; never null."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def of_one_length(table: DataFrame, vector: str, multiple: int = 1) -> DataFrame:
    """The table with shorter vectors filled up with zeros to the greatest length, or the next multiple."""
    longest = table.agg(F.max(F.size(vector))).first()[0] or 1
    width = -(-longest // multiple) * multiple
    missing = F.array_repeat(F.lit(0.0), F.lit(width) - F.size(vector))
    return table.withColumn(vector, F.when(F.size(vector) == width, F.col(vector)).otherwise(F.concat(vector, missing)))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length, none of them null, as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
