"""Reference checks: split child rows into valid rows and rejects with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_references(child: DataFrame, parents: list[tuple[str, DataFrame, str, str]],
                     reason_col: str = "reason") -> tuple[DataFrame, DataFrame]:
    """Check each child row against parent key sets, in order.

    ``parents`` holds ``(child_column, parent_df, parent_key, reason)``; the first
    parent whose key is NULL or absent names the reject reason.  Parent keys are
    de-duplicated before the left join, so the join never multiplies children.
    Returns ``(valid, rejected)``; ``rejected`` carries ``reason_col``.
    """
    df = child
    flags = []
    for i, (child_col, parent, parent_key, reason) in enumerate(parents):
        flag = f"_found_{i}"
        keys = parent.select(F.col(parent_key).alias(f"_pk_{i}")).distinct().withColumn(flag, F.lit(True))
        df = df.join(keys, df[child_col] == keys[f"_pk_{i}"], "left").drop(f"_pk_{i}")
        flags.append((flag, reason))
    reason = F.lit(None).cast("string")
    for flag, label in reversed(flags):
        reason = F.when(F.col(flag).isNull(), F.lit(label)).otherwise(reason)
    df = df.withColumn(reason_col, reason).drop(*[f for f, _ in flags])
    valid = df.filter(F.col(reason_col).isNull()).drop(reason_col)
    rejected = df.filter(F.col(reason_col).isNotNull())
    return valid, rejected


def count_by(df: DataFrame, col: str) -> DataFrame:
    return df.groupBy(col).agg(F.count(F.lit(1)).alias("rows"))
