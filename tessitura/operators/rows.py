"""Keep-first / keep-last per key, upserts and top-k per key.

First and last follow an explicit order column (a file position or log
sequence), never the physical order of a distributed scan.  All of them are
aggregations with map-side partial aggregation (``min_by``/``max_by``) or
windows that Spark pre-limits per partition before the shuffle, so a key that
holds a third of the rows does not land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def keep_by(df: DataFrame, key, order, last: bool = False, columns=None) -> DataFrame:
    """One row per key: the one with the smallest (or largest) ``order``."""
    keys = _keys(key)
    cols = [c for c in (columns or df.columns) if c not in keys]
    pick = F.max_by if last else F.min_by
    packed = pick(F.struct(*[F.col(c) for c in cols]), F.col(order) if isinstance(order, str) else order)
    return df.groupBy(*keys).agg(packed.alias("_row")).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])


def keep_first(df: DataFrame, key, order="line_no", columns=None) -> DataFrame:
    """``INSERT ... ON CONFLICT DO NOTHING`` over an ordered input: the first row wins."""
    return keep_by(df, key, order, last=False, columns=columns)


def keep_last(df: DataFrame, key, order="line_no", columns=None) -> DataFrame:
    """``ON CONFLICT DO UPDATE`` over an ordered input: the last row wins, NULLs included."""
    return keep_by(df, key, order, last=True, columns=columns)


def insert_if_absent(base: DataFrame, rows: DataFrame, key, order="seq") -> DataFrame:
    """Stored rows win; among new rows for an absent key the first one wins."""
    keys = _keys(key)
    first = keep_first(rows, keys, order, columns=[c for c in base.columns])
    return base.unionByName(first.join(base.select(*keys), keys, "left_anti"))


def upsert(base: DataFrame, rows: DataFrame, key, order="seq") -> DataFrame:
    """The last new row per key replaces the stored row; other stored rows stay."""
    keys = _keys(key)
    last = keep_last(rows, keys, order, columns=[c for c in base.columns])
    return base.join(last.select(*keys), keys, "left_anti").unionByName(last)


def top_k(df: DataFrame, partition, order: list[Column], k: int,
          rank_col: str = "rank", offset: int = 0) -> DataFrame:
    """Rows ranked ``offset+1 .. offset+k`` within each partition key.

    ``row_number`` filtered by a literal lets Spark insert a partial
    per-partition limit before the shuffle (WindowGroupLimit).
    """
    w = Window.partitionBy(*_keys(partition)).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("bigint"))
    return ranked.filter((F.col(rank_col) > offset) & (F.col(rank_col) <= offset + k))


def page(df: DataFrame, order: list[Column], limit: int, offset: int = 0,
         rank_col: str = "rank", total_col: str = "total") -> DataFrame:
    """A page of a global ranking with the total row count on every row.

    The top ``offset+limit`` rows come from a distributed take-ordered (each
    partition keeps its own top rows), so only that many rows are ranked in a
    single task.  The total is one distributed count.
    """
    total = df.count()
    head = df.orderBy(*order).limit(offset + limit)
    w = Window.orderBy(*order)
    ranked = head.withColumn(rank_col, F.row_number().over(w).cast("bigint"))
    return ranked.filter(F.col(rank_col) > offset).withColumn(total_col, F.lit(total).cast("bigint"))
