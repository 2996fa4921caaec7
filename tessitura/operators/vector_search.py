"""Exact top-k search of many requests over many candidates, block by block.

Exact nearest-neighbour search scores every (request, candidate) pair.  Rather
than a cross join, requests are hashed into chunks and candidates into blocks;
each chunk is sent to every block (and each block to every chunk) and one
``applyInPandas`` call per (chunk, block) scores them, a few requests at a time,
keeping only each request's ``k`` best candidates of that block.
The per-block winners are then merged per request with a window that Spark
pre-limits before the shuffle.  Memory per task is bounded by the chunk and
block sizes, whatever the data size; no group holds a whole table.  Rows are copied once
per chunk or block, so these are as large as a task can hold.

Ranking uses the rounded score, ties broken by ascending candidate id, so the
result equals a SQL ``ORDER BY round(score, d) DESC, id`` over all pairs.  Only scores that
can be among the best are rounded and sorted.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessitura.operators.rows import top_k

#: Requests and candidates that one task compares at most.
REQUEST_CHUNK = 16_384
CANDIDATE_BLOCK = 32_768
#: Blocks are made smaller, down to this size, until there are so many pairs of a chunk and a block.
SMALLEST_BLOCK, PAIRS = 4096, 64
#: Scores that a task holds at a time.
SCORES = 1 << 20


def round_half_up(values: np.ndarray, decimals: int) -> np.ndarray:
    """Round like Spark's ``round``: half away from zero on the shortest decimal form."""
    scale = 10.0 ** decimals
    mag = np.abs(values) * scale
    out = np.sign(values) * np.floor(mag + 0.5) / scale
    near = np.isfinite(mag) & (np.abs(mag - np.floor(mag) - 0.5) < 1e-6)
    if near.any():
        q = Decimal(1).scaleb(-decimals)
        flat_idx = np.flatnonzero(near)
        flat_vals = values.reshape(-1)[flat_idx]
        fixed = [float(Decimal(repr(float(v))).quantize(q, rounding=ROUND_HALF_UP)) for v in flat_vals]
        out = out.copy()
        out.reshape(-1)[flat_idx] = fixed
    return out


def stack(column: pd.Series, width: int | None = None) -> np.ndarray:
    """A pandas column of equal-length arrays as a 2-D float matrix."""
    if len(column) == 0:
        return np.zeros((0, width or 0))
    return np.vstack([np.asarray(v, dtype=np.float64) for v in column])


class CosineScorer:
    """Cosine similarity (or ``1 - cosine`` distance) of two array<double> columns; a cosine is 0 where a norm is 0."""

    def __init__(self, request_vector: str, candidate_vector: str, decimals: int | None = None,
                 distance: bool = False):
        self.request_columns = [request_vector]
        self.candidate_columns = [candidate_vector]
        self.decimals = decimals
        self.descending = not distance
        self.distance = distance

    def scores(self, req: pd.DataFrame, cand: pd.DataFrame) -> Callable[[slice], np.ndarray]:
        a, b = stack(req[self.request_columns[0]]), stack(cand[self.candidate_columns[0]])
        norms = [np.linalg.norm(m, axis=1) for m in (a, b)]
        na, nb = (np.where(n > 0, n, np.inf) for n in norms)

        def of(part: slice) -> np.ndarray:
            cosines = a[part] @ b.T
            cosines /= np.outer(na[part], nb)
            return 1.0 - cosines if self.distance else cosines
        return of


def best_columns(ranked: np.ndarray, k: int, decimals: int | None, least: float = -np.inf,
                 weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, column, value) of each row's ``k`` largest finite values after rounding, largest first, ties to the smaller column.

    Values that are below ``least`` after rounding are left out, and with ``weights`` of the columns those below
    which larger ones weigh ``k`` together.
    """
    n, width = ranked.shape[1], max(1024, 8 * k)
    # The k-th largest of some of the values is at most the k-th largest of all.
    some = ranked[:, :n // width * width].reshape(len(ranked), -1, width).max(axis=1) if n >= 4 * width else ranked
    bound = np.partition(some, -k, axis=1)[:, -k] if some.shape[1] > k else np.full(len(ranked), -np.inf)
    unit = 0.0 if decimals is None else 1.001 * 10.0 ** -decimals
    rows, cols = np.nonzero(ranked >= np.maximum(bound, least)[:, None] - unit)
    finite = np.isfinite(ranked[rows, cols])
    rows, cols = rows[finite], cols[finite]
    values = ranked[rows, cols] if decimals is None else round_half_up(ranked[rows, cols], decimals)
    held = values >= least
    rows, cols, values = rows[held], cols[held], values[held]
    order = np.lexsort((cols, -values, rows))
    rows, cols, values = rows[order], cols[order], values[order]
    starts = np.searchsorted(rows, rows)
    first = np.arange(len(rows)) - starts < k
    if weights is not None and len(rows):
        total = np.concatenate(([0], np.cumsum(weights[cols])))
        changes = np.concatenate(([True], (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])))
        equals = np.maximum.accumulate(np.where(changes, np.arange(len(rows)), 0))
        first &= total[equals] - total[starts] < k
    return rows[first], cols[first], values[first]


def blockwise_top_k(requests: DataFrame, candidates: DataFrame, scorer, k: int,
                    request_key: str, candidate_key: str, exclude_col: str | None = None,
                    exclude_self: bool = False, min_score: float | None = None, weight_col: str | None = None,
                    request_chunk: int = REQUEST_CHUNK,
                    candidate_block: int = CANDIDATE_BLOCK) -> DataFrame:
    """Exact ``k`` best candidates per request: ``(request_key, rank, candidate_key, score)``.

    ``exclude_col`` names an array column of candidate ids a request must not
    get; ``exclude_self`` drops the candidate whose id equals the request id;
    ``min_score`` drops candidates scoring below it (after rounding); it is for similarities, not distances.
    ``weight_col`` names a column of candidates: one is left out if better ones of its block weigh ``k`` together.
    ``scorer.scores(requests, candidates)`` returns a function from a slice of the requests to their matrix of scores.
    """
    n_req = requests.count()
    n_cand = candidates.count()
    chunks = max(1, math.ceil(n_req / request_chunk))
    blocks = max(1, math.ceil(n_cand / candidate_block), min(math.ceil(n_cand / SMALLEST_BLOCK), PAIRS // chunks))
    req_cols = [request_key, *scorer.request_columns] + ([exclude_col] if exclude_col else [])
    cand_cols = [candidate_key, *scorer.candidate_columns] + ([weight_col] if weight_col else [])
    req = (requests.select(*[F.col(c).alias(c) for c in req_cols])
           .withColumn("_chunk", F.pmod(F.xxhash64(request_key), F.lit(chunks)).cast("int"))
           .withColumn("_block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    cand = (candidates.select(*[F.col(c).alias(c) for c in cand_cols])
            .withColumn("_block", F.pmod(F.xxhash64(candidate_key), F.lit(blocks)).cast("int"))
            .withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))))
    req_type = dict(requests.dtypes)[request_key]
    schema = f"{request_key} {req_type}, {candidate_key} bigint, score double"
    sign = 1.0 if scorer.descending else -1.0

    def score_block(req_pdf: pd.DataFrame, cand_pdf: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({request_key: req_pdf[request_key].iloc[:0], candidate_key: pd.Series([], dtype="int64"),
                               "score": pd.Series([], dtype="float64")})]
        if req_pdf.empty or cand_pdf.empty:
            return found[0]
        cand_pdf = cand_pdf.sort_values(candidate_key, kind="stable").reset_index(drop=True)
        ids = cand_pdf[candidate_key].to_numpy(dtype=np.int64)
        scores_of = scorer.scores(req_pdf, cand_pdf)
        weights = cand_pdf[weight_col].to_numpy() if weight_col else None
        step = max(1, SCORES // len(ids))
        for start in range(0, len(req_pdf), step):
            part = req_pdf.iloc[start:start + step]
            scores = scores_of(slice(start, start + step))
            ranked = scores if scorer.descending else -scores
            if not np.isfinite(ranked.sum()):
                ranked[~np.isfinite(ranked)] = -np.inf
            banned = [(np.arange(len(part)), part[request_key].to_numpy())] if exclude_self else []
            if exclude_col:
                lists = [[] if held is None else [i for i in held if i is not None] for held in part[exclude_col]]
                banned.append((np.repeat(np.arange(len(part)), [len(held) for held in lists]), np.array([i for held in lists for i in held], dtype=np.int64)))
            for rows, barred in banned:
                cols = np.minimum(np.searchsorted(ids, barred), len(ids) - 1)
                there = ids[cols] == barred
                ranked[rows[there], cols[there]] = -np.inf
            rows, cols, values = best_columns(ranked, k, scorer.decimals, -np.inf if min_score is None else min_score, weights)
            found.append(pd.DataFrame({request_key: part[request_key].to_numpy()[rows], candidate_key: ids[cols], "score": sign * values}))
        return pd.concat(found[1:], ignore_index=True)

    scored = (req.groupBy("_chunk", "_block").cogroup(cand.groupBy("_chunk", "_block"))
              .applyInPandas(score_block, schema))
    order = [F.col("score").desc() if scorer.descending else F.col("score").asc(), F.col(candidate_key).asc()]
    return top_k(scored, request_key, order, k).select(request_key, "rank", candidate_key, "score")
