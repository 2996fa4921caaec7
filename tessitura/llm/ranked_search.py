"""The best documents for each of many queries, by exact scores, with most documents left out early.

A document's score is a sum over the query's terms, of which most are common and add little.  Two things known of the
whole corpus tell which documents can't be among the best:

* for each term, and for each pair of terms that stand next to each other when a query's terms are ordered by
  rarity, the highest sum of impacts in any document.  Both terms of a pair are rarely at their best in one document,
  so bounds that are put together from pairs are tighter than those from single terms;
* for the same terms and pairs, an impact that enough documents reach.  No document below it is among the best.

Queries then go through the corpus block by block.  Documents that have none but the query's weakest terms are never
scored, and the others only as long as what is left can bring them above the last of the best.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessitura.llm.scratch import Scratch

BEST = 20
#: So many queries are answered in one pass over the corpus; more take more passes.
QUERIES_AT_ONCE = 10_000
#: Share of a document's length in the damping of its term counts, in percent.
LENGTH_SHARE = 25
#: Maps A-Z to a-z and ASCII characters other than letters and digits to spaces.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and any characters beyond ASCII of a UTF-8 text, with A-Z in lower case."""
    return (text or b"").translate(PLAIN).split()


def _index(vocabulary: dict[bytes, int]):
    """The number of terms of each document, and the vocabulary's terms in it with their counts."""
    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, numbers, counts, ends = [], [], [], [0]
            for text in batch.column(1):
                words = terms(text.as_py())
                found = Counter(filter(None, map(vocabulary.get, words)))  # number 0 isn't used
                sizes.append(len(words))
                numbers += found
                counts += found.values()
                ends.append(len(numbers))
            offsets = pa.array(ends, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(offsets, pa.array(numbers, pa.int32())),
                 pa.ListArray.from_arrays(offsets, pa.array(counts, pa.int32()))], ["doc_id", "n", "terms", "counts"])
    return indexed


def weight(n_docs: int, holding: int) -> int:
    """How much a term counts that so many of the documents hold."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))


class _Block:
    """The documents of a batch by term: which documents hold it, and what it adds to their scores."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, n_docs: int, n_terms: int):
        lists = batch.column("terms")
        sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
        numbers, counts = (batch.column(c).flatten().to_numpy(zero_copy_only=False).astype(np.int64) for c in ("terms", "counts"))
        damping = 100 - LENGTH_SHARE + LENGTH_SHARE * batch.column("n").to_numpy() * n_docs // max(n_terms, 1)
        docs = np.repeat(np.arange(len(batch)), sizes)
        order = np.argsort(numbers, kind="stable")
        impacts = weights[numbers] * (1_000_000_000 * counts // (1000 * counts + 12 * damping[docs]))
        self.docs, self.impacts = docs[order], impacts[order]
        self.ends = np.searchsorted(numbers[order], np.arange(len(weights) + 1))
        self.scores = np.zeros(len(batch), np.int64)  # all zero between uses

    def of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        a, b = self.ends[term], self.ends[term + 1]
        return self.docs[a:b], self.impacts[a:b]

    def added(self, weighted_terms: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
        """The documents that hold any of the terms, and their sums of impacts times the terms' factors."""
        lists = [self.of(term) for term, _ in weighted_terms]
        for (docs, impacts), (_, times) in zip(lists, weighted_terms):
            self.scores[docs] += impacts * times
        docs = np.concatenate([docs for docs, _ in lists])
        docs = np.unique(docs) if len(lists) > 1 else docs
        sums = self.scores[docs]
        self.scores[docs] = 0
        return docs, sums


Group = tuple[tuple[int, int], ...]  #: A term or a pair of terms, each with its count in the query.


def groups(query: Counter, weights: np.ndarray) -> list[Group]:
    """The query's terms in pairs of about equally common ones, and one alone if their number is odd."""
    ordered = sorted(((t, n) for t, n in query.items() if weights[t] > 0), key=lambda x: (weights[x[0]], x[0]))
    return [tuple(ordered[i:i + 2]) for i in range(0, len(ordered), 2)]


def _bounds(keys: list[Group], best: int, *corpus):
    """For each task and key the highest sum of impacts, and the one that ``best`` documents reach."""
    def bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = np.zeros((len(keys), best), np.int64)
        for batch in batches:
            block = _Block(batch, *corpus)
            for i, key in enumerate(keys):
                sums = block.added(list(key))[1]
                if len(sums) and sums.max() > top[i, 0]:
                    both = np.concatenate((top[i], sums))
                    top[i] = np.partition(both, len(both) - best)[-best:]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(keys))), pa.array(top.max(1)), pa.array(top.min(1))], ["key", "most", "reached"])
    return bounds


def _search(queries: list[tuple[int, list[Group], list[int], int]], best: int, *corpus):
    """The best documents of each task for each query (number, groups, their bounds, the least score to be reached)."""
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tops = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            block, ids = _Block(batch, *corpus), batch.column("doc_id").to_numpy()
            for q, (_, parts, most, least) in enumerate(queries):
                scores, found = tops[q]
                if len(scores) == best:
                    least = max(least, int(scores[-1]))
                weakest, left = 0, 0  # parts that can't make a document one of the best by themselves
                while weakest < len(parts) and left + most[weakest] < least:
                    left += most[weakest]
                    weakest += 1
                if weakest == len(parts):
                    continue
                docs, sums = block.added([term for part in parts[weakest:] for term in part])
                for i in range(weakest - 1, -1, -1):
                    able = sums + left >= least
                    docs, sums = docs[able], sums[able]
                    if not len(docs):
                        break
                    for term, times in parts[i]:
                        held, impacts = block.of(term)
                        if len(held):
                            at = np.minimum(np.searchsorted(held, docs), len(held) - 1)
                            sums += np.where(held[at] == docs, impacts[at] * times, 0)
                    left -= most[i]
                able = sums >= max(least, 1)
                if able.any():
                    scores, found = np.concatenate((scores, sums[able])), np.concatenate((found, ids[docs[able]]))
                    order = np.lexsort((found, -scores))[:best]
                    tops[q] = scores[order], found[order]
        for (number, *_), (scores, found) in zip(queries, tops):
            if len(scores):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(scores), number)), pa.array(found), pa.array(scores)], ["query", "doc_id", "score"])
    return searched


def _best_documents(docs: DataFrame, queries: list[tuple[int, bytes]], best: int) -> DataFrame:
    """query, doc_id and score of the best documents for some queries, each with a number."""
    scratch = Scratch(docs.sparkSession)
    words = {number: Counter(terms(text)) for number, text in queries}
    vocabulary = {term: i for i, term in enumerate(sorted({t for found in words.values() for t in found}), 1)}
    index = scratch.save(docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(_index(vocabulary), "doc_id long, n long, terms array<int>, counts array<int>"))
    n_docs, n_terms = index.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary) + 1, np.int64)
    for term, holding in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = weight(n_docs, holding)

    parts = {number: groups(Counter({vocabulary[t]: n for t, n in found.items()}), weights) for number, found in words.items()}
    single = {((term, times),) for found in parts.values() for part in found for term, times in part}
    keys = sorted(single | {part for found in parts.values() for part in found})
    corpus = (weights, n_docs, n_terms)
    known = dict.fromkeys(keys, (0, 0))
    # One task's bound holds for all: what its documents reach, the corpus reaches.
    for key, most, reached in index.mapInArrow(_bounds(keys, best, *corpus), "key long, most long, reached long").groupBy("key").agg(F.max("most"), F.max("reached")).collect():
        known[keys[key]] = most, reached
    plans = []
    for number, found in parts.items():
        bounded = sorted((min(known[part][0], sum(known[(term,)][0] for term in part)), part) for part in found)
        least = max([0] + [known[key][1] for part in found for key in (part, *((term,) for term in part))])
        plans.append((number, [part for _, part in bounded], [most for most, _ in bounded], least))
    return index.mapInArrow(_search(plans, best, *corpus), "query long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """item_id, rank, doc_id and score of the best documents for each text of ``queries``.

    ``docs`` has doc_id and text, ``queries`` item_id and text.  Null texts have no terms.  Equal scores are ranked by doc_id;
    documents without a common term have no row.  Repeated rows of documents, and of queries, each count.
    """
    scratch, spark = Scratch(docs.sparkSession), docs.sparkSession
    numbered = scratch.save(queries.select("item_id", F.col("text").cast("binary").alias("text"), F.monotonically_increasing_id().alias("query")))
    found, at = None, numbered.select("query", "text").orderBy("query").toLocalIterator()
    while chunk := [(r.query, bytes(r.text or b"")) for _, r in zip(range(QUERIES_AT_ONCE), at)]:
        more = _best_documents(docs, chunk, best)
        found = more if found is None else found.unionByName(more)
    if found is None:
        found = spark.createDataFrame([], "query long, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    return (found.withColumn("rank", place).where(F.col("rank") <= best).join(numbered.drop("text"), "query")
            .select("item_id", "rank", "doc_id", "score"))


def benchmark_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that fit each benchmark item best."""
    return search(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
