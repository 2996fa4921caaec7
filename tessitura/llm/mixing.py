"""Sampling rates that bring a corpus to target shares of its domains.

No document belongs to one domain only: a classifier learnt from a labelled table gives each its
probabilities.  The rates then solve a least-squares problem over the whole corpus: the expected
tokens of each domain are to match its share of the corpus's tokens.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessitura.llm.scratch import Scratch

#: At most so many labelled documents are used to learn the classifier, chosen by hash.
TRAIN_DOCS = 8000
#: The most common words of the labelled documents, each in at least this share of them, are the features.
MOST_WORDS, LEAST_DOCS = 1 << 13, 0.003
#: The fit ends when all domains are within this share of the corpus's tokens of their targets, or of the closest that rates can bring them.
TOLERANCE = 1e-3
#: How much the distance of the rates from one counts at first, and where floating-point numbers end the fit.
FIRST_WEIGHT, LAST_WEIGHT = 1e-4, 1e-15
#: Runs of letters, and runs of digits, signs and marks.
TOKEN = r"\p{L}+|[^\s\p{L}]+"
DOMAINS = ("plain", "good", "toxic")
#: Target shares of the corpus's tokens.
TARGETS = {"plain": 0.3, "good": 0.7, "toxic": 0.0}


def domain_of(quality: Column, toxic: Column) -> Column:
    """The domain's number of a labelled document; null if neither label is given."""
    return F.when(toxic == 1, 2).when(quality == 1, 1).when(quality == 0, 0).cast("double")


def learn_domains(docs: DataFrame, labels: DataFrame, train_docs: int = TRAIN_DOCS) -> PipelineModel | None:
    """A classifier of ``text`` learnt from ``labels`` (doc_id, quality, toxic), or None without two domains."""
    chosen = (labels.select("doc_id", domain_of(F.col("quality"), F.col("toxic")).alias("label"))
              .where("doc_id is not null and label is not null").groupBy("doc_id").agg(F.min("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(train_docs))
    known = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").select("text", "label")
    known = Scratch(docs.sparkSession).save(known)
    if known.select("label").distinct().count() < 2:
        return None
    return Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=TOKEN, gaps=False),
        CountVectorizer(inputCol="words", outputCol="features", vocabSize=MOST_WORDS, minDF=LEAST_DOCS, binary=True),
        LogisticRegression(maxIter=40, regParam=0.002, family="multinomial"),
    ]).fit(known)


def memberships(docs: DataFrame, model: PipelineModel | None) -> DataFrame:
    """doc_id, n_tokens and p, the probabilities of the domains in the order of DOMAINS.

    Without a model, and for null texts (which have no tokens), all domains are equally likely.
    """
    even = F.array(*[F.lit(1 / len(DOMAINS))] * len(DOMAINS))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    if model is None:
        return texts.select("doc_id", F.regexp_count("text", F.lit(TOKEN)).cast("long").alias("n_tokens"), even.alias("p"))
    scored = model.transform(texts).select("doc_id", F.size("words").cast("long").alias("n_tokens"),
                                           vector_to_array("probability").alias("known"))
    p = F.array(*(F.coalesce(F.get("known", F.lit(k)), F.lit(0.0)) for k in range(len(DOMAINS))))
    return scored.select("doc_id", "n_tokens", F.when(F.col("n_tokens") > 0, p).otherwise(even).alias("p"))


def _rate(pull: np.ndarray) -> Column:
    return F.greatest(F.lit(1.0) + _lean(pull), F.lit(0.0))


def _lean(pull: np.ndarray) -> Column:
    return reduce(add, (F.col("p")[k] * F.lit(float(x)) for k, x in enumerate(pull)))


def _measure(members: DataFrame, pull: np.ndarray) -> tuple[np.ndarray, np.ndarray, float, float]:
    """For the rates of this pull: expected tokens by domain, how they change with the pull, tokens times squared rates, and the largest lean."""
    n, domains = F.col("n_tokens"), range(len(DOMAINS))
    pairs = [(j, k) for j in domains for k in domains if j <= k]
    row = members.withColumn("rate", _rate(pull)).agg(
        *(F.sum(n * F.col("rate") * F.col("p")[k]) for k in domains),
        *(F.sum(F.when(F.col("rate") > 0, n * F.col("p")[j] * F.col("p")[k])) for j, k in pairs),
        F.sum(n * F.col("rate") * F.col("rate")), F.max(F.when(n > 0, _lean(pull)))).first()
    found = np.array([x or 0.0 for x in row], float)
    change = np.zeros((len(DOMAINS), len(DOMAINS)))
    for (j, k), x in zip(pairs, found[len(DOMAINS):]):
        change[j, k] = change[k, j] = x
    return found[:len(DOMAINS)], change, found[-2], found[-1]


def fit_rates(members: DataFrame, targets: dict[str, float]) -> DataFrame:
    """Adds ``rate``, how often each document is to be drawn, to columns ``n_tokens`` and ``p``.

    Of all rates that meet the targets, those nearest to one have the form max(0, 1 + pull . p), with one
    pull for each domain.  So only the pulls are sought, by Newton's method; each pass sums
    tokens by domain, and only these sums reach the driver.

    Targets may be out of reach (a domain without documents, or one that no document is quite free of).  The rates
    then minimise the squared misses, each divided by the domain's tokens.  For that, the distance of the rates from one
    counts with a weight, which is lowered until the misses are small or a lower bound of the
    loss (its dual) shows that no rates bring the domains closer to their targets.
    """
    members = Scratch(members.sparkSession).save(members)
    pull, weight = np.zeros(len(DOMAINS)), FIRST_WEIGHT
    got, change, squares, most = _measure(members, pull)
    tokens, total = got, got.sum()
    wanted = total * np.array([targets[d] for d in DOMAINS]) / sum(targets.values())
    live = tokens > 0
    t, w = tokens[live], wanted[live]
    cost = lambda pull, squares: squares / 2 - pull @ wanted + weight * (tokens * pull * pull).sum() / 2
    while total and weight > LAST_WEIGHT:
        misses = got[live] - w
        prices = weight * (max(most, 0.0) - pull[live])  # not negative for any document, as the bound needs
        bound = -(prices @ w) - (t * prices * prices).sum() / 2
        close = TOLERANCE * TOLERANCE * total / 2
        if np.abs(misses).max() <= TOLERANCE * total or (misses * misses / t).sum() / 2 - bound <= close:
            break
        slope = misses + weight * t * pull[live]
        if (slope * slope / t).sum() <= close / 10:
            weight /= 10
            continue
        step = np.zeros(len(DOMAINS))
        step[live] = -np.linalg.solve(change[np.ix_(live, live)] + weight * np.diag(t), slope)
        before, gain = cost(pull, squares), slope @ step[live]
        while True:
            got, change, squares, most = _measure(members, pull + step)
            if cost(pull + step, squares) <= before + 1e-4 * gain or np.abs(step).max() <= 1e-12 * np.abs(pull).max():
                break
            step, gain = step / 4, gain / 4
        pull = pull + step
    return members.withColumn("rate", _rate(pull))


def mix(docs: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """doc_id, n_tokens, a probability for each domain, and rate, for every row of doc_id and text."""
    rated = fit_rates(memberships(docs, learn_domains(docs, labels)), targets)
    return rated.select("doc_id", "n_tokens", *(F.col("p")[k].alias(f"p_{d}") for k, d in enumerate(DOMAINS)), "rate")


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """The sampling rate of every document for the default targets."""
    return mix(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
