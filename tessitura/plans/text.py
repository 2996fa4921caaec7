"""Text features: artist descriptions, embeddings, album keywords and keyword neighbours.

The default encoder and keyword rules are lightweight stand-ins for pretrained
models (a sentence encoder, a part-of-speech tagger), which callers can swap in:
``embed_missing`` takes any function from a list of texts to a matrix.
Encoding runs in ``mapInPandas`` over Arrow batches, only for rows lacking an
embedding; keyword extraction is built-in regular expressions.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessitura.catalog import Catalog
from tessitura.functions.text import comma_integers
from tessitura.operators.vector_search import CosineScorer, blockwise_top_k
from tessitura.plans.recommend import mean_vector

EMBEDDING_DIM = 64
_TOKEN = re.compile(r"\w+", re.UNICODE)
# Common French and English words that are not keywords.
STOP_WORDS = sorted(set("""
le la les un une des du de d l et ou mais donc or ni car ce cet cette ces son sa ses leur leurs
il elle ils elles on nous vous je tu me te se en au aux dans par pour sur sous avec sans entre
qui que quoi dont où est sont été être avoir fait plus moins très tout tous toute toutes
the a an and or but of to in on at by for with from into over under this that these those
is are was were be been being has have had it its their his her they them we you your our
""".split()))


def hashed_term_counts(texts: list[str], dim: int = EMBEDDING_DIM) -> np.ndarray:
    """Stand-in encoder: L2-normalised counts of CRC32-hashed lower-cased word tokens."""
    out = np.zeros((len(texts), dim))
    for i, text in enumerate(texts):
        for token in _TOKEN.findall((text or "").lower()):
            out[i, zlib.crc32(token.encode("utf-8")) % dim] += 1.0
    norms = np.linalg.norm(out, axis=1, keepdims=True)
    return np.divide(out, norms, out=np.zeros_like(out), where=norms > 0)


def artist_texts(artists: DataFrame) -> DataFrame:
    """Biography, projects, location, labels and tags joined by spaces ('' when all are NULL)."""
    return artists.select("artist_id", F.concat_ws(" ", "artist_bio", "artist_related_projects", "artist_location",
                                                   "artist_associated_labels", "artist_tags").alias("text"))


def artist_text(spark, source) -> DataFrame:
    """Each artist's descriptive text for embedding."""
    return artist_texts(Catalog.of(spark, source).table("artists"))


def embed_missing(df: DataFrame, text_col: str, vector_col: str,
                  encoder: Callable[[list[str]], np.ndarray] = hashed_term_counts) -> DataFrame:
    """Fill ``vector_col`` only where it is NULL, encoding those texts in Arrow batches."""
    if vector_col not in df.columns:
        df = df.withColumn(vector_col, F.lit(None).cast("array<double>"))
    done = df.filter(F.col(vector_col).isNotNull())
    todo = df.filter(F.col(vector_col).isNull())
    schema = todo.schema

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                yield pdf
                continue
            matrix = encoder(pdf[text_col].fillna("").tolist())
            pdf = pdf.copy()
            pdf[vector_col] = [row.astype(float).tolist() for row in matrix]
            yield pdf

    return done.unionByName(todo.mapInPandas(encode, schema))


def latest_embeddings(cat: Catalog) -> tuple[str, int]:
    """Folder of the written embeddings and the number of its last complete version (0: none yet)."""
    path, version = f"{cat.output}/artist_embeddings", 0
    hadoop = cat.spark._jvm.org.apache.hadoop.fs
    store = hadoop.Path(path).getFileSystem(cat.spark.sparkContext._jsc.hadoopConfiguration())
    while store.exists(hadoop.Path(f"{path}/{version + 1}/_SUCCESS")):
        version += 1
    return path, version


def build_artist_embeddings(cat: Catalog) -> DataFrame:
    texts = artist_texts(cat.table("artists"))
    previous = None
    if cat.output:
        path, version = latest_embeddings(cat)
        if version:
            previous = cat.spark.read.parquet(f"{path}/{version}").select("artist_id", "artist_embedding")
    if previous is not None:
        texts = texts.join(previous, "artist_id", "left")
    return embed_missing(texts, "text", "artist_embedding")


def embed_missing_artists(spark, source) -> DataFrame:
    """Embeddings for artists that have none, written back with the ones already computed."""
    cat = Catalog.of(spark, source)
    df = build_artist_embeddings(cat)
    if cat.output:
        path, version = latest_embeddings(cat)
        df.write.parquet(f"{path}/{version + 1}")
        return spark.read.parquet(f"{path}/{version + 1}")
    return df


def unit(vector) -> "F.Column":
    norm = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x))
    return F.when(norm > 0, F.transform(vector, lambda x: x / norm)).otherwise(F.transform(vector, lambda x: x * 0.0))


def similar_artists(spark, source, k: int = 5) -> DataFrame:
    """Per user, the ``k`` artists closest to the normalised mean of their favourite artists."""
    cat = Catalog.of(spark, source)
    emb = build_artist_embeddings(cat).select("artist_id", unit(F.col("artist_embedding")).alias("vector"))
    seeds = (cat.raw("favorite_list").select("user_id", F.explode(F.array_distinct(comma_integers("user_favorite_artist")))
                                             .alias("artist_id")).distinct().join(emb, "artist_id"))
    profiles = mean_vector(seeds, "user_id", "vector", EMBEDDING_DIM).join(
        seeds.groupBy("user_id").agg(F.collect_set("artist_id").alias("seeds")), "user_id")
    best = blockwise_top_k(profiles, emb, CosineScorer("profile", "vector", decimals=4), k,
                           request_key="user_id", candidate_key="artist_id", exclude_col="seeds")
    return best.select("user_id", "rank", "artist_id", "score")


# ---------------------------------------------------------------- album keywords
_NAME_PHRASE = r"\b\p{Lu}[\p{L}'’-]*(?:\s+\p{Lu}[\p{L}'’-]*)*"
_WORD = r"\b\p{Ll}[\p{L}'’-]{3,}"


def album_keywords(albums: DataFrame) -> DataFrame:
    """Key names (capitalised phrases) and key nouns (other words), without stop words, distinct, first-seen order."""
    text = F.col("album_information")
    names = F.array_distinct(F.regexp_extract_all(text, F.lit(_NAME_PHRASE), F.lit(0)))
    words = F.array_distinct(F.regexp_extract_all(text, F.lit(_WORD), F.lit(0)))
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    content = lambda found: F.filter(found, lambda w: ~F.array_contains(stop, F.lower(w)))
    return albums.select("album_id", content(names).alias("album_keynames"), content(words).alias("album_keynouns"))


def extract_album_keywords(spark, source) -> DataFrame:
    """Key names and key nouns of every album description, stored as keyword arrays."""
    cat = Catalog.of(spark, source)
    return cat.publish("album_keywords", album_keywords(cat.table("albums")))


class OverlapScorer:
    """Number of shared words between rows of an array column that holds a hash of each of their different words."""

    decimals = None
    descending = True

    def __init__(self, column: str):
        self.request_columns = [column]
        self.candidate_columns = [column]

    def scores(self, req: pd.DataFrame, cand: pd.DataFrame) -> Callable[[slice], np.ndarray]:
        requests, candidates = req[self.request_columns[0]].to_numpy(), cand[self.candidate_columns[0]].to_numpy()
        words = np.concatenate(candidates)
        order = np.argsort(words, kind="stable")
        words, holders = words[order], np.repeat(np.arange(len(candidates)), [len(held) for held in candidates])[order]

        def of(part: slice) -> np.ndarray:
            shared = np.zeros((len(requests[part]), len(candidates)))
            for row, wanted in zip(shared, requests[part]):
                for start, end in zip(np.searchsorted(words, wanted), np.searchsorted(words, wanted, "right")):
                    row[holders[start:end]] += 1
            return shared
        return of


def related_albums_by_keywords(spark, source, k: int = 10) -> DataFrame:
    """Per album, the ``k`` albums sharing the most key nouns with it (at least one)."""
    cat = Catalog.of(spark, source)
    kw = (album_keywords(cat.table("albums")).filter(F.size("album_keynouns") > 0)
          .select("album_id", F.transform("album_keynouns", lambda word: F.xxhash64(word)).alias("album_keynouns")))
    best = blockwise_top_k(kw, kw.withColumnRenamed("album_id", "related_album_id"), OverlapScorer("album_keynouns"),
                           k, request_key="album_id", candidate_key="related_album_id",
                           exclude_self=True, min_score=1.0)
    return best.select("album_id", "rank", "related_album_id", F.col("score").cast("bigint").alias("shared_nouns"))
