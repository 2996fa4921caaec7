"""Top genres for tracks that have none, learnt from the tracks that have one."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessitura.catalog import Catalog
from tessitura.functions.text import is_blank, trim_space
from tessitura.operators.rows import top_k
from tessitura.plans.load import AUDIO_FEATURES

#: One track in so many is held out to judge the predictions.
HELD_OUT = 10
#: Facts are counted in so many places, chosen by hash.
PLACES = 1 << 16


def genre_key(genre: Column) -> Column:
    """What spellings of one genre have in common: case and white space at the ends don't count."""
    return F.lower(trim_space(genre))


def track_facts(cat: Catalog) -> DataFrame:
    """track_id and facts: what is known of a track besides its top genre, as words.

    These are its listed genres and their parents, its tags, and its audio features in steps of a fifth (tempo: of 20 beats).
    """
    parents = cat.table("genres").where("genre_parent_id != 0").select("genre_id", "genre_parent_id")
    listed = cat.table("tracks").select("track_id", F.explode(F.array_distinct("track_genres")).alias("genre_id")).join(parents, "genre_id", "left")
    genres = listed.groupBy("track_id").agg(F.collect_list(F.concat(F.lit("genre "), "genre_id")).alias("genres"),
                                            F.collect_list(F.concat(F.lit("under "), F.coalesce("genre_parent_id", "genre_id"))).alias("parents"))
    step = lambda name: F.floor(F.col(name) / (20 if name == "tempo" else 0.2)).cast("string")
    audio = cat.table("audio").select("track_id", F.array_compact(F.array(*[F.concat(F.lit(f"{name} "), step(name)) for name in AUDIO_FEATURES])).alias("audio"))
    none = F.array().cast("array<string>")
    tags = F.transform(F.array_compact("track_tags"), lambda tag: F.concat(F.lit("tag "), F.lower(tag)))
    known = cat.table("tracks").select("track_id", tags.alias("tags")).join(genres, "track_id", "left").join(audio, "track_id", "left")
    return known.select("track_id", F.concat(*[F.coalesce(c, none) for c in ("genres", "parents", "tags", "audio")]).alias("facts"))


def predict_missing_genres(spark, source, seed: int = 7) -> DataFrame:
    """A top genre for every track without one, and for a random tenth of the others, which aren't learnt from.

    With an output folder, ``genre_prediction_quality`` holds the share of held-out tracks predicted right.  Without any track to
    learn from, there are no rows.
    """
    cat = Catalog.of(spark, source)
    genre = F.col("track_genre_top")
    known = F.coalesce(~is_blank(genre), F.lit(False))
    tracks = (cat.table("tracks").select("track_id", F.when(known, genre).alias("genre"), genre_key(F.when(known, genre)).alias("key"))
              .withColumn("held_out", F.col("key").isNotNull() & (F.pmod(F.xxhash64("track_id", F.lit(seed)), F.lit(HELD_OUT)) == 0)))
    learnt = tracks.where("key is not null and not held_out")
    if learnt.isEmpty():
        return spark.createDataFrame([], "track_id long, predicted_genre string, held_out boolean")
    spellings = top_k(learnt.groupBy("key", "genre").agg(F.count("*").alias("n")), "key", [F.desc("n"), F.asc("genre")], 1).select("key", F.col("genre").alias("predicted_genre"))
    counted = HashingTF(numFeatures=PLACES, inputCol="facts", outputCol="features").transform(track_facts(cat))
    labels = StringIndexer(inputCol="key", outputCol="label", stringOrderType="alphabetAsc").fit(learnt)
    model = NaiveBayes(smoothing=0.1).fit(labels.transform(learnt.join(counted, "track_id")))
    asked = tracks.where("key is null or held_out").join(counted, "track_id")
    named = IndexToString(inputCol="prediction", outputCol="predicted_key", labels=labels.labels).transform(model.transform(asked))
    predicted = named.select("track_id", F.col("key").alias("true_key"), F.col("predicted_key").alias("key"), "held_out").join(spellings, "key")
    if cat.output:
        right = (F.col("key") == F.col("true_key")).cast("double")
        cat.publish("genre_prediction_quality", predicted.where("held_out").agg(F.count("*").alias("tracks"), F.avg(right).alias("share_right")))
    return cat.publish("predicted_genres", predicted.select("track_id", "predicted_genre", "held_out"))
