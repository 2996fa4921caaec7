"""Exploratory statistics: the tables behind box plots, histograms, PCA, k-means and CA.

The heavy part of every statistic is one distributed aggregation over the whole
table (counts, sums of products, quantile buffers keyed by distinct value).  Only
results whose size is fixed by the statistic itself reach the driver: a handful
of quantiles, a 6x6 covariance matrix, ten cluster centres, a 4x4 contingency
table.  Small linear algebra on those uses NumPy.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessitura.catalog import Catalog
from tessitura.operators.selection import percentiles

AUDIO_PCA_FEATURES = ["acousticness", "danceability", "energy", "instrumentalness", "speechiness", "tempo"]
ENGAGEMENT_FEATURES = ["track_listens", "track_favorites", "track_interest"]
CLUSTER_FEATURES = ["instrumentalness", "energy", "tempo"]
# Duration classes in seconds (right-closed) and listens-quartile labels, in order.
DURATION_CLASSES = [(0, 150, "Short (<2:30)"), (150, 210, "Medium (2:30–3:30)"),
                    (210, 270, "Long (3:30–4:30)"), (270, 600, "Very long (>4:30)")]
LISTENS_CLASSES = ["Few listens", "Moderate listens", "Popular", "Very popular"]


# ---------------------------------------------------------------- outliers and box plots
def quartiles(df: DataFrame, col: str) -> tuple[float, float]:
    q1, q3 = percentiles(df, col, [0.25, 0.75])
    return q1, q3


def iqr_filter(df: DataFrame, col: str, k: float = 1.5) -> DataFrame:
    """Rows whose ``col`` lies inside the inclusive fences of the global quartiles."""
    values = df.filter(F.col(col).isNotNull())
    q1, q3 = quartiles(values, col)
    if q1 is None:
        return values
    iqr = q3 - q1
    return values.filter(F.col(col).between(q1 - k * iqr, q3 + k * iqr))


def iqr_filter_durations(spark, source) -> DataFrame:
    """Tracks whose duration lies inside the global interquartile fences."""
    tracks = Catalog.of(spark, source).table("tracks").select("track_id", "track_duration", "track_genre_top")
    return iqr_filter(tracks, "track_duration")


def box_stats(df: DataFrame, col: str, by: str, k: float = 1.5) -> DataFrame:
    """Per group: n, quartiles, whiskers and outlier count of ``col``."""
    stats = df.groupBy(by).agg(F.count(col).alias("n"), F.percentile(col, 0.25).alias("q1"),
                               F.percentile(col, 0.5).alias("median"), F.percentile(col, 0.75).alias("q3"))
    joined = df.join(stats, by)
    lo = F.col("q1") - k * (F.col("q3") - F.col("q1"))
    hi = F.col("q3") + k * (F.col("q3") - F.col("q1"))
    value = F.col(col)
    return joined.groupBy(by, "n", "q1", "median", "q3").agg(
        F.min(F.when(value >= lo, value)).cast("double").alias("whisker_low"),
        F.max(F.when(value <= hi, value)).cast("double").alias("whisker_high"),
        F.count_if((value < lo) | (value > hi)).cast("bigint").alias("outliers"))


def duration_box_stats(spark, source) -> DataFrame:
    """Box-plot numbers of track duration per top genre after the global outlier filter."""
    kept = iqr_filter_durations(spark, source).filter(F.col("track_genre_top").isNotNull())
    out = box_stats(kept.withColumnRenamed("track_genre_top", "genre"), "track_duration", "genre")
    return out.select("genre", F.col("n").cast("bigint").alias("n"), "q1", "median", "q3",
                      "whisker_low", "whisker_high", "outliers")


# ---------------------------------------------------------------- histograms
def equal_width_histogram(spark, values: DataFrame, col: str, bins: int, mean_name: str) -> DataFrame:
    """Counts in ``bins`` equal bins over [min, max] (left-closed, last closed), with the mean."""
    lo, hi, mean = values.agg(F.min(col), F.max(col), F.avg(col)).first()
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return grid.select("bin", F.lit(None).cast("double").alias("lower"), F.lit(None).cast("double").alias("upper"),
                           F.lit(0).cast("bigint").alias("count"), F.lit(None).cast("double").alias(mean_name))
    lo, hi = float(lo), float(hi)
    width = (hi - lo) / bins
    if hi == lo:
        index = F.lit(0)
    else:
        index = F.least(F.floor((F.col(col) - lo) * bins / (hi - lo)), F.lit(bins - 1)).cast("int")
    counts = values.groupBy(index.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    return grid.join(counts, "bin", "left").select(
        "bin", (F.lit(lo) + F.col("bin") * width).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1) * width).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
        F.lit(float(mean)).alias(mean_name)).orderBy("bin")


def duration_minutes(text) -> "F.Column":
    """``m:ss`` gives m + ss/60; a bare integer m gives m; anything else NULL."""
    m = F.regexp_extract(text, r"^([0-9]+):([0-9]{2})$", 1)
    s = F.regexp_extract(text, r"^([0-9]+):([0-9]{2})$", 2)
    return (F.when(text.rlike(r"^[0-9]+:[0-9]{2}$"), m.try_cast("double") + s.try_cast("double") / 60.0)
            .when(text.rlike(r"^[0-9]+$"), text.try_cast("double")))


def duration_histogram(spark, source, cap: float = 8.0, bins: int = 15) -> DataFrame:
    """Histogram of track durations in minutes, up to ``cap`` minutes, with the mean."""
    cat = Catalog.of(spark, source)
    first = (cat.raw("track_export").groupBy("track_id")
             .agg(F.min_by("track_duration", "line_no").alias("text")))
    values = first.select(duration_minutes(F.col("text")).alias("minutes")).filter(F.col("minutes") <= cap)
    return equal_width_histogram(spark, values, "minutes", bins, "mean_minutes")


def title_length_histogram(spark, source, bins: int = 30) -> DataFrame:
    """Histogram of track title lengths in characters, with the mean length."""
    titles = Catalog.of(spark, source).table("tracks").filter(F.col("track_title").isNotNull())
    values = titles.select(F.length("track_title").alias("n"))
    return equal_width_histogram(spark, values, "n", bins, "mean_length")


def mean_tracks_by_year(spark, source) -> DataFrame:
    """Mean number of tracks per album by release year."""
    albums = Catalog.of(spark, source).table("albums").filter(
        F.col("album_date_released").isNotNull() & F.col("album_tracks").isNotNull())
    return albums.groupBy(F.year("album_date_released").alias("year")).agg(
        F.count(F.lit(1)).alias("albums"), F.avg("album_tracks").alias("mean_tracks"))


# ---------------------------------------------------------------- decades
def decade_genre_counts(spark, source) -> DataFrame:
    """Tracks per recording decade and top genre, zero-filled over the decades and genres seen."""
    tracks = Catalog.of(spark, source).table("tracks").filter(
        F.col("track_date_recorded").isNotNull() & F.col("track_genre_top").isNotNull()
        & (F.year("track_date_recorded") > 1900))
    rows = tracks.select((F.floor(F.year("track_date_recorded") / 10) * 10).cast("int").alias("decade"),
                         F.col("track_genre_top").alias("genre"))
    counts = rows.groupBy("decade", "genre").agg(F.count(F.lit(1)).alias("tracks"))
    grid = counts.select("decade").distinct().crossJoin(counts.select("genre").distinct())
    return grid.join(counts, ["decade", "genre"], "left").select(
        "decade", "genre", F.coalesce("tracks", F.lit(0)).cast("bigint").alias("tracks"))


def decade_genre_shares(spark, source) -> DataFrame:
    """Each top genre's percentage of the tracks of its recording decade."""
    counts = decade_genre_counts(spark, source)
    total = F.sum("tracks").over(Window.partitionBy("decade"))
    return counts.select("decade", "genre", (100.0 * F.col("tracks") / total).alias("share"))


# ---------------------------------------------------------------- contingency
def duration_class(seconds) -> "F.Column":
    out = F.when(F.lit(False), F.lit(None).cast("string"))
    for lo, hi, label in DURATION_CLASSES:
        out = out.when((seconds > lo) & (seconds <= hi), F.lit(label))
    return out


def quantile_classes(values, edges: list[float], labels: list[str]) -> "F.Column":
    """Right-closed bins between ``edges``, the minimum included in the first."""
    if len(set(edges)) != len(edges):
        raise ValueError("bin edges must be unique")
    out = F.when((values >= edges[0]) & (values <= edges[1]), F.lit(labels[0]))
    for i in range(1, len(labels)):
        out = out.when((values > edges[i]) & (values <= edges[i + 1]), F.lit(labels[i]))
    return out


def contingency_rows(spark, source) -> DataFrame:
    tracks = Catalog.of(spark, source).table("tracks")
    edges = percentiles(tracks, "track_listens", [0.0, 0.25, 0.5, 0.75, 1.0])
    if edges[0] is None:
        raise ValueError("no listens to bin")
    classes = tracks.select(duration_class(F.col("track_duration")).alias("duration_class"),
                            quantile_classes(F.col("track_listens"), edges, LISTENS_CLASSES).alias("listens_class"))
    return classes.filter(F.col("duration_class").isNotNull() & F.col("listens_class").isNotNull())


def duration_popularity_contingency(spark, source) -> DataFrame:
    """Counts of tracks by duration class and listens-quartile class."""
    return contingency_rows(spark, source).groupBy("duration_class", "listens_class").agg(
        F.count(F.lit(1)).alias("tracks"))


def correspondence_analysis(spark, source, axes: int = 2) -> DataFrame:
    """Principal row (duration) and column (listens) coordinates of the contingency table."""
    cells = duration_popularity_contingency(spark, source).collect()
    rows = [label for _, _, label in DURATION_CLASSES if any(c[0] == label for c in cells)]
    cols = [label for label in LISTENS_CLASSES if any(c[1] == label for c in cells)]
    n = np.zeros((len(rows), len(cols)))
    for d, p, t in cells:
        n[rows.index(d), cols.index(p)] = t
    p = n / n.sum()
    r, c = p.sum(1), p.sum(0)
    residual = (p - np.outer(r, c)) / np.sqrt(np.outer(r, c))
    u, s, vt = np.linalg.svd(residual, full_matrices=False)
    row_coords = u * s / np.sqrt(r)[:, None]
    col_coords = vt.T * s / np.sqrt(c)[:, None]
    out = []
    for a in range(min(axes, len(s))):
        sign = 1.0
        for i in range(len(rows)):
            if abs(row_coords[i, a]) > 1e-12:
                sign = 1.0 if row_coords[i, a] > 0 else -1.0
                break
        out += [("row", rows[i], a + 1, float(sign * row_coords[i, a])) for i in range(len(rows))]
        out += [("column", cols[j], a + 1, float(sign * col_coords[j, a])) for j in range(len(cols))]
    return spark.createDataFrame(out, "side string, class_label string, axis int, coordinate double")


# ---------------------------------------------------------------- standardising and PCA
def standardize(df: DataFrame, cols: list[str], key: str) -> DataFrame:
    """Z-scores with the population deviation; a constant column gives 0."""
    rows = df.dropna(subset=cols)
    stats = rows.agg(*[F.avg(c).alias(f"m_{c}") for c in cols],
                     *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]).first()
    out = [F.col(key)]
    for c in cols:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        out.append((F.lit(0.0) if not s else (F.col(c) - F.lit(m)) / F.lit(s)).alias(c))
    return rows.select(*out)


def standardized_audio(cat: Catalog) -> DataFrame:
    return standardize(cat.table("audio"), AUDIO_PCA_FEATURES, "track_id")


def standardize_audio(spark, source) -> DataFrame:
    """Z-scores of six audio features with the population standard deviation."""
    return standardized_audio(Catalog.of(spark, source))


def covariance(df: DataFrame, cols: list[str]) -> np.ndarray:
    """Population covariance matrix from one distributed pass of sums and cross products."""
    n_col = F.count(F.lit(1)).alias("n")
    sums = [F.sum(c).alias(f"s{i}") for i, c in enumerate(cols)]
    prods = [F.sum(F.col(a) * F.col(b)).alias(f"p{i}_{j}")
             for i, a in enumerate(cols) for j, b in enumerate(cols) if j >= i]
    row = df.agg(n_col, *sums, *prods).first()
    n = row["n"]
    k = len(cols)
    mean = np.array([row[f"s{i}"] / n for i in range(k)])
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            cov[i, j] = cov[j, i] = row[f"p{i}_{j}"] / n - mean[i] * mean[j]
    return cov


def principal_axes(cov: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues descending and unit eigenvectors (columns), each signed so its largest entry is positive."""
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    for j in range(vectors.shape[1]):
        if vectors[np.argmax(np.abs(vectors[:, j])), j] < 0:
            vectors[:, j] = -vectors[:, j]
    return values, vectors


def _variance_rows(spark, values: np.ndarray, keep: int) -> DataFrame:
    total = values.sum()
    rows = [(i + 1, float(values[i] / total) if total else 0.0) for i in range(keep)]
    return spark.createDataFrame(rows, "component int, explained_variance_ratio double")


def audio_pca_variance(spark, source) -> DataFrame:
    """Share of variance of each principal component of six standardised audio features."""
    cat = Catalog.of(spark, source)
    values, _ = principal_axes(covariance(standardized_audio(cat), AUDIO_PCA_FEATURES))
    return _variance_rows(spark, values, len(AUDIO_PCA_FEATURES))


def engagement_pca_variance(spark, source, keep: int = 2) -> DataFrame:
    """Share of variance of the first principal components of listens, favourites and interest."""
    cat = Catalog.of(spark, source)
    z = standardize(cat.table("tracks"), ENGAGEMENT_FEATURES, "track_id")
    values, _ = principal_axes(covariance(z, ENGAGEMENT_FEATURES))
    return _variance_rows(spark, values, keep)


def audio_pca_loadings(spark, source) -> DataFrame:
    """Correlation-circle points: unit eigenvector entries of each component."""
    cat = Catalog.of(spark, source)
    _, vectors = principal_axes(covariance(standardized_audio(cat), AUDIO_PCA_FEATURES))
    rows = [(j + 1, f, float(vectors[i, j])) for j in range(vectors.shape[1])
            for i, f in enumerate(AUDIO_PCA_FEATURES)]
    return spark.createDataFrame(rows, "component int, feature string, loading double")


# ---------------------------------------------------------------- k-means
def _sq_distance(cols: list[str], centre) -> "F.Column":
    return sum((F.col(c) - float(centre[i])) ** 2 for i, c in enumerate(cols))


def _nearest(cols: list[str], centres: np.ndarray):
    """Index of the nearest centre (ties to the lower index) as a column expression."""
    dists = F.array(*[_sq_distance(cols, centre) for centre in centres])
    return (F.array_position(dists, F.array_min(dists)) - 1).cast("int")


def _partial_sums(df: DataFrame, cols: list[str], centres: np.ndarray) -> np.ndarray:
    """Per (restart, cluster): row count, coordinate sums and squared distances, in one pass.

    Each partition assigns its rows with NumPy and emits only its partial sums,
    which a small aggregation then combines.
    """
    restarts, k, d = centres.shape

    def assign(batches):
        total = np.zeros((restarts, k, d + 2))
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=np.float64)
            for r in range(restarts):
                dist = ((x[:, None, :] - centres[r][None, :, :]) ** 2).sum(axis=2)
                nearest = dist.argmin(axis=1)
                for i, values in enumerate([np.ones(len(x)), dist[np.arange(len(x)), nearest], *x.T]):
                    total[r, :, i] += np.bincount(nearest, weights=values, minlength=k)
        r, c = np.nonzero(total[:, :, 0])
        found = total[r, c]
        yield pd.DataFrame({"r": r, "c": c, "n": found[:, 0].astype(np.int64), "cost": found[:, 1], **{f"s{i}": found[:, i + 2] for i in range(d)}})

    schema = "r int, c int, n bigint, cost double, " + ", ".join(f"s{i} double" for i in range(d))
    sums = (df.select(*cols).mapInPandas(assign, schema).groupBy("r", "c")
            .agg(F.sum("n").alias("n"), F.sum("cost").alias("cost"), *[F.sum(f"s{i}").alias(f"s{i}") for i in range(d)])
            .collect())
    out = np.zeros((restarts, k, d + 2))
    for row in sums:
        out[row["r"], row["c"], 0] = row["n"]
        out[row["r"], row["c"], 1] = row["cost"]
        out[row["r"], row["c"], 2:] = [row[f"s{i}"] for i in range(d)]
    return out


def _moved(sums: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """The means of the clusters; centres without rows stay where they are."""
    counts = sums[:, :, 0:1]
    return np.where(counts > 0, sums[:, :, 2:] / np.where(counts > 0, counts, 1.0), centres)


def kmeans_restarts(df: DataFrame, cols: list[str], key: str, k: int, restarts: int, seed: int) -> np.ndarray:
    """Centres of the best of ``restarts`` seeded k-means runs, moved on to a fixed point.

    Spark's k-means chooses where each run starts.  One pass over the rows then moves the centres of all runs that
    still move much, up to 40 times.  Further passes go on with the best run until no centre
    moves at all: every row is nearest to the mean of its own cluster.
    """
    points = VectorAssembler(inputCols=cols, outputCol="features").transform(df).select("features").cache()
    starts = [KMeans(k=k, seed=seed + r, maxIter=0).fit(points).clusterCenters() for r in range(restarts)]
    points.unpersist()
    # Fewer different rows than clusters give fewer centres; no row is nearest to one at infinity.
    runs = np.full((restarts, k, len(cols)), np.inf)
    for run, start in zip(runs, starts):
        run[:len(start)] = start
    costs, moving = np.zeros(restarts), np.arange(restarts)
    for _ in range(40):
        sums = _partial_sums(df, cols, runs[moving])
        moved = _moved(sums, runs[moving])
        costs[moving] = sums[:, :, 1].sum(axis=1)
        far = ~np.isclose(moved, runs[moving], rtol=0, atol=1e-4).all(axis=(1, 2))
        runs[moving] = moved
        moving = moving[far]
        if not len(moving):
            break
    best = runs[costs.argmin()]
    centres = best[np.isfinite(best).all(axis=1)][None]
    while True:
        moved = _moved(_partial_sums(df, cols, centres), centres)
        if np.allclose(moved, centres, rtol=1e-12, atol=0):
            return moved[0]
        centres = moved


def cluster_profiles(df: DataFrame, cols: list[str], key: str, k: int = 10, restarts: int = 10, seed: int = 42,
                     order_by: list[str] | None = None) -> DataFrame:
    """K-means (best seeded restart, at a fixed point) and each cluster's size and means."""
    # Every Lloyd iteration rescans the input, so keep the narrow projection in memory.
    data = df.select(key, *cols).cache()
    try:
        centres = kmeans_restarts(data, cols, key, k, restarts, seed)
        assigned = data.withColumn("_c", _nearest(cols, centres)).cache()
        prof = assigned.groupBy("_c").agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(c) for c in cols])
        w = Window.orderBy(*(order_by or cols))
        return prof.withColumn("cluster", (F.row_number().over(w) - 1).cast("int")).drop("_c").cache()
    finally:
        data.unpersist()


def audio_cluster_profiles(spark, source, k: int = 10, restarts: int = 10, seed: int = 42) -> DataFrame:
    """Ten k-means clusters on raw instrumentalness, energy and tempo, with sizes and means."""
    cat = Catalog.of(spark, source)
    audio = cat.table("audio").dropna(subset=AUDIO_PCA_FEATURES).select("track_id", *CLUSTER_FEATURES)
    prof = cluster_profiles(audio, CLUSTER_FEATURES, "track_id", k, restarts, seed,
                            order_by=["tempo", "instrumentalness", "energy"])
    return prof.select("cluster", "n", "tempo", "instrumentalness", "energy")


# ---------------------------------------------------------------- approximate quantiles
def duration_quartiles_approx(spark, source, accuracy: int = 10_000) -> DataFrame:
    """Quartiles of track duration in one pass, rank error at most n/accuracy."""
    tracks = Catalog.of(spark, source).table("tracks").filter(F.col("track_duration").isNotNull())
    q = F.percentile_approx("track_duration", [0.25, 0.5, 0.75], accuracy)
    return tracks.agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "n", F.col("q")[0].cast("bigint").alias("q1"), F.col("q")[1].cast("bigint").alias("median"),
        F.col("q")[2].cast("bigint").alias("q3"))
