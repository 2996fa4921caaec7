import numpy as np
from pyspark.sql import functions as F

from tessitura.plans import stats, survey


def test_fold_ascii():
    assert survey.fold_ascii("  Été – ok ") == "ete  ok"


def answers(spark, **cols):
    names = list(cols)
    return spark.createDataFrame([tuple(cols[n] for n in names)], ", ".join(f"{n} string" for n in names))


def test_survey_rules(spark):
    row = answers(spark, a="18–25 ans", m="1h30", m2="2 heures", m3="45 minutes", l="De 1 minute 30 à 3 minutes",
                  t="Le soir; l'après-midi", lang="Français et anglais", p="Spotify et Deezer / YouTube", s="Oui",
                  sec=" Secteur tertiaire (services) ").select(
        survey.age_years(F.lower("a")).alias("age"),
        survey.daily_minutes(F.lower("m")).alias("m"), survey.daily_minutes(F.lower("m2")).alias("m2"),
        survey.daily_minutes(F.lower("m3")).alias("m3"), survey.preferred_length(F.lower("l")).alias("l"),
        survey.time_slots(F.lower("t")).alias("t"), survey.languages(F.lower("lang")).alias("lang"),
        survey.platforms(F.col("p"), F.col("s")).alias("p"), survey.sector(F.lower("sec")).alias("sec")).first()
    assert (row.age, row.m, row.m2, row.m3, row.l) == (18, 90, 120, 45, 2.25)
    assert row.t == ["midi", "soir"] and row.lang == ["EN", "FR"]
    assert row.p == ["Spotify", "Deezer", "YouTube"] and row.sec == "Tertiaire"
    none = answers(spark, lang="Non", a="aucun", s="non merci", p="Deezo").select(
        survey.languages(F.lower("lang")).alias("lang"), survey.age_years(F.lower("a")).alias("age"),
        survey.platforms(F.col("p"), F.col("s")).alias("p")).first()
    assert none.lang == ["Pas de pref"] and none.age is None and none.p is None


def test_iqr_fences(spark):
    df = spark.createDataFrame([(v,) for v in (1, 2, 3, 10)], "d bigint")
    assert stats.quartiles(df, "d") == (1.75, 4.75)
    assert sorted(r.d for r in stats.iqr_filter(df, "d").collect()) == [1, 2, 3]


def test_duration_classes(spark):
    df = spark.createDataFrame([(v,) for v in (0, 150, 151, 600, 601)], "s bigint")
    got = [r[0] for r in df.select(stats.duration_class(F.col("s"))).collect()]
    assert got == [None, "Short (<2:30)", "Medium (2:30–3:30)", "Very long (>4:30)", None]


def test_covariance_and_axes_match_numpy(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(200, 3)) @ np.array([[2, 0, 0], [1, 1, 0], [0, 0.5, 0.1]])
    df = spark.createDataFrame([tuple(map(float, r)) for r in x], "a double, b double, c double")
    cov = stats.covariance(df, ["a", "b", "c"])
    assert np.allclose(cov, np.cov(x.T, bias=True))
    values, vectors = stats.principal_axes(cov)
    want = np.sort(np.linalg.eigvalsh(np.cov(x.T, bias=True)))[::-1]
    assert np.allclose(values, want)
    assert np.allclose(np.sum(vectors ** 2, axis=0), 1.0)


def test_kmeans_separated_clusters(spark):
    rng = np.random.default_rng(5)
    centres = np.array([[0, 0, 0], [10, 10, 10], [-10, 5, 0]])
    pts = np.vstack([c + rng.normal(scale=0.1, size=(30, 3)) for c in centres])
    df = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(pts)], "id bigint, x double, y double, z double")
    prof = stats.cluster_profiles(df, ["x", "y", "z"], "id", k=3, restarts=4, seed=1).collect()
    assert sorted(r.n for r in prof) == [30, 30, 30]


def test_kmeans_moves_the_centres_of_all_runs_in_one_pass(spark, monkeypatch):
    runs, partial_sums = [], stats._partial_sums

    def counted(df, cols, centres):
        runs.append(len(centres))
        return partial_sums(df, cols, centres)

    monkeypatch.setattr(stats, "_partial_sums", counted)
    df = spark.createDataFrame([(i, float(i % 3 * 10)) for i in range(30)], "id bigint, x double")
    # Three different values can't fill four clusters.
    assert [(r.n, r.x) for r in stats.cluster_profiles(df, ["x"], "id", k=4, restarts=3, seed=1).orderBy("x").collect()] == [(10, 0.0), (10, 10.0), (10, 20.0)]
    assert runs[0] == 3


def test_equal_width_histogram(spark):
    df = spark.createDataFrame([(v,) for v in (0.0, 1.0, 2.0, 3.0)], "v double")
    out = stats.equal_width_histogram(spark, df, "v", 3, "mean").collect()
    assert [r["count"] for r in out] == [1, 1, 2] and out[0]["mean"] == 1.5
