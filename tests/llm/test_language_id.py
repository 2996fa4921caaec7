from pyspark.sql import functions as F

from tessitura.llm import language_id


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = language_id.identify_languages(spark, folder).where("held_out").join(truth, "doc_id").where("length(lang) > 0")
    right = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0]
    assert right > 0.97


def test_odd_texts_and_rows(spark, docs):
    known = spark.createDataFrame([("the cat and the dog sat " * 3, "en"), ("le chat et le chien " * 3, "fr"),
                                   (None, "en"), ("text", None), ("", "xx")], "text string, lang string")
    filters = language_id.learn_filters(known)
    rows = [(1, None), (2, ""), (3, "12 34 !?"), (4, "the dog"), (5, "le chien"), (6, "a"), (7, "the cat " * 50000), (None, "le chat"), (4, "the dog")]
    found = [(r.doc.doc_id, r.lang_pred, r.doc.words) for r in language_id.with_languages(docs(rows), filters).collect()]
    assert {f[2] for f in found} == {"mine"} and len(found) == len(rows)
    named = dict(f[:2] for f in found)
    assert [named[i] for i in (1, 2, 3, 4, 5, 7, None)] == ["und", "und", "und", "en", "fr", "en", "fr"]
    assert named[6] in {"en", "fr", "xx"}


def test_nothing_to_learn_from(spark, docs):
    filters = language_id.learn_filters(docs([(1, "some text")]))
    assert [r.lang_pred for r in language_id.with_languages(docs([(1, "some text")]), filters).collect()] == ["und"]


def test_every_learnt_ngram_is_found():
    grams = {"a": language_id.ngrams("abcdefgh"), "b": language_id.ngrams("defghijk")}
    filters = language_id.LanguageFilters.of(grams)
    assert filters.predict("abcdefgh") == ("a", 1.0) and filters.predict("defghijk") == ("b", 1.0)


def test_many_languages():
    words = {f"l{i:03d}": f"{i:03d}abc{i:03d}xyz{i:03d}" for i in range(200)}
    filters = language_id.LanguageFilters.of({name: language_id.ngrams(word) for name, word in words.items()})
    assert all(filters.predict(word) == (name, 1.0) for name, word in words.items())
