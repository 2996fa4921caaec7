import random
import re

from tessitura.llm.quality_rules import judge, measure


def expected(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside),
            len(words) < 20 or 100 * len(inside) > 30 * len(words))


def test_measures(spark, docs):
    rng = random.Random(6)
    texts = [None, "", " \n\t", "\x1f\x85 a", "a\n a\na\n", "é€😀 <b>", "w " * 7, "w " * 8, "w " * 9, "w " * 500]
    for _ in range(60):
        words = rng.choices(["the", "of", "x#", "yé", "z"], k=rng.randint(0, 40))
        texts.append(rng.choice([" ", "\n", " \t"]).join(words + rng.choices("abcdefghijk", k=30) + words[:rng.randint(0, 15)]))
    rows = list(enumerate(texts)) + [(None, "a"), (3, texts[3])]
    found = judge(measure(docs(rows))).collect()
    got = sorted((r.doc_id or 0, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in found)
    assert got == sorted((i or 0, *expected(t)) for i, t in rows)
    assert judge(measure(docs([]))).count() == 0


def test_rules(spark, docs):
    good = " ".join(f"the cat{i} of house{i} and dog{i}" for i in range(10))
    rows = [(1, good), (2, " ".join(f"word{i}###" for i in range(60))), (3, " ".join(f"zzz{i}" for i in range(60))), (4, "the " * 60), (5, "short text")]
    assert {r.doc_id: r.kept for r in judge(measure(docs(rows))).collect()} == {1: True, 2: False, 3: False, 4: False, 5: False}


def test_clean_documents_stay(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    from tessitura.llm.quality_rules import judge_quality

    good = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1 and toxic = 0").select("doc_id")
    judged = judge_quality(spark, folder).where("not base_failed").join(good, "doc_id")
    assert judged.where("kept").count() > 0.97 * judged.count()
