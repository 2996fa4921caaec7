import random
import re

from tessitura.llm.decontamination import contamination, remove_contaminated


def words_of(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def expected(text, items):
    words, hit, found = words_of(text), set(), set()
    for item, passage in items:
        passage = words_of(passage)
        n = min(13, len(passage))
        for k in range(len(passage) - n + 1 if n else 0):
            for i in range(len(words) - n + 1):
                if words[i:i + n] == passage[k:k + n]:
                    hit.update(range(i, i + n))
                    found.add(str(item))
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


def test_equals_search_for_every_window(spark, docs):
    rng = random.Random(8)
    vocabulary = ["the", "of", "É", "été", "a1"] + [f"w{c}" for c in "abcdefghijklmnop"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([2, 5, 13, 14, 30])))) for i in range(25)]
    items += [(90, None), (91, " ,. "), (92, items[0][1]), (93, "the the the")]
    rows = [(0, None), (1, ""), (2, "the"), (None, items[4][1] + " end")]
    for i in range(3, 60):
        words = rng.choices(vocabulary, k=rng.randint(0, 200))
        for _ in range(rng.randint(0, 2)):
            at, passage = rng.randint(0, len(words)), words_of(rng.choice(items)[1])
            words[at:at] = passage[rng.randint(0, 3):]
        rows.append((i, rng.choice([" ", ", ", "-"]).join(words).replace("w", rng.choice("wW"))))
    rows += [rows[10], rows[10]]
    found = contamination(docs(rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    key = lambda r: (r[0] is None, r[0] or 0)
    assert (sorted(((r.doc_id, r.n_words, r.n_hit, r.items, r.contaminated) for r in found), key=key)
            == sorted(((i, *expected(t, items)) for i, t in rows), key=key))


def test_removal_keeps_clean_rows_whole(spark, docs):
    items = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    rows = [(1, "one, TWO three four"), (2, "one two four"), (None, "one two three"), (None, "x"), (3, None)]
    kept = remove_contaminated(docs(rows), items).collect()
    assert sorted((r.doc_id or 0, r.text or "", r.words) for r in kept) == [(0, "x", "mine"), (2, "one two four", "mine"), (3, "", "mine")]
    assert remove_contaminated(docs(rows), items.limit(0)).count() == 5
    assert remove_contaminated(docs([]), items).count() == 0
