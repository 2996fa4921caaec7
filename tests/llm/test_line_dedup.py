import random

from tessitura.llm import line_dedup
from tessitura.llm.line_dedup import remove_repeated_lines


def expected(rows, similarity=0.8):
    """Line by line against all earlier ones."""
    earlier, out = [], {}
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        if text is None:
            out[i] = None
            continue
        kept = []
        for line in text.split("\n"):
            words = set(line.lower().split())
            if not words or not any(len(words & e) >= similarity * len(words | e) - 1e-9 for e in earlier):
                kept.append(line)
            if words:
                earlier.append(words)
        out[i] = "\n".join(kept)
    return out


def result(table):
    return {r.doc.doc_id: r.doc.text for r in remove_repeated_lines(table).collect()}


def test_equals_comparison_of_all_lines(spark, docs):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)]
    pool = [rng.choices(words, k=rng.randint(1, 25)) for _ in range(40)]
    rows = []
    for i in range(60):
        lines = []
        for _ in range(rng.randint(0, 6)):
            line = list(rng.choice(pool))
            for _ in range(rng.randint(0, 3)):
                line[rng.randrange(len(line))] = rng.choice(words)
            lines.append(" ".join(line))
        rows.append((i, "\n".join(lines)))
    assert result(docs(rows)) == expected(rows)


def test_one_changed_word_in_the_middle(spark, docs):
    line = "one two three four five six seven eight nine"
    assert result(docs([(1, line), (2, line.replace("five", "other") + "\nnew")])) == {1: line, 2: "new"}


def test_odd_rows(spark, docs):
    long = " ".join(f"x{i}" for i in range(20000))
    rows = [(1, None), (2, ""), (3, "\n\n"), (4, "a b c\n\nA  b c\n"), (None, "a b c"), (5, long), (6, f"{long} y\nnew"), (7, "only")]
    assert result(docs(rows)) == expected(rows)
    assert result(docs(rows))[6] == "new"


def test_repeated_rows_and_other_columns_stay(spark, docs):
    found = remove_repeated_lines(docs([(1, "a b\na b"), (1, "a b\na b"), (2, "a b\nc d")])).select("doc.*").collect()
    assert sorted((r.doc_id, r.text, r.words, r.n_chars) for r in found) == [(1, "a b", "mine", 7), (1, "a b", "mine", 7), (2, "c d", "mine", 7)]


def test_empty_table(spark, docs):
    assert remove_repeated_lines(docs([])).count() == 0


def test_long_lines_with_a_few_common_words_are_not_compared(spark, docs, monkeypatch):
    compared, similar = [], line_dedup._similar

    def counted(pairs, *others):
        compared.append(pairs.count())
        return similar(pairs, *others)

    monkeypatch.setattr(line_dedup, "_similar", counted)
    rng = random.Random(3)
    rows = [(i, " ".join(f"w{w}" for w in rng.sample(range(3000), 150))) for i in range(200)]
    near = (200, rows[0][1].replace(" ", " other ", 1))
    assert result(docs([*rows, near])) == expected([*rows, near])
    assert sum(compared) < 10
