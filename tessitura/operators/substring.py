"""Substring search of many terms over many texts, as an equi-join.

A text contains a term only if it contains the term's first ``n`` characters.
Texts are indexed by their distinct lower-cased ``n``-grams and every term is
anchored on its first ``n``-gram, so candidates come from an equi-join on the
gram and are then verified with the exact predicate.  This replaces a
terms-by-texts nested-loop join, whose cost grows with the product of the two.

The anchor is the start of the term's longest piece without wildcards.  Shorter pieces are
anchored on one to three characters; only terms without any literal character match every text.

The joins are merge joins: the grams of all texts take little room in a shuffle but much in memory, so
Spark would choose to broadcast them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM = 4


def _grams(text: Column, n: int) -> Column:
    lowered = F.lower(text)
    length = F.length(lowered)
    starts = F.when(length >= n, F.sequence(F.lit(1), length - n + 1)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(starts, lambda i: F.substring(lowered, i, n)))


def _predicate(text: Column, term: Column, literal: bool) -> Column:
    if literal:
        return F.lower(text).contains(F.lower(term))
    return F.ilike(text, F.concat(F.lit("%"), term, F.lit("%")))


def substring_join(terms: DataFrame, texts: DataFrame, text_col: str, term_col: str = "term",
                   literal: bool = False, n: int = GRAM) -> DataFrame:
    """Pairs of ``terms`` rows and ``texts`` rows whose text contains the term.

    ``literal`` compares lower-cased text; otherwise the term is a case-blind
    ``LIKE`` pattern in which ``%`` and ``_`` are wildcards.
    """
    terms = terms.select(term_col).distinct()
    pieces = F.array(F.col(term_col)) if literal else F.split(term_col, r"[%_\\]")
    longest = F.array_max(F.transform(pieces, lambda p: F.struct(F.length(p).alias("n"), p.alias("piece"))))["piece"]
    keyed = terms.select(term_col, F.lower(F.substring(longest, 1, n)).alias("_gram"))
    texts = texts.filter(F.col(text_col).isNotNull())
    found = _predicate(F.col(text_col), F.col(term_col), literal)
    matched = texts.withColumn("_gram", F.explode(_grams(F.col(text_col), n))).hint("merge").join(
        keyed.filter(F.length("_gram") == n), "_gram").filter(found)
    short_grams = F.array_distinct(F.flatten(F.array(F.array(F.lit("")), *(_grams(F.col(text_col), size) for size in range(1, n)))))
    matched_short = texts.withColumn("_gram", F.explode(short_grams)).hint("merge").join(
        keyed.filter(F.length("_gram") < n), "_gram").filter(found)
    return matched.unionByName(matched_short).drop("_gram")
