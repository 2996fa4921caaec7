"""Questionnaire answers (French free text) to clean text, user rows and preferences.

Keyword tests run on lower-cased, accent-sensitive text as column expressions.
Only the ASCII folding of ``clean_survey`` needs Python (Unicode NFKD has no
Spark built-in); it runs as an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import datetime as dt
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from tessitura.catalog import Catalog
from tessitura.functions.text import is_blank, trim_space

QUESTIONS = ["q_age", "q_place", "q_daily_time", "q_preferred_length", "q_situation", "q_genres",
             "q_languages", "q_platforms", "q_uses_streaming", "q_time_slots", "q_gender", "q_sector",
             "q_habit_1", "q_habit_2"]
NO_ANSWER = "no_answer"
DEFAULT_AS_OF = dt.date(2026, 1, 1)

# Time-slot keywords, in priority order, and the all-day answer.
TIME_SLOTS = ["matin", "midi", "soir", "nuit"]
ALL_DAY = "Toute la journee"
# Language keywords and their codes, in priority order, and the no-preference answer.
LANGUAGE_CODES = [("français", "FR"), ("anglais", "EN"), ("georgienne", "GE"), ("malgash", "MG"),
                  ("espagnol", "ES"), ("allemand", "DE"), ("italien", "IT"), ("indien", "IN"),
                  ("arabe", "DZ")]
NO_LANGUAGE_PREFERENCE = "Pas de pref"
NO_STREAMING = ["non", "no", "non merci"]
# Sector answers: exact answers and label prefixes.
SECTOR_EXACT = [("ne se prononce pas", "pas de pref"), ("autre", "other")]
SECTOR_PREFIXES = [("secteur primaire", "Primaire"), ("secteur secondaire", "Secondaire"),
                   ("secteur tertiaire", "Tertiaire")]


def fold_ascii(text: str) -> str:
    """Trim, lower-case, decompose (NFKD) and drop every non-ASCII character."""
    return unicodedata.normalize("NFKD", text.strip().lower()).encode("ascii", "ignore").decode("ascii")


@pandas_udf(StringType())
def _fold_ascii(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else fold_ascii(v))


def clean_answers(responses: DataFrame) -> DataFrame:
    cols = [F.when(F.col(q).isNull() | (F.col(q) == ""), F.lit(NO_ANSWER)).otherwise(_fold_ascii(F.col(q))).alias(q)
            for q in QUESTIONS]
    return responses.select("response_id", *cols)


def clean_survey(spark, source) -> DataFrame:
    """Answers filled, trimmed, lower-cased and folded to ASCII; written as CSV when publishing."""
    cat = Catalog.of(spark, source)
    df = clean_answers(cat.raw("survey_response"))
    if cat.output:
        from tessitura.sources.files import write_csv

        write_csv(df, f"{cat.output}/survey_clean_csv", null_value="")
    return df


def _answer(c: str) -> Column:
    """Lower-cased answer; NULL for NULL or blank text."""
    return F.when(~is_blank(c), F.lower(F.col(c)))


def age_years(text: Column) -> Column:
    return F.nullif(F.regexp_extract(text, r"([0-9]{1,3})", 1), F.lit("")).try_cast("int")


def daily_minutes(text: Column) -> Column:
    """``N h [M]`` gives 60N+M; otherwise the first run of 1-4 digits."""
    hour_form = r"([0-9]+)\s*h\s*([0-9]+)?"
    hours = F.regexp_extract(text, hour_form, 1).try_cast("int")
    minutes = F.coalesce(F.nullif(F.regexp_extract(text, hour_form, 2), F.lit("")).try_cast("int"), F.lit(0))
    digits = F.nullif(F.regexp_extract(text, r"([0-9]{1,4})", 1), F.lit("")).try_cast("int")
    return F.when(text.rlike(r"[0-9]+\s*h"), hours * 60 + minutes).otherwise(digits)


def _bound_minutes(n: Column, s: Column) -> Column:
    return n.try_cast("double") + F.coalesce(F.nullif(s, F.lit("")).try_cast("double"), F.lit(0.0)) / 60.0


def preferred_length(text: Column) -> Column:
    pattern = r"de\s+([0-9]+)\s*minutes?\s*([0-9]+)?\s*à\s*([0-9]+)\s*minutes?\s*([0-9]+)?"
    a = _bound_minutes(F.regexp_extract(text, pattern, 1), F.regexp_extract(text, pattern, 2))
    b = _bound_minutes(F.regexp_extract(text, pattern, 3), F.regexp_extract(text, pattern, 4))
    return (F.when(text.contains("moins de 1 minute 30"), F.lit(0.75))
            .when(text.contains("plus de 5 minutes"), F.lit(5.0))
            .when(text.rlike(pattern), (a + b) / 2.0))


def sector(text: Column) -> Column:
    t = trim_space(text)
    out = F.when(F.lit(False), F.lit(None).cast("string"))
    for answer, label in SECTOR_EXACT:
        out = out.when(t == answer, F.lit(label))
    for prefix, label in SECTOR_PREFIXES:
        out = out.when(t.startswith(prefix), F.lit(label))
    return out.otherwise(t)


def survey_users_from_responses(responses: DataFrame, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    habits = [F.when(~is_blank(h), F.col(h)) for h in ("q_habit_1", "q_habit_2")]
    tags = F.concat_ws(", ", *habits)
    return responses.select(
        F.col("response_id").alias("user_id"),
        age_years(_answer("q_age")).alias("user_age"),
        daily_minutes(_answer("q_daily_time")).alias("user_listening_duration"),
        preferred_length(_answer("q_preferred_length")).alias("user_average_duration"),
        sector(_answer("q_sector")).alias("user_job"),
        F.when(tags != "", tags).alias("user_tags"),
        F.lit(as_of).cast("date").alias("user_year_created"),
    )


def build_survey_users(cat: Catalog) -> DataFrame:
    return survey_users_from_responses(cat.raw("survey_response"))


def load_survey_users(spark, source, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """User rows from questionnaire answers: age, daily minutes, preferred length, sector, tags."""
    cat = Catalog.of(spark, source)
    return cat.publish("survey_users", survey_users_from_responses(cat.raw("survey_response"), as_of))


_PART_SPLIT = r";|,|/| et "


def _parts(text: Column) -> Column:
    return F.split(text, _PART_SPLIT)


def time_slots(text: Column) -> Column:
    def slot(p):
        return F.coalesce(*[F.when(p.contains(s), F.lit(s)) for s in TIME_SLOTS])

    slots = F.array_sort(F.array_distinct(F.array_compact(F.transform(_parts(text), slot))))
    return (F.when(text.isNull(), F.lit(None))
            .when(text.contains("toute") & text.contains("journee"), F.array(F.lit(ALL_DAY)))
            .otherwise(slots))


def languages(text: Column) -> Column:
    def code(p):
        return F.coalesce(*[F.when(p.contains(k), F.lit(v)) for k, v in LANGUAGE_CODES])

    codes = F.array_sort(F.array_distinct(F.array_compact(F.transform(_parts(text), code))))
    none = text.contains("non") | text.contains("aucune") | text.contains("toute langue")
    return (F.when(text.isNull(), F.lit(None))
            .when(none, F.array(F.lit(NO_LANGUAGE_PREFERENCE)))
            .otherwise(codes))


def platforms(answer: Column, uses_streaming: Column) -> Column:
    parts = F.filter(F.transform(F.split(answer, r"/|\\|\||,|;|\n|\bet\b"), trim_space), lambda p: p != "")
    declined = F.lower(trim_space(uses_streaming)).isin(*NO_STREAMING)
    return F.when(~is_blank(answer) & ~F.coalesce(declined, F.lit(False)), parts)


def preferences_from_responses(responses: DataFrame) -> DataFrame:
    return responses.select(
        F.col("response_id").alias("user_id"),
        platforms(F.col("q_platforms"), F.col("q_uses_streaming")).alias("user_favorite_platforms"),
        time_slots(_answer("q_time_slots")).alias("user_favorite_hour"),
        languages(_answer("q_languages")).alias("user_favorite_language"),
    )


def survey_user_preferences(spark, source) -> DataFrame:
    """Each survey user's platforms, listening time slots and languages from free text."""
    cat = Catalog.of(spark, source)
    preferences = preferences_from_responses(cat.raw("survey_response"))
    cat.publish("survey_users", cat.table("survey_users").join(preferences, "user_id", "left"))
    return preferences
