"""Parsing and cleaning rules for text exports, as Spark column expressions.

Every rule here is a plain ``Column`` built from Spark's built-in functions, so
it runs inside whole-stage code generation and never calls Python per row.
Exports arrive as text; these rules turn that text into typed values with the
leniency the catalogue needs (padded numbers, ``12.0`` counters, HTML, list
literals).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space (includes no-break space), for trimming and blank tests.
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_BLANK = r"(?U)^\s*$"
# Integer text: optional sign and digits, optionally a point followed only by zeros.
_INTEGER_TEXT = r"^[+-]?[0-9]+(\.0*)?$"
# Plain decimal numbers with an optional exponent (no 'nan' or 'infinity').
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Tags removed from rich-text descriptions, case-blind, with any attributes.
RICH_TEXT_TAGS = (
    "p br div span b i u em strong ul a li font table tbody tr thead td font-face "
    "center iframe col img h4 h3 h2 ol sup blockquote hr w m xml"
).split()
# An opening or closing tag with one of these names and any attributes.
_KNOWN_TAG = r"(?i)</?(%s)(\s[^>]*)?/?>" % "|".join(RICH_TEXT_TAGS)
_DROPPED_CHARACTERS = r"[\]+*\t\n]"
_ANY_P_TAG = "</?p[^>]*>"

# Tag patterns of the two string cleaners: tracks use the first, artists the second.
TRACK_TAG_PATTERN = r"<[^<>]*>"
ARTIST_TAG_PATTERN = r"<[^>]*>"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(c) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(col_of(c), _EDGE_SPACE, "")


def is_blank(c) -> Column:
    """True for empty or white-space-only text, NULL for NULL."""
    return col_of(c).rlike(_BLANK)


def blank_to_null(c) -> Column:
    c = col_of(c)
    return F.when(~is_blank(c), c)


def strip_tags(c, pattern: str = TRACK_TAG_PATTERN) -> Column:
    return F.regexp_replace(col_of(c), pattern, "")


def clean_string(c, pattern: str = TRACK_TAG_PATTERN) -> Column:
    """Blank text becomes NULL, then tags are removed, so ``<p></p>`` gives ''."""
    return strip_tags(blank_to_null(c), pattern)


def clean_rich_text(c) -> Column:
    """Description cleaning: NULL to '', listed tags and stray characters removed."""
    once = F.regexp_replace(F.coalesce(col_of(c), F.lit("")), f"{_KNOWN_TAG}|{_DROPPED_CHARACTERS}", "")
    return F.regexp_replace(once, _ANY_P_TAG, "")


def integer_text(c, type_: str = "bigint") -> Column:
    """Integer value of text like ``12``, `` 12 ``, ``-3`` or ``12.0``; else NULL."""
    t = trim_space(c)
    digits = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return F.when(t.rlike(_INTEGER_TEXT), digits.try_cast(type_))


def decimal_text(c) -> Column:
    """Double value of numeric text; empty, 'nan' or other text gives NULL."""
    t = trim_space(c)
    return F.when(t.rlike(_DECIMAL_TEXT), t.try_cast("double"))


def nan_to_null(c) -> Column:
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def minutes_seconds(c) -> Column:
    """Seconds from ``m:ss`` or ``mm:ss`` text; anything else gives NULL."""
    t = col_of(c)
    m = F.regexp_extract(t, r"^([0-9]{1,2}):([0-9]{2})$", 1)
    s = F.regexp_extract(t, r"^([0-9]{1,2}):([0-9]{2})$", 2)
    return F.when(t.rlike(r"^[0-9]{1,2}:[0-9]{2}$"),
                  m.cast("bigint") * 60 + s.cast("bigint"))


def parse_date(c, *patterns: str) -> Column:
    """First pattern that parses the whole text wins; invalid dates give NULL."""
    c = col_of(c)
    return F.coalesce(*[F.to_date(F.try_to_timestamp(c, F.lit(p))) for p in patterns])


US_DATE_PATTERNS = ("M/d/yyyy h:mm:ss a", "M/d/yyyy")


def year_or_us_date(c) -> Column:
    """A bare four-digit year gives 1 January; ``M/d/yyyy`` gives that date."""
    t = trim_space(c)
    year = F.when(t.rlike(r"^[0-9]{4}$"),
                  F.try_make_timestamp(t.cast("int"), F.lit(1), F.lit(1),
                                       F.lit(0), F.lit(0), F.lit(0)).cast("date"))
    return F.coalesce(year, parse_date(t, "M/d/yyyy"))


def is_list_literal(c) -> Column:
    return trim_space(c).rlike(r"^\[.*\]$")


def integer_list(c) -> Column:
    """Integers of a bracketed list literal like ``[3, 41]``, in order; NULL if not a list."""
    body = F.regexp_extract(trim_space(c), r"^\[(.*)\]$", 1)
    parts = F.filter(F.split(body, ","), lambda p: ~is_blank(p))
    return F.when(is_list_literal(c),
                  F.filter(F.transform(parts, lambda p: integer_text(p)),
                           lambda x: x.isNotNull()))


def quoted_items(c) -> Column:
    """Quoted items of a list literal like ``['a', 'b']``, in order; NULL if not a list."""
    return F.when(is_list_literal(c),
                  F.regexp_extract_all(col_of(c), F.lit(r"'([^']*)'"), F.lit(1)))


def flat_list(c) -> Column:
    """A list literal's items joined with commas, without the quotes and white space around them; other text trimmed."""
    c = col_of(c)
    parts = F.split(F.substr(c, F.lit(2), F.greatest(F.char_length(c) - 2, F.lit(0))), ",")
    bare = F.transform(parts, lambda part: F.btrim(F.btrim(trim_space(part), F.lit("'")), F.lit('"')))
    return F.when(c.startswith("[") & c.endswith("]"), F.array_join(bare, ",")).otherwise(trim_space(c))


def comma_integers(c) -> Column:
    """Integers of a comma-separated id list; empty or non-numeric parts vanish."""
    parts = F.split(F.coalesce(col_of(c), F.lit("")), ",")
    return F.filter(F.transform(parts, lambda p: integer_text(p)), lambda x: x.isNotNull())


def sorted_join(arr, sep: str) -> Column:
    """Sorted distinct non-NULL strings joined by ``sep``; NULL when none."""
    a = F.array_sort(F.array_distinct(F.filter(col_of(arr), lambda x: x.isNotNull())))
    return F.when(F.size(a) > 0, F.array_join(a, sep))
