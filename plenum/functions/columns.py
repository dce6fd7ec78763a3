"""Column expressions shared by the pipeline.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation on the executors; none of them calls back into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight completeness criteria, in report order.
FLAGS: tuple[str, ...] = (
    "is_reasonable_length",
    "is_display_friendly_title",
    "is_mobile_friendly",
    "reader_rating_shown",
    "is_featured",
    "author_bio_shown",
    "article_category_detected",
    "no_duplicates",
)

# Thresholds of the criteria.
MIN_CLEAN_LENGTH = 3000
MAX_CLEAN_LENGTH = 15000
MAX_TITLE_LENGTH = 120
FEATURED_PROMINENCE = 5

# Source codes and their labels; any other code gets no label.
SOURCE_LABELS = {"PC": "Premium Customer", "cr": "Crawled"}
UNKNOWN_SOURCE = "unknown"

CATEGORY_ENTITY = "ARTICLE_CATEGORY"

# Reporting segments.
PAID, NOT_PAID, ALL_INVENTORY = "PAID", "NOT PAID", "ALL INVENTORY"

TAG_PATTERN = "<[^>]*>"
SPACE_RUN_PATTERN = " {2,}"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal of a wall-clock time.

    Built from text so that neither the Python process's nor the session's
    time zone can shift it; the source timestamps are wall-clock values too.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def flag(condition: Column) -> Column:
    """0/1 integer flag; a NULL condition gives 0."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def source_label(source: str | Column) -> Column:
    """'unknown' for NULL, the label of an exactly matching code, else NULL."""
    s = _col(source)
    expr = F.when(s.isNull(), F.lit(UNKNOWN_SOURCE))
    for code, label in SOURCE_LABELS.items():
        expr = expr.when(s == F.lit(code), F.lit(label))
    return expr


def clean_text(content: str | Column) -> Column:
    """Content without tag spans and with runs of blanks collapsed to one."""
    no_tags = F.regexp_replace(_col(content), TAG_PATTERN, "")
    return F.regexp_replace(no_tags, SPACE_RUN_PATTERN, " ")


def clean_text_length(content: str | Column) -> Column:
    """Code points of the cleaned content; NULL content gives NULL."""
    return F.length(clean_text(content))


# Duplicate-key forms: "concat" joins author and title with no separator (so
# "Al" + "Pine" equals "AlP" + "ine"); "pair" keeps the two apart.
DUP_KEY_MODES = ("concat", "pair")
PAIR_SEPARATOR = "\u001f"  # the ASCII unit separator, not expected inside names or titles


def dup_key(author_name: str | Column, title: str | Column, mode: str = "concat") -> Column:
    """Author name followed by title.

    NULL parts are skipped; when nothing is left the key is NULL, so such rows
    never match each other.  In ``pair`` mode the parts are joined by a unit
    separator, so only equal author and equal title make equal keys.
    """
    if mode not in DUP_KEY_MODES:
        raise ValueError(f"duplicate-key mode must be one of {DUP_KEY_MODES}, got {mode!r}")
    a, t = _col(author_name), _col(title)
    if mode == "pair":
        a, t = F.coalesce(F.nullif(a, F.lit("")), F.lit("")), F.coalesce(F.nullif(t, F.lit("")), F.lit(""))
        joined = F.concat(a, F.lit(PAIR_SEPARATOR), t)
        return F.when((a == "") & (t == ""), F.lit(None).cast("string")).otherwise(joined)
    return F.nullif(F.concat_ws("", a, t), F.lit(""))


def is_reasonable_length(clean_length: str | Column) -> Column:
    return flag(_col(clean_length).between(MIN_CLEAN_LENGTH, MAX_CLEAN_LENGTH))


def is_display_friendly_title(title: str | Column) -> Column:
    n = F.length(_col(title))
    return flag((n > 0) & (n <= MAX_TITLE_LENGTH))


def is_mobile_friendly(is_gframe: str | Column) -> Column:
    return flag(_col(is_gframe) == 0)


def reader_rating_shown(rating: str | Column) -> Column:
    return flag(_col(rating).isNotNull())


def is_featured(prominence: str | Column) -> Column:
    return flag(_col(prominence) == FEATURED_PROMINENCE)


def author_bio_shown(author_bio_flag: str | Column) -> Column:
    return flag(_col(author_bio_flag) != 0)


def score(*flags: str) -> Column:
    """Unweighted sum of flag columns."""
    names = flags or FLAGS
    total = F.col(names[0])
    for name in names[1:]:
        total = total + F.col(name)
    return total


def round_half_up_ratio(numerator: str | Column, denominator: str | Column, digits: int = 3) -> Column:
    """numerator / denominator rounded half away from zero, computed exactly.

    For non-negative integers a and b the result is
    floor((2 * 10**d * a + b) / (2 * b)) / 10**d, evaluated with integral
    division so no binary rounding error can move a tie.
    """
    scale = 10 ** digits
    a, b = _col(numerator).cast("long"), _col(denominator).cast("long")
    q = (F.lit(2 * scale) * a + b).cast("long")
    return _int_div(q, F.lit(2) * b) / F.lit(float(scale))


def _int_div(a: Column, b: Column) -> Column:
    # Floor division of long columns: a - pmod(a, b) is an exact multiple of b,
    # so the quotient is exact and no binary rounding can move it.
    return ((a - F.pmod(a, b)) / b).cast("long")


def segment(is_premium: str | Column) -> Column:
    """Segment label of a premium code: PAID for 1, NOT PAID for 0, else NULL."""
    p = _col(is_premium)
    return F.when(p == 1, F.lit(PAID)).when(p == 0, F.lit(NOT_PAID))
