"""Quality rules for documents: simple text measures, and how far a text's make-up is from its language's.

Two histograms describe a text: the shares of kinds of characters, and how often
it uses each of its language's commonest words.  Both are compared with the
averages of the languages in the corpus by Jensen-Shannon distance (0 to 1).
Words and averages are learned from the labelled documents of every language.
Tables, shouting, boilerplate of symbols and word lists lie far from every
language; prose lies near one.  Short texts are too noisy to judge and pass, as
do texts without a label, whose language may be one that has no averages.
All of it is column expressions.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import stored

#: So many of a language's commonest words are counted, by the documents that use them.
COMMON_WORDS = 12
WORD = r"^\p{L}[\p{L}\p{M}'’]*$"
BLANK = r"[\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
#: Texts with fewer words are not compared with a language.
COMPARED_WORDS = 50
FARTHEST_CHARACTERS = 0.25
FARTHEST_WORDS = 0.8
#: Common words are compared where the language's average makes at least so many likely; some languages repeat few words.
LEAST_COMMON = 8
REFERENCE = "array<struct<lang: string, characters: array<double>, words: array<string>, common: array<double>, usual: double>>"


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, inside higher-order functions too."""
    return F.transform(F.array(value), use)[0]


def _removed(text: str, pattern: str) -> Column:
    """How many characters of the text match."""
    return F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))


def _repeated_words(words: str) -> Column:
    """Words inside windows of ``REPEAT_WINDOW`` words that occur at least twice, the first occurrence included."""

    def covered(hashes: Column) -> Column:
        pairs = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = _let(
            pairs,
            lambda p: F.filter(
                p, lambda x, j: F.coalesce((F.get(p, j + 1)["h"] == x["h"]) | ((j > 0) & (F.get(p, j - 1)["h"] == x["h"])), (j > 0) & (F.get(p, j - 1)["h"] == x["h"]))
            ),
        )
        starts = F.array_sort(F.transform(repeated, lambda x: x["i"]))
        gaps = _let(
            starts,
            lambda s: F.transform(s, lambda at, j: F.least(F.coalesce(F.get(s, j + 1) - at, F.lit(REPEAT_WINDOW)), F.lit(REPEAT_WINDOW))),
        )
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def doubled(hashes: Column, step: int) -> Column:
        """Hashes of runs twice as long as the given ones, which begin ``step`` words apart."""
        return _let(hashes, lambda h: F.zip_with(h, F.slice(h, F.lit(step + 1), F.size(h)), lambda a, b: F.xxhash64(a, b)))

    windows = F.transform(words, lambda w: F.xxhash64(w))
    for step in (1, 2, 4):  # up to REPEAT_WINDOW words
        windows = doubled(windows, step)
    windows = F.slice(windows, F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    count = _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0))
    return F.when(F.size(words) > REPEAT_WINDOW, count).otherwise(0)


def common_words(docs: DataFrame) -> dict[str, list[str]]:
    """The words that most documents of each language use, from all labelled documents long enough to compare."""
    words = F.array_remove(F.split(F.lower("text"), BLANK + "+"), "")
    rows = docs.where(F.col("lang").isNotNull()).select("lang", words.alias("words")).where(F.size("words") >= COMPARED_WORDS)
    used = rows.select("lang", F.explode(F.array_distinct("words")).alias("word")).groupBy("lang", "word").count()
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    found: dict[str, list[str]] = {}
    for row in used.where(F.col("word").rlike(WORD)).withColumn("place", place).where(F.col("place") <= COMMON_WORDS).collect():
        found.setdefault(row["lang"], []).append(row["word"])
    return found


def measures(docs: DataFrame, vocabulary: list[str], *kept: str) -> DataFrame:
    """The ``kept`` columns with word, symbol and repetition counts, kinds of characters and the words in ``vocabulary``."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(*kept, text.alias("text"))
    rows = rows.withColumn("words", F.array_remove(F.split("text", BLANK + "+"), ""))
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\x0b\f\r")) != "")
    rows = rows.select(
        *kept,
        F.size("words").cast("long").alias("n_words"),
        F.char_length("text").cast("double").alias("chars"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _repeated_words("words").cast("long").alias("n_repeat_words"),
        F.filter(F.transform("words", F.lower), lambda w: w.isin(vocabulary)).alias("common"),
        F.regexp_replace("text", r"[\p{L}\s]+", "").alias("others"),
        _removed("text", r"\p{Lu}+").cast("double").alias("capitals"),
    )
    others, digits = F.char_length("others").cast("double"), _removed("others", r"\p{N}+").cast("double")
    small = F.col("word_chars") - F.col("capitals") - others
    return rows.select(
        *kept, "n_words", "word_chars", _removed("others", SYMBOLS).cast("long").alias("n_symbols"), "n_dup_lines", "n_repeat_words",
        F.array("capitals", digits, others - digits, small, F.col("chars") - F.col("word_chars")).alias("characters"),
        "common",
    )


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return _let(total, lambda t: F.transform(counts, lambda n: F.when(t > 0, n / t).otherwise(0.0)))


def _uses(common: Column, words: Column) -> Column:
    """How often each of ``words`` is in ``common``."""
    return F.transform(words, lambda w: (F.size(common) - F.size(F.array_remove(common, w))).cast("double"))


def distance(one: Column, other: Column) -> Column:
    """Jensen-Shannon distance of two arrays of shares, with logarithms to base 2; 1 if one of them is empty."""

    def part(p: Column, q: Column) -> Column:
        return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)

    parts = F.zip_with(one, other, lambda p, q: part(p, q) + part(q, p))
    nothing = F.aggregate(one, F.lit(0.0), lambda a, b: a + b) == 0
    return F.when(nothing, 1.0).otherwise(F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda a, b: a + b) / 2)))


def references(measured: DataFrame, words: dict[str, list[str]]) -> Column:
    """Of each language: its ``words``, the average shares of character kinds and of those words, and their usual part of a text."""
    own = F.from_json(F.lit(json.dumps(words)), "map<string, array<string>>")
    long_enough = measured.where(F.col("lang").isNotNull() & (F.col("n_words") >= COMPARED_WORDS))
    uses = long_enough.select("lang", "n_words", "characters", _uses(F.col("common"), F.try_element_at(own, F.col("lang"))).alias("uses"))
    part = F.aggregate("uses", F.lit(0.0), lambda a, b: a + b) / F.col("n_words")
    shares = uses.select("lang", _shares(F.col("characters")).alias("c"), _shares(F.col("uses")).alias("w"), part.alias("part"))
    averages = shares.groupBy("lang").agg(
        F.array(*(F.avg(F.col("c")[i]) for i in range(5))).alias("c"),
        F.array(*(F.avg(F.get("w", F.lit(i))) for i in range(COMMON_WORDS))).alias("w"),
        F.avg("part").alias("part"),
    )
    known = [
        {"lang": r["lang"], "characters": r["c"], "words": words.get(r["lang"], []), "common": [w for w in r["w"] if w is not None], "usual": r["part"] or 0.0}
        for r in averages.orderBy("lang").collect()
    ]
    return F.from_json(F.lit(json.dumps(known)), REFERENCE)


def judged(docs: DataFrame) -> DataFrame:
    """Measures, distances and the verdict ``kept`` of every document (doc_id, text, lang).

    ``base_failed`` marks texts with under ``LEAST_WORDS`` words or with over
    ``MOST_REPEATED_PERCENT`` percent of them in repeated passages.  Others are
    kept unless their characters or common words are far from every language,
    their own first.  Only the base rules decide on texts without a label.  A
    distance is NULL where nothing was compared.  NULL text has no words.  Every
    row has its own result.
    """
    words = common_words(docs)
    vocabulary = sorted({word for own in words.values() for word in own})
    measured = stored(measures(docs, vocabulary, "doc_id", "lang"), "measures")
    known = references(measured, words)

    def nearest(far, farthest: float) -> Column:
        """The distance from the text's own language or, if that is too far, from the nearest one."""
        return _let(far(F.col("own")), lambda d: F.when(d <= farthest, d).otherwise(F.array_min(F.transform(known, far))))

    characters = nearest(lambda r: distance(_shares(F.col("characters")), r["characters"]), FARTHEST_CHARACTERS)
    common = nearest(lambda r: distance(_shares(_uses(F.col("common"), r["words"])), r["common"]), FARTHEST_WORDS)
    base_failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    compared = measured.withColumn("own", F.when(F.col("n_words") >= COMPARED_WORDS, F.get(F.filter(known, lambda r: r["lang"] == F.col("lang")), F.lit(0))))
    compared = compared.withColumns(
        {
            "characters_distance": F.when(F.col("own").isNotNull(), characters),
            "words_distance": F.when(F.col("own")["usual"] * F.col("n_words") >= LEAST_COMMON, common),
            "base_failed": base_failed,
        }
    )
    far = (F.col("characters_distance") > FARTHEST_CHARACTERS) | (F.col("words_distance") > FARTHEST_WORDS)
    kept = ~F.col("base_failed") & ~F.coalesce(far, F.lit(False))
    return compared.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"),
        "characters_distance", "words_distance",
    )
