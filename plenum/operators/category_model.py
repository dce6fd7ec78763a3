"""Suggest a category for articles without one, from the words of the articles that have one.

A naive Bayes model: a category is likelier for an article the more of its own
articles share the article's words.  All counts are plain aggregates over
(article, word) rows, so no article's text has to fit one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import CATEGORY_ENTITY, TAG_PATTERN
from ..plans.workspace import computed_once
from .skew import join_lookup

LETTERS = r"\p{L}+"
#: Scores closer than this many decimal places are ties, whatever order they were summed in.
SCORE_DIGITS = 9
#: One in this many categorised articles is kept out of the fit to measure accuracy.
HELD_OUT = 5


def article_words(versions: DataFrame) -> DataFrame:
    """Distinct (id, word): runs of letters, in lower case, in the titles and tag-free contents of all versions.

    Words are made distinct within a version and then within each task, so an
    article saved a million times sends each word once per task.
    """
    text = F.concat_ws("\n", "title", F.regexp_replace("content", TAG_PATTERN, ""))
    words = F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0)), F.lower))
    return versions.select("id", F.explode(words).alias("word")).distinct()


def article_categories(title_entities: DataFrame, tag_entities: DataFrame) -> DataFrame:
    """Distinct (id, category) of the exact category rows, values as stored; NULL values name no category."""
    return (
        title_entities.unionByName(tag_entities)
        .where((F.col("entity_type") == CATEGORY_ENTITY) & F.col("entity_value").isNotNull())
        .select(F.col("article_id").alias("id"), F.col("entity_value").alias("category"))
        .distinct()
    )


@dataclass(frozen=True)
class CategoryModel:
    """``words``: per word, its evidence for each category that uses it.  ``categories``: one row per category."""

    words: DataFrame
    categories: DataFrame


def fit(words: DataFrame, labels: DataFrame) -> CategoryModel:
    """Learn from the words of every labelled article, once for each of its categories."""
    examples = words.join(labels, "id")
    uses = computed_once(examples.groupBy("word", "category").agg(F.count(F.lit(1)).alias("uses")))
    evidence = F.struct("category", F.log1p("uses").cast("decimal(18,15)").alias("gain"))
    known = uses.groupBy("word").agg(F.collect_list(evidence).alias("evidence"))
    sizes = examples.groupBy("category", "id").agg(F.lit(1)).groupBy("category").agg(F.count(F.lit(1)).alias("articles"))
    totals = uses.groupBy("category").agg(F.sum("uses").alias("total")).join(sizes, "category")
    categories = totals.select(
        "category",
        F.log("articles").alias("prior"),
        F.log(F.col("total") + F.lit(uses.select("word").distinct().count())).alias("unseen"),
    )
    return CategoryModel(known, computed_once(categories))


def suggest(words: DataFrame, model: CategoryModel) -> DataFrame:
    """id, category and margin over the next best, for articles with at least one word the model knows.

    Every category is scored for every article.  Words count only where a
    category uses them; what a word costs the other categories follows from
    how many known words the article has.  The categories are an editorial
    list, far shorter than the vocabulary, and travel as one value.
    """
    # The entry without a category counts the article's known words.
    counter = F.array(F.struct(F.lit(None).cast("string").alias("category"), F.lit(1).cast("decimal(18,15)").alias("gain")))
    gains = join_lookup(words, model.words, "word").select("id", F.inline(F.concat("evidence", counter)))
    per_article = gains.groupBy("id", "category").agg(F.sum("gain").alias("gain")).groupBy("id").agg(
        F.max(F.when(F.col("category").isNull(), F.col("gain"))).cast("double").alias("known"),
        F.map_from_entries(
            F.collect_list(F.when(F.col("category").isNotNull(), F.struct("category", F.col("gain").cast("double"))))
        ).alias("gains"),
    )
    every = model.categories.agg(F.collect_list(F.struct("category", "prior", "unseen"))).scalar()

    def ranked(c):
        score = c["prior"] - F.col("known") * c["unseen"] + F.coalesce(F.try_element_at("gains", c["category"]), F.lit(0.0))
        return F.struct((-F.round(score, SCORE_DIGITS)).alias("loss"), c["category"].alias("category"))

    scored = per_article.withColumn("every", every)
    best = scored.select("id", F.array_sort(F.transform("every", ranked)).alias("best"))
    first, second = F.get("best", F.lit(0)), F.get("best", F.lit(1))
    return best.select("id", first["category"].alias("category"), (second["loss"] - first["loss"]).alias("margin"))


def category_suggestions(detected: DataFrame, words: DataFrame, labels: DataFrame) -> DataFrame:
    """id, category and margin for every article whose category was not detected.

    ``detected`` flags articles as ``category_detected`` does.  Both values
    are NULL for an article without a known word, the margin also if there is
    only one category.
    """
    without = detected.where(F.col("article_category_detected") == 0).select("id")
    return without.join(suggest(words.join(without, "id", "left_semi"), fit(words, labels)), "id", "left")


def suggestion_accuracy(words: DataFrame, labels: DataFrame) -> DataFrame:
    """How often suggestions are right, on a fifth of the categorised articles that the model has not seen.

    Columns: category suggested, articles it was suggested for, correct (the
    article has that category) and accuracy.  Articles without a known word
    count under a NULL category, as never correct.
    """
    held_out = F.pmod(F.xxhash64("id"), F.lit(HELD_OUT)) == 0
    unseen = labels.where(held_out).join(words.select("id").distinct(), "id", "left_semi")
    model = fit(words, labels.where(~held_out))
    suggested = suggest(words.join(unseen, "id", "left_semi"), model)
    right = labels.withColumn("right", F.lit(True))
    judged = unseen.select("id").distinct().join(suggested, "id", "left").join(right, ["id", "category"], "left")
    correct = F.count("right")
    return judged.groupBy("category").agg(
        F.count(F.lit(1)).alias("articles"), correct.alias("correct"), (correct / F.count(F.lit(1))).alias("accuracy")
    )
