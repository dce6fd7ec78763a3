"""Near-duplicate articles by MinHash locality-sensitive hashing.

Each article's newest version with content is cleaned, lower-cased and cut
into sets of five consecutive words (shingles), hashed to 64-bit values.
Articles with identical shingle sets are collapsed to one representative, so
copies never crowd a bucket.  A signature of ``bands * rows`` min-hashes is
split into bands; articles sharing any band are candidates, and the exact
Jaccard similarity of their shingle sets decides.  With 20 bands of 5 rows a
pair at similarity 0.8 is a candidate with probability above 0.999.
Candidates meet in circles, to which each shingle set is sent once, so what is
moved grows with the articles and not with the pairs among them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import clean_text
from ..plans.workspace import computed_once
from .skew import join_lookup

SHINGLE_WORDS = 5
#: Copies of one text that meet all others of it in one task.
PAIRED_ROWS = 1000
#: Texts of one block, which meet those of another in one task.
COMPARED_ROWS = 2000


def newest_content(versions: DataFrame) -> DataFrame:
    """Content of each article's newest version that has content; of tied versions, the greatest.

    A task sends one version of an article at most, however often it was saved.
    """
    filled = versions.where(F.col("content").isNotNull())
    newest = filled.groupBy(F.col("id").alias("article_id")).agg(F.max(F.struct("updated_at", "loaded_at", "content")).alias("v"))
    return newest.select("article_id", "v.content")


def shingle_sets(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """article_id and the distinct hashed shingles of its cleaned, lower-cased words."""
    tokens = F.filter(F.split(F.lower(clean_text("content")), r"(?U)\s+"), lambda w: w != "")
    with_tokens = docs.select("article_id", tokens.alias("w"))
    starts = F.sequence(F.lit(0), F.size("w") - words)
    shingles = F.transform(starts, lambda i: F.xxhash64(F.concat_ws(" ", F.slice("w", i + 1, words))))
    return with_tokens.where(F.size("w") >= words).select(
        "article_id", F.array_sort(F.array_distinct(shingles)).alias("shingles")
    )


def near_duplicate_articles(
    versions: DataFrame, threshold: float = 0.8, bands: int = 20, rows: int = 5
) -> DataFrame:
    """Pairs (article_a < article_b) whose shingle sets have Jaccard similarity >= threshold."""
    sets = computed_once(shingle_sets(newest_content(versions)).withColumn("fp", F.xxhash64("shingles")))
    texts = sets.groupBy("fp").agg(F.first("shingles").alias("shingles"))
    scored = _similar_texts(texts, _circles(texts, bands, rows), threshold)
    members = sets.select("fp", "article_id")
    across = (
        scored.join(members.select(F.col("fp").alias("fa"), F.col("article_id").alias("x")), "fa")
        .join(members.select(F.col("fp").alias("fb"), F.col("article_id").alias("y")), "fb")
        .select(F.least("x", "y").alias("article_a"), F.greatest("x", "y").alias("article_b"), "similarity")
    )
    return across.unionByName(_copy_pairs(members))


def _circles(texts: DataFrame, bands: int, rows: int) -> DataFrame:
    """fp and its ``circles``: two texts that share a band share a circle.

    The texts of a band follow their smallest fp, and with it the smallest that
    it follows itself.  Texts that resemble each other mostly arrive at the same
    one, so a text is in few circles, and never in more than it has bands.
    Texts that share no band with another are left out.
    """
    sig = F.transform(
        F.sequence(F.lit(0), F.lit(bands * rows - 1)),
        lambda i: F.array_min(F.transform("shingles", lambda h: F.xxhash64(h, i))),
    )
    buckets = texts.select("fp", sig.alias("sig")).select(
        "fp",
        F.posexplode(
            F.transform(F.sequence(F.lit(0), F.lit(bands - 1)), lambda b: F.xxhash64(F.slice("sig", b * rows + 1, rows)))
        ).alias("band", "bucket"),
    )
    alike = Window.partitionBy("band", "bucket")
    shared = buckets.withColumn("first", F.min("fp").over(alike)).withColumn("last", F.max("fp").over(alike))
    followed = shared.where("first < last").select("fp", "first").distinct()
    onward = followed.groupBy(F.col("fp").alias("first")).agg(F.min("first").alias("circle"))
    return followed.join(onward, "first").groupBy("fp").agg(F.collect_set("circle").alias("circles"))


def _similar_texts(texts: DataFrame, circles: DataFrame, threshold: float) -> DataFrame:
    """fa < fb and similarity of the texts of a common circle that are similar enough.

    Shingles travel once per circle, not once per pair, and pairs are compared
    where they meet.  A large circle is cut into blocks, and every two blocks
    meet in a task of their own.  Texts with several common circles are
    compared in the first.
    """
    placed = circles.select("fp", "circles", F.explode("circles").alias("circle"))
    blocks = placed.groupBy("circle").agg(F.ceil(F.count(F.lit(1)) / COMPARED_ROWS).cast("int").alias("blocks"))
    seats = (
        placed.join(blocks, "circle")
        .withColumn("block", F.pmod(F.hash("fp"), "blocks"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("fp", "circles", "circle", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )
    seated = texts.join(seats, "fp").withColumn("n", F.size("shingles"))
    a, b = seated.alias("a"), seated.alias("b")
    compared_here = (
        (F.col("a.fp") < F.col("b.fp"))
        & ((F.col("a.block") != F.col("b.block")) | (F.col("a.low") == F.col("a.high")))
        & (F.least("a.n", "b.n") >= threshold * F.greatest("a.n", "b.n"))
        & (F.array_min(F.array_intersect("a.circles", "b.circles")) == F.col("a.circle"))
    )
    common = F.size(F.array_intersect("a.shingles", "b.shingles"))
    similarity = F.when(compared_here, common / (F.col("a.n") + F.col("b.n") - common))
    return (
        a.join(b, [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("circle", "low", "high")])
        .where(similarity >= threshold)
        .select(F.col("a.fp").alias("fa"), F.col("b.fp").alias("fb"), similarity.alias("similarity"))
    )


def _copy_pairs(members: DataFrame) -> DataFrame:
    """All pairs of articles with equal shingle sets (``fp``).

    A large group is cut into parts: every article meets the others of the
    group once, part by part, so no task holds all pairs of one text.
    """
    groups = members.groupBy("fp").agg(F.ceil(F.count(F.lit(1)) / PAIRED_ROWS).cast("int").alias("parts"), F.count(F.lit(1)).alias("n"))
    rows = join_lookup(members, groups.where("n > 1").select("fp", "parts"), "fp")
    left = rows.select("fp", F.col("article_id").alias("article_a"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    right = rows.select("fp", F.col("article_id").alias("article_b"), F.pmod(F.hash("article_id"), "parts").alias("part"))
    pairs = left.join(right, ["fp", "part"]).where(F.col("article_a") < F.col("article_b"))
    return pairs.select("article_a", "article_b", F.lit(1.0).alias("similarity"))
