"""Reports over the completeness flags: rates, scores and their summaries.

Segmented reports count each row in its own segment, PAID (code 1) or
NOT PAID (code 0), and in ALL INVENTORY (every code, NULL and unexpected
ones included), inside one aggregate.  The input is scanned once and
combined map-side, instead of once per segment as three separate passes.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import columns as C
from ..plans.workspace import computed_once
from ..sources.tables import periods

N_CRITERIA = len(C.FLAGS)


def segment_labels(is_premium: str = "is_premium") -> Column:
    """The segments a row counts in: its own (PAID or NOT PAID) if any, and ALL INVENTORY."""
    return F.explode(F.array_compact(F.array(C.segment(is_premium), F.lit(C.ALL_INVENTORY))))


def flag_sums(flags: DataFrame, keys: list[str]) -> DataFrame:
    """Row count ``n`` and the sum of each flag per key."""
    return flags.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(f).cast("long").alias(f) for f in C.FLAGS]
    )


def _rates(df: DataFrame, n: str = "n") -> list[Column]:
    return [(F.col(f) / F.col(n)).alias(f"perc_{f}") for f in C.FLAGS]


def criterion_rates(flags: DataFrame, calendar: DataFrame) -> DataFrame:
    """Row count and pass rate of each criterion per period and segment.

    Every flag row counts (fan-out included); rates are unrounded fractions.
    Each row is counted in its segment and in the total within one
    aggregate, combined map-side before its single shuffle.
    """
    seg = flags.select("period_id", segment_labels().alias("inv_category"), *C.FLAGS)
    sums = flag_sums(seg, ["period_id", "inv_category"])
    bounds = F.broadcast(periods(calendar))
    return sums.join(bounds, "period_id").select(
        "inv_category", "period_id", "period_start_day", "period_end_day",
        F.col("n").cast("long").alias("nr_articles_total"), *_rates(sums),
    )


def completeness_scores(flags: DataFrame) -> DataFrame:
    """Score (number of criteria met, 0 to 8) per article and period.

    Fan-out rows that agree collapse; rows that differ stay.
    """
    return flags.select(
        "period_id", "article_id", "is_premium", C.score().cast("int").alias("article_completeness_score")
    ).distinct()


SCORES = range(N_CRITERIA + 1)


def score_distribution(scores: DataFrame) -> DataFrame:
    """Articles per score as nine columns c0..c8, per period and segment, with their total n.

    Scores take only nine values, so the whole distribution of a segment is
    one row: means, exact medians, quantiles and histograms are read off it
    without sorting or collecting any group.
    """
    seg = scores.select("period_id", segment_labels().alias("inv_category"), "article_completeness_score")
    s = F.col("article_completeness_score")
    dist = seg.groupBy("period_id", "inv_category").agg(*[F.count_if(s == k).alias(f"c{k}") for k in SCORES])
    return dist.withColumn("n", F.expr(" + ".join(f"c{k}" for k in SCORES)))


def _cumulative(k: int) -> str:
    """SQL for the number of articles scoring at most k."""
    return "(" + " + ".join(f"c{j}" for j in range(k + 1)) + ")"


def _score_at(position: str) -> Column:
    """The score at a 0-based position (SQL) of the sorted scores of a distribution row."""
    cases = " ".join(f"WHEN {_cumulative(k)} > {position} THEN {k}" for k in SCORES)
    return F.expr(f"CASE {cases} END")


def score_summary(scores: DataFrame, calendar: DataFrame) -> DataFrame:
    """Mean and exact median of score / 8 per period and segment, rounded half up to 3 places.

    Both come from the segment's distribution row.  The median averages the
    scores at the two middle positions; rounding uses integer arithmetic, so
    ties such as 4004/8000 go up exactly.
    """
    d = score_distribution(scores)
    total = F.expr(" + ".join(f"c{k} * {k}" for k in SCORES))
    lo, hi = "floor((n - 1) / 2)", "floor(n / 2)"
    bounds = F.broadcast(periods(calendar))
    return d.join(bounds, "period_id").select(
        "inv_category", "period_id", "period_start_day", "period_end_day",
        C.round_half_up_ratio(total, F.col("n") * N_CRITERIA).alias("mean_score"),
        C.round_half_up_ratio(_score_at(lo) + _score_at(hi), F.lit(2 * N_CRITERIA)).alias("median_score"),
    )


def completeness_report(rates: DataFrame, summary: DataFrame) -> DataFrame:
    """Rates joined with the mean and median score of the same segment and period."""
    s = summary.select("inv_category", "period_id", "mean_score", "median_score")
    return rates.join(s, ["inv_category", "period_id"], "left")


def score_histogram(scores: DataFrame) -> DataFrame:
    """Articles and share per score 0..8, for each period and segment present; zeros listed."""
    d = score_distribution(scores)
    parts = ", ".join(f"{k}, c{k}" for k in SCORES)
    rows = d.selectExpr("period_id", "inv_category", "n", f"stack({len(SCORES)}, {parts}) AS (score, articles)")
    return rows.select(
        "period_id", "inv_category", F.col("score").cast("int"), F.col("articles").cast("long"),
        (F.col("articles") / F.col("n")).alias("share"),
    )


def score_quantiles(scores: DataFrame, qs: tuple[float, ...] = tuple(i / 10 for i in range(1, 10))) -> DataFrame:
    """Quantiles of score / 8 per period and segment, read off the distribution row.

    For each q the value is the smallest score whose running share reaches q;
    it is exact, so it also meets any rank-error bound.
    """
    d = score_distribution(scores)

    def at(q: float) -> Column:
        cases = " ".join(f"WHEN {_cumulative(k)} / n >= {q - 1e-12!r} THEN {k}" for k in SCORES)
        return F.expr(f"CASE {cases} END")

    pairs = F.array(*[F.struct(F.lit(float(q)).alias("q"), (at(q) / F.lit(float(N_CRITERIA))).alias("value")) for q in qs])
    return d.select("period_id", "inv_category", F.explode(pairs).alias("x")).select(
        "period_id", "inv_category", F.col("x.q").alias("q"), F.col("x.value").alias("value")
    )


def rates_by_source(flags: DataFrame) -> DataFrame:
    """Row count and pass rates per period and source label (NULL label is its own group)."""
    sums = flag_sums(flags, ["period_id", "article_source"])
    return sums.select("period_id", "article_source", F.col("n").cast("long").alias("n"), *_rates(sums))


def unpivot_flags(df: DataFrame, keys: list[str], template: str, value: str) -> DataFrame:
    """One row per key and criterion from columns named ``template.format(flag)``."""
    parts = ", ".join(f"'{f}', `{template.format(f)}`" for f in C.FLAGS)
    return df.selectExpr(*keys, f"stack({N_CRITERIA}, {parts}) AS (criterion, {value})")


def premium_gap(rates: DataFrame) -> DataFrame:
    """Paid minus not-paid pass rate per period and criterion, where both segments exist."""
    paid = unpivot_flags(rates.where(F.col("inv_category") == C.PAID), ["period_id"], "perc_{}", "paid_rate")
    free = unpivot_flags(rates.where(F.col("inv_category") == C.NOT_PAID), ["period_id"], "perc_{}", "not_paid_rate")
    return paid.join(free, ["period_id", "criterion"]).select(
        "period_id", "criterion", "paid_rate", "not_paid_rate",
        (F.col("paid_rate") - F.col("not_paid_rate")).alias("gap"),
    )


def criteria_gap_by_author_bio(flags: DataFrame) -> DataFrame:
    """Pass rates of the other seven criteria with and without an author bio, per period, and their difference.

    Every flag row counts; the rate of an empty group, and so the gap, is NULL.
    """
    others = [f for f in C.FLAGS if f != "author_bio_shown"]
    groups = {"with": F.col("author_bio_shown") == 1, "without": F.col("author_bio_shown") == 0}
    counts = [F.count_if(own).alias(f"rows_{name}_bio") for name, own in groups.items()]
    rates = [F.avg(F.when(own, F.col(f))).alias(f"{f}__{name}") for f in others for name, own in groups.items()]
    parts = ", ".join(f"'{f}', `{f}__with`, `{f}__without`" for f in others)
    rows = flags.groupBy("period_id").agg(*counts, *rates).selectExpr(
        "period_id", "rows_with_bio", "rows_without_bio", f"stack({len(others)}, {parts}) AS (criterion, rate_with_bio, rate_without_bio)"
    )
    gap = (F.col("rate_with_bio") - F.col("rate_without_bio")).alias("gap")
    return rows.select("period_id", "criterion", "rows_with_bio", "rows_without_bio", "rate_with_bio", "rate_without_bio", gap)


CAUSES = ("article_source", "author_id", "is_premium")


def rate_change_causes(flags: DataFrame, calendar: DataFrame) -> DataFrame:
    """What each source, author and premium group adds to the change of each pass rate since the previous calendar period.

    A group adds by its own rate and by its share of the rows, both measured
    against the whole rate before.  Within a dimension the contributions add up
    to the change.  Groups are counted once per period; NULL is a group.
    """
    members = F.explode(F.array(*(F.struct(F.lit(c).alias("dimension"), F.col(c).cast("string").alias("member")) for c in CAUSES)))
    sums = flag_sums(flags.select("period_id", members.alias("m"), *C.FLAGS).select("period_id", "m.*", *C.FLAGS), ["period_id", "dimension", "member"])
    sums = computed_once(sums)
    figures = F.struct("n", *C.FLAGS)
    following = F.broadcast(previous_periods(calendar).select(F.col("period_id").alias("_next"), F.col("prev_period_id").alias("period_id")))
    keys = ["period_id", "dimension", "member"]
    now = sums.select(*keys, figures.alias("now"), F.lit(None).cast(sums.select(figures).schema[0].dataType).alias("before"))
    before = sums.join(following, "period_id").select(F.col("_next").alias("period_id"), *keys[1:], F.lit(None).cast(now.schema["now"].dataType).alias("now"), figures.alias("before"))
    groups = now.unionByName(before).groupBy(*keys).agg(F.max("now").alias("now"), F.max("before").alias("before"))

    whole = [F.sum(f"{side}.{c}").alias(f"{side}_{c}") for side in ("now", "before") for c in ("n", *C.FLAGS)]
    totals = groups.where(F.col("dimension") == CAUSES[-1]).groupBy("period_id").agg(*whole).where("now_n > 0 AND before_n > 0")

    def row(flag: str) -> Column:
        rate_before = F.col(f"before_{flag}") / F.col("before_n")

        def part(side: str) -> Column:
            rate = F.col(side)[flag] / F.col(side)["n"]
            return F.coalesce(F.col(side)["n"] / F.col(f"{side}_n") * (rate - rate_before), F.lit(0.0))

        rates = (F.col(side)[flag] / F.col(side)["n"] for side in ("before", "now"))
        values = (F.lit(flag), *rates, part("now") - part("before"))
        return F.struct(*(v.alias(n) for v, n in zip(values, ("criterion", "rate_before", "rate_now", "contribution"))))

    rows = groups.join(F.broadcast(totals), "period_id").withColumn("c", F.explode(F.array(*map(row, C.FLAGS))))
    counts = (F.coalesce(F.col(side)["n"], F.lit(0)).alias(f"rows_{side}") for side in ("before", "now"))
    return rows.select("period_id", "c.criterion", "dimension", "member", *counts, "c.rate_before", "c.rate_now", "c.contribution")


def previous_periods(calendar: DataFrame) -> DataFrame:
    """period_id and prev_period_id: the period holding the day before its first day."""
    p = periods(calendar)
    day_before = calendar.select(F.col("day_date").alias("_d"), F.col("period_id").alias("prev_period_id"))
    return p.join(F.broadcast(day_before), F.date_sub(p["period_start_day"], 1) == day_before["_d"]).select(
        "period_id", "prev_period_id"
    )


def period_over_period_change(report: DataFrame, calendar: DataFrame) -> DataFrame:
    """Change of each rate, the mean score and the row count from the preceding period.

    The preceding period is the calendar's, not merely the previous row
    present; rows without one are omitted.
    """
    prev = F.broadcast(previous_periods(calendar))
    cur = report.join(prev, "period_id")
    old = report.select(
        "inv_category",
        F.col("period_id").alias("prev_period_id"),
        F.col("nr_articles_total").alias("_n"),
        F.col("mean_score").alias("_mean"),
        *[F.col(f"perc_{f}").alias(f"_p_{f}") for f in C.FLAGS],
    )
    j = cur.join(old, ["inv_category", "prev_period_id"])
    return j.select(
        "inv_category",
        "period_id",
        (F.col("nr_articles_total") - F.col("_n")).alias("delta_n"),
        (F.col("mean_score") - F.col("_mean")).alias("delta_mean_score"),
        *[(F.col(f"perc_{f}") - F.col(f"_p_{f}")).alias(f"delta_{f}") for f in C.FLAGS],
    )


def criteria_failure_pairs(flags: DataFrame) -> DataFrame:
    """Rows failing both criteria of each of the 28 criterion pairs, per period (zeros listed)."""
    pairs = list(combinations(sorted(C.FLAGS), 2))
    agg = flags.groupBy("period_id").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if((F.col(a) == 0) & (F.col(b) == 0)).alias(f"{a}__{b}") for a, b in pairs],
    )
    parts = ", ".join(f"'{a}', '{b}', `{a}__{b}`" for a, b in pairs)
    return agg.selectExpr(
        "period_id", f"stack({len(pairs)}, {parts}) AS (criterion_a, criterion_b, both_failed)", "rows"
    ).select("period_id", "criterion_a", "criterion_b", F.col("both_failed").cast("long"), F.col("rows").cast("long"))


def failed_criteria(flags: DataFrame) -> Column:
    """Names of the flags equal to 0, in report order."""
    return F.array_compact(F.array(*[F.when(F.col(f) == 0, F.lit(f)) for f in C.FLAGS]))


def editor_worklist(flags: DataFrame, max_score: int = 4) -> DataFrame:
    """Articles scoring at most ``max_score`` with the criteria they fail.

    One row per distinct (period, article, premium code, score, failed list):
    fan-out rows that differ give one row per distinct list.
    """
    return (
        flags.select(
            "period_id", "article_id", "is_premium", C.score().cast("int").alias("score"),
            failed_criteria(flags).alias("failed"),
        )
        .where(F.col("score") <= max_score)
        .distinct()
    )


def author_completeness_ranking(
    scores: DataFrame, flags: DataFrame, k: int = 20, min_articles: int = 5
) -> DataFrame:
    """Top ``k`` authors per period by mean score / 8, among authors with enough articles.

    Per article the scores are summed first (keyed by article, so evenly
    spread); the author level then only adds algebraic partials, which a few
    very prolific authors cannot skew.  The per-period top k is a window
    limit that Spark applies before the shuffle.
    """
    authors = flags.select("period_id", "article_id", "author_id").where(F.col("author_id").isNotNull()).distinct()
    rows = scores.join(authors, ["period_id", "article_id"]).select(
        "period_id", "author_id", "article_id", F.col("article_completeness_score").alias("score")
    ).distinct()
    per_article = rows.groupBy("period_id", "author_id", "article_id").agg(
        F.sum("score").alias("s"), F.count(F.lit(1)).alias("c")
    )
    per_author = per_article.groupBy("period_id", "author_id").agg(
        F.count(F.lit(1)).alias("articles"),
        (F.sum("s") / (F.sum("c") * F.lit(float(N_CRITERIA)))).alias("mean_score"),
    ).where(F.col("articles") >= min_articles)
    w = Window.partitionBy("period_id").orderBy(F.desc("mean_score"), F.asc("author_id"))
    return per_author.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(
        "period_id", F.col("rank").cast("int"), "author_id", F.col("articles").cast("long"), "mean_score"
    )


def sampled_flags(flags: DataFrame, fraction: float, seed: int = 17) -> DataFrame:
    """Flag rows of a Bernoulli sample of articles.

    Each article is kept with probability ``fraction`` by a seeded hash of its
    id, so all rows of an article are kept or dropped together and the sample
    is reproducible on every executor.
    """
    u = F.pmod(F.xxhash64(F.col("article_id"), F.lit(seed)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return flags.where(u < F.lit(fraction))


def criteria_engagement_lift(flags: DataFrame, engagement: DataFrame) -> DataFrame:
    """Mean daily views of rows passing versus failing each criterion, per period.

    ``engagement`` holds the engagement rows already restricted to the range
    and tagged with their period.  They are summed per (article, period)
    before the join, so each flag row meets one pre-aggregated row rather
    than one per day.
    """
    per_article = engagement.groupBy("article_id", "period_id").agg(
        F.sum("views").alias("_views"), F.count(F.lit(1)).alias("_days")
    )
    j = flags.join(per_article, ["article_id", "period_id"])
    aggs = []
    for f in C.FLAGS:
        for v, tag in ((1, "p"), (0, "f")):
            aggs.append(F.sum(F.when(F.col(f) == v, F.col("_views"))).alias(f"{f}__{tag}v"))
            aggs.append(F.sum(F.when(F.col(f) == v, F.col("_days"))).alias(f"{f}__{tag}d"))
    agg = j.groupBy("period_id").agg(*aggs)
    parts = ", ".join(
        f"'{f}', `{f}__pv` / `{f}__pd`, `{f}__fv` / `{f}__fd`" for f in C.FLAGS
    )
    out = agg.selectExpr("period_id", f"stack({N_CRITERIA}, {parts}) AS (criterion, views_pass, views_fail)")
    return out.select(
        "period_id", "criterion",
        F.col("views_pass").cast("double"), F.col("views_fail").cast("double"),
        F.when(F.col("views_fail") != 0, F.col("views_pass") / F.col("views_fail")).cast("double").alias("lift"),
    )
