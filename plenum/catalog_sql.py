"""Reference SQL for the catalog reports, as an independent check of each.

Each entry states in plain SQL (DuckDB dialect, source tables registered as
views under their own names) what the catalog report of the same name
returns with the catalog's standard parameters.  Reports whose result is
approximate, sampled, iterative or fitted have no entry here; their tests
use brute-force or statistical checks instead.
"""

from __future__ import annotations

from itertools import combinations

from .catalog import FIRST_RUN_AT, SECOND_RUN_AT
from .plans.analysis_sql import (
    DAILY_CALENDAR,
    FLAG_NAMES,
    SPAN_END,
    SPAN_START,
    STAGE_SELECTS,
    analysis_sql,
)

S, E = SPAN_START, SPAN_END
LAST_DAY = "(SELECT max(day_date) FROM visibility_daily)"
CLEAN_LENGTH = "CAST(length(regexp_replace(regexp_replace(content, '<[^>]*>', '', 'g'), ' {2,}', ' ', 'g')) AS INTEGER)"
SOURCE_LABEL = (
    "CASE WHEN source IS NULL THEN 'unknown' WHEN source = 'PC' THEN 'Premium Customer' "
    "WHEN source = 'cr' THEN 'Crawled' END"
)
RATES = ", ".join(f"CAST(sum({f}) AS DOUBLE) / count(*) AS perc_{f}" for f in FLAG_NAMES)
SCORE = " + ".join(FLAG_NAMES)


def _ts(value) -> str:
    return f"TIMESTAMP '{value:%Y-%m-%d %H:%M:%S}'"


def _stage(name: str, **kw) -> str:
    return analysis_sql(STAGE_SELECTS[name], **kw)


# Month and week before the day after the last visible day (the scheduled runs).
MONTH_START = f"CAST(date_trunc('month', {LAST_DAY} + 1) - INTERVAL 1 MONTH AS DATE)"
MONTH_END = f"CAST(date_trunc('month', {LAST_DAY} + 1) - INTERVAL 1 DAY AS DATE)"
WEEK_START = f"CAST(date_trunc('week', {LAST_DAY} + 1) - INTERVAL 7 DAY AS DATE)"
WEEK_END = f"CAST(date_trunc('week', {LAST_DAY} + 1) - INTERVAL 1 DAY AS DATE)"
TAIL_START = f"CAST(date_trunc('month', {LAST_DAY}) AS DATE)"
LATE_CUTOFF = f"CAST({LAST_DAY} + 1 AS TIMESTAMP)"

PERIOD_SLICE_SQL = f"""
SELECT month_id AS period_id, month_start_day AS period_start_day, month_end_day AS period_end_day
FROM calendar_days WHERE day_date = {MONTH_START}
"""

ATTACH_PERIOD_SQL = f"""
SELECT v.article_id, v.day_date, v.loaded_at, c.month_id AS period_id, c.month_start_day AS period_start_day,
       c.month_end_day AS period_end_day
FROM visibility_daily v JOIN calendar_days c ON c.day_date = v.day_date
WHERE v.day_date BETWEEN {S} AND {E}
"""

UPSTREAM_COVERAGE_SQL = f"""
SELECT c.day_date, count(v.article_id) AS row_count, count(v.article_id) = 0 AS is_empty
FROM calendar_days c LEFT JOIN visibility_daily v ON v.day_date = c.day_date
WHERE c.day_date BETWEEN {S} AND {E}
GROUP BY c.day_date
"""

VISIBILITY_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT article_id, day_date FROM visibility_daily),
g AS (
  SELECT article_id, day_date,
         day_date - CAST(row_number() OVER (PARTITION BY article_id ORDER BY day_date) AS INTEGER) AS grp
  FROM d
)
SELECT article_id, min(day_date) AS streak_start, max(day_date) AS streak_end, CAST(count(*) AS INTEGER) AS days
FROM g GROUP BY article_id, grp
"""

CATEGORY_DETECTION_SOURCES_SQL = f"""
WITH va AS (
  SELECT DISTINCT a.id FROM articles a JOIN visibility_daily v ON v.article_id = a.id
  WHERE v.day_date BETWEEN {S} AND {E}
),
t AS (SELECT DISTINCT article_id FROM title_entities WHERE entity_type = 'ARTICLE_CATEGORY'),
g AS (SELECT DISTINCT article_id FROM tag_entities WHERE entity_type = 'ARTICLE_CATEGORY'),
c AS (
  SELECT CASE WHEN t.article_id IS NOT NULL AND g.article_id IS NOT NULL THEN 'both'
              WHEN t.article_id IS NOT NULL THEN 'title_only'
              WHEN g.article_id IS NOT NULL THEN 'tag_only' ELSE 'none' END AS detected_by
  FROM va LEFT JOIN t ON t.article_id = va.id LEFT JOIN g ON g.article_id = va.id
),
k AS (SELECT * FROM (VALUES ('title_only'), ('tag_only'), ('both'), ('none')) AS k(detected_by))
SELECT k.detected_by, CAST(count(c.detected_by) AS BIGINT) AS articles,
       count(c.detected_by) / (SELECT count(*) FROM c) AS share
FROM k LEFT JOIN c ON c.detected_by = k.detected_by
GROUP BY k.detected_by
"""

CATEGORY_CODE_VARIANTS_SQL = """
SELECT entity_table, entity_type, count(*) AS rows, count(DISTINCT article_id) AS articles
FROM (
  SELECT 'title' AS entity_table, article_id, entity_type FROM title_entities
  UNION ALL SELECT 'tag', article_id, entity_type FROM tag_entities
)
WHERE entity_type <> 'ARTICLE_CATEGORY'
  AND lower(regexp_replace(entity_type, '^\\s+|\\s+$', '', 'g')) = 'article_category'
GROUP BY entity_table, entity_type
"""

HEAVY_HITTER_DUP_KEYS_SQL = f"""
SELECT nullif(concat_ws('', a.author_name, a.title), '') AS dup_key, count(*) AS weight
FROM visibility_daily v JOIN articles a ON a.id = v.article_id
WHERE v.day_date BETWEEN {S} AND {E} AND nullif(concat_ws('', a.author_name, a.title), '') IS NOT NULL
GROUP BY 1 ORDER BY weight DESC, dup_key LIMIT 50
"""

SOURCE_LABEL_SQL = f"SELECT id, updated_at, source, {SOURCE_LABEL} AS article_source FROM article_versions"

CLEAN_TEXT_LENGTH_SQL = f"SELECT id, updated_at, {CLEAN_LENGTH} AS clean_length FROM article_versions"

CONTENT_LENGTH_PROFILE_SQL = f"""
WITH l AS (
  SELECT {SOURCE_LABEL} AS article_source, {CLEAN_LENGTH} AS n FROM article_versions WHERE content IS NOT NULL
)
SELECT article_source, count(*) AS versions, min(n) AS min_len, max(n) AS max_len, avg(n) AS mean_len,
       CAST(median(n) AS DOUBLE) AS median_len,
       count(*) FILTER (WHERE n BETWEEN 3000 AND 15000) / count(*) AS in_range_share
FROM l GROUP BY article_source
"""

HIDDEN_ON_VISIBLE_DAYS_SQL = f"""
WITH p AS (SELECT DISTINCT article_id, day_date FROM visibility_daily WHERE day_date BETWEEN {S} AND {E}),
m AS (
  SELECT p.article_id, p.day_date, max(av.updated_at) AS ts
  FROM p LEFT JOIN article_versions av ON av.id = p.article_id AND CAST(av.updated_at AS DATE) <= p.day_date
  GROUP BY 1, 2
)
SELECT m.article_id, m.day_date, m.ts AS latest_update, min(av.visibility_aspects) AS aspects
FROM m LEFT JOIN article_versions av ON av.id = m.article_id AND av.updated_at = m.ts
GROUP BY 1, 2, 3
HAVING count(*) FILTER (WHERE av.visibility_aspects = 0) = 0
"""

VERSION_VALIDITY_INTERVALS_SQL = """
WITH d AS (SELECT DISTINCT id, updated_at, visibility_aspects FROM article_versions),
t AS (SELECT DISTINCT id, updated_at FROM article_versions),
n AS (SELECT id, updated_at, lead(updated_at) OVER (PARTITION BY id ORDER BY updated_at) AS valid_to FROM t)
SELECT d.id, d.visibility_aspects, d.updated_at AS valid_from, n.valid_to, n.valid_to IS NULL AS is_current
FROM d JOIN n ON n.id = d.id AND n.updated_at = d.updated_at
"""

VERSION_CHURN_SQL = """
WITH d AS (SELECT DISTINCT id, updated_at, visibility_aspects FROM article_versions)
SELECT c.month_id AS period_id, d.id, count(*) AS versions,
       count(*) FILTER (WHERE visibility_aspects <> 0) AS hidden_versions,
       min(updated_at) AS first_update, max(updated_at) AS last_update
FROM d JOIN calendar_days c ON c.day_date = CAST(d.updated_at AS DATE)
GROUP BY 1, 2
"""

CURRENT_ARTICLES_MERGE_SQL = """
WITH r AS (
  SELECT id, author_name, title,
         row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, loaded_at DESC,
                            author_name DESC NULLS LAST, title DESC NULLS LAST) AS rk
  FROM article_versions
),
n AS (SELECT id, author_name, title FROM r WHERE rk = 1)
SELECT id, author_name, title FROM n
UNION ALL
SELECT a.id, a.author_name, a.title FROM articles a WHERE a.id NOT IN (SELECT id FROM n)
"""

RATES_BY_SOURCE_SQL = analysis_sql(
    f"SELECT period_id, article_source, count(*) AS n, {RATES} FROM completeness_flags GROUP BY period_id, article_source"
)

CRITERIA_FAILURE_PAIRS_SQL = analysis_sql(
    "\nUNION ALL\n".join(
        f"SELECT period_id, '{a}' AS criterion_a, '{b}' AS criterion_b, "
        f"count(*) FILTER (WHERE {a} = 0 AND {b} = 0) AS both_failed, count(*) AS rows "
        f"FROM completeness_flags GROUP BY period_id"
        for a, b in combinations(sorted(FLAG_NAMES), 2)
    )
)

SCORE_HISTOGRAM_SQL = analysis_sql(
    """, h AS (
  SELECT period_id, inv_category, article_completeness_score AS score, count(*) AS c
  FROM segmented_scores GROUP BY 1, 2, 3
),
tot AS (SELECT period_id, inv_category, sum(c) AS total FROM h GROUP BY 1, 2),
grid AS (SELECT tot.*, s.score FROM tot CROSS JOIN range(0, 9) AS s(score))
SELECT g.period_id, g.inv_category, CAST(g.score AS INTEGER) AS score,
       CAST(coalesce(h.c, 0) AS BIGINT) AS articles, coalesce(h.c, 0) / g.total AS share
FROM grid g LEFT JOIN h ON h.period_id = g.period_id AND h.inv_category = g.inv_category AND h.score = g.score
"""
)

APPROX_SCORE_QUANTILES_SQL = analysis_sql(
    """, h AS (
  SELECT period_id, inv_category, article_completeness_score AS score, count(*) AS c
  FROM segmented_scores GROUP BY 1, 2, 3
),
cum AS (
  SELECT period_id, inv_category, score,
         sum(c) OVER (PARTITION BY period_id, inv_category ORDER BY score) /
         sum(c) OVER (PARTITION BY period_id, inv_category) AS share
  FROM h
),
qs AS (SELECT CAST(unnest([0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS DOUBLE) AS q)
SELECT period_id, inv_category, q, min(score) / 8.0 AS value
FROM cum CROSS JOIN qs WHERE share >= q - 1e-12
GROUP BY 1, 2, 3
"""
)

EDITOR_WORKLIST_SQL = analysis_sql(
    "SELECT DISTINCT period_id, article_id, is_premium, CAST(score AS INTEGER) AS score, "
    "list_filter(["
    + ", ".join(f"CASE WHEN {f} = 0 THEN '{f}' END" for f in FLAG_NAMES)
    + f"], lambda x: x IS NOT NULL) AS failed FROM (SELECT *, {SCORE} AS score FROM completeness_flags) WHERE score <= 4"
)

PERIOD_OVER_PERIOD_CHANGE_SQL = analysis_sql(
    """, prev AS (
  SELECT p.period_id, c.period_id AS prev_period_id
  FROM period_bounds p JOIN cal c ON c.day_date = p.period_start_day - 1
)
SELECT r.inv_category, r.period_id, r.nr_articles_total - o.nr_articles_total AS delta_n,
       r.mean_score - o.mean_score AS delta_mean_score, """
    + ", ".join(f"r.perc_{f} - o.perc_{f} AS delta_{f}" for f in FLAG_NAMES)
    + """
FROM completeness_report r JOIN prev ON prev.period_id = r.period_id
JOIN completeness_report o ON o.inv_category = r.inv_category AND o.period_id = prev.prev_period_id
"""
)

PREMIUM_GAP_SQL = analysis_sql(
    "\nUNION ALL\n".join(
        f"SELECT p.period_id, '{f}' AS criterion, p.perc_{f} AS paid_rate, n.perc_{f} AS not_paid_rate, "
        f"p.perc_{f} - n.perc_{f} AS gap FROM criterion_rates p JOIN criterion_rates n "
        f"ON n.period_id = p.period_id AND p.inv_category = 'PAID' AND n.inv_category = 'NOT PAID'"
        for f in FLAG_NAMES
    )
)

CRITERIA_ENGAGEMENT_LIFT_SQL = analysis_sql(
    """, eng AS (
  SELECT e.article_id, c.period_id, e.views
  FROM engagement_daily e JOIN cal c ON c.day_date = e.day_date
  WHERE e.day_date BETWEEN {start} AND {end}
),
j AS (SELECT f.*, eng.views FROM completeness_flags f JOIN eng ON eng.article_id = f.article_id AND eng.period_id = f.period_id)
"""
    + "\nUNION ALL\n".join(
        f"SELECT period_id, '{f}' AS criterion, avg(views) FILTER (WHERE {f} = 1) AS views_pass, "
        f"avg(views) FILTER (WHERE {f} = 0) AS views_fail, "
        f"CASE WHEN avg(views) FILTER (WHERE {f} = 0) <> 0 THEN avg(views) FILTER (WHERE {f} = 1) / "
        f"avg(views) FILTER (WHERE {f} = 0) END AS lift FROM j GROUP BY period_id"
        for f in FLAG_NAMES
    )
)

AUTHOR_COMPLETENESS_RANKING_SQL = analysis_sql(
    """, pairs AS (
  SELECT DISTINCT period_id, article_id, author_id FROM completeness_flags WHERE author_id IS NOT NULL
),
r AS (
  SELECT DISTINCT s.period_id, p.author_id, s.article_id, s.article_completeness_score AS score
  FROM completeness_scores s JOIN pairs p ON p.period_id = s.period_id AND p.article_id = s.article_id
),
a AS (
  SELECT period_id, author_id, count(DISTINCT article_id) AS articles,
         CAST(sum(score) AS DOUBLE) / (8 * count(*)) AS mean_score
  FROM r GROUP BY 1, 2 HAVING count(DISTINCT article_id) >= 5
),
k AS (SELECT *, row_number() OVER (PARTITION BY period_id ORDER BY mean_score DESC, author_id) AS rk FROM a)
SELECT period_id, CAST(rk AS INTEGER) AS rank, author_id, articles, mean_score FROM k WHERE rk <= 20
"""
)

DAILY_COMPLETENESS_RATES_SQL = analysis_sql(
    "SELECT period_start_day AS day_date, inv_category, nr_articles_total, "
    + ", ".join(f"perc_{f}" for f in FLAG_NAMES)
    + " FROM criterion_rates",
    cal=DAILY_CALENDAR,
)


def _rates_sql(**kw) -> str:
    return f"SELECT * FROM ({analysis_sql('SELECT * FROM criterion_rates', **kw)})"


LATE_ROWS_IMPACT_SQL = (
    "SELECT coalesce(b.inv_category, a.inv_category) AS inv_category, coalesce(b.period_id, a.period_id) AS period_id, "
    "CAST(coalesce(b.nr_articles_total, 0) AS BIGINT) AS n_before, "
    "CAST(coalesce(a.nr_articles_total, 0) AS BIGINT) AS n_after, "
    "(coalesce(b.nr_articles_total, 0) <> coalesce(a.nr_articles_total, 0)"
    + "".join(f" OR b.perc_{f} IS DISTINCT FROM a.perc_{f}" for f in FLAG_NAMES)
    + ") AS changed FROM ("
    + _rates_sql(
        versions=f"(SELECT * FROM article_versions WHERE loaded_at <= {LATE_CUTOFF})",
        visibility=f"(SELECT * FROM visibility_daily WHERE loaded_at <= {LATE_CUTOFF})",
    )
    + ") b FULL OUTER JOIN ("
    + _rates_sql()
    + ") a ON a.inv_category = b.inv_category AND a.period_id = b.period_id"
)

VALIDATE_ARTICLE_VERSIONS_SQL = """
WITH g AS (
  SELECT id, updated_at, count(*) AS n FROM article_versions
  GROUP BY id, updated_at, loaded_at, visibility_aspects, author_id, author_name, title, source, content,
           is_gframe, rating, prominence
),
t AS (SELECT id, updated_at, count(*) AS variants, sum(n) AS rows FROM g GROUP BY 1, 2)
SELECT 'null_author_id' AS check_name, count(*) FILTER (WHERE author_id IS NULL) AS failed_rows FROM article_versions
UNION ALL SELECT 'null_title', count(*) FILTER (WHERE title IS NULL) FROM article_versions
UNION ALL SELECT 'empty_title', count(*) FILTER (WHERE title = '') FROM article_versions
UNION ALL SELECT 'null_content', count(*) FILTER (WHERE content IS NULL) FROM article_versions
UNION ALL SELECT 'null_source', count(*) FILTER (WHERE source IS NULL) FROM article_versions
UNION ALL SELECT 'unknown_source', count(*) FILTER (WHERE source IS NOT NULL AND source NOT IN ('PC', 'cr')) FROM article_versions
UNION ALL SELECT 'hidden_code', count(*) FILTER (WHERE visibility_aspects <> 0) FROM article_versions
UNION ALL SELECT 'gframe_out_of_domain', count(*) FILTER (WHERE is_gframe IS NOT NULL AND is_gframe NOT IN (0, 1)) FROM article_versions
UNION ALL SELECT 'rating_out_of_range', count(*) FILTER (WHERE rating IS NOT NULL AND NOT rating BETWEEN 0 AND 5) FROM article_versions
UNION ALL SELECT 'prominence_out_of_range', count(*) FILTER (WHERE prominence IS NOT NULL AND NOT prominence BETWEEN 1 AND 6) FROM article_versions
UNION ALL SELECT 'late_load', count(*) FILTER (WHERE loaded_at > updated_at + INTERVAL 24 HOUR) FROM article_versions
UNION ALL SELECT 'exact_repeat', CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM g
UNION ALL SELECT 'timestamp_tie', CAST(coalesce(sum(rows) FILTER (WHERE variants > 1), 0) AS BIGINT) FROM t
"""

VALIDATE_VISIBILITY_DAILY_SQL = """
WITH g AS (SELECT article_id, day_date, loaded_at, count(*) AS n FROM visibility_daily GROUP BY 1, 2, 3),
d AS (SELECT article_id, day_date, count(*) AS loads FROM g GROUP BY 1, 2)
SELECT 'exact_repeat' AS check_name, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS failed_rows FROM g
UNION ALL SELECT 'reload', CAST(coalesce(sum(loads - 1), 0) AS BIGINT) FROM d
UNION ALL SELECT 'late_load', count(*) FILTER (WHERE loaded_at > CAST(day_date + 2 AS TIMESTAMP)) FROM visibility_daily
UNION ALL SELECT 'orphan', count(*) FILTER (WHERE article_id NOT IN (SELECT id FROM articles)) FROM visibility_daily
UNION ALL SELECT 'off_calendar', count(*) FILTER (WHERE day_date NOT IN (SELECT day_date FROM calendar_days)) FROM visibility_daily
"""

_LINKS = (
    ("article_versions.id -> articles.id", "article_versions", "id", "articles", "id"),
    ("visibility_daily.article_id -> articles.id", "visibility_daily", "article_id", "articles", "id"),
    ("article_types.article_id -> articles.id", "article_types", "article_id", "articles", "id"),
    ("title_entities.article_id -> articles.id", "title_entities", "article_id", "articles", "id"),
    ("tag_entities.article_id -> articles.id", "tag_entities", "article_id", "articles", "id"),
    ("engagement_daily.article_id -> articles.id", "engagement_daily", "article_id", "articles", "id"),
    ("article_versions.author_id -> authors.author_id", "article_versions", "author_id", "authors", "author_id"),
)

REFERENTIAL_INTEGRITY_CHECK_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS link, count(*) AS child_rows, "
    f"count(*) FILTER (WHERE c.k IS NOT NULL AND p.k IS NULL) AS orphan_rows, "
    f"count(DISTINCT c.k) FILTER (WHERE c.k IS NOT NULL AND p.k IS NULL) AS orphan_keys, "
    f"count(*) FILTER (WHERE c.k IS NULL) AS null_keys "
    f"FROM (SELECT {ck} AS k FROM {child}) c LEFT JOIN (SELECT DISTINCT {pk} AS k FROM {parent}) p ON p.k = c.k"
    for name, child, ck, parent, pk in _LINKS
)

AUTHOR_DIMENSION_CONFLICTS_SQL = """
SELECT author_id, count(*) AS row_count,
       count(DISTINCT coalesce(CAST(author_bio_flag AS VARCHAR), '<null>')) AS distinct_flags,
       count(DISTINCT coalesce(CAST(author_bio_flag AS VARCHAR), '<null>')) > 1 AS conflicting
FROM authors GROUP BY author_id HAVING count(*) > 1
"""

ROW_COUNT_CHECK_SQL = analysis_sql(
    "SELECT 'category_flags' AS table_name, CAST(count(*) AS BIGINT) AS row_count, CAST(0 AS BIGINT) AS min_rows, "
    "count(*) >= 0 AS passed FROM category_detected "
    "UNION ALL SELECT 'duplicate_groups', count(*), 0, count(*) >= 0 FROM duplicate_groups "
    "UNION ALL SELECT 'completeness_flags', count(*), 0, count(*) >= 0 FROM completeness_flags"
)

APPEND_HISTORY_SQL = analysis_sql(f"SELECT *, {_ts(FIRST_RUN_AT)} AS computed_at FROM criterion_rates")


def _latest_sql(stage: str) -> str:
    runs = (
        f"SELECT *, {_ts(FIRST_RUN_AT)} AS computed_at FROM ({analysis_sql(f'SELECT * FROM {stage}')})"
        f" UNION ALL "
        f"SELECT *, {_ts(SECOND_RUN_AT)} AS computed_at FROM ({analysis_sql(f'SELECT * FROM {stage}', start=TAIL_START)})"
    )
    return (
        f"SELECT * EXCLUDE (computed_at, rk) FROM (SELECT *, row_number() OVER "
        f"(PARTITION BY inv_category, period_id ORDER BY computed_at DESC) AS rk FROM ({runs})) WHERE rk = 1"
    )


REFERENCE_SQL: dict[str, str] = {
    **{name: _stage(name) for name in STAGE_SELECTS},
    "period_slice": PERIOD_SLICE_SQL,
    "attach_period": ATTACH_PERIOD_SQL,
    "upstream_coverage": UPSTREAM_COVERAGE_SQL,
    "visibility_streaks": VISIBILITY_STREAKS_SQL,
    "category_detection_sources": CATEGORY_DETECTION_SOURCES_SQL,
    "category_code_variants": CATEGORY_CODE_VARIANTS_SQL,
    "duplicate_group_sizes": analysis_sql(
        "SELECT article_count, count(*) AS groups, count(DISTINCT dup_key) AS distinct_keys "
        "FROM duplicate_groups GROUP BY article_count"
    ),
    "heavy_hitter_dup_keys": HEAVY_HITTER_DUP_KEYS_SQL,
    "source_label": SOURCE_LABEL_SQL,
    "clean_text_length": CLEAN_TEXT_LENGTH_SQL,
    "content_length_profile": CONTENT_LENGTH_PROFILE_SQL,
    "hidden_on_visible_days": HIDDEN_ON_VISIBLE_DAYS_SQL,
    "version_validity_intervals": VERSION_VALIDITY_INTERVALS_SQL,
    "version_churn": VERSION_CHURN_SQL,
    "current_articles_merge": CURRENT_ARTICLES_MERGE_SQL,
    "rates_by_source": RATES_BY_SOURCE_SQL,
    "criteria_failure_pairs": CRITERIA_FAILURE_PAIRS_SQL,
    "score_histogram": SCORE_HISTOGRAM_SQL,
    "approx_score_quantiles": APPROX_SCORE_QUANTILES_SQL,
    "editor_worklist": EDITOR_WORKLIST_SQL,
    "period_over_period_change": PERIOD_OVER_PERIOD_CHANGE_SQL,
    "premium_gap": PREMIUM_GAP_SQL,
    "criteria_engagement_lift": CRITERIA_ENGAGEMENT_LIFT_SQL,
    "author_completeness_ranking": AUTHOR_COMPLETENESS_RANKING_SQL,
    "daily_completeness_rates": DAILY_COMPLETENESS_RATES_SQL,
    "late_rows_impact": LATE_ROWS_IMPACT_SQL,
    "validate_article_versions": VALIDATE_ARTICLE_VERSIONS_SQL,
    "validate_visibility_daily": VALIDATE_VISIBILITY_DAILY_SQL,
    "referential_integrity_check": REFERENTIAL_INTEGRITY_CHECK_SQL,
    "author_dimension_conflicts": AUTHOR_DIMENSION_CONFLICTS_SQL,
    "row_count_check": ROW_COUNT_CHECK_SQL,
    "category_flags_job": _stage("category_detected"),
    "category_flags_weekly_write": _stage("category_detected"),
    "duplicate_groups_job": _stage("duplicate_groups"),
    "completeness_analysis_job": _stage("completeness_flags"),
    "criterion_rates_job": _stage("criterion_rates"),
    "score_summary_job": _stage("score_summary"),
    "append_history": APPEND_HISTORY_SQL,
    "latest_rates": _latest_sql("criterion_rates"),
    "latest_scores": _latest_sql("score_summary"),
    "monthly_completeness_run": _stage("completeness_report", start=MONTH_START, end=MONTH_END),
    "weekly_completeness_run": _stage("completeness_report", period="week", start=WEEK_START, end=WEEK_END),
    "completeness_backfill": _stage("completeness_report", period="week"),
    "source_premium_mismatch": analysis_sql(
        "SELECT period_id, article_source, is_premium, count(DISTINCT article_id) AS articles, count(*) AS flag_rows "
        "FROM completeness_flags WHERE (article_source = 'Premium Customer' AND is_premium = 0) "
        "OR (article_source = 'Crawled' AND is_premium = 1) GROUP BY 1, 2, 3"
    ),
    "retitled_duplicate_escapes": analysis_sql(
        "SELECT f.period_id, f.article_id, f.last_visible_day, f.live_key, k.current_key FROM "
        "(SELECT DISTINCT period_id, article_id, last_visible_day, dup_key AS live_key FROM completeness_flags) f "
        "LEFT JOIN (SELECT id, nullif(concat_ws('', author_name, title), '') AS current_key FROM articles) k "
        "ON k.id = f.article_id WHERE f.live_key IS DISTINCT FROM k.current_key"
    ),
    "ingest_article_versions": (
        "SELECT DISTINCT * FROM article_versions "
        "WHERE id IS NOT NULL AND updated_at IS NOT NULL AND visibility_aspects IS NOT NULL"
    ),
    "ingest_visibility_daily": (
        "SELECT article_id, day_date, min(loaded_at) AS first_loaded_at, count(*) AS load_count "
        "FROM visibility_daily GROUP BY article_id, day_date"
    ),
}
