"""Reference SQL for the analysis stages, used by the tests as an independent check.

Each constant states what one query returns, in plain SQL over the source
tables registered as views under their own names.  Placeholders: ``{period}``
(``week`` or ``month``), ``{start}`` and ``{end}`` (SQL date
expressions).  The SQL is
written for DuckDB and shares no code with the Spark implementation.
"""

from __future__ import annotations

FLAG_NAMES = (
    "is_reasonable_length", "is_display_friendly_title", "is_mobile_friendly", "reader_rating_shown",
    "is_featured", "author_bio_shown", "article_category_detected", "no_duplicates",
)

ANALYSIS_CTES = """
WITH cal AS ({cal}),
period_bounds AS (SELECT DISTINCT period_id, period_start_day, period_end_day FROM cal),
visible_articles AS (
  SELECT DISTINCT a.id FROM articles a JOIN {visibility} v ON v.article_id = a.id
  WHERE v.day_date BETWEEN {start} AND {end}
),
category_ids AS (
  SELECT article_id FROM title_entities WHERE entity_type = 'ARTICLE_CATEGORY'
  UNION SELECT article_id FROM tag_entities WHERE entity_type = 'ARTICLE_CATEGORY'
),
category_detected AS (
  SELECT va.id, CASE WHEN c.article_id IS NULL THEN 0 ELSE 1 END AS article_category_detected
  FROM visible_articles va LEFT JOIN category_ids c ON c.article_id = va.id
),
duplicate_groups AS (
  SELECT v.day_date, nullif(concat_ws('', a.author_name, a.title), '') AS dup_key, count(*) AS article_count
  FROM {visibility} v JOIN articles a ON a.id = v.article_id
  WHERE v.day_date BETWEEN {start} AND {end}
    AND v.day_date IN (SELECT day_date FROM calendar_days)
    AND nullif(concat_ws('', a.author_name, a.title), '') IS NOT NULL
  GROUP BY 1, 2
  HAVING count(*) > 1
),
last_visible_day AS (
  SELECT v.article_id, c.period_id, max(v.day_date) AS last_visible_day
  FROM {visibility} v JOIN cal c ON c.day_date = v.day_date
  WHERE v.day_date BETWEEN {start} AND {end}
  GROUP BY 1, 2
),
last_visible_status AS (
  SELECT l.article_id, l.last_visible_day, max(av.updated_at) AS date_last_status
  FROM (SELECT DISTINCT article_id, last_visible_day FROM last_visible_day) l
  JOIN {versions} av
    ON av.id = l.article_id AND av.visibility_aspects = 0 AND CAST(av.updated_at AS DATE) <= l.last_visible_day
  GROUP BY 1, 2
),
version_snapshot AS (
  SELECT s.article_id, c.period_id, s.last_visible_day, s.date_last_status, t.is_premium,
         av.author_id, av.author_name, av.title, av.source, av.content, av.is_gframe, av.rating, av.prominence
  FROM last_visible_status s
  JOIN {versions} av ON av.id = s.article_id AND av.updated_at = s.date_last_status
  JOIN cal c ON c.day_date = s.last_visible_day
  JOIN article_types t ON t.article_id = s.article_id
),
version_criteria AS (
  SELECT DISTINCT article_id, is_premium, date_last_status, last_visible_day, period_id, author_id,
    nullif(concat_ws('', author_name, title), '') AS dup_key,
    CASE WHEN source IS NULL THEN 'unknown' WHEN source = 'PC' THEN 'Premium Customer'
         WHEN source = 'cr' THEN 'Crawled' END AS article_source,
    CASE WHEN length(regexp_replace(regexp_replace(content, '<[^>]*>', '', 'g'), ' {{2,}}', ' ', 'g'))
         BETWEEN 3000 AND 15000 THEN 1 ELSE 0 END AS is_reasonable_length,
    CASE WHEN length(title) BETWEEN 1 AND 120 THEN 1 ELSE 0 END AS is_display_friendly_title,
    CASE WHEN is_gframe = 0 THEN 1 ELSE 0 END AS is_mobile_friendly,
    CASE WHEN rating IS NOT NULL THEN 1 ELSE 0 END AS reader_rating_shown,
    CASE WHEN prominence = 5 THEN 1 ELSE 0 END AS is_featured
  FROM version_snapshot
),
completeness_flags AS (
  SELECT vc.article_id, vc.is_premium, vc.date_last_status, vc.last_visible_day, vc.period_id, vc.author_id,
    vc.dup_key, vc.article_source, vc.is_reasonable_length, vc.is_display_friendly_title,
    vc.is_mobile_friendly, vc.reader_rating_shown, vc.is_featured,
    CASE WHEN au.author_bio_flag <> 0 THEN 1 ELSE 0 END AS author_bio_shown,
    CASE WHEN cd.article_category_detected <> 0 THEN 1 ELSE 0 END AS article_category_detected,
    CASE WHEN dg.dup_key IS NULL THEN 1 ELSE 0 END AS no_duplicates
  FROM version_criteria vc
  LEFT JOIN authors au ON au.author_id = vc.author_id
  LEFT JOIN category_detected cd ON cd.id = vc.article_id
  LEFT JOIN duplicate_groups dg ON dg.dup_key = vc.dup_key AND dg.day_date = vc.last_visible_day
),
segmented_flags AS (
  SELECT CASE is_premium WHEN 1 THEN 'PAID' ELSE 'NOT PAID' END AS inv_category, f.*
  FROM completeness_flags f WHERE is_premium IN (0, 1)
  UNION ALL
  SELECT 'ALL INVENTORY' AS inv_category, f.* FROM completeness_flags f
),
criterion_rates AS (
  SELECT s.inv_category, s.period_id, p.period_start_day, p.period_end_day,
    CAST(count(*) AS BIGINT) AS nr_articles_total,
    {rate_columns}
  FROM segmented_flags s JOIN period_bounds p ON p.period_id = s.period_id
  GROUP BY s.inv_category, s.period_id, p.period_start_day, p.period_end_day
),
completeness_scores AS (
  SELECT DISTINCT period_id, article_id, is_premium,
    CAST({score_sum} AS INTEGER) AS article_completeness_score
  FROM completeness_flags
),
segmented_scores AS (
  SELECT CASE is_premium WHEN 1 THEN 'PAID' ELSE 'NOT PAID' END AS inv_category, s.*
  FROM completeness_scores s WHERE is_premium IN (0, 1)
  UNION ALL
  SELECT 'ALL INVENTORY' AS inv_category, s.* FROM completeness_scores s
),
score_summary AS (
  SELECT s.inv_category, s.period_id, p.period_start_day, p.period_end_day,
    ((2000 * sum(article_completeness_score) + 8 * count(*)) // (16 * count(*))) / 1000.0 AS mean_score,
    ((4000 * CAST(2 * median(article_completeness_score) AS BIGINT) + 32) // 64) / 1000.0 AS median_score
  FROM segmented_scores s JOIN period_bounds p ON p.period_id = s.period_id
  GROUP BY s.inv_category, s.period_id, p.period_start_day, p.period_end_day
),
completeness_report AS (
  SELECT r.*, s.mean_score, s.median_score
  FROM criterion_rates r LEFT JOIN score_summary s USING (inv_category, period_id)
)
""".replace(
    "{rate_columns}",
    ",\n    ".join(f"CAST(sum({f}) AS DOUBLE) / count(*) AS perc_{f}" for f in FLAG_NAMES),
).replace("{score_sum}", " + ".join(FLAG_NAMES))


# The whole span of visible days, as SQL date expressions.
SPAN_START = "(SELECT min(day_date) FROM visibility_daily)"
SPAN_END = "(SELECT max(day_date) FROM visibility_daily)"


def sql_date(day) -> str:
    """A DuckDB date literal."""
    return f"DATE '{day}'"


PERIOD_CALENDAR = (
    "SELECT day_date, {period}_id AS period_id, {period}_start_day AS period_start_day, "
    "{period}_end_day AS period_end_day FROM calendar_days"
)
# Every day its own period, id yyyymmdd.
DAILY_CALENDAR = (
    "SELECT day_date, CAST(year(day_date) * 10000 + month(day_date) * 100 + day(day_date) AS INTEGER) AS period_id, "
    "day_date AS period_start_day, day_date AS period_end_day FROM calendar_days"
)


def analysis_sql(
    select: str,
    period: str = "month",
    start: str = SPAN_START,
    end: str = SPAN_END,
    cal: str = PERIOD_CALENDAR,
    versions: str = "article_versions",
    visibility: str = "visibility_daily",
) -> str:
    """The analysis CTEs followed by ``select``.

    ``start`` and ``end`` are SQL date expressions; ``cal`` maps days to
    periods; ``versions`` and ``visibility`` may name filtered subqueries.
    """
    text = (ANALYSIS_CTES + select).replace("{cal}", cal)
    return text.format(period=period.lower(), start=start, end=end, versions=versions, visibility=visibility)


# What each analysis stage returns, as the final SELECT over the CTEs above.
STAGE_SELECTS = {
    "visible_articles": "SELECT id FROM visible_articles",
    "category_detected": "SELECT id, article_category_detected FROM category_detected",
    "duplicate_groups": "SELECT day_date, dup_key, article_count FROM duplicate_groups",
    "last_visible_day": "SELECT article_id, period_id, last_visible_day FROM last_visible_day",
    "last_visible_status": "SELECT article_id, last_visible_day, date_last_status FROM last_visible_status",
    "version_snapshot": "SELECT * FROM version_snapshot",
    "version_criteria": "SELECT * FROM version_criteria",
    "completeness_flags": "SELECT * FROM completeness_flags",
    "criterion_rates": "SELECT * FROM criterion_rates",
    "completeness_scores": "SELECT * FROM completeness_scores",
    "score_summary": "SELECT * FROM score_summary",
    "completeness_report": "SELECT * FROM completeness_report",
}
