"""Iterative, approximate and fitted reports against brute-force computations on collected rows."""

import itertools
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from datasets import data_folder, needs_data
from plenum import catalog
from plenum.functions.columns import FLAGS
from plenum.operators import engagement

pytestmark = needs_data
FOLDER = "sf0.01"


def components(edges, nodes):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


def test_duplicate_components(spark):
    folder = data_folder(FOLDER)
    got = {r["article_id"]: (r["family_id"], r["family_size"]) for r in catalog.duplicate_components(spark, folder).collect()}
    src = catalog.sources(spark, folder)
    start, end = catalog.data_span(src)
    keys = {}
    for r in src.articles.collect():
        k = (r["author_name"] or "") + (r["title"] or "")
        if k:
            keys[r["id"]] = k
    days = {r["day_date"] for r in src.calendar_days.collect()}
    by_group = defaultdict(set)
    for r in src.visibility_daily.collect():
        if start <= r["day_date"] <= end and r["day_date"] in days and r["article_id"] in keys:
            by_group[(r["day_date"], keys[r["article_id"]])].add(r["article_id"])
    edges = [(min(g), x) for g in by_group.values() if len(g) > 1 for x in g]
    nodes = {x for e in edges for x in e}
    assert got == components(edges, nodes)


def test_author_identity_resolution(spark):
    folder = data_folder(FOLDER)
    got = {r["author_id"]: (r["identity_id"], r["ids_in_identity"]) for r in catalog.author_identity_resolution(spark, folder).collect()}
    src = catalog.sources(spark, folder)
    pairs = [(r[0], r[1]) for df in (src.authors, src.article_versions) for r in df.select("author_id", "author_name").collect()]
    nodes = {a for a, _ in pairs if a is not None}
    by_name = defaultdict(set)
    for a, n in pairs:
        if a is None or n is None:
            continue
        norm = re.sub(r"\s+", " ", n.strip()).casefold()
        if norm:
            by_name[norm].add(a)
    edges = [(min(g), x) for g in by_name.values() for x in g]
    assert got == components(edges, nodes)


def test_near_duplicate_articles_recall_and_exact_similarity(spark):
    folder = data_folder(FOLDER)
    got = {(r[0], r[1]): r[2] for r in catalog.near_duplicate_articles(spark, folder).collect()}
    newest = {}
    for r in catalog.sources(spark, folder).article_versions.where("content IS NOT NULL").collect():
        key = (r["updated_at"], r["loaded_at"], r["content"])
        if r["id"] not in newest or key > newest[r["id"]]:
            newest[r["id"]] = key

    def shingles(text):
        text = re.sub(" {2,}", " ", re.sub("<[^>]*>", "", text)).lower()
        words = [w for w in re.split(r"\s+", text) if w]
        return {" ".join(words[i:i + 5]) for i in range(len(words) - 4)}

    sets = {k: shingles(v[2]) for k, v in newest.items()}
    truth = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and sets[b]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if j >= 0.8:
                truth[(a, b)] = j
    assert all(k in truth and got[k] == pytest.approx(truth[k]) for k in got)
    assert len(set(got) & set(truth)) >= 0.9 * len(truth)


def test_engagement_regression_matches_least_squares(spark):
    folder = data_folder(FOLDER)
    p = catalog._plan(spark, folder)
    rows = engagement.training_rows(p.flags, p.engagement()).collect()
    x = np.array([[1.0] + [r[f] for f in FLAGS] for r in rows])
    y = np.array([r["y"] for r in rows])
    keep = [0] + [i for i in range(1, 9) if 0 < x[:, i].mean() < 1]
    beta, *_ = np.linalg.lstsq(x[:, keep], y, rcond=None)
    resid = y - x[:, keep] @ beta
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    n = len(y)
    got = {r["term"]: r for r in catalog.engagement_regression(spark, folder).collect()}
    terms = ["intercept", *FLAGS]
    for i, t in enumerate(terms):
        if i in keep:
            assert got[t]["coefficient"] == pytest.approx(beta[keep.index(i)], abs=1e-8)
        else:
            assert got[t]["coefficient"] is None
    assert got["intercept"]["n"] == n
    assert got["intercept"]["adjusted_r2"] == pytest.approx(1 - (1 - r2) * (n - 1) / (n - 9), abs=1e-8)
    pd = {(r["criterion"], r["value"]): r["mean_prediction"] for r in catalog.partial_dependence_criteria(spark, folder).collect()}
    coef = np.zeros(9)
    coef[keep] = beta
    for i, f in enumerate(FLAGS, start=1):
        for v in (0, 1):
            xv = x.copy()
            xv[:, i] = v
            assert pd[(f, v)] == pytest.approx((xv @ coef).mean(), abs=1e-8)


def test_approx_visible_articles_within_five_percent(spark):
    folder = data_folder(FOLDER)
    got = {(r["period_id"], r["day_date"]): r["visible_articles"] for r in catalog.approx_visible_articles(spark, folder).collect()}
    seen = defaultdict(set)
    src = catalog.sources(spark, folder)
    for r in src.visibility_daily.join(src.calendar_days, "day_date").select("month_id", "day_date", "article_id").collect():
        seen[r["month_id"], None].add(r["article_id"])
        seen[r["month_id"], r["day_date"]].add(r["article_id"])
    assert got.keys() == seen.keys()
    assert all(abs(got[key] - len(ids)) <= 0.05 * len(ids) for key, ids in seen.items())


def test_sketches_of_two_loads_merge(spark):
    from plenum.operators.visibility import approx_visible_articles, visible_sketches

    # Invented: 30,000 articles on one day, half of them loaded again later with 10,000 new ones.
    rows = lambda first, last: spark.range(first, last).selectExpr("id AS article_id", "DATE'2024-01-02' AS day_date")
    cal = spark.createDataFrame([(202401, None)], "period_id int, day_date date").selectExpr("period_id", "DATE'2024-01-02' AS day_date")
    sketches = visible_sketches(rows(0, 30_000)).unionByName(visible_sketches(rows(15_000, 40_000)))
    got = approx_visible_articles(sketches, cal).collect()
    assert len(got) == 2 and all(abs(r["visible_articles"] - 40_000) < 2000 for r in got)


def test_approx_content_length_quantiles_rank_error(spark):
    folder = data_folder(FOLDER)
    got = catalog.approx_content_length_quantiles(spark, folder).collect()
    lengths = defaultdict(list)
    from plenum.functions.columns import clean_text_length, source_label

    rows = catalog.sources(spark, folder).article_versions.where("content IS NOT NULL").select(
        source_label("source").alias("s"), clean_text_length("content").alias("n")
    ).collect()
    for r in rows:
        lengths[r["s"]].append(r["n"])
    for r in got:
        values = sorted(lengths[r["article_source"]])
        n = len(values)
        below = sum(v < r["clean_length"] for v in values)
        at_or_below = sum(v <= r["clean_length"] for v in values)
        target = r["p"] * n
        assert below - 0.01 * n - 1 <= target <= at_or_below + 0.01 * n + 1


def test_sampled_rates_within_three_standard_errors(spark):
    # Per-article Bernoulli sampling: the sampled share of articles is near the
    # fraction, and rates of cells large enough for the normal approximation
    # stay within three standard errors (a few chance misses are allowed).
    folder = data_folder("sf0.1")
    p = catalog._plan(spark, folder)
    exact = {(r["inv_category"], r["period_id"]): r for r in p.rates.collect()}
    articles = p.flags.select("article_id").distinct().count()
    from plenum.operators.metrics import sampled_flags

    kept = sampled_flags(p.flags, 0.1).select("article_id").distinct().count()
    assert abs(kept - 0.1 * articles) <= 3 * math.sqrt(articles * 0.1 * 0.9)
    checks = misses = 0
    for r in catalog.sampled_criterion_rates(spark, folder).collect():
        e = exact[(r["inv_category"], r["period_id"])]
        n = r["nr_articles_total"]
        assert 0 < n <= e["nr_articles_total"]
        if n < 30:
            continue
        for f in FLAGS:
            rate = e[f"perc_{f}"]
            se = math.sqrt(max(rate * (1 - rate), 1e-12) / n)
            checks += 1
            misses += abs(r[f"perc_{f}"] - rate) > 3 * se + 1e-9
    assert checks > 0 and misses <= max(1, 0.02 * checks)


def test_heavy_hitters_include_every_key_above_one_percent(spark):
    folder = data_folder(FOLDER)
    got = {r["dup_key"]: r["weight"] for r in catalog.heavy_hitter_dup_keys(spark, folder).collect()}
    src = catalog.sources(spark, folder)
    keys = {r["id"]: (r["author_name"] or "") + (r["title"] or "") for r in src.articles.collect()}
    weights = Counter(keys[r["article_id"]] for r in src.visibility_daily.collect() if keys.get(r["article_id"]))
    total = sum(weights.values())
    assert len(got) <= 50
    for k, w in weights.items():
        if w > 0.01 * total:
            assert got.get(k) == w
    assert all(weights[k] == w for k, w in got.items())


def test_components_of_a_long_chain(spark):
    from plenum.operators.graph import connected_components

    # A made-up path 0-1-2-...-199 (consecutive nodes share a hub) and a separate pair.
    rows = [(i, i) for i in range(200)] + [(i + 1, i) for i in range(199)] + [(1000, 500), (1001, 500)]
    members = spark.createDataFrame(rows, "node long, hub long")
    got = {r["node"]: r["component"] for r in connected_components(members).collect()}
    assert all(got[i] == 0 for i in range(200))
    assert got[1000] == got[1001] == 1000
