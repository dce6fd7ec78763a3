"""Articles saved in many lengths: every close pair is found, and the data moved grows with the articles, not their pairs."""

import datetime as dt
import itertools
import random

import pytest

from plenum.operators import near_duplicates

SAVED = dt.datetime(2024, 5, 1)


def families(count, size):
    """Made-up articles: the first words, in ``size`` different lengths, of ``count`` unrelated texts."""
    rng = random.Random(7)
    texts = [[f"w{rng.randrange(10**6)}" for _ in range(500)] for _ in range(count)]
    cuts = [(f, n) for f in range(count) for n in rng.sample(range(150, 501), size)]
    return {i: texts[f][:n] for i, (f, n) in enumerate(cuts)}


def versions(spark, articles):
    rows = [(i, SAVED, SAVED, " ".join(words)) for i, words in articles.items()]
    return spark.createDataFrame(rows, "id long, updated_at timestamp_ntz, loaded_at timestamp_ntz, content string")


def shuffled_bytes(spark):
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    executors = sc.statusStore().executorList(False)
    return sum(executors.apply(i).totalShuffleWrite() for i in range(executors.size()))


@pytest.mark.parametrize("block", [2000, 4])
def test_pairs_of_large_families_in_one_or_many_blocks(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "COMPARED_ROWS", block)
    articles = families(2, 25)
    articles[1000] = articles[0]  # an exact copy
    found = near_duplicates.near_duplicate_articles(versions(spark, articles)).collect()
    sets = {i: {tuple(w[k:k + 5]) for k in range(len(w) - 4)} for i, w in articles.items()}
    alike = {(a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b]) for a, b in itertools.combinations(sorted(sets), 2)}
    close = {pair: s for pair, s in alike.items() if s >= 0.8}
    got = {(r.article_a, r.article_b): r.similarity for r in found}
    assert len(got) == len(found)
    assert all(s == pytest.approx(close[pair]) for pair, s in got.items())
    assert len(got) >= 0.98 * len(close)


def test_data_moved_grows_with_the_articles_not_their_pairs(spark):
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        moved = []
        for size in (20, 160):
            rows = versions(spark, families(2, size))
            start = shuffled_bytes(spark)
            near_duplicates.near_duplicate_articles(rows).collect()
            moved.append(shuffled_bytes(spark) - start)
    finally:
        spark.conf.set(setting, before)
    assert moved[1] <= 1.5 * 8 * moved[0], moved
