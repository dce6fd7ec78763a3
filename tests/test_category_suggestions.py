"""Category suggestions against a plain-Python model, and their accuracy where words tell the category."""

import math
import re
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from datasets import data_folder, needs_data
from plenum import catalog
from plenum.operators import category_model as M

VERSIONS = "id bigint, title string, content string"
ENTITIES = "article_id bigint, entity_type string, entity_value string, confidence double"


def plain_words(versions):
    words = defaultdict(set)
    for r in versions:
        for text in (r["title"] or "", re.sub("<[^>]*>", "", r["content"] or "")):
            words[r["id"]] |= {"".join(run).lower() for letters, run in groupby(text, str.isalpha) if letters}
    return {article: found for article, found in words.items() if found}


def plain_scores(words, labels):
    """A function from an article's words to its score per category."""
    examples = defaultdict(list)
    for article, category in labels:
        if article in words:
            examples[category].append(words[article])
    vocabulary = set().union(*(w for sets in examples.values() for w in sets))
    uses = {c: Counter(w for s in sets for w in s) for c, sets in examples.items()}

    def scores(own):
        own = own & vocabulary
        return {
            c: math.log(len(examples[c])) + sum(math.log((n[w] + 1) / (n.total() + len(vocabulary))) for w in own)
            for c, n in uses.items()
        } if own else {}

    return scores


@needs_data
def test_suggestions_on_sample_folder(spark):
    folder = data_folder("odd")
    src = catalog.sources(spark, folder)
    entities = src.title_entities.collect() + src.tag_entities.collect()
    labels = {
        (r["article_id"], r["entity_value"])
        for r in entities if r["entity_type"] == "ARTICLE_CATEGORY" and r["entity_value"] is not None
    }
    words = plain_words(src.article_versions.select("id", "title", "content").collect())
    scores = plain_scores(words, labels)
    missing = {r["id"] for r in catalog.category_detected(spark, folder).collect() if not r["article_category_detected"]}
    got = catalog.category_suggestions(spark, folder).collect()
    assert sorted(r["id"] for r in got) == sorted(missing) and missing
    for r in got:
        best = sorted((-s, c) for c, s in scores(words.get(r["id"], set())).items())
        want = (best[0][1], pytest.approx(best[1][0] - best[0][0], abs=1e-6)) if best else (None, None)
        assert (r["category"], r["margin"]) == want


def suggest(spark, versions, entities, targets):
    words = M.article_words(spark.createDataFrame(versions, VERSIONS))
    labels = M.article_categories(spark.createDataFrame(entities, ENTITIES), spark.createDataFrame([], ENTITIES))
    detected = spark.createDataFrame([(i, 0) for i in targets], "id bigint, article_category_detected int")
    return {r["id"]: tuple(r)[1:] for r in M.category_suggestions(detected, words, labels).collect()}


def named(article, category):
    return article, "ARTICLE_CATEGORY", category, 1.0


def test_ties_unknown_words_and_missing_texts(spark):
    versions = [
        (1, "ball", None), (2, "vote", None), (3, "ball<b>", "vo<i>te"), (4, "nothing shared", ""), (5, None, None), (1, "ball", None),
    ]
    entities = [named(1, "Sport"), named(2, "Politics"), named(1, "Sport"), named(9, "Unused"), named(2, None), (4, "PERSON", "X", 1.0)]
    got = suggest(spark, versions, entities, [3, 4, 5, 6])
    assert got == {3: ("Politics", 0.0), 4: (None, None), 5: (None, None), 6: (None, None)}


def test_one_category_has_no_margin_and_none_gives_nothing(spark):
    versions = [(1, "ball", None), (2, "ball", None)]
    assert suggest(spark, versions, [named(1, "Sport")], [2]) == {2: ("Sport", None)}
    assert suggest(spark, versions, [], [2]) == {2: (None, None)}


def test_category_that_uses_none_of_the_words_can_win(spark):
    versions = [(1, "a b c d e f g h", None), *((i, "z", None) for i in range(2, 9)), (9, "a", None)]
    entities = [named(1, "Long"), *(named(i, "Short") for i in range(2, 9))]
    assert suggest(spark, versions, entities, [9])[9][0] == "Short"


def test_accuracy_is_high_where_words_tell_the_category(spark):
    topics = {"Sport": "ball goal team", "Politics": "vote law party"}
    rows = [(i, c, text) for i, (c, text) in enumerate(list(topics.items()) * 40)]
    words = M.article_words(spark.createDataFrame([(i, text, f"<p>the day {i}</p>") for i, _, text in rows], VERSIONS))
    labels = spark.createDataFrame([(i, c) for i, c, _ in rows], "id bigint, category string")
    got = M.suggestion_accuracy(words, labels).collect()
    assert {r["category"] for r in got} == set(topics) and all(r["accuracy"] == 1.0 for r in got)
    assert 0 < sum(r["articles"] for r in got) < len(rows) / 2
