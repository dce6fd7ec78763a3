"""Filter audit, lexical search and quality scores against brute force and held-out labels, on small invented rows."""

import itertools
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from plenum.llm import filter_audit, lexical_search, quality_model

WORDS = "stone river the of lamp green under seven paper of the cloud and walk quiet to in".split()
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def prose(seed, length):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", str(draw.randint(0, 99))]) for _ in range(length))


@pytest.fixture(scope="module")
def rows():
    """Invented documents: copies, NULLs, empty and very long texts, capitals, signs, repeated rows and rows without an id."""
    texts = [prose(i, 20 + i) for i in range(30, 60)] + [prose(33, 53), prose(33, 53), prose(1, 70).upper(), "of " * 60, "# a | b", None, "", "É１ word", prose(5, 40_000)]
    made = [(i, text, f"s{i % 3}" if i % 7 else None) for i, text in enumerate(texts)]
    return made + [made[0], made[0], (None, prose(33, 53), "s1"), (None, None, ""), (200, prose(33, 53), "only")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The extra columns have names that the operators use themselves."""
    made = [(*row, "x", -1, -2, "y") for row in rows]
    return spark.createDataFrame(made, "doc_id long, text string, source string, part string, n long, failed int, digest string")


def brute_audit(rows, marks):
    firsts = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            firsts[text or ""] = min(firsts.get(text or "", doc_id), doc_id)
    judged = defaultdict(list)
    for doc_id, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and firsts[text] < doc_id,
        }
        judged[source or ""].append(({name for name, hit in failed.items() if hit}, marks.get(doc_id, (0, 0))))
    removed_in_all, out = Counter(), []
    for part, every in judged.items():
        for order in itertools.permutations("ABCDE"):
            left = every
            for step, name in enumerate(order, 1):
                gone = [row for row in left if name in row[0]]
                left = [row for row in left if name not in row[0]]
                removed_in_all[part, name] += len(gone)
                failing = sum(name in failed for failed, _ in every)
                alone = sum(failed == {name} for failed, _ in every)
                lost = [sum(mark[i] == 1 for _, mark in gone) for i in (0, 1)]
                out.append((part, "".join(order), step, len(left), len(gone), failing - len(gone), alone, *lost))
    return {(*row, removed_in_all[row[0], row[1][row[2] - 1]]) for row in out}


def test_filter_audit_equals_running_every_order(spark, docs, rows):
    marks = {i: (i % 2, int(i % 5 == 0)) for i in range(0, 40, 1)}
    labels = spark.createDataFrame([(i, *mark, "z") for i, mark in marks.items()] + [(3, 1, 0, "z"), (None, 1, 1, "z")], "doc_id long, quality int, toxic int, text string")
    got = filter_audit.filter_audit(docs, labels)
    assert set(map(tuple, got.collect())) == brute_audit(rows, marks)
    assert dict(got.dtypes)["shapley"] == dict(got.dtypes)["kept"] == "bigint"
    assert filter_audit.filter_audit(docs.where("false"), labels).count() == 0
    assert filter_audit.filter_audit(docs, labels.where("false")).agg({"good_lost": "sum"}).first()[0] == 0


def brute_search(rows, items, top):
    terms = lambda text: TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    counts = [(doc_id, Counter(terms(text))) for doc_id, text, _ in rows]
    documents, words = sum(bool(c) for _, c in counts), sum(sum(c.values()) for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    wanted = defaultdict(set)
    for item_id, text in items:
        wanted[item_id] |= set(terms(text))
    out = []
    for item_id, own in wanted.items():
        found = []
        for doc_id, c in counts:
            m = 50 + 50 * sum(c.values()) * documents // words
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in own if t in c)
            if score > 0:
                found.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, _, _, doc_id) in enumerate(sorted(found)[:top], 1)]
    return out


@pytest.mark.parametrize("top, block, counts", [(50, 1 << 24, 1 << 15), (3, 1 << 24, 40), (7, 500, 1 << 15)])
def test_search_equals_scoring_every_document(spark, docs, rows, top, block, counts, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block)
    monkeypatch.setattr(lexical_search, "ITEM_BLOCK", 4)
    items = [(i, prose(i, 15)) for i in range(28, 40)] + [(1, None), (2, "--"), (3, "É１ WORD of"), (None, prose(33, 9)), (30, prose(4, 5)), (30, prose(4, 5)), (5, prose(5, 3000))]
    table = spark.createDataFrame([(*item, 0) for item in items], "item_id long, text string, score int")
    got = lexical_search.best_documents(docs, table, top).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, brute_search(rows, items, top)))


def test_search_without_documents_or_items(spark, docs):
    items = spark.createDataFrame([(1, "stone"), (2, None)], "item_id long, text string")
    for searched, wanted in ((docs.where("false"), items), (docs, items.where("false")), (docs, items.where("item_id = 2"))):
        out = lexical_search.best_documents(searched, wanted)
        assert out.columns == ["item_id", "rank", "doc_id", "score"] and out.count() == 0


def noisy(seed):
    """Invented junk of three kinds: signs after every word, capitals only, one word over and over."""
    words = prose(seed, 60).split()
    return (" ".join(w + "###" for w in words), " ".join(w.upper() + "!!" for w in words), (words[0] + " ") * 60)[seed % 3]


def test_quality_of_held_out_documents(spark):
    # Only good documents are labelled, and a quarter of all texts are junk.
    made = [(i, noisy(i) if i % 4 == 0 else prose(i, 40 + i % 90), 0.5) for i in range(1200)]
    odd = [(5000, None, 0.5), (5001, "", 0.5), (None, "no id here", 0.5), (5002, prose(7, 40_000), 0.5), made[1], made[1]]
    docs = spark.createDataFrame(made + odd, "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, 1) for i in range(1200) if i % 4 and i % 3 == 0], "doc_id long, quality int")
    got = quality_model.quality_scores(docs, labels).collect()
    assert len(got) == len(made + odd) and all(0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3) for r in got)
    held = [(r["predicted"], int(r["doc_id"] % 4 > 0)) for r in got if r["held_out"] and r["doc_id"] < 1200]
    assert len(held) > 150 and sum(a == b for a, b in held) / len(held) > 0.97
    assert next(r["predicted"] for r in got if r["doc_id"] == 5002) == 1
    prior = quality_model.learn(docs, labels).prior
    assert prior == pytest.approx(0.75, abs=0.07)


def test_quality_without_labels_or_documents(spark):
    docs = spark.createDataFrame([(1, "some text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r["score"] for r in quality_model.quality_scores(docs, labels).collect()} == {0.5}
    assert quality_model.quality_scores(docs.where("false"), labels).count() == 0
