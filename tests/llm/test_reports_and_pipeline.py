"""The reports over a folder and the whole pipeline, on small invented tables, against plain Python."""

import hashlib
import random
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from plenum.llm import near_copies, reports

LANGUAGES = {
    "de": "das den der des die in ist mit sich und von zu haus baum weg stein".split(),
    "fr": "de des du en et la le les pour que un une maison arbre chemin pierre".split(),
}
#: Names that the stages use for columns of their own.
TAKEN = (
    "doc row fp key size source_size target repeats order whole part long range before component component_id first n_words passages items "
    "matches name block n p accepted score draw _row _fp _size _repeats _doc _copy _order _one shard slot col text_crc32 named unnamed weight"
).split()


def prose(draw, lang, length):
    return " ".join(draw.choice(LANGUAGES[lang]) + draw.choice(["", "", "", lang[0] * 2]) for _ in range(length))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Invented documents of two languages: copies, a foreign text, NULLs, benchmark passages, a long text, repeated rows."""
    draw = random.Random(9)
    rows = [(i, prose(draw, ("de", "fr")[i % 2], 30 + i % 50), ("de", "fr")[i % 2], ("big", "s1", "s2", None)[min(i % 9, 3)]) for i in range(240)]
    passage = prose(draw, "de", 12)
    rows += [(300, rows[3][1], "fr", "s1"), (301, rows[3][1], "fr", "s1"), (302, f"{rows[8][1]} {passage} {rows[10][1]}", "de", "big")]
    rows += [(303, "Съешь же ещё этих мягких французских булок, да выпей чаю и так далее", None, "s1"), (304, None, "de", "s2"), (305, "", None, None)]
    rows += [(306, prose(draw, "fr", 30_000), "fr", "big"), rows[0], rows[0], (None, prose(draw, "de", 40), None, "s1")]
    folder = str(tmp_path_factory.mktemp("tables"))
    extra = [f"x-{name}" for name in TAKEN]
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"`{name}` string" for name in TAKEN)
    spark.createDataFrame([(*row, *extra) for row in rows], schema).write.parquet(f"{folder}/documents.parquet")
    items = [(1, passage), (2, prose(draw, "fr", 25)), (3, None), (None, "x y z")]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, rows, items


def test_pipeline_keeps_columns_of_any_name(spark, tables):
    folder, rows, _ = tables
    docs = whole = spark.read.parquet(f"{folder}/documents.parquet")
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.schema == whole.schema, name
        left[name] = docs.collect()
        docs = spark.createDataFrame(left[name], whole.schema)
        for row in left[name]:
            assert all(row[c] == f"x-{c}" for c in TAKEN), name
            assert (row["doc_id"], row["text"], row["lang"], row["source"]) in rows
    ids = {name: Counter(r["doc_id"] for r in kept) for name, kept in left.items()}
    assert set(ids["language"]) == {r[0] for r in rows} - {303, 304, 305}
    assert ids["near copies"][3] == 1 and not {300, 301} & set(ids["near copies"]) and ids["near copies"][0] == 1
    assert set(ids["near copies"]) - set(ids["benchmark"]) == {302}
    assert set(ids["mixture"]) <= set(ids["benchmark"]) and max(ids["mixture"].values()) <= 3
    placed = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert Counter(r["doc_id"] for r in placed) == ids["mixture"]


def test_pipeline_runs_as_a_whole_and_on_an_empty_table(spark, tables, tmp_path):
    folder, _, _ = tables
    assert corpus_pipeline.run(spark, folder).count() > 100
    spark.read.parquet(f"{folder}/documents.parquet").where("false").write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    for report in (reports.document_copy_groups, reports.source_mixture, reports.benchmark_overlap, reports.document_pseudonyms, reports.shard_placement):
        assert report(spark, str(tmp_path)).count() == 0


def test_benchmark_overlap_equals_brute_force(spark, tables):
    folder, rows, items = tables
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = {}
    for name, text in items:
        own = words(text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[i : i + 10]), set()).add(name)
    want = []
    for doc_id, text, *_ in rows:
        own, hit, found = words(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(own) - size + 1):
                if held := windows.get(tuple(own[i : i + size])):
                    hit.update(range(i, i + size))
                    found |= held
        named = sorted(str(name) for name in found if name is not None)
        want.append((doc_id, len(own), len(hit), len(named), hashlib.sha256(",".join(named).encode()).hexdigest(), bool(hit)))
    got = [tuple(r)[:6] for r in reports.benchmark_overlap(spark, folder).collect()]
    assert sorted(map(repr, got)) == sorted(map(repr, want))


def test_mixture_and_shards_equal_plain_python(spark, tables):
    folder, rows, _ = tables
    size = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += size(text)
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights, capped = {s: 1 + i % 3 for i, s in enumerate(names)}, set()
    while True:  # water-filling by hand
        level = (sum(sizes.values()) - sum(3 * sizes[s] for s in capped)) / sum(w for s, w in weights.items() if s not in capped)
        more = {s for s in names if s not in capped and weights[s] * level > 3 * sizes[s]}
        if not more:
            break
        capped |= more
    targets = {s: 3.0 * sizes[s] if s in capped else weights[s] * level for s in names}
    source_of = {(r[0], size(r[1])): r[3] for r in rows}
    taken, got = Counter(), reports.source_mixture(spark, folder).collect()
    assert sorted(repr((r["doc_id"], r["size"])) for r in got) == sorted(repr((r[0], size(r[1]))) for r in rows)
    for r in got:
        source = source_of[r["doc_id"], r["size"]]
        taken[source] += r["taken"]
        assert r["source_size"] == sizes[source] and r["target"] == pytest.approx(targets[source]) and r["taken"] in [k * r["size"] for k in range(4)]
    assert all(taken[s] == pytest.approx(targets[s], abs=100) for s in names if s != "big")

    placed = reports.shard_placement(spark, folder).collect()
    want = [(i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode()), "key") for i, t, *_ in rows]
    assert sorted(repr(tuple(r)[:4]) for r in placed) == sorted(map(repr, want))
    assert len({(r["shard"], r["slot"]) for r in placed}) == len(rows)


def test_copy_groups_of_the_folder(spark, tables):
    folder, rows, _ = tables
    got = {r["doc_id"]: r for r in reports.document_copy_groups(spark, folder).collect()}
    assert got[300]["component_id"] == got[301]["component_id"] == got[3]["component_id"] == 3
    assert all(got[i]["fingerprint"] == f"{near_copies.simhash(t or '') & (1 << 64) - 1:016x}" for i, t, *_ in rows)
