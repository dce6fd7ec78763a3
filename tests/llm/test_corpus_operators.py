"""Corpus operators against brute force, round trips and held-out accuracy, on small invented rows."""

import base64
import hashlib
import os
import random
import re
import zlib

import pytest

from plenum.llm import (
    decontamination,
    divergence,
    language_id,
    mixing,
    near_copies,
    placement,
    pseudonyms,
    token_counts,
    token_files,
    web_archive,
)

SCHEMA = "doc_id long, text string, lang string, source string, before long"
TOKENIZERS = os.environ.get("TOKENIZER_DIR")
needs_tokenizers = pytest.mark.skipif(TOKENIZERS is None, reason="TOKENIZER_DIR is not set")
WORDS = "stone river the of lamp green under seven paper of the cloud and walk quiet to in".split()


COMMON = {
    "de": "das den der des die in ist mit sich und von zu".split(),
    "fr": "de des du en et la le les pour que un une".split(),
}


def prose(seed, length):
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", str(draw.randint(0, 99))]) for _ in range(length))


@pytest.fixture(scope="module")
def rows():
    """Invented documents: NULLs in every column, empty, blank, one-word and very long texts, copies and repeated rows.

    ``before`` is an extra column whose name the operators use themselves.
    """
    base = prose(1, 60)
    texts = [prose(i, 30 + i) for i in range(10, 40)] + [base, base, base + " x", None, "", " \t\n", "word", prose(5, 30_000), "é\x1c\x85ß　<|endoftext|> a  b"]
    out = [(i, t, "en" if i % 3 else None, f"s{i % 4}" if i % 5 else None, i) for i, t in enumerate(texts)]
    return out + [out[0], out[0], (None, "no id here", "en", "s1", None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def same_rows(got, want):
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, want))


@needs_tokenizers
def test_token_counts_equal_the_library(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    want = []
    for doc_id, text, *_ in rows:
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        want.append((doc_id, len((text or "").encode()), n, n > 2048))
    same_rows(token_counts.token_counts(docs, path).collect(), want)


@needs_tokenizers
def test_token_counter_on_random_characters():
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        counter = token_counts.TokenCounter(file.read())
    draw = random.Random(2)
    letters = "aabbAZéÉßİΣσς'sdtre 0１½<|endoftext|>\n\x1c\x85\xa0　.,漢ก็á🙂\x00"
    texts = ["".join(draw.choice(letters) for _ in range(draw.randint(0, 40))) for _ in range(3000)] + ["a" * 999]
    assert counter.count(texts) == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


@needs_tokenizers
def test_token_files_round_trip(spark, docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(TOKENIZERS, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    start, want = 0, []
    for doc_id, text, *_ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = library.encode(text or "", add_special_tokens=False).ids + [0]
        want.append((doc_id, start, len(ids), zlib.crc32(b"".join(i.to_bytes(4, "little") for i in ids))))
        start += len(ids)
    same_rows(token_files.token_file_round_trip(docs, path).collect(), want)
    assert token_files.token_file_round_trip(docs.where("false"), path).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 13, 16, 17, 24])
def test_packed_ids_unpack(bits):
    import numpy as np

    ids = np.random.default_rng(bits).integers(0, 1 << bits, 1001).astype(np.uint32)
    packed = token_files.pack(ids, bits)
    assert len(packed) == -(-1001 * bits // 8)
    assert (token_files.unpack(packed, 1001, bits) == ids).all()


def test_near_copies_equal_brute_force(docs, rows):
    prints = [near_copies.simhash(text or "") for _, text, *_ in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if ((prints[i] ^ prints[j]) & (1 << 64) - 1).bit_count() <= 2:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    first = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    want = [(r[0], f"{p & (1 << 64) - 1:016x}", first[g]) for r, p, g in zip(rows, prints, group)]
    same_rows(near_copies.near_copies(docs).collect(), want)
    kept = near_copies.without_near_copies(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(set(group))


def test_simhash_by_hand():
    import xxhash

    words = "A b  c\td a b c".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(5)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 5)
    assert near_copies.simhash("A b  c\td a b c") & (1 << 64) - 1 == want


def test_mixture_meets_targets(spark, docs, rows):
    mix = mixing.mixture(docs, mixing.cyclic_weights(docs)).collect()
    sizes = {}
    for _, text, _, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert len(mix) == len(rows)
    assert all(r["source_size"] == sizes[r["doc"]["source"]] and 0 <= r["repeats"] <= 3 for r in mix)
    targets = {r["doc"]["source"]: r["target"] for r in mix}
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    weights = {s: 1 + i % 3 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    free = {targets[s] / weights[s] for s in sizes if targets[s] < 3 * sizes[s] - 1e-6}
    assert max(free) == pytest.approx(min(free))
    again = mixing.mixture(docs, mixing.cyclic_weights(docs)).collect()
    same_rows(again, map(tuple, mix))
    assert mixing.mixed_documents(docs, mixing.cyclic_weights(docs)).count() == sum(r["repeats"] for r in mix)


def test_weights_follow_the_order_of_names(spark):
    names = [f"s{i}" for i in range(50)] + ["", "Z", "é"]
    docs = spark.createDataFrame([(n,) for n in [*names, None, *names]], "source string").repartition(7)
    got = {r["key"]: r["weight"] for r in mixing.cyclic_weights(docs).collect()}
    assert got == {k: 1.0 + i % 3 for i, k in enumerate([*("=" + n for n in sorted(names)), ""])}


def test_mixture_comes_near_its_targets(spark):
    # Invented sources of 300 documents, one of them a third of all words.
    made = [(i, prose(i, 20 + i % 90), "en", "big" if i % 3 == 0 else f"s{i % 7}", i) for i in range(900)]
    mix = mixing.mixture(docs := spark.createDataFrame(made, SCHEMA), mixing.cyclic_weights(docs)).collect()
    for source in {r["doc"]["source"] for r in mix}:
        own = [r for r in mix if r["doc"]["source"] == source]
        assert sum(r["size"] * r["repeats"] for r in own) == pytest.approx(own[0]["target"], abs=110)


@pytest.mark.parametrize("block", [1 << 24, 300])
def test_passages_equal_brute_force(spark, docs, rows, block, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    items = [(1, " ".join(prose(12, 42).split()[5:25]).upper()), (2, prose(12, 42)), (3, "word"), (4, None), (5, "--"), (None, prose(20, 50)), (6, prose(5, 500))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = {}
    for item, text in items:
        words = split(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(item)
    want = []
    for doc_id, text, *_ in rows:
        words, hit, found = split(text), set(), set()
        for length in {len(w) for w in windows}:
            for i in range(len(words) - length + 1):
                if held := windows.get(tuple(words[i : i + length])):
                    hit.update(range(i, i + length))
                    found |= held
        want.append((doc_id, len(words), len(hit), sorted(str(i) for i in found if i is not None)))
    got = decontamination.passages(docs, benchmark).collect()
    same_rows([(r["doc_id"], r["n_words"], sum(p["end"] - p["start"] for p in r["passages"]), r["items"]) for r in got], want)
    assert decontamination.uncontaminated(docs, benchmark).count() == sum(not w[2] for w in want)


def longest_matches(words, item):
    """(start, end, place) of runs of 10 words or more, or of the whole item, that stand in both and cannot be longer."""
    least, out = min(10, len(item)), []
    for i in range(len(words)):
        for j in range(len(item)):
            if i and j and words[i - 1] == item[j - 1]:
                continue
            size = 0
            while i + size < len(words) and j + size < len(item) and words[i + size] == item[j + size]:
                size += 1
            if size >= least > 0:
                out.append((i, i + size, j))
    return out


@pytest.mark.parametrize("block, pairs", [(1 << 24, 1 << 18), (150, 7)])
def test_longest_matches_equal_brute_force(spark, block, pairs, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    monkeypatch.setattr(decontamination, "PAIRS", pairs)
    words = prose(3, 60).split()
    # Invented texts: repeated words, items that share a passage, passages that touch, and one at the end of a text.
    items = {"a": words[:25], "b": words[20:45], "c": ["of"] * 14, "d": words[5:16] + ["x"] + words[5:17], "e": ["of"] * 3, "f": []}
    texts = [words, words[3:22] + words[30:45], ["of"] * 30, ["y"] + words[5:17], words[:9], [], ["of"] * 2, words[25:35] + words[5:16]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(name, " ".join(t)) for name, t in items.items()], "item_id string, text string")
    for row in decontamination.passages(docs, benchmark).collect():
        want = {(a, b, name, place) for name, item in items.items() for a, b, place in longest_matches(texts[row["doc_id"]], item)}
        assert len(row["matches"]) == len(want) and set(map(tuple, row["matches"])) == want


@pytest.mark.parametrize("block", [1 << 24, 100])
def test_repeated_benchmark_rows_name_an_item_once(spark, block, monkeypatch):
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block)
    text = prose(12, 42)
    benchmark = spark.createDataFrame([(7, text), (7, text), (7, text + " more"), (8, text)], "item_id long, text string")
    docs = spark.createDataFrame([(1, text, "en", "s", 0)], SCHEMA)
    assert decontamination.passages(docs, benchmark).first()["items"] == ["7", "8"]


def test_pseudonyms_keep_formats_and_links(spark):
    # Invented personal data; the 4111... number is the usual test card.
    text = "Card 4111 1111 1111 1111, 4111111111111112. Call +1 (017) 555-7713! From 10.0.0.255 on 1984-02-29, 30/02/1985. a.b@c.example"
    table = spark.createDataFrame([(1, text), (2, "again 4111111111111111 10.0.0.255"), (3, None), (None, ""), (4, "v4.0. 1.2.3")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in pseudonyms.pseudonymised(table, "key").collect()}
    new = got[1]["text"]
    card = re.match(r"Card ((?:\d{4} ){3}\d{4}), 4111111111111112\.", new)[1]
    digits = [int(d) for d in card.replace(" ", "")]
    assert sum(d if i % 2 else d * 2 - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0
    assert card != "4111 1111 1111 1111" and card.replace(" ", "") in got[2]["text"]
    assert re.search(r"\d+(\.\d+){3}", new)[0] in got[2]["text"] and "10.0.0.255" not in new
    assert re.search(r"Call \+1 \(\d{3}\) \d{3}-\d{4}!", new) and "555-7713" not in new
    assert "1984-02-29" not in new and "30/02/1985" in new and "a.b@c.example" not in new
    assert got[1]["kinds"] == ["address", "card", "date", "email", "phone"]
    assert (got[3]["text"], got[None]["text"], got[4]["text"]) == (None, "", "v4.0. 1.2.3")


def test_pseudonyms_cover_common_formats(spark):
    # Invented personal data and published sample numbers.
    values = {
        "phone": [
            "+17435553824", "7435553824", "+1 (743) 555-3824", "1-743-555-3824", "+49 30 12345678", "06 12 34 56 78", "+33 6 12 34 56 78",
            "+34 612 345 678", "+44 20 7946 0958", "+44 (0)20 7946 0958", "020 7946 0958", "0049 30 12345678",
        ],
        "card": ["3782 822463 10005", "378282246310005"],
        "account": ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB82 WEST 1234 5698 7654 32"],
        "identity": ["123-45-6789", "AB 12 34 56 C", "12345678Z", "2 55 08 14 168 025 38"],
        "date": ["1990-12-25T00:00:00Z", "12/25/1990", "25/12/1990"],
    }
    flat = [(kind, value) for kind, own in values.items() for value in own]
    wrong = ["DE88370400440532013000", "12345678A", "13/32/1990", "3782 822463 10006"]
    table = spark.createDataFrame([(i, f"x {v} AND") for i, v in enumerate([v for _, v in flat] + wrong)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in pseudonyms.pseudonymised(table, "key").collect()}
    new = {}
    for i, (kind, value) in enumerate(flat):
        assert got[i]["kinds"] == [kind], value
        new[value] = got[i]["text"][2:-4]
        assert new[value] != value and re.sub(r"\d", "9", new[value])[:-1] == re.sub(r"\d", "9", value)[:-1]
    assert [got[len(flat) + i]["text"] for i in range(len(wrong))] == [f"x {v} AND" for v in wrong]
    digits = lambda value: re.sub(r"\D", "", new[value])
    assert digits("+17435553824") == digits("+1 (743) 555-3824") == digits("1-743-555-3824") == "1" + digits("7435553824")
    assert digits("+33 6 12 34 56 78")[2:] == digits("06 12 34 56 78")[1:] and digits("+34 612 345 678")[:2] == "34"
    assert digits("+44 20 7946 0958")[2:] == digits("+44 (0)20 7946 0958")[3:] == digits("020 7946 0958")[1:]
    for account in values["account"]:
        plain = new[account].replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    month, day, year = new["12/25/1990"].split("/")
    assert new["1990-12-25T00:00:00Z"] == f"{year}-{month}-{day}T00:00:00Z" and new["25/12/1990"] == f"{day}/{month}/{year}"


def test_long_numbers_of_other_kinds_stay(spark):
    # Made-up numbers with valid check digits: a time in microseconds, a parcel, an order.
    text = "1704067200000004 8901234567890122 0000000000000000"
    table = spark.createDataFrame([(1, text), (2, "x" * 3_000_000 + " 4111111111111111")], "doc_id long, text string")
    got = {r["doc_id"]: r for r in pseudonyms.pseudonymised(table, "key").collect()}
    assert got[1]["text"] == text and got[1]["n_replaced"] == 0
    assert got[2]["kinds"] == ["card"] and got[2]["text"][:3_000_001] == "x" * 3_000_000 + " "
    assert pseudonyms.pseudonymised(table.where("false"), "key").count() == 0


def test_plans_do_not_show_the_key(spark):
    table = spark.createDataFrame([(1, "Call +1 (017) 555-7713")], "doc_id long, text string")
    first, second = (pseudonyms.pseudonymised(table, key) for key in ("open sesame", "another"))
    assert first.first()["text"] != second.first()["text"]
    for result in (first, first.where("n_replaced > 0")):
        result.collect()
        assert "sesame" not in result._jdf.queryExecution().toString()


def test_permutation_has_no_collisions(spark):
    from pyspark.sql import functions as F

    out = spark.range(1000).select(pseudonyms.permuted_digits(F.lpad(F.col("id").cast("string"), 3, "0"), "key", "x").alias("p"))
    assert sorted(int(r["p"]) for r in out.collect()) == list(range(1000))


def test_archive_round_trip(spark):
    pages = [(1, "http://a/ b", "same"), (2, None, "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", "é" * 9), (None, "u", "same"), (None, "u", "own"), (None, "u", "own")]
    want, groups = [], {}
    for page_id, _, html in pages:
        groups.setdefault((html or "").encode(), []).append(page_id)
    for payload, ids in groups.items():
        original, stored = max((i for i in ids if i is not None), default=None), False
        for page_id in ids:
            response = page_id == original and not stored
            stored |= response
            digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            want.append((page_id, len(payload), digest, "response" if response else "revisit", None if response else original))
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    same_rows(web_archive.archive_round_trip(table).collect(), want)
    assert web_archive.archive_round_trip(table.where("false")).count() == 0


def test_revisits_name_their_original_in_standard_fields(spark, tmp_path):
    import gzip

    pages = [(1, "http://a/1", "same"), (7, "http://b/ 2", "same"), (7, "http://a/2", "same"), (3, None, "x" * 3_000_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    records = {}
    for row in web_archive.write_archive(table, f"{tmp_path}/archive").collect():
        for record in gzip.open(row["path"]).read().split(b"WARC/1.1\r\n")[1:]:
            fields = dict(line.split(": ", 1) for line in record.split(b"\r\n\r\n")[0].decode().split("\r\n"))
            records[fields["WARC-Record-ID"]] = fields
    revisits = [r for r in records.values() if r["WARC-Type"] == "revisit"]
    assert len(records) == 4 and len(revisits) == 2
    for revisit in revisits:
        original = records[revisit["WARC-Refers-To"]]
        assert original["WARC-Type"] == "response" and original["Page-ID"] == "7"
        assert revisit["WARC-Refers-To-Target-URI"] == original["WARC-Target-URI"] == "http://a/2"
        assert revisit["WARC-Refers-To-Date"] == original["WARC-Date"]


def test_rows_without_a_key_are_spread_over_parts(spark):
    # Invented: a third of the rows have no key, another third share one.
    from plenum.llm.key_order import in_key_order

    rows = spark.range(12_000).selectExpr("CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 5 ELSE id - 6000 END AS k", "sha1(string(id)) AS t")
    got = in_key_order(rows, "k", "t").collect()
    sizes = sorted(sum(r["part"] == part for r in got) for part in range(8))
    assert sum(sizes) == 12_000 and sizes[-1] < 2 * sizes[4]
    order = lambda r: (r["k"] is not None, r["k"] or 0, r["t"])
    for part in range(7):
        assert max(order(r) for r in got if r["part"] == part) < min(order(r) for r in got if r["part"] == part + 1)


def test_placement_law_and_slots(spark, docs, rows):
    tree, grown = placement.shard_tree(16), placement.shard_tree(16, added=1)
    got = placement.placed(docs, tree, grown).collect()
    assert len(got) == len(rows)
    for shard in {r["shard"] for r in got}:
        assert sorted(r["slot"] for r in got if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in got)))
    many = placement.placed(spark.range(8000).selectExpr("id AS doc_id", "'' AS text"), tree, grown).collect()
    assert all(r["grown_shard"] in (r["shard"], 16) for r in many)
    assert {r["shard"] for r in many} == set(range(16))
    assert 350 < sum(r["grown_shard"] == 16 for r in many) < 600


def test_quality_measures_equal_brute_force(spark, docs, rows):
    extra = ["a " * 9, "a " * 8, "a b " * 30, "x\ny\nx\n \n \n", "a b c d e f g h a b c d e f g h i", "#tag | <b> & 5% $"]
    more = [(1000 + i, text, "en", "s", 0) for i, text in enumerate(extra)]
    want = []
    for doc_id, text, *_ in rows + more:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        places = {}
        for i in range(len(words) - 7):
            places.setdefault(tuple(words[i : i + 8]), []).append(i)
        repeated = {j for at in places.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
        symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        want.append((doc_id, len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed))
    got = divergence.judged(docs.unionByName(spark.createDataFrame(more, SCHEMA))).collect()
    same_rows([r[:7] for r in got], want)
    assert not any(r["kept"] and r["base_failed"] for r in got)
    assert divergence.judged(docs.where("false")).count() == 0


def test_quality_rules_keep_prose_of_every_language(spark):
    # Invented prose: common words of each language between made-up rare ones; Korean repeats few words.
    common = COMMON | {
        "ru": "и в не на что он с как это по но из".split(),
        "el": "και το να η της την με για που στο από οι".split(),
        "ko": "수 그 이 것 있는 및 등 더 한 그리고 또 약".split(),
    }
    draw = random.Random(6)

    def text(lang, part):
        letters = "".join(common[lang])
        return " ".join(draw.choice(common[lang]) if draw.random() < part else "".join(draw.choices(letters, k=7)) for _ in range(80))

    langs = sorted(common)
    made = [(i, text(langs[i % 5], 0.05 if langs[i % 5] == "ko" else 0.3), langs[i % 5], "s", i) for i in range(300)]
    swapped = [(500, text("fr", 0.3), "ru", "s", 0), (501, text("el", 0.3), None, "s", 0)]
    junk = [(600 + i, " ".join(f"{draw.random():.5f} |" for _ in range(60)), lang, "s", 0) for i, lang in enumerate(langs)]
    got = {r["doc_id"]: r["kept"] for r in divergence.judged(spark.createDataFrame(made + swapped + junk, SCHEMA)).collect()}
    assert {i for i, kept in got.items() if not kept} == set(range(600, 605))


def test_languages_on_held_out_texts(spark):
    # Invented texts from the common words of two languages.
    draw = random.Random(4)
    made = []
    for i in range(240):
        lang = ("de", "fr")[i % 2]
        made.append((i, " ".join(draw.choices(COMMON[lang], k=25)), lang, "s", i))
    odd = [(900, None, "de", "s", 0), (901, "12 !?", "de", "s", 0), (902, "", None, "s", 0), (None, "der die das", None, "s", 0)]
    docs = spark.createDataFrame(made + odd, SCHEMA)
    got = {r["doc_id"]: r for r in language_id.languages(docs).collect()}
    right = [got[i]["lang_pred"] == lang for i, _, lang, *_ in made if got[i]["held_out"]]
    assert len(right) > 50 and sum(right) / len(right) > 0.95
    assert all(got[i]["held_out"] == (zlib.crc32(str(i).encode()) % 3 == 1) for i in range(240))
    assert {got[i]["lang_pred"] for i in (900, 901, 902)} == {"und"}
    assert got[None]["lang_pred"] == "de" and all(0 <= r["score"] <= 1 for r in got.values())
    foreign = spark.createDataFrame([(1, "Съешь же ещё этих мягких французских булок, да выпей чаю и так далее")], "doc_id long, text string")
    models = language_id.learn(docs)
    assert not foreign.select(language_id.predicted("text", models)["accepted"]).first()[0]
    assert language_id.languages(docs.where("false")).count() == 0


def test_languages_with_labels_that_teach_nothing(spark):
    # Invented texts; two rare labels share one copied text, and one text without letters is labelled undetermined.
    draw = random.Random(7)
    made = [(i, " ".join(draw.choices(COMMON["de"], k=25)), "de", "s", i) for i in range(60)]
    odd = [(100 + i, "kala maja puu", ("xa", "xb")[i % 2], "s", 0) for i in range(12)] + [(200 + i, "12 !?", "und", "s", 0) for i in range(6)]
    models = language_id.learn(spark.createDataFrame(made + odd, SCHEMA))
    texts = [made[0][1], "kala maja puu", "Съешь же ещё этих мягких французских булок, да выпей чаю и так далее", "12 !?"]
    assert [row[4] for row in models.predict(texts)] == [True, True, False, False]


def test_every_label_gets_a_model(spark):
    # Invented languages, each with letters of its own.
    made = [(i, " ".join(chr(0x4E00 + 9 * (i % 230) + j) * 2 for j in range(9)), f"l{i % 230}", "s", i) for i in range(460)]
    models = language_id.learn(spark.createDataFrame(made, SCHEMA))
    assert len(models.languages) == 230
    assert [row[0] for row in models.predict([text for _, text, *_ in made])] == [lang for _, _, lang, *_ in made]
