"""Benchmark passages in training documents, found by searching suffix arrays of the training text.

Each task holds about a megabyte of documents at a time as one array of word
numbers and sorts the suffixes that can begin a match.  Every suffix of the
benchmark texts is looked up there by binary search, which yields all places
that share its first words verbatim.  From the first of them each match is
followed to its end, in the document and in the item.  Tasks also index the
benchmark, in blocks of bounded size, and a pass over the documents searches
several blocks, so neither side has to fit in memory.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .batches import text_slices
from .storage import stored
from .words import words_of

WINDOW = 10
#: Longest window that can be searched, in words.
WIDEST = 64
#: Benchmark text indexed as one block, in bytes, and blocks searched in one pass over the documents.
BLOCK_BYTES = 4 << 20
PASS_BLOCKS = 4
#: Bits of the table that tells which short runs of words begin a benchmark suffix.
RUN_TABLE_LOG2 = 22
#: Pairs of places in documents and items that are compared at a time.
PAIRS = 1 << 18


def _slot(run: list[np.ndarray]) -> np.ndarray:
    """Place of short word runs in the table of ``RUN_TABLE_LOG2`` bits."""
    mixed = np.zeros(len(run[0]), np.uint64)
    for words in run:
        mixed = (mixed ^ words.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(64 - RUN_TABLE_LOG2)).astype(np.int64)


def _keys(numbers: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` words from each position as byte strings that sort like the words' numbers."""
    return np.ascontiguousarray(numbers[at[:, None] + np.arange(width)].astype(">u4")).view(f"S{4 * width}").ravel()


@dataclass
class BenchmarkBlock:
    """The words of some benchmark items end to end, and their search suffixes in sorted order."""

    vocabulary: dict[bytes, int]
    #: Word numbers, with a 0 after each item; where each item begins; the items' names.
    numbers: np.ndarray
    starts: np.ndarray
    names: list[str | None]
    #: Length in words -> (sorted distinct first words of suffixes, start of each one's places, places end to end).
    suffixes: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    #: Length of the first words looked up -> slots of those that occur.
    runs: dict[int, np.ndarray]

    @staticmethod
    def of(items: list[tuple[str | None, str]], window: int) -> BenchmarkBlock:
        """Items shorter than a window are searched as a whole; items without words match nothing."""
        vocabulary: dict[bytes, int] = {}
        texts = [[vocabulary.setdefault(w, len(vocabulary) + 1) for w in words_of(text)] for _, text in items]
        sizes = np.array([len(words) for words in texts], np.int64)
        starts = np.cumsum(sizes + 1) - sizes - 1
        numbers = np.zeros(sizes.sum() + len(sizes) + WIDEST, np.int32)
        for start, words in zip(starts, texts):
            numbers[start : start + len(words)] = words
        suffixes, runs = {}, {}
        widths = np.minimum(sizes, window)
        for width in np.unique(widths[widths > 0]).tolist():
            own = widths == width
            count = sizes[own] - width + 1
            at = np.repeat(starts[own] - np.cumsum(count) + count, count) + np.arange(count.sum())
            keys = _keys(numbers, at, width)
            order = np.argsort(keys, kind="stable")
            distinct, first = np.unique(keys[order], return_index=True)
            suffixes[width] = distinct, np.append(first, len(at)), at[order]
            runs.setdefault(min(width, 3), []).append(_slot([numbers[at + i] for i in range(min(width, 3))]))
        return BenchmarkBlock(vocabulary, numbers, starts, [name for name, _ in items], suffixes, {k: np.unique(np.concatenate(v)) for k, v in runs.items()})


def _matches(block: BenchmarkBlock, numbers: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """(positions, index of the suffix found there, length) of all occurrences, by length.

    ``numbers`` ends with padding, and 0 stands for words that no item has.
    """
    size = len(numbers) - WIDEST
    candidates = {}
    for first, slots in block.runs.items():
        table = np.zeros(1 << RUN_TABLE_LOG2, bool)
        table[slots] = True
        candidates[first] = np.flatnonzero(table[_slot([numbers[i : size + i] for i in range(first)])] & (numbers[:size] > 0))
    for width, (wanted, _, _) in block.suffixes.items():
        at = candidates[min(width, 3)]
        keys = _keys(numbers, at, width)
        order = np.argsort(keys, kind="stable")  # the suffix array
        keys = keys[order]
        low, high = np.searchsorted(keys, wanted, "left"), np.searchsorted(keys, wanted, "right")
        hits = high - low
        which = np.repeat(np.arange(len(wanted)), hits)
        inside = np.arange(hits.sum()) - np.repeat(np.cumsum(hits) - hits, hits) + np.repeat(low, hits)
        yield at[order[inside]], which, width


def _longest(block: BenchmarkBlock, numbers: np.ndarray, at: np.ndarray, which: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Matches that cannot be longer on either side, as rows of position, place in the block and length.

    A suffix found at a position is paired with all its places in the items, a
    bounded number of pairs at a time; a pair preceded by equal words belongs
    to a match that began earlier.
    """
    _, first, places = block.suffixes[width]
    counts = first[which + 1] - first[which]
    ends = np.cumsum(counts)
    for low in range(0, int(ends[-1]) if len(ends) else 0, PAIRS):
        pair = np.arange(low, min(low + PAIRS, int(ends[-1])))
        hit = np.searchsorted(ends, pair, "right")
        here, there = at[hit], places[first[which[hit]] + pair - ends[hit] + counts[hit]]
        before = numbers[here - 1] * (here > 0)
        begins = (before == 0) | (there == 0) | (before != block.numbers[there - 1])
        here, there = here[begins], there[begins]
        length = np.full(len(here), width)
        open_ends = np.arange(len(here))
        while len(open_ends):
            word = numbers[here[open_ends] + length[open_ends]]
            open_ends = open_ends[(word > 0) & (word == block.numbers[there[open_ends] + length[open_ends]])]
            length[open_ends] += 1
        yield np.stack([here, there, length], axis=1)


def _search(blocks: list[BenchmarkBlock], texts: list[str]) -> Iterator[tuple[int, list[dict], list[str], list[dict]]]:
    """(words, covered stretches, items, longest matches) of each text."""
    split = [words_of(text) for text in texts]
    gaps = 1 + np.fromiter(map(len, split), np.int64, len(split))  # a 0 after each text keeps matches inside it
    starts = np.cumsum(gaps) - gaps
    change = np.zeros(gaps.sum() + WIDEST + 1, np.int64)
    items: dict[int, set[str]] = {}
    matches: dict[int, list[dict]] = {}
    for block in blocks:
        number = block.vocabulary.get
        numbers = np.zeros(gaps.sum() + WIDEST, np.int64)
        for start, words in zip(starts, split):
            numbers[start : start + len(words)] = np.fromiter(map(number, words, repeat(0)), np.int64, len(words))
        for at, which, width in _matches(block, numbers):
            np.add.at(change, at, 1)
            np.add.at(change, at + width, -1)
            for found in _longest(block, numbers, at, which, width):
                docs = np.searchsorted(starts, found[:, 0], "right") - 1
                held = np.searchsorted(block.starts, found[:, 1], "right") - 1
                for doc, item, (here, there, length) in zip(docs.tolist(), held.tolist(), found.tolist()):
                    name, start = block.names[item], here - int(starts[doc])
                    if name is not None:
                        items.setdefault(doc, set()).add(name)
                    match = {"start": start, "end": start + length, "item": name, "place": there - int(block.starts[item])}
                    matches.setdefault(doc, []).append(match)
    covered = np.diff(np.r_[0, (np.cumsum(change)[:-1] > 0).astype(np.int8)])
    begins, ends = np.flatnonzero(covered == 1), np.flatnonzero(covered == -1)
    cuts = np.searchsorted(begins, np.r_[starts, len(covered)])
    for doc, (start, words) in enumerate(zip(starts.tolist(), split)):
        span = slice(cuts[doc], cuts[doc + 1])
        stretches = [{"start": a, "end": b} for a, b in zip((begins[span] - start).tolist(), (ends[span] - start).tolist())]
        yield len(words), stretches, sorted(items.get(doc, ())), matches.get(doc, [])


STRETCH = "struct<start: bigint, end: bigint>"
MATCH = "struct<start: bigint, end: bigint, item: string, place: bigint>"
FOUND = f"n_words bigint, passages array<{STRETCH}>, items array<string>, matches array<{MATCH}>"
FOUND_TYPES = [
    pa.int64(),
    pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])),
    pa.list_(pa.string()),
    pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("item", pa.string()), ("place", pa.int64())])),
]


def _passes(benchmark: DataFrame, window: int) -> Iterator[list[bytes]]:
    """The benchmark's blocks, indexed in tasks, as many at a time as one pass searches; one pass without blocks if it is empty."""
    if window > WIDEST:
        raise ValueError(f"a window has at most {WIDEST} words")
    items = benchmark.select(F.col("item_id").cast("string").alias("name"), "text").where(F.col("text").isNotNull())
    count = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES)
    if not count:
        yield []
        return

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in zip(batch.column("name").to_pylist(), batch.column("text").to_pylist())]
        if rows:
            block = pickle.dumps(BenchmarkBlock.of(rows, window))
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.binary())], names=["block"])

    placed = items.repartitionById(count, F.pmod(F.xxhash64("name", "text"), F.lit(count)).cast("int"))
    blocks = stored(placed.mapInArrow(index, "block binary"), "benchmark").toLocalIterator()
    while group := [bytes(row["block"]) for _, row in zip(range(PASS_BLOCKS), blocks)]:
        yield group


def _searched(docs: DataFrame, kept: str, blocks: list[bytes]) -> DataFrame:
    """Column ``kept`` of ``docs`` with what the search for some blocks finds in their column ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(blocks)
    schema = StructType([docs.schema[kept]] + StructType.fromDDL(FOUND).fields)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = [pickle.loads(block) for block in shared.value]
        for batch in batches:
            found = [row for texts in text_slices(batch.column("text")) for row in _search(blocks, texts)]
            columns = [pa.array([row[i] for row in found], kind) for i, kind in enumerate(FOUND_TYPES)]
            yield pa.RecordBatch.from_arrays([batch.column(kept), *columns], names=schema.names)

    return docs.select(kept, "text").mapInArrow(search, schema)


def passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, n_words, passages, items and matches of every document.

    Matches are the longest runs of words, of a window at least, that stand
    verbatim in the document and in an item: start and end (exclusive) in the
    document, the item's id as text and the match's place in it, all counted in
    words.  Passages are the stretches that matches cover, and items the ids of
    all matches, sorted as strings.  A benchmark text shorter than a window is
    searched whole.  NULL and empty texts have no words, texts of any length
    are searched whole, and a benchmark row without an id has matches without
    one.  Every document row keeps its own result row; no document, no row.
    """
    rows, parts = docs.select(F.struct("doc_id", F.monotonically_increasing_id().alias("row")).alias("key"), "text"), []
    for blocks in _passes(benchmark, window):
        if len(parts) == 1:  # the numbers of the rows have to stay the same from here
            rows = stored(rows, "searched")
            parts = [_searched(rows, "key", first)]
        parts.append(_searched(rows, "key", blocks))
        first = blocks
    if len(parts) == 1:
        return parts[0].select("key.doc_id", "n_words", "passages", "items", "matches")
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part)
    merged = every.groupBy("key").agg(
        F.first("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("passages"))).alias("passages"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.flatten(F.collect_list("matches")).alias("matches"),
    )
    joined = F.aggregate("passages", F.slice("passages", 1, 0), _joined)
    return merged.select("key.doc_id", "n_words", joined.alias("passages"), "items", "matches")


def _joined(runs, run):
    """Runs in order of their start, with one more that may touch or overlap the last."""
    last = F.element_at(runs, -1)
    wider = F.struct(last["start"].alias("start"), F.greatest(last["end"], run["end"]).alias("end"))
    touches = F.when(F.size(runs) > 0, last["end"] >= run["start"]).otherwise(False)
    return F.when(touches, F.concat(F.slice(runs, 1, F.size(runs) - 1), F.array(wider))).otherwise(F.concat(runs, F.array(run)))


def uncontaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents, all columns whatever their names, without those that hold a benchmark window.

    What one pass leaves is stored before the next.  Documents without words,
    and all documents if the benchmark has none, stay; repeated rows stay or go
    together.
    """
    rows = docs.select(F.struct(*docs.columns).alias("doc"), "text")
    for number, blocks in enumerate(_passes(benchmark, window)):
        rows = stored(rows, "uncontaminated") if number else rows
        rows = _searched(rows, "doc", blocks).where(F.size("passages") == 0).select("doc", F.col("doc.text").alias("text"))
    return rows.select("doc.*")
