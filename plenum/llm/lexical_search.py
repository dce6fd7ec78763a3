"""The best documents for each search item, by a ranking of shared terms weighted by their rarity.

Only terms of the items can score, so a document is reduced to its counts of
those terms and a length class; documents that agree in both always score alike.
Such a class is found by the hash of its counts, verified by comparing them, and
scored once, however many documents it has; the ids that can appear in a result
stay with it.  Items are scored in blocks against all classes, inside tasks, and
a task keeps only classes that can still be among the best.  The best of all
tasks are then expanded to their documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat
from math import floor, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .batches import text_slices
from .storage import stored
from .words import words_of

TOP = 50
#: Text of the items that are searched in one pass over the documents, in bytes.
BLOCK_BYTES = 16 << 20
#: Items scored at a time.
ITEM_BLOCK = 256
#: Term counts held for them.  So many products of a weight (below 2^16) and a share (below 2^20) add up exactly in doubles.
COUNT_BLOCK = 1 << 15
#: What a document's length counts: this much for every document, and this much more at average length.
LENGTH_BASE, LENGTH_PART = 50, 50
SCALE = 1_000_000_000
#: Stands for a NULL doc_id where ids are compared, so that NULL comes last.
LAST_ID = (1 << 63) - 1


@dataclass
class SearchItems:
    """Some items by number: their ids, a number for each of their terms, and the items that have each term, end to end."""

    ids: pa.Array
    numbers: dict[bytes, int]
    starts: np.ndarray
    holders: np.ndarray

    @staticmethod
    def of(pairs: pa.Table) -> SearchItems:
        """``pairs``: item_id and term, each pair once."""
        items = pairs["item_id"].combine_chunks().dictionary_encode("encode")
        terms = pairs["term"].combine_chunks().dictionary_encode()
        item, term = items.indices.to_numpy(), terms.indices.to_numpy()
        starts = np.searchsorted(np.sort(term), np.arange(len(terms.dictionary) + 1))
        numbers = {t: i for i, t in enumerate(terms.dictionary.to_pylist())}
        return SearchItems(items.dictionary, numbers, starts, item[np.argsort(term, kind="stable")])

    def table(self, terms: np.ndarray, first: int, weights: np.ndarray) -> np.ndarray:
        """A row for each of ``terms`` with its weight in the columns of those items, counted from ``first``, that have it."""
        sizes = self.starts[terms + 1] - self.starts[terms]
        row = np.repeat(np.arange(len(terms)), sizes)
        item = self.holders[np.arange(sizes.sum()) + np.repeat(self.starts[terms] - np.cumsum(sizes) + sizes, sizes)] - first
        inside = (item >= 0) & (item < ITEM_BLOCK)
        table = np.zeros((len(terms), min(ITEM_BLOCK, len(self.ids) - first)))
        table[row[inside], item[inside]] = weights[terms[row[inside]]]
        return table


def _item_terms(items: DataFrame) -> DataFrame:
    """item_id and term of every item, each pair once; rows with one id are one item."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [sorted(set(words_of(text or ""))) for text in batch.column("text").to_pylist()]
            row = np.repeat(np.arange(len(found)), [len(terms) for terms in found])
            terms = pa.array([term for own in found for term in own], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(row, pa.int64())), terms], names=["item_id", "term"])

    kind = items.schema["item_id"].dataType.simpleString()
    return items.select("item_id", "text").mapInArrow(split, f"item_id {kind}, term binary").distinct()


def _term_counts(docs: DataFrame, items: SearchItems) -> DataFrame:
    """doc_id, n (all terms) and ``counts`` of every document: pairs of an item term's number and its count, of 32 bits each."""
    shared = docs.sparkSession.sparkContext.broadcast(items.numbers)

    def counted(texts: list[str]) -> tuple[list[int], list[bytes]]:
        number, none = shared.value.get, len(shared.value)
        split = [words_of(text) for text in texts]
        lengths = [len(words) for words in split]
        found = np.fromiter((n for words in split for n in map(number, words, repeat(none))), np.int64, sum(lengths))
        keys, times = np.unique(np.repeat(np.arange(len(split)), lengths) * (none + 1) + found, return_counts=True)
        known = keys % (none + 1) < none
        keys, times = keys[known], times[known]
        pairs = np.stack([keys % (none + 1), times], 1).astype("<u4").tobytes()
        cuts = 8 * np.searchsorted(keys, np.arange(len(split) + 1) * (none + 1))
        return lengths, [pairs[a:b] for a, b in zip(cuts, cuts[1:])]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [counted(texts) for texts in text_slices(batch.column("text"))]
            lengths, counts = ([value for part in parts for value in part[i]] for i in (0, 1))
            columns = [batch.column("doc_id"), pa.array(lengths, pa.int64()), pa.array(counts, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id bigint, n bigint, counts binary")


def _frequencies(counted: DataFrame, terms: int) -> np.ndarray:
    """In how many documents each of the items' terms occurs; a task sends one row for each term it met."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, np.int64)
        for batch in batches:
            pairs = np.frombuffer(b"".join(batch.column("counts").to_pylist()), "<u4")
            total += np.bincount(pairs[::2], minlength=terms)
        met = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(met), pa.array(total[met])], names=["term", "df"])

    sums = counted.select("counts").mapInArrow(add, "term bigint, df bigint").groupBy("term").agg(F.sum("df").alias("df")).toArrow()
    out = np.zeros(terms, np.int64)
    out[sums["term"].to_numpy()] = sums["df"].to_numpy()
    return out


def _classes(counted: DataFrame, documents: int, words: int, top: int) -> DataFrame:
    """m, counts and ``members`` of every class: its ``top`` smallest doc_ids in ascending order, NULL last."""
    longer = F.expr(f"(cast({LENGTH_PART} * n AS decimal(20, 0)) * {documents}) DIV {words}")
    rows = counted.where(F.octet_length("counts") > 0).withColumn("m", LENGTH_BASE + longer)
    alike = ["key", "m", "counts"]
    place = F.row_number().over(Window.partitionBy(*alike).orderBy(F.col("doc_id").asc_nulls_last()))
    first = rows.withColumn("key", F.xxhash64("counts", "m")).withColumn("place", place).where(F.col("place") <= top)
    members = F.array_sort(F.collect_list(F.struct("place", F.coalesce("doc_id", F.lit(LAST_ID)).alias("id"))))["id"]
    return first.groupBy(*alike).agg(members.alias("members")).drop("key")


class _Best:
    """The classes that can be among the ``top`` of each item, of all that were offered."""

    def __init__(self, items: int, top: int):
        self.top, self.floor = top, np.ones(items, np.int64)
        self.rows = np.zeros((4, 0), np.int64)  # item, score, smallest doc_id, place of the class

    def offer(self, item: int, scores: np.ndarray, first_ids: np.ndarray, places: np.ndarray) -> None:
        """``scores``: a row for each class and a column for each item, counted from ``item``."""
        row, column = np.nonzero(scores >= self.floor[item : item + scores.shape[1]])
        new = np.stack([column + item, scores[row, column], first_ids[row], places[row]])
        rows = np.concatenate([self.rows, new], axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        rank = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        last = rows[:, rank == self.top - 1]
        self.floor[last[0]] = last[1]
        self.rows = rows[:, rank < self.top]


def _scores(pairs: np.ndarray, m: np.ndarray, sizes: np.ndarray, items: SearchItems, weights: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(first item, scores by class and item) for each block of items; ``pairs`` are the term counts of the classes, end to end."""
    worth = (SCALE * pairs[:, 1] // (1000 * pairs[:, 1] + 20 * np.repeat(m, sizes))).astype(np.float64)
    terms, place = np.unique(pairs[:, 0], return_inverse=True)
    ends = np.cumsum(sizes)
    for first in range(0, len(items.ids), ITEM_BLOCK):
        table = items.table(terms, first, weights)
        scores = np.zeros((len(sizes), table.shape[1]), np.int64)
        for row, (end, size) in enumerate(zip(ends.tolist(), sizes.tolist())):
            for start in range(end - size, end, COUNT_BLOCK):
                part = slice(start, min(end, start + COUNT_BLOCK))
                scores[row] += (worth[part] @ table[place[part]]).astype(np.int64)
        yield first, scores


def _scored(classes: DataFrame, items: SearchItems, weights: np.ndarray, top: int, id_type: str) -> DataFrame:
    """item_id, score and members of every class that is among the best of an item in its task."""
    shared = classes.sparkSession.sparkContext.broadcast((items, weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = shared.value
        best, seen = _Best(len(items.ids), top), 0
        held: dict[int, list[int]] = {}  # members of the classes in ``best`` by their place
        for batch in batches:
            members, m, counts = batch.column("members"), batch.column("m").to_numpy(), batch.column("counts").to_pylist()
            first_ids = pc.list_element(members, 0).to_numpy()
            sizes = np.array([len(c) // 8 for c in counts], np.int64)
            ends = np.cumsum(sizes)
            begin = 0
            while begin < len(counts):
                end = max(begin + 1, int(np.searchsorted(ends, ends[begin] - sizes[begin] + COUNT_BLOCK, "right")))
                pairs = np.frombuffer(b"".join(counts[begin:end]), "<u4").astype(np.int64).reshape(-1, 2)
                for item, scores in _scores(pairs, m[begin:end], sizes[begin:end], items, weights):
                    best.offer(item, scores, first_ids[begin:end], seen + np.arange(begin, end))
                begin = end
            places = np.unique(best.rows[3])
            new = places[places >= seen]
            held = {place: held[place] for place in places[places < seen].tolist()}
            held.update(zip(new.tolist(), members.take(pa.array(new - seen)).to_pylist()))
            seen += len(counts)
        for start in range(0, best.rows.shape[1], 10_000):
            item, score, _, place = best.rows[:, start : start + 10_000]
            found = pa.array([held[p] for p in place.tolist()], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([items.ids.take(pa.array(item)), pa.array(score), found], names=["item_id", "score", "members"])

    return classes.mapInArrow(score, f"item_id {id_type}, score bigint, members array<bigint>")


def _expanded(scored: DataFrame, top: int) -> DataFrame:
    """The best documents of each item from its best classes.

    A class can only be reached while the classes with higher scores have
    fewer than ``top`` documents, so few more than that are ever listed.
    """
    item = Window.partitionBy("item_id")
    place = F.row_number().over(item.orderBy(F.desc("score"), F.col("members")[0]))
    higher = F.sum(F.size("members")).over(item.orderBy(-F.col("score")).rangeBetween(Window.unboundedPreceding, -1))
    classes = scored.withColumn("place", place).where(F.col("place") <= top).withColumn("higher", F.coalesce(higher, F.lit(0)))
    rows = classes.where(F.col("higher") < top).select("item_id", "score", F.explode("members").alias("id"))
    ranked = rows.withColumn("rank", F.row_number().over(item.orderBy(F.desc("score"), "id"))).where(F.col("rank") <= top)
    return ranked.select("item_id", "rank", F.nullif("id", F.lit(LAST_ID)).alias("doc_id"), "score")


def _blocks(items: DataFrame) -> Iterator[SearchItems]:
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = -(-size // BLOCK_BYTES)
    pairs = stored(_item_terms(items), "terms") if count > 1 else _item_terms(items)
    for number in range(count):
        yield SearchItems.of(pairs.where(F.pmod(F.xxhash64("item_id"), F.lit(count)) == number).toArrow())


def best_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """item_id, rank (from 1), doc_id and score of the ``top`` best documents of each item; equal scores by ascending doc_id.

    A document scores the sum, over the item's distinct terms that it has, of
    the term's rarity times a share that grows with its count and shrinks with
    the document's length.  Documents that share no term with an item, and
    terms that nearly all documents have, score nothing and are not listed.
    NULL and empty texts have no terms; an item without terms has no rows.
    Rows with one item_id are one item.  Repeated documents are listed as often
    as they occur, and doc_ids, which must be whole numbers, may be NULL: those
    come last among equals.
    """
    id_type = items.schema["item_id"].dataType.simpleString()
    found = [docs.sparkSession.createDataFrame([], f"item_id {id_type}, rank int, doc_id bigint, score bigint")]
    for block in _blocks(items):
        counted = stored(_term_counts(docs, block), "term-counts")
        documents, words = counted.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
        if documents and len(block.numbers):
            df = _frequencies(counted, len(block.numbers))
            weights = np.array([floor(1000 * log((2 * documents + 2) / (2 * n + 1))) for n in df.tolist()], np.float64)
            found.append(_expanded(_scored(_classes(counted, documents, words, top), block, weights, top, id_type), top))
    return reduce(DataFrame.unionByName, found[1:] or found)
