"""Language identification by character models with interpolated Kneser-Ney smoothing.

Every language gets a model of how likely each character is after those before
it.  Counts of the longest character runs are gathered by Spark from labelled
documents; all shorter counts follow from them.  A few languages at a time share
one sorted array of hashes per run length with a column of log-probabilities
each, so scoring a text is one binary search per character and group.  A text belongs to the
language with the lowest cross-entropy per character; it is rejected if that is
far above what the language's own documents have.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .batches import text_slices

ORDER = 4
DISCOUNT = 0.75
#: Text of the labelled documents that are learned from, in bytes over all languages.  Every run of characters in it is kept.
LEARNED_BYTES = 8 << 20
#: Languages whose models share arrays; every run in them takes room for each.
GROUPED = 8
UNDETERMINED = "und"
#: Characters scored at a time; the score of a language trusts at most so many characters as independent.
SLICE_BYTES = 1 << 18
TRUSTED_CHARS = 50
#: A text is rejected beyond this many times the largest excess seen in the language's own documents.
REJECT_FACTOR = 1.5
#: Room for chance in short texts, in nats times the root of the characters; and the least excess that is allowed for.
SHORT_TEXT = 4.0
LEAST_EXCESS = 0.5
PREDICTION = "lang string, score double, entropy double, chars bigint, accepted boolean"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Each code point, or 0 (a word break) for those that are no letters."""
    points = np.arange(0x110000, dtype=np.uint32)
    return np.where([chr(c).isalpha() for c in range(0x110000)], points, 0).astype(np.uint64)


def symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased letters of the texts end to end, one 0 for each run of other characters, and each text's start.

    Every text begins with ``ORDER - 1`` zeros, so no run of characters spans two texts.
    """
    lead = "\n" * (ORDER - 1)
    lowered = [lead + "\t" + text.lower() for text in texts]
    lengths = np.fromiter(map(len, lowered), np.int64, len(texts))
    codes = _letters()[np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)]
    keep = (codes > 0) | np.r_[True, codes[:-1] > 0]
    starts = np.cumsum(lengths) - lengths
    for shift in range(ORDER - 1):
        keep[starts + shift] = True
    keep[starts + ORDER - 1] = False
    return codes[keep], np.cumsum(keep)[starts] - 1


def run_hashes(columns: list[np.ndarray]) -> np.ndarray:
    """One hash per run of characters, given as a column for each place in the run."""
    mixed = np.full(len(columns[0]), len(columns), np.uint64)
    for column in columns:
        mixed = (mixed ^ column) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def _grouped(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, the sum of the values and the number of rows of each."""
    unique, which, rows = np.unique(keys, return_inverse=True, return_counts=True)
    return unique, np.bincount(which, values, len(unique)), rows


class SortedHashes:
    """Sorted 64-bit hashes with a row of values each; their leading bits tell where to begin the search."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, self.values = np.append(keys, ~np.uint64(0)), values.astype(np.float32)
        bits = max(1, len(keys).bit_length() + 3)
        self.shift = np.uint64(64 - bits)
        leading = (keys >> self.shift).astype(np.int64)
        self.begin = np.searchsorted(leading, np.arange(1 << bits)).astype(np.int32)
        self.longest = int(np.bincount(leading).max()) if len(keys) else 0

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """Row of each wanted hash; the number of rows for one that is not there."""
        at = self.begin[(wanted >> self.shift).astype(np.int64)]
        for _ in range(self.longest):
            at += self.keys[at] < wanted
        return np.where(self.keys[at] == wanted, at, np.int32(len(self.values)))


@dataclass
class ModelGroup:
    """Per run length: sorted hashes with log-probabilities, and sorted histories with log-weights of the shorter run."""

    languages: list[str]
    unseen: float = 0.0
    runs: list[SortedHashes] = field(default_factory=list)
    histories: list[SortedHashes] = field(default_factory=list)

    @staticmethod
    def fit(counts: dict[str, dict[str, int]], unseen: float) -> ModelGroup:
        """``counts`` as for ``CharacterModels``; ``unseen`` is the log-probability of a character no language has."""
        languages = sorted(counts)
        models = ModelGroup(languages, unseen)
        levels = [{} for _ in range(ORDER)]  # run length - 1 -> language -> (runs as rows of characters, counts)
        for language in languages:
            text = "".join(counts[language]).replace(" ", "\0")
            rows = np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(-1, ORDER).astype(np.uint64)
            seen = np.fromiter(counts[language].values(), np.float64, len(rows))
            for length in range(ORDER, 0, -1):
                levels[length - 1][language] = rows, seen
                shorter = rows[:, 1:]  # counted once for each character that precedes it
                if length > 1:
                    _, first, times = np.unique(run_hashes(list(shorter.T)), return_index=True, return_counts=True)
                    rows, seen = shorter[first], times.astype(np.float64)
        below = None
        for length, level in enumerate(levels, 1):
            every = np.concatenate([rows for rows, _ in level.values()])
            keys, first = np.unique(run_hashes(list(every.T)), return_index=True)
            every = every[first]
            before = list(every[:, :-1].T) if length > 1 else [np.zeros(len(every), np.uint64)]
            history = run_hashes(before)
            history_keys = np.unique(history)
            place = np.searchsorted(history_keys, history)
            if below is None:
                lower = np.full((len(every), len(languages)), np.exp(models.unseen))
            else:
                lower = np.exp(below[1][np.searchsorted(below[0], run_hashes(list(every[:, 1:].T)))])
            chance = np.zeros((len(every), len(languages)))
            weight = np.ones((len(history_keys), len(languages)))
            for column, language in enumerate(languages):
                rows, seen = level[language]
                at = np.searchsorted(keys, run_hashes(list(rows.T)))
                own, total, kinds = _grouped(place[at], seen)
                weight[own, column] = DISCOUNT * kinds / total
                totals = np.ones(len(history_keys))
                totals[own] = total
                chance[at, column] = (seen - DISCOUNT) / totals[place[at]]
            chance += weight[place] * lower
            below = keys, np.log(chance)
            models.runs.append(SortedHashes(keys, below[1]))
            models.histories.append(SortedHashes(history_keys, np.log(weight)))
        return models

    def log_chances(self, columns: list[np.ndarray]) -> np.ndarray:
        """Log-probability, per language, of the last character of each run, where the run itself is unknown."""
        length = len(columns)
        before = columns[:-1] or [np.zeros(len(columns[0]), np.uint64)]
        none = np.zeros((1, len(self.languages)), np.float32)
        weights = np.concatenate([self.histories[length - 1].values, none])[self.histories[length - 1].find(run_hashes(before))]
        if length == 1:
            return weights + np.float32(self.unseen)
        at = self.runs[length - 2].find(run_hashes(columns[1:]))
        shorter = np.concatenate([self.runs[length - 2].values, none])[at]
        new = np.flatnonzero(at == len(self.runs[length - 2].values))
        if len(new):
            shorter[new] = self.log_chances([column[new] for column in columns[1:]])
        return weights + shorter

    def sums(self, columns: list[np.ndarray], bounds: np.ndarray) -> np.ndarray:
        """Log-probability of each text, between every second pair of ``bounds``, per language."""
        known = self.runs[-1]
        at = known.find(run_hashes(columns))
        new = np.flatnonzero(at == len(known.values))
        at[new] += np.arange(len(new), dtype=at.dtype)
        extra = self.log_chances([column[new] for column in columns]) if len(new) else known.values[:0]
        sums = np.empty((len(bounds) // 2, len(self.languages)))
        for language in range(len(self.languages)):
            chances = np.append(np.append(known.values[:, language], extra[:, language])[at], np.float32(0))
            sums[:, language] = np.add.reduceat(chances, bounds, dtype=np.float64)[::2]
        return sums


@dataclass
class CharacterModels:
    """The models of all languages, in groups, and how far from its usual cross-entropy each accepts a text."""

    languages: list[str]
    groups: list[ModelGroup] = field(default_factory=list)
    limits: np.ndarray | None = None

    @staticmethod
    def fit(counts: dict[str, dict[str, int]]) -> CharacterModels:
        """``counts``: language -> run of ``ORDER`` characters (blank for a break) -> occurrences."""
        languages = sorted(counts)
        unseen = -np.log(len({run[-1] for runs in counts.values() for run in runs}) + 1)
        groups = [languages[i : i + GROUPED] for i in range(0, len(languages), GROUPED)]
        return CharacterModels(languages, [ModelGroup.fit({name: counts[name] for name in group}, unseen) for group in groups])

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Cross-entropy per character for each text and language, and the texts' letters and breaks."""
        codes, starts = symbols(texts)
        size = len(codes) - ORDER + 1
        columns = [codes[i : size + i] for i in range(ORDER)]
        # Runs that begin in the last places of a text end in the next one and do not count.
        counts = np.r_[starts[1:], len(codes)] - starts - (ORDER - 1)
        bounds = np.stack([starts, starts + counts], 1).ravel()
        sums = np.concatenate([group.sums(columns, bounds) for group in self.groups], axis=1)
        return -np.where(counts[:, None] > 0, sums, 0) / np.maximum(counts, 1)[:, None], counts

    def predict(self, texts: list[str]) -> list[tuple[str, float, float, int, bool]]:
        """(language, score, entropy, characters, accepted) of each text; the score is the language's posterior."""
        if not self.languages:
            return [(UNDETERMINED, 0.0, 0.0, 0, False)] * len(texts)
        entropies, counts = self.entropies(texts)
        best = entropies.argmin(axis=1)
        lowest = entropies[np.arange(len(texts)), best]
        odds = np.exp((lowest[:, None] - entropies) * np.minimum(counts, TRUSTED_CHARS)[:, None]).sum(axis=1)
        accepted = np.ones(len(texts), bool)
        if self.limits is not None:
            usual, excess = self.limits.T
            room = REJECT_FACTOR * excess + SHORT_TEXT / np.sqrt(np.maximum(counts, 1))[:, None]
            accepted = (entropies <= usual + room).any(axis=1)
        out = []
        for i, text in enumerate(texts):
            if counts[i] < 2 and not any(map(str.isalpha, text)):
                out.append((UNDETERMINED, 0.0, 0.0, 0, False))
            else:
                out.append((self.languages[best[i]], float(1 / odds[i]), float(lowest[i]), int(counts[i]), bool(accepted[i])))
        return out


def _run_counts(texts: list[str]) -> tuple[list[str], np.ndarray]:
    """Distinct runs of ``ORDER`` characters in the texts, as strings with blanks for breaks, and their counts."""
    codes, starts = symbols(texts)
    inside = np.ones(len(codes), bool)
    for back in range(1, ORDER):
        inside[np.r_[starts[1:], len(codes)] - back] = False
    at = np.flatnonzero(inside)
    _, first, counts = np.unique(run_hashes([codes[at + i] for i in range(ORDER)]), return_index=True, return_counts=True)
    rows = codes[at[first][:, None] + np.arange(ORDER)].astype(np.uint32)
    text = np.where(rows == 0, 32, rows).astype("<u4").tobytes().decode("utf-32-le", "replace")
    return [text[i : i + ORDER] for i in range(0, len(text), ORDER)], counts


def _shares(sizes: list[int], total: int) -> float:
    """The most that each language may give so that all together give at most ``total``; small ones give all they have."""
    left = total
    for rank, size in enumerate(sorted(sizes)):
        if size * (len(sizes) - rank) > left:
            return left / (len(sizes) - rank)
        left -= size
    return float("inf")


def _sampled(labelled: DataFrame) -> DataFrame | None:
    """Documents of every language, about ``LEARNED_BYTES`` in all, chosen by a hash; None without any."""
    draw = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) / (1 << 30)
    sizes = labelled.groupBy("lang").agg(F.sum(F.octet_length("text") + 1).alias("size"), F.min(draw).alias("first")).collect()
    if not sizes:
        return None
    share = _shares([row["size"] for row in sizes], LEARNED_BYTES)
    # A language gives its first document at least, however long its documents are.
    limits = F.create_map(*(F.lit(v) for row in sizes for v in (row["lang"], max(row["first"], min(1.0, share / row["size"])))))
    return labelled.where(draw <= F.try_element_at(limits, F.col("lang")))


def learn(labelled: DataFrame) -> CharacterModels:
    """Models of the languages in ``labelled`` (doc_id, text, lang), from about ``LEARNED_BYTES`` of their documents.

    Rows without text or language teach nothing.  The languages share the
    sample equally, but for those with less text.  Only the distinct character
    runs of the sample reach the caller's process.
    """
    labelled = labelled.select("doc_id", "text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    sample = _sampled(labelled)
    if sample is None:
        return CharacterModels([])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column("lang").to_pylist(), object)
            for name in sorted(set(names)):
                own = batch.column("text").take(pa.array(np.flatnonzero(names == name)))
                for texts in text_slices(own, SLICE_BYTES):
                    runs, counts = _run_counts(texts)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(runs), pa.string()), pa.array(runs, pa.string()), pa.array(counts, pa.int64())], names=["lang", "run", "n"]
                    )

    totals = sample.mapInArrow(count, "lang string, run string, n bigint").groupBy("lang", "run").agg(F.sum("n").alias("n"))
    counts: dict[str, dict[str, int]] = {}
    for row in totals.toLocalIterator():
        counts.setdefault(row["lang"], {})[row["run"]] = row["n"]
    models = CharacterModels.fit(counts)
    return _calibrated(models, sample)


def _calibrated(models: CharacterModels, sample: DataFrame) -> CharacterModels:
    """Set how far above its usual cross-entropy each language's own documents reach.

    A language that none of its own documents is taken for accepts no text by itself.
    """
    scored = sample.select("lang", predicted("text", models).alias("p")).where("p.lang = lang AND p.chars > 0").select("lang", "p.entropy", "p.chars")
    usual = scored.groupBy("lang").agg(F.median("entropy").alias("usual"))
    excess = F.col("entropy") - F.col("usual") - SHORT_TEXT / F.sqrt("chars")
    limits = scored.join(F.broadcast(usual), "lang").groupBy("lang").agg(F.first("usual").alias("usual"), F.max(excess).alias("excess"))
    found = {row["lang"]: (row["usual"], max(row["excess"], LEAST_EXCESS)) for row in limits.collect()}
    models.limits = np.array([found.get(name, (-np.inf, 0.0)) for name in models.languages]).reshape(-1, 2)
    return models


def predicted(text: str, models: CharacterModels) -> Column:
    """Struct column of the prediction for column ``text``: lang, score (0 to 1), entropy, chars, accepted."""
    from pyspark.sql import SparkSession
    from pyspark.sql.types import StructType

    shared = SparkSession.getActiveSession().sparkContext.broadcast(models)

    @F.arrow_udf(StructType.fromDDL(PREDICTION))
    def predict(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        types = [pa.string(), pa.float64(), pa.float64(), pa.int64(), pa.bool_()]
        names = ["lang", "score", "entropy", "chars", "accepted"]
        for column in columns:
            rows = [row for texts in text_slices(column, SLICE_BYTES) for row in shared.value.predict(texts)]
            yield pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    return predict(F.col(text))


def held_out() -> Column:
    """True for the third of documents, by a checksum of their id, that models never learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def languages(docs: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred, score and accepted of every document.

    Models are learned from the documents that are not held out and have a
    language.  Texts without a letter, and NULL, are "und" with score 0.
    """
    models = learn(docs.where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), predicted("text", models).alias("p"))
    return scored.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.accepted")


def recognised(docs: DataFrame) -> DataFrame:
    """The documents, all columns, without those whose language the models reject.

    NULL texts and texts without a letter are in no language and go.  Repeated
    rows stay or go together.  Without labelled documents none is recognised.
    """
    models = learn(docs.where(~held_out()))
    return docs.where(predicted("text", models)["accepted"])
