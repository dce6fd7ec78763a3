"""Token counts of whole texts under a byte-pair vocabulary, by merging batches of words as arrays.

Words repeat, so each batch's new words are counted together: their symbols lie
end to end in one ragged array, and every round applies to each word the
lowest-ranked pair it holds, until no pair merges.  What survives are the
tokens.  The result equals the tokenizers library's for a vocabulary file with
byte-level symbols.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from .batches import text_slices

NEVER = np.iinfo(np.int32).max
CACHED_WORDS = 800_000
#: Unicode white space; the control characters 1C to 1F are symbols to a vocabulary.
BLANK = " \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


#: Letters up to here never change class, case or composition between Unicode versions.
LATIN = re.compile("[\0-\u024f]*")


def byte_symbols() -> np.ndarray:
    """Code point that stands for each byte: printable Latin-1 for itself, the others from 256 upwards in order."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    out = np.zeros(256, np.uint32)
    out[shown] = shown
    hidden = np.setdiff1d(np.arange(256), shown)
    out[hidden] = 256 + np.arange(len(hidden))
    return out


class PairMerger:
    """Counts what is left of each word after all merges, for many words at once."""

    def __init__(self, model: dict):
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        merges = [m if isinstance(m, list) else m.split(" ", 1) for m in model["merges"]]
        self.inner, self.last = (np.full(512, -1, np.int64) for _ in range(2))
        for code in range(512):
            self.inner[code] = vocab.get(chr(code), -1)
            self.last[code] = vocab.get(chr(code) + suffix, -1)
        left, right = (np.array([vocab[m[i]] for m in merges], np.int64) for i in (0, 1))
        self.made = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.size = len(vocab)
        keys = left * self.size + right
        self.rank = np.argsort(keys, kind="stable").astype(np.int32)
        self.keys = keys[self.rank]
        # All equal pairs of a word may merge at once if what they make only takes part in later merges.
        first = np.full(self.size, NEVER, np.int64)
        np.minimum.at(first, left, np.arange(len(merges)))
        np.minimum.at(first, right, np.arange(len(merges)))
        self.together = bool(np.all(first[self.made] > np.arange(len(merges))))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.rank[at], NEVER)

    def count(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Tokens of each word; words lie end to end as byte-level symbols and none is empty."""
        ends = np.cumsum(lengths) - 1
        symbols = self.inner[codes]
        symbols[ends] = self.last[codes[ends]]
        owner = np.repeat(np.arange(len(lengths)), lengths)
        known = symbols >= 0  # a symbol that the vocabulary lacks gives no token
        symbols, owner = symbols[known], owner[known]
        left = np.zeros(len(lengths), np.int64)
        rank = self._pair_ranks(symbols, owner)
        while len(symbols):
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[starts, len(owner)])
            lowest = np.minimum.reduceat(rank, starts)
            done = lowest == NEVER
            left[owner[starts[done]]] = sizes[done]
            going = np.repeat(~done, sizes)
            chosen = (rank == np.repeat(lowest, sizes)) & going
            chosen = self._apart(chosen, owner)
            at = np.flatnonzero(chosen)
            symbols[at] = self.made[rank[at]]
            going[at + 1] = False
            moved = np.zeros(len(symbols), bool)
            moved[at] = True
            symbols, owner, rank, moved = symbols[going], owner[going], rank[going], moved[going]
            moved[:-1] |= moved[1:]  # the pair before a new symbol changes too
            at = np.flatnonzero(moved)
            rank[at] = self._pair_ranks(symbols, owner, at)
        return left

    def _pair_ranks(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray | None = None) -> np.ndarray:
        """Rank of the pair that begins at each position; NEVER at the end of a word."""
        at = np.arange(len(symbols)) if at is None else at
        after = np.minimum(at + 1, max(len(symbols) - 1, 0))
        paired = (after > at) & (owner[after] == owner[at])
        return np.where(paired, self.ranks(symbols[at], symbols[after]), NEVER)

    def _apart(self, chosen: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Of chosen pairs that overlap ("aaa"), every second from the left; only the first of a word if order matters."""
        at = np.flatnonzero(chosen)
        if self.together:
            new_run = np.r_[True, np.diff(at) > 1][: len(at)]
            run_start = at[np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))] if len(at) else at
            keep = (at - run_start) % 2 == 0
        else:
            keep = np.r_[True, owner[at[1:]] != owner[at[:-1]]][: len(at)]
        out = np.zeros(len(chosen), bool)
        out[at[keep]] = True
        return out


class TokenCounter:
    """Counts tokens of texts; remembers the words it has met, up to a bound."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        content = json.loads(definition)
        self.library = Tokenizer.from_str(definition)
        self.merger = PairMerger(content["model"])
        special = [re.escape(t["content"]) for t in content["added_tokens"]]
        self.special = re.compile("|".join(special) or r"(?!)")
        self.chunks = re.compile(f"[^{BLANK}]+").findall
        self.words = regex.compile(content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.symbols = byte_symbols()
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        words = [self.chunks(text) for text in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = set().union(*words).difference(self.known)
        if new:
            self._learn(list(new))
        known = self.known.__getitem__
        return [sum(map(known, w)) for w in words]

    def _learn(self, chunks: list[str]) -> None:
        """Count new chunks; a chunk is cut at the vocabulary's special strings, which are one token each."""
        totals = np.zeros(len(chunks), np.int64)
        marked = [i for i, chunk in enumerate(chunks) if "<" in chunk and self.special.search(chunk)]
        plain = chunks
        owner = np.arange(len(chunks))
        if marked:
            for i in marked:
                totals[i] = len(self.special.findall(chunks[i]))
            pieces = [(i, p) for i in marked for p in self.special.split(chunks[i]) if p]
            rest = np.setdiff1d(owner, marked)
            plain = [chunks[i] for i in rest] + [p for _, p in pieces]
            owner = np.r_[rest, np.array([i for i, _ in pieces], np.int64)].astype(np.int64)
        latin = np.fromiter((LATIN.fullmatch(p) is not None for p in plain), bool, len(plain))
        for group, split in ((np.flatnonzero(latin), self._split_latin), (np.flatnonzero(~latin), self._split_any)):
            if len(group):
                words, where = split([plain[i] for i in group])
                unique: dict = {}
                which = np.fromiter((unique.setdefault(w, len(unique)) for w in words), np.int64, len(words))
                counts = self._merge(list(unique)) if unique else np.zeros(0, np.int64)
                np.add.at(totals, owner[group[where]], counts[which])
        self.known.update(zip(chunks, totals.tolist()))

    def _merge(self, words: list) -> np.ndarray:
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        if isinstance(words[0], bytes):
            return self.merger.count(self.symbols[np.frombuffer(b"".join(words), np.uint8)], lengths)
        return self.merger.count(np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), lengths)

    def _split_latin(self, chunks: list[str]) -> tuple[list[bytes], np.ndarray]:
        """Words of Latin chunks as bytes, and the chunk each is from."""
        split = [[w.encode() for w in self.words(c)] for c in map(str.lower, chunks)]
        return [w for ws in split for w in ws], np.repeat(np.arange(len(chunks)), [len(ws) for ws in split])

    def _split_any(self, chunks: list[str]) -> tuple[list[str], np.ndarray]:
        """The same by the library itself, whose words are byte-level symbols."""
        text = self.library.normalizer.normalize_str(" ".join(chunks))
        ends = np.cumsum(np.fromiter(map(len, text.split(" ")), np.int64) + 1)
        cut = self.library.pre_tokenizer.pre_tokenize_str(text)
        starts = np.fromiter((span[0] for _, span in cut), np.int64, len(cut))
        return [w for w, _ in cut], np.searchsorted(ends, starts, "right")


@lru_cache(maxsize=2)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def token_count(text: str, definition) -> Column:
    """Column of the tokens in column ``text``; ``definition`` is a broadcast vocabulary file."""

    @F.arrow_udf(LongType())
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(definition.value)
        for column in columns:
            yield pa.array([n for texts in text_slices(column) for n in counter.count(texts)], pa.int64())

    return count(F.col(text))


def token_counts(docs: DataFrame, vocabulary: str, limit: int = 2048) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens) of every document.

    Tokens are those of the tokenizers library for the file ``vocabulary``,
    without added start or end tokens.  NULL text counts as empty (0 and 0);
    NULL or repeated ids and repeated rows each keep their own result row, and
    other columns are not read.  The vocabulary is read once by the caller's
    process and broadcast; its size does not depend on the data.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count("text", definition).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
