"""Token ids of a corpus in bit-packed files, written and read by tasks.

A file holds the ids of consecutive documents in blocks.  Every id takes the
fewest bits that the vocabulary needs, most significant bit first, and each
block starts at a whole byte.  The index at the end gives the blocks' offsets
and each document's id and first token, so any range of tokens can be read by
unpacking the blocks that hold it.

Layout: blocks | block offsets | document ids | 1 for each NULL id | first
tokens | header as JSON | length of the header (4 bytes) | ``MAGIC``; the
arrays are little-endian 64-bit integers, the NULL marks bytes.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .batches import text_slices
from .key_order import in_key_order
from .storage import file_system, fresh_folder, publish

MAGIC = b"PACKIDS1"
BLOCK_IDS = 1 << 16
#: A new file begins once one holds this many ids.
FILE_IDS = 1 << 27
CACHED_PIECES = 1_200_000
PIECES_AT_ONCE = 32


def pack(ids: np.ndarray, bits: int) -> bytes:
    """The ids' lowest ``bits`` bits end to end, padded to a whole byte."""
    rows = ids.astype(">u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return rows[:, 4 - bits // 8 :].tobytes()
    return np.packbits(np.unpackbits(rows, axis=1)[:, 32 - bits :]).tobytes()


def unpack(packed: bytes, count: int, bits: int) -> np.ndarray:
    rows = np.zeros((count, 4), np.uint8)
    data = np.frombuffer(packed, np.uint8)
    if bits % 8 == 0:
        rows[:, 4 - bits // 8 :] = data[: count * bits // 8].reshape(count, -1)
    else:
        wide = np.zeros((count, 32), np.uint8)
        wide[:, 32 - bits :] = np.unpackbits(data, count=count * bits).reshape(count, bits)
        rows = np.packbits(wide, axis=1)
    return rows.view(">u4").ravel().astype(np.uint32)


class TokenFileWriter:
    def __init__(self, stream, bits: int):
        self.stream, self.bits = stream, bits
        self.pending: list[np.ndarray] = []
        self.waiting = self.total = self.written = 0
        self.offsets: list[int] = []
        self.doc_ids: list[int | None] = []
        self.starts: list[int] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.doc_ids.append(doc_id)
        self.starts.append(self.total)
        self.pending.append(ids)
        self.total += len(ids)
        self.waiting += len(ids)
        if self.waiting >= BLOCK_IDS:
            self._write(np.concatenate(self.pending), whole=True)

    def _write(self, ids: np.ndarray, whole: bool) -> None:
        end = len(ids) // BLOCK_IDS * BLOCK_IDS if whole else len(ids)
        for at in range(0, end, BLOCK_IDS):
            block = pack(ids[at : min(at + BLOCK_IDS, end)], self.bits)
            self.offsets.append(self.written)
            self.stream.write(block)
            self.written += len(block)
        self.pending, self.waiting = [ids[end:]], len(ids) - end

    def close(self) -> None:
        if self.waiting:
            self._write(np.concatenate(self.pending), whole=False)
        header = {"bits": self.bits, "block_ids": BLOCK_IDS, "blocks": len(self.offsets), "docs": len(self.doc_ids), "ids": self.total}
        text = json.dumps(header).encode()
        unnamed = np.array([d is None for d in self.doc_ids], np.uint8)
        self.stream.write(np.array(self.offsets, "<i8").tobytes())
        self.stream.write(np.array([d or 0 for d in self.doc_ids], "<i8").tobytes() + unnamed.tobytes())
        self.stream.write(np.array(self.starts, "<i8").tobytes())
        self.stream.write(text + len(text).to_bytes(4, "little") + MAGIC)
        self.stream.close()


class TokenFile:
    """Random access to one file: ``read(first, count)`` unpacks only the blocks that hold those tokens."""

    def __init__(self, stream):
        self.stream = stream
        size = stream.size()
        tail = self._at(size - 12, 12)
        if tail[4:] != MAGIC:
            raise ValueError("not a token file")
        length = int.from_bytes(tail[:4], "little")
        self.header = json.loads(self._at(size - 12 - length, length))
        blocks, docs = self.header["blocks"], self.header["docs"]
        index = size - 12 - length - 8 * blocks - 17 * docs
        self.offsets = np.append(np.frombuffer(self._at(index, 8 * blocks), "<i8"), index)
        ids = np.frombuffer(self._at(index + 8 * blocks, 8 * docs), "<i8").tolist()
        unnamed = self._at(index + 8 * blocks + 8 * docs, docs)
        self.doc_ids = [None if none else i for i, none in zip(ids, unnamed)]
        starts = np.frombuffer(self._at(index + 8 * blocks + 9 * docs, 8 * docs), "<i8")
        self.starts = np.append(starts, self.header["ids"])

    def _at(self, offset: int, length: int) -> bytes:
        self.stream.seek(offset)
        return self.stream.read(length)

    def read(self, first: int, count: int) -> np.ndarray:
        size = self.header["block_ids"]
        low, high = first // size, -(-(first + count) // size)
        parts = []
        for block in range(low, high):
            held = min(size, self.header["ids"] - block * size)
            start, end = int(self.offsets[block]), int(self.offsets[block + 1])
            parts.append(unpack(self._at(start, end - start), held, self.header["bits"]))
        ids = np.concatenate(parts) if parts else np.zeros(0, np.uint32)
        return ids[first - low * size : first - low * size + count]

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """(doc_id, first token, ids) of each document, unpacking some blocks at a time."""
        at, docs = 0, len(self.doc_ids)
        while at < docs:
            stop = max(at + 1, int(np.searchsorted(self.starts, self.starts[at] + 16 * BLOCK_IDS, "right")) - 1)
            base = int(self.starts[at])
            ids = self.read(base, int(self.starts[stop]) - base)
            for doc in range(at, stop):
                start, end = int(self.starts[doc]), int(self.starts[doc + 1])
                yield self.doc_ids[doc], start, ids[start - base : end - base]
            at = stop


class TextEncoder:
    """The tokenizers library on whole texts, which looks up each distinct piece between blanks once.

    The vocabulary's own split never joins a word with what follows a blank, so
    pieces encode alike anywhere.  Texts with special strings, or with control
    characters that only some libraries call white space, are encoded whole.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        self.library = Tokenizer.from_str(definition)
        (self.line_break,) = self.library.encode("\n", add_special_tokens=False).ids
        self.bits = max(1, (self.library.get_vocab_size() - 1).bit_length())
        special = [re.escape(t["content"]) for t in json.loads(definition)["added_tokens"]]
        self.whole = re.compile("|".join(["[\x1c-\x1f]", *special]))
        self.pieces = re.compile(r" ?\S+|\s+(?!\S)|\s").findall
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.used = np.zeros(1 << 20, np.uint32), 0
        self.first, self.size = np.zeros(1 << 18, np.int64), np.zeros(1 << 18, np.int64)

    def _library_ids(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces end to end, and how many each has.

        Pieces that hold no line break are encoded as the lines of long texts,
        which the library takes faster than as many short ones.
        """
        lines = [PIECES_AT_ONCE * i for i in range(-(-len(pieces) // PIECES_AT_ONCE))]
        texts = ["\n".join(pieces[i : i + PIECES_AT_ONCE]) + "\n" for i in lines]
        encoded = self.library.encode_batch_fast(texts, add_special_tokens=False)
        ids = np.concatenate([np.array(e.ids, np.uint32) for e in encoded])
        breaks = np.flatnonzero(ids == self.line_break)
        return np.delete(ids, breaks), np.diff(np.r_[-1, breaks]) - 1

    def _learn(self, pieces: list[str]) -> None:
        blank = [p for p in pieces if p.isspace()]
        pieces = [p for p in pieces if not p.isspace()]
        ids, sizes = self._library_ids(pieces) if pieces else (np.zeros(0, np.uint32), np.zeros(0, np.int64))
        if blank:
            encoded = [e.ids for e in self.library.encode_batch_fast(blank, add_special_tokens=False)]
            ids = np.concatenate([ids, *(np.array(e, np.uint32) for e in encoded)])
            sizes = np.r_[sizes, [len(e) for e in encoded]]
            pieces += blank
        start, end = len(self.known), len(self.known) + len(pieces)
        while end > len(self.first):
            self.first, self.size = np.concatenate([self.first] * 2), np.concatenate([self.size] * 2)
        while self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids] * 2)
        self.first[start:end] = self.used + np.cumsum(sizes) - sizes
        self.size[start:end] = sizes
        if self.whole.search("\n".join(pieces)):
            self.size[[start + i for i, p in enumerate(pieces) if self.whole.search(p)]] = -1
        self.ids[self.used : self.used + len(ids)] = ids
        self.used += len(ids)
        self.known.update(zip(pieces, range(start, end)))

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        split = [self.pieces(text) for text in texts]
        if len(self.known) > CACHED_PIECES:
            self._forget()
        if new := set().union(*split).difference(self.known):
            self._learn(list(new))
        for text, pieces in zip(texts, split):
            codes = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
            sizes = self.size[codes]
            if len(sizes) and sizes.min() < 0:
                yield np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
                continue
            ends = np.cumsum(sizes)
            total = int(ends[-1]) if len(ends) else 0
            yield self.ids[np.arange(total) + np.repeat(self.first[codes] - ends + sizes, sizes)]


@lru_cache(maxsize=2)
def _encoder(definition: str) -> TextEncoder:
    return TextEncoder(definition)


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = 0) -> DataFrame:
    """Write the documents' ids, each with ``end_id`` after it, in ascending doc_id order; return the manifest.

    The manifest (part, number, path, docs, ids) is a table under ``folder``;
    only files it names belong to the corpus, so a lost or repeated task
    leaves nothing half-written in it.  NULL texts are empty and NULL ids come
    first; repeated rows are written each.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    schema = "part int, number int, path string, docs bigint, ids bigint"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        files, root = file_system(folder)
        files.create_dir(root, recursive=True)
        writer, part, number, temporary = None, -1, 0, ""

        def finish() -> pa.RecordBatch:
            writer.close()
            path = f"{root}/ids-{part:05d}-{number:05d}.bin"
            publish(files, temporary, path)
            names = ["part", "number", "path", "docs", "ids"]
            row = [pa.array([part], pa.int32()), pa.array([number], pa.int32()), [path], [len(writer.doc_ids)], [writer.total]]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in row], names=names)

        for batch in batches:
            rows = zip(batch.column("part").to_pylist(), batch.column("doc_id").to_pylist())
            encoded = (ids for texts in text_slices(batch.column("text")) for ids in encoder.encode(texts))
            for (row_part, doc_id), ids in zip(rows, encoded):
                if writer and (row_part != part or writer.total >= FILE_IDS):
                    yield finish()
                    writer, number = None, number + 1
                if not writer:
                    number = number if row_part == part else 0
                    part, temporary = row_part, f"{root}/.writing-{uuid.uuid4().hex}"
                    writer = TokenFileWriter(files.open_output_stream(temporary), encoder.bits)
                writer.add(doc_id, np.append(ids, np.uint32(end_id)))
        if writer:
            yield finish()

    ordered = in_key_order(docs.select("doc_id", "text"), "doc_id", "text")
    manifest = f"{folder}/manifest"
    ordered.mapInArrow(write, schema).write.parquet(manifest)
    return docs.sparkSession.read.schema(schema).parquet(manifest)


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """doc_id, start (tokens before it in the corpus), n_tokens and ids_crc32 of every document in the files.

    The checksum is that of the ids as little-endian 32-bit integers.  The
    manifest, one row per file, passes through the caller's process.
    """
    listed = manifest.orderBy("part", "number").collect()
    before = accumulate((row["ids"] for row in listed), initial=0)
    spark = manifest.sparkSession
    table = spark.createDataFrame(
        [(i, row["path"], start) for i, (row, start) in enumerate(zip(listed, before))], "task int, path string, start bigint"
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = file_system(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with files.open_input_file(row["path"]) as stream:
                    rows = [
                        (doc_id, row["start"] + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                        for doc_id, start, ids in TokenFile(stream).documents()
                    ]
                columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "ids_crc32"])

    return table.repartitionById(max(1, len(listed)), F.col("task")).mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    )


def token_file_round_trip(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Write the corpus to new token files in the shared folder and return what they hold per document."""
    folder = fresh_folder(docs.sparkSession, "token-files")
    return read_token_files(write_token_files(docs, folder, vocabulary), folder)
