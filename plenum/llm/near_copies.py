"""Groups of near-identical documents, by SimHash fingerprints that differ in at most two bits.

A 64-bit fingerprint is cut into two halves, so fingerprints within two bits
agree in one half but for at most one bit.  Each half is indexed under its 32
variants with one bit blanked; equal variants make candidates.  Candidates are
verified without pairing them: two whole fingerprints lie within two bits
exactly if some value is at most one bit from both, so each candidate joins the
groups of its own one-bit neighbours.  A family of thousands of copies thus
costs a fixed number of rows per fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from ..operators.graph import connected_components
from ..operators.skew import join_lookup
from .batches import text_slices
from .storage import stored

SEED = 42
HASHES = 1 << 16
HALF = 32


def simhash(text: str, shingle: int = 3) -> int:
    """Fingerprint of one text as a signed 64-bit integer.

    Words are runs without ASCII white space, A-Z lower-cased.  A bit is set if
    it is set in over half the hashes of the text's shingles, repeats included.
    A text with fewer words than a shingle is one shingle; without words it is 0.
    """
    import xxhash

    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(islice(words, i, None) for i in range(shingle))) if len(words) > shingle else [words]
    hashes = (xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs)
    total, ones = 0, np.zeros(64, np.int64)
    while len(part := np.fromiter(islice(hashes, HASHES), np.uint64)):
        bits = np.unpackbits(part.astype(">u8").view(np.uint8)).reshape(-1, 64)
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(part)
    return int.from_bytes(np.packbits(ones * 2 > total).tobytes(), "big", signed=True)


def fingerprint(text: str, shingle: int = 3) -> Column:
    @F.arrow_udf(LongType())
    def hashed(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([simhash(t, shingle) for texts in text_slices(column) for t in texts], pa.int64())

    return hashed(F.col(text))


def _half_variants() -> Column:
    """Keys of both halves with each bit blanked in turn; a key also names its half and bit."""
    halves = (F.shiftrightunsigned("fp", HALF), F.col("fp").bitwiseAND((1 << HALF) - 1))
    return F.array(
        *(
            half.bitwiseAND(~(1 << bit)).bitwiseOR(F.lit((which * HALF + bit) << HALF))
            for which, half in enumerate(halves)
            for bit in range(HALF)
        )
    )


def _one_bit_neighbours() -> Column:
    masks = [0] + [1 << bit for bit in range(63)] + [-(1 << 63)]
    return F.array(*(F.col("fp").bitwiseXOR(F.lit(mask)) for mask in masks))


def linked_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """fp and component (its smallest fp) of the distinct fingerprints that have another within two bits."""
    variants = fingerprints.select("fp", F.explode(_half_variants()).alias("key"))
    alike = Window.partitionBy("key")
    candidates = (
        variants.withColumn("low", F.min("fp").over(alike))
        .withColumn("high", F.max("fp").over(alike))
        .where("low < high")
        .select("fp")
        .distinct()
    )
    neighbours = stored(candidates, "candidates").select(
        F.col("fp").alias("node"), F.explode(_one_bit_neighbours()).alias("hub")
    )
    groups = connected_components(neighbours)
    return groups.select(F.col("node").alias("fp"), "component")


def copy_groups(rows: DataFrame) -> DataFrame:
    """``rows`` (doc_id, fp, ...) with component_id, the smallest doc_id that links of two bits or fewer lead to.

    Rows with equal fingerprints are one node, however many they are.  NULL
    ids never name a group unless it has no other id.
    """
    firsts = stored(rows.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    linked = firsts.join(linked_fingerprints(firsts), "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    names = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = linked.select("fp", "component").join(names, "component").select("fp", "component_id", "component")
    return join_lookup(rows, stored(named, "groups"), "fp")


def near_copies(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    NULL and empty texts have fingerprint 0, which links like any other.  Every
    row keeps its own result row, repeated or not; other columns are not read.
    """
    rows = stored(docs.select("doc_id", fingerprint("text", shingle).alias("fp")), "simhash")
    digits = F.lower(F.lpad(F.hex("fp"), 16, "0"))
    return copy_groups(rows).select("doc_id", digits.alias("fingerprint"), "component_id")


def without_near_copies(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """The documents, all columns whatever their names, with one row left of each group: that with the smallest doc_id, NULL last.

    Rows are numbered in a stored copy, so exact repeats of a row also leave
    one, and so do all NULL and empty texts together.
    """
    columns = {"doc": F.struct(*docs.columns), "row": F.monotonically_increasing_id(), "fp": fingerprint("text", shingle)}
    numbered = stored(docs.select(*(c.alias(name) for name, c in columns.items())), "numbered")
    marks = copy_groups(numbered.select("doc.doc_id", "fp", "row"))
    kept = marks.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first"))
    return numbered.join(kept.select("first.row"), "row", "left_semi").select("doc.*")
