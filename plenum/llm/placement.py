"""Shards for documents by descending a weighted tree of regions, racks and shards.

At every level each child draws a number from the document's key and its own
name, scaled by its weight, and the highest draw wins.  A child whose weight
does not change keeps its draws, so a change of weights only moves keys into or
out of the subtrees it touches, in proportion to the change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ranking import hash_range, totals_before

REGION_SHARDS, RACK_SHARDS = 4, 2
ROOT = "root"


def shard_tree(first_shards: int, added: int = 0) -> dict[str, dict[str, float]]:
    """Children and weights of every inner node, for shards of weight 1.

    The first shards fill regions of two racks with two shards each.  Every
    added shard opens a region of its own, so it takes keys only into itself.
    """
    tree: dict[str, dict[str, float]] = {ROOT: {}}
    for shard in range(first_shards + added):
        new = shard >= first_shards
        region = f"region-{shard}-added" if new else f"region-{shard // REGION_SHARDS}"
        rack = f"{region}/rack-{0 if new else shard % REGION_SHARDS // RACK_SHARDS}"
        tree.setdefault(region, {})
        tree[ROOT][region] = tree[ROOT].get(region, 0.0) + 1
        tree[region][rack] = tree[region].get(rack, 0.0) + 1
        tree.setdefault(rack, {})[str(shard)] = 1.0
    return tree


def place(key: Column, tree: dict[str, dict[str, float]], levels: int = 3) -> Column:
    """The leaf (an int) that ``key`` reaches from the root; NULL keys all reach the same leaf."""
    children = F.create_map(
        *(
            part
            for node, below in sorted(tree.items())
            for part in (
                F.lit(node),
                F.array(*(F.struct(F.lit(c).alias("name"), F.lit(float(w)).alias("weight")) for c, w in sorted(below.items()))),
            )
        )
    )

    def draw(child: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-child["weight"] / F.ln(uniform)).alias("draw"), child["name"].alias("name"))

    node = F.lit(ROOT)
    for _ in range(levels):
        node = F.array_max(F.transform(F.element_at(children, node), draw))["name"]
    return node.cast("int")


def placed(docs: DataFrame, tree: dict[str, dict[str, float]], grown: dict[str, dict[str, float]]) -> DataFrame:
    """doc_id, size, text_crc32, law, shard, slot and grown_shard (the shard under ``grown``) of every document.

    Only doc_id and the tree decide the shard, so equal ids share one.  Size is
    the text's UTF-8 bytes plus 1; NULL text counts as empty.
    Slots number each shard's rows from 0 without gaps, in the order of a hash
    of the id; repeated rows take slots of their own.
    """
    keyed = docs.withColumn("_order", F.xxhash64("doc_id")).withColumn("shard", place(F.col("doc_id"), tree))
    offsets = totals_before(keyed.withColumn("_one", F.lit(1)), "shard", "_order", "_one").select("shard", "range", "before")
    rows = keyed.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "_order",
        hash_range("_order").alias("range"),
        place(F.col("doc_id"), grown).alias("grown_shard"),
    )
    within = Window.partitionBy("shard", "range").orderBy("_order", "doc_id", "text_crc32", "size")
    return (
        rows.withColumn("_nth", F.row_number().over(within) - 1)
        .join(offsets, ["shard", "range"])
        .withColumn("slot", (F.col("before") + F.col("_nth")).cast("long"))
        .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
    )
