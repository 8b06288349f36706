"""Shards of near equal bytes by a k-d tree over document metadata.

A node that must become several shards is cut across its widest dimension, where the bytes on
either side match the shards each side will hold.  The cut is found from sums over ranges of
the dimension, and within the range it falls into from sums over fine classes of size and
hash; so any number of equal values can be cut apart.  All nodes of a level are cut at once.
What is broadcast has one row a node, so never more rows than shards.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silt.llm.words import set_aside
from silt.session import checkpoint_root
from silt.tables import read_table

#: Most ranges of a dimension in a node; smaller nodes have one for every RANGE_ROWS rows.
RANGES, RANGE_ROWS = 1024, 64


def text_code(value: Column) -> Column:
    """A number that orders texts by their first six bytes; null comes first."""
    return F.coalesce(F.conv(F.rpad(F.hex(F.substring(value.cast("binary"), 1, 6)), 12, "0"), 16, 10).cast("double"), F.lit(-1.0))


def _below(sums: DataFrame, keys: list[str], order: str) -> DataFrame:
    """``sums`` with the bytes that come before each row of its group."""
    before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return sums.withColumn("before", F.coalesce(F.sum("bytes").over(before), F.lit(0)))


def _cut(items: DataFrame, dims: list[str]) -> DataFrame:
    """One level of the tree: items (node, leaves, size, tie, dims) with their new node and leaves."""
    widths = [(F.max(d) - F.min(d)) for d in dims]
    nodes = items.groupBy("node", "leaves").agg(
        F.sum("size").alias("total"), F.least(F.lit(RANGES), F.ceil(F.count(F.lit(1)) / RANGE_ROWS)).alias("ranges"),
        F.array_max(F.array(*[F.struct(w.alias("width"), F.lit(-k).alias("dim"), F.min(d).alias("low"))
                              for k, (d, w) in enumerate(zip(dims, widths))])).alias("widest"))
    left = F.floor(F.col("leaves") / 2)
    nodes = nodes.select("node", "total", "ranges", "widest.*", left.alias("left"), (F.col("total") * left / F.col("leaves")).alias("target"))
    place = F.get(F.array(*dims), -F.col("dim"))
    at = F.when(F.col("width") > 0, F.floor((place - F.col("low")) / F.col("width") * (F.col("ranges") - 1))).otherwise(F.lit(0))
    # Large documents come first within a range, so that cuts fall between small ones.
    fine = 128 * (64 - F.floor(F.log2(F.col("size") + 1))) + F.pmod(F.col("tie"), F.lit(128))
    ranged = items.join(F.broadcast(nodes), "node").withColumns({"range": at.cast("long"), "fine": fine.cast("long")})

    sums = _below(ranged.groupBy("node", "target", "range").agg(F.sum("size").alias("bytes")), ["node"], "range")
    crossed = (sums.where(F.col("before") <= F.col("target")).groupBy("node")
                   .agg(F.max("range").alias("cut"), F.max("before").alias("below")))
    inside = ranged.join(F.broadcast(crossed), "node").where("range = cut").groupBy("node", "target", "cut", "below", "fine").agg(F.sum("size").alias("bytes"))
    # A class goes left if that brings the left side nearer to its target.
    goes = F.col("below") + F.col("before") + F.col("bytes") / 2 <= F.col("target")
    cuts = _below(inside, ["node"], "fine").groupBy("node", "cut").agg(F.coalesce(F.max(F.when(goes, F.col("fine"))), F.lit(-1)).alias("fine_cut"))
    # A finished node has one leaf and keeps all its rows.
    is_left = (F.col("leaves") > 1) & ((F.col("range") < F.col("cut")) | ((F.col("range") == F.col("cut")) & (F.col("fine") <= F.col("fine_cut"))))
    moved = ranged.join(F.broadcast(cuts), "node")
    return moved.select(*[c for c in items.columns if c not in ("node", "leaves")],
                        F.when(is_left, F.col("node")).otherwise(F.col("node") + F.col("left")).alias("node"),
                        F.when(is_left, F.col("left")).otherwise(F.col("leaves") - F.col("left")).alias("leaves"))


def kd_shards(items: DataFrame, dims: dict[str, Column], shards: int) -> DataFrame:
    """``items`` (with a long column ``size``) plus ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    ``dims`` names the numeric dimensions to cut along; null counts as 0, and each is scaled to
    its range over all items.  Columns called ``shard`` or ``slot`` in ``items`` are replaced.
    Repeated rows may be cut apart.  An empty table gives no rows.
    """
    checkpoint_root(items.sparkSession)
    names = [f"_d{k}" for k in range(len(dims))]
    values = [F.coalesce(d.cast("double"), F.lit(0.0)) for d in dims.values()]
    scales = items.agg(*[F.max(v) - F.min(v) for v in values]).first()
    scaled = items.withColumns({n: v / (scale or 1.0) for n, v, scale in zip(names, values, scales)})
    tree = set_aside(scaled, "size", *names).withColumns(
        {"tie": F.xxhash64(F.monotonically_increasing_id()), "node": F.lit(0).cast("long"),
         "leaves": F.lit(shards).cast("long")}).checkpoint()
    for _ in range(math.ceil(math.log2(shards))):
        tree = _cut(tree, names).checkpoint()
    placed = tree.withColumn("part", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy("node").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = placed.groupBy("node", "part").count().withColumn("first", F.coalesce(F.sum("count").over(before), F.lit(0)))
    number = F.row_number().over(Window.partitionBy("node", "part").orderBy("tie")) - 1
    numbered = placed.withColumn("number", number).join(offsets, ["node", "part"])
    own = [F.col(c) if c == "size" else F.col(f"_others.`{c}`").alias(c) for c in items.columns if c not in ("shard", "slot")]
    return numbered.select(*own, F.col("node").cast("int").alias("shard"), (F.col("first") + F.col("number")).alias("slot"))


def sharding_job(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """All documents in 40 shards of near equal bytes."""
    docs = read_table(spark, tables_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    items = docs.select("doc_id", "lang", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = kd_shards(items, {"size": F.log2("size"), "lang": text_code(F.col("lang")), "source": text_code(F.col("source")),
                               "doc_id": F.col("doc_id")}, shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
