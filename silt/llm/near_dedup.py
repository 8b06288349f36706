"""Near-duplicate documents by bottom-k sketches of their word shingles.

One hash function orders all shingles.  A document keeps its smallest hashes: a uniform
sample of its set, drawn alike in every document.

1. Equal sets collapse to one class, so thousands of exact copies cost one entry.
2. Inverted lists of the retained values bring classes together.  Two sets above the
   threshold share most of their retained values, so it is enough to list each class under
   its rarest ones: a passage that many documents quote brings nobody together.
3. The sketches of two classes that meet in a list, read up to the point where both are
   complete, estimate their similarity.
4. Classes joined by such estimates are compared on full shingle sets; only exact links count.

Clusters of any size are compared in pairs of blocks, so no task holds more than two blocks,
and each task returns a tree of links, never all pairs.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silt.llm.words import as_bytes, shingle_hashes, two_hashes, word_hashes
from silt.operators.graph import components_of_edges
from silt.session import checkpoint_root
from silt.tables import read_table

#: Retained values used for the estimate, and how many of them enter the inverted lists.
SKETCH, LISTED = 64, 24
#: Of LISTED values, two sets at a similarity of 0.8 share fewer than this once in a million pairs.
SHARED = 10
#: An estimate may fall short of the threshold by this much; five standard deviations at SKETCH values.
SLACK = 0.25
#: Classes in a block.
BLOCK = 512


def _sets(batches, size: int, keep: int | None):
    """Rows (id, text_hash, n, f1, f2, vals): set size, two sums that identify the set, and its smallest ``keep`` hashes."""
    for batch in batches:
        n, f1, f2, kept = [], [], [], []
        for text in as_bytes(batch.column(1)):
            values = np.unique(shingle_hashes(word_hashes(text)[0], size))
            mixed = values.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
            n.append(len(values))
            f1.append(int((mixed ^ (mixed >> np.uint64(29))).sum(dtype=np.uint64).astype(np.int64)))
            f2.append(int((mixed * (mixed | np.uint64(1))).sum(dtype=np.uint64).astype(np.int64)))
            kept.append(values[:keep])
        offsets = np.cumsum([0, *map(len, kept)]).astype(np.int32)
        values = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*kept, np.zeros(0, np.int64)])))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(n, pa.int64()), pa.array(f1, pa.int64()), pa.array(f2, pa.int64()), values],
            names=["id", "text_hash", "n", "f1", "f2", "vals"])


SET_ROWS = "id long, text_hash long, n long, f1 long, f2 long, vals array<long>"


def _roots(linked: np.ndarray) -> np.ndarray:
    """The smallest row that each row of a link matrix reaches."""
    root = np.arange(len(linked))
    while True:
        least = np.minimum(root, np.where(linked, root[None], len(linked)).min(axis=1))
        least = least[least]
        if (least == root).all():
            return root
        root = least


def _links(table: pa.Table, percent: float) -> pa.Table:
    """For classes of one or two blocks: (id, root) rows that join all whose similarity reaches ``percent``.

    ``n`` is a set's size; where fewer values came, they are its smallest.  Two sets are then
    compared on all hashes up to the smaller of their last values, which both hold in full.
    A root is the smallest id, so lists that hold the same classes give the same links.  Two blocks
    add only what joins the groups within each, which each block's own comparison links.
    """
    table = table.sort_by("id")
    ids, sizes = table["id"].to_numpy(), table["n"].to_numpy()
    lists = table["vals"].combine_chunks()
    offsets, flat = lists.offsets.to_numpy(), lists.values.to_numpy()
    lengths = np.diff(offsets)
    flat = flat[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    row = np.repeat(np.arange(len(ids)), lengths)
    last = np.where(lengths < sizes, flat[np.maximum(offsets[1:] - 1, 0)], np.iinfo(np.int64).max)
    _, column, times = np.unique(flat, return_inverse=True, return_counts=True)
    shared = times[column] > 1
    renumbered = np.cumsum(times > 1) - 1
    row, column = row[shared], renumbered[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    both = np.zeros((len(ids), len(ids)))
    width = 4096
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        part = slice(*np.searchsorted(column, [first, first + width]))
        held = np.zeros((len(ids), width), np.float32)
        held[row[part], column[part] - first] = 1
        both += held @ held.T
    if (lengths < sizes).any():
        known = np.array([np.searchsorted(flat[a:b], last, side="right") for a, b in zip(offsets, offsets[1:])])
        union = known + known.T - both
    else:
        union = sizes[:, None] + sizes[None] - both
    linked = (100 * both >= percent * union) & (both > 0)
    root, own = _roots(linked), table["own"].to_numpy()
    joined = root != np.arange(len(ids))
    if len(ids) and own.min() < own.max():
        joined &= _roots(linked & (own[:, None] == own)) == np.arange(len(ids))
    return pa.table({"id": ids[joined], "root": ids[root[joined]]}, schema=pa.schema([("id", pa.int64()), ("root", pa.int64())]))


def _linked_within(clusters: DataFrame, percent: float) -> DataFrame:
    """Links (id, root) among the rows (cluster, id, n, vals) of each cluster, compared block by block."""
    blocks = clusters.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), "blocks").cast("int")
    dealt = (clusters.join(blocks, "cluster")
             .select("cluster", "id", "n", "vals", own.alias("own"),
                     F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select("cluster", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "id", "n", "vals"))

    def links(table: pa.Table) -> pa.Table:
        return _links(table, percent)

    return dealt.groupBy("cluster", "i", "j").applyInArrow(links, "id long, root long").distinct()


def _meetings(classes: DataFrame, percent: float) -> DataFrame:
    """(id, cluster) of classes that meet in the inverted list of one of their rarer retained values.

    Each list is a cluster of its own: joined through chains, lists would grow together with
    the table into clusters whose pairs mostly have nothing in common.  Of lists with the same
    classes one is enough.
    """
    lists = classes.select("id", "n", F.explode(F.slice("vals", 1, LISTED)).alias("v"))
    met = lists.groupBy("v").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    retained = F.least("n", F.lit(LISTED))
    # A small set is listed whole, but its largest partner may leave out as many values as it has beyond LISTED.
    unlisted = F.greatest(F.lit(0), F.floor(F.col("n") * 100 / percent) - LISTED)
    needed = F.when(F.col("n") <= LISTED, F.least(F.ceil(F.col("n") * percent / 100), F.col("n") - unlisted)).otherwise(SHARED)
    of_class = Window.partitionBy("id")
    ranked = (lists.join(met, "v")
              .withColumn("alone", retained - F.count(F.lit(1)).over(of_class))
              .withColumn("rank", F.row_number().over(of_class.orderBy("times", "v")))
              .where(F.col("rank") + F.col("alone") <= retained - needed + 1).select("id", "v"))
    ranked = ranked.checkpoint()
    held = ranked.groupBy("v").agg(F.count(F.lit(1)).alias("times"), *[F.bit_xor(h).alias(f"h{k}") for k, h in enumerate(two_hashes(F.col("id")))])
    distinct = held.where("times > 1").groupBy("times", "h0", "h1").agg(F.min("v").alias("v"))
    return ranked.join(distinct.select("v"), "v").select("id", F.col("v").alias("cluster"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: float = 80) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept and text_hash (xxhash64 of the text).

    Documents are linked when their sets of ``size``-word shingles share at least ``percent``
    of their union; component_id is the smallest doc_id that links reach.  A text shorter than
    ``size`` words is one shingle; texts without words (null, empty) link with nothing.
    Repeated rows are equal texts and get equal results; rows that share a doc_id are judged
    by their own texts.  A null doc_id gets the component of its text's copies and is not kept,
    or null if no copy has an id, and is kept.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text", F.xxhash64("text").alias("text_hash"))
    rows = texts.mapInArrow(partial(_sets, size=size, keep=SKETCH), SET_ROWS).checkpoint()
    classes = rows.where("n > 0").groupBy("f1", "f2", "n").agg(F.min("id").alias("class"))
    first = (rows.join(classes.where("class IS NOT NULL").withColumnRenamed("class", "id"), ["f1", "f2", "n", "id"], "left_semi")
                 .dropDuplicates(["id", "f1", "f2"]))

    estimated = _linked_within(first.join(_meetings(first, percent), "id").select("cluster", "id", "n", "vals"),
                               percent - 100 * SLACK)
    likely = components_of_edges(estimated, "id", "root").withColumnsRenamed({"node": "id", "component": "cluster"}).checkpoint()
    full = (texts.join(likely, "id", "left_semi").mapInArrow(partial(_sets, size=size, keep=None), SET_ROWS)
                 .join(first.select("id", "f1", "f2"), ["id", "f1", "f2"], "left_semi"))
    links = _linked_within(full.join(likely, "id").select("cluster", "id", "n", "vals"), percent)
    found = components_of_edges(links, "id", "root").withColumnsRenamed({"node": "class"})

    of_class = classes.join(found, "class", "left").select("f1", "f2", "n", F.coalesce("component", "class").alias("component"))
    return (rows.select("id", "text_hash", "n", "f1", "f2").join(of_class, ["f1", "f2", "n"], "left")
                .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                        F.coalesce("component", "id").alias("component_id"),
                        F.col("id").eqNullSafe(F.coalesce("component", "id")).alias("kept"), "text_hash"))


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: float = 80) -> DataFrame:
    """``docs`` with one row of each group that :func:`near_duplicates` finds.

    Rows that share doc_id and text are one document and leave one row.
    """
    marked = (near_duplicates(docs, size, percent).groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
              .agg(F.min("kept").alias("_kept"), F.count(F.lit(1)).alias("_rows")).where("NOT _kept OR _rows > 1"))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    # Only rows that occur again have to meet; the others' texts need no shuffle.
    repeated = docs.join(marked.where("_kept"), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return docs.join(marked, same, "left_anti").unionByName(repeated)


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of all documents that share four fifths of their four-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), size=4)
