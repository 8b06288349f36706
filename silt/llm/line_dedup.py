"""Lines that many documents repeat, dropped everywhere but in one document.

Hashes of line keys are range-partitioned and sorted by key, document and position, so the
first line a document has of a key, and the first document of a key, pass by in a stream.
A key's documents are dealt over slots, so a line that a third of all documents share is
counted in many tasks.  The result is a run-length keep bitmap per document, not its text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silt.llm.words import WHITE_SPACE, ascii_lower, settled, two_hashes
from silt.session import checkpoint_root
from silt.tables import read_table

#: Tasks that may share one key's documents.
SLOTS = 64
RUNS = "array<struct<start:int,length:int>>"


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _keep_runs(dropped: Column, lines: Column) -> Column:
    """Runs of kept lines between the sorted positions ``dropped``."""
    starts = F.concat(F.array(F.lit(0)), F.transform(dropped, lambda p: p + 1))
    ends = F.concat(dropped, F.array(lines))
    runs = F.zip_with(starts, ends, lambda a, b: F.struct(a.alias("start"), (b - a).alias("length")))
    return F.filter(runs, lambda r: r["length"] > 0).cast(RUNS)


def keep_bitmaps(docs: DataFrame, shortest: int = 40, documents: int = 5) -> DataFrame:
    """(doc_id, text_hash, dropped) for the documents that lose lines: the sorted positions of those, from 0.

    A line's key is the line without surrounding white space, A to Z in lower case.  Keys of
    at least ``shortest`` code points found in at least ``documents`` documents lose all
    their lines but those of the largest doc_id.
    Rows that share a doc_id count as one document; a null doc_id counts as the smallest.
    """
    checkpoint_root(docs.sparkSession)
    keys = F.transform(_lines(ascii_lower(F.col("text"))), lambda line: F.btrim(line, F.lit(WHITE_SPACE)))
    hashes = F.transform(keys, lambda k: F.when(F.char_length(k) >= shortest, F.struct(*two_hashes(k))))
    lines = (docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode_outer(hashes).alias("position", "key"))
                 .where("key IS NOT NULL")
                 .select(F.col("key.col1").alias("k1"), F.col("key.col2").alias("k2"),
                         F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).alias("slot"), "doc_id", "text_hash", "position")
                 .checkpoint())
    place = ["k1", "k2", "slot"]
    ranged = lines.repartitionByRange(*place).sortWithinPartitions(*place, F.desc("doc_id"), "position")
    stream = Window.partitionBy(*place).orderBy(F.desc("doc_id"), "position")
    new_document = F.row_number().over(stream).eqNullSafe(1) | ~F.lag("doc_id").over(stream).eqNullSafe(F.col("doc_id"))
    repeated = (ranged.withColumn("new", new_document).where("new")
                      .groupBy("k1", "k2").agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("keeper"))
                      .where(F.col("documents") >= documents).select("k1", "k2", "keeper"))
    dropped = (lines.join(repeated, ["k1", "k2"]).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
                    .groupBy("doc_id", "text_hash").agg(F.array_sort(F.collect_set("position")).alias("dropped")))
    return dropped


def drop_repeated_lines(docs: DataFrame, shortest: int = 40, documents: int = 5) -> DataFrame:
    """``docs`` with the columns ``n_lines``, ``n_dropped``, ``keep_runs`` and ``kept_text``.

    Columns of these names in ``docs`` are replaced.  A null or empty text is one empty line.
    See :func:`keep_bitmaps` for what is dropped.
    """
    bitmaps = keep_bitmaps(docs, shortest, documents).withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash", "dropped": "_dropped"})
    found = docs.join(bitmaps, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left")
    lines = found.withColumn("_lines", _lines(F.col("text")))
    n, dropped = F.size("_lines"), F.coalesce("_dropped", F.array().cast("array<int>"))
    kept = F.flatten(F.transform("keep_runs", lambda r: F.slice("_lines", r["start"] + 1, r["length"])))
    cut = (lines.withColumns({"n_lines": n.cast("long"), "n_dropped": F.size(dropped).cast("long"), "keep_runs": _keep_runs(dropped, n)})
                .withColumn("kept_text", F.when(F.col("n_dropped") == 0, F.coalesce("text", F.lit(""))).otherwise(F.array_join(kept, "\n")))
                .drop("_id", "_hash", "_lines", "_dropped"))
    return settled(cut, "n_lines", "n_dropped", "keep_runs", "kept_text")


def line_dedup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped from each document, and a digest of what stays."""
    kept = drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"), "keep_runs")
