"""Benchmark passages in training documents, found by word windows and cut out.

Windows of the benchmark items are hashed into a table that is broadcast while it is small;
beyond ``BROADCAST`` windows it is joined by shuffle.  All windows of the documents are looked
up in it, and each hit is checked word by word before it counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silt.llm.words import ascii_lower, put_back, set_aside, settled, split_words
from silt.tables import read_table

#: Most benchmark windows that are sent to every task.
BROADCAST = 1_000_000
#: Bytes between words: all ASCII except digits and lower-case letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"


def _words(text: Column) -> Column:
    return split_words(ascii_lower(text), BETWEEN + "+")


def _windows(size: int) -> Column:
    """Hashes of all runs of ``size`` entries of the column ``hashes``."""
    runs = F.transform(F.sequence(F.lit(1), F.size("hashes") - size + 1), lambda i: F.xxhash64(F.slice("hashes", i, size)))
    return F.when(F.size("hashes") >= size, runs)


def benchmark_windows(items: DataFrame, size: int = 10) -> DataFrame:
    """(item_id, words, window): all runs of ``size`` words of each item (item_id, text), or all its words if fewer."""
    words = items.select(F.col("item_id").cast("string").alias("item_id"), _words(F.col("text")).alias("all")).where("size(all) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - size + 1, F.lit(1)))
    runs = words.select("item_id", "all", F.explode(starts).alias("i")).select("item_id", F.slice("all", F.col("i"), size).alias("words"))
    return runs.withColumn("window", F.xxhash64(F.transform("words", lambda w: F.xxhash64(w)))).distinct()


def find_contamination(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """``docs`` (doc_id, text) with n_words, ``hits`` (positions of words inside a benchmark window) and ``items`` found.

    Columns of these three names in ``docs`` are replaced.
    Null and empty texts have no words and no hits.  An item of fewer than ``size`` words is
    one window; items without words are ignored.  Rows that repeat get the same result.
    """
    windows = benchmark_windows(items, size)
    sizes = windows.groupBy(F.size("words").alias("n")).count().collect()
    lookup = windows.withColumnRenamed("words", "spelled")
    if sum(row["count"] for row in sizes) <= BROADCAST:
        lookup = F.broadcast(lookup)

    key = F.xxhash64("text")
    hashed = docs.select("doc_id", key.alias("text_hash"), F.transform(_words(F.col("text")), lambda w: F.xxhash64(w)).alias("hashes"))
    found = None
    for row in sizes:
        part = (hashed.select("doc_id", "text_hash", F.posexplode_outer(_windows(row.n)).alias("at", "window"))
                      .join(lookup.where(F.size("spelled") == row.n), "window"))
        found = part if found is None else found.unionByName(part)
    if found is None:
        return docs.withColumns({"n_words": F.size(_words(F.col("text"))).cast("long"), "hits": F.array().cast("array<int>"),
                                 "items": F.array().cast("array<string>")})
    found = (found.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
                  .agg(F.collect_set(F.struct("at", "item_id", "spelled")).alias("_found")))

    words = (docs.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (key == F.col("_hash")), "left")
                 .withColumn("_words", _words(F.col("text"))))
    true_hit = F.filter("_found", lambda h: F.slice("_words", h["at"] + 1, F.size(h["spelled"])) == h["spelled"])
    covered = F.flatten(F.transform("_true", lambda h: F.sequence(h["at"], h["at"] + F.size(h["spelled"]) - 1)))
    nothing = F.array()
    hit = (words.withColumn("_true", true_hit)
                 .withColumns({"n_words": F.size("_words").cast("long"),
                               "hits": F.coalesce(F.array_sort(F.array_distinct(covered)), nothing.cast("array<int>")),
                               "items": F.coalesce(F.array_sort(F.array_distinct(F.col("_true.item_id"))), nothing.cast("array<string>"))})
                 .drop("_id", "_hash", "_found", "_words", "_true"))
    return settled(hit, "n_words", "hits", "items")


def cut_contamination(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """``docs`` without the words inside benchmark windows; a document of which no word is left goes.

    Other documents keep their text unchanged, also if it is null or has no words.  All other
    columns stay as they are, whatever their names.
    """
    found = find_contamination(set_aside(docs, "doc_id", "text"), items, size)
    # Each part is one word with what stands before it; the letters keep their case.
    word = "[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
    parts = F.regexp_extract_all("text", F.lit(f"[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]*{word}"), F.lit(0))
    cut = found.withColumn("_parts", F.when(F.size("hits") > 0, parts)).withColumn(
        "_hit", F.when(F.size("hits") > 0, F.transform("_parts", lambda p, i: i)))
    clean = F.array_except("_hit", "hits")
    text = F.concat(F.array_join(F.transform(clean, lambda i: F.get("_parts", i)), ""),
                    F.regexp_extract("text", "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]*$", 0))
    left = (cut.withColumn("_gone", (F.size("hits") > 0) & (F.size("hits") == F.col("n_words")))
               .withColumn("text", F.when(F.size("hits") > 0, text).otherwise(F.col("text"))).where(~F.col("_gone")))
    return put_back(left, docs.columns, "doc_id", "text")


def decontamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark hits in every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))
