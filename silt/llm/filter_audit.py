"""What each quality filter removes alone, in every order, and as a fair share of the whole.

Filters overlap, so the order decides which of them a removal is booked on.  A coalition of
filters removes the documents that fail any of its members; the removals of all 32 coalitions
of five filters hold every question about orders:

- a filter at some place of an order removes what its coalition with the filters before it
  removes beyond theirs;
- its Shapley value, the mean over all orders, solves a least squares problem: one value per
  filter, whose sums come as near as possible to the coalitions' removals under the Shapley
  kernel's weights, and for all filters together exactly.  Fractions keep the solution exact.

Spark reduces the documents to counts per part and set of failed filters, at most 32 rows a
part; only those meet in a task.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import permutations
from math import comb, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from silt.llm.words import split_words, two_hashes
from silt.tables import read_table

#: Filters in the order of their bits: short, repetitive, upper case, symbols, copy.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
ALL = (1 << len(FILTERS)) - 1
COUNTS = ["documents", "good", "toxic"]
AUDIT_ROWS = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
              "unique_fails long, good_lost long, toxic_lost long, shapley long")


def failed_filters(text: Column, words: Column) -> Column:
    """A bit for each filter that a text of these words fails by itself, all but the copy filter."""
    failures = [
        F.size(words) < 100,
        100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.char_length(text),
        text.rlike("[#$%&*|]"),
    ]
    return sum((F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(failures)), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, documents, good, toxic): documents by language and set of failed filters.

    A text fails the copy filter if a smaller doc_id has the same text.  Copies are counted
    per text before they meet, so a text that a third of all documents share is no burden.
    """
    text = F.coalesce("text", F.lit(""))
    marks = labels.groupBy("doc_id").agg(F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
                                         F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    same_text = ["h1", "h2"]
    h1, h2 = two_hashes(text)
    rows = (docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), text.alias("text"), split_words(text).alias("words"))
                .select("doc_id", "part", failed_filters(F.col("text"), F.col("words")).alias("failed"), h1.alias("h1"), h2.alias("h2"))
                .join(marks, "doc_id", "left"))
    counted = [F.count(F.lit(1)).alias("documents"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
               F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")]
    of_document = rows.groupBy("doc_id", "part", "failed", *same_text).agg(*counted)
    of_text = of_document.groupBy("part", "failed", *same_text).agg(
        *[F.sum(c).alias(c) for c in COUNTS], F.min(F.struct(F.struct("doc_id").alias("id"), *COUNTS)).alias("first"))
    # The smallest doc_id of a text may lie in another part.
    earliest = F.min("first.id").over(Window.partitionBy(*same_text)) == F.col("first.id")
    originals = F.struct("failed", *[F.when(F.col("earliest"), F.col(f"first.{c}")).otherwise(0).alias(c) for c in COUNTS])
    copies = F.struct(F.col("failed").bitwiseOR(COPY).alias("failed"), *[(F.col(c) - originals[c]).alias(c) for c in COUNTS])
    return (of_text.withColumn("earliest", earliest).select("part", F.explode(F.array(originals, copies)).alias("row"))
                   .select("part", "row.*").groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in COUNTS]))


def shapley_values(removed: list[int]) -> list[Fraction]:
    """The Shapley value of each filter, given what each coalition (a set of bits) removes.

    Least squares over the proper coalitions with a Lagrange multiplier for the constraint
    that all values add up to what all filters remove together.
    """
    n = len(removed).bit_length() - 1
    rows = [[Fraction(0)] * (n + 2) for _ in range(n + 1)]
    for coalition in range(1, len(removed) - 1):
        members = [k for k in range(n) if coalition >> k & 1]
        weight = Fraction(n - 1, comb(n, len(members)) * len(members) * (n - len(members)))
        for i in members:
            for j in members:
                rows[i][j] += weight
            rows[i][-1] += weight * (removed[coalition] - removed[0])
    for k in range(n):
        rows[k][n] = rows[n][k] = Fraction(1)
    rows[n][-1] = Fraction(removed[-1] - removed[0])
    for k in range(n + 1):
        pivot = next(r for r in range(k, n + 1) if rows[r][k])
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [value / rows[k][k] for value in rows[k]]
        for r in range(n + 1):
            if r != k and rows[r][k]:
                rows[r] = [a - rows[r][k] * b for a, b in zip(rows[r], rows[k])]
    return [row[-1] for row in rows[:n]]


def audit_part(table: pa.Table) -> pa.Table:
    """All orders of the filters over one part's rows (part, failed, documents, good, toxic)."""
    failed = table["failed"].to_numpy()
    hit = (np.arange(ALL + 1)[:, None] & failed[None]) > 0
    removed, good, toxic = [[int(v) for v in hit @ table[c].to_numpy()] for c in COUNTS]
    total = int(table["documents"].to_numpy().sum())
    over_all_orders = [int(value * factorial(len(FILTERS))) for value in shapley_values(removed)]
    part, rows = table["part"][0].as_py(), []
    for order in permutations(range(len(FILTERS))):
        name, before = "".join(FILTERS[k] for k in order), 0
        for step, k in enumerate(order, 1):
            after = before | 1 << k
            here = removed[after] - removed[before]
            rows.append((part, name, step, total - removed[after], here, removed[1 << k] - here,
                         removed[ALL] - removed[ALL ^ 1 << k], good[after] - good[before], toxic[after] - toxic[before],
                         over_all_orders[k]))
            before = after
    names = [column.split()[0] for column in AUDIT_ROWS.split(", ")]
    types = [pa.string(), pa.string(), pa.int32()] + [pa.int64()] * (len(names) - 3)
    return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names=names)


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each part of ``docs`` (doc_id, text, lang), order of the five filters, and step.

    A part is a language, null counting as the empty string; a null text is empty.  A document fails

    - A with fewer than 100 words,
    - B if under 80 % of its words are distinct,
    - C if over 10 % of its characters are A to Z,
    - D if it holds any of ``#$%&*|``,
    - E if a smaller doc_id of any part has the same text, removed or not.

    ``removed`` counts what the step's filter takes from what the steps before it left, ``kept``
    what then remains, ``redundant`` what it would also take but earlier steps took,
    ``unique_fails`` what no other filter takes, ``good_lost`` and ``toxic_lost`` the removed
    documents that ``labels`` (doc_id, quality, toxic) marks so.  ``shapley`` is the sum of
    ``removed`` over all 120 orders.  Repeated rows count each, and none is a copy of another; a
    null doc_id has no labels and counts as the smallest.  No documents give no rows.
    """
    return failure_counts(docs, labels).groupBy("part").applyInArrow(audit_part, AUDIT_ROWS)


def filter_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of all documents by language."""
    return filter_audit(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
