"""Rule-based document quality as a short-circuit cascade.

A document is rejected by the first rule that it fails; what later rules look at is not even
measured for it.  The cascade takes each rule's running time and rejections on a small sample
and puts those first that reject most per second.  The order changes the work, never the
verdict: a document stays if it passes every rule.
"""

from __future__ import annotations

import re
import time
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silt.llm.words import UPPER, settled, split_words
from silt.tables import read_table

#: Rows, more or less, on which rules are timed; only their order depends on them.
SAMPLE = 2000
#: Repeated windows of a text up to which each word window is compared with all of them.
FEW = 32


#: What :func:`with_measures` can measure.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals")


def with_measures(docs: DataFrame, wanted: Collection[str] = MEASURES, split: bool = False) -> DataFrame:
    """``docs`` with the ``wanted`` measures, each taken over the whole text (null: no words).

    Columns of ``docs`` that have a measure's name are replaced.  With ``split``, the column
    ``_words`` already holds the text's words, and stays.

    n_words, word_chars, n_symbols, n_lines (lines with a word), n_dup_lines (those equal to an
    earlier line), n_repeat_words (words in three-word windows found twice or more) and n_capitals.
    """
    def without(chars: str) -> Column:
        return F.char_length("_text") - F.char_length(F.translate("_text", chars, ""))

    lines = F.filter(F.split("_text", "\n", -1), lambda line: line.rlike(r"[^ \t-\r]"))
    windows = F.transform(F.sequence(F.lit(0), F.size("_words") - 3),
                          lambda i: F.xxhash64(F.get("_words", i), F.get("_words", i + 1), F.get("_words", i + 2)))
    again = F.array_distinct(F.filter("_sorted", lambda w, i: w == F.get("_sorted", i + 1)))
    # A few repeated windows are looked up one by one; many are found side by side after a sort.
    few = F.filter(F.transform("_windows", lambda w, i: F.when(F.array_contains("_again", w), i)), lambda i: i.isNotNull())
    placed = F.when(F.size("_again") > FEW, F.sort_array(F.transform("_windows", lambda w, i: F.struct(w.alias("w"), i.alias("i")))))

    def twice(window: Column, i: Column) -> Column:
        return (window["w"].eqNullSafe(F.get("_placed", i - 1)["w"]) | window["w"].eqNullSafe(F.get("_placed", i + 1)["w"]))

    many = F.transform(F.filter("_placed", twice), lambda w: w["i"])
    starts = F.when(F.size("_again") == 0, F.array().cast("array<int>")).when(F.size("_again") <= FEW, few).otherwise(many)
    covered = F.flatten(F.transform("_starts", lambda i: F.array(i, i + 1, i + 2)))
    measures = {
        "n_words": F.size("_words"),
        "word_chars": F.char_length(F.array_join("_words", "")),
        "n_symbols": without("#*$%&|<>"),
        "n_lines": F.size("_lines"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)),
        "n_capitals": without(UPPER)}
    texts = (docs.withColumn("_text", F.coalesce("text", F.lit("")))
                 .withColumns({"_words": F.col("_words") if split else split_words(F.col("_text")), "_lines": lines})
                 .withColumn("_windows", F.when(F.size("_words") >= 3, windows).otherwise(F.array().cast("array<bigint>")))
                 .withColumn("_sorted", F.sort_array("_windows"))
                 .withColumn("_again", again).withColumn("_placed", placed).withColumn("_starts", starts)
                 .withColumns({name: measures[name].cast("long") for name in wanted})
                 .drop("_text", *([] if split else ["_words"]), "_lines", "_windows", "_sorted", "_again", "_placed", "_starts"))
    return settled(texts, *wanted)


#: What fails a document; every rule reads measures of :func:`with_measures`.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 20 * n_words",
    "capitals": "100 * n_capitals > 50 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 40 * n_lines",
    "long_words": "word_chars > 15 * n_words",
}


def _read_by(rule: str) -> list[str]:
    return [name for name in MEASURES if re.search(rf"\b{name}\b", rule)]


def by_rejection_per_cost(docs: DataFrame, rules: dict[str, str], sample: int = SAMPLE) -> list[str]:
    """The names of ``rules``, those first that reject most documents of a sample per second."""
    # A share of every partition, so that no task gathers texts.
    rows = docs.select("text").sample(min(1.0, sample / max(docs.count(), 1)), seed=1).persist()
    rows.count()
    value = {}
    for name, rule in rules.items():
        judged = with_measures(rows, _read_by(rule)).agg(F.count_if(F.expr(rule)))
        judged.first()  # compiles the rule's code, which is no cost of the rule
        began = time.perf_counter()
        rejected = judged.first()[0]
        value[name] = rejected / (time.perf_counter() - began)
    rows.unpersist()
    return sorted(rules, key=lambda name: (-value[name], name))


def passing(docs: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """The rows of ``docs`` whose text passes every rule, unchanged.

    Null and empty texts have no words.  Repeated rows are judged alike.
    """
    own = ["text" if name == "text" else f"_own_{name}" for name in docs.columns]
    left, measured = settled(docs.toDF(*own).withColumn("_words", split_words(F.col("text"))), "_words"), set()
    for name in by_rejection_per_cost(docs, rules):
        new = [m for m in _read_by(rules[name]) if m not in measured]
        left = (with_measures(left, new, split=True) if new else left).where(f"NOT ({rules[name]})")
        measured.update(new)
    return left.select(*own).toDF(*docs.columns)


def apply_rules(docs: DataFrame, rules: dict[str, str] = RULES) -> DataFrame:
    """``docs`` with all measures and ``kept``: whether the text passes every rule.

    For reports on rejected documents too; :func:`passing` measures no more than it needs.
    Null and empty texts have no words.  Repeated rows are judged alike.
    """
    failed = F.lit(False)
    for name in reversed(by_rejection_per_cost(docs, rules)):
        failed = F.when(F.expr(rules[name]), True).otherwise(failed)
    return with_measures(docs).withColumn("kept", ~failed)


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict for every document."""
    judged = apply_rules(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base_failed = F.expr(f"({RULES['too_short']}) OR ({RULES['repetitive']})")
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         base_failed.alias("base_failed"), "kept")
