"""Landing exported files whose copy into the lake failed although their sync counts as processed.

The lake keeps one folder per source file below ``sync_id=<s>/source_key=<k>/``, and a folder
arrives whole or not at all, so comparing folders with the export shows what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from silt.session import checkpoint_root
from silt.sources.files import matches
from silt.sources.sinks import named_folder_sink

FILE = ["sync_id", "source_key"]


def landed_files(spark: SparkSession, root: str) -> DataFrame:
    """The (sync_id, source_key) of each file in the lake table at ``root``; of its data only the footers are read."""
    fields = T.StructType([T.StructField(name, T.StringType()) for name in FILE])
    if not matches(spark, f"{root}/sync_id=*/source_key=*/*"):
        return spark.createDataFrame([], fields)
    return spark.read.schema(fields).parquet(root).distinct()


def restore_missing_files(spark: SparkSession, exported: DataFrame, ledger: DataFrame, root: str) -> DataFrame:
    """Land the files of ``exported`` that the lake table at ``root`` lacks, and count their rows.

    Only syncs whose manifest is in ``ledger`` (key) are looked at.  Files that are there stay as
    they are, and rows without a source_key belong to no file.  An interrupted run is repeated: it
    goes on with what is still missing.
    """
    checkpoint_root(spark)
    processed = ledger.select(F.regexp_extract("key", r"^lake/manifests/(.*)\.json$", 1).alias("sync_id")).where("sync_id <> ''").distinct()
    expected = exported.where("source_key <> ''").groupBy(*FILE).agg(F.count(F.lit(1)).alias("rows_restored"))
    # Kept before landing: afterwards nothing is missing any more.
    missing = (expected.join(processed, "sync_id", "left_semi").join(landed_files(spark, root), FILE, "left_anti").checkpoint())
    if not missing.isEmpty():
        named_folder_sink(exported.join(missing.select(*FILE), FILE, "left_semi"), root, {name: name for name in FILE}, resume=True)
    return missing


def lake_copy_repair(spark: SparkSession, exports: dict[str, DataFrame], ledger: DataFrame, lake: str) -> DataFrame:
    """One row per file landed below ``lake/<table>/``: ``table_name``, ``sync_id``, ``source_key``, ``rows_restored``."""
    reports = [restore_missing_files(spark, exported, ledger, f"{lake}/{name}").select(F.lit(name).alias("table_name"), *FILE, "rows_restored")
               for name, exported in exports.items()]
    report = reports[0]
    for other in reports[1:]:
        report = report.unionByName(other)
    return report
