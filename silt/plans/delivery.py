"""Auditing a delivered export folder against its manifests, before anything is ingested.

An export folder holds one JSON manifest per sync under ``manifests/`` and data files under
``<sync>/<table>/``.  Files are listed, manifests parsed and rows counted by executors; the
Parquet reader takes row counts from the files' footers, as no column is asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silt.functions.paths import key_segment, key_segment_count, plain_path
from silt.session import grouped_listing
from silt.sources.files import matches, qualified
from silt.sources.scans import file_inventory, key_below, manifest_scan

PAIR = ["sync_id", "table_name"]
COUNTS = ["listed_files", "missing_files", "unlisted_files", "row_count"]


def delivered_rows(spark: SparkSession, root: str, syncs: str = "sync_*") -> DataFrame:
    """(sync_id, table_name, row_count) of the Parquet files below ``<root>/<sync>/<table>/``."""
    if not matches(spark, f"{root}/{syncs}"):
        return spark.createDataFrame([], "sync_id string, table_name string, row_count bigint")
    key = key_below(qualified(spark, root), plain_path("_metadata.file_path"))
    # Tables differ in columns, so none is declared but one that no file has to hold.
    rows = spark.read.schema("source_key string").option("recursiveFileLookup", "true").parquet(f"{root}/{syncs}")
    return (rows.groupBy(key.alias("key")).agg(F.count(F.lit(1)).alias("row_count"))
                .groupBy(key_segment("key", 1).alias("sync_id"), key_segment("key", 2).alias("table_name"))
                .agg(F.sum("row_count").alias("row_count")))


def delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """One row per sync and table that a manifest names or that has data files below ``root``.

    ``listed_files`` counts the distinct files that the manifest lists for the table in any of
    its entries, ``missing_files`` those that are not on storage, ``unlisted_files`` the table's
    data files that are not listed, ``row_count`` the rows in all its data files.
    """
    root = root.rstrip("/")
    with grouped_listing(spark):
        stored = file_inventory(spark, root).select("key")
        manifests = manifest_scan(spark, f"{root}/manifests")
        delivered = delivered_rows(spark, root)
    tables = (manifests.select("sync_id", F.explode("tables").alias("table")).where("table.name IS NOT NULL")
                       .select("sync_id", F.col("table.name").alias("table_name"), F.explode_outer("table.files").alias("key"))
                       .distinct())
    listed = tables.join(stored.withColumn("stored", F.lit(1)), "key", "left").groupBy(*PAIR).agg(
        F.count("key").alias("listed_files"), F.count(F.when(F.col("stored").isNull(), F.col("key"))).alias("missing_files"))
    data = stored.where(~F.col("key").startswith("manifests/") & (key_segment_count("key") > 2)).select(
        key_segment("key", 1).alias("sync_id"), key_segment("key", 2).alias("table_name"), "key")
    unlisted = data.join(tables.withColumn("listed", F.lit(1)), [*PAIR, "key"], "left").groupBy(*PAIR).agg(
        F.count(F.when(F.col("listed").isNull(), 1)).alias("unlisted_files"))
    parts = listed.unionByName(unlisted, allowMissingColumns=True).unionByName(delivered, allowMissingColumns=True)
    counted = parts.groupBy(*PAIR).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS])
    known = manifests.select("sync_id", F.lit(True).alias("has_manifest")).distinct()
    return counted.join(known, "sync_id", "left").select(
        *PAIR, F.coalesce("has_manifest", F.lit(False)).alias("has_manifest"), *COUNTS)
