"""Reading documents, tables, listings and manifests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from silt.functions.paths import sync_id_from_key
from silt.sources.files import matches, qualified
from silt.sources.schemas import MANIFEST, PARTICIPANT_DOCUMENT


def json_scan(spark: SparkSession, paths, schema: T.StructType | None = None) -> DataFrame:
    """Line-delimited JSON; with ``schema`` no inference pass runs."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(paths)


def partition_scan(spark: SparkSession, root: str, keeper: str, datenum: str,
                   owner_prefix: str | None = None, schema: T.StructType | None = None) -> DataFrame:
    """One record keeper's documents of one delivery day from
    ``recordkeeperid=<rk>/planownerid=<po>/datenum=<d>/``.

    The glob reaches the leaf folders, so only that keeper's day is listed and no
    partition values are discovered: fields keep the record's text (``0070`` stays
    ``0070``).  ``owner_prefix`` limits plan owners to ids starting with it; the folder
    of a null owner never matches a prefix.  No match gives no rows.
    """
    owner = f"{owner_prefix}*" if owner_prefix is not None else "*"
    path = f"{root.rstrip('/')}/recordkeeperid={keeper}/planownerid={owner}/datenum={datenum}/"
    if not matches(spark, path):
        return spark.createDataFrame([], schema or PARTICIPANT_DOCUMENT)
    return json_scan(spark, path, schema)


def catalog_scan(spark: SparkSession, table: str, db: str | None = None) -> DataFrame:
    """A table by catalog name."""
    return spark.table(f"{db}.{table}" if db else table)


def key_below(root: str, path="path") -> Column:
    """A file's key: its path without the folder ``root``, given in full."""
    return F.substring(path, len(root) + 2, 1 << 30)


def file_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Files below ``root`` with modification time and size, without reading contents.

    Keys are relative to ``root``.  Like any Hadoop listing it skips names starting
    with ``_`` or ``.`` and shows no folder markers.
    """
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return listed.select(key_below(qualified(spark, root)).alias("key"), F.col("modificationTime").alias("modified_at"),
                         F.col("length").alias("size_bytes"))


def manifest_scan(spark: SparkSession, root: str) -> DataFrame:
    """Each ``<root>/*.json`` manifest, read as one whole JSON document, with its key and modification time."""
    docs = (spark.read.schema(MANIFEST).option("multiLine", "true").json(f"{root.rstrip('/')}/*.json")
            .select("tables", F.concat(F.lit("manifests/"), "_metadata.file_name").alias("manifest_key"),
                    F.col("_metadata.file_modification_time").alias("modified_at")))
    return docs.select("manifest_key", sync_id_from_key("manifest_key").alias("sync_id"), "modified_at", "tables")
