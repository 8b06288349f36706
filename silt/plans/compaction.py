"""Rewriting many small delivered files into few files per event date.

Delivered files are small and follow the syncs, while reports ask for event dates.  The rewrite
first counts rows per date, which reads one column, and plans each date's files from that.  Rows
are dealt to the files by their place in the input, not by content, so repeated rows and a busy
user spread evenly; each file is then one task's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from silt.functions.dates import utc_date

#: No file holds more rows than this.
MOST_ROWS = 100_000
#: Rows planned for a file.  Chance moves a few hundred rows between files, far from MOST_ROWS,
#: and a date needs no more files than half-full ones would be.
PLANNED_ROWS = 75_000


def compact_by_date(rows: DataFrame, time: str, output: str, most: int = MOST_ROWS, planned: int = PLANNED_ROWS) -> None:
    """Write ``rows`` as Parquet under ``<output>/date=<yyyy-MM-dd>/`` by the UTC date of ``time``.

    All columns and all rows stay as they are.  Rows without a time go to a folder of their own.
    """
    dates = rows.groupBy(utc_date(time).alias("date")).agg(F.ceil(F.count(F.lit(1)) / planned).cast("int").alias("files")).persist()
    output_files = dates.agg(F.sum("files")).first()[0] or 1
    placed = rows.withColumns({"date": utc_date(time), "_row": F.monotonically_increasing_id()})
    # One row per calendar date, so this side is small at any volume.
    plan = F.broadcast(dates.withColumnRenamed("date", "_date"))
    dealt = placed.join(plan, F.col("date").eqNullSafe(F.col("_date"))).withColumn("_file", F.pmod(F.xxhash64("_row"), "files"))
    (dealt.repartition(output_files, "date", "_file").drop("_row", "_date", "files", "_file")
          .write.mode("overwrite").option("maxRecordsPerFile", most).partitionBy("date").parquet(output))
    dates.unpersist()


def written_dates(spark: SparkSession, output: str) -> DataFrame:
    """(date, row_count, file_count) of the folders that :func:`compact_by_date` wrote."""
    rows = spark.read.parquet(output)
    files = rows.groupBy("date", F.col("_metadata.file_path").alias("file")).agg(F.count(F.lit(1)).alias("n"))
    return files.groupBy(F.col("date").cast("date").alias("date")).agg(
        F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("file_count"))


def pageview_compaction(spark: SparkSession, delivered: str, output: str) -> DataFrame:
    """Rewrite the pageview files below ``<delivered>/<sync>/pageviews/`` by event date; report the written dates."""
    rows = spark.read.option("recursiveFileLookup", "true").parquet(f"{delivered.rstrip('/')}/*/pageviews")
    compact_by_date(rows, "time", output)
    return written_dates(spark, output)
