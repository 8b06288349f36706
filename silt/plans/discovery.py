"""Turning landed folders of JSON lines into catalog tables with merged, widened schemas.

Fields of landed records appear, end and change type from day to day.  Executors parse every
line and reduce all records to one row per table and field with the types that occurred; the
field's column takes the narrowest type that holds them all.  Only that list reaches the
driver, which declares each table and has its records written in columns.

A target folder holds either one table or a folder per table.  Levels named ``name=value``
become partition columns; deeper upload folders do not matter.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silt.functions.paths import key_segment, plain_path
from silt.sources.files import qualified
from silt.sources.scans import key_below
from silt.sources.sinks import dated_lake_sink

#: Files that hold no records.  ``**`` stands for any folders, ``*`` for any characters within a name.
MARKERS = ("**/_MANIFEST",)
#: Marks the tables that discovery made; it replaces no others.
DISCOVERED = "silt.discovered"
#: Column types by the kinds of JSON values they hold.
WIDENED = [({"BIGINT"}, "bigint"), ({"BIGINT", "DECIMAL", "DOUBLE", "FLOAT"}, "double"), ({"BOOLEAN"}, "boolean")]


def excluded(key: Column, patterns: tuple[str, ...]) -> Column:
    """Whether a key matches any of the file patterns."""
    meaning = {"**/": "(?:.*/)?", "**": ".*", "*": "[^/]*", "?": "[^/]"}

    def expression(pattern: str) -> str:
        return "".join(meaning.get(part, re.escape(part)) for part in re.split(r"(\*\*/|\*\*|\*|\?)", pattern))

    return key.rlike("^(?:" + "|".join(map(expression, patterns)) + ")$") if patterns else F.lit(False)


def catalog_name(name: Column) -> Column:
    """A name as catalogs like it: lower case, everything but letters and digits as ``_``."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}_]", "_")


def landed_records(spark: SparkSession, target: str, prefix: str = "", exclusions: tuple[str, ...] = MARKERS) -> DataFrame:
    """(table_name, folder, partitions, record) of every line below ``target`` that is a JSON object.

    ``folder`` is the table's own; ``partitions`` lists its ``name=value`` levels.
    """
    root = qualified(spark, target)
    lines = spark.read.option("recursiveFileLookup", "true").text(root)
    key = key_below(root, plain_path("_metadata.file_path"))
    below = key_segment("key", 1)
    # A file or a partition right below the target belongs to the target's own table.
    own = below.contains("=") | ~F.col("key").contains("/")
    return (lines.select(key.alias("key"), F.try_parse_json("value").alias("record"))
                 .where(~excluded(F.col("key"), exclusions) & F.schema_of_variant("record").startswith("OBJECT"))
                 .select(F.concat(F.lit(prefix), catalog_name(F.when(own, F.lit(root.rsplit("/", 1)[-1])).otherwise(below))).alias("table_name"),
                         F.when(own, F.lit(root)).otherwise(F.concat(F.lit(f"{root}/"), below)).alias("folder"),
                         F.regexp_extract_all("key", F.lit("([^/]+=[^/]*)/"), F.lit(1)).alias("partitions"), "record"))


def table_columns(records: DataFrame) -> DataFrame:
    """One row per column of each table: its type, the record fields it takes, and the records that have it.

    Names that differ in case or signs are one column.  A field called like a partition level
    gets ``_field`` appended, so that neither hides the other.
    """
    fields = records.select("table_name", "partitions", F.explode(F.try_variant_get("record", "$", "map<string, variant>")).alias("field", "value"))
    # One row per table, partition names, field and kind of value leaves each task.
    seen = fields.groupBy("table_name", F.transform("partitions", lambda p: catalog_name(F.substring_index(p, "=", 1))).alias("levels"), "field",
                          F.regexp_extract(F.schema_of_variant("value"), "^[A-Z]+", 0).alias("kind")).agg(F.count(F.lit(1)).alias("records"))
    name = catalog_name(F.col("field"))
    kinds = F.filter(F.collect_set("kind"), lambda kind: ~kind.isin("", "VOID"))
    widened = reduce(lambda otherwise, rule: F.when((F.size(kinds) > 0) & (F.size(F.array_except(kinds, F.array(*map(F.lit, sorted(rule[0]))))) == 0),
                                                    rule[1]).otherwise(otherwise), reversed(WIDENED), F.lit("string"))
    return seen.groupBy("table_name", F.when(F.array_contains("levels", name), F.concat(name, F.lit("_field"))).otherwise(name).alias("column_name")).agg(
        widened.alias("data_type"), F.array_sort(F.collect_set("field")).alias("fields"), F.sum("records").alias("records"))


def _typed(fields: list[str], kind: str) -> Column:
    """The record's value under any of ``fields``; objects and lists become JSON text."""
    def value(field: str) -> Column:
        quoted = field.replace("\\", "\\\\").replace("'", "\\'")
        return F.try_variant_get("record", f"$['{quoted}']", kind)

    return F.coalesce(*map(value, fields))


def declare_table(records: DataFrame, name: str, columns: list, levels: list[str], location: str) -> None:
    """Write a table's records in columns below ``location`` and declare it under ``name``."""
    spark = records.sparkSession
    if spark.catalog.tableExists(name) and not spark.sql(f"SHOW TBLPROPERTIES {name}").where(f"key = '{DISCOVERED}'").count():
        raise ValueError(f"table {name} exists and was not made by discovery")

    def level(wanted: str) -> Column:
        held = F.filter("partitions", lambda p: catalog_name(F.substring_index(p, "=", 1)) == wanted)
        return F.regexp_extract(F.get(held, 0), "^[^=]*=(.*)$", 1)

    rows = records.select(*[_typed(c.fields, c.data_type).alias(c.column_name) for c in columns], *[level(p).alias(p) for p in levels])
    if levels:
        dated_lake_sink(rows, location, levels)
    else:
        rows.write.mode("overwrite").parquet(location)
    declared = ", ".join([f"`{c.column_name}` {c.data_type}" for c in columns] + [f"`{p}` string" for p in levels])
    partitioned = f"PARTITIONED BY ({', '.join(f'`{p}`' for p in levels)})" if levels else ""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"CREATE TABLE {name} ({declared}) USING parquet {partitioned} LOCATION '{location}' TBLPROPERTIES ('{DISCOVERED}' = 'true')")
    if levels:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")


def lake_discovery(spark: SparkSession, targets: dict[str, str], location: str, exclusions: tuple[str, ...] = MARKERS) -> DataFrame:
    """Declare the tables found below each target folder, given with the prefix of its tables' names.

    Returns a row per table column: its type, whether it is a partition level, the records that
    have it, and the table's rows.  Table data goes to ``<location>/<table>``.
    """
    records = reduce(DataFrame.unionByName, [landed_records(spark, target, prefix, exclusions) for target, prefix in targets.items()])
    names = F.transform("partitions", lambda p: catalog_name(F.substring_index(p, "=", 1)))
    tables = records.groupBy("table_name", "folder").agg(F.count(F.lit(1)).alias("rows"), F.max(names).alias("levels")).collect()
    columns = table_columns(records).orderBy("table_name", "column_name").collect()
    report = []
    for table in sorted(tables):
        own = [c for c in columns if c.table_name == table.table_name]
        declare_table(landed_records(spark, table.folder, exclusions=exclusions), table.table_name, own, table.levels, f"{location}/{table.table_name}")
        report += [(table.table_name, c.column_name, c.data_type, False, c.records, table.rows) for c in own]
        report += [(table.table_name, level, "string", True, table.rows, table.rows) for level in table.levels]
    return spark.createDataFrame(report, "table_name string, column_name string, data_type string, is_partition boolean, "
                                         "records bigint, rows bigint")
