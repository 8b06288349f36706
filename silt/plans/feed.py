"""Parsing landed participant JSON lines, with quarantine for lines that do not parse.

Records are parsed with the declared document schema (no inference pass).  JSON member
types are checked through Spark's VARIANT parser, because the schema-driven reader turns
a number into text for a string field; a key must be a JSON string and ``age`` a JSON
integer to be taken.  Everything is a per-line column expression: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silt import session
from silt.functions.json import is_integer_type, variant_type
from silt.sources.schemas import PARTICIPANT_DOCUMENT
from silt.tables import read_table

SCAN_COLUMNS = ["file_key", "line_no", "status", "userId", "recordKeeperId", "planOwnerId", "age", "payout_total"]


def trimmed(line) -> Column:
    """The line without surrounding spaces and carriage returns."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, r"^[ \r]+|[ \r]+$", "")


def is_json_object(text: Column) -> Column:
    """True when the text is one complete JSON object.

    The parser stops after the first value and ignores what follows.  As the only element of a
    list and as the only member of an object, the text must end where the value does.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"x":'), text, F.lit("}")))
    alone = F.try_variant_get(listed, "$[1]", "variant").isNull() & member.isNotNull()
    return F.coalesce(text.startswith("{") & text.endswith("}") & variant_type(listed, "$[0]").startswith("OBJECT") & alone, F.lit(False))


def _string_member(v: Column, name: str) -> Column:
    return F.when(variant_type(v, f"$.{name}") == "STRING", F.try_variant_get(v, f"$.{name}", "string"))


def scan_lines(feed: DataFrame) -> DataFrame:
    """Per line: status (parsed or quarantined), keys, age and total payout, and either the whole
    ``record`` in the declared schema or the quarantined ``line``."""
    # A member name may occur twice in an object; one of its values counts.
    feed.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    lines = feed.select("file_key", "line_no", "line", trimmed("line").alias("text"))
    judged = lines.select("*", F.when(is_json_object(F.col("text")), F.try_parse_json("text")).alias("v"))
    v = F.col("v")
    accounts = F.try_variant_get(v, "$.accounts", "map<string, variant>")
    payouts = F.transform(F.map_values(accounts), lambda a: F.try_variant_get(a, "$.payoutAmount", "double"))
    total = F.aggregate(payouts, F.lit(None).cast("double"),
                        lambda acc, p: F.when(p.isNull(), acc).otherwise(F.coalesce(acc, F.lit(0.0)) + p))
    age = F.when(is_integer_type(variant_type(v, "$.age")), F.try_variant_get(v, "$.age", "bigint"))
    return judged.select(
        "file_key", "line_no", F.when(v.isNotNull(), "parsed").otherwise("quarantined").alias("status"),
        *[_string_member(v, name).alias(name) for name in ("userId", "recordKeeperId", "planOwnerId")],
        age.alias("age"), total.alias("payout_total"),
        F.when(v.isNotNull(), F.from_json("text", PARTICIPANT_DOCUMENT)).alias("record"),
        F.when(v.isNull(), F.col("line")).alias("line"))


def parse_lines(feed: DataFrame) -> DataFrame:
    """The report of :func:`scan_lines`: status, keys, age and total payout of each line."""
    return scan_lines(feed).select(*SCAN_COLUMNS)


def parsed_records(scanned: DataFrame) -> DataFrame:
    """Of scanned lines, the parsed ones as declared-schema documents, with their file and line number."""
    return scanned.where("status = 'parsed'").select("file_key", "line_no", "record.*")


def quarantined_lines(scanned: DataFrame) -> DataFrame:
    """Of scanned lines, the quarantined ones as they came."""
    return scanned.where("status = 'quarantined'").select("file_key", "line_no", "line")


def participant_feed_scan_job(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Parse every line once into a table with a folder per status; return its report columns."""
    output = output or session.work_dir(spark, "participant_feed_scan")
    scan_lines(read_table(spark, tables_dir, "participant_feed")).write.mode("overwrite").partitionBy("status").parquet(output)
    return spark.read.parquet(output).select(*SCAN_COLUMNS)


#: Per-line parse report.
PARTICIPANT_FEED_SCAN_SQL = r"""
WITH t AS (SELECT file_key, line_no, trim(line, ' ' || chr(13)) AS x FROM participant_feed),
v0 AS (SELECT *, coalesce(json_valid(x) AND json_type(CASE WHEN json_valid(x) THEN x END) = 'OBJECT', false) AS ok FROM t),
v AS (SELECT file_key, line_no, ok, CASE WHEN ok THEN x END AS x FROM v0)
SELECT file_key, line_no, CASE WHEN ok THEN 'parsed' ELSE 'quarantined' END AS status,
       CASE WHEN ok AND json_type(x, '$.userId') = 'VARCHAR' THEN json_extract_string(x, '$.userId') END AS userId,
       CASE WHEN ok AND json_type(x, '$.recordKeeperId') = 'VARCHAR' THEN json_extract_string(x, '$.recordKeeperId') END AS recordKeeperId,
       CASE WHEN ok AND json_type(x, '$.planOwnerId') = 'VARCHAR' THEN json_extract_string(x, '$.planOwnerId') END AS planOwnerId,
       CASE WHEN ok AND json_type(x, '$.age') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(x, '$.age') AS BIGINT) END AS age,
       CASE WHEN ok AND json_type(x, '$.accounts') = 'OBJECT' THEN
            (SELECT sum(TRY_CAST(json_extract(je.value, '$.payoutAmount') AS DOUBLE)) FROM json_each(x, '$.accounts') je) END AS payout_total
FROM v
"""
