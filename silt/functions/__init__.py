"""Column expressions: built-in Spark functions only, so they stay inside whole-stage codegen."""

from silt.functions.dates import date_spine, floor_bucket, lagged_datenum, utc_date, week_start
from silt.functions.json import json_member_number, numeric_text, resolve_choice, member_or_text
from silt.functions.paths import (
    key_segment,
    key_segment_count,
    key_remainder,
    strip_prefix,
    sync_id_from_key,
    sync_number,
)

__all__ = [
    "date_spine",
    "floor_bucket",
    "json_member_number",
    "key_remainder",
    "key_segment",
    "key_segment_count",
    "lagged_datenum",
    "member_or_text",
    "numeric_text",
    "resolve_choice",
    "strip_prefix",
    "sync_id_from_key",
    "sync_number",
    "utc_date",
    "week_start",
]
