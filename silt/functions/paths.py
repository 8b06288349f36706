"""Object-key helpers for listings of a bucket: segments, prefixes and sync ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_segment(key, index: int) -> Column:
    """The 1-based ``/``-separated segment of a key, null when absent."""
    return F.get(F.split(_col(key), "/"), index - 1)


def key_segment_count(key) -> Column:
    return F.size(F.split(_col(key), "/"))


def key_remainder(key, segments: int) -> Column:
    """Everything after the first ``segments`` segments and their slashes."""
    return F.regexp_extract(_col(key), "^(?:[^/]*/){%d}(.*)$" % segments, 1)


def strip_prefix(c, prefix: str) -> Column:
    """Remove a leading literal prefix only (never other occurrences)."""
    c = _col(c)
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c)


def sync_id_from_key(key, folder: str = "manifests/", suffix: str = ".json") -> Column:
    """``manifests/<id>.json`` -> ``<id>``: the leading folder and trailing suffix go, only there."""
    c = strip_prefix(key, folder)
    return F.when(c.endswith(suffix), F.substring(c, F.lit(1), F.length(c) - len(suffix))).otherwise(c)


def sync_number(sync_id) -> Column:
    """The digits after ``sync_`` as a number, for ordering syncs; null when absent."""
    return F.regexp_extract(_col(sync_id), r"^sync_([0-9]+)$", 1).try_cast("bigint")


def plain_path(path) -> Column:
    """A file's path as the file system shows it; ``_metadata.file_path`` escapes spaces and signs."""
    return F.url_decode(F.replace(_col(path), F.lit("+"), F.lit("%2B")))
