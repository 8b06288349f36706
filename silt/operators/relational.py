"""Grouping, ranking and ordering operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cs):
    return [F.col(c) if isinstance(c, str) else c for c in cs]


def group_count_mean(df: DataFrame, keys: list[str], count_col: str, mean_col: str,
                     count_name: str = "count", mean_name: str = "mean") -> DataFrame:
    """Count non-null ``count_col`` and average non-null ``mean_col`` per key; null keys group."""
    return df.groupBy(*keys).agg(F.count(count_col).alias(count_name), F.avg(mean_col).alias(mean_name))


def group_max(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Maximum of each column separately per key; all-null gives null."""
    return df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in cols])


def filtered_sum(df: DataFrame, keys: list[str], predicate: Column, value: str, name: str) -> DataFrame:
    """Sum ``value`` per key over rows matching ``predicate``; keys without one are absent."""
    return df.where(predicate).groupBy(*keys).agg(F.sum(value).alias(name))


def distinct_rows(df: DataFrame) -> DataFrame:
    return df.dropDuplicates()


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Each key's row with the greatest ``order`` (a lexicographic tuple).

    Runs as a hash aggregate with ``max_by``: partial aggregation combines rows before the
    shuffle, so a key with very many rows does not land whole in one task.  Struct
    comparison ranks nulls lowest.
    """
    payload = [c for c in df.columns if c not in keys]
    ordering = F.struct(*order)
    if not payload:
        return df.dropDuplicates(keys)
    agg = df.groupBy(*keys).agg(F.max_by(F.struct(*payload), ordering).alias("_row"))
    return agg.select(*keys, "_row.*")


def rank_latest(df: DataFrame, partition: list[str], order: str) -> DataFrame:
    """Keep every row tied for the greatest ``order`` in its partition (nulls rank last)."""
    w = Window.partitionBy(*partition).orderBy(F.col(order).desc_nulls_last())
    return df.withColumn("_rnk", F.rank().over(w)).where("_rnk = 1").drop("_rnk")


def latest_by(df: DataFrame, order: str, tiebreak: str) -> DataFrame:
    """The single newest row; the smallest ``tiebreak`` wins a tie (a distributed top-1)."""
    return df.orderBy(F.col(order).desc(), F.col(tiebreak).asc()).limit(1)


def sort_desc(df: DataFrame, col: str, *tiebreak) -> DataFrame:
    return df.orderBy(F.col(col).desc(), *_cols(tiebreak))


def top_k(df: DataFrame, order: list[Column], k: int = 10, rank_name: str | None = None) -> DataFrame:
    """The first ``k`` rows in ``order``; planned as a distributed take-ordered."""
    out = df.orderBy(*order).limit(k)
    if rank_name:
        out = out.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return out


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows per group.  ``row_number() <= k`` plans as a window group limit,
    which also trims each group before the shuffle."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).where(F.col(rank_name) <= k)


def left_enrich(base: DataFrame, sides: list[DataFrame], keys: list[str]) -> DataFrame:
    """Chained left equi-joins on one key; null key parts never match.

    Each side must be unique per key (aggregate it first), so no base row multiplies.
    All joins share one key, so they share one partitioning of ``base``.
    """
    out = base
    for side in sides:
        out = out.join(side, on=keys, how="left")
    return out
