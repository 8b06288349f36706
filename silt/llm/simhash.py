"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Every bit of a fingerprint is the majority vote of a text's word shingles.  Fingerprints
within a small Hamming distance are found by the general pigeonhole principle: with the bits
in m groups and thresholds that sum to distance - m + 1, two such fingerprints stay within
the threshold of at least one group.

1. Equal fingerprints collapse to one, so thousands of exact copies cost one entry.
2. Counts of all bit pairs over all fingerprints show which bits move together.  Correlated
   bits share a group, which leaves the other groups more selective.
3. Dynamic programming spreads the thresholds over the groups so that the estimated number of
   list entries and candidate pairs is smallest.  A threshold of -1 skips a group.
4. Each fingerprint is listed under its bits of a group with up to half the threshold flipped.
   Entries that meet in a list are compared in full; only links within the distance count.

Lists of any length are compared in pairs of blocks, so no task holds more than two blocks,
and a list returns a tree of links, never all pairs.
"""

from __future__ import annotations

from functools import partial
from itertools import chain, combinations
from math import comb, exp, lgamma

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silt.llm.words import as_bytes
from silt.operators.graph import components_of_edges
from silt.session import checkpoint_root
from silt.tables import read_table

BITS = 64
SEED = 42
#: Shingles whose bits are counted at once.
VOTES = 1 << 16
#: Fingerprints in a block.
BLOCK = 4096
#: Cost of a list entry, which is shuffled and sorted, in comparisons of two fingerprints.
ENTRY_COST = 200
NO_ID = 2**63 - 1


def fingerprint(text: bytes, size: int = 3) -> int:
    """The fingerprint of the ``size``-word shingles of a text, repeats included; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(size, len(words))
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts, ends = (ends - lengths)[:len(words) - size + 1].tolist(), ends[size - 1:].tolist()
    votes = np.zeros(BITS, np.int64)
    for first in range(0, len(starts), VOTES):
        places = zip(starts[first:first + VOTES], ends[first:first + VOTES])
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in places], ">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(starts)).tobytes(), "big", signed=True)


def _fingerprints(batches, size: int):
    for batch in batches:
        prints = [fingerprint(text, size) for text in as_bytes(batch.column(1))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], names=["id", "fp"])


def _bits(prints: np.ndarray) -> np.ndarray:
    """One row of 64 zeros and ones per fingerprint; column k is the bit of value 2**k."""
    return np.unpackbits(prints.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def _pair_counts(batches):
    """How often two bits are set together, as rows (pair, n); pair BITS * BITS counts fingerprints."""
    both, rows = np.zeros((BITS, BITS)), 0
    for batch in batches:
        bits = _bits(batch.column(0).to_numpy()).astype(np.float32)
        both += bits.T @ bits
        rows += len(bits)
    counts = np.append(both.astype(np.int64).ravel(), rows)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(counts)), pa.int64()), pa.array(counts)], names=["pair", "n"])


def group_bits(joint: np.ndarray, groups: int) -> list[list[int]]:
    """Deal the bits to ``groups`` of nearly equal width, each bit next to those it moves with.

    ``joint`` holds the share of fingerprints that have both bits set.
    """
    p = np.diag(joint)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-12))
    together = np.abs((joint - np.outer(p, p)) / np.outer(spread, spread))
    free, dealt = list(range(BITS)), []
    for left in range(groups, 0, -1):
        group = [free.pop(0)]
        while len(group) < (len(free) + len(group)) // left:
            group.append(free.pop(int(np.argmax(together[np.ix_(group, free)].sum(axis=0)))))
        dealt.append(sorted(group))
    return dealt


def share_within(joint: np.ndarray, group: list[int], distance: int) -> float:
    """Estimated share of random pairs that differ in at most ``distance`` bits of ``group``.

    A beta-binomial distribution with the mean and variance that the counts of bit pairs give.
    """
    width = len(group)
    both = joint[np.ix_(group, group)]
    p = np.diag(both)
    one, none = p[:, None] - both, 1 - p[:, None] - p[None] + both
    differ = 2 * (both * none + one * one.T)
    mean = float(np.diag(differ).sum())
    share = mean / width
    if distance >= width or share < 1e-9:
        return 1.0
    variance = float(differ.sum()) - mean**2
    overlap = min(max((variance / (width * share * (1 - share)) - 1) / max(width - 1, 1), 1e-6), 1 - 1e-6)
    a, b = share * (1 / overlap - 1), (1 - share) * (1 / overlap - 1)

    def log_beta(x: float, y: float) -> float:
        return lgamma(x) + lgamma(y) - lgamma(x + y)

    return min(1.0, sum(comb(width, k) * exp(log_beta(k + a, width - k + b) - log_beta(a, b)) for k in range(distance + 1)))


def flips(threshold: int) -> int:
    """Bits to flip on both sides so that all within ``threshold`` meet."""
    return (threshold + 1) // 2


def plan_groups(joint: np.ndarray, n: int, distance: int) -> list[tuple[list[int], int]]:
    """(bits, threshold) of each group to list, the cheapest by estimate for ``n`` fingerprints."""

    def cost(group: list[int], threshold: int) -> float:
        if threshold < 0:
            return 0.0
        radius = flips(threshold)
        entries = n * sum(comb(len(group), k) for k in range(radius + 1))
        return ENTRY_COST * entries + n * n / 2 * share_within(joint, group, 2 * radius)

    plans = []
    for m in range(1, distance + 2):
        groups = group_bits(joint, m)
        # Thresholds are counted from -1, so m of them add up to distance + 1 steps.
        best: dict[int, tuple[float, tuple[int, ...]]] = {0: (0.0, ())}
        for group in groups:
            costs = [cost(group, t) for t in range(-1, distance + 1)]
            best = {total: min((best[total - step][0] + costs[step], best[total - step][1] + (step - 1,))
                               for step in range(min(total, distance + 1) + 1) if total - step in best)
                    for total in range(distance + 2)}
        price, thresholds = best[distance + 1]
        plans.append((price, [(g, t) for g, t in zip(groups, thresholds) if t >= 0]))
    return min(plans, key=lambda plan: plan[0])[1]


def _signed(bits) -> int:
    value = sum(1 << b for b in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _entries(prints: DataFrame, plan: list[tuple[list[int], int]]) -> DataFrame:
    """(list, id, fp): every fingerprint under its bits of each group, with few of them flipped."""

    def keys(number: int, group: list[int], threshold: int) -> Column:
        masked = F.col("fp").bitwiseAND(F.lit(_signed(group)))
        flipped = [_signed(bits) for k in range(flips(threshold) + 1) for bits in combinations(group, k)]
        return F.transform(F.array(*map(F.lit, flipped)), lambda f: F.xxhash64(F.lit(number), masked.bitwiseXOR(f)))

    lists = [keys(number, *part) for number, part in enumerate(plan)]
    return prints.select(F.explode(F.concat(*lists)).alias("list"), "id", "fp")


def _join(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give ``a`` and ``b`` the same root, pair by pair."""
    while True:
        x, y = root[a], root[b]
        apart = x != y
        if not apart.any():
            return
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while (root[root] != root).any():
            root[:] = root[root]


def _close_in_lists(lists: np.ndarray, prints: np.ndarray, distance: int) -> np.ndarray:
    """For entries sorted by list: the place of the entry that each is joined to, through any chain."""
    ends = np.searchsorted(lists, lists, side="right")
    root, here, step = np.arange(len(lists)), np.arange(len(lists)), 1
    while len(here := here[here + step < ends[here]]):
        near = here[np.bitwise_count(prints[here] ^ prints[here + step]) <= distance]
        _join(root, near, near + step)
        step += 1
    return root


def _links(batches, distance: int):
    """Links (id, fp, to_id, to_fp) among the entries (list, id, fp) of a partition sorted by list."""
    held = None
    for batch in chain(batches, [None]):
        rows = [column.to_numpy() for column in batch.columns] if batch is not None else [np.zeros(0, np.int64)] * 3
        held = rows if held is None else [np.concatenate(both) for both in zip(held, rows)]
        # The last list may go on in the next batch.
        whole = np.searchsorted(held[0], held[0][-1]) if batch is not None and len(held[0]) else len(held[0])
        (lists, ids, prints), held = [column[:whole] for column in held], [column[whole:] for column in held]
        root = _close_in_lists(lists, prints.view(np.uint64), distance)
        linked = np.flatnonzero(prints != prints[root])
        to = root[linked]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (ids[linked], prints[linked], ids[to], prints[to])],
                                         names=["id", "fp", "to_id", "to_fp"])


def close_fingerprints(prints: DataFrame, distance: int) -> DataFrame:
    """Links (id, fp, to_id, to_fp) that join all of ``prints`` (id, fp; no fp twice) within ``distance`` bits."""
    counts = prints.select("fp").mapInArrow(_pair_counts, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    found = np.zeros(BITS * BITS + 1, np.int64)
    for pair, n in counts.collect():
        found[pair] = n
    n = int(found[-1])
    plan = plan_groups(found[:-1].reshape(BITS, BITS) / max(n, 1), n, distance)

    entries = _entries(prints, plan)
    long_lists = (entries.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
                         .where("blocks > 1"))
    own = F.pmod(F.xxhash64("fp"), F.coalesce("blocks", F.lit(1))).cast("int")
    dealt = (entries.join(long_lists, "list", "left")
             .select("list", "id", "fp", own.alias("own"),
                     F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)).alias("other"))
             .select(F.when((F.col("own") == 0) & (F.col("other") == 0), F.col("list"))
                      .otherwise(F.xxhash64("list", F.least("own", "other"), F.greatest("own", "other"))).alias("list"), "id", "fp"))
    return (dealt.repartition("list").sortWithinPartitions("list")
                 .mapInArrow(partial(_links, distance=distance), "id long, fp long, to_id long, to_fp long"))


def near_duplicates(docs: DataFrame, size: int = 3, distance: int = 3) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, fingerprint (16 hexadecimal digits) and component_id.

    A to Z count as lower case and ASCII white space separates words.  A text of fewer than
    ``size`` words is one shingle; texts without words (null, empty) have the fingerprint zero,
    which links like any other.  Fingerprints link if at most ``distance`` bits differ, and
    component_id is the smallest doc_id that links reach.  Rows that share a doc_id are judged
    by their own texts.  A null doc_id gets the component of the documents it links with, null
    if none of them has an id.
    """
    checkpoint_root(docs.sparkSession)
    rows = (docs.select(F.col("doc_id").cast("long").alias("id"), "text")
                .mapInArrow(partial(_fingerprints, size=size), "id long, fp long").checkpoint())
    prints = rows.groupBy("fp").agg(F.coalesce(F.min("id"), F.lit(NO_ID)).alias("id")).select("id", "fp").checkpoint()
    links = close_fingerprints(prints, distance).select(
        F.struct("id", "fp").alias("a"), F.struct(F.col("to_id").alias("id"), F.col("to_fp").alias("fp")).alias("b"))
    linked = components_of_edges(links, "a", "b").select(F.col("node.fp").alias("fp"), F.col("component.id").alias("linked"))
    component = F.coalesce("linked", "first")
    of_print = (prints.withColumnRenamed("id", "first").join(linked, "fp", "left")
                      .select("fp", F.when(component != NO_ID, component).alias("component_id")))
    return rows.join(of_print, "fp").select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), BITS // 4, "0")).alias("fingerprint"),
                                            "component_id")


def simhash_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of all documents whose fingerprints of three-word shingles differ in at most three bits."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
