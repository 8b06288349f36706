"""SimHash groups against fingerprints compared pair by pair."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from silt.llm import simhash

DOCS = "doc_id long, text string, fp int, id string"


def expected(texts):
    prints = {}
    for k, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[k] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {k: k for k in prints}
    links = [pair for pair in combinations(prints, 2) if (prints[pair[0]] ^ prints[pair[1]]).bit_count() <= 3]
    for _ in prints:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    return {k: (f"{prints[k]:016x}", group[k]) for k in prints}


def found(df):
    return {r.doc_id: (r.fingerprint, r.component_id) for r in df.collect()}


def test_groups_equal_brute_force(spark):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choice("aeioulmnrst") for _ in range(5)) for _ in range(300)]
    texts = {k: " ".join(rng.choice(vocabulary) for _ in range(300)) for k in range(40)}
    texts |= {100 + k: texts[k % 10] + " tail" * (k // 10 + 1) for k in range(30)}
    texts |= {200: None, 201: "", 202: " \n\t", 203: "One two", 204: "one TWO", 205: "É ñ", 206: " ".join(texts.values()),
              207: "x" * 30000, -5: texts[3]}
    docs = spark.createDataFrame([(k, t, k, "x") for k, t in texts.items()], DOCS).repartition(3)
    assert found(simhash.near_duplicates(docs)) == expected(texts)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d", 0, ""), (1, "a b c d", 0, ""), (None, "a b c d", 0, ""), (None, "p q r s", 0, "")], DOCS)
    rows = sorted(((r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()), key=str)
    assert rows == [(1, 1), (1, 1), (None, 1), (None, None)]
    assert simhash.near_duplicates(docs.where("false")).count() == 0


@pytest.mark.parametrize("distance", [0, 1, 3, 5])
def test_long_lists_lose_no_link(spark, monkeypatch, distance):
    """Fingerprints that crowd around a few centres, compared in many small blocks."""
    monkeypatch.setattr(simhash, "BLOCK", 16)
    rng = random.Random(distance)
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 9))) for c in (0, 2**63 + 5, 2**40 - 1) for _ in range(80)}
    rows = [(k, p - (p >> 63 << 64)) for k, p in enumerate(sorted(prints))]
    links = simhash.close_fingerprints(spark.createDataFrame(rows, "id long, fp long"), distance).collect()
    values, got, want = np.array([p for _, p in rows]).view(np.uint64), np.arange(len(rows)), np.arange(len(rows))
    assert all((r.fp ^ r.to_fp) != 0 for r in links) and len(links) < 40 * len(rows)
    simhash._join(got, np.array([r.id for r in links], int), np.array([r.to_id for r in links], int))
    pairs = [p for p in combinations(range(len(rows)), 2) if np.bitwise_count(values[p[0]] ^ values[p[1]]) <= distance]
    simhash._join(want, *np.array(pairs, int).reshape(-1, 2).T)
    assert got.tolist() == want.tolist()


def test_thresholds_follow_the_pigeonhole_principle():
    even = np.full((64, 64), 0.25) + np.eye(64) / 4
    tied = even.copy()
    tied[:16, :16] = 0.5
    for joint in (even, tied):
        for n in (10, 10**5, 10**7, 10**10):
            plan = simhash.plan_groups(joint, n, 3)
            bits = [b for group, _ in plan for b in group]
            assert len(bits) == len(set(bits))
            # Skipped groups count as -1: thresholds must sum to distance - groups + 1.
            assert sum(threshold + 1 for _, threshold in plan) == 4
    assert sorted(map(len, simhash.group_bits(tied, 4))) == [16] * 4
    assert list(range(16)) in simhash.group_bits(tied, 4)


def test_job_returns_each_document(spark, tdir):
    got = simhash.simhash_job(spark, tdir)
    assert got.columns == ["doc_id", "fingerprint", "component_id"]
    assert got.count() == spark.read.parquet(f"{tdir}/documents.parquet").count()
    assert got.where(F.col("component_id") > F.col("doc_id")).isEmpty()
