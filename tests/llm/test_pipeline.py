"""The corpus pipeline as a whole, and columns of the caller that bear the stages' own names."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from silt.llm.sharding import kd_shards

OWN = ["hits", "items", "n_words", "dropped", "n_lines", "n_dropped", "keep_runs", "kept_text", "node", "leaves", "tie", "range", "width"]


@pytest.fixture(scope="module")
def prose():
    rng = random.Random(3)
    words = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 7))) for _ in range(900)]
    return [" ".join(rng.choice(words) for _ in range(120)) for _ in range(30)]


@pytest.fixture(scope="module")
def tables(spark, prose, tmp_path_factory):
    """Invented documents with one case for each stage."""
    root = str(tmp_path_factory.mktemp("corpus"))
    line = "\nThis very line stands at the end of many documents."
    texts = {k: text + (line if k < 8 else "") for k, text in enumerate(prose)}
    texts |= {100: prose[20] + " end", 101: "too short", 102: None, 103: prose[0] + " " + " ".join(prose[29].split()[:30])}
    docs = spark.createDataFrame([(k, t, "en", "s", len(t or "")) for k, t in texts.items()], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{root}/documents.parquet")
    item = " ".join(prose[10].split()[40:60])
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root, item


def test_each_stage_takes_effect(spark, tables):
    root, item = tables
    docs, seen = spark.read.parquet(f"{root}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        seen[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(seen["quality rules"]) == {*range(30), 100, 103}
    assert sum("This very line" in t for t in seen["line dedup"].values()) == 1
    assert set(seen["near-duplicate removal"]) == {*range(30), 103}
    clean = seen["benchmark decontamination"]
    assert item not in clean[10] and len(clean[10].split()) == 100 and clean[11] == seen["near-duplicate removal"][11]
    packed = corpus_pipeline.run(spark, root)
    assert packed.count() > 0


def test_columns_of_the_caller_stay(spark, tables):
    root, _ = tables
    docs = spark.read.parquet(f"{root}/documents.parquet").withColumns({name: F.concat(F.lit(name), "doc_id") for name in OWN})
    for name, stage in corpus_pipeline.STAGES[:-1]:
        rows = stage(spark, docs, root)
        assert rows.columns == docs.columns, name
        assert rows.where(" OR ".join(f"`{c}` <> concat('{c}', doc_id)" for c in OWN)).isEmpty(), name
    only = docs.select("doc_id", "text")
    assert all(stage(spark, only.withColumn("n_chars", F.lit(0)), root).count() for _, stage in corpus_pipeline.STAGES[:-1])
    placed = kd_shards(docs.withColumn("size", F.lit(5).cast("long")), {"id": F.col("doc_id")}, 5)
    assert placed.where(" OR ".join(f"`{c}` <> concat('{c}', doc_id)" for c in OWN)).isEmpty()
    shards = placed.groupBy("shard").agg(F.count(F.lit(1)).alias("n"), F.max("slot").alias("last")).collect()
    assert len(shards) == 5 and all(r.last == r.n - 1 and 5 <= r.n <= 9 for r in shards)


def test_tree_keeps_few_partitions(spark):
    items = spark.range(4000, numPartitions=4).select(F.col("id").alias("doc_id"), F.lit(10).cast("long").alias("size"))
    placed = kd_shards(items, {"id": F.col("doc_id")}, 13)
    assert placed.groupBy("shard").count().agg(F.max("count") - F.min("count")).first()[0] <= 40
    assert placed.rdd.getNumPartitions() <= 64
