"""The filter audit against filters applied one after the other."""

import re
from collections import Counter
from itertools import permutations

from silt.llm.filter_audit import filter_audit, filter_audit_job


def expected(docs, labels):
    first, parts, want = {}, {}, {}
    for k, text, _ in docs:
        if k is not None:
            first[text or ""] = min(k, first.get(text or "", k))
    for k, text, lang in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": k is not None and first[text] < k}
        parts.setdefault(lang or "", []).append(({f for f in fails if fails[f]}, *labels.get(k, (False, False))))
    for part, rows in parts.items():
        booked, steps = Counter(), {}
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone, left = [r for r in left if f in r[0]], [r for r in left if f not in r[0]]
                booked[f] += len(gone)
                steps[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in r[0] for r in rows) - len(gone), sum(r[0] == {f} for r in rows),
                    sum(r[1] for r in gone), sum(r[2] for r in gone)]
        want |= {key: (*counts, booked[key[1][key[2] - 1]]) for key, counts in steps.items()}
    return want


def found(df):
    return {tuple(r[:3]): tuple(r[3:]) for r in df.collect()}


def test_every_order(spark):
    long = " ".join(f"word{k}" for k in range(120))
    texts = [long, long, long + " #", long.upper(), "short", "short", None, "", "a " * 150, "A " * 150 + "$", "é" * 9, long + " x"]
    docs = [(k, text, [None, "en", "de", ""][k % 4]) for k, text in enumerate(texts)]
    docs += [(20, long, "fr"), (20, long, "fr"), (21, "| once", "fr"), (21, "| once", "fr")]
    labels = {0: (True, False), 1: (True, True), 5: (False, True), 9: (True, True), 20: (True, False)}
    rows = [(k, int(q), int(t)) for k, (q, t) in labels.items()] + [(5, None, 1), (None, 1, 1), (99, 1, 1)]
    got = filter_audit(spark.createDataFrame(docs, "doc_id long, text string, lang string"),
                       spark.createDataFrame(rows, "doc_id long, quality int, toxic int"))
    assert found(got) == expected(docs, labels)


def test_null_ids_and_no_rows(spark):
    docs = spark.createDataFrame([(None, "same", "en"), (None, "same", "en"), (7, "same", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    rows = found(filter_audit(docs, labels))
    assert rows["en", "EABCD", 1][:2] == (2, 1) and rows["en", "ABCDE", 1][:2] == (0, 3)
    assert filter_audit(docs.where("false"), labels).count() == 0


def test_whole_tables(spark, tdir):
    docs = [tuple(r) for r in spark.read.parquet(f"{tdir}/documents.parquet").select("doc_id", "text", "lang").collect()]
    labels = {r.doc_id: (r.quality == 1, r.toxic == 1) for r in spark.read.parquet(f"{tdir}/labels.parquet").collect()}
    assert found(filter_audit_job(spark, tdir)) == expected(docs, labels)
