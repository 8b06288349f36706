"""Corpus operators against brute force, on small rows built here and on odd rows."""

import hashlib
import itertools
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from silt.llm import (chat, decontaminate, lattice_lm, license_scan, line_dedup, near_dedup, packing, quality_rules,
                      secret_scan, sharding)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, hits int"
SPACES = " \t\n\x0b\f\r"


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def texts():
    """Invented prose with near copies, a shared line, empty, null, very long and repeated texts."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 7))) for _ in range(400)]
    prose = [" ".join(rng.choice(vocabulary) for _ in range(rng.randint(60, 160))) for _ in range(40)]
    shared = "A line that many documents repeat, with more than forty letters."
    rows = {k: p + ("\n" + shared.upper() + "  \n" if k % 3 == 0 else "") for k, p in enumerate(prose)}
    rows |= {100 + k: prose[k] + " and one more word" for k in range(10)}
    rows |= {200: None, 201: "", 202: " \n\t ", 203: "two words", 204: "two words", 205: "É ñ ß", 206: " ".join(prose), 207: prose[1], 208: "x" * 30000}
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(k, t, None if k % 5 == 0 else "en", "s", None, k) for k, t in texts.items()]
    return spark.createDataFrame(rows, DOCS).repartition(3).checkpoint()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates(docs, texts, empty):
    sets = {}
    for k, t in texts.items():
        w = (t or "").encode().lower().split()
        sets[k] = {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    group = {k: k for k in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_dedup.near_duplicates(docs, size=4).collect()}
    assert got == {k: (len(s), group[k], group[k] == k) for k, s in sets.items()}
    assert near_dedup.near_duplicates(empty).count() == 0


def test_small_sets_meet_larger_ones(spark):
    rows = []
    for k in range(400):
        words = [f"w{k}x{i}" for i in range(34)]
        rows += [(2 * k, " ".join(words[:27])), (2 * k + 1, " ".join(words[:(32, 33, 34)[k % 3]]))]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size=4).collect()
    similar = {29: True, 30: True, 31: False}
    larger = [r for r in found if r.doc_id % 2]
    assert {r.n_shingles for r in larger} == set(similar)
    assert [r.doc_id for r in larger if (r.component_id == r.doc_id - 1) != similar[r.n_shingles]] == []


def test_chains_of_shared_passages_form_no_cluster(spark, monkeypatch):
    """Each text shares one passage with the next: only neighbours are compared, not the whole chain."""
    def passage(k):
        return " ".join(f"p{k}w{i}" for i in range(30))

    rows = [(k, f"{passage(k)} {passage(k + 1)}") for k in range(40)]
    compare, largest = near_dedup._linked_within, []

    def watched(clusters, percent):
        largest.append(clusters.groupBy("cluster").count().agg(F.max("count")).first()[0] or 0)
        return compare(clusters, percent)

    monkeypatch.setattr(near_dedup, "_linked_within", watched)
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), size=4).collect()
    assert all(r.kept for r in found) and largest[0] == 2


def test_one_row_of_each_near_duplicate_group_stays(spark, texts):
    rows = [(1, texts[1]), (1, texts[1]), (1, texts[2]), (2, texts[1] + " more"), (3, texts[2]), (None, texts[1]),
            (None, texts[3]), (None, texts[3]), (4, None), (5, "")]
    left = near_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, left)) == Counter([(1, texts[1]), (1, texts[2]), (None, texts[3]), (4, None), (5, "")])


def test_line_dedup(docs, texts, empty):
    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(SPACES))
    lines = {k: (t or "").split("\n") for k, t in texts.items()}
    holders = {}
    for k, own in lines.items():
        for line in own:
            holders.setdefault(key(line), set()).add(k)
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    for k, own in lines.items():
        kept = [x for x in own if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == k]
        assert (got[k].n_lines, got[k].n_dropped, got[k].kept_text) == (len(own), len(own) - len(kept), "\n".join(kept))
        assert sum(run.length for run in got[k].keep_runs) == len(kept)
    assert sum(r.n_dropped for r in got.values()) == 13
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_quality_measures(docs, texts, empty):
    rows = {r.doc_id: r for r in quality_rules.apply_rules(docs).collect()}
    for k, t in texts.items():
        words, windows = _words(t), Counter()
        for i in range(len(words) - 2):
            windows[tuple(words[i:i + 3])] += 1
        again = {j for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
        assert (rows[k].n_words, rows[k].word_chars, rows[k].n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert rows[k].kept == (len(words) >= 50 and 2 * len(again) <= len(words))
    clashing = docs.withColumnRenamed("hits", "n_words")
    left = quality_rules.passing(clashing)
    assert left.columns == clashing.columns
    assert {(r.doc_id, r.text, r.n_words) for r in left.collect()} == {(k, t, k) for k, t in texts.items() if rows[k].kept}
    assert quality_rules.apply_rules(empty).count() == 0


def test_repeated_lines_are_a_share_of_the_lines(spark):
    def text(repeated):
        own = [" ".join(f"w{i}x{j}" for j in range(10)) for i in range(100 - repeated)]
        return "\n".join(own + ["one line of ten words that stands here many times"] * repeated)
    rows = spark.createDataFrame([(45, text(45)), (41, text(41)), (40, text(40))], "doc_id long, text string")
    judged = {r.doc_id: (r.n_lines, r.n_dup_lines, r.kept) for r in quality_rules.apply_rules(rows).collect()}
    assert judged == {45: (100, 44, False), 41: (100, 40, True), 40: (100, 39, True)}
    assert {r.doc_id for r in quality_rules.passing(rows).collect()} == {40, 41}


def test_decontamination(spark, docs, texts, empty):
    passage = " ".join(texts[2].split()[10:30]).upper()
    items = spark.createDataFrame([(1, passage), (2, "two words"), (3, None), (4, "not in there at all")], "item_id long, text string")
    rows = {r.doc_id: r for r in decontaminate.find_contamination(docs, items).collect()}
    assert rows[2].hits == list(range(10, 30)) and rows[2]["items"] == ["1"]
    assert rows[203].hits == [0, 1] and rows[203]["items"] == ["2"]
    assert {k for k, r in rows.items() if r["items"]} == {2, 102, 203, 204, 206} and len(rows) == len(texts)
    cut = {r.doc_id: r.text for r in decontaminate.cut_contamination(docs, items).collect()}
    assert set(texts) - set(cut) == {203, 204}
    assert cut[2].split() == texts[2].split()[:10] + texts[2].split()[30:]
    assert all(cut[k] == texts[k] for k in cut if not rows[k]["items"])
    assert decontaminate.find_contamination(empty, items).count() == 0
    assert decontaminate.find_contamination(docs, items.where("item_id = 3")).where("size(hits) > 0").count() == 0


def test_packing_is_an_exact_round_trip(docs, texts, empty):
    rows = packing.pack_documents(docs, lengths=(16, 64, 128)).collect()
    pieces = {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        pieces[r.doc_id] = pieces.get(r.doc_id, "") + r.text
    assert pieces == {k: t or "" for k, t in texts.items()}
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence, r.offset)):
        assert r.offset == ends.get(r.sequence, 0)
        ends[r.sequence] = r.offset + r.n_tokens
        assert ends[r.sequence] <= r.length and r.n_tokens == len(_words(r.text)) + 1
    assert packing.pack_documents(empty).count() == 0


def test_shards(docs, texts, empty):
    items = docs.select("doc_id", F.lit(10).cast("long").alias("size"), "lang")
    dims = {"id": F.col("doc_id"), "lang": sharding.text_code(F.col("lang"))}
    rows = sharding.kd_shards(items, dims, 4).collect()
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(r.doc_id for r in rows) == sorted(texts) and set(slots) == {0, 1, 2, 3}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 3
    assert sharding.kd_shards(empty.select("doc_id", F.col("n_chars").alias("size"), "lang"), dims, 4).count() == 0


def test_secrets(spark, empty):
    # Made-up credentials.
    rows = [(1, "é password: 'hunter22' end"), (2, "token=secret=abcdef TOKEN = \"abc\""), (3, "AKIA" + "Z9" * 9 + " AKIA12"),
            (4, "x" + "0a" * 12 + "g" + "f" * 23), (5, None), (6, ""), (7, "password=token\"='abcdefgh'")]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for k, text in rows:
        want = []
        for rule in secret_scan.RULES[:3]:
            pattern = rule.pattern.replace("{8,}", "+")
            want += [(m.start(), rule.kind, m.end()) for m in re.finditer(pattern, text or "") if len(m[m.lastindex or 0]) >= rule.shortest]
        assert got[k] == [(kind, start, end) for start, kind, end in sorted(want)]
    assert [len(got[k]) for k in range(1, 8)] == [1, 1, 1, 1, 0, 0, 0]
    assert secret_scan.find_secrets(empty).count() == 0


def test_licenses(spark, texts, empty):
    for name, notice in license_scan.TEMPLATES.items():
        rows = [(k, f"{texts[k]}\n{notice.upper()}.\n{texts[k + 1]}") for k in range(20)] + [(30, texts[3]), (31, None), (32, "")]
        found = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).where(F.col("license") == name).collect()
        assert sorted(r.doc_id for r in found) == list(range(20))
        assert {dict(rows)[r.doc_id][r.start:r.end].strip(".)\"") for r in found} == {notice.upper().strip(".)\"")}
    assert license_scan.find_licenses(empty).count() == 0


def test_licenses_in_usual_wordings(spark, texts):
    notices = {
        "This project is licensed under the MIT License": "MIT",
        "SPDX-License-Identifier: MIT": "MIT",
        "Licensed under the Apache License 2.0": "Apache-2.0",
        "Released under the Apache License, Version 2.0": "Apache-2.0",
        "This work is licensed under a Creative Commons Attribution 4.0 International License": "CC-BY-4.0",
        "Shared under CC BY-NC-SA 3.0": "CC-BY-NC-SA-3.0",
        "You may use it under the GNU Lesser General Public License, version 2.1": "LGPL-2.1",
        "All rights reserved.": "All-rights-reserved"}
    rows = [(k, f"{texts[k]}\n{notice}\n{texts[k + 1]}") for k, notice in enumerate(notices)] + [(100 + k, n) for k, n in enumerate(notices)]
    found = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(at + k, name) for at in (0, 100) for k, name in enumerate(notices.values())]
    own = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), {"mine": "rights reserved"}, []).collect()
    assert [(r.doc_id, r.license) for r in own] == [(7, "mine"), (107, "mine")]


def test_reworded_short_notices(spark, texts):
    # Made-up mentions and notices, between prose so that windows fall differently around them.
    cases = {"This code is offered under the MIT License": ["MIT"],
             "Our work is licensed under a GNU General Public License, version 3": ["GPL-3.0"],
             "the MIT License debate": [], "All rights reserved seats are taken": [], "ALL RIGHTS RESERVED": ["All-rights-reserved"],
             "the GNU General Public License, version 3, is long": [],
             "Redistributions and use in source and binary forms, with or without changes, are permitted "
             "provided that the following conditions are met": ["BSD-text"]}
    rows = [(100 * at + k, " ".join(texts[k].split()[:at]) + f"\n{text}\n{texts[k + 1]}") for at in range(40) for k, text in enumerate(cases)]
    found = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = [(100 * at + k, name) for at in range(40) for k, names in enumerate(cases.values()) for name in names]
    assert sorted((r.doc_id, r.license) for r in found) == want


def test_one_changed_word_never_loses_a_notice(spark, texts):
    notice = "Everyone may copy these recipes for free meals"
    own = notice.split()
    rows = [(k, " ".join([*texts[k].split(), *own[:k], "other", *own[k + 1:], *texts[k + 1].split()])) for k in range(len(own))]
    rows += [(10 + k, " ".join([*own[:k], "quite", "other", *own[k + 2:]])) for k in range(len(own) - 1)]
    found = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), {"recipes": notice}, []).collect()
    assert {r.doc_id: r.contained for r in found} == {k: 7 / 8 for k in range(len(own))}


def test_related_licenses_are_told_apart(spark, texts):
    gpl, agpl, lgpl = (license_scan.TEMPLATES[f"{name}-notice"] for name in ("GPL", "AGPL", "LGPL"))
    cases = [(gpl, ["GPL-notice"]), (agpl, ["AGPL-notice"]), (lgpl, ["LGPL-notice"]),
             (lgpl.replace("library", "program"), ["LGPL-notice"]),
             (f"{agpl}. {gpl}.", ["AGPL-notice", "GPL-notice"]), (f"{gpl}. {lgpl}.", ["GPL-notice", "LGPL-notice"]),
             ("This work is licensed under the GNU General Public License, version 2", ["GPL-2.0"])]
    rows = [(k, f"{texts[k]}\n{text}\n{texts[k + 1]}") for k, (text, _) in enumerate(cases)]
    found = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(k, name) for k, (_, names) in enumerate(cases) for name in names]


def test_lattice_sums_over_all_cuts():
    chances = {b" a": 0.2, b" ": 0.1, b"a": 0.2, b"b": 0.1, b"ab": 0.3, b" ab": 0.1}
    def total(text):
        return 1.0 if not text else sum(p * total(text[len(piece):]) for piece, p in chances.items() if text.startswith(piece))
    words = [b"babaab", b"a", b"ab", b"aabb", b"ab", b"bbbbbbbbb"]
    scores = lattice_lm.Lattice(list(chances)).log10(words, np.log(list(chances.values())))
    assert 10 ** scores == pytest.approx([total(b" " + word) for word in words])


def test_document_scores(docs, texts, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    held_out = F.col("doc_id") % 7 == 2
    rows = lattice_lm.score_documents(docs, held_out, F.col("lang"), path).collect()
    tokens = {k: [*(t or "").encode().lower().split(), b""] for k, t in texts.items()}
    counts = Counter(w for k, own in tokens.items() if k % 7 != 2 for w in own)
    n, v = sum(counts.values()), len(counts)
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens, r.held_out) == (len(own), sum(counts[w] > 0 for w in own), n, r.doc_id % 7 == 2)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own))
        assert math.isfinite(r.score) and r.score < 0
    assert lattice_lm.score_documents(empty, held_out, F.col("lang"), path).count() == 0


def _cost(given, roles):
    total, before = 0, 0
    for a, b in zip(given, roles):
        total, before = total + chat._step(before, a, b)[0], b
    return total + chat._ending(before)


def test_role_repair_has_the_least_cost():
    for given in itertools.product(range(4), repeat=4):
        best = min(_cost(given, roles) for roles in itertools.product((1, 2, 3), repeat=4))
        assert _cost(given, chat.repair(list(given))) == best


def test_rendered_conversations(spark):
    # Made-up chat turns; the first conversation is long enough to be cut between tasks.
    rng = random.Random(2)
    rows = [(1, i, rng.choice(["user", "assistant", "system", None, "Bot"]), f"t{i}") for i in range(600)]
    rows += [(2, 0, "user", "hi"), (2, 0, "user", "hi"), (None, None, None, None), (3, 0, "assistant", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    out = chat.format_conversations(turns).collect()
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(out) == len(rows)
    numbers = {name: k for k, name in enumerate(chat.ROLES, 1)}
    for conv in {r.conv_id for r in out}:
        own = [r for r in out if r.conv_id == conv]
        given, roles = [numbers.get(r.role, 0) for r in own], [numbers[r.new_role] for r in own]
        assert _cost(given, roles) == _cost(given, chat.repair(given))
        marks = re.findall(r"<\|(\w+)\|>", "".join(r.piece for r in own))
        assert marks[1::2] == ["end"] * (len(marks) // 2) and marks[-2] == "assistant"
        before = 0
        for name in marks[::2]:
            assert numbers[name] in chat.FOLLOWS[before]
            before = numbers[name]
    assert chat.format_conversations(turns.where("conv_id = 9")).count() == 0


def test_documents_without_hits_share_the_digest_of_nothing(tdir, spark):
    digest = {r.items_sha256 for r in decontaminate.decontamination_job(spark, tdir).where("n_items = 0").collect()}
    assert digest == {hashlib.sha256(b"").hexdigest()}


def test_blocks_of_copies_give_few_links(spark, monkeypatch):
    """A large group costs about one link a class, not one for each block it is compared with."""
    monkeypatch.setattr(near_dedup, "BLOCK", 5)
    rows = [(1, k, 3, [7, 8, 9]) for k in range(60)]
    found = near_dedup._linked_within(spark.createDataFrame(rows, "cluster long, id long, n long, vals array<long>"), 80).collect()
    reached, grown = {0}, True
    while grown:
        more = {x for r in found if {r.id, r.root} & reached for x in (r.id, r.root)}
        grown = not more <= reached
        reached |= more
    assert reached == set(range(60)) and len(found) <= 60 + 12 * 11 / 2
