"""License notices in documents, found by MinHash over overlapping text windows.

Windows of several sizes slide over a document, each at least twice as long as the templates it
looks for and overlapping, so every notice lies whole in some window.  A window and a template
meet if any of several minimum hashes agrees.  Their number follows from the least similarity
that a window around a notice can have, so that a notice is missed at most once in
``1 / MISSED`` times.  Every meeting is then checked on the exact shingles.

Shingles have five words, or one word in templates so short that a single changed word would
cost them more than a fifth of their five-word shingles.  Single words say little about their
order, so these templates must also hold their license's name as it is, with the words before
it before it and the words after it after it.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from silt.llm.words import ALPHANUMERIC, as_bytes, shingle_hashes, word_hashes
from silt.tables import read_table

#: Short notices and opening passages of common licenses.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the "
                  "GNU General Public License as published by the Free Software Foundation",
    "AGPL-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the "
                   "GNU Affero General Public License as published by the Free Software Foundation",
    "LGPL-notice": "This library is free software; you can redistribute it and/or modify it under the terms of the "
                   "GNU Lesser General Public License as published by the Free Software Foundation",
    "MIT": "Released under the MIT License",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    "BSD-text": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                "provided that the following conditions are met",
    "All-rights-reserved": "All rights reserved.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
SHINGLE, CONTAINED, MISSED = 5, 0.8, 1e-4
#: Words from which a template keeps this share of its shingles when one word changes.
LONG = math.ceil(SHINGLE / (1 - CONTAINED) - 1e-9) + SHINGLE - 1
#: A license's name counts as at most so many words, so a long one is no notice by itself.
NAMED = 2


def _versioned(name: str, *versions: str) -> list[str]:
    return [f"{name}{between}{version}" for version in versions for between in (" ", " v", " v. ", " version ")]


def _creative_commons() -> dict[str, list[str]]:
    """The names of the six licenses in all versions, and without one."""
    words = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
    spelled = {"NonCommercial": "Non-Commercial", "ShareAlike": "Share-Alike", "NoDerivatives": "NoDerivs"}
    out = {}
    for code in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        long = " ".join(words[c] for c in code.split("-"))
        other = " ".join(spelled.get(w, w) for w in long.split())
        names = [*(f"Creative Commons {name}" for name in dict.fromkeys((long, other))), f"CC {code}"]
        out[f"CC-{code}"] = names
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            out[f"CC-{code}-{version}"] = [f"{name}{between}{version}" for name in names for between in (" ", " License ")]
    return out


#: What licenses are called.
NAMES = _creative_commons() | {
    "AGPL-3.0": [*_versioned("GNU Affero General Public License", "3", "3.0"), *_versioned("AGPL", "3", "3.0"), "AGPLv3"],
    "AGPL-notice": ["GNU Affero General Public License", "GNU AGPL", "AGPL"],
    "Apache-2.0": [*_versioned("Apache License", "2", "2.0"), *_versioned("Apache Software License", "2", "2.0"), "Apache 2.0"],
    "Artistic-2.0": _versioned("Artistic License", "2.0"),
    "BSD": ["BSD License", "BSD"],
    "BSD-2-Clause": ["BSD 2-Clause", "2-Clause BSD", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause", "3-Clause BSD", "New BSD License", "Modified BSD License"],
    "BSL-1.0": ["Boost Software License"],
    "CC0-1.0": ["CC0 1.0", "CC0", "Creative Commons Zero"],
    "EPL-1.0": _versioned("Eclipse Public License", "1.0"),
    "EPL-2.0": _versioned("Eclipse Public License", "2.0"),
    "GFDL": ["GNU Free Documentation License"],
    "GPL-2.0": [*_versioned("GNU General Public License", "2", "2.0"), *_versioned("GPL", "2", "2.0"), "GPLv2"],
    "GPL-3.0": [*_versioned("GNU General Public License", "3", "3.0"), *_versioned("GPL", "3", "3.0"), "GPLv3"],
    "GPL-notice": ["GNU General Public License", "GNU GPL", "GPL"],
    "ISC": ["ISC License", "ISC"],
    "LGPL-2.1": [*_versioned("GNU Lesser General Public License", "2.1"), *_versioned("LGPL", "2.1"), "LGPLv2.1"],
    "LGPL-3.0": [*_versioned("GNU Lesser General Public License", "3", "3.0"), *_versioned("LGPL", "3", "3.0"), "LGPLv3"],
    "LGPL-notice": ["GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL"],
    "MIT": ["MIT License", "MIT"],
    "MPL-2.0": [*_versioned("Mozilla Public License", "2.0"), *_versioned("MPL", "2.0")],
    "Unlicense": ["Unlicense"],
    "Zlib": ["zlib License", "Zlib"],
}
#: Phrases that grant a license by its name.
GRANTS = ("under the terms of the {}", "License: {}", "SPDX-License-Identifier: {}", "{} Copyright",
          *(f"{verb} under {article}{{}}" for article in ("", "the ") for verb in (
              "licensed", "released", "distributed", "available", "published", "shared", "provided")))
WORDINGS = [(license, grant.format(name)) for license, names in NAMES.items() for name in names for grant in GRANTS] + [
    ("Public-domain", "released into the public domain"), ("Public-domain", "dedicated to the public domain")]
#: Shingles in the smallest block, and in the part of a text that is hashed at a time.
BLOCK, PART = 4, 1 << 15


@dataclass(frozen=True)
class _Template:
    name: str
    shingles: np.ndarray
    order: np.ndarray
    block: int
    minima: np.ndarray


def bands(shingles: int, block: int) -> int:
    """How many minimum hashes a template of this size needs to meet its window with near certainty."""
    similarity = max(1, CONTAINED * shingles) / (2 * block + (1 - CONTAINED) * shingles)
    return math.ceil(math.log(MISSED) / math.log(1 - similarity))


@lru_cache
def _seeds(count: int) -> np.ndarray:
    return np.random.RandomState(5).randint(1, 2**31, size=(count, 2)).astype(np.uint32).T


def _hashes(shingles: np.ndarray, count: int) -> np.ndarray:
    """``count`` independent 32-bit hashes of each shingle, one row a hash function."""
    seeds = _seeds(count)
    mixed = ((shingles >> 31) ^ shingles).astype(np.uint32)
    x = mixed[None] * (seeds[0] | np.uint32(1))[:, None] + seeds[1][:, None]
    return (x ^ (x >> np.uint32(15))) * np.uint32(0x2C1B3C6D)


def _words(text: str) -> np.ndarray:
    return word_hashes(text.encode(), ALPHANUMERIC)[0]


def _prepared(templates: list[tuple[str, str]]) -> list[_Template]:
    """The templates that are matched by five-word shingles."""
    out = []
    for name, text in templates:
        words = _words(text)
        if len(words) < LONG:
            continue
        shingles, order = np.unique(shingle_hashes(words, SHINGLE), return_index=True)
        block = BLOCK
        while block < len(shingles):
            block *= 2
        out.append(_Template(name, shingles, order, block, _hashes(shingles, bands(len(shingles), block)).min(axis=1)))
    return sorted(out, key=lambda t: t.block)


@dataclass(frozen=True)
class _Phrase:
    """A short template around the name of its license."""
    license: str
    lead: frozenset[int]
    tail: frozenset[int]
    reach: tuple[int, int]
    closes: bool


@dataclass(frozen=True)
class _Phrases:
    """Short templates by the words of the name in them, and for each block size every minimum hash that any has."""
    named: dict[bytes, list[_Phrase]]
    sizes: list[int]
    begins: np.ndarray
    firsts: np.ndarray
    minima: dict[int, list[np.ndarray]]


def _short(templates: list[tuple[str, str]]) -> _Phrases:
    """The templates that are matched by single words.

    One without a known license's name goes by any of its longest words, of which there are more
    than a notice may lack.
    """
    names = {_words(name).tobytes() for own in NAMES.values() for name in own}
    lengths = sorted({len(name) // 8 for name in names}, reverse=True)
    named, sized = {}, {}
    for license, text in templates:
        words, starts, ends = word_hashes(text.encode(), ALPHANUMERIC)
        if not len(words):
            raise ValueError(f"template {license} has no words")
        if len(words) >= LONG:
            continue
        places = [(at, at + n) for n in lengths for at in range(len(words) - n + 1) if words[at:at + n].tobytes() in names][:1]
        lacking = int((1 - CONTAINED) * len(words) + 1e-9)
        for first, end in places or [(k, k + 1) for k in np.argsort(starts - ends, kind="stable")[:lacking + 1].tolist()]:
            named.setdefault(words[first:end].tobytes(), []).append(_Phrase(
                license, frozenset(words[:first].tolist()), frozenset(words[end:].tolist()), (first, len(words) - end),
                text.endswith(".")))
        single, block = np.unique(shingle_hashes(words, 1)), BLOCK
        while block < len(words):
            block *= 2
        sized.setdefault(block, []).append(single)
    minima = {}
    for block, sets in sorted(sized.items()):
        firsts = np.cumsum([0, *map(len, sets)])[:-1]
        hashed = _hashes(np.concatenate(sets), max(bands(size, block) for size in set(map(len, sets))))
        minima[block] = [np.unique(own) for own in np.minimum.reduceat(hashed, firsts, axis=1)]
    firsts = np.array(sorted({int(np.frombuffer(name[:8], np.uint64)[0]) for name in named}), np.uint64)
    begins = np.zeros(1 << 16, bool)
    begins[firsts >> np.uint64(48)] = True
    return _Phrases(named, sorted({len(name) // 8 for name in named}, reverse=True), begins, firsts, minima)


def _minima(shingles: np.ndarray, count: int, blocks: list[int]):
    """(size, ``count`` minimum hashes of each block of that many shingles) for the ascending sizes ``blocks``."""
    minima = np.pad(_hashes(shingles, count), ((0, 0), (0, -len(shingles) % blocks[-1])), constant_values=np.uint32(2**32 - 1))
    size = 1
    for block in blocks:
        while size < block:
            minima, size = np.minimum(minima[:, 0::2], minima[:, 1::2]), 2 * size
        yield block, minima


def _meetings(shingles: np.ndarray, templates: list[_Template]):
    """(template, first, last) shingle places of the windows that share a minimum hash with a template."""
    count = max(len(t.minima) for t in templates)
    for size, minima in _minima(shingles, count, sorted({t.block for t in templates})):
        for template in templates:
            if template.block == size:
                meets = (minima[:len(template.minima)] == template.minima[:, None]).any(axis=0)
                for block in np.flatnonzero(meets):
                    yield template, max(0, block - 1) * size, (block + 2) * size


def _tables(phrases: _Phrases) -> dict[int, np.ndarray]:
    """For each block size and hash function, which upper halves of a minimum hash some phrase has."""
    tables = {}
    for block, known in phrases.minima.items():
        tables[block] = np.zeros((len(known), 1 << 16), bool)
        for table, values in zip(tables[block], known):
            table[values >> np.uint32(16)] = True
    return tables


def _near_phrases(words: np.ndarray, tables: dict[int, np.ndarray]) -> np.ndarray:
    """Whether each word lies in a window that shares a minimum hash with a phrase."""
    near = np.zeros(len(words), bool)
    blocks = list(tables)
    for at in range(0, len(words), PART):
        part = shingle_hashes(words[max(0, at - blocks[-1]):at + PART + blocks[-1]], 1)
        own = near[max(0, at - blocks[-1]):at + PART + blocks[-1]]
        for size, minima in _minima(part, max(map(len, tables.values())), blocks):
            table = tables[size]
            meets = table[np.arange(len(table))[:, None], minima[:len(table)] >> np.uint32(16)].any(axis=0)
            around = meets.copy()
            around[1:] |= meets[:-1]
            around[:-1] |= meets[1:]
            own |= np.repeat(around, size)[:len(own)]
    return near


def _phrases_found(words: np.ndarray, phrases: _Phrases, tables: dict[int, np.ndarray], closes) -> list[tuple[int, int, str, float]]:
    """Like :func:`_found`, for short templates; ``closes`` tells whether a sentence or line ends after a word."""
    places = []
    names = np.flatnonzero(phrases.begins[words >> np.uint64(48)])
    names = names[np.isin(words[names], phrases.firsts)]
    # No window of a text without any name can pass the check below, so it need not be hashed.
    for at in names[_near_phrases(words, tables)[names]].tolist() if len(names) else ():
        best: dict[str, tuple[float, int, int, int]] = {}
        for size in phrases.sizes:
            for phrase in phrases.named.get(words[at:at + size].tobytes(), ()) if at + size <= len(words) else ():
                start, end = max(0, at - phrase.reach[0]), at + size
                before, after = words[start:at].tolist(), words[end:end + phrase.reach[1]].tolist()
                held = min(size, NAMED) + len(phrase.lead.intersection(before)) + len(phrase.tail.intersection(after))
                share = held / (min(size, NAMED) + len(phrase.lead) + len(phrase.tail))
                if share >= CONTAINED:
                    first = next((start + k for k, word in enumerate(before) if word in phrase.lead), at)
                    last = max((end + k for k, word in enumerate(after) if word in phrase.tail), default=end - 1)
                    if not phrase.closes or closes(last):
                        best[phrase.license] = max(best.get(phrase.license, (0.0,)), (share, last - first, first, last))
        places += [(first, last, license, share) for license, (share, _, first, last) in best.items()]
    return places


def _copies(window: np.ndarray, template: _Template) -> list[tuple[int, int, float]]:
    """(first shingle, last shingle, share) of each copy of a template in a window.

    A copy ends where the template's shingles start over.  If no copy holds enough of them by
    itself, as when passages changed places, the window counts as one.
    """
    there = np.flatnonzero(np.isin(window, template.shingles))
    least = CONTAINED * len(template.shingles)
    if len(there) < least:
        return []
    order = template.order[np.searchsorted(template.shingles, window[there])]
    copies = [c for c in np.split(there, np.flatnonzero(np.diff(order) <= 0) + 1) if len(c) >= least]
    held = [(c, len(np.unique(window[c]))) for c in copies or [there]]
    return [(int(c[0]), int(c[-1]), n / len(template.shingles)) for c, n in held if n >= least]


def _found(shingles: np.ndarray, templates: list[_Template]) -> list[tuple[int, int, str, float]]:
    """(first word, last word, license, share of the template's shingles) of every place that holds a template."""
    places = []
    if not templates:
        return places
    overlap = 3 * templates[-1].block
    for at in range(0, len(shingles), PART):
        part = shingles[at:at + PART + overlap]
        for template, first, last in _meetings(part, templates):
            for a, b, share in _copies(part[first:last], template):
                places.append((at + first + a, at + first + b + SHINGLE - 1, template.name, share))
    return places


def _closest(found: list[tuple[int, int, str, float]], words: int) -> list[tuple[int, int, str, float]]:
    """``found`` without places that other licenses explain better.

    Notices of related licenses differ in a word or two, so one text can hold enough of several.
    A place is left out if a third of its words belong to others that are held more fully.
    """
    if len({name for _, _, name, _ in found}) < 2:
        return found
    numbers = {name: k for k, name in enumerate(dict.fromkeys(name for _, _, name, _ in found), 1)}
    owner, out = np.zeros(words, np.int32), []
    for place in sorted(found, key=lambda p: (-p[3], p[0] - p[1], p[0])):
        first, last, name, _ = place
        own = owner[first:last + 1]
        if 3 * np.count_nonzero((own != 0) & (own != numbers[name])) < len(own):
            own[own == 0] = numbers[name]
            out.append(place)
    return out


def _joined(found: list[tuple[int, int, str, float]]) -> list[tuple[int, int, str, float]]:
    """``found`` in the order of the text, overlaps of one license joined."""
    spans: dict[str, list] = {}
    for first, last, name, share in found:
        spans.setdefault(name, []).append((first, last, share))
    out = []
    for name, places in spans.items():
        start, end, share = None, -1, 0.0
        for a, b, s in sorted(places):
            if a > end:
                if start is not None:
                    out.append((start, end, name, share))
                start, end, share = a, b, s
            end, share = max(end, b), max(share, s)
        out.append((start, end, name, share))
    return sorted(out)


def _scan(batches, templates: list[_Template], phrases: _Phrases):
    tables = _tables(phrases)
    for batch in batches:
        rows = []
        for doc_id, text in zip(batch.column(0).to_pylist(), as_bytes(batch.column(1))):
            words, starts, ends = word_hashes(text, ALPHANUMERIC)

            def closes(word: int) -> bool:
                return word + 1 == len(words) or text[ends[word]:starts[word + 1]].strip(b" \t") != b""

            found = _phrases_found(words, phrases, tables, closes) if tables else []
            if len(words) >= SHINGLE:
                found += _found(shingle_hashes(words, SHINGLE), templates)
            for first, last, name, share in _joined(_closest(found, len(words))):
                start = len(text[:starts[first]].decode())
                rows.append((doc_id, name, start, start + len(text[starts[first]:ends[last]].decode()), share))
        kinds = (batch.schema.field(0).type, pa.string(), pa.int64(), pa.int64(), pa.float64())
        columns = zip(*rows) if rows else [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         names=["doc_id", "license", "start", "end", "contained"])


def find_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES,
                  wordings: list[tuple[str, str]] = WORDINGS) -> DataFrame:
    """One row for each notice in ``docs`` (doc_id, text): doc_id, license, start, end, contained.

    ``start`` and ``end`` (exclusive) count code points; ``contained`` is the share of the
    template's shingles that the place holds, 0.8 at least.  The (license, text) pairs of
    ``wordings`` are further templates.  A name alone is no notice, and a short template that
    ends in a full stop counts only where a sentence or line ends too ("All rights reserved.").
    Notices of one license that overlap are one row; of different licenses in one
    place, the one held most fully counts.  Null and empty texts have no rows; repeated rows give
    repeated results.
    """
    texts = docs.select("doc_id", "text")
    known = [*templates.items(), *wordings]
    return texts.mapInArrow(partial(_scan, templates=_prepared(known), phrases=_short(known)),
                            f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, license string, start long, end long, contained double")


def license_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in all documents."""
    return find_licenses(read_table(spark, tables_dir, "documents"))
