"""What counts as a word, a line key or a shingle, as Spark expressions and as numpy code.

Only the letters A to Z are lower-cased, and only ASCII white space separates words, so a
text means the same to the expressions and to the numpy code.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave other letters alone; pure ASCII texts take the fast path."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER))


def split_words(text: Column, separators: str = r"[ \t-\r]+") -> Column:
    """The words of a text between runs of ``separators``; null gives no words."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), separators), lambda w: w != "")


def two_hashes(value: Column) -> tuple[Column, Column]:
    """Two independent 64-bit hashes, together safe against chance collisions."""
    return F.xxhash64(value), F.xxhash64(F.lit(1), value)


def settled(df: DataFrame, *names: str) -> DataFrame:
    """``df`` with the columns ``names`` last, each worked out once per row.

    A filter on a computed column is pushed below the projection that computes it, which
    repeats the work, within lambdas even once per element.  No filter passes this generator.
    """
    others = [c for c in df.columns if c not in names]
    return df.select(*others, F.explode_outer(F.array(F.struct(*names))).alias("_settled")).select(*others, "_settled.*")


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with the columns ``used``, and all others together in ``_others``, safe from columns of the same names."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in used]
    return docs.select(*used, F.struct(*others).alias("_others"))


def put_back(df: DataFrame, columns: list[str], *used: str) -> DataFrame:
    """``df`` with the columns that :func:`set_aside` took from a table of these ``columns``."""
    return df.select(*[F.col(c) if c in used else F.col(f"_others.`{c}`").alias(c) for c in columns])


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTES = np.arange(256, dtype=np.uint8)
_LOWERED = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
_CODES = _mixed((_LOWERED.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))
#: Bytes of words between white space, and of words made of letters and digits.
SPACED = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
ALPHANUMERIC = (_BYTES >= 128) | ((_LOWERED >= 97) & (_LOWERED <= 122)) | ((_BYTES >= 48) & (_BYTES <= 57))
_BASE = 0xD6E8FEB86659FD93
_UNBASE = pow(_BASE, -1, 2**64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for at least ``n`` places."""
    if len(_powers[0]) < n:
        n = max(n, 1 << 16)
        for k, base in enumerate((_BASE, _UNBASE)):
            steps = np.full(n, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.cumprod(steps)
    return _powers[0], _powers[1]


class RunHashes:
    """Hashes of any runs of bytes of a text, each in constant time; A to Z count as lower case."""

    def __init__(self, text: bytes):
        raw = np.frombuffer(text, np.uint8)
        powers, self._inverses = _powers_to(len(raw) + 1)
        self._sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_CODES[raw] * powers[:len(raw)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self._sums[ends] - self._sums[starts]) * self._inverses[starts])


def word_hashes(text: bytes, inside: np.ndarray = SPACED) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, start, end) of each word; ``inside`` says which bytes belong to words."""
    raw = np.frombuffer(text, np.uint8)
    edges = np.flatnonzero(np.diff(inside[raw], prepend=False, append=False))
    starts, ends = edges[0::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), starts, ends
    return RunHashes(text)(starts, ends), starts, ends


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """One non-negative hash for each run of ``size`` words; a shorter text is one shingle, no words none."""
    if not len(words):
        return np.zeros(0, np.int64)
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[k:len(words) - size + 1 + k]
    return (_mixed(total) >> np.uint64(1)).astype(np.int64)


def as_bytes(column) -> Iterator[bytes]:
    """The texts of an Arrow column as UTF-8, null as empty."""
    for value in column.cast("binary"):
        yield value.as_py() or b""
