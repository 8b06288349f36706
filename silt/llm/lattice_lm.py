"""Document likelihood under a subword lattice.

A text is a chain of subword pieces and one end mark.  Every piece has a probability, and a
word may be cut into pieces in many ways; its likelihood sums over all of them with a
forward recursion in log space.  No piece crosses white space, so a text's likelihood is the
product over its words, and each distinct word is worked out once for the whole corpus.

The pieces come from an existing tokenizer's vocabulary.  Their probabilities are learned
from all distinct training words.  Words of the corpus are pieces too: a word's own count,
less a discount, scores the cut that leaves it whole, and the discounts of all words pay for
the cuts into subwords.  All words together so have a probability of one.  Each language
has its own counts, so the language column should have few values.

Per document only the rarer words go through a shuffle.  The most frequent words, ``COMMON``
at most, are scored where the text is read.
"""

from __future__ import annotations

import base64
import math
import os
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from silt.llm.words import RunHashes, as_bytes
from silt.session import checkpoint_root
from silt.tables import read_table

#: Most words that are scored without a shuffle: a bound on what every task receives.
COMMON = 200_000
#: Distinct words a task gathers before it hands them on.
GATHERED = 400_000
#: Words whose cuts are summed in one go.
TOGETHER = 1024
#: How the tokenizer cuts text before it merges bytes.
CUTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Stands for the end of a text; no word is empty.
END = b""


def read_pieces(path: str) -> dict[bytes, int]:
    """Byte pieces and their ids from a rank file, one ``<base64> <id>`` a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def _counts(batches):
    """(language, word, times) over the training texts; words of other texts count 0."""
    counts: dict[str, Counter] = {}

    def rows():
        for language, words in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(words)), pa.array(words.keys(), pa.binary()), pa.array(words.values(), pa.int64())],
                names=["language", "word", "times"])

    for batch in batches:
        for held_out, language, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), as_bytes(batch.column(2))):
            own, words = counts.setdefault(language, Counter()), text.lower().split()
            if held_out:
                own.update(dict.fromkeys([*words, END], 0))
            else:
                own.update(words)
                own[END] += 1
            if sum(map(len, counts.values())) > GATHERED:
                yield from rows()
                counts.clear()
    yield from rows()


def _piece_counts(batches, pieces: dict[bytes, int]):
    """(language, piece, times) over the distinct training words once tokenized; id -1 is the end mark."""
    cut = tiktoken.Encoding("pieces", pat_str=CUTS, mergeable_ranks=pieces, special_tokens={})
    totals: dict[str, Counter] = {}
    for batch in batches:
        for language, word, times in zip(*(column.to_pylist() for column in batch.columns)):
            if times:
                own = totals.setdefault(language, Counter())
                own.update([-1] if word == END else cut.encode_ordinary(" " + word.decode()))
    for language, own in totals.items():
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(own)), pa.array(own.keys(), pa.int64()), pa.array(own.values(), pa.int64())],
                                         names=["language", "piece", "times"])


class Lattice:
    """All ways to spell words with the given pieces."""

    def __init__(self, pieces: list[bytes]):
        sizes = np.array([len(piece) for piece in pieces])
        ends = np.cumsum(sizes)
        hashes = RunHashes(b"".join(pieces))(ends - sizes, ends)
        self._order = np.argsort(hashes)
        self._hashes, self._longest = hashes[self._order], int(sizes.max())
        # Most runs of bytes are no piece; the first bits of their hash tell nearly all of them.
        self._begun = np.zeros(1 << 20, bool)
        self._begun[self._hashes >> np.uint64(44)] = True

    def log10(self, words: list[bytes], scores: np.ndarray) -> np.ndarray:
        """log10 of the probability that the pieces spell each word after a space, over all ways to cut it.

        ``scores`` holds the natural log of each piece's probability.
        """
        scores = scores[self._order]
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        firsts = np.cumsum(sizes) - sizes
        # Words of like size are worked out together; the shorter ones read on into what follows.
        runs = RunHashes(b" " + b" ".join(words) + b" " * int(sizes.max(initial=0)))
        result, by_size = np.zeros(len(words)), np.argsort(sizes, kind="stable")
        for k in range(0, len(words), TOGETHER):
            own = by_size[k:k + TOGETHER]
            result[own] = self._forward(runs, firsts[own], sizes[own], scores)
        return result / math.log(10)

    def _forward(self, runs: RunHashes, firsts: np.ndarray, sizes: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Log probability of all cuts of the ``sizes`` bytes from each of ``firsts``."""
        result = np.zeros(len(sizes))
        reached = np.full((len(sizes), self._longest), -np.inf)  # the latest ends, in turn
        reached[:, 0] = 0
        for end in range(1, int(sizes[-1]) + 1):
            active = np.searchsorted(sizes, end)  # sizes ascend; shorter words are done
            starts = np.arange(max(0, end - self._longest), end)
            hashes = runs(firsts[active:, None] + starts, firsts[active:, None] + end)
            row, column = np.nonzero(self._begun[hashes >> np.uint64(44)])
            wanted = hashes[row, column]
            place = np.minimum(np.searchsorted(self._hashes, wanted), len(scores) - 1)
            ways = np.full(hashes.shape, -np.inf)
            ways[row, column] = np.where(self._hashes[place] == wanted, scores[place], -np.inf)
            ways += reached[active:, starts % self._longest]
            top = ways.max(axis=1)
            total = top + np.log(np.exp(ways - top[:, None]).sum(axis=1))
            reached[active:, end % self._longest] = total
            result[active:][sizes[active:] == end] = total[sizes[active:] == end]
        return result


def _word_scores(batches, pieces: list[bytes], scores: dict[str, np.ndarray], unseen: np.ndarray):
    """Adds each word's lattice score in its language; scores are those of ``pieces`` and, last, of the end mark.

    ``unseen`` holds them for languages without training texts.
    """
    lattice = Lattice(pieces)
    for batch in batches:
        languages, words = np.array(batch.column(0).to_pylist(), object), np.array(batch.column(1).to_pylist(), object)
        values = np.zeros(len(words))
        for language in set(languages):
            own = scores.get(language, unseen)
            rows = np.flatnonzero((languages == language) & (words != END))
            values[rows] = lattice.log10(words[rows].tolist(), own[:-1])
            values[(languages == language) & (words == END)] = own[-1] / math.log(10)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values)], names=["language", "word", "times", "score"])


#: One row a document with what its common words give, then one for each rarer word.
PARTS = ("row long, doc_id long, held_out boolean, language string, word binary, n long, "
         "n_tokens long, n_known long, base_score double, score double")


def _parts(batches, common: dict[str, dict[bytes, tuple[bool, float, float]]]):
    for batch in batches:
        rows = []
        for row, doc_id, held_out, language, text in zip(*(batch.column(k).to_pylist() for k in range(4)), as_bytes(batch.column(4))):
            words, own = [*text.lower().split(), END], common.get(language, {})
            known, base, score = 0, 0.0, 0.0
            for word, n in Counter(words).items():
                if (found := own.get(word)) is None:
                    rows.append((row, None, None, language, word, n, None, None, None, None))
                else:
                    known += n * found[0]
                    base += n * found[1]
                    score += n * found[2]
            # A key that is no word, another for each row, deals these rows out evenly.
            rows.append((row, doc_id, held_out, language, b" %d" % row, None, len(words), known, base, score))
            if len(rows) > 100_000:
                yield _batch(rows)
                rows = []
        yield _batch(rows)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"row": pa.int64(), "doc_id": pa.int64(), "held_out": pa.bool_(), "language": pa.string(), "word": pa.binary(), "n": pa.int64(),
             "n_tokens": pa.int64(), "n_known": pa.int64(), "base_score": pa.float64(), "score": pa.float64()}
    columns = zip(*rows) if rows else [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], names=list(kinds))


def _discounted(times: Column, tokens: Column, distinct: Column, once: Column, twice: Column, rest: Column) -> Column:
    """log10 of a word's discounted share of ``tokens``, with the discounts dealt out by ``rest`` (a log10)."""
    discount = (once + 0.5) / (once + 2 * twice + 1)
    left = discount * distinct / tokens
    whole = F.greatest(times - discount, F.lit(0.0)) / tokens
    return (F.when(tokens == 0, rest).when(times == 0, rest + F.log10(left))
             .otherwise(F.log10(whole + left * F.pow(F.lit(10.0), rest))))


def _totals(times: str) -> list[Column]:
    """Tokens, distinct words, and words seen once and twice."""
    t = F.col(times)
    return [F.sum(t).alias("tokens"), *[F.count_if(seen).alias(name) for name, seen in (
        ("distinct", t > 0), ("once", t == 1), ("twice", t == 2))]]


def score_documents(docs: DataFrame, held_out: Column, language: Column, pieces_path: str, smoothing: float = 0.02) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): the log10 likelihood of its whole text, given its language.

    Rows where ``held_out`` is true (null counts as true) are scored but not learned from.
    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (smoothed word
    counts) and score (the lattice).  A null or empty text has one token, its end; a null
    language is a language of its own.  Repeated rows are scored and learned from each.
    """
    checkpoint_root(docs.sparkSession)
    pieces = read_pieces(pieces_path)
    usable = {p: i for p, i in pieces.items() if not (p[1:].split() != [p[1:]] and len(p) > 1) and p == p.lower()}
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"),
                        F.coalesce(held_out, F.lit(True)).alias("held_out"),
                        F.coalesce(language, F.lit("")).alias("language"), "text")

    counts = (texts.select("held_out", "language", "text").mapInArrow(_counts, "language string, word binary, times long")
                   .groupBy("language", "word").agg(F.sum("times").alias("times")).checkpoint())
    corpus = counts.groupBy("word").agg(F.sum("times").alias("everywhere"))
    tokens, distinct = (n or 0 for n in corpus.agg(*_totals("everywhere")[:2]).first())

    # At most one row for each language and piece.
    learned: dict[str, dict[int, int]] = {}
    for language_, piece, n in (counts.mapInArrow(partial(_piece_counts, pieces=pieces), "language string, piece long, times long")
                                      .groupBy("language", "piece").agg(F.sum("times")).toLocalIterator()):
        learned.setdefault(language_, {})[piece] = n

    def chances(seen: dict[int, int]) -> np.ndarray:
        total = sum(seen.values()) + smoothing * (len(usable) + 1)
        return np.log((np.array([seen.get(i, 0) for i in [*usable.values(), -1]]) + smoothing) / total)

    scores = partial(_word_scores, pieces=list(usable), scores={k: chances(seen) for k, seen in learned.items()}, unseen=chances({}))
    times, everywhere = F.col("times"), F.col("everywhere")
    own = _discounted(times, *map(F.col, ("tokens", "distinct", "once", "twice", "score")))
    words = (counts.mapInArrow(scores, "language string, word binary, times long, score double")
                   .join(counts.groupBy("language").agg(*_totals("times")), "language").join(corpus, "word")
                   .select("language", "word", "times", (everywhere > 0).alias("known"), own.alias("lattice"),
                           F.log10((everywhere + 1) / F.lit(float(tokens + distinct + 1))).alias("base")).checkpoint())
    least, room = 62, COMMON
    doublings = words.where(times > 0).groupBy(F.floor(F.log2("times")).alias("doubled")).count()
    for doubled, n in doublings.orderBy(F.desc("doubled")).collect():
        room -= n
        if room < 0:
            break
        least = doubled
    common: dict[str, dict] = {}
    for row in words.where(times >= 2**least).toLocalIterator():
        common.setdefault(row.language, {})[bytes(row.word)] = (row.known, row.base, row.lattice)

    n = F.col("n")
    parts = texts.mapInArrow(partial(_parts, common=common), PARTS)
    return (parts.join(words, ["language", "word"], "left").groupBy("row").agg(
                F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.max("n_tokens").alias("n_tokens"),
                F.sum(F.coalesce("n_known", n * F.col("known").cast("long"))).alias("n_known"),
                F.lit(tokens).cast("long").alias("train_tokens"),
                F.sum(F.coalesce("base_score", n * F.col("base"))).alias("base_score"),
                F.sum(F.coalesce("score", n * F.col("lattice"))).alias("score")).drop("row"))


def lattice_score_job(spark: SparkSession, tables_dir: str, pieces_path: str | None = None) -> DataFrame:
    """Scores of all documents, learned from six sevenths of them (chosen by a checksum of doc_id)."""
    path = pieces_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = read_table(spark, tables_dir, "documents")
    return score_documents(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.col("lang"), path)
