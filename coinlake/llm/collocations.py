"""Phrases whose words stand together far more often than chance would have it.

Counting goes from words to longer phrases. A phrase of k words is the pair of
the two phrases of k - 1 words that overlap in it, so one step serves every
length: rank the frequent phrases, write the texts as sequences of ranks, and
count neighbouring ranks. Frequent phrases have low ranks, so most pairs fall
into few square tiles of the table of all pairs; those are counted in arrays
that the ranks address directly, and the thin rest by sorting.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinlake.llm.common import PLACE, mixed, stored

RANKED = 1 << 20  # phrases of one length that get a rank, at most (8 bytes each in every worker)
TILE = 10  # bits of a rank within a tile
DENSE = 1 << 15  # pairs from which a tile is counted as an array
CHUNK = 1 << 21  # positions counted at a time
BLOCK = 1 << 18  # positions looked up at a time
SLICE = 1 << 20  # bytes of a text split at a time
WORDS = 1 << 19  # different words a task counts before it hands them on

_BREAK = b"\xff"  # in no UTF-8 text
_ENDS = b".,;:!?\n\x0b\x0c\r"
_UPPER = bytes(range(ord("A"), ord("Z") + 1))
_PLAIN = bytes.maketrans(_UPPER + _ENDS, _UPPER.lower() + _BREAK * len(_ENDS))
_TOP = np.uint64(1 << 63)  # set in every key, so that no key is a rank


def words_and_breaks(text: bytes | None) -> Iterator[list[bytes]]:
    """The words of a text with a break between pieces, in lists cut at breaks."""
    plain, at = (text or b"").translate(_PLAIN), 0
    while at < len(plain):
        end = plain.find(_BREAK, at + SLICE)
        end = len(plain) if end < 0 else end
        yield plain[at:end].replace(_BREAK, b" " + _BREAK + b" ").split()
        at = end


def _texts(batch: pa.RecordBatch) -> Iterator[tuple[str, bytes | None]]:
    for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
        yield lang, text.as_py()


def _word_keys(lang: str, words: list[bytes]) -> np.ndarray:
    digest = partial(xxhash.xxh3_64_intdigest, seed=xxhash.xxh3_64_intdigest(lang))
    return np.fromiter(map(digest, words), dtype=np.uint64, count=len(words)) | _TOP


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return mixed(mixed(left * PLACE[0]) + right * PLACE[2]) | _TOP


@dataclass
class Ranks:
    """Numbers of frequent phrases from 1 on, by falling frequency.

    Phrases without a rank have the id 0 if all frequent ones are ranked, and
    otherwise their own key: they may be frequent, so they are still counted.
    """

    keys: np.ndarray
    complete: bool

    def __post_init__(self):
        order = np.argsort(self.keys)
        self._sorted, self._rank = self.keys[order], (order + 1).astype(np.uint64)

    def ids(self, keys: np.ndarray) -> np.ndarray:
        rest = np.zeros_like(keys) if self.complete else keys
        if not len(self.keys):
            return rest
        at = np.minimum(np.searchsorted(self._sorted, keys), len(self.keys) - 1)
        return np.where(self._sorted[at] == keys, self._rank[at], rest)

    def keys_of(self, ids: np.ndarray) -> np.ndarray:
        ranked = ids < _TOP
        out = ids.copy()
        out[ranked] = self.keys[ids[ranked].astype(np.int64) - 1]
        return out

    @property
    def width(self) -> str:
        return "<u4" if self.complete else "<u8"


def ranks_of(frequent: DataFrame, most: int) -> Ranks:
    """Ranks for the ``most`` most frequent rows of ``key, n``, a few less where
    a whole range of counts would not fit."""
    level = F.floor(F.log2("n") * 8)
    sizes = frequent.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    total, least = 0, None
    for row in sizes:
        if total + row["count"] > most:
            break
        total, least = total + row["count"], row["level"]
    if least is None:
        return Ranks(np.empty(0, np.uint64), not sizes)
    table = frequent.where(level >= least).select("key", "n").toArrow()
    key, n = table["key"].to_numpy(), table["n"].to_numpy()
    return Ranks(key[np.lexsort((key, -n))].view(np.uint64), least == sizes[-1]["level"])


def count_pairs(ids: np.ndarray, dense: int = DENSE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``left, right, count`` of the neighbours in ``ids``, none of which is 0."""
    both = (ids[:-1] != 0) & (ids[1:] != 0)
    left, right = ids[:-1][both], ids[1:][both]
    found = []
    ranked = (left < _TOP) & (right < _TOP)
    if not ranked.all():  # too rare for a rank, or past the last one
        a, b = left[~ranked], right[~ranked]
        _, first, n = np.unique(_pair_keys(a, b), return_index=True, return_counts=True)
        found.append((a[first], b[first], n))
        left, right = left[ranked], right[ranked]
    if len(left):
        side = int(max(left.max(), right.max())) >> TILE
        tile = ((left >> np.uint64(TILE)) * np.uint64(side + 1) + (right >> np.uint64(TILE))).astype(np.int64)
        for t in np.flatnonzero(np.bincount(tile) >= dense):
            inside = tile == t
            corner = [np.uint64(x << TILE) for x in divmod(int(t), side + 1)]
            cell = (left[inside] - corner[0]) << np.uint64(TILE) | (right[inside] - corner[1])
            n = np.bincount(cell.astype(np.int64))
            cell = np.flatnonzero(n)
            found.append(((cell >> TILE).astype(np.uint64) + corner[0], (cell & (1 << TILE) - 1).astype(np.uint64) + corner[1], n[cell]))
            left, right, tile = left[~inside], right[~inside], tile[~inside]
        code, n = np.unique(left << np.uint64(32) | right, return_counts=True)
        found.append((code >> np.uint64(32), code & np.uint64((1 << 32) - 1), n))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (left, right, np.empty(0, np.int64))


def _sequences(held: list[np.ndarray], width: str) -> pa.RecordBatch:
    """One row of ids; of several 0 in a row, one is enough."""
    ids = np.concatenate([np.zeros(0, np.uint64), *held])
    ids = ids[(ids != 0) | np.r_[True, ids[:-1] != 0][: len(ids)]]
    return pa.RecordBatch.from_arrays([pa.array([ids.astype(width).tobytes()], pa.binary())], ["ids"])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words per language, and of all words under null."""
    counts: dict[str, Counter] = defaultdict(Counter)

    def rows() -> Iterator[pa.RecordBatch]:
        for lang, found in counts.items():
            found.pop(_BREAK, None)
            words, n = [None, *found], [found.total(), *found.values()]
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), pa.array(words, pa.binary()), pa.array(n, pa.int64())], ["lang", "word", "n"])
        counts.clear()

    for batch in batches:
        for lang, text in _texts(batch):
            for words in words_and_breaks(text):
                counts[lang].update(words)
            if sum(map(len, counts.values())) >= WORDS:
                yield from rows()
    yield from rows()


def _word_sequences(docs: DataFrame, ranks: Ranks) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for lang, text in _texts(batch):
                for words in words_and_breaks(text):
                    ids = ranks.ids(_word_keys(lang, words))
                    if not ranks.complete:
                        ids[ids == _word_keys(lang, [_BREAK])[0]] = 0
                    held += [np.zeros(1, np.uint64), ids]
                    size += len(ids)
                    if size >= CHUNK:
                        yield _sequences(held, ranks.width)
                        held, size = [], 0
        yield _sequences(held, ranks.width)

    return docs.mapInArrow(encode, "ids binary")


def _longer_sequences(sequences: DataFrame, before: Ranks, ranks: Ranks) -> DataFrame:
    """Sequences of phrases one word longer than those of ``sequences``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.column(0):
                old = np.frombuffer(row.as_py(), before.width)
                ids = np.zeros(max(0, len(old) - 1), np.uint64)
                for start in range(0, len(ids), BLOCK):
                    part = old[start : start + BLOCK + 1].astype(np.uint64)
                    at = np.flatnonzero((part[:-1] != 0) & (part[1:] != 0))
                    ids[start + at] = ranks.ids(_pair_keys(before.keys_of(part[at]), before.keys_of(part[at + 1])))
                yield _sequences([ids], ranks.width)

    return sequences.mapInArrow(encode, "ids binary")


def _frequent_pairs(sequences: DataFrame, ranks: Ranks, least: int) -> DataFrame:
    """``key, left, right, n`` of neighbours that occur ``least`` times or more.

    Ranks are shuffled rather than keys, as they compress well."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.column(0):
                counted = count_pairs(np.frombuffer(row.as_py(), ranks.width).astype(np.uint64))
                rows = pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in counted], ["left", "right", "n"])
                yield from (rows.slice(at, BLOCK) for at in range(0, rows.num_rows, BLOCK))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (ranks.keys_of(batch.column(c).to_numpy().view(np.uint64)) for c in (0, 1))
            keys = [pa.array(x.view(np.int64)) for x in (_pair_keys(left, right), left, right)]
            yield pa.RecordBatch.from_arrays([*keys, batch.column(2)], ["key", "left", "right", "n"])

    counts = sequences.mapInArrow(count, "left long, right long, n long").groupBy("left", "right").agg(F.sum("n").alias("n"))
    return counts.where(F.col("n") >= least).mapInArrow(keyed, "key long, left long, right long, n long")


def _with_word_keys(words: DataFrame) -> DataFrame:
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [_word_keys(lang, [word])[0] for lang, word in zip(*(c.to_pylist() for c in batch.columns[:2]))]
            yield pa.RecordBatch.from_arrays([pa.array(np.array(keys, np.uint64).view(np.int64)), *batch.columns], ["key", *batch.schema.names])

    return words.mapInArrow(keyed, "key long, lang string, word binary, n long")


def _lowest_cut(n: Column) -> Column:
    """The cut of a phrase (``heads``, ``tails``: counts of its first and last
    1, 2, .. words) with the lowest score, the first among equals."""

    def cut(k: Column) -> Column:
        head, tail = F.element_at("heads", k), F.element_at("tails", F.size("heads") - k)
        wide = [x.cast("decimal(19,0)") for x in (F.element_at("heads", -1), n, head, tail)]
        # A quotient of whole decimals is exact and rounded down.
        score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * (wide[0] * wide[1]), wide[2] * wide[3])
        return F.struct(score.alias("score"), k.alias("k"), head.alias("l"), tail.alias("r"))

    return F.array_min(F.transform(F.sequence(F.lit(1), F.size("heads") - 1), cut))


def collocations(docs: DataFrame, least: int = 100, longest: int = 5, top: int = 2000, ranked: int = RANKED) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of 2 to
    ``longest`` words per language.

    Texts are split at punctuation and line ends, so no phrase reaches over
    them; A-Z count as lower case. A phrase that occurs ``a`` times, at least
    ``least``, scores ``1000 * a * n / (l * r)`` rounded down, ``n`` being all
    words of the language and ``l``, ``r`` the counts of its two parts where it
    is cut for the lowest score. Phrases that only occur within a longer one
    are left out. Null texts have no words; a null ``lang`` is ``und``. All
    counts are exact. ``ranked`` bounds what workers hold, not the result.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    words = docs.mapInArrow(_word_counts, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))
    words = stored(words.where(F.col("word").isNull() | (F.col("n") >= least)), "frequent-words")
    totals = words.where("word is null").select("lang", F.col("n").alias("total"))

    word = F.col("word").cast("string")
    counts = F.array("n")
    phrases = stored(
        _with_word_keys(words.where("word is not null")).select("key", "lang", "n", word.alias("phrase"), word.alias("last"), counts.alias("heads"), counts.alias("tails")),
        "phrases",
    )
    ranks = ranks_of(phrases, ranked)
    sequences = stored(_word_sequences(docs, ranks), "sequences")
    found = []
    for length in range(2, longest + 1):
        pairs = _frequent_pairs(sequences, ranks, least)
        head = phrases.select(F.col("key").alias("left"), "lang", "phrase", "heads")
        tail = phrases.select(F.col("key").alias("right"), "last", "tails")
        longer = pairs.join(head, "left").join(tail, "right")
        phrase = F.concat_ws(" ", "phrase", "last").alias("phrase")
        counted = [F.concat(c, counts).alias(c) for c in ("heads", "tails")]
        phrases = stored(longer.select("key", "left", "right", "lang", "n", phrase, "last", *counted), "phrases")
        found.append(phrases)
        if length < longest:
            before, ranks = ranks, ranks_of(phrases, ranked)
            sequences = stored(_longer_sequences(sequences, before, ranks), "sequences")

    everything = found[0]
    for more in found[1:]:
        everything = everything.union(more)
    # A phrase as frequent as one that holds it never occurs elsewhere.
    within = everything.select(F.explode(F.array("left", "right")).alias("key"), "n").distinct()
    scored = everything.join(within, ["key", "n"], "left_anti").join(totals, "lang").withColumn("cut", _lowest_cut(F.col("total")))
    scored = scored.select("lang", "phrase", F.col("n").alias("a"), "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    rank = F.row_number().over(best)
    return scored.withColumn("rank", rank).where(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
