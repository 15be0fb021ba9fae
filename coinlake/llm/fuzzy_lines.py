"""Remove lines that repeat, also with small changes, across all documents."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import ceil
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from coinlake.llm.common import PLACE, groups_in_order, linked_groups, mixed, spelling_hashes, stored, word_hashes

MIN_WORDS = 5  # shorter lines only match if they are equal to the letter
SIMILAR = 0.9  # least edit similarity, over words
# In shorter lines a single edit is already too much, so only equal ones match.
EDITABLE = ceil(SIMILAR / (1 - SIMILAR) - 1e-9)

# Upper to lower case, digits to 0, other ASCII signs but line ends to spaces.
_PLAIN = bytes(48 if 48 <= b < 58 else b if b > 127 or b == 10 or chr(b).isalpha() else 32 for b in range(256)).lower()
BATCH = 1 << 21  # word pairs that a task deals out at a time
CROWD = 1000  # in larger blocks, all lines count as close until their pairs are checked

LONG = 200  # words from which lines are compared by runs of five words
CELLS = 1 << 19  # in which runs of words are counted

_CODE = "<u4"  # of a word; two different words share one once in four billion
_PLACED = {"doc_id": "long", "line": "int", "key": "long"}
_WORDED = {"key": "long", "parity": "long", "n_words": "int", "words": "binary"}


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Normalised lines: a key of all words, 64 parities of their numbers of
    words, and the words as 32-bit codes for the edit distance."""
    names = ["doc_id", "line", "key", "parity", "n_words", "words"]
    for batch in batches:
        for at in range(0, batch.num_rows, 256):
            part = batch.slice(at, 256)
            texts = [(text.as_py() or "").encode("utf-8", "surrogatepass") for text in part.column(1)]
            exact = b"\n".join(texts)
            plain = exact.translate(_PLAIN)
            signs = np.frombuffer(plain, np.uint8)
            edges = np.flatnonzero(np.diff((signs != 32) & (signs != 10), prepend=False, append=False))
            if not len(edges):
                continue
            h = spelling_hashes(plain, edges[::2], edges[1::2] - edges[::2])
            ends = np.append(np.flatnonzero(signs == 10), len(signs))  # of lines
            n = np.diff(np.searchsorted(edges[::2], ends), prepend=0)
            line = np.flatnonzero(n)
            n = n[line]
            first = np.cumsum(n) - n

            short = n < MIN_WORDS  # one word, unlike any other
            if short.any():
                whole = [b"\n" + exact[ends[i - 1] + 1 if i else 0 : ends[i]].strip() for i in line[short].tolist()]
                rest = np.repeat(short, n)
                rest[first] = False
                h[first[short]] = word_hashes(whole)
                h, n = h[~rest], np.where(short, 1, n)
            start = np.cumsum(n) - n
            place = (np.arange(len(h)) - np.repeat(start, n)).astype(np.uint64)
            key = mixed(np.add.reduceat(mixed(h + place * PLACE[0]), start))
            # An added or missing word flips one bit, a replaced one at most two.
            parity = np.bitwise_xor.reduceat(np.uint64(1) << (h & np.uint64(63)), start)
            offsets = np.append(4 * start, 4 * len(h)).astype(np.int32)
            words = pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(offsets), pa.py_buffer(h.astype(_CODE))])

            last = np.cumsum([text.count(b"\n") + 1 for text in texts])
            doc = np.searchsorted(last, line, side="right")
            number = line - np.append(0, last)[doc]
            yield pa.RecordBatch.from_arrays(
                [part.column(0).take(pa.array(doc)), pa.array(number, pa.int32()), pa.array(key.view(np.int64)), pa.array(parity.view(np.int64)), pa.array(n, pa.int32()), words], names
            )


def _parsed(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """These columns of the lines of ``rows`` (``doc_id, text``)."""
    schema = ", ".join(f"{name} {kind}" for name, kind in columns.items())
    return rows.mapInArrow(lambda batches: (batch.select(list(columns)) for batch in _lines(batches)), schema)


def allowed_edits(longest: int | np.ndarray) -> np.ndarray:
    """How many edits leave two lines similar, by the length of the longer one."""
    return np.floor((1 - SIMILAR) * longest + 1e-9).astype(np.int64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << 16, dtype=np.int64)
    for batch in batches:
        counts += np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), _CODE).astype("<u2"), minlength=len(counts))
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(counts[found])], ["word", "n"])


def commonness(lines: DataFrame) -> np.ndarray:
    """For the low 16 bits of a word's code, a number below 2 ** 15 that grows with its frequency
    in all lines."""
    counts = lines.select("words").mapInArrow(_counted, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(1 << 16, dtype=np.uint64)
    table[counts["word"].to_numpy()] = 512 * np.log2(1 + counts["n"].to_numpy())
    return table


def _runs(words: list[bytes], width: int, least: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``line, run, codes``: a hash of the ``width`` neighbouring words from each place of
    the lines of ``least`` words or more (pairs: of less than ``LONG``), and the short
    codes of all their words."""
    n = np.array([len(x) // 4 for x in words], dtype=np.int64)
    own = np.flatnonzero((n >= least) & ((width > 2) | (n < LONG)))
    codes = np.frombuffer(b"".join([words[i] for i in own]), _CODE).astype("<u2")
    line = np.repeat(own.astype(np.uint64), n[own])
    run = np.zeros(max(0, len(codes) - width + 1), np.uint32)
    for k in range(width):
        run = run * np.uint32(0x9E3779B1) + codes[k : k + len(run)]
    return line, run, codes


def _cells(runs: np.ndarray) -> np.ndarray:
    """Where runs are counted; every word of a run counts for the cell."""
    return runs * np.uint32(0x85EBCA6B) >> np.uint32(13)


def _runs_counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(CELLS, dtype=np.int64)
    for batch in batches:
        for width in (2, 5):
            line, run, _ = _runs(batch.column(0).to_pylist(), width)
            counts += np.bincount(_cells(run[line[: len(run)] == line[width - 1 :]]), minlength=CELLS)
    yield pa.RecordBatch.from_arrays([pa.array(range(64), pa.int32()), pa.array([x.tobytes() for x in np.split(counts, 64)], pa.binary())], ["part", "counts"])


def _summed(parts: pa.Table) -> pa.Table:
    total = np.sum([np.frombuffer(x, np.int64) for x in parts["counts"].to_pylist()], axis=0)
    return pa.table({"part": parts["part"][:1], "counts": pa.array([total.tobytes()], pa.binary())})


def run_commonness(lines: DataFrame) -> np.ndarray:
    """For each of the ``_cells`` of runs, a number below 2 ** 16 that grows with how often
    such runs occur in all lines.

    Among many versions of one line, the words of the pattern are in all of them, and
    what was changed in few. Only counts of whole runs tell these apart, as a
    changed place may hold a common word.
    """
    schema = "part int, counts binary"
    parts = lines.select("words").mapInArrow(_runs_counted, schema).groupBy("part").applyInArrow(_summed, schema).toPandas()
    counts = np.frombuffer(b"".join(parts.sort_values("part")["counts"]) or bytes(8 * CELLS), np.int64)
    return np.minimum(1024 * np.log2(1 + counts), 65535).astype(np.uint16)


def rare_pairs(words: list[bytes], common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``line, pair``: the rarest pairs of neighbouring words of each line, so
    many that similar lines have one of them in common.

    An edit breaks at most two pairs of a line, and one if the other line only
    has a word more. So with k edits, at most 2 * k different pairs of a line
    are missing in the other, and the rarest pair that both have is among the
    2 * k + 1 rarest of each. A longer line may allow one edit more, but then
    has a word more, hence ``allowed_edits(n + 1)``.

    Long lines share some pair with most others. So if the longer of two lines has
    ``LONG`` words or more, runs of five words take the place of pairs, for which the
    same holds with 5 for 2 and up to four words more.

    How rare a pair is, ``common`` says: for its words (``commonness``) or for itself
    (``run_commonness``).
    """
    lines, pairs = [], []
    for at in range(0, len(words), 1024):
        part = words[at : at + 1024]
        n = np.array([len(x) // 4 for x in part])
        for width in (2, 5):
            line, pair, codes = _runs(part, width, 0 if width == 2 else LONG - int(allowed_edits(LONG)))
            size = len(pair)
            if len(common) == CELLS:
                often = common[_cells(pair)].astype(np.uint64)
            else:
                weight = common[codes]
                often = sum(weight[k : k + size] for k in range(width)) * np.uint64(2) // np.uint64(width)
            order = line[:size] << np.uint64(48) | often << np.uint64(32) | pair
            order = np.sort(order[line[:size] == line[width - 1 :]])
            order = order[np.diff(order, prepend=~order[:1]) != 0]
            line = (order >> np.uint64(48)).astype(np.int64)
            place = np.arange(len(line)) - np.searchsorted(line, np.arange(len(n)))[line]
            kept = place <= width * allowed_edits(n + width - 1)[line]
            lines.append(line[kept] + at)
            pairs.append((order[kept] & np.uint64(0xFFFFFFFF)).astype(np.uint32))
    return np.concatenate(lines or [np.empty(0, np.int64)]), np.concatenate(pairs or [np.empty(0, np.uint32)])


_PAIR = np.dtype([("n", "<u2"), ("pair", "<u4"), ("parity", "<u8")])


def _dealt(batches: Iterator[pa.RecordBatch], common: np.ndarray, buckets: int) -> Iterator[pa.RecordBatch]:
    """The rare pairs of lines (``words, parity, n_words``) dealt to buckets,
    packed many to a row. What occurs more than twice at a time goes out twice."""

    def packed(held: list[np.ndarray]) -> pa.RecordBatch:
        rows = np.concatenate(held)
        rows = rows[np.lexsort((rows["parity"], rows["pair"], rows["pair"] % buckets))]
        rows = rows[np.r_[True, True, rows[2:] != rows[:-2]][: len(rows)]]
        names, start = np.unique(rows["pair"] % buckets, return_index=True)
        return pa.RecordBatch.from_arrays([pa.array(names, pa.int64()), pa.array([x.tobytes() for x in np.split(rows, start[1:])], pa.binary())], ["bucket", "pairs"])

    held: list[np.ndarray] = []
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            part = batch.slice(at, 1024)
            line, pair = rare_pairs(part.column(0).to_pylist(), common)
            rows = np.empty(len(line), _PAIR)
            rows["pair"], rows["parity"] = pair, part.column(1).to_numpy().view(np.uint64)[line]
            rows["n"] = np.minimum(part.column(2).to_numpy(), 65535)[line]
            held.append(rows)
            if sum(map(len, held)) >= BATCH:
                yield packed(held)
                held = []
    if sum(map(len, held)):
        yield packed(held)


def close_to_another(rows: np.ndarray) -> np.ndarray:
    """Which rows, sorted by ``pair`` and ``n``, have another one with the same
    pair whose length and parities a similar line could have; in blocks over
    ``CROWD``, all."""
    pair, n, parity = rows["pair"].copy(), rows["n"].astype(np.int64), rows["parity"].copy()
    close = np.zeros(len(rows), dtype=bool)
    start = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]][: len(pair)])
    size = np.diff(np.r_[start, len(pair)])
    close[np.repeat(size > CROWD, size)] = True
    at = np.flatnonzero(~close)
    for step in range(1, CROWD):
        at = at[at + step < len(pair)]
        at = at[pair[at] == pair[at + step]]
        more, allowed = n[at + step] - n[at], allowed_edits(n[at + step])
        fits = more <= allowed  # and if not, no later line fits
        at, flips = at[fits], (2 * allowed - more)[fits]
        if not len(at):
            break
        near = at[np.bitwise_count(parity[at] ^ parity[at + step]) <= flips]
        close[near] = close[near + step] = True
    return close


def _close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for group in groups_in_order(batches, ["bucket"]):
        rows = np.frombuffer(b"".join(group.column("pairs").to_pylist()), _PAIR)
        rows = rows[np.argsort(rows["pair"].astype(np.uint64) << np.uint64(16) | rows["n"])]
        found = np.sort(rows["parity"][close_to_another(rows)])
        found = found[np.diff(found, prepend=~found[:1]) != 0]
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], ["parity"])


def close_parities(lines: DataFrame, common: np.ndarray, n_lines: int | None = None) -> DataFrame:
    """The different values of ``parity`` of lines that may have a similar or
    equal one. No such value is missed.

    Most lines have no similar one, so this pass over bare numbers spares them
    the joins on blocks. ``n_lines`` saves counting them if it is known.
    """
    spark = lines.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(4 * parts, (lines.count() if n_lines is None else n_lines) // 50_000)
    dealt = lines.select("words", "parity", "n_words").mapInArrow(lambda batches: _dealt(batches, common, buckets), "bucket long, pairs binary")
    return dealt.repartition(parts, "bucket").sortWithinPartitions("bucket").mapInArrow(_close, "parity long").distinct()


def sketches(words: list[bytes]) -> np.ndarray:
    """256 parities of what each line consists of, in four 64-bit numbers. The
    second occurrence of a word counts as another word than the first, and so on, so
    repetition hides nothing. An edit flips as many as in ``parity``."""
    n = np.array([len(x) // 4 for x in words], dtype=np.int64)
    word = np.sort(np.repeat(np.arange(len(n), dtype=np.uint64), n) << np.uint64(32) | np.frombuffer(b"".join(words), _CODE))
    first = np.flatnonzero(np.diff(word, prepend=~word[:1]))
    occurrence = np.arange(len(word)) - np.repeat(first, np.diff(first, append=len(word)))
    cell = mixed((word & np.uint64(0xFFFFFFFF)) * PLACE[0] + occurrence.astype(np.uint64) * PLACE[3]) & np.uint64(255)
    odd = np.bincount(((word >> np.uint64(32) << np.uint64(8)) + cell).astype(np.int64), minlength=256 * len(n)) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64).reshape(-1, 4)


_SKETCH = ["sketch0", "sketch1", "sketch2", "sketch3"]


def _blocks(batches: Iterator[pa.RecordBatch], common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Each line (``words, key, n_words``) with its sketch once for each of its rare pairs.
    The more common its runs of five words are, the higher its ``rank``: of many versions
    of a line, the one closest to all others has the highest."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1024):
            part = batch.slice(at, 1024)
            words = part.column(0).to_pylist()
            line, pair = rare_pairs(words, common)
            of, run, _ = _runs(words, 5)
            whole = of[: len(run)] == of[4:]
            of, run = of[: len(run)][whole].astype(np.int64), run[whole]
            often = np.bincount(of, common[_cells(run)], len(words)) / np.maximum(1, np.bincount(of, minlength=len(words)))
            rest = [pa.array(often.astype(np.int32)[line]), *(c.take(pa.array(line)) for c in part.columns[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(pair, pa.int64()), *rest, *map(pa.array, sketches(words)[line].T.copy())], ["block", "rank", "key", "n_words", *_SKETCH])


def similar_lines(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """For each pair of lines, given as codes of words, whether its edit
    similarity over words is at least ``SIMILAR``. Compares many pairs at once."""
    sizes = [np.array([len(x) // 4 for x in side], dtype=np.int64) for side in (left, right)]
    allowed = allowed_edits(np.maximum(*sizes))
    close = np.zeros(len(left), dtype=bool)
    todo = np.flatnonzero(np.abs(sizes[0] - sizes[1]) <= allowed)
    todo = todo[np.argsort(allowed[todo], kind="stable")]
    at = 0
    while at < len(todo):
        # Pairs that allow about as many edits, few enough to fit a small table.
        k = allowed[todo[at]]
        part = todo[at : at + max(1, (1 << 16) // int(3 * k + 7))]
        part = part[allowed[part] <= k + k // 4 + 1]
        at += len(part)
        close[part] = _within([left[i] for i in part], [right[i] for i in part], allowed[part])
    return close


def _within(left: list[bytes], right: list[bytes], allowed: np.ndarray) -> np.ndarray:
    """Which pairs of lines are at most ``allowed`` edits apart.

    For one edit more at a time, finds how far the left line can be turned into the
    right one, for every number of words that the right one is ahead. So the
    steps grow with the edits, not with the words.
    """
    n, m = (np.array([len(x) // 4 for x in side], dtype=np.int64) for side in (left, right))
    a, b = (np.frombuffer(b"".join(side) + bytes(4 * 32), _CODE) for side in (left, right))
    start_a, start_b = np.cumsum(n) - n, np.cumsum(m) - m
    most = int(allowed.max(initial=0))
    ahead = np.arange(-most, most + 1)
    end = np.minimum(n[:, None], m[:, None] - ahead)
    reached = np.full((len(n), 2 * most + 3), -(1 << 40), dtype=np.int64)
    close, todo = np.zeros(len(n), dtype=bool), np.arange(len(n))
    for edits in range(most + 1):
        if edits:
            step = np.maximum(np.maximum(reached[:, 1:-1], reached[:, 2:]) + 1, reached[:, :-2])
            reached[:, 1:-1] = np.minimum(step, end[todo])
        else:
            reached[:, most + 1] = 0
        # Only where the edits left can still make up for the words ahead.
        useful = np.abs(ahead - (m - n)[todo, None]) <= (allowed[todo] - edits)[:, None]
        row, column = np.nonzero(useful & (reached[:, 1:-1] >= 0))
        place, pair = reached[row, column + 1], todo[row]
        room = end[pair, column] - place
        from_a, from_b = start_a[pair] + place, start_b[pair] + place + ahead[column]
        live, width = np.flatnonzero(room > 0), 2
        equal = np.zeros(len(room), dtype=np.int64)
        while len(live):
            words = np.arange(width)
            differ = a[(from_a + equal)[live, None] + words] != b[(from_b + equal)[live, None] + words]
            run = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
            equal[live] = np.minimum(equal[live] + run, room[live])
            live, width = live[(run == width) & (equal[live] < room[live])], 32
        reached[row, column + 1] = place + equal

        done = reached[np.arange(len(todo)), np.clip(m - n, -most, most)[todo] + most + 1] >= n[todo]
        close[todo[done]] = True
        left_over = ~done & (allowed[todo] > edits)
        todo, reached = todo[left_over], reached[left_over]
        if not len(todo):
            break
    return close


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [batch.column(c).to_pylist() for c in ("words_a", "words_b")]
        yield batch.select(["a", "b"]).filter(pa.array(similar_lines(*words)))


def _without(text: pd.Series, lines: pd.Series) -> pd.Series:
    def cut(t, drop):
        if t is None:
            return None
        gone = set(drop.tolist())
        return "\n".join(x for i, x in enumerate(t.split("\n")) if i not in gone)

    return pd.Series([cut(t, d) for t, d in zip(text, lines)], dtype=object)


def _having(lines: DataFrame, parities: DataFrame) -> DataFrame:
    """The lines with one of these values of ``parity``. Most others are left out
    by a table of 2 ** 26 marks before anything is shuffled."""
    spread = F.xxhash64("parity")
    row, mark = F.shiftrightunsigned(spread, 44), F.expr("shiftleft(1L, cast(xxhash64(parity) & 63 as int))")
    marks = parities.groupBy(row.alias("row")).agg(F.bit_or(mark).alias("marks"))
    marked = lines.join(F.broadcast(marks), row == F.col("row")).where(F.col("marks").bitwiseAND(mark) != 0)
    return marked.select(*lines.columns).join(parities, "parity", "left_semi")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, lines``: the lines of each document that repeat an earlier one.

    Lines with at least ``MIN_WORDS`` words are compared without case,
    punctuation and digit values; shorter ones as they stand; those without a
    word never repeat. Different ones are similar when their edit
    similarity over words is at least ``SIMILAR``. Of each group connected by similarity the
    first occurrence stays, by document id and line.
    """
    rows = docs.selectExpr("cast(doc_id as bigint) doc_id", "text").where("doc_id is not null")
    lines = stored(_parsed(rows, _PLACED), "lines")
    place = F.struct("doc_id", "line")
    different = stored(lines.groupBy("key").agg(F.count("*").alias("times"), F.min(place).alias("first")), "different-lines")

    # The words of all lines are as large as the texts, so they are parsed again, not stored.
    editable = _parsed(rows, _WORDED).where(F.col("n_words") >= EDITABLE)
    common = commonness(editable)
    close = _having(editable, stored(close_parities(editable, common, lines.count()), "close-parities"))
    close = stored(close.groupBy("key").agg(*[F.min(c).alias(c) for c in ("words", "n_words")]), "close-lines")
    words = close.select("key", "words")
    item = F.struct("rank", F.col("key").alias("id"), "n_words", *_SKETCH)
    columns = "block long, rank int, key long, n_words int, " + ", ".join(f"{c} long" for c in _SKETCH)
    runs = run_commonness(close)
    blocks = close.select("words", "key", "n_words").mapInArrow(lambda batches: _blocks(batches, runs), columns)
    blocks = blocks.select("block", item.alias("item"))

    def near(a: Column, b: Column) -> Column:
        more = F.abs(a["n_words"] - b["n_words"])
        allowed = F.floor((1 - SIMILAR) * F.greatest(a["n_words"], b["n_words"]) + 1e-9)
        flips = reduce(add, (F.bit_count(a[c].bitwiseXOR(b[c])) for c in _SKETCH))
        return (more <= allowed) & (flips <= 2 * allowed - more)

    def verify(pairs: DataFrame) -> DataFrame:
        left, right = words.toDF("a", "words_a"), words.toDF("b", "words_b")
        return pairs.join(left, "a").join(right, "b").mapInArrow(_similar, "a long, b long")

    groups = linked_groups(blocks, near, verify).toDF("key", "group")
    # The smallest key of a group isn't listed in it, so it is added here.
    members = groups.union(groups.select(F.col("group").alias("key"), "group").distinct())
    grouped = different.join(members, "key", "left").where("times > 1 or group is not null")
    grouped = grouped.withColumn("group", F.coalesce("group", "key"))
    first = grouped.groupBy("group").agg(F.min("first").alias("first"), F.sum("times").alias("times")).where("times > 1")
    again = grouped.select("key", "group").join(first, "group").select("key", "first")
    return lines.join(again, "key").where(place != F.col("first")).groupBy("doc_id").agg(F.collect_list("line").alias("lines"))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without ``repeated_lines`` in ``text``; every row and column stays.

    A document that only repeats others keeps an empty text. Rows without an
    id or text are as before; rows with one id count as one document, so what
    they repeat of each other stays.
    """
    rows, found = docs.select(F.struct("*").alias("row")), repeated_lines(docs)
    both = rows.join(found, F.col("row.doc_id").cast("long") == F.col("doc_id"), "left")
    cut = F.pandas_udf(_without, StringType())(F.when(F.col("lines").isNotNull(), F.col("row.text")), "lines")
    text = F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(cut).alias("text")
    return both.select(*(text if c == "text" else F.col(f"row.`{c}`") for c in docs.columns))
