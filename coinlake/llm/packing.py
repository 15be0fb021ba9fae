"""Pack documents into fixed-length token sequences with almost no padding."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from coinlake.llm.tokens import encoder

SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_ARROW = pa.schema([*((n, pa.int64()) for n in SCHEMA.replace(" long", "").replace(" ids binary", "").split(", ")[:6]), ("ids", pa.binary())])
_BATCH = 4096  # pieces handed to Spark at once


class Windows:
    """Open token windows of one task, by fill level.

    ``counts[h]`` is the number of open windows holding ``h`` ids. A piece of
    ``s`` ids goes to the level where the sum of squared counts rises least,
    which keeps the levels even, so that every size soon finds a window that
    it fills. A window leaves as soon as it is full.
    """

    def __init__(self, length: int, task: int):
        self.length, self.next = length, task << 33
        self.counts = np.zeros(length + 1, dtype=np.int64)
        self.open: list[list[list]] = [[] for _ in range(length + 1)]

    def new(self) -> int:
        self.next += 1
        return self.next - 1

    def level(self, size: int) -> int:
        """The open level, or 0 for a new window, with the least sum of squares."""
        # Moving a window from level h to h + size changes the sum by
        # 2 * (counts[h + size] - counts[h]) + 2; a full window counts no more.
        rise = 2 * self.counts[size:] + 1
        rise[-1] = 0
        rise[1:] += 1 - 2 * self.counts[1 : self.length - size + 1]
        rise[1:][self.counts[1 : self.length - size + 1] == 0] = np.iinfo(np.int64).max
        return int(rise.argmin())

    def place(self, piece: tuple) -> list | None:
        """Put a piece into a window; returns the window's pieces once it is full."""
        size = len(piece[3]) // 4
        at = self.level(size)
        window = []
        if at:
            window = self.open[at].pop()
            self.counts[at] -= 1
        window.append(piece)
        if at + size == self.length:
            return window
        self.open[at + size].append(window)
        self.counts[at + size] += 1
        return None

    def rest(self) -> Iterator[list]:
        """At the end, the emptiest windows are cut up to fill the fullest, so
        that at most one window of the task stays part-filled."""
        left = [(h, w) for h in range(self.length, 0, -1) for w in self.open[h]]
        first, last = 0, len(left) - 1
        while first <= last:
            fill, window = left[first]
            while fill < self.length and first < last:
                donor = left[last][1]
                doc, start, total, ids = donor.pop()
                part = min(len(ids) // 4, self.length - fill)
                window.append((doc, start, total, ids[: 4 * part]))
                fill += part
                if 4 * part < len(ids):
                    donor.append((doc, start + part, total, ids[4 * part :]))
                if not donor:
                    last -= 1
            yield window
            first += 1


def pack_documents(docs: DataFrame, definition: str, length: int = 1024, end_id: int = 0) -> DataFrame:
    """Every token of ``docs`` (``doc_id, text``) in exactly one piece of a sequence.

    A document is its ids by the tokenizer ``definition``, then ``end_id``; a
    null or empty text is the end id alone. Whole sequences are cut off long
    documents first; what remains is placed online (see ``Windows``). Returns
    a row per piece: its document, where it starts there, its length and ids
    (little-endian unsigned 32-bit), the document's ids in all, its sequence
    and the offset there. Repeated rows and ids are packed as often as they
    occur; a null ``doc_id`` stays null. Each scan task packs its own rows, so
    nothing is shuffled and a task that runs again gives the same sequences.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(definition).encode
        windows = Windows(length, TaskContext.get().partitionId())
        rows: list[tuple] = []

        def emit(window: list) -> None:
            sequence, offset = windows.new(), 0
            for doc, start, total, ids in window:
                rows.append((doc, start, len(ids) // 4, total, sequence, offset, ids))
                offset += len(ids) // 4

        def batch() -> pa.RecordBatch:
            columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), _ARROW)]
            rows.clear()
            return pa.RecordBatch.from_arrays(columns, schema=_ARROW)

        for got in batches:
            for doc, text in zip(got.column(0).to_pylist(), got.column(1)):
                ids = encode(text.as_py()) + end
                total = len(ids) // 4
                cut = total - total % length
                for start in range(0, cut, length):
                    emit([(doc, start, total, ids[4 * start : 4 * (start + length)])])
                if cut < total and (full := windows.place((doc, cut, total, ids[4 * cut :]))):
                    emit(full)
                if len(rows) >= _BATCH:
                    yield batch()
        for window in windows.rest():
            emit(window)
            if len(rows) >= _BATCH:
                yield batch()
        if rows:
            yield batch()

    return docs.selectExpr("cast(doc_id as bigint) doc_id", "text").mapInArrow(pack, SCHEMA)
