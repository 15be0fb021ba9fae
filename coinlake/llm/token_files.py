"""Token files: concatenated ids with compressed document boundaries.

A token folder holds Parquet rows, one per segment of documents in ascending
``doc_id`` order. ``tokens`` is the concatenated id array (16 or 32 bits an
id). Document ends and document ids are rising numbers, kept as Elias-Fano
codes: about two bits plus the logarithm of the mean gap for each, instead of
64-bit tables. Spark commits the files, so any storage and retried tasks work.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinlake.llm.tokens import encoder

SEGMENT_BYTES = 8 << 20  # a segment closes with the document that reaches this
SAMPLE = 64  # every so many ones, their place is kept for select

_CODE = pa.struct([("count", pa.int64()), ("first", pa.int64()), ("width", pa.int32()), ("low", pa.binary()), ("high", pa.binary()), ("select", pa.binary())])
_CODE_SQL = "struct<count: long, first: long, width: int, low: binary, high: binary, select: binary>"
_ARROW = pa.schema([("shard", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("unnamed", pa.int64()), ("id_bytes", pa.int32()), ("doc_ids", _CODE), ("ends", _CODE), ("tokens", pa.binary())])
SCHEMA = f"shard int, start long, n_tokens long, unnamed long, id_bytes int, doc_ids {_CODE_SQL}, ends {_CODE_SQL}, tokens binary"


@dataclass
class EliasFano:
    """Non-decreasing 64-bit numbers: low bits packed, high bits in unary.

    Number ``i`` has its high part ``h`` as a one at bit ``h + i``; ``select``
    keeps the place of every 64th one, so a look-up scans a few bytes."""

    count: int
    first: int
    width: int
    low: bytes
    high: bytes
    select: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        n = len(values)
        if not n:
            return cls(0, 0, 0, b"", b"", b"")
        first = int(values[0])
        gaps = values.astype(np.uint64) - np.uint64(first % (1 << 64))
        width = max(0, (int(gaps[-1]) // n).bit_length() - 1)
        bits = (gaps[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
        ones = (gaps >> np.uint64(width)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1, dtype=np.uint8)
        high[ones] = 1
        pack = lambda x: np.packbits(x.astype(np.uint8).ravel(), bitorder="little").tobytes()
        return cls(n, first, width, pack(bits), pack(high), ones[::SAMPLE].astype("<u4").tobytes())

    def __getitem__(self, i: int) -> int:
        """Number ``i``, by select."""
        if not 0 <= i < self.count:
            raise IndexError(i)
        at = int(np.frombuffer(self.select, "<u4", 1, 4 * (i // SAMPLE))[0])
        left = i % SAMPLE
        size = 64
        while True:  # from the kept place, bits until the wanted one
            bits = np.unpackbits(np.frombuffer(self.high[at // 8 : at // 8 + size], np.uint8), bitorder="little")[at % 8 :]
            found = np.flatnonzero(bits)
            if len(found) > left:
                one = at + int(found[left])
                break
            size *= 4
        low, place = 0, i * self.width
        if self.width:
            chunk = int.from_bytes(self.low[place // 8 : (place + self.width + 7) // 8], "little")
            low = (chunk >> (place % 8)) & ((1 << self.width) - 1)
        return self.first + ((one - i) << self.width) + low

    def all(self) -> np.ndarray:
        if not self.count:
            return np.empty(0, dtype=np.int64)
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), count=self.count * self.width, bitorder="little")
        low = bits.reshape(self.count, self.width).astype(np.int64) @ (np.int64(1) << np.arange(self.width, dtype=np.int64))
        return np.int64(self.first) + ((ones - np.arange(self.count)) << self.width) + low  # may pass 2**63 on its way


def write_token_files(docs: DataFrame, path: str, definition: str, end_id: int = 0) -> None:
    """Encode ``docs`` (``doc_id, text``) and write them to the new folder ``path``.

    A document is its ids, then ``end_id``; a null or empty text is the end id
    alone. Rows are range-sorted by ``doc_id`` (equal ids by text, null ids
    first); equal rows are all written.
    """
    end = np.array([end_id], dtype="<u4").tobytes()

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_one = encoder(definition)
        narrow = max(encode_one.tokenizer.get_vocab_size() - 1, end_id) < 1 << 16
        shard, start = TaskContext.get().partitionId(), 0
        ids: list[int | None] = []
        parts: list[bytes] = []
        held = 0

        def segment() -> pa.RecordBatch:
            nonlocal start, held
            named = np.array([i for i in ids if i is not None], dtype=np.int64)
            ends = np.cumsum([len(p) // 4 for p in parts])
            tokens = np.frombuffer(b"".join(parts), "<u4")
            row = {
                "shard": shard, "start": start, "n_tokens": len(tokens), "unnamed": len(ids) - len(named),
                "id_bytes": 2 if narrow else 4, "doc_ids": vars(EliasFano.encode(named)), "ends": vars(EliasFano.encode(ends)),
                "tokens": (tokens.astype("<u2") if narrow else tokens).tobytes(),
            }
            start, held = start + len(tokens), 0
            ids.clear()
            parts.clear()
            return pa.RecordBatch.from_pylist([row], schema=_ARROW)

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc)
                parts.append(encode_one.encode(text.as_py()) + end)
                held += len(parts[-1])
                if held >= SEGMENT_BYTES:
                    yield segment()
        if ids:
            yield segment()

    rows = docs.selectExpr("cast(doc_id as bigint) doc_id", "text")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(segments, SCHEMA).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token folder: ``doc_id, start`` (ids of all documents
    before it), ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit)."""
    files = spark.read.schema(SCHEMA).parquet(path)
    # One row per writing task: the ids written by the tasks before it.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    sizes = files.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    bases = sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    out = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ends = EliasFano(**row["ends"]).all()
                starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                tokens = np.frombuffer(row["tokens"], f"<u{row['id_bytes']}").astype("<u4")
                named = EliasFano(**row["doc_ids"]).all()
                ids = pa.concat_arrays([pa.nulls(row["unnamed"], pa.int64()), pa.array(named, pa.int64())])
                # The token bytes, cut at the document ends, are the column's values.
                offsets = (4 * np.concatenate([[0], ends])).astype(np.int64)
                for at in range(0, len(ends), 4096):
                    to = min(at + 4096, len(ends))
                    data = tokens[offsets[at] // 4 : offsets[to] // 4].tobytes()
                    cut = (offsets[at : to + 1] - offsets[at]).astype(np.int32)
                    column = pa.Array.from_buffers(pa.binary(), to - at, [None, pa.py_buffer(cut.tobytes()), pa.py_buffer(data)])
                    yield pa.RecordBatch.from_arrays(
                        [ids.slice(at, to - at), pa.array(starts[at:to] + row["start"] + row["base"]), pa.array((ends - starts)[at:to]), column], schema=out
                    )

    based = files.join(F.broadcast(bases), "shard")
    return based.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
