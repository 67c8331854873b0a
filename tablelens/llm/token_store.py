"""Token ids written as compressed planes, in document order, and read back.

Documents are range-partitioned and sorted by id, so the stored order is global
while every task writes only its own part. A row of the store is a *chunk* of
whole documents: its ids are cut into fixed-size blocks, each block is transposed
into byte planes (or bit planes), and every plane is compressed with zstandard,
which finds the long runs that the high-order planes consist of. The other
columns are the chunk index (part, position, ids before it, document ids and
lengths) and can be read without touching the planes.

Spark writes and reads the chunks as Parquet, so lost tasks are written again and
half-written files are never seen. Documents with a NULL id come first; a NULL
text is an empty text; rows that repeat an id stay apart, in the order of their
texts. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.llm.batches import batch_pieces
from tablelens.llm.bpe import PIECE_BYTES, word_bpe

BLOCK_IDS = 65_536
CHUNK_IDS = 4 * BLOCK_IDS
CHUNKS = pa.schema([
    ("part", pa.int32()), ("chunk", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("blocks", pa.list_(pa.list_(pa.binary()))),
])
CHUNKS_DDL = ("part int, chunk int, start bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, "
              "blocks array<array<binary>>")


def to_planes(ids: np.ndarray, plane_bits: int = 8) -> list[bytes]:
    """Compressed planes of one block of 32-bit ids: 4 byte planes, or 32 bit planes, low order first."""
    rows = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if plane_bits == 1:
        rows = np.unpackbits(rows, axis=1, bitorder="little")
    press = zstandard.ZstdCompressor(level=3)
    planes = np.ascontiguousarray(rows.T)
    return [press.compress((np.packbits(p) if plane_bits == 1 else p).tobytes()) for p in planes]


def from_planes(planes: list[bytes], n_ids: int) -> np.ndarray:
    """The ids of one block; the number of planes tells their width."""
    unpress = zstandard.ZstdDecompressor()
    rows = np.stack([np.frombuffer(unpress.decompress(p), dtype=np.uint8) for p in planes], axis=1)
    if len(planes) == 32:
        bits = np.unpackbits(rows, axis=0, count=n_ids)
        rows = np.packbits(bits, axis=1, bitorder="little")
    return np.ascontiguousarray(rows).view("<u4").ravel()


def chunk_row(part: int, chunk: int, start: int, doc_ids: list, encoded: list[bytes], plane_bits: int) -> dict:
    ids = np.frombuffer(b"".join(encoded), dtype="<u4")
    return {"part": part, "chunk": chunk, "start": start, "n_ids": len(ids), "doc_ids": doc_ids,
            "lengths": [len(e) // 4 for e in encoded],
            "blocks": [to_planes(ids[a : a + BLOCK_IDS], plane_bits) for a in range(0, len(ids), BLOCK_IDS)]}


def write_tokens(docs: DataFrame, path: str, vocabulary: str, end_id: int = 1, plane_bits: int = 8,
                 id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text with a ``tokenizers`` vocabulary, append ``end_id``, and write the chunks under ``path``."""

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe(vocabulary)
        part, chunk, start, size, doc_ids, encoded = TaskContext.get().partitionId(), 0, 0, 0, [], []

        end = np.uint32(end_id).tobytes()
        for piece in batch_pieces(batches, "text", PIECE_BYTES):
            for doc_id, ids in zip(piece.column("id").to_pylist(), bpe.encode(piece.column("text").to_pylist()), strict=True):
                doc_ids.append(doc_id)
                encoded.append(ids + end)
                size += len(encoded[-1]) // 4
                if size >= CHUNK_IDS:
                    yield pa.RecordBatch.from_pylist([chunk_row(part, chunk, start, doc_ids, encoded, plane_bits)], CHUNKS)
                    chunk, start, size, doc_ids, encoded = chunk + 1, start + size, 0, [], []
        if doc_ids:
            yield pa.RecordBatch.from_pylist([chunk_row(part, chunk, start, doc_ids, encoded, plane_bits)], CHUNKS)

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    rows.repartitionByRange("id").sortWithinPartitions("id", "text").mapInArrow(chunks, CHUNKS_DDL).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, ``ids`` (binary)."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                sizes = [min(BLOCK_IDS, row["n_ids"] - a) for a in range(0, row["n_ids"], BLOCK_IDS)]
                flat = np.concatenate([from_planes(p, n) for p, n in zip(row["blocks"], sizes, strict=True)]).tobytes()
                lengths = np.array(row["lengths"], dtype=np.int64)
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(row["base"] + row["start"] + ends - lengths), pa.array(lengths),
                    pa.array([flat[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), row["lengths"], strict=True)], pa.binary()),
                ], names=["doc_id", "start", "n_tokens", "ids"])

    store = spark.read.schema(CHUNKS_DDL).parquet(path)
    before, bases = 0, []
    for part, n in sorted(store.groupBy("part").agg(F.sum("n_ids")).collect()):  # a row for each task that wrote
        bases.append((part, before))
        before += n
    parts = F.broadcast(spark.createDataFrame(bases, "part int, base bigint"))
    return store.join(parts, "part").mapInArrow(documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary")
