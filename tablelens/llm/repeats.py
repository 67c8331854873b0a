"""Removal of byte strings that have stood in the corpus before.

Every byte that lies in a string of ``LENGTH`` bytes with an earlier copy (in a document with a smaller id, or further
ahead in the same one) is removed. Strings are judged on the input, may overlap, and never reach across documents.

The work follows suffix sorting by a difference cover: only sampled places are sorted, they are named by what stands
there, and the remaining suffixes are placed by their nearest sampled place. The cover is chosen by content instead of
by position (the least hash of all ``WORD``-byte strings inside each ``LENGTH``-byte string), so equal strings are
sampled at equal places and a sample of one place in 35 is enough:

1. *Sample.* Each run of starts that share a sampled place is one row: the name of the place (hash of its ``WORD``
   bytes) and the name of its surroundings (hash of all bytes that the run's strings cover).
2. *Names.* A name that comes up once rules out the whole run. Equal surroundings mean equal strings: all such runs but
   the first are repeats.
3. *Merge.* Where one name has different surroundings, the first run of each is cut into blocks of ``BLOCK`` starts,
   which are named and compared in the same way by the bytes that all strings of a block share. Only blocks that are
   still unclear, at the ends of a repeat, are compared string by string.

Each comparison is one shuffle of hashes, sorted by name, so a name of many rows streams through its task. A document is
its id and its text, so rows that repeat both are one document and get the same result. A NULL id comes before all
others; a NULL text is empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelens.llm.batches import batch_pieces
from tablelens.llm.shingles import FACTOR, INVERSE, mix, powers
from tablelens.session import work_path

LENGTH = 100
WORD = 32
PLACE_BITS = np.uint64(24)
BLOCK = 8
#: ``ahead``: bytes from the first start of a run to its sampled place.
RUNS = "doc bigint, version int, start int, n tinyint, ahead tinyint, name bigint, around bigint, known boolean"
BLOCKS = "doc bigint, version int, start int, n tinyint, name bigint, around bigint, known boolean, strings array<bigint>"
RESULT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"


class Hashes:
    """Hashes of any stretch of a byte array, each from two entries of one running sum."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(16, len(data).bit_length())
        self.inverse = powers(INVERSE, size)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data + np.uint64(1)) * powers(FACTOR, size)[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.inverse[start])


def window_least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` neighbouring values, by doubling."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[: len(values) - (width - reach)], values[width - reach :])


def sampled_places(words: np.ndarray) -> np.ndarray:
    """For each start the place of the least hash in its string.

    A place is kept in the low bits of its hash, so long texts are taken in stretches that these bits can count.
    """
    width, low = LENGTH - WORD + 1, np.uint64((1 << int(PLACE_BITS)) - 1)
    step, out = int(low) + 2 - width, []
    for begin in range(0, len(words) - width + 1, step):
        part = words[begin : begin + step + width - 1]
        least = window_least((part & ~low) | np.arange(len(part), dtype=np.uint64), width)
        out.append((least & low).astype(np.int64) + begin)
    return np.concatenate(out)


def sampled_runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, start within it, number of starts, bytes to the place, name, surroundings) for texts that lie one after another in ``data``."""
    if len(data) < LENGTH:
        return tuple(np.empty(0, dtype=np.int64) for _ in range(6))
    hashes = Hashes(data)
    words = hashes.of(slice(0, len(data) - WORD + 1), slice(WORD, len(data) + 1))
    sample = sampled_places(words)
    starts = np.arange(len(sample))
    text = np.searchsorted(ends, starts, side="right")
    inside = starts + LENGTH <= ends[text]
    first = np.flatnonzero(inside & ((np.diff(sample, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0)))
    last = np.flatnonzero(inside & ((np.diff(sample, append=-1) != 0) | np.append(~inside[1:], True)))
    around = mix(hashes.of(first, last + LENGTH) ^ ((sample[first] - first) * 256 + last - first).astype(np.uint64))
    begins = np.concatenate([[0], ends[:-1]])
    return (text[first], first - begins[text[first]], last - first + 1, sample[first] - first,
            words[sample[first]].view(np.int64), around.view(np.int64))


def joined(piece: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of all texts of a piece, one after another, with the begin and end of each text."""
    raw = [t.encode("utf-8") for t in piece.column("text").to_pylist()]
    ends = np.cumsum([len(r) for r in raw], dtype=np.int64)
    return np.frombuffer(b"".join(raw), dtype=np.uint8), np.append(0, ends[:-1]), ends


def listed(piece: pa.RecordBatch, *fields: str) -> tuple[np.ndarray, ...]:
    """Row number and the given fields of everything in the lists of ``runs``."""
    runs = piece.column("runs")
    rows, values = pc.list_parent_indices(runs).to_numpy(), runs.flatten()
    return rows, *(values.field(values.type.get_field_index(f)).to_numpy().astype(np.int64) for f in fields)


def repeats_within(*keys: np.ndarray) -> np.ndarray:
    """Rows that stand behind another one with the same name and surroundings; ``keys`` are these two, then the place."""
    order = np.lexsort(keys[::-1])
    name, around, *place = (k[order] for k in keys)
    first = np.flatnonzero(np.append(True, (np.diff(name) != 0) | (np.diff(around) != 0))[: len(order)])
    first = np.repeat(first, np.diff(first, append=len(order)))
    out = np.zeros(len(order), dtype=bool)
    out[order] = np.any([p != p[first] for p in place], axis=0)
    return out


def runs_of(docs: DataFrame) -> DataFrame:
    """Sampled runs of all texts. Repeats that a task sees by itself are marked (``known``) and get names of their own, so
    that a passage of very many documents comes to the task of its name a few times only."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in batch_pieces(batches, "text"):
            data, _, ends = joined(piece)
            text, start, n, ahead, name, around = sampled_runs(data, ends)
            doc, version = (piece.column(c).to_numpy()[text] for c in ("doc", "version"))
            known = repeats_within(name, around, doc, version, start)
            name = np.where(known, mix((name + start * 31 + doc).view(np.uint64)).view(np.int64), name)
            yield pa.RecordBatch.from_arrays([
                pa.array(doc), pa.array(version), pa.array(start, pa.int32()), pa.array(n, pa.int8()), pa.array(ahead, pa.int8()),
                pa.array(name), pa.array(around), pa.array(known),
            ], names=["doc", "version", "start", "n", "ahead", "name", "around", "known"])

    return docs.mapInArrow(rows, RUNS)


def blocks(data: np.ndarray, start: np.ndarray, n: np.ndarray, ahead: np.ndarray) -> tuple[np.ndarray, ...]:
    """(start, number of starts, name, surroundings, hashes of all strings) of the blocks of the given runs.

    Blocks are counted from the sampled place backwards, so equal strings lie in equal blocks wherever their runs end.
    """
    hashes = Hashes(data)
    run = np.repeat(np.arange(len(n)), n)
    starts = np.arange(len(run)) - np.repeat(np.cumsum(n) - n - start, n)
    place = (start + ahead)[run]
    number = (place - starts) // BLOCK
    first = np.flatnonzero((np.diff(run, prepend=-1) != 0) | (np.diff(number, prepend=-1) != 0))
    size = np.diff(first, append=len(run))
    begin, latest = starts[first], (place - number * BLOCK)[first]
    name = mix(hashes.of(latest, latest - BLOCK + 1 + LENGTH) ^ number[first].astype(np.uint64))
    around = mix(hashes.of(begin, begin + size - 1 + LENGTH) ^ ((latest - begin) * 256 + size).astype(np.uint64))
    return begin, size, name.view(np.int64), around.view(np.int64), hashes.of(starts, starts + LENGTH).view(np.int64)


def blocks_of(docs: DataFrame) -> DataFrame:
    """The blocks of the runs listed in ``runs`` (start, n, ahead) of each document."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in batch_pieces(batches, "text"):
            data, begins, ends = joined(piece)
            text, start, n, ahead = listed(piece, "start", "n", "ahead")
            begin, size, name, around, strings = blocks(data, start + begins[text], n, ahead)
            text = np.searchsorted(ends, begin, side="right")
            start = begin - begins[text]
            doc, version = (piece.column(c).to_numpy()[text] for c in ("doc", "version"))
            known = repeats_within(name, around, doc, version, start)
            name = np.where(known, mix((name + start * 31 + doc).view(np.uint64)).view(np.int64), name)
            strings = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(size)), pa.int32()), pa.array(strings))
            yield pa.RecordBatch.from_arrays([
                pa.array(doc), pa.array(version), pa.array(start, pa.int32()), pa.array(size, pa.int8()),
                pa.array(name), pa.array(around), pa.array(known), strings,
            ], names=["doc", "version", "start", "n", "name", "around", "known", "strings"])

    return docs.mapInArrow(rows, BLOCKS)


def compared(rows: DataFrame) -> DataFrame:
    """Rows that repeat an earlier one (``later``), and the first of each surroundings where a name has several."""
    place = F.struct("doc", "version", "start")
    same_name = Window.partitionBy("name").orderBy("around", "doc", "version", "start")
    whole = same_name.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    same_rows = Window.partitionBy("name", "around").orderBy("doc", "version", "start")
    rows = rows.withColumn("several", F.first("around").over(whole) != F.last("around").over(whole))
    rows = rows.withColumn("later", F.col("known") | (place != F.first(place).over(same_rows)))
    return rows.where("later OR several").drop("name", "around", "known", "several")


def covered(size: int, start: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Which of ``size`` bytes lie in a string of the runs that begin at ``start`` and hold ``n`` strings each."""
    edges = np.bincount(start, minlength=size + 1) - np.bincount(start + n - 1 + LENGTH, minlength=size + 1)
    return np.cumsum(edges[:size]) > 0


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row for each document: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept`` (its remaining bytes) and
    their SHA-256 ``kept_sha256``."""
    spark, folder = docs.sparkSession, work_path(docs.sparkSession, "repeats")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("doc"),
                        F.hash(text).alias("version"), text.alias("text"))
    key, place = ["doc", "version"], F.struct("doc", "version", "start")
    runs = stored(compared(runs_of(texts.select(*key, "text"))), "runs")
    asked = runs.where("NOT later").groupBy(*key).agg(F.collect_list(F.struct("start", "n", "ahead")).alias("runs"))
    parts = stored(compared(blocks_of(texts.select(*key, "text").join(asked, key))), "blocks")

    strings = parts.where("NOT later").select(*key, F.col("start").alias("begin"), F.posexplode("strings").alias("nth", "string"))
    strings = strings.select(*key, (F.col("begin") + F.col("nth")).alias("start"), "string")
    first = F.first(place).over(Window.partitionBy("string").orderBy(*key, "start"))
    later_strings = strings.withColumn("first", first).where(place != F.col("first")).select(*key, "start", F.lit(1).cast("tinyint").alias("n"))
    later = runs.where("later").select(*key, "start", "n").union(parts.where("later").select(*key, "start", "n")).union(later_strings)
    found = later.groupBy(*key).agg(F.collect_list(F.struct("start", "n")).alias("runs"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in batch_pieces(batches, "text"):
            data, begins, ends = joined(piece)
            text, start, n = listed(piece, "start", "n")
            gone = covered(len(data), start + begins[text], n)
            opens = gone & ~np.append(False, gone[:-1])[: len(gone)]
            opens[begins[begins < ends]] = gone[begins[begins < ends]]  # what is removed never reaches across texts
            removed, spans = (np.append(0, np.cumsum(x)) for x in (gone, opens))
            kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(begins.tolist(), ends.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([
                piece.column("doc_id"), pa.array(ends - begins), pa.array(removed[ends] - removed[begins]), pa.array(spans[ends] - spans[begins]),
                pa.array([hashlib.sha256(k).hexdigest() for k in kept]), pa.array(kept, pa.binary()),
            ], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return texts.join(found, key, "left").drop(*key).mapInArrow(rows, RESULT)
