"""Phrases whose words stand together more often than chance would have it.

All runs of up to five words are counted by hash partition with mergeable Misra-Gries summaries. The texts are first cut
into blocks whose words are numbered. Each block sums up its phrases as short hashes with counts; a hash partition merges
the summaries of all blocks, and since it has more counters than its mass divided by the threshold, no frequent phrase can
fall out. What survives goes back to the blocks that hold it, and these count it again by hashes of 63 bits, which tell all
phrases apart (among 100 million frequent and a billion other ones, two share a hash once in a hundred tables). Only packed
numbers move between tasks: the words of a frequent phrase are written out once, by one of the blocks that hold it.

Letters A-Z are lower-cased. Phrases do not reach across punctuation, line breaks or documents. A NULL text is an empty
text, a NULL group counts as ``und``, repeated rows count each time, texts of any length are read whole, and an empty table
gives an empty table. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablelens.llm.batches import batch_pieces
from tablelens.llm.shingles import FACTOR, mix
from tablelens.session import work_path

BLOCK_BYTES = 4_000_000
#: Text for each hash partition of phrases of one length, and the bits that tell phrases apart within one.
PARTITION_BYTES = 32_000_000
KEY_BITS = 24
#: Bits that tell all phrases of one length apart.
HASH_BITS = 63
#: Keys of summaries that are merged at a time.
MERGED_KEYS = 1_000_000
UPPER = bytes(range(65, 91))
BREAKS = b".,;:!?\x0a\x0b\x0c\x0d"
LETTERS = bytes.maketrans(UPPER + BREAKS + b"\t", UPPER.lower() + b"\n" * len(BREAKS) + b" ")
BLOCKS_DDL = ("block bigint, groups array<string>, n_words array<bigint>, vocabulary array<string>, words binary, starts binary, "
              "summaries array<struct<part: int, mass: bigint, keys: binary, counts: binary>>")
COUNTED_DDL = "block bigint, part int, keys binary, counts binary"
COUNTED = pa.schema([("block", pa.int64()), ("part", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())])


def pack(numbers: np.ndarray, width: int = 4) -> bytes:
    """Numbers of up to ``width`` bytes as compressed byte planes."""
    planes = np.ascontiguousarray(numbers.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T)
    return zstandard.compress(planes.tobytes(), 1)


def unpack(packed: bytes, width: int = 4) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed), dtype=np.uint8).reshape(width, -1)
    return np.ascontiguousarray(planes.T).view(f"<u{width}").ravel()


def unpack_keys(packed: bytes, width: int = 4) -> np.ndarray:
    """Ascending keys from their packed differences."""
    return np.cumsum(unpack(packed, width), dtype=np.int64)


def read_words(texts: list[str]) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The different words of some texts; then for all words in order their number, whether each begins a piece, and words per text."""
    raw = [(text + "\n").encode("utf-8") for text in texts]
    data = np.frombuffer(b"".join(raw).translate(LETTERS), dtype=np.uint8)
    letter = (data != 32) & (data != 10)
    edges = np.flatnonzero(np.diff(letter, prepend=False))
    first, end = edges[0::2], edges[1::2]
    offsets = np.zeros(len(first) + 1, dtype=np.int64)
    np.cumsum(end - first, out=offsets[1:])
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[letter])]
    words = pa.Array.from_buffers(pa.large_string(), len(first), buffers).dictionary_encode()
    starts = np.diff(np.cumsum(data == 10)[first], prepend=-1) > 0
    per_text = np.diff(np.searchsorted(first, np.cumsum([len(r) for r in raw])), prepend=0)
    return words.dictionary, words.indices.to_numpy(), starts, per_text


def phrase_hashes(groups: list[str], n_words: list[int], vocabulary: pa.Array, words: np.ndarray, starts: np.ndarray,
                  longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length, where phrases of so many words begin, and a hash of each phrase and its group."""
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in vocabulary.to_pylist()), dtype=np.uint64, count=len(vocabulary))
    salts = np.array([xxhash.xxh3_64_intdigest(g) for g in groups], dtype=np.uint64)
    word, piece = hashes[words], np.cumsum(starts)
    total = mix(word + np.repeat(salts, n_words))
    for length in range(1, longest + 1):
        if length > 1:
            total = mix(total[:-1] * np.uint64(FACTOR) + word[length - 1 :])
        at = np.flatnonzero(piece[: len(total)] == piece[length - 1 :])
        yield length, at, (total[at] >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def cells_of(hashes: np.ndarray, length: int, part_bits: int) -> np.ndarray:
    """The cells that phrases of one length are counted in: the hash partition, then the bits that tell phrases apart within it."""
    return (hashes >> HASH_BITS - KEY_BITS - part_bits) + (length << KEY_BITS + part_bits)


def by_part(cells: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Hash partitions of ascending cells, and where each one lies."""
    part = cells >> KEY_BITS
    cuts = np.flatnonzero(np.diff(part, prepend=-1, append=-1)).tolist()
    return ((int(part[a]), slice(a, b)) for a, b in zip(cuts[:-1], cuts[1:], strict=True))


def blocks_of(batches: Iterator[pa.RecordBatch], longest: int, part_bits: int) -> Iterator[pa.RecordBatch]:
    """A row for each block of text: its numbered words, and summaries of its phrases by hash partition."""
    schema = pa.schema([
        ("block", pa.int64()), ("groups", pa.list_(pa.string())), ("n_words", pa.list_(pa.int64())), ("vocabulary", pa.list_(pa.string())),
        ("words", pa.binary()), ("starts", pa.binary()),
        ("summaries", pa.list_(pa.struct([("part", pa.int32()), ("mass", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])))])
    number = TaskContext.get().partitionId() << 32
    for batch in batch_pieces(batches, "text", BLOCK_BYTES):
        rows = pa.table(batch.columns, batch.schema.names).sort_by("group")
        vocabulary, words, starts, per_text = read_words(rows["text"].to_pylist())
        if not len(words):
            continue
        names = rows["group"].to_numpy()
        first = np.flatnonzero(np.append(True, names[1:] != names[:-1]))
        groups, n_words = names[first].tolist(), np.add.reduceat(per_text, first).tolist()
        summaries = []
        for length, _, hashes in phrase_hashes(groups, n_words, vocabulary, words, starts, longest):
            cells, counts = np.unique(cells_of(hashes, length, part_bits), return_counts=True)
            summaries += [{"part": part, "mass": int(counts[own].sum()), "counts": pack(counts[own]),
                           "keys": pack(np.diff(cells[own] & 2**KEY_BITS - 1, prepend=0))} for part, own in by_part(cells)]
        yield pa.RecordBatch.from_arrays([
            pa.array([number]), pa.array([groups]), pa.array([n_words]), pa.ListArray.from_arrays([0, len(vocabulary)], vocabulary.cast("string")),
            pa.array([pack(words)]), pa.array([np.packbits(starts).tobytes()]), pa.array([summaries], schema.field("summaries").type)], schema=schema)
        number += 1


def gathered(summaries: Iterator[tuple[np.ndarray, np.ndarray]], least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Consecutive summaries put together until they hold ``least`` keys, so that merging takes linear time."""
    waiting, size = [], 0
    for summary in summaries:
        waiting.append(summary)
        size += len(summary[0])
        if size >= least:
            yield tuple(map(np.concatenate, zip(*waiting, strict=True)))
            waiting, size = [], 0
    if waiting:
        yield tuple(map(np.concatenate, zip(*waiting, strict=True)))


def merge_summaries(summaries: Iterator[tuple[np.ndarray, np.ndarray]], capacity: int | None = None) -> tuple[np.ndarray, np.ndarray, int]:
    """Keys and counts of the merged Misra-Gries summary, and the most that any count can have lost (nothing without ``capacity``)."""
    keys, counts, lost = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), 0
    for more_keys, more_counts in gathered(summaries, min(capacity or MERGED_KEYS, MERGED_KEYS)):
        keys, place = np.unique(np.concatenate([keys, more_keys]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([counts, more_counts]), len(keys)).astype(np.int64)
        if capacity and len(keys) > capacity:
            cut = int(np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1])
            keys, counts, lost = keys[counts > cut], counts[counts > cut] - cut, lost + cut
    return keys, counts, lost


def survivors(table: pa.Table, min_count: int) -> pa.Table:
    """For each block, the cells of one hash partition that can hold a frequent phrase."""
    keys = [unpack_keys(k) for k in table["keys"].to_pylist()]
    counts = map(unpack, table["counts"].to_pylist())
    capacity = pc.sum(table["mass"]).as_py() // min_count + 1
    kept, estimate, lost = merge_summaries(zip(keys, counts, strict=True), capacity)
    kept = kept[estimate + lost >= min_count]
    cells = [k[places_in(kept, k)[1]] for k in keys]
    packed = pa.array([pack(np.diff(c, prepend=0)) if len(c) else None for c in cells], pa.binary())
    return pa.table({"block": table["block"], "part": table["part"], "keys": packed}).filter(pc.is_valid(packed))


def places_in(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted number stands among ascending keys, and whether it is there."""
    if not len(keys):
        return np.zeros(len(wanted), dtype=np.int64), np.zeros(len(wanted), dtype=bool)
    place = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return place, keys[place] == wanted


def open_block(block: pa.Table) -> tuple[list[str], list[int], pa.Array, np.ndarray, np.ndarray]:
    """Groups, words per group, different words, and for all words in order their number and whether each begins a piece."""
    words = unpack(block["words"][0].as_py()).astype(np.int64)
    starts = np.unpackbits(np.frombuffer(block["starts"][0].as_py(), dtype=np.uint8), count=len(words)).astype(bool)
    return block["groups"][0].as_py(), block["n_words"][0].as_py(), block["vocabulary"][0].values, words, starts


def count_survivors(block: pa.Table, kept: pa.Table, longest: int, part_bits: int) -> pa.Table:
    """Counts of the phrases of one block that lie in surviving cells: packed hashes and counts for each hash partition."""
    rows = []
    if len(block) and len(kept):
        wanted = np.sort(np.concatenate([
            unpack_keys(keys) + (part << KEY_BITS) for part, keys in zip(kept["part"].to_pylist(), kept["keys"].to_pylist(), strict=True)]))
        for length, _, found in phrase_hashes(*open_block(block), longest):
            hashes, counts = np.unique(found, return_counts=True)
            cells = cells_of(hashes, length, part_bits)
            kept_here = places_in(wanted, cells)[1]
            hashes, counts, cells = hashes[kept_here], counts[kept_here], cells[kept_here]
            rows += [{"block": block["block"][0].as_py(), "part": part, "keys": pack(np.diff(hashes[own], prepend=0), 8), "counts": pack(counts[own])}
                     for part, own in by_part(cells)]
    return pa.Table.from_pylist(rows, COUNTED)


def frequent_phrases(table: pa.Table, min_count: int) -> pa.Table:
    """The phrases of one hash partition with at least ``min_count`` occurrences, each with its count beside one block that holds it."""
    keys = [unpack_keys(k, 8) for k in table["keys"].to_pylist()]
    frequent, counts, _ = merge_summaries(zip(keys, map(unpack, table["counts"].to_pylist()), strict=True))
    frequent, counts = frequent[counts >= min_count], counts[counts >= min_count]
    holder = np.full(len(frequent), -1)
    for i, held in enumerate(keys):
        place, there = places_in(frequent, held)
        holder[place[there]] = i
    order = np.argsort(holder, kind="stable")
    cuts = np.flatnonzero(np.diff(holder[order], prepend=-1, append=-1)).tolist()
    blocks, part = table["block"].to_pylist(), table["part"][0].as_py()
    return pa.Table.from_pylist([
        {"block": blocks[holder[own[0]]], "part": part, "keys": pack(np.diff(frequent[own], prepend=0), 8), "counts": pack(counts[own], 8)}
        for own in (order[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True))], COUNTED)


def write_out(block: pa.Table, frequent: pa.Table, longest: int, part_bits: int) -> pa.Table:
    """The words of the frequent phrases that were left to one block."""
    schema = pa.schema([("group", pa.string()), ("phrase", pa.string()), ("length", pa.int32()), ("n", pa.int64())])
    if not len(block) or not len(frequent):
        return schema.empty_table()
    groups, n_words, vocabulary, words, starts = open_block(block)
    frequent, ends, tables = frequent.sort_by("part"), np.cumsum(n_words), []
    lengths = frequent["part"].to_numpy() >> part_bits
    for length, at, hashes in phrase_hashes(groups, n_words, vocabulary, words, starts, longest):
        own = frequent.filter(pa.array(lengths == length))
        if not len(own):
            continue
        keys = np.concatenate([unpack_keys(k, 8) for k in own["keys"].to_pylist()])  # ascending, as the partitions are
        counts = np.concatenate([unpack(c, 8) for c in own["counts"].to_pylist()]).astype(np.int64)
        place, there = places_in(keys, hashes)
        first = np.empty(len(keys), dtype=np.int64)
        first[place[there]] = at[there]
        phrase = pc.binary_join_element_wise(*[vocabulary.take(pa.array(words[first + k])) for k in range(length)], " ")
        group = pa.array(groups, pa.string()).take(pa.array(np.searchsorted(ends, first, side="right")))
        tables.append(pa.table([group, phrase, pa.array(np.full(len(keys), length, np.int32)), pa.array(counts)], schema=schema))
    return pa.concat_tables(tables)


def phrase_counts(docs: DataFrame, min_count: int, longest: int, text_column: str, group_column: str) -> tuple[DataFrame, DataFrame]:
    """Exact counts of all phrases with at least ``min_count`` occurrences in their group, and the words of each group."""
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(group_column).cast("string"), F.lit("und")).alias("group"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    part_bits = (size // PARTITION_BYTES).bit_length()
    path = work_path(spark, "phrases")
    texts.mapInArrow(lambda batches: blocks_of(batches, longest, part_bits), BLOCKS_DDL).write.parquet(f"{path}/blocks")
    blocks = spark.read.schema(BLOCKS_DDL).parquet(f"{path}/blocks")
    summaries = blocks.select("block", F.inline("summaries"))
    kept = summaries.groupBy("part").applyInArrow(lambda table: survivors(table, min_count), "block bigint, part int, keys binary")
    texts_by_block = blocks.drop("summaries").groupBy("block")
    counted = texts_by_block.cogroup(kept.groupBy("block")).applyInArrow(
        lambda block, cells: count_survivors(block, cells, longest, part_bits), COUNTED_DDL)
    frequent = counted.groupBy("part").applyInArrow(lambda table: frequent_phrases(table, min_count), COUNTED_DDL)
    texts_by_block.cogroup(frequent.groupBy("block")).applyInArrow(
        lambda block, phrases: write_out(block, phrases, longest, part_bits), "group string, phrase string, length int, n bigint").write.parquet(f"{path}/counts")
    words = blocks.select(F.inline(F.arrays_zip("groups", "n_words"))).groupBy(F.col("groups").alias("group")).agg(F.sum("n_words").alias("n_words"))
    return spark.read.parquet(f"{path}/counts"), words


def collocations(docs: DataFrame, min_count: int = 100, top: int = 2000, longest: int = 5, text_column: str = "text", group_column: str = "lang") -> DataFrame:
    """The ``top`` phrases of each group by how much more often they occur than their parts would by chance.

    A phrase of ``a`` occurrences, cut in two parts of ``l`` and ``r`` occurrences among ``n`` words, scores
    ``floor(1000 * a * n / (l * r))``; its weakest cut counts. Phrases that only occur inside one longer phrase are left out.
    """
    counts, words = phrase_counts(docs, min_count, longest, text_column, group_column)
    phrases = counts.where("length > 1").withColumnRenamed("n", "a")
    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1))).withColumns({
        "left": F.expr("substring_index(phrase, ' ', cut)"), "right": F.expr("substring_index(phrase, ' ', cut - length)")})
    for side, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("group", F.col("phrase").alias(side), F.col("n").alias(count)), ["group", side])
    whole = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r", "n_words")}  # products pass 64 bits
    cuts = cuts.join(words, "group").withColumns({"above": 1000 * whole["a"] * whole["n_words"], "below": whole["l"] * whole["r"]})
    weakest = cuts.groupBy("group", "phrase", "a", "n_words").agg(F.min(F.struct(F.expr("above div below").alias("score"), "cut", "l", "r")).alias("weakest"))
    # a longer phrase is never more frequent than those between it and the shorter one, so one word more is enough to look at
    inside = phrases.where("length > 2").select("group", F.col("a").alias("outer"), F.explode(F.array(
        F.expr("substring_index(phrase, ' ', length - 1)"), F.expr("substring_index(phrase, ' ', 1 - length)"))).alias("phrase"))
    inside = inside.groupBy("group", "phrase").agg(F.max("outer").alias("outer"))
    free = weakest.join(inside, ["group", "phrase"], "left").where("outer IS NULL OR outer < a")
    order = Window.partitionBy("group").orderBy(F.col("weakest.score").desc(), F.col("a").desc(), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select(
        F.col("group").alias(group_column), F.col("rank").cast("long").alias("rank"), "phrase", "a", "weakest.l", "weakest.r",
        F.col("n_words").alias("n"), "weakest.score")
