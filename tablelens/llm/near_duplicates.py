"""Groups of near-duplicate documents.

Two documents are linked when the bags of their five-word runs overlap by at least the given weighted Jaccard
similarity; a group is everything that links connect.

1. Every text gets a BagMinHash signature, cut into bands. Texts with the same words in the same order count as one
   from here on, whatever their number.
2. Texts that share a band are candidates. They are not paired with each other: each is compared with the *hub* of its
   band, the text that shares most bands with others, which in a family of copies is the one closest to the original.
3. Texts that are not alike to their hubs are compared with further members of their bands, another one in every band
   and round.
4. Links join texts to groups. Texts that share a band with another group can still have a link to it, so they are
   compared by their rarest runs: two bags that overlap enough must share one of them (a prefix filter), which finds
   every such link and leaves out pairs that have only a common template.

Each comparison is settled on the full bags. Pairs within a group that is already joined are never formed, so copies of
one text cost as much as their number, not its square. Documents without words form one group. NULL texts are empty. ``doc_id`` identifies a document; rows that repeat one are the same document and
a NULL id is in no group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tablelens.llm.bag_minhash import bags, signatures
from tablelens.llm.batches import batch_pieces
from tablelens.llm.components import components
from tablelens.llm.shingles import mix, shingle_hashes
from tablelens.session import work_path

BANDS, ROWS = 25, 5  # a pair with similarity 0.8 shares no band once in 20,000 times
SIMILARITY = 0.8
FURTHER_ROUNDS = 2
FREQUENCY_BITS = 22  # frequencies are counted in so many classes of runs, whatever the size of the corpus


def sketch(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``wording`` (equal for texts with the same words in order) and ``bands``, one hash for each band."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in batch_pieces(batches, "text"):
            hashes, counts = shingle_hashes(piece.column("text").to_pylist())
            ends = np.cumsum(counts)
            wording = [hashlib.blake2b(hashes[e - n : e].tobytes(), digest_size=16).digest() for e, n in zip(ends, counts, strict=True)]
            times = signatures(*bags(hashes, counts), len(counts), BANDS * ROWS).view(np.uint64).reshape(-1, BANDS, ROWS)
            band = np.zeros(times.shape[:2], dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
            for k in range(ROWS):
                band = mix(band ^ times[:, :, k])
            yield pa.RecordBatch.from_arrays([
                piece.column("doc_id"), pa.array(wording, pa.binary()),
                pa.ListArray.from_arrays(np.arange(0, band.size + 1, BANDS, dtype=np.int32), band.view(np.int64).ravel()),
            ], names=["doc_id", "wording", "bands"])

    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(rows, "doc_id bigint, wording binary, bands array<bigint>")


def with_bags(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id`` and ``bag`` (sorted hashes of all five-word runs, 64 bits each) of the documents in ``ids``."""

    @F.arrow_udf("binary")
    def bag(texts: pa.Array) -> pa.Array:
        return pa.array((np.sort(shingle_hashes([t.as_py()])[0]).tobytes() for t in texts), type=pa.binary())

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(ids, "doc_id", "semi")
    return texts.withColumn("bag", bag("text")).select("doc_id", "bag")


@F.arrow_udf(DoubleType())
def overlap(a: pa.Array, b: pa.Array) -> pa.Array:
    """Weighted Jaccard similarity of two bags."""

    def one(x: bytes, y: bytes) -> float:
        x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
        together = np.concatenate([x, y])
        both = np.unique(together, return_inverse=True)[1]
        p, q = np.bincount(both[: len(x)], minlength=len(together)), np.bincount(both[len(x) :], minlength=len(together))
        return float(np.minimum(p, q).sum() / max(1, np.maximum(p, q).sum()))

    return pa.array((one(x.as_py(), y.as_py()) for x, y in zip(a, b, strict=True)), type=pa.float64())


def alike(pairs: DataFrame, bags_of: DataFrame, similarity: float) -> DataFrame:
    """The (a, b) of ``pairs`` whose bags are at least so similar."""
    left = bags_of.select(F.col("doc_id").alias("a"), F.col("bag").alias("bag_a"))
    right = bags_of.select(F.col("doc_id").alias("b"), F.col("bag").alias("bag_b"))
    return pairs.join(left, "a").join(right, "b").where(overlap("bag_a", "bag_b") >= similarity).select("a", "b")


def members_of(bag: bytes) -> np.ndarray:
    """The bag as a set: each further copy of a hash counts as a member of its own."""
    hashes = np.frombuffer(bag, np.uint64)
    copy = (np.arange(len(hashes)) - np.searchsorted(hashes, hashes)).astype(np.uint64)
    return np.where(copy > 0, mix(hashes + copy), hashes)


def frequencies(bags_of: DataFrame) -> np.ndarray:
    """How often the runs of each class (the first bits of the hash) come up, as a small number that grows with the count.

    It only has to put runs in one order for all bags, so an eighth of a doubling is fine enough and a byte holds it.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << FREQUENCY_BITS, dtype=np.int64)
        for piece in batch_pieces(batches, "bag"):
            members = np.concatenate([members_of(b) for b in piece.column("bag").to_pylist()])
            np.add.at(total, (members >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64), 1)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], names=["class", "n"])

    counted = bags_of.select("bag").mapInArrow(rows, "class int, n bigint").groupBy("class").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(1 << FREQUENCY_BITS, dtype=np.uint8)
    out[counted.column("class").to_numpy()] = np.minimum(255, 8 * np.log2(counted.column("n").to_numpy() + 1.0))
    return out


def rarest_runs(bags_of: DataFrame, similarity: float) -> DataFrame:
    """The rarest members of each bag (``id``, ``root``, ``bag``), of which two bags that are alike share at least one.

    ``n`` is the size of the bag and ``place`` the rank of the member by frequency, in one order for all bags.
    """
    frequency = frequencies(bags_of)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in batch_pieces(batches, "bag"):
            rare, sizes = [], []
            for bag in piece.column("bag").to_pylist():
                members = members_of(bag)
                order = np.lexsort((members, frequency[(members >> np.uint64(64 - FREQUENCY_BITS)).astype(np.int64)]))
                rare.append(members[order[: int(len(members) * (1 - similarity) + 1e-6) + 1]])
                sizes.append(len(members))
            counts = np.array([len(r) for r in rare])
            text = np.repeat(np.arange(len(rare)), counts)
            yield pa.RecordBatch.from_arrays([
                piece.column("id").take(pa.array(text)), piece.column("root").take(pa.array(text)), pa.array(np.array(sizes)[text], pa.int32()),
                pa.array(np.arange(len(text)) - (np.cumsum(counts) - counts)[text], pa.int32()), pa.array(np.concatenate(rare).view(np.int64)),
            ], names=["id", "root", "n", "place", "run"])

    return bags_of.select("id", "root", "bag").mapInArrow(rows, "id bigint, root bigint, n int, place int, run bigint")


def pairs_between_groups(rare: DataFrame, similarity: float) -> DataFrame:
    """All (a, b) of different groups that can be alike, by their ``rarest_runs``.

    The smaller bag of a pair must share an even rarer run. Members of the group that is most frequent at a run
    (``main``) meet those of other groups only: ``side`` keeps them from being paired with each other.
    """
    share = similarity / (1 + similarity)  # of both sizes together, the least that two alike bags have in common
    sizes = rare.groupBy("run", "root").agg(F.count(F.lit(1)).alias("size"))
    main = sizes.groupBy("run").agg(F.max_by("root", F.struct("size", "root")).alias("main"), F.count(F.lit(1)).alias("roots"))
    rare = rare.join(main.where("roots > 1"), "run").withColumn("other", F.col("root") != F.col("main"))
    small = rare.where(F.col("n") - F.col("place") >= 2 * share * F.col("n") - 1e-6).select(
        "run", F.explode(F.when(F.col("other"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))).alias("side"),
        F.col("id").alias("a"), F.col("root").alias("root_a"), F.col("n").alias("n_a"), F.col("place").alias("place_a"))
    large = rare.select("run", F.col("other").alias("side"), F.col("id").alias("b"), F.col("root").alias("root_b"), F.col("n").alias("n_b"), F.col("place").alias("place_b"))
    both = small.join(large, ["run", "side"]).where("root_a != root_b AND (n_a < n_b OR n_a = n_b AND a < b)")
    left = F.least(F.col("n_a") - F.col("place_a"), F.col("n_b") - F.col("place_b"))
    return both.where(left >= share * (F.col("n_a") + F.col("n_b")) - 1e-6).select("a", "b").distinct()


def near_duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY, rounds: int = FURTHER_ROUNDS) -> DataFrame:
    """One row for each ``doc_id``: ``group_id`` (smallest id in its group) and ``representative`` (equal wording)."""
    spark, folder = docs.sparkSession, work_path(docs.sparkSession, "near-duplicates")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    sketches = stored(sketch(docs), "sketches")
    texts = stored(sketches.groupBy("wording").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")), "texts")
    entries = texts.select("id", F.explode("bands").alias("band"))
    sizes = entries.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = stored(entries.join(sizes, "band"), "shared")
    members = stored(shared.groupBy("id").agg(F.sum("size").alias("reach")), "members")
    bags_of = stored(with_bags(docs, members.select(F.col("id").alias("doc_id"))).dropDuplicates(["doc_id"]), "bags")

    hubs = shared.join(members, "id").groupBy("band").agg(F.max_by("id", F.struct("reach", -F.col("id"))).alias("b"))
    pairs = shared.join(hubs, "band").select(F.col("id").alias("a"), "b").where("a != b").distinct()
    links = stored(alike(pairs, bags_of, similarity), "links-0")
    for k in range(1, rounds + 1):
        linked = links.select(F.col("a").alias("id")).union(links.select(F.col("b").alias("id"))).distinct()
        alone = shared.join(linked, "id", "anti").select(F.col("id").alias("a"), "band")
        others = shared.groupBy("band").agg(F.max_by("id", F.xxhash64("id", "band", F.lit(k))).alias("b"))
        pairs = alone.join(others, "band").where("a != b").select("a", "b").distinct()
        links = links.union(stored(alike(pairs, bags_of, similarity), f"links-{k}"))

    roots = components(links)
    grouped = stored(members.join(roots, F.col("id") == F.col("node"), "left").select("id", F.coalesce("root", "id").alias("root")), "grouped")
    placed = shared.join(grouped, "id")
    between = placed.groupBy("band").agg(F.min("root").alias("least"), F.max("root").alias("most")).where("least != most").select("band")
    unsettled = placed.join(between, "band", "semi").select("id", "root").distinct()
    unsettled = stored(bags_of.withColumnRenamed("doc_id", "id").join(unsettled, "id"), "unsettled")
    pairs = pairs_between_groups(stored(rarest_runs(unsettled, similarity), "rarest"), similarity)
    groups = components(grouped.select(F.col("id").alias("a"), F.col("root").alias("b")).union(alike(pairs, bags_of, similarity)))
    named = texts.select("wording", F.col("id").alias("representative")).join(groups, F.col("representative") == F.col("node"), "left")
    named = named.select("wording", "representative", F.coalesce("root", "representative").alias("group_id"))
    return sketches.select("doc_id", "wording").join(named, "wording").select("doc_id", "group_id", "representative")
