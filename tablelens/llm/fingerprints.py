"""Short fingerprints of texts whose agreement estimates how alike the texts are.

One-permutation MinHash over runs of five words: each run is hashed once, the top bits choose a bin and the bin keeps
its smallest hash. An empty bin takes the value of another bin, found by hashing its own number with a growing attempt
count until a filled one is hit (optimal densification), so two texts borrow alike. Only the lowest bits of each bin
are stored. Unrelated bins then agree by chance once in ``2**BITS`` cases; ``likeness`` takes that share out again.

A text without words has the fingerprint ``''``; it is wholly like another such text and unlike all others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from tablelens.llm.batches import pieces
from tablelens.llm.shingles import mix, shingle_hashes

BINS = 512
BITS = 4
EMPTY = np.iinfo(np.uint64).max


def densify(bins: np.ndarray) -> np.ndarray:
    """Fill the empty bins of each row that has a filled one."""
    filled = bins != EMPTY
    row, to = np.nonzero(~filled & filled.any(axis=1, keepdims=True))
    attempt = 0
    while len(row):
        attempt += 1
        donor = (mix(to.astype(np.uint64) + np.uint64(attempt << 32)) % np.uint64(bins.shape[1])).astype(np.int64)
        hit = filled[row, donor]
        bins[row[hit], to[hit]] = bins[row[hit], donor[hit]]
        row, to = row[~hit], to[~hit]
    return bins


def fingerprints(texts: list[str | None]) -> list[str]:
    """The fingerprint of each text in hexadecimal digits."""
    hashes, counts = shingle_hashes(texts)
    bins = np.full(len(texts) * BINS, EMPTY, dtype=np.uint64)
    place = np.repeat(np.arange(len(texts)), counts) * BINS + (hashes >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    np.minimum.at(bins, place, hashes)
    bins = bins.reshape(-1, BINS)
    borrowed = bins == EMPTY
    bins = densify(bins)
    bins = np.where(borrowed, mix(bins + np.arange(BINS, dtype=np.uint64)), bins)  # else all bins with one donor agree by the same chance
    low = (bins & np.uint64(2**BITS - 1)).astype(np.uint8)
    packed = np.packbits(np.unpackbits(low[:, :, None], axis=2, bitorder="little", count=BITS).reshape(len(texts), -1), axis=1)
    return [p.tobytes().hex() if n else "" for p, n in zip(packed, counts, strict=True)]


def likeness_of(a: str | None, b: str | None) -> float | None:
    if a is None or b is None:
        return None
    if not a or not b:
        return float(a == b)
    bits = np.unpackbits(np.frombuffer(bytes.fromhex(a), np.uint8) ^ np.frombuffer(bytes.fromhex(b), np.uint8))
    same, chance = 1 - bits.reshape(-1, BITS).any(axis=1).mean(), 2.0**-BITS
    return max(0.0, float((same - chance) / (1 - chance)))


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Fingerprint of a text column; NULL counts as an empty text."""
    return pa.array((x for part in pieces(texts) for x in fingerprints(part.to_pylist())), type=pa.string())


@F.arrow_udf(DoubleType())
def likeness(a: pa.Array, b: pa.Array) -> pa.Array:
    """Estimated share of common five-word runs, 0 to 1, from two fingerprint columns."""
    return pa.array(map(likeness_of, a.to_pylist(), b.to_pylist()), type=pa.float64())


def beside_next(docs: DataFrame, buckets: int, id_column: str = "doc_id") -> tuple[DataFrame, Window]:
    """Rows dealt so that every document and the next one (in descending id order) share a bucket.

    Returns the rows, with the flag ``is_guest``, and the window in which ``lead`` reaches the next document. Guests are
    copies of the first document of the following bucket; drop them after the ``lead``. The last document is followed by
    the first. NULL ids come last; rows with the same id follow each other in the order of their texts. Only the bucket
    limits and one id for each bucket reach the driver.
    """
    order = F.coalesce(F.col(id_column).cast("long"), F.lit(-(2**63)))
    rows = docs.withColumn("_order", order).withColumn("_place", F.col("_order").cast("double"))
    limits = rows.approxQuantile("_place", [i / buckets for i in range(1, buckets)], 0.2 / buckets) if buckets > 1 else []
    cuts = [-float("inf"), *sorted({*limits, 0.0}), float("inf")]
    dealt = Bucketizer(splits=cuts, inputCol="_place", outputCol="_bucket")
    rows = dealt.transform(rows).withColumn("_bucket", F.col("_bucket").cast("int"))
    first = sorted(dealt.transform(docs.select(order.alias("_order")).withColumn("_place", F.col("_order").cast("double")))
                   .groupBy(F.col("_bucket").cast("int")).agg(F.max("_order")).collect())
    guests = [(first[i - 1][1], first[i][0]) for i in range(len(first))]  # the lowest bucket gets the overall first
    hosts = F.broadcast(docs.sparkSession.createDataFrame(guests, "_order bigint, _host int"))
    seats = F.array_compact(F.array(F.struct(F.col("_bucket"), F.lit(False).alias("is_guest")), F.when(
        F.col("_host").isNotNull(), F.struct(F.col("_host").alias("_bucket"), F.lit(True).alias("is_guest")))))
    rows = rows.drop("_place").join(hosts, "_order", "left").withColumn("_seat", F.explode(seats))
    rows = rows.withColumn("_bucket", F.col("_seat._bucket")).withColumn("is_guest", F.col("_seat.is_guest")).drop("_seat", "_host")
    return rows.repartition("_bucket"), Window.partitionBy("_bucket").orderBy("is_guest", F.desc("_order"), "text")
