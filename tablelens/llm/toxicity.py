"""Toxicity from a weighted lexicon that is learned from labelled documents.

Texts are folded first: capitals, look-alike letters of other scripts and digits or signs that stand for letters all
become plain letters, and everything else becomes a space. The lexicon holds beginnings of words with the log odds of
their toxic use. An Aho-Corasick automaton finds the longest entry at each place in one pass; exception phrases are
entries of weight 0, so a harmless phrase covers the word inside it. The weights found are normalised by the number of
words, and a two-sided fit on other labelled rows turns them into a probability.

NULL and empty texts have no matches and get the score of an unremarkable text. Repeated rows each get a score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.llm import logistic
from tablelens.llm.batches import batch_pieces
from tablelens.llm.shingles import shingle_hashes

#: Labelled rows that the lexicon and its scale are learned from, taken in hash order of their ids.
TRAINING_ROWS = 20_000
#: The lexicon keeps this many word beginnings at most, those with the strongest evidence.
LEXICON_SIZE = 3_000
LEAST_SUPPORT = 6
LEAST_WEIGHT = 2.5
STEM_LENGTHS = range(4, 10)

#: Letters and signs that are read as another letter.
LOOKALIKES = {
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "|": "i", "l": "i", "L": "i",
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ј": "j", "ԁ": "d", "һ": "h", "к": "k",
    "м": "m", "т": "t", "в": "b", "н": "h", "А": "a", "Е": "e", "О": "o", "Р": "p", "С": "c", "У": "y", "Х": "x", "І": "i", "Ѕ": "s",
    "Ј": "j", "К": "k", "М": "m", "Т": "t", "В": "b", "Н": "h", "α": "a", "ο": "o", "ι": "i", "ρ": "p", "ν": "v", "κ": "k", "τ": "t",
    "υ": "u", "Α": "a", "Β": "b", "Ε": "e", "Η": "h", "Ι": "i", "Κ": "k", "Μ": "m", "Ν": "n", "Ο": "o", "Ρ": "p", "Τ": "t", "Χ": "x",
    "ı": "i", "ɑ": "a", "ɡ": "g",
}
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "clownfish")


class Folding(dict):
    """Character table for ``str.translate`` that is filled as characters are met."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        if 0xFF01 <= code <= 0xFF5E:  # full-width forms of ASCII
            char = chr(code - 0xFEE0)
        if 0x200B <= code <= 0x200F or code in (0xAD, 0xFEFF):  # invisible marks inside words
            self[code] = ""
        else:
            self[code] = LOOKALIKES.get(char) or (char.lower() if char.isalnum() else " ")
        return self[code]


FOLDING = Folding()


def fold(text: str | None) -> str:
    return " " + (text or "").translate(FOLDING)


def stem_counts(texts: DataFrame) -> DataFrame:
    """For each word beginning: in how many toxic and clean texts it stands. Near copies, which share their least
    five-word hash, count once, or one copied text would fill the lexicon."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, clean = Counter(), Counter()
        for piece in batch_pieces(batches, "text"):
            for text, label in zip(piece.column("text").to_pylist(), piece.column("toxic").to_pylist(), strict=True):
                words = set(fold(text).split())
                (toxic if label else clean).update({w[:n] for w in words for n in STEM_LENGTHS if n <= len(w)})
        stems = list(toxic.keys() | clean.keys())
        yield pa.RecordBatch.from_arrays([pa.array(stems, pa.string()), pa.array([toxic[s] for s in stems], pa.int64()),
                                          pa.array([clean[s] for s in stems], pa.int64())], names=["stem", "toxic", "clean"])

    return texts.mapInArrow(rows, "stem string, toxic bigint, clean bigint").groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def learn_lexicon(texts: DataFrame, size: int = LEXICON_SIZE) -> dict[str, float]:
    """Weights of the word beginnings that mark toxic texts. ``texts`` has ``text`` and ``toxic``."""
    n = {r["toxic"]: r["n"] for r in texts.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    odds = F.log((F.col("toxic") + 0.5) / (n.get(1, 0) + 1.0)) - F.log((F.col("clean") + 0.5) / (n.get(0, 0) + 1.0))
    found = stem_counts(texts).withColumn("weight", odds).where((F.col("toxic") >= LEAST_SUPPORT) & (F.col("weight") >= LEAST_WEIGHT))
    return {r["stem"]: r["weight"] for r in found.orderBy(F.desc(F.col("weight") * F.sqrt("toxic")), "stem").limit(size).collect()}


def automaton(lexicon: dict[str, float], exceptions: Sequence[str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for stem, weight in lexicon.items():
        found.add_word(" " + stem, weight)
    for phrase in exceptions:
        found.add_word(fold(phrase), 0.0)
    if len(found):
        found.make_automaton()
    return found


def matches(text: str | None, lexicon: ahocorasick.Automaton) -> list[float]:
    """Measures of one text: summed weight, summed weight for the length, strongest single entry."""
    folded = fold(text)
    weights = [w for _, w in lexicon.iter_long(folded)] if len(lexicon) else []
    total = sum(weights)
    return [float(np.log1p(total)), total / float(np.sqrt(10 + folded.count(" "))), max(weights, default=0.0)]


def measured(text: Column, lexicon: dict[str, float], exceptions: Sequence[str]) -> Column:
    @F.arrow_udf("array<double>")
    def found(texts: pa.Array) -> pa.Array:
        entries = automaton(lexicon, exceptions)
        return pa.array((matches(t.as_py(), entries) for t in texts), type=pa.list_(pa.float64()))

    return found(text)


def score(docs: DataFrame, labels: DataFrame, exceptions: Sequence[str] = EXCEPTIONS, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``docs`` with ``toxicity``, the probability (0 to 1) that a text is toxic.

    ``labels`` has ``doc_id`` and ``toxic`` (1, 0 or NULL) and holds only rows that may be learned from. Half of the
    sample gives the lexicon, the other half the scale, so that chance entries are not trusted.
    """
    @F.arrow_udf("bigint")
    def least_hash(texts: pa.Array) -> pa.Array:
        hashes = (shingle_hashes([t.as_py()])[0] for t in texts)
        return pa.array([int(h.min() >> np.uint64(1)) if len(h) else 0 for h in hashes], pa.int64())

    known = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    sample = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").withColumn("family", least_hash("text"))
    sample = sample.dropDuplicates(["family", "toxic"]).select("text", "toxic", (F.abs(F.xxhash64("family")) % 2).alias("half")).checkpoint()
    lexicon = learn_lexicon(sample.where("half = 0"))
    other = sample.where("half = 1").select(measured(F.col("text"), lexicon, exceptions).alias("x"), "toxic").toPandas()
    x = np.array(other["x"].tolist(), dtype=float).reshape(len(other), -1) if len(other) else np.zeros((0, 3))
    model = logistic.fit(x, other["toxic"].to_numpy(dtype=float))
    probability = logistic.probability(F.col("_toxic_x"), model)
    return docs.withColumn("_toxic_x", measured(F.col("text"), lexicon, exceptions)).withColumn("toxicity", probability).drop("_toxic_x")
