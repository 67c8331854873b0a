"""Test items that have leaked into training documents.

The items are indexed once: a posting list for every word, with BM25 weights, cut into blocks that know their largest
weight. Every document is asked in passages of consecutive words, each long enough to hold a whole item wherever it
starts. All passages of a batch are answered together, as block-max WAND answers one:

* a passage is left out unless it holds one of the *essential* words of an item, the rare ones without which the item
  cannot reach the threshold;
* the largest weights of a block are added up, and blocks that cannot reach the threshold are skipped;
* the remaining blocks are scored in full.

Scores are shares of the score that an item gives itself, so one threshold fits short and long items. A hit is then
checked word by word: the question and the answer must both stand in the passage, in runs of several words.

The index is sent to the tasks in parts of limited size, each asked by all documents. Nothing is shuffled. NULL and
empty texts contain nothing; items without words are never found. Repeated documents and items each give their rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.llm.batches import pieces
from tablelens.llm.shingles import word_hashes

SHARE = 0.6
OVERLAP = 0.6
RUN = 5
K1, B = 1.2, 0.75
BLOCK_ITEMS = 64
#: Bytes of item text that one index part holds at most.
PART_BYTES = 16_000_000
NAMES = ("item_id", "score", "question_overlap", "answer_overlap")
FOUND = "struct<item_id:bigint,score:double,question_overlap:double,answer_overlap:double>"


@dataclass(frozen=True)
class Index:
    """Posting lists of the items of one part; ``starts`` cuts the flat lists by word."""

    words: np.ndarray
    essential: np.ndarray
    block_starts: np.ndarray
    blocks: np.ndarray
    block_weights: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    passage: int
    item_ids: list
    questions: list[np.ndarray]
    answers: list[np.ndarray]


def build_index(items: pd.DataFrame, share: float = SHARE) -> Index:
    """``items`` has ``item_id``, ``question`` and ``answer``."""
    (questions, nq), (answers, na) = (word_hashes(items[c].tolist()) for c in ("question", "answer"))
    questions, answers = np.split(questions, np.cumsum(nq)[:-1]), np.split(answers, np.cumsum(na)[:-1])
    length = nq + na
    item = np.repeat(np.arange(len(items)), length)
    word = np.concatenate([x for pair in zip(questions, answers, strict=True) for x in pair] or [np.empty(0, np.uint64)])
    words, term = np.unique(word, return_inverse=True)
    pairs, tf = np.unique(term * len(items) + item, return_counts=True)
    term, item = pairs // len(items), pairs % len(items)
    df = np.bincount(term, minlength=len(words))
    idf = np.log(1 + (len(items) - df + 0.5) / (df + 0.5))
    weight = idf[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * length[item] / max(1.0, length.mean())))
    weight = weight / np.bincount(item, weight, minlength=len(items))[item]

    rare = np.lexsort((words[term], -weight, item))  # by item, heaviest word first: the rest alone stays under ``share``
    before = np.cumsum(weight[rare]) - weight[rare]
    before -= np.repeat(before[np.flatnonzero(np.diff(item[rare], prepend=-1))], np.bincount(item, minlength=len(items))[np.unique(item)])
    essential = np.zeros(len(words), dtype=bool)
    essential[term[rare][before <= 1 - share + 1e-9]] = True

    block_pairs, where = np.unique(term * (len(items) // BLOCK_ITEMS + 1) + item // BLOCK_ITEMS, return_inverse=True)
    most = np.zeros(len(block_pairs))
    np.maximum.at(most, where, weight)
    block_term, block = np.divmod(block_pairs, len(items) // BLOCK_ITEMS + 1)
    ends = np.arange(len(words) + 1)
    return Index(words, essential, np.searchsorted(block_term, ends), block, most, np.searchsorted(term, ends), item, weight,
                 int(max(1, length.max(initial=1))), items["item_id"].tolist(), questions, answers)


def spread(starts: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all postings of each term, and the number of the term that each belongs to."""
    n = starts[terms + 1] - starts[terms]
    owner = np.repeat(np.arange(len(terms)), n)
    return np.repeat(starts[terms] - np.cumsum(n) + n, n) + np.arange(len(owner)), owner


def sums(keys: np.ndarray, values: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The keys whose values add up to ``least`` or more, with their sums."""
    different, where = np.unique(keys, return_inverse=True)
    total = np.bincount(where, values, minlength=len(different))
    return different[total >= least - 1e-9], total[total >= least - 1e-9]


def retrieve(index: Index, words: np.ndarray, counts: np.ndarray, share: float) -> list[tuple[int, int, int, float]]:
    """(text, first word of the passage, item, score) of every passage and item that reach ``share``."""
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    slot = np.minimum(np.searchsorted(index.words, words), len(index.words) - 1)
    known = index.words[slot] == words
    text, place, term = text[known], place[known] // index.passage, slot[known]
    passages = int(counts.max(initial=0)) // index.passage + 2
    at = np.concatenate([text * passages + place, (text * passages + place - 1)[place > 0]])  # passages overlap by half
    term = np.concatenate([term, term[place > 0]])
    keep = np.isin(at, np.unique(at[index.essential[term]]))
    at, term = np.divmod(np.unique(at[keep] * len(index.words) + term[keep]), len(index.words))

    blocks = int(index.blocks.max(initial=0)) + 1
    posting, owner = spread(index.block_starts, term)
    open_blocks, _ = sums(at[owner] * blocks + index.blocks[posting], index.block_weights[posting], share)
    posting, owner = spread(index.starts, term)
    hit = np.isin(at[owner] * blocks + index.items[posting] // BLOCK_ITEMS, open_blocks)
    found, score = sums(at[owner[hit]] * len(index.item_ids) + index.items[posting[hit]], index.weights[posting[hit]], share)
    at, item = np.divmod(found, len(index.item_ids))
    return list(zip((at // passages).tolist(), (at % passages * index.passage).tolist(), item.tolist(), score.tolist(), strict=True))


def overlap(part: np.ndarray, passage: np.ndarray) -> float:
    """Share of the words of ``part`` that lie in runs of ``RUN`` words (all, if it is shorter) found in the passage too."""
    if not len(part):
        return 1.0
    run = min(RUN, len(part))
    runs = set(zip(*(passage[k : len(passage) - run + 1 + k].tolist() for k in range(run)), strict=True)) if len(passage) >= run else set()
    covered = np.zeros(len(part), dtype=bool)
    for i in range(len(part) - run + 1):
        if tuple(part[i : i + run].tolist()) in runs:
            covered[i : i + run] = True
    return float(covered.mean())


def answer(index: Index, texts: pa.Array, share: float, least_overlap: float) -> list[list[tuple]]:
    """Items found in each text, each with its best passage's score and overlaps."""
    words, counts = word_hashes(texts.to_pylist())
    ends, best = np.cumsum(counts), [{} for _ in counts]
    for text, first, item, score in retrieve(index, words, counts, share) if len(index.words) else []:
        start = ends[text] - counts[text] + first
        passage = words[start : min(ends[text], start + 2 * index.passage)]
        both = overlap(index.questions[item], passage), overlap(index.answers[item], passage)
        if min(both) >= least_overlap:
            best[text][item] = max(best[text].get(item, (0.0,)), (min(1.0, score), *both))
    return [[(index.item_ids[i], *found) for i, found in b.items()] for b in best]


def leaks(text: Column, items: DataFrame, share: float = SHARE, least_overlap: float = OVERLAP) -> Column:
    """Array of (item_id, score, question_overlap, answer_overlap) for every item that a text contains.

    ``items`` has ``item_id``, ``question`` and ``answer``.
    """
    items = items.select(F.col("item_id").cast("long"), F.coalesce("question", F.lit("")).alias("question"), F.coalesce("answer", F.lit("")).alias("answer"))
    size = items.agg(F.sum(F.octet_length("question") + F.octet_length("answer"))).first()[0] or 0
    parts = math.ceil(size / PART_BYTES) or 1

    def asked(part: int) -> Column:
        index = build_index(items.where(F.pmod(F.xxhash64("item_id", "question"), F.lit(parts)) == part).toPandas(), share)

        @F.arrow_udf(f"array<{FOUND}>")
        def found(texts: pa.Array) -> pa.Array:
            rows = [r for piece in pieces(texts) for r in answer(index, piece, share, least_overlap)]
            return pa.array([[dict(zip(NAMES, x, strict=True)) for x in r] for r in rows], pa.list_(pa.struct(
                [(n, pa.float64() if k else pa.int64()) for k, n in enumerate(NAMES)])))

        return found(text)

    return F.concat(*map(asked, range(parts)))


def find_leaks(docs: DataFrame, items: DataFrame, share: float = SHARE, least_overlap: float = OVERLAP) -> DataFrame:
    """One row for each document and item that it contains: ``doc_id`` and the fields of :func:`leaks`."""
    return docs.select("doc_id", leaks(F.col("text"), items, share, least_overlap).alias("found")).select("doc_id", F.inline("found"))


def split_item(text: Column) -> tuple[Column, Column]:
    """Question and answer of an item that is kept as one text: the last sentence is the answer."""
    answer = F.regexp_extract(text, r"[^.!?\n]*[.!?]*\s*$", 0)
    return F.substring(text, F.lit(1), F.length(text) - F.length(answer)), answer
