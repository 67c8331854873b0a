"""Retrieval over report text: chunking of long texts and exact nearest-passage search.

Nearest passages are found exactly: every question is compared with the
passages of its own session (an equi-join on the session), the L2 distance is
computed with array functions in the JVM, and ``row_number() <= k`` lets Spark
keep only the best ``k`` per question before the shuffle (window group limit).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Message returned as context when no passage is found for a question.
NO_CONTEXT = "No relevant information found in the knowledge base."


def l2_distance(a: str, b: str):
    """Euclidean distance of two float arrays, accumulated in double precision."""
    sq = F.zip_with(F.col(a), F.col(b), lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double")))
    return F.sqrt(F.aggregate(sq, F.lit(0.0), lambda acc, v: acc + v))


def session_passages(passages: DataFrame, reports: DataFrame) -> DataFrame:
    """Passages with the session of their report: ``(vec_id, session_id, passage, embedding)``."""
    return passages.join(reports.select("report_id", "session_id"), "report_id").select(
        "vec_id", "session_id", "passage", F.col("embedding").alias("p_emb"))


def nearest_passages(questions: DataFrame, passages: DataFrame, reports: DataFrame, k: int = 4) -> DataFrame:
    """For each question with an embedding, the ``k`` passages of its session nearest by L2 distance
    (ties by smaller ``vec_id``): ``(question_id, rank, vec_id, distance)``."""
    q = questions.where(F.col("embedding").isNotNull()).select("question_id", "session_id", F.col("embedding").alias("q_emb"))
    p = session_passages(passages, reports).where(F.col("p_emb").isNotNull())
    cand = q.join(p, "session_id").where(F.size("q_emb") == F.size("p_emb"))
    cand = cand.select("question_id", "vec_id", l2_distance("q_emb", "p_emb").alias("distance"))
    w = Window.partitionBy("question_id").orderBy("distance", "vec_id")
    return cand.select("question_id", F.row_number().over(w).alias("rank"), "vec_id", "distance").where(F.col("rank") <= k).select(
        "question_id", F.col("rank").cast("int"), "vec_id", "distance")


def answer_context(questions: DataFrame, passages: DataFrame, reports: DataFrame, k: int = 4) -> DataFrame:
    """Context text per question: the nearest passages, trimmed, joined by blank lines in rank order;
    the fixed :data:`NO_CONTEXT` message when there is none."""
    top = nearest_passages(questions, passages, reports, k)
    texts = top.join(passages.select("vec_id", "passage"), "vec_id").select(
        "question_id", "rank", F.regexp_replace(F.col("passage"), r"(?U)^\s+|\s+$", "").alias("t"))
    per = texts.groupBy("question_id").agg(F.array_sort(F.collect_list(F.struct("rank", "t"))).alias("ps"))
    ctx = per.select("question_id", F.size("ps").cast("int").alias("n_passages"), F.array_join(F.transform("ps", lambda s: s["t"]), "\n\n").alias("context"))
    return questions.select("question_id").join(ctx, "question_id", "left").select(
        "question_id", F.coalesce("n_passages", F.lit(0)).alias("n_passages"),
        F.coalesce("context", F.lit(NO_CONTEXT)).alias("context"))


# Separators tried in order by the recursive splitter: blank line, line break, space, any character.
SEPARATORS = ("\n\n", "\n", " ", "")


def split_text(text: str, size: int = 800, overlap: int = 100, separators=SEPARATORS) -> list[str]:
    """Recursive character splitting: split on the first separator present, merge pieces into chunks of
    at most ``size`` characters carrying up to ``overlap`` characters over, recurse into pieces that
    are still too long. Every character of the text ends up in some chunk (white-space-only pieces
    excepted)."""
    if not text:
        return []
    sep = separators[-1]
    rest: tuple[str, ...] = ()
    for i, s in enumerate(separators):
        if s == "" or s in text:
            sep, rest = s, tuple(separators[i + 1:])
            break
    pieces = list(text) if sep == "" else text.split(sep)
    chunks: list[str] = []
    current: list[str] = []
    length = 0

    def flush():
        joined = sep.join(current).strip()
        if joined:
            chunks.append(joined)

    for piece in pieces:
        if len(piece) > size:
            if current:
                flush()
                current, length = [], 0
            chunks.extend(split_text(piece, size, overlap, rest) if rest else [piece[i:i + size] for i in range(0, len(piece), size)])
            continue
        extra = len(piece) + (len(sep) if current else 0)
        if length + extra > size and current:
            flush()
            while current and (length > overlap or length + len(piece) + len(sep) > size):
                length -= len(current[0]) + (len(sep) if len(current) > 1 else 0)
                current.pop(0)
        current.append(piece)
        length += len(piece) + (len(sep) if len(current) > 1 else 0)
    if current:
        flush()
    return chunks


def chunk_text(df: DataFrame, key: str, text: str, size: int = 800, overlap: int = 100) -> DataFrame:
    """Split every text into chunks ``(key, chunk_no, chunk)`` of at most ``size`` characters with
    ``overlap`` characters carried over, by :func:`split_text` in Arrow batches (each text whole)."""
    schema = f"{key} {df.schema[key].dataType.simpleString()}, chunk_no int, chunk string"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            keys, nos, texts = [], [], []
            for kv, tv in zip(b[key], b[text]):
                if tv is None or (isinstance(tv, float) and pd.isna(tv)):
                    continue
                for i, c in enumerate(split_text(str(tv), size, overlap)):
                    keys.append(kv)
                    nos.append(i)
                    texts.append(c)
            yield pd.DataFrame({key: keys, "chunk_no": pd.Series(nos, dtype="int32"), "chunk": texts})

    return df.select(key, text).mapInPandas(run, schema)
