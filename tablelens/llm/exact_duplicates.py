"""Documents with the same text, found by sorting the texts.

Sampled splitters range-partition the documents by the first bytes of their normalised text, each task sorts its range
(spilling to disk if need be), and neighbours are compared over their whole length. Texts that begin alike are ordered by
their digest, copies of one text by id, so a text with millions of copies is spread over as many tasks as it needs. Only
the first and last run of each task can go on in another task; these few runs are added up by their SHA-256 digest.

A NULL text counts as an empty text. Rows without an id are kept last. Where several rows of a group share the id that
stays, one of them is kept. An empty table gives an empty table. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablelens.session import work_path

PREFIX_CHARS = 32
RUNS_DDL = "id bigint, digest string, keep_id bigint, size bigint, leads boolean, at_edge boolean, place int"


def closed_runs(rows: pa.Table, starts: np.ndarray, place: int, edges: list[int]) -> Iterator[pa.RecordBatch]:
    """Rows of complete runs that begin at ``starts``, each with the size and first id of its run."""
    sizes = np.diff(starts, append=len(rows))
    run = np.repeat(np.arange(len(starts)), sizes)
    leads = np.zeros(len(rows), dtype=bool)
    leads[starts] = True
    ids = rows["id"].combine_chunks()
    yield from pa.table({
        "id": ids, "digest": rows["digest"], "keep_id": ids.take(pa.array(starts[run])), "size": pa.array(sizes[run]),
        "leads": pa.array(leads), "at_edge": pa.array(np.isin(run, edges)), "place": pa.array(np.full(len(rows), place, dtype=np.int32)),
    }).to_batches()


def sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark runs of equal texts among sorted rows; of the run still open only ids and digests are held."""
    place, before, open_rows, n_open, is_first = TaskContext.get().partitionId(), None, [], 0, True
    for batch in batches:
        if not len(batch):
            continue
        texts, rows = batch.column("text"), pa.table({"id": batch.column("id"), "digest": batch.column("digest")})
        new = np.ones(len(batch), dtype=bool)
        new[0] = before is None or texts[0] != before
        new[1:] = pc.not_equal(texts.slice(1), texts.slice(0, len(texts) - 1)).to_numpy(zero_copy_only=False)
        cuts, before = np.flatnonzero(new), pa.scalar(texts[-1].as_py(), texts.type)
        if len(cuts) and cuts[-1] + n_open:
            starts = cuts[:-1] + n_open
            closed = pa.concat_tables([*open_rows, rows.slice(0, cuts[-1])])
            yield from closed_runs(closed, np.insert(starts, 0, 0) if n_open else starts, place, [0] if is_first else [])
            open_rows, n_open, is_first = [], 0, False
        open_rows.append(rows.slice(cuts[-1]) if len(cuts) else rows)
        n_open += len(open_rows[-1])
    if n_open:
        yield from closed_runs(pa.concat_tables(open_rows), np.array([0]), place, [0])


def exact_duplicates(docs: DataFrame, keep: str = "smallest", normalise: Callable[[Column], Column] | None = None,
                     id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: ``id_column``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    ``keep`` says whether the row with the ``smallest`` or the ``largest`` id of equal texts stays.
    """
    by_id = {"smallest": F.col("id").asc_nulls_last(), "largest": F.col("id").desc_nulls_last()}[keep]
    text = F.col(text_column) if normalise is None else normalise(F.col(text_column))
    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.withColumns({"digest": F.sha2("text", 256), "beginning": F.substring("text", 1, PREFIX_CHARS)})
    order = "beginning", "digest", by_id
    runs = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "text", "digest").mapInArrow(sorted_runs, RUNS_DDL)
    path = work_path(docs.sparkSession, "equal-texts")
    runs.write.parquet(path)
    runs = docs.sparkSession.read.schema(RUNS_DDL).parquet(path)
    parts = runs.where("at_edge AND leads").groupBy("digest").agg(
        F.sum("size").alias("whole_size"), F.min(F.struct("place", "keep_id")).alias("first"))
    whole = runs.join(F.broadcast(parts.withColumn("at_edge", F.lit(True))), ["digest", "at_edge"], "left")  # two rows a task at most
    return whole.select(
        F.col("id").alias(id_column), F.when(F.col("first").isNull(), F.col("keep_id")).otherwise(F.col("first.keep_id")).alias("keep_id"),
        F.coalesce("whole_size", "size").alias("group_size"),
        (F.col("leads") & (F.col("first").isNull() | (F.col("place") == F.col("first.place")))).alias("kept"),
        F.col("digest").alias("text_sha256"))
