"""Retrieval jobs over the stored report passages and the questions asked in each session."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelens.jobs.sqltext import strip
from tablelens.operators import retrieve as R
from tablelens.session import table_path
from tablelens.sources.readers import read_table


def _tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tuple(read_table(spark, table_path(data_dir, t)) for t in ("chat_questions", "passage_vectors", "report_passages"))


def question_nearest_passages(spark, data_dir):
    """The four nearest passages of each question's session."""
    q, p, r = _tables(spark, data_dir)
    return R.nearest_passages(q, p, r, 4)


def question_context(spark, data_dir):
    """Answer context text of each question from its nearest passages."""
    q, p, r = _tables(spark, data_dir)
    return R.answer_context(q, p, r, 4)


def report_chunks(spark, data_dir):
    """Report sections split into chunks of at most 800 characters with 100 characters of overlap."""
    reports = read_table(spark, table_path(data_dir, "report_passages"))
    return R.chunk_text(reports, "report_id", "body", 800, 100)


# ---------------------------------------------------------------- reference SQL (DuckDB) for the tests

_CANDIDATES = """
WITH p AS (SELECT v.vec_id, r.session_id, v.embedding AS e FROM passage_vectors v JOIN report_passages r USING (report_id)
           WHERE v.embedding IS NOT NULL),
q AS (SELECT question_id, session_id, embedding AS e FROM chat_questions WHERE embedding IS NOT NULL),
c AS (SELECT question_id, vec_id,
             sqrt(list_sum(list_transform(range(1, len(q.e) + 1), lambda i: (q.e[i]::DOUBLE - p.e[i]::DOUBLE) ^ 2))) AS distance
      FROM q JOIN p USING (session_id) WHERE len(q.e) = len(p.e)),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY question_id ORDER BY distance, vec_id) AS rank FROM c) WHERE rank <= 4)
"""

QUESTION_NEAREST_PASSAGES_SQL = _CANDIDATES + "SELECT question_id, rank::INT AS rank, vec_id, distance FROM top"

QUESTION_CONTEXT_SQL = _CANDIDATES + f"""
SELECT question_id, count(top.vec_id)::INT AS n_passages,
       coalesce(string_agg({strip('v.passage')}, chr(10) || chr(10) ORDER BY top.rank),
                'No relevant information found in the knowledge base.') AS context
FROM chat_questions LEFT JOIN top USING (question_id) LEFT JOIN passage_vectors v ON v.vec_id = top.vec_id
GROUP BY question_id
"""
