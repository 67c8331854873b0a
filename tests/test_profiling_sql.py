"""Profiling jobs against their DuckDB reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from tablelens.jobs import profiling as J
from tests.helpers import assert_same_rows, duck_query

CASES = [
    (J.roster_overview, J.ROSTER_OVERVIEW_SQL),
    (J.loan_completeness, J.LOAN_COMPLETENESS_SQL),
    (J.loan_datetime_profile, J.LOAN_DATETIME_PROFILE_SQL),
    (J.candidate_keys_loans_and_branches, J.CANDIDATE_KEYS_SQL),
    (J.loan_cardinality, J.LOAN_CARDINALITY_SQL),
    (J.loan_categorical_profile, J.LOAN_CATEGORICAL_PROFILE_SQL),
    (J.loan_numeric_profile, J.LOAN_NUMERIC_PROFILE_SQL),
    (J.loan_quality_flags, J.LOAN_QUALITY_FLAGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_mid, job, sql):
    assert_same_rows(job(spark, sf_mid).toPandas(), duck_query(sf_mid, sql))
