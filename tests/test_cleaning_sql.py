"""Cleaning jobs against their DuckDB reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from tablelens.jobs import cleaning as J
from tests.helpers import assert_same_rows, duck_query

CASES = [
    (J.loans_fill_mean, J.LOANS_FILL_MEAN_SQL),
    (J.loans_fill_median, J.LOANS_FILL_MEDIAN_SQL),
    (J.loans_fill_mode, J.LOANS_FILL_MODE_SQL),
    (J.roster_fill_constant, J.ROSTER_FILL_CONSTANT_SQL),
    (J.loans_drop_incomplete, J.LOANS_DROP_INCOMPLETE_SQL),
    (J.purchases_sparse_columns, J.PURCHASES_SPARSE_COLUMNS_SQL),
    (J.loans_missing_after_mode_fill, J.LOANS_MISSING_AFTER_MODE_FILL_SQL),
    (J.referrals_without_repeats, J.REFERRALS_WITHOUT_REPEATS_SQL),
    (J.loans_duplicate_report, J.LOANS_DUPLICATE_REPORT_SQL),
    (J.loans_iqr_flags, J.LOANS_IQR_FLAGS_SQL),
    (J.loans_iqr_cap, J.LOANS_IQR_CAP_SQL),
    (J.purchases_zscore_flags, J.PURCHASES_ZSCORE_FLAGS_SQL),
    (J.purchases_zscore_cap, J.PURCHASES_ZSCORE_CAP_SQL),
    (J.purchases_without_outliers, J.PURCHASES_WITHOUT_OUTLIERS_SQL),
    (J.loans_money_amounts, J.LOANS_MONEY_AMOUNTS_SQL),
    (J.loans_parse_transaction_dates, J.LOANS_PARSE_TRANSACTION_DATES_SQL),
    (J.loans_standardize_notes, J.LOANS_STANDARDIZE_NOTES_SQL),
    (J.purchases_standard_scaled, J.PURCHASES_STANDARD_SCALED_SQL),
    (J.purchases_minmax_scaled, J.PURCHASES_MINMAX_SCALED_SQL),
    (J.purchases_log_amount, J.PURCHASES_LOG_AMOUNT_SQL),
    (J.purchases_channel_one_hot, J.PURCHASES_CHANNEL_ONE_HOT_SQL),
    (J.purchases_region_codes, J.PURCHASES_REGION_CODES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_mid, job, sql):
    assert_same_rows(job(spark, sf_mid).toPandas(), duck_query(sf_mid, sql))
