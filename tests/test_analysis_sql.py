"""Exploratory and analysis jobs against their DuckDB reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from tablelens.jobs import analysis as J
from tests.helpers import assert_same_rows, duck_query

CASES = [
    (J.purchase_numeric_summary, J.PURCHASE_NUMERIC_SUMMARY_SQL),
    (J.loan_categorical_summary, J.LOAN_CATEGORICAL_SUMMARY_SQL),
    (J.purchase_iqr_summary, J.PURCHASE_IQR_SUMMARY_SQL),
    (J.purchase_pearson, J.PURCHASE_PEARSON_SQL),
    (J.purchase_strong_pairs, J.PURCHASE_STRONG_PAIRS_SQL),
    (J.purchase_stats_by_category, J.PURCHASE_STATS_BY_CATEGORY_SQL),
    (J.loan_contingency, J.LOAN_CONTINGENCY_SQL),
    (J.purchase_distribution_flags, J.PURCHASE_DISTRIBUTION_FLAGS_SQL),
    (J.purchase_normality, J.PURCHASE_NORMALITY_SQL),
    (J.loan_distributions, J.LOAN_DISTRIBUTIONS_SQL),
    (J.purchase_variance_anomalies, J.PURCHASE_VARIANCE_ANOMALIES_SQL),
    (J.purchase_correlation_matrix, J.PURCHASE_CORRELATION_MATRIX_SQL),
    (J.purchase_spearman, J.PURCHASE_SPEARMAN_SQL),
    (J.purchase_variance_contribution, J.PURCHASE_VARIANCE_CONTRIBUTION_SQL),
    (J.purchase_outliers_iqr, J.PURCHASE_OUTLIERS_IQR_SQL),
    (J.purchase_outliers_zscore, J.PURCHASE_OUTLIERS_ZSCORE_SQL),
    (J.loan_rare_categories, J.LOAN_RARE_CATEGORIES_SQL),
    (J.purchase_spikes, J.PURCHASE_SPIKES_SQL),
    (J.purchase_spike_severity, J.PURCHASE_SPIKE_SEVERITY_SQL),
    (J.purchase_tiers, J.PURCHASE_TIERS_SQL),
    (J.purchase_tier_profiles, J.PURCHASE_TIER_PROFILES_SQL),
    (J.purchase_period_means, J.PURCHASE_PERIOD_MEANS_SQL),
    (J.purchase_seasonality, J.PURCHASE_SEASONALITY_SQL),
    (J.loan_categorical_dominance, J.LOAN_CATEGORICAL_DOMINANCE_SQL),
    (J.loan_rate_by_state, J.LOAN_RATE_BY_STATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_mid, job, sql):
    assert_same_rows(job(spark, sf_mid).toPandas(), duck_query(sf_mid, sql))
