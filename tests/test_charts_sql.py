"""Chart-data, ordered-series and retrieval jobs against their DuckDB reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from tablelens.jobs import charts as J
from tablelens.jobs import cleaning as C
from tablelens.jobs import retrieval as R
from tests.helpers import assert_same_rows, duck_query

CASES = [
    (J.amount_histogram, J.AMOUNT_HISTOGRAM_SQL),
    (J.unit_price_kde, J.UNIT_PRICE_KDE_SQL),
    (J.amount_box_by_region, J.AMOUNT_BOX_BY_REGION_SQL),
    (J.loan_purpose_counts, J.LOAN_PURPOSE_COUNTS_SQL),
    (J.state_pie, J.STATE_PIE_SQL),
    (J.region_channel_means, J.REGION_CHANNEL_MEANS_SQL),
    (J.region_channel_stacks, J.REGION_CHANNEL_STACKS_SQL),
    (J.measure_distances, J.MEASURE_DISTANCES_SQL),
    (J.purchase_parallel_axes, J.PURCHASE_PARALLEL_AXES_SQL),
    (J.region_radar, J.REGION_RADAR_SQL),
    (J.daily_amounts, J.DAILY_AMOUNTS_SQL),
    (J.amount_moving_averages, J.AMOUNT_MOVING_AVERAGES_SQL),
    (J.purchase_series_long, J.PURCHASE_SERIES_LONG_SQL),
    (J.amount_time_ranges, J.AMOUNT_TIME_RANGES_SQL),
    (J.channel_region_bars, J.CHANNEL_REGION_BARS_SQL),
    (J.state_rate_totals, J.STATE_RATE_TOTALS_SQL),
    (J.west_state_rate_totals, J.WEST_STATE_RATE_TOTALS_SQL),
    (J.store_points, J.STORE_POINTS_SQL),
    (J.store_density, J.STORE_DENSITY_SQL),
    (J.referral_edges, J.REFERRAL_EDGES_SQL),
    (J.referral_degrees, J.REFERRAL_DEGREES_SQL),
    (J.referral_in_out_degrees, J.REFERRAL_IN_OUT_DEGREES_SQL),
    (J.referral_network, J.REFERRAL_NETWORK_SQL),
    (J.category_rollup, J.CATEGORY_ROLLUP_SQL),
    (J.age_amount_heatmap, J.AGE_AMOUNT_HEATMAP_SQL),
    (J.income_amount_hexbin, J.INCOME_AMOUNT_HEXBIN_SQL),
    (J.amount_outlier_points, J.AMOUNT_OUTLIER_POINTS_SQL),
    (J.loan_before_after_kde, J.LOAN_BEFORE_AFTER_KDE_SQL),
    (C.purchases_fill_forward, C.PURCHASES_FILL_FORWARD_SQL),
    (C.purchases_fill_backward, C.PURCHASES_FILL_BACKWARD_SQL),
    (R.question_nearest_passages, R.QUESTION_NEAREST_PASSAGES_SQL),
    (R.question_context, R.QUESTION_CONTEXT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf_mid, job, sql):
    assert_same_rows(job(spark, sf_mid).toPandas(), duck_query(sf_mid, sql))
