"""Exploratory and analysis jobs: each takes ``(spark, data_dir)`` and returns a result DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.expressions import BOOL_TOKENS, TRUE_TOKENS, coerce_numeric, standardize_text, strip_ws
from tablelens.jobs.sqltext import PURCHASE_MEASURE_SQL, nn, pop_skew, union_all
from tablelens.operators import analyze as A
from tablelens.operators import explore as E
from tablelens.operators.bundles import exploration_figures
from tablelens.session import table_path
from tablelens.sources.readers import read_table

# Numeric measures of the purchase feed used throughout the exploratory jobs.
PURCHASE_MEASURES = ["age", "income", "quantity", "unit_price", "purchase_amount"]
# Categorical columns of the loan book summarised by the frequency jobs.
LOAN_CATEGORIES = ["employment_status", "loan_purpose", "state", "product_category", "customer_segment"]


def _load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, table))


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir, "purchase_log")


def loans(spark: SparkSession, data_dir: str) -> DataFrame:
    return _load(spark, data_dir, "loan_book")


def purchase_numeric_summary(spark, data_dir):
    """Moments, percentiles and nulls of the purchase measures."""
    return E.numeric_summary(purchases(spark, data_dir), PURCHASE_MEASURES)


def loan_categorical_summary(spark, data_dir):
    """Top values, mode and entropy of the loan categories."""
    return E.categorical_summary(loans(spark, data_dir), LOAN_CATEGORIES, top_n=5)


def purchase_iqr_summary(spark, data_dir):
    """Quartiles, fences and outlier counts of the purchase measures."""
    return E.iqr_outlier_summary(purchases(spark, data_dir), PURCHASE_MEASURES)


def purchase_pearson(spark, data_dir):
    """Pairwise-complete Pearson correlations of the purchase measures, all ordered pairs."""
    return E.pearson_long(purchases(spark, data_dir), PURCHASE_MEASURES)


def purchase_strong_pairs(spark, data_dir):
    """Purchase measure pairs with |r| >= 0.6."""
    return E.strong_pairs(purchases(spark, data_dir), PURCHASE_MEASURES, 0.6)


def purchase_stats_by_category(spark, data_dir):
    """Income and amount statistics per gender, region and channel."""
    return E.numeric_by_category(purchases(spark, data_dir), ["gender", "region", "channel"], ["income", "purchase_amount"])


def loan_contingency(spark, data_dir):
    """Cross-tabulation of product category, customer segment and loan purpose."""
    return E.contingency(loans(spark, data_dir), ["product_category", "customer_segment", "loan_purpose"])


def purchase_vif(spark, data_dir):
    """Variance inflation factors of age, income, quantity and unit price."""
    return E.vif(purchases(spark, data_dir), ["age", "income", "quantity", "unit_price"])


def purchase_distribution_flags(spark, data_dir):
    """Skew / tail / log-candidate / near-normal flags of the purchase measures."""
    return E.distribution_flags(purchases(spark, data_dir), PURCHASE_MEASURES)


def purchase_normality(spark, data_dir):
    """Jarque-Bera normality test of the purchase measures."""
    return E.normality_jarque_bera(purchases(spark, data_dir), PURCHASE_MEASURES)


def purchase_analysis_opportunities(spark, data_dir):
    """Regression, segmentation, time-series and classification candidates of the purchase feed."""
    return E.analysis_opportunities(purchases(spark, data_dir), PURCHASE_MEASURES)


def purchase_correlation_clusters(spark, data_dir):
    """Groups of purchase measures linked by strong correlations."""
    return E.correlation_clusters(purchases(spark, data_dir), PURCHASE_MEASURES, 0.6)


def purchase_eda_signals(spark, data_dir):
    """Signals for the analyst: strong pairs, multicollinearity, skew, log candidates, outliers, cardinality."""
    return E.eda_signals(purchases(spark, data_dir), PURCHASE_MEASURES, ["gender", "region", "channel", "coupon_code"])


def loan_distributions(spark, data_dir):
    """Distribution shape of credit score, interest rate, number of accounts and age."""
    return A.characterize_distributions(loans(spark, data_dir), ["credit_score", "interest_rate", "num_accounts", "age"])


def purchase_variance_anomalies(spark, data_dir):
    """Relative variability of the purchase measures, overall and per channel."""
    return A.variance_anomalies(purchases(spark, data_dir), PURCHASE_MEASURES, group_col="channel")


def purchase_correlation_matrix(spark, data_dir):
    """Listwise Pearson matrix with strong / redundant pairs and driver counts."""
    return A.correlation_matrix(purchases(spark, data_dir), PURCHASE_MEASURES)


def purchase_spearman(spark, data_dir):
    """Spearman rank correlations of the purchase measures on complete rows."""
    return A.spearman(purchases(spark, data_dir), PURCHASE_MEASURES)


def purchase_nonlinear(spark, data_dir):
    """Pearson vs Spearman of each measure with the purchase amount."""
    return A.nonlinear_relationships(purchases(spark, data_dir), "purchase_amount", ["age", "income", "quantity", "unit_price"])


def purchase_linear_importance(spark, data_dir):
    """Standardised linear-regression drivers of the purchase amount."""
    return A.linear_importance(purchases(spark, data_dir), "purchase_amount", ["age", "income", "quantity", "unit_price"])


def purchase_variance_contribution(spark, data_dir):
    """Eta squared of the purchase amount by region, channel and gender."""
    return A.variance_contribution(purchases(spark, data_dir), "purchase_amount", ["region", "channel", "gender"])


def purchase_kruskal_wallis(spark, data_dir):
    """Kruskal-Wallis test of the purchase amount across regions and channels."""
    return A.kruskal_wallis(purchases(spark, data_dir), "purchase_amount", ["region", "channel"])


def purchase_outliers_iqr(spark, data_dir):
    """IQR outlier cells of amount, unit price and quantity."""
    return A.statistical_outliers(purchases(spark, data_dir), ["purchase_amount", "unit_price", "quantity"], "purchase_id", "iqr")


def purchase_outliers_zscore(spark, data_dir):
    """Population z-score outlier cells of amount, unit price and quantity."""
    return A.statistical_outliers(purchases(spark, data_dir), ["purchase_amount", "unit_price", "quantity"], "purchase_id",
                                  "zscore")


def loan_rare_categories(spark, data_dir):
    """Rare values (< 2 %) of employment status, loan purpose and customer segment."""
    return A.rare_categories(loans(spark, data_dir), ["employment_status", "loan_purpose", "customer_segment"])


def purchase_spikes(spark, data_dir):
    """The 50 strongest per-channel spikes of the purchase amount."""
    return A.metric_spikes(purchases(spark, data_dir), "purchase_amount", "channel", "purchase_id", 2.5, 50)


def purchase_spike_severity(spark, data_dir):
    """Severity and direction totals of all per-channel purchase spikes."""
    return A.spike_severity(purchases(spark, data_dir), "purchase_amount", "channel", "purchase_id", 2.5)


def purchase_exploration(spark, data_dir):
    """The whole exploratory analysis of the purchase log, a row per figure."""
    return exploration_figures(purchases(spark, data_dir), PURCHASE_MEASURES, ["gender", "region", "channel"])


def purchase_overall_spikes(spark, data_dir):
    """Every purchase whose amount is a spike against the whole log."""
    return A.all_spikes(purchases(spark, data_dir), "purchase_amount", None, "purchase_id", "purchase_ts")


def purchase_long_trends(spark, data_dir):
    """Trends of the quarterly and the yearly means of purchase amount and quantity."""
    parts = [A.period_trends(purchases(spark, data_dir), "purchase_ts", ["purchase_amount", "quantity"], freq) for freq in ("quarter", "year")]
    return parts[0].union(parts[1])


def loan_default_drivers(spark, data_dir):
    """Which loan columns explain most of whether a loan defaults."""
    df = loans(spark, data_dir).dropDuplicates()
    token = F.lower(strip_ws(F.col("is_defaulted")))
    df = df.withColumns({"y": F.when(token.isin(*BOOL_TOKENS), token.isin(*TRUE_TOKENS).cast("int")), "loan_amount": coerce_numeric(F.col("loan_amount"))})
    df = df.withColumns({c: standardize_text(F.col(c)) for c in LOAN_CATEGORIES})
    return A.explained_shares(df, "y", ["age", "income", "loan_amount", "credit_score", "debt_ratio", "num_accounts", "interest_rate"], LOAN_CATEGORIES)


def listing_categories(spark, data_dir):
    """Prices, discounts and ratings of the marketplace categories on every level."""
    df = _load(spark, data_dir, "product_listings").dropDuplicates(["product_id"])
    df = df.withColumns({c: coerce_numeric(F.col(c)) for c in ("discounted_price", "discount_percentage", "rating", "rating_count")})
    return A.category_tree_figures(df, "category_path", "discounted_price", "discount_percentage", "rating", "rating_count")


def purchase_tiers(spark, data_dir):
    """Quartile tiers of the purchase amount per row."""
    return A.quantile_tiers(purchases(spark, data_dir), "purchase_amount", 4).select("purchase_id", "purchase_amount", "tier")


def purchase_tier_profiles(spark, data_dir):
    """Size, share and value range of each purchase-amount tier with mean income and quantity."""
    tiered = A.quantile_tiers(purchases(spark, data_dir), "purchase_amount", 4)
    return A.tier_profiles(tiered, "purchase_amount", ["income", "quantity"])


def purchase_time_trends(spark, data_dir):
    """Monthly trend of purchase amount and quantity."""
    return A.time_trends(purchases(spark, data_dir), "purchase_ts", ["purchase_amount", "quantity"])


def purchase_period_means(spark, data_dir):
    """Monthly mean purchase amount with empty months kept."""
    return A.period_means(purchases(spark, data_dir), "purchase_ts", "purchase_amount", "month")


def purchase_growth_momentum(spark, data_dir):
    """Average monthly growth of the purchase amount and its acceleration."""
    return A.growth_momentum(purchases(spark, data_dir), "purchase_ts", "purchase_amount")


def purchase_seasonality(spark, data_dir):
    """Monthly and quarterly purchase-amount profile with strength of seasonality."""
    return A.seasonality_profile(purchases(spark, data_dir), "purchase_ts", "purchase_amount")


def loan_categorical_dominance(spark, data_dir):
    """Dominance and entropy of product category, customer segment and state."""
    return A.categorical_dominance(loans(spark, data_dir), ["product_category", "customer_segment", "state"])


def loan_rate_by_state(spark, data_dir):
    """Interest rate compared across the 20 most frequent states."""
    return A.category_numeric_ranking(loans(spark, data_dir), "state", "interest_rate", 20)


# ---------------------------------------------------------------- reference SQL (DuckDB) for the tests

_M = PURCHASE_MEASURE_SQL
_ORDER = "CASE column_name " + " ".join(f"WHEN '{c}' THEN {i}" for i, c in enumerate(PURCHASE_MEASURES)) + " END"

PURCHASE_NUMERIC_SUMMARY_SQL = union_all([f"""SELECT '{c}' AS column_name, count({e}) AS count, avg({e}) AS mean,
  stddev_samp({e}) AS std, var_samp({e}) AS variance, min({e}) AS min, max({e}) AS max, max({e}) - min({e}) AS range,
  {', '.join(f"quantile_cont({e}, {p}) AS p{int(round(p * 100)):02d}" for p in (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99))},
  quantile_cont({e}, 0.5) AS median,
  CASE WHEN stddev_pop({e}) > 0 THEN {pop_skew(e)} END AS skewness,
  CASE WHEN stddev_pop({e}) > 0 THEN kurtosis_pop({e}) END AS kurtosis,
  CASE WHEN avg({e}) <> 0 THEN stddev_samp({e}) / avg({e}) END AS cv,
  count(*) - count({e}) AS null_count, round(100.0 * (count(*) - count({e})) / count(*), 4) AS null_pct
FROM purchase_log""" for c, e in _M.items()])

_LOAN_CATS_LONG = union_all([f"SELECT '{c}' AS c, {c} AS v FROM loan_book" for c in LOAN_CATEGORIES])

LOAN_CATEGORICAL_SUMMARY_SQL = f"""
WITH long AS ({_LOAN_CATS_LONG}),
nulls AS (SELECT c, count(*) - count(v) AS null_count, count(*) AS rows FROM long GROUP BY c),
counts AS (SELECT c, v, count(*) AS n FROM long WHERE v IS NOT NULL GROUP BY c, v),
ranked AS (SELECT c, v, n, row_number() OVER (PARTITION BY c ORDER BY n DESC, v) AS rank, sum(n) OVER (PARTITION BY c) AS nn,
                  count(*) OVER (PARTITION BY c) AS k FROM counts),
per AS (SELECT c, -sum(n / nn * ln(n / nn)) AS entropy, max(CASE WHEN rank = 1 THEN v END) AS mode,
               max(CASE WHEN rank = 1 THEN round(100.0 * n / nn, 4) END) AS mode_pct FROM ranked GROUP BY c)
SELECT r.c AS column_name, r.rank::INT AS rank, r.v AS value, r.n AS value_count, round(100.0 * r.n / r.nn, 4) AS value_pct,
       r.k AS n_unique, nulls.null_count, round(100.0 * nulls.null_count / nulls.rows, 4) AS null_pct, per.mode, per.mode_pct,
       r.k = 2 AS is_binary, per.entropy
FROM ranked r JOIN per USING (c) JOIN nulls USING (c)
WHERE r.rank <= 5
"""

PURCHASE_IQR_SUMMARY_SQL = union_all([f"""SELECT '{c}' AS column_name, round(q[1], 6) AS q1, round(q[2], 6) AS q3,
  round(q[2] - q[1], 6) AS iqr, round(q[1] - 1.5 * (q[2] - q[1]), 6) AS lower_fence, round(q[2] + 1.5 * (q[2] - q[1]), 6) AS upper_fence,
  count(*) FILTER (WHERE {e} < q[1] - 1.5 * (q[2] - q[1])) AS low_count,
  count(*) FILTER (WHERE {e} > q[2] + 1.5 * (q[2] - q[1])) AS high_count,
  count(*) FILTER (WHERE {e} < q[1] - 1.5 * (q[2] - q[1]) OR {e} > q[2] + 1.5 * (q[2] - q[1])) AS total,
  CASE WHEN count({e}) > 0 THEN round(100.0 * count(*) FILTER (WHERE {e} < q[1] - 1.5 * (q[2] - q[1]) OR {e} > q[2] + 1.5 * (q[2] - q[1]))
       / count({e}), 4) ELSE 0.0 END AS outlier_pct,
  count(*) FILTER (WHERE {e} < q[1] - 1.5 * (q[2] - q[1]) OR {e} > q[2] + 1.5 * (q[2] - q[1])) > 0 AS has_outliers
FROM purchase_log, (SELECT quantile_cont({e}, [0.25, 0.75]) AS q FROM purchase_log) GROUP BY q""" for c, e in _M.items()])

PURCHASE_PEARSON_SQL = union_all([
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b,
  CASE WHEN count(*) FILTER (WHERE {_M[a]} IS NOT NULL AND {_M[b]} IS NOT NULL) < 2 THEN NULL
       WHEN '{a}' = '{b}' THEN CASE WHEN stddev_pop({_M[a]}) > 0 THEN 1.0 END
       ELSE corr({_M[a]}, {_M[b]}) END AS r,
  count(*) FILTER (WHERE {_M[a]} IS NOT NULL AND {_M[b]} IS NOT NULL) AS n_pairs FROM purchase_log"""
    for a in PURCHASE_MEASURES for b in PURCHASE_MEASURES
])

_PAIRS = [(a, b) for i, a in enumerate(PURCHASE_MEASURES) for b in PURCHASE_MEASURES[i + 1:]]
_PAIR_ORDER = {p: k for k, p in enumerate(_PAIRS)}

PURCHASE_STRONG_PAIRS_SQL = f"""
WITH r AS ({union_all([f"SELECT '{a}' AS col_a, '{b}' AS col_b, {_PAIR_ORDER[(a, b)]} AS o, corr({_M[a]}, {_M[b]}) AS r FROM purchase_log"
                        for a, b in _PAIRS])})
SELECT col_a, col_b, r, abs(r) AS abs_r, CASE WHEN r > 0 THEN 'positive' ELSE 'negative' END AS direction,
       abs(r) >= 0.9 AS very_strong, (row_number() OVER (ORDER BY abs(r) DESC, o))::INT AS rank
FROM r WHERE abs(r) >= 0.6
"""

PURCHASE_STATS_BY_CATEGORY_SQL = union_all([
    f"""SELECT '{g}' AS category_column, {g} AS category, '{n}' AS numeric_column, round(avg({n}), 4) AS mean,
  round(quantile_cont({n}, 0.5), 4) AS median, round(stddev_samp({n}), 4) AS std, count({n}) AS count
FROM purchase_log WHERE {g} IS NOT NULL AND (SELECT count(DISTINCT {g}) FROM purchase_log) <= 20 GROUP BY {g}"""
    for g in ("gender", "region", "channel") for n in ("income", "purchase_amount")
])

_CT = ("product_category", "customer_segment", "loan_purpose")

LOAN_CONTINGENCY_SQL = union_all([
    f"""SELECT '{a}' AS col_a, '{b}' AS col_b, va.v AS value_a, vb.v AS value_b,
  (SELECT count(*) FROM loan_book WHERE {a} = va.v AND {b} = vb.v) AS count
FROM (SELECT DISTINCT {a} AS v FROM loan_book WHERE {a} IS NOT NULL) va,
     (SELECT DISTINCT {b} AS v FROM loan_book WHERE {b} IS NOT NULL) vb
WHERE (SELECT count(DISTINCT {a}) FROM loan_book) <= 20 AND (SELECT count(DISTINCT {b}) FROM loan_book) <= 20"""
    for i, a in enumerate(_CT) for b in _CT[i + 1:]
])

PURCHASE_DISTRIBUTION_FLAGS_SQL = union_all([f"""SELECT column_name, s AS skewness, k AS kurtosis,
  coalesce(abs(s) > 1, false) AS skewed, coalesce(k > 3, false) AS heavy_tailed,
  coalesce(abs(s) > 1.5 AND mn > 0, false) AS log_candidate, coalesce(abs(s) <= 0.5 AND abs(k) <= 1, false) AS near_normal
FROM (SELECT '{c}' AS column_name, CASE WHEN stddev_pop({e}) > 0 THEN {pop_skew(e)} END AS s,
             CASE WHEN stddev_pop({e}) > 0 THEN kurtosis_pop({e}) END AS k, min({e}) AS mn FROM purchase_log)""" for c, e in _M.items()])

PURCHASE_NORMALITY_SQL = union_all([f"""SELECT column_name, n, jb, exp(-jb / 2) AS p_value, coalesce(exp(-jb / 2) > 0.05, false) AS is_normal
FROM (SELECT '{c}' AS column_name, count({e}) AS n,
             CASE WHEN count({e}) >= 3 AND stddev_pop({e}) > 0
                  THEN count({e}) / 6.0 * ({pop_skew(e)} ^ 2 + kurtosis_pop({e}) ^ 2 / 4) END AS jb FROM purchase_log)""" for c, e in _M.items()])

LOAN_DISTRIBUTIONS_SQL = union_all([f"""SELECT column_name, n AS n_valid,
  CASE WHEN n >= 4 THEN round(mean, 4) END AS mean, CASE WHEN n >= 4 THEN round(median, 4) END AS median,
  CASE WHEN n >= 4 THEN round(std, 4) END AS std, CASE WHEN n >= 4 THEN mn END AS min, CASE WHEN n >= 4 THEN mx END AS max,
  CASE WHEN n >= 4 THEN round(q1, 4) END AS q1, CASE WHEN n >= 4 THEN round(q3, 4) END AS q3,
  CASE WHEN n >= 4 THEN round(q3 - q1, 4) END AS iqr, CASE WHEN n >= 4 THEN round(coalesce(sk, 0), 4) END AS skewness,
  CASE WHEN n >= 4 THEN round(coalesce(ku, 0), 4) END AS kurtosis,
  CASE WHEN n >= 4 AND mean <> 0 THEN round(std / mean, 4) END AS cv, CASE WHEN n >= 4 THEN round(100.0 * zeros / n, 2) END AS zero_pct,
  CASE WHEN n >= 4 THEN CASE WHEN q3 - q1 > 0 AND std / (q3 - q1) > 2 AND abs(coalesce(sk, 0)) < 0.3 THEN 'bimodal_hint'
       WHEN abs(coalesce(sk, 0)) < 0.5 THEN 'approximately_normal' WHEN sk > 0.5 THEN 'right_skewed' ELSE 'left_skewed' END END AS shape,
  CASE WHEN n >= 4 THEN CASE WHEN ku > 1 THEN 'heavy_tailed' WHEN ku < -1 THEN 'light_tailed' ELSE 'normal_tails' END END AS tail
FROM (SELECT '{c}' AS column_name, count({e}) AS n, avg({e}) AS mean, quantile_cont({e}, 0.5) AS median, stddev_samp({e}) AS std,
             min({e}) AS mn, max({e}) AS mx, quantile_cont({e}, 0.25) AS q1, quantile_cont({e}, 0.75) AS q3,
             CASE WHEN stddev_pop({e}) > 0 THEN skewness({e}) END AS sk, CASE WHEN stddev_pop({e}) > 0 THEN kurtosis({e}) END AS ku,
             count(*) FILTER (WHERE {e} = 0) AS zeros FROM loan_book)"""
    for c, e in {"credit_score": "CAST(credit_score AS DOUBLE)", "interest_rate": nn("interest_rate"),
                 "num_accounts": "CAST(num_accounts AS DOUBLE)", "age": nn("age")}.items()])

PURCHASE_VARIANCE_ANOMALIES_SQL = union_all([f"""SELECT '{c}' AS column_name, '*' AS "group", round(avg({e}), 4) AS mean,
  round(stddev_samp({e}), 4) AS std, CASE WHEN avg({e}) <> 0 THEN round(abs(stddev_samp({e}) / avg({e})), 4) END AS cv,
  CASE WHEN avg({e}) <> 0 AND abs(stddev_samp({e}) / avg({e})) > 1.5 THEN 'high'
       WHEN avg({e}) <> 0 AND abs(stddev_samp({e}) / avg({e})) < 0.01 THEN 'low'
       WHEN (avg({e}) = 0 OR avg({e}) IS NULL) AND stddev_samp({e}) < 1e-8 THEN 'low' END AS flag
FROM purchase_log
UNION ALL
SELECT '{c}', channel, round(avg({e}), 4), round(stddev_samp({e}), 4), NULL::DOUBLE, NULL::VARCHAR
FROM purchase_log WHERE channel IS NOT NULL AND {e} IS NOT NULL GROUP BY channel""" for c, e in _M.items()])

_COMPLETE = " AND ".join(f"{e} IS NOT NULL" for e in _M.values())

PURCHASE_CORRELATION_MATRIX_SQL = f"""
WITH r AS ({union_all([f"SELECT '{a}' AS col_a, '{b}' AS col_b, corr({_M[a]}, {_M[b]}) AS r FROM purchase_log WHERE {_COMPLETE}"
                        for a, b in _PAIRS])}),
d AS (SELECT c, count(*)::INT AS d FROM (SELECT col_a AS c FROM r WHERE abs(r) >= 0.6 UNION ALL SELECT col_b FROM r WHERE abs(r) >= 0.6)
      GROUP BY c)
SELECT col_a, col_b, round(r, 4) AS r, abs(r) >= 0.6 AS strong, abs(r) >= 0.9 AS redundant,
       coalesce(da.d, 0) AS drivers_a, coalesce(db.d, 0) AS drivers_b
FROM r LEFT JOIN d da ON da.c = col_a LEFT JOIN d db ON db.c = col_b
"""

_RANKED = ", ".join(
    f"rank() OVER (ORDER BY {e}) + (count(*) OVER (PARTITION BY {e}) - 1) / 2.0 AS {c}_r" for c, e in _M.items())

PURCHASE_SPEARMAN_SQL = f"""
WITH k AS (SELECT {_RANKED} FROM purchase_log WHERE {_COMPLETE})
{union_all([f"SELECT '{a}' AS col_a, '{b}' AS col_b, round(corr({a}_r, {b}_r), 4) AS rho FROM k" for a, b in _PAIRS])}
"""

PURCHASE_VARIANCE_CONTRIBUTION_SQL = union_all([f"""SELECT '{g}' AS group_column, count(*)::INT AS n_groups,
  CASE WHEN count(*) >= 2 AND max(sst) > 0 THEN round(sum(c * (m - gm) ^ 2) / max(sst), 4) END AS eta_sq,
  CASE WHEN count(*) < 2 OR NOT max(sst) > 0 THEN NULL WHEN sum(c * (m - gm) ^ 2) / max(sst) > 0.14 THEN 'strong'
       WHEN sum(c * (m - gm) ^ 2) / max(sst) > 0.06 THEN 'moderate' ELSE 'weak' END AS strength
FROM (SELECT {g}, count(*) AS c, avg(purchase_amount) AS m FROM purchase_log WHERE purchase_amount IS NOT NULL AND {g} IS NOT NULL
      GROUP BY {g}) g,
     (SELECT avg(purchase_amount) AS gm, var_pop(purchase_amount) * count(*) AS sst FROM purchase_log WHERE purchase_amount IS NOT NULL) t
WHERE c > 1""" for g in ("region", "channel", "gender")])

_OUT_COLS = {"purchase_amount": "purchase_amount", "unit_price": "unit_price", "quantity": "CAST(quantity AS DOUBLE)"}

PURCHASE_OUTLIERS_IQR_SQL = union_all([f"""SELECT '{c}' AS column_name, purchase_id, {e} AS value, round(lo, 4) AS lower,
  round(hi, 4) AS upper, count(*) OVER () AS outlier_count, round(100.0 * count(*) OVER () / rows, 2) AS outlier_pct,
  CASE WHEN 100.0 * count(*) OVER () / rows > 5 THEN 'high' ELSE 'low' END AS severity
FROM purchase_log, (SELECT q[1] - 1.5 * (q[2] - q[1]) AS lo, q[2] + 1.5 * (q[2] - q[1]) AS hi, n, rows
                    FROM (SELECT quantile_cont({e}, [0.25, 0.75]) AS q, count({e}) AS n, count(*) AS rows FROM purchase_log))
WHERE n >= 4 AND ({e} < lo OR {e} > hi)""" for c, e in _OUT_COLS.items()])

PURCHASE_OUTLIERS_ZSCORE_SQL = union_all([f"""SELECT '{c}' AS column_name, purchase_id, {e} AS value, round(({e} - m) / s, 4) AS z,
  count(*) OVER () AS outlier_count, round(100.0 * count(*) OVER () / rows, 2) AS outlier_pct
FROM purchase_log, (SELECT avg({e}) AS m, stddev_pop({e}) AS s, count({e}) AS n, count(*) AS rows FROM purchase_log)
WHERE n >= 4 AND s > 0 AND abs(({e} - m) / s) > 3""" for c, e in _OUT_COLS.items()])

_RARE_LONG = union_all([f"SELECT '{c}' AS c, {c} AS v FROM loan_book WHERE {c} IS NOT NULL"
                        for c in ("employment_status", "loan_purpose", "customer_segment")])

LOAN_RARE_CATEGORIES_SQL = f"""
WITH counts AS (SELECT c, v, count(*) AS n FROM ({_RARE_LONG}) GROUP BY c, v),
r AS (SELECT c, v, n, round(100.0 * n / sum(n) OVER (PARTITION BY c), 2) AS pct,
             row_number() OVER (PARTITION BY c ORDER BY n DESC, v) AS rank FROM counts),
per AS (SELECT c, max(CASE WHEN rank = 1 THEN v END) AS dominant, max(CASE WHEN rank = 1 THEN pct END) AS p1,
               max(CASE WHEN rank = 2 THEN pct END) AS p2, count(*) FILTER (WHERE pct < 2)::INT AS rare_count FROM r GROUP BY c)
SELECT r.c AS column_name, v AS value, n AS count, pct, pct < 2 AS rare, rank::INT AS rank, dominant,
       CASE WHEN p2 IS NOT NULL AND p2 <> 0 THEN round(p1 / p2, 2) END AS imbalance, rare_count
FROM r JOIN per USING (c)
"""

_Z = """(SELECT purchase_id, channel, purchase_amount AS value, (purchase_amount - m) / s AS z
         FROM purchase_log JOIN (SELECT channel AS g, count(purchase_amount) AS n, avg(purchase_amount) AS m,
                                        stddev_samp(purchase_amount) AS s
                                 FROM purchase_log WHERE channel IS NOT NULL GROUP BY channel) st ON channel = g
         WHERE n >= 4 AND s > 0 AND purchase_amount IS NOT NULL)"""

PURCHASE_SPIKES_SQL = f"""
SELECT (row_number() OVER (ORDER BY abs(z) DESC, purchase_id))::INT AS rank, purchase_id, channel, round(value, 4) AS value,
       round(z, 4) AS z, CASE WHEN z > 0 THEN 'spike_up' ELSE 'spike_down' END AS direction
FROM {_Z} WHERE abs(z) > 2.5
ORDER BY abs(z) DESC, purchase_id LIMIT 50
"""

PURCHASE_SPIKE_SEVERITY_SQL = f"""
SELECT count(*) AS total, count(*) FILTER (WHERE abs(z) > 3.75) AS extreme, count(*) FILTER (WHERE abs(z) <= 3.75) AS moderate,
       count(*) FILTER (WHERE z > 0) AS up, count(*) FILTER (WHERE z < 0) AS down
FROM {_Z} WHERE abs(z) > 2.5
"""

_TIER = """CASE WHEN purchase_amount IS NULL THEN NULL WHEN purchase_amount <= e[2] THEN 'Tier 1 (Bottom)'
  WHEN purchase_amount <= e[3] THEN 'Tier 2' WHEN purchase_amount <= e[4] THEN 'Tier 3' ELSE 'Tier 4 (Top)' END"""
_EDGES = "(SELECT quantile_cont(purchase_amount, [0.0, 0.25, 0.5, 0.75, 1.0]) AS e FROM purchase_log)"

PURCHASE_TIERS_SQL = f"SELECT purchase_id, purchase_amount, {_TIER} AS tier FROM purchase_log, {_EDGES}"

PURCHASE_TIER_PROFILES_SQL = f"""
SELECT tier, count(*) AS count, round(100.0 * count(*) / max(rows), 2) AS pct, min(purchase_amount) AS min,
       max(purchase_amount) AS max, avg(purchase_amount) AS mean, avg(income) AS mean_income, avg(quantity) AS mean_quantity
FROM (SELECT *, {_TIER} AS tier, count(*) OVER () AS rows FROM purchase_log, {_EDGES})
WHERE tier IS NOT NULL GROUP BY tier
"""

PURCHASE_PERIOD_MEANS_SQL = """
WITH obs AS (SELECT date_trunc('month', purchase_ts)::DATE AS p, avg(purchase_amount) AS mean, count(purchase_amount) AS n
             FROM purchase_log WHERE purchase_ts IS NOT NULL GROUP BY 1),
span AS (SELECT unnest(generate_series(min(p), max(p), INTERVAL 1 MONTH))::DATE AS p FROM obs)
SELECT (span.p + INTERVAL 1 MONTH - INTERVAL 1 DAY)::DATE AS period_end, obs.mean, coalesce(obs.n, 0) AS n
FROM span LEFT JOIN obs USING (p)
"""

PURCHASE_SEASONALITY_SQL = """
WITH b AS (SELECT purchase_ts, purchase_amount FROM purchase_log WHERE purchase_ts IS NOT NULL AND purchase_amount IS NOT NULL),
mon AS (SELECT month(purchase_ts) AS period, avg(purchase_amount) AS m FROM b GROUP BY 1),
qtr AS (SELECT quarter(purchase_ts) AS period, avg(purchase_amount) AS m FROM b GROUP BY 1),
s AS (SELECT arg_max(period, m) AS peak, arg_min(period, m) AS trough, stddev_samp(m) / avg(m) AS cv FROM mon)
SELECT period_type, period::INT AS period, round(m, 4) AS mean, peak::INT AS peak_month, trough::INT AS trough_month,
       round(cv, 4) AS cv, CASE WHEN cv > 0.2 THEN 'strong' WHEN cv > 0.08 THEN 'moderate' ELSE 'weak' END AS strength
FROM (SELECT 'month' AS period_type, * FROM mon UNION ALL SELECT 'quarter', * FROM qtr), s
"""

_DOM_LONG = union_all([f"SELECT '{c}' AS c, {c} AS v FROM loan_book WHERE {c} IS NOT NULL"
                       for c in ("product_category", "customer_segment", "state")])

LOAN_CATEGORICAL_DOMINANCE_SQL = f"""
WITH counts AS (SELECT c, v, count(*) AS n FROM ({_DOM_LONG}) GROUP BY c, v),
r AS (SELECT c, v, n, row_number() OVER (PARTITION BY c ORDER BY n DESC, v) AS rank, n / sum(n) OVER (PARTITION BY c) AS p,
             count(*) OVER (PARTITION BY c) AS k FROM counts),
per AS (SELECT c, max(k) AS k, 100 * max(p) AS top, sum(-p * log2(p + 1e-10)) AS h FROM r GROUP BY c)
SELECT r.c AS column_name, rank::INT AS rank, v AS value, n AS count, per.k AS n_unique, top AS top_share_pct,
       top > 50 AS dominant, CASE WHEN per.k <= 1 THEN 0.0 ELSE h / log2(per.k) END AS entropy,
       per.k BETWEEN 2 AND 30 AND NOT top > 50 AS useful
FROM r JOIN per USING (c) WHERE rank <= 10
"""

LOAN_RATE_BY_STATE_SQL = f"""
WITH top AS (SELECT state FROM loan_book WHERE state IS NOT NULL GROUP BY state ORDER BY count(*) DESC, state LIMIT 20),
g AS (SELECT state AS category, avg({nn('interest_rate')}) AS mean, quantile_cont({nn('interest_rate')}, 0.5) AS median,
             count(*) AS count
      FROM loan_book WHERE state IN (SELECT state FROM top) AND {nn('interest_rate')} IS NOT NULL GROUP BY state),
e AS (SELECT (SELECT category FROM g ORDER BY mean DESC, category LIMIT 1) AS best,
             (SELECT category FROM g ORDER BY mean, category LIMIT 1) AS worst, max(mean) AS bm, min(mean) AS wm FROM g)
SELECT category, mean, median, count, best, worst, CASE WHEN wm <> 0 THEN bm / wm END AS spread FROM g, e
"""
