"""Chart-data jobs: each takes ``(spark, data_dir)`` and returns the bounded table behind one chart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.jobs.sqltext import nn, union_all
from tablelens.operators import charts as V
from tablelens.operators import clean as C
from tablelens.operators.ordered import moving_averages
from tablelens.session import table_path
from tablelens.sources.readers import read_table


def _load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, table))


def _purchases(spark, data_dir):
    return _load(spark, data_dir, "purchase_log")


def _loans(spark, data_dir):
    return _load(spark, data_dir, "loan_book")


def _referrals(spark, data_dir):
    return _load(spark, data_dir, "referral_links")


def amount_histogram(spark, data_dir):
    """30 equal-width bins of the purchase amount."""
    return V.histogram(_purchases(spark, data_dir), "purchase_amount", 30)


def unit_price_kde(spark, data_dir):
    """Density of the unit price per channel and overall."""
    return V.kde(_purchases(spark, data_dir), "unit_price", group="channel")


def amount_box_by_region(spark, data_dir):
    """Box figures of the purchase amount per region."""
    return V.box_by_category(_purchases(spark, data_dir), "purchase_amount", "region")


def amount_violins_by_region(spark, data_dir):
    """Density and quartiles of the purchase amount per region and overall."""
    return V.violins(_purchases(spark, data_dir), "purchase_amount", "region")


def purchase_boxes(spark, data_dir):
    """Box figures of the whole purchase measures."""
    return V.box_by_column(_purchases(spark, data_dir), ["age", "income", "quantity", "unit_price", "purchase_amount"])


def loan_purpose_counts(spark, data_dir):
    """The 20 most frequent loan purposes."""
    return V.top_values(_loans(spark, data_dir), "loan_purpose", 20)


def state_pie(spark, data_dir):
    """Shares of the 8 most frequent states and the rest."""
    return V.pie_shares(_loans(spark, data_dir), "state", 8)


def income_amount_scatter(spark, data_dir):
    """A repeatable sample of at most 5,000 (income, amount) points with channel and quantity."""
    df = _purchases(spark, data_dir)
    return V.sample_points(df, ["purchase_id", "income", "purchase_amount", "channel", "quantity"],
                           ["income", "purchase_amount"], 5000, key="purchase_id")


def income_amount_by_channel_sample(spark, data_dir):
    """At most 1,000 repeatable (income, amount) points per channel for a grouped scatter chart."""
    return V.grouped_sample_points(_purchases(spark, data_dir), ["purchase_id", "income", "purchase_amount", "channel"],
                                   ["income", "purchase_amount"], "channel", 1000, key="purchase_id")


def income_amount_regression(spark, data_dir):
    """Least-squares line of amount on income."""
    return V.regression_line(_purchases(spark, data_dir), "income", "purchase_amount")


def purchase_pair_plot(spark, data_dir):
    """Densities and point samples for a pair plot of age, income and amount by channel."""
    return V.pair_plot(_purchases(spark, data_dir), ["age", "income", "purchase_amount"], "channel", "purchase_id")


# Measures shown in the correlation heat map, in display order.
HEATMAP_COLUMNS = ["age", "income", "quantity", "unit_price", "purchase_amount"]


def purchase_correlation_heatmap(spark, data_dir):
    """Lower-triangle Pearson and Spearman cells (2 decimals) of the purchase measures."""
    from tablelens.operators.heatmap import correlation_cells

    return correlation_cells(_purchases(spark, data_dir), HEATMAP_COLUMNS)


def loan_before_after_kde(spark, data_dir):
    """Densities of interest rate and credit score before and after capping interest rate to its IQR fences."""
    before = _loans(spark, data_dir)
    after, _ = C.detect_outliers(before, ["interest_rate"], "iqr", "cap")
    return V.kde_before_after(before, after, ["interest_rate", "credit_score"])


def region_channel_means(spark, data_dir):
    """Mean amount per region and channel."""
    return V.grouped_mean(_purchases(spark, data_dir), "region", "channel", "purchase_amount")


def region_channel_stacks(spark, data_dir):
    """Amount totals per region stacked by channel, with shares."""
    return V.stacked_sums(_purchases(spark, data_dir), "region", "channel", "purchase_amount")


def measure_distances(spark, data_dir):
    """Distances between age, quantity, unit price and amount after per-row scaling."""
    return V.column_distances(_purchases(spark, data_dir), ["age", "quantity", "unit_price", "purchase_amount"])


def purchase_parallel_axes(spark, data_dir):
    """Axis ranges for a parallel-coordinates chart (colour by quantity)."""
    return V.parallel_axes(_purchases(spark, data_dir), ["age", "income", "quantity", "purchase_amount"])


def region_radar(spark, data_dir):
    """Mean age, income, quantity and amount per region."""
    return V.radar_means(_purchases(spark, data_dir), "region", ["age", "income", "quantity", "purchase_amount"])


def daily_amounts(spark, data_dir):
    """Daily totals, means and counts of the purchase amount per channel and overall."""
    return V.daily_series(_purchases(spark, data_dir), "purchase_ts", "purchase_amount", "channel")


def amount_moving_averages(spark, data_dir):
    """7- and 30-row trailing means of the amount in time order."""
    df = _purchases(spark, data_dir).select("purchase_id", "purchase_ts", "received_at", "purchase_amount")
    ma = moving_averages(df, "purchase_amount", ["purchase_ts", "purchase_id", "received_at"], (7, 30))
    return ma.select("purchase_id", "purchase_ts", "purchase_amount", "ma_7", "ma_30")


def monthly_decomposition(spark, data_dir):
    """Additive decomposition of monthly purchase totals (period 12)."""
    return V.seasonal_decompose(_purchases(spark, data_dir), "purchase_ts", "purchase_amount", 12)


def monthly_factors(spark, data_dir):
    """Monthly purchase totals as trend times season times residual."""
    return V.seasonal_decompose(_purchases(spark, data_dir), "purchase_ts", "purchase_amount", multiplicative=True)


def purchase_series_long(spark, data_dir):
    """Quantity, unit price and amount as one long series."""
    return V.series_long(_purchases(spark, data_dir), "purchase_id", "purchase_ts", ["quantity", "unit_price", "purchase_amount"])


def amount_time_ranges(spark, data_dir):
    """Counts and totals of the last 7 days, 1 / 6 months, 1 year and all time."""
    return V.time_ranges(_purchases(spark, data_dir), "purchase_ts", "purchase_amount")


def channel_region_bars(spark, data_dir):
    """Amount totals per channel and region."""
    return V.bar_totals(_purchases(spark, data_dir), "channel", "region", "purchase_amount")


def amount_ols(spark, data_dir):
    """Regression of amount on income, quantity and unit price."""
    return V.ols(_purchases(spark, data_dir), "purchase_amount", ["income", "quantity", "unit_price"])


def amount_residuals(spark, data_dir):
    """Fitted values, residuals and Q-Q points of amount on unit price."""
    return V.residual_points(_purchases(spark, data_dir), "unit_price", "purchase_amount", "purchase_id")


def channel_anova(spark, data_dir):
    """Group means, standard errors and one-way ANOVA of the amount by channel."""
    return V.anova(_purchases(spark, data_dir), "purchase_amount", "channel")


def state_rate_totals(spark, data_dir):
    """Mean, sum and count of the interest rate per state."""
    return V.location_totals(_loans(spark, data_dir), "state", "interest_rate")


def west_state_rate_totals(spark, data_dir):
    """State totals of the interest rate for loans booked at branches of the West region.

    ``branches`` is a fixed dimension (240 rows at every scale), so it is broadcast.
    """
    br = _load(spark, data_dir, "branches").where(F.col("region") == "West").select("branch_code")
    scoped = _loans(spark, data_dir).join(F.broadcast(br), "branch_code", "left_semi")
    return V.location_totals(scoped, "state", "interest_rate")


def store_points(spark, data_dir):
    """Purchases with valid store coordinates."""
    return V.geo_points(_purchases(spark, data_dir), "store_lat", "store_lon", "purchase_amount", "channel", "purchase_id")


def store_density(spark, data_dir):
    """Purchase counts and amounts per 0.1-degree cell with the map centre."""
    return V.geo_density(_purchases(spark, data_dir), "store_lat", "store_lon", "purchase_amount", 0.1)


def referral_edges(spark, data_dir):
    """Undirected referral edges with their last weight."""
    return V.undirected_edges(_referrals(spark, data_dir), "src_customer_id", "dst_customer_id", "weight", "created_at")


def referral_degrees(spark, data_dir):
    """Degrees of the undirected referral graph."""
    return V.undirected_degrees(_referrals(spark, data_dir), "src_customer_id", "dst_customer_id")


def referral_in_out_degrees(spark, data_dir):
    """In- and out-degrees of the directed referral graph."""
    return V.directed_degrees(_referrals(spark, data_dir), "src_customer_id", "dst_customer_id")


def referral_network(spark, data_dir):
    """Referral edges with widths scaled to the largest weight."""
    return V.edge_widths(referral_edges(spark, data_dir))


def purchase_pca(spark, data_dir):
    """First two principal-component scores of the purchase measures."""
    return V.pca_scores(_purchases(spark, data_dir), ["age", "income", "quantity", "unit_price", "purchase_amount"],
                        "purchase_id", "channel")


def category_rollup(spark, data_dir):
    """Rating-count totals over the three-level category path."""
    return V.hierarchy_rollup(_load(spark, data_dir, "product_listings"), "category_path", "rating_count")


def income_amount_hexbin(spark, data_dir):
    """Hexagonal cell counts of (income, amount)."""
    return V.hexbin(_purchases(spark, data_dir), "income", "purchase_amount", 50, 28)


def income_amount_density(spark, data_dir):
    """Smoothed 2-D density of (income, amount) on a 100 x 100 grid."""
    return V.density_grid_2d(_purchases(spark, data_dir), "income", "purchase_amount", 100)


def age_amount_heatmap(spark, data_dir):
    """50 x 50 histogram of (age, amount)."""
    return V.heatmap2d(_purchases(spark, data_dir), "age", "purchase_amount", 50)


def amount_outlier_points(spark, data_dir):
    """IQR (multiplier 3) outlier points of amount and unit price."""
    return V.outlier_points(_purchases(spark, data_dir), ["purchase_amount", "unit_price"], "purchase_id", "iqr", 3.0)


# ---------------------------------------------------------------- reference SQL (DuckDB) for the tests

AMOUNT_HISTOGRAM_SQL = """
WITH v AS (SELECT purchase_amount AS x FROM purchase_log WHERE purchase_amount IS NOT NULL),
r AS (SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
             CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi FROM v),
w AS (SELECT lo, (hi - lo) / 30 AS w FROM r),
b AS (SELECT least(floor((x - lo) / w), 29)::INT AS bin, count(*) AS c FROM v, w GROUP BY 1)
SELECT g.bin::INT AS bin, lo + g.bin * w AS lower, lo + (g.bin + 1) * w AS upper, coalesce(c, 0)::BIGINT AS count
FROM range(30) g(bin) CROSS JOIN w LEFT JOIN b ON b.bin = g.bin
"""

UNIT_PRICE_KDE_SQL = """
WITH v AS (SELECT '*' AS grp, unit_price AS x FROM purchase_log WHERE unit_price IS NOT NULL
           UNION ALL SELECT channel, unit_price FROM purchase_log WHERE unit_price IS NOT NULL AND channel IS NOT NULL),
p AS (SELECT grp, count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS mn, max(x) AS mx FROM v GROUP BY grp
      HAVING count(*) >= 2 AND stddev_samp(x) > 0),
g AS (SELECT grp, n, h, i AS point, (mn - 3 * h) + i * ((mx - mn + 6 * h) / 199) AS gx FROM p, range(200) t(i))
SELECT g.grp AS "group", point::INT AS point, gx AS grid_x, sum(exp(-0.5 * ((gx - x) / h) ^ 2)) / (n * h * sqrt(2 * pi())) AS density
FROM g JOIN v USING (grp) GROUP BY g.grp, point, gx, n, h
"""

AMOUNT_BOX_BY_REGION_SQL = """
WITH b AS (SELECT region AS c, purchase_amount AS v FROM purchase_log WHERE region IS NOT NULL AND purchase_amount IS NOT NULL),
q AS (SELECT c, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS med, quantile_cont(v, 0.75) AS q3 FROM b GROUP BY c),
w AS (SELECT q.c, q.n, q.q1, q.med, q.q3, min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS wl,
             max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS wh FROM q JOIN b USING (c) GROUP BY ALL)
SELECT c AS category, n, q1, med AS median, q3, wl AS whisker_low, wh AS whisker_high,
       (SELECT count(*) FROM b WHERE b.c = w.c AND (b.v < wl OR b.v > wh)) AS fliers,
       (row_number() OVER (ORDER BY med DESC, c))::INT AS "order"
FROM w
"""

LOAN_PURPOSE_COUNTS_SQL = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, loan_purpose))::INT AS rank, loan_purpose AS value, count(*) AS count
FROM loan_book WHERE loan_purpose IS NOT NULL GROUP BY loan_purpose ORDER BY count DESC, value LIMIT 20
"""

STATE_PIE_SQL = """
WITH c AS (SELECT state AS v, count(*) AS n FROM loan_book WHERE state IS NOT NULL GROUP BY 1),
r AS (SELECT v, n, row_number() OVER (ORDER BY n DESC, v) AS rk FROM c), t AS (SELECT sum(n) AS tot FROM c)
SELECT CASE WHEN rk <= 8 THEN v ELSE 'Other' END AS label, sum(n)::BIGINT AS count, 100.0 * sum(n) / max(tot) AS pct
FROM r, t GROUP BY 1
"""

REGION_CHANNEL_MEANS_SQL = """
SELECT region AS x, channel AS "group", avg(purchase_amount) AS mean, count(purchase_amount) AS n
FROM purchase_log WHERE region IS NOT NULL AND channel IS NOT NULL GROUP BY 1, 2
"""

REGION_CHANNEL_STACKS_SQL = """
WITH b AS (SELECT region AS x, channel AS s, purchase_amount AS v FROM purchase_log WHERE region IS NOT NULL AND channel IS NOT NULL),
g AS (SELECT x, s FROM (SELECT DISTINCT x FROM b) CROSS JOIN (SELECT DISTINCT s FROM b)),
t AS (SELECT x, s, coalesce(sum(v), 0.0) AS total FROM g LEFT JOIN b USING (x, s) GROUP BY x, s)
SELECT x, s AS stack, total, CASE WHEN sum(total) OVER (PARTITION BY x) <> 0 THEN total / sum(total) OVER (PARTITION BY x) END AS share
FROM t
"""

_DIST = {"age": "CAST(age AS DOUBLE)", "quantity": "CAST(quantity AS DOUBLE)", "unit_price": "unit_price",
         "purchase_amount": "purchase_amount"}
_DIST_NAMES = list(_DIST)

MEASURE_DISTANCES_SQL = f"""
WITH b AS (SELECT {', '.join(f'{e} AS {c}' for c, e in _DIST.items())} FROM purchase_log
           WHERE {' AND '.join(f'{c} IS NOT NULL' for c in _DIST)}),
m AS (SELECT *, least({', '.join(_DIST)}) AS lo, greatest({', '.join(_DIST)}) AS hi FROM b),
s AS (SELECT {', '.join(f'({c} - lo) / (hi - lo) AS {c}' for c in _DIST)} FROM m WHERE hi > lo)
{union_all([f"SELECT '{a}' AS col_a, '{b}' AS col_b, sqrt(coalesce(sum(({a} - {b}) ^ 2), 0)) AS distance FROM s"
            for i, a in enumerate(_DIST_NAMES) for b in _DIST_NAMES[i + 1:]])}
"""

_AXES = ["age", "income", "quantity", "purchase_amount"]

PURCHASE_PARALLEL_AXES_SQL = union_all([
    f"SELECT '{c}' AS column_name, {i} AS axis, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max, count(*) AS n FROM purchase_log "
    f"WHERE {' AND '.join(f'{x} IS NOT NULL' for x in _AXES)}" for i, c in enumerate(_AXES)])

REGION_RADAR_SQL = union_all([
    f"SELECT region AS category, '{m}' AS metric, avg({m}) AS mean FROM purchase_log WHERE region IS NOT NULL GROUP BY region"
    for m in _AXES])

DAILY_AMOUNTS_SQL = """
SELECT purchase_ts::DATE AS day, channel AS "group", sum(purchase_amount) AS total, avg(purchase_amount) AS mean, count(*) AS n
FROM purchase_log WHERE purchase_ts IS NOT NULL AND channel IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT purchase_ts::DATE, '*', sum(purchase_amount), avg(purchase_amount), count(*)
FROM purchase_log WHERE purchase_ts IS NOT NULL GROUP BY 1
"""

AMOUNT_MOVING_AVERAGES_SQL = """
SELECT purchase_id, purchase_ts, purchase_amount,
       CASE WHEN count(purchase_amount) OVER w7 = 7 AND count(*) OVER w7 = 7 THEN avg(purchase_amount) OVER w7 END AS ma_7,
       CASE WHEN count(purchase_amount) OVER w30 = 30 AND count(*) OVER w30 = 30 THEN avg(purchase_amount) OVER w30 END AS ma_30
FROM purchase_log
WINDOW w7 AS (ORDER BY purchase_ts, purchase_id, received_at ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w30 AS (ORDER BY purchase_ts, purchase_id, received_at ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""

PURCHASE_SERIES_LONG_SQL = union_all([
    f"SELECT purchase_id, purchase_ts, '{c}' AS series, CAST({c} AS DOUBLE) AS value FROM purchase_log WHERE purchase_ts IS NOT NULL"
    for c in ("quantity", "unit_price", "purchase_amount")])

AMOUNT_TIME_RANGES_SQL = """
WITH l AS (SELECT max(purchase_ts) AS last FROM purchase_log),
r AS (SELECT * FROM (VALUES ('7d', 0), ('1m', 1), ('6m', 2), ('1y', 3), ('all', 4)) t(range_name, o)),
s AS (SELECT range_name, CASE range_name WHEN '7d' THEN last - INTERVAL 7 DAY WHEN '1m' THEN last - INTERVAL 1 MONTH
                              WHEN '6m' THEN last - INTERVAL 6 MONTH WHEN '1y' THEN last - INTERVAL 12 MONTH END AS start FROM r, l)
SELECT range_name, start, count(p.purchase_ts) AS n, sum(p.purchase_amount) AS total
FROM s LEFT JOIN purchase_log p ON p.purchase_ts >= s.start OR (s.start IS NULL AND p.purchase_ts IS NOT NULL)
GROUP BY range_name, start
"""

CHANNEL_REGION_BARS_SQL = """
SELECT channel AS x, region AS colour, coalesce(sum(purchase_amount), 0.0) AS total, count(*) AS n FROM purchase_log GROUP BY 1, 2
"""

STATE_RATE_TOTALS_SQL = f"""
SELECT state AS location, avg({nn('interest_rate')}) AS mean, sum({nn('interest_rate')}) AS sum, count(*) AS n
FROM loan_book WHERE state IS NOT NULL GROUP BY 1
"""

WEST_STATE_RATE_TOTALS_SQL = f"""
SELECT state AS location, avg({nn('interest_rate')}) AS mean, sum({nn('interest_rate')}) AS sum, count(*) AS n
FROM loan_book WHERE state IS NOT NULL AND branch_code IN (SELECT branch_code FROM branches WHERE region = 'West') GROUP BY 1
"""

_VALID = ("store_lat IS NOT NULL AND store_lon IS NOT NULL AND store_lat BETWEEN -90 AND 90 "
          "AND store_lon BETWEEN -180 AND 180")

STORE_POINTS_SQL = f"""
SELECT purchase_id, store_lat AS lat, store_lon AS lon, purchase_amount AS value, channel FROM purchase_log WHERE {_VALID}
"""

STORE_DENSITY_SQL = f"""
WITH v AS (SELECT store_lat AS la, store_lon AS lo, coalesce(purchase_amount, 0.0) AS w FROM purchase_log WHERE {_VALID}),
c AS (SELECT avg(la) AS centre_lat, avg(lo) AS centre_lon FROM v)
SELECT floor(la * 10.0)::INT AS cell_lat, floor(lo * 10.0)::INT AS cell_lon, count(*) AS n, sum(w) AS weight,
       any_value(centre_lat) AS centre_lat, any_value(centre_lon) AS centre_lon
FROM v, c GROUP BY 1, 2
"""

_EDGES_SQL = f"""SELECT least(src_customer_id, dst_customer_id) AS node_a, greatest(src_customer_id, dst_customer_id) AS node_b,
  coalesce(arg_max_null({nn('weight')}, row(created_at, {nn('weight')} IS NOT NULL, coalesce({nn('weight')}, 0.0))), 1.0) AS weight,
  count(*) AS n_rows
FROM referral_links GROUP BY 1, 2"""

REFERRAL_EDGES_SQL = _EDGES_SQL

REFERRAL_DEGREES_SQL = """
WITH e AS (SELECT DISTINCT least(src_customer_id, dst_customer_id) AS a, greatest(src_customer_id, dst_customer_id) AS b
           FROM referral_links)
SELECT node, count(*) AS degree, 6 + 3 * count(*) AS node_size FROM (SELECT a AS node FROM e UNION ALL SELECT b FROM e) GROUP BY node
"""

REFERRAL_IN_OUT_DEGREES_SQL = """
WITH e AS (SELECT DISTINCT src_customer_id AS s, dst_customer_id AS d FROM referral_links)
SELECT node, coalesce(i, 0) AS in_degree, coalesce(o, 0) AS out_degree
FROM (SELECT s AS node, count(*) AS o FROM e GROUP BY s) FULL JOIN (SELECT d AS node, count(*) AS i FROM e GROUP BY d) USING (node)
"""

REFERRAL_NETWORK_SQL = f"""
WITH e AS ({_EDGES_SQL})
SELECT node_a, node_b, weight, greatest(0.5, 5 * weight / (SELECT max(weight) FROM e)) AS width FROM e
"""

CATEGORY_ROLLUP_SQL = r"""
WITH b AS (SELECT string_split(category_path, '|') AS s, replace(rating_count, ',', '') AS t FROM product_listings),
v AS (SELECT s[1] AS l1, s[2] AS l2, s[3] AS l3, CAST(t AS DOUBLE) AS v FROM b
      WHERE regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')),
r AS (SELECT l1, l2, l3, sum(v) AS value, sum(v * v) AS v2, 3 - bit_count(GROUPING_ID(l1, l2, l3)) AS depth
      FROM v GROUP BY ROLLUP (l1, l2, l3))
SELECT array_to_string(list_slice([l1, l2, l3], 1, depth), '/') AS id,
       CASE WHEN depth = 1 THEN '' ELSE array_to_string(list_slice([l1, l2, l3], 1, depth - 1), '/') END AS parent,
       depth::INT AS depth, [l1, l2, l3][depth] AS label, value, CASE WHEN value <> 0 THEN v2 / value END AS colour
FROM r WHERE depth >= 1
"""

_HEAT = """
WITH b AS (SELECT CAST(age AS DOUBLE) AS x, purchase_amount AS y FROM purchase_log WHERE age IS NOT NULL AND purchase_amount IS NOT NULL),
r0 AS (SELECT min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM b),
r AS (SELECT CASE WHEN x0 = x1 THEN x0 - 0.5 ELSE x0 END AS xl, CASE WHEN x0 = x1 THEN x1 + 0.5 ELSE x1 END AS xh,
             CASE WHEN y0 = y1 THEN y0 - 0.5 ELSE y0 END AS yl, CASE WHEN y0 = y1 THEN y1 + 0.5 ELSE y1 END AS yh FROM r0),
w AS (SELECT xl, (xh - xl) / 50 AS xw, yl, (yh - yl) / 50 AS yw FROM r),
c AS (SELECT least(floor((x - xl) / xw), 49)::INT AS i, least(floor((y - yl) / yw), 49)::INT AS j, count(*) AS n FROM b, w GROUP BY 1, 2)
SELECT g.i::INT AS i, h.j::INT AS j, xl + g.i * xw AS x_lower, xl + (g.i + 1) * xw AS x_upper, yl + h.j * yw AS y_lower,
       yl + (h.j + 1) * yw AS y_upper, coalesce(n, 0)::BIGINT AS count
FROM range(50) g(i) CROSS JOIN range(50) h(j) CROSS JOIN w LEFT JOIN c ON c.i = g.i AND c.j = h.j
"""

AGE_AMOUNT_HEATMAP_SQL = _HEAT

INCOME_AMOUNT_HEXBIN_SQL = """
WITH b AS (SELECT income AS x, purchase_amount AS y FROM purchase_log WHERE income IS NOT NULL AND purchase_amount IS NOT NULL),
r0 AS (SELECT min(x) AS x0, max(x) AS x1, min(y) AS y0, max(y) AS y1 FROM b),
r1 AS (SELECT CASE WHEN x0 <> x1 THEN x0 WHEN x0 = 0 THEN -0.1 ELSE x0 - 0.1 * abs(x0) END AS xa,
              CASE WHEN x0 <> x1 THEN x1 WHEN x1 = 0 THEN 0.1 ELSE x1 + 0.1 * abs(x1) END AS xb,
              CASE WHEN y0 <> y1 THEN y0 WHEN y0 = 0 THEN -0.1 ELSE y0 - 0.1 * abs(y0) END AS ya,
              CASE WHEN y0 <> y1 THEN y1 WHEN y1 = 0 THEN 0.1 ELSE y1 + 0.1 * abs(y1) END AS yb FROM r0),
r AS (SELECT xa - 1e-9 * (xb - xa) AS xmin, xb + 1e-9 * (xb - xa) AS xmax, ya - 1e-9 * (yb - ya) AS ymin, yb + 1e-9 * (yb - ya) AS ymax
      FROM r1),
s AS (SELECT xmin, ymin, (xmax - xmin) / 50 AS sx, (ymax - ymin) / 28 AS sy FROM r),
p AS (SELECT (x - xmin) / sx AS ix, (y - ymin) / sy AS iy, xmin, ymin, sx, sy FROM b, s),
c AS (SELECT *, round_even(ix, 0) AS i1, round_even(iy, 0) AS j1, floor(ix) AS i2, floor(iy) AS j2 FROM p),
d AS (SELECT *, (ix - i1) ^ 2 + 3 * (iy - j1) ^ 2 < (ix - i2 - 0.5) ^ 2 + 3 * (iy - j2 - 0.5) ^ 2 AS first FROM c),
e AS (SELECT CASE WHEN first THEN 1 ELSE 2 END AS lattice, (CASE WHEN first THEN i1 ELSE i2 END)::INT AS i,
             (CASE WHEN first THEN j1 ELSE j2 END)::INT AS j, CASE WHEN first THEN 0.0 ELSE 0.5 END AS off, xmin, ymin, sx, sy FROM d)
SELECT lattice, i, j, any_value(xmin) + (i + any_value(off)) * any_value(sx) AS centre_x,
       any_value(ymin) + (j + any_value(off)) * any_value(sy) AS centre_y, count(*) AS count
FROM e GROUP BY lattice, i, j
"""

AMOUNT_OUTLIER_POINTS_SQL = union_all([f"""SELECT '{c}' AS column_name, purchase_id, {c} AS value, count(*) OVER () AS count
FROM purchase_log, (SELECT quantile_cont({c}, [0.25, 0.75]) AS q FROM purchase_log)
WHERE {c} < q[1] - 3 * (q[2] - q[1]) OR {c} > q[2] + 3 * (q[2] - q[1])""" for c in ("purchase_amount", "unit_price")])

LOAN_BEFORE_AFTER_KDE_SQL = f"""
WITH q AS (SELECT quantile_cont({nn('interest_rate')}, [0.25, 0.75]) AS r FROM loan_book),
v AS (SELECT 'interest_rate' AS c, 'before' AS ver, {nn('interest_rate')} AS x FROM loan_book
      UNION ALL SELECT 'interest_rate', 'after', least(greatest({nn('interest_rate')}, r[1] - 1.5 * (r[2] - r[1])), r[2] + 1.5 * (r[2] - r[1]))
                FROM loan_book, q WHERE {nn('interest_rate')} IS NOT NULL
      UNION ALL SELECT 'credit_score', 'before', CAST(credit_score AS DOUBLE) FROM loan_book
      UNION ALL SELECT 'credit_score', 'after', CAST(credit_score AS DOUBLE) FROM loan_book),
nv AS (SELECT * FROM v WHERE x IS NOT NULL),
p AS (SELECT c, ver, count(*) AS n, stddev_samp(x) * pow(count(*), -0.2) AS h, min(x) AS mn, max(x) AS mx FROM nv GROUP BY c, ver),
span AS (SELECT c, min(mn - 3 * h) AS g0, max(mx + 3 * h) AS g1 FROM p GROUP BY c),
g AS (SELECT p.c, ver, n, h, i AS point, g0 + i * ((g1 - g0) / 199) AS gx FROM p JOIN span USING (c), range(200) t(i) WHERE h > 0)
SELECT g.c AS column_name, g.ver AS version, point::INT AS point, gx AS grid_x,
       sum(exp(-0.5 * ((gx - x) / h) ^ 2)) / (n * h * sqrt(2 * pi())) AS density
FROM g JOIN nv ON nv.c = g.c AND nv.ver = g.ver GROUP BY g.c, g.ver, point, gx, n, h
"""
