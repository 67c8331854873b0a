"""Jobs that bring the business tables together per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablelens.operators.customers import customer_values
from tablelens.session import table_path

CUSTOMER_VALUE_SQL = """
WITH bought AS (
    SELECT customer_id, count(*) AS purchases, round(sum(amount), 2) AS amount_sum, avg(amount) AS amount_mean, max(bought_at) AS last_purchase
    FROM (SELECT customer_id, purchase_id, max(purchase_ts) AS bought_at, max(purchase_amount) FILTER (isfinite(purchase_amount)) AS amount
          FROM purchase_log WHERE purchase_id IS NOT NULL GROUP BY ALL)
    GROUP BY customer_id),
borrowed AS (
    SELECT customer_id, count(DISTINCT loan_id) AS loans, count(DISTINCT loan_id) FILTER (is_fraud) AS fraud_loans
    FROM loan_book GROUP BY customer_id),
referrals AS (
    SELECT src_customer_id AS customer_id, count(DISTINCT dst_customer_id) AS referred
    FROM referral_links WHERE src_customer_id <> dst_customer_id GROUP BY ALL),
customers AS (
    SELECT r.customer_id, coalesce(purchases, 0) AS purchases, amount_sum, amount_mean, last_purchase,
           coalesce(loans, 0) AS loans, coalesce(fraud_loans, 0) AS fraud_loans, coalesce(referred, 0) AS referred
    FROM (SELECT DISTINCT customer_id FROM customer_roster) r
    LEFT JOIN bought USING (customer_id) LEFT JOIN borrowed USING (customer_id) LEFT JOIN referrals USING (customer_id)),
edges AS (SELECT quantile_cont(amount_sum, [0.25, 0.5, 0.75]) AS q FROM customers)
SELECT customers.*, CASE WHEN amount_sum <= q[1] THEN 'Tier 1 (Bottom)' WHEN amount_sum <= q[2] THEN 'Tier 2'
                         WHEN amount_sum <= q[3] THEN 'Tier 3' WHEN amount_sum IS NOT NULL THEN 'Tier 4 (Top)' END AS tier
FROM customers, edges
"""


def customer_value_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer of the roster: purchases, spending, loans, referrals and a value tier, for segments and models."""
    tables = (spark.read.parquet(table_path(data_dir, name)) for name in ("customer_roster", "purchase_log", "loan_book", "referral_links"))
    return customer_values(*tables)
