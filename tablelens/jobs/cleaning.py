"""Cleaning jobs over the uploaded tables: each takes ``(spark, data_dir)`` and returns the cleaned rows.

The jobs return the table a user continues with. What a step has filled, removed, changed or flagged is written beside it, to
a ``cleaning-log`` in the shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.functions.expressions import parse_date_text
from tablelens.jobs.sqltext import LOAN_COLUMNS, PURCHASE_COLUMNS, WS_CLASS, missing, nn, strip, union_all
from tablelens.operators import clean as C
from tablelens.operators.ordered import row_blocks_missing
from tablelens.session import table_path, work_path
from tablelens.sources.readers import read_parquet_ordered, read_table


def _load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, table))


def write_log(spark: SparkSession, log: DataFrame) -> None:
    """Keep the log of one cleaning step in the work folder."""
    log.coalesce(1).write.parquet(work_path(spark, "cleaning-log"))


def loans_fill_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age, interest rate and credit score with missing values replaced by the column mean."""
    df, log = C.fill_missing(_load(spark, data_dir, "loan_book"), "mean", ["age", "interest_rate", "credit_score"])
    write_log(spark, log)
    return df.select("loan_id", "age", "interest_rate", "credit_score")


def loans_fill_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit score and debt ratio with missing values replaced by the exact median."""
    df, log = C.fill_missing(_load(spark, data_dir, "loan_book"), "median", ["credit_score", "debt_ratio"])
    write_log(spark, log)
    return df.select("loan_id", "credit_score", "debt_ratio")


def loans_fill_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employment status and state with NULLs replaced by the most frequent value."""
    df, log = C.fill_missing(_load(spark, data_dir, "loan_book"), "mode", ["employment_status", "state"])
    write_log(spark, log)
    return df.select("loan_id", "employment_status", "state")


# Arrival order of the purchase feed; replayed copies are identical rows.
ARRIVAL_ORDER = ("received_at", "purchase_id")


def purchases_fill_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income filled with the last earlier present value in arrival order."""
    df, log = C.fill_missing(_load(spark, data_dir, "purchase_log"), "ffill", ["income"], order_by=ARRIVAL_ORDER)
    write_log(spark, log)
    return df.select("purchase_id", "received_at", "income")


def purchases_fill_backward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit price filled with the next later present value in arrival order."""
    df, log = C.fill_missing(_load(spark, data_dir, "purchase_log"), "bfill", ["unit_price"], order_by=ARRIVAL_ORDER)
    write_log(spark, log)
    return df.select("purchase_id", "received_at", "unit_price")


def roster_fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender NULLs as 'unknown' and salary NULL / NaN as 0."""
    df = _load(spark, data_dir, "customer_roster")
    df, _ = C.fill_missing(df, "constant", ["gender"], fill_value="unknown")
    df, _ = C.fill_missing(df, "constant", ["salary"], fill_value=0.0)
    return df.select("customer_id", "gender", "salary")


def loans_drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans with both income and credit score present."""
    df, log = C.fill_missing(_load(spark, data_dir, "loan_book"), "drop_rows", ["income", "credit_score"])
    write_log(spark, log)
    return df.select("loan_id", "customer_id", "income", "credit_score")


def purchases_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing share of every purchase column and whether it is dropped (share above one half); the table
    without the dropped columns is written to the shared work folder."""
    df = _load(spark, data_dir, "purchase_log")
    reduced, log = C.fill_missing(df, "drop_cols", list(df.columns), drop_threshold=0.5)
    reduced.write.mode("overwrite").parquet(work_path(spark, "purchases-without-sparse-columns"))
    return log.select("column_name", F.col("detail").cast("double").alias("null_share"), (F.col("count") == 1).alias("dropped"))


def loans_missing_after_mode_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns still missing values after filling employment status with its mode."""
    df, _ = C.fill_missing(_load(spark, data_dir, "loan_book"), "mode", ["employment_status"])
    return C.missing_summary(df)


def loans_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per loan id: the first one in file order."""
    df = read_parquet_ordered(spark, table_path(data_dir, "loan_book"))
    out, log = C.dedupe(df, ["loan_id"], keep="first", order_by="_pos")
    write_log(spark, log)
    return out.select("loan_id", "loan_amount", "credit_score")


def referrals_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referral rows whose full content occurs exactly once."""
    out, _ = C.dedupe(_load(spark, data_dir, "referral_links"), keep=False)
    return out


def loans_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate counts of the loan book (all columns, keep first), without removing anything."""
    report, sample = C.duplicate_report(_load(spark, data_dir, "loan_book"), keep="first")
    sample.write.parquet(work_path(spark, "duplicate-sample"))
    return report


def loans_iqr_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 IQR outlier flags for credit score and interest rate."""
    df, log = C.detect_outliers(_load(spark, data_dir, "loan_book"), ["credit_score", "interest_rate"], "iqr", "flag")
    write_log(spark, log)
    return df.select("loan_id", "credit_score", "interest_rate", "credit_score_outlier", "interest_rate_outlier")


def loans_iqr_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interest rate and number of accounts clipped to their IQR fences."""
    df, _ = C.detect_outliers(_load(spark, data_dir, "loan_book"), ["interest_rate", "num_accounts"], "iqr", "cap")
    return df.select("loan_id", "interest_rate", "num_accounts")


def purchases_zscore_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """0/1 flags for values beyond three sample standard deviations."""
    df, _ = C.detect_outliers(_load(spark, data_dir, "purchase_log"), ["purchase_amount", "quantity"], "zscore", "flag")
    return df.select("purchase_id", "purchase_amount", "quantity", "purchase_amount_outlier", "quantity_outlier")


def purchases_zscore_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase amount clipped to mean +/- three sample standard deviations."""
    df, _ = C.detect_outliers(_load(spark, data_dir, "purchase_log"), ["purchase_amount"], "zscore", "cap")
    return df.select("purchase_id", "purchase_amount")


def purchases_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases that are not IQR outliers in amount or unit price."""
    df, log = C.detect_outliers(_load(spark, data_dir, "purchase_log"), ["purchase_amount", "unit_price"], "iqr", "remove")
    write_log(spark, log)
    return df.select("purchase_id", "purchase_amount", "unit_price")


def loans_outlier_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """IQR outlier counts for income, loan amount (coerced text) and state (skipped: not numeric)."""
    return C.outlier_log(_load(spark, data_dir, "loan_book"), ["income", "loan_amount", "state"])


def loans_money_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loan amount text as a number."""
    df = C.coerce_money(_load(spark, data_dir, "loan_book"), "loan_amount", "amount")
    return df.select("loan_id", "loan_amount", "amount")


def loans_parse_transaction_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last transaction date text parsed from its mixed formats."""
    df = _load(spark, data_dir, "loan_book")
    return df.select("loan_id", "last_transaction_date", parse_date_text(F.col("last_transaction_date")).alias("parsed"))


def roster_auto_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type decision for every roster text column."""
    df = read_parquet_ordered(spark, table_path(data_dir, "customer_roster"))
    return C.auto_fix_dtypes(df, order_by="_pos")


def loans_downcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest type for each numeric loan column."""
    return C.downcast_numerics(spark.read.parquet(table_path(data_dir, "loan_book")))


def loans_standardize_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notes lower-cased, trimmed, white space collapsed."""
    df, log = C.standardize_text_columns(_load(spark, data_dir, "loan_book"), ["notes"])
    write_log(spark, log)
    return df.select("loan_id", "notes")


def roster_title_case_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """City names trimmed and in title case."""
    df, log = C.standardize_text_columns(_load(spark, data_dir, "customer_roster"), ["city"], title=True)
    write_log(spark, log)
    return df.select("customer_id", "city")


def purchases_standard_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age and income standardised (mean-filled, population std)."""
    return C.scale(_load(spark, data_dir, "purchase_log"), ["age", "income"], "standard").select("purchase_id", "age", "income")


def purchases_minmax_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit price and quantity rescaled to 0..1 (mean-filled)."""
    return C.scale(_load(spark, data_dir, "purchase_log"), ["unit_price", "quantity"], "minmax").select(
        "purchase_id", "unit_price", "quantity")


def purchases_log_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(max(amount, 0) + 1) beside the amount."""
    return C.log_transform(_load(spark, data_dir, "purchase_log"), ["purchase_amount"]).select(
        "purchase_id", "purchase_amount", "purchase_amount_log")


def purchases_channel_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel as 0/1 indicator columns, first value dropped."""
    df = _load(spark, data_dir, "purchase_log").select("purchase_id", "channel")
    return C.one_hot(df, "channel")


def purchases_region_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region text replaced by its rank in sorted order."""
    df = _load(spark, data_dir, "purchase_log").select("purchase_id", "region")
    return C.label_encode(df, "region", out="region_code").select("purchase_id", "region_code")


def loans_missing_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing share per column in blocks of 1,000 rows in file order."""
    df = read_parquet_ordered(spark, table_path(data_dir, "loan_book"))
    return row_blocks_missing(df, "_pos", 1000)


# ---------------------------------------------------------------- reference SQL (DuckDB) for the tests

LOANS_FILL_MEAN_SQL = f"""
WITH m AS (SELECT avg({nn('age')}) AS a, avg({nn('interest_rate')}) AS r, avg(credit_score) AS c FROM loan_book)
SELECT loan_id, coalesce({nn('age')}, m.a) AS age, coalesce({nn('interest_rate')}, m.r) AS interest_rate,
       coalesce(CAST(credit_score AS DOUBLE), m.c) AS credit_score
FROM loan_book, m
"""

LOANS_FILL_MEDIAN_SQL = f"""
WITH m AS (SELECT quantile_cont(credit_score, 0.5) AS c, quantile_cont({nn('debt_ratio')}, 0.5) AS d FROM loan_book)
SELECT loan_id, coalesce(CAST(credit_score AS DOUBLE), m.c) AS credit_score, coalesce({nn('debt_ratio')}, m.d) AS debt_ratio
FROM loan_book, m
"""

LOANS_FILL_MODE_SQL = """
WITH e AS (SELECT employment_status AS v, count(*) AS c FROM loan_book WHERE employment_status IS NOT NULL
           GROUP BY 1 ORDER BY c DESC, v LIMIT 1),
     s AS (SELECT state AS v, count(*) AS c FROM loan_book WHERE state IS NOT NULL GROUP BY 1 ORDER BY c DESC, v LIMIT 1)
SELECT loan_id, coalesce(employment_status, (SELECT v FROM e)) AS employment_status,
       coalesce(state, (SELECT v FROM s)) AS state
FROM loan_book
"""

ROSTER_FILL_CONSTANT_SQL = """
SELECT customer_id, coalesce(gender, 'unknown') AS gender,
       CASE WHEN salary IS NULL OR isnan(salary) THEN 0.0 ELSE salary END AS salary
FROM customer_roster
"""

LOANS_DROP_INCOMPLETE_SQL = """
SELECT loan_id, customer_id, income, credit_score FROM loan_book
WHERE income IS NOT NULL AND NOT isnan(income) AND credit_score IS NOT NULL
"""

PURCHASES_SPARSE_COLUMNS_SQL = union_all([
    f"SELECT '{c}' AS column_name, avg(CASE WHEN {missing(c, f)} THEN 1.0 ELSE 0.0 END) AS null_share, "
    f"avg(CASE WHEN {missing(c, f)} THEN 1.0 ELSE 0.0 END) > 0.5 AS dropped FROM purchase_log"
    for c, f in PURCHASE_COLUMNS
])

LOANS_MISSING_AFTER_MODE_FILL_SQL = "SELECT * FROM (\n" + union_all([
    (f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {missing(c, f)}) AS missing_count, "
     f"round(100.0 * count(*) FILTER (WHERE {missing(c, f)}) / count(*), 2) AS missing_pct FROM loan_book")
    if c != "employment_status" else
    ("SELECT 'employment_status' AS column_name, "
     "count(*) FILTER (WHERE employment_status IS NULL AND (SELECT count(employment_status) FROM loan_book) = 0) AS missing_count, "
     "round(100.0 * count(*) FILTER (WHERE employment_status IS NULL AND (SELECT count(employment_status) FROM loan_book) = 0) "
     "/ count(*), 2) AS missing_pct FROM loan_book")
    for c, f in LOAN_COLUMNS
]) + "\n) WHERE missing_count > 0"

REFERRALS_WITHOUT_REPEATS_SQL = f"""
SELECT src_customer_id, dst_customer_id, weight, channel, created_at FROM (
  SELECT src_customer_id, dst_customer_id, {nn('weight')} AS weight, channel, created_at, count(*) AS c
  FROM referral_links GROUP BY ALL)
WHERE c = 1
"""

LOANS_DUPLICATE_REPORT_SQL = """
WITH g AS (SELECT COLUMNS(*), count(*) AS _c FROM loan_book GROUP BY ALL)
SELECT sum(_c)::BIGINT AS original_rows, sum(_c - 1)::BIGINT AS duplicate_rows, sum(_c)::BIGINT AS rows_after,
       0::BIGINT AS rows_removed, round(100.0 * sum(_c - 1) / sum(_c), 2) AS duplicate_pct,
       count(*) FILTER (WHERE _c > 1) AS groups
FROM g
"""

LOANS_IQR_FLAGS_SQL = f"""
WITH q AS (SELECT quantile_cont(credit_score, [0.25, 0.75]) AS c, quantile_cont({nn('interest_rate')}, [0.25, 0.75]) AS r
           FROM loan_book)
SELECT loan_id, credit_score, {nn('interest_rate')} AS interest_rate,
  (CASE WHEN credit_score < c[1] - 1.5 * (c[2] - c[1]) OR credit_score > c[2] + 1.5 * (c[2] - c[1]) THEN 1 ELSE 0 END)::INT
    AS credit_score_outlier,
  (CASE WHEN interest_rate < r[1] - 1.5 * (r[2] - r[1]) OR interest_rate > r[2] + 1.5 * (r[2] - r[1]) THEN 1 ELSE 0 END)::INT
    AS interest_rate_outlier
FROM loan_book, q
"""

LOANS_IQR_CAP_SQL = f"""
WITH q AS (SELECT quantile_cont({nn('interest_rate')}, [0.25, 0.75]) AS r, quantile_cont(num_accounts, [0.25, 0.75]) AS a
           FROM loan_book)
SELECT loan_id,
  CASE WHEN {nn('interest_rate')} IS NOT NULL
       THEN least(greatest(interest_rate, r[1] - 1.5 * (r[2] - r[1])), r[2] + 1.5 * (r[2] - r[1])) END AS interest_rate,
  CASE WHEN num_accounts IS NOT NULL
       THEN least(greatest(CAST(num_accounts AS DOUBLE), a[1] - 1.5 * (a[2] - a[1])), a[2] + 1.5 * (a[2] - a[1])) END
    AS num_accounts
FROM loan_book, q
"""

PURCHASES_ZSCORE_FLAGS_SQL = f"""
WITH s AS (SELECT avg({nn('purchase_amount')}) AS am, stddev_samp({nn('purchase_amount')}) AS asd,
                  avg(quantity) AS qm, stddev_samp(quantity) AS qsd FROM purchase_log)
SELECT purchase_id, {nn('purchase_amount')} AS purchase_amount, quantity,
  (CASE WHEN asd > 0 AND abs(purchase_amount - am) > 3 * asd THEN 1 ELSE 0 END)::INT AS purchase_amount_outlier,
  (CASE WHEN qsd > 0 AND abs(quantity - qm) > 3 * qsd THEN 1 ELSE 0 END)::INT AS quantity_outlier
FROM purchase_log, s
"""

PURCHASES_ZSCORE_CAP_SQL = f"""
WITH s AS (SELECT avg({nn('purchase_amount')}) AS m, stddev_samp({nn('purchase_amount')}) AS sd FROM purchase_log)
SELECT purchase_id,
  CASE WHEN sd > 0 AND {nn('purchase_amount')} IS NOT NULL THEN least(greatest(purchase_amount, m - 3 * sd), m + 3 * sd)
       ELSE {nn('purchase_amount')} END AS purchase_amount
FROM purchase_log, s
"""

PURCHASES_WITHOUT_OUTLIERS_SQL = f"""
WITH q AS (SELECT quantile_cont({nn('purchase_amount')}, [0.25, 0.75]) AS a, quantile_cont({nn('unit_price')}, [0.25, 0.75]) AS u
           FROM purchase_log)
SELECT purchase_id, {nn('purchase_amount')} AS purchase_amount, {nn('unit_price')} AS unit_price
FROM purchase_log, q
WHERE NOT coalesce(purchase_amount < a[1] - 1.5 * (a[2] - a[1]) OR purchase_amount > a[2] + 1.5 * (a[2] - a[1]), false)
  AND NOT coalesce(unit_price < u[1] - 1.5 * (u[2] - u[1]) OR unit_price > u[2] + 1.5 * (u[2] - u[1]), false)
"""

_MONEY = (f"regexp_replace(regexp_replace(regexp_replace(loan_amount, '[$€£¥₹%,{WS_CLASS}]', '', 'g'), "
          r"'^\((.*)\)$', '-\1'), '[^0-9.eE\-]', '', 'g')")

LOANS_MONEY_AMOUNTS_SQL = f"""
SELECT loan_id, loan_amount,
  CASE WHEN regexp_full_match({_MONEY}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN CAST({_MONEY} AS DOUBLE) END AS amount
FROM loan_book
"""

_DATE = strip("last_transaction_date")

LOANS_PARSE_TRANSACTION_DATES_SQL = f"""
SELECT loan_id, last_transaction_date,
  CAST(CASE
    WHEN regexp_full_match({_DATE}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime({_DATE}, '%Y-%m-%d')
    WHEN regexp_full_match({_DATE}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
      THEN try_strptime({_DATE}, '%Y-%m-%d %H:%M:%S')
    WHEN regexp_full_match({_DATE}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') THEN try_strptime({_DATE}, '%m/%d/%Y')
    WHEN regexp_full_match({_DATE}, '[0-9]{{2}}\\.[0-9]{{2}}\\.[0-9]{{4}}') THEN try_strptime({_DATE}, '%d.%m.%Y')
  END AS TIMESTAMP) AS parsed
FROM loan_book
"""

LOANS_STANDARDIZE_NOTES_SQL = f"""
SELECT loan_id, regexp_replace({strip('lower(notes)')}, '[{WS_CLASS}]+', ' ', 'g') AS notes FROM loan_book
"""

PURCHASES_STANDARD_SCALED_SQL = """
WITH m AS (SELECT avg(age) AS am, avg(income) AS im FROM purchase_log),
     f AS (SELECT purchase_id, coalesce(CAST(age AS DOUBLE), am) AS a, coalesce(income, im) AS i, am, im FROM purchase_log, m),
     s AS (SELECT stddev_pop(a) AS asd, stddev_pop(i) AS isd FROM f)
SELECT purchase_id, CASE WHEN asd > 0 THEN (a - am) / asd ELSE 0.0 END AS age,
                    CASE WHEN isd > 0 THEN (i - im) / isd ELSE 0.0 END AS income
FROM f, s
"""

PURCHASES_MINMAX_SCALED_SQL = """
WITH m AS (SELECT avg(unit_price) AS um, avg(quantity) AS qm FROM purchase_log),
     f AS (SELECT purchase_id, coalesce(unit_price, um) AS u, coalesce(CAST(quantity AS DOUBLE), qm) AS q FROM purchase_log, m),
     r AS (SELECT min(u) AS ul, max(u) AS uh, min(q) AS ql, max(q) AS qh FROM f)
SELECT purchase_id, CASE WHEN uh > ul THEN (u - ul) / (uh - ul) ELSE 0.0 END AS unit_price,
                    CASE WHEN qh > ql THEN (q - ql) / (qh - ql) ELSE 0.0 END AS quantity
FROM f, r
"""

PURCHASES_LOG_AMOUNT_SQL = """
SELECT purchase_id, purchase_amount,
       CASE WHEN purchase_amount IS NOT NULL THEN ln(greatest(purchase_amount, 0) + 1) END AS purchase_amount_log
FROM purchase_log
"""

PURCHASES_CHANNEL_ONE_HOT_SQL = """
SELECT purchase_id, (coalesce(channel, 'nan') = 'phone')::DOUBLE AS channel_phone,
       (coalesce(channel, 'nan') = 'store')::DOUBLE AS channel_store, (coalesce(channel, 'nan') = 'web')::DOUBLE AS channel_web
FROM purchase_log
"""

PURCHASES_REGION_CODES_SQL = """
WITH d AS (SELECT DISTINCT coalesce(region, 'nan') AS t FROM purchase_log),
     r AS (SELECT t, (dense_rank() OVER (ORDER BY t) - 1)::INT AS code FROM d)
SELECT purchase_id, code AS region_code FROM purchase_log JOIN r ON coalesce(region, 'nan') = r.t
"""

PURCHASES_FILL_FORWARD_SQL = """
SELECT purchase_id, received_at,
       coalesce(income, last_value(income IGNORE NULLS) OVER (ORDER BY received_at, purchase_id
                                                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) AS income
FROM purchase_log
"""

PURCHASES_FILL_BACKWARD_SQL = """
SELECT purchase_id, received_at,
       coalesce(unit_price, first_value(unit_price IGNORE NULLS) OVER (ORDER BY received_at, purchase_id
                                                                       ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING))
         AS unit_price
FROM purchase_log
"""
