"""Small builders for the DuckDB reference SQL kept beside the jobs (used by the tests)."""

from __future__ import annotations

# White space as Python and Java's Unicode classes see it, for DuckDB's RE2 patterns.
WS_CLASS = r"\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}\x{000B}"


def nn(col: str) -> str:
    """A floating column with NaN as NULL."""
    return f"(CASE WHEN isnan({col}) THEN NULL ELSE {col} END)"


def strip(expr: str) -> str:
    """Trim all Unicode white space from both ends."""
    return f"regexp_replace({expr}, '^[{WS_CLASS}]+|[{WS_CLASS}]+$', '', 'g')"


def missing(col: str, is_float: bool) -> str:
    return f"({col} IS NULL OR isnan({col}))" if is_float else f"({col} IS NULL)"


def union_all(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


LOAN_COLUMNS = [
    ("loan_id", False), ("customer_id", False), ("application_ts", False), ("age", True), ("income", True),
    ("loan_amount", False), ("credit_score", False), ("debt_ratio", True), ("num_accounts", False), ("interest_rate", True),
    ("employment_status", False), ("loan_purpose", False), ("state", False), ("product_category", False),
    ("customer_segment", False), ("account_open_date", False), ("last_transaction_date", False), ("is_defaulted", False),
    ("is_fraud", False), ("branch_code", False), ("notes", False),
]
PURCHASE_COLUMNS = [
    ("purchase_id", False), ("customer_id", False), ("purchase_ts", False), ("received_at", False), ("age", False),
    ("income", True), ("gender", False), ("region", False), ("channel", False), ("quantity", False), ("unit_price", True),
    ("purchase_amount", True), ("store_lat", True), ("store_lon", True), ("device", False), ("coupon_code", False),
]
LOAN_TEXT_COLUMNS = ["loan_amount", "employment_status", "loan_purpose", "state", "product_category", "customer_segment",
                     "last_transaction_date", "is_defaulted", "branch_code", "notes"]

# A decimal number with optional sign and exponent (RE2, full match).
DECIMAL_FULL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
NUMERIC_LIKE_FULL = r"(?i)[+-]?((([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?)|nan|inf|infinity)"
LOAN_NUMERIC_COLUMNS = [("loan_id", False), ("customer_id", False), ("age", True), ("income", True), ("credit_score", False),
                        ("debt_ratio", True), ("num_accounts", False), ("interest_rate", True)]
BRANCH_COLUMNS = [("branch_code", False), ("branch_name", False), ("state", False), ("region", False), ("lat", True),
                  ("lon", True), ("opened_on", False)]


def finite(col: str, is_float: bool) -> str:
    """The column as double with NaN and infinities as NULL (floating columns)."""
    if not is_float:
        return f"CAST({col} AS DOUBLE)"
    return f"(CASE WHEN isnan({col}) OR isinf({col}) THEN NULL ELSE {col} END)"

PURCHASE_MEASURE_SQL = {"age": "CAST(age AS DOUBLE)", "income": "income", "quantity": "CAST(quantity AS DOUBLE)",
                        "unit_price": "unit_price", "purchase_amount": "purchase_amount"}


def pop_skew(x: str) -> str:
    """Population skewness g1 from DuckDB's adjusted skewness."""
    return f"(skewness({x}) * (count({x}) - 2) / sqrt(count({x}) * (count({x}) - 1.0)))"


def values_long(table: str, cols: dict[str, str], extra: str = "") -> str:
    """``(column_name, value)`` rows of several expressions, NULLs dropped."""
    return union_all([f"SELECT '{c}' AS column_name, {e} AS value{extra} FROM {table} WHERE {e} IS NOT NULL"
                      for c, e in cols.items()])
