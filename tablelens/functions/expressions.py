"""Column expressions shared by the operators.

Everything here returns a Spark ``Column`` built from built-in functions, so it
stays inside whole-stage code generation and never calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOAT_TYPES = (T.FloatType, T.DoubleType)
INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
NUMERIC_TYPES = INTEGER_TYPES + FLOAT_TYPES + (T.DecimalType,)
TIME_TYPES = (T.TimestampType, T.TimestampNTZType, T.DateType)

# A decimal number with optional sign, fraction and exponent (the whole value).
DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Numeric-looking text, including the special words nan / inf / infinity in any case.
NUMERIC_LIKE_RE = r"(?i)^[+-]?((([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?)|nan|inf|infinity)$"
# Tokens accepted as booleans when repairing text columns, and those meaning true.
BOOL_TOKENS = ("true", "false", "yes", "no", "1", "0", "y", "n", "t", "f")
TRUE_TOKENS = ("true", "yes", "1", "y", "t")
# Tokens that mark a text column as a boolean candidate in the profile.
BOOL_CANDIDATE_TOKENS = ("true", "false", "yes", "no", "0", "1")
# Characters removed from money text before parsing: currency signs, percent, comma.
MONEY_CHARS_RE = r"[$€£¥₹%,]"

WS = r"(?U)\s"


def field_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def is_float(df: DataFrame, name: str) -> bool:
    return isinstance(field_type(df, name), FLOAT_TYPES)


def is_integer(df: DataFrame, name: str) -> bool:
    return isinstance(field_type(df, name), INTEGER_TYPES)


def is_numeric(df: DataFrame, name: str) -> bool:
    return isinstance(field_type(df, name), NUMERIC_TYPES)


def is_string(df: DataFrame, name: str) -> bool:
    return isinstance(field_type(df, name), T.StringType)


def is_time(df: DataFrame, name: str) -> bool:
    return isinstance(field_type(df, name), TIME_TYPES)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def require_columns(df: DataFrame, cols) -> None:
    """Raise ``ValueError`` before any job when a requested column does not exist."""
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"unknown column(s): {', '.join(missing)}")


def is_missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN in a floating column."""
    c = F.col(name)
    if is_float(df, name):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def clean_double(df: DataFrame, name: str) -> Column:
    """The column as double with NaN turned into NULL."""
    c = F.col(name).cast("double")
    if is_float(df, name):
        return F.when(F.isnan(F.col(name)), F.lit(None).cast("double")).otherwise(c)
    return c


def finite_double(df: DataFrame, name: str) -> Column:
    """The column as double with NaN and +-Infinity turned into NULL."""
    c = clean_double(df, name)
    return F.when(c.isin(float("inf"), float("-inf")), F.lit(None).cast("double")).otherwise(c)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every floating column; infinities stay."""
    if not any(isinstance(f.dataType, FLOAT_TYPES) for f in df.schema.fields):
        return df
    return df.select([
        F.when(F.isnan(F.col(f.name)), F.lit(None).cast(f.dataType)).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, FLOAT_TYPES) else F.col(f.name)
        for f in df.schema.fields
    ])


def strip_ws(c: Column) -> Column:
    """Trim every kind of Unicode white space from both ends."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def coerce_numeric(c: Column, parentheses: bool = True) -> Column:
    """Money / percentage text to double; unparseable text to NULL.

    Trim, delete currency signs, percent, commas and white space, turn ``(x)``
    into ``-x``, keep only digits, '.', '-', 'e', 'E', then parse a decimal
    number with optional exponent.
    """
    s = F.regexp_replace(F.regexp_replace(strip_ws(c), MONEY_CHARS_RE, ""), WS, "")
    if parentheses:
        s = F.regexp_replace(s, r"^\((.*)\)$", "-$1")
    s = F.regexp_replace(s, r"[^0-9.eE\-]", "")
    return F.when(s.rlike(DECIMAL_RE), s.cast("double"))


def to_double_any(df: DataFrame, name: str, parentheses: bool = True) -> Column:
    """Numeric columns as double (NaN to NULL); text columns through :func:`coerce_numeric`."""
    if is_string(df, name):
        return coerce_numeric(F.col(name), parentheses)
    return clean_double(df, name)


# Date text forms accepted when parsing dates, as (regex, year, month, day) group numbers.
DATE_FORMS = {
    "YYYY-MM-DD": (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$", 1, 2, 3, False),
    "YYYY-MM-DD HH:MM:SS": (r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$", 1, 2, 3, True),
    "MM/DD/YYYY": (r"^([0-9]{2})/([0-9]{2})/([0-9]{4})$", 3, 1, 2, False),
    "DD.MM.YYYY": (r"^([0-9]{2})\.([0-9]{2})\.([0-9]{4})$", 3, 2, 1, False),
}
DEFAULT_DATE_ORDER = ("YYYY-MM-DD", "YYYY-MM-DD HH:MM:SS", "MM/DD/YYYY", "DD.MM.YYYY")


def _parse_form(s: Column, form: str) -> Column:
    regex, yi, mi, di, has_time = DATE_FORMS[form]

    def g(i):
        return F.regexp_extract(s, regex, i).cast("int")

    hh, mm, ss = (g(4), g(5), g(6)) if has_time else (F.lit(0), F.lit(0), F.lit(0))
    made = F.try_make_timestamp_ntz(g(yi), g(mi), g(di), hh, mm, ss.cast("decimal(16,6)"))
    return F.when(s.rlike(regex), made)


def parse_date_text(c: Column, fmt: str | None = None) -> Column:
    """Parse date text (trimmed) by the first matching form; impossible dates and other text give NULL.

    ``fmt`` restricts parsing to one form of :data:`DATE_FORMS`.
    """
    s = strip_ws(c)
    forms = (fmt,) if fmt else DEFAULT_DATE_ORDER
    for f in forms:
        if f not in DATE_FORMS:
            raise ValueError(f"unknown date format {f!r}; expected one of {', '.join(DATE_FORMS)}")
    return F.coalesce(*[_parse_form(s, f) for f in forms]) if len(forms) > 1 else _parse_form(s, forms[0])


def standardize_text(c: Column) -> Column:
    """Lower case, trimmed, inner runs of white space collapsed to one space; NULL stays NULL."""
    return F.regexp_replace(strip_ws(F.lower(c)), r"(?U)\s+", " ")


def title_case(c: Column) -> Column:
    """Trim, then upper-case the first letter of every run of letters and lower-case the rest."""
    runs = F.regexp_extract_all(strip_ws(c), F.lit(r"(\p{L}+|[^\p{L}]+)"), 1)
    return F.when(c.isNotNull(), F.array_join(
        F.transform(runs, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.lower(F.substring(w, 2, 1 << 30)))),
        "",
    ))


def null_if_nonfinite(c: Column) -> Column:
    return F.when(F.isnan(c) | c.isin(float("inf"), float("-inf")), F.lit(None).cast("double")).otherwise(c)


def correlation(a: Column, b: Column) -> Column:
    """Pearson correlation over the rows that have both values; NULL if either does not vary."""
    a, b = F.when(b.isNotNull(), a), F.when(a.isNotNull(), b)
    spread = F.stddev_pop(a) * F.stddev_pop(b)
    return F.when(spread > 0, F.covar_pop(a, b) / spread)
