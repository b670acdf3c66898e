"""Column-level cleansing rules used by the silver loads.

Every function maps Columns to a Column and stays inside Spark's built-in
expressions, so the rules run JVM-side inside whole-stage code generation and
never call into Python per row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decoded values of the coded attributes.
NOT_AVAILABLE = "n/a"
MARITAL_STATUS_CODES = {"S": "Single", "M": "Married"}
CRM_GENDER_CODES = {"F": "Female", "M": "Male"}
ERP_GENDER_CODES = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
# Country codes are matched case-sensitively after trimming spaces.
COUNTRY_CODES = {"DE": "Germany", "US": "United States", "USA": "United States"}

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing spaces only; tabs and other characters stay."""
    return F.trim(_col(c))


def map_codes(c: Column | str, mapping: Mapping[str, str], default: str | None = NOT_AVAILABLE,
              normalize: bool = True) -> Column:
    """Decode a code column through ``mapping``.

    With ``normalize`` the raw value is trimmed and upper-cased before lookup.
    Unknown values and NULL give ``default``.
    """
    key = F.upper(trim_spaces(c)) if normalize else _col(c)
    expr = None
    for code, label in mapping.items():
        cond = key == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def marital_status(c: Column | str) -> Column:
    return map_codes(c, MARITAL_STATUS_CODES)


def crm_gender(c: Column | str) -> Column:
    """CRM gender: only the one-letter codes are decoded, so 'Female' becomes 'n/a'."""
    return map_codes(c, CRM_GENDER_CODES)


def erp_gender(c: Column | str) -> Column:
    """ERP gender: one-letter codes and the spelled-out words are decoded."""
    return map_codes(c, ERP_GENDER_CODES)


def product_line(c: Column | str) -> Column:
    return map_codes(c, PRODUCT_LINE_CODES)


def country(c: Column | str) -> Column:
    """Case-sensitive country standardization; other text passes through trimmed."""
    t = trim_spaces(c)
    expr = F.when(t.isNull() | (t == F.lit("")), F.lit(NOT_AVAILABLE))
    for code, label in COUNTRY_CODES.items():
        expr = expr.when(t == F.lit(code), F.lit(label))
    return expr.otherwise(t)


def category_id(key: Column | str) -> Column:
    """Characters 1 to 5 of the product key with '-' turned into '_'."""
    return F.replace(F.substring(_col(key), 1, 5), F.lit("-"), F.lit("_"))


def product_number(key: Column | str) -> Column:
    """Product key from character 7 on; '' when the key is shorter."""
    return F.substr(_col(key), F.lit(7))


def default_zero(c: Column | str) -> Column:
    return F.coalesce(_col(c), F.lit(0))


def int_to_date(c: Column | str) -> Column:
    """A yyyymmdd integer as a date.

    0, NULL, anything not exactly eight digits and impossible calendar days
    give NULL.
    """
    s = _col(c).cast("string")
    return F.when(F.length(s) == 8, F.try_to_date(s, "yyyyMMdd"))


def repair_sales(sales: Column | str, quantity: Column | str, price: Column | str) -> Column:
    """Recompute the sales amount when it is missing, not positive or inconsistent.

    The recomputed value is quantity times the absolute price, NULL when
    either is NULL.  A positive amount with a NULL price is kept.
    """
    s, q, p = _col(sales), _col(quantity), _col(price)
    expected = q * F.abs(p)
    bad = s.isNull() | (s <= 0) | (s != expected)
    return F.when(bad, expected).otherwise(s)


def strip_prefix(c: Column | str, prefix: str) -> Column:
    """Remove one leading ``prefix`` (case-sensitive, no trimming)."""
    col = _col(c)
    return F.when(col.startswith(prefix), F.substr(col, F.lit(len(prefix) + 1))).otherwise(col)


def null_if_after(c: Column | str, as_of: Column) -> Column:
    """NULL for dates later than ``as_of``; no lower bound."""
    col = _col(c)
    return F.when(col <= as_of, col)


def strip_chars(c: Column | str, chars: str) -> Column:
    return F.replace(_col(c), F.lit(chars), F.lit(""))


def prefer(primary: Column | str, fallback: Column | str) -> Column:
    """``primary`` unless it is 'n/a' or NULL, then ``fallback``, then 'n/a'."""
    p, f = _col(primary), _col(fallback)
    return F.when(p != F.lit(NOT_AVAILABLE), p).otherwise(F.coalesce(f, F.lit(NOT_AVAILABLE)))


def utc_date(ts: Column | str) -> Column:
    """Calendar date in UTC of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight(d: Column | str) -> Column:
    """Timestamp at midnight UTC of a date, independent of the session time zone."""
    return F.timestamp_micros(F.unix_date(_col(d)).cast("long") * F.lit(MICROS_PER_DAY))


def timestamp_ntz(value: str) -> Column:
    """A literal wall-clock timestamp without time zone, e.g. '2027-01-01 00:00:00'."""
    return F.lit(value).cast("timestamp_ntz")


def date_literal(value: str) -> Column:
    return F.lit(value).cast("date")
