"""Text rules of the raw sales extract: missing-value tokens, header names and numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Texts that mean "missing" in the extract, exactly as written (case and spaces
# matter). These are the default missing-value markers of pandas' CSV reader.
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# A decimal number: optional sign, digits with an optional point and fraction
# (or a point and a fraction), optional exponent.
DECIMAL_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
# A whole number: optional sign and digits.
WHOLE_NUMBER = r"[+-]?[0-9]+"


def is_missing_token(c: Column) -> Column:
    """True when a text value is one of the missing-value tokens."""
    return c.isin(*MISSING_TOKENS)


def null_missing_tokens(c: Column) -> Column:
    """The value, or null when it is a missing-value token."""
    return F.when(is_missing_token(c), F.lit(None)).otherwise(c)


def normalize_name(name: str) -> str:
    """Header to column name: strip, lower-case, each space and hyphen to '_'."""
    return name.strip().lower().replace(" ", "_").replace("-", "_")


def parse_decimal(c: Column) -> Column:
    """The double a text holds when it is a decimal number, ignoring surrounding
    white space; null for any other text (``abc``, ``12d``, ``1,234.50``, ``0x1F``)."""
    core = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(core.rlike("^" + DECIMAL_NUMBER + r"\z"), core.try_cast("double"))
