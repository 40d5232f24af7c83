"""Text cleaning expressions. All run JVM-side except Unicode NFC normalisation,
which Spark has no built-in for and which runs as an Arrow-batched pandas UDF."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, functions as F, types as T

# Leading or trailing Unicode white space (space, tab, CR, LF and other separators).
_EDGE_WS = r"(?U)^\s+|\s+$"
_INNER_WS = r"(?U)\s+"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def blank_to_null(c: Column | str) -> Column:
    """Trimmed text, or null when nothing is left."""
    return F.nullif(strip_ws(c), F.lit(""))


def clean_lower(c: Column | str) -> Column:
    """Trimmed, lower-cased text; null when empty."""
    return F.nullif(F.lower(strip_ws(c)), F.lit(""))


def clean_upper(c: Column | str) -> Column:
    """Trimmed, upper-cased text; null when empty."""
    return F.nullif(F.upper(strip_ws(c)), F.lit(""))


def collapse_ws(c: Column | str) -> Column:
    """Trim, then turn every inner run of white space into one space."""
    return F.regexp_replace(strip_ws(c), _INNER_WS, " ")


@F.pandas_udf(T.StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC normal form."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def clean_city(c: Column | str) -> Column:
    """City: trimmed, inner blanks collapsed, lower case, NFC; accents kept."""
    return F.nullif(nfc(F.lower(collapse_ws(c))), F.lit(""))


def clean_state(c: Column | str) -> Column:
    """State: trimmed upper case, null unless exactly two letters A-Z."""
    s = F.upper(strip_ws(c))
    return F.when(s.rlike("^[A-Z]{2}$"), s)


def clean_zip5(c: Column | str) -> Column:
    """Zip prefix: trimmed digits left-padded with zeros to five; null unless 1-5 digits."""
    s = strip_ws(c)
    return F.when(s.rlike("^[0-9]{1,5}$"), F.lpad(s, 5, "0"))


def clean_message(c: Column | str) -> Column:
    """Free text: trimmed, CR LF and CR turned into LF, null when empty; inner text kept."""
    s = F.regexp_replace(_col(c), "\r\n?", "\n")
    return F.nullif(strip_ws(s), F.lit(""))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
