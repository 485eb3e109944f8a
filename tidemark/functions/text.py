"""Text, number and code helpers shared by the sheet jobs.

All Column helpers are built-in Spark expressions, so they stay inside
whole-stage codegen.  The one exception is header cleaning, which needs
Unicode normalisation; it runs on distinct header cells only.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# A decimal number with an optional sign, point and exponent, once trimmed.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

_SEPARATORS = re.compile(r"[ /:,?().\-]")
_APOSTROPHES = re.compile(r"['’]")
_UNDERSCORE_RUNS = re.compile(r"_+")


def clean_name(raw: str | None) -> str | None:
    """Normalise one header cell to a column name.

    Accents and apostrophes are removed, the text is lower-cased, spaces and
    ``/ : , ? ( ) . -`` become ``_`` and runs of ``_`` collapse to one.  A
    leading or trailing ``_`` is kept: ``Cost (USD)`` gives ``cost_usd_``.
    """
    if raw is None:
        return None
    text = unicodedata.normalize("NFD", str(raw))
    text = "".join(ch for ch in text if not unicodedata.combining(ch))
    text = _APOSTROPHES.sub("", text).lower()
    text = _SEPARATORS.sub("_", text)
    return _UNDERSCORE_RUNS.sub("_", text)


@pandas_udf(StringType())
def _clean_name_batch(raw: pd.Series) -> pd.Series:
    return raw.map(clean_name, na_action="ignore")


def clean_name_column(c: Column | str) -> Column:
    """Column form of :func:`clean_name`; apply it to distinct header cells only."""
    return _clean_name_batch(F.col(c) if isinstance(c, str) else c)


def ustrip(c: Column | str) -> Column:
    """Strip Unicode white space (tabs, no-break spaces included) from both ends."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def is_number(c: Column | str) -> Column:
    """True when the trimmed text is a decimal number; false for null."""
    return F.coalesce(ustrip(c).rlike(NUMBER_PATTERN), F.lit(False))


def to_measure(c: Column | str) -> Column:
    """Trimmed cell text as a double; blanks, markers and other text give null.

    Nearly all cells are plain numbers, so only the others are trimmed.
    """
    c = F.col(c) if isinstance(c, str) else c
    t = ustrip(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.cast("double")).when(t.rlike(NUMBER_PATTERN), t.cast("double"))


def pad_id(c: Column | str) -> Column:
    """Numeric id text -> integer part zero-padded to at least five digits.

    ``42`` gives ``00042`` and ``123456`` stays ``123456``; non-numbers give null.
    """
    t = ustrip(c)
    whole = F.when(t.rlike(NUMBER_PATTERN), t.cast("double").cast("long"))
    return F.when(whole.isNotNull(), F.format_string("%05d", whole))


def decode_code(c: Column | str, labels: Mapping[str, str], unknown: str) -> Column:
    """Exact, case-sensitive code -> label lookup; null or unmapped codes give ``unknown``."""
    c = F.col(c) if isinstance(c, str) else c
    pairs = []
    for code, label in labels.items():
        pairs += [F.lit(code), F.lit(label)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), c), F.lit(unknown))
