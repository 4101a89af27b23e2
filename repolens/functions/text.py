"""Text helpers: author name normalisation and UTF-8 repair."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _strip_nfc_batch(names: pd.Series) -> pd.Series:
    def one(s):
        if s is None:
            return None
        s = s.strip()
        if not s.isascii():
            s = unicodedata.normalize("NFC", s)
        return s or None

    return names.map(one, na_action="ignore")


# Marked nondeterministic only so that the optimizer never copies the call
# into a pushed-down filter, which would run the Python step twice.
_strip_nfc = F.pandas_udf(_strip_nfc_batch, T.StringType()).asNondeterministic()


def normalized_author(name) -> Column:
    """Author name with surrounding white space removed and Unicode NFC
    applied, case kept; null when the result is empty.

    Spark SQL has no Unicode normaliser, so non-ASCII names go through an
    Arrow-batched helper; plain ASCII names, the vast majority, are trimmed
    in the JVM and never leave it.
    """
    c = F.col(name) if isinstance(name, str) else name
    ascii_trimmed = F.regexp_replace(c, r"^[\t\n\x0B\f\r\x1C-\x1F ]+|[\t\n\x0B\f\r\x1C-\x1F ]+$", "")
    is_ascii = ~c.rlike(r"[^\x00-\x7F]")
    # Python sees null for ASCII names, so only non-ASCII text crosses over.
    non_ascii = _strip_nfc(F.when(~is_ascii, c))
    return F.when(is_ascii, F.nullif(ascii_trimmed, F.lit(""))).otherwise(non_ascii)


def valid_utf8_text(value) -> Column:
    """Bytes read as UTF-8, each maximal ill-formed subsequence replaced by
    one U+FFFD (Unicode's recommended practice)."""
    c = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(c.cast("string"))
