"""Text normalisers that make formatting differences disappear.

Each function maps a Column of strings to a Column of strings and returns NULL
for NULL.  All but ``normalize_text`` are native Catalyst expressions
(``regexp_replace``, ``split``, ``array_sort`` ...).  Patterns are Java
regular expressions; ``\\z`` anchors at the true end of the text.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

ColumnOrName = Column | str

# A plain decimal: optional sign, digits, optionally '.' and digits.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Fraction digits kept by pad_fraction (nanoseconds).
NANO_DIGITS = 9
# The fraction that marks a whole number in six-decimal text.
SIX_ZEROS = ".000000"
# Characters trimmed from both ends of text: U+0000 to U+0020.
CONTROL_AND_SPACE = "".join(chr(i) for i in range(0x21))
# The fixed-point type numbers are made canonical in.
CANONICAL_DECIMAL_TYPE = "decimal(20,6)"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_fraction(c: ColumnOrName, digits: int = NANO_DIGITS) -> Column:
    """Give a time text exactly ``digits`` fraction digits.

    The result is the text before the first '.', a '.', then the text between
    the first and second '.' cut or right-padded with '0'.  A missing or empty
    fraction becomes all zeros.  Nothing goes through a time type, so digits
    beyond microseconds are kept.  Only ``substring_index`` is used, which
    cuts the text in place without building arrays.
    """
    c = _col(c)
    head = F.substring_index(c, ".", 1)
    fraction = F.when(F.instr(c, ".") > 0, F.substring_index(F.substring_index(c, ".", 2), ".", -1)).otherwise(F.lit(""))
    return F.concat(head, F.lit("."), F.rpad(fraction, digits, "0"))


def trim_fraction_zeros(c: ColumnOrName) -> Column:
    """Drop trailing zeros of every fraction that ends before '@' or at the end.

    A fraction of only zeros loses its dot: '120800.000' gives '120800',
    '1.000@2.50' gives '1@2.5'; '1.10|2.50' gives '1.10|2.5'.
    """
    c = _col(c)
    no_zero_fraction = F.regexp_replace(c, r"[.]0+(?=@|\z)", "")
    return F.regexp_replace(no_zero_fraction, r"([.][0-9]*[1-9])0+(?=@|\z)", "$1")


def strip_zero_fraction(c: ColumnOrName) -> Column:
    """Remove a final '.' followed only by zeros: '10.00' gives '10'."""
    return F.regexp_replace(_col(c), r"[.]0+\z", "")


def strip_six_zeros(c: ColumnOrName) -> Column:
    """Remove exactly a final '.000000': '10.000000' gives '10', '10.00' stays."""
    c = _col(c)
    return F.when(c.endswith(SIX_ZEROS), F.substring(c, F.lit(1), F.length(c) - len(SIX_ZEROS))).otherwise(c)


def canonical_decimal(c: ColumnOrName) -> Column:
    """Round decimal text half-up to six places and drop an all-zero fraction.

    Text that is not a plain decimal, or does not fit decimal(20,6), is kept
    as it is, so two different bad values never compare equal.
    """
    c = _col(c)
    number = F.when(c.rlike(DECIMAL_TEXT), c.try_cast(CANONICAL_DECIMAL_TYPE))
    return F.coalesce(strip_six_zeros(number.cast("string")), c)


def strip_token_zeros(c: ColumnOrName) -> Column:
    """Remove trailing '|' and a '.000000' ending any '|'-separated token."""
    no_trailing_pipes = F.regexp_replace(_col(c), r"[|]+\z", "")
    return F.regexp_replace(no_trailing_pipes, r"[.]0{6}(?=[|]|\z)", "")


def pad_sort_tokens(c: ColumnOrName) -> Column:
    """Pad integer tokens with '.000000', sort the tokens as text and rejoin.

    Splits on a literal '|'; empty tokens and duplicates are kept; the sort is
    by code point, so '10.000000' precedes '9.000000'.
    """
    tokens = F.split(_col(c), r"\|", -1)
    padded = F.transform(
        tokens,
        lambda t: F.when(t.rlike(r"^-?[0-9]+\z"), F.concat(t, F.lit(".000000"))).otherwise(t),
    )
    return F.array_join(F.array_sort(padded), "|")


def to_ascii(c: ColumnOrName) -> Column:
    """Delete every character outside U+0000-U+007F, without transliterating."""
    return F.regexp_replace(_col(c), r"[^\x00-\x7F]", "")


def file_name(c: ColumnOrName) -> Column:
    """Last '/'-segment of a URI after cutting it at the first '?'.

    A bare name gives itself and a text ending with '/' gives ''.
    """
    return F.substring_index(F.substring_index(_col(c), "?", 1), "/", -1)


def _nfkc_values(texts: list) -> list:
    import unicodedata

    return [None if t is None else unicodedata.normalize("NFKC", t) for t in texts]


if hasattr(F, "arrow_udf"):

    @F.arrow_udf(StringType())
    def _nfkc(values: pa.Array) -> pa.Array:
        return pa.array(_nfkc_values(values.to_pylist()), pa.string())

else:

    @F.pandas_udf(StringType())
    def _nfkc(values: pd.Series) -> pd.Series:
        return pd.Series(_nfkc_values(values.tolist()), index=values.index, dtype=object)


def nfkc(c: ColumnOrName) -> Column:
    """Unicode NFKC; pure-ASCII text, which NFKC never changes, skips Python.

    Spark has no native NFKC, so non-ASCII values go through an Arrow UDF
    (Arrow batches in and out, no pandas conversion; a pandas UDF on Spark
    versions without Arrow UDFs); ASCII values reach it as NULL and cost
    nothing.
    """
    c = _col(c)
    is_ascii = F.length(c) == F.octet_length(c)
    return F.when(is_ascii, c).otherwise(_nfkc(F.when(~is_ascii, c)))


def normalize_text(c: ColumnOrName) -> Column:
    """Trim U+0000-U+0020 from both ends, collapse ASCII white space, then NFKC.

    Only space, tab, LF, VT, FF and CR runs are collapsed before NFKC, so a
    no-break space becomes a plain space that stays; the rule is therefore not
    idempotent.
    """
    trimmed = F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))
    collapsed = F.regexp_replace(trimmed, r"[ \t\n\x0B\f\r]+", " ")
    return nfkc(collapsed)
