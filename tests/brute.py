"""Plain-Python statements of the normalisers, used as test oracles."""

from __future__ import annotations

import re
import unicodedata
from decimal import ROUND_HALF_UP, Decimal


def pad_fraction(s):
    if s is None:
        return None
    parts = s.split(".")
    fraction = parts[1] if len(parts) > 1 else ""
    return parts[0] + "." + (fraction + "0" * 9)[:9]


def trim_fraction_zeros(s):
    if s is None:
        return None
    s = re.sub(r"\.0+(?=@|\Z)", "", s)
    return re.sub(r"(\.\d*[1-9])0+(?=@|\Z)", r"\1", s)


def strip_zero_fraction(s):
    return None if s is None else re.sub(r"\.0+\Z", "", s)


def strip_six_zeros(s):
    return None if s is None else re.sub(r"\.0{6}\Z", "", s)


def canonical_decimal(s):
    if s is None:
        return None
    if not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", s):
        return s
    d = Decimal(s).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP)
    if d == 0:
        d = abs(d)
    text = format(d, "f")
    if len(text.lstrip("-").split(".")[0]) > 14:
        return s
    return re.sub(r"\.0{6}\Z", "", text)


def strip_token_zeros(s):
    if s is None:
        return None
    s = re.sub(r"\|+\Z", "", s)
    return re.sub(r"\.0{6}(?=\||\Z)", "", s)


def pad_sort_tokens(s):
    if s is None:
        return None
    tokens = [t + ".000000" if re.fullmatch(r"-?[0-9]+", t) else t for t in s.split("|")]
    return "|".join(sorted(tokens))


def normalize_text(s):
    if s is None:
        return None
    s = re.sub(r"\A[\x00-\x20]+|[\x00-\x20]+\Z", "", s)
    s = re.sub(r"[ \t\n\x0b\f\r]+", " ", s)
    return unicodedata.normalize("NFKC", s)


def to_ascii(s):
    return None if s is None else re.sub(r"[^\x00-\x7f]", "", s)


def file_name(s):
    return None if s is None else s.split("?")[0].split("/")[-1]
