"""Column functions: comparison predicates, text normalisers and week dates."""

from tidemark.functions.compare import (
    differs_loose,
    differs_null_safe,
    differs_or_null,
    equal_or_null,
)
from tidemark.functions.normalize import (
    canonical_decimal,
    file_name,
    nfkc,
    normalize_text,
    pad_fraction,
    pad_sort_tokens,
    strip_six_zeros,
    strip_token_zeros,
    strip_zero_fraction,
    to_ascii,
    trim_fraction_zeros,
)
from tidemark.functions.weeks import (
    compact_time,
    last_week_bounds,
    last_week_end,
    last_week_range,
    last_week_start,
    midnight_text,
    partition_name,
    week_start,
    week_window,
)

__all__ = [
    "canonical_decimal",
    "compact_time",
    "differs_loose",
    "differs_null_safe",
    "differs_or_null",
    "equal_or_null",
    "file_name",
    "last_week_bounds",
    "last_week_end",
    "last_week_range",
    "last_week_start",
    "midnight_text",
    "nfkc",
    "normalize_text",
    "pad_fraction",
    "pad_sort_tokens",
    "partition_name",
    "strip_six_zeros",
    "strip_token_zeros",
    "strip_zero_fraction",
    "to_ascii",
    "trim_fraction_zeros",
    "week_start",
    "week_window",
]
