"""Column-level building blocks: each function takes and returns Columns."""

from jobmart.functions.grammar import is_valid_boolean_text, is_valid_double_text, is_valid_timestamp_text
from jobmart.functions.keys import SURROGATE_NULL, surrogate_key
from jobmart.functions.literals import repair_literal
from jobmart.functions.text import (
    MISSING_TOKENS,
    bucket_placeholders,
    classify_by_rules,
    country_from_location,
    null_if_missing,
    null_uncorroborated,
    normalize_name,
)

__all__ = [
    "MISSING_TOKENS",
    "SURROGATE_NULL",
    "bucket_placeholders",
    "classify_by_rules",
    "country_from_location",
    "is_valid_boolean_text",
    "is_valid_double_text",
    "is_valid_timestamp_text",
    "null_if_missing",
    "null_uncorroborated",
    "normalize_name",
    "repair_literal",
    "surrogate_key",
]
