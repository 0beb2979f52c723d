"""Text grammars for the typing casts, used to find cells that would fail them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space is spelled out (space, tab, LF, VT, FF, CR) so every regex engine reads it alike.
_SPACE = r"[ \t\n\x0B\f\r]*"
_BOOLEAN = r"(?i)^" + _SPACE + r"(true|false|t|f|yes|no|y|n|1|0)" + _SPACE + r"\z"
# Date, then optionally a space or T and HH:MM, HH:MM:SS or HH:MM:SS.fraction.
_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?)?\z"
_DOUBLE = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_boolean_text(c: Column | str) -> Column:
    """true/false/t/f/yes/no/y/n/1/0 in any case, outer white space allowed."""
    return _col(c).rlike(_BOOLEAN)


def is_valid_timestamp_text(c: Column | str) -> Column:
    """A real calendar date YYYY-MM-DD with an optional time part."""
    c = _col(c)
    return c.rlike(_TIMESTAMP) & F.substring(c, 1, 10).try_cast("date").isNotNull()


def is_valid_double_text(c: Column | str) -> Column:
    """Decimal text with optional sign, point and exponent."""
    return _col(c).rlike(_DOUBLE)
