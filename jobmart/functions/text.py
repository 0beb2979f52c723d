"""Text cleaning rules as Spark Columns (all JVM-side, codegen friendly)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cells that spreadsheet and CSV tools write for "no value"; a cell equal to one
# of these (exact, case-sensitive), or empty, is treated as NULL.
MISSING_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c: Column | str, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """NULL when the text is empty or one of the missing-value tokens; else unchanged."""
    c = _col(c)
    return F.when(~c.isin(list(tokens)), c)


def normalize_name(c: Column | str) -> Column:
    """Fold case and strip outer U+0020 spaces so spellings of one name compare equal."""
    return F.lower(F.trim(_col(c)))


# Words that mark a company name as a placeholder rather than an employer.
PLACEHOLDER_WORDS: tuple[str, ...] = ("confidential", "unknown")
PLACEHOLDER_LABEL = "confidential"


def is_placeholder_name(name: Column | str, patterns: Sequence[str] = PLACEHOLDER_WORDS) -> Column:
    """NULL, empty, or a name whose normalised form contains any of ``patterns``."""
    name = _col(name)
    lowered = F.lower(normalize_name(name))
    cond = name.isNull() | (name == F.lit(""))
    for pattern in patterns:
        cond = cond | lowered.contains(pattern.lower())
    return cond


def bucket_placeholders(
    name: Column | str,
    patterns: Sequence[str] = PLACEHOLDER_WORDS,
    label: str = PLACEHOLDER_LABEL,
) -> Column:
    """Canonical company name: placeholders share one bucket, others are normalised.

    NULL, empty, or a name whose normalised form contains any of ``patterns``
    (case-insensitive) maps to ``label``; every other name maps to
    ``normalize_name(name)``.
    """
    return F.when(is_placeholder_name(name, patterns), F.lit(label)).otherwise(normalize_name(name))


@dataclass(frozen=True)
class Rule:
    """One classification rule: ``kind`` is ``exact``, ``regex``, ``contains`` or ``endswith``.

    ``exact`` compares case-sensitively; the other kinds ignore case.
    """

    kind: str
    pattern: str
    value: str

    def matches(self, c: Column) -> Column:
        if self.kind == "exact":
            return c == F.lit(self.pattern)
        if self.kind == "regex":
            return c.rlike("(?i)" + self.pattern)
        if self.kind == "contains":
            return F.lower(c).contains(self.pattern.lower())
        if self.kind == "endswith":
            return F.lower(c).endswith(self.pattern.lower())
        raise ValueError(f"unknown rule kind {self.kind!r}")


def classify_by_rules(c: Column | str, rules: Sequence[Rule], default: Column) -> Column:
    """Value of the first matching rule, else ``default`` (one CASE WHEN chain)."""
    c = _col(c)
    out = None
    for rule in rules:
        cond = rule.matches(c)
        out = F.when(cond, F.lit(rule.value)) if out is None else out.when(cond, F.lit(rule.value))
    return default if out is None else out.otherwise(default)


def null_uncorroborated(c: Column | str, value: str, evidence: Column | str) -> Column:
    """NULL where ``c`` equals ``value`` but ``evidence`` does not mention it (case ignored)."""
    c = _col(c)
    evidence = _col(evidence)
    unsupported = (c == F.lit(value)) & ~F.lower(evidence).contains(value.lower())
    return F.when(unsupported, F.lit(None).cast("string")).otherwise(c)


# Two-letter codes of the 50 US states and DC, alphabetical by state name.
US_STATE_CODES: tuple[str, ...] = (
    "AL", "AK", "AZ", "AR", "CA", "CO", "CT", "DE", "FL", "GA",
    "HI", "ID", "IL", "IN", "IA", "KS", "KY", "LA", "ME", "MD",
    "MA", "MI", "MN", "MS", "MO", "MT", "NE", "NV", "NH", "NJ",
    "NM", "NY", "NC", "ND", "OH", "OK", "OR", "PA", "RI", "SC",
    "SD", "TN", "TX", "UT", "VT", "VA", "WA", "WV", "WI", "WY",
    "DC",
)

# Ordered country rules for free-text locations; the first match wins.
# `\z` anchors at the true end of text (Java's `$` would also match before a
# final newline).
COUNTRY_RULES: tuple[Rule, ...] = (
    Rule("exact", "Anywhere", "Remote"),
    Rule("regex", r",\s*(" + "|".join(US_STATE_CODES) + r")\z", "United States"),
    Rule("contains", "germany", "Germany"),
    Rule("contains", "france", "France"),
    Rule("contains", "spain", "Spain"),
    Rule("contains", "india", "India"),
    Rule("contains", "united kingdom", "United Kingdom"),
    Rule("endswith", ", uk", "United Kingdom"),
    Rule("contains", "canada", "Canada"),
    Rule("contains", "australia", "Australia"),
    Rule("contains", "netherlands", "Netherlands"),
    Rule("contains", "poland", "Poland"),
    Rule("contains", "brazil", "Brazil"),
    Rule("contains", "singapore", "Singapore"),
)


def country_from_location(location: Column | str, source_country: Column | str) -> Column:
    """Corrected country of a location.

    The ordered text rules decide first; where none matches, the scraper's
    country is kept, except that ``Sudan`` (a frequent scraper error for US
    cities) becomes NULL unless the location itself mentions Sudan.
    """
    location = _col(location)
    fallback = null_uncorroborated(source_country, "Sudan", location)
    return classify_by_rules(location, COUNTRY_RULES, fallback)
