"""Column rules: missing tokens, names, countries, keys and cast grammars."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from jobmart.functions.grammar import is_valid_boolean_text, is_valid_double_text, is_valid_timestamp_text
from jobmart.functions.keys import SURROGATE_NULL, surrogate_key
from jobmart.functions.text import bucket_placeholders, country_from_location, null_if_missing

# Locations, two scraper countries each, and the corrected country of each.
LOCATIONS = [
    ("Anywhere", "Sudan", "Germany", "Remote"),
    ("Austin, TX", "Sudan", "United States", "United States"),
    ("boston,ma", None, None, "United States"),
    ("Perth, WA", "Australia", "Australia", "United States"),
    ("Berlin, Germany", "Austria", "Sudan", "Germany"),
    ("Paris, FRANCE", None, "Belgium", "France"),
    ("Port of Spain", "Trinidad and Tobago", None, "Spain"),
    ("Indiana", "United States", "United States", "India"),
    ("Leeds, United Kingdom", "Ireland", None, "United Kingdom"),
    ("London, UK", "Sudan", None, "United Kingdom"),
    ("Toronto, ON, Canada", "United States", None, "Canada"),
    ("Sydney NSW, Australia", None, None, "Australia"),
    ("Utrecht, Netherlands", "Belgium", None, "Netherlands"),
    ("Kraków, Poland", None, None, "Poland"),
    ("São Paulo, Brazil", "Sudan", None, "Brazil"),
    ("Singapore", "Malaysia", None, "Singapore"),
    ("Khartoum, Sudan", "Sudan", "Sudan", "Sudan"),
    ("United States", "Sudan", "United States", None),
    ("Lisbon", None, "Portugal", "Portugal"),
    ("Basel", "Switzerland", "France", "France"),
    ("anywhere", "Chile", None, "Chile"),
    ("France or Germany", "France", "France", "Germany"),
    ("Dallas, TX (+2 others)", "Sudan", "Sudan", None),
    ("Austin, TX\n", "Chile", None, "Chile"),
]


def test_country_rules(spark):
    rows = []
    for loc, a, b, _ in LOCATIONS:
        rows += [(loc, a), (loc, b)]
    df = spark.createDataFrame(rows, "job_location string, job_country string")
    per_location = df.groupBy("job_location").agg(F.min("job_country").alias("src"))
    got = dict(per_location.select("job_location", country_from_location("job_location", "src")).collect())
    for loc, _, _, want in LOCATIONS:
        assert got[loc] == want, loc


def test_missing_tokens_and_placeholders(spark):
    names = ["NA", "null", "", "Nancy", " Acme ", "ACME", "Confidential Jobs", "UNKNOWN", "   ", None]
    df = spark.createDataFrame([(n,) for n in names], "company_name string")
    out = df.select(null_if_missing("company_name").alias("c")).select(
        "c", bucket_placeholders("c").alias("clean")).collect()
    assert [r["c"] for r in out] == [None, None, None, "Nancy", " Acme ", "ACME", "Confidential Jobs", "UNKNOWN", "   ", None]
    assert [r["clean"] for r in out] == ["confidential", "confidential", "confidential", "nancy", "acme", "acme",
                                         "confidential", "confidential", "", "confidential"]


def test_surrogate_key_recipe(spark):
    df = spark.createDataFrame([("a", None, True, 7)], "s string, n string, b boolean, i bigint")
    got = df.select(surrogate_key("s", "n", "b", "i"), surrogate_key("i")).first()
    text = "-".join(["a", SURROGATE_NULL, "true", "7"])
    assert got[0] == hashlib.md5(text.encode()).hexdigest()
    assert got[1] == hashlib.md5(b"7").hexdigest()


@pytest.mark.parametrize("text,ok", [
    ("True", True), (" no ", True), ("Y", True), ("1", True), ("maybe", False), ("tr", False),
])
def test_boolean_grammar(spark, text, ok):
    assert spark.range(1).select(is_valid_boolean_text(F.lit(text))).first()[0] is ok


@pytest.mark.parametrize("text,ok", [
    ("2023-06-16 13:44:15", True), ("2023-06-16", True), ("2023-06-16T13:44", True),
    ("2023-06-16 13:44:15.123", True), ("2023-02-30", False), ("2023-06-16 24:00:00", False),
    ("06/16/2023", False), ("2023", False), ("False", False),
])
def test_timestamp_grammar(spark, text, ok):
    assert spark.range(1).select(is_valid_timestamp_text(F.lit(text))).first()[0] is ok


@pytest.mark.parametrize("text,ok", [
    ("98500.0", True), ("-1e5", True), (".5", True), ("1,000", False), ("1d", False), ("NaN", False),
])
def test_double_grammar(spark, text, ok):
    assert spark.range(1).select(is_valid_double_text(F.lit(text))).first()[0] is ok
