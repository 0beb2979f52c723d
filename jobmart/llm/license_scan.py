"""Finding licence statements in texts with ordered signature rules.

Most texts hold none of the words that a licence statement needs, and one
expression settles them. In the others, each word that begins some rule is
tried with the rules that begin so and whose keyword follows. Where detections
overlap, one lying inside another is dropped if the outer one has a stronger
priority, or the same priority and more words.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobmart.llm.expressions import let
from jobmart.llm.license_rules import BASE_PHRASES, LONGEST, Rule, license_rules

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Every rule and base phrase needs one of these.
NEEDED = rf"(?i)licen[cs]e|spdx|permission|redistribut|domain|reserved|apache|commons|cc{GAPS}by|under{GAPS}"
# Certainty of a statement by the priority of its rule.
CERTAINTY = {1: 1.0, 2: 0.8, 3: 0.5}


def _places(spaced: Column, phrase: str, n_words: Column) -> Column:
    """How often a phrase occurs in a spaced text, and its first and last word number."""
    gaps = F.split(spaced, f"(?<= ){phrase}(?= )", -1)
    spaces = lambda text: F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))
    return let(gaps, lambda g: F.when(F.size(g) > 1, F.struct(
        (F.size(g) - 1).cast("bigint").alias("n"),
        (spaces(F.element_at(g, 1)) - 1).cast("bigint").alias("first"),
        (n_words - spaces(F.element_at(g, -1)) + 1 - len(phrase.split(" "))).cast("bigint").alias("last"),
    )))


def _detections(words: Column, rules: Sequence[Rule]) -> Column:
    """Per position where a rule may begin, the rules that match there, as arrays of structs."""
    starts: dict[str, list[dict]] = {}
    for rule in rules:
        first = rule.first
        for word in {first.replace("[cs]", c) for c in "cs"}:
            starts.setdefault(word, []).append(
                {"label": rule.label, "priority": rule.priority, "keyword": rule.keyword, "pattern": f"^(?:{rule.pattern})(?= |$)"})
    table = F.from_json(F.lit(json.dumps(starts)),
                        "map<string,array<struct<label:string,priority:int,keyword:string,pattern:string>>>")
    positions = F.filter(F.transform(words, lambda w, i: F.when(w.isin(*starts), i)), lambda i: i.isNotNull())

    def at(i: Column) -> Column:
        text = F.array_join(F.slice(words, i + 1, F.lit(LONGEST)), " ")
        return let(text, lambda t: F.transform(
            F.filter(F.element_at(table, F.element_at(words, i + 1)),
                     lambda r: F.contains(t, r["keyword"]) & F.regexp_like(t, r["pattern"])),
            lambda r: F.struct(i.alias("start"), (i + F.size(F.split(F.regexp_substr(t, r["pattern"]), " "))).alias("end"),
                               r["priority"].alias("priority"), r["label"].alias("label"))))

    return F.transform(positions, at)


def _outermost(groups: Column) -> Column:
    """The detections that no stronger one contains; a container begins at most LONGEST words earlier."""
    def size(d: Column) -> Column:
        return d["end"] - d["start"]

    def stronger(e: Column, d: Column) -> Column:
        return ((e["start"] <= d["start"]) & (e["end"] >= d["end"])
                & ((e["priority"] < d["priority"]) | ((e["priority"] == d["priority"]) & (size(e) > size(d)))))

    def kept(group: Column, j: Column) -> Column:
        near = F.flatten(F.slice(groups, F.greatest(j + 2 - LONGEST, F.lit(1)), F.lit(LONGEST)))
        return let(near, lambda others: F.filter(group, lambda d: ~F.exists(others, lambda e: stronger(e, d))))

    return F.flatten(F.transform(groups, kept))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  phrases: Mapping[str, str] = BASE_PHRASES, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Per document: words, places of the base phrases, their labels, all labels, and the ``detections``.

    Words are runs of digits, letters and non-ASCII characters; case counts
    only outside A-Z. ``score`` is the certainty of the surest statement: 1 for
    a base phrase, a licence's own text or identifier, 0 without any. A null text counts as an
    empty one; repeated rows are scanned each. Other columns are left out.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    n_words = F.regexp_count(text, F.lit(WORD)).cast("bigint")
    spaced = F.translate(F.regexp_replace(F.concat(F.lit(" "), text, F.lit(" ")), GAPS, " "),
                         ascii_uppercase, ascii_lowercase)

    def scanned(s: Column) -> Column:
        return let(F.split(F.trim(s), " "), lambda words: F.struct(
            F.array(*[_places(s, phrase, F.size(words)) for phrase in phrases]).alias("places"),
            let(_detections(words, rules or license_rules()), _outermost).alias("detections")))

    found = docs.select(id_col, n_words.alias("n_words"),
                        F.when(F.regexp_like(text, F.lit(NEEDED)), let(spaced, scanned)).alias("found"))
    places = F.filter("found.places", lambda p: p.isNotNull())
    labels = F.array(*[F.when(F.col("found.places")[k].isNotNull(), F.lit(label))
                       for k, label in enumerate(phrases.values())])
    base = F.array_sort(F.array_distinct(F.coalesce(F.array_compact(labels), F.array().cast("array<string>"))))
    detections = F.coalesce("found.detections", F.array().cast("array<struct<start:int,end:int,priority:int,label:string>>"))
    total = F.coalesce(F.aggregate(places, F.lit(0).cast("bigint"), lambda n, p: n + p["n"]), F.lit(0))
    surest = F.array_min(F.transform(detections, lambda d: d["priority"]))
    certainty = F.coalesce(*[F.when(surest == priority, value) for priority, value in CERTAINTY.items()], F.lit(0.0))
    return found.select(
        id_col, "n_words", total.cast("bigint").alias("n_base"),
        F.array_min(F.transform(places, lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform(places, lambda p: p["last"])).alias("last_word"),
        F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.transform(detections, lambda d: d["label"]))), ",").alias("labels"),
        F.when(total > 0, 1.0).otherwise(certainty).alias("score"),
        detections.alias("detections"))
