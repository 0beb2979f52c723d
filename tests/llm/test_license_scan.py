import re
from itertools import product

from jobmart.llm.license_rules import Rule, license_rules
from jobmart.llm.license_scan import scan_licenses


def scanned(spark, texts, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return sorted(scan_licenses(docs, **options).collect())


def test_places_and_labels(spark):
    rows = scanned(spark, [
        "Released under the MIT License. Licensed under the Apache License, Version 2.0, or CC BY-NC 4.0",
        "This work is licensed under the GNU General Public License, version 3.",
        "under the mit license UNDER-THE/MIT license",
        "SPDX-License-Identifier: MIT",
        "é under the mit licenseé", "underthe mit license", "komm mit", None, "",
    ])
    assert (rows[0].n_base, rows[0].first_word, rows[0].last_word) == (3, 1, 14)
    assert rows[0].base_labels == rows[0].labels == "apache-2,cc-by-nc,mit" and rows[0].score == 1
    assert (rows[1].n_base, rows[1].labels, rows[1].first_word) == (0, "gpl-3", None)
    assert (rows[2].n_base, rows[2].first_word, rows[2].last_word) == (2, 0, 4)
    assert (rows[3].base_labels, rows[3].labels, rows[3].score) == ("", "mit", 1)
    assert [r.n_base for r in rows[4:]] == [0] * 5 and rows[5].labels == "mit"
    assert [(r.n_words, r.labels, r.score) for r in rows[6:]] == [(2, "", 0), (0, "", 0), (0, "", 0)]


def test_a_stronger_or_longer_statement_suppresses_what_it_contains(spark):
    rules = [Rule("short", 2, "license", "foo license"), Rule("long", 2, "license", "foo license two"),
             Rule("strong", 1, "license", "license two"), Rule("weak", 3, "license", "license two")]
    [row] = scanned(spark, ["a foo license two. foo license"], rules=rules)
    assert [(d.label, d.start, d.end) for d in row.detections] == [("long", 1, 4), ("strong", 2, 4), ("short", 4, 6)]


def forms(pattern):
    """Every text that a rule's pattern matches."""
    done = [""]
    while pattern:
        if pattern.startswith("(?:"):
            depth, cuts = 0, [2]
            for at, char in enumerate(pattern):
                depth += (char == "(") - (char == ")")
                if char == "|" and depth == 1 or depth == 0:
                    cuts.append(at)
                if depth == 0:
                    break
            choices = [f for a, b in zip(cuts, cuts[1:]) for f in forms(pattern[a + 1:b])]
            pattern = pattern[at + 1:]
        else:
            [part] = re.findall(r"^(?:\[.*?\]|[^\[\]])", pattern)
            choices, pattern = [part[1]] if len(part) > 1 else [part], pattern[len(part):]
        if pattern.startswith("?"):
            choices, pattern = [*choices, ""], pattern[1:]
        done = [a + b for a, b in product(done, choices)]
    return done


def test_every_form_of_a_rule_contains_its_keyword():
    for rule in license_rules():
        for form in forms(rule.pattern):
            assert re.fullmatch(rule.pattern, form) and rule.keyword in form, (rule, form)


def test_names_with_several_forms(spark):
    rows = scanned(spark, ["licensed under the MIT No Attribution license", "licensed under the MIT-0 license",
                           "licensed under the PSF license", "licensed under the Python Software Foundation License"])
    assert [r.labels for r in rows] == ["mit-0", "mit-0", "python-2", "python-2"]


def test_there_are_hundreds_of_rules_and_odd_rows_pass(odd_docs, no_docs):
    assert len(license_rules()) > 300
    assert scan_licenses(odd_docs).count() == 7 and scan_licenses(no_docs).count() == 0
