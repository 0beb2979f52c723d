"""Repair of Python-literal cells into JSON text."""

from __future__ import annotations

import ast
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from jobmart.functions.literals import literal_to_json
from jobmart.operators.nested import repair_literal_columns

CASES = [
    # (job_skills, job_type_skills, expected skills, expected type skills)
    ("['python', 'sql']", "{'programming': ['python']}", ["python", "sql"], {"programming": ["python"]}),
    ("", "", None, None),
    ("nan", "nan", None, None),
    ("[invalid}", "[invalid}", None, None),
    ('["python", "sql"]', '{"programming": ["python"]}', ["python", "sql"], {"programming": ["python"]}),
    ("['python', 'sql']", "{'programming': ['python', 'sql'], 'cloud': ['aws']}", ["python", "sql"],
     {"programming": ["python", "sql"], "cloud": ["aws"]}),
    ("[]", "{}", [], {}),
    ("[invalid}", "{'programming': ['python']}", None, {"programming": ["python"]}),
    # Shapes the JSON reader alone would get wrong.
    ("['a',]", "{'p': ['a'], 'p': ['b']}", ["a"], {"p": ["b"]}),
    ("('a','b')", "{'p': 'a'}", ["a", "b"], {"p": "a"}),
    ("['a', None]", "{'p': [1]}", ["a", None], {"p": [1]}),
    ("[True]", "{'p': ['say \"hi\"']}", [True], {"p": ['say "hi"']}),
    ("['\\x41']", "{'p': ['it''s']}", ["A"], {"p": ["its"]}),
    ("['a' 'b']", "{'b': ['x'], 'a': ['y']}", ["ab"], {"a": ["y"], "b": ["x"]}),
    ("['a'] junk", "{'p': ['a']} junk", None, None),
    ("[true]", "{'p': [null]}", None, None),
    ("[null]", "{1: ['a']}", None, {"1": ["a"]}),
    (None, None, None, None),
]


@pytest.fixture(scope="module")
def repaired(spark):
    df = spark.createDataFrame([(i, a, b) for i, (a, b, _, _) in enumerate(CASES)],
                               "i int, job_skills string, job_type_skills string")
    out = repair_literal_columns(df, ["job_skills", "job_type_skills"]).orderBy("i").collect()
    return {r["i"]: r for r in out}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_cases(repaired, i):
    _, _, want_a, want_b = CASES[i]
    row = repaired[i]
    got_a = None if row["job_skills"] is None else json.loads(row["job_skills"])
    got_b = None if row["job_type_skills"] is None else json.loads(row["job_type_skills"])
    assert got_a == want_a
    assert got_b == want_b


def test_output_is_compact_with_sorted_keys(repaired):
    assert repaired[13]["job_type_skills"] == '{"a":["y"],"b":["x"]}'
    assert repaired[0]["job_skills"] == '["python","sql"]'


def test_long_list_stays_on_fast_path(spark):
    big = "[" + ", ".join(f"'s{i}'" for i in range(100_000)) + "]"
    df = spark.createDataFrame([(big,)], "job_skills string")
    out = repair_literal_columns(df, ["job_skills"]).first()[0]
    assert json.loads(out) == [f"s{i}" for i in range(100_000)]


texts = st.text(alphabet=st.characters(codec="utf-8", exclude_categories=("Cs",)), max_size=6)
values = st.recursive(
    st.one_of(st.none(), st.booleans(), st.integers(-5, 5), texts),
    lambda inner: st.one_of(st.lists(inner, max_size=4), st.dictionaries(texts, inner, max_size=3),
                            st.tuples(inner, inner)),
    max_leaves=8,
)


@settings(max_examples=150, deadline=None)
@given(values=st.lists(values, min_size=1, max_size=20))
def test_spark_repair_equals_python_evaluation(spark, values):
    cells = [repr(v) for v in values]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, job_skills string")
    got = {r["i"]: r["job_skills"] for r in repair_literal_columns(df, ["job_skills"]).collect()}
    for i, c in enumerate(cells):
        want = json.dumps(ast.literal_eval(c))
        assert got[i] is not None and json.loads(got[i]) == json.loads(want), c


def test_python_helper_rejects_non_json_values():
    assert literal_to_json("{1, 2}") is None
    assert literal_to_json("1e999") is None
    assert literal_to_json("b'x'") is None
    assert literal_to_json("(1,)") == "[1]"
