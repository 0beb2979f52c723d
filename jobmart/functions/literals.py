"""Repair of Python-literal cells (lists, dicts, tuples) into JSON text.

Exports often carry collections written by Python's ``repr``: single quotes,
tuples, ``None``, trailing commas. The repair turns a cell that is exactly one
valid Python literal into its JSON text and anything else into NULL, without
ever failing the job.

Plan: nearly every cell is a plain list of strings or a dict of such lists.
Those are recognised by an anchored JVM regex and converted with
``from_json``/``to_json`` inside whole-stage codegen. Only the remaining cells
(tuples, ``None`` elements, trailing commas, escapes, repeated dict keys,
corrupt text) reach a vectorised Arrow UDF that applies the standard library's
``ast.literal_eval``; plain cells are masked to NULL before the UDF so they
are not parsed twice.
"""

from __future__ import annotations

import ast
import json
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from jobmart.schemas import SKILLS_ARRAY, SKILLS_MAP

# A quoted string without backslashes or control characters, in either quote style.
_STR = r"""(?:'[^'\\\x00-\x1f]*+'|"[^"\\\x00-\x1f]*+")"""
_WS = r"[ \t\n]*+"
_LIST = r"\[" + _WS + r"(?:" + _STR + _WS + r"(?:," + _WS + _STR + _WS + r")*+)?\]"
PLAIN_LIST = r"^" + _LIST + r"\z"
PLAIN_DICT = (
    r"^\{" + _WS + r"(?:" + _STR + _WS + ":" + _WS + _LIST + _WS
    + r"(?:," + _WS + _STR + _WS + ":" + _WS + _LIST + _WS + r")*+)?\}\z"
)


def literal_to_json(text: str | None) -> str | None:
    """Canonical JSON text of one Python literal, or None when the text is not exactly one.

    Tuples become arrays, None null, True true; a repeated dict key keeps its
    last value. Object keys are sorted so equal values have equal text.
    Values JSON cannot hold (sets, bytes, complex, inf) give None.
    """
    if text is None:
        return None
    try:
        value = ast.literal_eval(text)
    except Exception:
        return None
    for sort_keys in (True, False):
        try:
            out = json.dumps(value, separators=(",", ":"), ensure_ascii=False, allow_nan=False,
                             sort_keys=sort_keys)
            out.encode("utf-8")
            return out
        except TypeError:
            continue
        except Exception:
            return None
    return None


# Ship this module's helper to Python workers by value, so executors need no
# copy of the package to run the repair.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pandas_udf(T.StringType())
def literal_to_json_udf(cells: pd.Series) -> pd.Series:
    return cells.map(literal_to_json, na_action="ignore")


@pandas_udf(T.StringType())
def literal_kind_udf(cells: pd.Series) -> pd.Series:
    """Name of the type each cell's Python literal has; None where it is not exactly one."""
    def kind(text: str) -> str | None:
        try:
            return type(ast.literal_eval(text)).__name__
        except Exception:
            return None

    return cells.map(kind, na_action="ignore")


def literal_kind(c: Column) -> Column:
    """``list``, ``dict``, ``tuple``, ... for a valid literal, else NULL; plain cells are settled without Python."""
    plain = F.when(c.rlike(PLAIN_LIST), "list").when(c.rlike(PLAIN_DICT), "dict")
    return F.coalesce(plain, literal_kind_udf(F.when(plain.isNull(), c)))


def plain_list_json(c: Column) -> Column:
    """JSON of a plain list of strings (checked by regex), else NULL."""
    return F.when(c.rlike(PLAIN_LIST), F.to_json(F.from_json(c, SKILLS_ARRAY)))


def plain_dict_map(c: Column) -> Column:
    """A plain dict of string lists parsed to a map (checked by regex), else NULL."""
    return F.from_json(F.when(c.rlike(PLAIN_DICT), c), SKILLS_MAP)


def canonical_map_json(m: Column) -> Column:
    """JSON of a map with keys sorted; NULL when the map repeats a key.

    A repeated key must keep its last value, which only the general path
    does, so such maps are left to it.
    """
    keys = F.map_keys(m)
    sorted_map = F.map_from_entries(F.array_sort(F.map_entries(m)))
    return F.when(F.size(keys) == F.size(F.array_distinct(keys)), F.to_json(sorted_map))


def repair_literal(c: Column | str) -> Column:
    """JSON text of a Python-literal cell; NULL for NULL or unparseable cells.

    A single-Column form for ad-hoc use. Over whole tables prefer
    :func:`jobmart.operators.nested.repair_literal_columns`, which stages the
    fast path in its own projection so each cell is parsed once.
    """
    c = F.col(c) if isinstance(c, str) else c
    fast = F.coalesce(plain_list_json(c), canonical_map_json(plain_dict_map(c)))
    return F.coalesce(fast, literal_to_json_udf(F.when(fast.isNull(), c)))
