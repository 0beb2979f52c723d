"""The source audit against a dense computation over every term of every pair."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from jobmart.llm.source_divergence import audit_sources


def dense(rows):
    docs = [((lang or ""), (source or ""), re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")) for lang, source, text in rows]
    docs = [(lang, source, ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in words]) for lang, source, words in docs]
    result = set()
    for lang in {d[0] for d in docs}:
        frequency, of = Counter(), defaultdict(Counter)
        for _, source, words in (d for d in docs if d[0] == lang):
            frequency.update(set(words))
            of[source].update(words)
        kept = [t for t, n in frequency.items() if n >= 3]
        of = {source: {t: c[t] for t in kept} for source, c in of.items()}
        whole = {t: sum(c[t] for c in of.values()) for t in kept}
        p = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (sum(c.values()) + len(kept)) for t in kept}
        f = lambda a, b: (a - b) ** 2 // b
        q = p(whole)
        for source, counts in of.items():
            own = p(counts)
            pairs = {other: sum(f(own[t], p(of[other])[t]) for t in kept) for other in of if other != source}
            terms = {t: f(own[t], q[t]) for t in kept if counts[t] and own[t] > q[t]}
            for part, values, most in (("pair", pairs, len(pairs)), ("term", terms, 200)):
                order = sorted(values, key=lambda k: (-values[k], k.encode()))
                result |= {(lang, source, part, k, values[k], n) for n, k in enumerate(order[:most], 1)}
    return result


def test_equals_dense_computation(spark):
    rng = random.Random(3)
    words = ["été", "Rain", "rain", "sun", "x1y", "日本", "Wind", "fog", "ice", "É"]
    rows = [(rng.choice(["en", "fr", None, "de"]), rng.choice(["a", "b", "c", None, ""]),
             " ".join(rng.choices(words, range(10, 0, -1), k=rng.randint(0, 9)))) for _ in range(160)]
    rows += [("en", "a", "sun rain"), ("en", "b", "sun rain")] * 20 + [("en", "quiet", None), ("alone", "z", "just one text")]
    docs = spark.createDataFrame(rows, "lang string, source string, text string")
    result = audit_sources(docs).collect()
    assert len(result) == len(set(result)) and {tuple(r) for r in result} == dense(rows)
    assert {r.part for r in result} == {"pair", "term"}


def test_odd_documents(spark, odd_docs, no_docs):
    docs = odd_docs.selectExpr("*", "cast(null as string) as lang", "1 as n", "2 as value")
    rows = [tuple(r) for r in odd_docs.selectExpr("cast(null as string)", "source", "text").collect()]
    assert {tuple(r) for r in audit_sources(docs).collect()} == dense(rows)
    assert audit_sources(no_docs.selectExpr("*", "'en' as lang")).count() == 0
