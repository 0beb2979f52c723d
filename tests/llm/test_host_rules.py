from collections import Counter

from jobmart.llm.host_rules import judge_documents
from jobmart.llm.measures import measure


def repeated_by_hand(words, window=8):
    runs = [tuple(words[i:i + window]) for i in range(len(words) - window + 1)]
    often = Counter(runs)
    return len({i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(window)})


def test_measures_match_a_direct_count():
    for words in (list("abcdefgh") * 2, list("abcdefghi") + list("xabcdefgh"), ["a"] * 30, list("abc"), list("abcdefghij") * 3 + ["q"]):
        assert measure(" ".join(words).encode())[5] == repeated_by_hand(words)
    n_words, chars, symbols, lines, dup_lines = measure("é# a\n\n b|\né# a\n".encode())[:5]
    assert (n_words, chars, symbols, lines, dup_lines) == (5, 8, 3, 3, 1)


def test_hosts_with_mostly_bad_documents_are_rejected(spark):
    good = " ".join(f"w{i}" for i in range(40))
    rows = [(i, good + str(i), "good") for i in range(40)] + [(100 + i, "bad", "bad") for i in range(39)]
    rows += [(200, good, "bad"), (300, "bad", "new"), (301, good, "new")]
    judged = {r.doc_id: r for r in judge_documents(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert judged[0].kept and not judged[100].kept
    assert not judged[200].base_failed and judged[200].host_rejected and not judged[200].kept
    assert judged[200].host_docs == 40 and 0.9 < judged[200].short_rate < 39 / 40


def test_odd_rows(odd_docs, no_docs):
    judged = judge_documents(odd_docs).collect()
    assert len(judged) == 7 and sum(r.doc_id == 1 for r in judged) == 2
    assert {r.n_words for r in judged if r.doc_id in (2, 3, 4)} == {0}
    assert not any(r.kept for r in judged)
    assert judge_documents(no_docs).count() == 0
