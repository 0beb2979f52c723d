from collections import defaultdict

from jobmart.llm.mixing import mix_documents, mixed_corpus


def targets_by_hand(sizes, weights=(5, 2, 1), most=3):
    """Share out by weight, fix whoever exceeds the limit there, and share out the rest again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    full, left = {}, float(sum(sizes.values()))
    while True:
        open_weight = sum(w for s, w in weight.items() if s not in full)
        over = {s for s in order if s not in full and left * weight[s] / open_weight > most * sizes[s]}
        if not over:
            return full | {s: left * weight[s] / open_weight for s in order if s not in full}
        full |= {s: float(most * sizes[s]) for s in over}
        left = sum(sizes.values()) - sum(full.values())


def rows(spark):
    made = [(k, "w " * (k % 9 + 1), source) for k, source in enumerate(
        ["a"] * 10 + ["b"] * 300 + ["c"] * 200 + ["é"] * 40 + [None] * 60)]
    return spark.createDataFrame(made, "doc_id long, text string, source string")


def test_sources_come_near_their_targets(spark):
    mixed = mix_documents(rows(spark)).collect()
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in mixed:
        sizes[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken in {n * r["size"] for n in (r.epochs, r.epochs + 1)} and r.taken <= 3 * r["size"]
    expected = targets_by_hand(sizes)
    assert all(abs(target[s] - expected[s]) < 1e-6 and abs(taken[s] - expected[s]) <= 5 for s in sizes)


def test_corpus_holds_every_document_as_often_as_taken(spark):
    docs = rows(spark)
    often = {r.doc_id: r.epochs + r.sampled for r in mix_documents(docs).collect()}
    copies = {r.doc_id: r["count"] for r in mixed_corpus(docs).groupBy("doc_id").count().collect()}
    assert copies == {k: n for k, n in often.items() if n}
    assert mixed_corpus(docs).columns == docs.columns


def test_odd_rows(odd_docs, no_docs):
    result = mix_documents(odd_docs).collect()
    assert len(result) == 7 and all(r.taken == 0 for r in result if r.doc_id in (2, 3, 4))
    assert sorted(map(str, mix_documents(odd_docs).collect())) == sorted(map(str, result))
    assert mixed_corpus(odd_docs).columns == odd_docs.columns
    assert mix_documents(no_docs).count() == mixed_corpus(no_docs).count() == 0


def test_documents_too_long_for_the_rest_are_passed_over(spark):
    """One source has three documents longer than its whole target and many short ones."""
    made = [(k, "w " * 20_000, "a") for k in range(3)] + [(k, "w " * (50 + k % 50), "a") for k in range(10, 150)]
    made += [(k, "w " * 100, "b") for k in range(1000, 1100)]
    for seed in range(3):
        docs = spark.createDataFrame(made, "doc_id long, text string, source string")
        mixed = mix_documents(docs, weights=(1, 3), seed=seed).collect()
        of_a = [r for r in mixed if r.source == "a"]
        rest = of_a[0].target - of_a[0].epochs * of_a[0].source_size - sum(r["size"] for r in of_a if r.sampled)
        assert 0 <= rest <= min([r["size"] for r in of_a if not r.sampled])
        copies = {r.doc_id: r["count"] for r in mixed_corpus(docs, weights=(1, 3), seed=seed).groupBy("doc_id").count().collect()}
        assert copies == {r.doc_id: r.epochs + r.sampled for r in mixed if r.epochs + r.sampled}
