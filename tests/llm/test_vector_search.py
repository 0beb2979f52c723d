import numpy as np

from jobmart.llm.vector_search import search


def by_hand(vectors, k):
    whole = {i: np.floor(np.array(v, float) * 1024).astype(np.int64) for i, v in vectors.items()}
    for q in (i for i in whole if i % 10 == 0):
        scores = sorted((-int(whole[q] @ whole[i]), i) for i in whole if i != q and len(whole[i]) == len(whole[q]))
        yield from ((q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1))


def test_search_is_exact_with_ties_copies_and_several_stripes(spark):
    rng = np.random.default_rng(3)
    vectors = {i: rng.normal(size=40).astype(np.float32).tolist() for i in range(200)}
    vectors |= {i: vectors[0] for i in range(200, 260)} | {i: [1.0, 2.0] for i in range(300, 305)}
    rows = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<float>")
    for stripe in (64, 10_000):
        found = sorted(map(tuple, search(rows, "vec_id % 10 = 0", k=5, stripe_rows=stripe).collect()))
        assert found == sorted(by_hand(vectors, 5))


def test_unusable_vectors_take_no_part(spark):
    rows = spark.createDataFrame([(0, [1.0, 0.0]), (0, [1.0, 0.0]), (1, None), (2, [None, 1.0]), (3, [float("nan"), 1.0]),
                                  (4, [float("inf"), 1.0]), (5, [0.5, 0.5]), (None, [1.0, 1.0]), (10, [])],
                                 "vec_id long, embedding array<double>").selectExpr("*", "1 as score", "2 as query_id")
    assert [tuple(r) for r in search(rows, "vec_id % 10 = 0").collect()] == [(0, 1, 5, 512 * 1024)]
    assert search(rows.limit(0), "true").count() == 0
