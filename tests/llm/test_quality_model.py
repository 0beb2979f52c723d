import numpy as np

from jobmart.llm.quality_model import fit, score_documents


def test_model_learns_an_interaction():
    rng = np.random.default_rng(0)
    x = rng.uniform(-1, 1, (4000, 3))
    y = ((x[:, 0] > 0) ^ (x[:, 1] > 0)).astype(float)
    model = fit(x[:3000], y[:3000], n_pairs=1)
    assert (0, 1) in model.pairs
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9


def test_held_out_accuracy(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = score_documents(spark.read.parquet(f"{sf001}/documents.parquet"), labels)
    held = scored.join(labels, "doc_id").filter("held_out").select("predicted", "quality").collect()
    assert len(held) > 50 and np.mean([r.predicted == r.quality for r in held]) > 0.95


def test_odd_rows(spark, odd_docs, no_docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    rows = score_documents(odd_docs, none).collect()
    assert len(rows) == 7 and {r.score for r in rows} == {0.5} and {r.predicted for r in rows} == {1}
    odd_labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (None, 1), (6, 1), (6, 1)], "doc_id long, quality int")
    assert all(0 <= r.score <= 1 for r in score_documents(odd_docs, odd_labels).collect())
    assert score_documents(no_docs, odd_labels).count() == 0
