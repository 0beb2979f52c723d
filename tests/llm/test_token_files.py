import numpy as np

from jobmart.llm.token_files import document_lengths, file_blocks


def by_hand(ids, end):
    start, number = 0, 0
    for at, value in enumerate(ids):
        if value == end:
            yield number, start, at - start, True
            start, number = at + 1, number + 1
    if start < len(ids):
        yield number, start, len(ids) - start, False


def test_documents_across_blocks(spark):
    rng = np.random.default_rng(5)
    files = {f"f{k}": rng.integers(0, spread, size).tolist() for k, (spread, size) in enumerate(
        [(3, 200), (40, 200), (1, 7), (500, 90), (2, 0), (9, 16)])}
    rows = [(path, bytearray(np.array(ids, "<u4").tobytes())) for path, ids in files.items()]
    blocks = file_blocks(spark.createDataFrame(rows, "path string, content binary"), 4 * 16)
    found = sorted(map(tuple, document_lengths(blocks, 0).collect()))
    assert found == sorted((path, *row) for path, ids in files.items() for row in by_hand(ids, 0))


def test_odd_blocks(spark):
    rows = [(1, 7, None, "x"), (1, 9, bytearray(b"\1\0\0\0"), "y"), (1, 12, bytearray(b"\0\0\0\0"), "z"), (None, 0, bytearray(b"\0\0\0\0"), "z")]
    blocks = spark.createDataFrame(rows, "file int, block int, ids binary, start string")
    assert {tuple(r) for r in document_lengths(blocks, 0).collect()} == {(1, 0, 0, 1, True), (None, 0, 0, 0, True)}
    assert document_lengths(blocks.limit(0), 0).count() == 0
