import os
from array import array
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from jobmart.llm.packing import OpenBins, pack_pieces, token_pieces
from jobmart.llm.queries import vocabulary_path
from jobmart.llm.tokens import WordIds, token_ids
from tests.llm.conftest import ODD_TEXTS

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")

TEXTS = ["", "a", " a  b\n\nc", "It's <|endoftext|> don't", "ÀÉ×÷ªº µm ß ẞ İstanbul Σας", "é x́", "...?!,'s''ll 12²½ ١٢",
         "日本語テキスト 😀👍🏽", "tab\x0b\x0c\r\nnew\x1c\x85  z", "A_b-c+d=e", "<|startoftext|> <| endoftext|>", "ſ K Å", "###$$$ %%%!!"]


def test_ids_are_those_of_the_tokenizer():
    with open(vocabulary_path(), encoding="utf-8") as file:
        vocabulary = file.read()
    known, encode = WordIds(vocabulary), Tokenizer.from_str(vocabulary).encode
    for text in [*TEXTS, *(t for _, t, _, _ in ODD_TEXTS if t)]:
        assert known.of_text(text) == array("I", encode(text, add_special_tokens=False).ids).tobytes()


def test_best_fit_and_closing_the_fullest():
    bins = OpenBins(10, 2)
    assert [bins.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    bins = OpenBins(10, 2)
    assert [bins.place(n) for n in (6, 7, 8, 4, 3)] == [(0, 0), (1, 0), (2, 0), (0, 6), (3, 0)]


def test_pieces_round_trip_without_gaps(spark, odd_docs, no_docs):
    ids = odd_docs.select("doc_id", token_ids(vocabulary_path())("text").alias("ids"))
    packed = pack_pieces(token_pieces(ids, "ids", 64), "length", ["doc_id", "piece"], 64).collect()
    sequences, documents = defaultdict(list), defaultdict(dict)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
        documents[r.doc_id][r.piece] = bytes(r.ids)
        assert r.start == 64 * r.piece and r.length == len(r.ids) // 4
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    for r in ids.collect():
        assert b"".join(piece for _, piece in sorted(documents[r.doc_id].items())) == bytes(r.ids)
    assert pack_pieces(token_pieces(ids.limit(0), "ids", 64), "length", ["doc_id", "piece"], 64).count() == 0
