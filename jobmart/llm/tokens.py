"""Token ids of texts, by a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType
from tokenizers import Tokenizer

from jobmart.llm.batches import each_piece, each_value

MAX_KNOWN_WORDS = 100_000

# Texts whose words can be told apart here: ASCII and the accented letters of Latin-1.
_PLAIN = re.compile(r"[\t\n\r\x20-\x7eÀ-ÿ]*")
# How the vocabulary divides a lower-cased text before merging letters.
_PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\sa-z0-9ß-öø-ÿ]+")
# Byte-level vocabularies write printable bytes as themselves and the others as U+0100 and up, in order.
_HIDDEN = {byte: 256 + n for n, byte in enumerate([*range(33), *range(127, 161), 173])}


def _packed(ids: Iterable[int]) -> bytes:
    return array("I", ids).tobytes()


class WordIds(dict):
    """Ids of words as little-endian 32-bit numbers, each word encoded once.

    For byte-level vocabularies that drop white space and ignore case. Texts
    in other scripts are encoded by the tokenizer word by word. The store is
    emptied when full, which bounds its memory.
    """

    def __init__(self, vocabulary: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model

    def __missing__(self, word: str) -> bytes:
        spelled = word.encode().decode("latin-1").translate(_HIDDEN)
        if len(self) >= MAX_KNOWN_WORDS:
            self.clear()
        self[word] = ids = _packed([token.id for token in self.model.tokenize(spelled)])
        return ids

    def of_text(self, text: str) -> bytes:
        if "<|" not in text and _PLAIN.fullmatch(text):
            return b"".join(map(self.__getitem__, _PARTS.findall(text.lower())))
        if " " in text:
            return b"".join(map(self.of_text, text.split(" ")))
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)


_loaded: dict[str, WordIds] = {}


def word_ids(vocabulary: str) -> WordIds:
    """The word store of this Python worker for a vocabulary, kept between its tasks."""
    if vocabulary not in _loaded:
        _loaded[vocabulary] = WordIds(vocabulary)
    return _loaded[vocabulary]


def token_ids(vocabulary_path: str, end_id: int = 0) -> Callable[[Column | str], Column]:
    """Column function: a text's token ids followed by ``end_id``, as little-endian 32-bit numbers.

    The vocabulary is read where the query is built and travels with the
    tasks, so executors need no copy of the file. A null text counts as empty.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()
    end = array("I", [end_id]).tobytes()

    @F.arrow_udf(BinaryType())
    def ids(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = word_ids(vocabulary)
        for text in each_piece(texts):
            yield pa.array([known.of_text(t or "") + end for t in each_value(text)], pa.binary())

    return ids
