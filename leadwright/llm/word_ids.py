"""Token ids of whole texts from a word-based tokenizer file, encoding each distinct word once."""

from __future__ import annotations

import os
import struct
import unicodedata
from collections.abc import Callable

from pyspark.sql import SparkSession
from tokenizers import Tokenizer

CACHED_WORDS = 600_000
PUNCTUATION = b".,;:!?#$%&*|"


class WordIds(dict):
    """Little-endian 32-bit ids of a word, found by encoding it on first use.

    A text's ids are those of its words in turn, as the tokenizer drops white space and joins
    nothing across it. A word ending in punctuation is split there when letters precede it,
    where the tokenizer splits too. Plain lower-case letters go straight to the merge table;
    anything else takes the tokenizer's full path.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(definition)
        self.model = self.tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids = self._encode(word)
        return ids

    def _encode(self, word: bytes) -> bytes:
        if word.isalpha():  # of bytes: ASCII letters only
            lower = word.lower()
            return self[lower] if lower != word else self._merged(word.decode())
        text = word.decode("utf-8", "replace")
        if text.isalpha() and text == text.lower() and max(text) < "ɐ" and unicodedata.is_normalized("NFC", text):
            return self._merged("".join(map(BYTE_LETTERS.__getitem__, word)))
        stem = word.rstrip(PUNCTUATION)
        if stem and stem != word and stem.decode("utf-8", "replace").isalpha():
            return self[stem] + self[word[len(stem) :]]
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _merged(self, letters: str) -> bytes:
        return _packed([token.id for token in self.model.tokenize(letters)])

    def of_text(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


# How byte-level vocabularies spell bytes: printable Latin-1 characters stand for themselves, the
# other bytes for the characters from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_LETTERS = {byte: chr(byte) for byte in _PRINTABLE} | {
    byte: chr(256 + place) for place, byte in enumerate(sorted({*range(256)} - {*_PRINTABLE}))
}


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoder(path: str | None = None) -> WordIds:
    with open(path or default_tokenizer(), encoding="utf-8") as file:
        return WordIds(file.read())


def shared_encoder(spark: SparkSession, path: str | None = None) -> Callable[[], Callable[[bytes], bytes]]:
    """A factory of text-to-ids functions for tasks; the file is read here and sent once.

    A broadcast value lives as long as the Python worker that received it, so the words one task
    has met are known to the worker's next tasks.
    """
    with open(path or default_tokenizer(), encoding="utf-8") as file:
        shared = spark.sparkContext.broadcast({"definition": file.read()})

    def make() -> Callable[[bytes], bytes]:
        state = shared.value
        if "words" not in state:
            state["words"] = WordIds(state["definition"])
        return state["words"].of_text

    return make
