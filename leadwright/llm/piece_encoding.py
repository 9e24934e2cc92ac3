"""SentencePiece ids with the original byte span of every piece, and back to text.

Before it looks for pieces, SentencePiece normalises a text: at each place it replaces the longest
prefix found in the model's compiled character map, and spaces become a visible mark. Here the
normalisation is done step by step, so that every normalised byte remembers the source bytes it
came from. The library then only cuts the normalised text into pieces, with a copy of the model
that normalises nothing, and every piece is traced back to its source bytes. As no piece reaches from a word into the next space or across a line end, a text's
pieces are those of its words, and each distinct word is segmented once.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from leadwright.llm.rows import map_texts, texts_of

CACHED_WORDS = 300_000
SPACE = "▁".encode()


class CharacterMap:
    """Longest-prefix replacements from a model's compiled map.

    The map is the size of a double-array trie, the trie's 32-bit units, and the replacements, each
    ended by a zero byte. A unit holds a label in its low byte, an offset to its children above
    bit 10 (shifted by 8 if bit 9 is set), and in bit 8 whether it has a value; a value unit holds
    the place of the replacement.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.replacements = compiled[4 + size :]

    @staticmethod
    def _children(unit: int) -> int:
        return (unit >> 10) << ((unit & (1 << 9)) >> 6)

    def longest(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """Length of the longest prefix in the map at ``start`` and its replacement."""
        if not self.units:
            return None
        found, node = None, self._children(self.units[0])
        for place in range(start, len(text)):
            node ^= text[place]
            unit = self.units[node]
            if unit & 0x800000FF != text[place]:
                break
            node ^= self._children(unit)
            if unit >> 8 & 1:
                value = self.units[node] & 0x7FFFFFFF
                found = place + 1 - start, self.replacements[value : self.replacements.index(0, value)]
        return found


def _characters(text: bytes):
    """Start and length of each character of valid UTF-8."""
    place = 0
    while place < len(text):
        first = text[place]
        size = 1 if first < 0x80 else 2 if first < 0xE0 else 3 if first < 0xF0 else 4
        yield place, size
        place += size


def _without_normalising(proto: sentencepiece_model_pb2.ModelProto) -> bytes:
    plain = sentencepiece_model_pb2.ModelProto.FromString(proto.SerializeToString())
    rules = plain.normalizer_spec
    rules.name, rules.precompiled_charsmap = "identity", b""
    rules.add_dummy_prefix = rules.remove_extra_whitespaces = rules.escape_whitespaces = False
    return plain.SerializeToString()


class PieceEncoder:
    """Encodes texts with one model; ids are little-endian unsigned 32-bit integers."""

    def __init__(self, model: bytes):
        self.processor = SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.rules = proto.normalizer_spec
        self.characters = CharacterMap(self.rules.precompiled_charsmap)
        self.sizes = [1 if piece.type == piece.BYTE else len(piece.piece.encode()) for piece in proto.pieces]
        self.unknown = self.processor.unk_id()
        self.cutter = SentencePieceProcessor(model_proto=_without_normalising(proto))
        joins_words = any("▁" in piece.piece.lstrip("▁") for piece in proto.pieces)
        self.by_word = (
            not joins_words
            and not self.characters.units
            and self.rules.add_dummy_prefix
            and self.rules.escape_whitespaces
            and not self.rules.remove_extra_whitespaces
            and not proto.trainer_spec.treat_whitespace_as_suffix
        )
        self.words: dict[bytes, tuple[bytes, bytes, int]] = {}

    def normalised(self, text: bytes) -> tuple[bytes, list[int]]:
        """The normalised text, and for each of its bytes and its end the source offset it comes from."""
        rules, output, source = self.rules, bytearray(), []
        space = SPACE if rules.escape_whitespaces else b" "
        after_space, end = rules.remove_extra_whitespaces, 0
        if not self.characters.units and not rules.remove_extra_whitespaces and b" " not in text:
            output, source, end = bytearray(text), list(range(len(text))), len(text)
        else:
            for place, size in _characters(text):
                if place < end:  # within a longer prefix
                    continue
                size, new = self.characters.longest(text, place) or (size, text[place : place + size])
                if after_space and rules.remove_extra_whitespaces:
                    new = new.lstrip(b" ")
                if new:
                    after_space = new.endswith(b" ")
                    new = new.replace(b" ", space)
                    output += new
                    source += [place] * len(new)
                end = place + size
        if rules.remove_extra_whitespaces:
            while output.endswith(space):
                del output[-len(space) :]
                end = source[-len(space)]
                del source[-len(space) :]
        if rules.add_dummy_prefix and output:
            output[:0] = space
            source[:0] = [source[0]] * len(space)
        return bytes(output), [*source, end]

    def _segmented(self, text: bytes) -> tuple[bytes, bytes]:
        """Ids, and for each the source offset at which its piece ends."""
        normalised, source = self.normalised(text.decode("utf-8", "replace").encode())
        string = normalised.decode()
        ids = self.cutter.encode(string)
        if self.unknown in ids:
            pieces = zip(ids, self.cutter.encode(string, out_type=str), strict=True)
            sizes = [self.sizes[i] if i != self.unknown else len(piece.encode()) for i, piece in pieces]
        else:
            sizes = [self.sizes[i] for i in ids]
        ends, place = [], 0
        for size in sizes:
            place += size
            ends.append(source[place])
        return struct.pack(f"<{len(ids)}I", *ids), struct.pack(f"<{len(ids)}I", *ends)

    def encode(self, text: bytes) -> tuple[bytes, bytes]:
        """Ids of a text and the byte offset at which each piece ends; a piece begins where the last ended."""
        if not self.by_word or not text or b"  " in text or SPACE in text or text[:1] == b" " or text[-1:] == b" ":
            return self._segmented(text)
        words, known = text.split(b" "), self.words
        if len(known) > CACHED_WORDS:
            known.clear()
        found = []
        for word in words:
            entry = known.get(word)
            if entry is None:
                ids, ends = self._segmented(word)
                known[word] = entry = ids, ends, len(ids) // 4
            found.append(entry)
        ids, ends, counts = zip(*found, strict=True)
        lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
        shift = np.repeat(np.cumsum(lengths) - lengths, counts)
        return b"".join(ids), (np.frombuffer(b"".join(ends), "<u4") + shift).astype("<u4").tobytes()


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(
    docs: DataFrame, model: str | None = None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``doc_id``, ``ids``, ``ends`` and ``decoded`` for each document.

    ``ids`` has the ids of the whole text between the model's begin and end ids, and ``ends`` the
    byte offset in the source at which each id's piece ends, both as little-endian unsigned 32-bit
    integers. A piece begins where the one before ended; begin and end ids cover nothing.
    ``decoded`` is the text the ids give back. A null text counts as empty; an empty table gives no
    rows.
    """
    with open(model or default_model(), "rb") as file:
        content = file.read()

    def make() -> Callable:
        encoder = PieceEncoder(content)
        processor = encoder.processor
        first, last = (np.array([i], "<u4").tobytes() for i in (processor.bos_id(), processor.eos_id()))

        def encode(doc_ids: list, texts: list[bytes]) -> list:
            rows = []
            for text in texts:
                ids, ends = encoder.encode(text)
                ids = first + ids + last
                ends = bytes(4) + ends + (ends[-4:] or bytes(4))
                rows.append((ids, ends, processor.decode(np.frombuffer(ids, "<u4").tolist())))
            ids, ends, decoded = zip(*rows, strict=True)
            return [pa.array(doc_ids, pa.int64()), pa.array(ids, pa.binary()), pa.array(ends, pa.binary()), pa.array(decoded)]

        return encode

    return map_texts(texts_of(docs, id_col, text_col), make, "doc_id bigint, ids binary, ends binary, decoded string")


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the ids of all documents, of the texts decoded from them and of the pieces' source spans."""
    encoded = encode_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return encoded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
        F.sha2("ends", 256).alias("piece_ends_sha256"),
    )
