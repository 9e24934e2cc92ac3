from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from leadwright.llm.piece_encoding import PieceEncoder, encode_documents

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
with open(PATH, "rb") as file:
    MODEL = file.read()
LIBRARY = SentencePieceProcessor(model_file=PATH)
ENCODER = PieceEncoder(MODEL)
RULES = SentencePieceNormalizer(rule_name="nmt_nfkc")
TEXTS = [
    None, "", " ", "  ", "a  b", " a", "a ", "one two\nthree\tfour", "▁x ▁", "naïve 漢字 😀 \x00 ﬁ", "word " * 4000 + "end",
    "one\n\ntwo  three\r\n", "é é",
]
texts = st.text(st.sampled_from("ab ▁\n\té漢😀ﬁ①　́Ａ") | st.characters(codec="utf-8"), max_size=40)


@settings(deadline=None, max_examples=300)
@given(texts)
def test_ids_equal_the_library_and_spans_cover_the_text(text):
    ids, ends = (np.frombuffer(part, "<u4").tolist() for part in ENCODER.encode(text.encode()))
    assert ids == LIBRARY.encode(text)
    assert ends == sorted(ends) and (ends[-1] if ends else 0) == len(text.encode())
    start = 0
    for piece, end in zip(LIBRARY.encode(text, out_type=str), ends, strict=True):
        if not piece.startswith("<0x"):
            assert text.encode()[start:end].decode().replace(" ", "▁") in (piece, piece[1:])
        start = end


@pytest.fixture(scope="module")
def mapped():
    """The model with a compiled character map and white-space rules of its own."""
    proto = sentencepiece_model_pb2.ModelProto.FromString(MODEL)
    proto.normalizer_spec.CopyFrom(sentencepiece_model_pb2.ModelProto.FromString(RULES.serialized_model_proto()).normalizer_spec)
    proto.normalizer_spec.add_dummy_prefix = True
    proto.normalizer_spec.escape_whitespaces = True
    return PieceEncoder(proto.SerializeToString())


def test_normalising_through_the_character_map(mapped):
    @settings(deadline=None, max_examples=300)
    @given(texts)
    def check(text):
        normalised, source = mapped.normalised(text.encode())
        assert normalised.decode() == mapped.processor.normalize(text)
        assert source == sorted(source) and source[-1] <= len(text.encode())
        ids, ends = (np.frombuffer(part, "<u4").tolist() for part in mapped.encode(text.encode()))
        assert ids == mapped.processor.encode(text) and len(ends) == len(ids)

    check()
    assert mapped.normalised("ﬁ ①".encode()) == ("▁fi▁1".encode(), [0, 0, 0, 0, 0, 3, 3, 3, 4, 7])


def test_documents_round_trip(spark):
    docs = spark.createDataFrame([(i, text, b"x") for i, text in enumerate(TEXTS)], "doc_id long, text string, ids binary")
    for row in encode_documents(docs).collect():
        ids = LIBRARY.encode(TEXTS[row.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert len(row.ends) == len(row.ids)
        assert hashlib.sha256(row.decoded.encode()).digest() == hashlib.sha256(LIBRARY.decode(ids).encode()).digest()
    assert encode_documents(docs.limit(0)).count() == 0
