"""Encoding against the library itself; normalisation against its own normaliser."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2

from contrail.llm import pieces

TEXTS = ["", " ", "  two  spaces ", "a\tb\n\nc", "▁literal", "Grüße, ça va? 漢字 𝕏 ☃", "ﬁne ½ Ａ１ ① e\u0301 \u00a0x\u200b", "x" * 3000, "\0nul", "한국어 ㎏"]


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_NAME)


def test_ids_spans_and_decoding(documents, model_path):
    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    rows = [*enumerate(TEXTS), (50, None), (50, TEXTS[5]), (None, TEXTS[5])]
    got = pieces.encode_documents(documents(rows), model_path).collect()
    assert len(got) == len(rows)
    for row, (_, text) in zip(got, rows):
        text = text or ""
        assert row.ids == library.encode(text)
        assert row.decoded == library.decode(row.ids)
        parts = [text.encode()[a:b] for a, b in zip(row.starts, row.starts[1:])]
        assert b"".join(parts) == text.encode()
        assert [p.replace(b" ", "▁".encode()) for p in parts][1:] == [
            bytes([int(x[3:5], 16)]) if x.startswith("<0x") else x.encode() for x in map(library.id_to_piece, row.ids)][1:]
    assert pieces.encode_documents(documents([]), model_path).count() == 0


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc", "nmt_nfkc_cf"])
@pytest.mark.parametrize("squeeze", [False, True])
def test_character_map(model_path, rule, squeeze):
    """A model with a real character map: the library's rules put into the given model."""
    with open(model_path, "rb") as file:
        proto = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    rules = sentencepiece.SentencePieceNormalizer(rule_name=rule)
    spec = sentencepiece_model_pb2.ModelProto.FromString(rules.serialized_model_proto()).normalizer_spec
    proto.normalizer_spec.precompiled_charsmap = spec.precompiled_charsmap
    proto.normalizer_spec.remove_extra_whitespaces = squeeze
    encoder = pieces.Encoder(proto.SerializeToString())
    random.seed(7)
    letters = list("ab  é½ﬁＡ①㎏\u0301\u200b\u00a0한漢\t")
    for text in TEXTS[:-2] + ["".join(random.choices(letters, k=12)) for _ in range(500)]:
        normal, source = encoder.normalise(text.encode())
        assert normal.decode() == encoder.library.normalize(text)
        assert len(source) == len(normal) + 1 and (source[1:] >= source[:-1]).all()
        ids, starts = encoder.encode(text)
        assert len(starts) == len(ids) + 1
