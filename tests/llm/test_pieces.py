"""Ids, spans and decoded texts against the library, on texts made up for the test."""

import numpy as np
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as formats

from cohortlab.llm import pieces, token_counts

TEXTS = [
    None, "", " ", "   ", "a", " a  b ", "\n", "▁", "▁▁x", "Hello  world", "<s> </s> <unk> <0x0A>", "ﬁne ① Ｆｕｌｌ　ｗｉｄｔｈ", "Å é é",
    "a¨ b ¨", "漢字かな \U0001F600‍ ok", "x\x00y\x01", "\x01", " \x01 ", "½ ™ ㌔", "tab\tand\r\nline", "ab " * 50, "한국어 각", "no-break space　 end ",
]


@pytest.fixture(scope="module")
def path():
    return token_counts.tokenizer_path("piece_bpe_32k.model")


def changed_model(path, target, rule, **rules):
    """The model with the library's own ``rule`` as its character map, written to ``target``."""
    model = formats.ModelProto.FromString(open(path, "rb").read())
    found = formats.NormalizerSpec.FromString(SentencePieceNormalizer(rule_name=rule).serialized_normalizer_spec())
    model.normalizer_spec.precompiled_charsmap = found.precompiled_charsmap
    for name, value in rules.items():
        setattr(model.normalizer_spec, name, value)
    target.write_bytes(model.SerializeToString())
    return str(target)


def encoded(model, texts):
    data = [(t or "").encode() for t in texts]
    return model.encode(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))


def agrees(path, texts):
    library, model = SentencePieceProcessor(model_file=path), pieces.Model(path)
    ids, starts, before = encoded(model, texts)
    for text, a, b in zip(texts, before[:-1], before[1:], strict=True):
        want = library.encode((text or "").encode(), return_type="offset_mapping")
        assert ids[a:b].tolist() == want["ids"], repr(text)
        assert starts[a:b].tolist() == [x for x, _ in want["offsets"]], repr(text)
        assert model.decode(ids[a:b]) == library.decode(want["ids"])


def test_given_model(path):
    agrees(path, TEXTS)


@pytest.mark.parametrize("squeeze", [False, True])
@pytest.mark.parametrize("rule", ["nmt_nfkc", "nfkc_cf"])
def test_longest_replacements_of_a_character_map(path, tmp_path, rule, squeeze):
    changed = changed_model(path, tmp_path / "m.model", rule, remove_extra_whitespaces=squeeze)
    for texts in (TEXTS, [""], [" ", None]):
        agrees(changed, texts)


@pytest.mark.parametrize("squeeze", [False, True])
def test_long_texts_in_runs(path, tmp_path, squeeze, monkeypatch):
    monkeypatch.setattr(pieces, "RUN_BYTES", 64)
    monkeypatch.setattr(pieces, "DECODED_IDS", 16)
    changed = changed_model(path, tmp_path / "m.model", "nmt_nfkc", remove_extra_whitespaces=squeeze)
    long = ["".join(t or "" for t in TEXTS) * 3, "word  and ﬁ " * 40 + "  ", "", "x" * 300, "é " * 100]
    for model in (path, changed):
        agrees(model, long + TEXTS + long)


def test_rows_without_text_and_empty_tables(spark, path):
    kind = "doc_id long, text string, ids string"  # a column named like a result
    docs = spark.createDataFrame([(None, "a b", "x"), (1, None, "x"), (1, "", None), (2, "a b", "x")], kind)
    found = pieces.encode_pieces(docs, path).collect()
    assert sorted((r.doc_id or 0, r.starts, r.decoded) for r in found) == [(0, [0, 1], "a b"), (1, [], ""), (1, [], ""), (2, [0, 1], "a b")]
    assert pieces.encode_pieces(docs.limit(0), path).count() == 0
