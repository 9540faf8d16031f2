import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece import sentencepiece_model_pb2 as messages

from revgraph.llm.pieces import (
    SPACE, PieceCoder, decode_pieces, encode_documents, encode_pieces, read_model)

TEXTS = ["The quick  brown fox.", "", None, " ", "   a", "b   ", "\n\tc\x00", "日本語 🎉 é",
         "<s> </s> <unk> <0x41>", "word " * 5000, "x" * 3000, "Ünïcode é   end"]


def unigram_model():
    """A small made-up unigram model with byte pieces, which cleans white space."""
    model = messages.ModelProto()
    model.trainer_spec.model_type = messages.TrainerSpec.UNIGRAM
    model.trainer_spec.byte_fallback = True
    model.normalizer_spec.name = "identity"
    model.normalizer_spec.add_dummy_prefix = True
    model.normalizer_spec.remove_extra_whitespaces = True
    types = messages.ModelProto.SentencePiece
    pieces = [("<unk>", 0, types.UNKNOWN), ("<s>", 0, types.CONTROL), ("</s>", 0, types.CONTROL)]
    pieces += [(f"<0x{k:02X}>", 0, types.BYTE) for k in range(256)]
    words = [SPACE, "a", "b", "ab", SPACE + "ab", "c", "abc", SPACE + "a", "bc"]
    pieces += [(w, -1.5 - 0.37 * k, types.NORMAL) for k, w in enumerate(words)]
    for piece, score, kind in pieces:
        model.pieces.add(piece=piece, score=score, type=kind)
    return model.SerializeToString()


def test_round_trip_and_parity(spark):
    rows = [(k, text, k) for k, text in enumerate(TEXTS)]
    df = spark.createDataFrame(rows, "doc_id bigint, text string, piece_ids int").repartition(2)
    library = SentencePieceProcessor(model_proto=read_model())
    found = {r["doc_id"]: r for r in encode_documents(df, read_model()).collect()}
    for k, text in enumerate(TEXTS):
        assert found[k]["piece_ids"] == library.encode(text or "")
        assert found[k]["same_as_library"] and found[k]["restored"]
        assert found[k]["n_pieces"] == len(found[k]["piece_ids"])


@pytest.mark.parametrize("text", ["abc ab", " a  bc ", "abcabcab", "a é c", "cab\nab", ""])
def test_unigram_scores_and_byte_pieces(text):
    model = unigram_model()
    ids = PieceCoder(model).encode([text])
    assert ids[0].tolist() == SentencePieceProcessor(model_proto=model).encode(text)
    assert PieceCoder(model).decode(ids)[0] == " ".join(text.split(" ")).strip().replace("  ", " ")


def test_decoding_a_column(spark):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string")
    found = decode_pieces(encode_pieces(df, read_model()), read_model()).collect()
    assert all(r["decoded"] == (r["text"] or "") for r in found) and len(found) == len(TEXTS)


def test_no_rows(spark):
    df = spark.createDataFrame([], "doc_id bigint, text string")
    assert encode_documents(df, read_model()).count() == 0
