import math
import os
import random
import struct
from pathlib import Path

import pytest
import sentencepiece
from hypothesis import example, given, settings
from hypothesis import strategies as st

from daybook.llm import queries
from daybook.llm.piece_model import (
    DEFAULT_MODEL,
    NORMAL,
    UNKNOWN,
    USER_DEFINED,
    read_piece_model,
)
from daybook.llm.pieces import decode_pieces, encode_pieces
from daybook.llm.transducer import Transducer
from daybook.operators.frames import local_frame
from tests.llm.corpus import (
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import bag

FRAGMENTS = [
    " ",
    "    ",
    "▁",
    "the",
    "in",
    "g",
    "a",
    "-",
    "=",
    "\n",
    "\t",
    "1",
    "é",
    "語",
    "🌱",
    "<s>",
]
SMALL_SCORES = {
    "▁": 1,
    "a": 2,
    "b": 3,
    "ab": 5,
    "ba": 7,
    "▁a": 11,
    "aba": 13,
    "bb": 17,
    "b▁": 19,
}


@pytest.fixture(scope="module")
def model():
    return read_piece_model()


@pytest.fixture(scope="module")
def transducer(model):
    return Transducer(model)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


def write_small_model(
    folder: Path, model_type: int, collapse_spaces: bool, add_prefix: bool, kind=NORMAL
) -> Path:
    """Write a hand-encoded SentencePiece model without byte fallback and return its path."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    def encode_piece(text: str, score: float, piece_type: int) -> bytes:
        return encode_field(
            1,
            encode_field(1, text.encode())
            + struct.pack("<BfBB", 21, score, 24, piece_type),
        )

    pieces = [
        encode_piece(text, -math.sqrt(cost + 20), kind)
        for text, cost in SMALL_SCORES.items()
    ]
    options = encode_field(2, bytes([24, model_type])) + encode_field(
        3, bytes([24, add_prefix, 32, collapse_spaces])
    )
    (folder / "small.model").write_bytes(
        encode_piece("<unk>", 0, UNKNOWN) + b"".join(pieces) + options
    )
    return folder / "small.model"


def encode_texts(transducer: Transducer, texts: list[str]) -> list[list[int]]:
    return [ids.tolist() for ids in transducer.encode(texts).each()]


def test_query_matches_sentencepiece_ids_and_round_trips(spark, sample, library):
    rows_by_id = {
        row.doc_id: row for row in queries.document_pieces(spark, sample).collect()
    }
    for document in read_table_rows(sample, "documents"):
        ids = library.encode(document["text"])
        assert rows_by_id.pop(document["doc_id"])[1:] == (ids, len(ids), True)
    assert not rows_by_id


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
    )
)
@example(
    texts=[" " * size + "x" for size in range(70)] + ["-" * size for size in range(70)]
)
@example(texts=[generate_text(400, seed=1).replace(" ", ""), "a" * 5001])
def test_shortest_path_matches_sentencepiece_segmentation(transducer, library, texts):
    assert encode_texts(transducer, texts) == library.encode(texts)


@pytest.mark.parametrize("prefix", [False, True])
@pytest.mark.parametrize("squeeze", [False, True])
@pytest.mark.parametrize("model_type", [1, 2], ids=["unigram", "bpe"])
def test_model_variants_match_sentencepiece(
    spark, tmp_path, model_type, squeeze, prefix
):
    path = write_small_model(tmp_path, model_type, squeeze, prefix)
    small_model = read_piece_model(path)
    reference = sentencepiece.SentencePieceProcessor(str(path))
    texts = [
        "",
        " ",
        "  ab  ba ",
        "abab",
        "abba b",
        "b a",
        "xy",
        "z",
        "axyb",
        "ab" * 6 + "a",
        "bb" * 40,
    ]
    ids = reference.encode(texts)
    for actual, expected in zip(encode_texts(Transducer(small_model), texts), ids):
        # Ignore order for unigram models: permutations of the same pieces have equal path cost.
        assert (
            actual == expected
            if small_model.by_merges
            else sorted(actual) == sorted(expected)
        )
    df = local_frame(spark, [[token_ids] for token_ids in ids], "token_ids array<int>")
    assert [
        row.decoded for row in decode_pieces(df, small_model).collect()
    ] == reference.decode(ids)


def test_character_map_normalization_matches_sentencepiece(tmp_path):
    """Combine the default vocabulary with the nmt_nfkc normalizer that most other models use."""
    normalizer = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    model_bytes = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()
    path = tmp_path / "mapped.model"
    path.write_bytes(model_bytes + normalizer.serialized_model_proto())

    rng = random.Random(0)
    alphabet = "ae  \t\n\x01\u00a0\u0301\u0308\u200bﬁ½Ａｶﾞ한\u1112\u1161\u11ab㍿¨🌱"
    texts = ["".join(rng.choices(alphabet, k=size % 20)) for size in range(2000)]
    reference = sentencepiece.SentencePieceProcessor(str(path))
    assert encode_texts(Transducer(read_piece_model(path)), texts) == reference.encode(
        texts
    )


def test_rejects_model_with_user_defined_pieces(tmp_path):
    with pytest.raises(ValueError, match="user-defined"):
        read_piece_model(write_small_model(tmp_path, 2, False, True, USER_DEFINED))


def test_decodes_special_and_invalid_token_ids(spark, model, library):
    hello_ids = library.encode("Hello")
    space_byte = 3 + ord(" ")
    invalid_byte = 3 + 0xFF
    sequences = [
        [1, *hello_ids, 2],
        [space_byte, *hello_ids],
        [*hello_ids, invalid_byte],
        [0],
        [],
    ]
    expected = [*library.decode(sequences), None, library.decode([0, 0, 0])]
    sequences += [None, [None, -1, 32_000]]
    df = local_frame(
        spark, [[token_ids] for token_ids in sequences], "token_ids array<int>"
    )
    assert [row.decoded for row in decode_pieces(df, model).collect()] == expected


def test_edge_case_rows_round_trip(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, " a\x00\r\n 𠀀 "),
        (3, " a\x00\r\n 𠀀 "),
        (4, "x" * 100_000),
    ]
    rows.append((None, generate_text(200_000, seed=2)))
    docs = with_conflicting_columns(documents(spark, rows))
    assert bag(
        decode_pieces(encode_pieces(docs, model), model), "doc_id", "decoded"
    ) == bag(rows)
    assert decode_pieces(encode_pieces(docs.limit(0), model), model).isEmpty()
