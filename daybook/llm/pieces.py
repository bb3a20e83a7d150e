"""SentencePiece encoding and decoding between text and token ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.arrays import RaggedArray
from daybook.llm.batches import Texts, map_texts, slices_by_size, with_struct_fields
from daybook.llm.piece_model import BYTE, CONTROL, NORMAL, UNKNOWN, Piece, PieceModel
from daybook.llm.transducer import SPACE_MARK, Transducer

# SentencePiece's surface form for the unknown piece.
_UNKNOWN_TEXT = " ⁇ "


def _encode_texts(transducer: Transducer, texts: Texts) -> pa.ListArray:
    ids, offsets = transducer.encode(texts)
    null_mask = pa.array([text is None for text in texts])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids, mask=null_mask)


class _Decoder:
    """Decodes token ids by concatenating their surface bytes and stripping the dummy prefix."""

    def __init__(self, model: PieceModel):
        self.surfaces = pa.array(
            [self._surface(piece) for piece in model.pieces], pa.binary()
        )
        self.pieces = model.pieces
        self.unknown = [piece.kind for piece in model.pieces].index(UNKNOWN)
        self.dummy_prefix = model.dummy_prefix
        self.squeeze_spaces = model.squeeze_spaces

    @staticmethod
    def _surface(piece: Piece) -> bytes:
        if piece.kind == BYTE:
            return bytes([int(piece.text[1:-1], 16)])
        special = {CONTROL: "", UNKNOWN: _UNKNOWN_TEXT}
        return special.get(piece.kind, piece.text.replace(SPACE_MARK, " ")).encode()

    def texts(self, id_lists: pa.ListArray) -> pa.Array:
        ids, offsets = RaggedArray.from_arrow(id_lists)
        ids = np.where((ids >= 0) & (ids < len(self.pieces)), ids, self.unknown).astype(
            np.int32
        )
        joined = pc.binary_join(
            RaggedArray(self.surfaces.take(ids), offsets).to_arrow(), b""
        )
        texts = list(
            map(self._text, joined.to_pylist(), RaggedArray(ids, offsets).each())
        )
        return pa.array(
            texts, pa.string(), mask=id_lists.is_null().to_numpy(zero_copy_only=False)
        )

    def _text(self, surface: bytes, ids: np.ndarray) -> str:
        """Decode `surface`, stripping the leading spaces the normaliser would have added."""
        prefix_len = 0
        for piece in (self.pieces[i] for i in ids if self.pieces[i].kind != CONTROL):
            if self.dummy_prefix or self.squeeze_spaces:
                prefix_len += piece.kind == NORMAL and piece.text.startswith(SPACE_MARK)
            if piece.text != SPACE_MARK or not self.squeeze_spaces:
                break
        return surface[prefix_len:].decode(errors="replace")


def encode_pieces(
    docs: DataFrame, model: PieceModel, *, text: str = "text"
) -> DataFrame:
    """Add `token_ids`, the SentencePiece encoding of the full text, without BOS or EOS tokens.

    Null text yields null, and empty text an empty array. Out-of-vocabulary characters fall back to
    byte pieces if the model has them, otherwise to the unknown piece. Ties between shortest paths
    go to the longest final piece. Rows are encoded independently in linear time, without a shuffle.
    """
    transducer = Transducer(model)
    ids = map_texts(lambda texts: _encode_texts(transducer, texts), text, "array<int>")
    return docs.withColumn("token_ids", ids)


def decode_pieces(
    df: DataFrame, model: PieceModel, *, ids: str = "token_ids"
) -> DataFrame:
    """Add `decoded`, the text decoded from the token ids, or null for a null array.

    Control pieces produce no output. Null and out-of-range ids map to the unknown piece, and
    invalid UTF-8 bytes are replaced with U+FFFD.
    """
    decoder = _Decoder(model)

    @F.arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from (
                decoder.texts(batch[chunk])
                for chunk in slices_by_size(batch.value_lengths())
            )

    return df.withColumn("decoded", decode_batches(ids))


def round_trip_pieces(
    docs: DataFrame, model: PieceModel, *, text: str = "text"
) -> DataFrame:
    """Add `token_ids` and `decoded` in one pass, to check whether tokenization is lossless.

    With byte fallback and no whitespace collapsing, only U+2581 is lost: it decodes to a space.
    """
    transducer = Transducer(model)
    decoder = _Decoder(model)

    def encode_and_decode(texts: Texts) -> pa.StructArray:
        ids = _encode_texts(transducer, texts)
        return pa.StructArray.from_arrays(
            [ids, decoder.texts(ids)], ["token_ids", "decoded"]
        )

    round_trip = map_texts(
        encode_and_decode, text, "token_ids array<int>, decoded string"
    )
    return with_struct_fields(docs, round_trip)
