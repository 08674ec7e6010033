"""Encode and decode SentencePiece token ids without a shuffle. See ``transducer`` for the algorithm."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattmill.llm.arrays import (
    enumerate_groups,
    flatten,
    make_list_array,
    counts_to_offsets,
)
from wattmill.llm.blocks import Columns, with_computed_columns
from wattmill.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)
from wattmill.llm.transducer import Transducer
from wattmill.llm.words import from_byte_buffer, to_byte_buffer

_MAX_CACHE_BYTES = 8 * 2**20
_SPECIAL_TOKEN_TEXT = {CONTROL: "", UNKNOWN: " ⁇ "}


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Tokenize each text with a local model file, adding ``token_ids``, ``n_tokens`` and ``lossless``.

    No BOS or EOS token is added, and special token names are treated as plain text. A null or empty text has no tokens.
    ``lossless`` is true if the ids decode to the original text. With byte fallback, this holds unless normalisation
    changed the text: for example, the space mark U+2581 decodes as a space, and character maps are not reversed.
    """
    model = PieceModel.read(model_path)
    encoder, decoder = Encoder(model), Decoder(model)

    def encode_block(block: pa.RecordBatch) -> Columns:
        ids = encoder.encode(block["text"])
        lossless = pc.equal(decoder.decode(ids), block["text"].fill_null(""))
        return {
            "token_ids": ids,
            "n_tokens": pc.list_value_length(ids),
            "lossless": lossless,
        }

    schema = "token_ids array<int>, n_tokens bigint, lossless boolean"
    return with_computed_columns(
        docs, encode_block, schema, text=F.make_valid_utf8("text")
    )


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``token_ids`` into a new ``decoded_text`` column.

    A null list decodes to an empty string. Control tokens are dropped, null or out-of-range ids map to the unknown
    token, and invalid UTF-8 is replaced with U+FFFD.
    """
    decoder = Decoder(PieceModel.read(model_path))
    ids = F.col("token_ids").cast("array<bigint>")

    def decode_block(block: pa.RecordBatch) -> Columns:
        return {"decoded_text": decoder.decode(block["ids"])}

    return with_computed_columns(
        df,
        decode_block,
        "decoded_text string",
        ids=ids,
        weight=4 * F.array_size(ids).cast("long"),
    )


class Encoder:
    """Runs each distinct word through the transducer once and stores the results in a bounded cache."""

    def __init__(self, model: PieceModel) -> None:
        self.transducer = Transducer(model)
        self.known_words = pa.array([], pa.binary())
        self.known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = to_byte_buffer(self.transducer.normaliser.normalise(texts))
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.transducer.splits_at_words:
            is_boundary[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = from_byte_buffer(data, boundaries).dictionary_encode()
        ids, sizes = flatten(self._ids_of(words.dictionary).take(words.indices))
        ids = ids.to_numpy()
        offsets = counts_to_offsets(sizes)[np.searchsorted(boundaries, offsets)]
        if self.transducer.byte_ids is None:
            # Without byte fallback, collapse consecutive unknown characters into one token.
            keep_mask = np.ones(len(ids) + 1, bool)
            keep_mask[1:-1] = (ids[1:] != self.transducer.unknown) | (
                ids[:-1] != self.transducer.unknown
            )
            keep_mask[offsets] = True
            ids = ids[keep_mask[:-1]]
            offsets = counts_to_offsets(keep_mask)[offsets]
        return make_list_array(ids, offsets)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        word_idx = pc.index_in(self.known_words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)
        uncached_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self.known_words) + np.arange(
            len(uncached_words)
        )
        ids = pa.concat_arrays(
            [self.known_ids, self.transducer.transduce(uncached_words)]
        )
        if self.known_words.nbytes + uncached_words.nbytes <= _MAX_CACHE_BYTES:
            self.known_words, self.known_ids = (
                pa.concat_arrays([self.known_words, uncached_words]),
                ids,
            )
        return ids.take(cache_idx)


class Decoder:
    """Inverts the transducer deterministically by mapping each token id to its bytes."""

    def __init__(self, model: PieceModel) -> None:
        surfaces = [
            (
                bytes([int(text[1:-1], 16)])
                if kind == BYTE
                else _SPECIAL_TOKEN_TEXT.get(kind, text).encode()
            )
            for text, kind in zip(model.texts, model.kinds)
        ]
        strip_leading_space = model.adds_space or model.collapses_spaces
        # A text's first piece drops the space added by the normaliser. These variants are stored after the others.
        leading_surfaces = [
            (
                surface.removeprefix(b" ")
                if strip_leading_space and kind in (NORMAL, USER_DEFINED)
                else surface
            )
            for surface, kind in zip(surfaces, model.kinds)
        ]
        self.surfaces = pa.array(surfaces + leading_surfaces)
        self.unknown = model.kinds.index(UNKNOWN)
        # A model that collapses spaces also skips standalone space tokens at the start of a text.
        self.is_visible = np.array(
            [
                bool(surface)
                for surface in (
                    leading_surfaces if model.collapses_spaces else surfaces
                )
            ]
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        ids, sizes = flatten(token_ids)
        ids = ids.fill_null(-1).to_numpy()
        offsets = counts_to_offsets(sizes)
        ids = np.where((ids >= 0) & (ids < len(self.is_visible)), ids, self.unknown)
        visible_indices = np.append(np.flatnonzero(self.is_visible[ids]), len(ids))
        first_visible = visible_indices[np.searchsorted(visible_indices, offsets[:-1])]
        row_idx, position = enumerate_groups(
            np.minimum(first_visible + 1, offsets[1:]) - offsets[:-1]
        )
        ids[offsets[row_idx] + position] += len(self.is_visible)
        data, byte_offsets = to_byte_buffer(self.surfaces.take(ids))
        texts = from_byte_buffer(data, byte_offsets[offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )
