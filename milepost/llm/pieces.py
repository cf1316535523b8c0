"""SentencePiece encoding with byte offsets into the original text, and decoding.

The normaliser records the source offset of each character. The ``sentencepiece`` library, with its
own normalisation disabled, tokenises the normalised words. Cumulative token lengths are then mapped
through that alignment to byte spans in the source text.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, lit, transform
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from milepost.llm.batches import to_list_array, map_batches, iter_chunk_slices
from milepost.llm.corpus import text_or_empty
from milepost.llm.normaliser import SPACE_MARK, AlignedText, Normaliser
from milepost.operators.sizing import repartition_if_small

DEFAULT_MODEL = "piece_bpe_32k.model"

# Chunk size in bytes (each distinct word is tokenised once per chunk), and maximum words per SentencePiece call.
_BYTES_AT_ONCE, _WORDS_PER_CALL = 2**22, 64

_SPACE, _MARK = ord(" "), SPACE_MARK.encode()


class PieceCodec:
    """Encodes and decodes text with a serialised SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        piece_types = sentencepiece_model_pb2.ModelProto.SentencePiece
        user_symbols = [
            piece.piece
            for piece in proto.pieces
            if piece.type == piece_types.USER_DEFINED
        ]
        self._normalise = Normaliser(
            proto.normalizer_spec,
            user_symbols,
            proto.trainer_spec.treat_whitespace_as_suffix,
        )
        self._decoder = SentencePieceProcessor(model_proto=model)

        no_norm_proto = sentencepiece_model_pb2.ModelProto(
            pieces=proto.pieces, trainer_spec=proto.trainer_spec
        )
        no_norm_proto.normalizer_spec.escape_whitespaces = (
            proto.normalizer_spec.escape_whitespaces
        )
        no_norm_proto.normalizer_spec.add_dummy_prefix = (
            no_norm_proto.normalizer_spec.remove_extra_whitespaces
        ) = False
        self._segmenter = SentencePieceProcessor(
            model_proto=no_norm_proto.SerializeToString()
        )

        # A byte token counts as one character unless it is a UTF-8 continuation byte.
        is_byte = np.array([piece.type == piece_types.BYTE for piece in proto.pieces])
        vocab = [piece.piece for piece in proto.pieces]
        self._continues = is_byte & np.array(
            ["<0x80>" <= token <= "<0xBF>" for token in vocab]
        )
        self._characters = np.where(
            is_byte, ~self._continues, [len(token) for token in vocab]
        )

        # BPE merges can't cross word boundaries unless a token has a space after a non-space character.
        self._splits_at_words = (
            proto.trainer_spec.model_type == proto.trainer_spec.BPE
            and proto.trainer_spec.byte_fallback
            and proto.normalizer_spec.escape_whitespaces
            and not any(SPACE_MARK in token.lstrip(SPACE_MARK) for token in vocab)
        )

    def encode(self, sources: Sequence[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return ``(ids, bounds)`` for each UTF-8 text, where token ``n`` covers ``source[bounds[n]:bounds[n + 1]]``.

        If a source character produces several tokens, the last one covers it and the others have empty spans.
        """
        normalised = list(map(self._normalise, sources))
        texts = [aligned.text for aligned in normalised]
        segmented = (
            self._segment_by_word(texts)
            if self._splits_at_words
            else map(self._segment, texts)
        )
        return [
            (ids, self._bounds(ids, aligned))
            for ids, aligned in zip(segmented, normalised)
        ]

    def decode(self, ids: np.ndarray) -> str:
        return self._decoder.decode(ids) if len(ids) else ""

    def knows(self, ids: np.ndarray) -> bool:
        return bool(np.all((ids >= 0) & (ids < len(self._characters))))

    def _segment(self, text: bytes) -> np.ndarray:
        return np.asarray(
            self._segmenter.encode_as_numpy(text) if text else [], np.int32
        )

    def _segment_by_word(self, texts: list[bytes]) -> list[np.ndarray]:
        texts = [text.replace(_MARK, b" ") for text in texts]
        data = np.frombuffer(b"".join(texts), np.uint8)
        text_starts = np.cumsum([0, *map(len, texts)])
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1], is_word_start[text_starts] = (data[1:] == _SPACE) & (
            data[:-1] != _SPACE
        ), True
        starts = np.flatnonzero(is_word_start)
        buffers = [None, pa.py_buffer(starts), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_string(), len(starts) - 1, buffers
        ).dictionary_encode()
        ids = self._segment_words(words.dictionary).take(words.indices)
        return np.split(
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(starts, text_starts[1:-1])],
        )

    def _segment_words(self, words: pa.Array) -> pa.LargeListArray:
        """Tokenise words in batches. Words can share a batch if each has a leading space and no trailing space."""
        starts = np.cumsum(np.append(0, pc.binary_length(words)))
        word_bytes = words.buffers()[2].to_pybytes()
        is_space = np.frombuffer(word_bytes, np.uint8) == _SPACE
        is_batch_start = np.append(
            ~is_space[starts[:-1]] | is_space[starts[:-1] - 1], True
        )
        is_batch_start[::_WORDS_PER_CALL] = True
        batches = [
            word_bytes[start:end]
            for start, end in pairwise(starts[is_batch_start].tolist())
        ]
        ids = np.concatenate([self._segment(batch) for batch in batches or [b""]])
        token_starts = self._first_characters(ids, self._characters.take(ids))
        word_starts = np.cumsum(np.append(0, pc.utf8_length(words)))
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_starts, word_starts), ids
        )

    def _bounds(self, ids: np.ndarray, aligned: AlignedText) -> np.ndarray:
        char_counts = self._characters.take(ids)
        unk_indices = np.flatnonzero(ids == self._segmenter.unk_id())
        if len(unk_indices):
            tokens = self._segmenter.encode(aligned.text.decode(), out_type=str)
            char_counts[unk_indices] = [len(tokens[index]) for index in unk_indices]
        return np.append(
            aligned.origins.take(self._first_characters(ids, char_counts)),
            aligned.origins[-1],
        )

    def _first_characters(self, ids: np.ndarray, char_counts: np.ndarray) -> np.ndarray:
        """Return each token's starting character offset in the normalised text."""
        return np.cumsum(char_counts) - char_counts - self._continues.take(ids)


def load_model(path: str | None = None) -> bytes:
    """Read a ``.model`` file, defaulting to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"give a model's path, or set TOKENIZER_DIR to the folder that holds {DEFAULT_MODEL}"
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()


def encode_texts(
    documents: DataFrame,
    model: bytes,
    keep: Sequence[str] = ("doc_id",),
    decode: bool = False,
) -> DataFrame:
    """Tokenise ``text``, returning the ``keep`` columns plus ``ids`` and ``bounds`` from :meth:`PieceCodec.encode`.

    If ``decode`` is set, the round-tripped text is appended as ``decoded``. No BOS or EOS tokens are
    added. Each row is encoded independently and in full, including duplicates and rows with nulls;
    null text is treated as empty and produces no ids. Other columns are dropped, as are ``keep``
    columns whose names collide with an output column. Empty input returns no rows.
    """
    result_schema = StructType.fromDDL(
        "ids array<int>, bounds array<int>" + ", decoded string" * decode
    )
    passthrough = documents.select(*keep).drop(*result_schema.names)
    inputs = repartition_if_small(
        documents.select(*passthrough.columns, text_or_empty().alias("_source")),
        "_source",
    )
    encode = partial(
        _encode_batches,
        model=documents.sparkSession.sparkContext.broadcast(model),
        decode=decode,
    )
    return map_batches(
        inputs, encode, StructType([*passthrough.schema, *result_schema])
    )


def decode_ids(
    encoded: DataFrame, model: bytes, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``ids``, returning the ``keep`` columns plus ``text``.

    The text is null if the array is null, or contains a null or an out-of-vocabulary id.
    """
    passthrough = encoded.select(*keep).drop("text")
    ids = coalesce(
        transform("ids", lambda token_id: coalesce(token_id, lit(-1))), array(lit(-1))
    )
    decode = partial(
        _decode_batches, model=encoded.sparkSession.sparkContext.broadcast(model)
    )
    schema = StructType([*passthrough.schema]).add("text", "string")
    return map_batches(
        encoded.select(*passthrough.columns, ids.alias("_source")), decode, schema
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], model: Broadcast, decode: bool
) -> Iterator[pa.RecordBatch]:
    codec = None
    for batch in batches:
        codec = codec or PieceCodec(model.value)
        for chunk in iter_chunk_slices(batch["_source"], _BYTES_AT_ONCE):
            ids, bounds = zip(
                *codec.encode(batch["_source"][chunk].cast(pa.binary()).to_pylist())
            )
            result = (
                batch[chunk]
                .append_column("ids", to_list_array(ids))
                .append_column("bounds", to_list_array(bounds))
            )
            if decode:
                result = result.append_column(
                    "decoded", pa.array(map(codec.decode, ids), pa.string())
                )
            yield result.drop_columns(["_source"])


def _decode_batches(
    batches: Iterator[pa.RecordBatch], model: Broadcast
) -> Iterator[pa.RecordBatch]:
    codec = None
    for batch in batches:
        codec = codec or PieceCodec(model.value)
        id_arrays = (row.values.to_numpy() for row in batch["_source"])
        texts = pa.array(
            [codec.decode(ids) if codec.knows(ids) else None for ids in id_arrays],
            pa.string(),
        )
        yield batch.append_column("text", texts).drop_columns(["_source"])
