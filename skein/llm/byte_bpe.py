"""Byte-level BPE through a sentencepiece model that is written straight from the ranks.

Each token's bytes become printable characters, one per byte, and its rank, negated, the
piece's score.  Sentencepiece then merges the same pairs in the same order as byte-pair
encoding by rank does.  Nothing is trained and no text is normalised.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from skein.llm.chunks import REMEMBERED, chunks
from skein.llm.words import byte_slices, column

# How a text is cut before merging; merges never cross these pieces.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")

# One letter per byte, none of them white space.
_LETTERS = "".join(map(chr, range(0x4E00, 0x4F00)))
_TO_BYTE = {ord(c): i for i, c in enumerate(_LETTERS)}


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ranks of a file with a base64 token and its rank on each line."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: bytes | int) -> bytes:
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def build_model(ranks: dict[bytes, int]) -> bytes:
    """A serialised sentencepiece model whose piece ids are the ranks.

    The ranks must be 0, 1, 2, ... without a gap.  The id after the last is the piece for
    unknown characters, which whole bytes never need.
    """
    tokens = sorted(ranks, key=ranks.get)
    if [ranks[t] for t in tokens] != list(range(len(tokens))):
        raise ValueError("the ranks have gaps")
    pieces = []
    for rank, token in enumerate(tokens):
        text = token.decode("latin-1").translate(_LETTERS).encode()
        pieces.append(_field(1, _field(1, text) + b"\x15" + struct.pack("<f", -rank)))
    pieces.append(_field(1, _field(1, b"<unk>") + b"\x15" + struct.pack("<f", 0) + _field(3, 2)))
    none = 2**64 - 1  # -1: the model has no begin, end or padding piece
    trainer = (_field(3, 2) + _field(4, len(pieces)) + _field(40, len(tokens)) + _field(41, none)
               + _field(42, none) + _field(43, none))
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, normalizer)


class Codec:
    """Encodes texts to packed ids (little-endian, unsigned, 32 bits each) and back."""

    def __init__(self, model: bytes):
        import regex
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._bytes = [bytes(_TO_BYTE[ord(c)] for c in self._model.id_to_piece(i))
                       for i in range(self._model.get_piece_size() - 1)]
        self._whole = {token: i for i, token in enumerate(self._bytes)}
        self._known: dict[str, bytes] = {}

    def _learn(self, new: list[str]) -> None:
        if len(self._known) > REMEMBERED:
            self._known.clear()
        cut = [self._split(chunk) for chunk in new]
        pieces = list({piece for chunk in cut for piece in chunk})
        raw = [piece.encode() for piece in pieces]
        merged = self._model.encode([r.decode("latin-1").translate(_LETTERS) for r in raw],
                                    num_threads=1)
        packed = {}
        for piece, r, ids in zip(pieces, raw, merged):
            if r in self._whole:
                ids = [self._whole[r]]
            packed[piece] = struct.pack(f"<{len(ids)}I", *ids)
        for chunk, parts in zip(new, cut):
            self._known[chunk] = b"".join([packed[part] for part in parts])

    def encode(self, texts: list[str]) -> list[bytes]:
        cut = [chunks(text) for text in texts]
        missing = {chunk for text in cut for chunk in text if chunk not in self._known}
        if missing and len(self._known) > REMEMBERED:
            missing = {chunk for text in cut for chunk in text}
        self._learn(list(missing))
        return [b"".join(map(self._known.__getitem__, text)) for text in cut]

    def decode(self, packed: list[bytes]) -> list[bytes]:
        return [b"".join(map(self._bytes.__getitem__, memoryview(ids).cast("I"))) for ids in packed]


@lru_cache(maxsize=2)
def _codec(model: bytes) -> Codec:
    return Codec(model)


def _apply(steps: list[tuple[str, str, str]], model):
    """Adds a column per step (method, source, target), all in one pass over the rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model.value)
        for batch in batches:
            for a, b in byte_slices(column(batch, steps[0][1]), 1 << 20):
                part = batch.slice(a, b - a)
                for method, source, target in steps:
                    empty = "" if method == "encode" else b""
                    out = getattr(codec, method)([x or empty for x in column(part, source).to_pylist()])
                    part = pa.record_batch([*part.columns, pa.array(out, pa.binary())],
                                           names=[*part.schema.names, target])
                yield part
    return run


def _with_columns(df: DataFrame, ranks_file: str, *steps: tuple[str, str, str]) -> DataFrame:
    model = df.sparkSession.sparkContext.broadcast(build_model(read_ranks(ranks_file)))
    targets = [target for _, _, target in steps]
    clean = df.drop(*targets)
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in clean.schema]
    return clean.mapInArrow(_apply(list(steps), model),
                            ", ".join(fields + [f"`{target}` binary" for target in targets]))


def encode_texts(df: DataFrame, ranks_file: str, text_col: str = "text",
                 ids_col: str = "token_ids") -> DataFrame:
    """``df`` with the packed token ids of each whole text: four bytes a token, little-endian
    and unsigned.  A null or empty text has none.  A column named ``ids_col`` is replaced."""
    return _with_columns(df, ranks_file, ("encode", text_col, ids_col))


def decode_ids(df: DataFrame, ranks_file: str, ids_col: str = "token_ids",
               bytes_col: str = "decoded") -> DataFrame:
    """``df`` with the bytes that packed token ids stand for; null ids give no bytes.  A column
    named ``bytes_col`` is replaced."""
    return _with_columns(df, ranks_file, ("decode", ids_col, bytes_col))


def round_trip(df: DataFrame, ranks_file: str, text_col: str = "text", ids_col: str = "token_ids",
               bytes_col: str = "decoded") -> DataFrame:
    """``encode_texts``, then ``decode_ids`` on the result, in one pass over the rows."""
    return _with_columns(df, ranks_file, ("encode", text_col, ids_col), ("decode", ids_col, bytes_col))
