"""Token counts of whole texts; the tokens themselves never leave the encoder.

A batch of rows holds a bounded number of bytes.  Its texts are cut at safe boundaries, so a
long text is no larger a piece of work than many short ones, and the distinct pieces that
were not counted before are encoded together.  A text's count is the sum over its pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from skein.llm.chunks import REMEMBERED, chunks
from skein.llm.words import byte_slices, column

BATCH_BYTES = 1 << 20


class Counter:
    """Counts tokens under one tokenizer definition."""

    def __init__(self, definition: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        pieces = [chunks(text) for text in texts]
        known = self._known
        if len(known) > REMEMBERED:
            known.clear()
        new = list({piece for text in pieces for piece in text if piece not in known})
        found = self._tokenizer.encode_batch_fast(new, add_special_tokens=False)
        known.update(zip(new, map(len, found)))
        return [sum(map(known.__getitem__, text)) for text in pieces]


@lru_cache(maxsize=2)
def _counter(definition: bytes) -> Counter:
    return Counter(definition)


def _count(text_col: str, definition):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition.value)
        for batch in batches:
            for a, b in byte_slices(column(batch, text_col), BATCH_BYTES):
                part = batch.slice(a, b - a)
                counts = counter.count([x or "" for x in column(part, text_col).to_pylist()])
                yield pa.record_batch([*part.columns, pa.array(counts, pa.int64())],
                                      names=[*part.schema.names, "n_tokens"])
    return run


def count_tokens(df: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """``df`` with ``n_tokens``, the tokens of the whole text under a byte-level tokenizer
    definition (a ``tokenizers`` JSON file, read on the driver and sent to the executors).

    No begin, end or padding tokens are added.  A special token's string inside a text counts
    as that token.  A null or empty text has no tokens.  An input column ``n_tokens`` is
    replaced.
    """
    with open(tokenizer_file, "rb") as f:
        definition = df.sparkSession.sparkContext.broadcast(f.read())
    clean = df.drop("n_tokens")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in clean.schema)
    return clean.mapInArrow(_count(text_col, definition), f"{fields}, n_tokens long")
