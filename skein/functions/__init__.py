"""Column expressions used across operators; all are built-in Spark expressions."""

from skein.functions.codecs import (be4_to_int, int_to_be4, is_utf8, utf8_bytes,
                                    utf8_text)
from skein.functions.text import WORD_LIST_3_5, in_word_list, tokens
from skein.functions.timebuckets import epoch_floor, micros

__all__ = [
    "WORD_LIST_3_5", "be4_to_int", "epoch_floor", "in_word_list", "int_to_be4",
    "is_utf8", "micros", "tokens", "utf8_bytes", "utf8_text",
]
