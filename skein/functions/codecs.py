"""Byte codecs for record keys and values.

Record keys written by int producers are 4-byte big-endian two's complement;
text keys and values are UTF-8.  Decoding never fails: invalid UTF-8 sequences
become U+FFFD, and a key that is not exactly four bytes has no int value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_31 = 1 << 31
_TWO_32 = 1 << 32


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(b: Column | str) -> Column:
    """Bytes as text, each invalid UTF-8 sequence replaced by U+FFFD."""
    return F.make_valid_utf8(_col(b).cast("string"))


def is_utf8(b: Column | str) -> Column:
    """True when the bytes are valid UTF-8 (null for null)."""
    return F.is_valid_utf8(_col(b).cast("string"))


def utf8_bytes(s: Column | str) -> Column:
    """Text as UTF-8 bytes; the empty string gives empty bytes."""
    return F.encode(_col(s), "UTF-8")


def int_to_be4(i: Column | str) -> Column:
    """An int as 4 big-endian bytes (two's complement); null stays null.

    ``hex`` of a negative bigint is its 16-digit two's complement, so the last
    eight hex digits of the zero-padded form are the 32-bit pattern.
    """
    padded = F.lpad(F.hex(_col(i).cast("bigint")), 16, "0")
    return F.unhex(F.substring(padded, 9, 8))


def be4_to_int(b: Column | str) -> Column:
    """4 big-endian bytes as a signed int; any other length (or null) gives null."""
    b = _col(b)
    unsigned = F.conv(F.hex(b), 16, 10).cast("bigint")
    signed = F.when(unsigned >= F.lit(_TWO_31), unsigned - F.lit(_TWO_32)).otherwise(unsigned)
    return F.when(F.octet_length(b) == 4, signed.cast("int"))
