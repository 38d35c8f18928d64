"""Strict reading of record values that hold JSON."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skein.functions.codecs import is_utf8


def json_object(value: Column | str) -> Column:
    """Bytes as a variant if they are UTF-8 text of exactly one JSON object, else null.

    Spark's JSON parser stops at the end of the first value, so the text is parsed as the content
    of an array and of an object: whatever follows the value breaks at least one of the two.  An
    object that holds a name twice is not readable.
    """
    value = F.col(value) if isinstance(value, str) else value
    text = F.when(is_utf8(value), value.cast("string"))
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(in_array.isNotNull() & F.regexp_like(text, F.lit(r"^[ \t\n\r]*\{")),
                  F.try_variant_get(in_object, "$.v", "variant"))


def json_type(value: Column) -> Column:
    """Type of a variant: array, boolean, null, number, object or string."""
    kind = F.schema_of_variant(value)
    return (F.when(value.isNull(), None).when(F.startswith(kind, F.lit("ARRAY")), "array")
            .when(F.startswith(kind, F.lit("OBJECT")), "object").when(kind == "BOOLEAN", "boolean")
            .when(kind == "VOID", "null").when(kind == "STRING", "string").otherwise("number"))
