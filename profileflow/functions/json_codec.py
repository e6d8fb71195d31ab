"""JSON encoding and decoding of records, kept on the JVM.

`strict_document` parses text as exactly one JSON value into a Variant, which
keeps the difference between a missing key (SQL null from a path lookup) and a
JSON null (a Variant null). `parse_record` is the consumer's permissive parse:
it never rejects a message and turns broken input into all-null fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Options that keep microseconds of timestamps when records go through JSON text.
TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def strict_document(text: Column) -> Column:
    """Variant of `text` when it is one valid JSON value and nothing else, else null.

    Spark's JSON-to-Variant parser stops after the first value and ignores any
    text behind it. To reject trailing text, the input is parsed inside an array
    followed by a sentinel string, the SHA-1 of the input itself: the result is
    an array of two whose second element is that sentinel only when the whole
    input was a single value, since no text can contain its own hash. The input
    is parsed once.
    """
    sentinel = F.sha1(F.encode(text, "UTF-8"))
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]')))
    parts = F.try_variant_get(wrapped, "$", "array<variant>")
    whole = F.try_variant_get(F.try_element_at(parts, F.lit(2)), "$", "string") == sentinel
    # Both uses of `parts` are evaluated unconditionally, so the parse is shared
    # between them; the index is null, and so is the result, unless whole.
    return F.try_element_at(parts, F.when(whole, F.lit(1)))


def decode_value(value: Column) -> Column:
    """Message bytes as UTF-8 text; null stays null, nothing is trimmed."""
    return value.cast("string")


def parse_record(text: Column, schema: T.StructType, options: dict | None = None) -> Column:
    """Permissive parse of one JSON object into `schema`.

    Keys match case-sensitively, single quotes are accepted, text after the
    object is ignored, a repeated key keeps its last value and a non-string
    value becomes its compact JSON text. Anything else, including null, empty
    and non-object input, gives a struct of nulls rather than an error.
    """
    return F.from_json(text, schema, options or {})


def encode_record(fields: list[Column] | tuple[Column, ...], options: dict | None = None) -> Column:
    """UTF-8 JSON bytes of one object with the given fields, in order, nulls written."""
    opts = {"ignoreNullFields": "false"}
    opts.update(options or {})
    return F.encode(F.to_json(F.struct(*fields), opts), "UTF-8")
