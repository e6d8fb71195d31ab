"""Column functions: ids, JSON codec and address formatting, all JVM built-ins."""

from profileflow.functions.address import format_address
from profileflow.functions.json_codec import decode_value, encode_record, parse_record, strict_document

__all__ = [
    "decode_value",
    "encode_record",
    "format_address",
    "parse_record",
    "strict_document",
]
