"""Message wire format: magic byte 0, a four-byte big-endian schema ID, then the record payload.

Messages are stored as base64 text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAGIC_BYTE = 0
HEADER_BYTES = 5


def is_strict_base64(text: Column) -> Column:
    """Check for standard, padded base64 with no whitespace. Spark's own decoder is more lenient."""
    return (F.octet_length(text) % 4 == 0) & text.rlike(r"\A[A-Za-z0-9+/]*+={0,2}\z")


def from_base64(text: Column) -> Column:
    """Decode strict base64 text to bytes, returning null for invalid input."""
    return F.when(is_strict_base64(text), F.unbase64(text))


def to_base64(data: Column) -> Column:
    """Encode bytes as padded base64 without line breaks."""
    return F.replace(F.base64(data), F.lit("\r\n"))


def frame_record(schema_id: int, record: Column) -> Column:
    """Prepend the wire format header to a binary record. A null record (tombstone) stays null."""
    return F.concat(F.lit(bytes([MAGIC_BYTE]) + schema_id.to_bytes(4, "big")), record)


def _read_unsigned_int(data: Column, position: int, length: int) -> Column:
    return F.conv(F.hex(F.substring(data, position, length)), 16, 10).cast("long")


def extract_magic_byte(message: Column) -> Column:
    """Return the first byte of a message."""
    return _read_unsigned_int(message, 1, 1).cast("int")


def extract_schema_id(message: Column) -> Column:
    """Return the schema ID from the message header."""
    return _read_unsigned_int(message, 2, 4)


def extract_payload(message: Column) -> Column:
    """Return the bytes that follow the message header."""
    return F.substr(message, F.lit(HEADER_BYTES + 1))


def frame_status(text: Column, message: Column) -> Column:
    """Return a message's first validation error, or 'ok'. `message` must be `from_base64(text)`."""
    return (
        F.when(text.isNull(), "null_value")
        .when(message.isNull(), "bad_base64")
        .when(F.octet_length(message) < HEADER_BYTES, "too_short")
        .when(F.substring(message, 1, 1) != F.lit(bytes([MAGIC_BYTE])), "bad_magic")
        .otherwise("ok")
    )
