"""A slow, row-by-row reference implementation of the Avro spec for testing the vectorised codec."""

import base64
import datetime as dt
import io
import json
import re

EPOCH = dt.datetime(1970, 1, 1)
TIMESTAMP_UNITS = {
    "timestamp-millis": dt.timedelta(milliseconds=1),
    "timestamp-micros": dt.timedelta(microseconds=1),
}


def encode_varint(number: int) -> bytes:
    zigzag = 2 * number if number >= 0 else -2 * number - 1
    encoded = bytearray()
    while zigzag >= 128:
        zigzag, low_bits = divmod(zigzag, 128)
        encoded.append(low_bits + 128)
    return bytes([*encoded, zigzag])


def write(schema, value) -> bytes:
    """Encode `value` using the Avro `schema`, given as parsed JSON."""
    if isinstance(schema, list):
        branch = next(
            n
            for n, avro_type in enumerate(schema)
            if (avro_type == "null") == (value is None)
        )
        return encode_varint(branch) + write(schema[branch], value)
    if schema == "null":
        return b""
    if schema == "string":
        return encode_varint(len(value.encode())) + value.encode()
    if schema in ("int", "long"):
        return encode_varint(value)
    if schema["type"] == "record":
        return b"".join(
            write(f["type"], value.get(f["name"])) for f in schema["fields"]
        )
    if schema["type"] == "enum":
        return encode_varint(schema["symbols"].index(value))
    return encode_varint((value - EPOCH) // TIMESTAMP_UNITS[schema["logicalType"]])


def _read_bytes(stream: io.BytesIO, size: int) -> bytes:
    if not 0 <= size <= len(stream.getvalue()) - stream.tell():
        raise ValueError("the record is cut off")
    return stream.read(size)


def _read_varint(stream: io.BytesIO, low: int = -(2**63), high: int = 2**63) -> int:
    zigzag = 0
    for position in range(10):
        byte = _read_bytes(stream, 1)[0]
        zigzag += byte % 128 * 128**position
        number = zigzag // 2 if zigzag % 2 == 0 else -(zigzag + 1) // 2
        if byte < 128 and low <= number < high:
            return number
        if byte < 128:
            break
    raise ValueError("the number is out of range")


def read(schema, stream: io.BytesIO):
    """Decode the next value using the Avro `schema`. Raise `ValueError` if it is truncated or invalid."""
    if isinstance(schema, list):
        return read(schema[_read_varint(stream, 0, len(schema))], stream)
    if schema == "null":
        return None
    if schema == "string":
        return _read_bytes(stream, _read_varint(stream)).decode()
    if schema == "int":
        return _read_varint(stream, -(2**31), 2**31)
    if schema == "long":
        return _read_varint(stream)
    if schema["type"] == "record":
        return {
            field["name"]: read(field["type"], stream) for field in schema["fields"]
        }
    if schema["type"] == "enum":
        return schema["symbols"][_read_varint(stream, 0, len(schema["symbols"]))]
    return EPOCH + _read_varint(stream) * TIMESTAMP_UNITS[schema["logicalType"]]


def declare(fields) -> dict:
    """Build an Avro record schema from stockflow `Field` objects."""

    def to_avro_type(field):
        avro_type = field.kind
        if avro_type in TIMESTAMP_UNITS:
            avro_type = {"type": "long", "logicalType": avro_type}
        elif avro_type == "enum":
            avro_type = {
                "type": "enum",
                "name": field.name,
                "symbols": list(field.symbols),
            }
        return {None: avro_type, 0: ["null", avro_type], 1: [avro_type, "null"]}[
            field.null_branch
        ]

    avro_fields = [
        {"name": field.name, "type": to_avro_type(field)} for field in fields
    ]
    return {"type": "record", "name": "Value", "fields": avro_fields}


def load_registry_schemas(registry) -> dict[int, dict]:
    """Return the parsed schemas from a schema registry export, keyed by schema ID."""
    return {
        row["schema_id"]: json.loads(row["schema_json"]) for row in registry.to_pylist()
    }


def frame_message(schema_id: int, payload: bytes, magic: int = 0) -> str:
    return base64.b64encode(
        bytes([magic]) + schema_id.to_bytes(4, "big") + payload
    ).decode()


def decode_message(
    text: str | None, schemas: dict[int, dict]
) -> tuple[str, int | None, dict]:
    """Decode a base64-encoded message and return its status, schema ID and fields."""
    if text is None:
        return "null_value", None, {}
    if len(text) % 4 or not re.fullmatch("[A-Za-z0-9+/]*={0,2}", text):
        return "bad_base64", None, {}
    message = base64.b64decode(text)
    if len(message) < 5:
        return "too_short", None, {}
    if message[0]:
        return "bad_magic", None, {}
    schema_id = int.from_bytes(message[1:5], "big")
    if schema_id not in schemas:
        return "unknown_schema", schema_id, {}
    try:
        fields = read(schemas[schema_id], io.BytesIO(message[5:]))
    except ValueError:
        return "bad_payload", schema_id, {}
    return "ok", schema_id, {"min_stock": 0, **fields} if "sku" in fields else fields
