"""Test the vectorised Avro codec against known byte sequences and a row-by-row reference codec."""

import io
import json

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from stockflow.records.fields import KINDS, MICROS, MILLIS, Field, parse_schema
from tests import plain_avro

SYMBOLS = ("in", "out", "adjust")
VALUES = {
    "int": (pa.int32(), st.integers(-(2**31), 2**31 - 1)),
    "long": (pa.int64(), st.integers(-(2**63), 2**63 - 1)),
    "string": (pa.string(), st.text() | st.just("long " * 4000)),
    "enum": (pa.string(), st.sampled_from(SYMBOLS)),
    MILLIS: (pa.timestamp("us"), st.datetimes()),
    MICROS: (pa.timestamp("us"), st.datetimes()),
}


def records(kinds=KINDS):
    field_specs = st.tuples(st.sampled_from(kinds), st.sampled_from([None, 0, 1]))
    return st.lists(field_specs, min_size=1, max_size=5).map(
        lambda specs: [
            Field(f"f{n}", kind, null_branch, SYMBOLS if kind == "enum" else ())
            for n, (kind, null_branch) in enumerate(specs)
        ]
    )


def reference_decode(fields, payload: bytes | None) -> dict | None:
    try:
        return plain_avro.read(plain_avro.declare(fields), io.BytesIO(payload or b""))
    except ValueError:
        return None


# Synthetic corrupt payloads, built from byte values that are significant in the Avro encoding.
FUZZ_BYTES = st.lists(
    st.sampled_from(b"\x00\x01\x02\x04\x7f\x80\xa9\xc3\xff"), max_size=14
).map(bytes)
OVERLONG_VARINTS = st.sampled_from(
    [b"\xff" * 9 + b"\x02", b"\x80" * 10 + b"\x00", b"\xfe" * 9 + b"\x01"]
)


@given(records())
def test_parse_schema_round_trips_fields(fields):
    assert parse_schema(json.dumps(plain_avro.declare(fields))) == fields


@pytest.mark.parametrize(
    "text",
    [
        "not json",
        '"string"',
        '{"fields": [{"name": "a"}]}',
        '{"fields": [{"name": "a", "type": {"type": "array"}}]}',
        '{"name": "Chain", "fields": [{"name": "next", "type": ["null", "Chain"]}]}',
    ],
)
def test_rejects_invalid_or_unsupported_schemas(text):
    with pytest.raises(ValueError):
        parse_schema(text)
