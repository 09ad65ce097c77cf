"""Tests for encoding, decoding and auditing framed messages, using a row-by-row reference codec."""

import base64
import datetime as dt
import io
import json

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from stockflow.audit.messages import (
    audit_frames,
    audit_message_keys,
    run_audit_round_trip,
)
from stockflow.expected import build_expected_sql
from stockflow.records.catalog import (
    ALERT_TOPIC,
    CHANGE_TOPICS,
    DOCUMENTED_FIELDS,
    STOCK_TOPIC,
)
from stockflow.records.decoding import decode_records
from stockflow.records.encoding import (
    encode_records,
    run_encode_alert_records,
    run_encode_change_records,
    run_encode_stock_records,
)
from stockflow.records.fields import MILLIS, Field, parse_schema
from stockflow.schemas import CHANGE_TABLES, topic_name
from stockflow.sources.tables import inline_table
from tests import plain_avro
from tests.support import query_duckdb, collect_sorted_rows, read_arrow_table

# Prefix of a warehouse record encoded with schema 100008: id 6, the code and a 25-byte name.
SITE_NAME = "Service Point Muara Teweh"
RECORD_START = (
    bytes.fromhex("00 000186a8 0c 0a") + b"SPMTW" + b"\x32" + SITE_NAME.encode()
)


def messages(spark, *values):
    rows = [
        {"msg_offset": n, "topic": "t", "value_b64": value}
        for n, value in enumerate(values)
    ]
    return inline_table(spark, "topic_records", rows)


def registry(spark, schemas: dict):
    rows = [
        {"schema_id": n, "schema_json": json.dumps(schema)}
        for n, schema in schemas.items()
    ]
    return inline_table(spark, "schema_registry", rows)


def reference_decode_messages(source) -> dict[tuple, tuple]:
    """Return each message's status, schema ID, fields and raw value, keyed by topic and offset."""
    schemas = plain_avro.load_registry_schemas(
        read_arrow_table(source, "schema_registry")
    )
    return {
        (row["topic"], row["msg_offset"]): (
            *plain_avro.decode_message(row["value_b64"], schemas),
            row["value_b64"],
        )
        for row in read_arrow_table(source, "topic_records").to_pylist()
    }


@pytest.fixture(scope="module")
def frame_of(small):
    schemas = plain_avro.load_registry_schemas(
        read_arrow_table(small, "schema_registry")
    )
    return lambda schema_id, row: plain_avro.frame_message(
        schema_id, plain_avro.write(schemas[schema_id], row)
    )


def test_topic_schemas_match_registry(small):
    rows = read_arrow_table(small, "schema_registry").to_pylist()
    schemas = {row["schema_id"]: parse_schema(row["schema_json"]) for row in rows}
    for topic in [*CHANGE_TOPICS.values(), STOCK_TOPIC, ALERT_TOPIC]:
        assert (schemas[topic.key_id], schemas[topic.value_id]) == (
            topic.key,
            topic.value,
        )


def test_encodes_known_bytes_and_flags_truncated_payload(spark):
    topic = CHANGE_TOPICS["warehouses"]._replace(value_id=100_008)
    warehouse_df = inline_table(
        spark, "warehouse_changes", [{"id": 6, "code": "SPMTW", "name": SITE_NAME}]
    )
    encoded = base64.b64decode(encode_records(warehouse_df, topic).first().value_b64)
    assert encoded == RECORD_START + bytes(5)

    truncated_df = messages(spark, base64.b64encode(RECORD_START).decode())
    assert collect_sorted_rows(audit_frames(truncated_df)) == [
        ("t", 0, "ok", 38, 0, 100_008, 33)
    ]
    registry_df = registry(spark, {100_008: plain_avro.declare(topic.value)})
    assert decode_records(truncated_df, registry_df).first().status == "bad_payload"


def test_schema_violation_raises_instead_of_emitting_tombstone(spark):
    missing_name_df = inline_table(spark, "warehouse_changes", [{"id": 6, "code": "A"}])
    with pytest.raises(PySparkException, match="does not fit"):
        encode_records(missing_name_df, CHANGE_TOPICS["warehouses"]).collect()
    tombstone_df = missing_name_df.withColumn("tombstone", F.lit(True))
    assert collect_sorted_rows(
        encode_records(tombstone_df, CHANGE_TOPICS["warehouses"]), "value_b64"
    ) == [(None,)]


def test_decoding_flags_incompatible_records_without_failing(spark):
    widened_schema = plain_avro.declare(
        [Field("qty", "long"), Field("created_at", MILLIS, 1)]
    )
    schemas = {
        1: widened_schema,
        2: plain_avro.declare([Field("id", "string")]),
        3: "double",
    }
    row = {"qty": 5, "created_at": dt.datetime(2025, 1, 1)}
    records_df = messages(
        spark,
        plain_avro.frame_message(1, plain_avro.write(widened_schema, row)),
        plain_avro.frame_message(
            1, plain_avro.write(widened_schema, row | {"qty": 2**40})
        ),
        plain_avro.frame_message(2, b"\x02x"),
        plain_avro.frame_message(3, bytes(8)),
    )
    decoded_df = decode_records(records_df, registry(spark, schemas))
    assert collect_sorted_rows(
        decoded_df, "msg_offset", "status", "qty", "created_at"
    ) == [
        (0, "ok", *row.values()),
        *[(offset, "bad_payload", None, None) for offset in (1, 2, 3)],
    ]


def test_decoding_skips_nested_fields_and_multi_branch_unions(spark):
    point_schema = {
        "type": "record",
        "name": "a.Point",
        "fields": [{"name": "x", "type": "int"}],
    }
    # Avro types with sample hex-encoded values. The last string array includes a block byte size.
    cases = [
        (
            {"type": "array", "items": "string"},
            ["00", "04 0261 0262 02 00 00", "01 04 0261 00"],
        ),
        ({"type": "fixed", "name": "Code", "size": 3}, ["ffffff"]),
        (["null", "string", "double"], ["00", "02 0261", "04 0000000000000000"]),
        ({"type": "map", "values": ["null", "long"]}, ["04 0261 00 0262 02 8001 00"]),
        (
            [point_schema, {"type": "array", "items": "Point"}],
            ["00 02", "02 04 02 04 00"],
        ),
        ({"type": "array", "items": "null"}, ["feffffff0f 00"]),
    ]
    id_field = {"name": "id", "type": ["null", "int", "long"]}
    schemas, payloads = {}, []
    for schema_id, (avro_type, hex_values) in enumerate(cases):
        schemas[schema_id] = {"fields": [{"name": "new", "type": avro_type}, id_field]}
        payloads += [(schema_id, bytes.fromhex(value)) for value in hex_values]
    valid = [
        plain_avro.frame_message(n, payload + b"\x04\x0e") for n, payload in payloads
    ]
    truncated = [plain_avro.frame_message(n, payload[:-1]) for n, payload in payloads]
    decoded_df = decode_records(
        messages(spark, *valid, *truncated), registry(spark, schemas)
    )
    expected = [("bad_payload", None)] * len(truncated) + [("ok", 7)] * len(valid)
    assert collect_sorted_rows(decoded_df, "status", "id") == expected


def test_decoding_skips_unknown_primitive_fields(spark):
    field_types = {
        "fragile": "boolean",
        "weight": "double",
        "price": "bytes",
        "id": "long",
    }
    schema = plain_avro.declare(
        [Field(name, avro_type) for name, avro_type in field_types.items()]
    )
    payload = b"\x01" + bytes(8) + b"\x04\xff\xfe" + plain_avro.encode_varint(7)
    records_df = messages(
        spark,
        plain_avro.frame_message(1, payload),
        plain_avro.frame_message(1, payload[:5]),
    )
    decoded_df = decode_records(records_df, registry(spark, {1: schema}))
    assert collect_sorted_rows(decoded_df, "status", "id") == [
        ("bad_payload", None),
        ("ok", 7),
    ]


def test_key_audit_flags_undecodable_keys_and_id_mismatches(spark):
    frame_7, frame_8 = (
        plain_avro.frame_message(1, plain_avro.encode_varint(row_id))
        for row_id in (7, 8)
    )
    key_value_pairs = [
        (frame_7, frame_7),
        (frame_8, frame_8),
        (frame_7, frame_8),
        (frame_7, None),
        ("?", frame_7),
    ]
    rows = [
        {"topic": "t", "msg_offset": offset, "key_b64": key, "value_b64": value}
        for offset, (key, value) in enumerate(key_value_pairs)
    ]
    registry_df = registry(spark, {1: plain_avro.declare([Field("id", "long")])})
    findings_df = audit_message_keys(
        inline_table(spark, "topic_records", rows * 2), registry_df
    )
    assert collect_sorted_rows(findings_df, "finding", "messages", "first_offset") == [
        ("bad_base64", 1, 4),
        ("ok", 2, 0),
        ("other_id", 1, 2),
        ("unchecked", 1, 3),
    ]


def test_change_records_match_reference_codec(spark, source, frame_of, tmp_path):
    expected = {
        (
            topic_name(table),
            row["__seq"],
            frame_of(7001 + n, row),
            frame_of(7011 + n, row),
        )
        for n, (table, change_table) in enumerate(CHANGE_TABLES.items())
        for row in read_arrow_table(source, change_table).to_pylist()
    }
    assert collect_sorted_rows(
        run_encode_change_records(spark, source, str(tmp_path))
    ) == sorted(expected)
    assert len(list(tmp_path.glob("v*/topic=*"))) == 4


def test_stock_and_alert_records_match_reference_codec(
    spark, source, frame_of, tmp_path
):
    def query_expected_by_key(job: str) -> dict:
        rows = query_duckdb(source, build_expected_sql("plans", job)).to_pylist()
        return {(row["warehouse_code"], row["sku"]): row for row in rows}

    stock = query_expected_by_key("on_hand")
    alerts = query_expected_by_key("low_stock_alerts")
    assert collect_sorted_rows(run_encode_stock_records(spark, source)) == sorted(
        (*key, frame_of(7021, row), frame_of(7022, row)) for key, row in stock.items()
    )
    assert collect_sorted_rows(
        run_encode_alert_records(spark, source, str(tmp_path))
    ) == sorted(
        (
            *key,
            frame_of(7023, row),
            frame_of(7024, alerts[key]) if key in alerts else None,
        )
        for key, row in stock.items()
    )
    assert len(list(tmp_path.glob("v*/bucket=*"))) == 6


def test_round_trip_audit_matches_reference_codec(spark, source):
    def check_round_trip(table: str, row: dict) -> tuple:
        if table == "stock_movements":
            invalid_fields = ["type"] * (row["type"] not in ("in", "out", "adjust"))
            invalid_fields += ["created_at"] * (row["created_at"] is None)
            if invalid_fields:
                return "error", ",".join(invalid_fields), None
        schema = plain_avro.declare(DOCUMENTED_FIELDS[table])
        payload = plain_avro.write(schema, row)
        decoded_row = plain_avro.read(schema, io.BytesIO(payload))
        changed_fields = ",".join(
            name for name in row if decoded_row[name] != row[name]
        )
        return (
            "changed" if changed_fields else "ok",
            changed_fields or None,
            len(payload),
        )

    expected = sorted(
        (table, row["id"], *check_round_trip(table, row))
        for table in DOCUMENTED_FIELDS
        for row in read_arrow_table(source, table).to_pylist()
    )
    assert {row[2] for row in expected} == {"ok", "changed", "error"}
    assert collect_sorted_rows(run_audit_round_trip(spark, source)) == expected
