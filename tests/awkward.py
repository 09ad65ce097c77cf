"""Generate random edge-case tables that satisfy only their declared constraints.

The data includes duplicate business keys, orphaned foreign keys, tied and boundary timestamps, and
quantities at their type's limits. It is also skewed: one product in one bin accounts for a third of
the ledger. All data is synthetic, including the deliberately corrupted messages.
"""

import datetime as dt
import json
import random

from stockflow.records.catalog import CHANGE_TOPICS
from stockflow.schemas import CHANGE_TABLES, ROW_SCHEMAS
from tests import plain_avro

TABLE_SIZES = {
    "warehouses": 7,
    "locations": 14,
    "products": 16,
    "stock_movements": 1500,
}
CODES = ["A", "B", "B", "b", "", "É", "😀", "￮", "A-SITE-WITH-LONG-CODE"]
SKUS = [
    "S1",
    "S1",
    "s1",
    "S1 ",
    "S2",
    "S3",
    "S4",
    "S5",
    "",
    "é",
    "é",
    "😀" * 50,
    "x" * 51,
]
NAMES = ["Plain", 'Quote " and \\', "Line\nbreak\t\x00", "名前", "", "n" * 256]
TYPES = (
    ["out"] * 8 + ["in"] * 4 + ["adjust"] * 3 + ["OUT", " out", "", "a-very-long-type"]
)
BOUNDARY_TIMESTAMPS = [
    dt.datetime(1969, 12, 31, 23, 59, 59, 999_500),
    dt.datetime(2025, 3, 1),
    dt.datetime(2025, 3, 9, 2, 30),
    dt.datetime(2025, 4, 1),
    dt.datetime(2025, 5, 1),
    dt.datetime(2025, 5, 2),
    dt.datetime(2025, 6, 3),
    dt.datetime(2025, 6, 17),
    dt.datetime(2025, 7, 1),
]
TIME_STEPS = [
    dt.timedelta(minutes=minutes) for minutes in (0, 0, 1, 10, 30, 60, 168 * 60)
]
ONE_MICROSECOND = dt.timedelta(microseconds=1)


class EdgeCaseGenerator(random.Random):
    def tables(self, sizes: dict[str, int] = TABLE_SIZES) -> dict[str, list[dict]]:
        """Generate rows for every table, keyed by table name."""
        self.sizes = sizes
        tables = {
            name: [self.row(name, n) for n in range(size)]
            for name, size in sizes.items()
        }
        tables |= {CHANGE_TABLES[name]: self.changes(name) for name in sizes}
        tables["change_envelopes"] = self.delivered(
            [self.envelope(n) for n in range(-3, 250)]
        )
        tables["proposed_movements"] = self.delivered(
            [self.proposal(n) for n in range(120)]
        )
        tables["topic_records"] = self.delivered(
            [
                self.message(name, n)
                for name, size in sizes.items()
                for n in range(size + 20)
            ]
        )
        tables["schema_registry"] = [
            {
                "schema_id": topic.value_id,
                "subject": self.choice([f"{topic.name}-value", "other"]),
                "version_no": 1,
                "schema_json": json.dumps(plain_avro.declare(topic.value)),
            }
            for topic in CHANGE_TOPICS.values()
        ]
        return tables

    def maybe(self, value, null_probability: float = 0.08):
        return None if self.random() < null_probability else value

    def delivered(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows
            + self.choices(rows, k=len(rows) // 5)
            + [self.choice(rows)] * (len(rows) // 3)
        )
        return self.sample(rows, len(rows))

    def time(self) -> dt.datetime:
        if self.random() < 0.4:
            return (
                self.choice(BOUNDARY_TIMESTAMPS)
                + self.choice(TIME_STEPS)
                + self.choice([0, 0, 1, -1]) * ONE_MICROSECOND
            )
        return (
            dt.datetime(2025, 2, 25)
            + self.randrange(130 * 86_400_000_000) * ONE_MICROSECOND
        )

    def id_in(self, table: str) -> int:
        return self.randrange(self.sizes[table] + 1)

    def qty(self, movement_type: str) -> int:
        magnitude = self.choice([0, 1, 1, 2, 2, 3, 9, 10, 40])
        typical_qty = {"out": -magnitude, "in": 2 * magnitude}.get(movement_type)
        return (
            typical_qty
            if typical_qty is not None and self.random() < 0.9
            else self.choice([magnitude, -magnitude])
        )

    def any_row(self, row_id: int) -> dict:
        is_hot_key = self.random() < 1 / 3
        movement_type = self.choice(TYPES)
        product_id = 1 if is_hot_key else self.id_in("products")
        boundary_qty = self.choice([2**31 - 1, -(2**31)])
        reference_no = self.choice(["SO-", "SO-", "TR-", "TR-", "so-"]) + str(
            self.randrange(40)
        )
        edge_case_reference = self.choice(
            ["", "PO-1", "SO-0", "TR-0", "TR-0 ", "r" * 101]
        )
        return {
            "id": row_id,
            "code": self.choice(CODES) + self.choice(["", "", "", "-A-01"]),
            "name": self.choice(NAMES),
            "warehouse_id": self.id_in("warehouses"),
            "sku": self.choice(SKUS),
            "unit": self.choice(["PCS", "pcs", "", "u" * 21]),
            "barcode": self.choice([None, None, "", "1", str(self.random())]),
            "min_stock": self.choice([-1, 0, 1, 10, 15, 40, 40, 200, 2**31 - 1]),
            "product_id": product_id,
            "location_id": 1 if is_hot_key else self.id_in("locations"),
            "type": movement_type,
            "qty": (
                boundary_qty
                if product_id == 2 and self.random() < 0.3
                else self.qty(movement_type)
            ),
            "reference_no": self.maybe(
                reference_no if self.random() < 0.7 else edge_case_reference
            ),
            "note": self.choice([None, *NAMES]),
            "user_id": self.choice([1, 1, 1, 2, 3]),
            "created_at": self.maybe(self.time()),
            "updated_at": self.maybe(self.time(), 0.5),
        }

    def row(self, table: str, row_id: int) -> dict:
        values = self.any_row(row_id)
        return {name: values[name] for name in ROW_SCHEMAS[table].names}

    def change(self, table: str, row_id: int) -> dict:
        row = self.row(table, row_id)
        published_at = self.time()
        if row["created_at"] and self.random() < 0.5:
            published_at = (
                row["created_at"]
                + self.choice(TIME_STEPS)
                + self.choice([0, 1]) * ONE_MICROSECOND
            )
        commit_ts_ms = (published_at - self.choice(TIME_STEPS) - plain_avro.EPOCH) // (
            1000 * ONE_MICROSECOND
        )
        return row | {
            "__deleted": self.choice(["false"] * 7 + ["true", "TRUE", None]),
            "__op": self.choice(["c"] * 6 + ["r", "u", "d", "x", None]),
            "__source_ts_ms": self.maybe(commit_ts_ms),
            "rowtime": published_at,
        }

    def changes(self, table: str) -> list[dict]:
        count = self.sizes[table] + 80
        ids = [1 if self.random() < 0.2 else self.id_in(table) for _ in range(count)]
        positions = self.sample(range(1, self.sizes["stock_movements"] + 200), count)
        changes = [
            self.change(table, row_id) | {"__seq": seq}
            for row_id, seq in zip(ids, positions)
        ]
        return self.delivered(changes)

    def envelope(self, lsn: int) -> dict:
        table = self.choices(list(self.sizes), [1, 2, 4, 40])[0]

        def generate_row_image():
            row = self.any_row(self.id_in(table) * self.choice([0, 1, 1, 1, 2]))
            return self.maybe({name: self.maybe(value) for name, value in row.items()})

        source = {
            "schema": self.choice(["public"] * 8 + ["archive", None]),
            "table": self.choice([table] * 8 + ["users", None]),
            "ts_ms": self.maybe(lsn),
        }
        return {
            "lsn": lsn,
            "op": self.choice(["r", "c", "c", "u", "u", "u", "d", "m", None]),
            "source": self.maybe(source),
            "before": generate_row_image(),
            "after": generate_row_image(),
        }

    def proposal(self, line_id: int) -> dict:
        row = self.any_row(line_id)
        line = {
            name: self.maybe(row[name])
            for name in ("sku", "type", "qty", "reference_no")
        }
        warehouse_code = self.maybe(self.choice(CODES))
        return line | {
            "line_id": line_id,
            "plan_id": line_id % 7,
            "warehouse_code": warehouse_code,
        }

    def message(self, table: str, offset: int) -> dict:
        topic = CHANGE_TOPICS[table]
        change = self.change(table, self.id_in(table))
        payload = plain_avro.write(plain_avro.declare(topic.value), change)
        valid_message = plain_avro.frame_message(topic.value_id, payload)
        edge_case_messages = [
            None,
            "",
            "AA==",
            "====",
            valid_message[1:],
            valid_message[:-1] + "\n",
            valid_message + "    ",
            plain_avro.frame_message(topic.value_id, payload, magic=200),
            plain_avro.frame_message(2**32 - 1, payload),
            plain_avro.frame_message(
                topic.value_id, payload[: self.randrange(len(payload))]
            ),
            plain_avro.frame_message(
                topic.value_id, payload.replace(b"Plain", b"Pl\xffin")
            ),
            plain_avro.frame_message(topic.value_id, payload + b"\x80\x80"),
        ]
        return {
            "msg_offset": offset,
            "topic": topic.name,
            "rowtime": change["rowtime"],
            "value_b64": (
                valid_message
                if self.random() < 0.8
                else self.choice(edge_case_messages)
            ),
        }
