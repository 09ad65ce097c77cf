"""The fields of an Avro record, read from its schema or derived from a table's columns."""

import json
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql.types import StructType

MILLIS = "timestamp-millis"
MICROS = "timestamp-micros"
KINDS = ("int", "long", "string", "enum", MILLIS, MICROS)
# No table has a column of these kinds. They are read as plain bytes, of this size if it is fixed,
# so that a new column in the database does not make its whole topic unreadable.
OPAQUE_KINDS = {"boolean": 1, "float": 4, "double": 8, "bytes": None}


class Field(NamedTuple):
    """A field of a record. In a union of one type with null, `null_branch` is the null's place.

    A 'fixed' has its `size`. The `members` are the branches of any other 'union', the fields of a
    'record', the item of an 'array', or the key and the value of a 'map'.
    """

    name: str
    kind: str
    null_branch: int | None = None
    symbols: tuple[str, ...] = ()
    size: int = 0
    members: tuple["Field", ...] = ()


def fields_from_schema(
    schema: StructType, optional: Collection[str], time: str = MICROS
) -> list[Field]:
    """One field per column. The `optional` ones are unions with null first."""
    kinds = {"int": "int", "bigint": "long", "string": "string", "timestamp_ntz": time}
    return [
        Field(
            name,
            kinds[schema[name].dataType.simpleString()],
            0 if name in optional else None,
        )
        for name in schema.names
    ]


def parse_schema(schema_json: str) -> list[Field]:
    """The fields of an Avro record. Raises `ValueError` for other or recursive schemas."""
    try:
        named: dict[str, Field] = {}
        return [
            _parse_field(f["name"], f["type"], named)
            for f in json.loads(schema_json)["fields"]
        ]
    except (KeyError, TypeError, AttributeError) as error:
        raise ValueError("not an Avro record schema without recursion") from error


def _parse_field(
    name: str, declared: str | list | dict, named: dict[str, Field]
) -> Field:
    """A field of a declared type. `named` gathers the types that later fields may refer to."""
    if isinstance(declared, list):
        branches = tuple(_parse_field(name, branch, named) for branch in declared)
        kinds = [branch.kind for branch in branches]
        if len(kinds) == 2 and "null" in kinds:
            return branches[1 - kinds.index("null")]._replace(
                null_branch=kinds.index("null")
            )
        return Field(name, "union", members=branches)
    declared = declared if isinstance(declared, dict) else {"type": declared}
    kind = declared["type"]
    logical = str(declared.get("logicalType")).removeprefix("local-")
    if kind == "long" and logical in (MILLIS, MICROS):
        return Field(name, logical)
    if kind not in (*KINDS, *OPAQUE_KINDS, "null", "fixed", "record", "array", "map"):
        return named[kind.rpartition(".")[2]]._replace(name=name)
    members = {
        "record": [member["type"] for member in declared.get("fields", ())],
        "array": [declared.get("items")],
        "map": ["string", declared.get("values")],
    }
    field = Field(
        name,
        kind,
        symbols=tuple(declared.get("symbols", ())),
        size=max(int(declared["size"]), 0) if kind == "fixed" else 0,
        members=tuple(
            _parse_field(name, member, named) for member in members.get(kind, ())
        ),
    )
    if "name" in declared:
        named[declared["name"].rpartition(".")[2]] = field
    return field
