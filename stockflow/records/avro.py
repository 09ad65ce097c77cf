"""Column expressions that encode rows as Avro records and decode them again."""

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from stockflow.records import binary
from stockflow.records.fields import MICROS, MILLIS, Field, parse_schema
from stockflow.rules import DEFAULT_MIN_STOCK

# The kinds of field that can hold a column of each type.
_COMPATIBLE_KINDS = {
    "int": ("int", "long"),
    "bigint": ("int", "long"),
    "string": ("string", "enum"),
    "timestamp_ntz": (MILLIS, MICROS, "long"),
}


def encode_record(fields: Sequence[Field], values: Sequence[Column] = ()) -> Column:
    """`values`, or the columns named by `fields`, as a record; null where one `is_unencodable`."""

    @F.arrow_udf("binary")
    def to_avro(*columns: pa.Array) -> pa.Array:
        return binary.encode(fields, columns)

    return to_avro(*values or [field.name for field in fields])


def try_encode_record(fields: Sequence[Field], columns: StructType) -> Column:
    """A row with these `columns` as a record of any schema; null where it does not fit.

    A field without a column is null. A row does not fit if a field cannot hold its value.
    """
    values, misfits = [], F.lit(False)
    for field in fields:
        value = F.lit(None).cast("string")
        if field.name in columns.names:
            column = F.col(field.name)
            if (
                field.kind
                not in _COMPATIBLE_KINDS[columns[field.name].dataType.simpleString()]
            ):
                misfits |= column.isNotNull()
            else:
                value = column.try_cast("int") if field.kind == "int" else column
                misfits |= column.isNotNull() & value.isNull()
        values.append(value)
    return F.when(~misfits, encode_record(fields, values))


def is_unencodable(field: Field) -> Column:
    """The column's value is a null that the field forbids, or a symbol that its enum lacks."""
    value = F.col(field.name)
    is_foreign = ~value.isin(*field.symbols) if field.kind == "enum" else F.lit(False)
    return F.when(value.isNull(), field.null_branch is None).otherwise(is_foreign)


def parse_layout(schema_json: Column) -> Column:
    """An Avro schema boiled down to what `decode_record` needs; null if it is not supported."""

    @F.udf("string", useArrow=True)
    def layout(text: str) -> str | None:
        try:
            return _serialize_layout(parse_schema(text))
        except ValueError:
            return None

    return layout(schema_json)


def _serialize_layout(fields: Sequence[Field]) -> str:
    return json.dumps(fields, separators=(",", ":"))


def _fields_from_layout(layout: list) -> tuple[Field, ...]:
    return tuple(
        Field(*plain, _fields_from_layout(members)) for *plain, members in layout
    )


def decode_record(
    payload: Column, layout: Column | Sequence[Field], row: StructType
) -> Column:
    """A binary record as a struct of type `row`; null if it is not valid under its layout.

    The layout is either fixed fields or a `layout_of` that may differ from row to row. Fields are
    matched by name. Those that `row` lacks are skipped, and those that the record lacks are null.
    """
    row_type = to_arrow_type(row)

    @F.arrow_udf(row)
    def from_avro(payloads: pa.Array) -> pa.Array:
        return _decode_rows(layout, payloads, row_type)

    @F.arrow_udf(row)
    def from_mixed_avro(payloads: pa.Array, layouts: pa.Array) -> pa.Array:
        return _decode_mixed_rows(layouts, payloads, row_type)

    return (
        from_mixed_avro(payload, layout)
        if isinstance(layout, Column)
        else from_avro(payload)
    )


def _decode_mixed_rows(
    layouts: pa.Array, payloads: pa.Array, row_type: pa.StructType
) -> pa.Array:
    """Decode the rows of each layout together, then put all rows back in their order."""
    coded = layouts.dictionary_encode()
    codes = coded.indices.fill_null(-1).to_numpy()
    groups = [pa.nulls(layouts.null_count, row_type)]
    for code, layout in enumerate(coded.dictionary.to_pylist()):
        fields = _fields_from_layout(json.loads(layout))
        groups.append(_decode_rows(fields, payloads.filter(codes == code), row_type))
    return pa.concat_arrays(groups).take(np.argsort(np.argsort(codes, kind="stable")))


def _decode_rows(
    fields: Sequence[Field], payloads: pa.Array, row_type: pa.StructType
) -> pa.Array:
    decoded, is_valid = binary.decode(fields, payloads)
    if "sku" in decoded:
        # Early product schemas had no reorder point.
        decoded.setdefault("min_stock", pa.repeat(DEFAULT_MIN_STOCK, len(payloads)))
    columns = []
    for target in row_type:
        values = decoded.get(target.name, pa.nulls(len(payloads), target.type))
        columns.append(_cast_or_null(values, target.type))
        is_valid &= np.array(pc.equal(columns[-1].is_null(), values.is_null()))
    return pa.StructArray.from_arrays(
        columns, fields=list(row_type), mask=pa.array(~is_valid)
    )


def _cast_or_null(values: pa.Array, target: pa.DataType) -> pa.Array:
    """Values in their column's type, with nulls for those that it cannot hold."""
    if values.type == target:
        return values
    if values.type in (pa.string(), pa.large_binary()):
        return pa.nulls(len(values), target)
    numbers = values.cast(pa.int64())
    narrowed = numbers.cast(target, safe=False)
    return pc.if_else(pc.equal(narrowed.cast(pa.int64()), numbers), narrowed, None)
