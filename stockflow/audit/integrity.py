"""Validate captured and proposed rows against the source database's constraints."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.functions.movements import MOVEMENT_TYPES, has_movement_type
from stockflow.operators.changelog import current_state, is_delete, union_all
from stockflow.operators.joins import prepare_for_skew_join
from stockflow.rules import FOREIGN_KEYS, MAX_LENGTHS, REQUIRED_COLUMNS, UNIQUE_KEYS
from stockflow.schemas import CHANGE_TABLES
from stockflow.sources.tables import read_changes, read_table


def _row_checks(
    columns: Sequence[str], required: Sequence[str]
) -> dict[tuple[str, str], Column]:
    """Map each (field, rule) pair to its violation condition."""
    checks = {(name, "required"): F.col(name).isNull() for name in required}
    for name in columns:
        if name in MAX_LENGTHS:
            checks[name, "length"] = F.length(name) > MAX_LENGTHS[name]
    if "type" in columns:
        qty = F.col("qty")
        checks["type", "enum"] = ~has_movement_type(*MOVEMENT_TYPES)
        checks["qty", "sign"] = (has_movement_type("out") & (qty > 0)) | (
            has_movement_type("in") & (qty < 0)
        )
    return checks


def audit_contract(df: DataFrame, key: str, required: Sequence[str] = ()) -> DataFrame:
    """Return one row per `key`, field and violated rule: 'required', 'length', 'enum' or 'sign'.

    Only the small set of violations is deduplicated, so the input is never shuffled.
    """
    violations = [
        F.when(
            is_violated,
            F.struct(F.lit(field).alias("field"), F.lit(rule).alias("rule")),
        )
        for (field, rule), is_violated in _row_checks(df.columns, required).items()
    ]
    return (
        df.filter(F.coalesce(*violations).isNotNull())
        .select(F.col(key).alias("row_key"), F.inline(F.array(*violations)))
        .filter(F.col("rule").isNotNull())
        .distinct()
    )


def _find_duplicate_keys(changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return current rows that share a business key. Null keys never count as duplicates."""
    current_rows = current_state(changes, key)
    duplicate_keys = current_rows.groupBy(*key).count().filter(F.col("count") > 1)
    return current_rows.join(
        prepare_for_skew_join(duplicate_keys), list(key), "left_semi"
    ).select(
        "id",
        F.lit(f"duplicate_{key[-1]}").alias("rule"),
        F.col(key[-1]).alias("offending_value"),
    )


def _find_orphan_rows(changes: Mapping[str, DataFrame], table: str) -> DataFrame:
    """Return current rows with a missing or deleted parent, checking foreign keys in one pass."""
    current_rows = current_state(changes[table], list(FOREIGN_KEYS[table]))
    violations = []
    for column, parent in FOREIGN_KEYS[table].items():
        parent_ids = current_state(changes[parent], []).select(
            F.col("id").alias(parent)
        )
        current_rows = current_rows.join(
            prepare_for_skew_join(parent_ids), F.col(column) == F.col(parent), "left"
        )
        violation = F.struct(
            F.lit(f"missing_{column.removesuffix('_id')}").alias("rule"),
            F.col(column).cast("string").alias("offending_value"),
        )
        violations.append(F.when(F.col(parent).isNull(), violation))
    return current_rows.select("id", F.inline(F.array(*violations))).filter(
        F.col("rule").isNotNull()
    )


def audit_keys(changes: Mapping[str, DataFrame]) -> DataFrame:
    """Find duplicate business keys, which merge stock totals, and orphan rows, which drop stock."""
    violations = [
        (table, _find_duplicate_keys(changes[table], key)) for table, key in UNIQUE_KEYS
    ]
    violations += [(table, _find_orphan_rows(changes, table)) for table in FOREIGN_KEYS]
    return union_all(
        df.select(F.lit(table).alias("table_name"), "*") for table, df in violations
    )


def run_audit_contract(spark: SparkSession, source: str) -> DataFrame:
    """Check captured and proposed rows for not-null, length, enum and sign violations."""
    key_by_table = dict.fromkeys(CHANGE_TABLES.values(), "__seq") | {
        "proposed_movements": "line_id"
    }

    def audit_table(table: str) -> DataFrame:
        df = read_table(spark, source, table)
        if table in CHANGE_TABLES.values():
            df = df.filter(~is_delete())
        violations = audit_contract(
            df, key_by_table[table], REQUIRED_COLUMNS.get(table, ())
        )
        return violations.select(F.lit(table).alias("table_name"), "*")

    return union_all(map(audit_table, key_by_table))


def run_audit_keys(spark: SparkSession, source: str) -> DataFrame:
    """Check the replayed tables against the database's unique and foreign key constraints."""
    return audit_keys(read_changes(spark, source))
