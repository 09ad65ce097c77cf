"""Detect gaps within the change log, and between the export and the log."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.cdc.envelopes import rewrite_deletes, usable_envelopes
from stockflow.operators.changelog import union_all
from stockflow.operators.running import previous_non_null, running
from stockflow.schemas import CONTENT_SCHEMAS, MASTER_TABLES, SOURCE_TABLES
from stockflow.session import materialize
from stockflow.sources.tables import read_table

ROW_KEY_COLUMNS = ["table_name", "id"]


def _comparable_content(prefix: str) -> Column:
    """Return a row's comparable values as an array of strings.

    The array is empty for movements, because their before image contains only the id.
    """
    content = F.array().cast("array<string>")
    for table in MASTER_TABLES:
        values = F.array(
            *[
                F.col(prefix + name).cast("string")
                for name in CONTENT_SCHEMAS[table].names
            ]
        )
        content = F.when(F.col("table_name") == table, values).otherwise(content)
    return content


def audit_log_gaps(export: Mapping[str, DataFrame], envelopes: DataFrame) -> DataFrame:
    """Check each usable envelope against the row's prior state. A mismatch means a lost change.

    `status` is 'ok', 'exists' (insert of an existing row), 'absent' (update or delete of a missing
    row), or 'unseen' (the before image doesn't match the export or the previous envelope's result).
    """
    log = rewrite_deletes(usable_envelopes(envelopes, SOURCE_TABLES)).select(
        F.col("source.table").alias("table_name"),
        "image.id",
        "lsn",
        "op",
        F.when(F.col("before.id").isNotNull(), _comparable_content("before.")).alias(
            "claimed"
        ),
        F.when(F.col("op") != "d", _comparable_content("after.")).alias("state"),
    )
    exported = [
        df.withColumn("table_name", F.lit(table)) for table, df in export.items()
    ]
    baseline = union_all(exported).select(
        *ROW_KEY_COLUMNS, _comparable_content("").alias("state")
    )
    states = materialize(
        union_all(
            [
                log.distinct(),
                baseline.join(
                    log.select(ROW_KEY_COLUMNS).distinct(), ROW_KEY_COLUMNS, "left_semi"
                ),
            ]
        )
    )
    prior_state = F.col("prior.state")
    is_update_or_delete = F.col("op").isin("u", "d")
    status = (
        F.when((F.col("op") == "c") & prior_state.isNotNull(), "exists")
        .when(is_update_or_delete & prior_state.isNull(), "absent")
        .when(is_update_or_delete & (F.col("claimed") != prior_state), "unseen")
        .otherwise("ok")
    )
    transitions = running(
        states, ROW_KEY_COLUMNS, ["lsn"], prior=previous_non_null(F.struct("state"))
    )
    return transitions.filter(F.col("lsn").isNotNull()).select(
        *ROW_KEY_COLUMNS, "lsn", "op", status.alias("status")
    )


def run_audit_log_gaps(
    spark: SparkSession, source: str, log: str = "change_envelopes"
) -> DataFrame:
    """Detect lost changes in the change log. `log` is the name of the change log table."""
    export = {table: read_table(spark, source, table) for table in SOURCE_TABLES}
    return audit_log_gaps(
        export, read_table(spark, source, log, like="change_envelopes")
    )
