"""Tests for dry runs and jobs that insert rows into stored tables."""

from stockflow.plans.onboarding import run_default_bins
from stockflow.plans.proposals import (
    propose_movement,
    resolve_movements,
    what_if_alerts,
)
from stockflow.schemas import ROW_SCHEMAS
from stockflow.sinks.keyed_table import KeyedTable
from stockflow.sources.masters import read_masters
from tests import workshop
from tests.support import add_rows, collect_sorted_rows, write_source
from tests.workshop import BELT, FILTER, OIL, at, export


def make_line(line_id: int, **overrides) -> dict:
    defaults = {
        "plan_id": 1,
        "sku": BELT,
        "warehouse_code": "JKT",
        "type": "out",
        "qty": -100,
    }
    return defaults | {"line_id": line_id} | overrides


def test_what_if_alerts_includes_alert_for_proposed_shipment(spark):
    proposed_df = propose_movement(spark, BELT, "JKT", "out", -350)
    assert collect_sorted_rows(what_if_alerts(*export(spark), proposed_df)) == [
        ("BPN", FILTER, 12, 60, "CRITICAL"),
        ("JKT", BELT, 30, 40, "WARNING"),
        ("KDI", OIL, 0, 15, "STOCKOUT"),
        ("SFF", FILTER, 25, 60, "CRITICAL"),
    ]


def test_movement_resolves_to_one_bin_unless_every_bin_is_set(spark, tmp_path):
    source = write_source(tmp_path, workshop.TABLES)
    add_rows(
        source, "locations", [{"id": 9, "warehouse_id": 1, "code": "B", "name": "Rack"}]
    )
    proposed_df = propose_movement(spark, BELT, "JKT", "in", 1)
    masters = read_masters(spark, source)
    assert collect_sorted_rows(
        resolve_movements(proposed_df, masters), "location_id"
    ) == [(1,)]
    all_bins_df = resolve_movements(proposed_df, masters, every_bin=True)
    assert collect_sorted_rows(all_bins_df, "location_id") == [(1,), (9,)]


def test_default_bins_job_is_idempotent_and_assigns_unused_ids(spark, medium, tmp_path):
    def read_stored_bins():
        return KeyedTable(spark, str(tmp_path), ROW_SCHEMAS["locations"], ["id"]).read()

    plan_df = run_default_bins(spark, medium, str(tmp_path))
    first_run_rows = collect_sorted_rows(read_stored_bins())
    run_default_bins(spark, medium, str(tmp_path))
    assert collect_sorted_rows(read_stored_bins()) == first_run_rows

    source_bins_df = read_masters(spark, medium).locations
    assert source_bins_df.exceptAll(read_stored_bins()).isEmpty()
    created_bins = collect_sorted_rows(
        plan_df.filter("action = 'create'"), "warehouse_id", "bin_code"
    )
    assert created_bins
    assert (
        collect_sorted_rows(
            read_stored_bins().exceptAll(source_bins_df), "warehouse_id", "code"
        )
        == created_bins
    )
