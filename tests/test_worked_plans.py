"""Test reports on the exported ledger against hand-computed results, including boundary cases."""

import datetime as dt
import math

from pyspark.sql import functions as F
from pytest import approx

from stockflow.plans.baskets import product_families
from tests.support import JOBS, collect_sorted_rows, read_arrow_table
from tests.workshop import BELT, FILTER, OIL, TABLES, at, movement

ONE_MICROSECOND = dt.timedelta(microseconds=1)


def day(month: int, day_of_month: int) -> dt.datetime:
    return dt.datetime(2025, month, day_of_month)


def make_line(
    kind: str, qty: int, sku: str = BELT, site: str = "JKT", **overrides
) -> tuple:
    return (sku, site, kind, qty), overrides


def ledger(*lines: tuple) -> dict:
    """Build the stock_movements input from the given lines, with sequential IDs starting at 1."""
    rows = [
        movement(n, *args, **overrides) for n, (args, overrides) in enumerate(lines, 1)
    ]
    return {"stock_movements": rows}


def orders(*baskets: list[int]) -> dict:
    lines = (
        make_line("out", -1, product_id=product_id, reference_no=f"SO-{order_no}")
        for order_no, basket in enumerate(baskets)
        for product_id in basket
    )
    return ledger(*lines)


def test_alert_transitions(worked):
    quantities = [41, -1, -20, 21, -21, 30, -50]
    assert worked(
        "alert_transitions", **ledger(*[make_line("adjust", qty) for qty in quantities])
    ) == [
        (2, "JKT", BELT, "raised", 40, 40, "WARNING", at(9, 20)),
        (4, "JKT", BELT, "cleared", 41, 40, None, at(10)),
        (5, "JKT", BELT, "raised", 20, 40, "CRITICAL", at(10, 20)),
        (6, "JKT", BELT, "cleared", 50, 40, None, at(10, 40)),
        (7, "JKT", BELT, "raised", 0, 40, "STOCKOUT", at(11)),
    ]


def test_stock_card_and_enrich_movements(worked):
    lines = [
        make_line("in", 5),
        make_line("out", -9, created_at=at(9)),
        make_line("in", 1, created_at=None),
    ]
    tables = ledger(*lines, make_line("in", 7, location_id=99))
    assert worked("stock_card", **tables) == [
        (1, "JKT", BELT, 2, at(9), 5, 6),
        (2, "JKT", BELT, 3, at(9), -9, -3),
        (3, "JKT", BELT, 1, None, 1, 1),
    ]
    master_attributes = ("JKT", "Site JKT", "JKT-A-01", BELT, "Belt", "PCS", 40)
    assert worked("enrich_movements", **tables)[2:] == [
        (3, *master_attributes, "in", 1, None, None)
    ]


def test_stock_card_truncates_ledger_lineage_when_keys_are_split(
    spark, small, tiny_slices
):
    stock_card_df = JOBS["stock_card"](spark, small)
    assert not any("stock_movements" in file for file in stock_card_df.inputFiles())
    assert stock_card_df.count() > 0.9 * len(read_arrow_table(small, "stock_movements"))


def test_bin_balances(worked):
    locations = [*TABLES["locations"], TABLES["locations"][0] | {"id": 5}]
    tables = ledger(
        make_line("out", -3),
        make_line("in", 3, location_id=5),
        make_line("out", -1, site="BPN"),
    )
    assert worked("bin_balances", locations=locations, **tables) == [
        (1, 2, 1, -3, 1, at(9), 0, True),
        (2, 2, 2, -1, 1, at(9, 40), -1, False),
        (5, 2, 1, 3, 1, at(9, 20), 0, False),
    ]


def test_abc_classes(worked):
    tables = ledger(
        make_line("out", -80), make_line("out", -15, FILTER), make_line("out", -5, OIL)
    )
    assert worked("abc_classes", **tables) == [
        ("JKT", BELT, 80, 1, 0.8, "A"),
        ("JKT", FILTER, 15, 2, 0.95, "B"),
        ("JKT", OIL, 5, 3, 1.0, "C"),
    ]


def test_co_shipped_products(worked):
    tables = orders([1, 2, 2, 3], [1, 2, 3], [1, 2], [1], [4], [4])
    assert worked("co_shipped_products", **tables) == [(1, 2, 3, 4, 3, 1.5)]


def test_product_families(worked):
    # Products 1 and 2 are exactly at the 10% co-occurrence threshold; 3 and 4 fall below it.
    # Products 5 and 6 share too few orders to be linked.
    baskets = (
        [[1, 2, 9]] * 3
        + [[1]] * 27
        + [[3, 4]] * 3
        + [[3]] * 28
        + [[5, 6]] * 2
        + [[7, 8]] * 3
    )
    assert worked("product_families", **orders(*baskets)) == [
        (1, 1, 3),
        (2, 1, 3),
        *[(singleton_id, singleton_id, 1) for singleton_id in range(3, 7)],
        (7, 7, 2),
        (8, 7, 2),
        (9, 1, 3),
    ]


def test_three_identical_orders_of_100_000_products_form_one_family(spark):
    order_lines_df = spark.range(300_000).select(
        F.lit("out").alias("type"),
        F.concat(F.lit("SO-"), F.col("id") % 3).alias("reference_no"),
        F.expr("id div 3").alias("product_id"),
    )
    family_counts_df = (
        product_families(order_lines_df).groupBy("family_id", "family_size").count()
    )
    assert collect_sorted_rows(family_counts_df) == [(0, 100_000, 100_000)]


def test_dead_stock(worked):
    cutoff = day(5, 2)
    tables = ledger(
        make_line("in", 9, created_at=None),
        make_line("out", -1, created_at=cutoff - ONE_MICROSECOND),
        make_line("out", -1, created_at=day(7, 1)),
        make_line("in", 9, site="BPN", created_at=None),
        make_line("out", 0, site="BPN", created_at=cutoff),
        make_line("in", 9, site="KDI", created_at=cutoff),
    )
    assert worked("dead_stock", **tables) == [
        ("JKT", BELT, 8, cutoff - ONE_MICROSECOND, 1)
    ]


def test_demand_spikes(worked):
    def make_shipments(site: str, last_day: int, qty: int) -> list[tuple]:
        baseline = [
            make_line("out", -2, site=site, created_at=day(4, n)) for n in range(1, 6)
        ]
        return [
            *baseline,
            make_line("out", -qty, site=site, created_at=day(4, last_day)),
        ]

    tables = ledger(
        *make_shipments("JKT", 29, 8),
        *make_shipments("BPN", 29, 7),
        *make_shipments("KDI", 30, 99),
    )
    assert worked("demand_spikes", **tables) == [
        ("JKT", BELT, day(4, 29).date(), 8, 5, 10, 4.0)
    ]


def test_intermittent_demand(worked):
    daily_demand = {
        day(2, 28): 99,
        day(3, 1): 10,
        day(3, 3): 20,
        day(3, 4): 0,
        day(3, 15): 1,
    }
    tables = ledger(
        *[make_line("out", -qty, created_at=ts) for ts, qty in daily_demand.items()]
    )
    assert worked("intermittent_demand", **tables) == [
        approx(("JKT", BELT, 3, 10, 3, 10 / 3))
    ]


def test_discrepancy_context(worked):
    lines = [
        make_line("adjust", 10),
        make_line("adjust", 9),
        make_line("in", 5, user_id=7),
        make_line("out", -1),
    ]
    assert worked(
        "discrepancy_context",
        **ledger(*lines, make_line("in", 2), make_line("adjust", -10)),
    ) == [
        (1, 1, 2, 10, 0, 10, None, 0, 0),
        (6, 1, 2, -10, 25, 15, 2, 3, 2),
    ]


def test_duplicate_postings(worked):
    timestamps = [at(9), at(9), at(9, 1), at(9, 2) + ONE_MICROSECOND]
    lines = [
        make_line("in", 1, created_at=ts, reference_no=ref)
        for ref in ("PO-1", "")
        for ts in timestamps
    ]
    assert worked("duplicate_postings", **ledger(*lines)) == [
        (2, 1, 2, 1, 1, "PO-1", 0),
        (3, 2, 2, 1, 1, "PO-1", 60_000_000),
    ]


def test_inventory_turnover(worked):
    tables = ledger(
        make_line("in", 14, created_at=None),
        make_line("out", -20, created_at=day(4, 14)),
        make_line("in", 50, created_at=day(7, 1)),
        make_line("out", -1, site="BPN", created_at=day(4, 1) - ONE_MICROSECOND),
    )
    assert worked("inventory_turnover", **tables) == [
        ("BPN", BELT, 0, 0, 0, None),
        approx(("JKT", BELT, 2, 1 / 7, 20, 10)),
    ]


def test_plan_impact(worked):
    proposals = [(1, "JKT", "out", -340), (1, "JKT", "OUT", -9)]
    proposals += [(2, "JKT", "out", -380), (2, "BPN", "in", 20)]
    lines = [
        dict(
            line_id=n,
            plan_id=plan_id,
            sku=BELT,
            warehouse_code=site,
            type=kind,
            qty=qty,
        )
        for n, (plan_id, site, kind, qty) in enumerate(proposals)
    ]
    assert worked("plan_impact", proposed_movements=lines * 2) == [
        (1, "JKT", BELT, 40, 380, 40, None, "WARNING"),
        (2, "BPN", BELT, 40, 0, 20, "STOCKOUT", "CRITICAL"),
        (2, "JKT", BELT, 40, 380, 0, None, "STOCKOUT"),
    ]


def test_propose_opening_stock(worked):
    products = [*TABLES["products"][:2], TABLES["products"][2] | {"min_stock": 0}]
    locations = [TABLES["locations"][0], TABLES["locations"][0] | {"id": 0}]
    tables = ledger(make_line("in", 0)) | {"products": products, "locations": locations}
    assert worked("propose_opening_stock", **tables) == [
        (1, 1, "JKT", FILTER, 0, "in", 60)
    ]


def test_reorder_plan(worked):
    tables = ledger(
        make_line("in", 50, created_at=None),
        *[
            make_line("out", -7, created_at=ts)
            for ts in (day(6, 3) - ONE_MICROSECOND, day(6, 3), day(7, 1))
        ],
        make_line("in", 40, site="BPN"),
        make_line("adjust", -1, site="KDI"),
    )
    assert worked("reorder_plan", **tables) == [
        ("JKT", BELT, 29, 40, 7, 116.0, 15),
        ("KDI", BELT, -1, 40, 0, None, 41),
    ]


def test_reorder_point_review(worked):
    tables = ledger(
        *[make_line("out", -91, created_at=ts) for ts in (day(4, 1), day(7, 1), None)]
    )
    suggested_reorder_point = 7 + 1.65 * math.sqrt(91 * 7)
    expected = approx(("JKT", BELT, 1, math.sqrt(91), suggested_reorder_point, 40))
    assert worked("reorder_point_review", **tables) == [expected]


def test_shrinkage(worked):
    lines = [
        make_line("adjust", -10),
        make_line("adjust", 2),
        make_line("out", -16),
        make_line("adjust", 9, OIL),
    ]
    month = at(0).date().replace(day=1)
    assert worked(
        "shrinkage", **ledger(*lines, make_line("adjust", -50, created_at=None))
    ) == [
        ("JKT", month, "DRM", 1, 0, 0, 9, 0, None),
        ("JKT", month, "PCS", 2, 1, 10, 2, 16, 0.5),
    ]


def test_supply_paths(worked):
    tables = ledger(
        make_line("in", 1, site="BPN", reference_no="PO-1"),
        make_line("out", -1, site="BPN", reference_no="TR-1"),
        make_line("in", 1, site="JKT", reference_no="TR-1"),
        make_line("out", -1, site="JKT", reference_no="TR-2"),
        make_line("in", 1, site="KDI", reference_no="TR-2"),
        make_line("in", 1, site="SFF", reference_no="TR-2 "),
    )
    expected = [(2, 1, 1, 2), (2, 2, 0, 2), (2, 3, 2, 2), (2, 4, None, None)]
    assert worked("supply_paths", **tables) == expected


def test_transfer_matching(worked):
    legs = {
        "TR-1": [5],
        "TR-2": [-5],
        "TR-3": [-5, 4],
        "TR-4": [-5, 6],
        "TR-5": [-5, 2, 3],
    }
    lines = [
        make_line(
            "in" if qty > 0 else "out", qty, reference_no=ref, created_at=at(hour)
        )
        for ref, quantities in legs.items()
        for hour, qty in enumerate(quantities)
    ]
    assert worked("transfer_matching", **ledger(*lines)) == [
        ("TR-1", 2, 0, 5, None, at(0), "no_dispatch"),
        ("TR-2", 2, 5, 0, at(0), None, "in_transit"),
        ("TR-3", 2, 5, 4, at(0), at(1), "short"),
        ("TR-4", 2, 5, 6, at(0), at(1), "over"),
        ("TR-5", 2, 5, 5, at(0), at(2), "complete"),
    ]
