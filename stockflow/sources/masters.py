"""Master data tables that resolve a movement's IDs to a warehouse and a SKU."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.schemas import MASTER_TABLES
from stockflow.sources.tables import read_table

# The columns of each master table used in stock reports, mapped to their output aliases.
DETAIL_COLUMNS = {
    "warehouses": {
        "id": "warehouse_id",
        "code": "warehouse_code",
        "name": "warehouse_name",
    },
    "locations": {
        "id": "location_id",
        "warehouse_id": "warehouse_id",
        "code": "location_code",
    },
    "products": {
        "id": "product_id",
        "sku": "sku",
        "name": "product_name",
        "unit": "unit",
        "min_stock": "min_stock",
    },
}


@dataclass(frozen=True)
class MasterTables:
    """The warehouse, location and product tables, each with one row per ID."""

    warehouses: DataFrame
    locations: DataFrame
    products: DataFrame

    @classmethod
    def each(cls, load_table: Callable[[str], DataFrame]) -> Self:
        """Create an instance by calling `load_table` with the name of each master table."""
        return cls(**{table: load_table(table) for table in MASTER_TABLES})

    def attach(self, df: DataFrame, extra_join_keys: Sequence[str] = ()) -> DataFrame:
        """Enrich `df` with location, warehouse and product columns via location_id and product_id.

        Rows with no matching location, warehouse or product are dropped. Use `extra_join_keys` for
        master tables that hold multiple snapshots. There are no broadcast hints because master
        tables grow with the business: Spark broadcasts a table only after checking its size, and
        otherwise handles skewed keys adaptively.
        """
        for table in ("locations", "warehouses", "products"):
            detail_exprs = [
                f"{name} AS {alias}" for name, alias in DETAIL_COLUMNS[table].items()
            ]
            master_df = getattr(self, table).selectExpr(*extra_join_keys, *detail_exprs)
            df = df.join(master_df, [*extra_join_keys, DETAIL_COLUMNS[table]["id"]])
        return df.filter(F.col("warehouse_code").isNotNull() & F.col("sku").isNotNull())


def with_warehouse_id(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the `warehouse_id` of each row's location. Rows with unknown locations are dropped."""
    location_lookup = locations.select(F.col("id").alias("location_id"), "warehouse_id")
    return df.join(location_lookup, "location_id")


def read_masters(spark: SparkSession, source: str) -> MasterTables:
    """Read the exported master tables."""
    return MasterTables.each(lambda table: read_table(spark, source, table))


def read_export(spark: SparkSession, source: str) -> tuple[DataFrame, MasterTables]:
    """Read the exported stock movement ledger and its master tables."""
    return read_table(spark, source, "stock_movements"), read_masters(spark, source)
