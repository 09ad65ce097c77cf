"""Constraints and defaults of the source database."""

# Maximum length in characters, applied to the column in every table that has it.
MAX_LENGTHS = {
    "type": 10,
    "code": 20,
    "warehouse_code": 20,
    "unit": 20,
    "sku": 50,
    "barcode": 64,
    "reference_no": 100,
    "name": 255,
}

# Default reorder point for products that do not specify one.
DEFAULT_MIN_STOCK = 0

# Business keys by table. The last column must be unique within any preceding columns.
UNIQUE_KEYS = (
    ("warehouses", ("code",)),
    ("locations", ("warehouse_id", "code")),
    ("products", ("sku",)),
    ("products", ("barcode",)),
)

# Foreign keys by table, mapping each column to the table it references.
FOREIGN_KEYS = {
    "locations": {"warehouse_id": "warehouses"},
    "stock_movements": {"location_id": "locations", "product_id": "products"},
}

# Columns that must be non-null even though their feed allows nulls.
REQUIRED_COLUMNS = {
    "movement_changes": ("created_at",),
    "proposed_movements": ("sku", "warehouse_code", "type", "qty"),
}

# Columns that are nullable in every source table that has them.
OPTIONAL_COLUMNS = ("barcode", "reference_no", "note", "created_at", "updated_at")
