"""Reading the source tables.

Every table is one Parquet dataset named after the table under a base folder.
Readers stay lazy: Catalyst prunes the columns and pushes the filters that the
operators apply down into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The ERP, helpdesk and storefront exports this library reads.
SOURCE_TABLES = (
    "products", "production_boms", "inventory_snapshots", "forecast_uploads",
    "sales_orders", "shipments", "purchase_orders", "supplier_receipts",
    "account_invoices", "tickets", "surveys", "storefront_scrapes",
    "standard_costs", "category_to_company", "journal_entries", "daily_index",
)


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base``."""
    return spark.read.parquet(table_path(base, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, base).sales_orders``."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.base, name)
