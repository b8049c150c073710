"""Named SQL views over readings and every derived product, for ad-hoc queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def register_views(products: dict[str, DataFrame], prefix: str = "") -> list[str]:
    """Create or replace one temporary view per product; returns the view names."""
    for name, product in products.items():
        product.createOrReplaceTempView(prefix + name)
    return [prefix + name for name in products]


def view_row_counts(spark: SparkSession, names: list[str]) -> DataFrame:
    """One SQL statement over all views: each view's name and row count."""
    parts = [f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}" for n in names]
    return spark.sql(" UNION ALL ".join(parts))
