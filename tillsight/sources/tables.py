"""Loading the retail tables from a folder of Parquet files."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.schema import SCHEMAS


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema.

    The explicit schema keeps column types fixed, also for empty inputs, and lets the
    Parquet scan prune columns and push filters down without inferring anything.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)


def table_scan(spark: SparkSession, folder: str, table: str, columns: list[str] | None = None,
               equals: tuple[str, object] | None = None) -> DataFrame:
    """Read one table, optionally keeping chosen columns and rows whose column equals a value.

    The equality becomes a Parquet pushed filter and the projection the scan's read schema.
    A NULL value never matches, as in SQL.
    """
    df = read_table(spark, folder, table)
    if equals is not None:
        column, value = equals
        df = df.where(F.col(column) == F.lit(value))
    if columns:
        df = df.select(*columns)
    return df


class Tables:
    """The retail tables of one folder, read lazily on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def customers(self) -> DataFrame:
        return self.read("customers")

    @cached_property
    def products(self) -> DataFrame:
        return self.read("products")

    @cached_property
    def transactions(self) -> DataFrame:
        return self.read("transactions")

    @cached_property
    def behavioral_metrics(self) -> DataFrame:
        return self.read("behavioral_metrics")

    @cached_property
    def segmentation_results(self) -> DataFrame:
        return self.read("segmentation_results")

    @cached_property
    def product_submissions(self) -> DataFrame:
        return self.read("product_submissions")

    @cached_property
    def customer_signups(self) -> DataFrame:
        return self.read("customer_signups")

    @cached_property
    def catalog_lines(self) -> DataFrame:
        return self.read("catalog_lines")

    def register_views(self) -> None:
        """Register the five core tables as temporary views under their own names."""
        for name in ("customers", "products", "transactions", "behavioral_metrics",
                     "segmentation_results"):
            getattr(self, name).createOrReplaceTempView(name)
