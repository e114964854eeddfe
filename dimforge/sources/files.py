"""Scans of source tables stored as Parquet files or catalog tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# The columns the rental star build reads from each source table, in the order
# it reads them.  Reading only these lets the Parquet scan skip every other
# column (large text such as film descriptions is never decoded).
RENTAL_SOURCE_COLUMNS: dict[str, list[str]] = {
    "patrons": ["customer_id", "first_name", "last_name", "email"],
    "staff": ["staff_id", "first_name", "last_name", "email"],
    "rentals": ["rental_id", "rental_date", "inventory_id", "staff_id", "customer_id"],
    "addresses": ["address_id", "address", "city_id", "district"],
    "cities": ["city_id", "city", "country_id"],
    "countries": ["country_id", "country"],
    "stores": ["store_id", "manager_staff_id", "address_id"],
    "films": ["film_id", "rating", "length", "rental_duration", "language_id", "release_year",
              "title"],
    "languages": ["language_id", "name"],
    "inventory": ["inventory_id", "film_id", "store_id"],
}


def scan(spark: SparkSession, source: str, columns: Sequence[str] | None = None,
         fmt: str = "parquet") -> DataFrame:
    """Every row of a table, only the listed columns, in the listed order.

    ``source`` is a file or folder path (anything containing ``/``) read with
    ``fmt``, or else a catalog table name.  No filter, deduplication or type
    change is applied.
    """
    df = spark.read.format(fmt).load(source) if "/" in source else spark.read.table(source)
    return df.select(*columns) if columns else df


class SourceFolder:
    """Source tables kept as one ``<name>.parquet`` file or folder each under a root path.

    ``table(name)`` reads a table with all its columns; ``columns`` narrows the
    read so that the scan prunes the others.
    """

    def __init__(self, spark: SparkSession, root: str, suffix: str = ".parquet",
                 fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.suffix = suffix
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.root}/{name}{self.suffix}"

    def table(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        return scan(self.spark, self.path(name), columns, self.fmt)

    def star_source(self, name: str) -> DataFrame:
        """A source table narrowed to the columns the star build uses."""
        return self.table(name, RENTAL_SOURCE_COLUMNS[name])


class SourceCatalog(SourceFolder):
    """Source tables kept in a catalog namespace."""

    def __init__(self, spark: SparkSession, namespace: str):
        self.spark = spark
        self.namespace = namespace

    def path(self, name: str) -> str:
        return f"{self.namespace}.{name}"

    def table(self, name: str, columns: Sequence[str] | None = None) -> DataFrame:
        df = self.spark.read.table(self.path(name))
        return df.select(*columns) if columns else df
