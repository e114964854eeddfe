"""Namespaces and typed tables in the session catalog.

Names are always bound as identifiers (``IDENTIFIER(:name)``), never spliced
into SQL text, so a name cannot change the statement it is used in.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimforge.operators.checks import conform
from dimforge.specs import TableSpec

# Namespaces that hold sources and are never dropped by ``drop_schema``.
PROTECTED_NAMESPACES = ("public",)


def quote(*parts: str) -> str:
    """A multi-part name with each part quoted, e.g. ```warehouse`.`factRental```."""
    return ".".join("`" + p.replace("`", "``") + "`" for p in parts)


def _sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def schema_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.databaseExists(name)


def create_schema(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Creates namespace ``name`` unless it exists; an existing one keeps its tables.

    ``location`` (optional) is the folder its managed tables are stored under.
    """
    stmt = "CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:ns)"
    if location:
        stmt += " LOCATION " + _sql_string(location)
    spark.sql(stmt, args={"ns": quote(name)})


def create_table(spark: SparkSession, namespace: str, spec: TableSpec,
                 fmt: str = "parquet") -> None:
    """Creates a typed table for ``spec`` unless it exists (an existing one keeps its rows).

    Spark records ``varchar(n)`` limits and enforces them on insert; NOT NULL
    and key declarations are not enforced by the catalog, which is why loads
    check them first (see ``dimforge.operators.checks``).
    """
    spark.sql(f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:t) ({spec.ddl()}) USING {fmt}",
              args={"t": quote(namespace, spec.name)})


def table_exists(spark: SparkSession, namespace: str, table: str) -> bool:
    return spark.catalog.tableExists(quote(namespace, table))


def describe_tables(spark: SparkSession, namespace: str, specs: Iterable[TableSpec]) -> DataFrame:
    """The stored definition of each table: (table_name, position, column_name,
    data_type, is_key), types as the catalog records them."""
    rows = []
    for spec in specs:
        desc = spark.sql("DESCRIBE TABLE IDENTIFIER(:t)",
                         args={"t": quote(namespace, spec.name)}).collect()
        pos = 0
        for r in desc:
            if not r.col_name or r.col_name.startswith("#"):
                break
            pos += 1
            rows.append((spec.name, pos, r.col_name, r.data_type,
                         r.col_name == spec.primary_key))
    return spark.createDataFrame(
        rows, "table_name string, position int, column_name string, data_type string, "
              "is_key boolean")


def drop_schema(spark: SparkSession, name: str,
                protected: Iterable[str] = PROTECTED_NAMESPACES) -> None:
    """Drops namespace ``name`` with all its tables.

    A protected name (in any letter case) is refused, and a name that does not
    exist is an error rather than a silent success.
    """
    if name.lower() in {p.lower() for p in protected}:
        raise ValueError(f"namespace {name!r} is protected and cannot be dropped")
    if not schema_exists(spark, name):
        raise ValueError(f"namespace {name!r} does not exist")
    spark.sql("DROP NAMESPACE IDENTIFIER(:ns) CASCADE", args={"ns": quote(name)})


def list_schemas(spark: SparkSession) -> DataFrame:
    """Every namespace of the current catalog, one row each."""
    return spark.sql("SHOW NAMESPACES").select(F.col("namespace"))


def use_schema(spark: SparkSession, name: str) -> None:
    """Makes ``name`` the namespace unqualified table names resolve to.

    An unknown name raises and leaves the current namespace unchanged.
    """
    if not schema_exists(spark, name):
        raise ValueError(f"namespace {name!r} does not exist")
    spark.catalog.setCurrentDatabase(name)


def current_schema(spark: SparkSession) -> str:
    return spark.catalog.currentDatabase()


def append_table(df: DataFrame, namespace: str, spec: TableSpec) -> None:
    """Appends every row of ``df`` to the table, columns bound by position and
    converted exactly to the table's types; nothing is replaced or merged."""
    conform(df, spec).write.insertInto(quote(namespace, spec.name), overwrite=False)
