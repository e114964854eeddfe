"""Relational databases over JDBC as sources and targets.

A ``JdbcTarget`` holds where and how to connect, read either from a named
section of an INI file (host, port, user, password, database) or from
explicit credentials.  Its ``repr`` never shows the password, and Spark
redacts the ``password`` option in plans and logs.

Reads are split into parallel ranges of a numeric id column, so a large table
is fetched by many tasks instead of one connection.  Writes append in batches,
binding columns to the target table by position.
"""

from __future__ import annotations

import configparser
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

POSTGRES_URL = "jdbc:postgresql://{host}:{port}/{database}"
POSTGRES_DRIVER = "org.postgresql.Driver"

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_$]*(\.[A-Za-z_][A-Za-z0-9_$]*)?$")


def _identifier(name: str) -> str:
    """A plain (optionally schema-qualified) identifier, refused otherwise so
    that it can be placed in a statement safely."""
    if not _IDENT.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return name


def _quoted(name: str) -> str:
    """The name with each part quoted, so that the database keeps its case."""
    return ".".join(f'"{part}"' for part in _identifier(name).split("."))


@dataclass(frozen=True)
class JdbcTarget:
    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    driver: str | None = None
    properties: Mapping[str, str] = field(default_factory=dict)

    def __repr__(self) -> str:
        shown = "***" if self.password else None
        return (f"JdbcTarget(url={self.url!r}, user={self.user!r}, password={shown!r}, "
                f"driver={self.driver!r})")

    @classmethod
    def from_credentials(cls, host: str, port: int | str, user: str, password: str,
                         database: str, url_format: str = POSTGRES_URL,
                         driver: str | None = POSTGRES_DRIVER, **properties: str) -> "JdbcTarget":
        url = url_format.format(host=host, port=port, database=database)
        return cls(url, user, password, driver, dict(properties))

    @classmethod
    def from_ini(cls, path: str, section: str, url_format: str = POSTGRES_URL,
                 driver: str | None = POSTGRES_DRIVER) -> "JdbcTarget":
        """Reads host, port, user, password and database (or dbname) from a section."""
        parser = configparser.ConfigParser(interpolation=None)
        if not parser.read(path):
            raise FileNotFoundError(path)
        if not parser.has_section(section):
            raise KeyError(f"section {section!r} not found in {path}")
        s = parser[section]
        database = s.get("database") or s.get("dbname")
        missing = [k for k, v in (("host", s.get("host")), ("port", s.get("port")),
                                  ("user", s.get("user")), ("database", database)) if not v]
        if missing:
            raise KeyError(f"section {section!r} lacks {', '.join(missing)}")
        return cls.from_credentials(s["host"], s["port"], s["user"], s.get("password", ""),
                                    database, url_format, driver)

    def options(self) -> dict[str, str]:
        opts = {"url": self.url, **self.properties}
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        if self.driver:
            opts["driver"] = self.driver
        return opts


def id_bounds(spark: SparkSession, target: JdbcTarget, table: str, column: str) -> tuple:
    """(min, max) of a numeric column, computed by the database (one row back)."""
    q = f"SELECT min({_identifier(column)}) AS lo, max({_identifier(column)}) AS hi " \
        f"FROM {_identifier(table)}"
    row = spark.read.format("jdbc").options(**target.options()).option("query", q).load().first()
    return row["lo"], row["hi"]


def scan_jdbc(spark: SparkSession, target: JdbcTarget, table: str,
              columns: Sequence[str] | None = None, partition_column: str | None = None,
              num_partitions: int = 8, bounds: tuple | None = None,
              fetch_size: int = 10_000) -> DataFrame:
    """Every row of a database table, only the listed columns, in order.

    With ``partition_column`` (a numeric id) the read is split into
    ``num_partitions`` ranges between the column's bounds, each fetched by its
    own task; rows outside the bounds and NULL ids are still read (by the
    first and last ranges).  Timestamps without zone are read as
    ``timestamp_ntz``, so wall-clock values do not shift.
    """
    reader = (spark.read.format("jdbc").options(**target.options())
              .option("dbtable", _quoted(table))
              .option("fetchsize", fetch_size)
              .option("preferTimestampNTZ", "true"))
    if partition_column:
        lo, hi = bounds if bounds is not None else id_bounds(spark, target, table,
                                                             partition_column)
        if lo is not None:
            reader = (reader.option("partitionColumn", _identifier(partition_column))
                      .option("lowerBound", str(lo)).option("upperBound", str(int(hi) + 1))
                      .option("numPartitions", num_partitions))
    df = reader.load()
    return df.select(*columns) if columns else df


def target_columns(spark: SparkSession, target: JdbcTarget, table: str) -> list[str]:
    """Column names of a database table, in table order (no rows are read)."""
    q = f"SELECT * FROM {_identifier(table)} WHERE 1 = 0"
    return spark.read.format("jdbc").options(**target.options()).option("query", q).load().columns


def append_jdbc(df: DataFrame, target: JdbcTarget, table: str, batch_size: int = 10_000,
                num_partitions: int | None = None,
                columns: Sequence[str] | None = None) -> None:
    """Appends every row of ``df`` to an existing database table, binding
    columns by position to the table's (``columns``, or read from the table).

    Rows are sent in batches of ``batch_size`` per statement; each task
    commits its own rows, so a failed write can leave some partitions
    written; load into an empty staging table when that matters.
    """
    names = list(columns) if columns else target_columns(
        SparkSession.active(), target, table)
    if len(names) != len(df.columns):
        raise ValueError(f"{table}: frame has {len(df.columns)} columns, table has {len(names)}")
    bound = df.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(df.columns, names)])
    writer = (bound.write.format("jdbc").options(**target.options())
              .option("dbtable", _quoted(table)).option("batchsize", batch_size)
              .mode("append"))
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    writer.save()
