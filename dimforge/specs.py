"""Declared shapes of warehouse tables: columns, types, keys and references.

A ``TableSpec`` is the single description that table creation, conformance
(binding a built frame to the table) and the load checks all read, so that
they cannot disagree about a column's type, length limit or key role.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

_VARCHAR = re.compile(r"^\s*(?:var)?char\s*\(\s*(\d+)\s*\)\s*$", re.IGNORECASE)


@dataclass(frozen=True)
class ColumnSpec:
    """One column: name, SQL type as written in DDL, and whether NULL is allowed."""

    name: str
    sql_type: str
    nullable: bool = False

    @property
    def max_length(self) -> int | None:
        """The character limit of a ``varchar(n)``/``char(n)`` column, else None."""
        m = _VARCHAR.match(self.sql_type)
        return int(m.group(1)) if m else None

    @property
    def spark_type(self) -> str:
        """The type Spark uses for values of this column (varchar values are strings)."""
        return "string" if self.max_length is not None else self.sql_type


@dataclass(frozen=True)
class TableSpec:
    """A target table: ordered columns, an optional one-column primary key, and
    foreign keys mapping a column to the table whose same-named key it refers to."""

    name: str
    columns: tuple[ColumnSpec, ...]
    primary_key: str | None = None
    foreign_keys: dict[str, str] = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    def column(self, name: str) -> ColumnSpec:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    def ddl(self) -> str:
        """Column list for CREATE TABLE, with names quoted."""
        return ", ".join(
            f"`{c.name.replace('`', '``')}` {c.sql_type}" + ("" if c.nullable else " NOT NULL")
            for c in self.columns
        )

    @property
    def length_limits(self) -> dict[str, int]:
        return {c.name: c.max_length for c in self.columns if c.max_length is not None}


def _cols(*items: tuple[str, str]) -> tuple[ColumnSpec, ...]:
    return tuple(ColumnSpec(n, t) for n, t in items)


# The rental star schema.  Ids are bigint because the source ids are 64-bit;
# every column is required; each dimension's first column is its key and the
# fact's five keys refer to the same-named dimension keys.
CUSTOMER = TableSpec(
    "customer",
    _cols(("sk_customer", "bigint"), ("name", "varchar(100)"), ("email", "varchar(100)")),
    primary_key="sk_customer",
)
STAFF = TableSpec(
    "staff",
    _cols(("sk_staff", "bigint"), ("name", "varchar(100)"), ("email", "varchar(100)")),
    primary_key="sk_staff",
)
STORE = TableSpec(
    "store",
    _cols(
        ("sk_store", "bigint"),
        ("name", "varchar(100)"),
        ("address", "varchar(100)"),
        ("city", "varchar(100)"),
        ("state", "varchar(100)"),
        ("country", "varchar(100)"),
    ),
    primary_key="sk_store",
)
FILM = TableSpec(
    "film",
    _cols(
        ("sk_film", "bigint"),
        ("rating_code", "varchar(100)"),
        ("film_duration", "int"),
        ("rental_duration", "int"),
        ("language", "varchar(100)"),
        ("release_year", "int"),
        ("title", "varchar(255)"),
    ),
    primary_key="sk_film",
)
DATE = TableSpec(
    "date",
    _cols(
        ("sk_date", "date"),
        ("quarter_name", "int"),
        ("year", "int"),
        ("month", "int"),
        ("day", "int"),
    ),
    primary_key="sk_date",
)
FACT_RENTAL = TableSpec(
    "factRental",
    _cols(
        ("sk_customer", "bigint"),
        ("sk_date", "date"),
        ("sk_store", "bigint"),
        ("sk_film", "bigint"),
        ("sk_staff", "bigint"),
        ("count_rentals", "int"),
    ),
    foreign_keys={
        "sk_customer": "customer",
        "sk_date": "date",
        "sk_store": "store",
        "sk_film": "film",
        "sk_staff": "staff",
    },
)

# Load order: every dimension before the fact that refers to it.
RENTAL_STAR = (CUSTOMER, STAFF, DATE, STORE, FILM, FACT_RENTAL)
RENTAL_STAR_BY_NAME = {t.name: t for t in RENTAL_STAR}
