"""The jobs of ``dimforge.jobs`` written as plain SQL over the source tables,
used by the tests as a second, independent computation.

The check statements are generated from the star's table specs, so the limits
and keys they test are the ones the loader enforces.
"""

from __future__ import annotations

from dimforge.plans.star_sql import DIM_FILM_SQL, star_query
from dimforge.specs import RENTAL_STAR

SCAN_TABLE_SQL = """
SELECT rental_id, rental_date, inventory_id, staff_id, customer_id FROM rentals"""

COUNT_BY_GRAIN_SQL = """
SELECT customer_id, staff_id, CAST(rental_date AS DATE) AS rental_day,
       count(rental_id) AS rentals
FROM rentals
WHERE customer_id IS NOT NULL AND staff_id IS NOT NULL
GROUP BY 1, 2, 3"""

FULL_NAME_SQL = "SELECT staff_id, first_name || ' ' || last_name AS name FROM staff"

DATE_KEY_SQL = """
SELECT rental_id, CAST(rental_date AS DATE) AS sk_date,
       strftime(rental_date, '%Y-%m-%d') AS sk_date_text
FROM rentals"""

DATE_PARTS_SQL = """
SELECT rental_id, CAST(quarter(rental_date) AS INT) AS quarter,
       CAST(year(rental_date) AS INT) AS year, CAST(month(rental_date) AS INT) AS month,
       CAST(day(rental_date) AS INT) AS day
FROM rentals"""

TABLE_TRANSFORM_SQL = DIM_FILM_SQL

PROJECT_COLUMNS_SQL = "SELECT address_id, address, district, city_id FROM addresses"

RENAME_COLUMNS_SQL = """
SELECT film_id AS sk_film, title, description, release_year, language_id, original_language_id,
       rental_duration, rental_rate, length AS film_duration, replacement_cost,
       rating AS rating_code, special_features, last_update
FROM films"""

DERIVE_COLUMNS_SQL = "SELECT *, first_name || ' ' || last_name AS name FROM patrons"

JOIN_SHARED_KEY_SQL = """
SELECT f.film_id, f.language_id, l.name
FROM films f JOIN languages l ON l.language_id = f.language_id"""

JOIN_MAPPED_KEY_SQL = star_query("""
SELECT i.inventory_id, i.film_id, d.sk_film, d.title
FROM inventory i JOIN dim_film d ON d.sk_film = i.film_id""")

JOIN_ATTRIBUTE_LOOKUP_SQL = star_query("""
SELECT s.sk_staff, o.sk_store, s.name
FROM dim_staff s JOIN dim_store o ON o.name = s.name""")

FLATTEN_SNOWFLAKE_SQL = """
SELECT a.address_id, a.address, a.district, c.city, k.country
FROM addresses a
JOIN cities c ON c.city_id = a.city_id
JOIN countries k ON k.country_id = c.country_id"""

DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM patrons"

# Star table names in the warehouse, and the CTE that builds each.
_CTE = {"customer": "dim_customer", "staff": "dim_staff", "date": "dim_date",
        "store": "dim_store", "film": "dim_film", "factRental": "fact_rental"}
# Built column names, bound by position to the spec (the date table is built
# with ``quarter`` where the target has ``quarter_name``).
_BUILT_NAMES = {"date": {"quarter_name": "quarter"}}


def _built(table: str, column: str) -> str:
    return _BUILT_NAMES.get(table, {}).get(column, column)


def _not_null_parts() -> list[str]:
    return [f"SELECT '{t.name}' AS table_name, '{_built(t.name, c.name)}' AS column_name, "
            f"count(*) FILTER (WHERE {_built(t.name, c.name)} IS NULL) AS null_rows "
            f"FROM {_CTE[t.name]}"
            for t in RENTAL_STAR for c in t.columns if not c.nullable]


def _length_parts() -> list[str]:
    out = []
    for t in RENTAL_STAR:
        for c in t.columns:
            if c.max_length is None:
                continue
            ln = f"length(rtrim({c.name}, ' '))"
            out.append(f"SELECT '{t.name}' AS table_name, '{c.name}' AS column_name, "
                       f"count(*) FILTER (WHERE {ln} > {c.max_length}) AS over_rows, "
                       f"CAST(max({ln}) FILTER (WHERE {ln} > {c.max_length}) AS INT) AS max_length "
                       f"FROM {_CTE[t.name]}")
    return out


def _primary_key_parts() -> list[str]:
    return [f"SELECT '{t.name}' AS table_name, CAST({t.primary_key} AS VARCHAR) AS key_value, "
            f"count(*) AS rows FROM {_CTE[t.name]} GROUP BY {t.primary_key} "
            f"HAVING {t.primary_key} IS NULL OR count(*) > 1"
            for t in RENTAL_STAR if t.primary_key]


def _foreign_key_parts() -> list[str]:
    fact = RENTAL_STAR[-1]
    return [f"SELECT '{col}' AS column_name, CAST(f.{col} AS VARCHAR) AS key_value, "
            f"count(*) AS fact_rows FROM fact_rental f WHERE f.{col} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {_CTE[dim]} d WHERE d.{col} = f.{col}) GROUP BY f.{col}"
            for col, dim in fact.foreign_keys.items()]


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


CHECK_NOT_NULL_SQL = star_query(
    f"SELECT * FROM ({_union(_not_null_parts())}) WHERE null_rows > 0")

CHECK_LENGTH_SQL = star_query(
    f"SELECT * FROM ({_union(_length_parts())}) WHERE over_rows > 0")

CHECK_PRIMARY_KEY_SQL = star_query(_union(_primary_key_parts()))

CHECK_FOREIGN_KEYS_SQL = star_query(_union(_foreign_key_parts()))

_KEY_OF = " ".join(f"WHEN '{t.name}' THEN '{t.primary_key}'" for t in RENTAL_STAR
                   if t.primary_key)

VALIDATE_STAR_SCHEMA_SQL = star_query(f"""
SELECT table_name, 'not_null' AS check_name, column_name, null_rows AS violating_rows
FROM ({_union(_not_null_parts())}) WHERE null_rows > 0
UNION ALL
SELECT table_name, 'length', column_name, over_rows
FROM ({_union(_length_parts())}) WHERE over_rows > 0
UNION ALL
SELECT table_name, 'primary_key', CASE table_name {_KEY_OF} END, CAST(sum(rows) AS BIGINT)
FROM ({_union(_primary_key_parts())}) GROUP BY table_name
UNION ALL
SELECT 'factRental', 'foreign_key', column_name, CAST(sum(fact_rows) AS BIGINT)
FROM ({_union(_foreign_key_parts())}) GROUP BY column_name""")

# The latest version of each patron account.
UPSERT_DIM_CUSTOMER_SQL = """
SELECT customer_id AS sk_customer, first_name || ' ' || last_name AS name, email
FROM (SELECT DISTINCT customer_id, first_name, last_name, email, last_update FROM patrons)
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY last_update DESC) = 1
"""
