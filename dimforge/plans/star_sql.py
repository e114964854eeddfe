"""The rental star written as plain SQL, used to test the DataFrame builders.

Each constant is a SELECT over the source tables (or over the star tables
named by earlier constants); ``star_query`` wraps a statement in the CTEs it
needs.  The SQL runs on DuckDB as written, so tests can compute every result a
second, independent way.
"""

from __future__ import annotations

DIM_CUSTOMER_SQL = """
SELECT DISTINCT customer_id AS sk_customer, first_name || ' ' || last_name AS name, email
FROM patrons"""

DIM_STAFF_SQL = """
SELECT DISTINCT staff_id AS sk_staff, first_name || ' ' || last_name AS name, email
FROM staff"""

DIM_DATE_SQL = """
SELECT DISTINCT CAST(rental_date AS DATE) AS sk_date,
       CAST(quarter(rental_date) AS INT) AS quarter, CAST(year(rental_date) AS INT) AS year,
       CAST(month(rental_date) AS INT) AS month, CAST(day(rental_date) AS INT) AS day
FROM rentals"""

DIM_STORE_SQL = """
SELECT s.store_id AS sk_store, m.first_name || ' ' || m.last_name AS name,
       a.address, c.city, a.district AS state, k.country
FROM stores s
JOIN staff m ON m.staff_id = s.manager_staff_id
JOIN addresses a ON a.address_id = s.address_id
JOIN cities c ON c.city_id = a.city_id
JOIN countries k ON k.country_id = c.country_id"""

DIM_FILM_SQL = """
SELECT f.film_id AS sk_film, f.rating AS rating_code, f.length AS film_duration,
       f.rental_duration, l.name AS language, f.release_year, f.title
FROM films f JOIN languages l ON l.language_id = f.language_id"""

RESOLVED_KEYS_SQL = """
SELECT r.rental_id, r.customer_id AS sk_customer, CAST(r.rental_date AS DATE) AS sk_date,
       o.sk_store, f.sk_film, s.sk_staff
FROM rentals r
JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN dim_film f ON f.sk_film = i.film_id
JOIN dim_staff s ON s.sk_staff = r.staff_id
JOIN dim_store o ON o.name = s.name"""

FACT_RENTAL_SQL = """
SELECT sk_customer, sk_date, sk_store, sk_film, sk_staff,
       CAST(count(rental_id) AS INT) AS count_rentals
FROM resolved_keys
WHERE sk_customer IS NOT NULL
GROUP BY sk_customer, sk_date, sk_store, sk_film, sk_staff"""

# Store taken from the rented copy; film, staff and store only have to exist.
FACT_RENTAL_INVENTORY_STORE_SQL = """
SELECT r.customer_id AS sk_customer, CAST(r.rental_date AS DATE) AS sk_date,
       i.store_id AS sk_store, i.film_id AS sk_film, r.staff_id AS sk_staff,
       CAST(count(r.rental_id) AS INT) AS count_rentals
FROM rentals r
JOIN inventory i ON i.inventory_id = r.inventory_id
WHERE r.customer_id IS NOT NULL
  AND i.film_id IN (SELECT sk_film FROM dim_film)
  AND r.staff_id IN (SELECT sk_staff FROM dim_staff)
  AND i.store_id IN (SELECT sk_store FROM dim_store)
GROUP BY 1, 2, 3, 4, 5"""

# Every lookup matches NULL to NULL.
RESOLVED_KEYS_NULL_SAFE_SQL = """
SELECT r.rental_id, r.customer_id AS sk_customer, CAST(r.rental_date AS DATE) AS sk_date,
       o.sk_store, f.sk_film, s.sk_staff
FROM rentals r
JOIN inventory i ON i.inventory_id IS NOT DISTINCT FROM r.inventory_id
JOIN dim_film_ns f ON f.sk_film IS NOT DISTINCT FROM i.film_id
JOIN dim_staff s ON s.sk_staff IS NOT DISTINCT FROM r.staff_id
JOIN dim_store_ns o ON o.name IS NOT DISTINCT FROM s.name"""

FACT_RENTAL_NULL_SAFE_SQL = """
SELECT sk_customer, sk_date, sk_store, sk_film, sk_staff,
       CAST(count(rental_id) AS INT) AS count_rentals
FROM resolved_keys_ns WHERE sk_customer IS NOT NULL
GROUP BY 1, 2, 3, 4, 5"""

DIM_STORE_NULL_SAFE_SQL = """
SELECT s.store_id AS sk_store, m.first_name || ' ' || m.last_name AS name,
       a.address, c.city, a.district AS state, k.country
FROM stores s
JOIN staff m ON m.staff_id IS NOT DISTINCT FROM s.manager_staff_id
JOIN addresses a ON a.address_id IS NOT DISTINCT FROM s.address_id
JOIN cities c ON c.city_id IS NOT DISTINCT FROM a.city_id
JOIN countries k ON k.country_id IS NOT DISTINCT FROM c.country_id"""

DIM_FILM_NULL_SAFE_SQL = """
SELECT f.film_id AS sk_film, f.rating AS rating_code, f.length AS film_duration,
       f.rental_duration, l.name AS language, f.release_year, f.title
FROM films f JOIN languages l ON l.language_id IS NOT DISTINCT FROM f.language_id"""

# Star tables in dependency order, as CTE name and definition.
STAR_CTES = [
    ("dim_customer", DIM_CUSTOMER_SQL),
    ("dim_staff", DIM_STAFF_SQL),
    ("dim_date", DIM_DATE_SQL),
    ("dim_store", DIM_STORE_SQL),
    ("dim_film", DIM_FILM_SQL),
    ("dim_store_ns", DIM_STORE_NULL_SAFE_SQL),
    ("dim_film_ns", DIM_FILM_NULL_SAFE_SQL),
    ("resolved_keys", RESOLVED_KEYS_SQL),
    ("resolved_keys_ns", RESOLVED_KEYS_NULL_SAFE_SQL),
    ("fact_rental", FACT_RENTAL_SQL),
]


def star_query(body: str) -> str:
    """``body`` preceded by the star tables as CTEs (unused ones cost nothing)."""
    ctes = ",\n".join(f"{name} AS ({sql}\n)" for name, sql in STAR_CTES)
    return f"WITH {ctes}\n{body}"


def select_all(table: str) -> str:
    return star_query(f"SELECT * FROM {table}")
