"""Every job compared with its SQL statement of the same result, run by DuckDB
over the same Parquet tables."""

import os

import duckdb
import pytest

from dimforge import jobs, jobs_sql
from dimforge.plans import (
    accounts_sql, arrivals_sql, availability_sql, baskets_sql, history_sql, quality_sql, reports_sql, returns_sql,
    star_sql,
)

SOURCES = ["rentals", "patrons", "staff", "stores", "addresses", "films", "inventory", "cities",
           "countries", "languages", "rental_arrivals"]

CASES = {
    "scan_table": (jobs.scan_table, jobs_sql.SCAN_TABLE_SQL),
    "count_by_grain": (jobs.count_by_grain, jobs_sql.COUNT_BY_GRAIN_SQL),
    "full_name": (jobs.full_name, jobs_sql.FULL_NAME_SQL),
    "date_key": (jobs.date_key, jobs_sql.DATE_KEY_SQL),
    "date_parts": (jobs.date_parts, jobs_sql.DATE_PARTS_SQL),
    "table_transform": (jobs.table_transform, jobs_sql.TABLE_TRANSFORM_SQL),
    "project_columns": (jobs.project_columns, jobs_sql.PROJECT_COLUMNS_SQL),
    "rename_columns": (jobs.rename_columns, jobs_sql.RENAME_COLUMNS_SQL),
    "derive_columns": (jobs.derive_columns, jobs_sql.DERIVE_COLUMNS_SQL),
    "join_shared_key": (jobs.join_shared_key, jobs_sql.JOIN_SHARED_KEY_SQL),
    "join_mapped_key": (jobs.join_mapped_key, jobs_sql.JOIN_MAPPED_KEY_SQL),
    "join_attribute_lookup": (jobs.join_attribute_lookup, jobs_sql.JOIN_ATTRIBUTE_LOOKUP_SQL),
    "flatten_snowflake": (jobs.flatten_snowflake, jobs_sql.FLATTEN_SNOWFLAKE_SQL),
    "distinct_rows": (jobs.distinct_rows, jobs_sql.DISTINCT_ROWS_SQL),
    "dim_customer": (jobs.dim_customer, star_sql.select_all("dim_customer")),
    "dim_staff": (jobs.dim_staff, star_sql.select_all("dim_staff")),
    "dim_date": (jobs.dim_date, star_sql.select_all("dim_date")),
    "dim_store": (jobs.dim_store, star_sql.select_all("dim_store")),
    "dim_film": (jobs.dim_film, star_sql.select_all("dim_film")),
    "fact_rental": (jobs.fact_rental, star_sql.select_all("fact_rental")),
    "fact_rental_inventory_store": (jobs.fact_rental_inventory_store,
                                    star_sql.star_query(star_sql.FACT_RENTAL_INVENTORY_STORE_SQL)),
    "fact_rental_null_safe": (jobs.fact_rental_null_safe,
                              star_sql.star_query(star_sql.FACT_RENTAL_NULL_SAFE_SQL)),
    "resolve_star_keys": (jobs.resolve_star_keys, star_sql.select_all("resolved_keys")),
    "rentals_by_store_month": (jobs.rentals_by_store_month,
                               reports_sql.RENTALS_BY_STORE_MONTH_SQL),
    "rentals_by_country_quarter": (jobs.rentals_by_country_quarter,
                                   reports_sql.RENTALS_BY_COUNTRY_QUARTER_SQL),
    "rentals_by_language_rating": (jobs.rentals_by_language_rating,
                                   reports_sql.RENTALS_BY_LANGUAGE_RATING_SQL),
    "top_films_per_store": (jobs.top_films_per_store, reports_sql.TOP_FILMS_PER_STORE_SQL),
    "rentals_per_staff": (jobs.rentals_per_staff, reports_sql.RENTALS_PER_STAFF_SQL),
    "daily_rentals": (jobs.daily_rentals, reports_sql.DAILY_RENTALS_SQL),
    "top_customers": (jobs.top_customers, reports_sql.TOP_CUSTOMERS_SQL),
    "namesake_store_matches": (jobs.namesake_store_matches,
                               reports_sql.NAMESAKE_STORE_MATCHES_SQL),
    "patrons_by_country": (jobs.patrons_by_country, reports_sql.PATRONS_BY_COUNTRY_SQL),
    "customer_retention": (jobs.customer_retention, reports_sql.CUSTOMER_RETENTION_SQL),
    "rentals_late_arrivals": (jobs.rentals_late_arrivals, arrivals_sql.RENTALS_LATE_ARRIVALS_SQL),
    "overdue_returns_by_store_month": (jobs.overdue_returns_by_store_month,
                                       returns_sql.OVERDUE_RETURNS_BY_STORE_MONTH_SQL),
    "customer_periods": (jobs.customer_periods, history_sql.CUSTOMER_PERIODS_SQL),
    "rentals_as_of_customer": (jobs.rentals_as_of_customer, history_sql.RENTALS_AS_OF_CUSTOMER_SQL),
    "linked_accounts": (jobs.linked_accounts, accounts_sql.LINKED_ACCOUNTS_SQL),
    "films_rented_together": (jobs.films_rented_together,
                              star_sql.star_query(baskets_sql.FILMS_RENTED_TOGETHER_SQL)),
    "film_stockouts": (jobs.film_stockouts, availability_sql.FILM_STOCKOUTS_SQL),
    "check_not_null": (jobs.check_not_null, jobs_sql.CHECK_NOT_NULL_SQL),
    "check_length": (jobs.check_length, jobs_sql.CHECK_LENGTH_SQL),
    "check_primary_key": (jobs.check_primary_key, jobs_sql.CHECK_PRIMARY_KEY_SQL),
    "check_foreign_keys": (jobs.check_foreign_keys, jobs_sql.CHECK_FOREIGN_KEYS_SQL),
    "validate_star_schema": (jobs.validate_star_schema, jobs_sql.VALIDATE_STAR_SCHEMA_SQL),
    "profile_source_keys": (jobs.profile_source_keys, quality_sql.PROFILE_SOURCE_KEYS_SQL),
    "dimension_rejects": (jobs.dimension_rejects, quality_sql.DIMENSION_REJECTS_SQL),
    "fact_rental_rejects": (jobs.fact_rental_rejects, quality_sql.FACT_RENTAL_REJECTS_SQL),
}

# sf0.01 is the size the tables are checked at; "odd" holds NULLs, repeated
# rows and repeated keys.
FOLDERS = ["sf0.01", "odd"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _bag(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_dir.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} not present")
    con = duckdb.connect()
    for t in SOURCES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return path, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, folder, name):
    path, con = folder
    job, sql = CASES[name]
    got = job(spark, path)
    expected = con.sql(sql)
    assert [c.lower() for c in got.columns] == [c.lower() for c in expected.columns]
    assert _bag(got.collect()) == _bag(expected.fetchall())


def test_approx_renters_within_five_percent(spark, folder):
    path, con = folder
    got = {(r.sk_store, r.year, r.month): r.renters
           for r in jobs.approx_distinct_renters_by_store_month(spark, path).collect()}
    exact = {(a, b, c): d for a, b, c, d in
             con.sql(reports_sql.EXACT_DISTINCT_RENTERS_BY_STORE_MONTH_SQL).fetchall()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
