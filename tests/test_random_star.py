"""The star, its reports, checks and reconciliations on random source tables
full of odd rows (NULL names, namesakes, dangling references, repeated and
NULL ids), compared with the same results computed by DuckDB from SQL.
All rows are made up for the test."""

import datetime as dt
import random

import duckdb
import pandas as pd
import pytest

from dimforge.operators import checks
from dimforge.plans import quality, quality_sql, reports, reports_sql, star_sql
from dimforge.plans.star import STORE_BY_INVENTORY, RentalStar
from dimforge import jobs_sql
from dimforge.specs import RENTAL_STAR_BY_NAME
from tests import rental_fixture as fx


def maybe(rng, value, p=0.1):
    return None if rng.random() < p else value


def random_rows(seed):
    rng = random.Random(seed)
    firsts, lasts = ["Ana", "Bo", "Ana ", "José"], ["Lee", "Ray", "Fox"]
    start = dt.datetime(2021, 3, 28)
    return {
        "countries": [(i, f"Land{i}") for i in range(1, 4)],
        "cities": [(i, rng.choice(["Alby", "Brook"]), rng.randint(1, 4)) for i in range(1, 7)],
        "addresses": [(i, f"{i} Road", maybe(rng, rng.randint(1, 7)),
                       rng.choice(["North", "", " South "])) for i in range(1, 11)],
        "staff": [(i, maybe(rng, rng.choice(firsts)), maybe(rng, rng.choice(lasts)),
                   maybe(rng, f"s{i}@x.example")) for i in range(1, 9)],
        "stores": [(i, rng.randint(1, 9), rng.randint(1, 11)) for i in range(10, 16)],
        "patrons": [(rng.randint(1, 15), rng.choice(firsts), maybe(rng, rng.choice(lasts)),
                     maybe(rng, rng.choice(["a@x.example", "b@x.example"]))) for _ in range(25)],
        "languages": [(i, f"lang{i}".ljust(20)) for i in range(1, 4)],
        "films": [(i, maybe(rng, rng.choice(["PG", "pg", "R"])), rng.randint(60, 120), 3,
                   maybe(rng, rng.randint(1, 4)), 2000, f"T{i % 4}") for i in range(1, 11)],
        "inventory": [(i, rng.randint(1, 11), rng.randint(10, 16)) for i in range(1, 31)],
        "rentals": [(maybe(rng, rng.randint(1, 150)),
                     start + dt.timedelta(hours=rng.randint(0, 24 * 12)),
                     rng.randint(1, 32), maybe(rng, rng.randint(1, 9)),
                     maybe(rng, rng.choice([1, 1, 1] + list(range(2, 18)))))
                    for _ in range(300)],
    }


def duck(rows):
    con = duckdb.connect()
    for name, schema in fx.SCHEMAS.items():
        cols = [c.strip().split()[0] for c in schema.split(",")]
        df = pd.DataFrame(rows[name], columns=cols)
        for c, t in ((c.strip().split()[0], c.strip().split()[1]) for c in schema.split(",")):
            if t in ("bigint", "int"):
                df[c] = df[c].astype("Int64")
            elif t == "timestamp_ntz":
                df[c] = pd.to_datetime(df[c])
        con.register(f"{name}_df", df)
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM {name}_df")
    return con


def bag(rows):
    def norm(v):
        if isinstance(v, pd.Timestamp):
            return v.to_pydatetime()
        return v
    return sorted((tuple(norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=[11, 12, 13])
def world(request, spark):
    rows = random_rows(request.param)
    src = fx.source(spark, rows)
    return src, duck(rows)


def compare(df, con, sql):
    assert bag(df.collect()) == bag(con.sql(sql).fetchall())


def test_star_tables_and_variants(world):
    src, con = world
    star = RentalStar(src)
    for name, df in [("dim_customer", star.dim_customer), ("dim_staff", star.dim_staff),
                     ("dim_date", star.dim_date), ("dim_store", star.dim_store),
                     ("dim_film", star.dim_film), ("fact_rental", star.fact_rental),
                     ("resolved_keys", star.resolved_keys())]:
        compare(df, con, star_sql.select_all(name))
    compare(RentalStar(src, store_by=STORE_BY_INVENTORY).fact_rental, con,
            star_sql.star_query(star_sql.FACT_RENTAL_INVENTORY_STORE_SQL))
    compare(RentalStar(src, null_safe=True).fact_rental, con,
            star_sql.star_query(star_sql.FACT_RENTAL_NULL_SAFE_SQL))


def test_reports(world):
    src, con = world
    star = RentalStar(src)
    fact = star.fact_rental
    compare(reports.rentals_by_store_month(fact), con,
            reports_sql.RENTALS_BY_STORE_MONTH_SQL)
    compare(reports.rentals_by_country_quarter(fact, star.dim_store), con,
            reports_sql.RENTALS_BY_COUNTRY_QUARTER_SQL)
    compare(reports.rentals_by_language_rating(fact, star.dim_film), con,
            reports_sql.RENTALS_BY_LANGUAGE_RATING_SQL)
    compare(reports.top_films_per_store(fact, star.dim_film), con,
            reports_sql.TOP_FILMS_PER_STORE_SQL)
    compare(reports.rentals_per_staff(fact, star.dim_staff), con,
            reports_sql.RENTALS_PER_STAFF_SQL)
    compare(reports.daily_rentals(fact, star.dim_date), con, reports_sql.DAILY_RENTALS_SQL)
    compare(reports.top_customers(fact), con, reports_sql.TOP_CUSTOMERS_SQL)
    compare(reports.namesake_store_matches(fact, src.table("stores"), star.dim_staff), con,
            reports_sql.NAMESAKE_STORE_MATCHES_SQL)


def test_checks_and_reconciliations(world):
    src, con = world
    star = RentalStar(src)
    built = {n: (df, RENTAL_STAR_BY_NAME[n]) for n, df in star.tables().items()}
    refs = {col: (built[dim][0], checks.key_column(built[dim][0], RENTAL_STAR_BY_NAME[dim]))
            for col, dim in RENTAL_STAR_BY_NAME["factRental"].foreign_keys.items()}
    compare(checks.check_not_null({n: (df, checks.required_columns(df, s))
                                   for n, (df, s) in built.items()}), con,
            jobs_sql.CHECK_NOT_NULL_SQL)
    compare(checks.check_primary_key({n: (df, checks.key_column(df, s))
                                      for n, (df, s) in built.items() if s.primary_key}), con,
            jobs_sql.CHECK_PRIMARY_KEY_SQL)
    compare(checks.check_foreign_keys(built["factRental"][0], refs), con,
            jobs_sql.CHECK_FOREIGN_KEYS_SQL)
    compare(checks.validate_tables(built, {"factRental": refs}), con,
            jobs_sql.VALIDATE_STAR_SCHEMA_SQL)
    compare(quality.fact_rental_rejects(src.star_source("rentals"), src.star_source("inventory"),
                                        star.dim_film, star.dim_staff, star.dim_store), con,
            quality_sql.FACT_RENTAL_REJECTS_SQL)
    compare(quality.dimension_rejects(*(src.table(n) for n in (
        "stores", "staff", "addresses", "cities", "countries", "films", "languages"))), con,
        quality_sql.DIMENSION_REJECTS_SQL)
