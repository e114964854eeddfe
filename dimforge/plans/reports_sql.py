"""The star reports as plain SQL over the star CTEs (see ``star_sql``), for tests."""

from __future__ import annotations

from dimforge.plans.star_sql import star_query

RENTALS_BY_STORE_MONTH_SQL = star_query("""
SELECT f.sk_store, d.year, d.month, CAST(sum(f.count_rentals) AS BIGINT) AS rentals
FROM fact_rental f JOIN dim_date d ON d.sk_date = f.sk_date
GROUP BY 1, 2, 3""")

RENTALS_BY_COUNTRY_QUARTER_SQL = star_query("""
SELECT s.country, d.year, d.quarter, CAST(sum(f.count_rentals) AS BIGINT) AS rentals
FROM fact_rental f
JOIN dim_store s ON s.sk_store = f.sk_store
JOIN dim_date d ON d.sk_date = f.sk_date
GROUP BY 1, 2, 3""")

RENTALS_BY_LANGUAGE_RATING_SQL = star_query("""
SELECT m.language, m.rating_code, CAST(sum(f.count_rentals) AS BIGINT) AS rentals,
       CAST(count(DISTINCT f.sk_film) AS BIGINT) AS films
FROM fact_rental f JOIN dim_film m ON m.sk_film = f.sk_film
GROUP BY 1, 2""")

TOP_FILMS_PER_STORE_SQL = star_query("""
SELECT p.sk_store, p.sk_film, m.title, p.rentals, p.rank
FROM (SELECT sk_store, sk_film, rentals,
             CAST(rank() OVER (PARTITION BY sk_store ORDER BY rentals DESC) AS INT) AS rank
      FROM (SELECT sk_store, sk_film, CAST(sum(count_rentals) AS BIGINT) AS rentals
            FROM fact_rental GROUP BY 1, 2)) p
JOIN dim_film m ON m.sk_film = p.sk_film
WHERE p.rank <= 5""")

RENTALS_PER_STAFF_SQL = star_query("""
SELECT f.sk_staff, s.name, CAST(sum(f.count_rentals) AS BIGINT) AS rentals,
       CAST(count(DISTINCT f.sk_store) AS BIGINT) AS stores
FROM fact_rental f JOIN dim_staff s ON s.sk_staff = f.sk_staff
GROUP BY f.sk_staff, s.name""")

DAILY_RENTALS_SQL = star_query("""
SELECT d.sk_date, d.year, d.month, d.day,
       CAST(coalesce(sum(f.count_rentals), 0) AS BIGINT) AS rentals
FROM dim_date d LEFT JOIN fact_rental f ON f.sk_date = d.sk_date
GROUP BY 1, 2, 3, 4""")

TOP_CUSTOMERS_SQL = star_query("""
SELECT sk_customer, rentals, rank FROM (
  SELECT sk_customer, rentals, CAST(rank() OVER (ORDER BY rentals DESC) AS INT) AS rank
  FROM (SELECT sk_customer, CAST(sum(count_rentals) AS BIGINT) AS rentals
        FROM fact_rental GROUP BY 1))
WHERE rank <= 100""")

NAMESAKE_STORE_MATCHES_SQL = star_query("""
SELECT f.sk_staff, f.sk_store, s.name, CAST(sum(f.count_rentals) AS BIGINT) AS rentals
FROM fact_rental f
JOIN stores t ON t.store_id = f.sk_store
JOIN dim_staff s ON s.sk_staff = f.sk_staff
WHERE t.manager_staff_id <> f.sk_staff
GROUP BY 1, 2, 3""")

PATRONS_BY_COUNTRY_SQL = """
SELECT k.country, CAST(count(DISTINCT p.customer_id) AS BIGINT) AS patrons
FROM patrons p
JOIN addresses a ON a.address_id = p.address_id
JOIN cities c ON c.city_id = a.city_id
JOIN countries k ON k.country_id = c.country_id
GROUP BY 1"""

# The exact distinct count: the estimate must stay within 5% of it.
EXACT_DISTINCT_RENTERS_BY_STORE_MONTH_SQL = star_query("""
SELECT f.sk_store, d.year, d.month, CAST(count(DISTINCT f.sk_customer) AS DOUBLE) AS renters
FROM fact_rental f JOIN dim_date d ON d.sk_date = f.sk_date
GROUP BY 1, 2, 3""")

CUSTOMER_RETENTION_SQL = star_query("""
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INT) AS months_since,
       count(*) AS customers, any_value(cohort_customers) AS cohort_customers,
       count(*) / any_value(cohort_customers) AS share
FROM (SELECT *, count(DISTINCT sk_customer) OVER (PARTITION BY cohort_month) AS cohort_customers
      FROM (SELECT DISTINCT sk_customer, CAST(date_trunc('month', sk_date) AS DATE) AS month,
                   CAST(date_trunc('month', min(sk_date) OVER (PARTITION BY sk_customer)) AS DATE)
                     AS cohort_month
            FROM fact_rental))
GROUP BY 1, 2""")
