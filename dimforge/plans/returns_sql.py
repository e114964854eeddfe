"""The returns report as plain SQL over the source tables, for tests."""

OVERDUE_RETURNS_BY_STORE_MONTH_SQL = """
WITH cur AS (
  SELECT * FROM rentals
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
SELECT i.store_id AS sk_store, CAST(year(r.rental_date) AS INT) AS year,
       CAST(month(r.rental_date) AS INT) AS month,
       count(*) AS rentals, count(r.return_date) AS returned,
       count(*) FILTER (WHERE r.return_date > r.rental_date + to_days(f.rental_duration))
         AS overdue,
       count(*) FILTER (WHERE r.return_date IS NULL) AS still_out
FROM cur r
JOIN inventory i ON i.inventory_id = r.inventory_id
JOIN films f ON f.film_id = i.film_id
GROUP BY 1, 2, 3"""
