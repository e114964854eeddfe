"""The late-arrivals report as plain SQL over the source tables, for tests."""

RENTALS_LATE_ARRIVALS_SQL = """
WITH first AS (SELECT rental_id, min(arrived_at) AS arrived_at FROM rental_arrivals GROUP BY 1),
dated AS (
  SELECT rental_id, rental_date FROM rentals
  QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1)
SELECT CAST(year(arrived_at) AS INT) AS year, CAST(month(arrived_at) AS INT) AS month,
       count(*) AS late_rentals,
       count(DISTINCT CAST(rental_date AS DATE)) AS reopened_days,
       count(DISTINCT (CAST(arrived_at AS DATE), CAST(rental_date AS DATE))) AS daily_reopenings
FROM first JOIN dated USING (rental_id)
WHERE arrived_at > rental_date + INTERVAL 24 HOURS
GROUP BY 1, 2"""
