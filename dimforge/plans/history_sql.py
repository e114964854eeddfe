"""SQL that states what the customer history and the reports on it return."""

CUSTOMER_PERIODS_SQL = """
WITH versions AS (
    SELECT DISTINCT customer_id AS sk_customer, first_name || ' ' || last_name AS name, email, last_update
    FROM patrons
), changes AS (
    SELECT *, row_number() OVER w = 1
        OR lag(name) OVER w IS DISTINCT FROM name OR lag(email) OVER w IS DISTINCT FROM email AS starts
    FROM versions WINDOW w AS (PARTITION BY sk_customer ORDER BY last_update)
)
SELECT sk_customer, name, email, last_update AS valid_from,
    lead(last_update) OVER w AS valid_to, lead(last_update) OVER w IS NULL AS is_current
FROM changes WHERE starts WINDOW w AS (PARTITION BY sk_customer ORDER BY last_update)
"""

RENTALS_AS_OF_CUSTOMER_SQL = f"""
WITH periods AS ({CUSTOMER_PERIODS_SQL}), latest AS (
    SELECT * FROM rentals QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1
)
SELECT rental_id, rental_date, customer_id AS sk_customer, valid_from, name, email
FROM latest LEFT JOIN periods ON sk_customer = customer_id
    AND rental_date >= valid_from AND (valid_to IS NULL OR rental_date < valid_to)
"""
