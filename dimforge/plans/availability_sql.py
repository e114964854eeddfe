"""SQL that states when films were out of stock and which copies are on the shelf."""

FILM_STOCKOUTS_SQL = """
WITH latest AS (
    SELECT * FROM rentals QUALIFY row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) = 1
), spells AS (
    SELECT inventory_id, rental_date AS taken_at, coalesce(return_date,
        min(rental_date) OVER (PARTITION BY inventory_id ORDER BY rental_date
            RANGE BETWEEN INTERVAL 1 MICROSECOND FOLLOWING AND UNBOUNDED FOLLOWING),
        (SELECT max(rental_date) FROM latest)) AS back_at
    FROM latest
), real AS (
    SELECT s.*, store_id, film_id FROM spells s JOIN inventory USING (inventory_id) WHERE back_at > taken_at
), times AS (
    SELECT store_id, film_id, taken_at AS t FROM real UNION SELECT store_id, film_id, back_at FROM real
), pieces AS (
    SELECT *, lead(t) OVER (PARTITION BY store_id, film_id ORDER BY t) AS until FROM times
), stock AS (
    SELECT store_id, film_id, count(DISTINCT inventory_id) AS copies FROM inventory GROUP BY ALL
), full_pieces AS (
    SELECT p.store_id, p.film_id, p.t, p.until, s.copies
    FROM pieces p JOIN stock s USING (store_id, film_id)
    JOIN real r ON r.store_id = p.store_id AND r.film_id = p.film_id AND r.taken_at <= p.t AND r.back_at >= p.until
    GROUP BY ALL HAVING count(DISTINCT r.inventory_id) = s.copies
), marked AS (
    SELECT *, lag(until) OVER (PARTITION BY store_id, film_id ORDER BY t) IS DISTINCT FROM t AS starts
    FROM full_pieces
)
SELECT store_id, film_id, max(copies) AS copies, count(*) FILTER (starts) AS stockouts,
    sum(epoch_us(until) - epoch_us(t)) / 3.6e9 AS hours_out
FROM marked GROUP BY store_id, film_id
"""

FILM_AVAILABILITY_SQL = """
WITH newest AS (
    SELECT inventory_id, return_date FROM rentals
    QUALIFY row_number() OVER (
        PARTITION BY inventory_id ORDER BY rental_date DESC, rental_id DESC, last_update DESC) = 1
)
SELECT store_id, film_id, count(*) AS copies,
    count(*) FILTER (n.inventory_id IS NULL OR return_date IS NOT NULL) AS available
FROM inventory i LEFT JOIN newest n USING (inventory_id) GROUP BY store_id, film_id
"""
