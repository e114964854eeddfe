"""Films rented together as plain SQL over the rental fact, for tests."""

FILMS_RENTED_TOGETHER_SQL = """
SELECT a.sk_film AS sk_film_a, b.sk_film AS sk_film_b, count(*) AS customers,
       count(*) / any_value(n.customers) AS support,
       count(*) * any_value(n.customers) / (any_value(fa.renters) * any_value(fb.renters)) AS lift
FROM (SELECT DISTINCT sk_customer, sk_film FROM fact_rental) a
JOIN (SELECT DISTINCT sk_customer, sk_film FROM fact_rental) b
  ON a.sk_customer = b.sk_customer AND a.sk_film < b.sk_film
JOIN (SELECT sk_film, count(DISTINCT sk_customer)::DOUBLE AS renters FROM fact_rental GROUP BY 1) fa
  ON fa.sk_film = a.sk_film
JOIN (SELECT sk_film, count(DISTINCT sk_customer)::DOUBLE AS renters FROM fact_rental GROUP BY 1) fb
  ON fb.sk_film = b.sk_film
CROSS JOIN (SELECT count(DISTINCT sk_customer)::DOUBLE AS customers FROM fact_rental) n
GROUP BY 1, 2
HAVING count(*) >= 20"""
