"""SQL that states which accounts belong together."""

LINKED_ACCOUNTS_SQL = """
WITH RECURSIVE marks AS (
    SELECT DISTINCT customer_id, 'a' || address_id AS mark FROM patrons
    UNION
    SELECT DISTINCT customer_id, 'e' || trim(lower(email)) FROM patrons WHERE trim(email) <> ''
), links AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY mark) AS b FROM marks
), both_ways AS (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), reached(customer_id, other) AS (
    SELECT DISTINCT a, a FROM both_ways
    UNION
    SELECT customer_id, b FROM reached JOIN both_ways ON other = a
), groups AS (
    SELECT customer_id, min(other) AS group_id FROM reached GROUP BY customer_id
)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS accounts FROM groups
"""
