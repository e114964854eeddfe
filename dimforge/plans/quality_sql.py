"""The data-quality views of ``quality`` written as plain SQL, for tests."""

from __future__ import annotations

from dimforge.plans.quality import SOURCE_KEYS, SOURCE_REFERENCES
from dimforge.plans.star_sql import star_query


def _profile_parts() -> list[str]:
    out = []
    for t, k in SOURCE_KEYS.items():
        out.append(f"SELECT '{t}' AS table_name, '{k}' AS column_name, 'null' AS issue, "
                   f"count(*) AS rows FROM {t} WHERE {k} IS NULL")
        out.append(f"SELECT '{t}', '{k}', 'repeated', count(*) FROM {t} "
                   f"WHERE {k} IN (SELECT {k} FROM {t} GROUP BY {k} HAVING count(*) > 1)")
    for t, c, ref in SOURCE_REFERENCES:
        rk = SOURCE_KEYS[ref]
        out.append(f"SELECT '{t}', '{c}', 'null', count(*) FROM {t} WHERE {c} IS NULL")
        out.append(f"SELECT '{t}', '{c}', 'orphan', count(*) FROM {t} x WHERE {c} IS NOT NULL "
                   f"AND NOT EXISTS (SELECT 1 FROM {ref} y WHERE y.{rk} = x.{c})")
    return out


PROFILE_SOURCE_KEYS_SQL = ("SELECT * FROM (" + "\nUNION ALL\n".join(_profile_parts())
                           + ") WHERE rows > 0")

DIMENSION_REJECTS_SQL = """
SELECT 'store' AS dimension, s.store_id AS source_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM staff m WHERE m.staff_id = s.manager_staff_id)
              THEN 'unknown_manager'
            WHEN NOT EXISTS (SELECT 1 FROM addresses a WHERE a.address_id = s.address_id)
              THEN 'unknown_address'
            WHEN NOT EXISTS (SELECT 1 FROM addresses a JOIN cities c ON c.city_id = a.city_id
                             WHERE a.address_id = s.address_id)
              THEN 'unknown_city'
            ELSE 'unknown_country' END AS reason
FROM stores s
WHERE s.store_id NOT IN (
  SELECT s2.store_id FROM stores s2
  JOIN staff m ON m.staff_id = s2.manager_staff_id
  JOIN addresses a ON a.address_id = s2.address_id
  JOIN cities c ON c.city_id = a.city_id
  JOIN countries k ON k.country_id = c.country_id)
UNION ALL
SELECT 'film', f.film_id, 'unknown_language'
FROM films f
WHERE NOT EXISTS (SELECT 1 FROM languages l WHERE l.language_id = f.language_id)"""

FACT_RENTAL_REJECTS_SQL = star_query("""
SELECT reason, CAST(count(*) AS BIGINT) AS rentals FROM (
  SELECT CASE
    WHEN NOT EXISTS (SELECT 1 FROM inventory i WHERE i.inventory_id = r.inventory_id)
      THEN 'unknown_inventory'
    WHEN NOT EXISTS (SELECT 1 FROM inventory i JOIN dim_film f ON f.sk_film = i.film_id
                     WHERE i.inventory_id = r.inventory_id)
      THEN 'film_not_in_dimension'
    WHEN NOT EXISTS (SELECT 1 FROM dim_staff s WHERE s.sk_staff = r.staff_id)
      THEN 'unknown_staff'
    WHEN NOT EXISTS (SELECT 1 FROM dim_staff s JOIN dim_store o ON o.name = s.name
                     WHERE s.sk_staff = r.staff_id)
      THEN 'no_store_for_name'
    WHEN r.customer_id IS NULL THEN 'null_customer'
    ELSE 'kept' END AS reason
  FROM rentals r)
GROUP BY reason""")
