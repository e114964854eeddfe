"""Recommendations measured on later rentals, and on customers with clear tastes."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict

from dimforge import jobs

FACT = "sk_customer long, sk_film long, sk_date date"
DAY = dt.date(2021, 1, 1)


def by_customer(df):
    found = defaultdict(list)
    for r in sorted(df.collect()):
        found[r.sk_customer].append((r["rank"], r.sk_film))
    return {c: [f for _, f in films] for c, films in found.items() if [r for r, _ in films] == list(range(1, len(films) + 1))}


def test_later_rentals_are_found_as_often_as_by_popularity(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    fact = jobs.fact_rental(spark, folder).select("sk_customer", "sk_film", "sk_date").distinct().collect()
    as_of = max(r.sk_date for r in fact) - dt.timedelta(days=90)
    past, later = defaultdict(set), defaultdict(set)
    for r in fact:
        (past if r.sk_date <= as_of else later)[r.sk_customer].add(r.sk_film)
    renters = Counter(f for films in past.values() for f in films)
    popular = sorted(renters, key=lambda f: (-renters[f], f))
    got = by_customer(jobs.recommend_films(spark, folder))
    assert got.keys() == past.keys()
    found = plain = 0
    for customer, films in past.items():
        assert len(got[customer]) == min(10, len(popular) - len(films)) == len(set(got[customer]) - films)
        new = later[customer] & renters.keys() - films
        found += len(new & set(got[customer]))
        plain += len(new & set([f for f in popular if f not in films][:10]))
    assert found >= 0.9 * plain
