import random
from collections import Counter
from itertools import combinations

import pytest

from dimforge.plans.baskets import films_rented_together


@pytest.mark.parametrize("min_customers", [1, 3, 70])
def test_pairs_equal_brute_force(spark, min_customers):
    # Made-up rentals: customer 0 and 1 rent everything, some films are rare, and rows repeat.
    random.seed(min_customers)
    films = {0: set(range(30)), 1: set(range(30))}
    films.update({c: {int(30 * random.random() ** 2) for _ in range(random.randint(1, 12))} for c in range(2, 600)})
    rows = [(c, f) for c, own in films.items() for f in own]
    fact = spark.createDataFrame(rows + rows[::3], "sk_customer bigint, sk_film bigint")
    renters = Counter(f for own in films.values() for f in own)
    shared = Counter(pair for own in films.values() for pair in combinations(sorted(own), 2))
    expected = {pair: (n, n / 600, (n / 600) / (renters[pair[0]] / 600 * renters[pair[1]] / 600))
                for pair, n in shared.items() if n >= min_customers}
    found = {(r.sk_film_a, r.sk_film_b): (r.customers, r.support, r.lift)
             for r in films_rented_together(fact, min_customers).collect()}
    assert found.keys() == expected.keys() and found
    assert all(found[pair] == pytest.approx(expected[pair]) for pair in found)


def test_no_rentals(spark):
    assert films_rented_together(spark.createDataFrame([], "sk_customer bigint, sk_film bigint")).count() == 0
