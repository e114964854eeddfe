"""Groups of accounts compared with a plain union-find."""

import random

from dimforge.operators.components import connected_components
from dimforge.plans.accounts import linked_accounts
from dimforge.staging import Staging

SCHEMA = "customer_id long, address_id long, email string"


def expected_groups(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for account, address, email in rows:
        for mark in (("address", address), ("email", (email or "").strip(" ").lower())):
            if mark[1]:
                parent[find(("account", account))] = find(mark)
        find(("account", account))
    groups = {}
    for account in {r[0] for r in rows}:
        groups.setdefault(find(("account", account)), []).append(account)
    return {(a, min(g), len(g)) for g in groups.values() for a in g}


def test_groups_of_random_accounts(spark):
    random.seed(2)
    # Made-up accounts: one address of thousands, many small households, and odd emails.
    rows = [(i, 1, f"h{i}@x.example") for i in range(3000)]
    rows += [(i, random.randrange(10, 1500), random.choice([None, "", "  ", f"e{random.randrange(900)}@x.example"]))
             for i in range(5000, 6500)]
    rows += [(7000, 5000, " Shared@X.example"), (7001, 5001, "shared@x.EXAMPLE "), (7001, 5002, None), (7001, 5002, None)]
    got = {tuple(r) for r in linked_accounts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == expected_groups(rows)


def test_a_long_chain_is_one_component(spark):
    order = list(range(400))
    random.seed(3)
    random.shuffle(order)
    edges = spark.createDataFrame(list(zip(order, order[1:])) + [(7, 7), (1000, 1001)], "a long, b long")
    got = connected_components(edges, Staging(spark, "test-chain")).collect()
    assert {r.node: r.root for r in got} == {**{i: 0 for i in range(1, 400)}, 1001: 1000}


def test_no_accounts(spark):
    assert linked_accounts(spark.createDataFrame([], SCHEMA)).collect() == []
