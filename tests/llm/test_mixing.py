"""Mixes of small made-up sources, compared with targets worked out one step at a time."""

import pytest

from dimforge.llm.mixing import emitted, planned


def expected_targets(sizes):
    """Shares by weight; what a source can't hold goes to the others until all fit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: i % 3 + 1 for i, s in enumerate(order)}
    full = {}
    while True:
        free = [s for s in order if s not in full]
        rest = sum(sizes.values()) - sum(full.values())
        share = {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        above = [s for s in free if share[s] > 3 * sizes[s]]
        if not above:
            return {**share, **full}
        full |= {s: 3 * sizes[s] for s in above}


def made_rows():
    # Source "a" has two thirds of all rows; "c" is too small for its weight; "e" has no words.
    rows = [(i, "a", 10 + i % 90) for i in range(2000)]
    rows += [(5000 + i, "b", 40) for i in range(500)] + [(6000, "c", 7), (6001, "c", 7)]
    rows += [(7000 + i, None, 1 + i % 3) for i in range(400)] + [(8000, "e", 0), (None, "b", 40)]
    return rows + [(9000, "d", 100_000)] + [(9001, "d", 500)] * 50


SCHEMA = "doc_id long, source string, size long"


def plan(spark, rows):
    return planned(spark.createDataFrame(rows, SCHEMA))


def test_targets_and_words_taken(spark):
    rows = made_rows()
    got = plan(spark, rows).collect()
    assert sorted(map(repr, (tuple(r)[:3] for r in got))) == sorted(map(repr, rows))
    sizes, largest, taken = {}, {}, {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        largest[r.source] = max(largest.get(r.source, 0), r["size"])
        taken[r.source] = taken.get(r.source, 0) + r["size"] * r.copies
        assert 0 <= r.copies <= 3
    goals = expected_targets(sizes)
    assert sum(goals.values()) == pytest.approx(sum(sizes.values()))
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(goals[r.source])
    for source, goal in goals.items():
        assert abs(taken[source] - goal) <= largest[source]


def test_the_mix_repeats_rows_as_planned_and_reruns_agree(spark):
    rows = made_rows()
    first = {(r.doc_id, r.source): r.copies for r in plan(spark, rows[:2900]).collect()}
    again = plan(spark, rows[:2900][::-1])
    assert first == {(r.doc_id, r.source): r.copies for r in again.collect()}
    mix = emitted(again).groupBy("doc_id", "source").count().collect()
    assert {(r.doc_id, r.source): r["count"] for r in mix} == {k: n for k, n in first.items() if n}


def test_no_rows_and_no_words(spark):
    assert plan(spark, []).collect() == []
    assert [r.target for r in plan(spark, [(1, "a", 0), (2, None, 0)]).collect()] == [0, 0]
