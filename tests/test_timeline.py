"""Running values along time lines compared with plain loops, for one hot key and small ones."""

import datetime as dt
import random

from dimforge.operators.timeline import last_known, running_sum, with_next, with_previous

START = dt.datetime(2021, 1, 30)


def made_rows(seed=5):
    random.seed(seed)
    times = {(k, START + dt.timedelta(hours=random.randrange(4000)))
             for k in [1] * 300 + list(range(2, 40)) * 3 for _ in "ab"}
    return sorted((k, t, random.choice([None, -2, 1, 5])) for k, t in times)


def test_sums_and_neighbours(spark):
    rows = made_rows()
    frame = spark.createDataFrame(rows, "k int, t timestamp_ntz, v int")
    got = {}
    for name, step in (("sum", running_sum), ("next", with_next), ("previous", with_previous)):
        got[name] = {(r.k, r.t): r.out for r in step(frame, ["k"], "t", "v", "out").collect()}
        assert len(got[name]) == len(rows)
    for i, (k, t, v) in enumerate(rows):
        upto = [x for key, at, x in rows if key == k and at <= t and x is not None]
        assert got["sum"][k, t] == sum(upto)
        after = rows[i + 1] if i + 1 < len(rows) and rows[i + 1][0] == k else (k, t, None)
        before = rows[i - 1] if i and rows[i - 1][0] == k else (k, t, None)
        assert got["next"][k, t] == after[2] and got["previous"][k, t] == before[2]


def test_last_known_value(spark):
    rows = made_rows(6)
    # A second row at a known time, and rows without a key.
    rows += [(k, t, None) for k, t, _ in rows[:50]] + [(None, START, None), (None, START, 1)]
    frame = spark.createDataFrame(rows, "k int, t timestamp_ntz, v int")
    for r in last_known(frame, ["k"], "t", "v", "out").filter("k is not null").collect():
        known = [(t, v) for k, t, v in rows if k == r.k and t <= r.t and v is not None]
        assert r.out == (max(known)[1] if known else None)
