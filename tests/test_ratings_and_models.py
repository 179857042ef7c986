"""Rating statistics against brute force, and the model laws, on small invented inputs."""

import datetime as dt
import math
import random
import statistics

from pyspark.sql import functions as F

from reelcraft.operators import ordering


def invented_log(n=3000, seed=3):
    """A made-up rating log with a hot movie, repeats, re-ratings, ties and nulls."""
    rnd = random.Random(seed)
    base = dt.datetime(2010, 1, 1)
    rows = []
    for _ in range(n):
        movie = 424242 if rnd.random() < 0.3 else rnd.randint(1, 40)
        t = base + dt.timedelta(days=rnd.randint(0, 900))
        r = rnd.choice([None] + [x / 2 for x in range(1, 11)] * 5)
        rows.append((rnd.randint(1, 60), movie, r, t))
    rows += rows[:50]
    rows.append((1, 1, 4.0, base))
    rows.append((1, 1, 2.5, base))
    return rows


def brute_current(rows):
    seen = {}
    for u, m, r, t in set(rows):
        if r is None:
            continue
        seen.setdefault((u, m), set()).add((t, r))
    return {k: (max(v)[1], max(v)[0], len(v)) for k, v in seen.items()}


def test_number_within_matches_a_sort(spark):
    rnd = random.Random(9)
    rows = [(rnd.choice("abc"), rnd.randint(1, 30), rnd.random(), f"id{i}") for i in range(700)]
    df = spark.createDataFrame(rows, "g string, y int, s double, id string")
    got = {(r["g"], r["position"]): r["id"] for r in
           ordering.number_within(df, "g", [F.col("y"), F.col("s").desc(), F.col("id")]).collect()}
    want = {}
    for g in "abc":
        grp = sorted((r for r in rows if r[0] == g), key=lambda r: (r[1], -r[2], r[3]))
        want.update({(g, i + 1): r[3] for i, r in enumerate(grp)})
    assert got == want
