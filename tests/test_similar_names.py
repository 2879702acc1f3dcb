"""Near names against all pairs.  All names here are made up for the tests."""

import random

from shelfwise.operators import similar_names


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def changed(rng, name, times):
    for _ in range(times):
        at = rng.randrange(len(name) + 1)
        name = name[:at] + rng.choice(["", "é", "b", "ab"])[:1] + name[at + rng.randrange(2):]
    return name


def test_every_near_name_is_found(spark):
    rng = random.Random(8)
    known = ["".join(rng.choice("abcé ") for _ in range(rng.randrange(1, 30))) for _ in range(150)]
    known += ["long name " * 40, "", "a", "ab"]
    names = [changed(rng, rng.choice(known), rng.randrange(5)) for _ in range(400)]
    names += ["", "b", ("long name " * 40)[3:-1], "nothing like it at all"]
    found = similar_names.closest(
        spark.createDataFrame([(n,) for n in [*names, None, names[0]]], "name string"),
        spark.createDataFrame([(n,) for n in [*known, None, known[0]]], "name string")).collect()
    want = []
    for name in set(names):
        best = min((distance(name, k), k.encode(), k) for k in known)
        want.append((name, best[2], best[0]) if best[0] <= 2 else (name, None, None))
    assert sorted(map(tuple, found), key=str) == sorted(want, key=str)


def test_names_do_not_meet_all_others(spark):
    names = spark.createDataFrame([("kettle",)], "name string")
    plan = similar_names.closest(names, names)._jdf.queryExecution().optimizedPlan().toString()
    assert "Cross" not in plan and "(mark#" in plan
