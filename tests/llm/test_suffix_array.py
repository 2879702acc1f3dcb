"""The order of suffixes and repeated strings, against sorting and counting in plain Python."""

import random
from collections import Counter

import pytest

from shelfwise.llm import suffix_array


@pytest.mark.parametrize("size", [1, 4, 5, 6, 60])
def test_suffixes_are_in_order(spark, monkeypatch, size):
    monkeypatch.setattr(suffix_array, "BLOCK_BITS", 3)  # neighbours often lie in two blocks
    rng = random.Random(size)
    text = [rng.randrange(1, 3) for _ in range(size)]
    rows = spark.createDataFrame(list(enumerate(text)), "at long, symbol long").checkpoint()
    found = sorted(suffix_array.suffix_order(rows).collect(), key=lambda r: r["place"])
    assert [r["place"] for r in found] == list(range(1, size + 1))
    assert [r["at"] for r in found] == sorted(range(size), key=lambda at: text[at:])


def test_repeated_strings_are_those_that_occur_twice(spark):
    rng = random.Random(1)
    parts = ["".join(rng.choice("abé") for _ in range(12)) for _ in range(4)]
    made = ["".join(rng.choice(parts) for _ in range(rng.randrange(4))) for _ in range(12)]
    made += [None, "", made[0], "\x00" * 14]
    docs = spark.createDataFrame([(n, t, "x") for n, t in enumerate(made)],
                                 "doc_id long, text string, row string")
    data = [(t or "").encode() for t in made]
    seen = Counter(t[i:i + 10] for t in data for i in range(len(t) - 9))
    expected = {(n, i) for n, t in enumerate(data) for i in range(len(t) - 9) if seen[t[i:i + 10]] > 1}
    found = [tuple(r) for r in suffix_array.repeated_strings(docs, 10).collect()]
    assert expected and set(found) == expected and len(found) == len(expected)
    assert suffix_array.repeated_strings(docs.where("false"), 10).collect() == []
