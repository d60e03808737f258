"""Similar texts in falling steps against a comparison of every pair, on names made up for the test."""

from __future__ import annotations

import re

from sourcemill.operators import nearest_sets, search


def trigrams(text):
    padded = [f"  {word} " for word in re.findall(r"[^\W_]+", text.lower())]
    return {p[i : i + 3] for p in padded for i in range(len(p) - 2)}


def test_falling_steps_find_the_same_as_every_pair(spark):
    words = ["north", "steel", "works", "metal", "moulding", "northern"]
    texts = [" ".join(dict.fromkeys((a, b, c))) for a in words for b in words for c in words[:3]]
    firms, names = list(enumerate(texts)), texts[::5] + ["steel", "nothing alike", "--", "STEEL north é"]
    want = set()
    for name in set(names):
        a, found = trigrams(name), []
        for i, text in firms:
            b = trigrams(text)
            if a and len(a & b) / len(a | b) >= 0.3:
                found.append((-len(a & b) / len(a | b), i))
        want |= {(name, i, -sim) for sim, i in sorted(found)[:5]}
    left = spark.createDataFrame([(n, n) for n in set(names)], "key string, text string")
    right = spark.createDataFrame(firms, "id long, text string")
    for steps in ((0.3,), (0.45, 0.3), (0.9, 0.6, 0.3)):
        assert {tuple(r) for r in search.nearest_texts(left, right, 5, steps).collect()} == want


def test_blocks_find_the_same_as_one_block(spark):
    """Every block of one table meets every block of the other once, and frequent and rare elements count alike."""
    sets = [sorted({i % 3, i % 7, i % 11 + 20, i % 50 + 100, i * 17 % 400 + 1000}) for i in range(300)]
    want = set()
    for name in range(0, 300, 9):
        near = [(-len({*sets[name]} & {*s}) / len({*sets[name]} | {*s}), i) for i, s in enumerate(sets)]
        want |= {(name, i, -sim) for sim, i in sorted(near)[:4] if -sim >= 0.2}
    wanted = spark.createDataFrame([(i, -i, sets[i]) for i in range(0, 300, 9)], "h1 long, h2 long, grams array<long>")
    given = spark.createDataFrame(list(enumerate(sets)), "id long, grams array<long>")
    for block in (16, 1000):
        best = nearest_sets.nearest_sets(wanted, given, 4, (0.5, 0.2), block)
        assert {(r.h1, r.id, r.sim) for r in best.collect()} == want


def test_equal_names_are_compared_once(spark, monkeypatch):
    """A company listed in many categories costs one comparison, and each of its listings gets the matches."""
    compared = []

    def counted(wanted, *rest):
        compared.append(wanted.count())
        return nearest_sets.nearest_sets(wanted, *rest)

    monkeypatch.setattr(search, "nearest_sets", counted)
    left = spark.createDataFrame([(f"listing {i}", "North Steel" if i % 2 else "north steel.") for i in range(40)], "key string, text string")
    right = spark.createDataFrame([(i, "north steel") for i in range(9, 0, -1)] + [(0, "other")], "id long, text string")
    found = {tuple(row) for row in search.nearest_texts(left, right, 3).collect()}
    assert found == {(f"listing {i}", firm, 1.0) for i in range(40) for firm in (1, 2, 3)} and compared == [1]
