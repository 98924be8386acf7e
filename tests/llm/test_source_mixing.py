import random
from collections import defaultdict

import pytest

from crease.llm import source_mixing as mixing


def shares(sizes, weights, ceiling=3):
    """Hand out the total by weight again and again until no source is above its ceiling."""
    total, fixed = float(sum(sizes.values())), {}
    while True:
        left = total - sum(fixed.values())
        open_ = {s: weights[s] for s in sizes if s not in fixed}
        target = {s: left * w / sum(open_.values()) for s, w in open_.items()}
        over = {s: ceiling * sizes[s] for s in open_ if target[s] > ceiling * sizes[s]}
        if not over:
            return {**fixed, **target}
        fixed |= over


@pytest.mark.parametrize("seed", range(4))
def test_targets_match_repeated_sharing(spark, seed):
    rng = random.Random(seed)
    names = [None, *"abcdefgh"][: 2 + 2 * seed]
    sizes = {n: rng.choice([0, 1, 10, 500, 100_000]) for n in names}
    sizes["z"] = 777
    weights = {n: rng.randint(1, 3) for n in sizes}
    rows = [(n, sizes[n], weights[n]) for n in sizes]
    got = mixing.source_targets(spark.createDataFrame(rows, "source string, source_size long, weight int"))
    expected = shares(sizes, weights)
    for r in got.collect():
        assert r.target == pytest.approx(expected[r.source])


def documents(spark):
    rng = random.Random(3)
    rows = [(i, "hot" if i % 3 else f"s{i % 7}", "word " * rng.randint(0, 40), "x") for i in range(3000)]
    rows += [(None, None, None, None), (5, None, "a b c", None), (5, None, "a b c", None)]
    return spark.createDataFrame(rows, "doc_id long, source string, text string, target string")


def test_sources_meet_their_targets(spark):
    docs = mixing.measured(documents(spark))
    targets = mixing.source_targets(mixing.source_sizes(docs))
    out = mixing.sample_mix(docs, targets).collect()
    assert len(out) == 3003
    taken, target, largest = defaultdict(int), {}, defaultdict(int)
    for r in out:
        assert r.taken <= 3 * r["size"] and (r["size"] == 0 or r.taken % r["size"] == 0)
        taken[r.source] += r.taken
        target[r.source] = r.target
        largest[r.source] = max(largest[r.source], r["size"])
    for s in taken:
        assert abs(taken[s] - target[s]) <= largest[s]
    again = mixing.sample_mix(docs.repartition(7), targets).collect()
    assert sorted(map(str, again)) == sorted(map(str, out))


def test_better_documents_are_taken_more_often(spark):
    rows = [(i, "big", 10, 1.0 if i % 2 else 0.1) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, quality double")
    targets = spark.createDataFrame([("big", 40_000, 10_000.0)], "source string, source_size long, target double")
    out = mixing.sample_mix(docs, targets).collect()
    good = sum(r.taken for r in out if r.quality == 1.0)
    assert abs(sum(r.taken for r in out) - 10_000) <= 10
    assert good > 8_000


def test_empty_table(spark):
    docs = mixing.measured(documents(spark).limit(0))
    assert mixing.sample_mix(docs, mixing.source_targets(mixing.source_sizes(docs))).count() == 0
