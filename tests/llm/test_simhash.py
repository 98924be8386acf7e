import hashlib
import random

import pytest

from crease.llm import simhash
from tests.conftest import sf_dir


def table(spark, texts, ids=None):
    rows = [(i, t, 1) for i, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, fingerprint int")


def test_fingerprints_depend_on_words_alone(spark):
    texts = [None, "", " \n", "a b c", "c\tb  a\n", "a b c", "a b c d e f g", "x " * 100_000, "é ß 𝒳"]
    out = [r.fingerprint for r in simhash.with_fingerprint(table(spark, texts)).collect()]
    assert out[0] == out[1] == out[2] == 0
    assert out[3] == out[4] == out[5] != out[6]
    assert simhash.with_fingerprint(table(spark, [])).count() == 0


def test_alike_texts_have_near_fingerprints(spark):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(5000)]
    base = rng.choices(words, k=400)
    near = [*base[:380], *rng.choices(words, k=20)]
    other = rng.choices(words, k=400)
    a, b, c = (r.fingerprint for r in simhash.with_fingerprint(table(spark, [" ".join(x) for x in (base, near, other)])).collect())
    assert bin((a ^ b) & (2**64 - 1)).count("1") < 16 < bin((a ^ c) & (2**64 - 1)).count("1")


@pytest.mark.parametrize("radius", [0, 3])
def test_search_finds_every_pair_within_the_radius(spark, radius):
    rng = random.Random(2)
    prints = [rng.getrandbits(64) for _ in range(40)]
    prints += [p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))) for p in prints * 4]
    prints = [p - (p >> 63 << 64) for p in prints]
    df = spark.createDataFrame([(p,) for p in prints] + [(None,)], "fingerprint long")
    found = simhash.near_fingerprints(df, df, radius).collect()
    distance = lambda a, b: bin((a ^ b) & (2**64 - 1)).count("1")
    expected = {(a, b): distance(a, b) for a in prints for b in prints if distance(a, b) <= radius}
    assert {(r.query, r.fingerprint): r.distance for r in found} == expected and len(found) == len(expected)


@pytest.mark.parametrize("n", [1, 2, 301])
def test_replaced_halves(spark, n):
    rng = random.Random(n)
    texts = ["".join(rng.choices("ab é𝒳\n", k=rng.randint(0, 60))) for _ in range(n)]
    ids = rng.sample(range(10_000), n)
    out = simhash.half_replaced(table(spark, texts, ids).repartition(3)).collect()
    ordered = sorted(zip(ids, texts))
    own = {r.doc_id: r.fingerprint for r in simhash.with_fingerprint(table(spark, texts, ids)).collect()}
    expected = {}
    for k, (i, t) in enumerate(ordered):
        following, after = ordered[(k + 1) % n]
        half = len(t) // 2
        edited = t[: len(t) - half] + after[:half]
        expected[i] = (len(t), hashlib.sha256(edited.encode()).hexdigest(), own[i], own[following])
    assert {r.doc_id: (r.n_chars, r.edited_sha256, r.fingerprint, r.next_fingerprint) for r in out} == expected
    assert len(out) == n


def test_repeated_and_missing_ids(spark):
    out = simhash.half_replaced(table(spark, ["aa bb", None, "cc dd", "cc dd"], [None, 4, 4, None])).collect()
    assert len(out) == 4
    assert simhash.half_replaced(table(spark, [])).count() == 0


def test_every_fiftieth_document_is_searched_for(spark):
    rows = simhash.fingerprinted_documents(spark, sf_dir("odd")).collect()
    prints = {r.fingerprint for r in rows}
    for r in rows:
        near = sum(bin(int(r.fingerprint, 16) ^ int(p, 16)).count("1") <= 3 for p in prints)
        assert r.n_near == (near if r.doc_id % 50 == 0 else None)
    assert len(rows) == 1000
