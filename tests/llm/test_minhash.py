import random
import re

from crease.llm.components import connected_components
from crease.llm.minhash import near_duplicates


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < n:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}


def smallest(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_match_label_spreading(spark):
    rng = random.Random(4)
    links = [(rng.randrange(400), rng.randrange(400)) for _ in range(260)]
    links += [(i, i + 1) for i in range(1000, 1060)] + [(2000, i) for i in range(1990, 2200)]
    edges = spark.createDataFrame(links + [(None, 3), (7, None)], "u long, v long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    linked = {n for a, b in links if a != b for n in (a, b)}
    assert got == {n: c for n, c in smallest({n for p in links for n in p}, links).items() if n in linked}
    assert connected_components(edges.limit(0)).count() == 0


def corpus():
    rng = random.Random(8)
    words = [f"W{i}é" for i in range(3000)]
    texts = [None, "", " \n", "one", "ONE", "one two three four", "one  two\nthree four"]
    for _ in range(25):
        base = rng.choices(words, k=rng.randint(40, 200))
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = "edit"
            texts.append(" ".join(copy))
    passage = rng.choices(words, k=60)
    texts += [" ".join(passage + rng.choices(words, k=60)) for _ in range(40)]
    texts += ["same words in every copy of it"] * 50
    return texts


def test_groups_match_comparing_all_pairs(spark):
    texts = corpus()
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, node int")
    out = near_duplicates(docs.repartition(5), shingle=4).collect()
    sets = [shingles(t, 4) for t in texts]
    links = [
        (i, j) for i in range(len(sets)) for j in range(i)
        if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])
    ]
    label = smallest(range(len(sets)), links)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in out} == {i: (len(s), label[i]) for i, s in enumerate(sets)}
    assert sum(r.keep for r in out) == len(set(label.values()))


def test_single_links_in_a_large_passage_group(spark):
    rng = random.Random(5)
    passage = [f"p{i}" for i in range(104)]
    own = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    texts = [" ".join(passage + own(40)) for _ in range(3000)]
    linked = [1500, 1700, 1900, 2100, 2300, 2500, 2900]
    texts[linked[0]] = " ".join(passage)
    for i in linked[1:]:
        texts[i] = " ".join(passage + own(20))
    out = near_duplicates(spark.createDataFrame(enumerate(texts), "doc_id long, text string").repartition(4)).collect()
    assert {r.doc_id: r.component_id for r in out} == {i: linked[0] if i in linked else i for i in range(len(texts))}


def test_repeated_and_missing_keys(spark):
    text = "a b c d e f g h"
    rows = [(None, text), (4, text), (4, text), (4, "x y z"), (None, None), (None, "only one of these here")]
    out = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.keep) for r in out) == [
        ("4", "4", False), ("4", "4", True), ("4", "4", True),
        ("None", "4", False), ("None", "None", True), ("None", "None", True),
    ]
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
