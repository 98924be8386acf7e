"""Copied test passages against a search by brute force."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from crease.llm import decontamination
from crease.llm.decontamination import contaminated_documents, copied_passages, covered
from tests.conftest import sf_dir


def words(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)


def by_brute_force(docs, tests):
    windows = {}
    for item, text in tests:
        w = words(text)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            windows.setdefault(tuple(w[i : i + n]), set()).add("" if item is None else str(item))
    out = []
    for doc_id, text in docs:
        w, hit, items = words(text), set(), set()
        for n in {len(window) for window in windows}:
            for i in range(len(w) - n + 1):
                found = windows.get(tuple(w[i : i + n]))
                if found:
                    hit |= set(range(i, i + n))
                    items |= found
        out.append((doc_id, len(w), len(hit), sorted(items)))
    return sorted(out, key=repr)


def found(docs, tests):
    rows = copied_passages(docs, tests).select("doc_id", "n_words", covered("runs").alias("n_hit"), "items").collect()
    return sorted([(r.doc_id, r.n_words, r.n_hit, sorted(r["items"])) for r in rows], key=repr)


def sample():
    """Texts of few different words, so that many windows nearly match."""
    rng = random.Random(3)
    text = lambda n: " ".join(rng.choice(["the", "of", "é", "b2", "cat", "Zoo", "x"]) for _ in range(n))
    tests = [(i, text(rng.choice([3, 9, 10, 11, 40]))) for i in range(40)]
    tests += [(40, ""), (41, None), (None, "odd  ONE out"), (42, "lonely"), (42, "second row of item 42"), (1, tests[2][1])]
    docs = [(i, text(rng.randrange(300))) for i in range(60)]
    docs += [(100 + i, f"{text(5)}--{tests[i][1].upper()}!\n{text(4)}") for i in range(40)]
    docs += [(200, None), (201, ""), (202, "?!"), (203, "the odd_one out, Lonely"), (None, tests[4][1]), (204, tests[4][1][:-1])]
    docs += [(205, tests[5][1])] * 2 + [(206, "lonel"), (207, "y"), (208, "lonely " * 3000)]
    return docs, tests


@pytest.mark.parametrize("block", [400_000, 60])
def test_same_passages_as_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(decontamination, "BLOCK_WORDS", block)
    monkeypatch.setattr(decontamination, "PIECE", 7)
    docs, tests = sample()
    frames = [
        spark.createDataFrame([(*row, 1) for row in rows], f"{key} long, text string, items int")
        for key, rows in (("doc_id", docs), ("item_id", tests))
    ]
    assert found(*frames) == by_brute_force(docs, tests)


def test_no_tests_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    tests = spark.createDataFrame([], "item_id long, text string")
    assert found(docs, tests) == [(1, 3, 0, [])]
    assert found(docs.limit(0), tests) == []


def test_whole_corpus(spark):
    docs, tests = (
        [tuple(r) for r in spark.read.parquet(f"{sf_dir('odd')}/{name}.parquet").select(key, "text").collect()]
        for name, key in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    expected = [
        (doc_id, n_words, n_hit, len(items), sha256(",".join(items).encode()).hexdigest(), n_hit > 0)
        for doc_id, n_words, n_hit, items in by_brute_force(docs, tests)
    ]
    rows = sorted([tuple(r) for r in contaminated_documents(spark, sf_dir("odd")).collect()], key=repr)
    assert rows == expected
    assert any(r[-1] for r in rows)
