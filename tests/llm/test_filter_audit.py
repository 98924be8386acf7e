"""Filter audits against running the filters in every order."""

from __future__ import annotations

import re
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from crease.llm.filter_audit import audit_orders, audited_documents, failure_counts, lattice_edges, text_failures
from tests.conftest import sf_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failed(text: str, repeated: bool) -> set[str]:
    words = WORD.findall(text)
    found = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": re.search("[#$%&*|]", text) is not None,
        "E": repeated,
    }
    return {name for name, fails in found.items() if fails}


def by_running(docs: list[tuple], labels: dict) -> set[tuple]:
    """Apply the filters one by one, in each order, to each part."""
    rows, first = {}, {}
    for doc_id, text, lang in sorted(docs, key=lambda d: (d[0] is None, d[0])):
        repeated = first.setdefault(text or "", doc_id) != doc_id
        rows.setdefault(lang or "", []).append((failed(text or "", repeated), labels.get(doc_id, (None, None))))
    out = set()
    for part, members in rows.items():
        removed_by = dict.fromkeys("ABCDE", 0)
        steps = []
        for order in permutations("ABCDE"):
            left = members
            for step, name in enumerate(order, 1):
                gone = [m for m in left if name in m[0]]
                left = [m for m in left if name not in m[0]]
                fails = sum(name in m[0] for m in members)
                removed_by[name] += len(gone)
                steps.append((
                    part, "".join(order), step, len(left), len(gone), fails - len(gone),
                    sum(m[0] == {name} for m in members), sum(m[1][0] == 1 for m in gone), sum(m[1][1] == 1 for m in gone),
                ))
        out |= {(*s, removed_by[s[1][s[2] - 1]]) for s in steps}
    return out


def test_lattice_edges_cover_every_order():
    edges = lattice_edges(5)
    assert len(edges) == 80
    assert sum(orders for state, _, orders in edges if state == 0) == 120


def test_every_order_matches_running_it(spark):
    varied = " ".join(f"w{i}" for i in range(210))
    docs = [
        (1, varied, "en"), (2, varied, "en"), (3, varied, "de"), (4, "short text", "en"), (5, None, "en"),
        (6, "", "en"), (7, "SHOUT $ " * 150, "en"), (8, varied + " 5%", None), (9, "a b " * 200, "de"),
        (10, "a b " * 200, "de"), (11, varied + " &", ""), (12, varied.upper(), "fr"), (None, varied, "fr"),
    ]
    labels = [(1, 1, 0), (3, 1, 1), (4, None, 1), (7, 0, 1), (9, 1, None), (10, 1, 1), (99, 1, 1)]
    frame = spark.createDataFrame([(*d, 0, "x") for d in docs], "doc_id long, text string, lang string, failed int, part string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    counts = failure_counts(frame, marks, text_failures(F.coalesce("text", F.lit(""))))
    rows = [tuple(r) for r in audit_orders(counts, "ABCDE").collect()]
    assert len(rows) == len(set(rows)) == 600 * 4
    assert set(rows) == by_running(docs, {i: (q, t) for i, q, t in labels})


def test_whole_corpus(spark):
    odd_dir = sf_dir("odd")
    docs = [tuple(r) for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text", "lang").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{odd_dir}/labels.parquet").collect()}
    assert {tuple(r) for r in audited_documents(spark, odd_dir).collect()} == by_running(docs, labels)


def test_no_documents_give_no_rows(spark):
    frame = spark.createDataFrame([], "doc_id long, text string, lang string")
    marks = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_orders(failure_counts(frame, marks, text_failures(F.col("text"))), "ABCDE").count() == 0


def test_too_many_filters(spark):
    with pytest.raises(ValueError, match="at most 7"):
        audit_orders(spark.range(1), "ABCDEFGH")
