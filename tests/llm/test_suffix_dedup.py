import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from crease.llm import suffix_dedup
from crease.llm.suffix_dedup import SuffixSorter, documents_without_repeats, remove_repeats
from crease.llm.text_arrays import Texts


def expected(texts, length):
    """Covered bytes by comparing all strings."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), spans, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def corpus(seed, n=60, letters="abé \n"):
    """Texts that share passages of all lengths, with periodic, empty and short ones."""
    rng = random.Random(seed)

    def noise(size):
        return "".join(rng.choices(letters, k=size))

    passages = [noise(rng.randint(10, 120)) for _ in range(6)]
    texts = ["".join(rng.choice([rng.choice(passages), noise(rng.randint(0, 60))]) for _ in range(8)) for _ in range(n)]
    return [*texts, texts[0], texts[0], None, "", "a", "x" * 100, "xy" * 60, passages[0]]


@pytest.mark.parametrize("runs_per_sort", [4096, 2])
@pytest.mark.parametrize("seed", [1, 2])
def test_repeats_match_a_comparison_of_all_strings(spark, monkeypatch, seed, runs_per_sort):
    monkeypatch.setattr(suffix_dedup, "RUNS_PER_SORT", runs_per_sort)
    texts = corpus(seed)
    docs = spark.createDataFrame(
        [(i, t, "a", "b", "c") for i, t in enumerate(texts)], "doc_id long, text string, kept string, spans string, id string"
    )
    rows = {r.doc_id: (r.n_bytes, len(r.spans), bytes(r.kept)) for r in remove_repeats(docs, length=40).collect()}
    assert rows == dict(enumerate(expected(texts, 40)))


def test_suffixes_are_sorted_by_their_start():
    data = "".join(random.Random(3).choices("ab", k=600))
    suffixes = np.random.default_rng(3).permutation(580)
    sizes = [1, 2, 77, 500]
    first = np.repeat(np.cumsum(sizes) - sizes, sizes)
    found = SuffixSorter(Texts(pa.array([data])), 20).sort(suffixes, first, np.repeat(sizes, sizes))
    for group in np.unique(first):
        ours = [data[s : s + 20] for s in found[first == group]]
        assert ours == sorted(data[s : s + 20] for s in suffixes[first == group])


def test_a_passage_in_many_contexts_takes_few_comparisons(monkeypatch):
    compared, common = [], SuffixSorter.common
    monkeypatch.setattr(SuffixSorter, "common", lambda self, a, b: compared.append(len(a)) or common(self, a, b))
    rng = random.Random(4)
    strings = ["the same passage " * 5 + "".join(rng.choices("abcdefgh", k=15)) for _ in range(2000)]
    starts, size = np.arange(2000) * 100, np.full(2000, 2000)
    found = SuffixSorter(Texts(pa.array(["".join(strings)])), 100).sort(starts, np.zeros(2000, np.int64), size)
    assert [strings[s // 100] for s in found] == sorted(strings)
    assert sum(compared) < 4 * 2000


def test_documents_report_what_was_removed(spark, scratch):
    shared = "A passage of over two hundred bytes that two documents hold. " * 4
    table = [(1, "One. " + shared), (2, shared + "Two."), (None, None), (3, ""), (3, "Three.")]
    spark.createDataFrame(table, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = [tuple(r) for r in documents_without_repeats(spark, scratch).collect()]
    wanted = [
        (key, size, size - len(left), spans, sha256(left).hexdigest())
        for (key, _), (size, spans, left) in zip(table, expected([t for _, t in table], 200))
    ]
    assert sorted(rows, key=repr) == sorted(wanted, key=repr)


def test_no_documents(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
