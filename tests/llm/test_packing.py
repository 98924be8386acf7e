import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from crease.llm import packing

PATH = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)


def sequences(rows):
    """Pieces by sequence, checked to lie side by side from offset 0."""
    placed = defaultdict(list)
    for r in rows:
        placed[r.sequence_id].append((r.offset, r.length))
    for spans in placed.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE_LENGTH
    return placed


def test_tokens_match_the_tokenizer_on_whole_texts(spark):
    texts = [
        None, "", "  \n", "The Keeper's glove, it'd 1234 SLIP!!", "été Ångström ΣΑΣ \U0001d4b3",
        "a b\x1cc\x1c d e", "<|endoftext|> x<|startoftext|>y", "long words " * 3000, "x" * 5000,
    ]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = packing.pack_documents(docs, PATH, with_ids=True).collect()
    tokenizer, found = Tokenizer.from_file(PATH), defaultdict(list)
    for r in sorted(rows, key=lambda r: r.piece):
        assert r.start == len(found[r.doc_id]) and r.length == len(r.ids)
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, dtype="<u4").tobytes())
        found[r.doc_id] += r.ids
    expected = tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert dict(found) == {i: [*e.ids, 0] for i, e in enumerate(expected)}
    sequences(rows)


def test_a_bounded_number_of_words_is_remembered(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 50)
    words, tokenizer = packing.WordTokens(PATH), Tokenizer.from_file(PATH)
    for i in range(40):
        text = " ".join(f"The Keeper's w{i}x{j}, {chr(97 + i % 26) * (j + 1)}." for j in range(20))
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(words.ids(text), dtype="<u4").tolist() == [*expected, packing.SEPARATOR]
        assert len(words) + len(words.older) <= 100
        assert b"the" in words or b"the" in words.older
    words.forget()
    assert not words and not words.older


@pytest.mark.parametrize("seed", range(5))
def test_plan_places_every_piece_once_and_wastes_little(seed):
    rng = random.Random(seed)
    counts = defaultdict(int)
    for _ in range(3000):
        counts[min(2048, int(rng.expovariate(1 / 500)) + 1)] += rng.choice([1, 1, 50])
    used, ranks = defaultdict(list), defaultdict(int)
    for length, first, last, sequence, offset, each in packing.best_fit_plan(counts):
        assert first == ranks[length]
        ranks[length] = last
        for r in range(last - first):
            used[sequence + r // each].append((offset + r % each * length, length))
    assert ranks == counts
    for spans in used.values():
        at = 0
        for offset, length in sorted(spans):
            assert offset == at
            at += length
        assert at <= 2048
    least = -(-sum(k * n for k, n in counts.items()) // 2048)
    assert len(used) <= 1.01 * least + 1


def test_repeated_and_missing_keys_are_packed_row_by_row(spark):
    docs = spark.createDataFrame([(1, "a b")] * 500 + [(None, "c")] * 3, "doc_id long, text string")
    rows = packing.pack_documents(docs, PATH).collect()
    assert len(rows) == 503 and len(sequences(rows)) == 1
    assert packing.pack_documents(docs.limit(0), PATH).count() == 0
