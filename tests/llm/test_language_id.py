import random
from zlib import crc32

import pytest

from crease.llm import language_id
from crease.llm.language_id import identified_documents, train_language_model, with_language
from tests.conftest import sf_dir

ENDINGS = {"aa": ["ing", "tion", "ed"], "bb": ["heit", "ung", "lich"], "cc": ["eaux", "ment", "elle"]}


def word(rng, lang):
    return "".join(rng.choices("bcdfgmnprst", k=3)) + "".join(rng.choices(ENDINGS[lang], k=2))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(6)
    rows = [
        (i, " ".join(word(rng, lang) for _ in range(60)), lang)
        for i, lang in enumerate(list(ENDINGS) * 40)
    ]
    rows += [(900, None, "aa"), (901, "no label", None), (None, "", "bb")]
    return train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))


def test_unseen_words_are_told_by_their_endings(spark, model):
    rng = random.Random(7)
    rows = [(lang, " ".join(word(rng, lang).title() + "," for _ in range(12))) for lang in list(ENDINGS) * 50]
    out = with_language(spark.createDataFrame(rows, "score string, text string").withColumnRenamed("score", "lang"), model)
    out = out.collect()
    assert sum(r.lang == r.lang_pred for r in out) >= 0.98 * len(out)
    assert all(0 <= r.score <= 1 for r in out)


def test_texts_without_letters(spark, model):
    texts = [None, "", " \n", "123 $$ ²", "x", "heit " * 200_000]
    out = with_language(spark.createDataFrame([(t, 1) for t in texts], "text string, score int"), model).collect()
    assert [r.lang_pred for r in out[:4]] == ["und"] * 4 and [r.score for r in out[:4]] == [0.0] * 4
    assert out[4].lang_pred != "und" and out[5].lang_pred == "bb"


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = train_language_model(empty)
    assert with_language(spark.createDataFrame([("some text",)], "text string"), model).first().lang_pred == "und"
    assert with_language(empty, model).count() == 0


def test_a_rare_language_keeps_its_words(spark, monkeypatch):
    for name, value in (("TRAINING_DOCUMENTS", 60), ("WORDS", 300), ("GRAMS", 300)):
        monkeypatch.setattr(language_id, name, value)
    rng = random.Random(8)
    rows = [(i, " ".join(word(rng, "aa") for _ in range(60)), "aa") for i in range(2000)]
    rows += [(5000 + i, " ".join(word(rng, "bb") for _ in range(60)), "bb") for i in range(8)]
    model = train_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [(lang, " ".join(word(rng, lang) for _ in range(20))) for lang in ("aa", "bb") * 40]
    out = with_language(spark.createDataFrame(texts, "lang string, text string"), model).collect()
    assert all(r.lang == r.lang_pred for r in out)


def test_held_out_documents_are_told_by_the_others(spark):
    out = identified_documents(spark, sf_dir("sf0.01")).collect()
    given = {r.doc_id: r.lang for r in spark.read.parquet(f"{sf_dir('sf0.01')}/documents.parquet").collect()}
    assert {r.doc_id: r.held_out for r in out} == {i: crc32(str(i).encode()) % 5 == 0 for i in given}
    right = [r.lang_pred == given[r.doc_id] for r in out if r.held_out]
    assert sum(right) >= 0.95 * len(right)
