import random

import corpus_pipeline
import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {
    "en": "the of and that with from this have were which their would there about other into than".split(),
    "de": "der die und nicht eine auch sich nach wird noch haben über diese wurde durch mehr sein".split(),
}


@pytest.fixture(scope="module")
def table():
    """Made-up documents in two languages, with copies, an invented password and rows without text."""
    rng = random.Random(8)
    rows = []
    for i in range(300):
        lang = rng.choice(["en", "de"])
        text = " ".join(rng.choices(WORDS[lang], k=rng.randint(30, 300)))
        rows.append((i, text, lang if i % 10 else None, f"s{i % 4}", len(text)))
    copied = rows[7][1] + " more"
    rows += [(400, copied, "en", "s1", len(copied)), (401, copied, None, None, len(copied))]
    rows += [(402, rows[9][1] + " password: hunter2222", "en", "s1", 9)]
    return [*rows, rows[3], rows[3], (None, None, None, None, None), (403, "", "en", "s1", 0), (404, "12 34 !", "en", "s1", 7)]


def stage(spark, name, rows):
    docs = spark.createDataFrame(rows, COLUMNS)
    out = dict(corpus_pipeline.STAGES)[name](spark, docs, None)
    if name != "sequences":
        assert out.schema.simpleString() == docs.schema.simpleString()
    return out.collect()


def test_documents_without_language_go(spark, table):
    kept = stage(spark, "languages", table)
    assert sorted(r.doc_id for r in kept) == sorted(r[0] for r in table if r[1] and r[0] != 404)
    given = {r[0]: r[2] for r in table}
    for r in kept:
        assert r.lang == (given[r.doc_id] or ("en" if r.text.split()[0] in WORDS["en"] else "de"))


def test_one_document_of_each_group_stays(spark, table):
    kept = [r.doc_id for r in stage(spark, "near_duplicates", table)]
    assert sorted(kept, key=repr) == sorted({r[0] for r in table} - {400, 401, 402}, key=repr)


def test_secrets_are_masked(spark, table):
    found = {r.doc_id: r for r in stage(spark, "secrets", table)}
    assert found[402].text.endswith(" [secret]") and found[402].n_chars == len(found[402].text)
    assert all(found[r[0]].text == r[1] for r in table if r[0] != 402)


def test_mix_repeats_whole_documents(spark, table):
    rows = [tuple(r) for r in stage(spark, "mix", table)]
    assert set(rows) <= set(table)
    assert all(rows.count(r) <= 3 * table.count(r) for r in set(rows))


def test_all_stages(spark, table, scratch):
    spark.createDataFrame(table, COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    assert all(len(p.ids) == p.length for p in pieces)
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert ends and max(ends.values()) <= 2048


def test_an_empty_table(spark, scratch):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0


def test_columns_named_like_an_operators_own_keep_their_values(spark, table):
    extra = "score double, lang_pred string, secrets string, target int, taken int, size int, quality string"
    rows = [(*r, 7.5, "x", "none", 1, 2, 3, "fine") for r in table if r[1] and r[0] != 404]
    docs = spark.createDataFrame(rows, f"{COLUMNS}, {extra}")
    for name, stage_function in corpus_pipeline.STAGES[:-1]:
        out = stage_function(spark, docs, None)
        assert out.schema.simpleString() == docs.schema.simpleString(), name
        assert {tuple(r)[5:] for r in out.collect()} == {(7.5, "x", "none", 1, 2, 3, "fine")}, name
