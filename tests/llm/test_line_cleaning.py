import re
from collections import Counter

from crease.llm.line_cleaning import clean_lines, cleaned_documents, word_statistics
from tests.conftest import sf_dir

PROSE = "The keeper took the ball cleanly and the crowd rose to applaud.\n"


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    found = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(3)}
    seen, repeats = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeats += line in seen
            seen.add(line)
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(covered),
    )


def test_word_statistics_match_a_plain_count(spark):
    texts = [
        None, "", " \n\t ", "one", "a b c", "a b c a b c", "a a a a a", "é é é\né é é\n\né é é",
        "x y # $ |<>|\r\nx y # $ |<>|", "tie " * 5000, PROSE * 3, "𝒳 word 𝒳 word 𝒳 word",
    ]
    rows = [(i, t, 7) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words int")
    got = {r.doc_id: tuple(r.stats) for r in word_statistics(docs).collect()}
    assert got == {i: counts(t) for i, t in enumerate(texts)}


def test_lines_that_are_not_prose_go(spark):
    menu = "Home | Scores | Teams | News | Shop | About | Contact\n"
    rows = [
        (1, PROSE * 4 + menu, "a"),
        (2, PROSE + menu * 5, "b"),
        (3, "WOW!! SUCH!! GREAT!! NEWS!! TODAY!! FOLKS!!", "c"),
        (4, PROSE + "All Rights Reserved.", "d"),
        (5, None, None),
        (6, "\n\n", None),
    ]
    out = {r.doc_id: r for r in clean_lines(spark.createDataFrame(rows, "doc_id long, text string, lost string")).collect()}
    assert out[1].clean_text == (PROSE * 4).strip() and out[1].accepted
    assert not out[2].accepted and out[2].clean_text == PROSE.strip()
    assert not out[3].accepted and out[3].clean_text == ""
    assert out[4].clean_text == PROSE.strip() and out[4].accepted
    assert not out[5].accepted and not out[6].accepted


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert clean_lines(word_statistics(docs)).count() == 0


def test_whole_corpus_fails_the_same_documents(spark):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_dir('odd')}/documents.parquet").collect()}
    for r in cleaned_documents(spark, sf_dir("odd")).collect():
        n, chars, symbols, lines, repeated = counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, chars, symbols, lines, repeated)
        assert r.base_failed == (n < 50 or 100 * repeated > 50 * n)
        assert not (r.kept and r.base_failed)


def test_sentences_of_other_scripts_are_prose(spark):
    rows = [("هل هذا صحيح؟",), ("यह एक वाक्य है।",), ("これは文です。",)]
    assert all(r.accepted for r in clean_lines(spark.createDataFrame(rows, "text string")).collect())
