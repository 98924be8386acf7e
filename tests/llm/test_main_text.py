import pytest

from crease.llm.main_text import extract_text, page_texts, with_main_text

ARTICLE = "A sentence of the article, with commas, and enough words to count as prose."

PAGES = {
    "furniture goes": (
        f"<html><head><title>T</title><style>p{{}}</style></head><body><nav><a href=/>Home</a></nav><header>Site</header>"
        f"<div class='ad'>Buy</div><article><h1>Title</h1><p>{ARTICLE}</p><p>Short.</p></article>"
        "<section id='comments'><p>First, I like it, very much, indeed.</p></section><footer>&copy; us</footer></body></html>",
        f"Title\n{ARTICLE}\nShort.",
    ),
    "references and white space": ("<p>a &amp; b&nbsp;&eacute;\n\t c <b>d</b>e</p>", "a & b é c de"),
    "scripts with markup": (f"<body><script>var t='</p><p>no</p>';</script><p>{ARTICLE}</p><!-- <p>no</p> -->", ARTICLE),
    "unclosed tags": (f"<div><p>{ARTICLE}<p>Next.<br>Line<ul><li>One<li>Two</ul>", f"{ARTICLE}\nNext. Line\nOne\nTwo"),
    "no article element": (
        f"<body><div class='menu'><ul><li><a href=a>A</a></ul></div><div id=x><p>{ARTICLE}</p><p>{ARTICLE}</p></div>"
        "<form><p>Your name, please</p></form></body>",
        f"{ARTICLE}\n{ARTICLE}",
    ),
    "titles, formulas, source lists and sections of an article": (
        f"<body><article><header class='entry-header'><h1>A title</h1></header><p>{ARTICLE}</p>"
        "<p>So <math><mi>a</mi><mo>=</mo><mn>2</mn></math> holds.</p><div id='social-history'><p>Society.</p></div>"
        "<section class='form-and-function'><p>Shape.</p></section><ul><li><a href=b>Source one</a><li><a href=c>Source two</a></ul>"
        "<div class='share-buttons'><p>Tell others</p></div><div class='related posts'><p>More like this</p></div></article>"
        "<p>A closing paragraph.</p><div class='comments'><p>First!</p></div></body>",
        f"A title\n{ARTICLE}\nSo a=2 holds.\nSociety.\nShape.\nSource one\nSource two\nA closing paragraph.",
    ),
    "plain text": ("just text < 5", "just text < 5"),
    "empty": ("", ""),
    "only a menu": ("<nav><p>Home</p></nav>", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_extracted_text(name):
    html, text = PAGES[name]
    assert extract_text(html) == text


def test_deep_and_long_pages():
    assert extract_text("<div>" * 20_000 + f"<p>{ARTICLE}") == ARTICLE
    assert extract_text(f"<article>{f'<p>{ARTICLE}</p>' * 20_000}</article>") == "\n".join([ARTICLE] * 20_000)


def test_page_table(spark, scratch):
    rows = [(1, "u", PAGES["furniture goes"][0], "x"), (1, "u", None, None), (None, None, "<p>é", "x")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    pages.write.parquet(f"{scratch}/pages.parquet")
    found = sorted(map(tuple, page_texts(spark, scratch).collect()), key=repr)
    text = PAGES["furniture goes"][1]
    assert found == sorted([(1, "u", text, len(text)), (1, "u", "", 0), (None, None, "é", 1)], key=repr)
    assert with_main_text(pages.limit(0)).count() == 0


def test_a_short_section_beside_a_long_one_stays():
    long = "".join(f"<p>Sentence {i}, with a clause, and one more, to make it long enough.</p>" for i in range(12))
    page = f"<body><div><section>{long}</section><section><p>Short note.</p></section></div></body>"
    assert extract_text(page).splitlines()[-1] == "Short note."
