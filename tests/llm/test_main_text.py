"""Tests for main text extraction on synthetic pages, including malformed HTML."""

import re
from collections import Counter
from html import unescape
from itertools import product

from pyspark.sql.functions import col

from swipesift.llm import queries
from swipesift.llm.main_text import extract_main_text, inherit_labels
from swipesift.sources.tables import create_local_df
from tests.llm.corpus import with_conflicting_columns

LONG_TEXT = " ".join(
    ["It was the first of the many things that they had seen on the road."] * 4
)
MEDIUM_TEXT = (
    "This is one of the sentences that are too short to be sure of on their own merit."
)
KEYWORD_SPAM = " ".join(["cheap flights hotels deals offers"] * 8)
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/n>News</a></ul>"

PAGES = {
    "densities alone": (
        f"{MENU_HTML}<div>Log in</div><div>{LONG_TEXT}</div><div>Yes.</div><div>{LONG_TEXT}</div>"
        f"<div>{MEDIUM_TEXT}</div><div>Imprint</div><div>{KEYWORD_SPAM}</div><div>{MEDIUM_TEXT}</div>{MENU_HTML}",
        f"{LONG_TEXT} Yes. {LONG_TEXT} {MEDIUM_TEXT}",
    ),
    "a heading and sibling paragraphs": (
        f"{MENU_HTML}<div><h1>Title</h1><p>Short.<p>{LONG_TEXT}<p>End.</div><div>2020 Site</div>",
        f"Title Short. {LONG_TEXT} End.",
    ),
    "furniture in and around an article": (
        f"<header><h1>Site</h1></header><div id=cookieBar>{LONG_TEXT}</div><article><header><h1>Title"
        f"</h1>By me</header><p>One<span class=ad>Buy</span>.<div class='ad-slot'>{LONG_TEXT}</div>"
        f"<p>{KEYWORD_SPAM}</p><form><p>{LONG_TEXT}</form>{MENU_HTML}<section class=comments><article>{LONG_TEXT}"
        f"</article></section></article><p>{LONG_TEXT}<aside>{LONG_TEXT}</aside><footer>{LONG_TEXT}",
        f"Title One. {KEYWORD_SPAM}",
    ),
    "markup, scripts and references": (
        "<title>T</title><style>p{}</style><script>a='</p><p>'</script><main><!-- <p>no -->"
        "<p>a&amp;lt;b &#233;&copy;\n\t<b>bo</b>ld<br>next&nbsp;<a href=x>link</a> too<p hidden>x",
        "a&lt;b é© bold next link too",
    ),
    "a page within a form": (
        f"<body class=has-sidebar><form>{MENU_HTML}<main><p>{MEDIUM_TEXT}</main></form>",
        MEDIUM_TEXT,
    ),
    "a wrapper named like furniture": (
        f"<form><div class=content-sidebar-wrap>{MENU_HTML}<article><h1>Title</h1><p>{LONG_TEXT}</article>"
        f"<div class=sidebar>{MEDIUM_TEXT}</div></div></form>",
        f"Title {LONG_TEXT}",
    ),
    "a masthead is no wrapper": (
        f"<div class=masthead><h1>Site</h1>{LONG_TEXT}</div><div>{LONG_TEXT} {LONG_TEXT}</div>",
        f"{LONG_TEXT} {LONG_TEXT}",
    ),
    "unmarked prose around the story": (
        f"<div>{LONG_TEXT}</div><div><div><h1>Title</h1></div><div><p>{LONG_TEXT}<p>{LONG_TEXT}</div></div>"
        f"<div><div><p>{LONG_TEXT}</div><div><p>{LONG_TEXT}</div><div><p>{LONG_TEXT}</div></div>",
        f"Title {LONG_TEXT} {LONG_TEXT}",
    ),
    "a story in containers of one kind": (
        f"<div><div class=part><h1>Title</h1><p>{LONG_TEXT}<p>{LONG_TEXT}</div>{MENU_HTML}"
        f"<div class=part><p>{LONG_TEXT}</div></div><div class=other><p>{LONG_TEXT}</div>",
        f"Title {LONG_TEXT} {LONG_TEXT} {LONG_TEXT}",
    ),
    "a lead apart from the story": (
        f"<div><h1>Title</h1><p>{LONG_TEXT}</div><div><p>{LONG_TEXT}<p>{LONG_TEXT}</div>",
        f"Title {LONG_TEXT} {LONG_TEXT} {LONG_TEXT}",
    ),
    "comments under their heading": (
        f"<h1>Title</h1><p>{MEDIUM_TEXT}<h3>2 Kommentare</h3><p>{LONG_TEXT}<h4>Reader</h4><p>{LONG_TEXT}",
        f"Title {MEDIUM_TEXT}",
    ),
    "comments end at the next heading": (
        f"<article><p>One.<h2>Comments (1)</h2><p>{LONG_TEXT}<h2>Comments in code</h2><p>Two.</article>",
        "One. Comments in code Two.",
    ),
    "comments end with their parent": (
        f"<div><h2>Leave a reply</h2><p>{LONG_TEXT}</div><div><p>{LONG_TEXT} End.</div>",
        f"{LONG_TEXT} End.",
    ),
    "a headline alone": ("<h1>Title</h1>", "Title"),
    "deep, long and unmarked": (
        "<h1>Title</h1>" + f"<div>{LONG_TEXT}" * 20_000,
        " ".join(["Title", *[LONG_TEXT] * 20_000]),
    ),
    "a teaser beside the text": (
        f"<article><a href=x>More</a></article><div>{LONG_TEXT}</div>",
        LONG_TEXT,
    ),
    "a table layout": (
        f"<table><tr><td>{MENU_HTML}<td>{LONG_TEXT}<tr><td class=footer>{LONG_TEXT}</table>",
        LONG_TEXT,
    ),
    "cut off within a tag": (
        f"<![odd]></div><article><p>{MEDIUM_TEXT} <a href='http",
        MEDIUM_TEXT,
    ),
    "no markup": ("Just a few words", "Just a few words"),
    "only furniture": (f"<nav>{LONG_TEXT}</nav>{MENU_HTML}", ""),
    "deep and long": ("<article>" + "<div><b>x" * 30_000, " ".join("x" * 30_000)),
    "empty": ("", ""),
    "null": (None, ""),
}


def pages(spark, rows):
    return with_conflicting_columns(
        create_local_df(spark, rows, "page_id long, url string, html string")
    )


def test_extracts_main_text_from_each_page_layout(spark):
    result = extract_main_text(
        pages(spark, ((0, name, html) for name, (html, _) in PAGES.items()))
    )
    expected = {name: text for name, (_, text) in PAGES.items()}
    assert dict(result.select("url", "text").collect()) == expected


def reference_propagate_labels(labels: str) -> str:
    def find_nearest_label(side: str, ignored_labels: str) -> str:
        return (side.lstrip(ignored_labels) + "B")[0]

    resolved = ""
    for index, label in enumerate(labels):
        sides = labels[:index][::-1], labels[index + 1 :]
        if label in "sn":
            has_good_neighbour = any(
                find_nearest_label(side, "sn") == "G" for side in sides
            )
            is_short_near_bad = label == "s" and any(
                find_nearest_label(side, "s") == "B" for side in sides
            )
            label = "G" if has_good_neighbour and not is_short_near_bad else "B"
        resolved += label
    return resolved


def test_unclassified_blocks_inherit_labels_from_nearest_classified_neighbours(spark):
    rows = [
        ("".join(labels),)
        for size in range(6)
        for labels in product("GBsn", repeat=size)
    ]
    df = create_local_df(spark, rows, "labels string")
    for labels, resolved in df.select(
        "labels", inherit_labels(col("labels"))
    ).collect():
        assert resolved == reference_propagate_labels(labels)


def test_preserves_null_and_duplicate_ids_and_handles_empty_input(spark):
    rows = [(None, None, "a"), (1, "u", "b"), (1, "u", "b")]
    assert Counter(extract_main_text(pages(spark, rows)).collect()) == Counter(rows)
    assert extract_main_text(pages(spark, [])).collect() == []


def article_text(html: str) -> str:
    article = re.search("(?s)<article>(.*)</article>", html)[1]
    return " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())


def test_query_extracts_article_from_each_sample_page(spark, small_dir):
    expected = []
    for page_id, url, html in queries.read(spark, small_dir, "pages").collect():
        text = article_text(html)
        expected.append((page_id, url, text, len(text)))
    assert sorted(queries.page_texts(spark, small_dir).collect()) == sorted(expected)


def unmarked(html: str) -> str:
    """Replace semantic tags and classes with plain divs, and add a synthetic notice and comments."""
    plain_html = re.sub(r"(</?)(?:article|nav|footer|div)[^>]*", r"\1div", html)
    comments = f"<div><p>{LONG_TEXT}</p></div><div><p>{MEDIUM_TEXT}</p></div>"
    html_with_notice = plain_html.replace("<body>", f"<body><div>{LONG_TEXT}</div>")
    return html_with_notice.replace("</body>", f"<div>{comments}</div></body>")


def test_extracts_sample_articles_without_semantic_markup(spark, small_dir):
    sample = queries.read(spark, small_dir, "pages").collect()
    unmarked_df = pages(
        spark, ((page_id, url, unmarked(html)) for page_id, url, html in sample)
    )
    actual = dict(extract_main_text(unmarked_df).select("page_id", "text").collect())
    n_exact = sum(actual[page.page_id] == article_text(page.html) for page in sample)
    assert n_exact >= 0.9 * len(sample)
