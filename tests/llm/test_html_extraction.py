"""Tests for main text extraction. All sites, comments and malformed markup are synthetic."""

import html
import re

from atalaya.llm import queries
from atalaya.llm.html_extraction import infer_templates, extract_main_text
from tests.llm.corpora import generate_text, sample, table, write_corpus
from tests.support import assert_same_rows, collect_rows

LONG_TEXT = generate_text("long", 30_000)
EXPECTED_TEXT_BY_HTML = {
    None: "",
    "": "",
    "<html><head><title>T</title></head><nav>only a menu</nav>": "",
    "bare  a < b &amp;&#x41; &am": "bare a < b &A &am",
    "<P title='a>b'>o<b>n</b>e<p>two<br>\n three&nbsp;<ul><li>x<li>y</ul>": "one\ntwo\nthree\nx\ny",
    "<p>a<script>'</p>'</script><!-- <p>no --><style>p{}</style>b</div></p><p": "ab",
    f"<header><h1>Site</h1></header><article><h1>T</h1><p>{LONG_TEXT}<footer>f</footer>": f"T\n{LONG_TEXT}",
    "<form class=has-sidebar><h1>T</h1><p>the whole page</p><aside>side</aside></form>": (
        "T\nthe whole page"
    ),
    "<article><header><h1>T</h1></header><p>a <a href=/x>link</a><span class=ad>buy</span></p>"
    "<div class='cookie-notice'>cookies</div><form><p>sign up</form><p hidden>h</p><p>b</p>"
    "<div><a href=/1>one</a> <a href=/2>another</a></div>"
    "<section id=comments><article><p>a comment that is far longer</article></section></article>": (
        "T\na link\nb"
    ),
    "<article class=has-comments><h1>T</h1>a</article><div id=comments>a long comment": "T\na",
    "<div class='page has-sidebar'><div class=text><p>a<p>b</div><div class=sidebar>s": "a\nb",
    "<div class=sidebar-layout><main><p>a</main></div><div><p>a longer text outside": "a",
    "<form><div class=text><p>a<p>b</div></form>": "a\nb",
    "<form><div><p>only a sign-up form</div></form>": "",
    "<article class='post tag-social category-notice'><h2>T</h2><p>a</article>": "T\na",
    "<div id=text><h1>T</h1><div>a long paragraph</div><div>b</div>": "T\na long paragraph\nb",
    "<div class=text><p>a<table><tr><td>a long cell<td>x</table><p>b": "a\na long cell\nx\nb",
    "<main><h1>T</h1><div class=lead><p>a</div><div class=text><p>the body": "T\na\nthe body",
    "<article><h1>T</h1><p>a<section><article><p>a longer comment</article></section>": "T\na",
    "<article><h1>T</h1><p>a</article><section><article><p>a longer comment": "T\na",
    "<div class=post><p>a<ol class=commentlist><li>c</ol><ins class=adsbygoogle>buy</ins>": "a",
    "<article><p>a<h2 id=related-work>Related work</h2><p>b": "a\nRelated work\nb",
    "<p>a<label>never closed<p>b<p style='DISPLAY: None'>h<p style=visibility:hidden>h": "a\nb",
    "<ul><li><a href=/>Home</a></ul><h1><a href=/t>T</a></h1><p>a<p><a href=/b>b</a>": "T\na\nb",
    "<article class=page><h2>Blog</h2><article><h2>T</h2><p>the body": "T\nthe body",
    "<article><p>a<button><div>press</div></button><p>b": "a\nb",
    "<div>" * 5000 + "deep &#" + "9" * 5000: "deep \N{REPLACEMENT CHARACTER}",
}


def make_non_semantic_page(page_id: int, article_lines: list[str]) -> str:
    """Build a page with no semantic tags or class names to identify its main content."""
    title, *paragraphs = article_lines
    comments = (
        f"<div><p>{generate_text((page_id, i), 30)}</p></div>"
        for i in range(page_id % 5)
    )
    return (
        f"<body><div class=k1><p>{generate_text('about this site', 300)}</p></div>"
        f"<div class=k2><h1>{title}</h1><div class=k3><p>{'<p>'.join(paragraphs)}"
        "<p>All rights reserved.</p></div>"
        f"<div class=k4>{''.join(comments)}</div></div><div class=k5>{generate_text((page_id, 'ad'), 20)}</div>"
    )


def test_pages_without_template_fall_back_to_markup_heuristics(spark, tmp_path):
    pages = [
        (n, f"http://{n}.test/", page) for n, page in enumerate(EXPECTED_TEXT_BY_HTML)
    ]
    pages += [(None, None, pages[4][2])] * 5
    expected = [(id_, url, EXPECTED_TEXT_BY_HTML[page]) for id_, url, page in pages]
    for page_id, url, page in sample("pages", "page_id", "url", "html"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        lines = (" ".join(html.unescape(block).split()) for block in blocks)
        pages.append((page_id, url, page))
        expected.append((page_id, url, "\n".join(filter(None, lines))))
    actual = queries.page_texts(spark, write_corpus(tmp_path, pages=pages))
    assert_same_rows(actual, [(*row, len(row[2])) for row in expected])


def test_template_locates_article_in_non_semantic_markup(spark, as_if_large):
    # Some articles are shorter than the ad. Most, but not all, share a line.
    articles = [
        [
            f"Title {n}",
            generate_text(n, 5 if n % 4 == 0 else 120),
            *["A popular saying."] * (n % 6 != 1),
        ]
        for n in range(24)
    ]
    rows = [
        (n, "http://a.test/", make_non_semantic_page(n, article))
        for n, article in enumerate(articles)
    ]
    pages = table(spark, "pages", rows)
    templates = infer_templates(pages)
    actual = extract_main_text(pages, templates).select("page_id", "text")
    assert_same_rows(actual, enumerate(map("\n".join, articles)))
    without_templates = (
        extract_main_text(pages, templates.limit(0)).select("text").distinct()
    )
    assert collect_rows(without_templates) == [(generate_text("about this site", 300),)]


def test_inconsistently_ordered_tokens_do_not_form_equivalence_class(spark):
    parts = ["<div class=a>A</div>", "<div class=b>B</div>"]
    rows = [(n, "http://steady.test/", f"{''.join(parts)}{n}") for n in range(6)]
    rows += [
        (n, "http://mixed.test/", f"{''.join(parts[:: (-1) ** n])}{n}")
        for n in range(6)
    ]
    classes = infer_templates(table(spark, "pages", rows)).groupBy(
        "host", "class_id", "pages"
    )
    assert collect_rows(classes.count().drop("class_id")) == [("steady.test", 6, 5)]


def test_template_inference_counts_duplicate_pages_once(spark):
    rows = [(n, "http://a.test/", f"<div class=a>A</div>{n}") for n in range(6)]
    rows += [
        (n, "http://a.test/", "<div class=a>A</div><section>copy") for n in range(6, 12)
    ]
    templates = infer_templates(table(spark, "pages", rows))
    assert collect_rows(templates.select("pages")) == [(7,)] * 3


def test_preserves_text_of_duplicated_short_article_with_table(spark):
    body_text = generate_text("copied", 150)
    duplicate_html = (
        f"<h1>Copied</h1><p>{body_text}</p><table><tr><td>a cell</td></tr></table>"
    )
    rows, expected = [], []
    # Duplicates are exact, differ outside the article, or differ in one line within it.
    for host in ("exact", "beside", "within"):
        url = f"http://{host}.test/"
        boilerplate = "<p>All rights reserved.</p>" * (host == "within")
        for n in range(30):
            lines = [f"Title {n}", generate_text(n, 300)]
            article = "<h1>{}</h1><p>{}</p>".format(*lines)
            if n % 3 == 0:
                unique_lines = [f"Read {n} times."] * (host == "within")
                lines = ["Copied", body_text, "a cell", *unique_lines]
                article = "<p>".join([duplicate_html, *unique_lines])
            footer = f"<footer>{n * (host == 'beside')}</footer>"
            rows.append(
                (
                    n,
                    url,
                    f"<nav>Home</nav><article>{article}{boilerplate}</article>{footer}",
                )
            )
            expected.append((n, url, "\n".join(lines)))
    assert_same_rows(extract_main_text(table(spark, "pages", rows)), expected)


def test_keeps_boilerplate_when_article_has_no_other_text(spark):
    texts = ["", *(generate_text(n, 100) for n in range(1, 6))]
    rows = [
        (n, "http://a.test/", f"<article><p>Daily news<p>{text}")
        for n, text in enumerate(texts)
    ]
    actual = extract_main_text(table(spark, "pages", rows)).select("page_id", "text")
    assert_same_rows(actual, enumerate(["Daily news", *texts[1:]]))
