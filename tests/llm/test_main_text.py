"""Main text of pages made up for the tests: markup of ordinary templates, and what a host repeats."""

import pytest

from literalake.llm.main_text import blocks, main_text


def text_of(page):
    return " ".join(text for _, furniture, _, text in blocks(page) if not furniture)


@pytest.mark.parametrize(
    "page, text",
    [
        ('<p>Price <span class="share-price">12</span> rose sharply.</p>', "Price 12 rose sharply."),
        ('un<b class="k">believ</b>able', "unbelievable"),
        ('<p title="a > b">Text</p>', "Text"),
        ("<p title='it > is' data-x=\"'\">Text</p>", "Text"),
        ("<p it's>One</p><p>Two's</p>", "One Two's"),
        ('<p title="open>Text</p>', "Text"),
        ('<div><a href="/p?id=nav">Text</a></div><div data-id="nav">more</div>', "Text more"),
        ('<article><div class="entry-header"><h1>Head</h1></div><section class="section-header">Two</section><p>Text</article>', "Head Two Text"),
        ('<div class="site-header">H</div><div class="comments-area">C</div><ul id="nav_2"><li>N</ul><div class="ad-slot-3">A</div><p>Text', "Text"),
        ('<div class="share-price">12</div><div class="cookie-recipes">Bake</div>', "12 Bake"),
        ("<p>one<script>'</p>no'</script>two<!-- x --> three</p>a &lt;b&gt; &amp; c", "onetwo three a <b> & c"),
        ("<p>a<img src=x>b<br>c<wbr>d</p>", "ab cd"),
        ("", ""),
        ("a < b and c > d", "a < b and c > d"),
    ],
)
def test_markup(page, text):
    assert text_of(page) == text


def texts(spark, pages):
    rows = [(k, f"http://{host}.example/{k}", page, 1) for k, (host, page) in enumerate(pages)]
    found = main_text(spark.createDataFrame(rows, "page_id long, url string, html string, node int")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_repeated_notice_beside_changing_text_goes(spark):
    page = '<body class="postid-{0} page"><div id="post-{0}" class="post-{0} entry"><p>Long and new text number {0}</p><p>We moved to a new address</p></div></body>'
    assert texts(spark, [("a", page.format(k)) for k in range(8)]) == [f"Long and new text number {k}" for k in range(8)]


def test_versions_of_one_page_keep_what_they_share(spark):
    page = "<article><p>Opening</p><p>The same long paragraph in all versions of this page</p><p>Edit {0}</p></article>"
    want = [f"Opening The same long paragraph in all versions of this page Edit {k}" for k in range(6)]
    assert texts(spark, [("a", page.format(k)) for k in range(6)]) == want


def test_empty_table(spark):
    assert main_text(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []
