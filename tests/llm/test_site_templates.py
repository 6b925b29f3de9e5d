"""Tests for template removal and main text extraction. Pages are synthetic, and some are deliberately malformed."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foreshock.llm import queries
from foreshock.llm.page_tree import Page
from foreshock.llm.site_templates import extract_main_text, find_templates
from foreshock.llm.tables import SCHEMAS
from tests.comparing import assert_same_rows
from tests.llm.corpus import frame, generate_prose, recorded, with_conflicting_columns


def test_extracts_exact_article_text_from_recorded_pages(default_spark, corpus_dir):
    expected = []
    for page_id, url, html in recorded(corpus_dir, "pages"):
        text = " ".join(
            unescape(
                re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", html)[0])
            ).split()
        )
        expected.append((page_id, url, text, len(text)))
    result_df = queries.main_texts(default_spark, corpus_dir)
    assert result_df.schema.simpleString().startswith(
        "struct<page_id:bigint,url:string,text:string,n_chars:bigint"
    )
    assert_same_rows([row[:4] for row in result_df.collect()], expected)


def test_removes_template_by_frequency_without_semantic_markup(as_if_large):
    def build_page(index: int, paragraphs: list[str]) -> str:
        body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
        advert = f"<div class=x{index}>Offer {index % 5}</div>"
        return f"<div>Welcome to our site</div>{advert}<div class=y>{body}<p>Thanks for reading</div>"

    # A third of the articles share one sentence, and 50 additional pages duplicate the first article.
    articles = [
        [
            generate_prose(i, 20),
            generate_prose(100 + i, 20),
            *["A stock sentence."] * (i % 3 == 0),
        ]
        for i in range(30)
    ]
    articles += articles[:1] * 50
    rows = [
        (i, f"http://Big.example.org/{i}", build_page(i, paragraphs))
        for i, paragraphs in enumerate(articles)
    ]
    rows += [(99, "http://other.example.org/", build_page(0, ["Alone."]))]
    expected = [
        *enumerate(map(" ".join, articles)),
        (99, "Welcome to our site Offer 0 Alone. Thanks for reading"),
    ]
    assert_same_rows(
        extract_main_text(frame(as_if_large, SCHEMAS["pages"], rows))
        .select("page_id", "text")
        .collect(),
        expected,
    )


def test_templates_match_reference_counts_per_host(as_if_large, corpus_dir):
    rows = [
        (page_id, f"http://h{page_id % 3}.example.org/", html)
        for page_id, _, html in recorded(corpus_dir, "pages")
    ]
    texts_by_host = defaultdict(set)
    texts_by_subtree = defaultdict(set)
    for _, url, html in rows:
        page = Page(html)
        texts_by_host[url[7:-1]].add(text := page.main_text()[0])
        for slot, digest in page.subtrees():
            texts_by_subtree[url[7:-1], slot, digest].add(text)
    site_wide = {
        key
        for key, texts in texts_by_subtree.items()
        if len(texts) >= max(4, 0.8 * len(texts_by_host[key[0]]))
    }
    slot_scores = Counter()
    for key in texts_by_subtree.keys() - site_wide:
        slot_scores[key[:2]] += len(texts_by_subtree[key]) * (
            1 if len(texts_by_subtree[key]) >= 4 else -1
        )
    expected = [
        (key[0], key[2], len(texts), key in site_wide)
        for key, texts in texts_by_subtree.items()
        if key in site_wide or (len(texts) >= 4 and slot_scores[key[:2]] >= 0)
    ]
    assert expected
    assert_same_rows(
        find_templates(frame(as_if_large, SCHEMAS["pages"], rows)).collect(), expected
    )


def test_removes_site_wide_text_from_article_tag_unless_it_is_most_of_the_content(
    small,
):
    unique_pages = [
        (
            i,
            "http://a.example.org/",
            f"<article><p>{generate_prose(i, 20)}<p>Follow us!</article>",
        )
        for i in range(6)
    ]
    variants = [
        (
            i,
            "http://b.example.org/",
            f"<article><p>{generate_prose(0, 20)}<p>Issue {i}</article>",
        )
        for i in range(6, 12)
    ]
    expected = [
        (i, generate_prose(i, 20) if i < 6 else f"{generate_prose(0, 20)} Issue {i}")
        for i in range(12)
    ]
    assert_same_rows(
        extract_main_text(frame(small, SCHEMAS["pages"], unique_pages + variants))
        .select("page_id", "text")
        .collect(),
        expected,
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>un<b>brok</B>en&nbsp;&amp;amp; &#233;<br>next\n line<P>a < b",
            "unbroken &amp; é next line a < b",
        ),
        (
            '<title>T</title><script>"</p><p>"</script><!-- <p>no --><style>p{}</style><p title="a>b">yes',
            "yes",
        ),
        (
            "<header>Site</header><article><header><h1>Title</h1></header>Body<footer>Tags</footer></article>",
            "Title Body",
        ),
        (
            "<article><h1>T</h1>One<div class='inlineAd'>Buy</div>two<form>Sign up</form><p hidden id=a>x</article>",
            "T One two",
        ),
        (
            "<article><h1>T</h1>Short</article><section id=comments><article>A far longer remark</article></section>",
            "T Short",
        ),
        (
            "<article>Teaser</article><article>The longer one is the story</article>",
            "The longer one is the story",
        ),
        (
            "<form><div class=has-sidebar><h1>T</h1><p>Body</p><div class=sidebar>x</div></div></form>",
            "T Body",
        ),
        (
            "<table><tr><td><a>Home</a> | <a>News</a><td><h1>Title</h1>The story<td>Weather</table>",
            "Title The story",
        ),
        (
            "<ul><li><a>Home</a><li><a>News</a></ul><p>Text with <a>a link</a> in it",
            "Text with a link in it",
        ),
        (
            "<div class=post><h1>T</h1><p>Brief</div><div>A reader had a lot more to say</div>",
            "T Brief",
        ),
        (
            "<div>Aside</div><div id=content><h2>Title</h2><p>No first heading</div>",
            "Title No first heading",
        ),
        (
            "<nav>Menu</nav><div class=ad>Buy</div><article></article><footer>End</footer>",
            "",
        ),
        (
            "<article><h1>T</h1>The whole story</article><article><h1>Next</h1>Teaser.</article>",
            "T The whole story",
        ),
        ("<article><h1>A</h1>one</article><article><h1>B</h1>two</article>", "A one"),
        (
            "<main><section><h1>A</h1>one</section><section><h1>B</h1>far more</section></main>x",
            "A one B far more",
        ),
        (
            "<div><div><h1>A</h1>one</div><div><h1>B</h1>far more</div></div><p>Imprint",
            "A one B far more",
        ),
        (
            "<div><h1>Logo</h1></div><div><h1>Title</h1>The story</div>",
            "Title The story",
        ),
        ('<article class="post comments-open"><h2>T</h2>Body</article>', "T Body"),
        (
            "<div class=content-sidebar-wrap><article><h2>T</h2>Body</article><div class=sidebar>x</div></div>",
            "T Body",
        ),
        (
            "<article><section id=social-history>Past</section><h2 id=related-work>Others</h2>"
            "<div class=share-buttons>Tweet</div><div class=post-comments>First!</div></article>",
            "Past Others",
        ),
        (
            "<main><h2><a href=/t>Linked title</a></h2><p>Body</main>",
            "Linked title Body",
        ),
        ("</div></p>stray<p>cut <a href='x", "stray cut"),
    ],
)
def test_extracts_main_text_from_single_page(html, text):
    assert Page(html).main_text()[0] == text


def test_character_references_of_any_length_are_decoded():
    html = f"<p>&#{'9' * 5000}; &#{'0' * 5000}65; &#x{'f' * 5000}; &#0; &#128512;"
    assert Page(html).main_text()[0] == "\ufffd A \ufffd \ufffd 😀"


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <b> </b> <li> <tr> <td> </td> <div> </div> <html> </html> <br> x".split()
        )
    )
)
def test_preserves_text_in_malformed_html(tokens):
    assert Page("".join(tokens)).main_text()[0].replace(" ", "") == "x" * tokens.count(
        "x"
    )


def test_handles_edge_case_rows(small):
    long_text = generate_prose(1, 60_000)
    rows = [
        (1, None, None),
        (None, "", ""),
        (2, "no host", "<div>" * 20_000 + long_text),
        *[(3, "http://a/", "<p>same")] * 9,
    ]
    extracted_df = extract_main_text(
        with_conflicting_columns(frame(small, SCHEMAS["pages"] + ", text int", rows))
    )
    texts = ["", "", " ".join(long_text.split()), *["same"] * 9]
    expected = [(*row, "extra", text) for row, text in zip(rows, texts)]
    assert_same_rows(
        extracted_df.select("page_id", "url", "html", "host", "text").collect(),
        expected,
    )


def test_empty_input(small):
    assert extract_main_text(frame(small, SCHEMAS["pages"], [])).collect() == []
