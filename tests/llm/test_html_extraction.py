import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.html_blocks import parse_page
from martwright.llm.html_extraction import extract_main_text, extract_site_texts
from martwright.llm.html_template import infer_template
from martwright.session import literal_frame
from tests.llm.corpora import (
    collect_sorted_rows,
    prose,
    with_conflicting_columns,
    generate_words,
)


def generate_article(rng):
    blocks = [
        prose(rng, 5),
        *(prose(rng, rng.randint(8, 70)) for _ in range(rng.randint(1, 6))),
    ]
    return f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{b}" for b in blocks[1:]), "\n".join(
        blocks
    )


def generate_unlabelled_page(rng):
    """Generate a page without semantic markup, so extraction must rely on template inference."""
    body, text = generate_article(rng)
    menu = "".join(
        f'<li><a href="/{word}">{word}</a>' for word in generate_words(rng, 4)
    )
    return (
        f"<body><div>The Made-Up Gazette</div><div><ul>{menu}</ul></div>"
        f"<div>{body}<div>Tell your friends about this story</div></div>"
        f"<div>{prose(rng, 6)}</div><div>All rights reserved</div>"
    ), text


def generate_labelled_page(rng):
    body, text = generate_article(rng)
    comments = "".join(
        f"<article><p>{prose(rng, 90)}</article>" for _ in range(rng.randint(0, 5))
    )
    return (
        f'<html><head><title>T</title><script>s="</p>"</script><body class="has-sidebar">'
        f'<header>{prose(rng, 4)}</header><div class="cookie-notice"><p>{prose(rng, 30)}</div>'
        f'<main><article>{body}<div class="ad">{prose(rng, 9)}</div></article>'
        f'<section id="comments">{comments}</section></main><aside>{prose(rng, 50)}</aside>'
        f"<form><label>Name</label><input></form><footer>{prose(rng, 8)}</footer>"
    ), text


def test_template_extracts_article_from_unlabelled_markup(rng):
    markup, texts = zip(*(generate_unlabelled_page(rng) for _ in range(12)))
    assert extract_site_texts(markup) == list(texts)
    assert "Tell your friends" in extract_site_texts(markup[:1])[0]


@pytest.mark.parametrize("count", [1, 2, 3, 30])
def test_removes_labelled_boilerplate_for_any_page_count(rng, count):
    markup, texts = zip(*(generate_labelled_page(rng) for _ in range(count)))
    assert extract_site_texts(markup) == list(texts)


@pytest.mark.parametrize(
    "layout",
    [
        "<article><header>{title}<p>By {name}</header>{body}</article>",
        "<div><div>{title}</div><div>{body}</div></div><div>All rights reserved</div>",
        "<article>{title}{body}<section><h3>Comments</h3>{replies}</section></article>",
        "<div>{title}{body}<h3>Kommentare</h3>{replies}</div>",
    ],
)
def test_keeps_separate_title_and_removes_unlabelled_comments(rng, layout):
    markup, texts = [], []
    for html, text in (generate_article(rng) for _ in range(20)):
        title, closing_tag, body = html.partition("</h1>")
        replies = "".join(
            f"<div><p>{prose(rng, 20)}</div>" for _ in range(rng.randint(0, 4))
        )
        parts = {
            "title": title + closing_tag,
            "name": prose(rng, 2),
            "replies": replies,
        }
        markup.append(layout.format(body=body, **parts))
        texts.append(text)
    assert extract_site_texts(markup) == texts


def test_keeps_comments_section_unique_to_one_article(rng):
    bodies, texts = map(list, zip(*(generate_article(rng) for _ in range(20))))
    bodies[0] += "<h2>Comments</h2><p>They start with a hash."
    texts[0] += "\nComments\nThey start with a hash."
    assert (
        extract_site_texts([f"<article>{body}</article>" for body in bodies]) == texts
    )


def test_keeps_text_shared_across_article_versions(rng):
    body, text = generate_article(rng)
    markup = [
        f"<nav>{n}</nav><article>{body}<p>Version {n}</article>" for n in range(10)
    ]
    assert extract_site_texts(markup) == [f"{text}\nVersion {n}" for n in range(10)]


def test_rejects_equivalence_class_with_inconsistent_order():
    parts = ["<ul><li>x</li></ul>", "<ol><li>y</li></ol>"]
    pages = [
        parse_page(html) for html in ["".join(parts), "".join(parts[::-1])] * 2 + [""]
    ]
    assert [nodes[0].tag for nodes in infer_template(pages).roles] == ["html"]


def test_keeps_more_frequent_of_two_interleaved_equivalence_classes():
    first = "<h2></h2><h4></h4>"
    second = "<h3></h3><h5></h5>"
    markup = ["<h2></h2><h3></h3><h4></h4><h5></h5>"] * 3 + [first, first, second]
    template = infer_template([parse_page(html) for html in markup])
    assert sorted(nodes[0].tag for nodes in template.roles) == ["h2", "h4", "html"]


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p> a\n\t b &amp;amp; &#x1F600;&lt;i&gt; <b>c</b>d<br>e",
            "a b &amp; 😀<i> cd\ne",
        ),
        ("<article><p><b>one<br><p>two</p></b></i></article>", "one\ntwo"),
        ("<p>a<!-- <p>no --><span class=ad>b<span>c</span>d</span>e<p hidden>f", "ae"),
        (
            "<form><h1>Title</h1><p>A form wraps it all.</form>",
            "Title\nA form wraps it all.",
        ),
        (
            '<p>a<h2 id="related-work">Related work</h2><h2 class="ad">b</h2>',
            "a\nRelated work",
        ),
        (
            '<pre><code><span class="comment"># why</span> x = 1</code></pre>',
            "# why x = 1",
        ),
        (
            '<article class="tag-cookies category-social comments-open">Bake</article>',
            "Bake",
        ),
        ("plain 1 < 2", "plain 1 < 2"),
        ("<p>fish &chips <", "fish &chips <"),
        ("<p>R&amp", "R&"),
        ('<p>cut off <a href="/wh', "cut off"),
        ("<p>a<!-->b<!--->c<!-- cut <b>off", "abc"),
        pytest.param("<div>" * 5000 + "deep", "deep", id="deep"),
        pytest.param("text" + "<a " * 100_000, "text", id="endless tag"),
        pytest.param("text" + "<!--x>" * 100_000, "text", id="endless comment"),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'1' * 5000};", "A\ufffd", id="long references"
        ),
    ],
)
def test_extracts_text_blocks(html, text):
    assert extract_site_texts([html]) == [text]


FRAGMENTS = "<p> </p> <div> </div> <li> <td> <tr> <b> </b> </html> <svg> <![ <!-- < &# x y".split()


@settings(deadline=None)
@given(
    st.lists(st.lists(st.sampled_from([*FRAGMENTS, "<a href>", "</a>"])).map("".join))
)
def test_malformed_html_never_raises(markup):
    assert len(extract_site_texts(markup)) == len(markup)


def test_splits_large_host_and_handles_edge_case_rows(spark, rng):
    long_text = prose(rng, 50_000)
    rows = [
        (n, f"http://big.example/{n}", *generate_unlabelled_page(rng))
        for n in range(200)
    ]
    rows += [(300, "http://small.example/", *generate_labelled_page(rng))] * 3
    rows += [
        (301, None, None, ""),
        (None, "", "", ""),
        (302, "no host", f"<p>{long_text}", long_text),
    ]
    pages_df = literal_frame(
        spark, [row[:3] for row in rows], "page_id long, url string, html string"
    )
    extracted_df = extract_main_text(
        with_conflicting_columns(pages_df), group_bytes=50_000
    )
    assert collect_sorted_rows(extracted_df) == collect_sorted_rows(
        (page_id, url, text) for page_id, url, _, text in rows
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []
