"""Tests that extraction keeps only the article text, using site-level repetition and page markup."""

import html
import math
import random
import re
import time
from itertools import product

import pytest

from flowcast.llm.dom import Page
from flowcast.llm.queries import page_texts
from flowcast.llm.style_tree import (
    IMPORTANCE_THRESHOLD,
    extract_main_text,
    main_text,
    build_site_style_trees,
)
from tests.llm.corpus import make_df, make_page, make_prose, read_table
from tests.support.compare import assert_result

STORY = "The trains ran on time all day, and nobody could say why."
LAYOUTS = [
    "<header>{menu}</header><main><article><h1>{title}</h1>{body}</article><section>{comments}</section></main>{fixed}",
    "<div>{menu}</div><div id=text><h1>{title}</h1><div class=ad>{advert}</div>{body}</div><div>{comments}</div>",
    "<div class=a>{menu}</div><div class=b><h2>{title}</h2>{body}</div><div class=c>{advert}{comments}</div>{fixed}",
    "<div>{menu}</div><div>{advert}</div><div><h1>{title}</h1>{divs}</div><div>{comments}</div><div>{fixed}</div>",
    "<table><tr><td>{menu}<td><h1>{title}</h1>{lines}<td>{advert}<tr><td>{comments}<tr><td>{fixed}</table>",
    "<div><h1>The Site</h1>{menu}</div><div><h2>{title}</h2><div>{body}</div><div>{fixed}</div></div><p>{advert}",
]


def extract_standalone_text(markup):
    return main_text(Page(markup), {}, {}, IMPORTANCE_THRESHOLD)


def make_site_df(spark, markups, host="a.example"):
    return make_df(
        spark,
        [
            make_page(n, f"http://{host}/{n}", markup)
            for n, markup in enumerate(markups)
        ],
        "pages",
    )


def collect_texts(df):
    return [row.text for row in df.orderBy("page_id").collect()]


def test_extracts_article_text_from_every_page(spark, corpus_dir):
    expected = []
    for row in read_table(corpus_dir, "pages"):
        article = "".join(
            re.findall("<article>(.*)</article>", row["html"] or "", re.DOTALL)
        )
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append(row | {"text": text, "n_chars": len(text)})
    assert_result(
        page_texts(spark, corpus_dir),
        "page_id bigint, url string, text string, n_chars bigint",
        expected,
    )


def test_learns_site_template_without_semantic_markup(spark):
    def render_page(page_id, paragraphs):
        return (
            "<div>Home Tickets Timetables</div>"
            f"<div><p>{'<p>'.join(paragraphs)}<div>Tell us what you think of this story</div></div>"
            f"<div><div>{make_prose(90, -1)}</div><div>{'xyzuvw'[page_id]}</div></div><div>Visitor {page_id}</div>"
        )

    stories = [
        [make_prose(12, 10 * n + k + 2) for k in range(1 + n % 3)] for n in range(6)
    ]
    pages = make_site_df(
        spark, [render_page(*id_and_story) for id_and_story in enumerate(stories)]
    )
    trees = build_site_style_trees(pages)
    assert collect_texts(extract_main_text(pages, trees)) == [
        " ".join(story) for story in stories
    ]

    new_page = [render_page(0, [STORY])]
    assert collect_texts(extract_main_text(make_site_df(spark, new_page), trees)) == [
        STORY
    ]
    assert (
        "Timetables"
        in collect_texts(
            extract_main_text(make_site_df(spark, new_page, "b.example"), trees)
        )[0]
    )


def test_importance_scores_match_entropy_formulas(spark):
    markups = ["<div><p>same</div>", "<div><p>same</div>", "<div><p>same<p>else</div>"]
    (tree,) = build_site_style_trees(make_site_df(spark, markups)).collect()
    importance_by_node = {
        node: values for node, *values in zip(tree.nodes, tree.content, tree.branch)
    }
    root, container, paragraphs = (
        importance_by_node[node] for node in Page(markups[0]).elements
    )

    content_entropy = 12 / 16 * math.log(3, 4)
    weighted_style_entropy = (1 - 0.9**2) * -(
        2 / 3 * math.log(2 / 3, 4) + 1 / 3 * math.log(1 / 3, 4)
    )
    assert paragraphs == pytest.approx([1 - content_entropy, 1 - content_entropy])
    assert (
        root[1]
        == pytest.approx(container[1])
        == 1 - content_entropy * (1 - weighted_style_entropy)
    )


def test_keeps_duplicate_page_content_and_shared_article_lines(spark):
    duplicate_pages = [f"<nav>Menu</nav><div><h1>Title</h1><p>{STORY}</div>"] * 9
    assert (
        collect_texts(extract_main_text(make_site_df(spark, duplicate_pages)))
        == [f"Title {STORY}"] * 9
    )
    overlapping_pages = [
        f"<article><h1>News</h1><p>{STORY}<p>{make_prose(20, n)}</article>"
        for n in range(9)
    ]
    assert collect_texts(extract_main_text(make_site_df(spark, overlapping_pages))) == [
        f"News {STORY} {make_prose(20, n)}" for n in range(9)
    ]


def test_extracts_articles_across_site_layouts(spark):
    rows, expected = [], []
    for site_id, (layout, n_pages) in enumerate(product(LAYOUTS, (2, 3, 40))):
        for _ in range(n_pages):
            rng = random.Random(len(rows))
            sizes = [6, *rng.choices(range(30, 90), k=rng.randint(1, 9))]
            title, *body = (
                make_prose(size, rng.random(), words_per_line=size) for size in sizes
            )
            comments = [make_prose(25, rng.random()) for _ in range(rng.randrange(5))]
            parts = {
                "title": title,
                "body": "".join(f"<p>{text}</p>" for text in body),
                "divs": "".join(f"<div>{text}</div>" for text in body),
                "lines": "<br><br>".join(body),
                "menu": " ".join(
                    f"<a href=/>{word}</a>" for word in make_prose(6, site_id).split()
                ),
                "fixed": make_prose(40, site_id + 0.5),
                "advert": make_prose(12, rng.randrange(20)),
                "comments": "".join(
                    f"<div><b>Reader</b><p>{text}</div>" for text in comments
                ),
            }
            rows.append(
                make_page(
                    len(rows), f"http://site{site_id}.example/", layout.format(**parts)
                )
            )
            expected.append(" ".join([title, *body]))
    assert collect_texts(extract_main_text(make_df(spark, rows, "pages"))) == expected


@pytest.mark.parametrize(
    "furniture",
    [
        "<nav><p>Menu</nav>",
        "<aside>More stories</aside><footer>Imprint</footer>",
        "<form><label>Name</label><textarea><p>Your text</textarea><button>Send</button></form>",
        f"<section id=readerComments><article><p>{STORY * 5}</article></section>",
        "<div class='box ad-slot'>Buy now</div><p class=\"cookie_notice\">We use cookies</p>",
        "<div role=dialog>Hello</div><p hidden>Secret<p style='display: none'>Secret</p>",
        "<SCRIPT>if (a < b) write('</p></article><p>x')</SCRIPT ><style>p > a {}</style><noscript>Enable it</noscript>",
        "<!-- <p>Draft</p> --><?php echo 1 ?><svg><title/><text>Logo</text></svg><svg/>",
    ],
)
def test_removes_boilerplate_inside_and_outside_article(furniture):
    article = f"<article><header><h1>Title</h1></header><p>{STORY}</p>{furniture}<p>The end.</article>"
    assert extract_standalone_text(
        f"<title>Site</title><header><h1>Site</h1></header>{article}{furniture}<p>Unnamed teaser"
    ) == (f"Title {STORY} The end.")


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("", ""),
        ("<nav>Only a menu</nav>", ""),
        ("  plain \n\t text, 1 < 2 & 3 > 2 ", "plain text, 1 < 2 & 3 > 2"),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#x1F600;&nbsp;&copy &unknown;",
            "<b> &amp; é😀 © &unknown;",
        ),
        ("<p>un<b>bro</b>ken<br>next<p title='a > b'>last", "unbroken next last"),
        (
            "<ul><li>a<ul><li>b<li>c</ul>d<li>e</ul><table><tr><td>f<td>g<tr><td>h</table>",
            "a b c d e f g h",
        ),
        ("</div></p><div>a</span></section>b</div>c<p class='cut off", "a b c"),
        (
            "<div><a href=/>Home</a> | <a href=/a>About</a></div><p>Read <a href=/b>this</a> first",
            "Read this first",
        ),
        (
            "<article><p>See:<ul><li><a href=/>Only a link</a></ul></article>",
            "See: Only a link",
        ),
        (
            "<form><div class=sidebar-layout><main><p>Text</main><div>Side</div></div></form>",
            "Text",
        ),
        (
            f"<article class=comments-open><h1>Title</h1></article><footer>{STORY}</footer>",
            "Title",
        ),
        (
            "<p>a <span class=ad><span>x</span>y</span>b<span hidden>z<p>c<pre><span class=comment># d",
            "a b c # d",
        ),
        (
            "<header><h1>Site</h1></header><div class=post><header><h1>Title</h1></header><p>Text</div>",
            "Title Text",
        ),
        ("<div class='has-sidebar tag-ads'><p>Text</div>", "Text"),
        (
            f"<div class=x><h1>Title</h1><p>{STORY}</div><div class=y><p>First!</div>",
            f"Title {STORY}",
        ),
    ],
)
def test_parses_markup_like_a_browser(markup, text):
    assert extract_standalone_text(markup) == text


@pytest.mark.parametrize(
    "unit",
    ["<div>x", "<a b='", "<!--", "<script>", "</p>", "<", "<p a=\"'", "<h1><article>x"],
)
def test_handles_pathological_markup_in_linear_time(unit):
    start_time = time.process_time()
    extract_standalone_text(unit * 30_000)
    assert time.process_time() - start_time < 5
