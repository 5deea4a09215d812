import html
import math
import random
import re
from collections import Counter, defaultdict
from statistics import mean
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64

from askmill.llm import dom, queries
from askmill.llm.dom import parse_page
from askmill.llm.extraction import extract_main_text, extract_page_text
from askmill.llm.style_tree import style_tree
from askmill.operators.joins import HotKeys
from tests.llm.corpus import (
    bag,
    generate_long_text,
    generate_text,
    with_conflicting_columns,
)

FRAGMENTS = [
    "<p>",
    "</p>",
    "<div class=",
    "ad>",
    "</div>",
    "<article>",
    "<!--",
    "-->",
    "<script>",
    "<![",
    "&#",
    "x ",
    "<",
    "<li>",
]


def pages(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(3)
    )


def make_non_semantic_page(number: int) -> str:
    """A page on which nothing but repetition tells the template from the article."""
    return (
        f"<div>Welcome to our site<div>Visitor {number * 17}</div></div>"
        f"<div><h2>{generate_text(number, 4)}</h2><p>{generate_text(number + 100, 30)}</p><p>A line that all articles have.</p>"
        "<div>Please tell your friends.</div></div><div><p>Printed on recycled electrons.</p></div>"
    )


def make_article_text(number: int) -> str:
    return f"{generate_text(number, 4)}\n\n{generate_text(number + 100, 30)}\n\nA line that all articles have."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<title>T</title><style>p{}</style><script>a='</p>'</script><p>One<!-- c --><p>Two",
            "One\n\nTwo",
        ),
        (
            "<p> a\n\t<b>b</b>c&nbsp;<br>&lt;d&gt; &amp;amp; &#233;&am </p>",
            "a bc <d> &amp; é&am",
        ),
        (
            "<header>Site</header><nav>Menu</nav><div class=top-ad>Ad</div><p>Text</p><footer>End</footer>",
            "Text",
        ),
        (
            "<p>Out</p><article><header><h1>Title</h1><p>By me</p></header><p>In</p><form>Go</form></article>",
            "Title\n\nIn",
        ),
        (
            "<main><article>Short</article><div id=comments><article>A longer comment</article></div></main>",
            "Short",
        ),
        (
            "<form><div class='has-sidebar'><article>Text</article><aside>Side</aside></div></form>",
            "Text",
        ),
        (
            "<ul><li><a href=/>Home</a><li>One<li>Two <a href=/>x</a></ul><p hidden>No</p>",
            "One\n\nTwo x",
        ),
        (
            "<p>Kept <span class=share>Share</span>whole<span class=ad>open</p><p>Next</p>",
            "Kept whole\n\nNext",
        ),
        ("<div>" * 5000 + "Deep", "Deep"),
        ("<article>" * 20_000 + "</li>" * 20_000 + "Deep", "Deep"),
        (
            "<article><p>A long opening</p><section id=related-work>Others</section><div id=social-history>Past</div>"
            "<div class=related-reading><a href=/x>More</a></div><div class=share-bar>Share</div></article>",
            "A long opening\n\nOthers\n\nPast",
        ),
        (
            "<article><pre>x <span class='token comment'># why</span></pre></article>",
            "x # why",
        ),
        (
            "<div class=content-sidebar-wrap><p>The text</p><div class=sidebar>Side</div></div>",
            "The text",
        ),
        (
            "<div class=sidebar-left><h1>Title</h1><p>Text</p></div><p class=cookie-law-info>OK?</p>",
            "Title\n\nText",
        ),
        ("<form><nav>Menu</nav><p>The text</p></form>", "The text"),
        (
            "<article>Short</article><form><p>Leave a much longer reply</p></form>",
            "Short",
        ),
        (
            "<p>Short</p><div class=post-comments><p>A much longer comment</p></div>",
            "Short",
        ),
        (
            "<article><header><h1>T</h1><p>Lead paragraph.</p></header>Text</article>",
            "T\n\nLead paragraph.\n\nText",
        ),
    ],
    ids=range(18),
)
def test_markup_alone(page, text):
    assert extract_page_text(parse_page(page)) == text


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join))
def test_broken_markup_is_read_without_error(page):
    assert "\n\n\n" not in extract_page_text(parse_page(page))


def test_the_tree_removes_a_site_s_template_and_only_that_site_s(spark):
    rows = [
        (number, f"https://Site.example/{number}", make_non_semantic_page(number))
        for number in range(12)
    ]
    rows += [
        (20, "https://other.example/", make_non_semantic_page(20)),
        (21, None, make_non_semantic_page(21)),
    ]
    texts = {
        row.page_id: row.text for row in extract_main_text(pages(spark, rows)).collect()
    }
    assert [texts[number] for number in range(12)] == [
        make_article_text(number) for number in range(12)
    ]
    assert all(
        make_article_text(number) in texts[number] and "Welcome" in texts[number]
        for number in (20, 21)
    )


def make_varying_template_page(number: int) -> str:
    """Nothing but boxes. The menu's every word varies, and so does part of the footer."""
    menu = "".join(
        f'<div><a href="/{word}">{word}</a></div>'
        for word in generate_text(number + 500, 4 + number % 2).split()
    )
    slogan = ["Made with care", "Served with love"][number % 2]
    return (
        f"<div>{menu}</div><div><h2>{generate_text(number, 4)}</h2><p>{generate_text(number + 100, 30)}</p>"
        f"<p>A line that all articles have.</p>{'<p></p><ul></ul>' * (number % 3 == 0)}</div>"
        f"<div><p>{slogan} by Example Ltd in {generate_text(number + 900, 1)}. All rights reserved. Took {number} ms.</p></div>"
    )


def reference_importances(
    htmls: list[str], min_pages: int = 4
) -> dict[int, tuple[float, float, float]]:
    """Each judged node's presentation, content and importance, straight from their definitions."""
    styles = defaultdict(lambda: defaultdict(set))
    features = defaultdict(lambda: defaultdict(set))
    words = Counter()
    below = defaultdict(set)
    for number, page in enumerate(map(parse_page, set(htmls))):
        links = defaultdict(list)
        for element in page.elements:
            styles[element.node][number] |= set(element.children)
        for block in page.blocks:
            node = (above := block.element).node
            links[node] += block.links
            features[node][number] |= {
                *block.unlinked.lower().split(),
                *enumerate(links[node]),
            }
            words[node] += len(block.text.split())
            while above:
                below[above.node].add(node)
                above = above.parent

    def is_judged(node: int) -> bool:
        return len(styles[node]) >= min_pages and 100 * len(styles[node]) > len(
            set(htmls)
        )

    def surprise(node: int, found: list) -> float:
        size, holders = len(styles[node]), Counter(found)
        return mean(
            min(1, math.log(size / holders[feature], min(size, 100)))
            for feature in found
        )

    def own_content(node: int) -> float:
        return (
            surprise(node, [one for page in features[node].values() for one in page])
            if is_judged(node)
            else 1
        )

    results = {}
    for node in filter(is_judged, below):
        presentation = surprise(node, list(map(frozenset, styles[node].values())))
        content = sum(words[part] * own_content(part) for part in below[node]) / sum(
            map(words.get, below[node])
        )
        weight = 0.9 ** min(len(styles[node]), 100) ** presentation
        results[node] = (
            presentation,
            content,
            (1 - weight) * presentation + weight * content,
        )
    return results


def test_importances_equal_their_definitions_also_when_a_hot_host_is_counted_in_parts(
    spark, monkeypatch
):
    generator = random.Random(0)
    htmls = [
        make_varying_template_page(number) + "<h3>Rare</h3>" * (number < 3)
        for number in generator.choices(range(200), k=250)
    ]
    rows = spark.createDataFrame(
        [(0, page) for page in htmls], "root long, html string"
    )
    hot = HotKeys({rows.select(xxhash64("root")).first()[0]: 4})
    monkeypatch.setattr("askmill.llm.style_tree.find_hot_keys", lambda *arguments: hot)
    expected = {
        node: pytest.approx(values, abs=1e-9)
        for node, values in reference_importances(htmls).items()
    }
    assert {row.node: row[3:] for row in style_tree(rows).collect()} == expected


def test_the_tree_alone_removes_menus_and_footers_whose_wording_varies_at_any_depth(
    spark,
):
    hosts = {
        "shallow": ("", ""),
        "deep": ("<div>" * 500, ""),
        "closed": ("<div>" * 500, "</div>" * 500),
    }
    rows = [
        (
            number,
            f"https://{host}.example/",
            f"{opening}{make_varying_template_page(number)}{closing}",
        )
        for host, (opening, closing) in hosts.items()
        for number in [*range(12), *[0] * 100]
    ]
    assert all(
        row.text == make_article_text(row.page_id)
        for row in extract_main_text(pages(spark, rows)).collect()
    )
    assert "Example Ltd" in extract_page_text(parse_page(make_varying_template_page(0)))


def test_an_article_keeps_its_numbers_and_their_fixed_wording(spark):
    def parts(number: int) -> list[str]:
        return [
            generate_text(number, 30),
            "Goals",
            str(number),
            str(7 * number),
            f"Final score: {number} to {number % 3}",
        ]

    layout = "<article><p>{}</p><table><tr><th>{}<td class=num>{}<td class=num>{}</table><p class=result>{}</article>"
    rows = [
        (number, "https://site.example/", layout.format(*parts(number)))
        for number in range(8)
    ]
    assert all(
        row.text == "\n\n".join(parts(row.page_id))
        for row in extract_main_text(pages(spark, rows)).collect()
    )


def test_copies_and_odd_rows_keep_their_text(spark):
    long = generate_long_text()
    rows = [(1, "http://copies.example/", "<p>The only page</p>")] * 6
    rows += [
        (2, "http://a.example/", None),
        (None, None, ""),
        (4, "no url", f"<p>{long}"),
        (5, "http://a.example/", "plain"),
    ]
    expected = ["The only page"] * 6 + ["", "", long, "plain"]
    assert bag(extract_main_text(pages(spark, rows)).collect()) == bag(
        (*row[:2], text) for row, text in zip(rows, expected)
    )
    assert extract_main_text(pages(spark, [])).count() == 0


def test_the_sample_pages_give_their_articles(spark, sample_dir):
    def article(page: str) -> str:
        blocks = re.split(
            "</?p>|</?h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<b>|<br>", " ", block)).split())
                    for block in blocks
                ),
            )
        )

    rows = spark.read.parquet(f"{sample_dir}/pages.parquet").collect()
    expected = [
        (row.page_id, row.url, article(row.html), len(article(row.html)))
        for row in rows
    ]
    assert bag(queries.page_texts(spark, sample_dir).collect()) == bag(expected)


MARKUP = [
    *"<p> </p> <P> <li> <br> <br/> <article> </article> </div> </a> <script> </script> <title> </title>".split(),
    *(
        "<!--",
        "-->",
        "<",
        ">",
        '"',
        "text ",
        "&amp;",
        "\n",
        "</p >",
        '<a href="/x">',
        '<a href="">',
        "<a href>",
    ),
    *(
        '<div class="ad">',
        "<div class=ad>",
        '<div id="a" id="b c">',
        '<div class="&#97;d">',
        '<span hidden="">',
    ),
]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(MARKUP), max_size=25).map("".join))
def test_plain_tags_read_as_the_general_parser_reads_them(html):
    def outline() -> tuple[list, list]:
        page = parse_page(html)
        elements = [
            (element.node, element.label, element.mark) for element in page.elements
        ]
        return elements, [
            (block.text, block.element.node, block.unlinked, block.links)
            for block in page.blocks
        ]

    never = re.compile("(?!)")
    with patch.multiple(dom, _PLAIN_START=never, _PLAIN_END=never):
        general = outline()
    assert outline() == general
