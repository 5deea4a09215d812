"""Extract the main text of web pages by pruning subtrees with low importance in the site's style tree.

The style tree gives no signal for hosts with few pages, or for ads whose text changes on every page, so
elements that the markup identifies as menus, footers, ads or comments are removed as well.
"""

from collections import Counter
from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    isnotnull,
    lower,
    regexp_extract,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from askmill.llm.dom import (
    TEXT_BLOCK_TAGS,
    HEADING_TAGS,
    TextBlock,
    Element,
    BoilerplateHint,
    Page,
    parse_page,
)
from askmill.llm.execution import store, make_text_udf, sanitize_text
from askmill.llm.style_tree import MIN_PAGES, style_tree

# Subtrees below this importance are noise. Inside an article, the threshold is scaled by IN_ARTICLE_FACTOR.
MIN_IMPORTANCE = 0.4
IN_ARTICLE_FACTOR = 0.25

# Text above this link density is navigation, unless it is in a declared article and has no boilerplate hint.
MAX_LINK_DENSITY = 0.6

# An article header block that is shorter than this and is not a sentence is treated as a byline or date.
MIN_LEAD_CHARACTERS = 80
_SENTENCE_TERMINATORS = tuple('.!?…。！？"”»')

# Paragraphs, lists and tables inside an article are kept even if their text repeats across pages.
_BODY_TEXT_TAGS = TEXT_BLOCK_TAGS | frozenset(
    "dl figure ol table tbody tfoot thead ul".split()
)


def extract_main_text(
    pages: DataFrame, min_pages: int = MIN_PAGES, min_importance: float = MIN_IMPORTANCE
) -> DataFrame:
    """Return one ``(page_id, url, text)`` row per row of ``pages(page_id, url, html)``, including duplicates.

    ``text`` is the article's blocks in document order, joined by blank lines, with character references
    decoded and whitespace collapsed. It is empty if the html is null or nothing remains. Extraction falls
    back to markup alone if the URL has no host or the style tree would leave the page empty. Page length
    and nesting depth are unlimited. Other columns are ignored, and empty input produces empty output.
    """
    pages_with_root = pages.select(
        "page_id",
        "url",
        host_root_node("url").alias("root"),
        sanitize_text("html").alias("html"),
    )
    noise_nodes = style_tree(
        pages_with_root.filter(isnotnull("root")), min_pages
    ).filter(col("importance") < min_importance)
    noise_list = collect_list(
        struct("node", (col("importance") / min_importance).alias("level"))
    )
    # Materialize so that Spark can broadcast the table if it is small, or else split a skewed host's partition.
    templates = store(
        noise_nodes.groupBy(col("root").alias("site")).agg(noise_list.alias("noise"))
    )

    def extract_batch(*columns: pa.Array) -> pa.Array:
        texts = [
            extract_page_text(
                parse_page(html, root or 0), dict(zip(nodes or (), scores or ()))
            )
            for html, root, nodes, scores in zip(
                *(column.to_pylist() for column in columns)
            )
        ]
        return pa.array(texts, pa.string())

    # Pages without a host match no template. Give them a hashed join key to avoid null-key skew.
    join_key = coalesce("root", xxhash64("page_id", "url"))
    text = make_text_udf(pages.sparkSession, extract_batch, "string")(
        "html", "root", "noise.node", "noise.level"
    )
    return pages_with_root.join(templates, join_key == col("site"), "left").select(
        "page_id", "url", text.alias("text")
    )


def host_root_node(url_column: str) -> Column:
    """Return the style tree root node id for a URL's host, or null if the URL has no host."""
    host = regexp_extract(
        lower(url_column), r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)", 1
    )
    return when(host != "", shiftrightunsigned(xxhash64(host), 1))


def extract_page_text(
    page: Page, noise_scores: Mapping[int, float] | None = None
) -> str:
    """Return the page's article text, excluding boilerplate elements and subtrees rooted at noise nodes.

    ``noise_scores`` maps each noise node to its importance as a fraction of the noise threshold.
    """
    blocks = (
        noise_scores and _select_article_blocks(page, noise_scores)
    ) or _select_article_blocks(page, {})
    return "\n\n".join(block.text for block in blocks)


def _select_article_blocks(
    page: Page, noise_scores: Mapping[int, float]
) -> list[TextBlock]:
    text_weights = Counter()
    for block in page.blocks:
        text_weights[block.element] += len(block.unlinked) * noise_scores.get(
            block.element.node, 1
        )
    boilerplate = _find_boilerplate_elements(page, text_weights)
    declared_article = _find_declared_article(page, boilerplate)
    article = declared_article or _find_main_container(page, text_weights, boilerplate)
    # Keep ancestors of the article regardless of boilerplate hints or noise, and of its title regardless of noise.
    article_ancestors = _with_ancestors([article])
    title_ancestors = _with_ancestors(_find_titles(page, noise_scores))
    exempt = _find_exempt_elements(page, noise_scores)

    removed = set()
    article_elements = {article}
    header_elements = set()
    for element in page.elements[1:]:
        parent = element.parent
        in_article = element.parent in article_elements
        if in_article:
            article_elements.add(element)
        if element in article_ancestors:
            continue
        if (
            parent in header_elements
            or element.tag == "header"
            or element.label.endswith(" header")
        ):
            header_elements.add(element)
        score = noise_scores.get(element.node, 1)
        is_noise = (
            score < IN_ARTICLE_FACTOR and element.tag not in _BODY_TEXT_TAGS
            if in_article
            else score < 1
        )
        # Content sections can have any word in their class or id, so a loose name alone is not enough to remove one.
        is_exempt = element in exempt and (in_article or element.tag == "section")
        if (
            parent in removed
            or (element in boilerplate and not is_exempt)
            or (is_noise and element not in title_ancestors)
        ):
            removed.add(element)

    def is_main_content(block: TextBlock) -> bool:
        element = block.element
        if element in removed or (declared_article and element not in article_elements):
            return False
        if element in header_elements:
            is_lead = len(block.text) >= MIN_LEAD_CHARACTERS or block.text.endswith(
                _SENTENCE_TERMINATORS
            )
            return element in article_elements and (
                element.tag in HEADING_TAGS or is_lead
            )
        return bool(declared_article) or len(block.unlinked) >= (
            1 - MAX_LINK_DENSITY
        ) * len(block.text)

    return list(filter(is_main_content, page.blocks))


def _find_boilerplate_elements(page: Page, text_weights: Counter) -> set[Element]:
    """Return the elements with a boilerplate hint, except wrappers around most of the page's text.

    Some sites wrap the whole page in a form, or name the page wrapper after a sidebar it also contains.
    """
    declared_boilerplate = {
        element
        for element in page.elements
        if element.mark == BoilerplateHint.DECLARED and element.tag != "form"
    }
    sizes = _sum_subtrees(page, text_weights, declared_boilerplate)
    title_ancestors = _with_ancestors(_find_titles(page, {}))
    article_ancestors = _with_ancestors(
        element for element in page.elements if element.is_article
    )
    text_ancestors = _with_ancestors(
        element for element in page.elements if element.tag in TEXT_BLOCK_TAGS
    )

    def is_page_wrapper(element: Element) -> bool:
        if (
            element in declared_boilerplate
            or 2 * sizes[element] <= sizes[page.elements[0]]
        ):
            return False
        if article_ancestors and element not in article_ancestors:
            return False
        if element.tag == "form":
            return element in article_ancestors or element in text_ancestors
        return element.mark == BoilerplateHint.LOOSE_NAME or element in title_ancestors

    return {
        element
        for element in page.elements
        if element.mark and not is_page_wrapper(element)
    }


def _find_declared_article(page: Page, boilerplate: set[Element]) -> Element | None:
    """Return the innermost element marked up as an article that holds most of the largest article's text."""
    sizes = _sum_subtrees(page, _sum_text_lengths(page, "text"), boilerplate)
    boilerplate_subtrees = set()
    for element in page.elements:
        if element in boilerplate or element.parent in boilerplate_subtrees:
            boilerplate_subtrees.add(element)
    articles = [
        element for element in page.elements if element.is_article and sizes[element]
    ]
    # Comments and teasers can be marked up as articles too, so articles within boilerplate are only a fallback.
    content_articles = [
        element for element in articles if element not in boilerplate_subtrees
    ]
    if not (
        candidates := content_articles
        or [
            element
            for element in articles
            if 2 * sizes[element] > sizes[page.elements[0]]
        ]
    ):
        return None
    article = outermost = max(candidates, key=sizes.get)
    subtree, candidates = {article}, set(candidates)
    for element in page.elements:
        if element.parent in subtree:
            subtree.add(element)
            if element in candidates and 2 * sizes[element] > sizes[outermost]:
                article = element
    return article


def _find_main_container(
    page: Page, text_weights: Counter, boilerplate: set[Element]
) -> Element | None:
    """Return the innermost container that holds most of the page's non-link, non-noise text."""
    sizes = _sum_subtrees(page, text_weights, boilerplate)
    path = [page.elements[0]]
    for element in page.elements:
        if (
            element.parent is path[-1]
            and element not in boilerplate
            and 2 * sizes[element] > sizes[path[0]]
        ):
            path.append(element)
    return next(
        (
            element
            for element in reversed(path)
            if element.tag in ("div", "form", "center")
        ),
        None,
    )


def _find_exempt_elements(
    page: Page, noise_scores: Mapping[int, float]
) -> set[Element]:
    """Return the ``LOOSE_NAME`` elements that are not noise nodes, are not link-heavy and contain no form."""
    candidates = {
        element
        for element in page.elements
        if element.mark == BoilerplateHint.LOOSE_NAME
        and element.node not in noise_scores
    }
    if not candidates:
        return candidates
    sizes, unlinked_sizes = (
        _sum_subtrees(page, _sum_text_lengths(page, field))
        for field in ("text", "unlinked")
    )
    candidates -= _with_ancestors(
        element for element in page.elements if element.tag == "form"
    )
    return {
        element
        for element in candidates
        if unlinked_sizes[element] >= (1 - MAX_LINK_DENSITY) * sizes[element]
    }


def _find_titles(page: Page, noise_scores: Mapping[int, float]) -> list[Element]:
    return [
        element
        for element in page.elements
        if element.tag == "h1" and element.node not in noise_scores
    ]


def _sum_text_lengths(page: Page, field: str) -> Counter:
    lengths = Counter()
    for block in page.blocks:
        lengths[block.element] += len(getattr(block, field))
    return lengths


def _sum_subtrees(
    page: Page, weights: Counter, excluded: set[Element] = frozenset()
) -> dict[Element, float]:
    """Sum the weights in each element's subtree. Excluded subtrees do not count toward their ancestors."""
    totals = {element: weights.get(element, 0) for element in page.elements}
    for element in page.elements[:0:-1]:
        if element not in excluded:
            totals[element.parent] += totals[element]
    return totals


def _with_ancestors(elements: Iterable[Element | None]) -> set[Element]:
    visited = set()
    for element in elements:
        while element and element not in visited:
            visited.add(element)
            element = element.parent
    return visited
