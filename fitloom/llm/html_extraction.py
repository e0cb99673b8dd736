"""Extract the main text of web pages by scoring their element trees.

Each paragraph is scored by length and comma count, and its score propagates to its ancestors with
decreasing weight. An element's score is discounted by its link density and weighted by keywords in
its class and id. The top-scoring container is kept, along with siblings that score well or look
like prose. Descendants named like boilerplate are kept only if they contain enough prose.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.llm.batches import limit_arrow_batch_size
from fitloom.llm.html_tree import (
    BLOCK_TAGS,
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Element,
    TextBlock,
    parse_html,
)

# Semantic tags and ARIA roles that mark boilerplate around the article.
BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
BOILERPLATE_ROLES = {
    "alert",
    "alertdialog",
    "banner",
    "complementary",
    "contentinfo",
    "dialog",
    "form",
    "menu",
    "menubar",
    "navigation",
    "search",
}
# Class, id and microdata keywords that indicate reader comments, ads and notices.
NON_CONTENT_KEYWORDS = {
    "ad",
    "ads",
    "advert",
    "advertisement",
    "advertising",
    "adverts",
    "breadcrumb",
    "breadcrumbs",
    "comment",
    "commentlist",
    "comments",
    "consent",
    "cookie",
    "cookies",
    "disqus",
    "gdpr",
    "modal",
    "newsletter",
    "notice",
    "pager",
    "pagination",
    "popup",
    "promo",
    "related",
    "replies",
    "reply",
    "respond",
    "share",
    "sharing",
    "signup",
    "social",
    "sponsor",
    "sponsored",
    "subscribe",
}
# Keywords for page regions. These often also appear in the names of whole-page wrappers.
PAGE_REGION_KEYWORDS = {
    "banner",
    "footer",
    "header",
    "masthead",
    "menu",
    "nav",
    "navbar",
    "navigation",
    "sidebar",
    "toolbar",
    "widget",
}
# Keywords from the sets above that can also end ordinary topic names, such as "market-share".
AMBIGUOUS_KEYWORDS = {
    "advertising",
    "consent",
    "cookie",
    "cookies",
    "header",
    "menu",
    "notice",
    "related",
    "reply",
    "respond",
    "share",
    "sharing",
    "social",
    "sponsor",
    "widget",
}
# Keywords that only describe a container's layout or position.
GENERIC_LAYOUT_KEYWORDS = {
    "area",
    "articles",
    "bar",
    "block",
    "body",
    "bottom",
    "box",
    "buttons",
    "container",
    "content",
    "fixed",
    "inner",
    "item",
    "left",
    "links",
    "list",
    "posts",
    "right",
    "section",
    "site",
    "slot",
    "sticky",
    "text",
    "thread",
    "top",
    "unit",
    "wrap",
    "wrapper",
}
# Tags and keywords that indicate the article itself.
ARTICLE_TAGS = {"article", "main"}
ARTICLE_KEYWORDS = {"article", "content", "entry", "main", "post", "story"}
# Containers that only ever hold part of an article.
ARTICLE_FRAGMENT_TAGS = {
    "blockquote",
    "dl",
    "figure",
    "ol",
    "table",
    "tbody",
    "tr",
    "ul",
} | PARAGRAPH_TAGS

# Score multipliers for names that indicate non-content, indicate a page region, or only mention either.
FOREIGN_WEIGHT = 0.01
REGION_WEIGHT = 0.1
MENTION_WEIGHT = 0.5
COMMAS = ",，、،"
ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 4, 1 / 8)
ARTICLE_BONUS = 2.0
SIBLING_SCORE_RATIO = 0.2
SENTENCE_SCORE = 1.5
# For containers penalized by name: the minimum score to be a candidate and minimum prose to be kept.
MIN_UNLIKELY_CANDIDATE_SCORE = 0.5
MIN_UNLIKELY_CANDIDATE_PROSE = 0.25
MAX_PROSE_LINK_DENSITY = 0.33
MIN_MENU_LINK_DENSITY = 0.75
# Names like "has-sidebar" and "comments-open" describe an element's state or context, not its role.
_QUALIFIER_PATTERN = re.compile(
    r"\b(?:has|with|without|no|and|tag|category)[-_]\S*"
    r"|\b(?:ads?|comments|share|sharing)[-_](?:closed|disabled|enabled|free|open)\b"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass
class _Paragraph:
    owner: Element
    text: str
    link_chars: int

    @cached_property
    def points(self) -> float:
        comma_count = sum(map(self.text.count, COMMAS))
        return min(len(self.text) / 25, 1) + len(self.text) / 100 + comma_count


def extract_main_text(
    pages: DataFrame, html_col: str = "html", text_col: str = "text"
) -> DataFrame:
    """Add `text_col` by applying `extract_article_text` to each full page, without a shuffle.

    Null HTML produces an empty string. Duplicate rows and other columns pass through, except that
    an existing `text_col` is replaced. Empty input produces an empty result.
    """
    limit_arrow_batch_size(pages.sparkSession)

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article_text(html or "") for html in batch.to_pylist()],
            pa.string(),
        )

    extract_udf = F.arrow_udf(extract_batch, "string")
    return pages.withColumn(text_col, extract_udf(F.make_valid_utf8(html_col)))


def extract_article_text(html: str) -> str:
    """Return the article text, one line per block, with entities decoded and whitespace collapsed.

    Malformed or truncated markup and any nesting depth are supported. Ties go to the first
    container. A page with only boilerplate, such as menus and notices, produces an empty string.
    """
    elements, blocks = parse_html(html)
    paragraphs = _build_paragraphs(blocks, _find_semantic_boilerplate(elements))
    tree = _ScoredTree(elements, paragraphs)
    top_candidate = max(elements, key=tree.scores.__getitem__)
    if not tree.scores[top_candidate]:
        return ""
    content_root = _expand_to_article(top_candidate)
    candidate_path = {top_candidate, *_iter_ancestors(top_candidate)}

    def is_continuation(sibling: Element) -> bool:
        is_fragment = (
            sibling.tag in ARTICLE_FRAGMENT_TAGS
            and content_root.tag not in ARTICLE_TAGS
        )
        is_peer = (
            content_root.tag not in ARTICLE_TAGS or sibling.tag == content_root.tag
        )
        has_high_score = (
            tree.scores[sibling] >= SIBLING_SCORE_RATIO * tree.scores[content_root]
        )
        is_prose = tree.link_density(sibling) <= MAX_PROSE_LINK_DENSITY
        return (is_fragment or (is_peer and has_high_score)) and is_prose

    def is_menu(element: Element) -> bool:
        """Treat a link-dense container as a menu, even if unmarked, unless the root is `<article>`."""
        is_eligible = (
            element.tag not in PARAGRAPH_TAGS and content_root.tag != "article"
        )
        return is_eligible and tree.link_density(element) >= MIN_MENU_LINK_DENSITY

    selected = {content_root}
    in_article = _is_article(content_root)
    for element in elements[1:]:
        is_inside = element.parent in selected and not (
            element.parent is content_root and is_menu(element)
        )
        is_candidate = is_inside or (
            element.parent is content_root.parent and is_continuation(element)
        )
        if is_candidate and (
            element in candidate_path or tree.outweighs_name(element, in_article)
        ):
            selected.add(element)
    return "\n".join(
        paragraph.text for paragraph in paragraphs if paragraph.owner in selected
    )


class _ScoredTree:
    """Per-element content `scores` and the text metrics they are derived from."""

    def __init__(self, elements: list[Element], paragraphs: list[_Paragraph]):
        self.chars, self.link_chars, self.prose, self.headlines = (
            Counter() for _ in range(4)
        )
        for paragraph in paragraphs:
            owner = paragraph.owner
            self.chars[owner] += len(paragraph.text)
            self.link_chars[owner] += paragraph.link_chars
            self.prose[owner] += 0 if owner.tag in HEADING_TAGS else paragraph.points
            self.headlines[owner] += owner.tag == "h1"
        for element in reversed(elements[1:]):
            if element in self.chars:
                for metric in (self.chars, self.link_chars, self.prose, self.headlines):
                    metric[element.parent] += metric[element]
        self.weights = self._name_weights(elements)
        self.scores = self._scores(elements, paragraphs)

    def link_density(self, element: Element) -> float:
        return self.link_chars[element] / (self.chars[element] or 1)

    def outweighs_name(self, element: Element, in_article: bool) -> bool:
        """Return whether an element has enough non-link prose to offset its name penalty, or is a title."""
        weight = self.weights.get(element, 1)
        is_title = in_article if self.headlines[element] else not self.prose[element]
        if weight == 1 or (is_title and weight > FOREIGN_WEIGHT):
            return True
        prose_score = min(self.prose[element] / SENTENCE_SCORE, 1) * (
            1 - self.link_density(element)
        )
        return weight * prose_score >= MIN_UNLIKELY_CANDIDATE_PROSE

    def _name_weights(self, elements: list[Element]) -> dict[Element, float]:
        """Compute container weights from their class, id and microdata names.

        Headings, inline elements, and the main element and its ancestors are exempt, as are page
        regions that contain an article and most of the prose.
        """
        contains_main = _collect_with_ancestors(elements, filter(_is_main, elements))
        contains_article = _collect_with_ancestors(
            elements, (node for node in elements if node.tag == "article")
        )
        weights = {}
        for element in elements:
            is_container = element.tag in BLOCK_TAGS and element.tag not in HEADING_TAGS
            if is_container and element.attributes and element not in contains_main:
                weight = min(
                    map(_get_name_weight, _tokenize_element_names(element)), default=1
                )
                has_most_prose = 2 * self.prose[element] > self.prose[elements[0]]
                if not (
                    weight > FOREIGN_WEIGHT
                    and has_most_prose
                    and element in contains_article
                ):
                    weights[element] = weight
        return weights

    def _scores(self, elements: list[Element], paragraphs: list[_Paragraph]) -> Counter:
        """Score containers. Descendants inherit non-content and region weights, but not mention weights."""
        inherited_weights = {None: 1.0}
        for element in elements:
            weight = self.weights.get(element, 1)
            propagated_weight = weight if weight < MENTION_WEIGHT else 1
            inherited_weights[element] = (
                inherited_weights[element.parent] * propagated_weight
            )

        raw_scores = Counter()
        for paragraph in paragraphs:
            owner = paragraph.owner
            points = paragraph.points * inherited_weights[paragraph.owner]
            container = owner.outer_block if owner.tag in PARAGRAPH_TAGS else owner
            for ancestor_weight in ANCESTOR_SCORE_WEIGHTS:
                if container is not None:
                    raw_scores[container] += ancestor_weight * points
                    container = container.outer_block

        scores = Counter()
        for element, points in raw_scores.items():
            score = points * (1 - self.link_density(element))
            score *= ARTICLE_BONUS if _is_article(element) else 1
            score *= (
                MENTION_WEIGHT if self.weights.get(element) == MENTION_WEIGHT else 1
            )
            if inherited_weights[element] == 1 or score >= MIN_UNLIKELY_CANDIDATE_SCORE:
                scores[element] = score
        return scores


def _find_semantic_boilerplate(elements: list[Element]) -> set[Element]:
    """Return the elements marked as boilerplate by their tag or role, and all their descendants.

    The main element and its ancestors are exempt, as are forms that wrap the whole page and headers
    that contain a heading inside an article.
    """
    contains_main = _collect_with_ancestors(elements, filter(_is_main, elements))
    page_wrappers = _collect_with_ancestors(
        elements, (node for node in elements if node.tag in ("article", "nav"))
    )
    contains_heading = _collect_with_ancestors(
        elements, (node for node in elements if node.tag in HEADING_TAGS)
    )
    boilerplate, in_article = set(), set()
    for element in elements[1:]:
        if element.tag in ARTICLE_TAGS or element.parent in in_article:
            in_article.add(element)
        is_page_form = element.tag == "form" and element in page_wrappers
        is_title = (
            element.tag == "header"
            and element in in_article
            and element in contains_heading
        )
        has_boilerplate_tag = element.tag in BOILERPLATE_TAGS and not (
            is_page_form or is_title
        )
        is_marked_boilerplate = (
            has_boilerplate_tag or element.attributes.get("role") in BOILERPLATE_ROLES
        )
        if element.parent in boilerplate or (
            is_marked_boilerplate and element not in contains_main
        ):
            boilerplate.add(element)
    return boilerplate


def _collect_with_ancestors(
    elements: list[Element], targets: Iterator[Element]
) -> set[Element]:
    """Return the `targets` and all their ancestors."""
    collected = set(targets)
    for element in reversed(elements if collected else ()):
        if element in collected:
            collected.add(element.parent)
    return collected


def _is_main(element: Element) -> bool:
    role = element.attributes.get("role")
    itemprop = element.attributes.get("itemprop")
    return "main" in (element.tag, role) or itemprop == "articleBody"


def _is_article(element: Element) -> bool:
    has_article_keyword = any(
        not ARTICLE_KEYWORDS.isdisjoint(words)
        for words in _tokenize_element_names(element)
    )
    return has_article_keyword or element.tag in ARTICLE_TAGS or _is_main(element)


def _build_paragraphs(
    blocks: list[TextBlock], boilerplate: set[Element]
) -> list[_Paragraph]:
    paragraphs = []
    for block in blocks:
        runs = [
            (element, text)
            for element, text in block.runs
            if element not in boilerplate
        ]
        if text := " ".join("".join(text for _, text in runs).split()):
            link_chars = sum(
                len(text.strip()) for element, text in runs if element.is_link
            )
            paragraphs.append(_Paragraph(block.owner, text, min(link_chars, len(text))))
    return paragraphs


def _expand_to_article(candidate: Element) -> Element:
    """Expand a list, table, quotation or section to its enclosing article or content container."""
    article = next(
        (
            node
            for node in (candidate, *_iter_ancestors(candidate))
            if node.tag == "article"
        ),
        None,
    )
    while candidate.tag in ARTICLE_FRAGMENT_TAGS:
        candidate = candidate.outer_block
    return article or candidate


def _iter_ancestors(element: Element) -> Iterator[Element]:
    while element := element.parent:
        yield element


def _tokenize_element_names(element: Element) -> list[tuple[str, ...]]:
    """Split each of the element's classes, ids and microdata properties into lowercase words."""
    if not element.attributes:
        return []
    raw_names = " ".join(
        element.attributes.get(name, "") for name in ("class", "id", "itemprop")
    )
    names = _QUALIFIER_PATTERN.sub("", raw_names).split()
    return [tuple(map(str.lower, _NAME_TOKEN_PATTERN.findall(name))) for name in names]


def _get_name_weight(words: tuple[str, ...]) -> float:
    """Weight a name by its last significant word: "user-comments" is boilerplate, "related-work" is not."""
    significant_words = [word for word in words if word not in GENERIC_LAYOUT_KEYWORDS]
    keywords = [
        word
        for word in significant_words
        if word in NON_CONTENT_KEYWORDS or word in PAGE_REGION_KEYWORDS
    ]
    if not keywords:
        return 1
    if keywords != significant_words and (
        significant_words[-1] not in keywords
        or significant_words[-1] in AMBIGUOUS_KEYWORDS
    ):
        return MENTION_WEIGHT
    return (
        REGION_WEIGHT if PAGE_REGION_KEYWORDS.issuperset(keywords) else FOREIGN_WEIGHT
    )
