"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, "CETR").

A streaming parser splits each page into lines at block elements, which also works for minified HTML. Each line's
text-to-tag ratio is smoothed with its neighbours', and the smoothed ratios are split into a high-density and a
low-density cluster. Every element containing high-density lines is a content region. Regions are kept whole, along
with the lines between them, to preserve headings and short paragraphs despite their low ratios. Links and elements
marked as boilerplate count as markup rather than text, since a long comment is as dense as an article.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triloom.llm.batches import lengths_to_offsets

# HTML elements grouped by how they are rendered.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_CONTAINER_TAGS = frozenset("article body center div form html main section td".split())
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_AD_KEYWORDS = frozenset(
    "ad adbox ads adsbygoogle adslot advert advertisement advertising adverts".split()
)
_BOILERPLATE_KEYWORDS = _AD_KEYWORDS | frozenset(
    "alert banner breadcrumb breadcrumbs comment commentlist comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr header masthead menu "
    "modal nav navbar navigation newsletter notice notification pagination popup promo related replies reply share "
    "sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Class keywords that identify the content on pages without article elements.
_ARTICLE_KEYWORDS = frozenset("article entry hentry post story".split())
# Headings that start a comments or related-articles section.
_TRAILING_SECTION_HEADING = re.compile(
    r"(?:(?:readers?'? |user )?comments(?: \(\d+\))?|\d+ (?:comments?|repl(?:y|ies)|responses?)"
    r"|(?:readers |users )?said|leave a (?:comment|reply)|related (?:articles|posts|stories)):?",
    re.I,
)
_COPYRIGHT = re.compile(r"(?:copyright )?(?:\u00a9|\(c\) \d{4})|copyright \d{4}", re.I)
# A section id with at least this many words is treated as a heading slug, like "social-history-of-tea".
_SLUG_WORDS = 4
# Classes that describe the layout or the topic, like "has-sidebar" and "tag-cookies".
_MODIFIER_CLASS = re.compile(r"\S*\b(?:has|no|with|without|tag|category)[-_]\S*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# Text of this length is long enough to form a region, however long the neighbouring paragraphs are.
_SENTENCE_CHARS = 80
_FEED_CHARS = 2**16


@dataclass(frozen=True)
class ExtractionConfig:
    """Settings for main text extraction.

    ``sigma`` is the smoothing width in lines. Extraction is restricted to main or article elements when their
    text length exceeds ``least_share`` times that of the text outside them.
    """

    sigma: float = 1.0
    least_share: float = 0.25


@dataclass(slots=True, eq=False)
class _Element:
    """An HTML element with its line range, ``first`` to ``last`` (exclusive), and its inherited state."""

    tag: str
    first: int
    name: str = ""
    last: int = 0
    # Path id, shared by containers whose tags and classes match all the way up to the root.
    path: int = 0
    unseen: bool = False
    linked: bool = False
    # Boilerplate keywords of the inline elements that are open within the current block.
    inline_names: frozenset[str] = frozenset()
    block: "_Element | None" = None
    container: "_Element | None" = None
    around: "_Element | None" = None
    article: "_Element | None" = None
    main: "_Element | None" = None


class _Line(NamedTuple):
    text: str
    plain_chars: int
    tags: int
    block: _Element

    def is_menu(self) -> bool:
        """Return whether the line is mostly link text and is not in a heading or prose block."""
        return 2 * self.plain_chars < len(
            self.text
        ) and self.block.tag not in _HEADING_TAGS | {"p", "blockquote", "pre"}


class _LineParser(HTMLParser):
    """Streaming parser that splits HTML into lines, using a stack of open elements instead of a DOM tree."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        root = _Element("", 0)
        root.block = root.container = root.around = root
        self.lines: list[_Line] = []
        self.furniture: list[_Element] = []
        self._stack = [root]
        self._open = Counter()
        self._paths = {}
        self._pieces = []
        self._plain_chars = 0
        self._tags = 0
        self._has_content = False

    def read(self, html: str) -> None:
        for start in range(0, len(html), _FEED_CHARS):
            self.feed(html[start : start + _FEED_CHARS])
        self.close()
        self._end_line()
        for element in self._stack:
            element.last = len(self.lines)

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS and not self._stack[-1].unseen:
            self._end_line()
            while (
                (block := self._stack[-1].block.tag) == "p"
                and tag != "br"
                or block in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close(block)
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._push(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag):
        self._tags += 1
        if self._open[tag]:
            self._close(tag)

    def handle_data(self, data):
        element = self._stack[-1]
        if not element.unseen and element.inline_names.isdisjoint(_AD_KEYWORDS):
            self._pieces.append(data)
            self._has_content |= not (element.inline_names or data.isspace())
            self._plain_chars += 0 if element.linked else len(data.strip())

    def parse_marked_section(self, i, report=True):
        """Parse ``<![...>`` as a comment, as browsers do. The inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self._stack[-1]
        element = _Element(tag, len(self.lines), attributes.get("class", ""))
        hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style", "")
        )
        element.unseen = parent.unseen or tag in _NON_TEXT_TAGS or bool(hidden)
        element.linked = parent.linked or tag == "a" and "href" in attributes
        element.block = element if tag in _BLOCK_TAGS else parent.block
        element.container, element.around = (
            element if tag in _CONTAINER_TAGS else parent.container
        ), parent.container
        if tag in _CONTAINER_TAGS:
            element.path = self._paths.setdefault(
                (element.around.path, tag, element.name), len(self._paths) + 1
            )
        element.article = parent.article or (element if tag == "article" else None)
        element.main = (
            element if "main" in (tag, attributes.get("role")) else parent.main
        )
        is_comment = (
            tag == "article"
            and parent.article
            and len(self.lines) > parent.article.first
        )
        keywords = (
            _match_boilerplate_keywords(tag, attributes)
            if attributes and tag not in ("html", "body")
            else frozenset()
        )
        if tag not in _BLOCK_TAGS and not (
            self._open["pre"]
            or self._open["code"]
            or element.block.tag in _HEADING_TAGS
        ):
            element.inline_names = parent.inline_names | keywords
        if (
            tag in _BOILERPLATE_TAGS
            or is_comment
            or keywords
            or attributes.get("aria-hidden") == "true"
        ):
            self.furniture.append(element)
        self._stack.append(element)
        self._open[tag] += 1

    def _close(self, tag: str) -> None:
        while True:
            element = self._stack[-1]
            if element.tag in _BLOCK_TAGS and not element.unseen:
                self._end_line()
            element.last = len(self.lines)
            self._open[self._stack.pop().tag] -= 1
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        """Flush the current line, unless it is all inline boilerplate. Within a sentence, only ads are dropped."""
        if self._has_content and (text := " ".join("".join(self._pieces).split())):
            self.lines.append(
                _Line(
                    text,
                    min(self._plain_chars, len(text)),
                    self._tags,
                    self._stack[-1].block,
                )
            )
            self._tags = 0
        self._pieces, self._plain_chars, self._has_content = [], 0, False


def extract_main_text(
    pages: DataFrame, config: ExtractionConfig = ExtractionConfig()
) -> DataFrame:
    """Replace ``html`` with the extracted ``text`` and its length ``n_chars``, overwriting those columns if present.

    Blocks are joined with newlines, character references are decoded and whitespace is collapsed. Null or empty
    pages, and pages without content, yield an empty string. Malformed markup and pages of any length or depth are
    parsed in full. Pages are processed independently, so there is no shuffle and duplicate rows are preserved.
    """

    def extract(documents: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html.as_py() or "", config) for html in documents],
            documents.type,
        )

    extracted = pages.withColumn("text", F.arrow_udf(extract, "string")("html")).drop(
        "html"
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def extract_page_text(html: str, config: ExtractionConfig = ExtractionConfig()) -> str:
    """Return the content lines of a single page, joined with newlines."""
    parser = _LineParser()
    parser.read(html)
    lines = parser.lines
    if not lines:
        return ""
    is_menu = np.array([line.is_menu() for line in lines])
    is_content = ~(
        _boilerplate_mask(lines, parser.furniture)
        | _trailing_section_mask(lines)
        | is_menu
    )
    char_counts = np.array([line.plain_chars for line in lines])
    is_title = np.array([line.block.tag == "h1" for line in lines])
    for in_scope in np.array(
        [(line.block.main, line.block.article) for line in lines], bool
    ).T:
        scoped = is_content & in_scope
        if (is_title & scoped).any() or char_counts @ scoped > config.least_share * (
            char_counts @ (is_content & ~in_scope)
        ):
            is_content = scoped
    char_counts *= is_content
    if not char_counts.any():
        return ""

    ratios = gaussian_smooth(
        char_counts / np.maximum([line.tags for line in lines], 1), config.sigma
    ) * (char_counts > 0)
    titles_before = lengths_to_offsets(is_title & is_content)
    regions = _drop_unrelated_articles(
        _find_dense_regions(lines, ratios), titles_before
    )
    start, end = _find_content_range(lines, regions)
    if titles_before[end] == titles_before[start] > 0:
        start = np.flatnonzero((is_title & is_content)[:start])[-1]
    while (
        start
        and (not is_content[start - 1] or lines[start - 1].block.tag in _HEADING_TAGS)
        and not is_title[start]
    ):
        start -= 1
    return "\n".join(
        lines[index].text for index in range(start, end) if is_content[index]
    )


def gaussian_smooth(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Smooth the ratios with a Gaussian kernel, renormalizing the weights at both ends."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return (np.convolve(ratios, kernel) / np.convolve(np.ones(len(ratios)), kernel))[
        radius:-radius
    ]


def cluster_threshold(ratios: np.ndarray) -> float:
    """Return the 2-means cluster boundary, with the lower centroid fixed at 0 (the ratio of pure markup)."""
    threshold = ratios.mean() / 2
    while (next_threshold := ratios[ratios >= threshold].mean() / 2) > threshold:
        threshold = next_threshold
    return threshold


def _tokenize_names(names: str) -> list[str]:
    return [
        word.lower()
        for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", _MODIFIER_CLASS.sub("", names))
    ]


def _match_boilerplate_keywords(tag: str, attributes: dict[str, str]) -> frozenset[str]:
    """Return the boilerplate keywords in an element's attributes, ignoring labels and ids that look like titles."""
    tokens = []
    for attribute in attributes.keys() & {
        "class",
        "id",
        "role",
        "itemprop",
        "aria-label",
    }:
        words = _tokenize_names(attributes[attribute])
        may_be_title = (
            attribute == "aria-label"
            or attribute == "id"
            and (tag == "section" or tag in _HEADING_TAGS)
        )
        if not may_be_title or len(words) < _SLUG_WORDS:
            tokens += words
    return _BOILERPLATE_KEYWORDS.intersection(tokens)


def _trailing_section_mask(lines: list[_Line]) -> np.ndarray:
    """Return a mask of the lines in sections with a heading like "3 comments".

    A section extends to the end of its container or to the next heading of the same or a higher level.
    """
    mask, heading = np.zeros(len(lines), bool), None
    for index, line in enumerate(lines):
        tag = line.block.tag
        if heading and (
            index >= heading.container.last
            or tag in _HEADING_TAGS
            and tag <= heading.tag
        ):
            heading = None
        if (
            not heading
            and tag in _HEADING_TAGS
            and tag != "h1"
            and _TRAILING_SECTION_HEADING.fullmatch(line.text)
        ):
            heading = line.block
        mask[index] = heading is not None
    return mask


def _boilerplate_mask(lines: list[_Line], boilerplate: list[_Element]) -> np.ndarray:
    """Return a mask of the lines inside boilerplate elements.

    A container with the page's title or main element and most of its text is treated as a content wrapper,
    regardless of its attributes. Headings in an article's header are also kept.
    """
    chars_before = lengths_to_offsets([line.plain_chars for line in lines])
    titles_before = lengths_to_offsets([line.block.tag == "h1" for line in lines])
    main_before = lengths_to_offsets([line.block.main is not None for line in lines])
    is_heading = np.array([line.block.tag in _HEADING_TAGS for line in lines], bool)
    mask = np.zeros(len(lines), bool)
    for element in boilerplate:
        start, end = element.first, element.last
        is_primary = (
            titles_before[end] > titles_before[start]
            or element.main in (None, element)
            and main_before[end] > main_before[start]
        )
        if (
            is_primary
            and element.tag in _CONTAINER_TAGS
            and 2 * (chars_before[end] - chars_before[start]) > chars_before[-1]
        ):
            continue
        in_post = is_primary and not _ARTICLE_KEYWORDS.isdisjoint(
            _tokenize_names(_get_post_classes(element))
        )
        is_content_header = (
            in_post
            or (element.article or element.main)
            and (is_primary or element.tag == "header")
        )
        mask[start:end] |= ~is_heading[start:end] if is_content_header else True
    return mask


def _get_post_classes(element: _Element) -> str:
    """Return the classes of an element and its container, ignoring the page-wide classes of html and body."""
    return (
        element.name
        if element.around.tag in ("html", "body")
        else f"{element.name} {element.around.name}"
    )


def _find_dense_regions(lines: list[_Line], ratios: np.ndarray) -> list[_Element]:
    """Return the elements that contain lines in the high-density cluster.

    Smoothing also raises the ratio of fine print next to a long paragraph. Copyright notices, and text too short
    to be dense even without markup, therefore form a region only if the page has no other.
    """
    threshold = cluster_threshold(ratios)
    char_counts = Counter()
    for line in compress(lines, ratios >= threshold):
        char_counts[_find_text_container(line.block)] += (
            0 if _COPYRIGHT.match(line.text) else line.plain_chars
        )
    min_chars = min(threshold, _SENTENCE_CHARS, max(char_counts.values()))
    return [region for region, n_chars in char_counts.items() if n_chars >= min_chars]


def _drop_unrelated_articles(
    regions: list[_Element], titles_before: np.ndarray
) -> list[_Element]:
    """Drop untitled article regions if a titled one exists, since each article element is self-contained."""
    articles = {region for region in regions if region.tag == "article"}
    untitled = {
        article
        for article in articles
        if titles_before[article.last] == titles_before[article.first]
    }
    return (
        regions
        if untitled == articles
        else [region for region in regions if region not in untitled]
    )


def _find_content_range(lines: list[_Line], regions: list[_Element]) -> tuple[int, int]:
    """Return the line range covering all regions and any structurally similar low-density containers.

    A container is similar if it has the same tag and class path as a sibling region, or as multiple regions.
    """
    named_regions = [
        region
        for region in regions
        if region.tag == "section" or region.name and region.tag != "article"
    ]
    sibling_keys = {(region.path, region.around) for region in named_regions}
    path_counts = Counter(region.path for region in named_regions)
    containers = {_find_text_container(line.block) for line in lines}
    parts = regions + [
        part
        for part in containers
        if (part.path, part.around) in sibling_keys or path_counts[part.path] > 1
    ]
    return min(part.first for part in parts), max(part.last for part in parts)


def _find_text_container(block: _Element) -> _Element:
    """Return the container that a block's text belongs to. A single-line container is treated as a paragraph."""
    is_paragraph = block.container is block and block.last - block.first == 1
    return (
        block.article
        or block.main
        or (block.around if is_paragraph else block.container)
    )
