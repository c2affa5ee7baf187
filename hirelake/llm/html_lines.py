"""Split a page into lines of text using the standard library's streaming HTML parser.

A line is the text between two block boundaries, so the result does not depend on how the source
happens to be wrapped or minified.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import count

# HTML element categories.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ARTICLE_TAGS = frozenset(["article", "main"])
CONTAINER_TAGS = ARTICLE_TAGS | {"body", "center", "div", "section", "td"}
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BLOCK_TAGS = (HEADING_TAGS | CONTAINER_TAGS | BOILERPLATE_TAGS).union(
    """address blockquote br caption dd details dl dt fieldset figcaption figure hgroup hr li ol p
    pre summary table tbody tfoot th thead tr ul""".split()
)
NON_TEXT_TAGS = frozenset(
    """audio button canvas datalist iframe noscript object script select style svg template
    textarea title video""".split()
)
# Maps each element with an optional end tag to the start tags that implicitly close it.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
# Keywords in a class, id or role that commonly indicate boilerplate around the article.
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright dialog footer header
    masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo related
    replies reply share sharing sidebar social sponsor sponsored subscribe toolbar widget""".split()
)
# Prefixes of class names that describe the layout or topic, as in "has-sidebar".
MODIFIER_KEYWORDS = frozenset("category has no tag with without".split())
# Boilerplate markers that can also appear on a full-page wrapper, as in "content-sidebar-wrap".
LAYOUT_MARKERS = frozenset("ads form menu nav sidebar widget".split())
# Keywords in a class that commonly indicate an article, as in "post-header".
ARTICLE_KEYWORDS = frozenset("article entry post story".split())
# Headings that commonly start a boilerplate section beside or below the article.
BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(\d+ )?(reader )?(comments|replies)( \(\d+\))?:?|\d+ (comment|reply|responses?)"
    r"|leave a (comment|reply)|related (articles|posts|stories)|advertisement|sponsored",
    re.IGNORECASE,
)
# Minimum prose in a page wrapper: in characters, and as a multiple of the prose outside it.
WRAPPED_PROSE, WRAPPED_FACTOR = 100, 2
IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
CLOSED_CDATA_PATTERN = re.compile(
    r"<!\[CDATA\[(?:(?!<!\[).)*?]]>", re.IGNORECASE | re.DOTALL
)
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """An open HTML element with its inherited state: its region and exclusion reason, if any.

    ``number`` is its position in document order, and ``first_line`` is the number of lines
    before it.
    """

    tag: str
    classes: str = ""
    number: int = 0
    first_line: int = 0
    region: "Element | None" = None
    outer_region: "Element | None" = None
    excluded_by: str | None = None
    in_link: bool = False


@dataclass(slots=True)
class Line:
    """A block's ``text``, non-link character count (``prose``) and tag count (``tags``)."""

    text: str
    prose: int
    tags: int
    region: Element
    block: str

    @property
    def is_heading(self) -> bool:
        return self.block in HEADING_TAGS


def parse_html_lines(html: str) -> list[Line]:
    """Parse a page into ordered lines. Boilerplate such as menus and forms counts only as markup.

    If the title appears only inside such an element, the page is reparsed with that element treated
    as a plain wrapper. The second result is used if the wrapper contains most of the page's prose.
    """
    first_pass = _read(html, frozenset())
    if first_pass.has_title or not first_pass.around_title:
        return first_pass.lines
    second_pass = _read(html, first_pass.around_title)
    outside_chars, total_chars = (
        sum(line.prose for line in reader.lines) for reader in (first_pass, second_pass)
    )
    is_wrapped = total_chars - outside_chars >= max(
        WRAPPED_PROSE, WRAPPED_FACTOR * outside_chars
    )
    return second_pass.lines if is_wrapped else first_pass.lines


def _read(html: str, wrapper_ids: frozenset[int]) -> "_LineReader":
    reader = _LineReader(wrapper_ids)
    reader.feed(html)
    reader.close()
    reader.end_line()
    return reader


class _LineReader(HTMLParser):
    def __init__(self, wrapper_ids: frozenset[int]):
        super().__init__(convert_charrefs=True)
        root = Element("body")
        root.region = root
        self.lines: list[Line] = []
        self.has_title = False
        self.around_title = frozenset()
        self._wrappers = wrapper_ids
        self._numbers = count(1)
        self._open = [root]
        self._open_tags = Counter()
        self._blocks = [root]
        self._parts = []
        self._prose = 0
        self._tags = 0
        self._has_excluded_text = False

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS:
            self.end_line()
            while tag in IMPLICITLY_CLOSED_BY.get(self._blocks[-1].tag, ()):
                self._close(self._blocks[-1].tag)
        self._tags += 1
        if tag not in VOID_TAGS and tag not in ("html", "head", "body"):
            self._enter(tag, dict(attrs))

    def handle_endtag(self, tag):
        self._tags += 1
        if tag in BLOCK_TAGS:
            self.end_line()
        if self._open_tags[tag]:
            self._close(tag)

    def handle_data(self, data):
        element = self._open[-1]
        if element.excluded_by:
            self._has_excluded_text |= not data.isspace()
        else:
            self._parts.append(data)
            self._prose += 0 if element.in_link else len(data.strip())

    def parse_marked_section(self, i, report=True):
        """Skip a closed CDATA section entirely; skip others up to the next ">", as browsers do."""
        cdata_match = CLOSED_CDATA_PATTERN.match(self.rawdata, i)
        return cdata_match.end() if cdata_match else self.parse_bogus_comment(i, report)

    def end_line(self):
        text = " ".join("".join(self._parts).split())
        if text or self._has_excluded_text:
            region = self._open[-1].region
            block_tag = self._blocks[-1].tag
            if (
                block_tag in HEADING_TAGS
                and block_tag != "h1"
                and self._opens_box(text)
            ):
                self._blocks[-2].excluded_by, text, self._prose = "heading", "", 0
            self.lines.append(Line(text, self._prose, self._tags, region, block_tag))
            self._tags = 0
        self._parts, self._prose, self._has_excluded_text = [], 0, False

    def _enter(self, tag: str, attributes: dict):
        element_id = next(self._numbers)
        exclusion_reason = _get_exclusion_reason(tag, attributes)
        if (
            element_id in self._wrappers
            and exclusion_reason in LAYOUT_MARKERS
            and tag not in ("menu", "nav")
        ):
            exclusion_reason = None
        child = _create_child_element(self._open[-1], tag, attributes, exclusion_reason)
        child.number, child.first_line = element_id, len(self.lines)
        self.has_title |= tag == "h1" and not child.excluded_by
        if (
            tag in ("h1", "main")
            and child.excluded_by in LAYOUT_MARKERS
            and not self.around_title
        ):
            self.around_title = frozenset(element.number for element in self._open)
        self._open.append(child)
        self._open_tags[tag] += 1
        if tag in BLOCK_TAGS:
            self._blocks.append(child)

    def _opens_box(self, heading: str) -> bool:
        """Return whether the current heading starts a container and marks it as boilerplate."""
        container = self._blocks[-2]
        is_first_line = container.tag in (
            "div",
            "section",
        ) and container.first_line == len(self.lines)
        return is_first_line and bool(BOILERPLATE_HEADING_PATTERN.fullmatch(heading))

    def _close(self, tag: str):
        """Close the innermost element with this tag, along with any unclosed descendants."""
        while True:
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            if closed is self._blocks[-1]:
                self._blocks.pop()
            if closed.tag == tag:
                return


def _create_child_element(
    parent: Element, tag: str, attributes: dict, exclusion_reason: str | None
) -> Element:
    in_link = parent.in_link or tag == "a" and "href" in attributes
    child = Element(
        tag, attributes.get("class") or "", region=parent.region, in_link=in_link
    )
    in_article = parent.region.tag == "article"
    if tag in CONTAINER_TAGS and not in_article:
        child.region, child.outer_region = child, parent.region

    inherited_reason = parent.excluded_by
    is_title = (
        inherited_reason == "header"
        and tag in HEADING_TAGS
        and _is_article(parent.region)
    )
    # Some sites wrap the whole page in one form.
    if is_title or inherited_reason == "form" and tag in ARTICLE_TAGS:
        inherited_reason = None
    child.excluded_by = inherited_reason or exclusion_reason
    return child


def _is_article(region: Element) -> bool:
    return region.tag in ARTICLE_TAGS or bool(
        _split_identifier(region.classes) & ARTICLE_KEYWORDS
    )


def _split_identifier(name: str) -> set[str]:
    return {word.lower() for word in IDENTIFIER_WORD_PATTERN.findall(name)}


def _get_exclusion_reason(tag: str, attributes: dict) -> str | None:
    """Return the reason to exclude an element from the article, or None if there is none."""
    if tag in NON_TEXT_TAGS or tag in BOILERPLATE_TAGS:
        return tag
    if "hidden" in attributes or HIDDEN_STYLE_PATTERN.search(
        attributes.get("style") or ""
    ):
        return "hidden"
    if tag in BLOCK_TAGS and tag != "main" and tag not in HEADING_TAGS:
        for attribute in ("class", "id", "role"):
            for name in (attributes.get(attribute) or "").split():
                words = _split_identifier(name)
                if words & BOILERPLATE_KEYWORDS and not words & MODIFIER_KEYWORDS:
                    return min(words & BOILERPLATE_KEYWORDS)
    return None
