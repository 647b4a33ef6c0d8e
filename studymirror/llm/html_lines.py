"""Extract visible text lines from HTML and classify each line by its markup."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import accumulate
from typing import NamedTuple

# Line kinds: boilerplate, undetermined, or prose inside marked-up article content.
FURNITURE, UNMARKED, ARTICLE_PROSE = range(3)

# Matches comments, declarations and tags. Unclosed ones run to the end of input, as in a browser.
MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Character references this long are invalid and may exceed Python's int conversion digit limit.
OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")

# Tags grouped by their HTML semantics.
RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for name in "iframe noembed noframes noscript script style textarea title".split()
}
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "blockquote caption dd dt figcaption li p pre td th".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address article aside body center details dialog div dl fieldset figure footer form header "
    "hgroup hr html legend main menu nav ol section summary table tbody tfoot thead tr ul".split()
)
CONTAINER_TAGS = ("div", "td")
CLOSED_BY_SIBLING = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "tr": ("tr",),
}
CLOSED_BY_SIBLING |= {"td": ("td", "th"), "th": ("td", "th")}
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
# Class and id tokens that commonly indicate boilerplate.
BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs "
    "comment comments consent cookie cookies copyright disqus foot footer gdpr login masthead menu "
    "modal nav navbar navigation newsletter notice overlay pager pagination popup promo "
    "recommended related replies reply share sharing sidebar signup social sponsor sponsored "
    "subscribe toolbar topbar widget".split()
)
# Lines with a higher fraction of their characters in links are treated as navigation.
MAX_LINK_DENSITY = 0.7


class Page(NamedTuple):
    """A parsed page: its visible lines in order, their kinds, and its title plus first h1."""

    lines: list[str]
    kinds: list[int]
    headline: str


@dataclass(slots=True, eq=False)
class _Region:
    """An article or boilerplate region with its accumulated character count.

    ``holds_heart`` is true if it contains the main content element or an h1 outside a header.
    """

    outer: "_Region | None" = None
    chars: int = 0
    holds_heart: bool = False


class _ElementContext(NamedTuple):
    """Parser state for an open element, including state inherited from its ancestors."""

    tag: str = ""
    hidden: bool = False
    furniture: _Region | None = None
    article: _Region | None = None
    main: bool = False
    header: bool = False
    prose: str = ""
    link: bool = False
    first_line: int = 0


class _Line(NamedTuple):
    text: str
    context: _ElementContext
    mostly_links: bool


def parse_page(html: str) -> Page:
    """Parse HTML into one line per block element, decoding entities and collapsing whitespace.

    Scripts, styles, controls and hidden elements are skipped. A single ``<br>`` counts as
    whitespace, and two in a row end the line. Malformed markup never raises an error.
    """
    parser, pos = _PageParser(), 0
    while match := MARKUP.search(html, pos):
        if match.start() > pos:
            parser.text(html[pos : match.start()])
        pos = match.end()
        closing, tag, attributes = match.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            parser.close(tag)
        elif tag not in RAW_TEXT_END_PATTERNS:
            parser.open(tag, attributes)
        elif not attributes.endswith("/"):
            end_match = RAW_TEXT_END_PATTERNS[tag].search(html, pos)
            if tag == "title":
                parser.title = parser.title or html[pos : end_match.start()]
            pos = end_match.end()
    parser.text(html[pos:])
    return parser.finish()


class _PageParser:
    def __init__(self) -> None:
        self.title = ""
        self._stack = [_ElementContext()]
        self._open: Counter[str] = Counter()
        self._regions: list[_Region] = []
        self._boxes: list[range] = []
        self._lines: list[_Line] = []
        self._parts: list[str] = []
        self._line_context = self._stack[0]
        self._link_chars = 0
        self._after_break = False

    def text(self, raw: str) -> None:
        context = self._stack[-1]
        if context.hidden:
            return
        text = unescape(OVERLONG_REFERENCE.sub("�", raw)) if "&" in raw else raw
        if text and not text.isspace():
            if not self._parts:
                self._line_context = context
            self._after_break = False
            self._link_chars += len(" ".join(text.split())) if context.link else 0
            self._parts.append(text)
        elif self._parts:
            self._parts.append(text)

    def open(self, tag: str, attributes: str) -> None:
        if tag == "br":
            if self._after_break:
                self._end_line()
            self.text(" ")
            self._after_break = True
        elif tag in BLOCK_TAGS:
            if self._open["p"]:
                self.close("p")
            if self._stack[-1].tag in CLOSED_BY_SIBLING.get(tag, ()):
                self.close(self._stack[-1].tag)
            self._end_line()
        if tag not in VOID_TAGS and not (
            tag in NON_TEXT_TAGS and attributes.endswith("/")
        ):
            self._stack.append(self._enter(tag, attributes))
            self._open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
        # Closing an inline element does not close a block element opened inside it.
        elif (
            self._stack[-1].tag in BLOCK_TAGS
            and not self._stack[-1].hidden
            and tag != "a"
        ):
            return
        while self._open[tag]:
            element = self._stack.pop()
            self._open[element.tag] -= 1
            if element.tag in CONTAINER_TAGS:
                self._boxes.append(range(element.first_line, len(self._lines)))
            if element.tag == tag:
                break

    def finish(self) -> Page:
        self._end_line()
        for region in reversed(self._regions):
            if region.outer:
                region.outer.chars += region.chars
                region.outer.holds_heart |= region.holds_heart
        heading = next(
            (line.text for line in self._lines if line.context.prose == "h1"), ""
        )
        texts = [line.text for line in self._lines]
        kinds = _restrict_to_main_container(
            self._lines, _classify_lines(self._lines), self._boxes
        )
        return Page(texts, kinds, f"{self.title}\n{heading}".strip())

    def _enter(self, tag: str, attributes: str) -> _ElementContext:
        _, hidden, boilerplate, article, in_main, in_header, prose_tag, in_link, _ = (
            self._stack[-1]
        )
        hints = (
            _parse_attribute_hints(attributes)
            if attributes and tag not in ("html", "body")
            else ()
        )
        is_main = tag == "main" or "main" in hints
        # Treat a nested article as a comment on its parent article.
        is_boilerplate = tag in BOILERPLATE_TAGS or (
            tag == "article" and article is not None
        )
        if "furniture" in hints and tag not in BLOCK_TAGS and self._parts:
            hidden = True
        elif is_boilerplate or ("furniture" in hints and not is_main):
            self._regions.append(boilerplate := _Region(boilerplate))
        if tag == "article" and article is None:
            article = _Region()
        if is_main and boilerplate:
            boilerplate.holds_heart = True
        return _ElementContext(
            tag,
            hidden or tag in NON_TEXT_TAGS or "hidden" in hints,
            boilerplate,
            article,
            in_main or is_main,
            (in_header or tag == "header" or "header" in hints)
            and tag != "article"
            and not is_main,
            tag if tag in PROSE_TAGS else prose_tag,
            in_link or (tag == "a" and "link" in hints),
            len(self._lines),
        )

    def _end_line(self) -> None:
        if self._parts:
            text = " ".join("".join(self._parts).split())
            context = self._line_context
            self._lines.append(
                _Line(text, context, self._link_chars > MAX_LINK_DENSITY * len(text))
            )
            for region in filter(None, (context.furniture, context.article)):
                region.chars += len(text)
                region.holds_heart |= context.prose == "h1" and not context.header
        self._parts, self._link_chars = [], 0


def _parse_attribute_hints(attributes: str) -> set[str]:
    """Return the hints the attributes imply: hidden, furniture (boilerplate), header, main, link."""
    hints = set()
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "href":
            hints.add("link")
        elif name in ("class", "id"):
            # Names such as "has-sidebar" describe the layout or the topic, not the element.
            element_names = (
                n
                for n in value.split()
                if not re.match("(has|with|no|tag|category)[-_]", n)
            )
            tokens = {
                token.lower() for token in NAME_PART.findall(" ".join(element_names))
            }
            hints |= (
                {"furniture"} if tokens & BOILERPLATE_NAMES else tokens & {"header"}
            )
        elif name == "role" and value.lower() in BOILERPLATE_ROLES:
            hints.add("furniture")
        elif (name, value.lower()) in (("role", "main"), ("itemprop", "articlebody")):
            hints.add("main")
        elif name == "hidden" or (name, value.lower()) == ("aria-hidden", "true"):
            hints.add("hidden")
        elif name == "style" and HIDDEN_STYLE.search(value):
            hints.add("hidden")
    return hints


def _classify_lines(lines: list[_Line]) -> list[int]:
    page_chars = sum(len(line.text) for line in lines)

    def is_content_candidate(context: _ElementContext) -> bool:
        if context.header and not (
            context.prose in HEADING_TAGS and (context.article or context.main)
        ):
            return False
        # A region with the headline and most of the text is a wrapper, even if marked as boilerplate.
        region = context.furniture
        return region is None or (region.holds_heart and 2 * region.chars > page_chars)

    candidates = [line for line in lines if is_content_candidate(line.context)]
    has_main = any(line.context.main for line in candidates)
    articles = _find_main_articles(
        [line for line in candidates if line.context.main or not has_main]
    )

    def classify_line(line: _Line) -> int:
        context = line.context
        in_content = (
            context.article in articles
            if articles
            else context.main and not context.article
        )
        outside_content = not in_content and (articles or has_main or context.article)
        if outside_content or not is_content_candidate(context):
            return FURNITURE
        if line.mostly_links and not (
            in_content and context.prose in HEADING_TAGS | {"p"}
        ):
            return FURNITURE
        return ARTICLE_PROSE if in_content and context.prose else UNMARKED

    return list(map(classify_line, lines))


def _find_main_articles(lines: list[_Line]) -> set[_Region]:
    """Return the article regions containing the main content, excluding teasers for other pages."""
    articles = {line.context.article for line in lines} - {None}
    if with_h1 := articles & {
        line.context.article for line in lines if line.context.prose == "h1"
    }:
        return with_h1
    link_headings = (
        line
        for line in lines
        if line.mostly_links and line.context.prose in HEADING_TAGS
    )
    min_chars = sum(len(line.text) for line in lines) / 2
    teasers = articles & {line.context.article for line in link_headings}
    return articles - {article for article in teasers if article.chars < min_chars}


def _restrict_to_main_container(
    lines: list[_Line], kinds: list[int], containers: list[range]
) -> list[int]:
    """Mark lines outside the main container as boilerplate if no article prose was found.

    The main container is the innermost one with the headline and most of the non-boilerplate text.
    """
    h1_indices = [
        i for i, line in enumerate(lines) if line.context.prose == "h1" and kinds[i]
    ]
    if len(h1_indices) != 1 or ARTICLE_PROSE in kinds:
        return kinds
    lengths = (len(line.text) * (kind != FURNITURE) for line, kind in zip(lines, kinds))
    offsets = list(accumulate(lengths, initial=0))
    for span in (
        span for span in containers if h1_indices[0] in span and len(span) > 1
    ):
        if 2 * (offsets[span.stop] - offsets[span.start]) > offsets[-1]:
            return [kind if i in span else FURNITURE for i, kind in enumerate(kinds)]
    return kinds
