"""Parse a web page into segments: text blocks and the tags between them. Any string is accepted as input."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

# Matches comments, non-content elements, tags and declarations. Unterminated markup extends to the end of the page.
_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(?P<end>/?)(?P<name>[a-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
      | <[!?/][^>]*+>?""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)

# Element names grouped by token kind. Unlisted elements default to "box".
_ELEMENTS_BY_KIND = {
    "paragraph": "p h1 h2 h3 h4 h5 h6 blockquote pre hr",
    "list": "ul ol li dl dt dd table caption thead tbody tfoot tr th td",
    "link": "a",
    "inline": "abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q ruby s samp small span "
    "strike strong sub sup time tt u var wbr button input label select svg",
}
_KIND_BY_ELEMENT = {
    name: kind for kind, names in _ELEMENTS_BY_KIND.items() for name in names.split()
}
_INLINE_KINDS = ("link", "inline")
# A headline that links to its own page should not count as navigation.
_HEADING_KIND_OVERRIDES = {"link": "inline", "link_word": "word"}
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_ELEMENTS = frozenset("a li dt dd tr th td option".split())

# Element names and class, id or role keywords that indicate boilerplate.
_BOILERPLATE_ELEMENTS = frozenset(
    "aside audio button canvas dialog footer form header menu nav select svg template video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice popup promo "
    "related share sidebar social sponsor sponsored subscribe".split()
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?:^|\s)(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile(r"\b(?:has|no|with)[-_]\S+|([A-Z]?[a-z]+|[A-Z]+)")
_HIDDEN_PATTERN = re.compile(
    r"""\shidden(?:=|\s*/?$|\s+[\w-]+=)|display\s*:\s*none""", re.IGNORECASE
)


class Segment(NamedTuple):
    """Token counts by kind, the text if it is a block, and whether it is within the page's declared article.

    ``in_article`` is None on a page that declares none.
    """

    tokens: dict[str, int]
    text: str
    in_article: bool | None = None


@dataclass
class _Element:
    name: str
    start: int
    is_clutter: bool = False
    is_article: bool = False


def segment_page(page: str) -> list[Segment]:
    """Return a page's segments in order, collapsing each boilerplate block to one "clutter" tag with no text."""
    parser = _PageParser()
    for text, tag in _tokenise_html(page):
        if text:
            parser.add_text(text)
        if tag and tag["name"]:
            name = tag["name"].lower()
            if tag["end"]:
                parser.end(name)
            else:
                parser.start(name, tag["attributes"])
    return parser.finish()


def _tokenise_html(page: str) -> Iterator[tuple[str, re.Match | None]]:
    position = 0
    for markup in _MARKUP_PATTERN.finditer(page):
        yield page[position : markup.start()], markup
        position = markup.end()
    yield page[position:], None


class _PageParser:
    """HTML parser that tracks open elements and tolerates missing or unmatched end tags."""

    def __init__(self) -> None:
        self._segments: list[Segment] = []
        self._open = [_Element("", 0)]
        self._depth: Counter[str] = Counter()
        self._articles: list[range] = []
        self._headlines: set[int] = set()
        self._texts: list[str] = []
        self._tokens: dict[str, int] = {}

    def add_text(self, text: str) -> None:
        if not self._open[-1].is_clutter:
            self._texts.append(text := html.unescape(text))
            # Estimate one word per ten characters for languages written without spaces.
            word_count = max(len(words := text.split()), sum(map(len, words)) // 10)
            self._count("link_word" if self._depth["a"] else "word", word_count)

    def start(self, name: str, attributes: str) -> None:
        kind = _KIND_BY_ELEMENT.get(name, "box")
        if kind not in _INLINE_KINDS and self._depth["p"]:
            self.end("p")
        if name in _IMPLICITLY_CLOSED_ELEMENTS and self._open[-1].name == name:
            self.end(name)
        if not self._articles and (
            name == "main" or name == "h1" and self._depth["article"] == 1
        ):
            # Treat the article's ancestors as layout wrappers, even if their names suggest boilerplate.
            for element in reversed(self._open):
                if not element.is_clutter or element.name == "aside":
                    break
                element.is_clutter = False
        keywords = {
            word.lower()
            for value in _NAME_ATTRIBUTE_PATTERN.findall(attributes)
            for word in _NAME_WORD_PATTERN.findall(value)
        }
        in_clutter = self._open[-1].is_clutter
        is_clutter = (
            in_clutter
            or self._is_furniture(name, keywords)
            or bool(_HIDDEN_PATTERN.search(attributes))
        )
        if not in_clutter:
            self._add_tag(kind, is_clutter)
        if name == "br":
            self.add_text(" ")
        if name not in _VOID_ELEMENTS and not (
            name == "svg" and attributes.endswith("/")
        ):
            is_article = (
                name in ("article", "main")
                or {"article", "body"} <= keywords
                or keywords == {"main"}
            )
            self._open.append(
                _Element(name, len(self._segments), is_clutter, is_article)
            )
            self._depth[name] += 1

    def end(self, name: str) -> None:
        if name == "p" and not self._depth[name]:
            self.start(name, "")
        target_depth = self._depth[name] - 1
        while 0 <= target_depth < self._depth[name]:
            element = self._open.pop()
            if not element.is_clutter:
                self._add_tag(_KIND_BY_ELEMENT.get(element.name, "box"))
                if element.is_article:
                    self._articles.append(range(element.start, len(self._segments) - 1))
            self._depth[element.name] -= 1

    def finish(self) -> list[Segment]:
        while len(self._open) > 1:
            self.end(self._open[-1].name)
        self._end_block()
        article_span = self._declared_article()
        if not article_span:
            return self._segments
        return [
            Segment(tokens, text, index in article_span)
            for index, (tokens, text, _) in enumerate(self._segments)
        ]

    def _declared_article(self) -> range | None:
        """Return the span of the innermost article or main element with a headline or most of the page's words."""
        cumulative_words, cumulative_headlines = [0], [0]
        for index, segment in enumerate(self._segments):
            cumulative_words.append(
                cumulative_words[-1] + segment.tokens.get("word", 0)
            )
            cumulative_headlines.append(
                cumulative_headlines[-1] + (index in self._headlines)
            )
        best_span, best_word_count = None, 0
        for span in self._articles:
            word_count = cumulative_words[span.stop] - cumulative_words[span.start]
            is_candidate = (
                cumulative_headlines[span.stop] > cumulative_headlines[span.start]
                or 2 * word_count > cumulative_words[-1]
            )
            if (
                is_candidate
                and word_count > best_word_count
                and not (best_span and best_span.start in span)
            ):
                best_span, best_word_count = span, word_count
        return best_span

    def _is_furniture(self, name: str, keywords: set[str]) -> bool:
        if (
            name in ("html", "body", "main")
            or self._depth["pre"]
            or self._depth["code"]
        ):
            return False
        boilerplate_markers = (
            keywords & _BOILERPLATE_KEYWORDS | {name} & _BOILERPLATE_ELEMENTS
        )
        # A header inside an article contains the headline, so it is not boilerplate.
        return bool(
            boilerplate_markers - {"header"}
            if self._depth["article"]
            else boilerplate_markers
        )

    def _add_tag(self, kind: str, is_clutter: bool = False) -> None:
        if kind in _INLINE_KINDS:
            self._count(kind, 1)
        else:
            self._end_block()
            self._segments.append(Segment({"clutter" if is_clutter else kind: 1}, ""))

    def _count(self, kind: str, token_count: int) -> None:
        if self._depth["h1"]:
            kind = _HEADING_KIND_OVERRIDES.get(kind, kind)
        if token_count:
            self._tokens[kind] = self._tokens.get(kind, 0) + token_count

    def _end_block(self) -> None:
        if self._tokens:
            if self._depth["h1"]:
                self._headlines.add(len(self._segments))
            self._segments.append(
                Segment(self._tokens, " ".join("".join(self._texts).split()))
            )
        self._texts, self._tokens = [], {}
