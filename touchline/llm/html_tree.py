"""Parse a web page into an element tree over text fragments, and classify elements by their markup.

The parser never fails on malformed HTML. It closes unclosed elements, ignores unmatched end tags,
and runs in linear time regardless of nesting depth.
"""

import re
from collections.abc import Container, Iterator
from html import unescape
from itertools import accumulate

import xxhash

# HTML tags, grouped by behaviour.
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_BLOCKS = _HEADINGS | set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section"
    " summary table tbody td tfoot th thead tr ul".split()
)
_IGNORED_TAGS = set(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = (
    "iframe|noembed|noframes|noscript|script|style|template|textarea|title"
)
_BOILERPLATE_TAGS = set(
    "aside audio button canvas dialog footer menu nav select svg video".split()
)
# Maps a tag with an optional end tag to (tags it implicitly closes, scope boundary tags).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"menu", "ol", "ul"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Keywords in a class, id or role that mark an element as likely boilerplate.
_BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar"
    " navigation newsletter notice pagination popup promo related share sidebar social sponsor"
    " sponsored subscribe widget".split()
)

_ATTRIBUTES = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:-->|\Z))
      | ({_NON_RENDERED_TAGS})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))
      | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Eight digits already exceed the Unicode range, and Python rejects ints with thousands of digits.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Element:
    """An HTML element spanning the text fragments in `[start, stop)`."""

    def __init__(self, tag: str, kind: str, start: int):
        self.tag = tag
        self.kind = kind
        self.start = start
        self.stop = start
        self.content = xxhash.xxh64(tag.encode())

    @property
    def digest(self) -> int:
        """A hash of the subtree's tags and words. Attributes are excluded as they vary by page."""
        return self.content.intdigest() >> 1

    def holds(self, other: "Element") -> bool:
        return self.start <= other.start and other.stop <= self.stop


def _classify_element(tag: str, attributes: str) -> str:
    """Return the effective tag, `furniture` for boilerplate or `suspect` for likely boilerplate."""
    if tag in _BOILERPLATE_TAGS:
        return "furniture"
    if attributes:
        attrs = dict(_ATTRIBUTE.findall(attributes.lower()))
        if "hidden" in attrs or _HIDDEN_STYLE.search(attrs.get("style", "")):
            return "furniture"
        role = attrs.get("role", "").strip("\"'")
        names = f"{attrs.get('class', '')} {attrs.get('id', '')} {role}"
        tokens = re.findall("[a-z0-9]+", names)
        if not _BOILERPLATE_KEYWORDS.isdisjoint(tokens):
            return "suspect"
        if role in ("article", "main"):
            return role
        if "header" in tokens and tag == "div":
            return "header"
    return "suspect" if tag == "form" else tag


class Page:
    """A parsed page: its text fragments (`pieces`) and non-empty `elements` in document order."""

    def __init__(self, html: str):
        self.pieces: list[str] = []
        self._sizes: list[int] = []
        self._in_link: list[bool] = []
        self._root = Element("", "", 0)
        self._open, self._depths = [self._root], {}
        self.elements: list[Element] = []

        parts = _MARKUP.split(html.removeprefix("\N{BYTE ORDER MARK}"))
        self._add_text(parts[0])
        for closing, tag, attributes, text in zip(
            *(parts[offset::5] for offset in range(2, 6))
        ):
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        self._close_from(1)
        self._root.stop = len(self.pieces)
        text_len = _make_range_sum(self._sizes)
        self.elements = [element for element in self.elements if text_len(element)]

    def subtrees(self) -> set[int]:
        """Return the subtree hashes of all block elements that contain text."""
        return {element.digest for element in self.elements if element.tag in _BLOCKS}

    def main_text(
        self, common: Container[int] = (), universal: Container[int] = ()
    ) -> str:
        """Extract the main text, removing the site template and boilerplate identified by markup.

        `universal` subtrees are always removed. Subtrees that are only `common` on the site are
        kept inside an `article` element, because article text may be quoted on other pages.
        """
        sizes = list(self._sizes)
        for element in self._unwanted(common, universal):
            sizes[element.start : element.stop] = [0] * (element.stop - element.start)
        fragments = [
            fragment if sizes[i] or fragment.isspace() else ""
            for part in self._main_parts(sizes)
            for i, fragment in enumerate(
                self.pieces[part.start : part.stop], part.start
            )
        ]
        return " ".join("".join(fragments).split())

    def _unwanted(
        self, common: Container[int], universal: Container[int]
    ) -> Iterator[Element]:
        text_len = _make_range_sum(self._sizes)
        link_len = _make_range_sum(
            [n * in_link for n, in_link in zip(self._sizes, self._in_link)]
        )
        first_by_kind = {element.kind: element for element in reversed(self.elements)}
        landmarks = [
            first_by_kind[kind] for kind in ("main", "h1") if kind in first_by_kind
        ]
        landmarks = (
            landmarks
            or [
                first_by_kind[kind]
                for kind in ("article", "p")
                if kind in first_by_kind
            ][:1]
        )

        removed_stop = article_stop = 0
        for element in self.elements:
            if element.start < removed_stop:
                continue
            kind, is_block = element.kind, element.tag in _BLOCKS
            # A form or a class such as "with-sidebar" may wrap the article itself.
            if kind == "suspect" and any(map(element.holds, landmarks)):
                is_wrapper = element.tag in ("article", "main") or 2 * text_len(
                    element
                ) > text_len(self._root)
                kind = element.tag if is_wrapper else kind
            is_boilerplate = (
                kind in ("furniture", "suspect")
                or is_block
                and element.digest in universal
            )
            if kind == "article":
                article_stop = max(article_stop, element.stop)
            elif is_block and element.start >= article_stop:
                is_link_list = kind != "h1" and link_len(element) > 0.9 * text_len(
                    element
                )
                is_boilerplate = (
                    is_boilerplate or kind == "header" or element.digest in common
                )
                is_boilerplate = (
                    is_boilerplate
                    or is_link_list
                    and not any(map(element.holds, landmarks))
                )
            if is_boilerplate:
                removed_stop = element.stop
                yield element

    def _main_parts(self, sizes: list[int]) -> list[Element]:
        """Select titled articles, falling back to the longest article, then the title's block."""
        text_len = _make_range_sum(sizes)
        candidates = [element for element in self.elements if text_len(element)]
        scope = next(
            (element for element in candidates if element.kind == "main"), self._root
        )
        candidates = [element for element in candidates if scope.holds(element)]

        articles, titled_articles = [], []
        for element in candidates:
            in_article = bool(articles) and articles[-1].holds(element)
            if "article" in (element.kind, element.tag) and not in_article:
                articles.append(element)
            elif (
                element.tag == "h1"
                and in_article
                and articles[-1] not in titled_articles[-1:]
            ):
                titled_articles.append(articles[-1])
        if titled_articles:
            return titled_articles
        longest = max(articles, key=text_len, default=None)
        if longest and 4 * text_len(longest) >= text_len(scope):
            return [longest]
        title = next((element for element in candidates if element.tag == "h1"), scope)
        containers = [
            e
            for e in candidates
            if e.tag in ("div", "td") and 2 * text_len(e) > text_len(scope)
        ]
        return [
            scope,
            *(container for container in containers if container.holds(title)),
        ][-1:]

    def _add_piece(self, fragment: str, size: int) -> None:
        self.pieces.append(fragment)
        self._sizes.append(size)
        self._in_link.append(bool(self._depths.get("a")))

    def _add_text(self, markup: str) -> None:
        text = (
            unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", markup))
            if "&" in markup
            else markup
        )
        normalised = " ".join(text.split())
        self._open[-1].content.update(normalised.encode(errors="replace"))
        self._add_piece(text, len(normalised))

    def _depth(self, tag: str) -> int:
        """Return the depth of the innermost open element with this tag, or 0 if there is none."""
        depths = self._depths.get(tag)
        return depths[-1] if depths else 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCKS:
            self._close_from(self._depth("p"))
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = (
                max(map(self._depth, tags)) for tags in _IMPLIED_END_TAGS[tag]
            )
            if close_depth > scope_depth:
                self._close_from(close_depth)
        is_self_closing = f" {attributes}".endswith(('"/', "'/", " /"))
        if tag not in _IGNORED_TAGS and not is_self_closing:
            element = Element(tag, _classify_element(tag, attributes), len(self.pieces))
            self.elements.append(element)
            self._depths.setdefault(tag, []).append(len(self._open))
            self._open.append(element)
        if tag in _BLOCKS or tag == "br":
            self._add_piece(" ", 0)

    def _end(self, tag: str) -> None:
        self._close_from(self._depth(tag))
        if tag in _BLOCKS or tag == "br":
            self._add_piece(" ", 0)

    def _close_from(self, depth: int) -> None:
        while 0 < depth < len(self._open):
            element = self._open.pop()
            self._depths[element.tag].pop()
            element.stop = len(self.pieces)
            self._open[-1].content.update(element.content.digest())


def _make_range_sum(sizes: list[int]):
    """Return a function that sums `sizes` over an element's range of text fragments."""
    prefix_sums = [0, *accumulate(sizes)]
    return lambda element: prefix_sums[element.stop] - prefix_sums[element.start]
