"""The main text of web pages, by scoring the tree of elements.

Paragraphs earn points for length and commas and pass them to the elements
around them, less the share of their text that is links. The best container
and those siblings that score well or read like prose make the article.

Forms and elements with a telling class are page furniture, unless they wrap
the article.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Quotes enclose an attribute's value only right after the equals sign. A tag that nothing closes takes the rest of the page.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)(?:>|\Z)", re.DOTALL
)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
_SPACE = re.compile(r"\s+")

RAW = {"script", "style", "noscript", "template", "textarea", "iframe", "title"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption", "figure", "footer",
    "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary",
    "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul",
}
# Elements that never hold article text.
LEFT_OUT = {"nav", "aside", "footer", "menu", "button", "select", "dialog", "svg", "object", "canvas", "head"}
# Words in a class, id or role that mark page furniture.
FURNITURE = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|popup|modal|overlay|nav\w*|menu|breadcrumbs?|sidebar|side|"
    r"widget|footer|masthead|topbar|comments?|replies|reply|disqus|respond|share|sharing|social|related|recommend\w*|newsletter|subscribe|signup|login|search|"
    r"pagination|pager|tags|complementary|contentinfo|hidden)(?:$|[\s_-])",
    re.IGNORECASE,
)
# Those whose text may well be longer than the article.
LONG_FURNITURE = re.compile(r"(?:^|[\s_-])(?:cookies?|consent|comments?|replies|reply|disqus|respond|related|recommend\w*)(?:$|[\s_-])", re.IGNORECASE)
PARAGRAPHS = {"p", "pre", "blockquote", "td", "li", "dd", "div", "section", "article", "main", "body", "html"}


class _Element:
    """One element: its place in the tree, its score, and how much of its text is links.

    ``furniture`` is the share of the text that it must hold to count as a wrapper instead; 0 if nothing marks it.
    """

    __slots__ = ("tag", "parent", "left_out", "furniture", "score", "chars", "links", "depth", "in_article")

    def __init__(self, tag: str, parent: _Element | None, left_out: bool, furniture: float = 0.0):
        self.tag, self.parent, self.left_out, self.furniture = tag, parent, left_out, furniture
        self.score, self.chars, self.links = 0.0, 0, 0
        self.depth = parent.depth + 1 if parent else 0
        self.in_article = tag in ("article", "main") or (parent is not None and parent.in_article)

    def density(self) -> float:
        return self.links / self.chars if self.chars else 0.0

    def plain(self) -> int:
        return self.chars - self.links

    def around(self) -> Iterator[_Element]:
        """The element and all that hold it, from the inside out."""
        element: _Element | None = self
        while element is not None:
            yield element
            element = element.parent


def _blocks(page: str) -> tuple[list[tuple[_Element, str, int]], list[_Element]]:
    """The text blocks of a page in order, each with its element and its characters in links, and all elements."""
    root = _Element("html", None, False)
    at, current, elements, found, parts, linked, in_link = 0, root, [root], [], [], 0, False

    def flush() -> None:
        nonlocal linked
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        parts.clear()
        if text and not current.left_out:
            found.append((current, text, min(linked, len(text))))
        linked = 0

    while at < len(page):
        token = _TOKEN.search(page, at)
        piece = page[at : token.start() if token else len(page)]
        if current.tag == "head" and piece.strip():  # text ends a head that nothing closed
            parts.clear()
            current = current.parent or root
        parts.append(piece)
        linked += len(piece) if in_link else 0
        if token is None:
            break
        at = token.end()
        if token[2] is None:
            continue
        closing, tag = bool(token[1]), token[2].lower()
        if tag in RAW:
            if not closing:
                end = re.compile(rf"</{tag}\s*>", re.IGNORECASE).search(page, at)
                at = end.end() if end else len(page)
        elif tag == "a":
            in_link = not closing
        elif tag == "br":
            parts.append(" ")
        elif tag in BLOCKS or tag in LEFT_OUT:
            flush()
            if closing:
                element = current
                while element.parent is not None and element.tag != tag:
                    element = element.parent
                current = element.parent if element.parent is not None and element.tag == tag else current
            elif tag not in VOID:
                if current.tag in ("p", "head") or (current.tag == tag and tag in ("li", "dt", "dd", "td", "th", "tr")):
                    current = current.parent or current
                names = " ".join(a or b or c for a, b, c in _NAMED.findall(token[3]))
                marked = tag == "form" or (tag not in ("html", "body", "article", "main") and bool(FURNITURE.search(names)))
                out = current.left_out or tag in LEFT_OUT or (tag == "header" and not current.in_article)
                current = _Element(tag, current, out, marked and (0.9 if LONG_FURNITURE.search(names) else 0.5))
                elements.append(current)
    flush()
    return found, elements


def _count_text(found: list[tuple[_Element, str, int]], elements: list[_Element]) -> None:
    for element in elements:
        element.chars = element.links = 0
    for block, text, linked in found:
        block.chars += len(text)
        block.links += linked
    for element in reversed(elements):  # from the inside out
        if element.parent is not None:
            element.parent.chars += element.chars
            element.parent.links += element.links


def _leave_furniture_out(found: list[tuple[_Element, str, int]], elements: list[_Element]) -> None:
    """Mark as left out what lies in page furniture.

    A marked element is a wrapper, not furniture, if it holds the longest
    article or main element, or most of the text in that one (or in the page,
    if it has none).
    """
    _count_text(found, elements)
    page = elements[0]
    in_long = set()  # what lies in furniture whose text may be long; parents come first
    for element in elements:
        if id(element.parent) in in_long or (element.furniture > 0.5 and element.plain() <= element.furniture * page.plain()):
            in_long.add(id(element))
    articles = [e for e in elements if e.tag in ("article", "main") and e.plain() and id(e) not in in_long]
    article = max(articles, key=_Element.plain, default=page)
    wrappers, inside = {id(e) for e in article.around()}, {id(article)}
    for element in elements:
        if id(element.parent) in inside:
            inside.add(id(element))
        if element.furniture and id(element) not in wrappers:
            element.left_out |= id(element) not in inside or element.plain() <= element.furniture * article.plain()
        element.left_out |= element.parent is not None and element.parent.left_out


def main_text(page: str | None) -> str:
    """The article of a page, one line per block; empty if the page has none.

    Without an article or main element, all text counts that is neither in page furniture nor mostly links.
    """
    found, elements = _blocks(page or "")
    _leave_furniture_out(found, elements)
    found = [block for block in found if not block[0].left_out]
    if not found:
        return ""
    _count_text(found, elements)
    for element, text, _ in found:
        if element.tag in PARAGRAPHS:
            points = 1 + text.count(",") + min(len(text) / 100, 3)
            holder, share = element.parent if element.tag == "p" and element.parent else element, 1.0
            while holder is not None and share > 0.2:
                holder.score += points * share
                holder, share = holder.parent, share / 2
    rated = {id(e): e.score * (1 - e.density()) for e in elements}
    best = max(elements, key=lambda e: (rated[id(e)], -e.depth))
    while best.parent is not None and best.tag not in ("article", "main") and best.parent.in_article:
        best = best.parent  # a part of a marked article stands for the whole
    least = max(10.0, rated[id(best)] * 0.2)
    path = {id(e) for e in best.around()}
    # Where each element's branch leaves the way from the best container to the root: that element, and the branch.
    places: dict[int, tuple[_Element, _Element | None]] = {}
    for element in elements:
        joint, branch = (element, None) if id(element) in path else places[id(element.parent)]
        places[id(element)] = joint, branch or (None if joint is element else element)

    def kept(block: _Element, text: str, linked: int) -> bool:
        joint, branch = places[id(block)]
        if joint is best:
            return True
        if best.tag not in ("article", "main"):
            return (branch.density() if branch else linked / len(text)) < 0.5
        if branch is None or joint is not best.parent:
            return False
        prose = branch.tag == "p" and branch.density() < 0.25 and (len(text) > 80 or text.endswith((".", "!", "?")))
        return prose or rated[id(branch)] >= least or branch.tag in ("h1", "h2") or (branch.tag == "article" and branch.density() < 0.5)

    return "\n".join(block[1] for block in found if kept(*block))


@F.arrow_udf(T.StringType())
def extracted_text(page: pa.Array) -> pa.Array:
    """``main_text`` of every page; empty for null."""
    return pa.array([main_text(p) for p in page.to_pylist()], pa.string())
