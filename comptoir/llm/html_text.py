"""Main text of web pages, by composite text density.

Each node of a page is rated by its characters per tag, lowered by the share
that lies in links.  The node whose children have the largest sum of densities
holds the article.  Parts beside it belong to the same article if their
paragraphs are of a similar length.  Forms, and elements whose class or id
clearly names a comment, notice, advert or sidebar, are removed unless they hold
the article.  Other names only mark candidates: what has paragraphs like the
article's stays.  The work grows in proportion to the page, however malformed.
"""

from __future__ import annotations

import html
import math
import re
from collections import deque
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame, SparkSession

from comptoir.llm.batches import map_slices, texts
from comptoir.tables import read_table

#: A comment, declaration or tag; one that never ends reaches to the end of the page.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*+(?:>|\Z)|"
    r"<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)", re.S)
_ATTRIBUTE = re.compile(r"(?:^|\s)(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?(?=\s|/|$)", re.I)
_SPACE = re.compile(r"\s+")

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Their content is no markup.
_RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "xmp"}
#: Parts of a page that are never its article.
_NEVER = _RAW | {"head", "nav", "footer", "aside", "button", "select", "svg", "template", "object", "dialog", "menu"}
#: Words in class and id of parts that don't belong to the article, unless they hold it.
_FOREIGN = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)(ads?|adverts?|advertisements?|advertising|sponsored|sidebar|comments?|disqus|respond|cookie|gdpr|notice|"
    r"popup|modal|newsletter|subscribe|subscription-form)(?![a-z])")
#: Words in class and id of parts that may not belong to it.
_MARKED = re.compile(
    r"(?<![a-z])(banner|sponsors?|promo\w*|nav|navbar|navigation|menu|breadcrumbs?|footer|cookies|consent|alert|"
    r"subscri\w*|social|share|sharing|related|recommend\w*|pagination|pager|masthead|toolbar|login|search)(?![a-z])")
_MARKED_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "alert", "dialog", "menu"}
_IN_HEAD = _RAW | {"base", "link", "meta", "template"}
_BLOCKS = {"address", "article", "aside", "blockquote", "body", "center", "dd", "details", "div", "dl", "dt", "fieldset", "figcaption",
           "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li", "main", "nav", "ol", "p",
           "pre", "section", "summary", "table", "tbody", "td", "tfoot", "th", "thead", "tr", "ul"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PARAGRAPHS = {"p", "blockquote", "pre", "li", "td"}
#: Entries of a menu are shorter on average.
_MENU_CHARS = 20
#: Stands for any open block but a paragraph.
_ANY_BLOCK = "#block"
#: A start tag closes an open element of these names, unless one of the containers was opened after it.
_CLOSES = {"li": (("li",), ("ul", "ol")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)), "tr": (("tr",), ("table",)),
           "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")), "option": (("option",), ("select",))}


class Node:
    """An element; ``parts`` are its texts and elements in order."""

    __slots__ = ("name", "parent", "attributes", "parts", "inside", "dropped", "foreign", "marked", "own", "chars", "tags", "link_chars", "link_tags", "headings",
                 "run", "squares", "density", "total")

    def __init__(self, name: str, parent: Node | None = None, attributes: str = ""):
        self.name, self.parent, self.attributes = name, parent, attributes
        self.parts: list[str | Node] = []
        #: Whether the page itself says that this is in its article.
        self.inside = parent is not None and (parent.inside or parent.name in ("article", "main"))
        self.dropped = self.foreign = self.marked = False
        self.own = self.chars = self.tags = self.link_chars = self.link_tags = self.headings = self.run = self.squares = 0
        self.density = self.total = 0.0
        if parent is not None:
            self._judge_names()

    def _judge_names(self) -> None:
        """Set whether the element is never text, or may not be."""
        name = self.name
        self.dropped = name in _NEVER or name == "header" and not self.inside
        self.foreign = name == "form"
        if self.dropped or not self.attributes or name in ("html", "body", "main"):
            return
        for key, *values in _ATTRIBUTE.findall(self.attributes):
            key, value = key.lower(), "".join(values).lower()
            if name == "article" and key not in ("class", "id"):
                continue
            match key:
                # The id of a heading names its subject.
                case "class" | "id" if name not in _HEADINGS:
                    value = value.replace("_", "-")
                    self.foreign |= _FOREIGN.search(value) is not None
                    self.marked |= name != "article" and _MARKED.search(value) is not None
                case "role":
                    self.dropped |= value in _MARKED_ROLES
                    self.foreign |= value == "form"
                case "hidden":
                    self.dropped = True
                case "aria-hidden":
                    self.dropped |= value == "true"
                case "style":
                    self.dropped |= "display:none" in value.replace(" ", "")

    @property
    def plain(self) -> int:
        """Characters outside links."""
        return self.chars - self.link_chars

    @property
    def paragraph(self) -> float:
        """Usual length of a paragraph: the mean over all characters of that of the block they are in."""
        return (self.squares if self.name in _BLOCKS else self.squares + self.run ** 2) / max(self.plain, 1)

    @property
    def look(self) -> str:
        """The class attribute."""
        return next(("".join(values) for key, *values in _ATTRIBUTE.findall(self.attributes) if key.lower() == "class"), "")


class _Open:
    """The open elements, outermost first, and where those of each name stand."""

    def __init__(self, root: Node):
        self.nodes = [root]
        self.places: dict[str, list[int]] = {}

    def last(self, *names: str) -> int:
        """Place of the innermost element of these names; 0, the root's, if none is open."""
        return max((places[-1] for name in names if (places := self.places.get(name))), default=0)

    def push(self, node: Node) -> None:
        for name in self._names(node):
            self.places.setdefault(name, []).append(len(self.nodes))
        self.nodes.append(node)

    def close(self, place: int) -> None:
        """Close the element at ``place`` and all inside it; the root stays open."""
        while len(self.nodes) > max(place, 1):
            for name in self._names(self.nodes.pop()):
                self.places[name].pop()

    def close_before(self, names: tuple[str, ...], containers: tuple[str, ...]) -> None:
        """Close the innermost element of ``names`` if no container is open within it."""
        place = self.last(*names)
        if place > self.last(*containers):
            self.close(place)

    @staticmethod
    def _names(node: Node) -> tuple[str, ...]:
        return (node.name, _ANY_BLOCK) if node.name in _BLOCKS and node.name != "p" else (node.name,)


def parse(source: str) -> Node:
    """The elements of a page; end tags may be missing or wrong."""
    root = Node("html")
    still_open = _Open(root)
    at = 0
    while tag := _TOKEN.search(source, at):
        now = still_open.nodes[-1]
        if tag.start() > at:
            now.parts.append(source[at:tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if tag[1]:
            if place := still_open.last(name):
                still_open.close(place)
            continue
        if name == "html":
            continue
        if name == "body" or now.name == "head" and name not in _IN_HEAD:
            still_open.close(0)
        if name in _BLOCKS:
            still_open.close_before(("p",), (_ANY_BLOCK,))
        if name in _CLOSES:
            still_open.close_before(*_CLOSES[name])
        now = still_open.nodes[-1]
        node = Node(name, now, tag[3])
        now.parts.append(node)
        if name in _RAW:
            end = re.compile(f"</{re.escape(name)}(?=[\\s/>])[^>]*+(?:>|\\Z)", re.I).search(source, at)
            at = end.end() if end else len(source)
        elif name not in _VOID:
            still_open.push(node)
    still_open.nodes[-1].parts.append(source[at:])
    return root


def _nodes(root: Node) -> list[Node]:
    """All nodes that aren't dropped, parents first."""
    found = [root]
    for node in found:
        found += [part for part in node.parts if isinstance(part, Node) and not part.dropped]
    return found


def _drop_foreign(root: Node) -> None:
    """Drop the comments, notices, adverts, sidebars and forms of a page, but for those around its article; also sets ``own``."""
    nodes = _nodes(root)
    #: The outermost foreign element that each node is in.
    outer: dict[Node, Node | None] = {}
    size: dict[Node | None, int] = {None: 0}
    paragraphs = False
    for node in nodes:
        node.own = sum(len(part.strip()) for part in node.parts if isinstance(part, str))
        outer[node] = outer.get(node.parent) or (node if node.foreign and not _in_sentence(node) else None)
        if node.name != "a":
            size[outer[node]] = size.get(outer[node], 0) + node.own
        paragraphs |= outer[node] is None and node.name in _PARAGRAPHS - {"li", "td"} and node.own > 0
    named = [node for node in nodes if node.name in ("article", "main") and not node.foreign] or [node for node in nodes if node.name == "h1"]
    around: Node | None = None
    if named:
        around = named[0] if all(outer[node] for node in named) else None
    elif not paragraphs and len(size) > 1:
        # Without any paragraph elsewhere, the largest of them is the page itself.
        largest = max((node for node in size if node), key=lambda node: size[node])
        around = largest if size[largest] > 10 * size[None] else None
    while around is not None:
        around.foreign = False
        around = around.parent
    for node in nodes:
        node.dropped |= node.foreign and not _in_sentence(node)


def _rate(root: Node) -> list[Node]:
    """Set the densities, and the sum of those of its children for each node."""
    _drop_foreign(root)
    nodes = _nodes(root)
    for node in reversed(nodes):
        node.chars += node.own
        node.run += node.own
        node.headings += node.name in _HEADINGS
        if node.name == "a":
            node.link_chars, node.link_tags, node.run = node.chars, node.tags + 1, 0
        elif node.name in _BLOCKS:
            node.squares += node.run ** 2
        if node.parent is not None:
            up = node.parent
            up.chars += node.chars
            up.tags += node.tags + 1
            up.link_chars += node.link_chars
            up.link_tags += node.link_tags
            up.headings += node.headings
            up.squares += node.squares
            if node.name not in _BLOCKS:
                up.run += node.run
    body = next((node for node in nodes if node.name == "body"), root)
    usual = body.link_chars / max(body.chars, 1)
    for node in nodes:
        if not node.chars:
            continue
        tags, links = max(node.tags, 1), max(node.link_chars, 1)
        plain = max(node.chars - node.link_chars, 1)
        # The squared e keeps the logarithm's base well over one on pages without links.
        base = math.log(node.chars / plain * node.link_chars + usual * node.chars + math.e ** 2)
        inner = node.chars / links * tags / max(node.link_tags, 1)
        node.density = node.chars / tags * math.log(max(inner, 1.0)) / math.log(base)
    for node in nodes[1:]:
        node.parent.total += node.density
    return nodes


def _blocks(parts: Iterable[Node | str], paragraph: float) -> Iterator[str]:
    """Texts of the blocks of an article, in order; ``\\0`` stands between them."""
    waiting: list[Node | str | None] = [*parts][::-1]
    headed = False
    while waiting:
        part = waiting.pop()
        if part is None:  # the end of a heading
            headed = True
        elif isinstance(part, str):
            headed = headed and not part.strip("\0 \t\r\n\f")
            yield html.unescape(part)
        elif part.name in ("br", "hr", "wbr"):
            yield {"br": " ", "hr": "\0", "wbr": ""}[part.name]
        elif part.dropped or part.marked and not _in_sentence(part) and not _is_alike(part, paragraph / 2) or not headed and _is_menu(part):
            continue
        elif part.name in _HEADINGS:
            headed = False
            waiting += [None, "\0", *part.parts[::-1], "\0"]
        else:
            block = part.name in _BLOCKS
            yield "\0" * block
            waiting += [*["\0"] * block, *part.parts[::-1]]


def _in_sentence(node: Node) -> bool:
    """Whether an element is a piece of running text, such as a word in italics."""
    return node.name not in _BLOCKS and node.parent is not None and (node.parent.own > 0 or node.name != "a" and (
        node.parent.name not in _BLOCKS or node.parent.name in _PARAGRAPHS | _HEADINGS))


def _is_alike(part: Node | str, least: float) -> bool:
    """Whether a part is text rather than links, and its paragraphs have a usual length of ``least`` at least."""
    if isinstance(part, str):
        return len(part.strip()) >= max(least, 1)
    return not part.dropped and part.plain >= max(part.link_chars, 1) and part.paragraph >= least


def _is_menu(node: Node) -> bool:
    """Whether a block only lists links of a word or two.  Under a heading, such a list is part of the text."""
    return (node.name in _BLOCKS - _PARAGRAPHS - _HEADINGS and not node.headings and node.link_tags > 1
            and node.link_chars > node.plain and node.link_chars < _MENU_CHARS * node.link_tags)


def _article(nodes: list[Node]) -> Node:
    """The element with the largest sum of densities, or the article around it."""
    body = next((node for node in nodes if node.name == "body"), nodes[0])
    article = max(nodes, key=lambda node: node.total)
    if not article.total:
        return body
    # Text around a short heading or a single paragraph belongs to the same article.
    while article.parent is not None and article.name not in ("article", "main", "body") and (
            article.name not in _BLOCKS or article.name in _PARAGRAPHS | {"ul", "ol"} or article.inside):
        article = article.parent
    if article.name not in ("article", "main"):
        rivals = _unmarked(body, article)
        named = [node for node in nodes if node.name in ("article", "main") and 2 * node.plain > rivals]
        article = named[-1] if named else article
    return article


def _unmarked(body: Node, article: Node) -> int:
    """Characters outside links and marked elements; one that holds the article doesn't count as marked."""
    around: set[Node] = set()
    node: Node | None = article
    while node is not None:
        around.add(node)
        node = node.parent
    count, waiting = 0, [body]
    while waiting:
        part = waiting.pop()
        if not part.dropped and part.name != "a" and (not part.marked or part in around):
            count += part.own
            waiting += [inner for inner in part.parts if isinstance(inner, Node)]
    return count


def _with_siblings(article: Node) -> Iterable[Node | str]:
    """The article and, unless the page says where it ends, the parts of it that lie beside it or further up."""
    chosen: deque[Node | str] = deque([article])
    node = article
    while node.name not in ("article", "main", "body") and node.parent is not None:
        parts, look = node.parent.parts, node.look
        at = next(i for i, part in enumerate(parts) if part is node)
        found = [i for i, part in enumerate(parts) if i == at or _is_sibling(part, node, look, article.paragraph)]
        first = found[0]
        while first and (parts[first - 1].name in _HEADINGS if isinstance(parts[first - 1], Node) else not parts[first - 1].strip()):
            first -= 1
        chosen.extendleft(parts[first:at][::-1])
        chosen.extend(parts[at + 1:found[-1] + 1])
        node = node.parent
    return chosen


def _is_sibling(part: Node | str, node: Node, look: str, paragraph: float) -> bool:
    """Whether a part beside ``node`` belongs to the same article: by its paragraphs, or as one of a series of sections."""
    if isinstance(part, str) or part.marked:
        return _is_alike(part, paragraph / (4 if isinstance(part, str) else 2))
    series = part.name == node.name and (part.name == "section" or look != "" and part.look == look)
    return _is_alike(part, 0 if series else paragraph / 4)


def main_text(source: str) -> str:
    """The article of a page: its blocks joined by an empty line, or an empty text if there is none."""
    nodes = _rate(parse(source.replace("\0", "")))
    article = _article(nodes)
    node: Node | None = article
    while node is not None:
        node.marked = False
        node = node.parent
    text = "".join(_blocks(_with_siblings(article), article.paragraph))
    blocks = (_SPACE.sub(" ", block).strip() for block in text.split("\0"))
    return "\n\n".join(block for block in blocks if block)


def extract_text(pages: DataFrame) -> DataFrame:
    """Extract the main text of whole pages.

    Returns per row page_id, url, text and n_chars (code points).  White space
    within a block becomes one space, and character references are decoded.  A
    null or empty page, or one without text, gives an empty text.
    """

    def make():
        def step(part):
            found = [main_text(source) for source in texts(part, "html")]
            return {"page_id": part.column("page_id"), "url": part.column("url"), "text": found, "n_chars": [len(text) for text in found]}

        return step

    return map_slices(pages.select("page_id", "url", "html"), "html", "page_id long, url string, text string, n_chars long", make)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main texts of the pages of ``folder``."""
    return extract_text(read_table(spark, folder, "pages"))
