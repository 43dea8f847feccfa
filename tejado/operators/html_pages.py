"""Reading listing cards and page facts out of one stored result page.

This module runs inside Spark tasks (see :mod:`tejado.operators.extract`) and
only uses the standard library, so it can be shipped to executors by value.

Pages are tokenized with one regular expression and built into a small
element tree. The tree builder follows the browser rules that matter for result pages:
``tbody``/``thead``/``tfoot`` are transparent (browsers insert ``tbody``, so a
path never names it), void elements have no children, and an open ``tr``,
``td``, ``th``, ``option``, ``li`` or ``p`` is closed by the start of its next
sibling. Script and style content is text, not markup.

Element paths use ``/`` for a direct child, ``tag{n}`` for the nth element
child of any tag (CSS ``:nth-child``), ``tag[n]`` for the nth child of that tag
(XPath), and ``tag.class`` for a required class. Where several elements match a
path, the first in document order wins.
"""

from __future__ import annotations

import re
from html import unescape
from urllib.parse import urljoin

VOID = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
TRANSPARENT = frozenset(("tbody", "thead", "tfoot"))
CLOSES_P = frozenset(
    "address article aside blockquote details dialog div dl fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul".split()
)
NOT_TEXT = frozenset(("script", "style", "template"))


class Element:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []


class _TreeBuilder:
    def __init__(self):
        self.root = Element("#document", {})
        self.stack = [self.root]

    def _close(self, names, boundaries) -> bool:
        stack = self.stack
        for i in range(len(stack) - 1, 0, -1):
            tag = stack[i].tag
            if tag in names:
                del stack[i:]
                return True
            if tag in boundaries:
                return False
        return False

    def start(self, tag, attrs):
        if tag in TRANSPARENT:
            return
        if tag == "tr":
            self._close(("tr",), ("table",))
        elif tag in ("td", "th"):
            self._close(("td", "th"), ("tr", "table"))
        elif tag == "option":
            self._close(("option",), ("select",))
        elif tag == "li":
            self._close(("li",), ("ul", "ol"))
        if tag in CLOSES_P:
            self._close(("p",), ("td", "th", "table", "button"))
        el = Element(tag, attrs)
        self.stack[-1].children.append(el)
        if tag not in VOID:
            self.stack.append(el)

    def end(self, tag):
        if tag in TRANSPARENT or tag in VOID:
            return
        if tag in ("tr", "td", "th"):
            self._close((tag,), ("table",))
        elif tag == "table":
            self._close((tag,), ())
        else:
            # As browsers do: a stray end tag closes nothing outside its own table cell.
            self._close((tag,), ("td", "th", "table"))

    def data(self, text):
        if text:
            self.stack[-1].children.append(text)


# Markup tokens: comments ('<!-->' and '<!--->' are whole ones, and '--!>' ends one too), declarations, end tags (group 1) and start tags
# (name in group 2, attribute text in group 3). A quote opens a quoted value,
# which may hold '>', only after '='. Text between tokens is character data; a '<'
# that starts no token is text. A tag that never closes takes the rest of the page, as
# in browsers, so every character is read once.
_TOKEN = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<[!?][^>]*>?"
    r"|</([a-zA-Z][^\s/>]*+)[^>]*+>?"
    r"""|<([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')|=)*+)(?:>|(\Z))""",
    re.S,
)
_ATTR = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?""")
# Elements whose content is text, not markup; in the second group entities are decoded.
RAW_TEXT = frozenset(("script", "style"))
ESCAPABLE_RAW_TEXT = frozenset(("textarea", "title"))


def _attrs(text: str) -> dict:
    values: dict = {}
    if text:
        for m in _ATTR.finditer(text):
            v = m.group(2)
            if v is None:
                v = ""
            elif v[:1] in ("'", '"'):
                v = _decoded(v[1:-1])
            else:
                v = _decoded(v)
            values.setdefault(m.group(1).lower(), v)
    return values


def _decoded(text: str) -> str:
    return unescape(text) if "&" in text else text


def parse_html(html: str) -> Element:
    """The element tree of a page; entities are decoded in text and attribute values."""
    builder = _TreeBuilder()
    pos, n = 0, len(html)
    while pos < n:
        m = _TOKEN.search(html, pos)
        if m is None:
            builder.data(_decoded(html[pos:]))
            break
        if m.start() > pos:
            builder.data(_decoded(html[pos:m.start()]))
        pos = m.end()
        end_name, start_name = m.group(1, 2)
        if end_name is not None:
            builder.end(end_name.lower())
        elif start_name is not None and m.group(4) is None:
            tag = start_name.lower()
            builder.start(tag, _attrs(m.group(3)))
            if tag in RAW_TEXT or tag in ESCAPABLE_RAW_TEXT:
                # Lower-casing the page could change its length, and with it all places.
                close = re.compile("</" + tag, re.IGNORECASE | re.ASCII).search(html, pos)
                stop = close.start() if close else n
                content = html[pos:stop]
                builder.data(_decoded(content) if tag in ESCAPABLE_RAW_TEXT else content)
                pos = stop
    return builder.root


_STEP = re.compile(r"([a-z0-9]+)((?:\.[\w-]+)*)(?:#([\w-]+))?(?:\{(\d+)\}|\[(\d+)\])?")


def compile_path(path: str) -> tuple:
    steps = []
    for part in path.split("/"):
        m = _STEP.fullmatch(part)
        if not m:
            raise ValueError(f"bad path step {part!r} in {path!r}")
        tag, classes, ident, nth_any, nth_tag = m.groups()
        steps.append((
            tag,
            frozenset(c for c in classes.split(".") if c),
            ident,
            int(nth_any) if nth_any else 0,
            int(nth_tag) if nth_tag else 0,
        ))
    return tuple(steps)


def _select(start: Element, steps: tuple, depth: int):
    if depth == len(steps):
        yield start
        return
    tag, classes, ident, nth_any, nth_tag = steps[depth]
    position = 0
    same_tag = 0
    for child in start.children:
        if not isinstance(child, Element):
            continue
        position += 1
        if child.tag != tag:
            continue
        same_tag += 1
        if nth_any and position != nth_any:
            continue
        if nth_tag and same_tag != nth_tag:
            continue
        if classes and not classes <= set(child.attrs.get("class", "").split()):
            continue
        if ident is not None and child.attrs.get("id") != ident:
            continue
        yield from _select(child, steps, depth + 1)


def select_first(start: Element | None, steps: tuple) -> Element | None:
    if start is None:
        return None
    return next(_select(start, steps, 0), None)


def find_first(root: Element, tag: str | None = None, ident: str | None = None) -> Element | None:
    """First element in document order with the given tag and/or id."""
    stack = [root]
    while stack:
        el = stack.pop()
        if el is not root and (tag is None or el.tag == tag) and (ident is None or el.attrs.get("id") == ident):
            return el
        stack.extend(c for c in reversed(el.children) if isinstance(c, Element))
    return None


_ASCII_SPACE = re.compile(r"[ \t\n\r\f]+")


def text_of(el: Element | None, *, nbsp_to_space: bool = True) -> str | None:
    """Visible text: descendant text, ASCII whitespace collapsed and trimmed, br as a line break.

    Script and style content is skipped. With ``nbsp_to_space`` a no-break space
    then becomes a plain space, as a browser's rendered text does.
    """
    if el is None:
        return None
    lines: list[list[str]] = [[]]
    stack = list(reversed(el.children))
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            lines[-1].append(node)
        elif node.tag == "br":
            lines.append([])
        elif node.tag not in NOT_TEXT:
            stack.extend(reversed(node.children))
    text = "\n".join(_ASCII_SPACE.sub(" ", "".join(line)) for line in lines).strip(" ")
    return text.replace("\xa0", " ") if nbsp_to_space else text


def attr_of(el: Element | None, name: str) -> str | None:
    return None if el is None else el.attrs.get(name)


def resolve(base: str | None, href: str | None) -> str | None:
    """``href`` as an absolute link; an empty query or fragment keeps its sign."""
    if href is None or not base:
        return href
    target, hash_sign, fragment = href.partition("#")
    try:
        if not target:
            return urljoin(base, href)
        link = base.partition("#")[0].partition("?")[0] if target == "?" else urljoin(base, target)
    except ValueError:  # a malformed link stays as it is written
        return href
    if target.endswith("?") and "?" not in link:
        link += "?"
    return link + hash_sign + fragment


# Page structure of a result page, relative to the element with id 'listing'.
GRID = compile_path("table/tr/td/table/tr{2}/td/div/div{2}")
COLUMNS = ((1, compile_path("table{1}")), (2, compile_path("table{3}")))
CARD_ROWS = 15
CARDS = tuple(
    compile_path(f"tr{{{i}}}/td/div.dv-classified-row.dv-classified-row-v2/table/tr/td{{2}}/table")
    for i in range(1, CARD_ROWS + 1)
)
TITLE = compile_path("tr{1}/td/a/div/span")
LINK = compile_path("tr{1}/td/a")
ROOMS = compile_path("tr{2}/td{1}/div{1}/span")
PRICE = compile_path("tr{2}/td{1}/div{2}/span{2}/font")
TYPE1 = compile_path("tr{2}/td{1}/div{2}/span{4}")
TYPE2 = compile_path("tr{2}/td{1}/div{2}/span{5}")
BROKER_LOGO = compile_path("tr{2}/td{2}/center/a/img")
LOCATION = compile_path("tr{3}/td")
NEXT_LINK = compile_path("table/tr/td/table/tr[2]/td/table[5]/tr[1]/td[3]/div/a")
SORT_MENU_ID = "jumpMenu"


def _options(select: Element):
    stack = list(reversed(select.children))
    while stack:
        node = stack.pop()
        if isinstance(node, Element):
            if node.tag == "option":
                yield node
            else:
                stack.extend(reversed(node.children))


def sort_label(root: Element) -> str | None:
    """Text of the selected option of select#jumpMenu, or of its first option if none is selected."""
    menu = find_first(root, "select", SORT_MENU_ID)
    if menu is None:
        return None
    first = None
    for opt in _options(menu):
        if "selected" in opt.attrs:
            return text_of(opt, nbsp_to_space=False)
        if first is None:
            first = opt
    return text_of(first, nbsp_to_space=False)


def read_card(card: Element, url: str | None) -> tuple:
    return (
        text_of(select_first(card, TITLE)),
        text_of(select_first(card, ROOMS)),
        text_of(select_first(card, PRICE)),
        text_of(select_first(card, TYPE1)),
        text_of(select_first(card, TYPE2)),
        text_of(select_first(card, LOCATION)),
        resolve(url, attr_of(select_first(card, LINK), "href")),
        attr_of(select_first(card, BROKER_LOGO), "alt"),
    )


def read_page(html: str | None, url: str | None, *, with_cards: bool = True):
    """(has_grid, next_url, sort_label, cards) of one page.

    cards is a list of (row_no, col_no, title, rooms, price, type1, type2,
    location, link, broker_alt); a page without the grid gives none, and so
    does ``with_cards=False`` (for jobs that only need the page facts).
    """
    root = parse_html(html or "")
    listing = find_first(root, ident="listing")
    grid = select_first(listing, GRID)
    cards = []
    if grid is not None and with_cards:
        for col_no, column_path in COLUMNS:
            column = select_first(grid, column_path)
            if column is None:
                continue
            for row_no, card_path in enumerate(CARDS, 1):
                card = select_first(column, card_path)
                if card is not None:
                    cards.append((row_no, col_no, *read_card(card, url)))
    next_url = resolve(url, attr_of(select_first(listing, NEXT_LINK), "href"))
    return grid is not None, next_url, sort_label(root), cards
