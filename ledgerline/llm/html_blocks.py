"""HTML pages as the text blocks a reader sees, each with the elements around it."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from html import unescape
from typing import NamedTuple

#: Comments, declarations, closing and opening tags. A tag that the page breaks off in is dropped.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|</?[a-zA-Z][^>]*(?:>|\Z)""", re.DOTALL)
ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|hidden|aria-hidden|data-label)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?(?=\s|/|$)""", re.IGNORECASE)
NAME = re.compile(r"[a-z]+")
#: Elements inside a line of text; any other element starts a new block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose contents are no text of the page; the raw ones end only at their own closing tag.
RAW = frozenset("script style textarea title iframe noembed noframes xmp".split())
UNSEEN = RAW | frozenset("head noscript template svg math object select datalist".split())
#: Elements that can stand in a head. Pages may leave out </head>: any other element, or text, ends it.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())


#: What an opening tag ends though its closing tag is left out: these elements, looked for up to those.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "tbody": ({"thead", "tbody"}, {"table"}), "tfoot": ({"thead", "tbody"}, {"table"}), "a": ({"a"}, {"td", "li", "p", "div"}),
}
#: Words that name a part of a page in its element names, classes, ids or roles: first of the
#: main text, then of parts that surround or interrupt it.
MAIN_PARTS = ("article", "main", "content", "post", "entry", "story", "text", "body")
OTHER_PARTS = (
    "nav", "menu", "header", "banner", "footer", "aside", "sidebar", "widget", "ad", "ads", "advert", "advertisement",
    "sponsored", "promo", "cookie", "consent", "notice", "alert", "popup", "modal", "newsletter", "subscribe", "form",
    "search", "login", "comment", "comments", "reply", "discussion", "related", "recommended", "share", "social",
    "breadcrumb", "breadcrumbs", "pagination", "copyright", "legal", "disclaimer",
    "navigation", "complementary", "contentinfo",
)
PARTS = frozenset((*MAIN_PARTS, *OTHER_PARTS, "p", "li", "ul", "table", "button", "label", "figure", "h1", "h2", "blockquote", "pre"))
#: A class or id with one of these words tells the state of an element or page, not what it is.
STATES = frozenset("no not has is with without open closed enabled disabled show hide on off active layout theme page template".split())
#: An element with this share of the page's text, the beginning of the article included, holds the page rather than a part beside its text.
WHOLE = 0.75


class Block(NamedTuple):
    """text: with single spaces. around: parts of the page that it stands in, from the outermost inwards, each once.
    linked: the share of linked text. inside: whether it stands in the element that holds most of the page's plain text."""

    text: str
    around: tuple[str, ...]
    tag: str
    linked: float
    label: str | None
    inside: bool


class Element(NamedTuple):
    """An open element. box: the number of the nearest element that isn't inside a line. link: steps up to a link."""

    tag: str
    box: int
    label: str | None
    unseen: bool
    link: int


class Boxes:
    """All elements of a page that aren't inside a line: parent, tag and naming words of each."""

    def __init__(self) -> None:
        self.parent, self.tag, self.words = [0], [""], [()]

    def add(self, parent: int, tag: str, words: tuple[str, ...]) -> int:
        self.parent.append(parent)
        self.tag.append(tag)
        self.words.append(words)
        return len(self.parent) - 1

    def blocks(self, found: list[tuple[str, int, int, str | None]]) -> list[Block]:
        """The page's blocks, given the text, box, linked characters and label of each."""
        n, held = len(self.parent), [[0, 0, 0] for _ in self.parent]  # characters, plain ones, blocks
        for text, box, linked, _ in found:
            for k, more in enumerate((len(text), max(0, len(text) - linked), 1)):
                held[box][k] += more
        for box in range(n - 1, 0, -1):
            for k in range(3):
                held[self.parent[box]][k] += held[box][k]
        holds_start, heart = self.above(self.start(found)), 0
        for box in range(1, n):  # parents come before their children
            if self.parent[box] == heart and 2 * held[box][1] >= held[0][1] and held[box][2] > 1:
                heart = box
        around, inside = [()], [heart == 0]
        for box in range(1, n):
            whole = self.tag[box] in ("html", "body") or (held[box][0] >= WHOLE * held[0][0] and box in holds_start)
            own = [w for w in dict.fromkeys((self.tag[box], *self.words[box])) if w in PARTS and not (whole and w in OTHER_PARTS)]
            before = around[self.parent[box]]
            around.append((*(w for w in before if w not in own), *own) if own else before)
            inside.append(inside[self.parent[box]] or box == heart)
        return [Block(text, around[box], self.tag[box], min(1.0, linked / len(text)), label, inside[box]) for text, box, linked, label in found]

    def start(self, found: list[tuple[str, int, int, str | None]]) -> int:
        """The box where the article seems to begin: the first main heading, or else the first longer plain text."""
        plain = [(box, text) for text, box, linked, _ in found if 2 * linked < len(text)]
        return next((box for box, _ in plain if self.tag[box] == "h1"), next((box for box, text in plain if text.count(" ") > 9), 0))

    def above(self, box: int) -> set[int]:
        found = {box}
        while box:
            box = self.parent[box]
            found.add(box)
        return found


def naming_words(values: dict[str, str]) -> tuple[str, ...]:
    """Words of an element's classes, id and role, without names that tell a state, such as has-ads."""
    names = [re.findall(NAME, name) for k in ("class", "id", "role") for name in values.get(k, "").lower().split()]
    return tuple(w for name in names if STATES.isdisjoint(name) for w in name)


def blocks(html: str) -> list[Block]:
    """The page's text blocks in order; white space in a block is one space, references are decoded."""
    boxes, stack, there, out, parts, linked, at = Boxes(), [Element("", 0, None, False, 9)], Counter(), [], [], 0, 0

    def close_block() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            out.append((text, stack[-1].box, linked, stack[-1].label))
        parts.clear()
        linked = 0

    def pop() -> str:
        tag = stack.pop().tag
        there[tag] -= 1
        return tag

    def add(text: str) -> None:
        nonlocal linked
        if stack[-1].tag == "head" and text.strip():
            pop()
        if text and not stack[-1].unseen:
            parts.append(text)
            if stack[-1].link < 3:
                linked += len(text)

    def end_open(closed: set[str], stops: Callable[[Element], bool]) -> None:
        """Close the innermost of these elements, unless one that stops the search lies inside it."""
        if any(there[tag] > 0 for tag in closed):
            for e in reversed(stack):
                if e.tag in closed:
                    while pop() != e.tag:
                        pass
                    return
                if stops(e):
                    return

    while at < len(html):
        found = MARKUP.search(html, at)
        if found is None:
            add(html[at:])
            break
        add(html[at : found.start()])
        at = found.end()
        if found[2] is None:
            continue
        tag = found[2].lower()
        if stack[-1].tag == "head" and not found[1] and tag not in IN_HEAD:
            pop()
        if tag not in INLINE:
            close_block()
        elif tag == "br":
            add(" ")
        if found[1]:
            if there[tag] > 0:
                while pop() != tag:
                    pass
        elif tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}[\s/>]", re.IGNORECASE).search(html, at)
            at = len(html) if end is None else html.find(">", end.start()) + 1 or len(html)
        elif tag not in VOID and not found[3].endswith("/"):
            if tag not in INLINE:
                end_open({"p"}, lambda e: e.tag not in INLINE)
            if tag in ENDS:
                closed, limits = ENDS[tag]
                end_open(closed, lambda e: e.tag in limits)
            values = {k.lower(): a or b or c for k, a, b, c in ATTRIBUTE.findall(found[3])}
            hidden = "hidden" in values or values.get("aria-hidden") == "true"
            top = stack[-1]
            box = top.box if tag in INLINE else boxes.add(top.box, tag, naming_words(values))
            there[tag] += 1
            stack.append(Element(tag, box, values.get("data-label", top.label), top.unseen or hidden or tag in UNSEEN, 0 if tag == "a" else top.link + 1))
    close_block()
    return boxes.blocks(out)
