"""Raw HTML as a tree of blocks: what each block says itself and how it looks."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

# A quote opens a value only after an equals sign; any other one is part of a name.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)"""
                  r"""([^>=]*+(?:=(?:\s*(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*))?[^>=]*+)*+)>""", re.S)
_LABELS = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# States such as has-sidebar or menu-open are found whole, so that they count for no group.
_LABEL_WORDS = re.compile(r"\b(?:has|no|with|without)-[a-z-]+|[a-z]+-(?:open|closed|visible|hidden)\b|[a-z]+")

# Elements whose text belongs to the block around them: phrases, formulas and the shapes of drawings.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby "
             "s samp small span strike strong sub sup time tt u var wbr "
             "math semantics maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom "
             "mprescripts mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover "
             "svg circle clippath defs ellipse g image line lineargradient marker mask path pattern polygon polyline "
             "radialgradient rect stop symbol tspan use".split())
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is no markup and never shown as text.
RAW = set("script style noscript noembed noframes template iframe textarea title xmp".split())
# Notes that formulas and drawings carry but do not show; they end with the element around them at the latest.
NOTES = {"annotation": "semantics|math", "annotation-xml": "semantics|math", "desc": "svg", "metadata": "svg"}
# Buttons and lists of choices stand in articles and menus alike.
CONTROLS = set("select datalist optgroup option button".split())
# A start tag of these ends an open one of the same group.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}, "optgroup": {"option", "optgroup"}, "button": {"button"}}
_IN_PARAGRAPH = set("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 "
                    "header hr main menu nav ol p pre section table ul".split())
_SCOPES = set("ul ol dl table article section main aside nav div body".split())

# Groups of elements and of words in class, id and role that tell what a block is for.
TAG_GROUPS = {
    "text": set("p h1 h2 h3 h4 h5 h6 blockquote pre figcaption dd dt td th caption".split()),
    "body": {"article", "main"}, "menu": {"nav", "menu"}, "top": {"header"}, "bottom": {"footer", "address"},
    "side": {"aside"}, "form": {"form", "fieldset", "dialog", *CONTROLS},
    "plain": {"div", "section", "body", "html", "table"},
}
LABEL_GROUPS = {
    "article": set("article content entry main post story text body prose".split()),
    "menu": set("menu nav navbar navigation breadcrumb breadcrumbs toc tabs pagination pager".split()),
    "edge": set("header footer masthead copyright legal topbar colophon banner contentinfo".split()),
    "advert": set("ad ads adv advert advertisement adverts promo promotion sponsor sponsored outbrain taboola".split()),
    "side": set("sidebar aside related recommended widget widgets share sharing social tags trending".split()),
    "notice": set("cookie cookies consent gdpr notice modal popup overlay newsletter subscribe signup alert".split()),
    "comment": set("comment comments disqus reply replies respond discussion".split()),
}
_MARKS = [*(f"tag {g}" for g in TAG_GROUPS), *(f"label {g}" for g in LABEL_GROUPS)]
FEATURES = [*_MARKS, *(f"within {m}" for m in _MARKS), "bare words", "links", "bias"]
# Marks that tell nothing about the blocks further in.
_OWN = {_MARKS.index("tag text"), _MARKS.index("tag plain")}


@dataclass
class Block:
    """A block element: its parent's number, what it says itself, in pieces, its marks, and
    those of the blocks around it."""

    tag: str
    parent: int
    marks: list[int]
    within: frozenset[int] = frozenset()
    pieces: list[tuple[int, str]] = field(default_factory=list)
    size: int = 0
    linked: int = 0


def _marks(tag: str, attributes: str) -> list[int]:
    found = [n for n, group in enumerate(TAG_GROUPS.values()) if tag in group]
    if "=" in attributes and tag != "body":  # a page's own labels name all that it holds
        words = {w for m in _LABELS.findall(attributes) for w in _LABEL_WORDS.findall("".join(m).lower())}
        found += [len(TAG_GROUPS) + n for n, group in enumerate(LABEL_GROUPS.values()) if words & group]
    return found


def parse_page(html: str) -> list[Block]:
    """The page's blocks, parents first.  The first one stands for the page itself.

    Forgiving like a browser: end tags may be missing, unknown or too many, and an element
    left open at the end is closed there.
    """
    blocks = [Block("html", -1, _marks("html", ""))]
    open_blocks, at, order, links = [0], 0, 0, 0
    while tag := _TAG.search(html, at):
        if tag.start() > at:
            _say(blocks[open_blocks[-1]], html[at:tag.start()], order, links)
            order += 1
        at = tag.end()
        closing, name = tag[1], (tag[2] or "").lower()
        if not name:
            continue
        if name in RAW:
            if not closing and not tag[3].endswith("/"):
                end = re.compile(rf"</{name}(?:[\s/][^>]*)?>", re.I).search(html, at)
                at = end.end() if end else len(html)
        elif name in NOTES:
            end = None if closing else re.compile(rf"</(?:{name}|{NOTES[name]})\s*>", re.I).search(html, at)
            at = end.start() if end else at
        elif name in INLINE:
            if name == "a":
                links = 0 if closing else 1
            elif name == "br":
                blocks[open_blocks[-1]].pieces.append((order, " "))
                order += 1
        elif closing:
            depth = next((n for n in range(len(open_blocks) - 1, 0, -1) if blocks[open_blocks[n]].tag == name), None)
            if depth:
                del open_blocks[depth:]
                links = 0
        else:
            _end_implied(blocks, open_blocks, name)
            parent = blocks[open_blocks[-1]]
            within = parent.within
            if parent.tag not in CONTROLS:
                within = within.union(len(_MARKS) + m for m in parent.marks if m not in _OWN)
            blocks.append(Block(name, open_blocks[-1], _marks(name, tag[3]), within))
            links = 0
            if name not in EMPTY and not tag[3].endswith("/"):
                open_blocks.append(len(blocks) - 1)
    if at < len(html):
        _say(blocks[open_blocks[-1]], html[at:], order, links)
    return blocks


def _say(block: Block, text: str, order: int, links: int) -> None:
    block.pieces.append((order, text))
    size = len(text.strip())
    block.size += size
    block.linked += size * links


def _end_implied(blocks: list[Block], open_blocks: list[int], name: str) -> None:
    """Close what a start tag of ``name`` closes without saying so."""
    if name in _IN_PARAGRAPH and blocks[open_blocks[-1]].tag == "p":
        open_blocks.pop()
    ends = _ENDS.get(name)
    for depth in range(len(open_blocks) - 1, 0, -1) if ends else ():
        tag = blocks[open_blocks[depth]].tag
        if tag in ends:
            del open_blocks[depth:]
            return
        if tag in _SCOPES:
            return


def chosen_text(blocks: list[Block], chosen: list[bool]) -> str:
    """The chosen blocks' text in page order: references decoded, each run of white space
    one space, and one space between blocks."""
    pieces = sorted((order, n, text) for n, block in enumerate(blocks) if chosen[n] for order, text in block.pieces)
    joined, last = [], None
    for _, n, text in pieces:
        if last is not None and n != last:
            joined.append(" ")
        joined.append(text)
        last = n
    text = "".join(joined)
    return " ".join((unescape(text) if "&" in text else text).split())
