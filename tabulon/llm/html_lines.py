"""Read the text blocks of a web page, each with what its markup says about it."""

from __future__ import annotations

import re
from html import unescape

#: What the markup around a block says: it's no main text, nothing, or it's within the page's article.
FRAME, OPEN, ARTICLE = 0, 1, 2

_TAG = re.compile(r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*(?:>|\Z)
                      |<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+>|[^>]*(?:>|\Z))""", re.S | re.X)
_HINT = re.compile(r"""\b(class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))|\s(hidden)(?=[\s=/>])""", re.I)
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content isn't text of the page, and those that hold what surrounds a text.
_SILENT = frozenset("script style template noscript iframe textarea title select svg math object video audio canvas".split())
_AROUND = frozenset("head nav footer aside form dialog menu button".split())
_ROLES = frozenset("navigation banner contentinfo complementary search form alert alertdialog dialog menu menubar toolbar".split())
#: Words in class names and ids of elements that surround a text.
_NAMED = frozenset("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu
    breadcrumb breadcrumbs masthead footer sidebar cookie cookies consent notice notices alert popup modal newsletter subscribe signup
    share sharing social related recommended comment comments disqus replies pagination pager""".split())
#: A class name with one of these words is about the whole layout, as in "has-sidebar".
_LAYOUT = frozenset("has with without no layout".split())

_BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form
    h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre search section summary table tbody td
    tfoot th thead tr ul""".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end by themselves when one of the same kind follows, and where the search for it stops.
_SIBLINGS = {name: kind for kind in ({"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}, {"option"}) for name in kind}
_BOUNDS = frozenset("ul ol menu dl table select body html".split())


def _hinted(name: str, attributes: str, in_article: bool) -> tuple[bool, bool]:
    """Whether an element surrounds a text, and whether it is marked as the article."""
    around, article = name in _AROUND or name == "header" and not in_article, name in ("article", "main")
    for kind, *values, hidden in _HINT.findall(attributes):
        value, kind = "".join(values), kind.lower()
        if hidden:
            around = True
        elif kind == "role":
            around, article = around or value.lower() in _ROLES, article or value.lower() in ("main", "article")
        elif kind == "itemprop":
            article = article or value.lower() == "articlebody"
        elif name not in ("html", "body", "main"):
            for word in value.split():
                parts = {part.lower() for part in _NAME_PARTS.findall(word)}
                around = around or bool(parts & _NAMED) and not parts & _LAYOUT
    return around, article


def text_blocks(html: str) -> list[tuple[str, int, int]]:
    """(text, FRAME or OPEN or ARTICLE, number of the article) of every block with text, in page order.

    Character references are decoded and white space within a block becomes one space. Broken markup is read as far as it
    goes: elements left open end with the one around them, and an unfinished tag or comment takes the rest of the page.
    """
    blocks, parts, at, articles = [], [], 0, 0
    stack = [("", OPEN, 0)]  # (element, what it says, article)

    def finish():
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append((text, *stack[-1][1:]))
        parts.clear()

    def close(names, bounds):
        for depth in range(len(stack) - 1, 0, -1):
            if stack[depth][0] in names:
                del stack[depth:]
                return
            if stack[depth][0] in bounds:
                return

    while tag := _TAG.search(html, at):
        parts.append(html[at:tag.start()])
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        if name in _BLOCKS:
            finish()
        elif name == "br":
            parts.append(" ")
        if tag[1]:
            close({name}, ())
        elif name in _SILENT:
            if not tag[3].endswith("/>") or name not in ("svg", "math"):
                end = re.compile(rf"</{name}(?=[\s/>])", re.I).search(html, at)
                at = end.start() if end else len(html)
        elif name not in _VOID:
            if name in _BLOCKS:
                close({"p"}, _BLOCKS - {"p"})
            if name in _SIBLINGS:
                close(_SIBLINGS[name], _BOUNDS)
            _, kind, number = stack[-1]
            if kind != FRAME:
                around, article = _hinted(name, tag[3], kind == ARTICLE)
                if around:
                    kind = FRAME
                elif article and kind == OPEN:
                    articles += 1
                    kind, number = ARTICLE, articles
            stack.append((name, kind, number))
    parts.append(html[at:])
    finish()
    return blocks
