"""The visible text of web pages, laid out as a browser would show it.

Tags build a stack of open elements, with end tags implied as in HTML. Each
block lays out its own lines and hands them to the block around it: paragraphs
stand apart, list items carry their marker, and table cells are padded to
columns. Elements that a browser doesn't show leave nothing.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.llm import text as texts

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|</?[a-zA-Z!?][^>]*+>""", re.S
)
_ATTRIBUTE = re.compile(r"""([^\s/=>"'][^\s/=>]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']\S*)))?""")
_MAY_HIDE = re.compile("hidden|style", re.I)
_NO_RULE = re.compile(r"""/\*.*?(?:\*/|\Z)|"[^"\n]*"|'[^'\n]*'""", re.S)
_BRACE = re.compile(r"([^{}]*)([{}])")
_LENGTH = re.compile(r"(?:(min|max)-)?(?:device-)?(width|height)\s*(:|[<>]=?|=)\s*(\d*\.?\d+)(px|r?em|)")
_SPACE = re.compile(r"[ \t\r\n\f]+")

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_RAW = {"script", "style", "iframe", "noembed", "noframes", "textarea", "title", "xmp"}
_UNSEEN = {"head", "script", "style", "template", "title", "iframe", "noembed", "noframes", "datalist", "object", "svg"}
# Blocks that stand apart, and those that only begin a new line.
_APART = {
    "p", "h1", "h2", "h3", "h4", "h5", "h6", "ul", "ol", "dl", "table", "pre", "blockquote", "figure", "hr", "fieldset"
}
_LINES = {
    "html", "body", "address", "article", "aside", "caption", "center", "dd", "details", "dialog", "div", "dt",
    "figcaption", "footer", "form", "header", "legend", "li", "main", "menu", "nav", "option", "section", "summary",
    "td", "th", "tr", "tbody", "thead", "tfoot",
}
_BLOCKS = _APART | _LINES
# The screen for which style sheets are read: media types, lengths in pixels, and other traits.
_MEDIA = {"": True, "all": True, "screen": True, "print": False, "speech": False}
_SCREEN = {"width": 1280, "height": 800}
_TRAITS = {
    "orientation": "landscape", "hover": "hover", "any-hover": "hover", "pointer": "fine", "any-pointer": "fine",
    "prefers-color-scheme": "light", "prefers-reduced-motion": "no-preference", "scripting": "none",
}
# Open elements that a start tag ends, and those beyond which it doesn't look.
_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "option": ({"option"}, {"select", "datalist"}),
    "body": ({"head"}, {"html"}),
}
_WALLS = {"table", "td", "th", "caption", "html"}
# Parts of a table, with the elements that may hold them; what else is open inside the table ends before them.
_GROUPS = {"tbody", "thead", "tfoot"}
_PARTS = {
    "caption": {"table"}, "colgroup": {"table"}, "tbody": {"table"}, "thead": {"table"}, "tfoot": {"table"},
    "tr": {"table", *_GROUPS}, "td": {"tr", "table", *_GROUPS}, "th": {"tr", "table", *_GROUPS},
}


def _attributes(source: str) -> dict[str, str]:
    """Names and values of a start tag's attributes; the first of a name counts."""
    found: dict[str, str] = {}
    for name, *values in _ATTRIBUTE.findall(source):
        found.setdefault(name.lower(), html.unescape("".join(values)))
    return found


def _declared(style: str, name: str) -> tuple[bool, str] | None:
    """Whether the last word on a property is important, and its value."""
    found = [(False, "")]
    for part in style.lower().split(";"):
        key, _, value = part.partition(":")
        if key.strip() == name and value.strip():
            value, mark, _ = value.partition("!")
            found.append((bool(mark), value.strip()))
    last = max(range(len(found)), key=lambda i: (found[i][0], i))
    return found[last] if last else None


def _has(feature: str) -> bool | None:
    """Whether the screen has a feature of a media query; None if that isn't known."""
    name, _, value = feature.partition(":")
    if name.strip() in _TRAITS and value:
        return _TRAITS[name.strip()] == value.strip()
    if not (length := _LENGTH.fullmatch(feature)):
        return None
    bound, side, sign, size, unit = length.groups()
    have, size = _SCREEN[side], float(size) * (16 if unit.endswith("em") else 1)
    holds = {">": have > size, ">=": have >= size, "<": have < size, "<=": have <= size}
    return holds.get({"min": ">=", "max": "<="}.get(bound, sign), have == size)


def _on_screen(media: str) -> bool:
    """Whether a list of media queries surely holds for the screen."""
    for query in media.lower().split(","):
        parts = [p.strip(" ()\t\r\n\f") for p in re.split(r"\band\b", query)]
        kind, negated = parts[0].removeprefix("only ").strip(), False
        if kind.startswith("not "):
            kind, negated = kind[4:].strip(" ()"), True
        holds = [_MEDIA[kind] if kind in _MEDIA else _has(kind), *map(_has, parts[1:])]
        if None not in holds and all(holds) != negated:
            return True
    return False


def _read_sheet(sheet: str, start: int, rules: dict[str, tuple[bool, int, int, bool]]) -> None:
    """Add what a style sheet at a place of the page says on the display of tags, classes and ids.

    ``rules`` has for each of them whether that is important, how specific, its
    place, and whether it hides; of several, the greatest holds.
    """
    open_rules = [["", True, ""]]  # selectors, whether they apply, and declarations
    for part in _BRACE.finditer(_NO_RULE.sub(" ", sheet)):
        before, brace = part.groups()
        if brace == "{":
            declared, _, head = before.rpartition(";")
            open_rules[-1][2] += declared + ";"
            head, (around, applies, _) = head.strip(), open_rules[-1]
            if head.startswith("@"):
                name, _, query = head[1:].replace("(", " (", 1).partition(" ")
                query = query.strip()
                supported = name == "supports" and not query.startswith("not")
                applies &= name == "layer" or supported or name == "media" and _on_screen(query)
            else:
                applies &= not around or around.startswith("@")
            open_rules.append([head, applies, ""])
        elif len(open_rules) > 1:
            selectors, applies, declared = open_rules.pop()
            if applies and (display := _declared(declared + before, "display")):
                for name in map(str.strip, selectors.split(",")):
                    weight = 2 if name.startswith("#") else int(name.startswith("."))
                    rule = (display[0], weight, start + part.start(), display[1] == "none")
                    rules[name] = max(rule, rules.get(name, rule))


def _hides(tag: str, attributes: dict[str, str], rules: dict[str, tuple[bool, int, int, bool]]) -> bool:
    """Whether an element isn't shown, by its own style, the style sheets or its hidden attribute."""
    style = attributes.get("style", "")
    visibility = _declared(style, "visibility")
    if visibility and visibility[1] in ("hidden", "collapse"):
        return True
    names = [tag, *("." + c for c in attributes.get("class", "").split()), "#" + attributes.get("id", "")]
    said = [rules[n] for n in names if n in rules]
    if display := _declared(style, "display"):
        said.append((display[0], 3, 0, display[1] == "none"))
    return max(said)[3] if said else "hidden" in attributes


class _Block:
    """Lines of an open block, the words of its current line, and its table rows or item number."""

    def __init__(self, tag: str) -> None:
        self.tag = tag
        self.lines: list[str] = []
        self.words: list[str] = []
        self.rows: list[list[str]] = []
        self.cells: list[str] = []
        self.items = 0
        self.gap = False

    def end_line(self, always: bool = False) -> None:
        text = "".join(self.words)
        text = text if self.tag == "pre" else _SPACE.sub(" ", text).strip(" ")
        self.words = []
        if text or always:
            self.put(text.split("\n") if self.tag == "pre" else [text], False)

    def put(self, lines: list[str], apart: bool) -> None:
        if lines and (apart or self.gap) and self.lines and self.lines[-1]:
            self.lines.append("")
        if lines:
            self.lines += lines
            self.gap = apart


def _table(rows: list[list[str]]) -> list[str]:
    """Rows with every column as wide as its longest cell."""
    widths = [max(len(r[i]) for r in rows if len(r) > i) for i in range(max(map(len, rows), default=0))]
    return ["  ".join(c.ljust(w) for c, w in zip(r, widths, strict=False)).rstrip() for r in rows]


def _close(block: _Block, around: _Block) -> None:
    """Lay out a finished block inside the block around it."""
    block.end_line()
    tag, lines = block.tag, block.lines
    while lines and not lines[-1]:
        lines.pop()
    if tag in ("td", "th"):
        around.cells.append(" ".join(x for x in lines if x))
        return
    if tag == "tr":
        if block.cells:
            around.rows.append(block.cells)
        around.put(lines, False)
        return
    if tag in _GROUPS:
        around.rows += block.rows
        around.put(lines, False)
        return
    if tag == "table":
        lines = lines + _table(block.rows)
    if tag == "li":
        around.items += 1
        marker = f"{around.items}. " if around.tag == "ol" else "- "
        lines = [(marker if i == 0 else " " * len(marker)) + x if x else x for i, x in enumerate(lines)]
    elif tag in ("dd", "blockquote"):
        lines = [f"    {x}" if x else x for x in lines]
    around.end_line()
    around.put(lines, tag in _APART)


def render(page: str | None) -> str:
    """All visible text of a page; null and empty pages have none.

    Text outside any tag is shown as it is, and elements left open end with
    the page.
    """
    if not page:
        return ""
    blocks = [_Block("")]
    stack: list[tuple[str, bool]] = []  # open elements, and whether they hide
    hidden, at = 0, 0
    rules: dict[str, tuple[bool, int, int, bool]] = {}

    def pop() -> None:
        nonlocal hidden
        tag, hides = stack.pop()
        hidden -= hides
        if tag in _BLOCKS:
            block = blocks.pop()
            if not hides and not hidden:
                _close(block, blocks[-1])

    def end(tags: set[str], walls: set[str]) -> None:
        for depth in range(len(stack) - 1, -1, -1):
            if stack[depth][0] in tags:
                while len(stack) > depth:
                    pop()
                return
            if stack[depth][0] in walls:
                return

    def place(tag: str) -> bool:
        """Make room for a part of a table; outside tables there is none."""
        around = {"table", "td", "th", "caption", "template"}
        inner = next((t for t, _ in reversed(stack) if t in around), "template")
        if inner == "template":
            return False
        if inner != "table":  # an open cell or caption ends, and the table is around it
            end({inner}, set())
        while stack[-1][0] not in _PARTS[tag]:
            pop()
        if tag in ("td", "th") and stack[-1][0] != "tr":
            stack.append(("tr", False))
            blocks.append(_Block("tr"))
        return True

    while at < len(page):
        token = _TOKEN.search(page, at)
        if not hidden and (text := page[at : token.start() if token else len(page)]):
            blocks[-1].words.append(html.unescape(text) if "&" in text else text)
        if not token:
            break
        at = token.end()
        if not token[2]:
            continue
        tag, rest = token[2].lower(), token[3]
        if token[1]:
            if tag == "p" and not any(t == "p" for t, _ in stack):
                blocks[-1].end_line()
            end({tag}, {"table", "template"} - {tag} if tag in _PARTS or tag == "table" else _WALLS - {tag})
            continue
        if tag in _PARTS and not place(tag):
            continue
        if tag == "form" and next((t for t, _ in reversed(stack) if t in _WALLS), "") == "table":
            continue  # between cells a form holds nothing
        if tag in _BLOCKS:
            end({"p"}, _WALLS | {"button"})
        if tag in _ENDS:
            end(*_ENDS[tag])
        if tag == "br":
            if not hidden:
                blocks[-1].end_line(always=True)
            continue
        if tag in _VOID:
            if tag == "hr" and not hidden:
                blocks[-1].end_line()
                blocks[-1].gap = True
            continue
        hides = tag in _UNSEEN
        if not hides and (rules or rest and _MAY_HIDE.search(rest)):
            hides = _hides(tag, _attributes(rest), rules)
        stack.append((tag, hides))
        hidden += hides
        if tag in _BLOCKS:
            blocks.append(_Block(tag))
        if tag in _RAW:
            stop = re.compile(f"</{tag}", re.I).search(page, at)
            stop = stop.start() if stop else len(page)
            if tag == "style":
                if _on_screen(_attributes(rest).get("media", "")):
                    _read_sheet(page[at:stop], at, rules)
            elif not hidden:
                blocks[-1].words.append(html.unescape(page[at:stop]))
            at = stop
    while stack:
        pop()
    blocks[0].end_line()
    return "\n".join(blocks[0].lines).strip("\n")


def extract_text(pages: DataFrame, source: str = "html", text: str = "text") -> DataFrame:
    """``pages`` with the visible text of each page in place of its source.

    Null sources give an empty text. Other columns stay; one named like
    ``text`` is replaced.
    """
    texts.prepare(pages.sparkSession)

    @F.pandas_udf("string")
    def shown(column: pd.Series) -> pd.Series:
        return column.map(lambda page: render(page if isinstance(page, str) else None))

    rest = [c for c in pages.columns if c not in (source, text)]
    return pages.select(*rest, shown(source).alias(text))
