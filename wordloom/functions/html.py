"""A small HTML tree builder for stored pages, used inside Spark tasks.

The standard library's ``html.parser`` tokenizes (it decodes character
references and keeps script and style text raw); this module builds the
element tree with the parts of the HTML5 tree-construction rules that
ordinary blog pages exercise: void elements, implied end tags (an open ``p``
ends at the next block element or ``p``; ``li``, ``dd`` and ``dt`` end their
predecessor), end tags matched by scope, a stray ``</p>`` that opens and
closes an empty paragraph, formatting elements (``b``, ``i``, ...) that are
re-opened after a block boundary or end inside a block, and implied table rows
with other content moved out of the table. It is a per-page helper, not a
general parser.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
RAW_TEXT = frozenset(("script", "style", "template", "noscript"))
FORMATTING = frozenset("a b big code em font i nobr s small strike strong tt u".split())
CLOSES_P = frozenset(
    (
        "address article aside blockquote center details dialog dir div dl fieldset figcaption figure "
        "footer header hgroup main menu nav ol p search section summary ul h1 h2 h3 h4 h5 h6 pre "
        "listing form hr table xmp plaintext li dd dt"
    ).split()
)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_END = frozenset(
    (
        "address article aside blockquote button center details dialog dir div dl fieldset figcaption "
        "figure footer header hgroup listing main menu nav ol pre search section summary ul form"
    ).split()
)
IMPLIED_END = frozenset("dd dt li optgroup option p rb rp rt rtc".split())
SCOPE_BOUNDARY = frozenset("applet caption html table td th marquee object template".split())
SPECIAL = frozenset(
    (
        "address applet area article aside base basefont bgsound blockquote body br button caption "
        "center col colgroup dd details dir div dl dt embed fieldset figcaption figure footer form "
        "frame frameset h1 h2 h3 h4 h5 h6 head header hgroup hr html iframe img input keygen li link "
        "listing main marquee menu meta nav noembed noframes noscript object ol p param plaintext pre "
        "script search section select source style summary table tbody td template textarea tfoot th "
        "thead title tr track ul wbr xmp"
    ).split()
)


# What an element of a table can stand in, and what is implied if it doesn't.
TABLE_PARENTS = {
    "td": ("tr",), "th": ("tr",), "tr": ("tbody", "thead", "tfoot"),
    "tbody": ("table",), "thead": ("table",), "tfoot": ("table",),
    "caption": ("table",), "colgroup": ("table",), "col": ("colgroup",),
}
NO_CONTENT = frozenset("table tbody thead tfoot tr".split())  # content that isn't part of the table moves before it
NOT_FORMATTED = RAW_TEXT | frozenset(("html", "head", "body", "title", "meta", "link", "base", *TABLE_PARENTS))
STAYS = frozenset((*TABLE_PARENTS, "script", "style", "template"))


class Element:
    __slots__ = ("tag", "attrs", "children", "parent", "order")

    def __init__(self, tag: str, attrs: dict[str, str], parent: "Element | None", order: int):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent
        self.order = order

    def elements(self) -> list["Element"]:
        return [c for c in self.children if isinstance(c, Element)]

    def classes(self) -> list[str]:
        return self.attrs.get("class", "").split()

    def text(self) -> str:
        """Text content, without script, style and template text."""
        out: list[str] = []
        stack = [self]
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                out.append(node)
            elif node.tag not in RAW_TEXT or node is self:
                stack.extend(reversed(node.children))
        return "".join(out)

    def iter(self):
        """Descendant elements in document order (self first); what a template holds isn't part of the page."""
        stack = [self]
        while stack:
            node = stack.pop()
            yield node
            if node.tag != "template":
                stack.extend(reversed(node.elements()))

    def add(self, child: "Element | str") -> None:
        """Append text or an element, which leaves its former parent."""
        if isinstance(child, Element):
            if child.parent is not None:
                child.parent.children = [c for c in child.parent.children if c is not child]
            child.parent = self
        self.children.append(child)


class _TreeBuilder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None, 0)
        self.stack: list[Element] = [self.root]
        self.active: list[Element] = []

    # -- tree helpers -----------------------------------------------------
    def _new(self, tag: str, attrs: dict[str, str]) -> Element:
        node = Element(tag, attrs, None, 0)
        self._place(node, self.stack[-1], tag not in STAYS)
        return node

    def _place(self, child: "Element | str", parent: Element, content: bool) -> None:
        """Add a child to ``parent``, or before the table if it is content that no table part can hold."""
        table = next((n for n in reversed(self.stack) if n.tag == "table"), None)
        if not content or parent.tag not in NO_CONTENT or table is None or table.parent is None:
            return parent.add(child)
        table.parent.add(child)
        siblings = table.parent.children
        siblings.insert(next(i for i, c in enumerate(siblings) if c is table), siblings.pop())

    def _leave(self, at: int) -> None:
        """End the open elements from a place on; formatting doesn't go on after the cell it began in."""
        ended = self.stack[at:]
        del self.stack[at:]
        self.active = [e for e in self.active if e not in ended]

    def _end_table_part(self, tag: str) -> None:
        for at in range(len(self.stack) - 1, 0, -1):
            if self.stack[at].tag == tag:
                return self._leave(at)
            if self.stack[at].tag == "table":
                return

    def _open_table_parts(self, tag: str) -> bool:
        """Close and open what a table part implies; False if there is no table for it."""
        if not any(n.tag == "table" for n in self.stack):
            return False
        parents = TABLE_PARENTS[tag]
        while self.stack[-1].tag not in (*parents, "table") and not (
            tag in ("td", "th", "tr") and self.stack[-1].tag in ("tbody", "thead", "tfoot")
        ):
            self._leave(len(self.stack) - 1)
        if self.stack[-1].tag not in parents:
            self._open_table_parts(parents[0])
            self.stack.append(self._new(parents[0], {}))
        return True

    def _in_scope(self, tag: str, extra: frozenset = frozenset()) -> bool:
        for node in reversed(self.stack):
            if node.tag == tag:
                return True
            if node.tag in SCOPE_BOUNDARY or node.tag in extra:
                return False
        return False

    def _implied_end(self, keep: str | None = None) -> None:
        while self.stack[-1].tag in IMPLIED_END and self.stack[-1].tag != keep:
            self.stack.pop()

    def _pop_until(self, tags) -> None:
        while len(self.stack) > 1:
            node = self.stack.pop()
            if node.tag in tags:
                return

    def _close_p(self) -> None:
        if self._in_scope("p", frozenset(("button",))):
            self._implied_end("p")
            self._pop_until(("p",))

    def _reconstruct(self) -> None:
        if not self.active or self.active[-1] in self.stack:
            return
        start = len(self.active) - 1
        while start > 0 and self.active[start - 1] not in self.stack:
            start -= 1
        for i in range(start, len(self.active)):
            old = self.active[i]
            node = self._new(old.tag, dict(old.attrs))
            self.stack.append(node)
            self.active[i] = node

    def _end_formatting(self, tag: str) -> None:
        """End a formatting element. Blocks that are still open inside it keep
        their content, which is formatted by a copy of the element."""
        for _ in range(8):
            entry = next((e for e in reversed(self.active) if e.tag == tag), None)
            if entry is None:
                return self._end_other(tag)
            if entry not in self.stack:
                self.active.remove(entry)
                return
            at = self.stack.index(entry)
            block = next((n for n in self.stack[at + 1 :] if n.tag in SPECIAL), None)
            if block is None:
                del self.stack[at:]
                self.active.remove(entry)
                return
            self._split_around(entry, block)

    def _split_around(self, entry: Element, block: Element) -> None:
        """Move ``block`` out of the formatting element ``entry`` and format its content instead."""
        at = self.stack.index(entry)
        moved, place = block, self.active.index(entry)
        between = self.stack[at + 1 : self.stack.index(block)]
        for count, node in enumerate(reversed(between), 1):
            if count > 3 and node in self.active:
                self.active.remove(node)
            if node not in self.active:
                self.stack.remove(node)
                continue
            copy = Element(node.tag, dict(node.attrs), None, 0)
            self.active[self.active.index(node)] = copy
            self.stack[self.stack.index(node)] = copy
            if moved is block:
                place = self.active.index(copy) + 1
            copy.add(moved)
            moved = copy
        self._place(moved, self.stack[at - 1], True)
        copy = Element(entry.tag, dict(entry.attrs), None, 0)
        for child in list(block.children):
            copy.add(child)
        block.children = []
        block.add(copy)
        self.active.insert(place, copy)
        self.active.remove(entry)
        self.stack.remove(entry)
        self.stack.insert(self.stack.index(block) + 1, copy)

    def _end_other(self, tag: str) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            node = self.stack[i]
            if node.tag == tag:
                self._implied_end(tag)
                del self.stack[i:]
                return
            if node.tag in SPECIAL:
                return

    # -- parser events ----------------------------------------------------
    def handle_starttag(self, tag: str, attrs) -> None:
        values: dict[str, str] = {}
        for name, value in attrs:
            values.setdefault(name, "" if value is None else value)
        if tag in ("html", "body", "head") and any(n.tag == tag for n in self.stack):
            return
        if tag == "body":
            self._pop_until_tag("head")
        if tag in ("li", "dd", "dt"):
            names = ("li",) if tag == "li" else ("dd", "dt")
            for node in reversed(self.stack[1:]):
                if node.tag in names:
                    self._implied_end(node.tag)
                    self._pop_until((node.tag,))
                    break
                if node.tag in SPECIAL and node.tag not in ("address", "div", "p"):
                    break
        if tag == "table" and self.stack[-1].tag in NO_CONTENT:
            self._end_table_part("table")
        if tag in TABLE_PARENTS and not self._open_table_parts(tag):
            return
        if tag in CLOSES_P:
            self._close_p()
        if tag in HEADINGS and self.stack[-1].tag in HEADINGS:
            self.stack.pop()
        if tag == "a" and any(e.tag == "a" for e in self.active):
            self._end_formatting("a")
        if tag not in CLOSES_P and tag not in NOT_FORMATTED:
            self._reconstruct()
        node = self._new(tag, values)
        if tag in VOID:
            return
        self.stack.append(node)
        if tag in FORMATTING:
            same = [e for e in self.active if e.tag == tag and e.attrs == values]
            if len(same) >= 3:
                self.active.remove(same[0])
            self.active.append(node)

    def _pop_until_tag(self, tag: str) -> None:
        if any(n.tag == tag for n in self.stack):
            self._pop_until((tag,))

    def handle_startendtag(self, tag: str, attrs) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and self.stack[-1].tag == tag:
            self.stack.pop()
            if tag in FORMATTING and self.active and self.active[-1].tag == tag:
                self.active.pop()

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self.handle_starttag("br", [])
            return
        if tag == "p":
            if not self._in_scope("p", frozenset(("button",))):
                self._reconstruct()
                self._new("p", {})
                return
            self._implied_end("p")
            self._pop_until(("p",))
            return
        if tag in ("body", "html"):
            return
        if tag == "table" or tag in TABLE_PARENTS:
            return self._end_table_part(tag)
        if tag == "head":
            self._pop_until_tag("head")
            return
        if tag in BLOCK_END:
            if self._in_scope(tag):
                self._implied_end()
                self._pop_until((tag,))
            return
        if tag == "li":
            if self._in_scope("li", frozenset(("ol", "ul"))):
                self._implied_end("li")
                self._pop_until(("li",))
            return
        if tag in ("dd", "dt"):
            if self._in_scope(tag):
                self._implied_end(tag)
                self._pop_until((tag,))
            return
        if tag in HEADINGS:
            if any(self._in_scope(h) for h in HEADINGS):
                self._implied_end()
                self._pop_until(HEADINGS)
            return
        if tag in FORMATTING:
            self._end_formatting(tag)
            return
        self._end_other(tag)

    def handle_data(self, data: str) -> None:
        if not data:
            return
        if self.stack[-1].tag not in RAW_TEXT:
            self._reconstruct()
        self._place(data, self.stack[-1], not data.isspace())


def parse(html: str) -> Element:
    """Build the element tree of one page; returns the document node."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    for order, node in enumerate(builder.root.iter()):
        node.order = order
    return builder.root


def paragraphs(root: Element) -> list[str]:
    """Text content of every ``p`` element, in document order."""
    return [node.text() for node in root.iter() if node.tag == "p"]


def descendants_at_depth(node: Element, depth: int) -> list[Element]:
    level = [node]
    for _ in range(depth):
        level = [child for parent in level for child in parent.elements()]
    return level


def links_below(root: Element, class_token: str, depth: int = 3) -> list[str]:
    """``href`` of elements exactly ``depth`` levels below elements whose class
    tokens include ``class_token``, in document order; elements without href
    are skipped."""
    found: dict[int, Element] = {}
    for node in root.iter():
        if class_token in node.classes():
            for el in descendants_at_depth(node, depth):
                found[el.order] = el
    return [found[k].attrs["href"] for k in sorted(found) if "href" in found[k].attrs]


def spans_in(root: Element, class_token: str, tag: str = "span") -> list[str]:
    """Text of ``tag`` descendants of elements whose class tokens include
    ``class_token``, in document order, each element once."""
    found: dict[int, Element] = {}
    for node in root.iter():
        if class_token in node.classes():
            for el in node.iter():
                if el is not node and el.tag == tag:
                    found[el.order] = el
    return [found[k].text() for k in sorted(found)]


def entries(root: Element, class_name: str) -> list[tuple[str | None, str | None, str | None]]:
    """Title, link and teaser of each element of a class, in document order:
    the text and href of its first ``a`` and the text of its first ``p``."""
    found = []
    for node in root.iter():
        if class_name in node.classes():
            inside = [el for el in node.iter() if el is not node and el.tag in ("a", "p")]
            link = next((el for el in inside if el.tag == "a"), None)
            teaser = next((el for el in inside if el.tag == "p"), None)
            found.append((link and link.text(), link and link.attrs.get("href"), teaser and teaser.text()))
    return found
