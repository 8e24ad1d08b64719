"""Parse HTML into a tree of block elements with text blocks as leaves."""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by layout role.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINERS = frozenset(
    "html body main article section div center form table tbody tr td".split()
)
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_OTHER_BLOCK_TAGS = frozenset(
    "p pre blockquote ul ol li dl dt dd thead tfoot th caption figure figcaption address details "
    "summary fieldset legend hgroup".split()
)
_BLOCK_TAGS = HEADINGS | CONTAINERS | _BOILERPLATE_TAGS | _OTHER_BLOCK_TAGS
_SKIPPED_TAGS = frozenset(
    "title script style noscript template iframe object svg canvas video audio button select "
    "textarea".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Open blocks that a start tag closes implicitly. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in class names, ids and ARIA roles that indicate boilerplate.
_BOILERPLATE_NAME = re.compile(
    r"(?<![a-z])(?<!has-)(?<!with-)(?<!no-)"
    r"(ads?|advert[a-z]*|banner|promo|sponsor[a-z]*|cookies?|consent|notice|newsletter|subscribe"
    r"|sidebar|menu|nav|navbar|navigation|breadcrumbs?|header|masthead|footer|comments?|related"
    r"|share|social|popup|modal|contentinfo|complementary|dialog|search)(?![a-z])"
)
# Names that describe an article's taxonomy or comment status rather than the element's purpose.
_TOPIC_NAME = re.compile(
    r"(?<!\S)(?:(?:tag|category|topic)-\S*|comments-(?:open|closed))"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_DIGITS = re.compile(r"\d+")

# (pattern, replacement) pairs for markup that browsers accept but HTMLParser may fail on.
_MARKUP_REPAIRS = (
    # Treat marked sections as comments.
    (re.compile(r"<!\["), "<! ["),
    # Normalize abruptly closed empty comments.
    (re.compile(r"<!---?>"), "<!---->"),
    # Truncate numeric character references. Eight digits already exceed the Unicode range, and
    # Python refuses to parse integers with thousands of digits.
    (re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*"), r"&#\1"),
)


@dataclass(eq=False)
class Node:
    """A block element, or a text block if ``tag`` is empty. ``is_furniture`` flags boilerplate."""

    tag: str
    label: str
    parent: "Node | None" = None
    is_furniture: bool = False
    link_chars: int = 0
    children: list["Node"] = field(default_factory=list)

    @property
    def text(self) -> str:
        return "" if self.tag else self.label


def parse_page(html: str) -> list[Node]:
    """Parse a page and return all nodes in document order, starting with the root.

    Unclosed and unmatched tags are tolerated. If the page is truncated inside a tag or comment, the
    incomplete markup is discarded, as in a browser.
    """
    for pattern, replacement in _MARKUP_REPAIRS:
        html = pattern.sub(replacement, html)
    parser = _Parser()
    # The newline flushes trailing text. Calling close() instead would emit incomplete markup as
    # text and rescan the rest of the page for every "<" in it.
    parser.feed(html + "\n")
    parser.end_block()
    return parser.nodes


class _OpenElement(NamedTuple):
    tag: str
    block: Node
    unread: bool = False
    in_link: bool = False


class _Parser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("html", "")]
        self._open = [_OpenElement("", self.nodes[0])]
        self._open_tags = Counter()
        self._pieces, self._link_chars = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in _VOID_TAGS:
            if tag in ("br", "hr") and not self._open[-1].unread:
                self.end_block()
            return
        attributes = {name: (value or "").lower() for name, value in attrs}
        names = " ".join(
            attributes[name] for name in ("class", "id", "role") if name in attributes
        )
        is_boilerplate = tag in _BOILERPLATE_TAGS or bool(
            names and self._named_as_furniture(tag, attributes)
        )
        is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE.search(attributes.get("style", ""))
        )
        if tag in _BLOCK_TAGS and not self._open[-1].unread:
            self.end_block()
            while (
                open_tag := self._open[-1].block.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(open_tag)
            block = self._add(
                Node(tag, _DIGITS.sub("", names), is_furniture=is_boilerplate)
            )
            element = _OpenElement(tag, block, is_hidden, self._open[-1].in_link)
        else:
            parent = self._open[-1]
            skip_text = (
                parent.unread or is_hidden or is_boilerplate or tag in _SKIPPED_TAGS
            )
            element = _OpenElement(
                tag, parent.block, skip_text, parent.in_link or "href" in attributes
            )
        self._open.append(element)
        self._open_tags[tag] += 1

    def handle_endtag(self, tag):
        current = self._open[-1]
        is_misnested_inline = (
            tag != current.tag and tag not in _BLOCK_TAGS and not current.unread
        )
        if self._open_tags[tag] and (tag == "a" or not is_misnested_inline):
            self._close(tag)

    def handle_data(self, data):
        if not self._open[-1].unread:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) * self._open[-1].in_link

    def end_block(self):
        if text := " ".join("".join(self._pieces).split()):
            self._add(Node("", text, link_chars=min(self._link_chars, len(text))))
        self._pieces, self._link_chars = [], 0

    def _named_as_furniture(self, tag: str, attributes: dict[str, str]) -> bool:
        """Return whether the element's class, id or role marks it as boilerplate.

        Heading ids are ignored because they repeat the heading text. Inline elements inside code
        are ignored because their classes are used for syntax highlighting.
        """
        if tag not in _BLOCK_TAGS and (
            self._open_tags["pre"] or self._open_tags["code"]
        ):
            return False
        relevant_attrs = (
            ("class", "role") if tag in HEADINGS else ("class", "id", "role")
        )
        names = " ".join(attributes.get(name, "") for name in relevant_attrs)
        return bool(_BOILERPLATE_NAME.search(_TOPIC_NAME.sub("", names)))

    def _close(self, tag: str):
        while True:
            if self._open[-1].block is not self._open[-2].block:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _add(self, node: Node) -> Node:
        node.parent = self._open[-1].block
        node.parent.children.append(node)
        self.nodes.append(node)
        return node
