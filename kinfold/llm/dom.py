"""Parse a batch of HTML pages into DOM trees stored as flat arrays, using the standard library's HTML tokenizer."""

import re
from collections import Counter
from html.parser import HTMLParser

LABEL_ATTRIBUTE = "data-main-text"

# Block-level elements grouped by role. All other elements are inline.
TAG_GROUPS = {
    "container": "html body div section center details dialog fieldset hgroup address search",
    "article": "article",
    "main": "main",
    "paragraph": "p blockquote pre",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6 summary legend",
    "list": "ul ol dl li dt dd",
    "table": "table caption thead tbody tfoot tr td th",
    "figure": "figure figcaption",
    "nav": "nav menu",
    "header": "header",
    "footer": "footer",
    "aside": "aside",
    "form": "form",
}
# Tokens in class, id and role attributes, grouped by the type of content they usually indicate.
TOKEN_GROUPS = {
    "content": "article content main post entry story body text prose blog",
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toolbar topbar toc skip",
    "header": "header masthead head logo top",
    "footer": "footer foot contentinfo copyright legal colophon bottom",
    "sidebar": "sidebar side aside widget complementary rail related recommended popular trending more teaser",
    "advert": "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner",
    "notice": "notice cookie cookies consent gdpr alert popup modal overlay dialog newsletter subscribe signup paywall",
    "comment": "comment comments reply replies respond responses discussion thread feedback",
    "furniture": "share sharing social tags byline meta author login search",
}
TAG_TO_GROUP = {
    tag: group_id
    for group_id, tags in enumerate(TAG_GROUPS.values())
    for tag in tags.split()
}
TOKEN_TO_BIT = {
    token: 1 << bit
    for bit, tokens in enumerate(TOKEN_GROUPS.values())
    for token in tokens.split()
}
INLINE = len(TAG_GROUPS)
TEXT = len(TAG_GROUPS) + 1

# From the HTML standard: void elements, elements whose content is not page text, the subset of those whose content is
# raw text rather than markup, and the open elements that each start tag implicitly closes.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = frozenset(
    "script style title template noscript iframe object svg canvas audio video select textarea button".split()
)
RAW_TEXT_TAGS = ("script", "style", "title", "textarea")
IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

ATTRIBUTE_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class DomForest:
    """DOM nodes in pre-order: block elements, inline elements with known tokens or a label, and text nodes as leaves.

    Node attributes are parallel lists with one entry per node. Text nodes with the same `block` form one line of the
    page. `label` is true if the nearest enclosing `data-main-text` attribute is not "no"; it is only used for training.
    """

    def __init__(self, pages: list[str]):
        self.parent = []
        self.depth = []
        self.group = []
        self.tokens = []
        self.label = []
        self.text = []
        self.block = []
        self.linked = []
        self.inline_tags = []
        self.roots = []
        for html in pages:
            self.roots.append(self.add(-1, TAG_TO_GROUP["html"]))
            parser = _PageParser(self, self.roots[-1])
            parser.feed(html)
            parser.close()

    def add(
        self,
        parent: int,
        group: int,
        token_mask: int = 0,
        label: bool | None = None,
        block: int = 0,
    ) -> int:
        self.parent.append(parent)
        self.depth.append(self.depth[parent] + 1 if parent >= 0 else 0)
        self.group.append(group)
        self.tokens.append(token_mask)
        self.label.append(
            parent >= 0 and self.label[parent] if label is None else label
        )
        self.text.append([])
        self.block.append(block)
        self.linked.append(0)
        self.inline_tags.append(0)
        return len(self.parent) - 1


class _PageParser(HTMLParser):
    """Parses one page into a forest. Unmatched end tags are ignored, and missing ones are inferred as in a browser."""

    CDATA_CONTENT_ELEMENTS = RAW_TEXT_TAGS

    def __init__(self, forest: DomForest, root: int):
        super().__init__()
        self.forest = forest
        # Stack of open elements: (tag, node that receives its content or None if not visible, innermost block tag).
        self.open: list[tuple[str, int | None, str]] = [("", root, "")]
        self.open_tags = Counter()
        self.block = 0
        self.run = None
        self.line_has_text = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in TAG_TO_GROUP
        if is_block or tag in ("br", "hr"):
            self._break_line()
        if tag in VOID_TAGS:
            return
        while is_block and (
            self.open[-1][2] == "p" or self.open[-1][2] in IMPLIED_END_TAGS.get(tag, ())
        ):
            self.handle_endtag(self.open[-1][2])
        _, node, block_tag = self.open[-1]
        token_mask, is_hidden, label = _parse_attributes(attrs)
        if is_hidden or tag in IGNORED_TAGS or node is None:
            node = None
        elif is_block or token_mask or label is not None:
            node, self.run = (
                self.forest.add(node, TAG_TO_GROUP.get(tag, INLINE), token_mask, label),
                None,
            )
        else:
            self.forest.inline_tags[node] += 1
        self.open.append(
            (tag, node, tag if is_block or tag in IGNORED_TAGS else block_tag)
        )
        self.open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in TAG_TO_GROUP:
            self._break_line()
        while self.open_tags[tag]:
            closed_tag, node, _ = self.open.pop()
            self.open_tags[closed_tag] -= 1
            if closed_tag in TAG_TO_GROUP:
                self._break_line()
            elif node is not None and node != self.open[-1][1]:
                self.run = None
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        forest, node = self.forest, self.open[-1][1]
        if node is None:
            return
        if self.run is None:
            if data.isspace() and not self.line_has_text:
                return
            self.run, self.line_has_text = (
                forest.add(node, TEXT, block=self.block),
                True,
            )
        forest.text[self.run].append(data)
        if self.open_tags["a"]:
            forest.linked[self.run] += len(data.strip())

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Skip `<![...>` sections as a browser does. The base class raises an error on unknown ones."""
        return self.parse_bogus_comment(start)

    def close(self) -> None:
        """Discard truncated markup at the end of the page, which the base class would emit as text."""
        if not re.match(r"<[A-Za-z/!?]", self.rawdata):
            super().close()

    def _break_line(self) -> None:
        self.block, self.run, self.line_has_text = self.block + 1, None, False


def _parse_attributes(
    attrs: list[tuple[str, str | None]],
) -> tuple[int, bool, bool | None]:
    """Return an element's token group bitmask, whether it is hidden, and its training label."""
    token_mask, is_hidden, label = 0, False, None
    for name, value in attrs:
        if name in ("class", "id", "role", "itemprop"):
            for token in ATTRIBUTE_TOKEN_PATTERN.findall(value or ""):
                token_mask |= TOKEN_TO_BIT.get(token.lower(), 0)
        elif (
            name == "hidden"
            or name == "style"
            and HIDDEN_STYLE_PATTERN.search(value or "")
        ):
            is_hidden = True
        elif name == LABEL_ATTRIBUTE:
            label = value != "no"
    return token_mask, is_hidden, label
