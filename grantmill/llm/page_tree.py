"""Parse an HTML page into a layout tree and text blocks.

Like a browser, the parser tolerates missing end tags and input truncated at any point. Paragraphs, headings and
similar elements only become nodes if their markup distinguishes them; otherwise they contribute to the content and
style of their parent container.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import groupby

# HTML element categories by tag name. All other elements are inline and do not split a text block.
_CONTAINER_TAGS = frozenset(
    "article aside center details dialog div dl fieldset footer form h1 header main menu nav ol section table td tr ul".split()
)
_PARAGRAPH_TAGS = frozenset(
    "address blockquote caption dd dt figcaption figure h2 h3 h4 h5 h6 hgroup legend li p pre summary th".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# The content of these elements is not page text. Raw text elements are not parsed for markup either.
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_TEXT_TAGS = _RAW_TEXT_TAGS | frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_NON_NESTING_TAGS = frozenset("a button select".split())
_MAIN_TAGS = frozenset("article h1 main".split())
# A start tag implicitly closes an open element in the first set, scoped to the nearest ancestor in the second.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}
_BLOCK_TAGS = _CONTAINER_TAGS | _PARAGRAPH_TAGS

# Tags, and keywords in class names, ids and roles, that mark an element as boilerplate.
_ASIDE_TAGS = frozenset("aside dialog footer form menu nav".split())
_ADVERT_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts sponsored".split()
)
_ASIDE_WORDS = _ADVERT_WORDS | frozenset(
    "alert alertdialog banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies"
    " dialog disqus footer masthead menu menubar modal nav navbar navigation newsletter notice pagination popup promo"
    " related replies share sharing sidebar signup social sponsor subscribe toolbar".split()
)
_ARTICLE_WORDS = frozenset("article content entry post story".split())
# Class names with these prefixes describe a state or topic rather than the element's role.
_QUALIFIERS = frozenset("category has is no tag with without".split())

# Generated hexadecimal ids vary between pages and may contain "ad" by chance.
_GENERATED_ID = re.compile(
    r"(?<![0-9a-z])(?=[a-f]*+[0-9])[0-9a-f]{6,}+(?![a-z])(?:-[0-9a-f]{4,}+)*+",
    re.IGNORECASE,
)

_QUOTED_VALUE = r"""=\s*+"[^"]*+"|=\s*+'[^']*+'"""
_MARKUP = re.compile(
    rf"<(/?)([A-Za-z][^\s/>]*+)((?:{_QUOTED_VALUE}|[^>=]++|=)*+)>?|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?|<\Z",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RAW_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*+>?|\Z", re.IGNORECASE | re.ASCII)
    for tag in _RAW_TEXT_TAGS
}
# Python rejects very long integer strings, and eight digits already exceed the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*+")
# Most links on a site differ only in href, so stripping it lets them share a cached classification.
_LINK_TARGET = re.compile(rf"\shref(?:{_QUOTED_VALUE})")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Elements nested deeper than this are merged into their parent's node. Their markings and end tags still apply.
_MAX_DEPTH = 128


@dataclass(eq=False, slots=True)
class Element:
    """A block element. `marking` is inferred from markup: 'advert', 'aside', 'header', 'hidden', 'article' or None."""

    tag: str
    label: str
    marking: str | None
    parent: Element | None
    children: list[Element] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    holds_main: bool = False

    @property
    def is_link_list(self) -> bool:
        """Whether more than half of the element's text is link text."""
        return 2 * self.link_chars > self.chars

    @property
    def is_node(self) -> bool:
        """Whether the element is a layout node rather than a plain paragraph of its parent."""
        return (
            self.tag not in _PARAGRAPH_TAGS
            or self.label != self.tag
            or (self.is_link_list and self.links > 2)
        )


@dataclass(frozen=True, slots=True)
class Node:
    """A layout tree node. Corresponding elements on different pages share the same `path`."""

    path: str
    parent: int
    tag: str
    is_article: bool
    style: str


@dataclass(frozen=True, slots=True)
class Block:
    """A run of text between block tags, with its node index and link character count."""

    node: int
    text: str
    link_chars: int


def parse_page(page: str) -> tuple[list[Node], list[Block]]:
    """Return the nodes that contain text in pre-order, and the text blocks in document order.

    Subtrees whose markup identifies them as boilerplate are pruned.
    """
    root, text_runs = _read(page)
    nodes: list[Node] = []
    node_indices: dict[Element, int] = {}

    def visit(
        element: Element,
        name: str,
        parent: int,
        is_unique: bool,
        in_article: bool,
        depth: int,
    ) -> Iterator[tuple]:
        """Assign the element a node index and yield the `visit` arguments for each child."""
        is_node = element.is_node and depth < _MAX_DEPTH
        node_indices[element] = node_index = len(nodes) if is_node else parent
        in_article |= element.marking == "article" or element.tag == "main"
        children = [
            child
            for child in element.children
            if child.chars and not _is_aside(child, root, in_article)
        ]
        labels = [child.label + "@" * child.is_link_list for child in children]
        if is_node:
            path = f"{nodes[parent].path}/{name}" if nodes else name
            style = " ".join(label for label, _ in groupby(labels))
            # Repeated sibling articles are teasers or comments, except for one that contains the main heading.
            is_article = element.marking == "article" and (
                is_unique or element.holds_main
            )
            nodes.append(Node(path, parent, element.tag, is_article, style))
        label_counts, seen = Counter(labels), Counter()
        for child, label in zip(children, labels):
            is_unique = label_counts[label] == 1
            if child.marking == "article":
                label += "" if is_unique or child.holds_main else "[several]"
            elif (
                not is_unique
                and child.tag in ("div", "td")
                and child.label == child.tag
            ):
                # These siblings can only be distinguished by position.
                seen[label] += 1
                label = f"{label}[{seen[label]} of {label_counts[label]}]"
            yield child, label, node_index, is_unique, in_article, depth + 1

    stack = [visit(root, "", -1, is_unique=True, in_article=False, depth=0)]
    while stack:
        if child_args := next(stack[-1], None):
            stack.append(visit(*child_args))
        else:
            stack.pop()
    return nodes, [
        Block(node_indices[element], text, link_chars)
        for element, text, link_chars in text_runs
        if element in node_indices
    ]


def _is_aside(element: Element, root: Element, in_article: bool) -> bool:
    """Check for boilerplate, exempting wrappers (such as some forms) around the main heading and most of the page."""
    if element.marking in (None, "article") or (
        element.marking == "header" and in_article
    ):
        return False
    return not (
        element.holds_main
        and 2 * element.chars > root.chars
        and element.tag not in ("h1", "header")
    )


def _read(page: str) -> tuple[Element, list[tuple[Element, str, int]]]:
    """Parse HTML into a tree of block elements and a list of (element, text, link character count) tuples."""
    root = Element("body", "body", None, None)
    stack, text_runs, text_buffer = [root], [], []
    open_tag_depths: dict[str, list[int]] = {}
    position = link_chars = 0
    in_link = False

    def flush_block() -> None:
        nonlocal link_chars
        if text := " ".join("".join(text_buffer).split()):
            # Count the separators between menu links as link text too.
            link_chars = len(text) if 4 * link_chars > 3 * len(text) else link_chars
            text_runs.append((stack[-1], text, link_chars))
            stack[-1].chars += len(text)
            stack[-1].link_chars += link_chars
        text_buffer.clear()
        link_chars = 0

    def find_innermost_depth(tags: set[str]) -> int:
        return max(
            [depths[-1] for tag in tags if (depths := open_tag_depths.get(tag))],
            default=0,
        )

    def close_element(tags: set[str], scope_tags: set[str] | None = None) -> None:
        if (depth := find_innermost_depth(tags)) > (
            find_innermost_depth(scope_tags) if scope_tags else 0
        ):
            pop_to_depth(depth)

    def pop_to_depth(depth: int) -> None:
        flush_block()
        while len(stack) > depth:
            element = stack.pop()
            open_tag_depths[element.tag].pop()
            element.parent.chars += element.chars
            element.parent.link_chars += element.link_chars
            element.parent.links += element.links
            element.parent.holds_main |= element.holds_main

    while position < len(page):
        match = _MARKUP.search(page, position)
        if text := page[position : match.start() if match else len(page)]:
            text_buffer.append(
                html.unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            link_chars += len(text) * in_link
        if match is None:
            break
        position, (is_end, tag, attributes) = match.end(), match.groups("")
        if (tag := tag.lower()) in _VOID_TAGS:
            text_buffer.append(" " * (tag in ("br", "hr")))
        elif not is_end and _should_skip_element(tag, attributes):
            if not _is_self_closing(attributes):
                position = _find_element_end(tag, page, position, open_tag_depths)
        elif tag == "a":
            in_link = not is_end and "href" in attributes.lower()
            stack[-1].links += in_link
        elif is_end:
            if tag == "p":
                flush_block()
            close_element({tag})
            in_link &= tag not in _CONTAINER_TAGS
        elif tag in _BLOCK_TAGS or (
            _is_custom_element(tag) and _classify_element(tag, attributes)[1]
        ):
            flush_block()
            if tag in _IMPLIED_END_TAGS:
                close_element(*_IMPLIED_END_TAGS[tag])
            if stack[-1].tag == "p" and tag in _BLOCK_TAGS:
                pop_to_depth(len(stack) - 1)
            element = Element(
                tag,
                *_classify_element(tag, attributes),
                stack[-1],
                holds_main=tag in ("h1", "main"),
            )
            stack[-1].children.append(element)
            open_tag_depths.setdefault(tag, []).append(len(stack))
            stack.append(element)
    pop_to_depth(1)
    return root, text_runs


def _is_custom_element(tag: str) -> bool:
    return "-" in tag


def _should_skip_element(tag: str, attributes: str) -> bool:
    """Return whether to skip the element opened by this start tag, without splitting the surrounding text block."""
    if tag in _BLOCK_TAGS or tag in ("", "html", "body") or _is_custom_element(tag):
        return False
    return tag in _NON_TEXT_TAGS or _classify_element(
        tag, _LINK_TARGET.sub("", attributes)
    )[1] in ("hidden", "advert")


def _is_self_closing(attributes: str) -> bool:
    """Return whether a start tag ends in a slash that is not part of an unquoted attribute value."""
    return attributes.endswith("/") and _ATTRIBUTE.sub(" ", attributes).endswith("/")


def _find_element_end(
    tag: str, page: str, position: int, open_tag_depths: dict[str, list[int]]
) -> int:
    """Return the offset at which parsing resumes after a skipped element whose content starts at `position`.

    An unclosed element ends at the first end tag of an ancestor in `open_tag_depths`, or where the article begins.
    """
    if tag in _RAW_TEXT_TAGS:
        return _RAW_END_TAG_PATTERNS[tag].search(page, position).end()
    open_counts = Counter([tag])
    while open_counts[tag]:
        if not (match := _MARKUP.search(page, position)):
            return len(page)
        position, (is_end, name, attributes) = match.end(), match.groups("")
        name = name.lower()
        if is_end and open_counts[name]:
            open_counts[name] -= 1
        elif is_end:
            if open_tag_depths.get(name):
                return match.start()
        elif (name == tag and tag in _NON_NESTING_TAGS) or (
            name in _MAIN_TAGS and tag != "template"
        ):
            return match.start()
        elif not _is_self_closing(attributes):
            if name in _RAW_TEXT_TAGS:
                position = _find_element_end(name, page, position, open_tag_depths)
            else:
                open_counts[name] += 1
    return position


@lru_cache(maxsize=10_000)
def _classify_element(tag: str, attributes: str) -> tuple[str, str | None]:
    """Return an element's label (its tag plus id, class, role and itemprop names without digits) and its marking."""
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    raw_names = " ".join(
        [
            tag * _is_custom_element(tag),
            *[values.get(name, "") for name in ("id", "class", "role", "itemprop")],
        ]
    )
    cleaned_names = (_GENERATED_ID.sub("-", name) for name in raw_names.split())
    names = [
        [word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)]
        for name in cleaned_names
    ]
    names = [name for name in names if name and name[0] not in _QUALIFIERS]
    words = {word for name in names for word in name}
    label = ".".join([tag, *sorted({"-".join(name) for name in names})])
    if "hidden" in values or _HIDDEN_STYLE.search(values.get("style", "")):
        return f"{label}!", "hidden"
    if tag in _ASIDE_TAGS or words & _ASIDE_WORDS:
        return label, "advert" if words & _ADVERT_WORDS else "aside"
    if (tag == "header" or "header" in words) and not words & _ARTICLE_WORDS:
        return label, "header"
    return label, "article" if tag == "article" or ["article"] in names else None
