"""Parse an HTML page into a flat outline of text nodes and their enclosing elements.

Spark's XML functions reject ordinary HTML, so this module uses `html.parser`. It adds browser behaviour only where
that affects extraction, mainly implied end tags. Open elements are indexed by tag and tag group, so each tag takes
constant time even in deeply nested or malformed pages.
"""

import re
from collections import defaultdict
from html import unescape
from html.entities import html5
from html.parser import HTMLParser

# Replaces `&` during parsing to defer entity decoding to `_decode`. A lone surrogate never occurs in valid text.
_AMPERSAND_PLACEHOLDER = "\ud800"
_ATTRIBUTE_ENTITY = re.compile(r"&(#[0-9A-Za-z]+;?|[0-9A-Za-z]++(?:;|(?!=)))")
_COMMENT = re.compile(r"<!--(?:-?>|.*?(?:--!?>|\Z))", re.DOTALL)
_CDATA = re.compile(r"<!\[CDATA\[(.*?)(?:]]>|(?=<\Z))", re.DOTALL)
# Inside `<!--` in a script, each nested `<script` consumes one `</script` without closing the outer element.
_NOT_SCRIPT_END = r"(?!-->|</script[\s/>])"
_SCRIPT_ESCAPE = rf"<!(?=--)(?:<script[\s/>](?:{_NOT_SCRIPT_END}.)*+(?:</script)?|{_NOT_SCRIPT_END}.)*+|"
# Start tags that are safe to cache: unlike a tag with an unclosed quote, they parse the same whatever follows.
_PLAIN_TAG = re.compile(
    r"""(?a)<[A-Za-z][\w:-]*+(?:\s++[\w:-]++(?:="[^"]*+"|='[^']*+')?+)*+\s*+/?>"""
)
# Pages from one shop share most of their start tags, so short, well-formed ones are cached across pages.
_known_tags: dict[str, tuple[str, dict, bool]] = {}
MAX_CACHED_TAGS = 4096
_MAX_CACHED_TAG_LENGTH = 512
# Matches optional text and the next tag. If a start tag is followed by only text and an end tag, matches those too.
_NEXT_TAG = re.compile(
    r"(?P<text>[^<\0]*+)"
    r"(?:</(?P<ended>[^>]++)>|(?P<written><[A-Za-z][^>]*+>)(?:(?P<content>[^<\0]*+)</(?P<ended_next>[^>]++)>)?)"
)

VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT = frozenset("iframe noembed noframes script style textarea title xmp".split())
_NEVER_LEAF = VOID_TAGS | {"template"}
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_SECTIONS = frozenset("caption colgroup thead tbody tfoot".split())
_TABLE_PARTS = _SECTIONS | {"tr", "td", "th"}
_BLOCKS = _HEADINGS | frozenset(
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure
    footer form header hgroup hr li main menu nav ol p pre section summary table ul""".split()
)
_FOREIGN_BREAKOUT_TAGS = _BLOCKS | frozenset(
    "b br code em i img meta small span strong sub sup u".split()
)
_CELL_SCOPE = frozenset("caption object table td template th".split())

# Groups an element is indexed under, besides its own tag. A tag cannot close elements past its nearest scope boundary.
_TAG_GROUPS = {
    "any heading": _HEADINGS,
    "any section": _SECTIONS,
    "any definition": {"dt", "dd"},
    "any foreign": {"svg", "math"},
    "any hidden": {"script", "style", "template"},
    "table scope": {"table", "template"},
    "cell scope": _CELL_SCOPE,
    "item scope": (_BLOCKS | _CELL_SCOPE) - {"address", "div", "p"},
    "block scope": _BLOCKS | _CELL_SCOPE | {"button"},
}
_GROUPS_BY_TAG = {
    tag: [tag, *(kind for kind in _TAG_GROUPS if tag in _TAG_GROUPS[kind])]
    for tags in _TAG_GROUPS.values()
    for tag in tags
}

# Tag -> (tag or group of the open element it closes, scope to search).
_CLOSED_BY_START_TAG = {
    "a": ("a", "block scope"),
    "button": ("button", "cell scope"),
    "li": ("li", "item scope"),
    **dict.fromkeys(("dt", "dd"), ("any definition", "item scope")),
}
_CLOSED_BY_END_TAG = {
    **{tag: (tag, "cell scope") for tag in _TAG_GROUPS["block scope"]},
    **{tag: (tag, "table scope") for tag in _TABLE_PARTS | {"table"}},
    **dict.fromkeys(_HEADINGS, ("any heading", "cell scope")),
    "template": ("template", "template"),
}


def _decode(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # Python rejects integers with thousands of digits; they are not valid code points anyway.
        return unescape(re.sub("&#[0-9]{100,};?", "�", text))


def _decode_whole_entity(match: re.Match) -> str:
    """Decode a numeric or complete named entity in an attribute, leaving `?a=1&copy=2` and `&region` unchanged."""
    return _decode(match[0]) if match[1] in html5 or match[1][0] == "#" else match[0]


def _restore_source_text(source: str) -> str:
    return (
        source.replace(_AMPERSAND_PLACEHOLDER, "&")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
    )


def _cache_tag(written: str, parsed: tuple[str, dict, bool]) -> None:
    if len(written) <= _MAX_CACHED_TAG_LENGTH and _PLAIN_TAG.fullmatch(written):
        if len(_known_tags) >= MAX_CACHED_TAGS:
            _known_tags.clear()
        _known_tags[written] = parsed


class Outline(HTMLParser):
    """Parse a page into decoded, trimmed, non-empty text `nodes`, `elements` and JSON-LD blocks (`linked_data`).

    Each element has a `tag`, `attributes`, its index `no` and the index of its `parent`. It spans `no` to `end_no`
    in `elements`, `first_node` to `end_node` in `nodes`, and `start` to `end` in the HTML source.
    """

    CDATA_CONTENT_ELEMENTS = RCDATA_CONTENT_ELEMENTS = ()

    def __init__(self, html: str):
        super().__init__()
        self.nodes = []
        self.elements = []
        self.linked_data = []
        self._pieces = []
        self._start_tags: dict[str, tuple[str, dict, bool]] = {}
        self._stack = [{"tag": "", "no": -1}]
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])
        self._source = html.replace("&", _AMPERSAND_PLACEHOLDER)
        # The extra `<` flushes trailing text. The parser is not closed, so a truncated tag is dropped.
        self.feed(self._source + "<")
        self._end_text(len(html))
        self._pop_to(1)

    def handle_data(self, data: str) -> None:
        self._pieces.append(data.replace("\0", ""))

    def handle_comment(self, data: str) -> None:
        self._end_text(0)

    handle_pi = handle_comment

    def handle_starttag(
        self, tag: str, attrs: list, self_closing: bool = False
    ) -> None:
        decoded = {
            _restore_source_text(name): _ATTRIBUTE_ENTITY.sub(
                _decode_whole_entity, _restore_source_text(value or "")
            )
            for name, value in reversed(attrs)
        }
        self._start_tags[self.get_starttag_text()] = (
            _restore_source_text(tag),
            decoded,
            self_closing,
        )

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs, self_closing=True)

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "head", "body", "form"):
            self._close(
                *_CLOSED_BY_END_TAG.get(tag)
                or (_restore_source_text(tag), "block scope")
            )
        elif (
            tag == "form"
            and (depth := self._depths[tag][-1]) > self._depths["cell scope"][-1]
        ):
            # Defer closing the form until the blocks still open inside it have closed.
            while self._stack[-1]["tag"] in ("dd", "dt", "li", "option", "p"):
                self._pop_to(len(self._stack) - 1)
            if depth < len(self._stack):
                self._stack[depth]["closing"] = True
            self._pop_to(len(self._stack))

    def parse_starttag(self, i: int) -> int:
        """Parse each distinct start tag once, and consume the content of raw text elements such as `script`."""
        self._end_text(i)
        end = self._source.find(">", i) + 1
        raw_tag = self._source[i:end]
        if not (parsed := _known_tags.get(raw_tag) or self._start_tags.get(raw_tag)):
            end = super().parse_starttag(i)
            if parsed := end > i and self._start_tags.get(self._source[i:end]):
                _cache_tag(self._source[i:end], parsed)
        if parsed:
            self._start(*parsed, end)
        element = self._stack[-1]
        if (
            (tag := element["tag"]) not in _RAW_TEXT
            or element["start"] != i
            or self._is_foreign()
        ):
            return self._read_familiar(end) if parsed else end
        pattern = (
            rf"(?ais)(?:[^<]++|{_SCRIPT_ESCAPE * (tag == 'script')}<(?!/{tag}[\s/>]))*+"
        )
        content = re.compile(pattern).match(self._source, end)[0]
        is_json_ld = (
            tag == "script"
            and element["attributes"].get("type") == "application/ld+json"
        )
        if is_json_ld and not self._depths["template"][-1]:
            self.linked_data.append(_restore_source_text(content))
        self._pieces.append(
            content
            if tag in ("title", "textarea")
            else content.replace(_AMPERSAND_PLACEHOLDER, "&amp;")
        )
        return end + len(content)

    def parse_endtag(self, i: int) -> int:
        self._end_text(i)
        expected = f"</{self._stack[-1]['tag']}>"
        if len(self._stack) == 1 or not self._source.startswith(expected, i):
            return super().parse_endtag(i)
        self._pop_to(len(self._stack) - 1)
        return self._read_familiar(i + len(expected))

    def parse_comment(self, i: int, report: bool = True) -> int:
        self._end_text(i)
        return _COMMENT.match(self._source, i).end()

    def parse_html_declaration(self, i: int) -> int:
        if not self._is_foreign() or not (cdata := _CDATA.match(self.rawdata, i)):
            return self.parse_bogus_comment(i)
        self._pieces.append(cdata[1].replace(_AMPERSAND_PLACEHOLDER, "&amp;"))
        return cdata.end()

    def updatepos(self, i: int, j: int) -> int:
        """Skip line number tracking, which is slow and not needed."""
        return j

    def _read_familiar(self, at: int) -> int:
        """Fast path: consume tags while each is a cached start tag or closes the innermost element.

        This covers most tags and saves several `html.parser` calls for each. Returns the offset at which to resume.
        """
        while token := _NEXT_TAG.match(self._source, at):
            text, end_tag, raw_tag, content, next_end_tag = token.groups()
            if text:
                self._add_node(text)
            self._offset, at = at + len(text), token.end()
            if end_tag == self._stack[-1]["tag"]:
                self._pop_to(len(self._stack) - 1)
                continue
            parsed = _known_tags.get(raw_tag) or self._start_tags.get(raw_tag)
            if not parsed or parsed[0] in _RAW_TEXT:
                return self._offset
            tag, attributes, self_closing = parsed
            if (
                next_end_tag != tag
                or self_closing
                or tag in _NEVER_LEAF
                or self._depths["template"][-1]
            ):
                at = token.end("written")
                self._start(tag, attributes, self_closing, at)
            elif self._make_room_for(tag):
                self._add_leaf(tag, attributes, content, token.end("content"))
            else:
                at = token.end("written")
        return at

    def _is_foreign(self) -> bool:
        return self._depths["any foreign"][-1] > self._depths["foreignobject"][-1]

    def _end_text(self, offset: int) -> None:
        self._offset = offset
        if self._pieces:
            self._add_node("".join(self._pieces))
            self._pieces.clear()

    def _add_node(self, text: str) -> None:
        if not self._depths["any hidden"][-1]:
            is_encoded = _AMPERSAND_PLACEHOLDER in text or "&" in text or "\r" in text
            if node := (
                _decode(_restore_source_text(text)) if is_encoded else text
            ).strip():
                self.nodes.append(node)

    def _start(self, tag: str, attributes: dict, self_closing: bool, end: int) -> None:
        if self._make_room_for(tag):
            self._push(tag, attributes)
            if tag in VOID_TAGS or (self_closing and self._is_foreign()):
                self._offset = end
                self._pop_to(len(self._stack) - 1)

    def _make_room_for(self, tag: str) -> bool:
        """Apply the end tags implied by a start tag. Return False if the tag is misplaced and should be ignored."""
        if (
            tag == "form"
            and (depth := self._depths[tag][-1])
            and "closing" not in self._stack[depth]
        ):
            return False
        if tag in _FOREIGN_BREAKOUT_TAGS and self._depths["any foreign"][-1]:
            self._close("any foreign", "foreignobject")
        if tag in _BLOCKS and self._depths["p"][-1]:
            self._close("p", "block scope")
        if tag in _CLOSED_BY_START_TAG:
            self._close(*_CLOSED_BY_START_TAG[tag])
        if tag in _HEADINGS and self._stack[-1]["tag"] in _HEADINGS:
            self._pop_to(len(self._stack) - 1)
        if tag in _TABLE_PARTS:
            if self._depths["table"][-1] <= self._depths["template"][-1]:
                return False
            self._return_to_holder_of(tag)
        return True

    def _add_leaf(self, tag: str, attributes: dict, text: str, end: int) -> None:
        """Add a text-only element. It has no child elements, so it is never pushed onto the stack."""
        index = len(self.elements)
        first_node = len(self.nodes)
        self._add_node(text)
        element = {
            "tag": tag,
            "attributes": attributes,
            "parent": self._stack[-1]["no"],
            "no": index,
            "first_node": first_node,
            "start": self._offset,
            "end_no": index + 1,
            "end_node": len(self.nodes),
            "end": end,
        }
        self.elements.append(element)

    def _push(self, tag: str, attributes: dict) -> None:
        element = {
            "tag": tag,
            "attributes": attributes,
            "parent": self._stack[-1]["no"],
            "no": len(self.elements),
            "first_node": len(self.nodes),
            "start": self._offset,
        }
        for kind in _GROUPS_BY_TAG.get(tag) or (tag,):
            self._depths[kind].append(len(self._stack))
        self._stack.append(element)
        if not self._depths["template"][-1]:
            self.elements.append(element)

    def _end(self, element: dict) -> None:
        if "end" not in element:
            element["end_no"], element["end_node"], element["end"] = (
                len(self.elements),
                len(self.nodes),
                self._offset,
            )

    def _pop_to(self, depth: int) -> None:
        while len(self._stack) > depth or "closing" in self._stack[-1]:
            self._end(element := self._stack.pop())
            for kind in _GROUPS_BY_TAG.get(element["tag"]) or (element["tag"],):
                self._depths[kind].pop()

    def _close(self, kind: str, scope: str) -> None:
        depth = self._depths[kind][-1]
        if depth and depth >= self._depths[scope][-1]:
            self._pop_to(depth)
        elif kind == "a" and depth > self._depths["cell scope"][-1]:
            # End the link here, even though a block that started inside it is still open.
            self._end(self._stack[depth])

    def _return_to_holder_of(self, part: str) -> None:
        """Pop the stack to the parent table, section or row of `part`, inserting an implied parent if it is missing."""
        if part in _SECTIONS:
            self._pop_to(self._depths["table"][-1] + 1)
            return
        parent_kind, implied_tag = (
            ("any section", "tbody") if part == "tr" else ("tr", "tr")
        )
        if self._depths[parent_kind][-1] > self._depths["table"][-1]:
            self._pop_to(self._depths[parent_kind][-1] + 1)
        else:
            self._return_to_holder_of(implied_tag)
            self._push(implied_tag, {})
