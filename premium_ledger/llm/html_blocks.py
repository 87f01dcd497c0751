"""Parse an HTML page into text blocks annotated with features from the markup."""

import re
from collections import Counter
from enum import Enum, auto
from html import unescape
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADINGS | frozenset("""
    address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr html li main menu nav ol p pre section summary table tbody td
    tfoot th thead tr ul
""".split())
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset("""
    audio button canvas datalist iframe label noscript object option script select style svg template
    textarea title video
""".split())
RAW_TEXT_TAGS = frozenset("script style textarea title".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
# Maps elements with optional end tags to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Keywords matched against an element's class, id and role attributes.
COMMENT_WORDS = frozenset("""
    comentario comentarios comment commentaire commentaires commentlist comments discussion kommentar
    kommentare replies reply responses
""".split())
BOILERPLATE_WORDS = COMMENT_WORDS | frozenset("""
    ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs complementary
    consent contentinfo cookie cookies copyright dialog disclaimer footer header masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo recommended related share sharing sidebar
    social sponsor sponsored subscribe teaser toolbar topbar widget
""".split())
CONTENT_WORDS = frozenset("article content entry main post story".split())
STATE_CLASS_PATTERN = re.compile(
    r"\b(?:has|with|no|tag|category)[-_]\S+|\bcomments[-_](?:open|closed|enabled)\b"
)
NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Matches comment section headings in the supported languages.
COMMENT_SECTION_HEADING = re.compile(
    r"""
    (?: \d+\s | readers?['’]?\s | user\s )? (?: comments | (?:leser)?kommentare | commentaires | comentarios )
    \s? (?: \(\d+\) | : )?
  | (?: \d+ | one ) \s (?: comments? | responses? | repl(?:y|ies) | thoughts? ) (?: \s (?:on|to) \s ["“] .* )?
  | (?: leave | post | add ) \s a \s (?: comment | reply )
""",
    re.IGNORECASE | re.VERBOSE,
)

# Unterminated markup extends to the end of the page, as in a browser. This keeps parsing time linear in
# the page length for any input, which the standard library's parser does not guarantee.
MARKUP = re.compile(
    r"""
    <!-- (?: -?> | .*? (?: --!?> | \Z) )
  | < (?P<slash>/?) (?P<tag>[A-Za-z][^\s/>]*+) (?P<rest> (?: =\s*+ (?:"[^"]*+"|'[^']*+') | [^>] )*+ ) >?
  | < [!?/] [^>]*+ >?
""",
    re.DOTALL | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# Matches a decimal character reference, capturing just enough digits to detect an out-of-range code point.
DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Zone(Enum):
    UNMARKED = auto()
    MAIN = auto()
    ARTICLE = auto()
    # An article nested in boilerplate: either a teaser or the main article in a misleadingly named wrapper.
    WRAPPED = auto()
    FURNITURE = auto()
    HIDDEN = auto()


class Block(NamedTuple):
    """A text block. ``parent`` is the id of its element's parent block element, used to identify siblings."""

    text: str
    link_density: float
    tag: str
    zone: Zone
    parent: int


class _Element(NamedTuple):
    """An open element. ``block`` is the stack depth of the innermost block element, which may be this one."""

    tag: str
    zone: Zone
    block: int
    number: int


def _classify_zone(tag: str, attributes: dict[str, str], parent_zone: Zone) -> Zone:
    if parent_zone is Zone.HIDDEN or tag in ("html", "body"):
        return parent_zone
    words = set()
    if attributes:
        if "hidden" in attributes or INVISIBLE_STYLE.search(
            attributes.get("style", "")
        ):
            return Zone.HIDDEN
        # Ignore heading ids, which only repeat the heading text.
        attr_names = ("class", "role") if tag in HEADINGS else ("class", "role", "id")
        attr_text = STATE_CLASS_PATTERN.sub(
            "", " ".join(filter(None, map(attributes.get, attr_names)))
        )
        words = set(map(str.lower, NAME_WORD_PATTERN.findall(attr_text)))
    if tag in HIDDEN_TAGS or (tag in BLOCK_TAGS and words & COMMENT_WORDS):
        return Zone.HIDDEN
    if tag == "article":
        return (
            Zone.WRAPPED
            if parent_zone is Zone.FURNITURE or words & BOILERPLATE_WORDS
            else Zone.ARTICLE
        )
    if tag == "main":
        return parent_zone if parent_zone is Zone.ARTICLE else Zone.MAIN
    boilerplate_hints = (words & BOILERPLATE_WORDS) | ({tag} & BOILERPLATE_TAGS)
    if boilerplate_hints and not (
        boilerplate_hints == {"header"} and parent_zone in (Zone.ARTICLE, Zone.WRAPPED)
    ):
        return Zone.FURNITURE if tag in BLOCK_TAGS else Zone.HIDDEN
    return (
        Zone.MAIN
        if parent_zone is Zone.UNMARKED and words & CONTENT_WORDS
        else parent_zone
    )


class _BlockParser:
    def __init__(self):
        self.blocks: list[Block] = []
        self._stack = [_Element("", Zone.UNMARKED, 0, 0)]
        self._open, self._seen = Counter(), 0
        self._parts, self._linked = [], []
        self._in_link = self._after_break = False
        self._thread: _Element | None = None

    def _follow_thread(self, heading: _Element, text: str) -> None:
        """Track whether the parser is inside a comment thread.

        A thread starts at a subheading such as "3 comments". It ends when that heading's parent closes, or
        at the next heading of the same or a higher level.
        """
        if self._thread is None or heading.tag <= self._thread.tag:
            starts_thread = heading.tag != "h1" and COMMENT_SECTION_HEADING.fullmatch(
                text
            )
            self._thread = heading if starts_thread else None

    def end_block(self) -> None:
        if words := "".join(self._parts).split():
            depth = self._stack[-1].block
            element = self._stack[depth]
            parent = self._stack[self._stack[max(depth - 1, 0)].block]
            text = " ".join(words)
            link_density = len("".join("".join(self._linked).split())) / (
                len(text) - len(words) + 1
            )
            if element.tag in HEADINGS:
                self._follow_thread(element, text)
            zone = Zone.FURNITURE if self._thread else element.zone
            self.blocks.append(
                Block(text, link_density, element.tag, zone, parent.number)
            )
        self._parts, self._linked = [], []

    def _close_from(self, depth: int) -> None:
        if self._stack[-1].block >= depth:
            self.end_block()
        if self._thread and depth < self._thread.block:
            self._thread = None
        self._open.subtract([element.tag for element in self._stack[depth:]])
        del self._stack[depth:]
        self._in_link &= self._open["a"] > 0

    def start_element(self, tag: str, attributes: dict[str, str]) -> None:
        if self._stack[-1].zone is not Zone.HIDDEN:
            if tag in BLOCK_TAGS or (tag == "br" and self._after_break):
                self.end_block()
            elif tag == "br":
                self._parts.append(" ")
                self._after_break = True
        while tag in IMPLICITLY_CLOSED_BY.get(
            (block_element := self._stack[self._stack[-1].block]).tag, ()
        ):
            if (
                self._stack[-1].zone is Zone.HIDDEN
                and block_element.zone is not Zone.HIDDEN
            ):
                break
            self._close_from(block_element.block)
        if tag not in VOID_TAGS:
            parent = self._stack[-1]
            self._seen += 1
            self._open[tag] += 1
            self._in_link = "href" in attributes if tag == "a" else self._in_link
            depth = (
                len(self._stack)
                if tag in BLOCK_TAGS and parent.zone is not Zone.HIDDEN
                else parent.block
            )
            self._stack.append(
                _Element(
                    tag, _classify_zone(tag, attributes, parent.zone), depth, self._seen
                )
            )

    def end_element(self, tag: str) -> None:
        if self._open[tag]:
            innermost_first = reversed(range(len(self._stack)))
            self._close_from(
                next(
                    depth for depth in innermost_first if self._stack[depth].tag == tag
                )
            )

    def add_text(self, data: str) -> None:
        if data and self._stack[-1].zone is not Zone.HIDDEN:
            data = unescape(DECIMAL_REFERENCE.sub(r"&#\1", data))
            self._parts.append(data)
            self._after_break &= data.isspace()
            if self._in_link:
                self._linked.append(data)


def parse_blocks(html: str) -> list[Block]:
    """Return the visible blocks in document order, with entities decoded and whitespace collapsed.

    Block elements and double line breaks end a block. Missing and unmatched end tags are tolerated.
    """
    parser, pos = _BlockParser(), 0
    while match := MARKUP.search(html, pos):
        parser.add_text(html[pos : match.start()])
        pos, tag, attr_text = match.end(), (match["tag"] or "").lower(), match["rest"]
        if match["slash"]:
            parser.end_element(tag)
        elif tag:
            attributes = {
                name.lower(): value.strip("\"'")
                for name, value in ATTRIBUTE.findall(attr_text)
            }
            parser.start_element(tag, attributes)
            if attr_text[-2:].strip() in ("/", '"/', "'/"):
                parser.end_element(tag)
            elif tag in RAW_TEXT_TAGS:
                end_tag = re.compile(rf"</{tag}[\s/>]", re.IGNORECASE).search(html, pos)
                pos = end_tag.start() if end_tag else len(html)
    parser.add_text(html[pos:])
    parser.end_block()
    return parser.blocks
