"""Main text of web pages by composite text density."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html import unescape
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Elements without an end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others begin a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark meter nobr output progress q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Elements whose content is no markup.
RAW = frozenset("script style textarea title noembed noframes xmp iframe".split())
#: Elements that never belong to the main text.
BOILERPLATE = frozenset(
    "head title script style noscript template iframe object svg canvas nav header footer aside form button select textarea dialog menu".split()
)
#: Roles of menus, headers, footers, sidebars, forms and notices.
BOILERPLATE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alertdialog alert menu menubar toolbar".split())
#: Words for where a part of a page stands; a class or id of them, such as ``site-header``, marks that part.
PLACE_WORDS = frozenset("banner breadcrumb breadcrumbs footer header masthead menu menus modal nav navbar navigation sidebar toolbar widget widgets".split())
#: Words for texts that aren't the page's own: adverts, notices, reader comments and links to share or to read on.
ASIDE_WORDS = frozenset(
    """ad ads advert adverts advertisement advertising comment comments consent cookie cookies disqus gdpr newsletter notice notices popup promo promotion
    related respond reply replies share sharing signup social sponsor sponsored subscribe subscription""".split()
)
#: Words that may stand beside those in the name of such a part; with any other word, as in ``has-sidebar``, the name says something else.
PLAIN_WORDS = frozenset(
    """site main global top bottom left right upper lower primary secondary sub mobile desktop area section container wrapper wrap box block bar inner outer
    list item items links buttons icons slot unit x""".split()
)
#: Words for what the texts of `ASIDE_WORDS` belong to.
OWNER_WORDS = frozenset("post posts article articles entry entries page story stories blog user reader media google form thread".split())
#: Elements that hold a single block of text; the main part of a page is an element around them.
LEAF_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 pre li dt dd td th caption figcaption summary legend".split())
#: Parts of a list or table; whether they are mostly links is judged for all of them together.
LIST_ITEMS = frozenset("li dt dd tr td th thead tbody tfoot caption".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements by which a page itself names its main part.
MAIN_PARTS = frozenset(("article", "main"))
#: A start tag of one of these ends an open element of the listed kinds, up to the nearest enclosing block.
_CLOSES = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "optgroup": {"option", "optgroup"},
    "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "thead": {"tr", "td", "th"}, "tbody": {"thead", "tbody", "tr", "td", "th"}, "tfoot": {"tbody", "tr", "td", "th"},
}
_SCOPE = frozenset("ul ol dl table select body html div article section main".split())
_ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul".split()
)
# A quote opens a value only right after the equals sign; other values run to the next white space.
_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+(?:"[^"]*"|'[^']*'|[^\s>"'][^\s>]*+)?)*+)(?:>|\Z)""", re.S
)
_QUOTED = re.compile(r"""=\s*(?:"[^"]*"|'[^']*')""")
_MARKER = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?=[\s=/]|$)""", re.I)
PLACE, ASIDE = 1, 2


def name_mark(name: str) -> int:
    """Whether a class or id as a whole names a `PLACE` or an `ASIDE` apart from the main text; 0 if neither."""
    words = set(re.split(r"[^a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", name).lower())) - {""}
    if words & ASIDE_WORDS and words <= ASIDE_WORDS | PLACE_WORDS | PLAIN_WORDS | OWNER_WORDS:
        return ASIDE
    return PLACE if words & PLACE_WORDS and words <= PLACE_WORDS | PLAIN_WORDS else 0


class Page:
    """The elements of a page in order: name, parent, whether they are boilerplate and what their class says, and the pieces of text between them."""

    def __init__(self, html: str):
        self.names, self.parents, self.dropped, self.marks = ["#page"], [0], [False], [0]
        #: (element, text); a text of None is the border of a block.
        self.texts: list[tuple[int, str | None]] = []
        #: How many elements of each name are open while the page is read.
        self._open_names: Counter[str] = Counter()
        self._parse(html)

    def _parse(self, html: str) -> None:
        stack, at = [0], 0
        while at < len(html):
            tag = _TOKEN.search(html, at)
            end = tag.start() if tag else len(html)
            if end > at:
                self.texts.append((stack[-1], unescape(html[at:end])))
            if not tag:
                break
            at = tag.end()
            name = (tag[2] or "").lower()
            if not name:
                continue
            if name not in INLINE:
                self.texts.append((stack[-1], None))
            if tag[1]:
                while self._open_names[name]:
                    if self._end_last(stack) == name:
                        break
                continue
            self._close_before(name, stack)
            self._open(name, tag[3] or "", stack)
            if name in RAW:
                close = re.compile(rf"</{re.escape(name)}(?=[\s/>])[^>]*(?:>|\Z)", re.I).search(html, at)
                self.texts.append((stack[-1], unescape(html[at : close.start() if close else len(html)])))
                at = close.end() if close else len(html)
                self._end_last(stack)
            elif name in VOID:
                self._end_last(stack)

    def _end_last(self, stack: list[int]) -> str:
        name = self.names[stack.pop()]
        self._open_names[name] -= 1
        return name

    def _open(self, name: str, attributes: str, stack: list[int]) -> None:
        dropped, mark = self.dropped[stack[-1]] or name in BOILERPLATE, 0
        if attributes and not dropped and name not in ("html", "body"):
            for kind, *values in _MARKER.findall(attributes):
                given = "".join(values).split()
                if kind.lower() == "role":
                    dropped |= not BOILERPLATE_ROLES.isdisjoint(map(str.lower, given))
                else:
                    mark = max([mark, *map(name_mark, given)])
            dropped |= bool(_HIDDEN.search(_QUOTED.sub("=", attributes)))
        self.names.append(name)
        self.parents.append(stack[-1])
        self.dropped.append(dropped)
        self.marks.append(mark)
        stack.append(len(self.names) - 1)
        self._open_names[name] += 1

    def _close_before(self, name: str, stack: list[int]) -> None:
        """End open elements that the start of ``name`` ends without an end tag."""
        closed = _CLOSES.get(name, ())
        if name in _ENDS_PARAGRAPH:
            closed = {"p"}
        cut, left = None, sum(self._open_names[c] for c in closed)
        for depth in range(len(stack) - 1, 0, -1):
            open_name = self.names[stack[depth]]
            if not left or open_name in _SCOPE:
                break
            if open_name in closed:
                cut, left = depth, left - 1
        while cut is not None and len(stack) > cut:
            self._end_last(stack)


def weigh(page: Page, dropped: list[bool]) -> tuple[list[int], list[int], list[float], list[float]]:
    """For each element, without the dropped ones: characters, those in links, composite density, and the sum of its children's densities."""
    n = len(page.names)
    chars, link_chars, tags, link_tags = [0] * n, [0] * n, [0] * n, [0] * n
    in_link = [False] * n
    for i in range(1, n):
        in_link[i] = in_link[page.parents[i]] or page.names[i] == "a"
    for i, text in page.texts:
        if text and not dropped[i]:
            size = len("".join(text.split()))
            chars[i] += size
            link_chars[i] += size * in_link[i]
    for i in range(n - 1, 0, -1):
        if not dropped[i]:
            up = page.parents[i]
            chars[up] += chars[i]
            link_chars[up] += link_chars[i]
            tags[up] += tags[i] + (page.names[i] not in INLINE or in_link[i])
            link_tags[up] += link_tags[i] + in_link[i]
    body_share = link_chars[0] / max(1, chars[0])

    def density(i: int) -> float:
        c, t = chars[i], max(1, tags[i])
        if not c:
            return 0.0
        lc, lt = max(1, link_chars[i]), max(1, link_tags[i])
        base = log(c / max(1, c - link_chars[i]) * link_chars[i] + body_share * c + e)
        return c / t * log(max(c / lc * t / lt, 1.0) + 1e-9 + 1) / max(base, 1e-9)

    densities = [0.0 if dropped[i] else density(i) for i in range(n)]
    sums = [0.0] * n
    for i in range(1, n):
        if page.names[i] not in INLINE:
            sums[page.parents[i]] += densities[i]
    for i, text in page.texts:  # text that stands directly in an element is a child without tags
        sums[i] += len(text.strip()) if text and not in_link[i] else 0
    return chars, link_chars, densities, sums


def without(page: Page, *marks: int) -> list[bool]:
    """Which elements are dropped if those with one of ``marks`` are, with all that is in them."""
    dropped = page.dropped[:]
    for i in range(1, len(dropped)):
        dropped[i] = dropped[i] or dropped[page.parents[i]] or page.marks[i] in marks
    return dropped


def keep_densest_part(page: Page) -> None:
    """Take the marks off elements that enclose the densest part of the page: their class speaks of the layout, not of their text.

    Comments and other asides are many, and together they can outweigh a story.
    So they keep their mark unless a single block in them is longer than all
    that stands elsewhere.
    """

    def unmark(i: int, mark: int) -> None:
        i = i if i in blocks else page.parents[i]
        while i:
            page.marks[i] = 0 if page.marks[i] == mark else page.marks[i]
            i = page.parents[i]

    # Elements with blocks of text in them, and the densest block of each.
    blocks: dict[int, int] = {}
    if PLACE in page.marks:
        _, _, densities, sums = weigh(page, without(page, ASIDE))
        for i in range(1, len(sums)):
            up = page.parents[i]
            if page.names[i] not in INLINE and densities[i] > (densities[blocks[up]] if up in blocks else 0):
                blocks[up] = i
        at = max(range(len(sums)), key=sums.__getitem__)
        while at in blocks and 2 * densities[blocks[at]] > sums[at]:
            at = blocks[at]
        unmark(at, PLACE)
    if ASIDE in page.marks:
        left = weigh(page, without(page, PLACE, ASIDE))[0][0]
        chars = weigh(page, without(page, PLACE))[0]
        blocks = {page.parents[i]: i for i in range(1, len(chars)) if chars[i] and page.names[i] not in INLINE}
        single = [i for i in range(1, len(chars)) if i not in blocks and page.names[i] not in INLINE]
        longest = max(single, key=chars.__getitem__, default=0)
        if chars[longest] > left:
            unmark(longest, ASIDE)


def whole_article(page: Page, densest: int, link_chars: list[int], chars: list[int]) -> int:
    """The element that holds all of the text to which the densest part belongs.

    That is the outermost article around it, or else the part that the page
    calls its main one. On other pages it is the outermost element that has
    paragraphs of its own beside the densest part, short of the body.
    """
    around, step = [], densest
    while step and page.names[step] not in ("html", "body"):
        around.append(step)
        step = page.parents[step]
    for name in ("article", "main"):
        named = [i for i in around if page.names[i] == name]
        if named:
            return named[-1]
    beside = {page.parents[i] for i, name in enumerate(page.names) if name in LEAF_BLOCKS and 2 * link_chars[i] < chars[i]}
    return next((i for i in reversed(around) if i in beside), densest)


def main_text(html: str) -> str:
    """The main text of a page: white space as single spaces, blocks joined by a space.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and reader comments are known by their elements, roles and class names and
    left out, but none for its class alone if it encloses the densest part of the
    page. Among the rest each element gets its composite density: characters
    per tag, lowered by the share of its characters and tags that are links;
    tags that only format text don't count. The element whose children have the
    highest sum of densities is the main one. All text of the article around it
    belongs to it (see `whole_article`), short or long, but for lists and
    paragraphs that are mostly links. The lowest density on the way from the body
    to it is the threshold for the rest of the page: other parts are kept if
    their density reaches it. Headings are short by nature, so they are kept
    unless they are links. Of elements with equal sums, one that the page calls
    its article or main part comes first; of the headings outside such a part
    only the title is kept.
    """
    page = Page(html)
    keep_densest_part(page)
    dropped, n = without(page, PLACE, ASIDE), len(page.names)
    chars, link_chars, densities, sums = weigh(page, dropped)
    if not chars[0]:
        return ""

    # Each element's best descendant, or itself, from the leaves up; an article wins a tie, else the outer one.
    fits = [not d and chars[i] > 0 and name not in INLINE and name not in LEAF_BLOCKS for i, (d, name) in enumerate(zip(dropped, page.names))]
    rank = lambda i: (sums[i], page.names[i] in MAIN_PARTS)
    best = [i if ok else -1 for i, ok in enumerate(fits)]
    for i in range(n - 1, 0, -1):
        up = page.parents[i]
        if best[i] >= 0 and (best[up] < 0 or rank(best[i]) > rank(best[up])):
            best[up] = best[i]
    threshold, step, part = densities[best[0]], best[0], 0
    while step:
        if page.names[step] in MAIN_PARTS:
            part = step
        if page.names[step] != "html":
            threshold = min(threshold, densities[step])
        step = page.parents[step]

    chosen, reached, inside = [False] * n, [True] * n, [part == 0] * n
    article, belongs = whole_article(page, best[0], link_chars, chars), [False] * n
    for i in range(n):
        up, name = page.parents[i], page.names[i]
        belongs[i] = i == article or belongs[up]
        if belongs[i]:
            # Links in a text or a list of texts stay.
            links = name not in INLINE and name not in LIST_ITEMS and 2 * link_chars[i] > chars[i]
            chosen[i] = i == article or (chosen[up] and not links and not (name == "article" and page.names[article] == "main"))
            continue
        if i:
            reached[i] = reached[up] and (densities[i] >= threshold or name in ("html", "body"))
            inside[i] = inside[up] or i == part
            heading = name in HEADINGS if inside[i] else name == "h1"
            chosen[i] = chosen[i] or chosen[up] or (reached[up] and heading and 2 * link_chars[i] < chars[i])
        if reached[i] and not dropped[i]:
            chosen[best[i] if best[i] >= 0 else i] = True
    parts = [" " if text is None else text for i, text in page.texts if text is None or (chosen[i] and not dropped[i])]
    return " ".join("".join(parts).split())


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text``, the page's main text (see `main_text`), to every page; a column of that name is replaced.

    A null or empty page has an empty text. Broken markup is read as browsers
    do: missing end tags are added, unknown ones skipped, and an unfinished tag
    or comment at the end is left out.
    """
    pages = pages.drop("text")
    place = pages.columns.index(html)
    schema = T.StructType([*pages.schema.fields, T.StructField("text", T.StringType())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(x.as_py() or "") for x in batch.column(place)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], names=schema.names)

    return pages.mapInArrow(run, schema)
