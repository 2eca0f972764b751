"""Main text of web pages by wrapper induction.

Pages of one host come from few templates. Their DOM trees are aligned with a
reference page of the host by simple tree matching: the roots match when their
tags do, and their children are matched in order so that as many nodes as
possible correspond. A text node whose text stays the same over the host's pages
belongs to the template; one whose text varies is a slot. Slots in page regions
for menus, adverts, comments and the like, told by tag or class name, and slots
that hold links only are left out. The rest is the page's content. Class names say
nothing about what is in an article or around one, and what an ``article`` element
holds is content even where it is the same on all pages.

Pages with the same article count once when texts are compared, whatever their
adverts and footers say, so copies of an article don't turn it into template.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstats.llm.url_filter import split_url

#: Pages of a host that are held and aligned at a time, and their size in characters.
GROUP_PAGES = 1000
GROUP_CHARS = 8 << 20
#: A text on this share of at least so many different pages is template.
_CONSTANT_SHARE, _CONSTANT_PAGES = 0.6, 2
_MOST_DEPTH = 60
#: Where two elements have more pairs of children than this, each child is matched with one of the next few.
_MOST_CELLS, _NEAR = 1 << 20, 32

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/<>]*)((?:[^<>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+)>""", re.S
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no text of the page.
_HIDDEN = frozenset("script style noscript template title textarea select option svg canvas iframe object button".split())
_RAW = frozenset("script style title textarea noscript iframe".split())
#: They show nothing and part no text. What stands in a head besides these and hidden elements is the body's.
_UNSEEN = frozenset("head base link meta".split())
#: Hidden elements that end where one of these opens, closing tag or not.
_HIDDEN_ENDS = {
    "option": frozenset(("option", "optgroup")),
    "select": frozenset(("select", "input", "textarea")),
    "button": frozenset(("button",)),
    "svg": frozenset(
        "b big blockquote body br center code dd div dl dt em embed h1 h2 h3 h4 h5 h6 hr i img li menu nobr ol p pre "
        "ruby s small span strong strike sub sup table tt u ul var".split()
    ),
}
#: Hidden elements that the closing tag of an element around them does not end.
_SEALED = frozenset(("template", "object"))
#: A slash at the end of a tag that belongs to a value without quotes.
_SLASH_IN_VALUE = re.compile(r"""=\s*[^\s"'=]*/\Z""")
_CHROME = frozenset("nav header footer aside form menu dialog".split())
_CHROME_NAMES = re.compile(
    r"(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|sidebar|side|menu|nav\w*|breadcrumbs?|header|footer|"
    r"comments?|respond|replies|cookies?|consent|notice|alert|popup|modal|subscribe|newsletter|share|social|related|login|search)",
    re.I,
)
#: An opening tag on the left ends an open one on the right.
_ENDS = {t: (t,) for t in ("li", "tr", "option")} | {"dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th")}


class Shapes:
    """Distinct tree shapes, numbered, with the size of their best match."""

    def __init__(self) -> None:
        self.number: dict[tuple, int] = {}
        self.parts: list[tuple] = []
        self.matches: dict[tuple[int, int], int] = {}
        self.nodes: list[int] = []

    def of(self, tag: str, below: list[int]) -> int:
        parts = (tag, *below)
        if (known := self.number.get(parts)) is None:
            known = self.number[parts] = len(self.parts)
            self.parts.append(parts)
            self.nodes.append(1 + sum(self.nodes[b] for b in below))
        return known

    def _pairs(self, a: tuple, b: tuple) -> list[tuple[int, int]]:
        """Places of the children of a and b that correspond in their best match."""
        start, end_a, end_b = 1, len(a), len(b)
        # Equal children at both ends correspond in some best match.
        while start < min(end_a, end_b) and a[start] == b[start]:
            start += 1
        while start < min(end_a, end_b) and a[end_a - 1] == b[end_b - 1]:
            end_a, end_b = end_a - 1, end_b - 1
        pairs = [(i, i) for i in range(1, start)] + [(end_a + i, end_b + i) for i in range(len(a) - end_a)]
        if (end_a - start) * (end_b - start) > _MOST_CELLS:
            return pairs + self._next_pairs(a, b, start, end_a, end_b)
        rows = [[0] * (end_b - start + 1)]
        for x in a[start:end_a]:
            last, row = rows[-1], [0]
            for j, y in enumerate(b[start:end_b]):
                row.append(max(last[j + 1], row[j], last[j] + self.match(x, y)))
            rows.append(row)
        i, j = end_a - start, end_b - start
        while i and j:
            if rows[i][j] == rows[i - 1][j]:
                i -= 1
            elif rows[i][j] == rows[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                pairs.append((start + i, start + j))
        return pairs

    def _next_pairs(self, a: tuple, b: tuple, start: int, end_a: int, end_b: int) -> list[tuple[int, int]]:
        """For very many children: each of a with the next of b that has its shape, or else its tag."""
        pairs, at = [], start
        for i in range(start, end_a):
            near = range(at, min(at + _NEAR, end_b))
            found = next((j for j in near if a[i] == b[j]), None)
            if found is None:
                found = next((j for j in near if self.parts[a[i]][0] == self.parts[b[j]][0]), None)
            if found is not None:
                pairs.append((i, found))
                at = found + 1
        return pairs

    def match(self, a: int, b: int) -> int:
        """Simple tree matching: the most nodes of two trees that correspond."""
        if a == b:
            return self.nodes[a]
        if (known := self.matches.get((a, b))) is None:
            x, y = self.parts[a], self.parts[b]
            known = 1 + sum(self.match(x[i], y[j]) for i, j in self._pairs(x, y)) if x[0] == y[0] else 0
            self.matches[a, b] = known
        return known

    def align(self, a: int, b: int) -> dict[int, int]:
        """Corresponding nodes of two trees, numbered in document order."""
        found, waiting = {}, [(a, b, 0, 0)]
        while waiting:
            a, b, at, to = waiting.pop()
            if not self.match(a, b):
                continue
            found[at] = to
            x, y = self.parts[a], self.parts[b]
            starts = [[o + 1] for o in (at, to)]
            for start, parts in zip(starts, (x, y)):
                for p in parts[1:]:
                    start.append(start[-1] + self.nodes[p])
            if a == b:
                waiting.extend((p, p, s, t) for p, s, t in zip(x[1:], *starts))
                continue
            waiting.extend((x[i], y[j], starts[0][i - 1], starts[1][j - 1]) for i, j in self._pairs(x, y))
        return found


class Page:
    """A page's block tree: its shape, and its text nodes by number in document order."""

    def __init__(self, source: str, shapes: Shapes) -> None:
        self.texts: dict[int, tuple[str, bool, bool]] = {}  # node -> text, in a region to leave out, links only
        self.in_article: set[int] = set()  # text nodes in an article or the main part
        self.told: set[int] = set()  # those in an article element, which need no comparison
        by_name: dict[int, int] = {}  # text -> the innermost element around it whose name says to leave it out
        outer: dict[int, int] = {}  # such an element -> the next one around it, or 0
        around: set[int] = set()  # such elements that hold an article
        count, linked, plain = 1, 0, False
        pieces: list[str] = []
        # Open elements: tag, shapes of what is in them, whether they are left out, whether in an article (2)
        # or the main part (1), and the innermost element there that is left out by name, or 0.
        stack: list[tuple[str, list[int], bool, int, int]] = [("", [], False, 0, 0)]
        # The hidden element that the place is in, and how many elements of each tag are open from there.
        skip, inside = "", Counter()

        def end_text() -> None:
            nonlocal count, plain
            text = " ".join(html.unescape("".join(pieces)).split())
            pieces.clear()
            if text:
                self.texts[count] = text, stack[-1][2], not plain
                if stack[-1][3]:
                    self.in_article.add(count)
                if stack[-1][3] > 1:
                    self.told.add(count)
                if stack[-1][4]:
                    by_name[count] = stack[-1][4]
                stack[-1][1].append(text_shape)
                count += 1
            plain = False

        def close(to: int) -> None:
            while len(stack) > to:
                tag, below, *_ = stack.pop()
                stack[-1][1].append(shapes.of(tag, below))

        text_shape = shapes.of("#text", [])
        at = 0
        for token in _TOKEN.finditer(source):
            if token.start() < at:
                continue
            if token.start() > at and not skip:
                piece = source[at : token.start()]
                pieces.append(piece)
                plain = plain or not (linked or piece.isspace())
            at = token.end()
            tag = token[2]
            if not tag:
                continue
            tag = tag.lower()
            closing = token[1]
            if tag in _UNSEEN:
                continue
            empty = token[3].endswith("/") and (tag == "svg" or inside["svg"] > 0) and not _SLASH_IN_VALUE.search(token[3])
            if skip:
                if closing:
                    ends = not inside[tag] and skip not in _SEALED and any(tag == e[0] for e in stack)
                    if inside[tag]:
                        inside[tag] -= 1
                        if not inside[skip]:
                            skip = ""
                            inside.clear()
                else:
                    ends = tag in _HIDDEN_ENDS.get(skip, ()) and not (inside["foreignobject"] or inside["desc"])
                    if not ends and tag not in _RAW and tag not in _VOID and not empty:
                        inside[tag] += 1
                if ends:
                    skip = ""
                    inside.clear()
                elif closing or tag not in _RAW:
                    continue
            if not closing and tag in _HIDDEN:
                if empty:
                    continue
                if tag in _RAW:  # no markup inside: go on behind its end
                    end = re.compile(f"</{re.escape(tag)}[^>]*>", re.I).search(source, at)
                    at = end.end() if end else len(source)
                else:
                    skip = tag
                    inside[tag] = 1
                continue
            if tag in _INLINE:
                if tag == "a":
                    linked = 0 if closing else 1
                elif tag == "br":
                    pieces.append(" ")
                continue
            end_text()
            linked = 0
            if closing:
                for i in range(len(stack) - 1, 0, -1):
                    if stack[i][0] == tag:
                        close(i)
                        break
                continue
            if stack[-1][0] == "p":
                close(len(stack) - 1)
            elif tag in _ENDS and stack[-1][0] in _ENDS[tag]:
                close(len(stack) - 1)
            if tag in _VOID:
                stack[-1][1].append(shapes.of(tag, []))
                count += 1
                continue
            _, _, out, article, named = stack[-1]
            out = out or tag in _CHROME and not (tag == "header" and article)
            if tag in ("article", "main"):
                while named and named not in around:
                    around.add(named)
                    named = outer[named]
                article, named = max(article, 1 + (tag == "article")), 0
            elif not article and token[3] and tag not in ("html", "body"):
                names = (name for found in _NAMES.findall(token[3]) for value in found for name in value.split())
                if any(map(_CHROME_NAMES.fullmatch, names)):
                    outer[count] = named
                    named = count
            if len(stack) > _MOST_DEPTH:  # deeper elements stand beside each other
                close(len(stack) - 1)
            stack.append((tag, [], out, article, named))
            count += 1
        if not skip and at < len(source):
            rest = source[at:]
            cut = rest.find("<")  # a tag that the page's end cuts off
            pieces.append(rest if cut < 0 or not re.match(r"</?[a-zA-Z!]|<\Z", rest[cut:]) else rest[:cut])
            plain = plain or not linked
        end_text()
        close(1)
        for node, element in by_name.items():
            if element not in around:
                text, _, links_only = self.texts[node]
                self.texts[node] = text, True, links_only
        self.shape = shapes.of("", stack[0][1])


class Wrapper:
    """What is known of a host's template."""

    def __init__(self) -> None:
        self.shapes = Shapes()
        self.reference: int | None = None
        self.aligned: dict[int, dict[int, int]] = {}
        self.seen: set[int] = set()
        self.first: dict[int, int] = {}  # the text that each slot had first
        self.varying: set[int] = set()
        self.common: dict[int, Counter] = {}
        self.links: Counter = Counter()

    def learn(self, pages: list[Page]) -> None:
        """Align the pages with the reference and count what their nodes say."""
        if self.reference is None:
            by_size = sorted((self.shapes.nodes[p.shape], p.shape) for p in pages)
            self.reference = by_size[len(by_size) // 4][1]
        for page in pages:
            to = self._nodes(page)
            for node, (text, _, _) in page.texts.items():
                if (slot := to.get(node)) is not None and self.first.setdefault(slot, hash(text)) != hash(text):
                    self.varying.add(slot)
        for page in pages:
            to = self._nodes(page)
            article = self._article(page, to)
            if article in self.seen:
                continue
            self.seen.add(article)
            for node, (text, _, links_only) in page.texts.items():
                if (slot := to.get(node)) is not None:
                    self.common.setdefault(slot, Counter())[hash(text)] += 1
                    self.links[slot] += links_only

    def _article(self, page: Page, to: dict[int, int]) -> int:
        """The same for pages that differ in their template, adverts and menus only."""
        kept = [n for n, (_, left_out, links_only) in page.texts.items() if not (left_out or links_only)]
        kept = [n for n in kept if n in page.in_article] or kept
        return hash(tuple(page.texts[n][0] for n in kept if n not in to or to[n] in self.varying))

    def _nodes(self, page: Page) -> dict[int, int]:
        if (known := self.aligned.get(page.shape)) is None:
            known = self.aligned[page.shape] = self.shapes.align(page.shape, self.reference)
        return known

    def content(self, page: Page) -> str:
        to, blocks = self._nodes(page), []
        for node, (text, left_out, links_only) in page.texts.items():
            if left_out:
                continue
            texts = self.common.get(to.get(node, -1))
            if texts and node not in page.told:
                total = texts.total()
                same = texts[hash(text)]
                if total >= _CONSTANT_PAGES and same >= _CONSTANT_SHARE * total:
                    continue
                if links_only and self.links[to[node]] > total / 2:
                    continue
            blocks.append(text)
        return "\n".join(blocks)


def page_texts(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """One row per page: id, url, text and n_chars.

    Blocks are joined by newlines, white space in a block is one space, and
    character references are decoded. A null or empty page gives an empty text.
    Urls without a host share one. A host with very many pages is dealt to several
    tasks, each of which learns its template from the pages it has.
    """
    host = split_url(pages[url_col])[0]
    rows = pages.select(
        host.alias("host"), pages[id_col].alias(id_col), pages[url_col].alias("url"), pages[html_col].alias("html")
    )
    sizes = rows.groupBy("host").count()
    least = max(GROUP_PAGES, (sizes.agg(F.sum("count")).first()[0] or 0) // 5000)
    # Fewer than 5000 hosts can have more than a 5000th of all pages.
    large = sizes.filter(F.col("count") > least).select("host", F.ceil(F.col("count") / least).cast("int").alias("parts"))
    dealt = (
        rows.join(F.broadcast(large), "host", "left")
        .withColumn("part", F.pmod(F.hash(id_col), F.coalesce("parts", F.lit(1))))
        .drop("parts")
        .repartition("host", "part")
        .sortWithinPartitions("host", "part", id_col)  # a task run again learns the same template
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrapper, group, held, size = Wrapper(), None, [], 0

        def flush() -> pa.RecordBatch:
            parsed = [Page(h or "", wrapper.shapes) for _, _, h in held]
            wrapper.learn(parsed)
            texts = [wrapper.content(p) for p in parsed]
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([i for i, _, _ in held], id_type),
                    pa.array([u for _, u, _ in held], pa.string()),
                    pa.array(texts, pa.string()),
                    pa.array([len(t) for t in texts], pa.int64()),
                ],
                [id_col, "url", "text", "n_chars"],
            )

        for batch in batches:
            id_type = batch.schema.field(id_col).type
            columns = (batch.column(c).to_pylist() for c in ("host", "part", id_col, "url", "html"))
            for host, part, page_id, url, source in zip(*columns):
                if held and ((host, part) != group or len(held) >= GROUP_PAGES or size >= GROUP_CHARS):
                    yield flush()
                    held, size = [], 0
                if (host, part) != group:
                    wrapper, group = Wrapper(), (host, part)
                held.append((page_id, url, source))
                size += len(source or "")
        if held:
            yield flush()

    kind = rows.schema[id_col].dataType.simpleString()
    return dealt.mapInArrow(run, f"`{id_col}` {kind}, url string, text string, n_chars long")
