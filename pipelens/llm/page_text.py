"""Main text of web pages by tag-path ratios.

A page is a sequence of text blocks, each with the path of tags from the root.
Blocks of the same path play the same role in the page's layout. For each path
the length of its text and its punctuation marks are summed and divided by the
number of its blocks; both ratios are smoothed over neighbouring blocks and
multiplied. Paths above the page's threshold hold running text. The content is
the smallest container around all of that text, or the article that it is a part
of, with its headings, short blocks and links. Outside an article, blocks of
links before and after the running text are taken for menus.

Parts that their tag, role, class or id marks as something else (menus,
headers, footers, sidebars, notices, adverts, forms, comments, scripts) are
left out before.

Defined results: null and empty pages, and pages without running text, have an
empty text; unclosed and misplaced tags are closed as browsers do for
paragraphs and list items; a line break counts as white space.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

#: Elements without content.
VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements that hold no main text.
SKIPPED = set(
    "head script style noscript template nav header footer aside form button select textarea iframe object svg canvas dialog menu".split()
)
#: Elements inside a line of text; all others start and end a block.
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Words in a class, id or role that mark a part as something else than main text.
MARKED = re.compile(
    r"ads?|advert\w*|sponsor\w*|promo\w*|banner|nav|navbar|navigation|menu|breadcrumbs?|header|masthead|footer|sidebar|"
    r"aside|complementary|contentinfo|cookies?|consent|notice|popup|modal|newsletter|subscribe|signup|login|search|share|sharing|social|"
    r"related|recommended|comments?|commentlist|disqus|replies|respond|pagination|pager"
)
#: First words of names that tell how a part looks ("no-sidebar") or name a piece of the article ("entry-header").
OWN = set("no has with without is hide show entry post article story content".split())
#: Elements that can be the content, and those of them that are one piece by their meaning.
CONTAINERS = set("html body main article section div td center".split())
WHOLE = {"article", "main"}
#: A start tag in the key closes an open element of the value, up to the nearest element that may hold it.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_PUNCTUATION = re.compile(r"[.,;:!?…。、，！？]")


def is_marked(names: str) -> bool:
    """Whether one of the names in a class, id or role says that the part is something else than main text."""
    parts = (re.split("[_-]", name.lower()) for name in names.split())
    return any(words[0] not in OWN and any(map(MARKED.fullmatch, words)) for words in parts)


class _Blocks(HTMLParser):
    """Text blocks as (text, characters inside links, innermost element), and the tree of elements around them.

    Only elements that make blocks count, each with its parent, the number of
    its tag path, whether it is part of an article, and its first and last block.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.tags, self.parent, self.path, self.whole, self.first, self.last = [""], [0], [0], [False], [0], [0]
        self.paths: dict[tuple[int, str], int] = {}
        self.open: list[tuple[str, int]] = []
        self.names: Counter = Counter()
        self.skipping = 0
        self.parts: list[str] = []
        self.linked = 0
        self.blocks: list[tuple[str, int, int]] = []

    def _inner(self) -> int:
        return self.open[-1][1] if self.open else 0

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((text, self.linked, self._inner()))
        self.parts, self.linked = [], 0

    def _close(self, depth: int) -> None:
        """Close the open elements from ``depth`` on."""
        around = self.open[depth - 1][1] if depth else 0
        if self._inner() != around:
            self._end_block()
        for tag, element in reversed(self.open[depth:]):
            self.names[tag] -= 1
            if tag not in INLINE:
                self.last[element] = len(self.blocks)
        del self.open[depth:]
        if self.skipping and len(self.open) < self.skipping:
            self.skipping = 0

    def _element(self, tag: str) -> int:
        """A new element of the tree inside the innermost open one."""
        parent = self._inner()
        path = self.paths.setdefault((self.path[parent], tag), len(self.paths) + 1)
        added = (tag, parent, path, self.whole[parent] or tag in WHOLE, len(self.blocks), -1)
        for values, value in zip((self.tags, self.parent, self.path, self.whole, self.first, self.last), added):
            values.append(value)
        return len(self.tags) - 1

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag in VOID:
            if tag not in INLINE:
                self._end_block()
            return
        if tag not in INLINE:
            closes = CLOSES.get(tag, set()) | {"p"}
            for depth in range(len(self.open) - 1, -1, -1):
                name = self.open[depth][0]
                if name in closes:
                    self._close(depth)
                    break
                if name not in INLINE:
                    break
            self._end_block()
        self.open.append((tag, self._inner() if tag in INLINE else self._element(tag)))
        self.names[tag] += 1
        marks = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        page = tag in ("html", "body", "main", "article")
        if not self.skipping and (tag in SKIPPED or (marks and not page and is_marked(marks))):
            self.skipping = len(self.open)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if not self.names[tag]:
            return
        for depth in range(len(self.open) - 1, -1, -1):
            if self.open[depth][0] == tag:
                self._close(depth)
                return

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self.parts.append(data)
            if self.names["a"]:
                self.linked += len(data.strip())

    def finish(self) -> None:
        self.close()
        self._close(0)
        self._end_block()
        self.last[0] = len(self.blocks)

    def around(self, element: int) -> Iterator[int]:
        """The element and all around it, the innermost first."""
        while element:
            yield element
            element = self.parent[element]


def _smoothed(values: np.ndarray) -> np.ndarray:
    return np.convolve(np.pad(values, 1, mode="edge"), [0.25, 0.5, 0.25], mode="valid")


def main_text(html: str) -> str:
    """The main text of a page, its blocks joined by line feeds."""
    page = _Blocks()
    page.feed(html)
    page.finish()
    if not page.blocks:
        return ""
    size = np.array([len(text) for text, _, _ in page.blocks], float)
    n_linked = np.array([n for _, n, _ in page.blocks])
    linked = n_linked > 0.5 * size
    marks = np.array([len(_PUNCTUATION.findall(text)) for text, _, _ in page.blocks])
    _, path = np.unique([page.path[inner] for _, _, inner in page.blocks], return_inverse=True)
    per_path = lambda values: (np.bincount(path, values) / np.bincount(path))[path]
    score = _smoothed(per_path(np.maximum(0, size - n_linked))) * (1 + _smoothed(per_path(marks)))
    fused = per_path(score)
    running = (fused >= 0.5 * np.average(fused, weights=size)) & ~linked & (fused > 0)
    if not running.any():
        return ""
    text_at = np.flatnonzero(running)
    shared = [e for e in page.around(page.blocks[text_at[0]][2]) if page.last[e] > text_at[-1] and page.tags[e] in CONTAINERS]
    root = shared[0] if shared else 0
    if page.tags[root] not in WHOLE:
        root = next((e for e in page.around(root) if page.tags[e] in WHOLE), root)
    menu = lambda k, inner: linked[k] and not text_at[0] < k < text_at[-1] and not page.whole[inner]
    own = range(page.first[root], page.last[root])
    return "\n".join(page.blocks[k][0] for k in own if not menu(k, page.blocks[k][2]))


@F.arrow_udf(StringType())
def extracted(html: pa.Array) -> pa.Array:
    """The main text of each page."""
    return pa.array([main_text(page.as_py() or "") for page in html], pa.string())


def with_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with the column ``text``, which replaces one of this name."""
    return pages.withColumn("text", extracted(F.col(html).cast("string")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = with_main_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
