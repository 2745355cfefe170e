"""The main text of web pages, by wrapper induction.

Pages of one host come from few templates.  Each page is reduced to the tree
of its block elements.  Pages with similar trees form a layout, and each page is
aligned with a page of its layout by simple tree matching.  An aligned node
whose text is the same on nearly all pages belongs to the template; one whose
text varies is a slot for content.  What varies but is no part of the article
(menus, adverts, comments and the like) is told by its element or class.  An
article element is a hint only: the slots in it are the whole content if they
hold at least half of the varying text, and otherwise (a teaser, say) all slots
are.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankweave.llm.batches import map_batches, table, type_of
from rankweave.session import scratch_folder

#: A comment, an element whose content is no text, a tag, or a broken tag at
#: the end of the page.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|select|svg|iframe|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?>[^>"']+|"[^"]*"|'[^']*')*+)>"""
    r"|<[!?/a-zA-Z][^>]*(?:>|\Z)",
    re.S | re.I,
)
NAMES = re.compile(r"""(?<![\w-])(?:class|role|(id))\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that end an open element of the same kind.
CLOSING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = frozenset("html body article main section div table ul ol dl td th aside nav header footer form blockquote".split())
ARTICLES = frozenset({"article", "main"})
#: Parts of running text.  Equal ones in one parent are a single node, so that a
#: paragraph that recurs is not torn out of its text.
PROSE = frozenset("p li dt dd blockquote pre h1 h2 h3 h4 h5 h6".split())
#: Nodes below this depth belong to the one above them.
DEEPEST = 100
#: The share of common paths from which two trees have the same layout, and the
#: share of pages with the same text that makes a node part of the template.
ALIKE, CONSTANT = 0.7, 0.8
#: Cells of an alignment table held in memory; larger ones are split.
CELLS = 1 << 20
#: Elements that hold no part of an article, and names of such parts.  A form
#: may be wrapped around a whole page.
OUTSIDE = frozenset("head nav footer aside form button dialog menu object".split())
OUTSIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner menu nav navbar "
    "navigation breadcrumb breadcrumbs sidebar footer masthead cookie cookies consent gdpr notice notices popup modal "
    "overlay newsletter subscribe subscription signup login comment comments disqus respond replies share sharing "
    "social related recommended widget pagination pager complementary contentinfo search".split()
)


#: Beginnings of names that tell what a page has, not what the element is.
STATES = re.compile(r"(?:no|not|has|have|with|without|is)[-_]")


class Element:
    __slots__ = ("tag", "classes", "ids", "content", "size", "held")

    def __init__(self, tag: str, classes: str = "", ids: str = "") -> None:
        self.tag, self.classes, self.ids = tag, classes, ids
        self.content: list[Element | str] = []
        #: Characters of text in the element, and those of them in an article.
        self.size = self.held = 0

    @property
    def words(self) -> str:
        return f"{self.classes} {self.ids}".strip()

    def is_outside(self, in_article: bool, page: Element) -> bool:
        """Whether the element is no part of an article.

        In an article only a whole class name tells, since ids and compound
        names also name its sections.  Elsewhere a part of a name does, unless
        the element holds most of the page.  What holds the article stays."""
        if self.tag in OUTSIDE and self.tag != "form":
            return True
        if self.held and self.held * 2 >= page.held or self.tag in ("html", "body"):
            return False
        if self.tag == "form" or self.tag == "header" and not in_article:
            return True
        classes, ids = self.classes.split(), self.ids.split()
        if not OUTSIDE_WORDS.isdisjoint(classes if in_article or self.tag in ARTICLES else classes + ids):
            return True
        if in_article or self.tag in ARTICLES or self.size * 2 > page.size:
            return False
        words = {word for name in classes + ids if not STATES.match(name) for word in re.split(r"[^a-z]+", name)}
        return "header" in words or not OUTSIDE_WORDS.isdisjoint(words)


def measure(root: Element) -> frozenset[str]:
    """Set the sizes of all elements, and return the tags of the page's
    articles: a main element is one unless articles in it hold most of it."""
    order = [root]
    for element in order:
        order.extend(child for child in element.content if not isinstance(child, str))
    sizes = dict.fromkeys(ARTICLES, 0)
    for element in reversed(order):
        if element.tag not in OUTSIDE or element.tag == "form":
            element.size = sum(len(c.strip()) if isinstance(c, str) else c.size for c in element.content)
        if element.tag in ARTICLES:
            sizes[element.tag] += element.size
    tags = frozenset({"article"}) if sizes["article"] * 2 >= sizes["main"] else ARTICLES
    for element in reversed(order):
        if element.tag in tags:
            element.held = element.size
        elif element.size:
            element.held = sum(c.held for c in element.content if not isinstance(c, str))
    return tags


def parse(page: str) -> Element:
    """The element tree of a page.  Broken markup is mended as browsers do in
    the common cases: missing end tags, and pages cut off anywhere."""
    root = Element("")
    stack, at = [root], 0
    for found in MARKUP.finditer(page):
        if found.start() > at:
            stack[-1].content.append(html.unescape(page[at : found.start()]))
        at = found.end()
        tag = found[3]
        if tag is None:
            continue
        tag = tag.lower()
        if found[2]:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    break
            continue
        ends = CLOSING.get(tag, ()) if tag in CLOSING else () if tag in INLINE or tag in VOID else ("p",)
        for depth in range(len(stack) - 1, 0, -1) if ends else ():
            if stack[depth].tag in ends:
                del stack[depth:]
                break
            if stack[depth].tag in SCOPES:
                break
        names = [(is_id, "".join(values).lower()) for is_id, *values in NAMES.findall(found[4])] if found[4] else ()
        element = Element(tag, " ".join(n for is_id, n in names if not is_id), " ".join(n for is_id, n in names if is_id))
        stack[-1].content.append(element)
        if tag not in VOID and not found[4].endswith("/"):
            stack.append(element)
    if at < len(page):
        stack[-1].content.append(html.unescape(page[at:]))
    return root


class Tree:
    """The block elements of a page in the order of their start: the parent of
    each, its name as a checksum, and a checksum of its own text."""

    def __init__(self, parents: list[int], names: list[int], sums: list[int], prose: frozenset[int] = frozenset()) -> None:
        self.parents, self.names, self.sums = parents, names, sums
        #: Nodes that are parts of running text.
        self.prose = prose

    def dump(self) -> str:
        return json.dumps([self.parents, self.names, self.sums], separators=(",", ":"))

    def paths(self) -> frozenset[int]:
        """Checksums of the names from the root to each node."""
        found = [0]
        for parent, name in zip(self.parents[1:], self.names[1:]):
            found.append(zlib.crc32(name.to_bytes(4, "little"), found[parent]))
        return frozenset(found)


def blocks(root: Element) -> tuple[Tree, list[tuple[int, str, bool]]]:
    """The tree of a page, and ``node, text, in_article`` of all text that may
    be content, with a single space at every border of a block."""
    articles = measure(root)
    parents, names, sums, depths = [0], [0], [0], [0]
    prose: dict[tuple[int, int], int] = {}
    found: list[tuple[int, str, bool]] = []
    stack: list = [(root, 0, False, False)]
    while stack:
        item, node, inside, in_article = stack.pop()
        if isinstance(item, str):
            found.append((node, item, inside))
            text = item.strip()
            if text:
                sums[node] = zlib.crc32(text.encode("utf-8", "replace"), sums[node])
            continue
        if item.is_outside(in_article, root):
            found.append((node, " ", inside))
            continue
        inside = inside or item.tag in ARTICLES
        in_article = in_article or item.tag in articles
        block = item.tag not in INLINE and item is not root
        if block and depths[node] < DEEPEST:
            words = "" if item.tag in ("html", "body") else re.sub(r"\d+", "0", item.words)
            name = zlib.crc32(f"{item.tag}.{words}".encode("utf-8", "replace"))
            parent, node = node, prose.get((node, name), len(names))
            if node == len(names):
                parents.append(parent)
                names.append(name)
                sums.append(0)
                depths.append(depths[parent] + 1)
                if item.tag in PROSE:
                    prose[parent, name] = node
        if block:
            stack.append((" ", node, inside, in_article))
        stack.extend((child, node, inside, in_article) for child in reversed(item.content))
        if block:
            stack.append((" ", node, inside, in_article))
    return Tree(parents, names, sums, frozenset(prose.values())), found


def partners(page: Tree, template: Tree) -> dict[int, int]:
    """Simple tree matching: the nodes of the page and their partners in the
    template, as many as two trees can share in the same order.  Where siblings
    could be paired in several ways, subtrees with the same text count
    double."""
    numbers: dict[tuple, int] = {}
    below, shapes, texts = [], [], []
    for tree in (page, template):
        count = len(tree.names)
        children: list[list[int]] = [[] for _ in range(count)]
        for node in range(1, count):
            children[tree.parents[node]].append(node)
        shape, text = [0] * count, [0] * count
        for node in reversed(range(count)):
            shape[node] = numbers.setdefault((tree.names[node], *(shape[c] for c in children[node])), len(numbers))
            text[node] = hash((tree.names[node], tree.sums[node], *(text[c] for c in children[node])))
        below.append(children)
        shapes.append(shape)
        texts.append(text)
    sizes: dict[tuple[int, int], int] = {}

    def plain(mine: list[int], theirs: list[int]) -> bool:
        """Whether both have the same names, each once."""
        names = [page.names[x] for x in mine]
        return names == [template.names[y] for y in theirs] and len(set(names)) == len(names)

    def size(x: int, y: int) -> int:
        if page.names[x] != template.names[y]:
            return 0
        key = shapes[0][x], shapes[1][y]
        if key not in sizes:
            mine, theirs = below[0][x], below[1][y]
            if plain(mine, theirs):
                sizes[key] = 1 + sum(map(size, mine, theirs))
            else:
                for row in totals(mine, theirs, 0):
                    last = row
                sizes[key] = 1 + int(last[-1])
        return sizes[key]

    def totals(mine: list[int], theirs: list[int], bonus: int) -> Iterator[np.ndarray]:
        """For each beginning of ``mine``, the best totals with all beginnings
        of ``theirs``."""
        kinds = {shapes[1][y]: y for y in theirs}
        places = {kind: i for i, kind in enumerate(kinds)}
        which = np.array([places[shapes[1][y]] for y in theirs], np.int64)
        their_texts = np.array([texts[1][y] for y in theirs], np.int64)
        row = np.zeros(len(theirs) + 1, np.int64)
        yield row
        for x in mine:
            gains = np.array([size(x, y) for y in kinds.values()], np.int64)[which]
            gains = gains * (1 + bonus * (their_texts == texts[0][x]))
            row = np.append(0, np.maximum.accumulate(np.maximum(row[1:], row[:-1] + gains)))
            yield row

    def pairs(mine: list[int], theirs: list[int]) -> list[tuple[int, int]]:
        if not mine or not theirs:
            return []
        if plain(mine, theirs):
            return list(zip(mine, theirs))
        if len(mine) > 1 and len(mine) * len(theirs) > CELLS:
            half = len(mine) // 2
            for first in totals(mine[:half], theirs, 1):
                pass
            for second in totals(mine[half:][::-1], theirs[::-1], 1):
                pass
            cut = int((first + second[::-1]).argmax())
            return pairs(mine[:half], theirs[:cut]) + pairs(mine[half:], theirs[cut:])
        rows = list(totals(mine, theirs, 1))
        i, j, out = len(mine), len(theirs), []
        while i and j:
            if rows[i][j] == rows[i - 1][j]:
                i -= 1
            elif rows[i][j] == rows[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                out.append((mine[i], theirs[j]))
        return out

    found, stack = {0: 0}, [(0, 0)]
    while stack:
        x, y = stack.pop()
        matched = pairs(below[0][x], below[1][y])
        found.update(matched)
        stack.extend(matched)
    return found


def likeness(one: frozenset[int], other: frozenset[int]) -> float:
    common = len(one & other)
    return common / (len(one) + len(other) - common)


@lru_cache(maxsize=200)
def loaded(wrapper: str) -> list[tuple[int, Tree, frozenset[int], dict[int, int]]]:
    """The layouts of a host: number, tree, its paths, and the text checksums
    of the nodes that belong to the template."""
    out = []
    for layout in json.loads(wrapper):
        tree = Tree(*json.loads(layout["tree"]))
        out.append((layout["layout"], tree, tree.paths(), {c["node"]: c["sum"] for c in layout.get("constants", ())}))
    return out


def closest(page: Tree, wrapper: str) -> tuple[int, Tree, frozenset[int], dict[int, int]]:
    paths = page.paths()
    return max(loaded(wrapper), key=lambda layout: likeness(paths, layout[2]))


def within_text(tree: Tree, found: list[tuple[int, str, bool]], fixed: set[int]) -> set[int]:
    """Those of the ``fixed`` nodes that are part of the text around them,
    though it is the same on every page: a heading or line between varying ones
    of the same parent, or before them in an article."""
    spans: dict[int, tuple[int, int]] = {}
    for at, (node, text, _) in enumerate(found):
        if node in fixed or not text.strip():
            continue
        while node:
            node = tree.parents[node]
            spans[node] = (spans.get(node, (at,))[0], at)
    stay = set()
    for at, (node, _, in_article) in enumerate(found):
        if node in fixed and node in tree.prose:
            first, last = spans.get(tree.parents[node], (at, at))
            if at < last and (in_article or first < at):
                stay.add(node)
    return stay


def main_text(page: str, wrapper: str | None) -> str:
    """The texts of the article's slots if they are most of the page, or else
    of all slots, with single spaces."""
    tree, found = blocks(parse(page))
    fixed: set[int] = set()
    if wrapper:
        _, template, _, constants = closest(tree, wrapper)
        fixed = {x for x, y in partners(tree, template).items() if tree.sums[x] and constants.get(y) == tree.sums[x]}
        fixed -= within_text(tree, found, fixed)
    slots = [(text, inside) for node, text, inside in found if node not in fixed or text == " "]
    article = sum(len(text.strip()) for text, inside in slots if inside)
    whole = article * 2 < sum(len(text.strip()) for text, _ in slots)
    return " ".join("".join(text for text, inside in slots if whole or inside or text == " ").split())


def extracted(
    pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html", least: int = 3
) -> DataFrame:
    """``page_id, url, text`` for every row; the text is empty if there is
    none.

    A node counts as template if at least ``least`` pages of its layout have
    the same text there, and nearly all that have the node.  Pages with the same
    text throughout count once.  Pages without a host in their url (null too)
    share one.  A null page is an empty one.  Repeated rows give repeated
    results."""
    rows = pages.select(
        F.col(id_column).alias("page_id"), F.col(url_column).cast("string").alias("url"),
        F.coalesce(F.regexp_extract(F.lower(F.col(url_column).cast("string")), "^[a-z]+://([^/?#]*)", 1), F.lit("")).alias("host"),
        F.col(html_column).cast("string").alias("html"),
    )

    def outline(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            trees = [blocks(parse(page or ""))[0] for page in batch.column(1).to_pylist()]
            yield batch.column(0), [sorted(t.paths()) for t in trees], [t.dump() for t in trees]

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Each host's layouts, from its sets of paths, the most frequent
        first."""
        host, layouts = None, []

        def kept() -> tuple:
            chosen = [x for x in layouts if x[2] >= least]
            return [host] * len(chosen), list(range(len(chosen))), [x[1] for x in chosen]

        for batch in batches:
            for at, paths, tree, count in zip(*(c.to_pylist() for c in batch.columns)):
                if at != host:
                    yield kept()
                    host, layouts = at, []
                paths = frozenset(paths)
                best = max(layouts, key=lambda x: likeness(paths, x[0]), default=None)
                if best and likeness(paths, best[0]) >= ALIKE:
                    best[2] += count
                else:
                    layouts.append([paths, tree, count])
        yield kept()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            out = []
            for host, tree, wrapper in zip(*(c.to_pylist() for c in batch.columns)):
                page = Tree(*json.loads(tree))
                layout, template, _, _ = closest(page, wrapper)
                out += [(host, layout, y, page.sums[x]) for x, y in partners(page, template).items() if page.sums[x]]
            yield [[o[i] for o in out] for i in range(4)]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            texts = [main_text(page or "", wrapper) for page, wrapper in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield batch.column(0), batch.column(1), texts

    def per_host(layouts: DataFrame, *columns: str) -> DataFrame:
        return layouts.groupBy("host").agg(F.to_json(F.sort_array(F.collect_list(F.struct("layout", "tree", *columns)))).alias("wrapper"))

    outlines = stored(map_batches(rows.select("host", "html"), "host string, paths array<bigint>, tree string", outline).distinct())
    forms = outlines.groupBy("host", "paths").agg(
        F.min_by("tree", F.struct(F.length("tree"), "tree")).alias("tree"), F.count(F.lit(1)).alias("pages")
    )
    layouts = stored(map_batches(
        forms.repartition("host").sortWithinPartitions("host", F.desc("pages"), "paths"),
        "host string, layout int, tree string", group,
    ))
    texts = map_batches(
        outlines.join(per_host(layouts), "host").select("host", "tree", "wrapper"),
        "host string, layout int, node int, sum bigint", align,
    ).groupBy("host", "layout", "node", "sum").agg(F.count(F.lit(1)).alias("pages"))
    constants = (
        texts.groupBy("host", "layout", "node").agg(F.sum("pages").alias("all"), F.max(F.struct("pages", "sum")).alias("most"))
        .where((F.col("most.pages") >= least) & (F.col("most.pages") >= CONSTANT * F.col("all")))
        .groupBy("host", "layout").agg(F.collect_list(F.struct("node", "most.sum")).alias("constants"))
    )
    wrappers = stored(per_host(layouts.join(constants, ["host", "layout"]), "constants"))
    return map_batches(
        rows.join(wrappers, "host", "left").select("page_id", "url", "html", "wrapper"),
        f"page_id {type_of(pages, id_column)}, url string, text string", extract,
    )


def stored(df: DataFrame) -> DataFrame:
    """``df`` written and read back.  Spark then knows its size, and joins a
    small table without moving the pages."""
    folder = scratch_folder(df.sparkSession, "pages")
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, and its length."""
    return extracted(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
