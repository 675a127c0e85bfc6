"""Main text of web pages by wrapper induction.

Pages of a host come from a few templates, told apart by the containers they are
laid out in. One page of each layout is its reference; the block trees of all its
pages are aligned with it by simple tree matching. A text that stands at the same
node on nearly every page is template; what varies is content. Blocks that their markup names as menus, adverts,
comments and the like are left out wherever they stand.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastbook.llm.staging import staged

#: A text is template if it stands at its node on this share of the layout's pages. Of one or two different pages nobody can tell.
TEMPLATE_SHARE = 0.9
LEAST_PAGES = 3

# Every alternative matches up to the end of the page if need be: a tag that never ends takes the rest, as in browsers.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)(?:>|\Z)|<[!?/][^>]*+(?:>|\Z)", re.S
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_RAW = {"script", "style", "noscript", "template", "textarea", "iframe", "svg", "title"}
_BLOCKS = set(
    "address article aside blockquote body button caption dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 head header hr html label li main menu nav ol option p pre section select summary table tbody td tfoot"
    " th thead tr ul".split()
)
_HIDDEN_TAGS = set("aside button dialog footer form head menu nav option select".split())
#: Words in class, id and role that name a part which is no article text ...
_HIDDEN_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments commentlist consent cookie cookies"
    " disqus footer masthead menu nav navbar navigation newsletter notice popup promo related replies share sharing sidebar"
    " social sponsor sponsored subscribe toolbar widget".split()
)
#: ... alone or with words that say which one it is or where it stands. "related-work" is neither.
_PLACE_NAMES = set(
    "area articles bar block bottom box buttons center column container footer global group header holder icons inner item items"
    " left level links list main mobile outer page panel posts primary right row secondary section signup site slot stories thread"
    " top unit wrap wrapper".split()
)
#: Elements that lay out a page; others hold its text.
_CONTAINERS = set("article body div html main section table tbody td tr".split())
#: Levels of containers that tell layouts apart, counted from the root.
LAYOUT_LEVELS = 5
#: Elements that end when a sibling or a surrounding block begins.
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}


class Node:
    """A block element. ``hidden`` parts are no article text; ``named`` says that only a name makes them so."""

    __slots__ = ("tag", "names", "hidden", "named", "texts", "children", "number")

    def __init__(self, tag: str, names: str = "", hidden: bool = False, named: bool = False):
        self.tag, self.names, self.hidden, self.named = tag, names, hidden, named
        self.texts: list[tuple[int, str]] = []
        self.children: list[Node] = []


def _names(attributes: str) -> str:
    return " ".join((m[1] or m[2] or m[3] or "").lower() for m in _NAMES.finditer(attributes))


def _is_hidden_name(name: str) -> bool:
    words = [w for w in re.split(r"[^a-z]+", name) if w]
    return any(w in _HIDDEN_NAMES for w in words) and all(w in _HIDDEN_NAMES or w in _PLACE_NAMES for w in words)


def parse(page: str) -> Node:
    """The tree of block elements. Each holds its own pieces of text with their place on the page."""
    root = Node("")
    stack, run, blocks, at = [root], [], 0, 0
    open_tags: Counter = Counter()
    endless: set[str] = set()

    def flush() -> None:
        nonlocal blocks
        text = " ".join(html.unescape("".join(run)).split())
        run.clear()
        if text:
            stack[-1].texts.append((blocks, text))
            blocks += 1

    def close() -> str:
        tag = stack.pop().tag
        open_tags[tag] -= 1
        return tag

    while (m := _TOKEN.search(page, at)) is not None:
        run.append(page[at : m.start()])
        at, tag = m.end(), (m[2] or "").lower()
        if tag in _RAW and not m[1]:
            end = None if tag in endless else re.compile(rf"</{tag}\s*+>", re.I).search(page, at)
            if end is None:
                endless.add(tag)
            at = end.end() if end else len(page) if tag in ("script", "style") else at
        elif tag == "br":
            run.append(" ")
        elif tag in _BLOCKS:
            flush()
            if m[1]:
                while open_tags[tag] and close() != tag:
                    pass
                continue
            if stack[-1].tag == "p" or tag in _CLOSED_BY.get(stack[-1].tag, ()):
                close()
            if tag == "body":
                while len(stack) > 1 + (open_tags["html"] > 0):
                    close()
            if tag != "hr":
                names = _names(m[3])
                hidden = tag in _HIDDEN_TAGS or tag == "header" and not open_tags["article"] + open_tags["main"]
                named = tag not in ("html", "body", "article", "main") and any(map(_is_hidden_name, names.split()))
                node = Node(tag, names, hidden, named)
                stack[-1].children.append(node)
                stack.append(node)
                open_tags[tag] += 1
    run.append(page[at:])
    flush()
    _finish(root)
    return root


def _in_order(root: Node) -> list[Node]:
    """All nodes, each before its children."""
    nodes, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        nodes.append(node)
        waiting += reversed(node.children)
    return nodes


def _finish(root: Node) -> None:
    """Settles what is hidden and empties it, and merges neighbours of one kind without children, as a wrapper has them any number of times."""
    nodes, titled = _in_order(root), set()
    for node in reversed(nodes):
        # A part that holds the main element or the title is no sidebar, whatever its name.
        if node.tag in ("main", "h1") and not node.hidden or any(id(c) in titled for c in node.children):
            titled.add(id(node))
    for node in nodes:
        node.hidden = node.hidden or node.named and id(node) not in titled
        for child in node.children:
            child.hidden = child.hidden or node.hidden
    for node in reversed(nodes):
        if node.hidden:
            node.texts, node.children = [], []
        children: list[Node] = []
        for child in node.children:
            last = children[-1] if children else None
            if last and not child.children and not last.children and (last.tag, last.hidden) == (child.tag, child.hidden):
                last.texts += child.texts
            else:
                children.append(child)
        node.children = children


def layout(root: Node) -> str:
    """The visible containers near the root with their names, in order; repeated neighbours and numbers in names don't count."""
    parts, waiting = [], [(root, 0)]
    while waiting:
        node, level = waiting.pop()
        inner = [c for c in node.children if not c.hidden and c.tag in _CONTAINERS] if level < LAYOUT_LEVELS and node.tag != "article" else []
        # Names of the page as a whole tell its subject, not its layout.
        names = "" if node.tag in ("html", "body", "article") else re.sub("[^a-z ]+", "", node.names)
        part = f"{level}{node.tag} {names}"
        if not parts or parts[-1] != part:
            parts.append(part)
        waiting += [(c, level + 1) for c in reversed(inner)]
    return "\n".join(parts)


def packed(root: Node) -> str:
    """The tree as JSON: its nodes in order, each with its number of children."""
    return json.dumps([(n.tag, n.hidden, len(n.children), n.texts) for n in _in_order(root)], ensure_ascii=False, separators=(",", ":"))


def unpacked(tree: str) -> Node:
    """The tree that was packed, without names."""
    top = Node("")
    waiting = [(top, 1)]
    for tag, hidden, children, texts in json.loads(tree):
        node = Node(tag, hidden=hidden)
        node.texts = texts
        parent, left = waiting.pop()
        parent.children.append(node)
        if left > 1:
            waiting.append((parent, left - 1))
        if children:
            waiting.append((node, children))
    return top.children[0]


@lru_cache(maxsize=256)
def _reference(tree: str) -> Node:
    root = unpacked(tree)
    for number, node in enumerate(_in_order(root)):
        node.number = number
    return root


def _best(left: list[int], right: list[int], weight: dict[tuple[int, int], int]) -> np.ndarray:
    """Weight of the best match of ``left`` with each beginning of ``right``."""
    row, rows = np.zeros(len(right) + 1, np.int64), {}
    for a in left:
        if a not in rows:
            rows[a] = np.array([weight[a, b] for b in right], np.int64)
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + rows[a]))
    return row


def _matched(left: list[int], right: list[int], weight: dict[tuple[int, int], int]) -> list[tuple[int, int]]:
    """Places (in ``left``, in ``right``) of the best order-preserving match, in memory that grows with the lists only.

    Equal ends always belong to a best match. What lies between is halved: the best place to cut ``right`` is found from both sides.
    """
    pairs, waiting = [], [(0, len(left), 0, len(right))]
    while waiting:
        a, b, c, d = waiting.pop()
        while a < b and c < d and left[a] == right[c]:
            pairs.append((a, c))
            a, c = a + 1, c + 1
        while a < b and c < d and left[b - 1] == right[d - 1]:
            b, d = b - 1, d - 1
            pairs.append((b, d))
        if a == b or c == d:
            continue
        if b - a == 1:
            k = max(range(c, d), key=lambda k: weight[left[a], right[k]])
            if weight[left[a], right[k]]:
                pairs.append((a, k))
            continue
        half = (a + b) // 2
        cut = c + int(np.argmax(_best(left[a:half], right[c:d], weight) + _best(left[half:b][::-1], right[c:d][::-1], weight)[::-1]))
        waiting += [(a, half, c, cut), (half, b, cut, d)]
    return pairs


def align(page: Node, reference: Node) -> list[tuple[Node, Node]]:
    """Pairs of nodes in the largest order-preserving match of two trees with equal roots."""
    # Trees of one shape have one number, so each two shapes are compared once.
    numbers: dict[tuple, int] = {}
    shape: dict[int, int] = {}
    inner: list[list[int]] = []
    kinds: list[tuple[str, bool]] = []
    for node in (*reversed(_in_order(page)), *reversed(_in_order(reference))):
        children = [shape[id(c)] for c in node.children]
        number = shape[id(node)] = numbers.setdefault((node.tag, node.hidden, *children), len(numbers))
        if number == len(inner):
            inner.append(children)
            kinds.append((node.tag, node.hidden))
    weight: dict[tuple[int, int], int] = {}

    def weigh(a: int, b: int) -> None:
        waiting = [(a, b)]
        while waiting:
            x, y = waiting[-1]
            if (x, y) not in weight:
                if kinds[x] != kinds[y]:
                    weight[x, y] = 0
                elif not inner[x] or not inner[y]:
                    weight[x, y] = 1
                else:
                    open_pairs = [(c, d) for c in set(inner[x]) for d in set(inner[y]) if (c, d) not in weight]
                    if open_pairs:
                        waiting += open_pairs
                        continue
                    weight[x, y] = 1 + sum(weight[inner[x][i], inner[y][j]] for i, j in _matched(inner[x], inner[y], weight))
            waiting.pop()

    weigh(shape[id(page)], shape[id(reference)])
    pairs, waiting = [], [(page, reference)]
    while waiting:
        a, b = waiting.pop()
        pairs.append((a, b))
        if a.children and b.children:
            left, right = ([shape[id(c)] for c in n.children] for n in (a, b))
            if left == right:
                waiting += zip(a.children, b.children)
                continue
            for c in set(left):
                for d in set(right):
                    weigh(c, d)
            waiting += [(a.children[i], b.children[j]) for i, j in _matched(left, right, weight)]
    return pairs


def _trees(pages: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches with the layout and the packed tree of each page in place of its HTML; both are null for empty pages."""
    for batch in pages:
        roots = [parse(page) if page else None for page in batch.column("html").to_pylist()]
        layouts = [root and hashlib.md5(layout(root).encode()).hexdigest() for root in roots]
        rest = [c for c in batch.schema.names if c != "html"]
        yield pa.RecordBatch.from_arrays(
            [*map(batch.column, rest), pa.array(layouts, pa.string()), pa.array([root and packed(root) for root in roots], pa.string())],
            [*rest, "layout", "tree"],
        )


def _constant(pages: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(wrapper, node, text, pages): texts that pages share with their layout's reference at the same node."""
    for batch in pages:
        found: Counter = Counter()
        for wrapper, tree, reference, part in zip(*(batch.column(c).to_pylist() for c in ("wrapper", "tree", "reference", "part"))):
            for a, b in align(unpacked(tree), _reference(reference)):
                for text in {t for _, t in a.texts} & {t for _, t in b.texts}:
                    found[wrapper, b.number, text] += part
        rows = list(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.string()),
             pa.array([found[r] for r in rows], pa.float64())],
            ["wrapper", "node", "text", "pages"],
        )


def _content(pages: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pages:
        texts = []
        for packed_tree, reference, template in zip(*(batch.column(c).to_pylist() for c in ("tree", "reference", "template"))):
            tree, constant, known = unpacked(packed_tree) if packed_tree else Node(""), {}, set()
            if template:
                known = {(t["node"], t["text"]) for t in template}
                constant = {id(a): b.number for a, b in align(tree, _reference(reference))}
            blocks = [(k, t) for node in _in_order(tree) for k, t in node.texts if (constant.get(id(node)), t) not in known]
            texts.append("\n".join(t for _, t in sorted(blocks)))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(page_id, url, text) of every row: the blocks of the article in page order, one a line.

    Character references are decoded, and white space inside a block becomes one space. Null and empty pages have an
    empty text. Pages without a host, and layouts with fewer than three different pages, have no template: only what the
    markup names is left out. Copies of a page count once as evidence for the template. Other columns are ignored.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1))
    id_type = pages.schema[id_col].dataType.simpleString()
    rows = pages.select(
        F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), host.alias("host"), F.xxhash64(html_col).alias("page")
    ).mapInArrow(_trees, f"page_id {id_type}, url string, host string, page long, layout string, tree string")
    wrapper = F.when((F.col("host") != "") & F.col("layout").isNotNull(), F.xxhash64("host", "layout"))
    rows = staged(rows.withColumn("wrapper", wrapper).drop("host", "layout"), "trees")

    # Small tables are staged: their size is then known, and they are sent to the pages, not the pages to them.
    distinct = staged(rows.filter("wrapper is not null").groupBy("wrapper", "page").agg(F.count("*").alias("copies")), "distinct-pages")
    chosen = staged(distinct.groupBy("wrapper").agg(F.min("page").alias("page"), F.count("*").alias("of")).filter(F.col("of") >= LEAST_PAGES), "chosen")
    references = staged(rows.join(chosen, ["wrapper", "page"]).groupBy("wrapper", "of").agg(F.min("tree").alias("reference")), "references")
    copied = staged(distinct.filter("copies > 1"), "copied-pages")
    constant = (
        rows.join(references, "wrapper").join(copied, ["wrapper", "page"], "left")
        .select("wrapper", "tree", "reference", (1 / F.coalesce("copies", F.lit(1))).alias("part"))
        .mapInArrow(_constant, "wrapper long, node long, text string, pages double")
    )
    template = (
        constant.groupBy("wrapper", "node", "text").agg(F.sum("pages").alias("pages")).join(references.select("wrapper", "of"), "wrapper")
        .filter(F.col("pages") >= TEMPLATE_SHARE * F.col("of") - 1e-6)
        .groupBy("wrapper").agg(F.collect_list(F.struct("node", "text")).alias("template"))  # at most the texts of one page
    )
    wrappers = staged(template.join(references, "wrapper").select("wrapper", "reference", "template"), "wrappers")
    return rows.join(wrappers, "wrapper", "left").select("page_id", "url", "tree", "reference", "template").mapInArrow(
        _content, f"page_id {id_type}, url string, text string"
    )


def page_texts(spark, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))
