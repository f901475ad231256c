"""Main text of web pages by wrapper induction.

Pages of one host come out of the same template.  Each page's DOM tree is
aligned with another page of its host by simple tree matching: nodes that match
with equal text belong to the template, nodes whose text varies are slots.  The
slot region that gathers the most varying text over all pages of a host becomes
the host's wrapper, and the text of that region is a page's content, apart from
menus, adverts, forms, comments and the like inside it.  Hosts without a
telling region use the one that all hosts together vote for.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.session import stored

TAG_START = re.compile(r"<(?=[a-zA-Z!?]|/[a-zA-Z])")
TOKEN = re.compile(r"<!--.*?(?:-->|$)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']|\"[^\"]*+\"|'[^']*+')*+)>|<[!?][^>]*+>", re.S)
DEEPEST = 100  # elements within each other that count as a tree; what lies deeper belongs to the last of them
ATTRIBUTES = re.compile(r"\b(class|id|role|hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)
RAW = {"script", "style", "noscript", "template", "textarea", "iframe", "svg", "title"}
VOID = set("area base br col embed hr img input link meta source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
# Elements, and words of class, id and role, that never hold a page's own content.
ASIDE_TAGS = set("nav footer aside form button select menu dialog head".split()) | RAW
ASIDE_WORDS = set("""ad ads advert advertisement banner sponsor sponsored promo nav navigation navbar menu breadcrumb breadcrumbs
    sidebar footer header masthead cookie cookies consent notice notices alert popup modal comment comments respond reply disqus
    share sharing social related recommended newsletter subscribe widget search login pagination""".split())
CLOSES = {"li": {"li"}, "p": {"p"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
BLOCKS_END_P = set("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split())


class Node:
    """An element: its label, its children and texts in page order."""

    __slots__ = ("tag", "label", "aside", "parts")

    def __init__(self, tag: str, label: str, aside: bool):
        self.tag, self.label, self.aside, self.parts = tag, label, aside, []


def parse(page: str) -> Node:
    """A page's DOM tree.

    Unclosed and stray elements are put up with.  A tag that itself never ends
    takes the rest of the page with it, as in browsers.
    """
    root = Node("", "", False)
    open_nodes, at, size = [root], 0, len(page)
    while at < size:
        start = TAG_START.search(page, at)
        text = page[at:start.start() if start else size]
        if text:
            open_nodes[-1].parts.append(html.unescape(text))
        token = start and TOKEN.match(page, start.start())
        if not token:
            break
        at = token.end()
        closing, tag = token[1], (token[2] or "").lower()
        if not tag:
            continue
        if closing:
            for depth in range(len(open_nodes) - 1, 0, -1):
                if open_nodes[depth].tag == tag:
                    del open_nodes[depth:]
                    break
            continue
        ended = CLOSES.get(tag, set()) | ({"p"} if tag in BLOCKS_END_P else set())
        for depth in range(len(open_nodes) - 1, 0, -1):
            if open_nodes[depth].tag in ended:
                del open_nodes[depth:]
                break
            if open_nodes[depth].tag not in INLINE:
                break
        node = _node(tag, token[3])
        if len(open_nodes) <= DEEPEST or node.aside or tag in VOID:
            open_nodes[-1].parts.append(node)
        else:
            node.parts = open_nodes[-1].parts
        if tag in RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else size
        elif tag not in VOID and not token[3].endswith("/"):
            open_nodes.append(node)
    return root


def _node(tag: str, attributes: str) -> Node:
    found = {name.lower(): a or b or c for name, a, b, c in ATTRIBUTES.findall(attributes)} if attributes else {}
    names = re.split(r"[\s_-]+", " ".join(found.get(key, "") for key in ("class", "id", "role")).lower())
    # A header inside an article is the article's own, so only the names of one count there.
    aside = tag in ASIDE_TAGS or "hidden" in found or not ASIDE_WORDS.isdisjoint(names)
    return Node(tag, f"{tag}.{found['class'].lower()}" if found.get("class") else tag, aside)


def content(node: Node) -> str:
    """The text under ``node``: white space made single, blocks joined by a space, asides left out."""
    pieces: list[str] = []

    def read(node: Node) -> None:
        for part in node.parts:
            if isinstance(part, str):
                pieces.append(part)
            elif not part.aside:
                border = "" if part.tag in INLINE else " "
                pieces.append(border)
                read(part)
                pieces.append(border)

    read(node)
    return " ".join("".join(pieces).split())


def skeleton(node: Node) -> tuple[str, str, int, list]:
    """(label, digest of own text, its length, children), with neighbours of one label folded into one."""
    children: list[tuple] = []
    own = []
    for part in node.parts:
        if isinstance(part, str):
            own.append(part)
        elif part.aside:
            continue
        elif part.tag in INLINE:
            own.append(content(part))
        else:
            child = skeleton(part)
            if children and children[-1][0] == child[0]:
                label, digest, length, below = children[-1]
                children[-1] = label, digest + child[1], length + child[2], below or child[3]
            else:
                children.append(child)
    text = " ".join("".join(own).split())
    return node.label, blake2b(text.encode(), digest_size=8).hexdigest() if text else "", len(text), children


def match(a: tuple, b: tuple) -> tuple[int, list[tuple[tuple, tuple]]]:
    """Simple tree matching: the most node pairs in one order under equally labelled parents."""
    if a[0] != b[0]:
        return 0, []
    best = [[(0, [])] * (len(b[3]) + 1) for _ in range(len(a[3]) + 1)]
    for i, left in enumerate(a[3], 1):
        for j, right in enumerate(b[3], 1):
            size, pairs = match(left, right)
            here = best[i - 1][j - 1][0] + size, best[i - 1][j - 1][1] + pairs
            best[i][j] = max(best[i - 1][j], best[i][j - 1], here, key=lambda found: found[0])
    size, pairs = best[-1][-1]
    return size + 1, [(a, b), *pairs]


def varying(page: tuple, other: tuple) -> dict[str, int]:
    """Characters of ``page`` in slots, by the label path of the region that holds them.

    A node's slots count for itself and for every region above it.
    """
    equal = {id(a) for a, b in match(page, other)[1] if a[1] == b[1]}
    found: dict[str, int] = {}

    def read(node: tuple, path: str) -> int:
        total = 0 if id(node) in equal else node[2]
        total += sum(read(child, f"{path}/{child[0]}") for child in node[3])
        if total and node[3]:
            found[path] = found.get(path, 0) + total
        return total

    read(page, "")
    return found


def region(root: Node, path: str) -> list[Node]:
    """All nodes at a label path."""
    nodes = [root]
    for label in path.split("/")[1:]:
        nodes = [part for node in nodes for part in node.parts if isinstance(part, Node) and part.label == label and not part.aside]
    return nodes


def induce(pages: DataFrame, share: float = 0.999) -> DataFrame:
    """The wrapper of every host: ``host`` and ``path``, that of the innermost region with ``share`` of all varying text.

    Pages are sorted by host and page, and each is aligned with its neighbour;
    the votes of all pages are added up.  A host with many pages is spread over
    several tasks.  The host null is that of all hosts together.
    """
    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        host_before, before, alone = None, None, False
        for batch in batches:
            totals: dict[tuple[str, str], int] = {}

            def count(host: str, tree: tuple, other: tuple) -> None:
                for path, size in varying(tree, other).items():
                    totals[host, path] = totals.get((host, path), 0) + size

            for host, page in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                tree = skeleton(parse(page))
                if host == host_before:
                    count(host, tree, before)
                    if alone:  # the first page of a host waits for the second
                        count(host, before, tree)
                alone = host != host_before
                host_before, before = host, tree
            keys = list(totals)
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in keys], pa.string()), pa.array([k[1] for k in keys], pa.string()),
                 pa.array([totals[k] for k in keys], pa.int64())], ["host", "path", "size"])

    pages = pages.repartitionByRange("host", "page_id").sortWithinPartitions("host", "page_id").select("host", "html")
    votes = pages.mapInArrow(vote, "host string, path string, size long")
    votes = stored(votes.groupBy("host", "path").agg(F.sum("size").alias("size")), "slot_votes")
    votes = votes.unionByName(votes.groupBy("path").agg(F.sum("size").alias("size")).withColumn("host", F.lit(None).cast("string")))
    inner = votes.withColumn("whole", F.max("size").over(Window.partitionBy("host"))).where(F.col("size") >= F.col("whole") * share)
    return inner.groupBy("host").agg(F.max_by("path", F.struct(F.size(F.split("path", "/")), "size", "path")).alias("path"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every row of ``pages``.

    Character references are decoded, white space inside a block becomes one
    space, and blocks follow each other with one space between.  A page that is
    null or has no content has an empty text.  Pages without a URL count as one host.
    An empty table gives no rows; other columns are left out.
    """
    host = F.coalesce(F.regexp_extract(F.lower("url"), r"^[a-z][a-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1), F.lit(""))
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host"))
    wrappers = stored(induce(pages.select("page_id", "host", "html")), "wrappers")
    common = wrappers.where("host is null").select("path").first()
    common_path = common.path if common else ""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page, path in zip(batch.column("html").to_pylist(), batch.column("path").to_pylist()):
                root = parse(page)
                regions = (region(root, p) for p in (path, common_path) if p)
                nodes = next((nodes for nodes in regions if nodes), [root])
                texts.append(" ".join(filter(None, map(content, nodes))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    # Only hosts whose region differs from the common one are looked up.
    own = wrappers.where(F.col("host").isNotNull() & (F.col("path") != common_path))
    with_path = pages.join(own, "host", "left").select("page_id", "url", "html", "path")
    return with_path.mapInArrow(extract, "page_id long, url string, text string, n_chars long")
