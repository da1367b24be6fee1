"""Extract the main text of web pages by comparing the pages of each site.

The pages of a host are merged into a site style tree: one node for each path of elements (tag and class), with the
contents that it has on the host's pages. A node's importance adds up from its content and its presentation. Content
that varies from page to page counts for it, content that says the same everywhere against it. So do element and
class names: an article's content stays also on a site of few pages or many copies, while comments, adverts and forms
go even where they vary. From branches of low importance, each page loses what many others show there too; what a page
alone says stays.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicmart.llm.session import sent_if_small

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|template|noscript|textarea|select|iframe|svg|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)/?>|<[!?][^>]*>",
    re.S | re.I,
)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_ARTICLE = re.compile(r"<article\b", re.I)
_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_NOISE_TAGS = set("nav footer aside form button dialog menu head".split())
#: Classes, ids and roles that name a part of the page other than its text, alone or joined (``cookie-banner``).
_NOISE_WORDS = set(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo sidebar menu nav navbar navigation "
    "breadcrumb breadcrumbs footer cookie cookies consent notice notices newsletter subscribe signup login share "
    "sharing social related recommended comment comments reply replies disqus popup modal overlay complementary "
    "contentinfo search pagination pager toolbar".split()
)
_NOISE_NAMES = set("ad-slot ad-container comment-list comments-area related-posts share-buttons site-footer".split())
#: A branch of less importance is cut. Contents count once so many different pages show them.
IMPORTANT, SHOWN = 0.3, 5


def _names_noise(names: str) -> bool:
    """Whether a whole name says noise: ``sidebar`` does, ``has-sidebar`` tells of the layout around it."""
    return any(
        name in _NOISE_NAMES or (words := re.findall("[a-z]+", name)) and _NOISE_WORDS.issuperset(words)
        for name in names.split()
    )


@lru_cache(maxsize=100_000)
def presentation(path: str) -> int:
    """What the names on a node's path say: 1 inside an article, -1 inside something else than text, 0 unknown.

    Names on the page, its body, main part or articles tell of their layout and options, so they do not count.
    """
    above, _, step = path.rpartition("/")
    said = presentation(above) if above else 0
    tag, _, names = step.partition(".")
    if tag == "main":
        return 1
    if said < 0 or tag in _NOISE_TAGS or tag == "header" and not said:
        return -1
    if tag in ("html", "body", "article"):
        return 1 if tag == "article" else said
    return -1 if _names_noise(names) else said


def page_blocks(html: str) -> list[tuple[str, str]]:
    """The page's blocks of text in order, each with the path of elements that it is in."""
    found: list[tuple[str, str]] = []
    stack = [("", "")]
    words: list[str] = []

    def close() -> None:
        text = " ".join(unescape("".join(words)).split())
        words.clear()
        if text:
            found.append((stack[-1][1], text))

    at = 0
    for match in _TOKEN.finditer(html):
        words.append(html[at : match.start()])
        at = match.end()
        tag, names = (match[3] or "").lower(), ""
        if not tag:
            continue
        if match[4] and not match[2]:
            names = " ".join(x for group in _NAMED.findall(match[4]) for x in group if x).lower().replace("/", " ")
        if tag in _INLINE and not (tag == "span" and _names_noise(names)):
            if tag == "br":
                words.append(" ")
            if not any(x[0] == tag for x in stack[1:]):
                continue
        if match[2]:
            if any(x[0] == tag for x in stack):
                close()
                while stack.pop()[0] != tag:
                    pass
            continue
        close()
        if stack[-1][0] == "p":
            stack.pop()
        if tag not in _VOID:
            stack.append((tag, f"{stack[-1][1]}/{tag}.{names}" if names else f"{stack[-1][1]}/{tag}"))
    words.append(html[at:])
    close()
    return found


def _branches(path: str) -> list[str]:
    """The path of a node and of each element above it."""
    steps = path.split("/")
    return ["/".join(steps[: i + 1]) for i in range(1, len(steps))]


def _digest(texts: list[str]) -> bytes:
    return blake2b("\n".join(texts).encode("utf-8", "replace"), digest_size=8).digest()


def _contents(blocks: list[tuple[str, str]]) -> dict[str, bytes]:
    """For each node of a page, the digest of its path and of the texts in and below it."""
    nodes: dict[str, list[str]] = {}
    for path, text in blocks:
        for branch in _branches(path):
            nodes.setdefault(branch, [branch]).append(text)
    return {node: _digest(texts) for node, texts in nodes.items()}


def _text_blocks(html: str | None) -> list[tuple[str, str]]:
    """The page's blocks, without those whose names say that they are something else than text."""
    return [(path, text) for path, text in page_blocks(html or "") if presentation(path) >= 0]


def _tree_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each host, page text and node, the node's content, once in an Arrow batch."""
    for batch in batches:
        seen: set[tuple[str, bytes, str, int, bytes]] = set()
        for host, html in zip(batch["host"].to_pylist(), batch["html"].to_pylist()):
            blocks = _text_blocks(html)
            page = _digest([text for _, text in blocks])
            seen.update((host, page, node, presentation(node), content) for node, content in _contents(blocks).items())
        columns = list(zip(*seen)) or [[]] * 5
        kinds = (pa.string(), pa.binary(), pa.string(), pa.int32(), pa.binary())
        yield pa.record_batch([pa.array(x, kind) for x, kind in zip(columns, kinds)], names=["host", "page", "node", "said", "content"])


def _main_side(blocks: list[tuple[str, str]], articles: int) -> list[str]:
    """The texts inside the page's articles, or those beside them where the articles are mere teasers.

    Several articles are teasers if they say less than what is beside them, a single one if it says far less.
    """
    sides: tuple[list[str], list[str]] = ([], [])
    for path, text in blocks:
        sides[presentation(path)].append(text)
    beside, inside = (sum(map(len, x)) for x in sides)
    return sides[inside > 0 and inside * (1 if articles > 1 else 4) >= beside]


def _main_text(names: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, low in zip(batch["html"].to_pylist(), batch["_cut"].to_pylist()):
                blocks = _text_blocks(html)
                if low:
                    cut, contents = set(low), _contents(blocks)
                    blocks = [(path, text) for path, text in blocks if contents.get(path) not in cut]
                texts.append("\n".join(_main_side(blocks, len(_ARTICLE.findall(html or "")))))
            yield pa.record_batch([pa.array(texts, pa.string()) if x == "text" else batch[x] for x in names], names=names)

    return run


def host_of(url: Column) -> Column:
    """The host that an address names, in lower case; null if it names none."""
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), "^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


def site_importance(pages: DataFrame) -> DataFrame:
    """The merged style trees: ``host, node, shown`` (page texts that have it), ``importance`` from 0 to 2, ``shared``.

    Content counts by the entropy of the node's contents over the page texts that show it, as a share of the most there
    could be: 1 if no two are alike, 0 if all are. An article adds 1. Pages of a host with the same text count once, so
    copies do not make a site's text look like its frame. ``shared`` has the digests of the contents that many page
    texts show. Counts are summed by content first, so no host meets in one task.
    """
    sited = pages.select(host_of(F.col("url")).alias("host"), "html").where("host is not null")
    contents = sited.mapInArrow(_tree_nodes, "host string, page binary, node string, said int, content binary").distinct()
    contents = contents.groupBy("host", "node", "said", "content").agg(F.count(F.lit(1)).alias("pages"))
    nodes = contents.groupBy("host", "node", "said").agg(
        F.sum("pages").alias("shown"),
        F.sum(F.col("pages") * F.log("pages")).alias("_alike"),
        F.collect_list(F.when(F.col("pages") >= SHOWN, F.col("content"))).alias("shared"),
    )
    entropy = F.when(F.col("shown") >= SHOWN, 1 - F.col("_alike") / (F.col("shown") * F.log("shown"))).otherwise(1.0)
    return nodes.select("host", "node", "shown", (entropy + F.col("said")).alias("importance"), "shared")


def site_frames(pages: DataFrame) -> DataFrame:
    """For each ``host``, the digests of the contents to cut (``cut``): shared ones of branches without importance.

    A node with an article or another important node below it is not cut.
    """
    branches = F.expr("transform(sequence(2, size(split(node, '/'))), i -> substring_index(node, '/', i))")
    nodes = site_importance(pages).select("host", "node", "importance", "shared", F.explode(branches).alias("branch"))
    own = F.when(F.col("node") == F.col("branch"), F.col("shared"))
    highest = nodes.groupBy("host", "branch").agg(F.max("importance").alias("importance"), F.max(own).alias("shared"))
    low = highest.where((F.col("importance") < IMPORTANT) & (F.size("shared") > 0))
    return low.groupBy("host").agg(F.flatten(F.collect_list("shared")).alias("cut"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The pages with their main text in ``text``, blocks joined by line ends, and ``n_chars``, its code points.

    ``pages`` has ``url`` and ``html``; other columns pass through, but for ones named ``text`` or ``n_chars``.
    Character references are decoded and white space inside a block becomes one space. Parts that name another role or
    are of low importance on their site go. Of what is left, a page's articles are its text, unless they are mere
    teasers of other pages; then the rest is. Repeated rows get the same text each. A null or
    empty page, or one with nothing else, has an empty text. Without a host nothing is compared.
    """
    pages = pages.drop("text", "n_chars", "_cut", "_host")
    cut = site_frames(pages).select(F.col("host").alias("_host"), F.col("cut").alias("_cut"))
    fields = [*pages.schema, T.StructField("text", T.StringType())]
    joined = pages.join(sent_if_small(cut, 5_000), host_of(F.col("url")) == F.col("_host"), "left").drop("_host")
    texts = joined.mapInArrow(_main_text([x.name for x in fields]), T.StructType(fields))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
