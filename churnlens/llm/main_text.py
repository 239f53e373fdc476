"""Main text of web pages, by deducing each host's page template.

Pages of a host come from a few templates. A token is a container of the page
(by its path) or a piece of text in one. Tokens that occur equally often on
exactly the same pages form an equivalence class; large classes that many pages
hold are template, nested in each other as their containers are. What differs
from page to page fills the template's slots, and the slot that holds most of
it is the main one. Template text inside that slot, such as a line on every
article that asks readers to sign up, is left out.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.common import read_table, text_slices, whole_text
from churnlens.sources.sinks import materialize

#: Least pages and tokens of a class that counts as template. Articles quote each other, so there it takes more pages.
SUPPORT = 3
ARTICLE_SUPPORT = 10
CLASS_SIZE = 3
#: Least share of a host's pages with one of its usual containers.
USUAL = 0.01
#: Least share of a page's varying text in its main slot, and in article elements that are the main slot.
MAIN_SHARE = 0.7
ARTICLE_SHARE = 0.25
#: Least share of a slot's text that differs from page to page, if the rest is to count as template.
OWN_SHARE = 0.2

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|noscript|template|textarea|svg|iframe|select|button)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*+)>"
    r"|<[!?/a-z][^>]*>?",
    re.IGNORECASE | re.DOTALL,
)
_NAMED = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+", re.IGNORECASE)

#: Elements that hold others and form the path.
_CONTAINERS = frozenset(
    "body main article section div nav header footer aside form ul ol dl table figure details dialog menu fieldset".split()
)
#: Elements that run on inside a block of text.
_INLINE = frozenset(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)

#: Containers that never hold the article, by element and by words of their class, id or role.
_ASIDE_ELEMENTS = frozenset("nav footer aside form dialog menu".split())
_ASIDE_WORDS = frozenset(
    "ad ads adbox advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices "
    "notification popup promo promoted promotion recommended related replies search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)
_ARTICLE = frozenset(["article", "main"])


@dataclass
class Block:
    """Text between two block boundaries, with the path of the container around it."""

    path: str
    text: str


def page_blocks(page: str) -> list[Block]:
    """Blocks of a page in order, character references decoded, without asides and markup.

    Unclosed and stray tags are tolerated: an end tag closes the nearest open
    container of its name, if there is one.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, str, bool]] = [("", "", False)]  # element, path, aside
    pieces: list[str] = []
    at = 0

    def close_block() -> None:
        if pieces:
            text = " ".join(html.unescape("".join(pieces)).split())
            if text and not stack[-1][2]:
                blocks.append(Block(stack[-1][1], text))
            pieces.clear()

    for found in _TOKEN.finditer(page):
        if found.start() > at:
            pieces.append(page[at : found.start()])
        at = found.end()
        name = (found[3] or "").lower()
        if not name or name in _INLINE:
            if name == "br":
                pieces.append(" ")
            continue
        close_block()
        if name not in _CONTAINERS:
            continue
        if found[2]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == name:
                    del stack[i:]
                    break
        elif not found[4].endswith("/"):
            named = " ".join(filter(None, (v for m in _NAMED.findall(found[4]) for v in m)))
            words = [w.lower() for w in _WORD.findall(named)]
            in_article = any(s[0] in _ARTICLE for s in stack)
            aside = (
                stack[-1][2] or name in _ASIDE_ELEMENTS or (name == "header" and not in_article)
                or (name not in ("body", *_ARTICLE) and not _ASIDE_WORDS.isdisjoint(words))
            )
            stack.append((name, f"{stack[-1][1]}/{'.'.join([name, *words])}", aside))
    pieces.append(page[at:])
    close_block()
    return blocks


def _number(block: Block) -> int:
    """The block's text and place as a 64-bit number, by which pages of a host are compared."""
    key = f"{block.path}\0{block.text}".encode()
    return int.from_bytes(hashlib.blake2b(key, digest_size=8).digest(), "little", signed=True)


def _is_article(path: str) -> bool:
    return any(part.partition(".")[0] in _ARTICLE for part in path.split("/"))


def host_of(url: str = "url") -> Column:
    """Host of a URL, lower-cased; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1))


def page_tokens(pages: DataFrame) -> DataFrame:
    """``host``, ``page``, ``path``, ``text`` (as a number, NULL for the container itself), ``times`` and ``chars``.

    Every page has the outermost container, whose path is empty.
    """

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, "html"):
            out: tuple[list, ...] = ([], [], [], [], [], [])
            for host, page, text in zip(rows.column("host").to_pylist(), rows.column("page").to_pylist(), texts, strict=True):
                blocks = page_blocks(text.decode())
                found = Counter((b.path, _number(b), len(b.text)) for b in blocks)
                found.update((path, None, 0) for path in {"", *(b.path for b in blocks)})
                for (path, own, chars), times in found.items():
                    for column, value in zip(out, (host, page, path, own, times, times * chars), strict=True):
                        column.append(value)
            kinds = (pa.string(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(out, kinds, strict=True)],
                names=["host", "page", "path", "text", "times", "chars"],
            )

    return pages.mapInArrow(tokens, "host string, page long, path string, text long, times long, chars long")


def host_templates(pages: DataFrame) -> DataFrame:
    """One row per host: ``slots``, its usual containers with their mean text, and ``fixed``, numbers of the template's own texts.

    An occurrence vector is kept as two numbers, made from the hashes of the
    pages with the token's count on each, so that a host with any share of all
    pages is summed up before it is shuffled. A class counts as template if
    most pages with its container hold it, which also bounds the texts of a host.
    """
    seen = F.xxhash64("page", "times")
    tokens = (
        page_tokens(pages)
        .groupBy("host", "path", "text")
        .agg(
            F.bit_xor(seen).alias("vector"),
            F.sum(F.shiftrightunsigned(seen, 32)).alias("vector_sum"),  # rows that stand twice cancel out in the other
            F.count("*").alias("pages"),
            F.sum("chars").alias("chars"),
        )
    )
    tokens = materialize(tokens, "page-tokens")
    frequent = tokens.where(F.col("pages") >= SUPPORT)
    classes = frequent.groupBy("host", "vector", "vector_sum").agg(F.count("*").alias("class_size")).where(F.col("class_size") >= CLASS_SIZE)
    containers = tokens.where("text IS NULL").select("host", "path", F.col("pages").alias("path_pages"))
    least = F.when(F.col("path").rlike(r"/(article|main)\b"), ARTICLE_SUPPORT).otherwise(SUPPORT)
    template = (
        frequent.where(F.col("text").isNotNull() & (F.col("pages") >= least))
        .join(classes, ["host", "vector", "vector_sum"], "left_semi")
        .join(containers, ["host", "path"])
        .where(F.col("pages") * 2 > F.col("path_pages"))
        .groupBy("host", "path")
        .agg(F.collect_set("text").alias("fixed"), F.sum("chars").alias("fixed_chars"))
    )
    host_pages = containers.where("path = ''").select("host", F.col("path_pages").alias("host_pages"))
    slots = (
        tokens.groupBy("host", "path")
        .agg(F.sum("chars").alias("chars"), F.max(F.when(F.col("text").isNull(), F.col("pages"))).alias("path_pages"))
        .join(host_pages, "host")
        .where((F.col("path_pages") >= SUPPORT) & (F.col("path_pages") >= F.col("host_pages") * USUAL))
        .join(template, ["host", "path"], "left")
    )
    own = (F.col("chars") - F.coalesce("fixed_chars", F.lit(0))) / F.col("path_pages")
    return slots.groupBy(F.col("host").alias("template_host")).agg(
        F.map_from_entries(F.collect_list(F.struct("path", own.alias("own")))).alias("slots"),
        F.flatten(F.collect_list("fixed")).alias("fixed"),
    )


def main_slot(blocks: list[Block], slots: dict[str, float]) -> list[Block]:
    """Blocks of the page's main slot: the innermost container with most of the text that varies over the host's pages.

    Containers that the host seldom has count with their own text. Article
    elements are the slot unless most text stands elsewhere.
    """
    own: Counter[str] = Counter()
    for b in blocks:
        own[b.path] += len(b.text)
    sizes = {path: slots.get(path, n) for path, n in own.items()}
    if not any(sizes.values()):
        sizes = own
    total = sum(sizes.values())
    articles = sum(n for path, n in sizes.items() if _is_article(path))
    if articles and articles >= ARTICLE_SHARE * total:
        return [b for b in blocks if _is_article(b.path)]
    within: Counter[str] = Counter()
    for path, n in sizes.items():
        parts = path.split("/")
        within.update({"/".join(parts[:i]): n for i in range(1, len(parts) + 1)})
    main = max((path for path, n in within.items() if n >= MAIN_SHARE * total), key=lambda p: (p.count("/"), within[p], p), default="")
    return [b for b in blocks if (b.path + "/").startswith(main + "/")]


def without_template(blocks: list[Block], fixed: set[int]) -> list[Block]:
    """The blocks that aren't the template's own.

    Where hardly any text would be left, the pages repeat one article, and all of it stays.
    """
    left = [b for b in blocks if _number(b) not in fixed]
    return left if sum(len(b.text) for b in left) >= OWN_SHARE * sum(len(b.text) for b in blocks) else blocks


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` of every page of ``page_id``, ``url`` and ``html``.

    Blocks have single blanks inside and stand two line feeds apart. A NULL
    page gives the empty text. Pages without a host share one template; rows
    with equal ids are extracted one by one.
    """
    pages = pages.select(
        "page_id", "url", whole_text("html").alias("html"), host_of().alias("host"), F.xxhash64("page_id", "url").alias("page")
    )
    templates = materialize(host_templates(pages.select("host", "page", "html")), "templates")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, "html"):
            found = []
            for text, slots, fixed in zip(texts, rows.column("slots").to_pylist(), rows.column("fixed").to_pylist(), strict=True):
                own = main_slot(page_blocks(text.decode()), dict(slots or ()))
                found.append("\n\n".join(b.text for b in without_template(own, set(fixed or ()))))
            yield pa.RecordBatch.from_arrays(
                [rows.column("page_id"), rows.column("url"), pa.array(found, pa.string())], names=["page_id", "url", "text"]
            )

    joined = pages.drop("page").join(templates, F.col("host") == F.col("template_host"), "left")
    return joined.select("page_id", "url", "html", "slots", "fixed").mapInArrow(
        extract, "page_id long, url string, text string"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all ``pages``, with its length."""
    return extract_main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
