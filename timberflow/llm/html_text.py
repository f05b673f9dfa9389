"""Main text of web pages, told apart from each site's template.

Text of more than a word at the same place on nearly all pages of a host is its template. The text that
varies, less parts such as menus and adverts, is the main text, in page order. Where pages
mark their article, only that and a headline count. Names of classes only mark other parts
where they hold the smaller share of the site's text, as layout wrappers bear the same
words; within an article a name has to be such a word as a whole.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Collection, Iterable, Iterator
from functools import lru_cache
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timberflow.llm.bpe import slices
from timberflow.llm.graphs import saved
from timberflow.llm.url_filters import with_canonical

TAGS = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>", re.S | re.I)
CLASS = re.compile(r"""(?<![\w:-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var".split())
EMPTY = frozenset("area base col embed hr img input link meta param source track wbr br".split())
#: Hosts whose templates, a few numbers each, every executor can hold.
BROADCAST_HOSTS = 200_000
#: Elements that close an open one of the same kind.
CLOSING = frozenset("p li dt dd tr td th option".split())
#: Distinct pages from which a template can be told, and the share of them that has its texts.
LEAST_PAGES, TEMPLATE_SHARE = 4, 0.9
#: Elements that never hold main text; elements, and words of class, id and role, that
#: may also wrap all of it.
ASIDE_TAGS = frozenset("head nav footer aside button select dialog menu iframe".split())
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments cookie cookies consent disqus footer header "
    "menu modal nav navbar navigation newsletter notice popular popup promo recommended related replies responses share sharing "
    "sidebar social sponsor sponsored subscribe teaser toolbar trending widget".split())


#: Names that only tell of another part, and the head of an article.
ABOUT_OTHERS = re.compile(r"(?:no|has|with|without)[-_].*|(?:article|entry|page|post|story)[-_]header")
#: Elements that are text themselves, whatever they are called.
TEXT_TAGS = frozenset("h1 h2 h3 h4 h5 h6 p blockquote pre".split())
#: The share of a page's text from which its articles are all of the main text.
ARTICLE_SHARE = 0.2


@lru_cache(100_000)
def asides(path: str) -> tuple[str, ...] | None:
    """The elements on a path that hold no main text by their names, unless they wrap it; None if it is never main text."""
    steps, found, inside, article = path.split("/"), [], False, False
    for n, step in enumerate(steps, 1):
        tag, *names = step.split(".")
        if tag in ASIDE_TAGS:
            return None
        words = {word for name in names if not ABOUT_OTHERS.fullmatch(name) for word in ([name] if article else re.split("[-_]", name))}
        if tag not in ("html", "body", "article", "main") and tag not in TEXT_TAGS and (
                not ASIDE_WORDS.isdisjoint(words) or tag == "form" or (tag == "header" and not inside)):
            found.append("/".join(steps[:n]))
        # An article in an article is a reader's comment if it is called one.
        if tag == "article" and article and not ASIDE_WORDS.isdisjoint(words):
            return None
        article |= tag == "article"
        inside |= tag in ("article", "main")
    return tuple(found)


def in_articles(found: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The texts of a page's articles and its headline, if these hold enough of its text; else all."""
    articles = [(p, t) for p, t in found if re.search(r"(^|/)article\b", p)]
    if not articles or sum(len(t) for _, t in articles) < ARTICLE_SHARE * sum(len(t) for _, t in found):
        return found
    return [(p, t) for p, t in found if re.search(r"(^|/)(article\b|h1\b[^/]*$)", p)]


def text_key(path: str, text: str) -> int:
    """A number for a text at its place in a page."""
    return int.from_bytes(blake2b(f"{path} {text}".encode("utf-8", "replace"), digest_size=8).digest(), signed=True)


def blocks(page: str) -> Iterator[tuple[str, str | None]]:
    """(path, None) where a block element starts and (path, text) for each block of text, in page order.

    Character references are decoded and white space becomes single blanks. Inline
    elements do not end a block; unclosed elements end with their parent.
    """
    open_tags: list[tuple[str, str]] = []
    text: list[str] = []
    path = ""

    def flush() -> Iterator[tuple[str, str]]:
        whole = "".join(text)
        text.clear()
        if clean := " ".join((html.unescape(whole) if "&" in whole else whole).split()):
            yield path, clean

    at = 0
    for tag in TAGS.finditer(page):
        text.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if name == "br":
            text.append(" ")
        if not name or name in INLINE or name == "br":
            continue
        yield from flush()
        if name in EMPTY:
            continue
        names = [n for n, _ in open_tags]
        if (tag[2] or name in CLOSING) and name in names:
            last = len(names) - 1 - names[::-1].index(name)
            # An item of an inner list does not close one of the outer list.
            if tag[2] or not {"ul", "ol", "table", "dl"}.intersection(names[last:]):
                del open_tags[last:]
        if not tag[2]:
            words = " ".join(a or b or c for a, b, c in CLASS.findall(tag[4])) if tag[4] else ""
            # Numbers differ from page to page.
            open_tags.append((name, ".".join([name, *re.sub(r"[^a-z\s_-]+", "", words.lower()).split()])))
        path = "/".join(step for _, step in open_tags)
        if not tag[2]:
            yield path, None
    text.append(page[at:])
    yield from flush()


def page_parts(pages: DataFrame) -> DataFrame:
    """``host``, ``page`` (a number for its texts) and its parts: each ``key`` of a text, or ``path`` and ``chars`` of an element.

    Elements are those that may hold no main text, and the page as a whole with an empty path.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            rows = []
            for host, page in zip(*(batch.column(c).to_pylist() for c in ("host", "html"))):
                keys, repeatable, chars = set(), set(), Counter()
                for path, text in blocks(page or ""):
                    if text is not None and (parts := asides(path)) is not None:
                        keys.add(key := text_key(path, text))
                        # One word, such as a heading "Summary", may recur in the articles themselves.
                        if " " in text or len(text) >= 16:
                            repeatable.add(key)
                        for part in ("", *parts):
                            chars[part] += len(text)
                # Copies of a page are one page, or their text would seem to be the site's.
                number = text_key("", " ".join(map(str, sorted(keys))))
                rows.extend((host, number, key, None, None) for key in repeatable)
                rows.extend((host, number, None, part, n) for part, n in chars.items())
            kinds = (pa.string(), pa.int64(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], ["host", "page", "key", "path", "chars"])

    return pages.select("host", "html").mapInArrow(run, "host string, page long, key long, path string, chars long")


def templates(parts: DataFrame) -> DataFrame:
    """``host``, ``known`` (whether it has enough pages), ``texts`` of its template and ``wrappers`` by path.

    Wrappers are elements that hold over half of the site's text, whatever their names say.
    """
    parts = parts.distinct()
    held = parts.where("path is not null").groupBy("host", "path").agg(F.sum("chars").alias("chars"), F.count("*").alias("pages"))
    whole = held.where("path = ''").select("host", F.col("chars").alias("all_chars"), F.col("pages").alias("all_pages"))
    texts = parts.where("key is not null").groupBy("host", "key").agg(F.count("*").alias("on")).where(F.col("on") >= LEAST_PAGES * TEMPLATE_SHARE)
    texts = texts.join(whole, "host").where((F.col("all_pages") >= LEAST_PAGES) & (F.col("on") >= TEMPLATE_SHARE * F.col("all_pages")))
    wrappers = held.where("path <> ''").join(whole, "host").where("2 * chars > all_chars")
    return (whole.select("host", (F.col("all_pages") >= LEAST_PAGES).alias("known"))
            .join(texts.groupBy("host").agg(F.collect_list("key").alias("texts")), "host", "left")
            .join(wrappers.groupBy("host").agg(F.collect_list("path").alias("wrappers")), "host", "left"))


def main_text(page: str, known: bool | None, template: Collection[int], wrappers: Collection[str]) -> str:
    """The text of a page without its template and asides; if that is not known, of its articles if it has any."""
    found = [(path, text) for path, text in blocks(page) if text is not None
             and (parts := asides(path)) is not None and all(part in wrappers for part in parts)]
    if not known:
        found = [(p, t) for p, t in found if re.search(r"(^|/)(article|main)\b", p)] or found
    return " ".join(text for path, text in in_articles(found) if not template or text_key(path, text) not in template)


def extract(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text`` (empty if none) of each row of ``pages`` (page_id, url, html).

    Pages with a null URL form one site. Null and empty pages have an empty text, repeated rows
    are treated row by row.
    """
    hosted = with_canonical(pages.select("page_id", "url", "html"))
    parts = saved(spark, page_parts(hosted), "page-parts")
    sites = saved(spark, templates(parts), "page-templates")
    if sites.count() <= BROADCAST_HOSTS:
        # Else pages would be shuffled on their host, and one host may have a third of them.
        sites = F.broadcast(sites)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "html"):
            columns = (batch.column(c).to_pylist() for c in ("html", "known", "texts", "wrappers"))
            texts = [main_text(page or "", known, set(template or ()), wrappers or ()) for page, known, template, wrappers in zip(*columns)]
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return hosted.join(sites, "host", "left").select("page_id", "url", "html", "known", "texts", "wrappers").mapInArrow(
        run, "page_id long, url string, text string")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    texts = extract(spark, spark.read.parquet(f"{data_dir}/pages.parquet"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
