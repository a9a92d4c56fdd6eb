"""Main text of web pages, by the template that the pages of a host share.

Containers (sections, lists, tables, divisions with their class) that occur
equally often in each page of a host have equal occurrence vectors and form a
class; the classes of enough pages, nested by their paths, are the template.
What differs between pages are its slots. Slots inside an article are the main
text; on hosts without articles it is all in the innermost container that holds
every slot with text. Menus, adverts and the like are known by element and class
name, or by text that never changes, also inside articles.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from os.path import commonprefix

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import tables
from blotter.llm.url_filter import host_and_path

#: A template class occurs in at least this share of a host's pages.
TEMPLATE_SHARE = 0.5
#: Pages with different main text from which on unchanged text counts as part of the template.
FIXED_PAGES = 3

CONTAINERS = set("html head body main article section nav header footer aside div ul ol dl table form dialog menu "
                 "figure blockquote".split())
BLOCKS = CONTAINERS | set("p h1 h2 h3 h4 h5 h6 li dt dd tr td th pre hr caption figcaption address fieldset".split())
MAIN = {"article", "main"}
#: Elements without main text, and whole names in class, id or role that say the same.
ASIDES = set("head nav header footer aside form dialog menu".split())
ASIDE_WORDS = set("ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie "
                  "cookies complementary contentinfo disqus footer header menu modal nav navbar navigation newsletter "
                  "notice popup promo related share sharing sidebar social sponsor sponsored subscribe".split())
#: Elements whose class names tell of layout ("with-sidebar") or looks ("page-header"), not of an aside.
FRAMES = set("html body main h1 h2 h3 h4 h5 h6".split())
#: Elements inside a line whose text isn't part of it.
CONTROLS = {"button", "select"}

_TOKEN = re.compile(r"""
    <!--.*?(?:-->|\Z)
    | <(script|style|title|noscript|template|textarea|svg|iframe)\b.*?(?:</\1\b[^>]*(?:>|\Z)|\Z)
    | <(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*(?:>|\Z)|[^>]*(?:>|\Z))
    | <[!?/][^>]*(?:>|\Z)
    | ([^<]+|<)""", re.S | re.I | re.X)
_WORDS = re.compile(r"[a-z]+")
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
#: Found in any text but a lone number or sign, such as a counter.
_PROSE = re.compile(r"[^\W\d_]|\s")


def blocks(page: str):
    """(path, aside, text) of each block of text in page order.

    The path has the open containers, outermost first; aside tells whether the
    block or one of them has no main text. White space is made one space,
    references decoded.
    """
    path, aside, text = [], [], []
    muted = marked = False  # inside a control; in a block whose own name says aside

    def block():
        words = html.unescape("".join(text)).split()
        text.clear()
        if words:
            yield "/".join(path), marked or any(aside), " ".join(words)

    for _, closing, tag, rest, plain in _TOKEN.findall(page):
        if plain:
            if not muted:
                text.append(plain)
            continue
        tag = tag.lower()
        if tag == "br":
            text.append(" ")
        if tag in CONTROLS:
            muted = not closing
        if tag not in BLOCKS:
            continue
        yield from block()
        open_tags = [p.split(".")[0] for p in path]
        if open_tags[-1:] == ["head"] and tag != "head":  # its end tag can be left out
            del path[-1], aside[-1], open_tags[-1]
        names = [] if closing else [w for n in _NAMES.findall(rest) for w in n.strip("\"'").lower().split()]
        muted, marked = False, tag not in FRAMES and not ASIDE_WORDS.isdisjoint(names)
        if tag not in CONTAINERS:
            continue
        if not closing:
            path.append(".".join([tag, *_WORDS.findall(" ".join(names))]))  # numbers differ from page to page
            aside.append(tag in ASIDES or marked)
        elif tag in open_tags:
            del path[(at := len(open_tags) - 1 - open_tags[::-1].index(tag)):], aside[at:]
    yield from block()


def is_main(path: str) -> bool:
    """Whether a path leads through an article."""
    return any(p.split(".")[0] in MAIN for p in path.split("/"))


def common_container(first: str | None, last: str | None) -> str | None:
    """Path of the innermost container around all paths that sort from ``first`` to ``last``."""
    return None if first is None else commonprefix([first + "/", last + "/"]).rpartition("/")[0]


def main_blocks(found: list[tuple[str, bool, str]]) -> list[tuple[str, bool, str]]:
    """The blocks outside asides; on pages with text in an article only those inside it."""
    found = [b for b in found if not b[1]]
    return [b for b in found if is_main(b[0])] or found


def main_text(page: str | None, main_path: str | None, fixed: list[str]) -> str:
    """The page's main text, its blocks parted by line breaks.

    It is the text of its articles, or without any, all text outside asides and in
    the host's ``main_path``. Slots that the template fills (``fixed``) are left out.
    """
    main = main_blocks(blocks(page or ""))
    article = any(is_main(b[0]) for b in main)
    main = [b for b in main if b[0] not in fixed]
    if main_path and not article:
        main = [b for b in main if (b[0] + "/").startswith(main_path + "/")] or main
    return "\n".join(text for _, _, text in main)


def slots(pages: DataFrame) -> DataFrame:
    """Per host and container path of ``pages`` (page, host, html), over all its pages:
    pages it occurs in, signature of its occurrence vector, whether it ever has more than
    a lone number, whether its text never changes, main texts of its pages that differ."""
    def count(batches):
        for batch in batches:
            rows = []
            for page, host, source in zip(batch["page"], batch["host"], batch["html"]):
                texts = defaultdict(list)
                found = list(blocks(source or ""))
                for path, aside, text in found:
                    texts[path, aside].append(text)
                main = "\n".join(b[2] for b in main_blocks(found))
                rows += [(page, host, path, aside, len(t), "\n".join(t), main) for (path, aside), t in texts.items()]
            out = pd.DataFrame(rows, columns=["page", "host", "path", "aside", "times", "text", "main"])
            yield out.assign(prose=[bool(_PROSE.search(t)) for t in out["text"]],
                             **{name: pd.util.hash_array(out[name].to_numpy(object), categorize=False).view("int64")
                                for name in ("text", "main")})

    found = pages.mapInPandas(count, "page long, host string, path string, aside boolean, times long, text long, main long, prose boolean")
    # Equal sums of page-and-count hashes mean equal vectors, without gathering any vector.
    vector = F.sum(F.xxhash64("page", "times").cast("decimal(38,0)"))
    return found.groupBy("host", "path", "aside").agg(
        F.count("*").alias("pages"), vector.alias("vector"), F.max("prose").alias("prose"),
        (F.min("text") == F.max("text")).alias("same"), F.count_distinct("main").alias("mains"))


def templates(pages: DataFrame) -> DataFrame:
    """The template of each host: the paths whose text is fixed, and the first and last of the other paths with text."""
    found = tables.stored(slots(pages), "page_slots")
    sizes = pages.groupBy("host").agg(F.count("*").alias("of"))
    classes = found.groupBy("host", "vector").agg(F.max("pages").alias("pages"),
                                                  F.collect_list(F.struct("path", "aside", "prose", "same", "mains")).alias("slots"))
    slot = classes.join(sizes, "host").select("host", "pages", "of", F.explode("slots").alias("s")).select(
        "host", "pages", "of", "s.*")
    # A marked block in a container shares its path with the container's own text.
    fixed = (~F.col("aside") & F.col("same") & (F.col("mains") >= FIXED_PAGES)
             & (F.col("pages") >= TEMPLATE_SHARE * F.col("of")))
    with_text = F.when(~F.col("aside") & ~fixed & F.col("prose"), F.col("path"))
    return slot.groupBy("host").agg(F.min(with_text).alias("first"), F.max(with_text).alias("last"),
                                    F.collect_set(F.when(fixed, F.col("path"))).alias("fixed"))


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars for each row of ``pages`` (page_id, url, html).

    Null and empty pages, and those without main text, have an empty text. Pages
    without a host in their URL share a template.
    """
    given = pages.select("page_id", "url", host_and_path(F.col("url"))[0].alias("host"), "html")
    known = tables.stored(templates(given.select(F.xxhash64("page_id").alias("page"), "host", "html")), "page_templates")

    @F.pandas_udf("string")
    def text(source: pd.Series, first: pd.Series, last: pd.Series, fixed: pd.Series) -> pd.Series:
        return pd.Series([main_text(s, common_container(a, b), () if f is None else f)
                          for s, a, b, f in zip(source, first, last, fixed)], dtype=object)

    return (given.join(known, "host", "left").select("page_id", "url", text("html", "first", "last", "fixed").alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every crawled page."""
    return extract(tables.pages(spark, data_dir))
