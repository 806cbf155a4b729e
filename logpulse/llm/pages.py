"""Main text of web pages without the template that a host's pages share.

Pages of one host are filled into the same template. Containers and texts that
occur equally often on every page have one occurrence vector and form an
equivalence class. Vectors are never gathered: their sums and random projections
identify them, and Spark adds those up per host. A text in the class of its own
container comes with the template. All other text that is not navigation, adverts
and the like is the article's, whatever containers it is spread over.
"""

from __future__ import annotations

import re
from collections import Counter
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.llm.common import table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe|title|textarea|select)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>|<[!?/][^>]*>|([^<]+|<)",
    re.S | re.I,
)
NAMES = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
CONTAINERS = frozenset("html body main article section div nav header footer aside form ul ol dl table dialog fieldset figure details".split())
BLOCKS = CONTAINERS | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th blockquote pre figcaption hr address caption legend summary".split())
#: Elements that hold the article, whatever they are called.
WHOLES = frozenset("html body main article".split())
#: Elements, and class, id or role names made of these words alone, that mark what is not the article.
ASIDES = frozenset(
    "nav navigation menu header footer aside sidebar form ad ads advert advertisement banner sponsored promo cookie cookies notice consent "
    "comment comments disqus share social related newsletter subscribe breadcrumb breadcrumbs complementary contentinfo dialog popup modal".split()
)
#: Words that only say where such an element stands, as in top-menu.
PLACES = frozenset("top bottom left right site global".split())
#: Share of a host's pages, and number of them, that a text of the template occurs on at least; fewer pages don't tell it from quotations.
SUPPORT = 0.5
LEAST_PAGES = 4


def _label(tag: str, attributes: str, inside: set[str]) -> tuple[str, bool]:
    """An element's name for its path, and whether it is an aside, given the elements that it is inside of."""
    names = " ".join(v.strip("\"'") for v in NAMES.findall(attributes)).lower() if attributes else ""
    label = ".".join([tag, *(w for w in re.split(r"[^a-z]+", names) if w)]) if names else tag
    if tag in WHOLES:
        return label, False
    # The header of an article has its headline.
    own = tag in ASIDES and not (tag == "header" and "article" in inside)
    named = (set(re.split(r"[^a-z]+", name)) - {""} - PLACES for name in names.split())
    return label, own or any(words and words <= ASIDES for words in named)


def blocks(html: str) -> tuple[list[tuple[str, str]], list[str]]:
    """Text blocks outside of asides, each with the path of its container, and all containers' paths."""
    found, containers, text = [], [], []
    stack = [("", "", False)]  # tag, path, whether inside an aside
    muted = False  # inside a paragraph or the like that is an aside itself

    def close():
        joined = " ".join(unescape("".join(text)).split())
        text.clear()
        if joined:
            found.append((stack[-1][1], joined))

    for raw, end, tag, attributes, words in TOKEN.findall(html):
        if words:
            if not stack[-1][2] and not muted:
                text.append(words)
        elif tag and not raw:
            tag = tag.lower()
            if tag in BLOCKS:
                close()
                label, aside = _label(tag, attributes, {t for t, _, _ in stack}) if not end else (tag, False)
                muted = aside and tag not in CONTAINERS
            elif tag == "br":
                text.append(" ")
            if tag in CONTAINERS:
                if not end:
                    stack.append((tag, f"{stack[-1][1]}/{label}", aside or stack[-1][2]))
                    containers.append(stack[-1][1])
                elif any(tag == t for t, _, _ in stack):
                    while stack.pop()[0] != tag:
                        pass
    close()
    return found, containers


def _node(path: str, text: str = "") -> int:
    """A signed 64-bit name for a container, or for a text in it."""
    return xxhash.xxh3_64_intdigest(f"{path}\0{text}".encode(errors="replace")) - 2**63


def _elements(batches):
    """How often each container, and each text directly in one, occurs on a page."""
    for batch in batches:
        rows = []
        for host, page, html in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            texts, containers = blocks(html)
            rows += [(host, page, _node(path), None, n) for path, n in Counter(["", *containers]).items()]
            rows += [(host, page, _node(path, text), _node(path), n) for (path, text), n in Counter(texts).items()]
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["host", "page", "node", "parent", "n"])


def host_templates(pages: DataFrame) -> DataFrame:
    """The texts of each host's template: columns host, fixed (their names).

    ``pages`` has host, page (a hash) and html. An element's class is told by its number of
    pages and occurrences and by two random projections of its occurrence vector.
    """
    elements = pages.mapInArrow(_elements, "host string, page long, node long, parent long, n long")
    mix = lambda salt: F.sum(F.col("n") * F.pmod(F.xxhash64("page", F.lit(salt)), F.lit(1_000_003)))
    vectors = elements.groupBy("host", "node", "parent").agg(F.count("*").alias("pages"), F.sum("n").alias("times"), mix(1).alias("mix1"), mix(2).alias("mix2"))
    size = pages.groupBy("host").count()
    frequent = vectors.where(F.col("pages") >= LEAST_PAGES).join(size, "host").where(F.col("pages") >= SUPPORT * F.col("count"))
    own_class = Window.partitionBy("host", F.coalesce("parent", "node"), "pages", "times", "mix1", "mix2")
    fixed = frequent.withColumn("with_container", F.max(F.col("parent").isNull()).over(own_class)).where("with_container AND parent IS NOT NULL")
    return fixed.groupBy("host").agg(F.collect_list("node").alias("fixed"))


def extract_articles(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Add ``article``: the page's main text, blocks joined by an empty line.

    Pages with no text but the template's give all text outside of asides. A null
    or empty page gives an empty text.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[^/?#]*//([^/?#]*)", 1)), F.lit(""))
    source = F.coalesce(F.col(html), F.lit(""))
    templates = host_templates(pages.select(host.alias("host"), F.xxhash64(url, html).alias("page"), source.alias("html")))

    @F.arrow_udf("string")
    def article(htmls: pa.Array, fixed: pa.Array) -> pa.Array:
        out = []
        for page, names in zip(htmls, fixed, strict=True):
            texts, names = blocks(page.as_py())[0], set(names.as_py() or ())
            own = [t for path, t in texts if _node(path, t) not in names] if names else []
            out.append("\n\n".join(own or [t for _, t in texts]))
        return pa.array(out, pa.string())

    templates = templates.select(F.col("host").alias("_host"), F.col("fixed").alias("_fixed"))
    return pages.withColumn("_host", host).join(templates, "_host", "left").withColumn("article", article(source, F.col("_fixed"))).drop("_host", "_fixed")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page. Output: page_id, url, text, n_chars."""
    pages = extract_articles(table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("article").alias("text"), F.char_length("article").cast("long").alias("n_chars"))
