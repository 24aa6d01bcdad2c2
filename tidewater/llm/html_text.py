"""Main text of web pages, by deducing each host's page template.

Pages of one host come from one or several templates.  On each page, the innermost
element that holds most of the text is the core, and the widest one around it that adds
text but no menus or the like may be the article.  Pages with the same such element share a
layout.  Within a layout, tags with equal occurrence vectors (how often a tag is on each
page) form a class.  The class of the page itself, whose tags are once on every page, is the
layout's frame; the classes of tags on fewer pages nest in it.  The article elements of a host
are those in the frames of enough of its pages, and a page's text is all text in the slots
within them.  Menus, adverts and other furniture are told by their tags, classes, ids and
roles; a paragraph or list item within an article only if the host's template repeats it.

An occurrence vector is held as one number, the sum of a hash of each page and count, so
only one row per host, layout and tag is gathered, never a host's pages.

Defined results: a null or empty page, or one without text, gives an empty text;
a page that lacks its host's article elements gives all its text but furniture;
pages without a host in their address count as one host.
"""

from __future__ import annotations

import html
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.shared import staged
from tidewater.llm.url_rules import url_host

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^'\">])*)>", re.S | re.I)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
# Elements, and whole class names, ids and roles, that mark page furniture.
FURNITURE = set("head title nav header footer aside form button select iframe svg".split())
FURNITURE_NAMES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments cookie cookies footer "
    "header menu nav navbar navigation newsletter notice notices popup promo related share sidebar social sponsored "
    "subscribe site-header site-footer main-menu main-navigation cookie-notice cookie-banner related-posts".split())
UNSEEN = set("head title button select iframe svg".split())  # never text of the page
# Furniture that also stands within articles, and so doesn't tell where one ends.
WITHIN_ARTICLES = set("ad ads advert advertisement adverts header newsletter notice notices popup promo share social "
                      "sponsored subscribe".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo br cite code data dfn em font i img kbd label mark q s samp small span strong sub sup "
             "time tt u var wbr".split())
# Start tags that end an open p; groups whose members end each other; elements that such an end stays within.
ENDS_P = set("address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
             "header hgroup hr li dt dd main menu nav ol p pre section table ul".split())
SIBLINGS = {name: set(group.split()) for group in ("li", "dt dd", "td th", "tr", "thead tbody tfoot", "option")
            for name in group.split()}
SCOPE = set("html body main article section nav aside header footer form fieldset figure blockquote ul ol menu dl table "
            "select".split())
IN_HEAD = set("title base link meta".split())
TEXTS = ("p", "li")
LEAST_SHARE = 0.05  # of a host's pages that a tag of its template is on
SHARES = 64  # tasks that a host's pages are dealt over
DEEPEST = 512  # as in browsers; deeper elements stand beside each other


class Element:
    """An element of a page.

    ``size`` is the text inside it, without that of links; ``lost`` is the part of it in
    skipped furniture, and ``around`` counts the furniture that stands outside articles.
    """

    __slots__ = ("name", "token", "parent", "size", "skipped", "lost", "around")

    def __init__(self, name: str, token: str, parent: Element | None):
        self.name, self.token, self.parent = name, token, parent
        self.size, self.skipped, self.lost, self.around = 0, False, 0, 0


def element_token(name: str, attributes: str) -> str:
    """Element name, then its class names, ids and roles without digits, sorted."""
    if "=" not in attributes:
        return name
    marks = {re.sub(r"\d+", "", word) for value in NAMED.findall(attributes) for word in value.strip("\"'").lower().split()}
    return " ".join([name, *sorted(marks - {""})])


def close_element(opened: list[Element], name: str) -> None:
    """End the innermost open element of this name; a stray end tag never ends an article around it."""
    for k in range(len(opened) - 1, 0, -1):
        if opened[k].name == name:
            del opened[k:]
            return
        if opened[k].name in ("article", "main") and name not in ("article", "main"):
            return


def end_implied(opened: list[Element], name: str) -> None:
    """End what HTML ends by itself where a ``name`` element starts: a head, p, li, table cell and the like."""
    if opened[-1].name == "head" and name not in IN_HEAD:
        opened.pop()
    if name in ENDS_P:
        k = len(opened) - 1
        while opened[k].name in INLINE:
            k -= 1
        if opened[k].name == "p":
            del opened[k:]
    if name in SIBLINGS:
        k = len(opened) - 1
        while k and opened[k].name not in SCOPE and opened[k].name not in SIBLINGS[name]:
            k -= 1
        if opened[k].name in SIBLINGS[name]:
            del opened[k:]


def parse_page(page: str) -> tuple[list[Element], list[tuple[Element, str | None]]]:
    """Elements in page order, the page itself first, and (element, text); None for text ends a line."""
    root = Element("", "", None)
    elements, flow, opened = [root], [], [root]
    at = links = 0
    for match in MARKUP.finditer(page):
        if match.start() > at:
            text = page[at:match.start()]
            flow.append((opened[-1], text))
            if not links:
                opened[-1].size += len(text.strip())
        at = match.end()
        if not match[3]:
            continue
        name = match[3].lower()
        if name == "a":
            links = 0 if match[2] else 1
        elif name not in INLINE:
            links = 0
        if match[2]:
            if name not in ("html", "body"):
                if name not in INLINE:
                    flow.append((opened[-1], None))
                close_element(opened, name)
        else:
            if name not in INLINE:
                end_implied(opened, name)
                flow.append((opened[-1], None))
            if name == "br":
                flow.append((opened[-1], " "))
            if name not in VOID and not (name == "svg" and match[4].endswith("/")):
                if len(opened) > DEEPEST:
                    opened.pop()
                opened.append(Element(name, element_token(name, match[4]), opened[-1]))
                elements.append(opened[-1])
    if at < len(page):
        flow.append((opened[-1], page[at:]))
        opened[-1].size += len(page[at:].strip())
    for element in reversed(elements[1:]):
        element.parent.size += element.size
    return elements, flow


def is_furniture(element: Element, in_article: bool) -> bool:
    name = element.name
    if name in ("", "html", "body") or name in HEADINGS:
        return False
    marks = FURNITURE_NAMES.intersection(element.token.split()[1:]) if " " in element.token else set()
    if in_article:
        return name in FURNITURE and name != "header" or bool(marks - {"header"})
    return name in FURNITURE or bool(marks)


def is_named_text(element: Element) -> bool:
    """A paragraph or list item with a name of page furniture: a notice, or just text about one."""
    return element.name in TEXTS and not FURNITURE_NAMES.isdisjoint(element.token.split()[1:])


def skip_furniture(elements: list[Element], articles: frozenset[str], repeated: frozenset[str] | None = None) -> None:
    """Mark furniture and all inside it, but nothing that holds the article.

    On a page without an article, nothing that holds most of its text is marked.  ``repeated``
    are the paragraphs and list items that the host's template repeats, where that is known;
    others within an article are its text, whatever their names.
    """
    found = [e for e in elements if e.size and (e.name == "article" or e.token in articles)]
    holding = set()
    if found:
        largest = max(e.size for e in found)
        for element in found:
            while element and 2 * element.size >= largest and element not in holding:
                holding.add(element)
                element = element.parent
    else:
        holding = {e for e in elements if 2 * e.size > elements[0].size}
    within = set()
    for element in elements[1:]:
        if element.parent in within or element.name in ("article", "main") or (
                element.token in articles and element.name not in ("html", "body")):
            within.add(element)
        element.skipped = element.parent.skipped or element.name in UNSEEN or (
            element not in holding and is_furniture(element, element.parent in within)
            and not (repeated is not None and element.parent in within and is_named_text(element) and element.token not in repeated))


def article_elements(elements: list[Element]) -> list[Element]:
    """Elements that may be the page's article, widest first; none where that is the whole page.

    The innermost element with 80% of the text is the core, or the ``article`` around it.
    All elements around it that add no menus, sidebars and the like belong to it.
    """
    for element in reversed(elements[1:]):
        parent = element.parent
        if not element.skipped:
            parent.lost += element.lost
            parent.around += element.around
        elif not parent.skipped:
            parent.lost += element.size
            parent.around += element.name in ("nav", "footer", "aside") or not FURNITURE_NAMES.isdisjoint(
                set(element.token.split()[1:]) - WITHIN_ARTICLES)
    text = elements[0].size - elements[0].lost
    holders = [e for e in elements[1:] if text and not e.skipped and e.name not in INLINE and e.name not in TEXTS
               and 5 * (e.size - e.lost) >= 4 * text]
    if not holders:
        return []
    names = [e.name for e in holders]
    first = next((names.index(name) for name in ("article", "main") if name in names), len(names) - 1)
    while first and holders[first - 1].around == holders[first].around:
        first -= 1
    if names[first] in ("html", "body"):
        # Other elements beside the article aren't part of it; paragraphs and bare text of the page are.
        first = next((k for k, name in enumerate(names) if name not in ("html", "body")), len(names))
        around = holders[first - 1]
        beside = sum(e.size for e in elements[1:] if e.parent is around and e.name not in TEXTS and e.name not in INLINE)
        if around.size > beside:
            return []
    return holders[first:]


def template_tokens(page: str | None) -> list[dict]:
    """Per tag of a page: how often it occurs, and whether it may be the article; an empty tag stands for the page."""
    elements, _ = parse_page(page or "")
    skip_furniture(elements, frozenset())
    count = Counter(e.token for e in elements if is_named_text(e) or not (e.skipped or e.name in INLINE or e.name in TEXTS))
    found = {element.token for element in article_elements(elements)}
    return [{"token": token, "count": n, "article": token in found} for token, n in count.items()]


def main_text(page: str | None, *article: str | None, repeated: frozenset[str] | None = None) -> str:
    """Text blocks inside the ``article`` elements (or all, where the page has no text in them), one a line."""
    articles = frozenset(filter(None, article))
    elements, flow = parse_page(page or "")
    skip_furniture(elements, articles, repeated)
    chosen = set()
    for element in elements[1:]:
        if not element.skipped and (element.token in articles or element.parent in chosen):
            chosen.add(element)
    if chosen and all(element.name != "h1" for element in chosen):
        chosen |= title_before(elements, chosen)
    return (lines(flow, chosen) if chosen else "") or lines(flow, {e for e in elements if not e.skipped})


def title_before(elements: list[Element], chosen: set[Element]) -> set[Element]:
    """The title nearest before the article, and what stands between them, such as a lead."""
    first = next(k for k, element in enumerate(elements) if element in chosen)
    titles = [k for k in range(first) if elements[k].name == "h1" and not elements[k].skipped]
    around, element = set(), elements[first].parent
    while element:
        around.add(element)
        element = element.parent
    return {e for e in elements[titles[-1]:first] if not e.skipped and e not in around} if titles else set()


def lines(flow: list[tuple[Element, str | None]], chosen: set[Element]) -> str:
    blocks, block = [], []
    for element, text in flow:
        if element in chosen:
            if text is None:
                blocks.append("".join(block))
                block = []
            else:
                block.append(text)
    blocks.append("".join(block))
    clean = (" ".join(html.unescape(part).split()) for part in blocks)
    return "\n".join(part for part in clean if part)


TOKENS_DDL = "array<struct<token:string,count:int,article:boolean>>"


def _tokens():
    kind = pa.list_(pa.struct([("token", pa.string()), ("count", pa.int32()), ("article", pa.bool_())]))

    @F.arrow_udf(TOKENS_DDL)
    def tokens(pages: pa.Array) -> pa.Array:
        return pa.array([template_tokens(page) for page in pages.to_pylist()], kind)

    return tokens


def _extract():
    @F.arrow_udf("string")
    def extract(pages: pa.Array, articles: pa.Array, repeated: pa.Array) -> pa.Array:
        rows = zip(pages.to_pylist(), articles.to_pylist(), repeated.to_pylist())
        return pa.array([main_text(page, *(found or ()), repeated=None if texts is None else frozenset(texts))
                         for page, found, texts in rows], pa.string())

    return extract


def template_classes(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(host, layout, pages, tags, frame): classes of tags with equal occurrence vectors, and the pages they are on.

    ``tags`` are (token, holding), ``holding`` the pages where the tag may be the article.
    ``frame`` marks the class of the page itself, in which all others of the layout nest.
    """
    found = pages.where(F.length(html_col) > 0).select(
        url_host(F.col(url_col)).alias("host"), F.xxhash64(url_col, html_col).alias("page"), _tokens()(html_col).alias("tokens"))
    # The widest element that may be the article, and how many of its kind are on the page.
    widest = F.get(F.filter("tokens", lambda t: t["article"]), F.lit(0))
    rows = found.select("host", "page", F.struct(widest["token"], widest["count"]).alias("layout"), F.explode("tokens").alias("t"))
    tags = rows.groupBy("host", "layout", "t.token").agg(
        F.count("*").alias("pages"), F.count_if("t.article").alias("holding"),
        F.sum(F.pmod(F.xxhash64("page", "t.count"), F.lit(1 << 31))).alias("vector"))
    return tags.groupBy("host", "layout", "pages", "vector").agg(
        F.collect_list(F.struct("token", "holding")).alias("tags"), F.max(F.col("token") == "").alias("frame")).drop("vector")


def host_templates(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(host, articles, repeated): the elements that hold each host's main text, and texts that its template repeats.

    ``repeated`` is null for a host with one page, which shows no repetition.
    """
    tags = template_classes(pages, url_col, html_col).select("host", "pages", "frame", F.inline("tags"))
    totals = staged(tags.groupBy("host", "token").agg(
        F.sum("pages").alias("pages"), F.sum("holding").alias("holding"),
        F.sum(F.when(F.col("frame"), F.col("pages")).otherwise(0)).alias("framed")), "page-tags")
    hosts = totals.where("token = ''").select("host", F.col("pages").alias("all"))
    likely = totals.join(hosts, "host").where(F.col("pages") >= LEAST_SHARE * F.col("all"))
    is_article = (F.col("token") != "") & (2 * F.col("framed") >= F.col("pages")) & (2 * F.col("holding") >= F.col("pages"))
    is_text = F.split("token", " ")[0].isin(*TEXTS) & (F.col("pages") > 1)
    return likely.groupBy("host").agg(
        F.sort_array(F.collect_list(F.when(is_article, F.col("token")))).alias("articles"),
        F.when(F.max("all") > 1, F.collect_list(F.when(is_text, F.col("token")))).alias("repeated"))


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Add ``text`` and ``n_chars`` to every page (replacing columns of these names)."""
    # Each host is dealt over SHARES tasks, since one may hold a large part of all pages.  Written
    # first, the templates have a known size, and Spark need not shuffle the pages where they are few.
    templates = staged(host_templates(pages, url_col, html_col), "page-templates").select(
        F.col("host").alias("its_host"), "articles", "repeated",
        F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("its_share"))
    dealt_by = [F.col(name) for name, kind in pages.dtypes if "map<" not in kind and "variant" not in kind]
    rows = pages.select(F.struct("*").alias("page"), url_host(F.col(url_col)).alias("host"), F.col(html_col).alias("html"),
                        F.pmod(F.xxhash64(*dealt_by), F.lit(SHARES)).cast("int").alias("share"))
    same = (F.col("host") == F.col("its_host")) & (F.col("share") == F.col("its_share"))
    found = rows.join(templates, same, "left").withColumn("text", _extract()("html", "articles", "repeated"))
    kept = [F.col("page").getField(name).alias(name) for name in pages.columns if name not in ("text", "n_chars")]
    return found.select(*kept, "text", F.length("text").cast("bigint").alias("n_chars"))
