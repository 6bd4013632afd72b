"""Main text of web pages, through a wrapper inferred for each host.

Pages of a host come from one template.  All of them are read.  Text that most of
them share stays as it is, other text becomes a slot.  The pages' streams of slots
and shared texts are aligned, in groups that are merged until one expression is
left: what only some pages have becomes an optional group, what a page repeats
becomes a repeated group.  This union-free regular expression is the host's
wrapper.  A page's blocks are then looked up in it by their path and text, in
whatever order they come: the template's own text is left out, and the article is
taken from the slots.
"""

from __future__ import annotations

import html
import json
import re
from collections import defaultdict
from difflib import SequenceMatcher
from functools import lru_cache, reduce
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketpulse.llm.common import read_table, staged

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title)\b.*?(?:</\1\s*>|\Z)"
                    r"|<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|<[!?][^>]*(?:>|\Z)", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)
# Elements that start a block of text, and those of them that hold other blocks.
HOLDERS = set("html body main article section div header footer nav aside form ul ol dl table thead tbody tfoot tr "
              "blockquote figure details dialog fieldset center select button svg iframe object head".split())
BLOCKS = HOLDERS | set("p h1 h2 h3 h4 h5 h6 li dt dd td th pre figcaption caption summary address hr legend option".split())
VOID = {"hr"}
ASIDE = set("nav footer aside form dialog select button svg iframe object head".split())
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|newsletter|subscri\w*|shar(?:e|ing)"
    r"|social|sidebar|related|recommend\w*|menu|nav\w*|breadcrumbs?|comments?|discussion|repl(?:y|ies)|disqus"
    r"|footer|popup|modal|login|signup|alert|toolbar|pagination|contentinfo|complementary|search)(?:$|[\s_-])", re.I)
# Holders of a whole page or article: what they are called says nothing about the text in them.
WHOLE = {"html", "body", "main", "article"}
MAIN_NAMES = re.compile(r"(?:^|[\s_-])(?:article(?:-?body)?|main(?:-?content)?|content|post(?:-?(?:body|content))?|entry(?:-?content)?|story)"
                        r"(?:$|[\s_-])", re.I)
# A slot of an expression or, with its text, a part of the template; group ends are skipped.
NODE = re.compile(r'\)[+?*]|([^\s()"=]+)(?:=("(?:[^"\\]|\\.)*"))?')
# Paths that a smaller part of a host's pages has are known by their tags alone, so that names made for one page do not pile up.
NAMED_PART = 20
STREAMS_AT_ONCE = 64


def slots(page: str) -> list[tuple[str, str, bool]]:
    """The text blocks of a page in order: the path of holders above it, the text, and whether it is all links.

    Inline tags do not break a block.  Scripts, styles and comments are no text;
    a page that breaks off is read to its end.
    """
    out: list[tuple[str, str, bool]] = []
    path: list[tuple[str, str]] = []
    text: list[str] = []
    linked = plain = 0
    in_link, block, at = False, "", 0

    def close() -> None:
        nonlocal linked, plain
        body = " ".join(html.unescape("".join(text)).split())
        if body:
            out.append(("/".join([label for _, label in path] + [block] * bool(block)), body, linked > 0 and not plain))
        text.clear()
        linked = plain = 0

    for m in MARKUP.finditer(page):
        if m.start() > at:
            part = page[at:m.start()]
            text.append(part)
            if not part.isspace():
                linked, plain = linked + in_link, plain + (not in_link)
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "a":
            in_link = not m[2]
        elif tag == "br":
            text.append(" ")
        elif tag in BLOCKS:
            close()
            block = ""
            if tag not in HOLDERS:
                names = " ".join(next(filter(None, n), "") for n in NAMES.findall(m[4]))
                beside = HIDDEN.search(m[4]) or ASIDE_NAMES.search(names)
                block = "" if m[2] or tag in VOID else tag + "!" * bool(beside)
            elif m[2]:
                if any(t == tag for t, _ in path):
                    while path.pop()[0] != tag:
                        pass
            else:
                names = " ".join(next(filter(None, n), "") for n in NAMES.findall(m[4]))
                names = re.sub(r'[\s/()"=]+', ".", names)
                path.append((tag, f"{tag}.{names}" + "!" * bool(HIDDEN.search(m[4])) if m[4].strip() else tag))
    text.append(page[at:])
    plain += bool(page[at:].strip())
    close()
    return out


def folded(stream: list[str]) -> list[str]:
    """A stream with immediate repetitions written once, as a group ``(...)+``; short groups first."""
    for width in (1, 2, 3, 4):
        out, i = [], 0
        while i < len(stream):
            unit, n = stream[i:i + width], 1
            while len(unit) == width and stream[i + n * width:i + (n + 1) * width] == unit:
                n += 1
            if n > 1:
                out.append(unit[0] if width == 1 and unit[0].endswith(")+") else f"({' '.join(unit)})+")
                i += n * width
            else:
                out.append(stream[i])
                i += 1
        stream = out
    return stream


def align(wrapper: list[str], page: list[str]) -> list[str]:
    """The wrapper that also matches ``page``: unmatched stretches of either side become optional."""
    def core(node: str) -> str:
        return re.sub(r"^\((.*)\)[+?*]$", r"\1", node)

    def loose(nodes: list[str]) -> list[str]:
        return [n if n[-2:] in (")?", ")*") else f"({core(n)})*" if n.endswith(")+") else f"({n})?" for n in nodes]

    out: list[str] = []
    match = SequenceMatcher(None, [core(n) for n in wrapper], [core(n) for n in page], autojunk=False)
    for what, a, b, c, d in match.get_opcodes():
        if what == "equal":
            for old, new in zip(wrapper[a:b], page[c:d], strict=True):
                ends = {n[-1] for n in (old, new) if n[-2:-1] == ")"}
                many, none = ends & {"+", "*"}, ends & {"?", "*"}
                out.append(f"({core(old)}){'*' if many and none else '+' if many else '?'}" if ends else old)
        else:
            out += loose(wrapper[a:b]) + loose(page[c:d])
    return out


def gathered(nodes: list[str]) -> list[str]:
    """The expression with every slot and text in it once.

    The stretch between two places of a node becomes a repeated group of all that
    stands there, in any order.  So an expression is never longer than the number
    of different nodes, however many pages it was merged from.
    """
    parts = [{m[0] for m in NODE.finditer(node) if m[1]} for node in nodes]
    last = {part: i for i, own in enumerate(parts) for part in own}
    out, start = [], 0
    while start < len(nodes):
        end = at = start
        while at <= end:
            end = max([end, *(last[part] for part in parts[at])])
            at += 1
        if end > start:
            must = any(node[-2:] not in (")?", ")*") for node in nodes[start:end + 1])
            out.append(f"({' '.join(f'({part})?' for part in sorted(set().union(*parts[start:end + 1])))}){'+' if must else '*'}")
        else:
            out.append(nodes[start])
        start = end + 1
    return out


@lru_cache(100_000)
def is_aside(path: str) -> bool:
    """Whether a holder on the path marks text beside the article."""
    inside = False
    for label in path.split("/"):
        tag, _, names = label.partition(".")
        if (tag in ASIDE or label.endswith("!") or (tag not in WHOLE and ASIDE_NAMES.search(names.replace(".", " ")))
                or (tag == "header" and not inside)):
            return True
        inside |= tag in ("article", "main")
    return False


@lru_cache(100_000)
def is_main(path: str) -> bool:
    return any(label.partition(".")[0] in ("article", "main") or MAIN_NAMES.search(label.partition(".")[2].replace(".", " "))
               for label in path.split("/"))


def by_tags(path: str) -> str:
    """The path without the names of its holders."""
    return "/".join(label.partition(".")[0] for label in path.split("/")) + "!" * is_aside(path)


def number(item: str) -> int:
    """64 bits that stand for a path or a text at its path."""
    return int.from_bytes(blake2b(item.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def sheet(page: str) -> dict | None:
    """What a page tells about its host: its different texts beside menus and the like, with their lengths, and its paths (length 0)."""
    found = slots(page)
    if not found:
        return None
    texts = {f"{path}={text}": len(text) for path, text, _ in found if not is_aside(path)}
    items = texts | {path: 0 for path, _, _ in found}
    numbers = {number(item): size for item, size in items.items()}
    return {"id": number(" ".join(map(str, sorted(numbers)))), "chars": sum(texts.values()),
            "marked": any(is_main(path) and not is_aside(path) for path, _, _ in found),
            "items": [{"item": item, "size": size} for item, size in numbers.items()]}


def stream(page: str, shared: set[int]) -> list[str]:
    """The page's own expression: shared texts as they are, other text as slots; ``/a`` ends a slot that is all link."""
    nodes = []
    for path, text, linked in slots(page):
        if not is_aside(path) and number(f"{path}={text}") in shared:
            nodes.append(f"{path}={json.dumps(text, ensure_ascii=False)}")
        else:
            nodes.append((path if number(path) in shared else by_tags(path)) + "/a" * linked)
    return gathered(folded(nodes))


def article(page: str | None, template: set[tuple[str, str]], known: set[str], told: bool) -> str:
    """The article's blocks, one to a line: those in marked slots if the page marks its article, otherwise all beside menus and the like.

    A block that is all link belongs to the article if other pages have plain text
    in its slot.  Where the pages cannot tell the template from the article, it
    must stand between other text of its slot.
    """
    found = slots(page or "")
    marked = [text for path, text, _ in found if is_main(path) and not is_aside(path)]
    if marked:
        return "\n".join(marked)
    found = [block for block in found if not is_aside(block[0]) and block[:2] not in template]
    plain: dict[str, list[int]] = defaultdict(list)
    for n, (path, _, linked) in enumerate(found):
        if not linked:
            plain[path].append(n)

    def belongs(n: int, path: str) -> bool:
        if told:
            return path in plain or (path if path in known or f"{path}/a" in known else by_tags(path)) in known
        return path in plain and plain[path][0] < n < plain[path][-1]

    return "\n".join(text for n, (path, text, linked) in enumerate(found) if not linked or belongs(n, path))


def shared_items(pages: DataFrame) -> DataFrame:
    """``host``, ``told``, ``shared``: the numbers of the template's texts and of the usual paths, counted over all pages.

    The template's are the texts that more than half of the telling pages have at
    the same path.  From the longest page to the shortest, a page tells if at least
    half of its text is on no page before it; others are copies, not one template
    with another article.  ``told`` is whether more than one page tells and the
    host does not mark its articles.
    """
    @F.arrow_udf("struct<id: bigint, chars: bigint, marked: boolean, items: array<struct<item: bigint, size: int>>>")
    def read(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("id", pa.int64()), ("chars", pa.int64()), ("marked", pa.bool_()),
                          ("items", pa.list_(pa.struct([("item", pa.int64()), ("size", pa.int32())])))])
        return pa.array([sheet(t.as_py() or "") for t in texts], kind)

    # Filtered only once written: a filter on the result of a function would call it twice for every page.
    sheets = staged(pages.select("host", read("page").alias("sheet")).select("host", "sheet.*")
                    .dropDuplicates(["host", "id"]), "sheets").where("id is not null")
    first = (sheets.selectExpr("host", "struct(chars, id) page", "inline(items)").where("size > 0")
             .groupBy("host", "item").agg(F.max("page").alias("page"), F.max("size").alias("size")))
    telling = staged(first.groupBy("host", "page").agg(F.sum("size").alias("new")).where("2 * new >= page.chars")
                     .selectExpr("host", "page.id id", "true tells"), "telling")
    hosts = staged(sheets.groupBy("host").agg(F.count("*").alias("pages"), F.max("marked").alias("marked"))
                   .join(telling.groupBy("host").agg(F.count("*").alias("telling")), "host", "left"), "hosts")
    counts = (sheets.join(telling, ["host", "id"], "left").selectExpr("host", "tells", "inline(items)").where("size = 0 or tells")
              .groupBy("host", "item", (F.col("size") > 0).alias("is_text")).agg(F.count("*").alias("n")).where("n > 1 or not is_text"))
    usual = F.when(F.col("is_text"), 2 * F.col("n") > F.col("telling")).otherwise(NAMED_PART * F.col("n") >= F.col("pages"))
    items = counts.join(hosts, "host").where(usual).groupBy("host").agg(F.collect_list("item").alias("shared"))
    return hosts.selectExpr("host", "coalesce(telling, 0) > 1 and not marked told").join(items, "host", "left")


def with_host(pages: DataFrame, facts: DataFrame, size, broadcast_bytes: int) -> DataFrame:
    """Every page with the facts of its host; they travel to the pages while all of them take less than ``broadcast_bytes``."""
    total = facts.agg(F.sum(size + F.octet_length("host") + 64)).first()[0] or 0
    return pages.join(F.broadcast(facts) if total < broadcast_bytes else facts, "host", "left")


def host_wrappers(pages: DataFrame, url: str, page: str, broadcast_bytes: int = 32 << 20) -> DataFrame:
    """``host``, ``told`` and ``wrapper``, the expression that all pages of the host were merged into."""
    rows = pages.select(host_of(url).alias("host"), F.col(page).alias("page")).where("page is not null")
    shared = staged(shared_items(rows), "shared")

    @F.arrow_udf("string")
    def read(texts: pa.Array, found: pa.Array) -> pa.Array:
        sets: dict[tuple, set[int]] = {}
        out = []
        for text, items in zip(texts, found, strict=True):
            key = tuple(items.as_py() or ())
            out.append("\n".join(stream(text.as_py(), sets.setdefault(key, set(key)))))
        return pa.array(out, pa.string())

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        streams = [text.split("\n") for text in sorted(group["wrapper"])]
        one = reduce(lambda wrapper, other: gathered(align(wrapper, other)), streams)
        return group[["host", "told"]].iloc[:1].assign(wrapper="\n".join(one))

    merged = staged(with_host(rows, shared, 8 * F.size("shared"), broadcast_bytes)
                    .select("host", "told", read("page", "shared").alias("wrapper")).distinct(), "streams").where("wrapper != ''")
    while (most := merged.groupBy("host").count().agg(F.max("count")).first()[0] or 0) > 1:
        part = F.pmod(F.xxhash64("wrapper"), F.lit(-(-most // STREAMS_AT_ONCE)))
        merged = staged(merged.groupBy("host", part.alias("part")).applyInPandas(merge, merged.schema), "streams")
    return merged


def host_of(url: str):
    return F.lower(F.coalesce(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.\-]*://([^/?#]*)", 1), F.lit("")))


def extract_articles(pages: DataFrame, key: str, url: str, page: str, broadcast_bytes: int = 32 << 20) -> DataFrame:
    """The main text of every page.

    Returns ``key``, ``url``, ``text`` (blocks joined by line ends, empty if there
    is none) and ``n_chars``.  Null pages are empty; pages without a host share a
    wrapper; keys may repeat.  Wrappers travel to the pages as long as all of them
    take less than ``broadcast_bytes``, otherwise both are shuffled by host.
    """
    wrappers = host_wrappers(pages, url, page, broadcast_bytes)

    @F.arrow_udf("string")
    def read(texts: pa.Array, found: pa.Array, told: pa.Array) -> pa.Array:
        sets: dict[str, tuple[set[tuple[str, str]], set[str]]] = {}
        out = []
        for text, wrapper, tells in zip(texts, found.to_pylist(), told.to_pylist(), strict=True):
            if wrapper not in sets:
                nodes = [m.groups() for m in NODE.finditer(wrapper or "") if m[1]]
                sets[wrapper] = {(path, json.loads(t)) for path, t in nodes if t}, {path for path, t in nodes if not t}
            template, known = sets[wrapper]
            out.append(article(text.as_py(), template, known, bool(tells)))
        return pa.array(out, pa.string())

    rows = with_host(pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(page).alias("page"), host_of(url).alias("host")),
                     wrappers, F.octet_length("wrapper"), broadcast_bytes).withColumn("text", read("page", "wrapper", "told"))
    return rows.select(F.col("key").alias(key), F.col("url").alias(url), "text",
                       F.length("text").cast("bigint").alias("n_chars"))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all landed web pages."""
    return extract_articles(read_table(spark, root, "pages"), "page_id", "url", "html")
