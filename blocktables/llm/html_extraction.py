"""Main text of web pages by tag-path ratios.

The text of a page is gathered in blocks, and blocks with the same path of tags from the root belong
together: all paragraphs of an article share one path, however short some of them are. Text length
and punctuation per block of a path are smoothed over neighbouring paths and fused to one score; the
paths above a threshold, and what stands beside them in the same container, are the content.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blocktables.llm.words import slices
from blocktables.tables import read_table

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:[\s=/]|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)
_PUNCTUATION = re.compile(r"[.,;:!?。、，；：！？]")

#: Elements inside a line of text; every other element starts and ends a block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rt rp s samp small span strike strong sub sup time tt u var wbr".split()) | set(
    "math semantics mrow mi mn mo ms mtext mfrac msqrt mroot msup msub msubsup munder mover munderover mtable mtr mtd mstyle mspace mpadded mfenced".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is no markup, and never part of a text.
RAW = set("script style textarea title noscript template iframe svg object annotation annotation-xml".split())
#: Elements around a text that are no part of it.
BESIDE = set("nav footer aside button select dialog menu".split())
#: Words in a class, id or role that mark menus, adverts, notices, comments and the like.
BESIDE_NAMES = set("""ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent
contentinfo cookie cookies copyright disqus footer form masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo
promotion recommended related replies respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget""".split())
#: Of these, the ones that never name a layout around the text. Their elements can hold more prose than a short article.
NEVER_AROUND = set("comment comments consent cookie cookies disqus replies respond".split())
#: Marked elements are taken for a layout if less than this share of the prose stands outside them.
LEAST_OUTSIDE = 0.1
#: An opening tag (or any block, for p) ends an open element of these kinds.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = set("ul ol dl table article section main div body html blockquote".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Elements nested deeper are read as if they stood side by side, as browsers do.
DEEPEST = 512


def _blocks(html: str) -> Iterator[tuple[tuple[str, ...], str, tuple[int, ...], int]]:
    """Path, text, marked elements around it, and characters in links, of every block that can be content, in page order.

    An element is marked, by its place in the page, if its names or its tag say that it stands beside the content, though
    it can also be a layout around it.
    """
    # Tag, name in the path, place if marked or else -1; and whether it or an element around it is beside the content, in an article and in a link.
    stack: list[tuple[str, str, int, bool, bool, bool]] = []
    parts: list[str] = []
    linked, at, last = 0, 0, html.rfind(">")
    html = html[:last + 1] + html[last + 1:].split("<!--", 1)[0]

    def block():
        text = " ".join("".join(parts).split())
        parts.clear()
        if text and not (stack and stack[-1][3]):
            yield tuple(x[1] for x in stack if x[0] not in INLINE), text, tuple(x[2] for x in stack if x[2] >= 0), linked

    def add(text: str):
        nonlocal linked
        text = unescape(text)
        parts.append(text)
        linked += len(text.strip()) if stack and stack[-1][5] else 0

    while at < len(html):
        m = _TAG.search(html, at) if at <= last else None
        add(html[at:m.start() if m else len(html)])
        if not m:
            break
        at = m.end()
        closing, tag, rest = m.group(1, 2, 3) if m[2] else m.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if tag in RAW and not closing:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at) if not rest.endswith("/") else None
            at = end.end() if end else at if rest.endswith("/") else len(html)
            continue
        if tag == "br":
            parts.append(" ")
            continue
        if tag not in INLINE:
            yield from block()
            linked = 0
        if closing:
            k = next((k for k in range(len(stack) - 1, -1, -1) if stack[k][0] == tag), None)
            if k is not None:
                del stack[k:]
            continue
        ends = CLOSES.get(tag, set()) | ({"p"} if tag not in INLINE else set())
        for k in range(len(stack) - 1, -1, -1):
            if stack[k][0] in ends:
                del stack[k:]
            elif stack[k][0] in SCOPES:
                break
        if tag in VOID:
            continue
        given = [(kind.lower(), "".join(x).lower()) for kind, *x in _NAMES.findall(rest)] if rest else []
        names = [n for _, x in given for n in re.split(r"[^a-z]+", x) if n]
        # An id can be made from a heading's words, such as related-work, and then says nothing about its place.
        telling = [n for kind, x in given for own in [[n for n in re.split(r"[^a-z]+", x) if n]] for n in own if kind != "id" or BESIDE_NAMES.issuperset(own)]
        above = stack[-1] if stack else ("", "", -1, False, False, False)
        beside = tag in BESIDE or not NEVER_AROUND.isdisjoint(name for _, x in given for name in x.split()) or bool(
            rest and _HIDDEN.search(rest)) or not above[4] and (tag == "header" or "header" in names)
        marked = tag == "form" or tag not in HEADINGS and not BESIDE_NAMES.isdisjoint(telling)
        can_be = tag not in ("html", "body", "article", "main")
        if len(stack) >= DEEPEST:
            above = stack[DEEPEST - 2]
            del stack[DEEPEST - 1:]
        stack.append((tag, ".".join([tag, *names[:1]]), at if marked and can_be else -1, above[3] or beside and can_be,
                      above[4] or tag in ("article", "main"), above[5] or tag == "a"))
    yield from block()


def _layouts(blocks: list[tuple[tuple[str, ...], str, tuple[int, ...], int]]) -> set[int]:
    """The marked elements that are a layout around the content, as hardly any prose stands outside them."""
    # Labels and menus have no punctuation. If the page has an article or main element, its content is in there.
    prose = [(path, marks, len(text) - links) for path, text, marks, links in blocks if links < len(text) and _PUNCTUATION.search(text)]
    prose = [x for x in prose if any(name.split(".")[0] in ("article", "main") for name in x[0])] or prose
    total, layouts = sum(n for _, _, n in prose), set()
    while True:
        inside: dict[int, int] = {}
        for _, marks, n in prose:
            outermost = next((m for m in marks if m not in layouts), -1)
            inside[outermost] = inside.get(outermost, 0) + n
        if not total or inside.pop(-1, 0) >= LEAST_OUTSIDE * total:
            return layouts
        layouts.add(max(inside, key=inside.get))


def main_text(html: str | None) -> str:
    """The content blocks of a page, joined by empty lines; empty if there are none."""
    found = list(_blocks(html or ""))
    layouts = _layouts(found) if any(marks for _, _, marks, _ in found) else set()
    blocks = [(path, text, links) for path, text, marks, links in found if layouts.issuperset(marks)]
    if not blocks:
        return ""
    paths = list(dict.fromkeys(path for path, _, _ in blocks))
    number = {path: k for k, path in enumerate(paths)}
    count, chars, signs, links = np.zeros((4, len(paths)))
    for path, text, linked in blocks:
        k = number[path]
        count[k] += 1
        chars[k] += len(text)
        signs[k] += len(_PUNCTUATION.findall(text))
        links[k] += linked
    smooth = lambda x: np.convolve(np.pad(x, 1, mode="edge"), [0.25, 0.5, 0.25], mode="valid")
    prose = np.maximum(0, 1 - links / np.maximum(chars, 1))
    score = smooth(chars * prose / count) * (1 + smooth(signs * prose / count))
    best = max(range(len(paths)), key=lambda k: (score[k] * chars[k] * prose[k], chars[k]))
    # The container is the innermost article or main element around the best path, or else its parent.
    around = [k for k, name in enumerate(paths[best]) if name.split(".")[0] in ("article", "main")]
    container = paths[best][:around[-1] + 1] if around else paths[best][:-1]
    # All of an article belongs to it, also headings and sources that are links. Elsewhere links are menus.
    keep = {path for k, path in enumerate(paths) if k == best or (around or prose[k] > 0.5) and (
        path[:len(container)] == container or not around and score[k] >= score[best] / 4)}
    return "\n\n".join(text for path, text, _ in blocks if path in keep)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        texts = [main_text(x) for x in batch["html"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["id"], batch["url"], pa.array(texts, pa.string()), pa.array([len(x) for x in texts], pa.int64())],
                                         ["id", "url", "text", "n_chars"])


def extract_text(pages: DataFrame, id_column: str = "page_id", url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Per page: id, url, `text` and `n_chars`. Null or empty pages, and pages without content, have an empty text.

    Rows are read one by one, so repeated rows have equal results. Other columns are ignored.
    """
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).cast("string").alias("url"), F.col(html_column).cast("string").alias("html"))
    return rows.mapInArrow(_extract, "id long, url string, text string, n_chars long").withColumnsRenamed({"id": id_column, "url": url_column})


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every row of the `pages` table."""
    return extract_text(read_table(spark, tables, "pages"))
