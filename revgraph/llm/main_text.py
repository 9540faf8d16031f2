"""The main text of web pages, by two passes of rules over text blocks.

A page is cut into blocks at its block-level tags.  The first pass judges each
block by its share of stop words, its length and its share of linked text.  Short or
otherwise unclear blocks stay open; the second pass gives them the label of their
nearest decided neighbours.  Menus, notices, comments and the like are left out by
their tags and class names before any rule applies.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from revgraph.llm.tables import read_table

#: Blocks with more linked text are lists of links; sentences of an article may hold many links.
LINKED_SHARE, LINKED_IN_ARTICLE = 0.33, 0.8
SHORT_CHARS = 70
STOP_WORD_SHARE, FEW_STOP_WORDS = 0.12, 0.05

#: Common function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his in is it its not of on or she that
the their they this to was were which with you
als am auch auf aus bei das dem den der des die ein eine einen er es für hat ich im ist mit nach
nicht oder sich sie sind und von war wie wir zu zum zur über
au aux avec ce cette dans de du elle en est et il la le les leur ne nous ou par pas pour qui que
se son sont sur un une
al como con del el esta fue las lo los más no para pero por sin su sus una y
""".split())

#: Tags that end one block and begin another.
BLOCK_TAGS = frozenset("""
address article aside blockquote body button caption center dd details dialog div dl dt fieldset
figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol
option p pre section select summary table tbody td tfoot th thead title tr ul
""".split())

#: Elements whose text never belongs to the article.
LEFT_OUT = frozenset("""
aside button dialog footer head menu nav select title
""".split())

#: Words in class, id or role that mark a part beside the article.
SIDE_WORD = re.compile(
    r"ads?|advert[a-z]*|banner|breadcrumbs?|comments?|consent|contentinfo|cookies?|disqus|footer|"
    r"menu|modal|nav[a-z]*|newsletter|notice|pagination|popup|promo[a-z]*|related|replies|share|"
    r"sharing|sidebar|social|sponsor[a-z]*|subscribe|widget")
#: Words that may stand beside those in one name; any other gives the name another sense,
#: as in "no-sidebar" or "related-work".
NEUTRAL_WORDS = frozenset("""
area articles bar block bottom box buttons container footer global group header icons inner item
left links list main media page post posts primary right secondary section site slot stories text
thread top wrap wrapper x
""".split())
_NAMES = re.compile(
    r"(?<![\w-])(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", re.I)

_MARKUP = re.compile(r"""
    <!--.*?(?:-->|\Z)
  | <(script|style|template|noscript|iframe|textarea|svg|object)\b.*?(?:</\1\s*>|\Z)
  | <(?P<end>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<rest>(?:[^<>"']|"[^"<]*"|'[^'<]*')*+)>
  | </?[a-z!?][^>]*(?:>|\Z)
""", re.S | re.I | re.X)
_WORD = re.compile(r"\w+")


@dataclass
class Block:
    """The text of one block, and how many of its characters are linked."""

    in_article: bool
    in_form: bool = False
    parts: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def is_side_name(name: str) -> bool:
    """Whether a whole class name, id or role stands for a part beside the article."""
    words = [w for w in re.split("[^a-z]+", name.lower()) if w]
    side = [bool(SIDE_WORD.fullmatch(w)) for w in words]
    return any(side) and all(s or w in NEUTRAL_WORDS for s, w in zip(side, words))


def is_side_part(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether an element's names mark it; ids of headings and of an article's sections are topics."""
    topics = re.fullmatch("h[1-6]", tag) or tag == "section" and in_article
    return any(is_side_name(name) for kind, *value in _NAMES.findall(attributes)
               if not (topics and kind.lower() == "id") for name in "".join(value).split())


def text_blocks(html: str, by_name: bool = True) -> list[Block]:
    """Blocks with text outside the parts that never belong to an article.

    Without ``by_name`` only tags and hidden parts are left out, whatever parts are called.
    """
    blocks = [Block(False)]
    articles = links = forms = 0
    left_out, depth = None, 0

    def add(text: str) -> None:
        if text and left_out is None:
            blocks[-1].parts.append(text)
            if links:
                blocks[-1].linked += len(text)

    at = 0
    for found in _MARKUP.finditer(html):
        add(html[at:found.start()])
        at = found.end()
        tag = (found["tag"] or "").lower()
        closing = bool(found["end"])
        if not tag:
            continue
        if left_out is not None:
            # An article that begins inside an unclosed side part ends that part.
            if tag in ("article", "main") and not closing and left_out not in ("aside", "dialog"):
                left_out = None
            elif tag == left_out:
                depth += -1 if closing else 1
                if depth == 0:
                    left_out = None
                continue
            else:
                continue
        if tag in ("article", "main"):
            articles = max(0, articles + (-1 if closing else 1))
        elif tag == "form":
            forms = max(0, forms + (-1 if closing else 1))
        elif tag == "a":
            links = 0 if closing else 1
        elif tag == "br":
            add(" ")
        if tag in BLOCK_TAGS:
            links = 0
            blocks.append(Block(articles > 0, forms > 0))
            rest = found["rest"]
            if not closing and (
                    tag in LEFT_OUT or tag == "header" and not articles
                    or rest and tag not in ("body", "html", "article", "main")
                    and (_HIDDEN.search(rest)
                         or by_name and is_side_part(tag, rest, articles > 0))):
                left_out, depth = tag, 1
    add(html[at:])
    for block in blocks:
        block.text = " ".join(unescape("".join(block.parts)).split())
    return [b for b in blocks if b.text]


def judge(block: Block) -> bool | None:
    """First pass: whether a block is main text, or None where that is open."""
    if block.linked > (LINKED_IN_ARTICLE if block.in_article else LINKED_SHARE) * len(block.text):
        return False
    if len(block.text) < SHORT_CHARS:
        return None
    words = _WORD.findall(block.text.lower())
    share = sum(w in STOP_WORDS for w in words) / max(1, len(words))
    if share >= STOP_WORD_SHARE:
        return True
    return None if block.in_article or share >= FEW_STOP_WORDS else False


def main_text(html: str | None) -> str:
    """The article of a page; blocks are joined by single spaces.

    Where nothing is left beside the parts left out by name, the rules judge those, too.
    """
    return (chosen_text(text_blocks(html or ""))
            or chosen_text(text_blocks(html or "", by_name=False)))


def chosen_text(blocks: list[Block]) -> str:
    """The blocks that both passes take for main text.

    Forms are left out, except where they hold most of the page's running text: some sites
    wrap a whole page in one.
    """
    running = [0, 0]
    for block in blocks:
        running[block.in_form] += len(block.text) if judge(block) else 0
    if running[False] >= running[True]:
        blocks = [b for b in blocks if not b.in_form]
    if any(b.in_article for b in blocks):
        blocks = [b for b in blocks if b.in_article]
    first = [judge(b) for b in blocks]
    before, after = list(first), list(first)
    for k in range(1, len(first)):
        before[k] = before[k - 1] if first[k] is None else first[k]
        after[-k - 1] = after[-k] if first[-k - 1] is None else first[-k - 1]
    kept = []
    for block, label, left, right in zip(blocks, first, before, after):
        if label is None:
            sides = [s for s in (left, right) if s is not None]
            # Within a marked article one good neighbour is enough, and none is needed.
            label = (any(sides) or not sides) if block.in_article else bool(sides) and all(sides)
        if label:
            kept.append(block.text)
    return " ".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, the main ``text`` and its length ``n_chars`` for every page.

    A null or empty page, or one without an article, has an empty text.  Repeated rows
    stay, null ids and addresses are passed on, and extra columns are ignored.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html) for html in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"])

    return pages.selectExpr("CAST(page_id AS BIGINT) page_id", "url", "html").mapInArrow(
        extract, "page_id bigint, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))
