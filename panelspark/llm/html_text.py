"""Main text of web pages by classifying their blocks.

A page is cut into blocks at block-level tags; menus, forms, scripts and other
parts that never hold the article are left out by tag or by the whole of a class
name. A first pass judges every block of the page by length, stop-word density
and link density. Short and doubtful blocks stay undecided and, in a second
pass, take the label of the nearest decided neighbour on their side of the
article's edge. A heading above kept text is kept. A page whose text shows few
of the listed stop words is in another language, so length and links decide there.
Lengths are UTF-8 bytes, because scripts without spaces say more in fewer characters.

An article element is a hint, no more: its blocks need less proof, and few stop
words alone do not rule them out. Text outside it is judged all the same, and
articles that are reader comments, teasers or adverts by their class name, or
that stand among such, are left out. If nothing is left, sidebars, banners and the
like are judged too: their class name may stand on an element around the whole page.

NULL, empty and tag-only pages give an empty text. Unclosed tags and cut-off
pages are read as far as they go.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.text import read_table

BLOCK_TAGS = frozenset("""address article aside blockquote body caption center dd details div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot
th thead title tr ul""".split())
SKIPPED_TAGS = frozenset("""script style head nav footer aside form noscript iframe template svg select button
textarea object canvas dialog""".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())


def class_pattern(words: str) -> regex.Pattern:
    """Class names made of one of `words` and nothing but words of place and make-up around it.

    So 'site-footer' and 'comment-list' match 'footer' and 'comment', but 'layout-sidebar',
    'market-share' and 'comments-open', which tell something else, match nothing.
    """
    before = "blog|bottom|entry|global|js|left|main|mobile|page|post|primary|right|secondary|site|top|wp"
    after = ("area|bar|block|body|box|buttons?|container|content|form|icons?|inner|items?|left|links?|list|posts?|right|section"
             r"|signup|text|thread|wrap|wrapper|\d+")
    return regex.compile(rf"(?<!\S)(?:(?:{before})[_-])*(?:{words})(?:[_-]+(?:{words}|{after}))*(?!\S)", regex.I)


NEVER_MAIN = r"ads?|advert\w*|comments?|cookies?|disqus|newsletter|notice|popup|sponsor\w*|subscribe"
BESIDE_MAIN = "banner|breadcrumbs?|footer|menu|nav|navbar|navigation|pagination|promo|related|share|sharing|sidebar|social|toolbar|widget"
SKIPPED_CLASS, NEVER_MAIN_CLASS = class_pattern(f"{NEVER_MAIN}|{BESIDE_MAIN}"), class_pattern(NEVER_MAIN)
# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""a an and are as at be by for from has have he in is it its of on or she that the their they this to was
were which will with you not but der die das den dem des ein eine einer einem und ist nicht mit von zu im auf für sich auch als
an bei oder wie le la les un une des du de et est en que qui dans pour pas par sur au aux avec ce il elle ne se son el los las una
uno del y es por con para su se lo como más al no""".split())
# Parts that hold articles of their own. An article elsewhere in a skipped part shows that the part was not closed.
HOLDER_TAGS = frozenset("article aside footer".split())
HOLDER_CLASS = class_pattern(r"comments?|disqus|related|promo|sidebar|sponsor\w*")
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
SHORT, LONG = 70, 200


@dataclass
class Block:
    main: bool
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""
    heading: bool = False
    size: int = 0
    words: int = 0
    stops: int = 0


@dataclass
class Skipped:
    """An open element that is left out, with the number of open elements of its tag."""

    tag: str
    holder: bool
    depth: int = 1


class BlockReader(HTMLParser):
    """Collects the blocks of a page in order, but for elements with a class name that `left_out` finds.

    Without `holders`, an article ends any skipped part.
    """

    def __init__(self, holders: bool = True, left_out: regex.Pattern = SKIPPED_CLASS):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.block = Block(False)
        self.holders, self.left_out = holders, left_out
        self.skipped: list[Skipped] = []
        self.main = self.links = 0

    def end_block(self) -> None:
        self.block.text = " ".join("".join(self.block.pieces).split())
        if self.block.text:
            words = [w.strip(".,;:!?\"'()").lower() for w in self.block.text.split()]
            self.block.size = len(self.block.text.encode("utf-8", "surrogatepass"))
            self.block.words, self.block.stops = len(words), sum(w in STOP_WORDS for w in words)
            self.blocks.append(self.block)
        self.block = Block(self.main > 0)

    def handle_starttag(self, tag, attrs):
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v)
        holder = self.holders and tag not in VOID_TAGS and tag not in ("html", "body", "main") and (
            tag in HOLDER_TAGS - {"article"} or bool(HOLDER_CLASS.search(names)))
        unwanted = tag == "article" and bool(self.left_out.search(names))
        if tag == "main" or (tag == "article" and not unwanted and not any(s.holder for s in self.skipped)):
            self.skipped = []  # an unclosed advert does not swallow the article
        if self.skipped:
            if holder and not self.skipped[-1].holder:
                self.skipped.append(Skipped(tag, True))
            else:
                self.skipped[-1].depth += tag == self.skipped[-1].tag
            return
        if tag in BLOCK_TAGS:
            self.end_block()
            self.block.heading = tag in HEADINGS
        elif tag == "br":
            self.block.pieces.append(" ")
        outer = tag == "header" and not self.main
        if unwanted or (tag not in VOID_TAGS and tag not in ("html", "body", "article", "main") and (
                tag in SKIPPED_TAGS or outer or self.left_out.search(names))):
            self.skipped = [Skipped(tag, holder or unwanted)]
        elif tag in ("article", "main"):
            self.main += 1
            self.block.main = True
        elif tag == "a":
            self.links += 1

    def handle_endtag(self, tag):
        if self.skipped:
            self.skipped[-1].depth -= tag == self.skipped[-1].tag
            if not self.skipped[-1].depth:
                self.skipped.pop()
            return
        if tag in BLOCK_TAGS:
            self.end_block()
        if tag in ("article", "main"):
            self.main = max(0, self.main - 1)
            self.block.main = self.main > 0
        elif tag == "a":
            self.links = max(0, self.links - 1)

    def handle_data(self, data):
        if not self.skipped:
            self.block.pieces.append(data)
            self.block.linked += len(data) if self.links else 0


def mostly_linked(block: Block) -> bool:
    return block.linked > 0.5 * len(block.text)


def listed_language(blocks: list[Block]) -> bool:
    """Whether a tenth of the words outside links are stop words, as in any text of the listed languages."""
    plain = [b for b in blocks if not mostly_linked(b)]
    return sum(b.stops for b in plain) >= 0.1 * sum(b.words for b in plain)


def judge(block: Block, listed: bool) -> bool | None:
    """True for article text, False for the rest, None if the block alone does not tell."""
    if mostly_linked(block):
        return False
    if block.size < SHORT or (listed and block.stops < 0.2 * block.words):
        return None
    return True if block.main or block.size > LONG else None


def settle(blocks: list[Block], listed: bool, default: Callable[[Block], bool]) -> list[bool]:
    """The blocks' labels, undecided ones after the nearest decided neighbour; `default` if none is decided."""
    labels = [judge(b, listed) for b in blocks]
    before, after, last = [], [], None
    for i, label in enumerate(labels):
        last = (i, label) if label is not None else last
        before.append(last)
    last = None
    for i in range(len(labels) - 1, -1, -1):
        last = (i, labels[i]) if labels[i] is not None else last
        after.append(last)
    return [min((x for x in (left, right) if x), key=lambda x: (abs(x[0] - i), not x[1]), default=(i, default(block)))[1]
            for i, (block, left, right) in enumerate(zip(blocks, before, reversed(after)))]


def read_blocks(html: str, **options) -> BlockReader:
    reader = BlockReader(**options)
    reader.feed(html)
    reader.close()
    reader.end_block()
    return reader


def holds_text(blocks: list[Block]) -> bool:
    listed = listed_language(blocks)
    return any(judge(b, listed) for b in blocks)


def main_text(html: str | None) -> str:
    reader = read_blocks(html or "")
    if any(s.holder for s in reader.skipped) and not holds_text(reader.blocks):
        reader = read_blocks(html, holders=False)  # a sidebar that was never closed holds all the text
    text = kept_text(reader.blocks)
    if html and not text:
        blocks = read_blocks(html, holders=False, left_out=NEVER_MAIN_CLASS).blocks
        text = kept_text(blocks) if holds_text(blocks) else ""
    return text


def kept_text(blocks: list[Block]) -> str:
    """The blocks that both passes take for article text, one line each."""
    listed = listed_language(blocks)
    inside = iter(settle([b for b in blocks if b.main], listed, lambda b: True))
    # Beside an article, short pieces need a neighbour that speaks for them.
    alone = not any(b.main for b in blocks)
    outside = iter(settle([b for b in blocks if not b.main], listed, lambda b: alone or b.size >= SHORT))
    kept: list[str] = []
    below = False
    for block, label in reversed([(b, next(inside if b.main else outside)) for b in blocks]):
        below = label or (below and block.heading and not mostly_linked(block))
        if below:
            kept.append(block.text)
    return "\n".join(reversed(kept))


def extract(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every page."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"page_id": batch["page_id"], "url": batch["url"], "text": [main_text(h) for h in batch["html"]]})

    wanted = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"))
    return wanted.mapInPandas(run, "page_id long, url string, text string") \
                 .withColumn("n_chars", F.length("text").cast("long"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract(read_table(spark, data_dir, "pages"))
