"""Main text of web pages by two passes of block rules.

A page is cut into blocks at its block-level tags. The first pass decides the clear blocks by link density, length and
density of stop words, and by the part of the page that holds them. The second pass gives each undecided block, such as a
heading or a short paragraph, the label of the nearest decided block around it.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from rollcall.llm.words import portions
from rollcall.session import ship_package
from rollcall.sources.tables import read_table

# Quotes count only where a value begins. The parts take all they can and give nothing back, so each tag is read once.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*+(?:>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|))*+)>", re.DOTALL)
ATTRIBUTE = re.compile(r"([^\s=/]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")

#: Elements whose content is no markup, or no text of the page.
RAW = frozenset("script style textarea title noscript template iframe noembed noframes xmp svg math object audio video canvas select".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that begin and end a block.
BLOCKS = frozenset("""html head body address article aside blockquote button caption center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol optgroup option p pre search section summary table tbody td
    tfoot th thead tr ul""".split())
#: An open element of the first kind ends where one of these begins beside it.
ENDS_ITSELF = {"p": BLOCKS - {"html", "head", "body", "button"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
               "tr": {"tr", "tbody", "tfoot"}, "td": {"td", "th", "tr", "tbody", "tfoot"}, "th": {"td", "th", "tr", "tbody", "tfoot"}}
MAIN = frozenset("article main".split())
#: Elements, and words in class, id or role attributes, that mark text around the article.
ASIDE = frozenset("nav footer aside form button menu dialog head label fieldset search".split())
ASIDE_WORDS = frozenset("""ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie
    cookies copyright discussion disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice notices overlay
    pagination pager paywall popup promo promoted promotion related replies reply respond share sharing sidebar signup social sponsor
    sponsored subscribe subscription toolbar widget widgets""".split())

STOP_WORDS = frozenset("""a an and are as at be been but by for from had has have he her his i if in is it its not of on or she that the their they this to
    was we were which will with you
    aber als am an auch auf aus bei das dass dem den der des die ein eine einen einer er es für hat ich im in ist mit nach nicht noch sich
    sie sind so über um und von war wie wird zu zum zur
    au aux avec ce ces cette dans de des du elle en est et il ils je la le les leur mais ne nous on ou par pas plus pour qu que qui sa se ses
    son sont sur un une vous
    al como con cual de del el ella en entre era es esta este la las lo los más me muy no o para pero por que se ser sin sobre son su sus un
    una y ya""".split())
WORD = re.compile(r"[^\W\d_]+")

LAST_LATIN = "\u024f"
MOST_ASIDE = 0.8  # share of the text from which an element isn't beside the article, whatever its name
MOST_AROUND = 20  # such elements inside one another that are told apart
MOST_LINKED = 0.4  # share of linked characters beyond which a block is a menu
LEAST_STOP_WORDS = 0.12  # share of stop words from which a block reads as running text
LEAST_MARKED = 0.3  # share of the running text from which an article or main element tells where the story is
LONG_BLOCK = 60  # characters from which a block can be decided alone
MOST_OPEN = 500  # elements inside one another; deeper ones count as part of the last


@dataclass
class Block:
    main: bool
    around: tuple[int, ...]  # the elements that set the block aside, from the outermost
    heading: bool
    aside: bool = False
    pieces: list[str] = field(default_factory=list)
    linked: int = 0
    text: str = ""


def page_blocks(page: str) -> list[Block]:
    """The blocks of a page that hold text, in page order, with references decoded and white space joined."""
    open_tags: list[tuple[str, bool, tuple[int, ...]]] = []  # tag, inside the main part, elements beside the article
    blocks = [Block(False, (), False)]
    links = at = marked = 0
    last_end = page.rfind(">")

    def begin() -> None:
        tags = open_tags[-1] if open_tags else ("", False, ())
        blocks.append(Block(tags[1], tags[2], any(t[0] in ("h1", "h2", "h3", "h4", "h5", "h6") for t in open_tags[-3:])))

    def add(text: str) -> None:
        if text:
            blocks[-1].pieces.append(text)
            blocks[-1].linked += len(text.strip()) if links else 0

    while at < len(page):
        found = MARKUP.search(page, at) if at <= last_end or "<!" in page[at:] else None
        if not found:
            add(html.unescape(page[at:]))
            break
        add(html.unescape(page[at : found.start()]))
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if found["close"]:
            if tag == "a":
                links = 0
            depth = next((k for k in range(len(open_tags) - 1, -1, -1) if open_tags[k][0] == tag), None)
            # The end of an inline element does not end the blocks that were opened inside it.
            if depth is not None and (tag in BLOCKS or not any(t[0] in BLOCKS for t in open_tags[depth + 1 :])):
                del open_tags[depth:]
            if tag in BLOCKS:
                begin()
            continue
        if tag in ("svg", "math") and found["attributes"].endswith("/"):
            continue
        if tag in RAW:
            ended = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, at)
            at = ended.end() if ended else len(page)
            continue
        if tag == "br":
            add(" ")
        while tag in BLOCKS:
            depth = next((k for k in range(len(open_tags) - 1, -1, -1) if open_tags[k][0] in BLOCKS), None)
            if depth is None or tag not in ENDS_ITSELF.get(open_tags[depth][0], ()):
                break
            del open_tags[depth:]
        _, main, around = open_tags[-1] if open_tags else ("", False, ())
        if tag not in VOID and not found["attributes"].endswith("/") and len(open_tags) < MOST_OPEN:
            # Words on the outermost article describe the page; on an article within it, a comment or a related item.
            aside = tag in ASIDE or tag == "header" and not main
            if aside or (main or tag not in ("html", "body", *MAIN)) and marks_aside(found["attributes"]):
                marked += 1
                around = (*around, marked) if len(around) < MOST_AROUND else around
            main = main or tag in MAIN
            open_tags.append((tag, main, around))
            links = 1 if tag == "a" else links
        if tag in BLOCKS:
            begin()
    for block in blocks:
        block.text = " ".join("".join(block.pieces).split())
    return [b for b in blocks if b.text]


def marks_aside(attributes: str) -> bool:
    """Whether class, id or role name a part around the article, or the element is hidden."""
    if not attributes.strip():
        return False
    values = {m[1].lower(): m[2] or m[3] or m[4] or "" for m in ATTRIBUTE.finditer(attributes)}
    named = " ".join(values.get(k, "") for k in ("class", "id", "role"))
    words = re.sub(r"([a-z])([A-Z])", r"\1 \2", named).lower()
    return "hidden" in values or bool(ASIDE_WORDS.intersection(re.split(r"[^a-z]+", words)))


def stop_word_density(text: str) -> float:
    """Share of stop words; a text in other letters than those of the languages listed counts as running text."""
    words = [w.lower() for w in WORD.findall(text)]
    if sum(len(w) for w in words if w[0] > LAST_LATIN) > sum(map(len, words)) / 2:
        return 1.0
    return sum(w in STOP_WORDS for w in words) / max(1, len(words))


def set_aside(blocks: list[Block], linked: list[bool]) -> None:
    """Decide which blocks lie beside the article.

    An element that holds most of the page's text, menus aside, is no part beside the article: a form around everything, for instance.
    """
    held: Counter[int] = Counter()
    for b, menu in zip(blocks, linked, strict=True):
        if not menu:
            held.update(dict.fromkeys((0, *b.around), len(b.text)))
    wrappers = {element for element, size in held.items() if size >= MOST_ASIDE * held[0]}
    for b in blocks:
        b.aside = not wrappers.issuperset(b.around)


def label_blocks(blocks: list[Block]) -> list[bool]:
    """Whether each block belongs to the main text.

    An article or main element speaks for the blocks in it and against those around it, as far as it holds the page's running
    text. One that holds little of it is a teaser beside the story, and says nothing.
    """
    densities = [stop_word_density(b.text) for b in blocks]
    linked = [b.linked > MOST_LINKED * len(b.text) for b in blocks]
    reads = [not menu and not b.heading and len(b.text) >= LONG_BLOCK and density >= LEAST_STOP_WORDS
             for b, menu, density in zip(blocks, linked, densities, strict=True)]
    set_aside(blocks, linked)
    menus = [b.aside or menu for b, menu in zip(blocks, linked, strict=True)]
    running = [runs and not b.aside for b, runs in zip(blocks, reads, strict=True)]
    story = [b for b, runs in zip(blocks, running, strict=True) if runs]
    marked = sum(len(b.text) for b in story if b.main)
    landmark = any(b.main and not b.aside for b in blocks) and marked >= LEAST_MARKED * sum(len(b.text) for b in story)
    labels: list[bool | None] = []
    for b, menu, runs, density in zip(blocks, menus, running, densities, strict=True):
        if menu or landmark and not b.main:
            labels.append(False)
        elif runs:
            labels.append(True)
        elif len(b.text) >= 3 * LONG_BLOCK and not landmark and density < LEAST_STOP_WORDS / 4:
            labels.append(False)
        else:
            labels.append(None)
    return spread_labels(blocks, labels, landmark)


def spread_labels(blocks: list[Block], labels: list[bool | None], landmark: bool) -> list[bool]:
    """Give undecided blocks the label of the nearest decided one; a heading looks at what follows it first.

    In a marked article, link lists count as neighbours, but blocks around it and adverts or comments within it don't: they
    are no evidence about the text beside them.
    """
    decided = [k for k, label in enumerate(labels) if label or label is False and (not landmark or blocks[k].main and not blocks[k].aside)]
    out = []
    behind = 0
    for k, label in enumerate(labels):
        while behind < len(decided) and decided[behind] < k:
            behind += 1
        if label is None:
            near = [(d - k - 0.5 if blocks[k].heading and d > k else abs(d - k), not labels[d], labels[d]) for d in decided[max(0, behind - 1) : behind + 1]]
            label = min(near)[2] if near else landmark
        out.append(bool(label))
    return out


def main_text(page: str | None) -> str:
    blocks = page_blocks(page or "")
    return "\n\n".join(b.text for b, keep in zip(blocks, label_blocks(blocks), strict=True) if keep)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of each page, without menus, headers, footers, sidebars, notices, adverts, forms and comments.

    ``pages`` has page_id, url and html; other columns are ignored. Returns per input row: page_id, url, text and n_chars.
    Character references are decoded, white space inside a block becomes one space, and blocks are joined in page order by
    an empty line. The text is empty, never null, for a null or blank page and for one without main text.
    """
    ship_package(pages.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "html"):
            texts = [main_text(page) for page in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_pydict({"page_id": batch.column("page_id"), "url": batch.column("url"), "text": pa.array(texts, pa.string()),
                                              "n_chars": pa.array([len(t) for t in texts], pa.int64())})

    plain = pages.selectExpr("cast(page_id as long) page_id", "cast(url as string) url", "cast(html as string) html")
    return plain.mapInArrow(extract, "page_id long, url string, text string, n_chars long")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all ``pages``."""
    return extract_main_text(read_table(spark, data_dir, "pages"))
