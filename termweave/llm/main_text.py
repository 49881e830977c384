"""Main text of web pages by a linear-chain conditional random field over their leaf blocks.

A page is a sequence of blocks, the texts between the tags that start a new line. The
field labels each block as main text or not from the tags around it, the words of
their class and id attributes, and the text, and from the labels of its neighbours.
It is trained on labelled pages and decoded by Viterbi.

Labelled pages are the layouts below and pages that mark their main text themselves,
with an ``article`` or ``main`` element. Those are also learned from with such names
taken away, so that the field can do without them.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TRAINING_PAGES = 200  # self-labelled pages that the field is fitted to, at most
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body button center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html label legend li main menu nav ol option p pre section select summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_HIDDEN_TAGS = frozenset("head iframe noscript object script style svg template textarea title".split())
_CLUTTER_TAGS = frozenset("aside button dialog footer form menu nav select".split())
_CLUTTER_WORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies discussion footer form header login masthead "
    "menu modal nav navbar navigation newsletter notice popup promo promoted related replies reply search share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split()
)
_MAIN_WORDS = frozenset("article body content entry main post story text".split())
_FEATURES = (
    "any main_tag clutter_tag header_tag clutter_word main_word heading list cell paragraph mostly_link some_link "
    "short medium long sentence rights first last".split()
)
_MAIN, _CLUTTER_TAG, _HEADER, _CLUTTER_WORD, _MAIN_WORD = range(1, 6)

# Layouts with the main text in elements marked by a "data-main" attribute. The words are made up.
_SAY = "The river rose again last night, and people in the lower town moved their boats. "
LAYOUTS = [
    f"<div class='top-menu'><a href='/'>Home</a> <a href='/n'>News</a></div><div class='post-content' data-main><h1>High water</h1><p>{_SAY * 3}</p>"
    f"<p>{_SAY}</p><p>Short one.</p></div><div class='sidebar'><h3>Popular</h3><p>{_SAY}</p></div><div id='comments'><p>{_SAY}</p><p>Agreed!</p></div>",
    f"<header><h2>The Daily</h2><p>News since 1901</p></header><div class='cookie-notice'><p>We use cookies to improve this site. Accept?</p></div>"
    f"<div><div data-main><h2>Boats moved</h2><p>{_SAY * 2}</p><ul><li>{_SAY}</li><li>Two boats</li></ul><blockquote>{_SAY}</blockquote></div></div>"
    f"<form><label>Your mail address</label><button>Subscribe</button></form><footer><p>© 2020 The Daily. All rights reserved.</p></footer>",
    f"<nav><ul><li><a href='/a'>Start</a></li><li><a href='/b'>About us</a></li></ul></nav><main data-main><p>{_SAY}</p><p>{_SAY * 4}</p>"
    f"<table><tr><td>Level</td><td>4 m</td></tr></table></main><aside><p>{_SAY * 2}</p></aside><div class='ad'>{_SAY}</div>",
    f"<div class='ad'>{_SAY}</div><article data-main><h1>Water</h1><p>{_SAY * 5}</p><p>Be.</p></article><section class='comments'><h3>3 comments</h3>"
    f"<p>{_SAY * 2}</p></section><div class='related'><a href='/c'>{_SAY}</a></div><div class='footer'>Contact · Imprint · © The Daily</div>",
]


class _Blocks(HTMLParser):
    """Collects ``(text, link characters, marks)`` of each block; ``marks`` are what its
    ancestors say about it, as counts by feature, and whether one is labelled as main."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, int, tuple[int, ...]]] = []
        self.stack: list[tuple[str, tuple[int, ...]]] = []
        self.text: list[str] = []
        self.linked, self.hidden, self.links = 0, 0, 0

    def finish(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.blocks.append((text, self.linked, self.stack[-1][1] if self.stack else (0,) * 11))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.finish()
            if self.stack and self.stack[-1][0] == "head":  # a page may leave out </head>
                self.handle_endtag("head")
            if tag in ("p", "li", "td", "tr", "option") and self.stack and self.stack[-1][0] == tag:
                self.handle_endtag(tag)
        if tag == "br":
            self.text.append(" ")
        if tag in _VOID_TAGS:
            return
        words = set(re.split(r"[^a-z]+", " ".join(v for k, v in attrs if v and k in ("class", "id", "role")).lower()))
        own = (
            any(k == "data-main" for k, _ in attrs),
            tag in ("article", "main"),
            tag in _CLUTTER_TAGS,
            tag == "header",
            bool(words & _CLUTTER_WORDS) and tag != "body",
            bool(words & _MAIN_WORDS),
            tag in ("h1", "h2", "h3", "h4", "h5", "h6"),
            tag in ("ul", "ol", "dl"),
            tag in ("td", "th"),
            tag in ("p", "blockquote", "pre"),
            0,
        )
        above = self.stack[-1][1] if self.stack else (0,) * 11
        self.stack.append((tag, tuple(a or int(b) for a, b in zip(above, own)) if any(own) else above))
        self.hidden += tag in _HIDDEN_TAGS
        self.links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.finish()
        if any(name == tag for name, _ in reversed(self.stack)):
            while True:
                name, _ = self.stack.pop()
                self.hidden -= name in _HIDDEN_TAGS
                self.links -= name == "a"
                if name == tag:
                    return

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)
            if self.links:
                self.linked += len(data)


def page_blocks(html: str | None) -> list[tuple[str, int, tuple[int, ...]]]:
    """The blocks of a page in order; null and empty pages have none."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.finish()
    return parser.blocks


def _encode(blocks: list[tuple[str, int, tuple[int, ...]]], nameless: bool = False) -> np.ndarray:
    """The features of each block, those of ``_FEATURES``; ``nameless`` hides what tags and attributes are called."""
    x = np.zeros((len(blocks), len(_FEATURES)))
    for i, (text, linked, marks) in enumerate(blocks):
        x[i, 0] = 1
        x[i, 1:10] = marks[1:10]
        share, size = linked / len(text), len(text)
        x[i, 10:17] = share > 0.5, 0 < share <= 0.5, size < 30, 30 <= size < 120, size >= 120, text[-1] in ".!?:;…\"'”)。", "©" in text or "ights reserved" in text
    if len(x):
        x[0, 17] = x[-1, 18] = 1
    if nameless:
        x[:, _MAIN : _MAIN_WORD + 1] = 0
    return x


class BlockField:
    """A chain of two labels, with a weight per feature and per pair of neighbouring labels."""

    def __init__(self) -> None:
        self.weights, self.pairs = np.zeros(len(_FEATURES)), np.zeros((2, 2))

    def fit(self, pages: list[tuple[np.ndarray, np.ndarray]], steps: int = 150, rate: float = 0.1) -> None:
        """Maximises the likelihood of the labels by Adam, with forward and backward sums over all pages at once."""
        longest = max(len(y) for _, y in pages)
        x, y, there = np.zeros((len(pages), longest, len(_FEATURES))), np.zeros((len(pages), longest), int), np.zeros((len(pages), longest), bool)
        for i, (own, labels) in enumerate(pages):
            x[i, : len(labels)], y[i, : len(labels)], there[i, : len(labels)] = own, labels, True
        both = there[:, 1:]
        seen = np.array([[((y[:, :-1] == a) & (y[:, 1:] == b) & both).sum() for b in (0, 1)] for a in (0, 1)])
        first, second = np.zeros(len(_FEATURES) + 4), np.zeros(len(_FEATURES) + 4)
        for step in range(1, steps + 1):
            score = np.stack([np.zeros(there.shape), x @ self.weights], 2)
            ahead, back = score.copy(), np.zeros_like(score)
            for t in range(1, longest):
                ahead[:, t] += np.where(both[:, t - 1, None], np.logaddexp.reduce(ahead[:, t - 1, :, None] + self.pairs, 1), 0)
            for t in range(longest - 2, -1, -1):
                after = np.logaddexp.reduce(self.pairs + (score[:, t + 1] + back[:, t + 1])[:, None, :], 2)
                back[:, t] = np.where(both[:, t, None], after, 0)
            total = np.logaddexp.reduce(ahead + back, 2)
            main = np.exp((ahead + back)[:, :, 1] - total) * there
            chain = ahead[:, :-1, :, None] + self.pairs + (score + back)[:, 1:, None, :] - total[:, 1:, None, None]
            pair = np.exp(np.where(both[:, :, None, None], chain, -np.inf))
            slope = np.append(np.einsum("pt,ptf->f", y * there - main, x), (seen - pair.sum((0, 1))).ravel()) / there.sum()
            slope -= 1e-4 * np.append(self.weights, self.pairs.ravel())
            first, second = 0.9 * first + 0.1 * slope, 0.999 * second + 0.001 * slope**2
            move = rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
            self.weights += move[:-4]
            self.pairs += move[-4:].reshape(2, 2)

    def decode(self, x: np.ndarray) -> list[bool]:
        """The likeliest labels of a page's blocks, by Viterbi."""
        (aa, ab), (ba, bb) = self.pairs.tolist()
        a = b = 0.0
        came: list[tuple[int, int]] = []
        for i, main in enumerate((x @ self.weights).tolist()):
            if i:
                came.append((int(b + ba > a + aa), int(b + bb >= a + ab)))
                a, b = max(a + aa, b + ba), max(a + ab, b + bb)
            b += main
        label = int(b >= a)
        labels = [label] if len(x) else []
        for step in reversed(came):
            label = step[label]
            labels.append(label)
        return [bool(label) for label in reversed(labels)]


def train_block_field(pages: DataFrame, most: int = TRAINING_PAGES) -> BlockField:
    """Fits a field to the layouts and to at most ``most`` pages that mark their main text themselves."""
    marked = pages.select("page_id", "html").where(F.col("html").rlike("(?i)<(article|main)[ >]"))
    learned = []
    for row in marked.orderBy(F.xxhash64("page_id"), F.xxhash64("html")).limit(most).select("html").toLocalIterator():
        blocks = page_blocks(row["html"])
        labels = np.array([m[_MAIN] and not (m[_CLUTTER_TAG] or m[_CLUTTER_WORD] or m[_HEADER]) for _, _, m in blocks], int)
        if 0 < len(blocks) <= 200:
            learned += [(_encode(blocks), labels), (_encode(blocks, nameless=True), labels)]
    for layout in LAYOUTS * max(5, len(learned) // 20):
        blocks = page_blocks(layout)
        learned.append((_encode(blocks), np.array([m[0] for _, _, m in blocks], int)))
    field = BlockField()
    field.fit(learned)
    return field


def extract_main_text(pages: DataFrame, field: BlockField) -> DataFrame:
    """``pages`` with the main text of each whole ``html`` in ``text``.

    Character references are decoded, white space inside a block becomes one space, and
    blocks are joined in page order by a line feed. A null or empty page, or one without
    main text, has an empty text. Repeated rows are treated row by row; other columns
    are kept, and a ``text`` column is replaced.
    """

    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        texts = []
        for html in column:
            blocks = page_blocks(html.as_py())
            texts.append("\n".join(text for (text, _, _), main in zip(blocks, field.decode(_encode(blocks))) if main))
        return pa.array(texts, pa.string())

    return pages.withColumn("text", extract("html"))


def page_texts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = spark.read.parquet(f"{tables_dir}/pages.parquet").select("page_id", "url", "html")
    texts = extract_main_text(pages, train_block_field(pages))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
