"""Main text of web pages by a linear-chain conditional random field over DOM leaf blocks.

A page is read into its leaf blocks: runs of text between block-level tags. Each block has
features of its ancestors (tags, words of their class and id) and of its text (length, share
of links, marks). The field scores every block as main text or not, and every step from one
block to the next, so an odd paragraph inside an article stays with its neighbours. Viterbi
decoding picks the best labelling of the whole page.

The field is fitted on labelled pages: ordinary HTML in which ``data-label`` (``main`` or
``other``) marks parts of the page. :func:`labelled_pages` writes a set that varies containers,
page furniture and text; own pages may be passed instead.

Defined results: null and empty pages, and pages without text, give an empty text; broken
markup is read as browsers do, as far as tags close what they can; repeated rows give equal
rows; other columns are not touched; an empty table gives an empty result.
"""

from __future__ import annotations

import random
import re
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadscope.sources.tables import read_table

# Tags that stay inside a block; every other tag ends one.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Tags whose content is never shown as text of the page.
HIDDEN = set("head script style template noscript svg math iframe object title select textarea".split())
# Tags of single blocks; what encloses them is their container.
SINGLE = set("p h1 h2 h3 h4 h5 h6 li td th dt dd pre blockquote".split())
WORD = re.compile(r"[a-z]+")
Block = tuple[str, list[str], int, int]


class BlockParser(HTMLParser):
    """Leaf blocks of a page: (text, features, label, 1 if in the same container as the block before)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        # Per open tag: name, features, label, whether it is hidden, number of the container.
        self.stack: list[tuple[str, frozenset[str], int, bool, int]] = [("", frozenset(), 0, False, 0)]
        self.opened, self.container = 0, -1
        self.text: list[str] = []
        self.linked, self.links = 0, 0

    def end_block(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            _, inherited, label, _, container = self.stack[-1]
            size, marks = len(text), sum(text.count(m) for m in ".,;:!?")
            own = [f"size{min(size.bit_length(), 9)}", f"links{min(4, 4 * self.linked // size)}", f"marks{min(marks, 3)}"]
            if "\N{COPYRIGHT SIGN}" in text:
                own.append("copyright")
            self.blocks.append((text, [*inherited, *own], label, int(container == self.container)))
            self.container = container
        self.text, self.linked = [], 0

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.links += 1
        if tag in INLINE:
            if tag == "br":
                self.text.append(" ")
            return
        self.end_block()
        if tag in VOID:
            return
        if tag in ("p", "li", "td", "th", "tr", "dt", "dd", "option") and self.stack[-1][0] == tag:
            self.stack.pop()
        _, inherited, label, hidden, container = self.stack[-1]
        found = {f"in-{tag}"}
        for name, value in attrs:
            if name in ("class", "id", "role") and value:
                found.update(f"named-{w}" for w in WORD.findall(value.lower()))
            elif name == "data-label":
                label = int(value == "main")
        self.opened += 1
        self.stack.append((tag, inherited | found, label, hidden or tag in HIDDEN, container if tag in SINGLE else self.opened))

    def handle_endtag(self, tag):
        if tag == "a":
            self.links = max(0, self.links - 1)
        if tag in INLINE:
            return
        self.end_block()
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i][0] == tag:
                del self.stack[i:]
                break

    def handle_data(self, data):
        if not self.stack[-1][3]:
            self.text.append(data)
            if self.links:
                self.linked += len(data.strip())


def leaf_blocks(html: str) -> list[Block]:
    """The leaf blocks of a page, in its order."""
    parser = BlockParser()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return parser.blocks


def labelled_pages(count: int = 400, seed: int = 1) -> list[str]:
    """Pages of invented words, with main text and furniture marked by ``data-label``.

    Main text stands in an ``article`` or ``main``, in a container with a telling name, a name that says
    nothing, or none, in a table cell, or straight in the body. Furniture has telling tags or names,
    or is a list of links under any name.
    """
    rng = random.Random(seed)
    containers = [("article", ""), ("main", ""), ("div", "content"), ("div", "post entry"), ("div", "article body"), ("div", "story text"), ("section", "main")]
    furniture = [
        ("nav", ""), ("header", ""), ("footer", ""), ("aside", ""), ("form", ""), ("div", "ad"), ("div", "ads banner"), ("div", "advert sponsored"),
        ("div", "sidebar widget"), ("div", "menu navigation"), ("div", "cookie notice"), ("div", "consent popup"), ("div", "footer copyright"), ("div", "header top"),
        ("div", "related promo"), ("div", "share social"), ("div", "newsletter subscribe"), ("div", "breadcrumb"), ("ul", "nav"), ("div", "login search"),
    ]
    comments = [("section", "comments"), ("div", "comment list"), ("div", "replies discussion"), ("ol", "commentlist")]

    def letters(longest: int) -> str:
        return "".join(rng.choice("aeioustrnldm") for _ in range(rng.randint(1, longest)))

    def words(n: int) -> str:
        ends = rng.choice([["", "", "", ",", "."], ["!!"], ["***", "%%"], [" |", "."]])
        text = " ".join(letters(9) + rng.choice(ends) for _ in range(n))
        return text.upper() if rng.random() < 0.1 else text.capitalize()

    def unnamed(tag: str = "div") -> tuple[str, str]:
        """A container whose name, if it has one, says nothing."""
        return tag, rng.choice(["", f"{letters(4)}-{letters(5)}{rng.randint(1, 12)}", letters(8)])

    def part(kind: tuple[str, str], label: str, inner: str) -> str:
        names = f' class="{kind[1]}"' if kind[1] and rng.random() < 0.7 else f' id="{kind[1]}"' if kind[1] else ""
        return f'<{kind[0]}{names} data-label="{label}">{inner}</{kind[0]}>'

    def links() -> str:
        each = [f'<a href="#">{words(rng.randint(1, 3))}</a>' for _ in range(rng.randint(2, 8))]
        return "<ul><li>" + "</li><li>".join(each) + "</li></ul>" if rng.random() < 0.7 else rng.choice([" ", " | "]).join(each)

    def extra(kind: tuple[str, str]) -> str:
        style = rng.random()
        if style < 0.15:
            return part(unnamed(), "other", links())
        if style < 0.45:
            inner = links()
        elif style < 0.7:
            inner = words(rng.choice([1, 2, 3, rng.randint(4, 25)]))
        else:
            inner = "".join(f"<p>{words(rng.randint(2, 40))}</p>" for _ in range(rng.randint(1, 3)))
        if rng.random() < 0.25 and kind[0] != "ul":
            inner = f"<h3>{words(rng.randint(1, 4))}</h3>" + inner
        return part(kind, "other", inner + ("&copy; " + words(3) if "foot" in "".join(kind) else ""))

    def article() -> str:
        body = f"<h1>{words(rng.randint(2, 9))}</h1>" if rng.random() < 0.8 else ""
        plain = rng.choice(["p", "p", "div"])
        for _ in range(rng.randint(1, 9)):
            tag = rng.choice([plain] * 8 + ["h2", "li", "blockquote", "pre", "td"])
            text = words(rng.choice([1, 3, 10, 40, 80, 150]))
            if rng.random() < 0.1:
                text += f' <a href="#">{words(rng.randint(1, 4))}</a> {words(rng.randint(5, 30))}'
            body += f"<table><tr><td>{text}</td><td>{words(2)}</td></tr></table>" if tag == "td" else f"<{tag}>{text}</{tag}>"
            if rng.random() < 0.06:
                body += extra(rng.choice(furniture))
        return body

    pages = []
    for _ in range(count):
        body, remarks, inside = article(), "", rng.random() < 0.5
        if rng.random() < 0.5:
            remarks = part(rng.choice(comments), "other", "".join(f"<p>{words(rng.randint(2, 50))}</p>" for _ in range(rng.randint(1, 5))))
        if inside:
            body, remarks = body + remarks, ""
        before, after = ("".join(extra(k) for k in rng.sample(furniture, rng.randint(0, 4))) for _ in range(2))
        style = rng.random()
        if style < 0.4:
            page = before + part(rng.choice(containers), "main", body) + remarks + after
        elif style < 0.7:
            page = before + part(unnamed(rng.choice(["div", "div", "section"])), "main", body) + remarks + after
        elif style < 0.85:
            page = f"<table><tr><td>{before}</td>{part(unnamed('td'), 'main', body + remarks)}<td>{after}</td></tr></table>"
        else:
            page = before + body + remarks + after
        for _ in range(rng.choice([0, 0, 1, 2])):
            tag, name = unnamed()
            page = f'<{tag} class="{name}">{page}</{tag}>'
        pages.append(f'<html><body data-label="main">{page}</body></html>')
    return pages


class BlockField:
    """Weights of features (for main text against the rest) and of steps between labels, which are
    others inside a container than from one container to the next.

    Features of fewer than ``least`` pages have no weight, so names that say nothing stay neutral.
    """

    def __init__(self, pages: list[str], rounds: int = 60, rate: float = 0.3, decay: float = 1e-3, least: int = 5):
        chains = [c for c in map(leaf_blocks, pages) if c]
        on_pages = Counter(f for chain in chains for f in {f for block in chain for f in block[1]})
        seen = {f: i for i, f in enumerate(sorted(f for f, n in on_pages.items() if n >= least))}
        weight, step = np.zeros(len(seen) + 1), np.zeros((2, 2, 2))
        squares = [np.full(weight.shape, 1e-6), np.full(step.shape, 1e-6)]
        rows = [[np.array([*(seen[f] for f in features if f in seen), len(seen)]) for _, features, _, _ in chain] for chain in chains]
        labels = [np.array([block[2] for block in chain]) for chain in chains]
        kinds = [np.array([block[3] for block in chain[1:]], int) for chain in chains]
        for _ in range(rounds):
            slope = [-decay * len(chains) * weight, -decay * len(chains) * step]
            for chain, truth, kind in zip(rows, labels, kinds):
                single, pair = self._expected(np.array([weight[r].sum() for r in chain]), step[kind])
                np.add.at(slope[0], np.concatenate(chain), np.repeat(truth - single, [len(r) for r in chain]))
                np.add.at(slope[1], (kind, truth[:-1], truth[1:]), 1)
                np.subtract.at(slope[1], kind, pair)
            for value, change, total in zip((weight, step), slope, squares):
                total += change**2
                value += rate * change / np.sqrt(total)
        self.weight, self.bias, self.step = {f: float(weight[i]) for f, i in seen.items()}, float(weight[-1]), step.tolist()

    @staticmethod
    def _expected(score: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probability of label 1 per block, and of the labels on both sides of each step (forward-backward)."""
        n, moves = len(score), np.exp(step)
        local = np.exp(np.column_stack([np.zeros(n), np.clip(score, -30, 30)]))
        ahead, back = np.empty((n, 2)), np.ones((n, 2))
        ahead[0] = local[0] / local[0].sum()
        for i in range(1, n):
            ahead[i] = (ahead[i - 1] @ moves[i - 1]) * local[i]
            ahead[i] /= ahead[i].sum()
        for i in range(n - 2, -1, -1):
            back[i] = moves[i] @ (local[i + 1] * back[i + 1])
            back[i] /= back[i].sum()
        single = ahead * back
        pair = ahead[:-1, :, None] * moves * (local[1:] * back[1:])[:, None, :]
        return single[:, 1] / single.sum(1), pair / pair.sum((1, 2), keepdims=True)

    def decode(self, chain: list[Block]) -> list[int]:
        """Best labelling of a page's blocks (Viterbi)."""
        weight = self.weight
        other, main, back = 0.0, 0.0, []
        for i, (_, features, _, kind) in enumerate(chain):
            score = self.bias + sum(weight.get(f, 0.0) for f in features)
            if i:
                (a, b), (c, d) = self.step[kind]
                back.append((main + c > other + a, main + d > other + b))
                other, main = max(other + a, main + c), max(other + b, main + d)
            main += score
        labels = [int(main > other)] if chain else []
        for step in reversed(back):
            labels.append(int(step[labels[-1]]))
        return labels[::-1]

    def main_text(self, html: str | None) -> str:
        """Main blocks of a page, joined by empty lines."""
        chain = leaf_blocks(html or "")
        return "\n\n".join(block[0] for block, main in zip(chain, self.decode(chain)) if main)


def extract(pages: DataFrame, field: BlockField | None = None) -> DataFrame:
    """``pages`` with ``text``, the main text of column ``html``, in its place."""
    field = field or BlockField(labelled_pages())
    carried = [c for c in pages.columns if c not in ("html", "text")]

    def run(batches):
        for batch in batches:
            texts = [field.main_text(h) for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in carried), pa.array(texts, pa.string())], [*carried, "text"])

    return pages.select(*carried, "html").mapInArrow(run, pages.select(*carried).schema.add("text", "string"))


def page_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every stored web page, with its length."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract(pages).withColumn("n_chars", F.length("text").cast("long"))
