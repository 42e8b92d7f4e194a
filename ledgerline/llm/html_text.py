"""Main text of web pages by a linear-chain conditional random field over text blocks.

Each block of a page is main text or not. Features are the elements around a block, words of
their class, id and role, its length, its share of linked text and its signs; the chain adds
that neighbours tend to have the same label. Weights are learnt from labelled pages by
gradient ascent on the conditional likelihood, and a page is decoded by Viterbi's algorithm.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.html_blocks import MAIN_PARTS, OTHER_PARTS, Block, blocks

MAIN, OTHER = "main", "other"
def features(block: Block, place: float) -> list[str]:
    """Names of a block's features. place: 0 for the page's first block, 1 for its last."""
    text = block.text
    nearest = next((a for a in reversed(block.around) if a in NAMED), None)
    seen = [
        f"words={min(6, (text.count(' ') + 1).bit_length())}",
        f"linked={round(3 * block.linked)}",
        f"stop={text[-1] in '.!?…:;'}",
        f"place={round(4 * place)}",
        f"sign={text[0] in '©|»›•'}",
        f"inside={block.inside}",
    ]
    # Where no name tells what a part is, its looks count by themselves.
    unnamed = [f"unnamed {f}" for f in seen] if nearest is None else []
    return ["any", f"nearest={nearest}", f"tag={block.tag}", *(f"in={a}" for a in block.around), *seen, *unnamed]


NAMED = frozenset((*MAIN_PARTS, *OTHER_PARTS)) - {"body"}


class Model(NamedTuple):
    """weights: feature -> score of main text over other; turn: score of a change between neighbours."""

    weights: dict[str, float]
    turn: float

    def decode(self, page: list[Block]) -> list[bool]:
        """Whether each block is main text in the likeliest labelling of the whole page."""
        other = main = 0.0
        back = []
        for i, block in enumerate(page):
            score = sum(self.weights.get(f, 0.0) for f in features(block, i / max(1, len(page) - 1)))
            turn = self.turn if i else 0.0
            back.append((main + turn > other, other + turn > main))
            other, main = max(other, main + turn), max(main, other + turn) + score
        label, out = main > other, []
        for from_main, from_other in reversed(back):
            out.append(label)
            label = not from_other if label else from_main
        return out[::-1]


def train(pages: Iterable[list[tuple[Block, bool]]], rounds: int = 200, penalty: float = 0.01) -> Model:
    """Fit a model to labelled pages: lists of blocks, each with whether it is main text."""
    pages = [p for p in pages if p]
    names: dict[str, int] = {}
    longest = max(map(len, pages))
    found = [[[names.setdefault(f, len(names)) for f in features(b, i / max(1, len(p) - 1))] for i, (b, _) in enumerate(p)] for p in pages]
    shape = (longest, len(pages))
    on = np.zeros((*shape, len(names)), np.float32)
    there, gold = np.zeros(shape, bool), np.zeros(shape)
    for j, page in enumerate(found):
        for i, block in enumerate(page):
            on[i, j, block] = 1
            there[i, j], gold[i, j] = True, pages[j][i][1]
    weights, turn = np.zeros(len(names)), 0.0
    speed, turn_speed = np.full(len(names), 1e-6), 1e-6
    pair = there[1:] & there[:-1]
    gold_turns = ((gold[1:] != gold[:-1]) & pair).sum()
    for _ in range(rounds):
        score = np.where(there, on @ weights, 0.0)
        change = np.array([[0.0, turn], [turn, 0.0]])
        emit = np.stack([np.zeros(shape), score], 2)
        forward, backward = np.zeros((*shape, 2)), np.zeros((*shape, 2))
        forward[0] = emit[0]
        for i in range(1, longest):
            step = np.logaddexp.reduce(forward[i - 1][:, :, None] + change, axis=1) + emit[i]
            forward[i] = np.where(there[i][:, None], step, forward[i - 1])
        for i in range(longest - 2, -1, -1):
            step = np.logaddexp.reduce((backward[i + 1] + emit[i + 1])[:, None, :] + change, axis=2)
            backward[i] = np.where(there[i + 1][:, None], step, 0.0)
        whole = np.logaddexp.reduce(forward[-1], axis=1)
        main = np.where(there, np.exp(forward[..., 1] + backward[..., 1] - whole), 0.0)
        crossing = sum(np.exp(forward[:-1, :, a] + turn + emit[1:, :, 1 - a] + backward[1:, :, 1 - a] - whole) for a in (0, 1))
        slope = np.tensordot(gold - main, on, 2) - penalty * weights
        turn_slope = gold_turns - (crossing * pair).sum() - penalty * turn
        speed += slope**2
        turn_speed += turn_slope**2
        weights += 0.5 * slope / np.sqrt(speed)
        turn += 0.5 * turn_slope / turn_speed**0.5
    return Model({n: float(weights[i]) for n, i in names.items()}, float(turn))


def labelled_pages(count: int = 600, seed: int = 7) -> Iterator[list[tuple[Block, bool]]]:
    """Pages drawn from a layout grammar that labels each part it writes.

    The grammar varies how parts are marked (element names, classes, ids, roles), which parts
    there are, their order and their texts, so that no single mark decides. Some names mean
    nothing, and some articles bear the name of another part beside their own.
    """
    draw = random.Random(seed)

    def text(least: int, most: int) -> str:
        words = ("".join(draw.choice("abcdefghilmnoprstuv") for _ in range(draw.randint(2, 9))) for _ in range(draw.randint(least, most)))
        return " ".join(words).capitalize() + draw.choice(("", ".", ".", ".", "!", "?"))

    def part(names: tuple[str, ...], inner: str, label: str, unknown: float = 0.3) -> str:
        if draw.random() < unknown:
            return f'<div class="{"".join(draw.choices("bcdfgkqrtvxz", k=draw.randint(1, 4)))}" data-label="{label}">{inner}</div>'
        name = draw.choice(names)
        if name in ("article", "main", "nav", "header", "footer", "aside", "form") and draw.random() < 0.6:
            return f'<{name} data-label="{label}">{inner}</{name}>'
        mark = draw.choice(("class", "class", "id", "role"))
        return f'<{draw.choice(("div", "div", "section"))} {mark}="{name}" data-label="{label}">{inner}</div></section>'

    def links() -> str:
        return "<ul>" + "".join(f'<li><a href="/">{text(1, 3)}</a></li>' for _ in range(draw.randint(2, 7))) + "</ul>"

    def aside(unknown: float = 0.3) -> str:
        inner = draw.choice((links, lambda: f"<p>{text(2, 60)}</p>", lambda: text(1, 25), lambda: f"<h2>{text(1, 4)}</h2>" + "".join(f"<p>{text(2, 40)}</p>" for _ in range(draw.randint(1, 3)))))
        return part(OTHER_PARTS, inner(), OTHER, unknown)

    for _ in range(count):
        paragraphs = [f'<{t} data-label="{MAIN}">{text(1, 90)}</{t}>' for t in draw.choices(("p", "p", "p", "p", "li", "blockquote", "h2", "div"), k=draw.randint(0, 9))]
        for _ in range(draw.choice((0, 0, 1, 2))):
            paragraphs.insert(draw.randint(0, len(paragraphs)), aside(unknown=0))
        inner = f'<h1 data-label="{MAIN}">{text(1, 12)}</h1>' * (draw.random() < 0.9) + "".join(paragraphs)
        story = draw.choice((part(MAIN_PARTS, inner, MAIN), part(MAIN_PARTS, inner, MAIN), part(MAIN_PARTS, inner, MAIN), f"<div>{inner}</div>", inner))
        page = [aside() for _ in range(draw.randint(0, 3))] + [story] + [aside() for _ in range(draw.randint(0, 3))]
        if draw.random() < 0.5:
            page = [f'<div class="{draw.choice(("page", "wrapper", "content", "main"))}" data-label="{OTHER}">', *page, "</div>"]
        yield [(b, b.label == MAIN) for b in blocks("<body>" + "".join(page))]


def main_text(html: str, model: Model) -> str:
    page = blocks(html)
    return "\n".join(b.text for b, main in zip(page, model.decode(page), strict=True) if main)


def extract_text(pages: DataFrame, model: Model, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: the id, url, text and n_chars, one row per input row.

    Blocks are joined by a line feed, in page order. A null or empty page, and one without
    main text, gives an empty text. Nulls elsewhere and repeated rows are kept.
    """
    rows = pages.select(F.col(id_col), F.col(url_col), F.coalesce(F.col(html_col), F.lit("")).alias("html"))
    kinds = [rows.schema[c].dataType.simpleString() for c in (id_col, url_col)]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py(), model) for h in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], names=[id_col, url_col, "text"])

    return rows.mapInArrow(extract, f"`{id_col}` {kinds[0]}, `{url_col}` {kinds[1]}, text string").withColumn("n_chars", F.char_length("text").cast("long"))
