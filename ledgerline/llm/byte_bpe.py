"""A byte-level BPE vocabulary file as data: tokens, merge order and the split rule.

The file is a ``tokenizers`` JSON file. Texts are cut into *units* before anything else:
a run of white space with the word after it. Every token boundary rule of the vocabulary
has a boundary between a word and the white space behind it, so units are tokenised
independently of each other, and what was found for one unit holds wherever it recurs.
"""

from __future__ import annotations

import json
import re

#: Unicode white space, as the split rule's \s has it.
SPACE = "\t-\r \x85\xa0  -     　"
UNITS = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: The split rule of byte-level BPE vocabularies: contractions, words, numbers, signs, space.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the file: itself, or 256 and up in order."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """Tokens and merges of a byte-level BPE file.

    ranks: token bytes -> id, in merge order. parts: token id -> the two ids it is merged
    from (single bytes have none). special: text of each added token -> id.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            stored = json.load(f)
        letters, vocab = byte_letters(), stored["model"]["vocab"]
        raw = lambda token: bytes(letters[c] for c in token)
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.ranks = {raw(t): i for t, i in vocab.items() if t not in self.special}
        self.merged: dict[tuple[int, int], int] = {}
        self.order: dict[int, int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        for k, pair in enumerate(stored["model"]["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            made = vocab[a + b]
            self.merged[vocab[a], vocab[b]] = made
            self.order[made], self.parts[made] = k, (vocab[a], vocab[b])
        self._specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def segments(self, text: str) -> list[str]:
        """The text cut at added tokens; odd places hold the added tokens themselves."""
        if self._specials is None or not any(s in text for s in self.special):
            return [text]
        return self._specials.split(text)
