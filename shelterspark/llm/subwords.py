"""Subword ids exactly as the tokenizers library gives them, for whole corpora."""

from __future__ import annotations

import json
import re
from array import array

import tiktoken
from tokenizers import Tokenizer

# Letters, digits and white space up to U+024F, whose classes are settled in
# every Unicode version.
LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
NUMBERS = "0-9²³¹¼-¾"
SPACES = "\t-\r \x85\xa0"
PIECES = re.compile(
    f"'(?:s|t|re|ve|m|ll|d)| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^{SPACES}{LETTERS}{NUMBERS}]+"
    f"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
)
UNSETTLED = re.compile("[^\x00-ɏ]")


def byte_alphabet() -> dict[str, int]:
    """The characters by which byte-level vocabularies write each byte."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class SubwordEncoder:
    """Encodes texts to ids, as bytes of little-endian unsigned 32-bit numbers.

    Byte-level BPE never merges across pieces (a word with the space before it,
    a run of digits, ...), so each distinct piece is encoded once and then
    remembered.  Texts with other characters than the settled ones, and
    tokenizers of other kinds, go through the library itself.
    """

    LIMIT = 1 << 19

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.pieces: dict[str, bytes] = {}
        parts = json.loads(definition)
        split = parts["pre_tokenizer"] or {}
        plain = (
            parts["model"]["type"] == "BPE" and split.get("type") == "ByteLevel" and parts["normalizer"] is None
            and split.get("use_regex") and not split.get("add_prefix_space")
            and all(not t["lstrip"] and not t["rstrip"] and not t["single_word"] for t in parts["added_tokens"])
        )
        self.fast = self._ranked(parts) if plain else None
        added = {t["content"]: array("I", [t["id"]]).tobytes() for t in parts["added_tokens"]}
        self.added = added
        self.at_added = re.compile("(" + "|".join(map(re.escape, added)) + ")") if added else None

    @staticmethod
    def _ranked(parts: dict) -> tiktoken.Encoding | None:
        """The vocabulary as merge ranks, if its ids follow the order of its merges."""
        letters, vocabulary = byte_alphabet(), parts["model"]["vocab"]
        merges = [m if isinstance(m, str) else " ".join(m) for m in parts["model"]["merges"]]
        if any(vocabulary[m.replace(" ", "")] != 256 + i for i, m in enumerate(merges)):
            return None
        added = {t["content"] for t in parts["added_tokens"]}
        ranks = {bytes(letters[c] for c in t): i for t, i in vocabulary.items() if t not in added}
        return tiktoken.Encoding("pieces", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        if self.fast is None or UNSETTLED.search(text):
            return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()
        if self.at_added is None:
            return self._plain(text)
        return b"".join(self.added.get(part) or self._plain(part) for part in self.at_added.split(text))

    def _plain(self, text: str) -> bytes:
        found = PIECES.findall(text)
        known = self.pieces
        try:
            return b"".join([known[piece] for piece in found])
        except KeyError:
            if len(known) > self.LIMIT:
                known.clear()
            for piece in set(found).difference(known):
                known[piece] = array("I", self.fast.encode_ordinary(piece)).tobytes()
            return b"".join([known[piece] for piece in found])
