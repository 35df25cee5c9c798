"""Byte-level BPE vocabularies and the cut of texts into pieces that are encoded apart.

A vocabulary file of one or two megabytes is read once where the job is
defined and travels to the tasks with their code, so executors need no copy of
the file.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

import regex

#: Cuts a text into pieces; merges never cross from one piece into the next.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_space_before_space = re.compile(r" (?!\S)").search
_space_before_word = re.compile(r" (?=\S)")


@dataclass(frozen=True)
class Vocabulary:
    """Token bytes by id, and each mergeable pair as (left id, right id, rank, merged id)."""

    tokens: dict[int, bytes]
    merges: list[tuple[int, int, int, int]]
    specials: tuple[str, ...] = ()

    def byte_ids(self) -> list[int]:
        """The id of each single byte."""
        ids = {token: i for i, token in self.tokens.items() if len(token) == 1}
        return [ids[bytes([b])] for b in range(256)]


def read_ranks(path: str) -> Vocabulary:
    """A vocabulary stored as one base64 token and its rank per line; any split of a token may merge into it."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    merges = [
        (ranks[token[:i]], ranks[token[i:]], rank, rank)
        for token, rank in ranks.items()
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    return Vocabulary({rank: token for token, rank in ranks.items()}, merges)


def _printable_bytes() -> dict[str, int]:
    """The printable stand-in of each byte in a JSON vocabulary: itself, or the next free character from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def read_json(path: str) -> Vocabulary:
    """A byte-level BPE vocabulary stored as JSON with a list of merges in rank order."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    model, as_byte = stored["model"], _printable_bytes()
    ids = model["vocab"]
    merges = [(ids[a], ids[b], rank, ids[a + b]) for rank, (a, b) in enumerate(model["merges"])]
    specials = {token["content"] for token in stored["added_tokens"]}
    tokens = {i: bytes(as_byte[c] for c in token) for token, i in ids.items() if token not in specials}
    return Vocabulary(tokens, merges, tuple(sorted(specials)))


def chunks(text: str) -> list[str]:
    """Cut a text before every space that a word follows; no piece of SPLIT_PATTERN crosses such a cut.

    Each chunk but the first has lost its leading space.
    """
    if _space_before_space(text):
        return _space_before_word.split(text)
    return text.split(" ")


class ChunkValues(dict):
    """What `values` gives for the pieces of a chunk, kept by chunk while there is room.

    Words repeat, so most lookups end here; `fill` works out all missing
    chunks of many texts at once.
    """

    def __init__(self, values: Callable[[list[list[bytes]]], Iterable], room: int = 1_000_000):
        self._values = values
        self._room = room
        self._pieces = regex.compile(SPLIT_PATTERN).findall

    def fill(self, texts: list[list[str]]) -> None:
        """Make sure that every chunk of these texts is there; a text's first chunk has a key of its own."""
        wanted = set().union(*(text[1:] for text in texts))
        starts = {(text[0],) for text in texts}
        if len(self) > self._room:
            self.clear()
        missing = [c for c in wanted if c not in self] + [c for c in starts if c not in self]
        split = [self._pieces(c[0] if isinstance(c, tuple) else " " + c) for c in missing]
        self.update(zip(missing, self._values([[p.encode() for p in pieces] for pieces in split])))

    def of(self, text: list[str]) -> list:
        """The value of each chunk of one text, in order."""
        return [self[(text[0],)], *map(self.__getitem__, text[1:])]
