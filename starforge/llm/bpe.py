"""Byte-pair encoding with an automaton built from the merge list, and decoding.

The automaton's arcs are tokens, and the token sequences that it accepts are exactly those that
merging leaves.  It starts with an arc for each byte symbol from every state.  Merge number ``m``
of ``left`` and ``right`` then adds one gadget:

* the state behind ``left`` loses its arc ``right`` (the two no longer stay apart), and
* every state with an arc ``left`` gains an arc for the merged token, whose own state branches off
  the state behind ``right`` as that stands at time ``m``.

States share what they inherit, so a gadget stores one lost arc and one branch.  Whether a state
has an arc is resolved from these on first use and kept in a transition table.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from functools import partial

import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame

from starforge.llm.texts import map_texts, remembers

SPACES = regex.compile(r"\s+")
END = "</w>"
NEVER = 1 << 60
KEEP_CHUNKS = 150_000
KEEP_ARCS = 300_000


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte: itself, or else the next from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in printable)
    return {b: chr(b) for b in printable} | {b: chr(256 + n) for n, b in enumerate(others)}


class MergeAutomaton:
    """Transitions over tokens for one merge list; words come in as byte symbols."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]]) -> None:
        self.ids = vocab
        self.reach: dict[str, int] = {}
        for token in vocab:
            plain = token.removesuffix(END)
            self.reach[plain[:2]] = max(len(plain), self.reach.get(plain[:2], 1))
        self.lost: dict[tuple[int, int], int] = {}
        self.made: dict[int, tuple[int, int, int]] = {}
        for time, (left, right) in enumerate(merges):
            a, b = vocab[left], vocab[right]
            self.lost[a, b] = time
            self.made[vocab[left + right]] = (a, b, time)
        self.arcs: dict[int, bool] = {}

    def lost_at(self, state: int, arc: int) -> int:
        """When the state behind token ``state`` lost the arc ``arc``, by itself or by inheritance."""
        first, until = NEVER, NEVER
        while True:
            time = self.lost.get((state, arc), NEVER)
            if time < until:
                first = time
            if state not in self.made:
                return first
            _, state, until = self.made[state]

    def has_arc(self, state: int, arc: int) -> bool:
        """Whether token ``arc`` can follow token ``state``: each left part of it was there to be merged."""
        at, until = arc, NEVER - 1
        while self.lost_at(state, at) > until:
            if at not in self.made:
                return True
            at, _, until = self.made[at]
        return False

    def encode(self, word: str) -> list[int]:
        """The tokens of one word: the one accepted path, longest arcs tried first.

        Each prefix has one accepted path too, so a position from which no arc leads on lies on no
        path of the whole word and is not entered again.
        """
        size, ids, arcs = len(word), self.ids, self.arcs
        path, starts, dead = [], [], set()
        at, end = 0, min(size, self.reach.get(word[:2], 1))
        while at < size:
            while end > at:
                token = ids.get(word[at:end] if end < size else word[at:] + END)
                if token is not None and end not in dead:
                    if not path:
                        break
                    pair = path[-1] << 32 | token
                    if pair not in arcs:
                        arcs[pair] = self.has_arc(path[-1], token)
                    if arcs[pair]:
                        break
                end -= 1
            if end > at:
                path.append(token)
                starts.append(at)
                at, end = end, min(size, end + self.reach.get(word[end : end + 2], 1))
            else:
                dead.add(at)
                path.pop()
                at, end = starts.pop(), at - 1
        if len(arcs) > KEEP_ARCS:
            arcs.clear()
        return path


class WordTokenizer:
    """A tokenizer file with lower-casing, split words and a word-end mark, on the automaton."""

    def __init__(self, spec: dict) -> None:
        model = spec["model"]
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        self.automaton = MergeAutomaton(model["vocab"], merges)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = {i: t for t, i in (model["vocab"] | self.special).items()}
        self.special_split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"])
        self.symbols = byte_symbols()
        self.known: dict[str, bytes] = {}

    def _chunk(self, chunk: str) -> bytes:
        """Token ids of text without white space; the same for a word by itself."""
        words = self.words.findall(chunk)
        if len(words) == 1 and words[0] == chunk:
            symbols = "".join(map(self.symbols.__getitem__, chunk.encode()))
            made = array("I", self.automaton.encode(symbols)).tobytes()
        else:
            made = b"".join([self.known.get(w) or self._chunk(w) for w in words])
        if len(self.known) >= KEEP_CHUNKS:
            self.known.clear()
        self.known[chunk] = made
        return made

    def encode(self, text: str) -> bytes:
        """Token ids of ``text`` as little-endian unsigned 32-bit integers."""
        parts = self.special_split.split(text) if self.special_split and any(s in text for s in self.special) else [text]
        known, made = self.known, []
        for part in parts:
            if part in self.special:
                made.append(self.special[part].to_bytes(4, "little"))
                continue
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            # str.split also splits at four separators that are not white space to the tokenizer
            chunks = SPACES.split(plain) if any(c in plain for c in "\x1c\x1d\x1e\x1f") else plain.split()
            made += [known.get(c) or self._chunk(c) for c in chunks]
        return b"".join(made)

    def decode(self, ids: bytes) -> str:
        """The labels of the arcs that ``ids`` name, joined by spaces."""
        return " ".join(map(self.labels.__getitem__, memoryview(ids).cast("I")))


_LOADED: dict[str, WordTokenizer] = {}
remembers(__name__, _LOADED.clear)


def load_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, read once in each process."""
    if path not in _LOADED:
        with open(path if os.path.exists(path) else SparkFiles.get(os.path.basename(path)), encoding="utf-8") as f:
            _LOADED[path] = WordTokenizer(json.load(f))
    return _LOADED[path]


def _encode_decode(path: str, text: str) -> tuple[int, bytes, str]:
    tokenizer = load_tokenizer(path)
    ids = tokenizer.encode(text)
    return len(ids) // 4, ids, tokenizer.decode(ids)


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` (packed unsigned 32-bit integers) and ``decoded`` text.

    Every row is encoded whole; a null or empty text has no tokens.  The tokenizer file is sent
    to the executors once.
    """
    docs.sparkSession.sparkContext.addFile(tokenizer_file)
    return map_texts(docs, partial(_encode_decode, tokenizer_file), "n_tokens long, ids binary, decoded string", id_col, text_col)
