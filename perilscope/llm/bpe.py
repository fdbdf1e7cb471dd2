"""Exact byte-level BPE encoding and decoding by dynamic programming over prefixes.

A merge list gives every text exactly one token sequence, and every prefix of it has exactly one
last token. For each prefix of a word the automaton over the vocabulary names the tokens that end
there; the one that is compatible with the last token of the shorter prefix is stored, and following
the stored tokens backwards gives the ids without replaying the merges.

Texts are split into words by the vocabulary's own pattern, and a word's ids are remembered up to a
fixed number of words, so a corpus costs one lookup for each word and the search for each new one.

Null texts count as empty: no ids, and the empty string when decoded.
"""

from __future__ import annotations

import json
from array import array
from functools import lru_cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The split pattern of byte-level vocabularies of this kind.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Words whose ids a worker remembers.
REMEMBERED_WORDS = 600_000


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: printable bytes stand for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class BytePairCodec:
    """Encoder and decoder of one vocabulary file in the JSON form of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = byte_letters()
        vocab = spec["model"]["vocab"]
        self.token_bytes = {i: bytes(letters[c] for c in token) for token, i in vocab.items()}
        self.parts: dict[int, tuple[int, int]] = {}
        self.merged: dict[tuple[int, int], int] = {}
        self.rank: dict[int, int] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            ids = vocab[left], vocab[right]
            whole = vocab[left + right]
            self.merged[ids] = rank
            if whole not in self.parts:
                self.parts[whole], self.rank[whole] = ids, rank
        self.special = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.token_bytes |= {i: text.encode() for text, i in self.special.items()}
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.automaton = ahocorasick.Automaton()
        for token, i in vocab.items():
            raw = self.token_bytes[i].decode("latin-1")
            self.automaton.add_word(raw, (len(raw), i))
        self.automaton.make_automaton()
        self.compatible: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}
        self.runs: dict[str, bytes] = {}

    def stays_apart(self, left: int, right: int) -> bool:
        """Whether the merges leave ``left`` and ``right`` as two tokens when their texts stand side by side.

        Undo merges from the latest to the earliest: at each time the two pieces that touch at the
        border must not have been merged before one of them grew into the next larger piece.
        """
        before = len(self.merged)
        while True:
            rank = self.merged.get((left, right))
            if rank is not None and rank < before:
                return False
            a, b = self.rank.get(left, -1), self.rank.get(right, -1)
            if a < 0 and b < 0:
                return True
            # A merge of equal rank happens from the left, so the left piece is the older one then.
            if a > b:
                before, left = a, self.parts[left][1]
            else:
                before, right = b + 1, self.parts[right][0]

    def encode_word(self, word: str) -> bytes:
        """Ids of one word as little-endian unsigned 32-bit integers."""
        raw = word.encode().decode("latin-1")
        last = [-1] * (len(raw) + 1)
        last[0] = -2
        sizes = [0] * (len(raw) + 1)
        compatible = self.compatible
        for end, (size, token) in self.automaton.iter(raw):
            end += 1
            if last[end] != -1:
                continue
            previous = last[end - size]
            if previous == -1:
                continue
            if previous != -2:
                pair = previous, token
                fits = compatible.get(pair)
                if fits is None:
                    if len(compatible) > 2_000_000:
                        compatible.clear()
                    fits = compatible[pair] = self.stays_apart(previous, token)
                if not fits:
                    continue
            last[end], sizes[end] = token, size
        ids, end = array("I"), len(raw)
        while end:
            ids.append(last[end])
            end -= sizes[end]
        ids.reverse()
        return ids.tobytes()

    def encode_run(self, run: str) -> bytes:
        """Ids of a stretch of text without special tokens, word by word."""
        out, known = [], self.known
        for word in WORDS.findall(run):
            ids = known.get(word)
            if ids is None:
                ids = self.encode_word(word)
                if len(known) >= REMEMBERED_WORDS:
                    known.clear()
                if len(word) <= 64:
                    known[word] = ids
            out.append(ids)
        return b"".join(out)

    def encode_plain(self, text: str) -> bytes:
        """Ids of a text without special tokens.

        A single blank between two other characters always begins a word, so the text between such blanks has ids
        of its own and can be remembered as it is. Other white space sends the text through the pattern as a whole.
        """
        first, *rest = text.split(" ")
        if not first or first[-1].isspace():
            return self.encode_run(text)
        runs = self.runs
        out = [self.encode_run(first)]
        for run in rest:
            ids = runs.get(run)
            if ids is None:
                if not run or run[0].isspace() or run[-1].isspace():
                    return self.encode_run(text)
                ids = self.encode_run(" " + run)
                if len(runs) >= REMEMBERED_WORDS:
                    runs.clear()
                if len(run) <= 64:
                    runs[run] = ids
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str | None) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers; special tokens keep their own id."""
        if not text:
            return b""
        if not any(map(text.__contains__, self.special)):
            return self.encode_plain(text)
        pieces = self.special_pattern.split(text)
        return b"".join(array("I", [self.special[p]]).tobytes() if p in self.special else self.encode_plain(p) for p in pieces)

    def decode(self, ids: bytes | None) -> str:
        """Text of the ids; bytes that are no UTF-8 become replacement characters."""
        return b"".join(map(self.token_bytes.__getitem__, array("I", ids or b""))).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(path: str) -> BytePairCodec:
    return BytePairCodec(path)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with its columns, ``ids`` and ``decoded`` (the text that the ids give back).

    ``ids`` is binary: one little-endian unsigned 32-bit integer for each token. Columns of ``docs`` with these names
    are replaced.
    """

    def encode(texts: pa.Array) -> pa.Array:
        own = codec(path)
        ids = [own.encode(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(map(own.decode, ids), pa.string())], ["ids", "decoded"])

    both = F.arrow_udf(encode, "ids binary, decoded string")(F.col("text"))
    return docs.withColumns({"ids": both["ids"], "decoded": both["decoded"]})
