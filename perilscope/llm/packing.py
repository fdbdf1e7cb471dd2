"""Harmonic packing: documents become token sequences of one capacity with little padding.

A sequence of capacity C belongs to a class k and holds exactly k pieces, each at most C/k long, so a
bin is filled by counting and workers pack on their own without exchanging anything. A document is cut
into whole sequences first; what remains is cut at the largest share C/k that fits, until a piece is
within ``slack`` of its class's share or shorter than ``least``.

Every worker ends with at most one unfinished bin for each class. It deals their pieces into whole
sequences, cut where one is full, and what is left of them into sequences whose lengths are powers of
two, which need no padding. A task that runs again on the same rows gives the same sequences.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from unicodedata import is_normalized

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from perilscope.llm.bpe import byte_letters

CAPACITY = 4096
#: Words whose ids a worker remembers.
REMEMBERED_WORDS = 1_000_000

SCHEMA = pa.schema([(name, pa.binary() if name == "ids" else pa.int64()) for name in ("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset")])


class WordTokenizer(dict):
    """Ids of words for vocabularies that lower-case words, split off punctuation and drop white space.

    Each word is encoded once and remembered; a comma or full stop behind a letter is a word of its own. A word of
    lower-case letters alone is one unit of the vocabulary's byte-level model and goes to it directly. Words share the ids
    of their lower-case form, except around special tokens, which are matched before the text is lower-cased.
    """

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.letters = {b: letter for letter, b in byte_letters().items()}
        self.endings = {ord(","): self.ids(","), ord("."): self.ids(".")}

    def ids(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        ending = self.endings.get(word[-1], b"") if word[-2:-1].isalpha() else b""
        core = word[:-1] if ending else word
        lower = core.lower()
        if not any(token in lower for token in self.special):
            core = lower
        ids = self.get(core)
        if ids is None:
            text = core.decode()
            if text.isalpha() and text == text.lower() and is_normalized("NFC", text):
                ids = array("I", [t.id for t in self.model.tokenize(core.decode("latin-1").translate(self.letters))]).tobytes()
            else:
                ids = self.ids(text)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[core] = ids
        ids += ending
        if core != word:
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """Little-endian unsigned 32-bit ids of ``text``; null counts as empty."""
        return b"".join(map(self.__getitem__, (text or "").encode().split()))


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    return WordTokenizer(path)


def cuts(tokens: int, capacity: int = CAPACITY, slack: float = 1 / 64, least: int = 64) -> Iterator[tuple[int, int]]:
    """(length, class) of each piece of a document of ``tokens`` tokens."""
    while tokens >= capacity:
        yield capacity, 1
        tokens -= capacity
    while tokens:
        k = capacity // tokens
        if tokens <= least or k * tokens >= capacity * (1 - slack):
            yield tokens, k
            return
        share = capacity // (k + 1)
        yield share, k + 1
        tokens -= share


def tail_sizes(tokens: int, capacity: int) -> Iterator[int]:
    """Sequence lengths that hold ``tokens`` without padding: whole sequences, then powers of two."""
    yield from [capacity] * (tokens // capacity)
    yield from (2**k for k in reversed(range(capacity.bit_length())) if tokens % capacity & 2**k)


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 2, capacity: int = CAPACITY) -> DataFrame:
    """One row for each piece of each document, with its ids and its place in a sequence.

    Columns: doc_id, start (the document's ids before the piece), length, ids (little-endian unsigned 32-bit
    integers), doc_tokens (the document's ids, ``end_id`` included), sequence_id, offset. Each row of ``docs`` is a
    document, also when ids repeat or are null; a null or empty text gives ``end_id`` alone. Other columns are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(tokenizer_path)
        end = end_id.to_bytes(4, "little")
        sequence = TaskContext.get().partitionId() << 36
        open_bins: dict[int, list[tuple]] = {}
        out: list[tuple] = []
        size = 0

        def close(pieces: list[tuple]) -> None:
            nonlocal sequence, size
            offset = 0
            for piece in pieces:
                out.append((*piece, sequence, offset))
                offset += piece[2]
            sequence += 1
            size += offset

        def batch() -> pa.RecordBatch:
            nonlocal size
            columns = [pa.array(c, f.type) for c, f in zip(zip(*out), SCHEMA)]
            out.clear()
            size = 0
            return pa.RecordBatch.from_arrays(columns, schema=SCHEMA)

        for rows in batches:
            for doc_id, text in zip(rows.column(0), rows.column(1)):
                ids = tokenizer.encode(text.as_py()) + end
                start, total = 0, len(ids) // 4
                for length, k in cuts(total, capacity):
                    own = open_bins.setdefault(k, [])
                    own.append((doc_id.as_py(), start, length, ids[4 * start:4 * (start + length)], total))
                    start += length
                    if len(own) == k:
                        close(open_bins.pop(k))
                if size >= 1_000_000:
                    yield batch()
        left = list(chain.from_iterable(open_bins.values()))[::-1]
        for room in tail_sizes(sum(piece[2] for piece in left), capacity):
            pieces = []
            while room:
                doc_id, start, length, ids, total = left.pop()
                taken = min(room, length)
                pieces.append((doc_id, start, taken, ids[:4 * taken], total))
                if taken < length:
                    left.append((doc_id, start + taken, length - taken, ids[4 * taken:], total))
                room -= taken
            close(pieces)
        if out:
            yield batch()

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(pack, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
