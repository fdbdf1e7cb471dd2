"""Alignment of two tokenizers over the same texts, and how often their tokens are linked.

Both tokenizers cut the same bytes. Where a token of each ends at the same byte, the text is cut into groups, and
every token of one side in a group is linked with every token of the other side in it.

The groups come from a merge in lockstep: one state vector holds the next token of both sides for every stretch of
text of a batch. In each step the side that is behind moves on, in all stretches at once; where both ends meet, the
step marks a cut. Finished stretches leave the vector. Long documents enter as many stretches, cut at blanks where both
tokenizers begin a token, so that one long text does not leave the vector with a single entry.

The links of a group are counted by distinct ids, so a long group without a common end costs its distinct tokens
and not all pairs of its tokens.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from perilscope.llm.bpe import byte_letters
from perilscope.llm.scratch import Scratch

#: A blank between two characters that are no white space: both tokenizers begin a token there.
BLANK = re.compile(r" (?<=\S )(?=\S)")
#: Words that enter the state vector together.
STRETCH = 256
#: Characters of text that are aligned at once.
PORTION = 1_000_000
#: Words whose ids a worker remembers, and the longest of them.
REMEMBERED_WORDS, REMEMBERED_LENGTH = 300_000, 64
#: Id pairs that are broadcast with their counts; more are joined by shuffling.
BROADCAST_PAIRS = 5_000_000

LINKS = "array<struct<a:int,b:int,times:int>>"
_LINK = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("times", pa.int32())])


def lockstep_cuts(ends_a: np.ndarray, ends_b: np.ndarray, a: np.ndarray, b: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each token of both sides whether its end is also an end of the other side.

    ``ends_a`` and ``ends_b`` are the byte ends of all tokens; ``a`` and ``b`` hold the first token of each stretch, and
    ``stop`` the end of its tokens in ``ends_a``. Both sides of a stretch end at the same byte.
    """
    cut_a, cut_b = np.zeros(len(ends_a), bool), np.zeros(len(ends_b), bool)
    while a.size:
        end_a, end_b = ends_a[a], ends_b[b]
        met = end_a == end_b
        cut_a[a[met]] = True
        cut_b[b[met]] = True
        a = a + (end_a <= end_b)
        b = b + (end_b <= end_a)
        going = a < stop
        if not going.all():
            a, b, stop = a[going], b[going], stop[going]
    return cut_a, cut_b


def _offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts)])


def count_links(ids_a: np.ndarray, groups_a: np.ndarray, ids_b: np.ndarray, groups_b: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, ...]:
    """(document, a, b, times) of all links, ordered by the first three; ``docs`` names the document of each group."""
    key_a, times_a = np.unique(groups_a << 20 | ids_a, return_counts=True)
    key_b, times_b = np.unique(groups_b << 20 | ids_b, return_counts=True)
    partners = np.bincount(key_b >> 20, minlength=len(docs))
    group = key_a >> 20
    repeats = partners[group]
    left = np.repeat(np.arange(len(key_a)), repeats)
    right = np.arange(len(left)) - np.repeat(_offsets(repeats)[:-1] - _offsets(partners)[group], repeats)
    link = docs[group[left]] << 40 | (key_a[left] & 0xFFFFF) << 20 | key_b[right] & 0xFFFFF
    order = np.argsort(link, kind="stable")
    link, times = link[order], (times_a[left] * times_b[right])[order]
    first = np.flatnonzero(np.diff(link, prepend=-1))
    times = np.add.reduceat(times, first) if len(first) else times
    link = link[first]
    return link >> 40, link >> 20 & 0xFFFFF, link & 0xFFFFF, times


class TokenizerPair:
    """A byte-level tokenizer in the JSON form of the tokenizers library (A) and a sentencepiece model (B).

    A reads a blank and the text, B the text, before which it puts a blank itself.
    """

    def __init__(self, path_a: str, path_b: str):
        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.b = SentencePieceProcessor(model_file=path_b)
        letters = byte_letters()
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, i in self.a.get_vocab(with_added_tokens=False).items():
            self.bytes_a[i] = bytes(letters.get(c, 0) for c in token)
        pieces = [self.b.id_to_piece(i) for i in range(len(self.b))]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.joins_words = any(re.search("[^▁]▁", p) for p in pieces)
        self.sizes_a, self.sizes_b = (np.array(list(map(len, x))) for x in (self.bytes_a, self.bytes_b))
        # Each id as text, followed by what separates it from the next token: within its side, or at the side's end.
        self.names_a = np.array([f"{i}{mark}" for mark in ",|" for i in range(len(self.bytes_a))], object)
        self.names_b = np.array([f"{i}{mark}" for mark in ",;" for i in range(len(self.bytes_b))], object)
        self.known: dict[str, tuple[bytes, bytes] | None] = {}

    def words(self, text: str | None) -> list[str]:
        if not text:
            return []
        return [text] if self.joins_words else BLANK.split(text)

    def learn(self, words: set[str]) -> None:
        """Remember the ids of ``words``, or None where the tokens of the two sides are not the bytes of the word."""
        new = list(words)
        for word, a, b in zip(new, self.a.encode_batch([" " + w for w in new], add_special_tokens=False), self.b.encode(new, num_threads=1)):
            raw = (" " + word).encode()
            same = b"".join(map(self.bytes_a.__getitem__, a.ids)) == raw == b"".join(map(self.bytes_b.__getitem__, b))
            self.known[word] = (array("I", a.ids).tobytes(), array("I", b).tobytes()) if same else None

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """For each text: tokens of A, tokens of B, groups, the groups as text, links."""
        split = [self.words(t) for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        new = set(chain.from_iterable(split)) - self.known.keys()
        self.learn(new)
        known = self.known
        parts_a, parts_b, docs = [], [], []
        for doc, words in enumerate(split):
            ids = [known[w] for w in words]
            if None in ids:
                continue
            for i in range(0, len(ids), STRETCH):
                part = ids[i:i + STRETCH]
                parts_a.append(b"".join([a for a, _ in part]))
                parts_b.append(b"".join([b for _, b in part]))
                docs.append(doc)
        for word in new:
            if len(word) > REMEMBERED_LENGTH:
                del known[word]
        return self.groups(len(texts), np.array(docs, np.int64), parts_a, parts_b)

    def groups(self, n: int, docs: np.ndarray, parts_a: list[bytes], parts_b: list[bytes]) -> list[pa.Array]:
        ids_a, ids_b = (np.frombuffer(b"".join(p), np.uint32).astype(np.int64) for p in (parts_a, parts_b))
        sizes_a, sizes_b = (np.array(list(map(len, p)), np.int64) // 4 for p in (parts_a, parts_b))
        starts_a, starts_b = _offsets(sizes_a), _offsets(sizes_b)
        cut_a, cut_b = lockstep_cuts(np.cumsum(self.sizes_a[ids_a]), np.cumsum(self.sizes_b[ids_b]), starts_a[:-1], starts_b[:-1], starts_a[1:])
        group_a, group_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b
        doc_of_group = np.repeat(docs, sizes_a)[cut_a]
        n_a, n_b = (np.bincount(docs, s, n).astype(np.int64) for s in (sizes_a, sizes_b))
        # In the text, the tokens of A in a group stand before those of B.
        before_b, until_a = _offsets(np.bincount(group_b, minlength=len(doc_of_group))), np.cumsum(np.bincount(group_a, minlength=len(doc_of_group)))
        written = np.empty(len(ids_a) + len(ids_b), object)
        written[np.arange(len(ids_a)) + before_b[group_a]] = self.names_a[ids_a + cut_a * len(self.bytes_a)]
        written[np.arange(len(ids_b)) + until_a[group_b]] = self.names_b[ids_b + cut_b * len(self.bytes_b)]
        ends = _offsets(n_a + n_b).tolist()
        texts = ["".join(written[i:j].tolist())[:-1] for i, j in zip(ends, ends[1:])]
        doc, a, b, times = count_links(ids_a, group_a, ids_b, group_b, doc_of_group)
        links = pa.StructArray.from_arrays([pa.array(x, pa.int32()) for x in (a, b, times)], fields=list(_LINK))
        offsets = pa.array(_offsets(np.bincount(doc, minlength=n)), pa.int32())
        return [pa.array(n_a), pa.array(n_b), pa.array(np.bincount(doc_of_group, minlength=n)), pa.array(texts, pa.string()), pa.ListArray.from_arrays(offsets, links)]


@lru_cache(maxsize=2)
def tokenizer_pair(path_a: str, path_b: str) -> TokenizerPair:
    # An executor's tasks use its cores already.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TokenizerPair(path_a, path_b)


def align_documents(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """The groups and links of every text under two tokenizers.

    Returns the columns of ``docs`` but ``text``, and n_a, n_b (tokens of each side), n_groups, groups (ids as text:
    ``a1,a2|b1;a3|b2,b3``) and links (each linked id pair and how often it occurs in the text). Columns of ``docs`` with
    these names are replaced. Texts that are null or empty, or that a tokenizer does not keep byte for byte, have no
    tokens: zeros, an empty text and no links.
    """
    added = T.StructType.fromDDL(f"n_a long, n_b long, n_groups long, groups string, links {LINKS}").fields
    kept = [c for c in docs.columns if c not in {"text", *[f.name for f in added]}]

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tokenizer_pair(path_a, path_b)
        names = [*kept, *[f.name for f in added]]
        for batch in batches:
            texts = batch.column(len(kept)).to_pylist()
            start = size = 0
            for i, text in enumerate(texts, 1):
                size += len(text or "")
                if size >= PORTION or i == len(texts):
                    own = [c.slice(start, i - start) for c in batch.columns[:-1]]
                    yield pa.RecordBatch.from_arrays([*own, *pair.align(texts[start:i])], names)
                    start, size = i, 0

    rows = docs.select(*[F.col(f"`{c}`") for c in kept], F.col("text").cast("string"))
    return rows.mapInArrow(align, T.StructType([*[docs.schema[c] for c in kept], *added]))


def score_links(aligned: DataFrame, scratch: Scratch, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """How common the links of each document are in all documents of ``aligned``.

    ``aligned`` has a column ``links`` as :func:`align_documents` gives it. In its place come n_links (links of the
    document), n_best (those whose id pair is found in as many documents as any pair of the same A id) and count_sum
    (the documents that hold the id pair, summed over the links). Equal documents count one by one.
    """
    added = {"links", "n_links", "n_best", "count_sum"}
    kept = [F.col(f"`{c}`") for c in aligned.columns if c not in added]
    rows = scratch.save(aligned.select(F.monotonically_increasing_id().alias("row"), F.struct(F.lit(0).alias("_"), *kept).alias("doc"), "links"), "links")
    links = rows.select("row", F.inline("links"))
    counts = links.groupBy("a", "b").agg(F.count("*").alias("n_docs"))
    most = counts.groupBy("a").agg(F.max("n_docs").alias("most"))
    pairs = scratch.save(counts.join(most, "a").select("a", "b", "n_docs", (F.col("n_docs") == F.col("most")).cast("long").alias("best")), "pairs")
    if pairs.count() <= broadcast_pairs:
        pairs = F.broadcast(pairs)
    sums = links.join(pairs, ["a", "b"]).groupBy("row").agg(
        F.sum("times").alias("n_links"), F.sum(F.col("times") * F.col("best")).alias("n_best"), F.sum(F.col("times") * F.col("n_docs")).alias("count_sum"))
    scored = rows.select("row", "doc").join(sums, "row", "left").fillna(0, ["n_links", "n_best", "count_sum"])
    return scored.select("doc.*", "n_links", "n_best", "count_sum").drop("_")
