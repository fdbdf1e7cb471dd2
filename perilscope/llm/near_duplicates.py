"""Near-duplicate documents: MinHash bands find candidates, Bayesian tests thin them out, full sets confirm.

A document's set holds the distinct runs of five words (fewer words: all of them as one run); two
documents are linked if their sets' Jaccard similarity reaches the threshold.

1. Documents with equal sets form one class; from here on classes stand for their documents.
2. Classes that agree in one of the signature's bands share a bucket.
3. Every class is compared with two members of each of its buckets: the one that shares buckets with most
   classes, which lies at the centre of a group, and a random one. The links found join nearly all of a
   large group. The second pass takes what shares a bucket and is not connected yet: as pairs in buckets of
   up to ``SMALL`` classes, so that pairs grow with the classes, and in larger ones block against block,
   where full sets are compared inside a task and only links leave it. No bucket is capped.
4. A pair's signatures are compared batch by batch; the pair is dropped once the posterior probability
   of reaching the threshold falls below the chosen miss probability. The rest are compared exactly.

Words are lower-cased in A-Z and divided by ASCII white space. Null texts and texts without words have
an empty set and are linked with nothing. Sets are compared by 64-bit hashes of their members.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from perilscope.llm.components import connected_components
from perilscope.llm.scratch import Scratch

RUN = 5
BANDS, ROWS = 32, 5
#: Signature values compared before each look at the posterior.
BATCH = 32
#: Classes in a bucket up to which its pairs are listed; and set members of one side of a block.
SMALL, BLOCK = 64, 1_000_000
#: Numbers in one matrix while a block is compared.
CELLS = 8_000_000

_random = np.random.default_rng(11)
_PLACE = _random.integers(0, 2**63, RUN, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FACTOR = (_random.integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
_SHIFT = _random.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)[:, None]


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's word runs."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if len(words) < RUN:
        hashes = np.concatenate((hashes, np.full(RUN - len(words), len(words), np.uint64)))
    runs = hashes[:len(hashes) - RUN + 1] * _PLACE[0]
    for k in range(1, RUN):
        runs += hashes[k:len(hashes) - RUN + 1 + k] * _PLACE[k]
    return np.unique(runs ^ (runs >> np.uint64(29)))


def signature(runs: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each of the permutations; the set may not be empty."""
    short = (runs >> np.uint64(16)).astype(np.uint32)
    parts = [(((short[k:k + 8192] ^ _SHIFT) * _FACTOR)).min(axis=1) for k in range(0, len(short), 8192)]
    return np.minimum.reduce(parts)


def sketches(docs: DataFrame) -> DataFrame:
    """For each row: doc_id, text_key, n_shingles, set_key, bands (a bucket for each) and signature (a byte for each value)."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            sizes, keys, bands, bytes_ = [], [], [], []
            for text in rows.column(2):
                runs = shingles(text.as_py())
                sizes.append(len(runs))
                if not len(runs):
                    keys.append(None), bands.append(None), bytes_.append(None)
                    continue
                values = signature(runs)
                keys.append(xxh3_64_intdigest(runs.tobytes()) - 2**63)
                bytes_.append((values >> np.uint32(9)).astype(np.uint8).tobytes())
                bands.append(np.array([xxh3_64_intdigest(band.tobytes(), seed=k) for k, band in enumerate(values.reshape(BANDS, ROWS))], np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.array(sizes, pa.int64()), pa.array(keys, pa.int64()), pa.array(bands, pa.list_(pa.int64())), pa.array(bytes_, pa.binary())],
                ["doc_id", "text_key", "n_shingles", "set_key", "bands", "signature"])

    rows = docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), F.col("text").cast("string"))
    return rows.mapInArrow(sketch, "doc_id long, text_key long, n_shingles long, set_key long, bands array<long>, signature binary")


def text_key() -> Column:
    return F.xxhash64(F.col("text").cast("string"))


@lru_cache(maxsize=8)
def fewest_matches(threshold: float, miss: float) -> tuple[int, ...]:
    """After each batch, the matches below which a pair reaches ``threshold`` with a probability under ``miss``.

    The similarity has a uniform prior; two different values share their byte once in 256 times.
    """
    grid = (np.arange(4000) + 0.5) / 4000
    agree = grid + (1 - grid) / 256
    needed = []
    for seen in range(BATCH, BANDS * ROWS + 1, BATCH):
        for matches in range(seen + 1):
            likelihood = matches * np.log(agree) + (seen - matches) * np.log(1 - agree + 1e-12)
            posterior = np.exp(likelihood - likelihood.max())
            if posterior[grid >= threshold].sum() >= miss * posterior.sum():
                break
        needed.append(matches)
    return tuple(needed)


def may_reach(a: Column, b: Column, threshold: float, miss: float) -> Column:
    """Whether two signatures pass the test after every batch."""

    def test(left: pa.Array, right: pa.Array) -> pa.Array:
        x, y = (np.frombuffer(b"".join(s.to_pylist()), np.uint8).reshape(len(s), BANDS * ROWS) for s in (left, right))
        alive, matches = np.arange(len(x)), np.zeros(len(x), int)
        for k, least in enumerate(fewest_matches(threshold, miss)):
            part = slice(k * BATCH, (k + 1) * BATCH)
            matches[alive] += (x[alive, part] == y[alive, part]).sum(axis=1)
            alive = alive[matches[alive] >= least]
        out = np.zeros(len(x), bool)
        out[alive] = True
        return pa.array(out)

    return F.arrow_udf(test, "boolean")(a, b)


def reaches(a: Column, b: Column, percent: int) -> Column:
    """Whether the sets of two texts have 100 * intersection >= percent * union."""

    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        runs = lru_cache(maxsize=16)(shingles)
        out = []
        for s, t in zip(left, right):
            x, y = runs(s.as_py()), runs(t.as_py())
            if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
                out.append(False)
                continue
            both = np.concatenate((x, y))
            both.sort()
            shared = int((both[1:] == both[:-1]).sum())
            out.append(100 * shared >= percent * (len(both) - shared))
        return pa.array(out, pa.bool_())

    return F.arrow_udf(compare, "boolean")(a, b)


class Linker:
    """Confirms candidate pairs of classes; ``classes`` has id, doc_id, text_key and signature."""

    def __init__(self, docs: DataFrame, classes: DataFrame, scratch: Scratch, percent: int, miss: float):
        self.docs, self.classes, self.scratch, self.percent, self.miss = docs, classes, scratch, percent, miss

    def side(self, name: str, *columns: str) -> DataFrame:
        return self.classes.select(F.col("id").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in columns])

    def texts(self, ids: DataFrame) -> DataFrame:
        """``id`` and the text that stands for the class."""
        texts = self.docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), F.col("text").cast("string"))
        wanted = self.classes.join(ids.distinct(), "id").select("id", F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"))
        same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
        return texts.join(wanted, same).select("id", "text").dropDuplicates(["id"])

    def block_links(self, placed: DataFrame, large: DataFrame, name: str) -> DataFrame:
        """Links between what is not connected yet in large buckets: ``large`` has bucket, largest (root), members and apart.

        ``members`` and ``apart`` (those outside of the largest root) are sums of set sizes and give the number of blocks.
        """
        rows = placed.join(large, "bucket").withColumns({"m": F.ceil(F.col("members") / BLOCK), "q": F.ceil(F.col("apart") / BLOCK)})
        block = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
        every = lambda n: F.explode(F.sequence(F.lit(0), (F.col(n) - 1).cast("int")))
        one = rows.select("bucket", "id", "root", F.lit(False).alias("asks"), block("m").alias("m"), every("q").alias("q"))
        other = rows.where("root != largest").select("bucket", "id", "root", F.lit(True).alias("asks"), every("m").alias("m"), block("q").alias("q"))
        sets = self.scratch.save(self.texts(rows.select("id")).select("id", F.arrow_udf(_packed_shingles, "binary")("text").alias("runs")), f"{name}-sets")
        percent = self.percent

        def compare(table: pa.Table) -> pa.Table:
            return linked_in_block(table, percent)

        both = one.union(other).join(sets, "id").select("bucket", "m", "q", "id", "root", "asks", "runs")
        found = self.scratch.save(both.groupBy("bucket", "m", "q").applyInArrow(compare, "a long, b long").distinct(), f"{name}-links")
        self.scratch.drop(f"{name}-sets")
        return found

    def links(self, pairs: DataFrame, name: str) -> DataFrame:
        """Those of the distinct pairs (a, b) that reach the threshold, as a written table."""
        signed = pairs.join(self.side("a", "signature"), "a").join(self.side("b", "signature"), "b")
        likely = signed.where(may_reach(F.col("signature_a"), F.col("signature_b"), self.percent / 100, self.miss)).select("a", "b")
        likely = self.scratch.save(likely, f"{name}-likely")
        texts = self.scratch.save(self.texts(likely.select(F.col("a").alias("id")).union(likely.select("b"))), f"{name}-texts")
        both = likely.join(texts.select(F.col("id").alias("a"), F.col("text").alias("s")), "a").join(texts.select(F.col("id").alias("b"), F.col("text").alias("t")), "b")
        found = self.scratch.save(both.where(reaches(F.col("s"), F.col("t"), self.percent)).select("a", "b"), f"{name}-links")
        self.scratch.drop(f"{name}-texts", f"{name}-likely")
        return found


def _packed_shingles(texts: pa.Array) -> pa.Array:
    return pa.array([shingles(t.as_py()).tobytes() for t in texts], pa.binary())


def linked_in_block(table: pa.Table, percent: int) -> pa.Table:
    """For each asking row of a block, one link to each other root that it reaches.

    Asking rows are taken in slices, so that memory does not grow with the product of both sides. Runs that many of
    the other rows have are counted by matrix products, the others one by one.
    """
    ids, roots, asks = (table[c].to_numpy() for c in ("id", "root", "asks"))
    sets = [np.frombuffer(x.as_py(), np.uint64) for x in table["runs"]]
    sizes = np.array([len(x) for x in sets])
    left, right = np.flatnonzero(asks), np.flatnonzero(~asks)
    column = np.unique(np.concatenate(sets), return_inverse=True)[1]
    place = np.empty(len(sets), np.int64)
    place[left], place[right] = np.arange(len(left)), np.arange(len(right))
    row, asking = np.repeat(place, sizes), np.repeat(asks, sizes)
    in_right = np.bincount(column[~asking], minlength=column.max(initial=0) + 1)
    # The asking side stays ordered by row, the other one is ordered by run.
    left_row, left_run = row[asking], column[asking]
    order = np.argsort(column[~asking], kind="stable")
    right_row, begins = row[~asking][order], np.cumsum(in_right) - in_right
    many = np.flatnonzero(in_right > max(8, len(right) // 50))
    rank = np.full(len(in_right), -1)
    rank[many] = np.arange(len(many))
    height = max(1, CELLS // max(1, len(right)))
    width = max(1, CELLS // max(1, len(right), min(height, len(left))))
    found = []
    for top in range(0, len(left), height):
        rows = left[top:top + height]
        a, b = np.searchsorted(left_row, (top, top + len(rows)))
        own_row, own_run = left_row[a:b] - top, left_run[a:b]
        shared = np.zeros((len(rows), len(right)), np.float32)
        own_rank = rank[own_run]
        for begin in range(0, len(many), width):
            part = many[begin:begin + width]
            x, y = np.zeros((len(rows), len(part)), np.float32), np.zeros((len(part), len(right)), np.float32)
            here = (own_rank >= begin) & (own_rank < begin + len(part))
            x[own_row[here], own_rank[here] - begin] = 1
            for k, run in enumerate(part):
                y[k, right_row[begins[run]:begins[run] + in_right[run]]] = 1
            shared += x @ y
        few = (own_rank < 0) & (in_right[own_run] > 0)
        own_row, own_run = own_row[few], own_run[few]
        ends = np.cumsum(in_right[own_run])
        at = 0
        while at < len(own_run):
            done = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, done + CELLS // 4, "right")))
            counts = in_right[own_run[at:end]]
            steps = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            np.add.at(shared.reshape(-1), np.repeat(own_row[at:end], counts) * len(right) + right_row[np.repeat(begins[own_run[at:end]], counts) + steps], np.float32(1))
            at = end
        # No pair reaches the threshold with fewer common runs than that share of the asking row's.
        x, y = np.nonzero(100 * shared >= (percent * sizes[rows] * (1 - 1e-6)).astype(np.float32)[:, None])
        both = shared[x, y].astype(np.int64)
        x, y = rows[x], right[y]
        near = (both > 0) & (100 * both >= percent * (sizes[x] + sizes[y] - both)) & (roots[x] != roots[y])
        x, y = x[near], y[near]
        _, first = np.unique(np.stack((x, roots[y])), axis=1, return_index=True)
        found.append((ids[x[first]], ids[y[first]]))
    a, b = (np.concatenate([np.empty(0, np.int64), *side]) for side in (zip(*found) if found else ((), ())))
    return pa.table({"a": np.minimum(a, b).astype(np.int64), "b": np.maximum(a, b).astype(np.int64)})


def pair(a: str, b: str) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def group_near_duplicates(docs: DataFrame, percent: int = 75, miss: float = 1e-4) -> DataFrame:
    """For each row of ``docs``: doc_id, text_key, n_shingles, component_id (smallest doc_id reachable by links) and kept.

    ``kept`` marks the document whose id is its component's. Rows with a null doc_id belong to the component of their
    set, but keep no other row's place and are never kept unless their component has no id at all; then the text with the
    smallest key is kept.
    """
    scratch = Scratch(docs.sparkSession, "near-duplicates")
    rows = scratch.save(sketches(docs), "sketches")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first")
    grouped = rows.where("set_key is not null").groupBy(F.col("set_key").alias("id")).agg(first, F.first("signature").alias("signature"), F.first("bands").alias("bands"), F.first("n_shingles").alias("size"))
    classes = scratch.save(grouped.select("id", "first.doc_id", "first.text_key", "signature", "bands", "size"), "classes")

    exploded = classes.select("id", "size", F.explode("bands").alias("bucket"))
    shared = exploded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = scratch.save(exploded.join(shared, "bucket"), "members")

    linker = Linker(docs, classes, scratch, percent, miss)
    company = scratch.save(members.groupBy("id").agg(F.sum("n").alias("company")), "company")
    central = F.max(F.struct("company", "id"))["id"]
    other = F.min(F.struct(F.xxhash64("id"), "id"))["id"]
    pivots = members.join(company, "id").groupBy("bucket").agg(central.alias("p1"), other.alias("p2"))
    stars = members.join(pivots, "bucket").select("id", F.explode(F.array("p1", "p2")).alias("pivot")).where("id != pivot")
    links = linker.links(stars.select(*pair("id", "pivot")).distinct(), "stars")
    roots = connected_components(links, scratch, "stars")

    placed = scratch.save(members.join(roots, "id", "left").select("bucket", "id", "size", F.coalesce("root", "id").alias("root")), "placed")
    parts = placed.groupBy("bucket", "root").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    open_ = parts.groupBy("bucket").agg(F.max(F.struct("n", "root", "size")).alias("most"), F.count("*").alias("parts"), F.sum("n").alias("n"), F.sum("size").alias("members")).where("parts > 1")
    open_ = scratch.save(open_.select("bucket", F.col("most.root").alias("largest"), "n", "members", (F.col("members") - F.col("most.size")).alias("apart")), "open")
    small, large = open_.where(F.col("n") <= SMALL).select("bucket", "largest"), open_.where(F.col("n") > SMALL).drop("n")
    apart = placed.join(small, "bucket").where("root != largest").select("bucket", F.col("id").alias("other"), F.col("root").alias("other_root"))
    crossing = apart.join(placed, "bucket").where("root != other_root").select(*pair("id", "other")).distinct()
    links = scratch.save(links.union(linker.links(crossing, "crossing")).union(linker.block_links(placed, large, "blocks")), "links")
    roots = connected_components(links, scratch, "links")

    lead = classes.join(roots, "id", "left").select("id", "doc_id", "text_key", F.coalesce("root", "id").alias("root"))
    lowest = lead.groupBy("root").agg(F.min("doc_id").alias("component_id"), F.min("text_key").alias("lowest_key"))
    found = lead.join(lowest, "root").select(F.col("id").alias("set_key"), "component_id", "lowest_key")
    out = rows.select("doc_id", "text_key", "n_shingles", "set_key").join(found, "set_key", "left")
    component = F.coalesce("component_id", "doc_id")
    without_id = component.isNull() & F.coalesce(F.col("text_key") == F.col("lowest_key"), F.lit(True))
    result = scratch.save(out.select("doc_id", "text_key", "n_shingles", component.alias("component_id"), F.coalesce(F.col("doc_id") == component, without_id).alias("kept")), "result")
    scratch.drop("sketches", "classes", "members", "company", "placed", "open", "links", "stars-links", "crossing-links", "blocks-links")
    return result


def drop_near_duplicates(docs: DataFrame, percent: int = 75, miss: float = 1e-4) -> DataFrame:
    """``docs`` with one document of each group: the one that ``kept`` marks, and of rows that repeat it a single one."""
    kept = group_near_duplicates(docs, percent, miss).where("kept").select(F.col("doc_id").alias("kept_id"), F.col("text_key").alias("kept_key")).distinct()
    keyed = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("id"), text_key().alias("key"))
    same = F.col("id").cast("long").eqNullSafe(F.col("kept_id")) & (F.col("key") == F.col("kept_key"))
    return keyed.join(kept, same, "left_semi").dropDuplicates(["id", "key"]).select("doc.*")
