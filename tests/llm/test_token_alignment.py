"""Groups, links and counts of two tokenizers against a plain reading of both libraries' tokens. All texts are made up."""

import os
import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from perilscope.llm import token_alignment
from perilscope.llm.bpe import byte_letters
from perilscope.llm.scratch import Scratch


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def plain_groups(text, a, b):
    """Groups of (ids of A, ids of B) of one text, from the libraries' tokens of the whole text."""
    letters = byte_letters()
    ids_a = a.encode(" " + text, add_special_tokens=False).ids
    ids_b = b.encode(text)
    raw_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
    raw_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    if not text or b"".join(raw_a) != (" " + text).encode() or b"".join(raw_b) != (" " + text).encode():
        return []
    ends_a, ends_b = list(accumulate(map(len, raw_a))), list(accumulate(map(len, raw_b)))
    groups, i, j = [], 0, 0
    for end in sorted(set(ends_a) & set(ends_b)):
        k, m = ends_a.index(end, i) + 1, ends_b.index(end, j) + 1
        groups.append((ids_a[i:k], ids_b[j:m]))
        i, j = k, m
    return groups


def texts():
    r = random.Random(4)
    parts = [" ", " ", " ", "  ", "\n", "\t", "don't", "é", "ｶﾞ", "<|endoftext|>", "<s>", "<0x41>", "123456", "½", "中文字", "😀", "👩‍👩‍👧", "▁", "...", "antidisestablishment", "the", "\x00", " ", "　"]
    mixed = ["".join(r.choice(parts) for _ in range(r.randint(0, 16))) for _ in range(1500)]
    return [None, "", " ", "the cat", "the cat", " " * 5000, "😀" * 3000, " ".join(r.choice(["the", "unseen", "words,", "naïve", "\n"]) for _ in range(30000)), *mixed]


def test_groups_links_and_counts_equal_a_plain_reading(spark, paths):
    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    groups = [plain_groups(t or "", a, b) for t in texts()]
    links = [Counter() for _ in groups]
    for own, found in zip(groups, links):
        for left, right in own:
            n, m = Counter(left), Counter(right)
            found.update({(x, y): n[x] * m[y] for x in n for y in m})
    docs = Counter(pair for found in links for pair in found)
    most = Counter()
    for (x, _), n in docs.items():
        most[x] = max(most[x], n)
    expected = {
        i: (sum(len(x) for x, _ in g), sum(len(y) for _, y in g), len(g),
            ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in g),
            sum(f.values()), sum(n for p, n in f.items() if docs[p] == most[p[0]]), sum(n * docs[p] for p, n in f.items()))
        for i, (g, f) in enumerate(zip(groups, links))}

    rows = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts())], "doc_id long, text string, row string, n_links string")
    aligned = token_alignment.align_documents(rows.repartition(3), *paths)
    for limit in (token_alignment.BROADCAST_PAIRS, 0):
        scored = token_alignment.score_links(aligned, Scratch(spark, "test-alignment"), limit)
        got = scored.collect()
        assert {r["doc_id"]: (r["n_a"], r["n_b"], r["n_groups"], r["groups"], r["n_links"], r["n_best"], r["count_sum"]) for r in got} == expected
        assert {r["row"] for r in got} == {"x"}
        assert len(got) == len(expected)


def test_cuts_do_not_depend_on_the_stretches():
    r = np.random.default_rng(5)
    ends = [np.unique(np.append(r.integers(1, 3000, 900), 3000)) for _ in range(2)]
    whole = token_alignment.lockstep_cuts(*ends, np.array([0]), np.array([0]), np.array([len(ends[0])]))
    assert ends[0][whole[0]].tolist() == ends[1][whole[1]].tolist() == np.intersect1d(*ends).tolist()
    border = np.intersect1d(*ends)[40]
    a, b = (int(np.searchsorted(e, border)) + 1 for e in ends)
    parts = token_alignment.lockstep_cuts(*ends, np.array([0, a]), np.array([0, b]), np.array([a, len(ends[0])]))
    assert [p.tolist() for p in parts] == [w.tolist() for w in whole]


def test_an_empty_table_gives_an_empty_table(spark, paths):
    rows = spark.createDataFrame([], "doc_id long, text string")
    scored = token_alignment.score_links(token_alignment.align_documents(rows, *paths), Scratch(spark, "test-alignment"))
    assert scored.columns == ["doc_id", "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum"]
    assert scored.count() == 0
