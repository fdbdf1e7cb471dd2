"""What the corpus queries return on a small folder, column by column, against plain Python. All rows are made up."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

import corpus_pipeline
from perilscope.llm import queries

KINDS = ["email", "ip", "card", "phone"]


def texts():
    r = random.Random(4)
    vocabulary = ["".join(r.choice("abcdefghij") for _ in range(r.randint(2, 7))) for _ in range(300)]
    some = [" ".join(r.choice(vocabulary) for _ in range(r.randint(12, 60))) for _ in range(60)]
    return some + [
        None, "", " \n\t", "one two", some[0], some[0], f"{some[1]}\n\n# note & <b>\nsame line\nsame line\n same line", "a b c d e a b c d e f g h",
        f"{some[2]} mail jo.doe@mail.example.org or 10.0.0.255, 10.0.0.256", f"{some[3]} +1 (171) 555-2028 card 4111 1111 1111 1111", "中文 text é <|endoftext|> 😀",
    ]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents without lengths but with a column of an unexpected name, and labels of some of them."""
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = [(k, text, ["en", "de", None][k % 3], "x", k) for k, text in enumerate(texts())]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, _id int").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(k, 1, 0) for k in range(0, 60, 2)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def crc(doc_id):
    return zlib.crc32(str(doc_id).encode())


def by_id(df):
    rows = {row["doc_id"]: row.asDict() for row in df.collect()}
    assert len(rows) == len(texts())
    return rows


def token_ids(name, text):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    own.no_truncation()
    own.no_padding()
    ids = own.encode(text or "", add_special_tokens=False).ids
    return ids, own.decode(ids, skip_special_tokens=False)


def test_quality_columns(spark, folder):
    got = by_id(queries.quality_verdicts(spark, folder))
    for k, text in enumerate(texts()):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(found[i:i + 5]) for i in range(len(found) - 4)]
        repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        failed = len(found) < 10 or 100 * len(repeated) > 20 * len(found)
        expected = {
            "n_words": len(found), "word_chars": sum(map(len, found)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": len(repeated), "base_failed": failed,
        }
        assert {c: got[k][c] for c in expected} == expected and not (failed and got[k]["kept"])


def test_held_out_rows_and_scores(spark, folder):
    languages, toxic = by_id(queries.language_labels(spark, folder)), by_id(queries.toxicity_scores(spark, folder))
    for k, text in enumerate(texts()):
        assert languages[k]["held_out"] == (crc(k) % 3 == 1) and toxic[k]["held_out"] == (crc(k) % 5 == 0)
        assert (languages[k]["lang_pred"] == "und") == (not re.search(r"[^\W\d_]", text or ""))
        assert 0 <= languages[k]["score"] <= 1 and 0 <= toxic[k]["score"] <= 1 and toxic[k]["predicted"] == (toxic[k]["score"] >= 0.5)


def test_token_digests(spark, folder):
    got = by_id(queries.token_round_trip(spark, folder))
    for k, text in enumerate(texts()):
        ids, decoded = token_ids("byte_bpe_50k.json", text)
        assert got[k] == {
            "doc_id": k, "n_tokens": len(ids), "ids_sha256": hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), "decoded_sha256": hashlib.sha256(decoded.encode()).hexdigest(),
        }


def test_packed_pieces(spark, folder):
    rows = queries.packed_sequences(spark, folder).collect()
    ids = {k: [*token_ids("word_bpe_49k.json", text)[0], 2] for k, text in enumerate(texts())}
    ends = {}
    for row in sorted(rows, key=lambda x: (x["doc_id"], x["start"])):
        own = ids[row["doc_id"]]
        assert row["start"] == ends.get(row["doc_id"], 0) and row["doc_tokens"] == len(own)
        ends[row["doc_id"]] = row["start"] + row["length"]
        assert row["ids_crc32"] == zlib.crc32(np.array(own[row["start"]:ends[row["doc_id"]]], "<u4").tobytes())
    assert ends == {k: len(own) for k, own in ids.items()}
    filled = {}
    for row in sorted(rows, key=lambda x: (x["sequence_id"], x["offset"])):
        assert row["offset"] == filled.get(row["sequence_id"], 0)
        filled[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(filled.values()) <= 4096


def test_personal_data_digests(spark, folder):
    got = by_id(queries.personal_data_spans(spark, folder))
    patterns = {"email": r"jo\.doe@mail\.example\.org", "ip": r"10\.0\.0\.255", "card": r"4111 1111 1111 1111", "phone": r"\+1 \(171\) 555-2028"}
    for k, text in enumerate(texts()):
        spans = [(kind, *m.span()) for kind in KINDS for m in re.finditer(patterns[kind], text or "")]
        written = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        assert got[k]["base_sha256"] == hashlib.sha256(written.encode()).hexdigest()
        assert {kind: got[k][f"n_{kind}"] for kind in KINDS} == {kind: sum(s[0] == kind for s in spans) for kind in KINDS}
        assert set(filter(None, written.split(","))) <= set(got[k]["spans"].split(","))


def test_pipeline_packs_each_kept_text_once(spark, folder):
    ids = [row["doc_id"] for row in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()]
    short = {k for k, text in enumerate(texts()) if len((text or "").split()) < 10}
    assert 0 in ids and not short & set(ids) and not {64, 65} & set(ids)
    assert set(range(60)) <= set(ids)
