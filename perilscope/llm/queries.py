"""Named queries over the corpus tables of a data folder, each returning its whole result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perilscope.llm import (
    bpe,
    language_id,
    near_duplicates,
    packing,
    personal_data,
    quality_rules,
    token_alignment,
    toxicity,
    url_filter,
    vector_search,
)
from perilscope.llm.scratch import Scratch


URL_RULES = [
    url_filter.Rule("allow", "com/"),
    url_filter.Rule("block", "example.com/en/"),
    url_filter.Rule("allow", "www.example.com/en/"),
    url_filter.Rule("block", "net/es/"),
    url_filter.Rule("block", "net/fr/"),
]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(key: str, folds: int) -> Column:
    """Remainder by which rows are held out: the CRC-32 of the id written as text."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds, F.lit(0))


def language_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang", (fold("doc_id", 3) == 1).alias("held_out"))
    found = language_id.identify_languages(docs, docs.where("not held_out"))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every document by links of a Jaccard similarity of 0.75 or more over runs of five words."""
    return near_duplicates.group_near_duplicates(table(spark, data_dir, "documents").select("doc_id", "text")).drop("text_key")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every document and whether fixed limits and the learned rules keep it."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    judged = quality_rules.judge_quality(docs, quality_rules.fit_rules(docs, table(spark, data_dir, "labels")))
    return judged.select("doc_id", *quality_rules.STATISTICS[:5], "base_failed", "kept", "rule")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that are not held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold("doc_id", 5) == 0
    model = toxicity.fit(docs, table(spark, data_dir, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 4096 tokens."""
    pieces = packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    rows = bpe.encode_documents(table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer_file("byte_bpe_50k.json"))
    return rows.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    rows = table(spark, data_dir, "embeddings")
    return vector_search.nearest(rows, rows.where("vec_id % 100 = 0"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the url of every page is allowed, by rule or by its lexical features."""
    judged = url_filter.judge_urls(table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "blocked_score")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the known kinds, and all spans."""
    found = personal_data.find_personal_data(table(spark, data_dir, "documents").select("doc_id", "text"))
    kinds = F.transform("known", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.written(F.col("known")), 256).alias("base_sha256"), personal_data.written(F.concat("known", "learned")).alias("spans"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the tokens of two tokenizers end together in every document, and how common their links are."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    aligned = token_alignment.align_documents(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") == 0, "").otherwise(F.sha2("groups", 256))
    scored = token_alignment.score_links(aligned.withColumn("groups_sha256", digest).drop("groups"), Scratch(spark, "token-alignment"))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
