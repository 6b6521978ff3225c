"""The operators applied to a folder of tables: each takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docferry.llm import exact_dedup, mixing, ngram_model, pieces, repeats, resampling, simhash, toxicity, url_trust
from docferry.llm import token_files as token_store
from docferry.llm.scratch import Scratch
from docferry.sources.landing import read_table

#: URL rules: action, host (with its subdomains), start of the path.
URL_RULES = [("allow", "com", "/"), ("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"),
             ("block", "net", "/es/"), ("block", "net", "/fr/")]

#: Closes each document in the token files.
END_OF_DOCUMENT = 2


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages may be used, by rule or by the trust in their host."""
    return url_trust.judge_urls(read_table(spark, tables_dir, "pages"), URL_RULES)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with the one that stays for its text, from a new index."""
    index = exact_dedup.DigestIndex(spark, Scratch(spark, "digest-index").new_path("index"))
    return exact_dedup.label_copies(read_table(spark, tables_dir, "documents"), index, "first").select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with its SimHash fingerprint and group of near copies."""
    return simhash.near_copies(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "fingerprint", "component_id")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    rows = mixing.sized(docs, seed=0).select(F.col("row.doc_id").alias("doc_id"), "source", "size", "ticket")
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    mixed = mixing.mix(Scratch(spark, "mix").store(rows, "sizes"), shards)
    return mixed.select("doc_id", "size", "source_size", "target", (F.size("places") * F.col("size")).alias("taken"))


def token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each document's token ids lie in the written corpus, and their checksum."""
    path = Scratch(spark, "token-files").new_path("ids")
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_store.write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer, END_OF_DOCUMENT)
    return token_store.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's importance weight, and whether the sample has it."""
    docs = read_table(spark, tables_dir, "documents")
    target = resampling.labelled_target(docs, read_table(spark, tables_dir, "labels"))
    keyed, least = resampling.with_sampling_key(docs, target, columns=["doc_id"])
    return keyed.select("row.doc_id", "log_weight", "key", (F.col("key") >= least).alias("kept"))


def load_vocabulary(tokenizer_dir: str | None = None) -> pieces.Pieces:
    return pieces.load_pieces(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's piece ids, and the checksum of the text they decode to."""
    vocabulary = load_vocabulary()
    coded = pieces.encode_documents(read_table(spark, tables_dir, "documents"), vocabulary)
    return pieces.decode_documents(coded, vocabulary).select(
        "doc_id", "n_pieces", "ids", F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely a language model finds each document.

    It learns from all documents but a seventh, which are held out by the
    checksum of their doc_id.
    """
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    model = ngram_model.train(docs.where(~held_out), Scratch(spark, "ngram-model").new_path("trie"))
    return ngram_model.score(docs, model, held_out.alias("held_out")).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model.n).cast("long").alias("train_tokens"), "base_score", "score")


def unrepeated_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats an earlier one, and a checksum of the rest."""
    return repeats.drop_repeats(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def toxic_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, by a model of the labelled ones.

    A quarter of the documents is held out by the checksum of their doc_id: their
    labels are not learned from.
    """
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = toxicity.train(docs.where(~held_out), read_table(spark, tables_dir, "labels"))
    judged = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("found"))
    score = F.col("found.score")
    return judged.select("doc_id", "held_out", score.alias("score"), (score >= 0.3).cast("int").alias("predicted"),
                         F.col("found.passages").alias("passages"))
