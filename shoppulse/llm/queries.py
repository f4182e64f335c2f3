"""Ready-made jobs over the tables ``documents``, ``pages``, ``benchmark``, ``labels`` and
``conversations`` of a folder, each with the settings meant for production."""

from __future__ import annotations

import math
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.llm import (chats, context_tree, conversation_trie, decontamination, exact_dedup, language_id, mixing,
                           simhash, site_style, token_counts, whitening, word_tokens)
from shoppulse.llm.common import fold, table


def _labels_to_learn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels of three quarters of the documents; the rest is held out."""
    return table(spark, tables_dir, "labels").where(fold(F.col("doc_id"), 4) != 2)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with equal texts; the largest id of a group stays."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return exact_dedup.exact_groups(docs).select(
        "doc_id", "keep_id", "group_size", "kept", exact_dedup.text_digest(F.col("text")).alias("text_sha256"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and its component of near duplicates."""
    return simhash.near_groups(table(spark, tables_dir, "documents"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains."""
    leaks = decontamination.find_leaks(table(spark, tables_dir, "documents"),
                                       table(spark, tables_dir, "benchmark"))
    return leaks.select("doc_id", "item_id", "agreement")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix with the wanted source weights takes."""
    return mixing.with_copies(table(spark, tables_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document under the 32,000-piece vocabulary, and which exceed 4096."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return token_counts.with_token_counts(docs, model).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens", (F.col("n_tokens") > 4096).alias("over_limit"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 5) == 0
    models = language_id.fit_languages(docs.where(~held_out))
    found = language_id.with_language(docs.select("doc_id", "text"), models)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        F.col("language.score").alias("score"), F.col("language.trusted").alias("trusted"))


def chat_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rendered text of every conversation that is not the beginning of a longer one."""
    return chats.conversation_texts(table(spark, tables_dir, "conversations"))


def text_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them."""
    docs = table(spark, tables_dir, "documents")
    held_out = fold(F.col("doc_id"), 7) == 2
    scores = context_tree.score_texts(docs, ~held_out)
    bits = -F.col("score") * math.log2(10) / F.greatest("n_bytes", F.lit(1))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score", bits.alias("bits_per_byte"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    found = site_style.with_main_text(table(spark, tables_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def document_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids = word_tokens.token_ids(spark, F.col("text"), vocabulary)
    found = table(spark, tables_dir, "documents").select(
        "doc_id", word_tokens.digests(spark, ids, vocabulary).alias("found"))
    return found.select("doc_id", "found.n_tokens", "found.ids_sha256",
                        F.col("found.text_sha256").alias("decoded_sha256"))


def embedding_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 32 whitened components of every embedding."""
    found = whitening.whiten(table(spark, tables_dir, "embeddings"))
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "value")
    return found.select("vec_id", "n", "deviation", "identity_error", each).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "value.whitened", "value.explained",
        "identity_error")


def conversation_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tree of conversations that open with up to eight turns of a neighbour.

    Groups of five conversations share the first one's opening; how much of it each
    takes over depends on a hash of its id.
    """
    conv = F.col("key")
    return conversation_trie.prefix_tree(
        table(spark, tables_dir, "conversations"), heads=F.crc32(conv.cast("string")) % 9, base=conv - conv % 5)
