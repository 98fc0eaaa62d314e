"""Runs of the corpus operators over the tables of a folder, one function for each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm import bpe, caps, decontaminate, language, licenses, main_text, quality, secrets, simhash, token_files, warc, whitening
from hirelens.llm.rows import by_document
from hirelens.session import fresh_dir
from hirelens.tables import read_table


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words lie in passages of 10 words that benchmark items share, and in which items."""
    found = decontaminate.contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def word_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's word-level BPE ids and of the text that they decode to."""
    return bpe.encode_documents(read_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), ("n_tokens", "ids_sha256", "decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from the three quarters of labelled documents that are not held out."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    profiles = language.learn_profiles(docs.where(~held_out))
    return language.predict_languages(docs, profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of documents whose SimHash fingerprints link at up to 4 differing bits."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document in token-id files written from the whole table."""
    path = fresh_dir(spark, "token_files")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, _tokenizer("byte_bpe_50k.json"))
    return token_files.token_offsets(spark, path)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document its secrets: counts by kind and all spans as ``kind:start:end``."""
    return by_document(read_table(spark, folder, "documents"), _listed_secrets)


def _listed_secrets(docs: DataFrame) -> DataFrame:
    kind = F.element_at(F.array(*map(F.lit, secrets.KINDS)), F.col("kind") + 1)
    label = F.concat_ws(":", kind, F.col("start"), F.col("end"))
    base = F.col("kind") < len(secrets.STRONG)
    entry = F.struct("start", "kind", "end", label.alias("label"))
    per_doc = (
        secrets.find_secrets(docs)
        .groupBy("doc_id")
        .agg(
            *(F.count_if(F.col("kind") == i).alias(f"n_{name}") for i, name in enumerate(secrets.STRONG)),
            F.sort_array(F.collect_list(F.when(base, entry))).alias("base"),
            F.sort_array(F.collect_list(entry)).alias("spans"),
        )
    )
    joined = docs.select("doc_id").join(per_doc, "doc_id", "left")
    counts = (F.coalesce(f"n_{name}", F.lit(0)).cast("bigint").alias(f"n_{name}") for name in secrets.STRONG)
    text = lambda name: F.coalesce(F.array_join(F.col(name)["label"], ","), F.lit(""))
    return joined.select("doc_id", *counts, F.sha2(text("base"), 256).alias("base_sha256"), text("spans").alias("spans"))


def license_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the places of exact license phrases and the labels of all license blocks."""
    return licenses.license_labels(read_table(spark, folder, "documents"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all pages, read back from the archives written for them."""
    path = fresh_dir(spark, "warc")
    warc.write_archives(read_table(spark, folder, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of every document and whether rules and isolation forest keep it."""
    docs = read_table(spark, folder, "documents")
    return quality.judge(docs, quality.learn_forest(docs, read_table(spark, folder, "labels")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    texts = main_text.extract_main_text(read_table(spark, folder, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("bigint"))


def vector_links(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding its number of near duplicates and whether it stays as the first of its group."""
    return caps.link_vectors(read_table(spark, folder, "embeddings"), cosine=0.9).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on its four strongest principal components, at unit variance."""
    return whitening.whiten(read_table(spark, folder, "embeddings"), components=4, steps=256)
