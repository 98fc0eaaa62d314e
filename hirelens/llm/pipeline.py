"""Stages that prepare a corpus: each takes ``(spark, docs, folder)`` and returns the documents it keeps."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm import bpe, decontaminate, language, secrets, simhash
from hirelens.session import BROADCAST_ROW_LIMIT, reliable_checkpoint
from hirelens.tables import read_table


# Texts in a language without profile stay below this score, even if related to one that has a profile.
LEAST_SCORE = 0.33


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` whose id is not among ``rejected``; texts are shuffled only if the rejected ids are many."""
    rejected = reliable_checkpoint(rejected.select("doc_id").distinct())
    return docs.join(F.broadcast(rejected) if rejected.count() <= BROADCAST_ROW_LIMIT else rejected, "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str, languages: list[str] | None = None, least_score: float = LEAST_SCORE) -> DataFrame:
    """Keep documents in one of ``languages``; without a choice, in any language that documents are labelled with.

    A text whose best language scores below ``least_score`` is in none of them.  Null texts and
    texts without letters go too.  Where no document names its language, none can be
    learned, and every text with letters stays.
    """
    profiles = language.learn_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.predict_languages(docs, profiles)
    wanted = F.col("lang_pred").isin(sorted(languages or profiles)) & (F.col("score") >= least_score)
    return _without(docs, found.where(~wanted))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = simhash.near_duplicates(docs, shingle=4, max_bits=4)
    return _without(docs, groups.where("doc_id <> component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that share a passage with the benchmark."""
    found = decontaminate.contamination(docs, read_table(spark, folder, "benchmark"))
    return _without(docs, found.where("n_hit > 0"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts by a mark; no document goes."""
    return secrets.redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    return bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), ("n_tokens", "ids"))
