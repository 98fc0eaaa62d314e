"""Skills that ads ask for only in their text, found by the words that introduce them.

Descriptions list skills after a heading such as "Requirements:".  Ads with
listed skills show which headings introduce must-have and which nice-to-have
skills; the same headings then give the skills that other ads name in their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.text import variant_key
from hirelens.session import reliable_checkpoint

HEADING = r"\p{L}+:\s+"
# A heading counts for a skill type if at least this share of the skills after it are listed under that type.
LEAST_SHARE = 0.5


def introduced_skills(ads: DataFrame, names: DataFrame) -> DataFrame:
    """Distinct ``(job_id, heading, key)`` of the skills in ``names`` (``key``) that descriptions list after a heading."""
    pieces = ads.where("description is not null").select(
        "job_id", F.explode(F.split("description", rf"[\r\n]+|(?<!\p{{L}})(?={HEADING})")).alias("piece")
    )
    headed = pieces.where(F.col("piece").rlike(f"^{HEADING}"))
    heading = F.lower(F.regexp_extract("piece", r"^\p{L}+", 0))
    listed = F.split(F.regexp_replace("piece", f"^{HEADING}", ""), r"\s*,\s+|[.!?]\s+|[.!?]$")
    items = headed.select("job_id", heading.alias("heading"), F.explode(listed).alias("item")).where("item <> ''")
    return items.select("job_id", "heading", variant_key(F.col("item")).alias("key")).join(names.select("key"), "key", "left_semi").distinct()


def learn_headings(introduced: DataFrame, known: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """``(heading, skill_type)`` pairs, learned from the ads that have ``known`` links ``(job_id, key, skill_type)``."""
    taught = introduced.join(known.select("job_id").distinct(), "job_id", "left_semi")
    seen = taught.groupBy("heading").agg(F.count(F.lit(1)).alias("seen"))
    right = taught.join(known, ["job_id", "key"]).groupBy("heading", "skill_type").agg(F.count(F.lit(1)).alias("right"))
    return right.join(seen, "heading").where(F.col("right") >= least_share * F.col("seen")).select("heading", "skill_type")


def holdout_quality(introduced: DataFrame, known: DataFrame, held_out: Column) -> tuple[float, float]:
    """Precision and recall on the ads ``held_out`` picks by ``job_id``, with headings learned from the others."""
    headings = learn_headings(introduced.where(~held_out), known.where(~held_out))
    listed = known.where(held_out)
    predicted = introduced.where(held_out).join(listed.select("job_id").distinct(), "job_id", "left_semi").join(headings, "heading")
    both = predicted.select("job_id", "key", "skill_type", F.lit(1).alias("p")).distinct().join(listed.withColumn("k", F.lit(1)), ["job_id", "key", "skill_type"], "full")
    n = both.agg(F.count("p").alias("p"), F.count("k").alias("k"), F.count_if(F.col("p").isNotNull() & F.col("k").isNotNull()).alias("both")).first()
    return n["both"] / max(n["p"], 1), n["both"] / max(n["k"], 1)


def complete_skill_links(ads: DataFrame, links: DataFrame, skills: DataFrame, held_out: Column) -> tuple[DataFrame, float, float]:
    """Links ``(job_id, skill_name, skill_type)`` that texts ask for and ``links`` lack, and the hold-out precision and recall.

    Names that differ only in case, outer white space or Unicode form are one
    skill, returned under its first spelling.  ``held_out`` is a condition on ``job_id``.
    """
    spelled = links.select("skill_name").union(skills.select("skill_name")).distinct()
    names = reliable_checkpoint(spelled.select(variant_key(F.col("skill_name")).alias("key"), "skill_name").where("key <> ''"))
    known = reliable_checkpoint(links.join(names, "skill_name").select("job_id", "key", "skill_type").distinct())
    first = names.groupBy("key").agg(F.min("skill_name").alias("skill_name"))
    introduced = reliable_checkpoint(introduced_skills(ads, first))
    described = known.join(ads.where("description is not null").select("job_id"), "job_id", "left_semi")
    precision, recall = holdout_quality(introduced, described, held_out)
    asked = introduced.join(learn_headings(introduced, described), "heading").select("job_id", "key", "skill_type").distinct()
    missing = asked.join(known, ["job_id", "key", "skill_type"], "left_anti")
    return missing.join(first, "key").select("job_id", "skill_name", "skill_type"), precision, recall
