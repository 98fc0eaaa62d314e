"""Skill ids that last: a table of skills that only grows, and the links of new responses with its ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.operators import normalize
from hirelens.schema import SKILL_TYPES
from hirelens.session import reliable_checkpoint
from hirelens.sources import versions


def skill_mentions(pages: DataFrame) -> DataFrame:
    """``(job_id, skill_name, skill_type, landed_at)`` for every skill of every copy of a valid ad."""
    lists = F.array(
        *(F.struct(F.lit(kind).alias("skill_type"), F.col(f"{kind}_labels")["label"].alias("names")) for kind in SKILL_TYPES)
    )
    copies = normalize.hit_rows(pages).where("reason is null").select("job_id", "landed_at", F.inline(lists))
    return copies.select("job_id", F.explode("names").alias("skill_name"), "skill_type", "landed_at").where("skill_name <> ''")


def add_skills(known: DataFrame, mentions: DataFrame) -> DataFrame:
    """``known`` skills unchanged, and unknown names under the ids after the largest, by first day and name.

    Both have ``skill_name``; ``known`` has ``skill_id`` and ``added_on``, ``mentions`` has ``landed_at``.
    """
    seen = mentions.groupBy("skill_name").agg(F.to_date(F.min("landed_at")).alias("added_on")).join(known, "skill_name", "left_anti")
    largest = known.agg(F.coalesce(F.max("skill_id"), F.lit(0))).first()[0]
    # A date has ten characters, so this text sorts by day and then by name.
    numbered = normalize.number_in_order(seen.select(F.concat(F.col("added_on").cast("string"), "skill_name").alias("place")), "place", "number")
    place = F.col("place")
    added = numbered.select((F.col("number") + largest).cast("bigint").alias("skill_id"), F.substring(place, F.lit(11), F.length(place)).alias("skill_name"), F.substring(place, 1, 10).cast("date").alias("added_on"))
    return known.select("skill_id", "skill_name", "added_on").unionByName(added)


def keep_skill_ids(spark: SparkSession, pages: DataFrame, skills: DataFrame, base: str) -> DataFrame:
    """Add the skills of new responses to the lasting table at ``base`` and write the responses' links with its ids.

    The first run starts from the published ``skills``; later ones go on from the table at ``base``.  An id
    is never changed or given again, also when runs overlap.  Returns ``skill_id``, ``skill_name`` and
    ``added_on``, null for skills that were there at the start.  The links are the table ``job_ad_skills`` beside it.
    """
    mentions = reliable_checkpoint(skill_mentions(pages))
    links = mentions.select("job_id", "skill_name", "skill_type").distinct()

    def build(before: versions.Tables | None) -> versions.Tables:
        if before is None:
            known = skills.select(F.col("skill_id").cast("bigint").alias("skill_id"), "skill_name", F.lit(None).cast("date").alias("added_on"))
        else:
            known = before["skills"]
        kept = reliable_checkpoint(add_skills(known, mentions))
        return {"skills": kept, "job_ad_skills": normalize.attach_skill_ids(links, kept)}

    return versions.update(spark, base, build, ["skills", "job_ad_skills"])["skills"]
