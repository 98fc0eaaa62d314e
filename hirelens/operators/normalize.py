"""From raw search responses to the published ads, skills and link tables.

Every function takes the ``search_pages`` frame (or a frame derived from it)
and returns a lazy plan.  Lineage columns ``page_id``, ``source`` and ``pos``
are captured at the scan and the explode, before any shuffle, so choices such
as "the first copy of an ad" never depend on row order or partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.session import reliable_checkpoint

from hirelens.functions.dates import parse_ad_timestamp
from hirelens.functions.ids import parse_job_id, reject_reason
from hirelens.schema import AD_CONTENT_COLUMNS, AD_FIELDS, DATE_COLUMNS, MUST_HAVE, NICE_TO_HAVE

PAGE_COLUMNS = ["page_id", "source", "term", "fetched_at", "landed_at"]


def explode_hits(pages: DataFrame) -> DataFrame:
    """One row per element of ``hits`` with its position; null elements are kept.

    A page whose ``hits`` is null or empty adds nothing.
    """
    return pages.select(*PAGE_COLUMNS, F.posexplode("hits").alias("pos", "hit"))


def _text(c: Column) -> Column:
    return F.nullif(c, F.lit(""))


def flatten_ads(pages: DataFrame) -> DataFrame:
    """The fourteen flat ad columns of every non-null hit, still as text, with lineage.

    A missing parent struct gives null and an empty string becomes null; all
    other text is kept exactly as sent.
    """
    hits = explode_hits(pages).where(F.col("hit").isNotNull())
    return hits.select(
        "page_id",
        "source",
        "pos",
        _text(F.col("hit.id")).alias("id"),
        *[_text(F.col(f"hit.{path}")).alias(name) for name, path in AD_FIELDS],
    )


def flatten_ads_with_fetch(pages: DataFrame) -> DataFrame:
    """``flatten_ads`` plus the response's ``term``, ``fetched_at`` and ``landed_at``."""
    hits = explode_hits(pages).where(F.col("hit").isNotNull())
    return hits.select(
        "page_id",
        "source",
        "pos",
        "term",
        "fetched_at",
        "landed_at",
        _text(F.col("hit.id")).alias("id"),
        *[_text(F.col(f"hit.{path}")).alias(name) for name, path in AD_FIELDS],
    )


def parse_ad_dates(pages: DataFrame) -> DataFrame:
    """Both dates of every non-null hit parsed on their own; unreadable text is null."""
    return flatten_ads(pages).select(
        "page_id", "pos", *[parse_ad_timestamp(F.col(c)).alias(c) for c in DATE_COLUMNS]
    )


def ad_copies(pages: DataFrame) -> DataFrame:
    """Every copy of every valid ad: flattened hit, parsed dates and ``job_id``.

    Carries lineage (``page_id``, ``source``, ``pos``) and the response's
    ``term`` and ``fetched_at``; hits whose id is missing or not a decimal
    integer within bigint are left to ``quarantine_rejects``.
    """
    flat = flatten_ads_with_fetch(pages)
    typed = flat.select(
        "page_id",
        "source",
        "pos",
        "term",
        "fetched_at",
        "landed_at",
        parse_job_id(F.col("id")).alias("job_id"),
        *[parse_ad_timestamp(F.col(c)).alias(c) if c in DATE_COLUMNS else F.col(c) for c in AD_CONTENT_COLUMNS],
    )
    return typed.where(F.col("job_id").isNotNull())


def _one_copy_per_ad(copies: DataFrame, order: list[Column]) -> DataFrame:
    # row_number() == 1 lets Spark insert a partial WindowGroupLimit before
    # the shuffle, so a job_id copied many times sends one row per map task.
    ranked = copies.withColumn("_rank", F.row_number().over(Window.partitionBy("job_id").orderBy(*order)))
    return ranked.where(F.col("_rank") == 1).select("job_id", *AD_CONTENT_COLUMNS)


def dedup_ads(pages: DataFrame) -> DataFrame:
    """One row per valid ``job_id``, all columns from its first copy.

    First means smallest ``source`` (code-point order), then ``pos``, then
    ``page_id``; later copies, edited or not, are ignored.
    """
    return _one_copy_per_ad(ad_copies(pages), [F.col("source"), F.col("pos"), F.col("page_id")])


def latest_ad_versions(pages: DataFrame) -> DataFrame:
    """One row per valid ``job_id`` taken whole from its most recently fetched copy."""
    order = [F.col("fetched_at").desc(), F.col("source").desc(), F.col("pos"), F.col("page_id")]
    return _one_copy_per_ad(ad_copies(pages), order)


def quarantine_rejects(pages: DataFrame) -> DataFrame:
    """Hits that cannot become ads, with the reason: null hit, missing id or bad id."""
    hits = explode_hits(pages)
    raw_id = F.col("hit.id")
    return (
        hits.select("page_id", "source", "pos", raw_id.alias("raw_id"), reject_reason(F.col("hit"), raw_id).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def explode_skills(pages: DataFrame) -> DataFrame:
    """Every skill label of every copy of every valid ad, tagged by list, repeats kept.

    Null structs, lists and elements add nothing; null and empty labels are
    skipped; every other label is kept exactly.
    """
    hits = explode_hits(pages).where(F.col("hit").isNotNull())
    valid = hits.select(
        parse_job_id(F.col("hit.id")).alias("job_id"),
        F.array(
            F.struct(F.lit(MUST_HAVE).alias("skill_type"), F.col("hit.must_have.skills").alias("labels")),
            F.struct(F.lit(NICE_TO_HAVE).alias("skill_type"), F.col("hit.nice_to_have.skills").alias("labels")),
        ).alias("lists"),
    ).where(F.col("job_id").isNotNull())
    lists = valid.select("job_id", F.inline("lists"))
    labels = lists.select("job_id", "skill_type", F.explode("labels").alias("entry"))
    return labels.select("job_id", F.col("entry.label").alias("skill_name"), "skill_type").where(
        F.col("skill_name").isNotNull() & (F.col("skill_name") != "")
    )


def dedup_skill_links(pages: DataFrame) -> DataFrame:
    """Distinct ``(job_id, skill_name, skill_type)``; an ad keeps the union of its copies' skills."""
    return explode_skills(pages).distinct()


def number_in_order(values: DataFrame, column: str, id_column: str) -> DataFrame:
    """Number the distinct values of ``column`` 1..n in ascending code-point order.

    The values are range-partitioned and sorted within partitions; each row's
    position inside its partition comes from ``monotonically_increasing_id``
    (partition index in the upper bits) and each partition's offset from the
    sizes of the partitions before it.  No single task ever sees all values,
    and the only broadcast is one row per partition.  Needs
    ``spark.checkpoint.dir``.
    """
    ranged = values.select(column).repartitionByRange(column).sortWithinPartitions(column)
    tagged = ranged.select(column, F.monotonically_increasing_id().alias("_mid")).select(
        column,
        F.shiftright("_mid", 33).alias("_part"),
        (F.col("_mid") - F.shiftleft(F.shiftright("_mid", 33), 33)).alias("_local"),
    )
    # Written once (reliable checkpoint) so the sizes and the join below read
    # the same rows: recomputing the range shuffle could coalesce partitions
    # differently at run time and shift the partition numbers.
    tagged = reliable_checkpoint(tagged)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return tagged.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_local") + 1).cast("int").alias(id_column), column
    )


def skill_dimension_from_links(links: DataFrame) -> DataFrame:
    """``(skill_id, skill_name)`` for the distinct names of ``links``, numbered without gaps."""
    names = links.select("skill_name").distinct()
    return number_in_order(names, "skill_name", "skill_id")


def skill_dimension(pages: DataFrame) -> DataFrame:
    """The skills table: distinct link names numbered 1..n in code-point order."""
    return skill_dimension_from_links(dedup_skill_links(pages))


def attach_skill_ids(links: DataFrame, skills: DataFrame) -> DataFrame:
    """Links with the ``skill_id`` of their exact name: ``(job_id, skill_id, skill_name, skill_type)``."""
    return links.join(skills, "skill_name", "inner").select("job_id", "skill_id", "skill_name", "skill_type")


def hit_rows(pages: DataFrame) -> DataFrame:
    """Every element of ``hits`` flattened once: lineage, reject reason, typed ad columns, labels.

    This single pass over the nested responses feeds all published tables
    (see ``normalize_all``): valid copies are the rows without a reason,
    rejects the rows with one, and the skill lists stay as label arrays.
    """
    raw_id = F.col("hit.id")
    return explode_hits(pages).select(
        *PAGE_COLUMNS,
        "pos",
        raw_id.alias("raw_id"),
        reject_reason(F.col("hit"), raw_id).alias("reason"),
        parse_job_id(_text(raw_id)).alias("job_id"),
        *[
            (parse_ad_timestamp(_text(F.col(f"hit.{path}"))) if name in DATE_COLUMNS else _text(F.col(f"hit.{path}"))).alias(name)
            for name, path in AD_FIELDS
        ],
        F.col("hit.must_have.skills").alias("must_have_labels"),
        F.col("hit.nice_to_have.skills").alias("nice_to_have_labels"),
    )


def _links_from_rows(rows: DataFrame) -> DataFrame:
    copies = rows.where(F.col("reason").isNull()).select(
        "job_id",
        F.array(
            F.struct(F.lit(MUST_HAVE).alias("skill_type"), F.col("must_have_labels").alias("labels")),
            F.struct(F.lit(NICE_TO_HAVE).alias("skill_type"), F.col("nice_to_have_labels").alias("labels")),
        ).alias("lists"),
    )
    entries = copies.select("job_id", F.inline("lists")).select("job_id", "skill_type", F.explode("labels").alias("entry"))
    return entries.select("job_id", F.col("entry.label").alias("skill_name"), "skill_type").where(
        F.col("skill_name").isNotNull() & (F.col("skill_name") != "")
    )


@dataclass(frozen=True)
class NormalizedTables:
    job_ads: DataFrame
    skill_links: DataFrame  # distinct (job_id, skill_name, skill_type), before ids
    rejects: DataFrame


def normalize_all(pages: DataFrame, checkpoint: bool = True) -> NormalizedTables:
    """Ads, distinct skill links and rejects from one pass over the raw responses.

    The flattened hit rows are written once as a reliable checkpoint, so the
    nested responses are decoded a single time however many tables follow.
    """
    rows = hit_rows(pages)
    if checkpoint:
        rows = reliable_checkpoint(rows)
    copies = rows.where(F.col("reason").isNull())
    ads = _one_copy_per_ad(copies, [F.col("source"), F.col("pos"), F.col("page_id")])
    rejects = rows.where(F.col("reason").isNotNull()).select("page_id", "source", "pos", "raw_id", "reason")
    return NormalizedTables(ads, _links_from_rows(rows).distinct(), rejects)


def skill_bridge(pages: DataFrame) -> DataFrame:
    """The ad-skill table: every distinct link with the id of its skill name."""
    links = dedup_skill_links(pages)
    return attach_skill_ids(links, skill_dimension_from_links(links))
