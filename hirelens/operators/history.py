"""What the raw responses say about ads over time: fetches, versions, terms and defects."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.dates import parse_ad_timestamp, seconds_between
from hirelens.operators.normalize import ad_copies, dedup_ads, explode_hits, quarantine_rejects
from hirelens.schema import AD_CONTENT_COLUMNS
from hirelens.session import reliable_checkpoint


def ad_fetch_history(pages: DataFrame) -> DataFrame:
    """Per ad: first and last fetch, copies, distinct terms and distinct titles."""
    copies = ad_copies(pages)
    return copies.groupBy("job_id").agg(
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
        F.count(F.lit(1)).alias("fetch_count"),
        F.count_distinct("term").alias("term_count"),
        F.count_distinct("title").alias("title_versions"),
    )


VERSION_COLUMNS = ["title", "employer_name", "city", "occupation", "publication_date", "application_deadline"]


def ad_version_history(pages: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per content version of each ad, with the period it was seen in force.

    Copies are ordered by fetch time, then lineage; a copy starts a version
    when its content differs from the previous copy's.  The ordering never
    puts all copies of one ad in one task, even for an ad fetched extremely
    often: narrow rows (keys and a SHA-256 digest of the content) are range
    partitioned on (job_id, fetch order) and checkpointed, so an ad's copies
    may span several partitions.  Each (partition, ad) slice is ordered on its
    own; the previous copy across a slice boundary, the version numbering and
    the next version's start are stitched together through per-partition
    tables holding at most one row per partition and ad.  ``partitions``
    sets the number of range partitions (default: the shuffle setting).
    """
    copies = ad_copies(pages)
    order = ["job_id", "fetched_at", "source", "pos", "page_id"]
    # Timestamps enter as full-precision text; null fields drop out of the JSON,
    # and field names keep ``{"title": x}`` apart from ``{"city": x}``.
    content = F.struct(*[F.col(c).cast("string").alias(c) for c in AD_CONTENT_COLUMNS])
    narrow = copies.select(*order, F.sha2(F.to_json(content), 256).alias("digest"))
    ranged = (narrow.repartitionByRange(partitions, *order) if partitions else narrow.repartitionByRange(*order)).sortWithinPartitions(*order)
    rows = reliable_checkpoint(
        ranged.select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_seq"))
    )

    # Previous copy: inside the slice by a window over the slice, across a
    # boundary from the last copy of the nearest earlier non-empty partition.
    slice_order = Window.partitionBy("_pid", "job_id").orderBy("_seq")
    rows = rows.withColumn("_prev", F.lag("digest").over(slice_order)).withColumn(
        "_first_in_slice", F.row_number().over(slice_order) == 1
    )
    last = rows.groupBy("_pid").agg(F.max_by(F.struct("job_id", "digest"), F.col("_seq")).alias("_last"))
    # At most one row per partition: a proven-small broadcast.
    before = F.broadcast(
        last.select(
            "_pid",
            F.lag("_last").over(Window.orderBy("_pid")).alias("_before"),
        )
    )
    rows = rows.join(before, "_pid", "left").withColumn(
        "_prev",
        F.when(
            F.col("_first_in_slice"),
            F.when(F.col("_before.job_id") == F.col("job_id"), F.col("_before.digest")),
        ).otherwise(F.col("_prev")),
    )
    starts = rows.where(F.col("_prev").isNull() | (F.col("_prev") != F.col("digest"))).select(
        "_pid", "_seq", "job_id", "page_id", "pos", "fetched_at"
    )

    # Version numbers: rank inside the slice plus the starts of earlier slices.
    in_slice = Window.partitionBy("_pid", "job_id").orderBy("_seq")
    starts = starts.withColumn("_local", F.row_number().over(in_slice)).withColumn(
        "_next_local", F.lead("fetched_at").over(in_slice)
    )
    per_slice = starts.groupBy("_pid", "job_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min_by("fetched_at", "_seq").alias("_first_start")
    )
    by_partition = Window.partitionBy("job_id").orderBy("_pid")
    per_slice = per_slice.select(
        "_pid",
        "job_id",
        F.coalesce(F.sum("_n").over(by_partition.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.first("_first_start", ignorenulls=True).over(by_partition.rowsBetween(1, Window.unboundedFollowing)).alias("_next_slice"),
        F.sum("_n").over(Window.partitionBy("job_id")).alias("_total"),
    )
    versions = starts.join(per_slice, ["_pid", "job_id"]).select(
        "job_id",
        "page_id",
        "pos",
        (F.col("_offset") + F.col("_local")).cast("int").alias("version"),
        F.col("fetched_at").alias("valid_from"),
        F.coalesce(F.col("_next_local"), F.col("_next_slice")).alias("valid_to"),
        (F.col("_offset") + F.col("_local") == F.col("_total")).alias("is_current"),
    )
    details = copies.select("page_id", "pos", *VERSION_COLUMNS)
    return versions.join(details, ["page_id", "pos"]).select(
        "job_id", "version", "valid_from", "valid_to", "is_current", *VERSION_COLUMNS
    )


def new_ads_per_day(pages: DataFrame) -> DataFrame:
    """Per fetch day: distinct ads fetched, ads seen for the first time, and refetched ads."""
    copies = ad_copies(pages).select("job_id", F.to_date("fetched_at").alias("fetch_day"))
    daily = copies.distinct()
    first = copies.groupBy("job_id").agg(F.min("fetch_day").alias("first_day"))
    tagged = daily.join(first, "job_id")
    counts = tagged.groupBy("fetch_day").agg(
        F.count(F.lit(1)).alias("fetched_ads"),
        F.count_if(F.col("fetch_day") == F.col("first_day")).alias("new_ads"),
    )
    return counts.select(
        "fetch_day", "fetched_ads", "new_ads", (F.col("fetched_ads") - F.col("new_ads")).alias("refetched_ads")
    ).orderBy("fetch_day")


def term_coverage(pages: DataFrame) -> DataFrame:
    """Per exact search term: responses, non-null hits, distinct ads and ads no other term found."""
    per_term = pages.groupBy("term").agg(
        F.count(F.lit(1)).alias("responses"),
        F.sum(F.coalesce(F.array_size(F.filter("hits", lambda h: h.isNotNull())), F.lit(0))).alias("hits"),
    )
    pairs = ad_copies(pages).select("term", "job_id").distinct()
    terms_per_ad = pairs.groupBy("job_id").agg(F.count(F.lit(1)).alias("n_terms"))
    ads = pairs.join(terms_per_ad, "job_id").groupBy("term").agg(
        F.count(F.lit(1)).alias("distinct_ads"), F.count_if(F.col("n_terms") == 1).alias("exclusive_ads")
    )
    out = per_term.join(ads, "term", "left").select(
        "term",
        "responses",
        F.col("hits").cast("bigint").alias("hits"),
        F.coalesce("distinct_ads", F.lit(0)).alias("distinct_ads"),
        F.coalesce("exclusive_ads", F.lit(0)).alias("exclusive_ads"),
    )
    return out.orderBy(F.col("distinct_ads").desc(), "term")


RAW_CHECKS = [
    "hits_null",
    "hits_empty",
    "null_hit",
    "missing_id",
    "bad_id",
    "bad_publication_date",
    "bad_deadline",
    "deadline_before_publication",
    "empty_label",
]


def validate_raw_pages(pages: DataFrame) -> DataFrame:
    """Defects in the raw responses by kind; all nine checks, zero when clean."""
    page_level = pages.agg(
        F.count_if(F.col("hits").isNull()).alias("hits_null"),
        F.count_if(F.array_size("hits") == 0).alias("hits_empty"),
    )
    rejects = quarantine_rejects(pages).agg(
        *[F.count_if(F.col("reason") == r).alias(r) for r in ["null_hit", "missing_id", "bad_id"]]
    )
    hits = explode_hits(pages).where(F.col("hit").isNotNull())
    pub_text, dl_text = F.col("hit.publication_date"), F.col("hit.application_deadline")
    pub, dl = parse_ad_timestamp(pub_text), parse_ad_timestamp(dl_text)

    def bad_label_count(list_col: str):
        return F.coalesce(
            F.array_size(F.filter(F.col(list_col), lambda e: e.isNull() | e["label"].isNull() | (e["label"] == ""))), F.lit(0)
        )

    hit_level = hits.agg(
        F.count_if(pub_text.isNotNull() & (pub_text != "") & pub.isNull()).alias("bad_publication_date"),
        F.count_if(dl_text.isNotNull() & (dl_text != "") & dl.isNull()).alias("bad_deadline"),
        F.count_if(pub.isNotNull() & dl.isNotNull() & (dl < pub)).alias("deadline_before_publication"),
        F.sum(bad_label_count("hit.must_have.skills") + bad_label_count("hit.nice_to_have.skills")).alias("empty_label"),
    )

    def stack(df: DataFrame, names: list[str]) -> DataFrame:
        return df.select(
            F.inline(
                F.array(*[F.struct(F.lit(n).alias("check_name"), F.coalesce(F.col(n), F.lit(0)).cast("bigint").alias("violations")) for n in names])
            )
        )

    parts = [
        stack(page_level, ["hits_null", "hits_empty"]),
        stack(rejects, ["null_hit", "missing_id", "bad_id"]),
        stack(hit_level, ["bad_publication_date", "bad_deadline", "deadline_before_publication", "empty_label"]),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def ad_time_open(pages: DataFrame) -> DataFrame:
    """Per occupation: how long ads keep being fetched, a proxy for how long positions stay open.

    Each valid ad's occupation is that of its first copy (as ``dedup_ads``);
    its days seen are (last fetch - first fetch) in days.  One row per
    occupation with ``ads``, mean and maximum days seen.
    """
    copies = ad_copies(pages)
    span = copies.groupBy("job_id").agg(
        (seconds_between(F.min("fetched_at"), F.max("fetched_at")) / 86400.0).alias("days_seen")
    )
    occupation = dedup_ads(pages).select("job_id", "occupation").where(F.col("occupation").isNotNull())
    return (
        occupation.join(span, "job_id")
        .groupBy("occupation")
        .agg(
            F.count(F.lit(1)).alias("ads"),
            F.avg("days_seen").alias("avg_days_seen"),
            F.max("days_seen").alias("max_days_seen"),
        )
    )
