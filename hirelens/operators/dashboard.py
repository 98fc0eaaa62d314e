"""The dashboard's panels, filter options and batch evaluation of saved filters."""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.filters import FILTER_COLUMNS, JobFilter
from hirelens.operators.joins import ads_left_skills, extended_filters
from hirelens.session import BROADCAST_ROW_LIMIT, reliable_checkpoint

TOP_N = 20
# Dashboard rows that one task compares with the saved filters, which bounds its memory.
TASK_ROWS = 20_000
LISTING_COLUMNS = [
    "title",
    "employer_name",
    "city",
    "occupation",
    "publication_date",
    "application_deadline",
    "webpage_url",
]


def kpis(rows: DataFrame) -> DataFrame:
    """Distinct ads, skills, employers and cities over ``rows``; one row, zeros when empty."""
    return rows.agg(
        F.count_distinct("job_id").alias("total_job_ads"),
        F.count_distinct("skill_id").alias("total_unique_skills"),
        F.count_distinct("employer_name").alias("total_employers"),
        F.count_distinct("city").alias("total_cities"),
    )


def _distinct_ads_by(rows: DataFrame, column: str) -> DataFrame:
    return (
        rows.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count_distinct("job_id").alias("job_count"))
    )


def top_skills_panel(rows: DataFrame, n: int = TOP_N) -> DataFrame:
    """Skills in the most distinct ads among rows that carry a link; ties by name."""
    linked = rows.where(F.col("skill_id").isNotNull() | F.col("skill_name").isNotNull())
    return _distinct_ads_by(linked, "skill_name").orderBy(F.col("job_count").desc(), "skill_name").limit(n)


def jobs_by_city_panel(rows: DataFrame) -> DataFrame:
    return _distinct_ads_by(rows, "city").orderBy(F.col("job_count").desc(), "city")


def top_employers_panel(rows: DataFrame, n: int = TOP_N) -> DataFrame:
    return _distinct_ads_by(rows, "employer_name").orderBy(F.col("job_count").desc(), "employer_name").limit(n)


def jobs_by_occupation_panel(rows: DataFrame) -> DataFrame:
    return _distinct_ads_by(rows, "occupation").orderBy(F.col("job_count").desc(), "occupation")


def skill_type_panel(rows: DataFrame) -> DataFrame:
    """Link rows, not ads, per non-null skill type."""
    counts = rows.where(F.col("skill_type").isNotNull()).groupBy("skill_type").agg(F.count(F.lit(1)).alias("skill_count"))
    return counts.orderBy(F.col("skill_count").desc(), "skill_type")


def job_listing_panel(rows: DataFrame) -> DataFrame:
    """Distinct listings, newest first; ads alike in all shown columns collapse."""
    return rows.select(*LISTING_COLUMNS).distinct().orderBy(F.col("publication_date").desc_nulls_last())


def dash_kpis(ads: DataFrame, links: DataFrame, job_filter: JobFilter = JobFilter()) -> DataFrame:
    return kpis(extended_filters(ads, links, job_filter))


def dash_top_skills(ads: DataFrame, links: DataFrame, job_filter: JobFilter = JobFilter()) -> DataFrame:
    return top_skills_panel(extended_filters(ads, links, job_filter))


def dash_jobs_by_city(ads: DataFrame, links: DataFrame, job_filter: JobFilter = JobFilter()) -> DataFrame:
    return jobs_by_city_panel(extended_filters(ads, links, job_filter))


def dash_top_employers(ads: DataFrame, links: DataFrame, job_filter: JobFilter = JobFilter()) -> DataFrame:
    return top_employers_panel(extended_filters(ads, links, job_filter))


def dash_jobs_by_occupation(ads: DataFrame, links: DataFrame, job_filter: JobFilter = JobFilter()) -> DataFrame:
    return jobs_by_occupation_panel(extended_filters(ads, links, job_filter))


def dash_skill_type_split(ads: DataFrame, links: DataFrame, job_filter: JobFilter = JobFilter()) -> DataFrame:
    return skill_type_panel(extended_filters(ads, links, job_filter))


def dash_job_listing(ads: DataFrame, links: DataFrame, job_filter: JobFilter = JobFilter()) -> DataFrame:
    return job_listing_panel(extended_filters(ads, links, job_filter))


@dataclass(frozen=True)
class DashboardBundle:
    """The seven panels of one dashboard view, all computed from one snapshot."""

    kpis: DataFrame
    top_skills: DataFrame
    jobs_by_city: DataFrame
    jobs_by_employer: DataFrame
    jobs_by_occupation: DataFrame
    skill_types: DataFrame
    job_ads: DataFrame

    def panels(self) -> dict[str, DataFrame]:
        return {
            "kpis": self.kpis,
            "top_skills": self.top_skills,
            "jobs_by_city": self.jobs_by_city,
            "jobs_by_employer": self.jobs_by_employer,
            "jobs_by_occupation": self.jobs_by_occupation,
            "skill_types": self.skill_types,
            "job_ads": self.job_ads,
        }

    def stacked(self) -> DataFrame:
        """All panels as ``(panel, label, n)``; the listing contributes its row count."""
        k = self.kpis
        kpi_rows = k.select(
            F.lit("kpis").alias("panel"),
            F.inline(
                F.array(
                    *[
                        F.struct(F.lit(c).alias("label"), F.col(c).cast("bigint").alias("n"))
                        for c in ["total_job_ads", "total_unique_skills", "total_employers", "total_cities"]
                    ]
                )
            ),
        )

        def panel(name: str, df: DataFrame, label: str, n: str) -> DataFrame:
            return df.select(F.lit(name).alias("panel"), F.col(label).alias("label"), F.col(n).cast("bigint").alias("n"))

        listing_rows = self.job_ads.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit("job_ads").alias("panel"), F.lit("rows").alias("label"), "n"
        )
        parts = [
            kpi_rows,
            panel("top_skills", self.top_skills, "skill_name", "job_count"),
            panel("jobs_by_city", self.jobs_by_city, "city", "job_count"),
            panel("jobs_by_employer", self.jobs_by_employer, "employer_name", "job_count"),
            panel("jobs_by_occupation", self.jobs_by_occupation, "occupation", "job_count"),
            panel("skill_types", self.skill_types, "skill_type", "skill_count"),
            listing_rows,
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def dash_bundle(
    ads: DataFrame, links: DataFrame, job_filter: JobFilter = JobFilter(), snapshot: bool = True
) -> DashboardBundle:
    """Evaluate all seven panels under one filter from one consistent view.

    With ``snapshot`` the filtered, column-pruned join is written once as a
    reliable checkpoint (in ``spark.checkpoint.dir``), so every panel reads the
    same rows even if the source tables are replaced or an executor is lost
    meanwhile.  When ``ads`` and ``links`` come from one published release
    (whose files never change) the panels already share one view, and
    ``snapshot=False`` skips the copy.
    """
    rows = extended_filters(ads, links, job_filter).select(
        "job_id", "skill_id", "skill_name", "skill_type", *LISTING_COLUMNS
    )
    if snapshot:
        rows = reliable_checkpoint(rows)
    return DashboardBundle(
        kpis=kpis(rows),
        top_skills=top_skills_panel(rows),
        jobs_by_city=jobs_by_city_panel(rows),
        jobs_by_employer=top_employers_panel(rows),
        jobs_by_occupation=jobs_by_occupation_panel(rows),
        skill_types=skill_type_panel(rows),
        job_ads=job_listing_panel(rows),
    )


def _options(df: DataFrame, column: str) -> DataFrame:
    return df.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column)


def city_options(ads: DataFrame) -> DataFrame:
    return _options(ads, "city")


def skill_type_options(links: DataFrame) -> DataFrame:
    return _options(links, "skill_type")


def occupation_options(ads: DataFrame) -> DataFrame:
    return _options(ads, "occupation")


# Batch evaluation of saved filters --------------------------------------------------------------
#
# A saved filter is a conjunction of up to six equalities.  Filters are first
# reduced to their distinct value tuples ("combos").  Each combo has a mask of
# the columns it sets; every dashboard row is expanded once per mask present
# among the combos, with the unset columns blanked, and equi-joined to the
# combos of that mask.  That replaces a filter-by-row cross product with one
# hash join.  The combo that sets nothing matches every row, so it is answered
# by a plain global aggregate instead of a join on a single hot key.


def _mask(values: list[Column]) -> Column:
    bits = [F.when(v.isNotNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, v in enumerate(values)]
    out = bits[0]
    for b in bits[1:]:
        out = out + b
    return out


@dataclass(frozen=True)
class _FilterPlan:
    mapping: DataFrame  # filter_id -> combo_id, mask
    combos: DataFrame  # combo_id, mask, filter columns
    masks: list[int]  # filter shapes present, the empty one excluded
    unfiltered: int | None  # combo_id of the selection that sets nothing, if any filter has it
    n_combos: int

    def sized(self, per_combo: DataFrame, rows_each: int = 1) -> DataFrame:
        """``per_combo``, broadcast if its at most ``rows_each`` rows per combo are few enough."""
        return F.broadcast(per_combo) if self.n_combos * rows_each <= BROADCAST_ROW_LIMIT else per_combo


def _saved_filter_plan(saved_filters: DataFrame) -> _FilterPlan:
    """Distinct selections ("combos"), the filter-to-combo mapping and the shapes present.

    One small job returns every shape with its combo count; the shapes (at most
    64) drive the expansion and the total decides whether the combos side is
    broadcast, so its size is proven before it is shipped.
    """
    # An aggregate (with map-side combine) rather than a window, so many
    # identical selections never gather in one task.
    combos = (
        saved_filters.groupBy(*FILTER_COLUMNS)
        .agg(F.min("filter_id").alias("combo_id"))
        .withColumn("mask", _mask([F.col(c) for c in FILTER_COLUMNS]))
    )
    shapes = combos.groupBy("mask").agg(F.count(F.lit(1)).alias("n"), F.min("combo_id").alias("first")).collect()
    n_combos = sum(r["n"] for r in shapes)
    side = combos.select("combo_id", "mask", *[F.col(c).alias(f"c_{c}") for c in FILTER_COLUMNS])
    if n_combos <= BROADCAST_ROW_LIMIT:
        side = F.broadcast(side)
    cond = None
    for c in FILTER_COLUMNS:
        eq = F.col(c).eqNullSafe(F.col(f"c_{c}"))
        cond = eq if cond is None else cond & eq
    mapping = saved_filters.join(side, cond, "inner").select("filter_id", "combo_id", "mask")
    masks = sorted(r["mask"] for r in shapes if r["mask"] != 0)
    unfiltered = next((r["first"] for r in shapes if r["mask"] == 0), None)
    return _FilterPlan(mapping, combos.select("combo_id", "mask", *FILTER_COLUMNS), masks, unfiltered, n_combos)


def _rows_per_combo(rows: DataFrame, plan: _FilterPlan) -> DataFrame:
    """Rows tagged with every non-empty combo they pass (``combo_id`` column added)."""
    keys = []
    for m in plan.masks:
        set_cols = [c for i, c in enumerate(FILTER_COLUMNS) if m & (1 << i)]
        ok = F.lit(True)
        for c in set_cols:
            ok = ok & F.col(c).isNotNull()
        keys.append(
            F.struct(
                F.lit(m).alias("mask"),
                *[(F.col(c) if c in set_cols else F.lit(None).cast("string")).alias(f"k_{c}") for c in FILTER_COLUMNS],
                ok.alias("ok"),
            )
        )
    expanded = rows.select("*", F.explode(F.array(*keys)).alias("_key")).where(F.col("_key.ok"))
    expanded = expanded.select(
        "*", *[F.col(f"_key.k_{c}").alias(f"k_{c}") for c in FILTER_COLUMNS], F.col("_key.mask").alias("k_mask")
    ).drop("_key")
    combo_side = plan.combos.where(F.col("mask") != 0).select(
        "combo_id", F.col("mask").alias("c_mask"), *[F.col(c).alias(f"c_{c}") for c in FILTER_COLUMNS]
    )
    combo_side = plan.sized(combo_side)
    cond = F.col("k_mask") == F.col("c_mask")
    for c in FILTER_COLUMNS:
        cond = cond & F.col(f"k_{c}").eqNullSafe(F.col(f"c_{c}"))
    joined = expanded.join(combo_side, cond, "inner")
    return joined.drop(*[f"k_{c}" for c in FILTER_COLUMNS], "k_mask", "c_mask", *[f"c_{c}" for c in FILTER_COLUMNS])


def _spread(rows: DataFrame, inputs: list[DataFrame]) -> DataFrame:
    """``rows``, joined from ``inputs``, in tasks of about ``TASK_ROWS``: each row becomes one for every selection that it passes."""
    return rows.repartition(math.ceil(sum(df.count() for df in inputs) / TASK_ROWS) or 1, *rows.columns)


def _dashboard_rows(ads: DataFrame, links: DataFrame) -> DataFrame:
    return _spread(ads_left_skills(ads, links).select("job_id", "skill_id", *FILTER_COLUMNS), [ads, links])


def _per_combo(rows: DataFrame, plan: _FilterPlan, summarize: Callable[[DataFrame, list[str]], DataFrame]) -> DataFrame:
    """``summarize(rows, keys)`` for every combo; all rows are read once more only if some filter sets nothing."""
    parts = []
    if plan.masks:
        parts.append(summarize(_rows_per_combo(rows, plan), ["combo_id"]))
    if plan.unfiltered is not None or not parts:
        whole = summarize(rows, [])
        parts.append(whole.select(F.lit(plan.unfiltered).cast("bigint").alias("combo_id"), *whole.columns))
    return reduce(DataFrame.unionByName, parts)


def dashboard_per_saved_filter(saved_filters: DataFrame, ads: DataFrame, links: DataFrame) -> DataFrame:
    """Headline counts of every saved filter in one batch; zeros for filters nothing passes."""
    plan = _saved_filter_plan(saved_filters)
    counted = {"total_job_ads": "job_id", "total_unique_skills": "skill_id", "total_employers": "employer_name", "total_cities": "city"}

    def counts(rows: DataFrame, keys: list[str]) -> DataFrame:
        return rows.groupBy(*keys).agg(*(F.count_distinct(c).alias(name) for name, c in counted.items()))

    per_combo = _per_combo(_dashboard_rows(ads, links), plan, counts)
    out = plan.mapping.join(plan.sized(per_combo), "combo_id", "left")
    return out.select("filter_id", *(F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in counted)).orderBy("filter_id")


def top_skills_per_saved_filter(
    saved_filters: DataFrame, ads: DataFrame, links: DataFrame, n: int = TOP_N
) -> DataFrame:
    """The ``n`` skills in the most distinct ads for every saved filter, ranked 1..n."""
    plan = _saved_filter_plan(saved_filters)

    def counts(rows: DataFrame, keys: list[str]) -> DataFrame:
        return rows.groupBy(*keys, "skill_name").agg(F.count_distinct("job_id").alias("job_count"))

    per_combo = _per_combo(_dashboard_rows(ads, links).where(F.col("skill_name").isNotNull()), plan, counts)
    order = Window.partitionBy("combo_id").orderBy(F.col("job_count").desc(), "skill_name")
    ranked = per_combo.withColumn("skill_rank", F.row_number().over(order)).where(F.col("skill_rank") <= n)
    return (
        plan.mapping.join(plan.sized(ranked, n), "combo_id")
        .select("filter_id", F.col("skill_rank").cast("int").alias("skill_rank"), "skill_name", F.col("job_count").cast("bigint").alias("job_count"))
        .orderBy("filter_id", "skill_rank")
    )


def saved_filter_digest(saved_filters: DataFrame, ads: DataFrame, links: DataFrame, n: int = TOP_N) -> DataFrame:
    """The ``n`` newest of ``ads`` that match each saved filter, with the number of all that do.

    ``ads`` has one row per ``job_id``; an ad matches if one of its rows with
    ``links`` passes the filter, and counts once.  Filters that nothing matches
    give no row.
    """
    plan = _saved_filter_plan(saved_filters)
    rows = ads.join(links.select("job_id", "skill_name", "skill_type"), "job_id", "left").select("job_id", "publication_date", *FILTER_COLUMNS)
    rows = _spread(rows, [ads, links])

    def matches(rows: DataFrame, keys: list[str]) -> DataFrame:
        return rows.select(*keys, "job_id", "publication_date").distinct()

    matched = reliable_checkpoint(_per_combo(rows, plan, matches))
    newest = Window.partitionBy("combo_id").orderBy(F.col("publication_date").desc_nulls_last(), "job_id")
    ranked = matched.withColumn("ad_rank", F.row_number().over(newest)).where(F.col("ad_rank") <= n)
    totals = matched.groupBy("combo_id").agg(F.count(F.lit(1)).alias("new_ads"))
    shown = ranked.join(plan.sized(totals), "combo_id").drop("publication_date")
    detailed = shown.join(ads.select("job_id", "title", "employer_name", "publication_date", "webpage_url"), "job_id")
    return (
        plan.mapping.join(plan.sized(detailed, n), "combo_id")
        .select("filter_id", F.col("ad_rank").cast("int").alias("ad_rank"), "job_id", "title", "employer_name", "publication_date", "webpage_url", "new_ads")
        .orderBy("filter_id", "ad_rank")
    )
