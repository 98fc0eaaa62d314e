"""Recognizing one employer behind misspelled names and different spellings of its legal form."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.text import variant_key
from hirelens.operators.graph import connected_components
from hirelens.session import reliable_checkpoint

# Legal forms by which companies with otherwise equal names differ.
LEGAL_FORMS = ["ab", "aktiebolag", "hb", "handelsbolag", "kb", "kommanditbolag"]


def _short(key: Column) -> Column:
    """The key with its legal forms abbreviated."""
    for word, short in (("aktiebolag", "ab"), ("handelsbolag", "hb"), ("kommanditbolag", "kb")):
        key = F.regexp_replace(key, rf"(?<![\p{{L}}\p{{N}}]){word}(?![\p{{L}}\p{{N}}])", short)
    return key


def _halves(key: Column, letters: Column) -> Column:
    """The first and the last half of a key when cut for ``letters`` letters: one wrong letter leaves one of them whole."""
    half = F.floor(letters / 2).cast("int")
    first = F.struct(letters.alias("letters"), F.lit(0).alias("side"), F.substring(key, F.lit(1), half).alias("part"))
    last = F.struct(letters.alias("letters"), F.lit(1).alias("side"), F.substring(key, F.length(key) - (letters - half) + 1, letters - half).alias("part"))
    return F.array(first, last)


def misspelled(keys: DataFrame) -> DataFrame:
    """``(src, dst)`` for keys that differ by one letter, but not in their legal form.  Takes distinct ``key``."""
    form = F.element_at(F.split("key", r"\s+"), -1)
    sized = keys.where(F.length("key") >= 4).select("key", F.length("key").alias("n"), F.when(form.isin(LEGAL_FORMS), _short(form)).alias("form"))
    listed = sized.select("key", "form", F.inline(_halves(F.col("key"), F.col("n"))))
    # The longer of two keys, or either of two equally long ones, looks for the other.
    sought = F.concat(_halves(F.col("key"), F.col("n")), _halves(F.col("key"), F.col("n") - 1))
    others = sized.select(F.col("key").alias("other"), F.col("form").alias("other_form"), F.inline(sought))
    close = (F.col("key") != F.col("other")) & F.coalesce(F.col("form") == F.col("other_form"), F.lit(True))
    pairs = listed.join(others, ["letters", "side", "part"]).where(close)
    return pairs.where(F.levenshtein("key", "other", 1) == 1).select(F.col("key").alias("src"), F.col("other").alias("dst")).distinct()


def resolve_employers(names: DataFrame) -> DataFrame:
    """``(employer_name, employer_id, ads)``: names of one employer share an id.

    Takes one row per ad with ``employer_name``; null names are left out.  Names belong together if they differ in case,
    outer white space, Unicode form, the spelling of the legal form or by one letter.
    The id is a hash of the employer's smallest such name, so it stays as long as that does.
    """
    counted = names.where("employer_name is not null").groupBy("employer_name").agg(F.count(F.lit(1)).alias("ads"))
    keyed = reliable_checkpoint(counted.withColumn("key", variant_key(F.col("employer_name"))))
    keys = keyed.select("key").distinct()
    shortened = keys.select(F.col("key").alias("src"), _short(F.col("key")).alias("dst"))
    groups = connected_components(shortened.unionByName(misspelled(keys)))
    return keyed.join(groups, keyed["key"] == groups["node"]).select("employer_name", F.xxhash64("label").alias("employer_id"), "ads")


def pair_agreement(groups: DataFrame, found: str, true: str) -> tuple[float, float]:
    """Precision and recall over all pairs of rows that ``found`` puts together, measured by ``true``, from group sizes alone."""
    pairs = lambda *by: groups.groupBy(*by).count().agg(F.sum(F.col("count") * (F.col("count") - 1))).first()[0] or 0
    both = pairs(found, true)
    return both / max(pairs(found), 1), both / max(pairs(true), 1)
