"""Text analyses of ad descriptions: near-duplicate ads and skills named in the text."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens.functions.text import shingles, words
from hirelens.operators.graph import connected_components
from hirelens.session import reliable_checkpoint

# MinHash parameters: BANDS bands of ROWS hashes each.  A pair with shingle
# Jaccard similarity s becomes a candidate with probability
# 1 - (1 - s**ROWS)**BANDS: above 0.999 at s = 0.8, about 0.05 at s = 0.3.
BANDS = 20
ROWS = 5
_PRIME = 2_147_483_647  # 2**31 - 1
_SEED = 20240917


def _hash_coefficients(k: int) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(_SEED)
    return rng.integers(1, _PRIME, size=k, dtype=np.int64), rng.integers(0, _PRIME, size=k, dtype=np.int64)


@F.pandas_udf(T.ArrayType(T.LongType()))
def _minhash(hash_sets: pd.Series) -> pd.Series:
    """MinHash signatures of a whole Arrow batch of hash sets at once."""
    k = BANDS * ROWS
    a, b = _hash_coefficients(k)
    lengths = hash_sets.map(len).to_numpy()
    out = np.full((len(hash_sets), k), _PRIME, dtype=np.int64)
    filled = lengths > 0
    if filled.any():
        flat = np.mod(np.concatenate([np.asarray(v, dtype=np.int64) for v, n in zip(hash_sets, lengths) if n]), _PRIME)
        starts = np.concatenate([[0], np.cumsum(lengths[filled])[:-1]])
        # A few hash functions at a time keeps the temporary matrix small;
        # (a * x + b) mod p with a, x < 2**31 stays inside int64.
        for lo in range(0, k, 4):
            hi = min(lo + 4, k)
            values = np.mod(a[lo:hi, None] * flat[None, :] + b[lo:hi, None], _PRIME)
            out[filled, lo:hi] = np.minimum.reduceat(values, starts, axis=1).T
    return pd.Series(list(out))


def similar_descriptions(
    ads: DataFrame, threshold: float = 0.8, shingle_words: int = 5, min_words: int = 50
) -> tuple[DataFrame, DataFrame]:
    """Ads by distinct description ``(set_id, job_id)``, and similar pairs of those ``(a, b, similarity)``.

    Words are lower-cased runs of letters or digits; shingles are runs of
    ``shingle_words`` words.  Identical shingle sets are merged first, so a
    description copied many times is hashed and compared once.  Candidates
    come from MinHash banding (equal band hash => candidate); every candidate's
    similarity is then computed exactly from the two shingle sets, so no pair
    below the threshold is reported.
    """
    docs = ads.where(F.col("job_id").isNotNull() & F.col("description").isNotNull()).select(
        "job_id", words(F.col("description")).alias("w")
    )
    docs = docs.where(F.size("w") >= min_words).select(
        "job_id",
        F.array_sort(F.transform(shingles(F.col("w"), shingle_words), lambda s: F.xxhash64(s))).alias("set"),
    )
    docs = docs.withColumn("set_id", F.xxhash64("set"))
    membership = docs.select("set_id", F.col("job_id")).distinct()
    # One representative per distinct shingle set; the members stay as rows.
    sets = reliable_checkpoint(docs.groupBy("set_id").agg(F.first("set").alias("set")))
    signatures = sets.select("set_id", _minhash(F.col("set")).alias("sig"))
    bands = signatures.select(
        "set_id",
        F.posexplode(
            F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda j: F.xxhash64(F.slice("sig", j * ROWS + 1, ROWS)))
        ).alias("band", "bucket"),
    )
    candidates = (
        bands.alias("x")
        .join(bands.alias("y"), (F.col("x.band") == F.col("y.band")) & (F.col("x.bucket") == F.col("y.bucket")))
        .where(F.col("x.set_id") < F.col("y.set_id"))
        .select(F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b"))
        .distinct()
    )
    left = sets.select(F.col("set_id").alias("a"), F.col("set").alias("set_a"))
    right = sets.select(F.col("set_id").alias("b"), F.col("set").alias("set_b"))
    scored = (
        candidates.join(left, "a")
        .join(right, "b")
        .select(
            "a",
            "b",
            (F.size(F.array_intersect("set_a", "set_b")) / F.size(F.array_union("set_a", "set_b"))).alias("similarity"),
        )
        .where(F.col("similarity") >= threshold)
    )
    return membership, scored


def near_duplicate_ads(
    ads: DataFrame, threshold: float = 0.8, shingle_words: int = 5, min_words: int = 50
) -> DataFrame:
    """Pairs of distinct ads whose descriptions have shingle Jaccard similarity >= ``threshold``."""
    membership, scored = similar_descriptions(ads, threshold, shingle_words, min_words)
    members_a = membership.select(F.col("set_id").alias("a"), F.col("job_id").alias("x"))
    members_b = membership.select(F.col("set_id").alias("b"), F.col("job_id").alias("y"))
    across = scored.join(members_a, "a").join(members_b, "b").select("x", "y", "similarity")
    # Ads sharing one identical description are pairs of similarity 1.
    within = (
        membership.alias("m1")
        .join(membership.alias("m2"), F.col("m1.set_id") == F.col("m2.set_id"))
        .where(F.col("m1.job_id") < F.col("m2.job_id"))
        .select(F.col("m1.job_id").alias("x"), F.col("m2.job_id").alias("y"), F.lit(1.0).alias("similarity"))
    )
    pairs = across.unionByName(within).where(F.col("x") != F.col("y"))
    return pairs.groupBy(
        F.least("x", "y").alias("job_id_a"), F.greatest("x", "y").alias("job_id_b")
    ).agg(F.max("similarity").alias("similarity"))


# Skills named in descriptions ---------------------------------------------------------------------


LETTER_OR_DIGIT = r"[\p{L}\p{N}]"
# What a text is looked up by: its words and its single marks.
LOOKUP = r"[\p{L}\p{N}]+|[^\p{L}\p{N}\p{Z}\s]"


def _lookup_keys(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(LOOKUP), 0)


def skills_from_descriptions(ads: DataFrame, skills: DataFrame) -> DataFrame:
    """Distinct ``(job_id, skill_id, skill_name)`` where a known skill is named in the description.

    A skill matches when its trimmed, lower-cased name occurs in the
    lower-cased description as a whole word (no letter or digit right before
    or after).  Descriptions meet skills on the first word of the name, or its
    first mark if it has no word, and the whole name is then looked for.
    """
    name = F.lower(F.regexp_replace("skill_name", r"(?U)^\s+|\s+$", ""))
    # The first word, as a name such as ".net" stands right after other marks in some texts.
    keys = _lookup_keys(F.col("name"))
    first_word = F.get(F.filter(keys, lambda k: k.rlike(LETTER_OR_DIGIT)), F.lit(0))
    known = skills.select(F.col("skill_id").cast("bigint").alias("skill_id"), "skill_name", name.alias("name")).where(F.length("name") >= 2)
    known = known.withColumn("key", F.coalesce(first_word, F.get(keys, F.lit(0)))).distinct()
    docs = ads.where(F.col("job_id").isNotNull() & F.col("description").isNotNull()).select("job_id", F.lower("description").alias("text")).distinct()
    # Only ids and keys take part in the first join; each text is then read once beside its candidates.
    candidates = docs.select("job_id", F.explode(F.array_distinct(_lookup_keys(F.col("text")))).alias("key")).join(known, "key")
    whole = F.concat(F.lit(f"(?<!{LETTER_OR_DIGIT})"), F.lit(r"\Q"), "name", F.lit(r"\E"), F.lit(f"(?!{LETTER_OR_DIGIT})"))
    found = candidates.join(docs, "job_id").where(F.contains("text", "name")).where(F.regexp_like("text", whole))
    return found.select("job_id", "skill_id", "skill_name").distinct()


def repost_chains(ads: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Chains of ads reposted under new ids: same employer and title, near-identical description.

    Two ids are linked when some row of each has the same non-null employer
    and title and their descriptions are near duplicates (``near_duplicate_ads``).
    Chains are the connected components of those links.  One row per member
    of a chain of two or more ids: the chain's id (its smallest job_id), the
    member's first publication, and the chain's length, first and last
    publication.
    """
    membership, similar = similar_descriptions(ads, threshold)
    keyed = ads.where(F.col("job_id").isNotNull() & F.col("employer_name").isNotNull() & F.col("title").isNotNull()).select(
        "job_id", "employer_name", "title"
    ).distinct()
    # Ads of one description, employer and title all link to the smallest id among them,
    # and similar descriptions link through those, so links grow with the ads, not their pairs.
    alike = reliable_checkpoint(membership.join(keyed, "job_id"))
    first = reliable_checkpoint(alike.groupBy("set_id", "employer_name", "title").agg(F.min("job_id").alias("first_id")))
    within = alike.join(first, ["set_id", "employer_name", "title"]).select(F.col("first_id").alias("src"), F.col("job_id").alias("dst"))
    across = (
        similar.join(first.select(F.col("set_id").alias("a"), "employer_name", "title", F.col("first_id").alias("src")), "a")
        .join(first.select(F.col("set_id").alias("b"), "employer_name", "title", F.col("first_id").alias("dst")), ["b", "employer_name", "title"])
        .select("src", "dst")
    )
    same = within.unionByName(across).where("src <> dst").distinct()
    members = connected_components(same)
    published = ads.where(F.col("job_id").isNotNull()).groupBy("job_id").agg(F.min("publication_date").alias("published"))
    dated = members.join(published, members["node"] == published["job_id"], "left").select(
        F.col("label").alias("chain_id"), F.col("node").alias("job_id"), "published"
    )
    # Chain-level figures come from an aggregate, so even a chain holding a
    # large share of all ads never gathers its members in one task.
    chains = dated.groupBy("chain_id").agg(
        F.count(F.lit(1)).alias("chain_length"),
        F.min("published").alias("first_published"),
        F.max("published").alias("last_published"),
    )
    return dated.join(chains, "chain_id").select(
        "chain_id", "job_id", "published", "chain_length", "first_published", "last_published"
    )
