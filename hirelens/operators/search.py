"""Full-text search over published ads, ranked by relevance (BM25)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.text import nfc, words
from hirelens.session import reliable_checkpoint

# How fast repeated words stop to matter, and how much long texts are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
DEFAULT_LIMIT = 100


def search_ads(terms: DataFrame, ads: DataFrame) -> DataFrame:
    """The best ads for every active term: ``(term_id, term, ad_rank, job_id, score)``.

    An ad matches if one of its rows holds all words of the term in its title or
    description; it scores as its best row.  Each term keeps its ``hit_limit``
    best ads, or ``DEFAULT_LIMIT``.  A term without words matches nothing.
    """
    asked = terms.where("active").select("term_id", "term", F.coalesce("hit_limit", F.lit(DEFAULT_LIMIT)).alias("hit_limit"), F.array_distinct(words(nfc(F.col("term")))).alias("words"))
    asked = reliable_checkpoint(asked.select("term_id", "term", "hit_limit", F.size("words").alias("n_words"), F.explode("words").alias("word")))
    most = asked.agg(F.max("hit_limit")).first()[0] or 0

    text = F.concat(F.coalesce("title", F.lit("")), F.lit(" "), F.coalesce("description", F.lit("")))
    docs = ads.where("job_id is not null").select(F.monotonically_increasing_id().alias("doc"), "job_id", words(nfc(text)).alias("words"))
    placed = docs.select("doc", "job_id", F.size("words").alias("length"), F.posexplode_outer("words").alias("pos", "word"))
    opens = F.coalesce("pos", F.lit(0)) == 0
    # Only words that some term has leave the scan, and one row for each text, which counts it.
    known = placed.join(asked.select("word").distinct().withColumn("asked", F.lit(True)), "word", "left").where(F.col("asked") | opens)
    postings = reliable_checkpoint(
        known.groupBy("doc", "job_id", "length", F.when(F.col("asked"), F.col("word")).alias("word")).agg(F.count(F.lit(1)).alias("f"), F.count_if(opens).alias("opened"))
    )
    size = postings.agg(F.sum("opened").alias("docs"), F.sum(F.col("opened") * F.col("length")).alias("words")).first()
    n_docs, mean_length = size["docs"] or 0, (size["words"] or 0) / (size["docs"] or 1)

    postings = postings.where("word is not null")
    holders = postings.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (n_docs - F.col("n") + 0.5) / (F.col("n") + 0.5))
    held_back = SATURATION * (1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("length") / F.lit(mean_length or 1.0))
    score = rarity * (SATURATION + 1) * F.col("f") / (F.col("f") + held_back)
    of_doc = (
        postings.join(asked.join(holders, "word"), "word")
        .groupBy("term_id", "term", "hit_limit", "n_words", "doc", "job_id")
        .agg(F.count(F.lit(1)).alias("matched"), F.sum(score).alias("score"))
        .where("matched = n_words")
    )
    of_ad = of_doc.groupBy("term_id", "term", "hit_limit", "job_id").agg(F.round(F.max("score"), 6).alias("score"))
    best = Window.partitionBy("term_id").orderBy(F.desc("score"), "job_id")
    # The common limit lets Spark drop most ads of a frequent term before the shuffle.
    ranked = of_ad.withColumn("ad_rank", F.row_number().over(best)).where(F.col("ad_rank") <= F.lit(most)).where("ad_rank <= hit_limit")
    return ranked.select("term_id", "term", "ad_rank", "job_id", "score")
