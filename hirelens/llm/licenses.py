"""License scans: text blocks that contain a license template.

An exact set-similarity join finds every block of a document, as long as the
template, that holds at least a given share of the template's distinct words.
Template words are ordered by how often all documents have them; a block can
only reach the share if it holds one of the template's rarest words, so only
documents with such a word are looked at further.  Licenses share most of their
wording, so a block must also hold the words that name the template's license.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.llm.rows import by_document
from hirelens.llm.words import lower_ascii, words
from hirelens.session import BROADCAST_ROW_LIMIT, reliable_checkpoint

# Phrases that name a license wherever their words stand one after another.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
# Wordings and passages whose blocks are found by containment, each with its label and a pattern for what tells its
# license from others.  The pattern is held against the block's template words, with "|" wherever other words stand between.
TEMPLATES = {
    "released under the mit license": ("mit", r"\bmit\b"),
    "released under the bsd license": ("bsd", r"\bbsd\b"),
    "licensed under the apache license version 2 0": ("apache-2", r"\bapache license (version )?2\b"),
    "licensed under cc by 4 0": ("cc-by", r"\bcc by 4\b"),
    "licensed under cc by sa 4 0": ("cc-by-sa", r"\bcc by sa\b"),
    "licensed under cc by nc 4 0": ("cc-by-nc", r"\bcc by nc\b"),
    "licensed under the creative commons attribution noncommercial license": ("cc-by-nc", r"\bnoncommercial\b"),
    "this work is licensed under the gnu general public license version 2": ("gpl-2", r"\bgnu general public license (version )?2\b"),
    "this work is licensed under the gnu general public license version 3": ("gpl-3", r"\bgnu general public license (version )?3\b"),
    "redistribution and use in source and binary forms with or without modification are permitted": ("bsd", ""),
    "permission is hereby granted free of charge to any person obtaining a copy of this software": ("mit", r"\bperson obtaining\b"),
    "you may not use this file except in compliance with the license you may obtain a copy of the license at "
    "http www apache org licenses license 2 0": ("apache-2", r"\bapache org licenses license 2\b"),
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by "
    "the free software foundation either version 2 of the license or at your option any later version": ("gpl-2", r"\bgnu general public license\b.*\bversion 2\b"),
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by "
    "the free software foundation either version 3 of the license or at your option any later version": ("gpl-3", r"\bgnu general public license\b.*\bversion 3\b"),
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": ("bsd", ""),
    "to deal in the software without restriction including without limitation the rights to use copy modify merge "
    "publish distribute sublicense and or sell copies of the software": ("mit", ""),
}
CONTAINMENT = 0.8


def template_words(spark: SparkSession, phrases: dict[str, str], templates: dict[str, tuple[str, str]], containment: float) -> DataFrame:
    """One row per distinct template word: ``template``, ``label``, ``names`` (a pattern), ``exact``, ``n`` words, ``least`` distinct words to find, ``word``."""
    rows = []
    for exact, listed in ((True, {text: (label, "") for text, label in phrases.items()}), (False, templates)):
        for text, (label, names) in listed.items():
            own = text.split()
            distinct = sorted(set(own))
            least = len(distinct) if exact else max(1, math.ceil(containment * len(distinct) - 1e-9))
            rows += [(text, label, names, exact, len(own), len(distinct), least, word) for word in distinct]
    return spark.createDataFrame(rows, "template string, label string, names string, exact boolean, n int, n_distinct int, least int, word string")


def rarest_words(docs: DataFrame, wanted: DataFrame) -> list[str]:
    """The words of which every matching block holds at least one.

    A block that holds ``least`` of ``n`` distinct words holds one of any
    ``n - least + 1``; those with the fewest occurrences in all documents are taken.
    """
    vocabulary = wanted.select("word").distinct()
    read = docs.select(F.explode(words(F.col("text"))).alias("word"))
    seen = read.join(F.broadcast(vocabulary), "word", "left_semi").groupBy("word").agg(F.count(F.lit(1)).alias("seen"))
    order = Window.partitionBy("template", "exact").orderBy(F.coalesce("seen", F.lit(0)), "word")
    ranked = wanted.join(F.broadcast(seen), "word", "left").withColumn("rank", F.row_number().over(order))
    # Bounded by the templates, which the caller names.
    return [r["word"] for r in ranked.where(F.col("rank") <= F.col("n_distinct") - F.col("least") + 1).select("word").distinct().collect()]


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, tuple[str, str]] = TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """Matching blocks: ``doc_id``, ``label``, ``exact``, ``start`` (in words, from 0), ``n`` and ``score``, the share of words found.

    ``phrases`` match exactly, word for word; ``templates`` by ``containment``
    and the pattern beside their label.
    Null and empty texts have no blocks.  Document ids must be unique.
    """
    wanted = template_words(docs.sparkSession, phrases, templates, containment)
    rare = rarest_words(docs, wanted)
    if not rare:
        rare = [""]
    letter = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]"
    any_rare = f"(?<!{letter})(?:{'|'.join(map(re.escape, sorted(rare)))})(?!{letter})"
    # Few documents hold a rare word, and only these are cut into words again.
    held = docs.select("doc_id", "text").where(lower_ascii(F.col("text")).rlike(any_rare))
    placed = held.select("doc_id", F.posexplode(words(F.col("text"))).alias("pos", "word"))
    tokens = reliable_checkpoint(placed.join(F.broadcast(wanted), "word").withColumn("rare", F.col("word").isin(rare)))

    block = Window.partitionBy("doc_id", "template", "exact").orderBy("pos")
    follows = F.coalesce(F.col("pos") == F.lag("pos").over(block) + 1, F.lit(False))
    tokens = tokens.withColumn("piece", F.when(follows, F.col("word")).otherwise(F.concat(F.lit("| "), "word")))
    ahead = {n: block.rangeBetween(0, n - 1) for n in sorted({len(t.split()) for t in [*phrases, *templates]})}

    def over(value):
        chosen = F.lit(None)
        for n, window in ahead.items():
            chosen = F.when(F.col("n") == n, value.over(window)).otherwise(chosen)
        return chosen

    blocks = tokens.select(
        "doc_id", "template", "label", "names", "exact", "n", "n_distinct", "least", F.col("pos").alias("start"),
        over(F.collect_list("piece")).alias("pieces"), over(F.max("rare")).alias("has_rare"),
    ).where("has_rare")
    share = F.size(F.array_distinct(F.transform("pieces", lambda piece: F.ltrim(piece, F.lit("| ")))))
    held = F.array_join("pieces", " ")
    named = F.when(F.col("exact"), F.ltrim(held, F.lit("| ")) == F.col("template")).otherwise(F.rlike(held, F.col("names")))
    matched = blocks.where((share >= F.col("least")) & named)
    return matched.select("doc_id", "label", "exact", "start", "n", (share / F.col("n_distinct")).alias("score"))


def license_labels(docs: DataFrame, **options) -> DataFrame:
    """One row per document: exact places, the first and last, labels of exact phrases, all labels and the best score.

    Repeated documents all stay, each with the result of its own text.
    """
    return by_document(docs, lambda own: _license_labels(own, **options))


def _license_labels(docs: DataFrame, **options) -> DataFrame:
    found = find_licenses(docs, **options)
    exact = F.col("exact")
    per_doc = found.groupBy("doc_id").agg(
        F.count_if(exact).alias("n_base"),
        F.min(F.when(exact, F.col("start"))).cast("bigint").alias("first_word"),
        F.max(F.when(exact, F.col("start"))).cast("bigint").alias("last_word"),
        F.sort_array(F.collect_set(F.when(exact, F.col("label")))).alias("base_labels"),
        F.sort_array(F.collect_set("label")).alias("labels"),
        F.max("score").alias("score"),
    )
    sized = docs.select("doc_id", F.size(words(F.col("text"))).cast("bigint").alias("n_words"))
    per_doc = reliable_checkpoint(per_doc)
    per_doc = F.broadcast(per_doc) if per_doc.count() <= BROADCAST_ROW_LIMIT else per_doc
    listed = (F.coalesce(F.array_join(c, ","), F.lit("")).alias(c) for c in ("base_labels", "labels"))
    return sized.join(per_doc, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("bigint").alias("n_base"), "first_word", "last_word", *listed, F.coalesce("score", F.lit(0.0)).alias("score")
    )
