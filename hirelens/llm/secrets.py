"""Secret scans that link the parts of one credential.

Assignments, access identifiers and long hexadecimal keys are secrets by
themselves.  A bare key or an endpoint is a weak candidate: an interval join
within scopes of a document reports it only where the complementary parts,
above all an access identifier, stand nearby.  An endpoint near an identifier
carries the link on to a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.llm.rows import ids_repeat, text_id
from hirelens.session import BROADCAST_ROW_LIMIT, reliable_checkpoint

# Kinds in the order in which spans of one start are listed, each with its pattern and the group that holds its value.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
STRONG = {"assign": (ASSIGN, 1, 12), "access": (r"AKIA[A-Z0-9]{14,}", 0, 18), "hex": (r"[0-9a-f]{16,}", 0, 16)}
WEAK = {
    "key": (r"(?<![A-Za-z0-9/+])(?=[A-Za-z/+]*[0-9])(?=[a-z0-9/+]*[A-Z])(?=[A-Z0-9/+]*[a-z])[A-Za-z0-9/+]{32,}", 0, 32),
    "endpoint": (r"""https?://[^\s"'<>]+""", 0, 0),
}
KINDS = [*STRONG, *WEAK]
SCOPE = 300


def _matches(text: Column, kind: str, pattern: str, group: int, least: int) -> Column:
    """All matches of a pattern as structs of the text length before each, its own length and whether it counts."""
    expression = F.lit(pattern)
    zipped = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, expression, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, expression, F.lit(group)).alias("value"),
    )
    return F.transform(
        zipped,
        lambda m: F.struct(F.char_length(m["gap"]).alias("gap"), F.char_length(m["match"]).alias("n"), (F.length(m["value"]) >= least).alias("counts")),
    )


def _spans(docs: DataFrame, patterns: dict[str, tuple[str, int, int]], needs: str | None = None) -> DataFrame:
    text = F.col("text")
    found = F.array(
        *(
            F.when(text.rlike(pattern), F.struct(F.lit(KINDS.index(kind)).alias("kind"), _matches(text, kind, pattern, group, least).alias("all")))
            for kind, (pattern, group, least) in patterns.items()
        )
    )
    read = docs.select("doc_id", "text").where(text.rlike(needs) if needs else text.isNotNull())
    listed = read.select("doc_id", F.explode(found).alias("f")).where("f is not null")
    placed = listed.select("doc_id", "f.kind", F.posexplode("f.all").alias("i", "m"))
    so_far = Window.partitionBy("doc_id", "kind").orderBy("i")
    end = F.sum(F.col("m.gap") + F.coalesce("m.n", F.lit(0))).over(so_far)
    return placed.select("doc_id", "kind", "m.n", "m.counts", end.alias("end")).where("counts").select("doc_id", "kind", (F.col("end") - F.col("n")).alias("start"), "end")


def find_secrets(docs: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Spans ``(doc_id, kind, start, end)`` of secrets in whole texts, in code points, ``kind`` as a place in ``KINDS``.

    A weak key needs within ``scope`` characters an access identifier, or an endpoint that has one
    within its own scope; an endpoint needs an access identifier and a secret.  A null text counts as
    empty; rows with one document id must be equal and count once.
    """
    strong = reliable_checkpoint(_spans(docs, STRONG).distinct())
    weak = reliable_checkpoint(_spans(docs, WEAK, needs=STRONG["access"][0]).distinct())
    access, key, endpoint = map(KINDS.index, ("access", "key", "endpoint"))
    identifiers = strong.where(F.col("kind") == access)
    carriers = _near(weak.where(F.col("kind") == endpoint), identifiers, scope).select("doc_id", "kind", "start", "end").distinct()
    parts = strong.unionByName(weak.where(F.col("kind") == key)).unionByName(carriers)
    part, of_key = F.col("part"), F.col("kind") == key
    linked = (
        _near(weak, parts, scope)
        .groupBy("doc_id", "kind", "start", "end")
        .agg(
            F.max((part == access) | (of_key & (part == endpoint))).alias("with_access"),
            F.max(part.isin(KINDS.index("assign"), KINDS.index("hex"), key)).alias("with_secret"),
            # Candidates that a strong span covers whole are reported already.
            F.max((part < len(STRONG)) & (F.col("part_start") <= F.col("start")) & (F.col("part_end") >= F.col("end"))).alias("inside"),
        )
        .where("with_access and not inside")
        .where(of_key | F.col("with_secret"))
    )
    return strong.unionByName(linked.select("doc_id", "kind", "start", "end"))


def _near(spans: DataFrame, parts: DataFrame, scope: int) -> DataFrame:
    """``spans`` with every part (``part``, ``part_start``, ``part_end``) within ``scope`` characters of them."""
    width = max(scope, 1)
    # A span is listed under all cells within its scope, a part under its own, so that two near each other share one.
    cells = lambda least, most: F.explode(F.sequence(F.floor(least / width), F.floor(most / width))).alias("cell")
    listed = parts.select("doc_id", F.col("kind").alias("part"), F.col("start").alias("part_start"), F.col("end").alias("part_end"), cells(F.col("start"), F.col("end")))
    near = (F.col("part_start") < F.col("end") + scope) & (F.col("part_end") > F.col("start") - scope)
    return spans.select("*", cells(F.col("start") - scope, F.col("end") + scope)).join(listed, ["doc_id", "cell"]).where(near)


def redact(docs: DataFrame, spans: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every span in ``text`` replaced by ``mark``, overlapping spans by one; ``n_chars`` follows if present.

    Few spans are sent to the texts; only many make the texts move.
    """
    earlier = Window.partitionBy("doc_id").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    opened = (F.col("start") >= F.coalesce(F.max("end").over(earlier), F.lit(0))).cast("int")
    island = F.sum("opens").over(Window.partitionBy("doc_id").orderBy("start", "end"))
    merged = spans.withColumn("opens", opened).withColumn("island", island).groupBy("doc_id", "island").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    per_doc = merged.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_cut"))
    per_doc = reliable_checkpoint(per_doc)
    if per_doc.agg(F.coalesce(F.sum(F.size("_cut")), F.lit(0))).first()[0] <= BROADCAST_ROW_LIMIT:
        per_doc = F.broadcast(per_doc)
    before = lambda i: F.when(i == 0, F.lit(0)).otherwise(F.get("_cut", i - 1)["end"])
    text = F.col("text")
    kept = F.transform("_cut", lambda s, i: F.substring(text, (before(i) + 1).cast("int"), (s["start"] - before(i)).cast("int")))
    rest = F.substring(text, (F.element_at("_cut", -1)["end"] + 1).cast("int"), F.char_length(text))
    clean = docs.join(per_doc, "doc_id", "left").withColumn("text", F.when(F.col("_cut").isNull(), text).otherwise(F.concat(F.array_join(kept, mark), F.lit(mark), rest)))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` without the secrets in their texts; repeated documents all stay."""
    if not ids_repeat(docs):
        return redact(docs, find_secrets(docs))
    own = docs.withColumn("_id", F.col("doc_id")).withColumn("doc_id", text_id())
    return redact(own, find_secrets(own.select("doc_id", "text").distinct())).withColumn("doc_id", F.col("_id")).select(docs.columns)
