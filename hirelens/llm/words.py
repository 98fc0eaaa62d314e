"""Words of texts as Spark expressions: runs of digits, a-z and non-ASCII characters, A-Z lower-cased."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z, and no other letter, in lower case; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    # Spark's lower() is much faster and does the same where no other letter is a capital.
    other_capitals = text.rlike(r"[[^\x00-\x7F]&&[\p{IsUppercase}\p{Lt}]]")
    return F.when(other_capitals, F.translate(text, string.ascii_uppercase, string.ascii_lowercase)).otherwise(F.lower(text))


def words(text: Column) -> Column:
    """The words of ``text`` in order."""
    return F.array_remove(F.split(lower_ascii(text), BREAK), "")
