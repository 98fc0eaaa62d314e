"""The dashboard's optional equality filters as one Spark predicate."""

from __future__ import annotations

from dataclasses import dataclass, fields
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class JobFilter:
    """Optional exact-match filters; ``None`` means no filter on that column.

    Values compare exactly, so ``"All"`` or ``"sql"`` are ordinary values and a
    null column value never passes a set filter.
    """

    city: str | None = None
    skill_type: str | None = None
    occupation: str | None = None
    region: str | None = None
    employer_name: str | None = None
    skill_name: str | None = None

    def predicate(self) -> Column:
        """AND of one equality per set field; ``lit(True)`` when nothing is set."""
        checks = [
            F.col(f.name) == F.lit(getattr(self, f.name))
            for f in fields(self)
            if getattr(self, f.name) is not None
        ]
        return reduce(lambda a, b: a & b, checks, F.lit(True))

    def is_empty(self) -> bool:
        return all(getattr(self, f.name) is None for f in fields(self))


FILTER_COLUMNS = [f.name for f in fields(JobFilter)]
