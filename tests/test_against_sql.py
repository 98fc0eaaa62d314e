"""Every query with a SQL statement returns what DuckDB returns over the same tables."""

import pytest

from compare import duck_rows, same_multiset, spark_rows
from hirelens.operators import sql as statements
from hirelens.plans import jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", statements.names())
def test_query_matches_sql(spark, data_dir, name, scale):
    folder = f"{data_dir}/{scale}"
    cols, rows = spark_rows(getattr(jobs, name)(spark, folder))
    dcols, drows = duck_rows(folder, statements.statement(name))
    assert cols == dcols
    ok, msg = same_multiset(rows, drows)
    assert ok, msg
