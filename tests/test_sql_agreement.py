"""Every shipped SQL statement agrees with its DataFrame query on the test tables."""

from __future__ import annotations

import duckdb
import pytest

from moneytrail.plans import from_folder
from moneytrail.plans.sql_statements import oracle_queries
from tests.frames import assert_same_rows

TABLES = ("transfers", "alerts", "predict_accounts")
STATEMENTS = oracle_queries()


def duck(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


@pytest.mark.parametrize("name", sorted(name for name in STATEMENTS if hasattr(from_folder, name)))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_query_matches_sql(spark, request, name, which):
    folder = request.getfixturevalue(which)
    actual = getattr(from_folder, name)(spark, folder).toPandas()
    expected = duck(folder, STATEMENTS[name])
    assert_same_rows(actual, expected)
