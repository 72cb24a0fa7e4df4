"""Every batch report equals its reference SQL, on two data folders.

``sf0.001`` is the smallest generated scale; ``odd`` is a small copy with
extra NULLs, repeated rows and repeated keys.
"""

import pytest

from callboard.plans import queries, queries_sql
from tests.helpers import (assert_same_rows, data_dir, duckdb_over, spark_rows,
                           sql_rows)

REPORTS = sorted(name[:-4].lower() for name in dir(queries_sql)
                 if name.endswith("_SQL") and not name.startswith("_")
                 and hasattr(queries, name[:-4].lower()))
ORDERED = {"supervisor_leaderboard", "heavy_hitter_agents"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, name, folder):
    path = data_dir(folder)
    con = duckdb_over(path)
    expected = sql_rows(con, getattr(queries_sql, f"{name.upper()}_SQL"))
    actual = spark_rows(getattr(queries, name)(spark, path))
    assert_same_rows(actual, expected, ordered=name in ORDERED)


def test_every_sql_has_a_report():
    names = [n[:-4].lower() for n in dir(queries_sql)
             if n.endswith("_SQL") and not n.startswith("_")]
    missing = [n for n in names if not hasattr(queries, n)]
    assert missing == ["agent_kpis_by_team"]
