"""Every report that has a SQL statement of its result must agree with it row for row."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck, rows_of_duck, rows_of_spark
from tests.conftest import data_root
from tillwise.plans import reports

PAIRS = sorted(name[: -len("_SQL")].lower() for name in dir(reports) if name.endswith("_SQL"))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", PAIRS)
def test_report_matches_sql(spark, name, folder):
    root = data_root(folder)
    job = getattr(reports, name)
    sql = getattr(reports, name.upper() + "_SQL")
    assert_same(rows_of_spark(job(spark, root)), rows_of_duck(duck(root), sql), f"{name}@{folder}")
