import os

import pytest

from chatlens.operators.reports_sql import REPORT_SQL
from chatlens.plans import jobs
from tests.compare import assert_same

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_report_equals_reference_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    df = getattr(jobs, name)(spark, path)
    assert_same(df, path, REPORT_SQL[name])
