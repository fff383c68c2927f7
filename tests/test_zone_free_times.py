"""Times are wall-clock values: no session zone moves them, and text must match as a whole."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chatlens.functions.parsing import duration_seconds, parse_timestamp
from chatlens.operators.quality import late_export_rows


def test_a_trailing_line_break_makes_text_unreadable(spark):
    table = spark.createDataFrame([("05-03-2025 10:00:00\n", "0:0:5\n")], "t string, d string")
    assert table.select(parse_timestamp("t"), duration_seconds("d")).first() == (None, None)
