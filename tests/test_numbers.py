from __future__ import annotations

from pyspark.sql import functions as F

from velocast.functions.numbers import to_double
from velocast.functions.times import parse_wallclock


def test_only_plain_numbers_count(spark):
    texts = ["5", "-1.5", ".5", "1e2", "5d", "5f", "NaN", "inf", "29l.45", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(to_double(F.col("t"))).collect()
    assert [r[0] for r in rows] == [5.0, -1.5, 0.5, 100.0] + [None] * 7


def test_a_line_break_after_a_time_is_not_accepted(spark):
    rows = spark.createDataFrame([("2016-08-01 03:12:12\n",)], "t string").select(parse_wallclock(F.col("t"))).collect()
    assert rows[0][0] is None


def test_page_texts_with_number_endings_are_no_numbers(spark):
    from velocast.functions.html import degrees, precipitation

    texts = ["21°", "-3.5°", "5d", "NaN°", "inf", "", None]
    rows = spark.createDataFrame([(i, t, f"\n  {t}\n\t\t") for i, t in enumerate(texts)], "i int, t string, p string").orderBy("i")
    assert [r[0] for r in rows.select(degrees(F.col("t"))).collect()] == [21.0, -3.5, None, None, None, None, None]
    assert [r[0] for r in rows.where("i in (2, 4)").select(precipitation(F.col("p"))).collect()] == [None, None]
