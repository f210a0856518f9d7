from __future__ import annotations

import pytest
from comparing import assert_same_rows
from pyspark.sql import functions as F

from velocast.plans import weather as W
from velocast.plans import weather_sql as Q

CASES = [
    ("read_observation_files", Q.READ_OBSERVATION_FILES_SQL),
    ("clean_observations", Q.CLEAN_OBSERVATIONS_SQL),
    ("load_weather_months", Q.LOAD_WEATHER_MONTHS_SQL),
    ("daily_weather_means", Q.DAILY_WEATHER_MEANS_SQL),
    ("union_monthly_summaries", Q.UNION_MONTHLY_SUMMARIES_SQL),
    ("monthly_weather_summary", Q.MONTHLY_WEATHER_SUMMARY_SQL),
    ("observation_coverage", Q.OBSERVATION_COVERAGE_SQL),
    ("observation_missing_rates", Q.OBSERVATION_MISSING_RATES_SQL),
    ("observation_gap_fill", Q.OBSERVATION_GAP_FILL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference(spark, sf_dir, duck, job, sql):
    assert_same_rows(getattr(W, job)(spark, sf_dir), duck, sql)


def test_upsert_equals_daily_means_and_is_rerunnable(spark, sf_dir, tmp_path, duck):
    table = str(tmp_path / "daily")
    first = W.daily_summary_upsert(spark, sf_dir, table)
    assert_same_rows(first, duck, Q.DAILY_WEATHER_MEANS_SQL)
    again = W.daily_summary_upsert(spark, sf_dir, table)
    assert sorted(again.collect()) == sorted(first.collect())


def test_split_fields_honours_quotes(spark):
    from pyspark.sql import functions as F

    from velocast.sources.observations import split_fields

    # Made-up lines: quoted separators, doubled quotes, a trailing separator.
    rows = [('a;"b;c";d',), ('"x""y";;z;',), ("plain;line",)]
    got = [r[0] for r in spark.createDataFrame(rows, "l string").select(split_fields(F.col("l"))).collect()]
    assert got == [["a", "b;c", "d"], ['x"y', "", "z", ""], ["plain", "line"]]


def test_files_combine_by_name_and_drop_repeated_headers(spark):
    from velocast.sources.observations import parse_observation_lines

    # Made-up files: two header orders, a repeated header mid-file, a short line, a trailing separator.
    lines = [
        ("f1", 1, "a;b;c"), ("f1", 2, "1;2;3"), ("f1", 3, "a;b;c"), ("f1", 4, "4;5"),
        ("f2", 1, "c;a;"), ("f2", 2, "30;10;"), ("f2", 3, "07;08;;extra"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    got = sorted(tuple(r) for r in parse_observation_lines(df).collect())
    assert got == [
        ("f1", 2, "1", "2", "3"), ("f1", 4, "4", "5", None),
        ("f2", 2, "10", None, "30"), ("f2", 3, "08", None, "07"),
    ]


def test_a_delivery_is_parsed_once(spark, tmp_path):
    parsed = spark.sparkContext.accumulator(0)

    def station(n):
        parsed.add(1)
        return str(n % 3)

    typed = spark.range(12).select(
        F.udf(station)("id").alias("numer_sta"), F.lit("2016-08-01").cast("date").alias("date"),
        *[F.col("id").cast("double").alias(m) for m in W.MEASURES],
    )
    W.upsert_daily_means(typed, f"{tmp_path}/detail", f"{tmp_path}/daily", 0)
    means = W.current_daily_means(spark, f"{tmp_path}/daily").select("numer_sta", "avg_ff").collect()
    assert sorted(map(tuple, means)) == [("0", 4.5), ("1", 5.5), ("2", 6.5)]
    assert parsed.value == 12


def test_deliveries_of_a_day_add_up_to_its_means(spark, tmp_path):
    detail, daily = f"{tmp_path}/detail", f"{tmp_path}/daily"
    day = F.lit("2016-08-01").cast("date").alias("date")
    for batch, winds in enumerate([[1.0, 2.0, None], [None], [6.0]]):
        rows = spark.createDataFrame([(w,) for w in winds], "ff double")
        others = [F.lit(None).cast("double").alias(m) for m in W.MEASURES if m != "ff"]
        W.upsert_daily_means(rows.select(F.lit("07149").alias("numer_sta"), day, "ff", *others), detail, daily, batch)
        assert W.ledger.read_batch(spark, detail, batch).count() == len(winds)
    got = W.current_daily_means(spark, daily).select("avg_ff", "avg_temperature", "observations").collect()
    assert list(map(tuple, got)) == [(3.0, None, 5)]
