"""Calendar-page jobs: positional daily rows from fetched pages, the dated daily calendar, checks.

A page's URL names its airport (``/airport/<CODE>/``), its month
(``/<yyyy>/<m>/``) and the weather station it belongs to (``reqdb.wmo``).
Pages are read where they are scanned, so work spreads with the number of
pages and never meets in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velocast.config import fresh_dir
from velocast.functions import html as H
from velocast.plans.outputs import save_result
from velocast.sources import files
from velocast.sources.tables import read_calendar_pages

URL_PATH = r"/airport/([^/]+)/(\d{4})/(\d{1,2})/"
PERIOD = ("2016-08-01", "2016-10-31")


def page_lists(pages: DataFrame) -> DataFrame:
    """Per page: the four value lists (conditions, highs, lows, precipitation), alternates kept."""
    texts = pages.withColumn("_texts", H.day_texts("html"))
    return texts.select(
        *pages.columns,
        F.col("_texts.conditions").alias("_c"),
        H.every_other(F.col("_texts.highs")).alias("_h"),
        H.every_other(F.col("_texts.lows")).alias("_l"),
        H.every_other(F.col("_texts.precipitation")).alias("_p"),
    )


def positional_rows(listed: DataFrame, keep: list[str]) -> DataFrame:
    """One row per page and position up to the longest list; shorter lists give null."""
    zipped = F.arrays_zip(F.col("_c").alias("c"), F.col("_h").alias("h"), F.col("_l").alias("l"), F.col("_p").alias("p"))
    exploded = listed.select(*keep, F.posexplode(zipped).alias("pos", "_v"))
    return exploded.select(
        *keep,
        F.col("pos").cast("int").alias("pos"),
        H.condition(F.col("_v.c")).alias("weather"),
        H.degrees(F.col("_v.h")).alias("tempMax"),
        H.degrees(F.col("_v.l")).alias("tempMin"),
        H.precipitation(F.col("_v.p")).alias("precipitation"),
    )


def _url_part(i: int) -> Column:
    return F.regexp_extract(F.col("url"), URL_PATH, i)


def with_month(pages: DataFrame) -> DataFrame:
    """Airport code, wmo station, first day of the month and its number of days, from the URL."""
    year, month = _url_part(2).try_cast("int"), _url_part(3).try_cast("int")
    first = F.when(year.isNotNull() & month.between(1, 12), F.make_date(year, month, F.lit(1)))
    wmo = F.regexp_extract(F.col("url"), r"[?&]reqdb\.wmo=([^&#]*)", 1)
    return pages.withColumns(
        {
            "station": F.when(_url_part(1) != "", _url_part(1)),
            "wmo": F.when(wmo != "", wmo),
            "_month": first,
            "days": F.dayofmonth(F.last_day(first)),
        }
    )


def latest_successful_fetch(pages: DataFrame) -> DataFrame:
    """Per URL, its latest fetch with status 200 (exact repeats are one fetch)."""
    ok = pages.where(F.col("http_status") == 200)
    best = ok.groupBy("url").agg(F.max(F.struct("fetched_at", "html")).alias("_f"))
    return best.select("url", F.col("_f.fetched_at").alias("fetched_at"), F.col("_f.html").alias("html"))


def checked_pages(pages: DataFrame) -> DataFrame:
    """Pages with their month, list lengths and whether every list has one entry per day."""
    listed = page_lists(with_month(pages))
    sizes = {"n_weather": F.size("_c"), "n_high": F.size("_h"), "n_low": F.size("_l"), "n_precip": F.size("_p")}
    checked = listed.withColumns({k: v.cast("int") for k, v in sizes.items()})
    ok = F.lit(True)
    for k in sizes:
        ok = ok & (F.col(k) == F.col("days"))
    return checked.withColumn("_passes", F.coalesce(ok, F.lit(False)))


def latest_checked_pages(pages: DataFrame) -> DataFrame:
    """Checked pages of each URL's latest fetch with status 200.

    Pages are extracted where they are read and only their short day lists
    are shuffled to pick the latest fetch per URL; moving whole pages
    (tens of kilobytes each) through the shuffle would cost far more than
    extracting the few pages that are fetched twice.
    """
    checked = checked_pages(pages.where(F.col("http_status") == 200)).drop("html")
    carried = [c for c in checked.columns if c not in ("url", "fetched_at")]
    best = checked.groupBy("url").agg(F.max(F.struct("fetched_at", *carried)).alias("_b"))
    return best.select("url", F.col("_b.fetched_at").alias("fetched_at"), *[F.col(f"_b.{c}").alias(c) for c in carried])


def calendar_rows(checked: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Dated daily rows of the pages that pass the day-count check (``keep``: extra page columns first)."""
    rows = positional_rows(checked.where("_passes"), [*keep, "station", "wmo", "_month"])
    return rows.select(
        *keep,
        "station",
        "wmo",
        F.date_add(F.col("_month"), F.col("pos")).alias("date"),
        "weather",
        "tempMax",
        "tempMin",
        "precipitation",
    )


def daily_calendar_table(spark: SparkSession, data_dir: str, station: str | None = None) -> DataFrame:
    """The dated daily calendar (not saved).

    With a weather ``station``, pages whose URL does not name it are skipped before they are parsed.
    """
    pages = read_calendar_pages(spark, data_dir)
    if station is not None:
        pages = pages.where(F.col("url").contains(f"reqdb.wmo={station}"))
    return calendar_rows(latest_checked_pages(pages))


# ---------------------------------------------------------------------------
# jobs


def parse_calendar_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fetched page as positional daily rows: condition, high, low and precipitation."""
    pages = read_calendar_pages(spark, data_dir)
    return positional_rows(page_lists(pages), ["url", "fetched_at"])


def daily_calendar(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One dated daily weather table per airport from each URL's latest good fetch.

    Pages whose lists do not hold one entry per day of their month give no
    rows; they are written with their list lengths to a quarantine table.
    The calendar is saved as Parquet and as semicolon CSV.
    """
    base = out_dir or fresh_dir(spark, "daily_calendar")
    checked = save_result(latest_checked_pages(read_calendar_pages(spark, data_dir)), "pages", f"{base}/pages")
    rejected = checked.where(~F.col("_passes")).select(
        "url", "fetched_at", "days", "n_weather", "n_high", "n_low", "n_precip"
    )
    files.write_parquet(rejected, f"{base}/quarantine")
    return save_result(calendar_rows(checked), "calendar", f"{base}/calendar", csv=True)


def calendar_length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful fetches whose extracted day lists do not match the days of their month."""
    pages = read_calendar_pages(spark, data_dir).where(F.col("http_status") == 200)
    # Extract first, then drop repeated fetches: only the short lists are shuffled.
    checked = checked_pages(pages).drop("html").dropDuplicates(["url", "fetched_at"])
    return checked.where(~F.col("_passes")).select(
        "url", "fetched_at", "days", "n_weather", "n_high", "n_low", "n_precip"
    )


def calendar_missing_days(spark: SparkSession, data_dir: str, period: tuple[str, str] = PERIOD) -> DataFrame:
    """Per airport named by any fetched URL, the days of the period missing from the daily calendar."""
    pages = read_calendar_pages(spark, data_dir)
    airports = with_month(pages.select("url")).select("station").where(F.col("station").isNotNull()).distinct()
    start, end = (F.lit(p).cast("date") for p in period)
    spine = airports.select("station", F.explode(F.sequence(start, end)).alias("date"))
    have = daily_calendar_table(spark, data_dir).select("station", "date")
    return spine.join(have, on=["station", "date"], how="left_anti")


def condition_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar days per airport and condition text, with the share of the airport's days."""
    cal = daily_calendar_table(spark, data_dir)
    counts = cal.groupBy("station", "weather").agg(F.count(F.lit(1)).alias("days"))
    totals = counts.groupBy("station").agg(F.sum("days").alias("_total"))
    joined = counts.join(totals, on=[counts["station"].eqNullSafe(totals["station"])]).drop(totals["station"])
    return joined.select("station", "weather", "days", (F.col("days") / F.col("_total")).alias("share"))


def city_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily calendar keyed by the city each page was fetched for (``req_city`` in its URL)."""
    rows = calendar_rows(latest_checked_pages(read_calendar_pages(spark, data_dir)), keep=("url",))
    city = F.try_url_decode(F.regexp_extract(F.col("url"), r"[?&]req_city=([^&#]*)", 1))
    return rows.select(
        city.alias("city"), "station", "date", "weather", "tempMax", "tempMin", "precipitation"
    ).where(F.col("city") != "")


def read_daily_calendar_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved daily-calendar CSV back with its types (dates, and numbers with non-numbers as null)."""
    from velocast.functions.numbers import to_double
    from velocast.functions.times import parse_iso_date

    text = files.read_semicolon_csv(spark, [path])
    return text.select(
        "station",
        "wmo",
        parse_iso_date(F.col("date")).alias("date"),
        "weather",
        *[to_double(F.col(c)).alias(c) for c in ("tempMax", "tempMin", "precipitation")],
    )
