"""Randomised checks of the text parsers against plain-Python reference implementations."""

from __future__ import annotations

import csv
import datetime as dt
import io
import random
import re

from pyspark.sql import functions as F

from velocast.functions.times import parse_wallclock
from velocast.sources.observations import split_fields

WALLCLOCK = re.compile(r"(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})(?:\.(\d{1,6}))?")


def reference_wallclock(text):
    if text is None:
        return None
    m = WALLCLOCK.fullmatch(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None


def random_time_text(rng):
    kind = rng.random()
    y = rng.choice([2016, 2015, 1999])
    mo, d = rng.randint(0, 13), rng.randint(0, 32)
    h, mi, s = rng.randint(0, 25), rng.randint(0, 61), rng.randint(0, 61)
    pad = (lambda v: f"{v:02d}") if rng.random() < 0.7 else str
    frac = rng.choice(["", "." + "".join(rng.choice("0123456789") for _ in range(rng.randint(1, 7)))])
    text = f"{y}-{pad(mo)}-{pad(d)} {pad(h)}:{pad(mi)}:{pad(s)}{frac}"
    if kind < 0.1:
        text = text.replace(" ", "T") + "Z"
    elif kind < 0.15:
        text = text + "+02:00"
    elif kind < 0.2:
        text = f"{pad(d)}/{pad(mo)}/{y} {pad(h)}:{pad(mi)}:{pad(s)}"
    elif kind < 0.22:
        text = rng.choice(["", "n/a", " ", None])
    return text


def test_wallclock_parse_matches_reference(spark):
    rng = random.Random(11)
    texts = [random_time_text(rng) for _ in range(3000)]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_wallclock(F.col("t"))).collect()]
    want = [reference_wallclock(t) for t in texts]
    mismatches = [(t, g, w) for t, g, w in zip(texts, got, want) if g != w]
    assert not mismatches, mismatches[:5]


def test_field_split_matches_csv_module(spark):
    rng = random.Random(5)
    alphabet = ['a', 'b', '0', ' ', ';', '"', 'é']
    lines = []
    for _ in range(2000):
        fields = []
        for _ in range(rng.randint(1, 6)):
            value = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 5)))
            if ";" in value or '"' in value or rng.random() < 0.1:
                value = '"' + value.replace('"', '""') + '"'
            fields.append(value)
        lines.append(";".join(fields))
    df = spark.createDataFrame([(line,) for line in lines], "l string")
    got = [list(r[0]) for r in df.select(split_fields(F.col("l"))).collect()]
    want = [next(csv.reader(io.StringIO(line), delimiter=";", quotechar='"')) if line else [""] for line in lines]
    mismatches = [(line, g, w) for line, g, w in zip(lines, got, want) if g != w]
    assert not mismatches, mismatches[:5]
