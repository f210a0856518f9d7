"""Calendar extraction checked against an independent parse with the standard library's HTML parser."""

from __future__ import annotations

import calendar as cal
import datetime as dt
import re
from html.parser import HTMLParser

import pandas as pd
import pytest

from velocast.plans import calendar as C

VOID = {"br", "meta", "link", "img", "input", "hr", "col", "area", "base", "wbr", "source"}


class _Node:
    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.parent, self.children = tag, dict(attrs), parent, []


class _Tree(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = _Node("#root", [], None)
        self.cur = self.root

    def handle_starttag(self, tag, attrs):
        node = _Node(tag, attrs, self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        self.cur.children.append(_Node(tag, attrs, self.cur))

    def handle_endtag(self, tag):
        node = self.cur
        while node is not self.root and node.tag != tag:
            node = node.parent
        if node is not self.root:
            self.cur = node.parent

    def handle_data(self, data):
        if self.cur.tag in ("script", "style"):
            return
        self.cur.children.append(data)


def _walk(node):
    for ch in node.children:
        if isinstance(ch, _Node):
            yield ch
            yield from _walk(ch)


def _texts(node):
    return [c for c in node.children if isinstance(c, str)]


def _kids(node, tag, **attrs):
    return [c for c in node.children if isinstance(c, _Node) and c.tag == tag and all(c.attrs.get(k) == v for k, v in attrs.items())]


def brute_force_lists(html: str):
    tree = _Tree()
    tree.feed(html)
    tds = [n for n in _walk(tree.root) if n.tag == "td"]
    cond = [t for n in tds if n.attrs.get("class") == "show-for-large-up" for t in _texts(n)]
    hl = [n for n in tds if n.attrs.get("class") == "values highLow" and n.attrs.get("colspan") == "2"]
    pr = [n for n in tds if n.attrs.get("class") == "values precip" and n.attrs.get("colspan") == "2"]

    def spans(cells, which):
        return [t for c in cells for s in _kids(c, "span", **{"class": which}) for v in _kids(s, "span", **{"class": "wx-value"}) for t in _texts(v)]

    high = spans(hl, "high")[0::2]
    low = spans(hl, "low")[0::2]
    prec = [t for c in pr for v in _kids(c, "span", **{"class": "wx-value"}) for t in _texts(v)][0::2]
    return cond, high, low, prec


def _num(s):
    try:
        return float(s)
    except (TypeError, ValueError):
        return None


def brute_force_rows(url, fetched_at, html):
    cond, high, low, prec = brute_force_lists(html)
    n = max(len(cond), len(high), len(low), len(prec), 0)
    out = []
    for i in range(n):
        c = cond[i] if i < len(cond) else None
        h = high[i] if i < len(high) else None
        lo = low[i] if i < len(low) else None
        p = prec[i] if i < len(prec) else None
        parts = c.split("\n  ") if c is not None else []
        weather = parts[1] if len(parts) > 1 else None
        t_max = _num(h.replace("°", "")) if h is not None else None
        t_min = _num(lo.replace("°", "")) if lo is not None else None
        precip = None
        if p is not None:
            lines = p.split("\n\t\t")[0].split("\n")
            precip = _num(lines[1].replace(" ", "")) if len(lines) > 1 else None
        out.append((url, fetched_at, i, weather, t_max, t_min, precip))
    return out


@pytest.fixture(scope="module")
def pages(sf_dir):
    return pd.read_parquet(f"{sf_dir}/calendar_pages.parquet")


def _key(r):
    return tuple((v is None, str(v)) for v in r)


def test_parse_matches_standard_library_parser(spark, sf_dir, pages):
    want = []
    for r in pages.itertuples():
        want += brute_force_rows(r.url, r.fetched_at.to_pydatetime().replace(tzinfo=None), r.html)
    got = [
        (r.url, r.fetched_at, r.pos, r.weather, r.tempMax, r.tempMin, r.precipitation)
        for r in C.parse_calendar_pages(spark, sf_dir).collect()
    ]
    assert len(want) > 0
    assert sorted(got, key=_key) == sorted(want, key=_key)


def _expected_calendar(pages):
    ok = pages[pages.http_status == 200].sort_values("fetched_at").groupby("url").tail(1)
    rows, failing = [], []
    for r in ok.itertuples():
        m = re.search(r"/airport/([^/]+)/(\d{4})/(\d{1,2})/", r.url)
        wmo = re.search(r"[?&]reqdb\.wmo=([^&#]*)", r.url)
        station, year, month = m.group(1), int(m.group(2)), int(m.group(3))
        days = cal.monthrange(year, month)[1]
        lists = brute_force_lists(r.html)
        if any(len(x) != days for x in lists):
            failing.append(r.url)
            continue
        for row in brute_force_rows(r.url, None, r.html):
            rows.append((station, wmo.group(1) if wmo else None, dt.date(year, month, 1) + dt.timedelta(days=row[2]), *row[3:]))
    return rows, failing


def test_daily_calendar_matches_brute_force(spark, sf_dir, pages):
    want, _ = _expected_calendar(pages)
    got = [tuple(r) for r in C.daily_calendar(spark, sf_dir).collect()]
    assert sorted(got, key=_key) == sorted(want, key=_key)


def test_length_check_and_missing_days(spark, sf_dir, pages):
    ok = pages[pages.http_status == 200].drop_duplicates(["url", "fetched_at"])
    bad = set()
    for r in ok.itertuples():
        m = re.search(r"/(\d{4})/(\d{1,2})/", r.url)
        days = cal.monthrange(int(m.group(1)), int(m.group(2)))[1]
        if any(len(x) != days for x in brute_force_lists(r.html)):
            bad.add((r.url, r.fetched_at.to_pydatetime().replace(tzinfo=None)))
    got = {(r.url, r.fetched_at) for r in C.calendar_length_check(spark, sf_dir).collect()}
    assert got == bad

    want_rows, _ = _expected_calendar(pages)
    have = {(s, d) for s, _, d, *_ in want_rows}
    airports = {re.search(r"/airport/([^/]+)/", u).group(1) for u in pages.url}
    period = [dt.date(2016, 8, 1) + dt.timedelta(days=i) for i in range(92)]
    missing = {(a, d) for a in airports for d in period if (a, d) not in have}
    got_missing = {(r.station, r.date) for r in C.calendar_missing_days(spark, sf_dir).collect()}
    assert got_missing == missing


def test_condition_frequency_shares_sum_to_one(spark, sf_dir):
    rows = C.condition_frequency(spark, sf_dir).collect()
    per = {}
    for r in rows:
        per[r.station] = per.get(r.station, 0) + r.share
    assert all(abs(v - 1) < 1e-9 for v in per.values())


def _day_texts(spark, pages):
    from velocast.functions import html as H

    df = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "i int, html string")
    return [r.t for r in df.select("i", H.day_texts("html").alias("t")).orderBy("i").collect()]


def test_lookalike_markup_is_ignored(spark):
    # Made-up page fragment: a commented row, a script string, an extra class token,
    # a colspan=1 cell, single quotes and an entity degree sign.
    page = (
        "<!-- <td class=\"show-for-large-up\">\n  X\n  </td> -->"
        "<script>var s='<td class=\"show-for-large-up\">Y</td>';</script>"
        "<td class=\"show-for-large-up hide\">\n  Z\n  </td>"
        "<td class='values highLow' colspan='1'><span class='high'><span class='wx-value'>99°</span></span></td>"
        "<td class='show-for-large-up'>\n  Rain\n  </td>"
        "<td colspan='2' class='values highLow'><span class='high'><span class='wx-value'>21&deg;</span></span></td>"
    )
    (texts,) = _day_texts(spark, [page])
    assert texts.conditions == ["\n  Rain\n  "]
    assert texts.highs == ["21°"]


HIGH_LOW = '<td class="values highLow" colspan="2">'
PRECIP = '<td class="values precip" colspan="2">'

# Made-up markup around day values, with the lists (conditions, highs, lows, precipitation) it must give.
NESTED = {
    "text after a child": ('<td class="show-for-large-up">a<b>x</b>c</td>', (["a", "c"], [], [], [])),
    "named and numbered characters": ('<td class="show-for-large-up">&eacute;t&#233; &amp;lt;</td>', (["été &lt;"], [], [], [])),
    "comment and script inside a text": (
        '<td class="show-for-large-up">a<!-- <td> -->b<script>x("</td>")</script>c</td>',
        (["abc"], [], [], []),
    ),
    "span not directly inside": (
        f'{HIGH_LOW}<b><span class="high"><span class="wx-value">1</span></span></b>'
        f'<span class="high"><b><span class="wx-value">2</span></b></span></td>{PRECIP}<b><span class="wx-value">3</span></b></td>',
        ([], [], [], []),
    ),
    "span after a sibling": (
        f'{HIGH_LOW}<i>max</i><span class="high"><i>x</i> <span class="wx-value">1</span></span>'
        f'<br><span class="low"><img src="x"><span class="wx-value">2</span></span></td>',
        ([], ["1"], ["2"], []),
    ),
    "table inside a cell": (
        f'{HIGH_LOW}<table><tr><td>x</td></tr></table><span class="low"><span class="wx-value">4</span></span></td>',
        ([], [], ["4"], []),
    ),
    "class in another case": ('<td class="Values Precip" colspan="2"><span class="wx-value">1</span></td>', ([], [], [], [])),
    "tags in upper case": (f'{PRECIP.replace("td", "TD")}<SPAN CLASS="wx-value">1</SPAN></TD>', ([], [], [], ["1"])),
    "missing end tags": (
        '<table><tr><td class="show-for-large-up">a<td>b<tr><td class="show-for-large-up">c</table>d',
        (["a", "c"], [], [], []),
    ),
    "stray end tag": ('<div><td class="show-for-large-up">a</div>b</td></div>', (["a", "b"], [], [], [])),
    "text cut off": ('<td class="show-for-large-up">a &amp; b', (["a & b"], [], [], [])),
    "empty page": ("", ([], [], [], [])),
}


def test_nested_markup_is_followed(spark):
    got = _day_texts(spark, [page for page, _ in NESTED.values()])
    assert {name: tuple(t) for name, t in zip(NESTED, got)} == {name: want for name, (_, want) in NESTED.items()}


def test_missing_page_has_no_lists(spark):
    (texts,) = _day_texts(spark, [None])
    assert tuple(texts) == (None, None, None, None)
