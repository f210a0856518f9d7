"""Extract the daily values of a monthly weather-calendar page.

Whether a text counts depends on the elements around it, which patterns
cannot follow through nested markup.  Each page is therefore read once by
the standard library's HTML parser, in Arrow batches on the executors,
while the open elements are tracked.  The texts found are then turned into
values by column expressions.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from velocast.functions.numbers import to_double

# Elements that never hold text.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
# Elements whose content is not text of the page.
INERT = {"script", "style"}
# Table elements that close an open cell or row although its end tag is missing.
IMPLIED_ENDS = {"td": {"td", "th"}, "th": {"td", "th"}, "tr": {"tr"}}
TABLE_PARTS = {"td", "th", "tr", "thead", "tbody", "tfoot", "table"}

VALUE = ("span", "wx-value")


class CalendarReader(HTMLParser):
    """Collects the four day lists of one page, in document order.

    An item is an unbroken text directly inside its element; a child
    element ends it, a comment or script does not.  Character references
    are decoded.  Classes and colspans must match exactly.
    """

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.conditions: list[str] = []
        self.highs: list[str] = []
        self.lows: list[str] = []
        self.precipitation: list[str] = []
        self._open: list[tuple[str, str | None, str | None]] = []
        self._text: list[str] = []

    def read(self, page: str) -> tuple[list[str], list[str], list[str], list[str]]:
        self.feed(page)
        self.close()
        self._end_text()
        return self.conditions, self.highs, self.lows, self.precipitation

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INERT:
            self._end_text()
        if tag in IMPLIED_ENDS:
            self._close_element(IMPLIED_ENDS[tag], within={"table"})
        if tag not in VOID:
            first = dict(reversed(attrs))  # of a repeated attribute, the first counts
            self._open.append((tag, first.get("class"), first.get("colspan")))

    def handle_endtag(self, tag: str) -> None:
        if tag not in INERT:
            self._end_text()
        self._close_element({tag}, within={"table"} if tag in TABLE_PARTS else {"td", "th", "table"})

    def handle_data(self, data: str) -> None:
        if self._open and self._open[-1][0] not in INERT:
            self._text.append(data)

    def _close_element(self, tags: set[str], within: set[str]) -> None:
        """Close the innermost open element of these tags, unless one of ``within`` lies between."""
        for depth in reversed(range(len(self._open))):
            if self._open[depth][0] in tags:
                del self._open[depth:]
                return
            if self._open[depth][0] in within:
                return

    def _end_text(self) -> None:
        if not self._text:
            return
        items = self._list_here()
        if items is not None:
            items.append("".join(self._text))
        self._text.clear()

    def _list_here(self) -> list[str] | None:
        """The list that a text directly inside the innermost open element belongs to."""
        element = self._open[-1][:2]
        if element == ("td", "show-for-large-up"):
            return self.conditions
        if element != VALUE:
            return None
        if self._open[-2:-1] == [("td", "values precip", "2")]:
            return self.precipitation
        if self._open[-3:-2] == [("td", "values highLow", "2")]:
            return {("span", "high"): self.highs, ("span", "low"): self.lows}.get(self._open[-2][:2])
        return None


LISTS = ("conditions", "highs", "lows", "precipitation")


@F.pandas_udf(StructType([StructField(name, ArrayType(StringType())) for name in LISTS]))
def day_texts(html: pd.Series) -> pd.DataFrame:
    """The four day lists of each page, alternates included; a null page gives null lists."""
    lists = [(None,) * 4 if page is None else CalendarReader().read(page) for page in html]
    return pd.DataFrame(lists, columns=list(LISTS))


def every_other(values: Column) -> Column:
    """Items 1, 3, 5, ... (the first of each pair; the second is the day's historic figure)."""
    return F.filter(values, lambda x, i: i % 2 == 0)


def condition(text: Column) -> Column:
    """The second piece of the text split at a newline plus two spaces, untrimmed; else null."""
    return F.get(F.split(text, "\n  "), 1)


def degrees(text: Column) -> Column:
    """``21°`` as 21.0; text that is not a number gives null."""
    return to_double(F.replace(text, F.lit("°"), F.lit("")))


def precipitation(text: Column) -> Column:
    """The text before a newline plus two tabs, its second line, without spaces, as a number."""
    head = F.get(F.split(text, "\n\t\t"), 0)
    line = F.get(F.split(head, "\n"), 1)
    return to_double(F.replace(line, F.lit(" "), F.lit("")))
