"""Parse monthly weather-observation files delivered as a table of text lines.

Input rows are ``(file_name, line_no, line)``; line 1 of each file is its
header.  Each file is read by its own header: the header's fields name the
columns, files are combined by column name, and a column a file lacks is
null.  Fields are split on ``;`` outside double quotes; a quoted field
loses its quotes (a doubled quote inside stands for one quote).  Values
stay text exactly as written.  Every line equal to its file's header is
dropped wherever it stands (downloads were joined from chunks).

The header table (one row per file) is joined to the lines behind a size
check; everything else is column expressions, so there is no Python in
the per-line path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velocast.operators.joins import join_small

# A semicolon that is followed by an even number of double quotes lies outside quotes.
_SPLIT_OUTSIDE_QUOTES = r';(?=(?:[^"]*"[^"]*")*[^"]*$)'


def split_fields(line: Column) -> Column:
    """Split a ``;``-separated line into its fields, honouring double quotes."""
    quoted = F.transform(
        F.split(line, _SPLIT_OUTSIDE_QUOTES),
        lambda f: F.when(
            f.startswith('"') & f.endswith('"') & (F.length(f) >= 2),
            F.replace(F.substring(f, 2, F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ";"))


def header_layouts(lines: DataFrame) -> list[list[str]]:
    """The distinct header layouts, each as its list of field names, earliest file first.

    One small action: there are as many rows as distinct header texts.
    """
    headers = lines.where(F.col("line_no") == 1)
    layouts = (
        headers.groupBy("line")
        .agg(F.min("file_name").alias("first_file"))
        .select("first_file", split_fields(F.col("line")).alias("names"))
        .orderBy("first_file")
        .collect()
    )
    return [list(row["names"]) for row in layouts]


def merged_columns(layouts: list[list[str]]) -> list[str]:
    """Union of header names in a stable order: new names follow their predecessor in the header."""
    order: list[str] = []
    for names in layouts:
        prev = None
        for name in names:
            if not name:
                continue
            if name not in order:
                pos = order.index(prev) + 1 if prev in order else len(order)
                order.insert(pos, name)
            prev = name
    return order


def parse_observation_lines(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Named text columns for every non-header line: ``file_name, line_no`` then the fields."""
    if columns is None:
        columns = merged_columns(header_layouts(lines))
    # Places are looked up once per file, not once per line; a column that the file lacks has none.
    places = F.array(*[F.nullif(F.array_position("_names", name), F.lit(0)).cast("int") - 1 for name in columns])
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name", F.col("line").alias("_header"), split_fields(F.col("line")).alias("_names")
    ).dropDuplicates(["file_name"]).select("file_name", "_header", places.alias("_places"))
    body = lines.select("file_name", "line_no", "line")
    joined = join_small(body, headers, on=["file_name"])
    kept = joined.where(F.col("line") != F.col("_header"))
    fields = split_fields(F.col("line"))
    named = kept.select("file_name", "line_no", "_places", fields.alias("_fields"))
    values = [F.get("_fields", F.get("_places", i)).alias(name) for i, name in enumerate(columns)]
    return named.select("file_name", "line_no", *values)
