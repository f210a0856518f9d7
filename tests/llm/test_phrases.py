from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from velocast.llm import phrases as P

SCHEMA = "doc_id long, text string, lang string, phrase string, n int"


def plain_phrases(rows: list[tuple], longest: int, least: int, top: int) -> list[tuple]:
    """Every phrase counted in every text."""
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts: dict[str, Counter] = {}
    for _, text, lang, *_ in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split("[.,;:!?\n\v\f\r]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            own.update(tuple(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        total = sum(x for p, x in f.items() if len(p) == 1)
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = {
            p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
            if j - i < len(p) and 100 * a >= 50 * f[p[i:j]]
        }
        found = []
        for p, a in frequent.items():
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if p not in covered:
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return out


def made_up_rows() -> list[tuple]:
    """Invented words, some of which often follow each other, with repeated texts, odd separators and empty texts."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeßé\U0001f600", k=rng.randint(1, 4))) for _ in range(60)] + ["x" * 90, "\xa0"]
    often = [" ".join(rng.choices(words, k=rng.randint(2, 4))) for _ in range(12)]
    between = [" ", " ", " ", " ", "  ", "\t ", ", ", "\n", " .", "?!", "\r\n"]
    texts = ["".join(rng.choice(words + often) + rng.choice(between) for _ in range(rng.randrange(120))) for _ in range(150)]
    texts = [t.upper() if i % 9 == 0 else t for i, t in enumerate(texts)] + texts[:30] * 4 + ["", None, " .. ", "Same " * 500, "a"]
    return [(i, t, rng.choice(["aa", "aa", "bb", None]), "clash", 0) for i, t in enumerate(texts)]


@pytest.mark.parametrize("longest,top,max_bits", [(3, 2000, 1 << 30), (4, 15, 1 << 15)])
def test_phrases_equal_a_plain_count(spark, longest, top, max_bits):
    rows = made_up_rows()
    documents = spark.createDataFrame(rows, SCHEMA).repartition(4)
    found = P.phrases(documents, longest=longest, top=top, max_bits=max_bits).collect()
    expected = plain_phrases(rows, longest, 10, top)
    assert sorted(map(tuple, found)) == sorted(expected)
    assert len({r["lang"] for r in found}) == 3 and any(r["phrase"].count(" ") == longest - 1 for r in found)


def test_repeated_texts_are_stored_once(spark):
    rows = made_up_rows()
    documents = spark.createDataFrame(rows, SCHEMA)
    once, often = P.chunk_dictionary(documents, 3), P.chunk_dictionary(documents.union(documents).union(documents), 3)
    assert sorted((r["lang"], r["text"], 3 * r["n"]) for r in once.collect()) == sorted(map(tuple, often.collect()))


def test_large_counts_are_exact(spark):
    row = spark.sql("select cast(4000000000000001 as decimal(16, 0)) as a").selectExpr("a * a * 1000000 div (cast(4000000000000003 as decimal(18, 0)) * a)")
    assert row.first()[0] == 10**6 * 4000000000000001 // 4000000000000003


def test_no_documents_have_no_phrases(spark):
    assert P.phrases(spark.createDataFrame([], SCHEMA)).count() == 0
    assert P.phrases(spark.createDataFrame([(1, None, None, "", 0), (2, " ", "aa", "", 0)], SCHEMA)).count() == 0
