"""Fingerprints of texts that can be added, subtracted and compared.

A fingerprint is a wide vector of integers: the sum of the vectors hashed
from the text's paragraphs (lines), each number modulo a power of two.  The
order of the paragraphs therefore does not matter, and inserting or deleting
one is an addition or subtraction.  The first numbers hash the paragraph as
a whole and tell different texts apart.  The others count its word pairs in
hashed bins, several bins to a number, so that the fingerprints of two texts
also tell how much they have in common.

Everything here is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE = 4
PAIRS = 64
BINS = 2
#: A string of Spark has less than 2**31 bytes, so no bin can overflow into the next.
BIN_BITS = 31
MASK = (1 << BINS * BIN_BITS) - 1


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def _long(value: int) -> Column:
    return F.lit(value).cast("long")


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, _long(0), lambda total, x: (total + x).bitwiseAND(_long(MASK)))


def _word_pairs(paragraph: Column) -> Column:
    """A hash for each word with the word before it; both ends of the paragraph count as a neighbour."""
    return _once(
        F.filter(F.split(paragraph, r"\s+"), lambda w: w != ""),
        lambda words: F.when(
            F.size(words) > 0,
            F.zip_with(words, F.concat(F.array(F.lit("")), words), lambda w, before: F.xxhash64(w, before)),
        ).otherwise(F.array().cast("array<bigint>")),
    )


def _one_in_its_bin(pair: Column) -> Column:
    place = F.shiftright(pair, 16).bitwiseAND(_long(BINS - 1)).cast("int") * BIN_BITS
    return F.call_function("shiftleft", _long(1), place)


def fingerprint(text: Column) -> Column:
    """Fingerprint of a whole text as an array of longs; a null text counts as empty.

    Equal texts have equal fingerprints, and so have texts with the same
    paragraphs in another order.
    """

    def whole(paragraphs: Column, k: int) -> Column:
        return _sum(F.transform(paragraphs, lambda p: F.xxhash64(p, F.lit(k)).bitwiseAND(_long(MASK))))

    def counted(pairs: Column, k: int) -> Column:
        own = F.filter(pairs, lambda h: h.bitwiseAND(_long(PAIRS - 1)) == k)
        return _sum(F.transform(own, _one_in_its_bin))

    def numbers(paragraphs: Column) -> Column:
        pairs = F.flatten(F.transform(paragraphs, _word_pairs))
        return F.concat(
            F.array(*[whole(paragraphs, k) for k in range(WHOLE)]),
            _once(pairs, lambda p: F.array(*[counted(p, k) for k in range(PAIRS)])),
        )

    return _once(F.split(F.coalesce(text, F.lit("")), "\n"), numbers)


def _each(left: Column, right: Column, change: Callable[[Column, Column], Column]) -> Column:
    return F.zip_with(left, right, lambda a, b: change(a, b).bitwiseAND(_long(MASK)))


def with_paragraphs(left: Column, right: Column) -> Column:
    """Fingerprint of a text after the paragraphs of another fingerprint are inserted."""
    return _each(left, right, lambda a, b: a + b)


def without_paragraphs(left: Column, right: Column) -> Column:
    """Fingerprint of a text after the paragraphs of another fingerprint are deleted."""
    return _each(left, right, lambda a, b: a - b)


def as_text(value: Column) -> Column:
    """Fixed-width hexadecimal form of a fingerprint."""
    return F.array_join(F.transform(value, lambda x: F.lpad(F.lower(F.hex(x)), -(-BINS * BIN_BITS // 4), "0")), "")


def _bins(value: Column) -> Column:
    """How many word pairs fell into each bin, less the average over the bins."""
    counts = F.flatten(
        F.transform(
            F.slice(value, WHOLE + 1, PAIRS),
            lambda x: F.array(
                *[F.shiftright(x, k * BIN_BITS).bitwiseAND(_long((1 << BIN_BITS) - 1)).cast("double") for k in range(BINS)]
            ),
        )
    )

    def centred(x: Column) -> Column:
        mean = F.aggregate(x, F.lit(0.0), lambda total, n: total + n) / (PAIRS * BINS)
        return _once(mean, lambda m: F.transform(x, lambda n: n - m))

    return _once(counts, centred)


def _product(left: Column, right: Column) -> Column:
    return F.aggregate(F.zip_with(left, right, lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)


def likeness(left: Column, right: Column) -> Column:
    """How much two fingerprints have in common, from 0 to 1, estimated from their word pairs.

    It is 1 for equal fingerprints.  A text without words is like nothing else.
    """

    def cosine(bins: Column) -> Column:
        size = F.sqrt(_product(bins["a"], bins["a"]) * _product(bins["b"], bins["b"]))
        share = F.when(size > 0, _product(bins["a"], bins["b"]) / size).otherwise(F.lit(0.0))
        return F.greatest(F.lit(0.0), F.least(F.lit(1.0), share))

    both = F.struct(_bins(left).alias("a"), _bins(right).alias("b"))
    return F.when(left == right, F.lit(1.0)).otherwise(_once(both, cosine))
