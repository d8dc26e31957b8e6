"""Document fingerprints that also compare very short with very long documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS_EACH = 5
#: Every sketch keeps the shingle hashes below this end: a quarter of the 63-bit hash range.
END = 1 << 61
#: With fewer hashes to compare, all shingles of both texts are compared.
LEAST_HASHES = 32


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")


def _shingles(words: str) -> Column:
    """Hashes of each five words in a row of the column ``words``; of all words if there are fewer."""
    n = F.size(words)
    places = F.when(n > 0, F.sequence(F.lit(0), F.greatest(n - WORDS_EACH, F.lit(0)))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.shiftrightunsigned(F.xxhash64(*[F.get(words, i + k) for k in range(WORDS_EACH)]), 1))


def add_fingerprint(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: the scaled sketch of column ``text``, a sorted array of hashes.

    The sketch keeps every hash of five words below a fixed part of the hash range, the same for
    all texts, so its length follows the text's, and sketches merge by joining their hashes. A very
    short text may have none there; :func:`add_likeness` compares such texts whole.

    A text of fewer than five words is one shingle; null, empty and blank texts have no hashes.
    """
    # Words are a column of their own, or each shingle would split the text anew.
    rows = rows.withColumn(f"{name}_words", _words(F.col(text)))
    rows = rows.withColumn(name, F.filter(_shingles(f"{name}_words"), lambda h: h < END)).drop(f"{name}_words")
    return rows.withColumn(name, F.array_sort(F.array_distinct(name)))


def as_text(sketch: str) -> Column:
    """A sketch as a string: its hashes in hexadecimal."""
    return F.concat_ws(",", F.transform(sketch, F.hex))


def _containment(a: Column, b: Column) -> Column:
    """Share of the smaller set that the other one has; two empty sets are alike."""
    least = F.least(F.size(a), F.size(b))
    return F.when(least > 0, F.size(F.array_intersect(a, b)) / least).otherwise((F.size(a) == F.size(b)).cast("double"))


def add_likeness(rows: DataFrame, name: str, a: tuple[str, str], b: tuple[str, str]) -> DataFrame:
    """Add ``name``: the share of the smaller document's shingles that the other one has, 0 to 1.

    ``a`` and ``b`` name the columns of a text and its sketch. The share is estimated from the
    sketches, or counted exactly when one of them has fewer than ``LEAST_HASHES`` hashes. Texts
    without words are like each other only.
    """
    few = F.least(F.size(a[1]), F.size(b[1])) < LEAST_HASHES
    whole = [f"{name}_a", f"{name}_b"]
    for column, (text, _) in zip(whole, (a, b)):
        rows = rows.withColumn(column, F.when(few, _words(F.col(text))))
    for column in whole:
        rows = rows.withColumn(column, F.when(F.col(column).isNotNull(), F.array_distinct(_shingles(column))))
    exact = _containment(*map(F.col, whole))
    return rows.withColumn(name, F.when(F.col(whole[0]).isNotNull(), exact).otherwise(_containment(F.col(a[1]), F.col(b[1])))).drop(*whole)
