"""String expressions: name matching, normalisation and word extraction.

Most are built-in Spark expressions.  Spark has no Unicode case folding or
NFKD decomposition, so the few helpers that need them are vectorised pandas
UDFs: they run on Arrow batches inside the tasks, one short call per value,
and everything around them stays in generated JVM code.
"""

from __future__ import annotations

import functools
import sys
import unicodedata
from collections.abc import Sequence

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The vectorised helpers below travel to the executors with their code, so
# tasks do not need this package installed on the worker machines.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _in_place(fn):
    """Keep a UDF where it is written in the plan.

    Marked non-deterministic, the optimizer neither pushes a filter on its
    result below an earlier repartition nor evaluates it twice; the functions
    are in fact deterministic.
    """
    return fn.asNondeterministic()

# Initials the last-visit reports look for.
DEFAULT_PREFIXES = ("M", "L")

# A word for keyword search: a maximal run of Unicode letters or digits.
_ALNUM_WORD = regex.compile(r"[\p{L}\p{Nd}]+")
# A word for term statistics and shingles: a maximal run of Unicode letters.
_LETTER_WORD = regex.compile(r"\p{L}+")


def starts_with_any(col: Column, prefixes: Sequence[str]) -> Column:
    """Case-sensitive prefix test against several prefixes; null stays null."""
    cond = None
    for p in prefixes:
        c = col.startswith(p)
        cond = c if cond is None else (cond | c)
    return cond if cond is not None else F.lit(False)


def prefix_xor(name: Column, surname: Column, prefixes: Sequence[str] = DEFAULT_PREFIXES) -> Column:
    """True when exactly one of the two names starts with one of ``prefixes``.

    A null name or surname gives false, so such people never match.
    """
    return (
        name.isNotNull()
        & surname.isNotNull()
        & (starts_with_any(name, prefixes) != starts_with_any(surname, prefixes))
    )


def rtrim_spaces(col: Column) -> Column:
    """Remove trailing spaces only, as SQL does when it checks a length limit."""
    return F.rtrim(col)


def _fold(value: str | None) -> str | None:
    return None if value is None else value.casefold()


def _squash(value: str | None) -> str | None:
    return None if value is None else " ".join(value.casefold().split())


def _name_key(value: str | None) -> str | None:
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFKD", value)
    stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(stripped.casefold().split())


@F.pandas_udf(T.StringType())
def _casefold_values(s: pd.Series) -> pd.Series:
    """Unicode case folding (for example 'ß' becomes 'ss' and 'µ' becomes 'μ')."""
    return s.map(_fold, na_action="ignore")


@F.pandas_udf(T.StringType())
def _fold_and_squash_values(s: pd.Series) -> pd.Series:
    """Case-folded, outer white space removed, inner runs made one space."""
    return s.map(_squash, na_action="ignore")


@F.pandas_udf(T.StringType())
def _name_key_values(s: pd.Series) -> pd.Series:
    """A name compared without case, decomposable accents or extra spacing.

    The value is put in NFKD form, combining marks are dropped, the rest is
    case-folded and white space is trimmed and squashed.
    """
    return s.map(_name_key, na_action="ignore")


casefold = _in_place(_casefold_values)
fold_and_squash = _in_place(_fold_and_squash_values)
name_key = _in_place(_name_key_values)


@functools.cache
def fold_differs_pattern() -> str:
    """A regex class of the characters whose case folding differs from lower-casing.

    Derived from the Unicode data of the running Python: for example 'ß'
    folds to 'ss', 'µ' to 'μ' and the final sigma 'ς' to 'σ'.  Capital sigma
    is added because its lower case depends on its place in the word (the
    JVM writes 'ς' at the end of a word), while its folding is always 'σ'.
    """
    points = [c for c in range(0x110000) if not 0xD800 <= c <= 0xDFFF and chr(c).casefold() != chr(c).lower()]
    points = sorted(set(points) | {0x03A3})
    ranges, first, last = [], points[0], points[0]
    for c in points[1:]:
        if c == last + 1:
            last = c
            continue
        ranges.append((first, last))
        first = last = c
    ranges.append((first, last))
    return "[" + "".join("\\x{%x}" % a if a == b else "\\x{%x}-\\x{%x}" % (a, b) for a, b in ranges) + "]"


def with_folded(df: DataFrame, column: str, out: str) -> DataFrame:
    """Add ``out``, the Unicode case folding of ``column``.

    Values are lower-cased in the JVM; only the distinct values containing a
    character whose folding differs from lower-casing are folded in Python,
    and that small map is joined back (broadcast when its measured size
    allows).
    """
    non_ascii = F.col(column).rlike("[^\\x00-\\x7F]")
    special = (
        df.select(column).where(non_ascii & F.col(column).rlike(fold_differs_pattern())).distinct()
        .select(column, casefold(F.col(column)).alias("_folded"))
    )
    return df.join(special, column, "left").withColumn(out, F.coalesce(F.col("_folded"), F.lower(F.col(column)))).drop(
        "_folded"
    )


def count_word(term: str):
    """A column function counting the words of a value equal to ``term``.

    Words are maximal runs of Unicode letters or digits, compared after case
    folding both sides, so punctuation around a word does not matter and a
    term inside a longer word does not match.
    """
    folded = term.casefold()

    @F.pandas_udf(T.IntegerType())
    def hits(s: pd.Series) -> pd.Series:
        def count(v: str | None) -> int:
            if v is None:
                return 0
            return sum(1 for w in _ALNUM_WORD.findall(v) if w.casefold() == folded)

        return s.map(count).astype("int32")

    return _in_place(hits)


@F.pandas_udf(T.ArrayType(T.StringType()))
def _folded_word_lists(s: pd.Series) -> pd.Series:
    return s.map(lambda v: [w.casefold() for w in _ALNUM_WORD.findall(v)])


def with_words(df: DataFrame, column: str, out: str) -> DataFrame:
    """Add ``out``, the case-folded words of ``column``: its runs of Unicode letters or digits.

    Plain ASCII values are cut and lower-cased in the JVM, only the others in
    Python.  Rows with a null value have an empty list.
    """
    text = F.coalesce(F.col(column), F.lit(""))
    plain = F.octet_length(text) == F.length(text)
    ascii_rows = df.where(plain).withColumn(out, F.regexp_extract_all(F.lower(text), F.lit("[a-z0-9]+"), F.lit(0)))
    return ascii_rows.unionByName(df.where(~plain).withColumn(out, _in_place(_folded_word_lists)(F.col(column))))


def search_terms(terms: str) -> list[str]:
    """The distinct case-folded words of a search."""
    return sorted({w.casefold() for w in _ALNUM_WORD.findall(terms)})


def canonical_room(room: Column) -> Column:
    """One spelling per room.

    White space is trimmed and the label lower-cased; a leading 'room' or
    'rm' and the spaces after it are dropped; 'er', 'e.r.' and 'emergency'
    become 'ER'; an empty result is null.
    """
    base = F.lower(F.regexp_replace(room, r"^\s+|\s+$", ""))
    stripped = F.regexp_replace(base, r"^(room|rm)\s*", "")
    named = F.when(stripped.isin("er", "e.r.", "emergency"), F.lit("ER")).otherwise(stripped)
    return F.when(named == "", F.lit(None).cast("string")).otherwise(named)


# Masks for identifiers in free text: an id number 9dd-dd-dddd style
# (three digits, two, four, not inside a longer digit run) and a phone number
# starting 555- followed by four digits.
ID_NUMBER_PATTERN = r"(?<![0-9])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9])"
PHONE_PATTERN = r"555-[0-9]{4}(?![0-9])"


def address_parts(address: Column) -> dict[str, Column]:
    """Street, city, state and zip of a one-line address.

    The address is split on ', '; it parses when there are at least three
    parts and the last is two upper-case letters, a space and five digits.
    Otherwise all four parts are null.
    """
    parts = F.split(address, ", ")
    n = F.size(parts)
    last = F.element_at(parts, -1)
    ok = address.isNotNull() & (n >= 3) & last.rlike(r"^[A-Z]{2} [0-9]{5}\z")
    null = F.lit(None).cast("string")
    return {
        "street": F.when(ok, F.array_join(F.slice(parts, 1, n - 2), ", ")).otherwise(null),
        "city": F.when(ok, F.element_at(parts, -2)).otherwise(null),
        "state": F.when(ok, F.substring(last, 1, 2)).otherwise(null),
        "zip": F.when(ok, F.substring(last, 4, 5)).otherwise(null),
    }


def _word_shingles(value: str | None) -> list[int]:
    """Distinct 63-bit hashes of the runs of three consecutive words of a text."""
    if value is None:
        return []
    words = [w.casefold() for w in _LETTER_WORD.findall(value)]
    return sorted({xxhash.xxh64_intdigest(" ".join(words[i : i + 3])) >> 1 for i in range(len(words) - 2)})


def _mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser (splitmix64) used as a family of hash functions."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_signature(num_hashes: int, seed: int):
    """A column function giving, per text, its shingle hashes and MinHash signature.

    The result is a struct of ``shingles`` (sorted distinct 3-word shingle
    hashes) and ``signature`` (``num_hashes`` minima, one per hash function);
    both are empty for texts of fewer than three words.
    """
    seeds = _mix(np.arange(1, num_hashes + 1, dtype=np.uint64) + np.uint64(seed))
    schema = T.StructType(
        [
            T.StructField("shingles", T.ArrayType(T.LongType())),
            T.StructField("signature", T.ArrayType(T.LongType())),
        ]
    )

    @F.pandas_udf(schema)
    def signature(s: pd.Series) -> pd.DataFrame:
        shingles = [_word_shingles(v) for v in s]
        sigs = []
        with np.errstate(over="ignore"):
            for sh in shingles:
                if not sh:
                    sigs.append([])
                    continue
                h = np.asarray(sh, dtype=np.uint64)
                sigs.append((_mix(h[None, :] ^ seeds[:, None]).min(axis=1) >> np.uint64(1)).astype(np.int64).tolist())
        return pd.DataFrame({"shingles": shingles, "signature": sigs})

    return _in_place(signature)
