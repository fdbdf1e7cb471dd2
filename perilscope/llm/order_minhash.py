"""Fingerprints of texts by order MinHash: alike where two texts have the same words in the same order.

A text is read as runs of three words. Equal runs are numbered in text order, so a repeated passage counts as often as
it stands there, and each numbered run gets a hash value on a circle. An entry of the fingerprint looks from its own
point of the circle for the two next runs, takes them in the order of the text and hashes them together. Moving, adding
or removing a part changes the entries whose runs it holds or reorders, so the share of equal entries falls with the
edit distance of the texts.

All points share one set of hash values: looking on from a point is one more random order of the same runs. So the runs
are hashed and sorted once, whatever the number of entries, and a text of few runs fills all entries by the same rule.

Everything here is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Entries of a fingerprint; a power of two.
ENTRIES = 64
#: A word: up to 16 characters of scripts that put blanks between words, or one character of another script or picture.
WORD = r"[!-\u2E7F]{1,16}|[^\x00- ]"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to ``value``, which is computed once however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def starts(ordered: Column, low_bits: int) -> Column:
    """Positions in an ascending array at which the bits above ``low_bits`` change, the first included."""

    def begins(i: Column) -> Column:
        return (i == 0) | (F.shiftright(F.get(ordered, i), low_bits) != F.shiftright(F.get(ordered, i - 1), low_bits))

    return F.filter(F.sequence(F.lit(0), F.size(ordered) - 1), begins)


def placed(value: Column, position: Column) -> Column:
    """The upper half of a hash value with a position in the text as its lower half: a plain number to sort."""
    return F.shiftleft(F.shiftright(value, 32), 32).bitwiseOR(position.cast("long"))


def place(x: Column) -> Column:
    return x.bitwiseAND(F.lit(0xFFFFFFFF))


def numbered(x: Column, copy: Column) -> Column:
    return placed(F.xxhash64(F.shiftright(x, 32), copy), place(x))


def later_copies(again: Column) -> Column:
    """Hash values of the second and later copies of each run, from their own ascending array."""

    def copies(firsts: Column) -> Column:
        def own(first: Column, k: Column) -> Column:
            last = F.coalesce(F.get(firsts, k + 1), F.size(again)) - 1
            return F.transform(F.sequence(first, last), lambda i: numbered(F.get(again, i), i - first + 1))

        return F.flatten(F.transform(firsts, own))

    return F.when(F.size(again) == 0, F.array().cast("array<bigint>")).otherwise(let(starts(again, 32), copies))


def numbered_runs(words: Column) -> Column:
    """Hash values of all runs of three words, the last ones shorter, with equal runs told apart by their number."""
    runs = F.sort_array(F.transform(words, lambda w, i: placed(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)), i)))

    def number(runs: Column) -> Column:
        def repeats(x: Column, i: Column) -> Column:
            return F.shiftright(x, 32).eqNullSafe(F.shiftright(F.get(runs, i - 1), 32))

        first = F.transform(F.filter(runs, lambda x, i: ~repeats(x, i)), lambda x: numbered(x, F.lit(0)))
        return F.sort_array(F.concat(first, let(F.filter(runs, repeats), later_copies)))

    return let(runs, number)


def entries(runs: Column) -> Column:
    """The fingerprint from the ascending hash values of the numbered runs."""
    width = 64 - (ENTRIES.bit_length() - 1)

    def pair(i: Column) -> Column:
        a, b = F.get(runs, i), F.get(runs, (i + 1) % F.size(runs))
        return F.when(place(a) <= place(b), F.hash(F.shiftright(a, 32), F.shiftright(b, 32))).otherwise(F.hash(F.shiftright(b, 32), F.shiftright(a, 32)))

    def point(i: Column) -> Column:
        return F.shiftright(F.get(runs, i), width).cast("int")

    def serve(firsts: Column) -> Column:
        # The first run behind a point serves all points since the run before; past the last run the circle closes.
        before = lambda k: F.when(k == 0, F.lit(-ENTRIES // 2 - 1)).otherwise(point(F.get(firsts, k - 1)))
        served = F.flatten(F.transform(firsts, lambda i, k: F.array_repeat(pair(i), point(i) - before(k))))
        return F.concat(served, F.array_repeat(pair(F.lit(0)), ENTRIES - F.size(served)))

    return let(starts(runs, width), serve)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text, as an array of numbers; empty for a text without words or null."""
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))
    return let(words, lambda w: F.when(F.size(w) == 0, F.array().cast("array<int>")).otherwise(let(numbered_runs(w), entries)))


def written(fingerprint: Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each entry."""
    digits = F.transform(fingerprint, lambda x: F.lpad(F.lower(F.hex(x.cast("long").bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0"))
    return F.array_join(digits, "")


def likeness(a: Column, b: Column) -> Column:
    """How alike two texts are by their fingerprints, from 0 to 1.

    Both runs of an entry must agree, so the share of equal entries goes with the square of the share of common runs;
    its root is returned. Two texts without words are alike, one without words is like no other.
    """
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), lambda same: same))
    return F.when(F.greatest(F.size(a), F.size(b)) == 0, 1.0).otherwise(F.sqrt(equal / F.lit(float(ENTRIES))))
