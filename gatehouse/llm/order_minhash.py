"""Fingerprints that follow edit distance: MinHash over word runs that keeps their order.

Every run of ``K`` words is numbered by how often it came before in the text, so
repeated passages count each time.  Hashes of (run, number) fall into ``BINS`` bins;
each bin selects its ``TUPLE`` smallest, puts them back in the order of the text and
hashes the sequence.  In short texts many bins hold fewer; they are filled up with the
smallest of the next filled bins, as a single run says nothing about order.  Two texts agree in a bin only if they hold the same runs in
the same order: moving a passage changes the fingerprint, where a plain MinHash
would not notice.

Everything is a DataFrame expression over one row; nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

K = 3
TUPLE = 2
BINS = 64
_BIN_SHIFT = 58


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, also inside array functions."""
    return F.get(F.transform(F.array(value), body), 0)


def _runs(words: Column) -> Column:
    """Hash of every run of K words; a shorter text is one run, an empty one none."""
    count = F.greatest(F.size(words) - K + 1, F.lit(1))
    runs = F.transform(F.sequence(F.lit(1), count), lambda i: F.xxhash64(F.slice(words, i, K)))
    return F.when(F.size(words) > 0, runs).otherwise(F.array().cast("array<long>"))


def _numbered(runs: Column) -> Column:
    """Hash of (run, times it came before), in the order of the text."""

    def number(places: Column) -> Column:
        # places: (run, position), sorted. Each group of equal runs is numbered from 0.
        def same(i: Column) -> Column:
            return F.get(places, i)["run"] == F.get(places, i - 1)["run"]

        firsts = F.filter(F.sequence(F.lit(0), F.size(places) - 1), lambda i: (i == 0) | ~same(i))
        return _let(
            firsts,
            lambda firsts: F.flatten(
                F.transform(
                    firsts,
                    lambda first, g: F.transform(
                        F.slice(places, first + 1, F.coalesce(F.get(firsts, g + 1), F.size(places)) - first),
                        lambda x, n: F.struct(x["position"].alias("position"), F.xxhash64(x["run"], n).alias("hash")),
                    ),
                )
            ),
        )

    placed = F.transform(runs, lambda run, i: F.struct(run.alias("run"), i.alias("position")))
    repeated = F.transform(F.sort_array(_let(F.sort_array(placed), number)), lambda x: x["hash"])
    return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.transform(runs, lambda run: F.xxhash64(run, F.lit(0)))).otherwise(repeated)


def _select(hashes: Column) -> Column:
    def bin_of(x: Column) -> Column:
        return F.shiftright(x, _BIN_SHIFT)

    def sequences(least: Column, ring: Column) -> Column:
        def one(x: Column, i: Column) -> Column:
            # What follows a bin's own runs are the smallest of the next filled bins.
            mine = F.slice(ring, i + 1, TUPLE)
            in_text = F.sort_array(F.transform(mine, lambda y: F.struct(F.array_position(hashes, y).alias("at"), y.alias("hash"))))
            # With the bin, as two bins of a very short text can select the same runs.
            signature = F.xxhash64(bin_of(x), F.transform(in_text, lambda y: y["hash"]))
            first = (i == 0) | (bin_of(F.get(least, i - 1)) != bin_of(x))
            return F.when(first, signature.bitwiseAND(F.lit(0xFFFFFFFF)))

        return F.array_compact(F.transform(least, one))

    def smallest(ordered: Column) -> Column:
        return F.filter(ordered, lambda x, i: (i < TUPLE) | (bin_of(F.get(ordered, i - TUPLE)) != bin_of(x)))

    def around(least: Column) -> Column:
        return _let(F.concat(least, F.slice(least, 1, TUPLE - 1)), lambda ring: sequences(least, ring))

    return _let(_let(F.sort_array(hashes), smallest), around)


def order_fingerprint(text: Column) -> Column:
    """At most ``BINS`` numbers of 32 bits for a text; none for an empty or NULL one.

    Words are separated by ASCII white space.
    """
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")
    return _let(words, lambda w: _let(_runs(w), lambda r: _let(_numbered(r), _select)))


def fingerprint_text(fingerprint: Column) -> Column:
    """The fingerprint as hexadecimal text, eight digits for each bin."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lpad(F.hex(x), 8, "0")), "")


def likeness(one: Column, other: Column) -> Column:
    """Share of bins, from 0 to 1, in which two fingerprints agree; 1 for two empty ones."""
    most = F.greatest(F.size(one), F.size(other))
    return F.when(most == 0, 1.0).otherwise(F.least(F.size(F.array_intersect(one, other)) / most, F.lit(1.0)))


def with_fingerprints(rows: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add an order fingerprint for each text column: {text column: new column}."""
    return rows.withColumns({name: order_fingerprint(F.col(text)) for text, name in columns.items()})
