"""Find for each name the known name it was most likely meant to be.

Comparing every name with every known one does not scale, so names first meet on something
that near ones must share:

* Short names: what is left of them when a few characters are left out.  Two names within a
  distance of k become equal if up to k characters are left out of each.
* Long names: a piece.  A known name is cut into k + 1 pieces, and k changes leave one of them
  whole, moved by k characters at most.

Both hold without exception, so no near name is missed; the edit distance decides among those
that met.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known names up to this length meet on what is left of them.
SHORT = 12


def _without_characters(name: Column, most: int) -> Column:
    """All texts that ``name`` becomes when up to ``most`` characters are left out."""
    found = last = F.array(name)
    for _ in range(most):
        last = F.array_distinct(F.flatten(F.transform(last, lambda text: F.transform(
            F.filter(F.sequence(F.lit(0), F.length(text) - 1), lambda at: at >= 0),
            lambda at: F.concat(F.substring(text, F.lit(1), at),
                                F.substring(text, at + 2, F.length(text)))))))
        found = F.concat(found, last)
    return F.array_distinct(found)


def _piece(text: Column, length: Column, number: int, most: int, moved: int = 0) -> Column:
    """A piece of a name of ``length``, as it stands in ``text``; NULL if it would not fit."""
    start = F.floor(length * number / (most + 1)).cast("int")
    size = F.floor(length * (number + 1) / (most + 1)).cast("int") - start
    fits = (start + moved >= 0) & (start + moved + size <= F.length(text))
    return F.when(fits, F.concat_ws(":", length.cast("string"), F.lit(str(number)),
                                    F.substring(text, start + moved + 1, size)))


def closest(names: DataFrame, known: DataFrame, most: int = 2) -> DataFrame:
    """(name, known_name, distance): the nearest known name within ``most`` changes of each name.

    A change inserts, deletes or replaces one character.  Both tables have a column ``name``;
    NULLs in it are passed over, repeated names count once, and of equally near known names the
    first in binary order is shown.  Names without a near one keep NULLs.
    """
    names = names.select("name").where("name IS NOT NULL").distinct()
    known = known.select(F.col("name").alias("known_name")).where("name IS NOT NULL").distinct()
    length, name = F.length("name"), F.col("name")
    probes = [_piece(name, length + longer, number, most, moved)
              for longer in range(-most, most + 1) for number in range(most + 1)
              for moved in range(-most, most + 1)]

    def marks(is_short: Column, short: Column, is_long: Column, long: Column) -> Column:
        none = F.array().cast("array<string>")
        return F.explode(F.concat(
            F.when(is_short, F.transform(short, lambda text: F.concat(F.lit("="), text))).otherwise(none),
            F.when(is_long, F.array_distinct(F.array_compact(long))).otherwise(none))).alias("mark")

    asked = names.select("name", marks(length <= SHORT + most, _without_characters(name, most),
                                       length > SHORT - most, F.array(*probes)))
    known_length, known_name = F.length("known_name"), F.col("known_name")
    there = known.select("known_name", marks(
        known_length <= SHORT, _without_characters(known_name, most), known_length > SHORT,
        F.array(*[_piece(known_name, known_length, number, most) for number in range(most + 1)])))
    distance = F.levenshtein("name", "known_name", most)
    near = asked.join(there, "mark").select("name", distance.alias("distance"), "known_name") \
        .where("distance >= 0").groupBy("name") \
        .agg(F.min(F.struct("distance", "known_name")).alias("best"))
    return names.join(near, "name", "left").select("name", "best.known_name", "best.distance")
