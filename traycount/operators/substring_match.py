"""Match names against a list of fragments that must occur inside them.

Notice routing looks for the contact whose campus is a substring of the school
name.  Instead of a nested-loop join (every school against every contact),
each distinct name is expanded into its distinct substrings and joined to the
fragments on equality.  Only substrings as long as some fragment are made, so the
expansion grows with the name's length, not with its square, and the
fragment side is first reduced to one row per distinct fragment so a fragment
shared by many contacts cannot multiply the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def name_substrings(names: DataFrame, name_col: str, lengths: list[int], key_col: str = "fragment") -> DataFrame:
    """Distinct pairs of a name and a lower-cased substring of one of the given lengths."""
    lname = F.lower(F.col(name_col))
    n = F.length(lname)
    subs = F.array_distinct(
        F.flatten(
            F.transform(
                F.filter(F.array(*map(F.lit, lengths)).cast("array<int>"), lambda width: width <= n),
                lambda width: F.transform(F.sequence(F.lit(1), n - width + 1), lambda start: F.substring(lname, start, width)),
            )
        )
    )
    return (
        names.select(name_col)
        .where(F.col(name_col).isNotNull())
        .distinct()
        .select(name_col, F.explode(subs).alias(key_col))
    )


def match_fragments(names: DataFrame, name_col: str, fragments: DataFrame, fragment_col: str) -> DataFrame:
    """Pairs of a distinct name and each fragment row whose lower-cased text occurs in it.

    ``fragments`` should already hold one row per lower-cased fragment in
    ``fragment_col``; all its other columns are carried along.
    """
    # As many rows as there are different lengths, at most the longest fragment's.
    lengths = [r[0] for r in fragments.select(F.length(fragment_col)).where(F.col(fragment_col).isNotNull()).distinct().collect()]
    subs = name_substrings(names, name_col, lengths, "_fragment")
    return subs.join(fragments, subs["_fragment"] == fragments[fragment_col], "inner").drop("_fragment")
