"""Suggesting trait-sheet names for recorded birds without an exact match.

Candidates come from the symmetric-deletion neighbourhood: two texts within
edit distance k always share a string obtained by deleting at most k
characters from each. Every name is expanded to its deletion variants, the
variants are equi-joined, and only those candidate pairs get an exact
Levenshtein distance. No pair of names is compared by brute force, and no
candidate is dropped before its exact distance is known.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _deletions_once(words: Column) -> Column:
    return F.flatten(
        F.transform(
            words,
            lambda w: F.transform(
                F.sequence(F.lit(1), F.greatest(F.length(w), F.lit(1))),
                lambda i: F.concat(F.substring(w, 1, i - 1), F.substring(w, i + 1, F.length(w))),
            ),
        )
    )


def deletion_variants(text: Column, k: int) -> Column:
    """The text and every string made from it by deleting up to ``k`` characters (code points)."""
    level = F.array(text)
    out = level
    for _ in range(k):
        level = F.array_distinct(_deletions_once(level))
        out = F.array_union(out, level)
    return out


def trait_name_fuzzy_match(occ: DataFrame, traits: DataFrame, max_distance: int = 2) -> DataFrame:
    """For each recorded bird species with no exact trait-sheet name: the sheet names at the
    smallest edit distance, when that distance is between 1 and ``max_distance``."""
    names = traits.select(F.col("scientific_name").alias("candidate")).distinct()
    unmatched = (
        occ.filter((F.col("class") == "Aves") & F.col("species").isNotNull())
        .select("species")
        .distinct()
        .join(names, F.col("species") == F.col("candidate"), "left_anti")
    )
    left = unmatched.select("species", F.explode(deletion_variants(F.col("species"), max_distance)).alias("v"))
    right = names.select("candidate", F.explode(deletion_variants(F.col("candidate"), max_distance)).alias("v"))
    pairs = left.join(right, "v").select("species", "candidate").distinct()
    scored = pairs.withColumn("distance", F.levenshtein("species", "candidate")).filter(
        F.col("distance").between(1, max_distance)
    )
    best = F.min("distance").over(Window.partitionBy("species"))
    return scored.withColumn("best", best).filter(F.col("distance") == F.col("best")).select(
        "species", "candidate", F.col("distance").cast("int")
    )
