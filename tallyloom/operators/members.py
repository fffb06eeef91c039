"""Match raw state names against the state reference table.

The table grows with the number of reporting offices, so no join here forces a broadcast. Spark
broadcasts it while its measured size is small enough, and otherwise splits the skewed partitions
caused by names that appear in every report.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyloom.functions.text import normalize_key
from tallyloom.operators.similarity import find_fuzzy_matches
from tallyloom.operators.skew import skew_join
from tallyloom.workspace import materialize

UNASSIGNED_ZONE = "Unassigned"


def spellings(members: DataFrame) -> DataFrame:
    """Return a lookup table from upper-cased ``label`` to canonical ``listed_state``."""
    return members.selectExpr(
        "upper(state) AS label", "state AS listed_state", "false AS name_repaired"
    )


def add_fuzzy_spellings(df: DataFrame, members: DataFrame) -> DataFrame:
    """Extend ``spellings`` with unmatched names in ``df`` one edit away from exactly one state."""
    exact_spellings = spellings(members)
    input_labels = df.select(normalize_key("state").alias("label")).distinct()
    unmatched_labels = materialize(
        input_labels.join(exact_spellings, "label", "left_anti"), "unknown-names"
    )
    fuzzy_spellings = (
        find_fuzzy_matches(unmatched_labels, members, max_distance=1)
        .groupBy("label")
        .agg(expr("min(state) AS listed_state"), expr("count(*) AS states"))
        .filter("states = 1")
        .selectExpr("label", "listed_state", "true AS name_repaired")
    )
    return exact_spellings.unionByName(fuzzy_spellings)


def canonical_names(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Replace ``state`` with its canonical spelling, or title-case it if not found in ``lookup``.

    Also adds the trimmed, upper-cased ``label`` and a ``listed`` flag for names that matched.
    """
    return (
        df.withColumn("label", normalize_key("state"))
        .transform(skew_join, lookup, ["label"], "left")
        .withColumns(
            {
                "state": expr("coalesce(listed_state, initcap(label))"),
                "listed": expr("listed_state IS NOT NULL"),
            }
        )
        .drop("listed_state")
    )


def filter_members(df: DataFrame, members: DataFrame) -> DataFrame:
    """Filter to rows that match a listed state, which removes totals, notes and blank rows."""
    return canonical_names(df, spellings(members)).filter("listed").select(*df.columns)


def attach_zone(df: DataFrame, members: DataFrame) -> DataFrame:
    """Add each state's ``zone``, defaulting to ``Unassigned`` if it is unlisted or has no zone."""
    joined_df = skew_join(df, members.select("state", "zone"), ["state"], "left")
    return joined_df.fillna({"zone": UNASSIGNED_ZONE})
