"""Build an alias list by clustering spelling variants of state names."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, monotonically_increasing_id

from tallyloom.functions.text import normalize_key
from tallyloom.operators.components import connected_components
from tallyloom.operators.similarity import build_one_edit_edges
from tallyloom.operators.skew import join_group_totals
from tallyloom.workspace import materialize


def name_variant_groups(raw_names: DataFrame, members: DataFrame) -> DataFrame:
    """Cluster spellings into connected components, linking those that are one edit apart.

    ``raw_names`` must have a single column. Returns one row per distinct trimmed, upper-cased
    spelling in ``raw_names`` or ``members``. ``state`` is set only for groups that contain exactly
    one listed state.
    """
    normalized_names = (
        raw_names.toDF("name")
        .select(normalize_key("name").alias("spelling"))
        .distinct()
    )
    listed_names = members.selectExpr(
        "upper(state) AS spelling", "state AS listed_state"
    )
    # Materialize to keep the generated ids stable; sort so that a retried task assigns the same ids.
    spellings = materialize(
        normalized_names.join(listed_names, "spelling", "full")
        .filter("spelling != ''")
        .sortWithinPartitions("spelling")
        .withColumn("id", monotonically_increasing_id()),
        "spellings",
    )
    components = connected_components(
        build_one_edit_edges(spellings)
    ).withColumnRenamed("node", "id")
    grouped = join_group_totals(
        spellings.join(components, "id", "left").withColumn(
            "root", coalesce("root", "id")
        ),
        ["root"],
        "spelling",
        expr("min(spelling) AS group_label"),
        expr("count(*) AS group_size"),
        expr("count(listed_state) AS listed_states"),
        expr("if(count(listed_state) = 1, min(listed_state), NULL) AS state"),
    )
    return grouped.select(
        "spelling", "group_label", "group_size", "listed_states", "state"
    )
