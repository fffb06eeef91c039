"""File-level quality checks for reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyloom.operators.skew import join_group_totals
from tallyloom.workspace import materialize


def duplicate_files(archive: DataFrame) -> DataFrame:
    """Return non-empty files with duplicate content, each with the path of the earliest upload.

    Contents are read once and only their SHA-256 digests are shuffled.
    """
    digests = archive.filter("length(content) > 0").selectExpr(
        "source_path",
        "modified_at",
        "bigint(length(content)) AS size_bytes",
        "sha2(content, 256) AS digest",
    )
    duplicates = join_group_totals(
        materialize(digests, "digests"),
        ["digest", "size_bytes"],
        "source_path",
        expr("min(struct(modified_at, source_path)).source_path AS original_path"),
        expr("count(*) AS copies"),
        having="copies > 1",
    )
    return duplicates.select("source_path", "original_path", "copies", "size_bytes")
