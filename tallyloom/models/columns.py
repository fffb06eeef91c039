"""Classify columns by content when the header matching rules miss or mislabel them.

Each column is summarized as a small feature profile. Exactly matched columns train a Gaussian naive
Bayes model, with one mean and variance per standard name and feature. A column that is far from
every class gets no suggestion.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyloom.functions.numbers import parse_number
from tallyloom.operators.sheets import (
    drop_empty_rows,
    join_layouts,
    resolve_sheet_layouts,
)
from tallyloom.spec import INCOME, ReportSpec
from tallyloom.workspace import materialize

# Profile features, each with its minimum within-class standard deviation (variance smoothing).
_FEATURES = {
    "text_share": 0.05,
    "paid_share": 0.08,
    "text_length": 0.08,
    "magnitude": 0.08,
    "spread": 0.05,
    "relative_size": 0.03,
    "trend": 0.10,
}
# A class is rejected once the column's sum of squared z-scores reaches this threshold.
_MAX_DISTANCE = 30.0
# With fewer numeric or text cells than this, the values may be noise and are not informative.
_MIN_CELLS = 3
_COLUMN_KEY = ("source_path", "col_index")


def column_profiles(sheet_rows_df: DataFrame, spec: ReportSpec = INCOME) -> DataFrame:
    """Return one row per candidate column, with its rule-based header match and its features.

    The features are the fractions of the sheet's rows that contain text and a positive amount, the
    text length, the median and interquartile range of the log amounts, that median relative to the
    sheet's largest, and the R-squared of the log amounts against the row index.
    """
    layouts_df = materialize(resolve_sheet_layouts(sheet_rows_df, spec), "layouts")
    selected_sheets_df = layouts_df.select("source_path", "sheet_index", "blocks")
    column_stats_df = (
        join_layouts(drop_empty_rows(sheet_rows_df), selected_sheets_df, spec)
        .selectExpr(
            "source_path", "row_index", "posexplode(cells) AS (col_index, cell)"
        )
        .filter("cell IS NOT NULL")
        .withColumn("number", parse_number("cell"))
        .withColumn("size", expr("if(number > 0, log10(number), NULL)"))
        .groupBy(*_COLUMN_KEY)
        .agg(
            expr("count(*) AS cells"),
            expr("count_if(number IS NULL) AS texts"),
            expr("count(size) AS paid"),
            expr("avg(if(number IS NULL, log10(length(cell)), NULL)) AS text_length"),
            expr("percentile(round(size, 2), array(0.25, 0.5, 0.75)) AS quartiles"),
            expr("regr_r2(size, row_index) AS trend"),
        )
        .withColumn("quartiles", expr(f"if(paid >= {_MIN_CELLS}, quartiles, NULL)"))
    )
    candidates_df = layouts_df.selectExpr(
        "source_path",
        "mapping",
        "filter(mapping, m -> m.match_kind = 'exact').name AS taken",
        "inline(candidates)",
    ).withColumn("match", expr("get(filter(mapping, m -> m.col_index = col_index), 0)"))
    sheet_window = "OVER (PARTITION BY source_path)"
    # Prevent a broadcast join: Spark estimates the exploded size from the materialized layouts.
    return column_stats_df.join(
        candidates_df.hint("shuffle_merge"), [*_COLUMN_KEY]
    ).selectExpr(
        *_COLUMN_KEY,
        "header",
        "match.name AS mapped_name",
        "match.match_kind",
        "taken",
        f"texts / max(cells) {sheet_window} AS text_share",
        f"paid / max(cells) {sheet_window} AS paid_share",
        f"if(texts >= greatest({_MIN_CELLS}, cells / 2), text_length, NULL) AS text_length",
        "quartiles[1] AS magnitude",
        "quartiles[2] - quartiles[0] AS spread",
        f"quartiles[1] - max(quartiles[1]) {sheet_window} AS relative_size",
        "if(quartiles IS NULL, NULL, trend) AS trend",
    )


def fit_column_model(profiles_df: DataFrame) -> DataFrame:
    """Fit the model as a single row with ``classes`` for every exactly matched standard name.

    A revenue type that is paid only in some years has a very different profile in the others, so
    each name gets separate classes for columns with and without amounts.
    """
    feature_stats = (
        f"struct(avg({name}) AS mean, var_pop({name}) + {min_stddev**2}D AS variance) AS {name}"
        for name, min_stddev in _FEATURES.items()
    )
    return (
        profiles_df.filter("match_kind = 'exact'")
        .groupBy(
            expr("mapped_name AS name"), expr("magnitude IS NOT NULL AS has_amounts")
        )
        .agg(expr("count(*) AS examples"), *map(expr, feature_stats))
        .selectExpr("collect_list(struct(*)) AS classes")
    )


def classify_columns(profiles_df: DataFrame, model: DataFrame) -> DataFrame:
    """Add the most likely name not in ``taken`` as ``guess``, with its ``cost`` and ``confidence``.

    Null features, such as the magnitude of a column without amounts, are ignored.
    """
    distance_sql = " + ".join(
        f"nvl(pow({f} - c.{f}.mean, 2) / c.{f}.variance, 0)" for f in _FEATURES
    )
    log_variance_sql = " + ".join(
        f"if({f} IS NULL, 0, nvl(ln(c.{f}.variance), 0))" for f in _FEATURES
    )
    ranked_classes_sql = f"""
        sort_array(transform(
            filter(classes, c -> c.has_amounts = (magnitude IS NOT NULL)
                                 AND NOT array_contains(taken, c.name)
                                 AND {distance_sql} < {_MAX_DISTANCE}),
            c -> struct(({distance_sql} + {log_variance_sql}) / 2 - ln(c.examples) AS cost, c.name)))"""
    normalizer_sql = (
        "aggregate(options, 0D, (total, o) -> total + exp(options[0].cost - o.cost))"
    )
    return (
        profiles_df.withColumn("classes", model.scalar())
        .withColumn("options", expr(ranked_classes_sql))
        .selectExpr(
            *profiles_df.columns,
            "get(options, 0).name AS guess",
            "get(options, 0).cost AS cost",
            f"try_divide(1, {normalizer_sql}) AS confidence",
        )
    )


def suggest_column_mapping(
    sheet_rows_df: DataFrame, spec: ReportSpec = INCOME
) -> DataFrame:
    """Suggest a standard name for each column whose header was not matched exactly.

    A name is suggested at most once per file, and never if it already has an exact match there.
    ``finding`` is ``missed`` if the rules left the column unmapped, ``mismatch`` if they mapped it
    to another name, ``agrees`` if they mapped it to the same name, and ``unknown`` if there is no
    suggestion.
    """
    profiles_df = materialize(column_profiles(sheet_rows_df, spec), "column-profiles")
    inexact_df = profiles_df.filter("match_kind IS DISTINCT FROM 'exact'")
    is_best_in_file = """
        row_number() OVER (PARTITION BY source_path, guess
                           ORDER BY guess <=> mapped_name DESC, cost, col_index) = 1"""
    return (
        classify_columns(inexact_df, fit_column_model(profiles_df))
        .withColumn("suggested_name", expr(f"if({is_best_in_file}, guess, NULL)"))
        .selectExpr(
            *_COLUMN_KEY,
            "header",
            "mapped_name",
            "suggested_name",
            "if(suggested_name IS NULL, NULL, round(confidence, 3)) AS confidence",
            """CASE WHEN suggested_name IS NULL THEN 'unknown'
                    WHEN mapped_name IS NULL THEN 'missed'
                    WHEN mapped_name = suggested_name THEN 'agrees'
                    ELSE 'mismatch' END AS finding""",
        )
    )
