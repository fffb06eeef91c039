"""Tests for content-based column classification, evaluated on held-out files and unseen headers."""

from pyspark.sql.functions import expr

from tallyloom.models.columns import (
    classify_columns,
    column_profiles,
    fit_column_model,
    suggest_column_mapping,
)
from tallyloom.sources.tables import read_table
from tests.compare import collect_sorted_rows


def test_classifies_held_out_columns_without_headers(spark, sample_dir):
    profiles_df = column_profiles(read_table(spark, sample_dir, "sheet_rows"))
    labelled_df = profiles_df.filter("match_kind = 'exact'")
    is_held_out = expr("pmod(hash(source_path), 3) = 0")
    test_df = labelled_df.filter(is_held_out).withColumn("taken", expr("array('')"))
    predictions_df = classify_columns(
        test_df, fit_column_model(labelled_df.filter(~is_held_out))
    )
    column_count, accuracy = predictions_df.selectExpr(
        "count(*)", "avg(int(guess <=> mapped_name))"
    ).first()
    assert column_count > 100
    assert accuracy > 0.85


def test_maps_reworded_headers_and_leaves_extra_columns_unmapped(spark, sample_dir):
    expected_mapping = {
        "Other Income": "others_income",
        "Value Added Tax": "gross_vat_allocation",
        "Statutory\nAllocation": "statutory_allocation",
        "Ecology Fund": "total_ecology_fund",
        "State": "state",
        "No. of LGs": "lg_count",
        **dict.fromkeys(["S/N", "Remarks", "Checked", "Paid On"]),
    }
    suggestions = suggest_column_mapping(
        read_table(spark, sample_dir, "sheet_rows")
    ).collect()
    for header, name in expected_mapping.items():
        hits = [
            row.suggested_name == name for row in suggestions if row.header == header
        ]
        assert sum(hits) > 0.6 * len(hits), header


def test_suggested_names_are_unique_per_file(spark, data_dir):
    suggestions_df = suggest_column_mapping(read_table(spark, data_dir, "sheet_rows"))
    suggested = collect_sorted_rows(
        suggestions_df.filter("finding != 'unknown'"), "source_path", "suggested_name"
    )
    assert suggested and len(set(suggested)) == len(suggested)
    assert suggestions_df.filter("confidence NOT BETWEEN 0 AND 1").isEmpty()
