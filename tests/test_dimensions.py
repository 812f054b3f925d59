"""Tests for conformed dimensions and free-text label mapping. All misspellings are synthetic."""

import pytest
from pyspark.sql.functions import trim

from hirelens.dimensions import queries
from hirelens.dimensions.labels import (
    REGION,
    SPECIALTY,
    lookup_candidate_keys,
    find_unmatched_regions,
)
from hirelens.dimensions.recruiters import (
    build_conformed_dimension,
    find_unmatched_recruiter_ids,
    build_recruiter_members,
)
from hirelens.dimensions.synonyms import match_specialty_synonyms
from hirelens.dimensions.variants import cluster_region_variants
from hirelens.sources.tables import SourceTables
from tests.comparison import rows_of, format_rows


def test_normalizes_case_and_spaces_without_merging_variants(raw):
    facilities_df = raw(
        "dim_facility", "region", "West", "WEST ", "West Region", "", None
    )
    members_df = REGION.build({"dim_facility": facilities_df}).select(
        "region_key", "region_name", "is_unknown"
    )
    assert rows_of(members_df) == [
        (1, "WEST", False),
        (2, "West Region", False),
        (3, "Unknown", True),
    ]


def test_source_notes_use_alphabetically_first_source_column(raw):
    regions_by_table = {
        "dim_facility": "ABC",
        "dim_date": "AB",
        "dim_campaign": "A",
        "fact_candidate": "CD",
    }
    members_df = REGION.build(
        {
            table: raw(table, "region", *labels)
            for table, labels in regions_by_table.items()
        }
    )
    assert format_rows(members_df.select("region_name", "source_notes")) == [
        "A dim_campaign.region",
        "B dim_date.region (table non-viable; region only)",
        "C dim_facility.region",
        "D fact_candidate.region",
        "Unknown System row for NULL/unmapped regions",
    ]


def test_literal_unknown_label_is_distinct_from_unknown_member(raw):
    candidates_df = raw(
        "fact_candidate", "candidate_id region", ("typed", "Unknown"), ("missing", " ")
    )
    tables = {"fact_candidate": candidates_df}
    keys_df = lookup_candidate_keys(
        candidates_df, REGION.build(tables), SPECIALTY.build(tables)
    )
    assert rows_of(keys_df) == [("missing", 2, 1), ("typed", 1, 1)]


def test_surrogate_keys_are_independent_of_row_order_and_duplicates(spark, messy_dir):
    tables = SourceTables(spark, messy_dir)
    duplicated_tables = {
        name: df.union(df).repartition(5) for name, df in tables.items()
    }
    dim_region = REGION.build(tables)
    assert rows_of(REGION.build(duplicated_tables)) == rows_of(dim_region)
    actual_df = build_conformed_dimension(tables.recruiters.repartition(5), dim_region)
    assert rows_of(actual_df) == rows_of(
        build_conformed_dimension(tables.recruiters, dim_region)
    )


def test_regions_are_unmatched_only_when_member_is_removed(spark, messy_dir):
    tables = SourceTables(spark, messy_dir)
    dim_region = REGION.build(tables)
    assert find_unmatched_regions(tables, dim_region).count() == 0
    unmatched_df = find_unmatched_regions(
        tables, dim_region.filter("region_name_upper != 'RÍO CLARO'")
    )
    assert {row.region_value for row in unmatched_df.collect()} == {"RÍO CLARO"}


def test_finds_unmatched_recruiter_ids_in_outreach_events(raw):
    outreach_df = raw(
        "fact_outreach_event", "recruiter_id", " R1 ", "r1", "r1 ", "", "Unknown"
    )
    members_df = build_recruiter_members(raw("dim_recruiter", "recruiter_id", "R1"))
    unmatched_df = find_unmatched_recruiter_ids(
        {"fact_outreach_event": outreach_df}, members_df
    )
    assert format_rows(unmatched_df) == ["fact_outreach_event.recruiter_id r1 2"]


def test_variant_clustering_is_transitive_and_does_not_fuzzy_match_short_labels(raw):
    regions = [
        "Midvale",
        "Midvale",
        "Midval Region",
        "Mdvl Region",
        "Midvalexx",
        "Midvalexxyy",
        "East",
        "Eest",
    ]
    clusters_df = cluster_region_variants(
        {"fact_candidate": raw("fact_candidate", "region", *regions, "East Region")}
    )
    assert rows_of(clusters_df.drop("row_count")) == [
        ("EAST", "EAST", 2),
        ("EAST REGION", "EAST", 2),
        ("EEST", "EEST", 1),
        ("MDVL REGION", "MDVL REGION", 1),
        ("MIDVAL REGION", "MIDVALE", 4),
        ("MIDVALE", "MIDVALE", 4),
        ("MIDVALEXX", "MIDVALE", 4),
        ("MIDVALEXXYY", "MIDVALE", 4),
    ]


@pytest.fixture(scope="module")
def synonyms(raw):
    taxonomy = [
        "Ear, Nose and Throat",
        "Neurology",
        "Nephrology",
        "Urology",
        "Obstetrics & Gynecology",
        None,
        " ",
    ]
    taxonomy += [
        "Gastroenterology",
        "Anesthesiology",
        "Emergency Medicine",
        "Internal Medicine",
        "Hospital Medicine",
    ]
    tables = {
        "dim_campaign": raw("dim_campaign", "target_specialty", *taxonomy),
        "dim_role": raw("dim_role", "specialty", "Virology"),
        "fact_candidate": raw(
            "fact_candidate",
            "primary_specialty",
            *EXPECTED_MATCHES_BY_SPELLING,
            "Nehrology",
            None,
            ""
        ),
    }
    return match_specialty_synonyms(tables).orderBy("position").collect()


EXPECTED_MATCHES_BY_SPELLING = {
    "UROLOGY": [("UROLOGY", "exact")],
    "VIROLOGY": [("VIROLOGY", "exact")],
    "UROLOGY\xa0": [("UROLOGY", "same_words")],
    "UROLOGY (DAY/NIGHT)": [("UROLOGY", "same_words")],
    "OBSTETRICS AND GYNECOLOGY": [("OBSTETRICS & GYNECOLOGY", "same_words")],
    "NEURO.": [("NEUROLOGY", "abbreviation")],
    "EAR, .": [("EAR, NOSE AND THROAT", "abbreviation")],
    "ENT": [("EAR, NOSE AND THROAT", "abbreviation")],
    "GASTROENTER": [("GASTROENTEROLOGY", "abbreviation")],
    "GASTROENTEROL.": [("GASTROENTEROLOGY", "abbreviation")],
    "ANESTHESIOL": [("ANESTHESIOLOGY", "abbreviation")],
    "EMERGENCY MED": [("EMERGENCY MEDICINE", "abbreviation")],
    "INTERNAL MED": [("INTERNAL MEDICINE", "abbreviation")],
    "HOSPITAL MED": [("HOSPITAL MEDICINE", "abbreviation")],
    "INT MED": [("INTERNAL MEDICINE", "abbreviation")],
    "INT MED SCHOOL": [(None, "unmatched")],
    "OB/GYN": [("OBSTETRICS & GYNECOLOGY", "abbreviation")],
    "ENT/OB/GYN; N/A": [
        ("EAR, NOSE AND THROAT", "abbreviation"),
        ("OBSTETRICS & GYNECOLOGY", "abbreviation"),
        (None, "placeholder"),
    ],
    "UOLGY": [("UROLOGY", "typo")],
    "NEPHHROLOYG": [("NEPHROLOGY", "typo")],
    "EAR, NOSE AND THROAT / UROLGY": [
        ("EAR, NOSE AND THROAT", "exact"),
        ("UROLOGY", "typo"),
    ],
    "NEUROLOGY, JUGGLING": [("NEUROLOGY", "exact"), (None, "unmatched")],
    "YGOLORU": [(None, "unmatched")],
    "N/A": [(None, "placeholder")],
    "/": [(None, "placeholder")],
}


@pytest.mark.parametrize("typed", EXPECTED_MATCHES_BY_SPELLING)
def test_free_text_specialties_map_to_canonical_terms(synonyms, typed):
    assert [
        (row.specialty, row.match_method)
        for row in synonyms
        if row.typed_label == typed
    ] == EXPECTED_MATCHES_BY_SPELLING[typed]


def test_flags_ambiguous_matches_and_matches_outside_campaign_taxonomy(synonyms):
    assert {row.typed_label for row in synonyms if row.is_ambiguous} == {"NEHROLOGY"}
    assert {row.specialty for row in synonyms if not row.in_campaign_taxonomy} == {
        "VIROLOGY",
        None,
    }


def test_synonym_mapping_preserves_row_counts_and_has_high_match_rate(spark, data_dir):
    source_dir = str(data_dir / "sf0.01")
    mappings = queries.label_synonym_mapping(spark, source_dir).collect()
    non_blank_count = (
        SourceTables(spark, source_dir)
        .candidates.filter(trim("primary_specialty") != "")
        .count()
    )
    assert (
        sum(row.candidate_rows for row in mappings if row.position == 1)
        == non_blank_count
    )
    assert sum(row.match_method == "unmatched" for row in mappings) <= 0.02 * len(
        mappings
    )
