"""Queries and conformance checks for the conformed dimensions, each run on a directory of raw tables."""

from pyspark.sql import DataFrame, SparkSession

from hirelens.dimensions import labels, recruiters, synonyms, variants
from hirelens.dimensions.labels import REGION, SPECIALTY
from hirelens.runtime import run_concurrently
from hirelens.sources.tables import SourceTables


def _build_recruiter_dimension(sources: SourceTables) -> DataFrame:
    return recruiters.build_conformed_dimension(
        sources.recruiters, REGION.build(sources)
    )


def specialty_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count total and Unknown members in the specialty dimension."""
    return SPECIALTY.summary(SPECIALTY.members(SourceTables(spark, source_dir)))


def region_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count total and Unknown members in the region dimension."""
    return REGION.summary(REGION.members(SourceTables(spark, source_dir)))


def recruiter_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count total and Unknown members in the recruiter dimension, and recruiters without a region."""
    return recruiters.summarize_recruiters(
        _build_recruiter_dimension(SourceTables(spark, source_dir))
    )


def specialty_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the first 50 specialties by key."""
    return labels.list_specialties(SPECIALTY.build(SourceTables(spark, source_dir)))


def region_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """List all regions by name, for manual review of spelling variants."""
    return labels.list_regions(REGION.build(SourceTables(spark, source_dir)))


def recruiter_listing(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the first 50 recruiters by name."""
    return recruiters.list_recruiters(
        _build_recruiter_dimension(SourceTables(spark, source_dir))
    )


def region_conformance_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find source regions that would be missing from a dimension built only from campaigns."""
    sources = SourceTables(spark, source_dir)
    return labels.find_unmatched_regions(
        sources, REGION.labels({"dim_campaign": sources.campaigns})
    )


def recruiter_conformance_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find recruiter ids on requisitions and stage events that are missing from the recruiter dimension."""
    sources = SourceTables(spark, source_dir)
    return recruiters.find_unmatched_recruiter_ids(
        sources, recruiters.build_recruiter_members(sources.recruiters)
    )


def candidate_dimension_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Look up the surrogate keys for each candidate row's free-text region and specialty."""
    sources = SourceTables(spark, source_dir)
    dim_region, dim_specialty = run_concurrently(
        spark, lambda dimension: dimension.build(sources), [REGION, SPECIALTY]
    )
    return labels.lookup_candidate_keys(sources.candidates, dim_region, dim_specialty)


def label_variant_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster near-duplicate region spellings and propose the most frequent in each cluster as canonical."""
    return variants.cluster_region_variants(SourceTables(spark, source_dir))


def label_synonym_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    """Map free-text specialties to the campaign taxonomy, resolving abbreviations, typos and lists."""
    return synonyms.match_specialty_synonyms(SourceTables(spark, source_dir))
