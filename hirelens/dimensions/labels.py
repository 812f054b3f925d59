"""Dimensions whose members are the distinct labels found in several source columns.

Candidates enter labels as free text, so these dimensions grow with the data. Surrogate keys are
assigned in parallel, and joins do not assume that the dimensions are small.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, desc, lit, upper, when

from hirelens.functions.text import UNKNOWN_LABEL, label, label_or_unknown, trim_to_null
from hirelens.operators.frames import create_literal_df, union_by_name
from hirelens.operators.joins import lookup_join
from hirelens.operators.ranking import with_row_number
from hirelens.sources.tables import Tables


def value_counts(tables: Tables, fields: Iterable[str]) -> DataFrame:
    """Count rows per `source_field` and trimmed, non-empty `value`, for fields given as table.column.

    A field name may be followed by a note. Fields whose table is not in `tables` are skipped.
    """
    parsed_fields = [(field, *field.split()[0].split(".")) for field in fields]
    values = union_by_name(
        *(
            tables[table].select(
                lit(field).alias("source_field"), trim_to_null(column).alias("value")
            )
            for field, table, column in parsed_fields
            if table in tables
        )
    )
    return (
        values.dropna()
        .groupBy("source_field", "value")
        .agg(count("*").alias("row_count"))
    )


@dataclass(frozen=True)
class LabelDimension:
    """A label dimension, defined by its subject and source fields."""

    subject: str
    fields: tuple[str, ...]
    unknown_note: str

    @property
    def key(self) -> str:
        """The name of the surrogate key column."""
        return f"{self.subject}_key"

    @property
    def name(self) -> str:
        """The name of the display column, which holds one of the member's source spellings."""
        return f"{self.subject}_name"

    @property
    def upper_name(self) -> str:
        """The name of the upper-cased label column used as the join key."""
        return f"{self.subject}_name_upper"

    def labels(self, tables: Tables) -> DataFrame:
        """Return one row per distinct label, with its minimum spelling and source field, and total `row_count`."""
        spelling_counts = value_counts(tables, self.fields)
        return spelling_counts.groupBy(upper("value").alias(self.upper_name)).agg(
            F.min("value").alias(self.name),
            F.min("source_field").alias("source_notes"),
            F.sum("row_count").alias("row_count"),
        )

    def members(self, tables: Tables) -> DataFrame:
        """Return the distinct labels plus the Unknown member, without surrogate keys."""
        source_members = (
            self.labels(tables).drop("row_count").withColumn("is_unknown", lit(False))
        )
        unknown_member = {
            self.name: UNKNOWN_LABEL,
            self.upper_name: UNKNOWN_LABEL.upper(),
            "is_unknown": True,
            "source_notes": self.unknown_note,
        }
        return union_by_name(
            source_members,
            create_literal_df(source_members.sparkSession, [unknown_member]),
        )

    def build(self, tables: Tables) -> DataFrame:
        """Build the full dimension: labels keyed 1 to N in code point order, then the Unknown member.

        A literal "Unknown" source label becomes a regular member, separate from the `is_unknown` row.
        """
        return self._numbered(self.members(tables))

    def additions(self, tables: Tables, dimension: DataFrame) -> DataFrame:
        """Return members missing from `dimension`, keyed after its maximum key so existing keys stay stable."""
        new_members = self.members(tables).join(
            dimension, [self.upper_name, "is_unknown"], "left_anti"
        )
        max_key = dimension.agg(coalesce(F.max(self.key), lit(0))).scalar()
        return self._numbered(new_members).withColumn(self.key, col(self.key) + max_key)

    def with_key(self, df: DataFrame, dimension: DataFrame) -> DataFrame:
        """Add the surrogate key for the label in the column named by `subject`, or null if unmatched.

        All other labels are upper-cased, so "Unknown" can only match the `is_unknown` row.
        """
        join_key = when(col("is_unknown"), UNKNOWN_LABEL).otherwise(
            col(self.upper_name)
        )
        return lookup_join(
            df, dimension.select(join_key.alias(self.subject), self.key), self.subject
        )

    def summary(self, dimension: DataFrame) -> DataFrame:
        """Count all members and the `is_unknown` rows, of which there should be exactly one."""
        return dimension.agg(
            count("*").alias(f"{self.subject}_count"),
            count_if("is_unknown").alias("unknown_rows"),
        )

    def _numbered(self, members: DataFrame) -> DataFrame:
        return with_row_number(
            members, ["is_unknown", self.upper_name], self.key
        ).select(
            col(self.key).cast("int"),
            self.name,
            self.upper_name,
            "is_unknown",
            "source_notes",
        )


# The `fields` and `unknown_note` strings are published verbatim in source_notes.
SPECIALTY = LabelDimension(
    "specialty",
    fields=(
        "dim_campaign.target_specialty",
        "dim_recruiter.team_specialty_focus",
        "dim_role.specialty",
        "fact_candidate.primary_specialty",
    ),
    unknown_note="System row for NULL/unmapped specialties",
)

REGION = LabelDimension(
    "region",
    fields=(
        "dim_campaign.region",
        "dim_date.region (table non-viable; region only)",
        "dim_facility.region",
        "dim_recruiter.region",
        "fact_candidate.region",
    ),
    unknown_note="System row for NULL/unmapped regions",
)

_CHECKED_REGION_FIELDS = (
    "dim_facility.region",
    "dim_recruiter.region",
    "fact_candidate.region",
)


def find_unmatched_regions(tables: Tables, dim_region: DataFrame) -> DataFrame:
    """Return facility, recruiter and candidate regions missing from `dim_region`, most frequent first."""
    spelling_counts = value_counts(tables, _CHECKED_REGION_FIELDS)
    grouped = spelling_counts.groupBy(
        "source_field", upper("value").alias("region_value")
    )
    known_regions = dim_region.select(col(REGION.upper_name).alias("region_value"))
    unmatched = grouped.agg(F.sum("row_count").alias("row_count")).join(
        known_regions, "region_value", "left_anti"
    )
    return unmatched.select("source_field", "region_value", "row_count").orderBy(
        desc("row_count"), "region_value"
    )


def list_specialties(dim_specialty: DataFrame, limit: int = 50) -> DataFrame:
    """Return the first `limit` specialties, ordered by surrogate key."""
    return dim_specialty.orderBy(SPECIALTY.key).limit(limit)


def list_regions(dim_region: DataFrame) -> DataFrame:
    """Return all regions ordered by name, with the Unknown member last."""
    return dim_region.drop(REGION.upper_name).orderBy("is_unknown", REGION.name)


def lookup_candidate_keys(
    candidates: DataFrame, dim_region: DataFrame, dim_specialty: DataFrame
) -> DataFrame:
    """Look up each candidate row's region and specialty keys. Missing labels map to the Unknown member."""
    normalized = candidates.select(
        "candidate_id",
        label("region").alias("region"),
        label("primary_specialty").alias("specialty"),
    )
    with_defaults = normalized.select(
        "candidate_id", label_or_unknown("region"), label_or_unknown("specialty")
    )
    with_keys = SPECIALTY.with_key(
        REGION.with_key(with_defaults, dim_region), dim_specialty
    )
    return with_keys.select("candidate_id", REGION.key, SPECIALTY.key)
