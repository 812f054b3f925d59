"""Propose canonical names for region spelling variants that remain distinct after conforming."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, regexp_replace, struct

from hirelens.dimensions.labels import REGION
from hirelens.operators.graphs import connected_components
from hirelens.operators.joins import lookup_join
from hirelens.operators.similarity import find_similar_text_edges
from hirelens.runtime import materialize
from hirelens.sources.tables import Tables

# In shorter strings, an edit distance of two is more likely a different word than a typo.
MIN_FUZZY_MATCH_LENGTH = 5


def cluster_region_variants(tables: Tables) -> DataFrame:
    """Return each region label with its row count, its cluster's most frequent label, and the cluster size.

    Labels are linked if they are within edit distance two after stripping a trailing REGION.
    Clusters are the connected components of the resulting graph.
    """
    label_col = REGION.upper_name
    stem = regexp_replace(label_col, r" REGION\z", "")
    labels = materialize(
        REGION.labels(tables).select(
            col(label_col).alias("label"), "row_count", stem.alias("node")
        )
    )
    stems = (
        labels.select(col("node").alias("text"))
        .filter(length("text") >= MIN_FUZZY_MATCH_LENGTH)
        .distinct()
    )

    components = connected_components(find_similar_text_edges(stems))
    members = labels.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    most_frequent = F.min(struct(-col("row_count"), "label")).label
    clusters = members.groupBy("root").agg(
        most_frequent.alias("canonical_label"), count("*").alias("cluster_labels")
    )
    return lookup_join(members, clusters, "root").select(
        "label", "row_count", "canonical_label", "cluster_labels"
    )
