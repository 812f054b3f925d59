"""Key uniqueness and referential integrity checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    least,
    lit,
    when,
    xxhash64,
)

from hirelens.functions.conditions import all_not_null
from hirelens.functions.numbers import MONEY, HLL_PRECISION_BITS, total
from hirelens.functions.rules import BUSINESS_EVENT_KEY
from hirelens.functions.text import is_blank, is_missing
from hirelens.operators.frames import (
    aggregate_to_rows,
    create_literal_df,
    struct_array,
    find_duplicate_keys,
    union_by_name,
)
from hirelens.operators.joins import lookup_join
from hirelens.operators.skew import ROWS_PER_BUCKET
from hirelens.runtime import materialize, get_shuffle_partitions
from hirelens.sources.schemas import JOB_BOARD_KEY, KEYS, RELATIONSHIPS, Relationship
from hirelens.sources.tables import Tables


def check_key_quality(tables: Tables) -> DataFrame:
    """Count null keys, blank keys and excess duplicate rows for each table with a single-column primary key.

    Keys are compared exactly. Null keys never count as duplicates, but repeated blank keys do.
    """
    primary_keys = {name: key for name, key in KEYS.items() if name in tables}
    keys_df = union_by_name(
        *(
            tables[name].select(lit(i).alias("place"), col(key).alias("key"))
            for i, (name, key) in enumerate(primary_keys.items())
        )
    )
    # Add a placeholder row with a null count per table so that empty tables still appear in the report.
    placeholders = create_literal_df(
        keys_df.sparkSession, ({"place": i} for i in range(len(primary_keys)))
    )
    per_table = union_by_name(
        keys_df.groupBy("place", "key").count(), placeholders
    ).groupBy("place")
    return per_table.agg(
        lit(list(primary_keys))[col("place")].alias("table_name"),
        lit(list(primary_keys.values()))[col("place")].alias("pk_column"),
        total("count").alias("total_rows"),
        total("count", col("key").isNull()).alias("null_pk"),
        total("count", is_blank("key")).alias("blank_pk"),
        total(col("count") - 1, col("key").isNotNull()).alias("duplicate_pk"),
    ).drop("place")


def check_composite_key_quality(
    df: DataFrame, table_name: str, key_columns: Sequence[str]
) -> DataFrame:
    """Return a single row counting incomplete keys and excess duplicates, matching null strings to empty ones."""
    dtypes = dict(df.dtypes)
    key_exprs = [
        coalesce(name, lit("")) if dtypes[name] == "string" else col(name)
        for name in key_columns
    ]
    per_key = df.groupBy(*key_exprs).agg(
        count("*").alias("rows"),
        count_if(~all_not_null(*key_columns)).alias("incomplete_rows"),
    )
    return per_key.agg(
        lit(table_name).alias("table_name"),
        total("rows").alias("total_rows"),
        total("incomplete_rows").alias("null_in_composite_key"),
        total(col("rows") - 1).alias("duplicate_composite_key"),
    )


def count_key_conflicts(tables: Tables) -> DataFrame:
    """Count, per table and column, duplicate keys with conflicting values and those that differ only by nulls.

    Rows with a missing key are excluded, and only duplicate keys are compared. Conflicts are detected with
    min != max, so partial aggregation reduces a hot key to one row per task before the shuffle.
    """

    def count_table_conflicts(name: str, key: str) -> DataFrame:
        columns = [column for column in tables[name].columns if column != key]
        status_exprs = (
            when(F.min(column) != F.max(column), "conflicting")
            .when(count(column).between(1, count("*") - 1), "fillable")
            .alias(column)
            for column in columns
        )
        duplicates_df = _get_duplicate_key_rows(
            tables[name].filter(~is_missing(key)), key
        )
        per_key = duplicates_df.groupBy(key).agg(
            count("*").alias("_rows"), *status_exprs
        )
        entries = (
            {
                "table_name": name,
                "column_name": column,
                "repeated_keys": count("*"),
                "conflicting_keys": count_if(col(column) == "conflicting"),
                "conflicting_rows": total("_rows", col(column) == "conflicting"),
                "fillable_keys": count_if(col(column) == "fillable"),
            }
            for column in columns
        )
        return aggregate_to_rows(per_key.filter(col("_rows") > 1), entries)

    return union_by_name(
        *(
            count_table_conflicts(name, key)
            for name, key in KEYS.items()
            if name in tables
        )
    )


def _get_duplicate_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Return rows with a duplicate non-null `key`, shuffling only the key column to find them.

    The duplicate keys are materialized first so the join is planned on their actual size: if there are few, the
    join shuffles no other columns. The hottest keys bypass the join, which could send each to a single task.
    """
    duplicate_keys = materialize(find_duplicate_keys(df, key, count_as="_rows"))
    hot_keys = duplicate_keys.filter(col("_rows") > ROWS_PER_BUCKET).orderBy(
        desc("_rows")
    )
    is_hot_key = col(key).isin(
        [row[key] for row in hot_keys.take(get_shuffle_partitions(df.sparkSession))]
    )
    return union_by_name(
        df.filter(is_hot_key),
        lookup_join(
            df.filter(~is_hot_key), duplicate_keys.select(key), key, "left_semi"
        ),
    )


def count_orphans_per_relationship(
    tables: Tables, relationships: Sequence[Relationship]
) -> DataFrame:
    """Return the `orphan_count` per relationship: child rows whose non-null foreign key has no exact parent match.

    Each table is scanned once, and keys from all tables are matched in a single aggregation
    without joins. Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    children = sorted({rel.child for rel in relationships})
    parents = sorted({rel.parent for rel in relationships})

    def unpivot_keys(name: str) -> DataFrame:
        """Return each key value in the table, tagged with the index of its parent table."""
        keys = {
            rel.parent: rel.key
            for rel in relationships
            if name in (rel.child, rel.parent)
        }
        entries = (
            {
                "parent": parents.index(parent),
                "value": col(key),
                "in_parent": parent == name,
            }
            for parent, key in keys.items()
        )
        child_flags = (lit(int(child == name)).alias(child) for child in children)
        return tables[name].select(inline(struct_array(entries)), *child_flags)

    per_key = (
        union_by_name(*map(unpivot_keys, sorted({*children, *parents})))
        .dropna()
        .groupBy("parent", "value")
    )
    key_counts = per_key.agg(
        bool_or("in_parent").alias("has_parent"),
        *(F.sum(child).alias(child) for child in children)
    )
    orphan_metrics = (
        rel._asdict()
        | {"orphan_count": total(rel.child, col("parent") == parents.index(rel.parent))}
        for rel in relationships
    )
    return aggregate_to_rows(key_counts.filter(~col("has_parent")), orphan_metrics)


def count_orphans(tables: Tables) -> DataFrame:
    """Count orphan rows for every relationship between the given tables, including zero counts."""
    relationships = [
        rel for rel in RELATIONSHIPS if rel.child in tables and rel.parent in tables
    ]
    label = format_string("%s -> %s (%s)", "child", "parent", "key")
    counts_df = count_orphans_per_relationship(tables, relationships)
    return counts_df.select(label.alias("tablenames_and_foreign_key"), "orphan_count")


def find_top_duplicate_events(events: DataFrame, limit: int = 50) -> DataFrame:
    """Return the most duplicated stage events, breaking ties by business key."""
    duplicate_keys = find_duplicate_keys(
        events, *BUSINESS_EVENT_KEY, count_as="dup_count"
    )
    return duplicate_keys.orderBy(desc("dup_count"), *BUSINESS_EVENT_KEY).limit(limit)


def find_job_board_duplicates(job_board: DataFrame) -> DataFrame:
    """Return duplicate job-board keys. One version indicates an exact duplicate; more indicate a restatement."""
    versions_df = job_board.groupBy(*job_board.columns).count()
    per_key = versions_df.groupBy(*JOB_BOARD_KEY).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("versions"),
        F.min("spend_usd").alias("min_spend_usd"),
        F.max("spend_usd").alias("max_spend_usd"),
        F.sum(col("spend_usd") * col("count")).cast(MONEY).alias("total_spend_usd"),
    )
    return per_key.filter(col("row_count") > 1)


def estimate_key_cardinality(tables: Tables) -> DataFrame:
    """Return non-null and approximate distinct counts for each ID column in the fact tables.

    Only a small HyperLogLog sketch per column and task is shuffled, so this is a cheap check to run
    before the exact audit.
    """

    def build_metrics(table: str, column: str) -> dict:
        # Hash the values first because HLL sketches ignore empty strings.
        hashed = when(col(column).isNotNull(), xxhash64(column))
        approx_distinct = hll_sketch_estimate(
            hll_sketch_agg(hashed, HLL_PRECISION_BITS)
        )
        return {
            "table_name": table,
            "column_name": column,
            "non_null_rows": count(column),
            "approx_distinct": least(approx_distinct, count(column)),
        }

    return union_by_name(
        *(
            aggregate_to_rows(
                tables[name],
                (
                    build_metrics(name, c)
                    for c in tables[name].columns
                    if c.endswith("_id")
                ),
            )
            for name in tables
            if name.startswith("fact_")
        )
    )
