"""Column-level profiling and duplicate table detection."""

from collections import defaultdict
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    least,
    length,
    lit,
    posexplode,
    trim,
    when,
)

from hirelens.functions.numbers import total
from hirelens.functions.text import is_blank
from hirelens.operators.frames import (
    aggregate_to_rows,
    create_literal_df,
    struct_array,
    union_by_name,
)
from hirelens.sources.tables import Tables


def profile_columns(tables: Tables) -> DataFrame:
    """Return row, null and exact distinct counts per column, plus blank, padding and length metrics for strings.

    Each table is scanned once. Pre-aggregating by value handles skew and lets the string
    checks run once per distinct value.
    """
    column_metadata, unpivoted_dfs = [], []
    for table, df in tables.items():
        exploded_df = df.select(
            posexplode(array(*(col(name).cast("string") for name in df.columns)))
        )
        unpivoted_dfs.append(
            exploded_df.select(
                (col("pos") + len(column_metadata)).alias("place"),
                col("col").alias("value"),
            )
        )
        column_metadata += [
            {"table_name": table, "column_name": n, "is_text": t == "string"}
            for n, t in df.dtypes
        ]

    # Add a placeholder row with a null count per column so that empty tables still appear in the report.
    placeholders = create_literal_df(
        unpivoted_dfs[0].sparkSession,
        ({"place": i} for i in range(len(column_metadata))),
    )
    per_column = union_by_name(
        union_by_name(*unpivoted_dfs).groupBy("place", "value").count(), placeholders
    ).groupBy("place")
    value = col("value")
    metrics_df = per_column.agg(
        struct_array(column_metadata)[col("place")].alias("column"),
        total("count").alias("total_rows"),
        total("count", value.isNull()).alias("null_rows"),
        count(value).alias("distinct_values"),
        total("count", is_blank(value)).alias("blank_rows"),
        total("count", ~is_blank(value) & (trim(value) != value)).alias("padded_rows"),
        F.max(length(value)).alias("max_length"),
    )
    string_metrics = ("blank_rows", "padded_rows", "max_length")
    return metrics_df.select(
        "column.table_name",
        "column.column_name",
        "total_rows",
        "null_rows",
        "distinct_values",
        *(
            when(col("column.is_text"), col(name)).alias(name)
            for name in string_metrics
        ),
    )


def table_copies(tables: Tables) -> DataFrame:
    """Compare each pair of tables with the same column names to detect a table loaded from the wrong file.

    Tables are compared as multisets of full rows, using null-safe equality.
    """
    tables_by_columns = defaultdict(list)
    for name in sorted(tables):
        tables_by_columns[tuple(sorted(tables[name].columns))].append(name)

    def compare_tables(columns: tuple[str, ...], names: list[str]) -> DataFrame:
        tagged_df = union_by_name(
            *(tables[name].withColumn("_table", lit(name)) for name in names)
        )
        counts_df = tagged_df.groupBy(*columns).agg(
            *(count_if(col("_table") == n).alias(f"_{n}") for n in names)
        )
        return aggregate_to_rows(
            counts_df,
            (
                _comparison_metrics(left, right)
                for left, right in combinations(names, 2)
            ),
        )

    comparison_dfs = [
        compare_tables(columns, names)
        for columns, names in tables_by_columns.items()
        if len(names) > 1
    ]
    if not comparison_dfs:
        spark = next(iter(tables.values())).sparkSession
        counts_schema = (
            "shared_rows bigint, left_only_rows bigint, right_only_rows bigint"
        )
        comparison_dfs = [
            spark.createDataFrame(
                [], f"left_table string, right_table string, {counts_schema}"
            )
        ]
    return union_by_name(*comparison_dfs).withColumn(
        "is_copy", col("left_only_rows") + col("right_only_rows") == 0
    )


def _comparison_metrics(left: str, right: str) -> dict:
    shared_count = least(f"_{left}", f"_{right}")
    return {
        "left_table": left,
        "right_table": right,
        "shared_rows": total(shared_count),
        "left_only_rows": total(col(f"_{left}") - shared_count),
        "right_only_rows": total(col(f"_{right}") - shared_count),
    }
