"""Detect the distinct schemas among a table's Parquet files by reading only their footers."""

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyarrow import fs, parquet
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def sample_file_per_schema(
    spark: SparkSession, files_by_table: Mapping[str, Sequence[str]]
) -> list[tuple[str, str]]:
    """Return one (table, file URI) pair for each distinct schema among a table's files.

    Footers are read on the executors. A file that PyArrow cannot open (corrupt, or on storage only Spark
    can access) is treated as having a unique schema, so it is always included in the sample.
    """

    def add_schema_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def get_fingerprint(uri: str) -> str:
            try:
                filesystem, path = fs.FileSystem.from_uri(
                    uri.replace("s3a://", "s3://", 1)
                )
                footer = parquet.read_metadata(path, filesystem=filesystem)
            except (OSError, pa.ArrowException):
                return uri
            columns = [
                (column.path, column.physical_type, str(column.logical_type))
                for column in footer.schema
            ]
            return repr(
                (
                    columns,
                    (footer.metadata or {}).get(
                        b"org.apache.spark.sql.parquet.row.metadata"
                    ),
                )
            )

        for batch in batches:
            yield batch.append_column(
                "layout",
                pa.array(map(get_fingerprint, batch["file"].to_pylist()), pa.string()),
            )

    samples = [
        (table, uris[0]) for table, uris in files_by_table.items() if len(uris) == 1
    ]
    part_files = [
        {"table": table, "file": uri}
        for table, uris in files_by_table.items()
        if len(uris) > 1
        for uri in uris
    ]
    if part_files:
        files_df = spark.createDataFrame(pa.Table.from_pylist(part_files))
        fingerprints = files_df.mapInArrow(
            add_schema_fingerprints, "table string, file string, layout string"
        )
        samples += map(
            tuple,
            fingerprints.groupBy("table", "layout")
            .agg(F.min("file"))
            .drop("layout")
            .collect(),
        )
    return sorted(samples)
