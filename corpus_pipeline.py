"""Turn raw documents into packed training sequences: filter, deduplicate, mask PII and pack.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes a SparkSession, the output of the previous stage, and the corpus directory.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from hirelens.files import Location
from hirelens.llm import jaccard, packing, pii, quality, toxicity
from hirelens.llm.frames import unique_column_name
from hirelens.llm.queries import read_table, toxicity_model
from hirelens.runtime import shared_folder
from hirelens.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the corpus labels.

    Classification uses only the text, so null and empty texts are kept and duplicate rows get the same result.
    """
    return toxicity.drop_toxic_documents(docs, toxicity_model(spark, sf_dir))


def remove_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, and all documents from sources where most fail.

    Null and empty texts are dropped as too short. Documents without a source skip the source-level check.
    """
    return quality.drop_low_quality_documents(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row per near-duplicate cluster, choosing the smallest id.

    Null and blank texts never match and are kept. Null ids sort last.
    """
    return jaccard.drop_near_duplicates(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags such as `[EMAIL]`, and recompute `n_chars` where the text changed.

    No rows are dropped. Rows without PII, including null and empty texts, are unchanged.
    """
    original_col = unique_column_name(docs, "original")
    masked = pii.redact(docs.withColumn(original_col, col("text")))
    n_chars = when(col("text") != col(original_col), length("text")).otherwise(
        col("n_chars")
    )
    return masked.withColumn("n_chars", n_chars).drop(original_col)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 1024-token sequence.

    All rows are packed, including duplicates. A null or empty text yields only the end-of-document token.
    """
    return packing.pack_pieces(
        packing.tokenize_and_split(docs).withColumn("ids_crc32", crc32("ids"))
    )


# All stages but the last preserve their input columns, including any extra ones. Empty input gives empty output.
STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_poor),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in a corpus directory and return the packed chunks.

    Each stage is checkpointed to Parquet, so losing an executor recomputes at most part of one stage.
    If `output` is set, each stage's result is kept there under the stage name. Existing results are never overwritten.
    """
    output_dir = (
        Location(spark, output) if output else shared_folder(spark).scratch_child()
    )
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet((output_dir / name).uri)
        docs = spark.read.parquet((output_dir / name).uri)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder for the result of each stage")
    args = parser.parse_args()
    run(build_session(), args.corpus, args.output)


if __name__ == "__main__":
    main()
