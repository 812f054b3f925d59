"""Queries that run each corpus operator with its production settings on a folder of corpus tables.

Where an operator outputs texts, ids or spans, the query returns digests, which are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    col,
    concat_ws,
    crc32,
    lit,
    log2,
    octet_length,
    sha2,
    size,
    transform,
)

from hirelens.llm import (
    bpe,
    embeddings,
    jaccard,
    packing,
    pii,
    quality,
    sharding,
    toxicity,
    urls,
)
from hirelens.llm.frames import text_or_empty
from hirelens.llm.ppm import train_ppm
from hirelens.llm.scoring import score_texts
from hirelens.llm.unigram import train_unigram

NUM_SHARDS = 16
BASIC_PII_KINDS = ("email", "ip", "card", "phone")
BASIC_QUALITY_RULES = ("short", "repeated_phrases")

# Crawl policy, as (verdict, host, path) tuples.
URL_RULES = (
    (urls.BLOCK, "net", "/"),
    (urls.ALLOW, "example.net", "/en/"),
    (urls.BLOCK, "example.com", "/de/"),
    (urls.ALLOW, "org", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `embeddings` or `pages`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document's id hashes to the given fold. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a slot in one of 16 shards of nearly equal byte size."""
    return sharding.assign_shards(_read_texts(spark, folder), NUM_SHARDS).select(
        "doc_id",
        sharding.text_size("text").alias("size"),
        crc32(text_or_empty("text")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count and locate the PII spans in each document."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    return pii.with_spans(_read_texts(spark, folder)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASIC_PII_KINDS
        ),
        sha2(serialize_spans(filter_spans(*BASIC_PII_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def host_quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute quality metrics per document, and flag those that pass both the rules and the host filter."""
    return quality.evaluate_document_quality(
        read_table(spark, folder, "documents")
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        arrays_overlap("failed_rules", lit(list(BASIC_QUALITY_RULES))).alias(
            "base_failed"
        ),
        "kept",
        array_join("failed_rules", ",").alias("failed_rules"),
        "host",
        "host_failure_rate",
        "host_rejected",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a byte-level PPM model and a unigram baseline, both trained on 6/7 of the corpus."""
    documents = _read_texts(spark, folder).withColumn("held_out", _in_fold(2, 7))
    train_documents = documents.filter(~col("held_out"))
    unigram, train_tokens = train_unigram(train_documents)
    return score_texts(
        documents, {"words": unigram, "bytes": train_ppm(train_documents)}
    ).select(
        "doc_id",
        "held_out",
        col("words.n_terms").alias("n_tokens"),
        "words.n_known",
        lit(train_tokens).cast("long").alias("train_tokens"),
        col("words.log10_probability").alias("base_score"),
        col("bytes.log10_probability").alias("score"),
        (-col("bytes.log10_probability") * log2(lit(10)) / col("bytes.n_terms")).alias(
            "bits_per_byte"
        ),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the tokenized documents into 1024-token sequences and return the position of each piece."""
    pieces = packing.tokenize_and_split(_read_texts(spark, folder))
    checksummed_pieces = pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_pieces(checksummed_pieces)


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group vectors with the same label and a cosine similarity of at least 0.98, and pick one per group to keep."""
    return embeddings.find_near_duplicate_vectors(
        read_table(spark, folder, "embeddings")
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document to token ids and decode them back to text."""
    return bpe.round_trip(_read_texts(spark, folder)).select(
        "doc_id",
        (octet_length("ids") / bpe.ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on 4/5 of the labels, holding out the rest for evaluation."""
    return toxicity.train_toxicity(
        _read_texts(spark, folder),
        read_table(spark, folder, "labels").filter(~_in_fold(0, 5)),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity."""
    return toxicity.score_toxicity(
        _read_texts(spark, folder), toxicity_model(spark, folder)
    ).select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page according to the longest rule that matches its URL."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    return urls.apply_url_rules(pages, urls.create_rule_table(spark, URL_RULES)).drop(
        "url"
    )


def shingle_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return jaccard.near_duplicate_groups(_read_texts(spark, folder)).drop("text_digest")
