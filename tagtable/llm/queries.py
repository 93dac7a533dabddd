"""Predefined queries that run the corpus operators on a dataset directory with one ``<table>.parquet`` per table.

Where an operator returns text or token ids, the query returns a digest instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from tagtable.llm import (
    decontamination,
    jaccard,
    packing,
    secret_scan,
    sharding,
    substrings,
)
from tagtable.llm.corpus import doc_id, read_table
from tagtable.llm.language_id import LanguageModel
from tagtable.llm.vector_search import ApproximationFile, to_fixed_point
from tagtable.llm.vocabulary import Vocabulary

EMBEDDING_SCALE = 256
QUERY_EVERY = 50
NEIGHBOURS = 5

SHARDS = 24


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as repeats of earlier documents, and a digest of the rest."""
    deduplicated = substrings.remove_repeated_passages(_read_texts(spark, data_dir))
    single_spaced = trim(
        regexp_replace(coalesce("text", lit("")), r"[\t-\r][ \t-\r]*| [ \t-\r]+", " ")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2(single_spaced, 256).alias("kept_sha256")
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    docs = read_table(spark, data_dir, "documents").select(
        doc_id(), "text", "lang", held_out.alias("held_out")
    )
    model = LanguageModel.fit(docs.where(~col("held_out")))
    return model.predict(docs.drop("lang")).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def packed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum of its token ids."""
    chunks = packing.tokenize_and_chunk(
        _read_texts(spark, data_dir), Vocabulary.load(spark, packing.VOCABULARY)
    )
    return packing.pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document overlaps the benchmark, with counts of matching items and overlapping words."""
    return decontamination.contamination_report(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of all secrets in each document, with counts and a digest of the pattern-matched ones.

    A pattern's span covers the full match, so the span of an assignment starts at its keyword.
    """
    vocabulary = Vocabulary.load(spark, secret_scan.VOCABULARY)
    scanned = secret_scan.scan_secrets(
        _read_texts(spark, data_dir), vocabulary, whole_matches=True
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every 50th embedding by fixed-point inner product, excluding self-matches."""
    vector = to_fixed_point(col("embedding"), EMBEDDING_SCALE).alias("vector")
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return ApproximationFile.build(vectors).search(
        vectors.where(col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, identified by the group's minimum document id."""
    return jaccard.find_near_duplicate_groups(_read_texts(spark, data_dir))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards of nearly equal byte size, co-locating identical texts."""
    measured = sharding.measure_documents(_read_texts(spark, data_dir))
    summaries = measured.withColumn(
        "text_crc32", crc32(coalesce("text", lit("")))
    ).drop("text")
    balance_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    sharded = sharding.shard_evenly(summaries, SHARDS)
    return sharded.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select(
        doc_id(), col("text").cast("string")
    )
