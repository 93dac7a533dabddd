"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory. Every stage except the last
preserves the input columns. All stages handle empty input, duplicate rows, and nulls in any column.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tagtable.llm import decontamination, jaccard, packing, secret_scan
from tagtable.llm.corpus import read_table, temp_column_name
from tagtable.llm.language_id import LanguageModel
from tagtable.llm.runtime import write_result
from tagtable.llm.vocabulary import Vocabulary
from tagtable.scratch import passing_steps
from tagtable.session import build_session
from tagtable.sources import files


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop documents that match no known language.

    Null texts and texts with no letters are always dropped. If no document is labelled, all other rows are kept.
    """
    return LanguageModel.fit(docs).keep_identified(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster. Rows with no words or no id are kept."""
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update ``n_chars`` where the length changed. No rows are dropped."""
    original_length_col = temp_column_name(docs, "length")
    vocabulary = Vocabulary.load(spark, secret_scan.VOCABULARY)
    masked = secret_scan.redact_secrets(
        docs.withColumn(original_length_col, length("text")), vocabulary
    )
    n_chars = when(
        length("text") != col(original_length_col), length("text")
    ).otherwise(col("n_chars"))
    return masked.withColumn("n_chars", n_chars).drop(original_length_col)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and return each chunk with its token ``ids`` and sequence position. Null text is treated as empty."""
    return packing.pack_chunks(
        packing.tokenize_and_chunk(docs, Vocabulary.load(spark, packing.VOCABULARY))
    )


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_overlaps),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to the shared directory and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = write_result(spark, partial(stage, spark, docs, sf_dir))
    return docs


def run_resumably(spark: SparkSession, sf_dir: str, stages_dir: str) -> DataFrame:
    """Like ``run``, but checkpoint each stage's output in ``stages_dir`` and skip completed stages.

    Outputs are published atomically, so a failed job can simply be rerun. Use a separate directory for each input.
    """
    docs = read_table(spark, sf_dir, "documents")
    for stage_number, (name, stage) in enumerate(STAGES, start=1):
        path = f"{stages_dir}/{stage_number}-{name}"
        if not files.exists(spark, path):
            with passing_steps(spark):
                files.publish_parquet_once(stage(spark, docs, sf_dir), path)
        docs = spark.read.parquet(path)
    return docs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus for training."
    )
    parser.add_argument(
        "data_dir", help="a folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="a new folder, which gets one Parquet row per training sequence"
    )
    parser.add_argument(
        "--stages-dir",
        help="keep each stage's result here, and resume after the last finished one",
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus-pipeline")
    chunks = (
        run_resumably(spark, args.data_dir, args.stages_dir)
        if args.stages_dir
        else run(spark, args.data_dir)
    )
    packing.assemble_sequences(chunks).write.parquet(args.output)


if __name__ == "__main__":
    main()
