"""Corpus preprocessing pipeline: toxicity and language filtering, deduplication, decontamination and tokenization.

Each stage takes the SparkSession, the previous stage's output, and the directory containing the reference tables.
Stages pass through extra columns, return empty output for empty input, and treat duplicate rows identically until
deduplication.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from moodtide.llm.batches import configure_small_batches
from moodtide.llm.decontamination import Benchmark
from moodtide.llm.language_id import fit_language_identifier
from moodtide.llm.near_dedup import drop_near_duplicates
from moodtide.llm.pieces import PieceModel
from moodtide.llm.scratch import Scratch, materialize, temporary_name
from moodtide.llm.toxicity import fit_toxicity
from moodtide.session import get_session
from moodtide.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon fitted on ``labels``. Documents with null or empty text are kept."""
    return fit_toxicity(docs, read_table(spark, sf_dir, "labels")).drop_toxic(
        configure_small_batches(docs)
    )


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or, when ``lang`` has language labels, match none of those languages."""
    return fit_language_identifier(docs).keep(configure_small_batches(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents linked by 80% five-word shingle overlap, keeping one row per cluster (the lowest id)."""
    return drop_near_duplicates(docs)


def cut_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages found in ``benchmark`` and update ``n_chars``. Drop documents that are mostly contaminated."""
    original_length_col = temporary_name("length")
    benchmark = Benchmark(read_table(spark, sf_dir, "benchmark"))
    cleaned = benchmark.remove_from(
        configure_small_batches(docs).withColumn(original_length_col, length("text"))
    )
    n_chars = when(
        length("text") != col(original_length_col), length("text")
    ).otherwise(col("n_chars"))
    return cleaned.withColumn("n_chars", n_chars).drop(original_length_col)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with SentencePiece ``ids`` and ``n_tokens``. Null or empty text produces no tokens."""
    encoded = PieceModel.load(spark).encode(configure_small_batches(docs))
    return encoded.drop("text").withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("near_dedup", keep_one_per_group),
    ("decontamination", cut_test_items),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in shared scratch storage."""
    *filters, (last_name, last_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with Scratch(spark, "corpus-pipeline") as scratch:
        for _, stage in filters:
            docs = scratch.store(stage(spark, docs, sf_dir))
        return materialize(last_stage(spark, docs, sf_dir), last_name)


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    arguments = parser.parse_args()
    run(get_session("corpus-pipeline"), arguments.data_dir).write.parquet(
        arguments.output
    )
