"""Turn a folder of raw documents into token ids for training.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <input> <output>

Each stage receives the full output of the previous stage, read back from Parquet. All stages
except the last preserve the input columns. Every stage returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from feedwell.llm import bpe, decontamination, pii, simhash
from feedwell.llm.corpus import CorpusFolder, in_fold, load_default_vocabulary
from feedwell.llm.language_id import LanguageIdentifier
from feedwell.session import build_session, spill


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no identifiable language, including null text and text with no letters.

    The model is trained on documents labelled in ``lang``; with no labels, all rows are dropped.
    """
    return LanguageIdentifier.fit(docs.where(~in_fold(2, 4))).drop_rejected(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the folder's benchmark. Null text is kept."""
    return decontamination.drop_contaminated(
        docs, CorpusFolder(spark, sf_dir).benchmark()
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type and recompute ``n_chars``. Nulls stay null."""
    return pii.mask_pii(docs).withColumn("n_chars", length("text").cast("long"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``ids``, ``n_tokens`` and ``lossless`` (whether the ids decode to the original text).

    Null text produces no token ids.
    """
    encoded = bpe.encode(docs, load_default_vocabulary(), read_back=True)
    lossless = col("decoded") == coalesce("text", lit(""))
    return encoded.withColumn("lossless", lossless).drop("decoded")


STAGES = [
    ("language_id", keep_clear_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's documents, materializing each result in the shared folder."""
    docs = CorpusFolder(spark, sf_dir).documents()
    for _, stage in STAGES:
        docs = spill(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "input", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.input).write.parquet(arguments.output)
