"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes ``(spark, docs, sf_dir)`` and reads only ``docs``. All stages except the last preserve the input
schema. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from tillsight.llm import byte_bpe, exact_dedup, jaccard_join, language_id, mixing
from tillsight.llm.frames import stored, text_or_empty
from tillsight.llm.tables import read_documents
from tillsight.session import build_session


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit language dictionaries on the labelled documents and drop documents without a confident prediction.

    Null texts and texts without letters are dropped. If no document has a ``lang`` label, all rows are dropped.
    """
    return language_id.filter_identified(docs, language_id.fit_dictionaries(docs))


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Null text is treated as an empty string."""
    return exact_dedup.deduplicate_documents(docs)


def drop_fuzzy_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources with cyclic weights of 5, 2 and 1.

    A document is included twice, once or partially. Documents without words are dropped.
    """
    return mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs)).apply(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids`` (empty for null text) and flag whether they decode back to the text."""
    tokenizer = byte_bpe.Tokenizer(spark)
    return byte_bpe.decode(byte_bpe.encode(docs, tokenizer), tokenizer).select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == text_or_empty().cast("binary")).alias("decodes_to_text"),
    )


STAGES = [
    ("language_id", filter_by_language),
    ("exact_dedup", drop_exact_duplicates),
    ("jaccard_join", drop_fuzzy_duplicates),
    ("source_mix", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and tokenize a corpus."
    )
    parser.add_argument(
        "--data", required=True, help="folder that holds documents.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="new folder for the tokens as Parquet"
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    args = parser.parse_args()
    run(build_session(args.master), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
