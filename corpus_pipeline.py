"""Build training sequences from raw documents: toxicity and quality filtering, deduplication and packing.

Each stage takes the session, the previous stage's output and the snapshot directory. Every stage except the last
preserves its input columns, regardless of their names. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py SNAPSHOT OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sillon import build_session, configure
from sillon.llm.frames import pack_columns
from sillon.llm.quality import evaluate_quality
from sillon.llm.queries import (
    TOXIC_SCORE,
    read_corpus_table,
    train_snapshot_toxicity_model,
    training_sequences,
)
from sillon.llm.simhash import remove_near_duplicates
from sillon.llm.suffix_dedup import remove_repeated_passages
from sillon.llm.toxicity import score_toxicity
from sillon.sources.folders import passing_work, create_work_dir
from sillon.sources.tables import store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the snapshot's labels. Documents with no words are kept."""
    packed_df = docs.select("text", pack_columns(docs.columns, "document"))
    scored_df = score_toxicity(
        packed_df, train_snapshot_toxicity_model(spark, sf_dir), carry=["document"]
    )
    return scored_df.where(F.col("score") < TOXIC_SCORE).select("document.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and outliers within each language and source."""
    configure(spark)
    packed_df = docs.select(
        "text", "lang", "source", pack_columns(docs.columns, "document")
    )
    return (
        evaluate_quality(packed_df, carry=["document"])
        .where("kept")
        .select("document.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash (three-word shingles, Hamming distance <= 3), keeping the smallest id per cluster.

    Null and blank texts form one cluster. Exactly one row per cluster is kept, even if ids are null or duplicated.
    """
    configure(spark)
    return remove_near_duplicates(docs, shingle_words=3, radius=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of at least 100 bytes that duplicate earlier text, and recompute ``n_chars``.

    All rows are kept, even if their entire text is removed. Null text becomes an empty string.
    """
    configure(spark)
    metadata_struct = pack_columns(
        [name for name in docs.columns if name != "text"], "document"
    )
    deduplicated_df = remove_repeated_passages(
        docs.select("doc_id", "text", metadata_struct), carry=["document"]
    )
    updated_columns = {
        "text": F.col("kept_text"),
        "n_chars": F.length("kept_text").cast("long"),
    }
    return deduplicated_df.select(
        *(
            updated_columns.get(name, F.col("document")[name]).alias(name)
            for name in docs.columns
        )
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and split into sequences of power-of-two lengths. Null or empty text yields only the end token."""
    configure(spark)
    return training_sequences(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the snapshot's documents.

    Each stage's output is written to the shared directory and read back, then its temporary tables are cleaned up.
    """
    df = read_corpus_table(spark, sf_dir, "documents")
    work_dir = create_work_dir(spark, "corpus")
    for name, stage in STAGES:
        with passing_work(spark):
            df = store(stage(spark, df, sf_dir), f"{work_dir}/{name}")
    return df


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a snapshot's documents into training sequences."
    )
    parser.add_argument(
        "snapshot", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="new folder for the sequences, with a subfolder for each length"
    )
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.snapshot).write.partitionBy(
        "length"
    ).parquet(args.output)


if __name__ == "__main__":
    main()
