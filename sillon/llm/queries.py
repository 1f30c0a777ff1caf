"""Named corpus queries over a snapshot with the tables ``documents``, ``labels`` and ``pages``."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sillon.llm import (
    byte_bpe,
    language_id,
    packing,
    simhash,
    toxicity,
    url_filter,
    warc,
)
from sillon.llm.quality import evaluate_quality
from sillon.llm.suffix_dedup import remove_repeated_passages
from sillon.llm.vocabulary import read_ranks, vocabulary_path
from sillon.session import configure
from sillon.sources.folders import create_work_dir

URL_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}
TOXIC_SCORE = 0.5
END_OF_DOCUMENT_ID = 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a snapshot table. Also applies the library's settings to the session."""
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def _is_in_fold(fold: int, num_folds: int) -> Column:
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def train_snapshot_toxicity_model(
    spark: SparkSession, data_dir: str
) -> toxicity.ToxicityModel:
    """Train a toxicity model on 80% of the snapshot's labels, holding out the rest for evaluation."""
    labels_df = read_corpus_table(spark, data_dir, "labels").where(~_is_in_fold(0, 5))
    return toxicity.train_toxicity_model(
        read_corpus_table(spark, data_dir, "documents"), labels_df
    )


def training_sequences(docs: DataFrame) -> DataFrame:
    """Split documents into sequences of up to 2,048 tokens, with a checksum and packed ``ids`` as the last column.

    Each chunk fills an entire sequence, so its ``offset`` is always 0.
    """
    chunks_df = packing.pack_sequences(
        packing.tokenize(docs, vocabulary_path("byte_bpe_50k.json"), END_OF_DOCUMENT_ID)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    offset = F.lit(0).cast("long").alias("offset")
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        offset,
        "ids",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rules, falling back to a tree model trained on weakly labelled URLs."""
    pages_df = read_corpus_table(spark, data_dir, "pages")
    model = url_filter.train_url_model(
        url_filter.generate_weak_labels(pages_df, URL_RULES)
    )
    return url_filter.filter_urls(pages_df, URL_RULES, model)


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier passages of 100+ bytes, and hash the remaining text."""
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    codec = byte_bpe.ByteBpe(read_ranks(vocabulary_path("byte_bpe_50k.tiktoken")))
    encoded_df = byte_bpe.encode_texts(
        read_corpus_table(spark, data_dir, "documents"), codec
    )
    summary_cols = {
        "n_tokens": F.size("ids").cast("long"),
        "ids_sha256": F.sha2(
            F.array_join(F.col("ids").cast("array<string>"), " "), 256
        ),
    }
    decoded_df = byte_bpe.decode_ids(
        encoded_df.withColumns(summary_cols), codec, carry=["doc_id", *summary_cols]
    )
    return decoded_df.select(
        "doc_id", *summary_cols, F.sha2("decoded", 256).alias("decoded_sha256")
    )


def sequence_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each training sequence to its source document and token range."""
    return training_sequences(read_corpus_table(spark, data_dir, "documents")).drop(
        "ids"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality filter for its language and source."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    scored_df = evaluate_quality(read_corpus_table(spark, data_dir, "documents"))
    return scored_df.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        F.round("distance", 6).alias("distance"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives with deduplicated payloads and list the records. Corrupt records fail the query."""
    archive_dir = create_work_dir(spark, "warc")
    warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), archive_dir, datetime.now(UTC)
    )
    is_valid = F.assert_true(
        F.col("problem").isNull(), F.concat_ws(": ", "archive", "offset", "problem")
    ).isNull()
    records_df = warc.read_archives(spark, archive_dir).where(is_valid)
    return records_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The 25% of documents marked ``held_out`` are excluded from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, 4)
    vocab = read_ranks(vocabulary_path("byte_bpe_multi_50k.tiktoken"))
    predicted_df = language_id.identify_languages(
        docs, language_id.train_language_model(docs.where(~held_out), vocab)
    )
    return predicted_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability. Labels of ``held_out`` documents are excluded from training."""
    model = train_snapshot_toxicity_model(spark, data_dir)
    return toxicity.score_toxicity(
        read_corpus_table(spark, data_dir, "documents"), model
    ).select(
        "doc_id",
        _is_in_fold(0, 5).alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its connected component of near duplicates."""
    groups_df = simhash.find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )
