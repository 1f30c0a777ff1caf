import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sillon.llm.queries import read_corpus_table
from sillon.sources.tables import store
from tests.comparison import records, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, tiny_snapshot, name, stage
):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(1, 60_000)]),
        *[(40, prose(2), None, None)] * 2,
        (None, prose(3)),
    ]
    docs_df = documents(spark, rows).withColumn("n_chars", F.lit(None).cast("long"))
    result_df = stage(spark, docs_df, tiny_snapshot)
    actual = records(result_df)
    ids = [row["doc_id"] for row in actual]
    if name == "packing":
        assert set(ids) == {doc_id for doc_id, *_ in rows}
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert {(row["score"], row["document"]) for row in actual} == {
            ("clash", "clash")
        }
    if name == "toxicity":
        assert {0, 1, 2} <= set(ids)
    elif name == "quality_rules":
        assert sorted(ids, key=str) == [11, 40, 40, None]
    elif name == "simhash_near_dedup":
        assert sorted(ids, key=str) == sorted([0, *range(3, 12), 40, None], key=str)
    elif name == "suffix_array_dedup":
        assert len(ids) == len(rows) and all(
            row["n_chars"] == len(row["text"]) for row in actual
        )
        assert sorted(row["text"] for row in actual if row["doc_id"] == 40) == [
            "",
            prose(2),
        ]
    assert stage(spark, docs_df.limit(0), tiny_snapshot).count() == 0


def test_near_deduplication_uses_text_when_ids_are_duplicated(spark, tiny_snapshot):
    originals = [(n, prose(n)) for n in range(8)] + [
        (50 + n, prose(50 + n)) for n in range(8)
    ]
    duplicates = [(50 + n, prose(n)) for n in range(8)]
    deduplicated_df = corpus_pipeline.drop_near_duplicates(
        spark, documents(spark, duplicates + originals), tiny_snapshot
    )
    assert sorted(collect_tuples(deduplicated_df.select("doc_id", "text"))) == originals


def test_pipeline_applies_every_stage_to_snapshot(spark, snapshot, monkeypatch):
    stage_outputs = []
    monkeypatch.setattr(
        corpus_pipeline,
        "store",
        lambda *args: stage_outputs.append(store(*args)) or stage_outputs[-1],
    )
    sequences_df = corpus_pipeline.run(spark, snapshot)
    non_toxic, high_quality, near_deduped, passage_deduped = (
        dict(collect_tuples(df.select("doc_id", "text"))) for df in stage_outputs[:4]
    )
    labels = collect_tuples(
        read_corpus_table(spark, snapshot, "labels").select(
            "doc_id", "quality", "toxic"
        )
    )

    def retention_rate(retained, ids):
        return sum(doc_id in retained for doc_id in ids) / len(ids)

    assert (
        retention_rate(non_toxic, [doc_id for doc_id, _, toxic in labels if toxic])
        < 0.2
    )
    assert (
        retention_rate(
            high_quality, [doc_id for doc_id, quality, _ in labels if not quality]
        )
        < 0.05
    )
    assert (
        retention_rate(
            high_quality,
            [doc_id for doc_id, quality, toxic in labels if quality and not toxic],
        )
        > 0.9
    )
    assert (
        len(set(near_deduped.values())) == len(near_deduped) < len(high_quality)
        and near_deduped.keys() == passage_deduped.keys()
    )
    assert sum(map(len, passage_deduped.values())) < sum(
        map(len, near_deduped.values())
    )
    token_counts = collect_tuples(
        sequences_df.groupBy("doc_id", "doc_tokens").sum("length")
    )
    assert {
        doc_id
        for doc_id, doc_tokens, packed_tokens in token_counts
        if doc_tokens == packed_tokens
    } == passage_deduped.keys()
