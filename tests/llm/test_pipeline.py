"""Tests for the pipeline on a corpus seeded with one test case per stage. The toxic text is synthetic."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length

import corpus_pipeline
from gistmill.llm.rows import bounded_sample
from gistmill.workspace import materialize_as_parquet
from tests.llm.support import EDGE_CASE_ROWS, documents, with_clashing_columns, words
from tests.support import assert_same_rows

PASSAGE = " ".join(words(60, -1))
ITEM = " ".join(words(15, -2000))
TOXIC, SHORTENED, COPY, NEAR_COPY, LEAK = range(1001, 1006)


def text(doc_id):
    return " ".join(words(80, 10 + doc_id))


def write_corpus(spark, data_dir, rows):
    docs_df = with_clashing_columns(documents(spark, rows)).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels_df = docs_df.filter("doc_id < 100").select(
        "doc_id", col("text").contains("vermin").cast("int").alias("toxic")
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rows = [
        (doc_id, text(doc_id) + " vermin" * (doc_id % 5 == 0)) for doc_id in range(100)
    ] + EDGE_CASE_ROWS
    rows += [
        (1000, f"{text(1000)}\n{PASSAGE}"),
        (SHORTENED, f"{PASSAGE}\n{text(SHORTENED)}"),
        (COPY, text(1)),
    ]
    rows += [
        (TOXIC, f"{text(TOXIC)} vermin"),
        (NEAR_COPY, f"{text(2)} more"),
        (LEAK, f"{text(LEAK)} {ITEM}"),
    ]
    docs_df = write_corpus(spark, tmp_path, rows)
    dropped_ids_by_stage = [{*range(0, 100, 5), TOXIC}, {COPY}, {NEAR_COPY}, {LEAK}]
    for (_, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        output_df = materialize_as_parquet(stage(spark, docs_df, str(tmp_path)))
        assert output_df.dtypes == docs_df.dtypes
        assert_same_rows(
            docs_df.select("doc_id").exceptAll(output_df.select("doc_id")),
            zip(dropped_ids),
        )
        docs_df = output_df
    expected_text = text(SHORTENED)
    assert_same_rows(
        docs_df.filter(col("doc_id") == SHORTENED).select("text", "n_chars"),
        [(expected_text, len(expected_text))],
    )
    mixed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert_same_rows(
        mixed_df.filter("doc_id = 1").select("text", "copy_no"),
        [(text(1), copy_no) for copy_no in (1, 2, 3)],
    )


@pytest.mark.parametrize("rows", [[], [(1, "a single document")]])
def test_end_to_end_on_empty_or_single_document_corpus(spark, tmp_path, rows):
    write_corpus(spark, tmp_path, rows)
    assert_same_rows(
        corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "text"), rows
    )


def test_training_samples_are_bounded_and_deterministic(spark):
    input_df = spark.range(9000).selectExpr(
        "id % 2 as kind", "repeat(string(id div 3), 10) as text"
    )
    sample_df = bounded_sample(input_df, "text", 1500, 10**6, ["kind"])
    assert_same_rows(sample_df.groupBy("kind").count(), [(0, 1500), (1, 1500)])
    assert_same_rows(
        bounded_sample(input_df.repartition(7), "text", 1500, 10**6, ["kind"]),
        sample_df,
    )
    assert (
        900
        < bounded_sample(input_df, "text", 500, 1000)
        .agg(F.sum(length("text")))
        .first()[0]
        <= 1000
    )
