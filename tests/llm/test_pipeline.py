import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from coursetally.llm.tokens import Vocabulary
from coursetally.operators.evaluation import materialize
from tests.llm import test_packing, test_quality
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_rows, collect_rows

BENCHMARK_ITEM = generate_text(5000, 30)


def write_tables(spark, data_dir, rows, labels, items):
    docs = make_documents_df(spark, rows).withColumn("n_chars", F.length("text"))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    test_quality.labels(spark, labels).write.parquet(f"{data_dir}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    return write_tables(
        spark, data_dir, test_quality.ROWS, test_quality.LABELS, [(1, BENCHMARK_ITEM)]
    )


def test_each_stage_transforms_previous_stage_output(spark, tables):
    # The email address is synthetic.
    input_rows = [
        (1, generate_text(1001)),
        (2, test_quality.make_document_text(1000)),
        (3, generate_text(1001).replace(" ", "\n")),
        (4, f"{generate_text(1002)} {BENCHMARK_ITEM}"),
        (5, f"{generate_text(1003)} jo@example.org"),
    ]
    docs = make_documents_df(spark, input_rows + EDGE_CASE_ROWS).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), expected_ids in zip(
        cleaning_stages, ([1, 3, 4, 5], [1, 4, 5], [1, 5], [1, 5]), strict=True
    ):
        output_df = materialize(stage(spark, docs, tables))
        assert output_df.dtypes == docs.dtypes, name
        assert (
            sorted(
                row[0] for row in output_df.filter("doc_id BETWEEN 1 AND 5").collect()
            )
            == expected_ids
        ), name
        docs = output_df

    masked_text = f"{generate_text(1003)} <EMAIL>"
    assert collect_rows(docs.filter("doc_id = 5").select("text", "n_chars")) == [
        (masked_text, len(masked_text))
    ]
    cleaned_rows = collect_rows(docs.select("doc_id", "text"))
    vocabulary = Vocabulary.from_file("word_bpe_49k.json")
    pieces = pack(spark, docs, tables).select(
        "doc_id", "piece", "start", "length", "ids"
    )
    assert_rows(pieces, test_packing.expected_pieces(cleaned_rows, vocabulary, 2048))


def test_pipeline_packs_high_quality_documents(spark, tables):
    pieces = corpus_pipeline.run(spark, tables).collect()
    assert sorted(row["doc_id"] for row in pieces) == [
        doc_id for doc_id in range(400) if doc_id % 4
    ]
    assert test_packing.count_sequences(pieces, 2048) == -(
        -sum(row["length"] for row in pieces) // 2048
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).collect()
        == []
    )
