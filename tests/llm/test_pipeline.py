"""Corpus pipeline tests. The corpus is synthetic, including its one toxic word."""

import random
from collections import Counter

import corpus_pipeline
from spendlens.llm.recipe import read_table
from spendlens.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents,
    generate_text,
    with_clashing_columns,
)

VOCABULARY = generate_text(300, 0).split()
BENCHMARK_ITEM = generate_text(30, 1)


def generate_article(seed: int, num_words: int = 60) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


def write_documents(spark, data_dir, rows, labels) -> str:
    make_documents(spark, rows, "lang", "source").write.parquet(
        str(data_dir / "documents.parquet")
    )
    spark.createDataFrame(labels, "doc_id long, toxic long").write.parquet(
        str(data_dir / "labels.parquet")
    )
    spark.createDataFrame(
        [(0, BENCHMARK_ITEM)], "item_id long, text string"
    ).write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    texts = {
        doc_id: generate_article(doc_id) + " zorquz" * (doc_id < 30)
        for doc_id in range(120)
    }
    texts |= {
        200: generate_article(200, 100_000),
        201: generate_article(200, 100_000) + " again",
        202: texts[50],
        203: f"{generate_article(203)} {BENCHMARK_ITEM}",
    }
    rows = [
        (doc_id, text, ("en", "de")[doc_id % 2], f"src{doc_id % 5}")
        for doc_id, text in texts.items()
    ] + EDGE_CASE_ROWS
    data_dir = write_documents(
        spark, tmp_path, rows, [(doc_id, int(doc_id < 30)) for doc_id in range(5, 110)]
    )

    docs_df = with_clashing_columns(read_table(spark, data_dir, "documents"))
    input_columns = docs_df.columns
    id_counts_by_stage = [Counter(row[0] for row in rows)]
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialize(stage(spark, docs_df, data_dir))
        id_counts_by_stage.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )
    raw, non_toxic, deduplicated, decontaminated, mixed, sharded = id_counts_by_stage
    assert set(raw - non_toxic) == set(range(30))
    assert non_toxic - deduplicated == Counter([201, 202, 902, 903, 904])
    assert set(deduplicated - decontaminated) == {203}
    assert set(mixed) < set(decontaminated) and max(mixed.values()) == 2
    assert sharded == mixed
    assert docs_df.columns == [*input_columns, "shard", "slot"]
    assert_columns_preserved(docs_df.collect())


def test_handles_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_documents(spark, tmp_path, [], [])).collect()
        == []
    )


def test_cli_reuses_stage_output_from_work_dir(spark, tmp_path, monkeypatch, capsys):
    data_dir = write_documents(
        spark, tmp_path, [(1, generate_article(1), "en", "src0")], []
    )
    for output, stage in (("first", corpus_pipeline.place_on_shards), ("second", None)):
        monkeypatch.setattr(corpus_pipeline, "STAGES", [("sharding", stage)])
        corpus_pipeline.main(
            [
                "--data",
                data_dir,
                "--work",
                f"{data_dir}/work",
                "--output",
                f"{data_dir}/{output}",
            ]
        )
        assert spark.read.parquet(f"{data_dir}/{output}").select(
            "doc_id", "slot"
        ).collect() == [(1, 0)]
        assert capsys.readouterr().out == "sharding: 1 rows\n"


def test_cli_writes_shards(spark, tmp_path):
    data_dir = write_documents(
        spark,
        tmp_path,
        [(1, generate_article(1), "en", "src0"), (2, BENCHMARK_ITEM, "en", "src0")],
        [],
    )
    corpus_pipeline.main(["--data", data_dir, "--output", f"{data_dir}/shards"])
    assert spark.read.parquet(f"{data_dir}/shards").select(
        "doc_id", "slot"
    ).collect() == [(1, 0)]
