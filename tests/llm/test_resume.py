import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from spendlens.llm.resume import run_checkpointed_stages
from spendlens.sources.scratch import materialize


def test_resume_skips_completed_stages_unless_input_changes(spark, tmp_path):
    for table in ("documents", "labels"):
        spark.range(10, numPartitions=1).toDF("doc_id").write.parquet(
            str(tmp_path / f"{table}.parquet")
        )
    executed_stages = []

    def make_filter_stage(name, condition):
        def stage(spark, docs, data_dir):
            executed_stages.append(name)
            return materialize(docs).filter(condition)

        return name, stage

    def run(*stages) -> dict[str, list[int]]:
        executed_stages.clear()
        results = run_checkpointed_stages(
            spark, stages, str(tmp_path), str(tmp_path / "work"), ["labels"]
        )
        return {
            name: sorted(row.doc_id for row in docs.collect()) for name, docs in results
        }

    even_stage = make_filter_stage("even", "doc_id % 2 = 0")
    small_stage = make_filter_stage("small", "doc_id < 5")
    with pytest.raises(PySparkException, match="stopped"):
        run(
            even_stage,
            make_filter_stage(
                "small", F.assert_true(F.col("doc_id") < 4, "stopped").isNull()
            ),
        )

    expected = {"even": [0, 2, 4, 6, 8], "small": [0, 2, 4]}
    assert (run(even_stage, small_stage), executed_stages) == (expected, ["small"])
    assert (run(even_stage, small_stage), executed_stages) == (expected, [])
    assert run(small_stage) == {"small": [0, 1, 2, 3, 4]}

    (labels_file,) = (tmp_path / "labels.parquet").glob("part-*")
    os.utime(labels_file, (1, 1))
    assert (run(even_stage, small_stage), executed_stages) == (
        expected,
        ["even", "small"],
    )
