"""Build a sharded training set from raw documents: filter, deduplicate, decontaminate, mix and shard.

Every stage accepts nulls, duplicate rows, extra columns and empty input; see its operator for how
each case is handled. All stages except the last preserve the input columns.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spendlens.llm import toxicity
from spendlens.llm.decontamination import drop_contaminated
from spendlens.llm.mixing import sample_mixture_rows
from spendlens.llm.recipe import SHARD_TREE, read_table, training_mixture
from spendlens.llm.resume import run_checkpointed_stages
from spendlens.llm.sharding import assign_shards, write_shards
from spendlens.llm.simhash import drop_near_duplicates
from spendlens.session import job_session
from spendlens.sources.scratch import materialize, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents in ``sf_dir`` and drop the documents it flags."""
    model = toxicity.fit(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the target domain, language and source weights."""
    return sample_mixture_rows(docs, training_mixture())


def place_on_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and ``slot`` to each row."""
    return assign_shards(docs, SHARD_TREE)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
    ("sharding", place_on_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def run_resumably(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Run all stages, resuming from checkpoints in ``work_dir``, and print the row count after each stage."""
    for name, docs in run_checkpointed_stages(
        spark, STAGES, sf_dir, work_dir, side_tables=["labels", "benchmark"]
    ):
        print(f"{name}: {docs.count()} rows")
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Build a sharded training set from a corpus."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="folder with the tables documents, labels and benchmark",
    )
    parser.add_argument("--output", required=True, help="new folder for the shards")
    parser.add_argument(
        "--work",
        help="folder that keeps each stage's result, so that a stopped run can carry on",
    )
    args = parser.parse_args(argv)
    spark = job_session()
    with scratch_scope():
        write_shards(
            (
                run_resumably(spark, args.data, args.work)
                if args.work
                else run(spark, args.data)
            ),
            args.output,
        )


if __name__ == "__main__":
    main()
