"""Tests for table namespaces and scratch storage."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.types import LongType

from spendlens.plans.concurrency import run_concurrently
from spendlens.schemas import Field, TableSpec
from spendlens.sources.inputs import Inputs
from spendlens.sources.namespace import Namespace
from spendlens.sources.scratch import (
    materialize,
    materialize_with_stats,
    new_scratch_folder,
    scratch_scope,
)
from tests.support import to_multiset, frame


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_append_resolves_columns_by_name_and_casts_to_table_schema(spark, namespace):
    namespace.append("t", frame(spark, "id long, name string", [(1, "a")]))
    namespace.append("t", frame(spark, "name string, id int", [("b", 2)]))
    namespace.append("t", frame(spark, "id long", [(3,)]))
    assert to_multiset(namespace.table("t")) == to_multiset(
        [(1, "a"), (2, "b"), (3, None)]
    )
    with pytest.raises(ValueError, match="no columns"):
        namespace.append("t", frame(spark, "other long", [(3,)]))


def test_replace_can_read_from_target_table_and_refreshes_views(spark, namespace):
    namespace.replace("t", spark.range(3))
    namespace.publish_view("v", "SELECT 0 AS id")
    namespace.publish_view("v", f"SELECT id FROM {namespace.qualified('t')}")
    assert ids(namespace.table("v")) == [0, 1, 2]
    namespace.replace("t", namespace.table("t").selectExpr("id + 10 AS id"))
    assert ids(namespace.table("v")) == [10, 11, 12]
    namespace.replace(
        "t", namespace.table("t").selectExpr("id * 2 AS id", "'new' AS column")
    )
    namespace.append("t", spark.range(1))
    assert ids(namespace.table("v")) == [0, 20, 22, 24]


def test_failed_replace_preserves_existing_rows(spark, namespace):
    namespace.replace("t", spark.range(3))
    with pytest.raises(Exception, match="lost"):
        namespace.replace(
            "t",
            spark.range(100).selectExpr("if(id = 99, raise_error('lost'), id) AS id"),
        )
    restarted = namespace.reopened()
    assert ids(restarted.table("t")) == [0, 1, 2]
    assert restarted.left_staged("t") is None
    assert ids(restarted.replace("t", spark.range(2))) == [0, 1]


def test_staged_rows_stay_uncommitted_until_superseded_by_later_commit(
    spark, namespace
):
    namespace.stage("t", spark.range(2))
    restarted = namespace.reopened()
    assert not restarted.has_table("t")
    assert ids(restarted.left_staged("t").rows) == [0, 1]
    restarted.replace("t", spark.range(1))
    assert restarted.left_staged("t") is None


def test_snapshot_is_independent_and_never_overwritten(spark, namespace):
    namespace.replace("t", spark.range(2))
    namespace.snapshot("t", "backup")
    namespace.append("t", spark.range(5, 6))
    assert ids(namespace.snapshot("t", "backup")) == [0, 1]


def test_tables_are_recovered_from_files_without_catalog_metadata(spark, tmp_path):
    location = str(tmp_path / "año's books")
    Namespace(spark, "first_catalog", location).replace("t", spark.range(2))
    assert ids(Namespace(spark, "second_catalog", location).table("t")) == [0, 1]


def test_replace_rejects_table_not_owned_by_namespace(spark, namespace):
    spark.range(2).write.saveAsTable(namespace.qualified("theirs"))
    with pytest.raises(ValueError, match="not a table of this namespace"):
        namespace.replace("theirs", spark.range(5))
    assert ids(namespace.table("theirs")) == [0, 1]
    assert not namespace.reopened().has_table("theirs")


def test_rejects_path_traversal_in_table_name(spark, namespace):
    with pytest.raises(ValueError, match="must be a letter"):
        namespace.replace("../elsewhere", spark.range(1))


@pytest.mark.parametrize(
    ("rows", "files", "shuffled"),
    [(200_000, 1, True), (200_000, 4, False), (100, 1, False)],
)
def test_repartitions_only_large_tables_with_too_few_files(
    spark, tmp_path, rows, files, shuffled
):
    spec = TableSpec("numbers", (Field("id", LongType()),))
    spark.range(0, rows, numPartitions=files).selectExpr(
        "xxhash64(id) AS id"
    ).write.parquet(str(tmp_path / "numbers.parquet"))
    inputs = Inputs(spark, str(tmp_path))
    input_df = inputs.read(spec)
    result_df = inputs.spread(spec, input_df)
    assert (result_df is not input_df, result_df.count()) == (shuffled, rows)


def test_scratch_scope_removes_only_folders_created_inside_it(spark):
    def get_scratch_dir(df) -> Path:
        return Path(urlparse(df.inputFiles()[0]).path).parent

    unscoped_dir = get_scratch_dir(materialize(spark.range(1)))
    with scratch_scope():
        (scoped_dir,) = run_concurrently(
            spark, lambda: get_scratch_dir(materialize(spark.range(1)))
        )
        assert scoped_dir.exists()
    assert unscoped_dir.exists() and not scoped_dir.exists()


def test_materialize_with_stats_reports_uncompressed_bytes(spark):
    materialized = materialize_with_stats(
        spark.range(100).selectExpr(
            "repeat('x', 1000) AS text", "array(repeat('y', 1000)) AS nested"
        )
    )
    assert materialized.row_count == 100
    assert 200_000 <= materialized.byte_count <= 220_000


def test_cluster_requires_shared_checkpoint_dir():
    def make_cluster_session(settings):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    assert new_scratch_folder(
        make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"}), "x"
    ).uri.startswith("hdfs:///shared/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(make_cluster_session({}), "x")
