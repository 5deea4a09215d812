from pathlib import Path
from types import SimpleNamespace

import pytest

from askmill import session as session_module
from askmill.parallel import run_concurrently
from askmill.scratch import materialize, new_scratch_folder, scratch_scope
from askmill.session import configure, shuffle_partitions
from askmill.sources.folder import read_source
from askmill.sources.layout import Table
from askmill.sources.schemas import ANSWERS
from askmill.sources.warehouse import round_trip_table


def test_configure_preserves_user_settings(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.parquet.outputTimestampType", "INT96")
    configure(session)
    assert session.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"
    assert session.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"


@pytest.mark.parametrize("owner_chose", [False, True])
def test_shuffle_partitions_scale_with_input_unless_set_by_user(
    spark, awkward_dir, monkeypatch, owner_chose
):
    monkeypatch.setattr(session_module, "INPUT_BYTES_PER_PARTITION", 1)
    monkeypatch.setattr(session_module, "MAX_SHUFFLE_PARTITIONS", 500)
    session = spark.newSession()
    if not owner_chose:
        session.conf.unset("spark.sql.shuffle.partitions")
    read_source(session, awkward_dir, ANSWERS)
    assert shuffle_partitions(session) == (8 if owner_chose else 500)


def test_scratch_scope_cleans_up_only_its_own_data(spark):
    def exists(file: str) -> bool:
        return Path(file.removeprefix("file://")).exists()

    def create_scratch_files() -> list[str]:
        df = round_trip_table(Table("raw", "numbers"), spark.range(5))
        return df.inputFiles() + materialize(spark.range(5)).inputFiles()

    unscoped_files = create_scratch_files()
    database_count = spark.sql("SHOW DATABASES").count()
    with scratch_scope():
        scoped_files = create_scratch_files()
        assert all(map(exists, scoped_files))
    assert all(map(exists, unscoped_files))
    assert not any(map(exists, scoped_files))
    assert spark.sql("SHOW DATABASES").count() == database_count


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf=SimpleNamespace(get=lambda key, default: default),
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_folder(cluster_session, "test")


def test_run_concurrently_raises_after_other_actions_complete(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: counts.append(spark.range(1000).count())]
        )
    assert counts == [1000]
