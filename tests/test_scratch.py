"""Scratch files are written to the shared folder without affecting its other contents."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from playlake.session import default_settings
from playlake.sources.scratch import (
    SHARED_FOLDER_SETTING,
    brief_copy,
    materialize,
    get_shared_folder,
)


def make_stub_session(master: str, settings: dict[str, str]) -> SimpleNamespace:
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_shared_folder_is_read_from_spark_conf():
    assert (
        get_shared_folder(
            make_stub_session("yarn", {SHARED_FOLDER_SETTING: "hdfs:///work"})
        )
        == "hdfs:///work"
    )


def test_only_local_session_falls_back_to_temp_folder():
    assert get_shared_folder(make_stub_session("local[2]", {})).startswith("file:")
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(make_stub_session("yarn", {}))


def test_temporary_copy_deletes_only_its_own_files(spark):
    def get_input_paths(df) -> list[Path]:
        return [Path(uri.removeprefix("file://")) for uri in df.inputFiles()]

    materialized_df = materialize(spark.range(10))
    with brief_copy(materialized_df) as temp_df:
        temp_paths = get_input_paths(temp_df)
        assert temp_df.count() == 10

    assert temp_paths and not any(path.exists() for path in temp_paths)
    assert all(
        path.is_relative_to(get_shared_folder(spark).removeprefix("file:"))
        for path in get_input_paths(materialized_df)
    )
    assert materialized_df.count() == 10


def test_default_settings_do_not_override_user_settings(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    original_value = spark.conf.get(configured_key)
    with default_settings(spark, {configured_key: "3", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            original_value,
            "5",
        )
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key, None)) == (
        original_value,
        None,
    )
