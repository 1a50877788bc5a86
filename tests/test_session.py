from __future__ import annotations

from contextlib import ExitStack
from pathlib import Path

import pytest

from candlestore import workspace
from candlestore.queries.store import build_features
from candlestore.session import TUNING_SETTINGS, scoped_settings
from candlestore.storage import Storage
from tests.support import make_linear_bars


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path, monkeypatch):
    original_get = spark.conf.get
    monkeypatch.setattr(
        spark.conf,
        "get",
        lambda name, *args: (
            str(tmp_path)
            if name == "spark.checkpoint.dir"
            else original_get(name, *args)
        ),
    )
    materialized_df = workspace.materialize(make_linear_bars(spark, 0, 5))
    assert materialized_df.count() == 5 and all(
        str(tmp_path) in file for file in materialized_df.inputFiles()
    )


def test_checkpoint_dir_is_optional_only_in_local_mode(spark, monkeypatch):
    checkpoint_dirs = []
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "setCheckpointDir", checkpoint_dirs.append)
    assert [workspace.shared_folder(spark)] == checkpoint_dirs and Path(
        checkpoint_dirs[0]
    ).is_dir()

    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(spark)


def test_build_features_leaves_caller_session_config_unchanged(spark, awkward_dir):
    session = spark.newSession()
    original_settings = session.conf.getAll
    assert build_features(session, awkward_dir).count() > 0
    assert session.conf.getAll == original_settings


def test_tuning_defaults_do_not_override_caller_settings(spark):
    session = spark.newSession()
    caller_settings = {"spark.sql.codegen.maxFields": "77"}
    session.conf.set("spark.sql.codegen.maxFields", "77")
    with scoped_settings(session, {}, defaults=TUNING_SETTINGS):
        assert {
            name: session.conf.get(name) for name in TUNING_SETTINGS
        } == TUNING_SETTINGS | caller_settings


def test_scratch_scope_removes_only_its_own_folders(spark, tmp_path):
    existing_folder = workspace.create_scratch_folder(spark, "earlier")
    with workspace.scratch_scope(spark):
        scoped_folder = workspace.create_scratch_folder(spark, "own")
    Storage(spark).remove_scratch_folder(str(tmp_path))
    assert [
        Path(folder).exists() for folder in (existing_folder, scoped_folder, tmp_path)
    ] == [True, False, True]


def test_setting_is_restored_when_last_overlapping_scope_exits(spark):
    name = "spark.sql.shuffle.partitions"
    first_scope = ExitStack()
    second_scope = ExitStack()
    for scope in (first_scope, second_scope):
        scope.enter_context(scoped_settings(spark, {name: "3"}))
    first_scope.close()
    assert spark.conf.get(name) == "3"
    second_scope.close()
    assert spark.conf.get(name) == "8"
