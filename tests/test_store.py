"""Tests for the table store and the scratch folder."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from onefold.model import Table
from onefold.sources.scratch import (
    scratch_scope,
    get_checkpoint_folder,
    stage,
    stage_result,
)
from onefold.sources.store import SourceChangedError, TableStore, open_or_clone_store
from tests.support import create_df, write_parquet_records

NOTES = Table("notes", {"id": "bigint", "text": "string"}, ("id",))


def notes(spark, text_by_id):
    return create_df(
        spark,
        NOTES,
        [{"id": note_id, "text": text} for note_id, text in text_by_id.items()],
    )


def test_changes_are_visible_only_after_commit_and_old_versions_stay_readable(
    spark, tmp_path
):
    writer = TableStore(spark, str(tmp_path))
    for version in range(1, 6):
        writer.merge(NOTES, notes(spark, {version: "x"}))
        assert TableStore(spark, str(tmp_path)).read(NOTES).count() == version - 1
        writer.commit()
    assert TableStore(spark, str(tmp_path), version=2).read(NOTES).count() == 2


def test_log_is_append_only_and_read_run_prunes_partitions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    files = set()
    for note_id, run_id in enumerate([1, 2, 2, 3]):
        store.append(NOTES, notes(spark, {note_id: "x"}), run_id)
        assert files < (files := set(store.read(NOTES).inputFiles()))
    assert sorted(store.read_run(NOTES, 2).collect()) == [(1, "x"), (2, "x")]
    assert {
        Path(file).parents[1].name for file in store.read_run(NOTES, 2).inputFiles()
    } == {"run=2"}
    assert store.read(NOTES).columns == NOTES.columns and store.read(NOTES).count() == 4


def test_conflicting_commit_is_rejected(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    first_writer.notes["by"] = "first"
    first_writer.commit()
    with pytest.raises(FileExistsError):
        second_writer.commit()
    assert TableStore(spark, str(tmp_path)).notes == {"by": "first"}


def test_merge_upserts_and_deletes_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    store.replace(NOTES, notes(spark, {1: "a", 2: "b", 3: "c"}))
    store.merge(
        NOTES,
        notes(spark, {1: None, 4: "d"}),
        removed_keys=notes(spark, {1: None, 2: None}),
    )
    store.merge(NOTES, notes(spark, {2: "again"}), removed_keys=notes(spark, {4: None}))
    assert sorted(store.read(NOTES).collect()) == [(1, None), (2, "again"), (3, "c")]
    store.merge(NOTES, notes(spark, {3: "new"}))
    assert sorted(store.read(NOTES).collect()) == [(1, None), (2, "again"), (3, "new")]
    assert len({Path(file).parent for file in store.read(NOTES).inputFiles()}) == 1


def test_reading_clone_raises_if_source_file_changed(spark, tmp_path):
    write_parquet_records(
        tmp_path / "origin" / "notes.parquet", NOTES, [{"id": 1, "text": "a"}]
    )
    open_or_clone_store(
        spark, str(tmp_path / "origin"), str(tmp_path / "copy"), [NOTES]
    )
    open_or_clone_store(
        spark, str(tmp_path / "copy"), str(tmp_path / "second"), [NOTES]
    )
    write_parquet_records(
        tmp_path / "origin" / "notes.parquet",
        NOTES,
        [{"id": 1, "text": "a"}, {"id": 77, "text": "other"}],
    )
    for folder in ("copy", "second"):
        with pytest.raises(SourceChangedError, match="notes.parquet has changed"):
            TableStore(spark, str(tmp_path / folder)).read(NOTES)


def test_stage_result_deletes_intermediate_files(spark):
    intermediate_dfs = []

    def build_result():
        intermediate_dfs.append(stage(spark.range(3), "step"))
        return intermediate_dfs[0].filter("id > 0")

    assert stage_result(spark, "result", build_result).count() == 2
    assert not Path(urlparse(intermediate_dfs[0].inputFiles()[0]).path).exists()


def test_writing_to_clone_does_not_modify_source(spark, tmp_path):
    write_parquet_records(
        tmp_path / "origin" / "notes.parquet", NOTES, [{"id": 1, "text": "a"}]
    )
    clone = open_or_clone_store(
        spark, str(tmp_path / "origin"), str(tmp_path / "copy"), [NOTES]
    )
    clone.merge(NOTES, notes(spark, {2: "b"}))
    clone.commit()
    assert (
        open_or_clone_store(
            spark, str(tmp_path / "origin"), str(tmp_path / "copy"), [NOTES]
        )
        .read(NOTES)
        .count()
        == 2
    )
    assert [path.name for path in (tmp_path / "origin").iterdir()] == ["notes.parquet"]


def test_scratch_scope_deletes_only_files_staged_inside_it(spark):
    outer_df = stage(spark.range(3), "outside")
    with scratch_scope(spark):
        inner_path = Path(
            urlparse(stage(spark.range(3), "inside").inputFiles()[0]).path
        )
        assert inner_path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
    assert not inner_path.exists() and outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(session)
