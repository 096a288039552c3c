"""Tests for published tables: atomic commits, idempotent writes and bounded disk usage."""

import random
from pathlib import Path
from urllib.parse import urlparse

import pytest

from marquee.runtime import materialize, materialize_all, scratch_scope
from marquee.schemas import TableSpec
from marquee.sources import tables
from marquee.sources.files import RETENTION_SETTING
from marquee.sources.tables import WriterOffset, Table
from marquee.sources.warehouse import Warehouse
from tests.compare import assert_rows
from tests.sites import make_df, write_tables

TABLE_SCHEMA = "id bigint, value bigint"


@pytest.fixture
def keyed(spark, output):
    return Table(spark, output, TableSpec(TABLE_SCHEMA, key=("id",)))


@pytest.fixture
def plain(spark, output):
    return Table(spark, output, TableSpec(TABLE_SCHEMA))


def test_new_table_is_empty_with_declared_schema(plain):
    assert not plain.exists()
    assert plain.read().dtypes == [("id", "bigint"), ("value", "bigint")]
    assert plain.read().isEmpty()


def test_failed_write_preserves_existing_rows(spark, plain):
    plain.overwrite(make_df(spark, [(1, 1)], TABLE_SCHEMA))
    failing_df = spark.range(100).selectExpr(
        "id", "if(id = 99, raise_error('stopped'), id) as value"
    )
    with pytest.raises(Exception, match="stopped"):
        plain.overwrite(failing_df)
    assert_rows(plain.read(), [(1, 1)])


def test_overwriting_table_from_itself_uses_bounded_disk_space(
    spark, plain, output, settings
):
    settings({RETENTION_SETTING: "0"})
    plain.overwrite(make_df(spark, [(1, 0)], TABLE_SCHEMA))
    for _ in range(5):
        previous_df = plain.read()
        plain.overwrite(previous_df.selectExpr("id", "value + 1 as value"))
    assert_rows(plain.read(), [(1, 5)])
    assert_rows(previous_df, [(1, 4)])
    assert len(list(Path(output).iterdir())) == 2


def test_snapshot_remains_readable_after_forty_batches(spark, keyed):
    keyed.overwrite(make_df(spark, [(1, -1), (2, -1)], TABLE_SCHEMA))
    snapshots = []
    for batch_id in range(42):
        keyed.replace(
            make_df(spark, [(1, batch_id)], TABLE_SCHEMA), WriterOffset("job", batch_id)
        )
        snapshots += [keyed.read()] if batch_id in (1, 41) else []
    assert_rows(snapshots[0], [(1, 1), (2, -1)])
    assert_rows(snapshots[1], [(1, 41), (2, -1)])


def test_writer_sees_and_preserves_commits_from_other_writers(
    spark, plain, output, settings
):
    settings({RETENTION_SETTING: "0"})
    plain.overwrite(make_df(spark, [(1, 1)], TABLE_SCHEMA))
    snapshot_df = plain.read()
    other_writer = Table(spark, output, TableSpec(TABLE_SCHEMA))
    for value in (2, 3, 4):
        other_writer.overwrite(make_df(spark, [(1, value)], TABLE_SCHEMA))
    assert_rows(snapshot_df, [(1, 1)])
    assert_rows(plain.read(), [(1, 4)])


def test_replayed_batch_reads_previous_snapshot_and_skips_write(spark, plain):
    for batch_id in (0, 1, 1):
        writer_offset = WriterOffset("job", batch_id)
        assert plain.read(before=writer_offset).count() == batch_id
        plain.append(make_df(spark, [(batch_id, 0)], TABLE_SCHEMA), writer_offset)
    assert_rows(plain.read(), [(0, 0), (1, 0)])
    assert (plain.offset("job"), plain.offset("other job")) == (1, None)
    with pytest.raises(RuntimeError, match="checkpoint"):
        plain.read(before=WriterOffset("job", 0))


def test_upserts_and_deletes_match_reference_dict_across_compaction(
    spark, keyed, output, monkeypatch, settings
):
    settings({RETENTION_SETTING: "0"})
    monkeypatch.setattr(tables, "MAX_FOLDERS", 4)
    rng = random.Random(1)
    expected = {key: [rng.getrandbits(60)] for key in range(2000)}
    keyed.overwrite(
        make_df(
            spark, [(key, values[0]) for key, values in expected.items()], TABLE_SCHEMA
        )
    )
    for batch_id in range(9):
        updated_keys = range(1500) if batch_id == 5 else rng.sample(range(8), 3)
        updates = {
            key: [rng.getrandbits(60)] * rng.randint(0, 2) for key in updated_keys
        }
        df = make_df(
            spark,
            [(key, v) for key, values in updates.items() for v in values],
            TABLE_SCHEMA,
        )
        keyed.replace(
            df,
            WriterOffset("job", batch_id),
            make_df(spark, [(k,) for k in updates], "id long"),
        )
        expected |= updates
        assert_rows(
            keyed.read(), [(key, v) for key, values in expected.items() for v in values]
        )
    assert len(list(Path(output).iterdir())) <= 6


def test_rejects_unsupported_write_mode(spark, keyed, plain):
    with pytest.raises(ValueError):
        keyed.append(make_df(spark, [], TABLE_SCHEMA))
    with pytest.raises(ValueError):
        plain.replace(make_df(spark, [], TABLE_SCHEMA))


def test_published_tables_take_precedence_over_input(spark, tmp_path, output):
    warehouse = Warehouse(
        spark, write_tables(tmp_path, genre_labels=[("War",)]), output
    )
    assert_rows(warehouse.read("genre_labels"), [("War",)])
    warehouse.overwrite("genre_labels", make_df(spark, [("Tv",)], "genre_labels"))
    assert_rows(warehouse.read("genre_labels", view="labels"), [("Tv",)])
    assert_rows(spark.sql("select * from labels"), [("Tv",)])
    assert_rows(warehouse.starting_rows("genre_labels"), [("War",)])
    assert_rows(Warehouse(spark, output).read("genre_labels"), [("Tv",)])
    with pytest.raises(ValueError):
        Warehouse(spark, output, output + "/").starting_rows("genre_labels")


def test_input_paths_are_searched_in_order_and_support_json(spark, tmp_path):
    fallback_dir = write_tables(
        tmp_path / "older", genre_labels=[("War",)], app_log=[(1, "made up")]
    )
    (tmp_path / "genre_labels.json").write_text('{"genre": "Tv", "_id": 1}')
    warehouse = Warehouse(spark, [str(tmp_path), fallback_dir])
    assert_rows(warehouse.read("genre_labels"), [("Tv",)])
    assert_rows(warehouse.read("app_log"), [(1, "made up")])
    with pytest.raises(FileNotFoundError, match="ratings"):
        warehouse.read("ratings")


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def get_input_files(df):
        return [Path(urlparse(file).path) for file in df.inputFiles()]

    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = materialize_all(spark.range(3))
        assert scoped_df.count() == 3
    assert not any(file.exists() for file in get_input_files(scoped_df))
    assert all(file.exists() for file in get_input_files(outer_df))


def test_scratch_tables_are_written_to_checkpoint_dir(spark, tmp_path, settings):
    settings({"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"})
    settings({"spark.checkpoint.dir": str(tmp_path)})
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)
