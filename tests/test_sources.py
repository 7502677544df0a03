import uuid
from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from keelwatch.operators.staging import create_literal_df
from keelwatch.sources.releases import VersionedOutput

SPARK_ERRORS = (PySparkException, Py4JJavaError)
# Synthetic strings covering whitespace, quoting, escaping and Unicode edge cases.
EDGE_CASE_STRINGS = [
    " padded ",
    'say "hi", twice',
    "back\\",
    '\\"',
    "two\nlines",
    "cr\rlf\r\n",
    "#hash",
    "é\U0001f600",
    '"',
    None,
]
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


def days(spark, *rows):
    return create_literal_df(spark, rows, "id int, day date, note string")


def content(table, partitions=None):
    return sorted((row.id, row.note) for row in table.read(partitions).collect())


def test_upsert_rewrites_only_affected_partitions(spark, store):
    table = store.table("notes", "day")
    table.upsert(
        days(
            spark,
            (1, MONDAY, "a"),
            (2, TUESDAY, "b"),
            (3, TUESDAY, "c"),
            (4, None, "d"),
        ),
        ["id"],
    )
    snapshot_df = table.read()
    monday_files = table.read([MONDAY]).inputFiles()
    table.upsert(
        days(spark, (2, TUESDAY, "new"), (4, None, "new"), (5, TUESDAY, "e")), ["id"]
    )
    assert content(table) == [(1, "a"), (2, "new"), (3, "c"), (4, "new"), (5, "e")]
    assert table.read([MONDAY]).inputFiles() == monday_files
    assert snapshot_df.count() == 4
    assert sorted(Path(folder).name for folder in table.superseded_folders()) == [
        f"table_partition={TUESDAY}",
        "table_partition=None",
    ]


def test_append_and_insert_new_are_idempotent_by_load_id_and_key(spark, store):
    table = store.table("notes")
    for _ in range(2):
        table.append(days(spark, (1, MONDAY, "a")), load="first")
        table.insert_new(days(spark, (1, MONDAY, "ignored"), (2, MONDAY, "b")), ["id"])
    assert content(table) == [(1, "a"), (2, "b")]


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, store):
    table = store.table("notes")
    df = days(spark, (1, MONDAY, "a"))
    table.append(df)
    with pytest.raises(ValueError, match="must keep"):
        table.append(df.withColumn("note", F.lit(1)))
    table.append(df.withColumn("extra", F.lit(1)))
    assert {row.extra for row in table.read().collect()} == {None, 1}


def test_compaction_merges_small_files(spark, store):
    table = store.table("notes", "day")
    for row_id in range(3):
        table.append(days(spark, (row_id, MONDAY, "a")))
    store.table("notes").compact()
    assert len(table.read().inputFiles()) == 1 and len(content(table, [MONDAY])) == 3


def test_rewrite_fails_on_concurrent_append_without_data_loss(spark, store):
    table = store.table("notes", "day")
    table.append(days(spark, (1, MONDAY, "a")))

    def append_during_rewrite(df):
        table.append(days(spark, (2, MONDAY, "b")))
        return df

    with pytest.raises(FileExistsError):
        table.rewrite([MONDAY], append_during_rewrite)
    assert content(table) == [(1, "a"), (2, "b")]


def test_current_returns_latest_published_version(spark, tmp_path):
    output = VersionedOutput(spark, str(tmp_path))
    for version in range(1, 20):
        output.publish({}, output.current())
        assert output.current() == {"number": version}


def test_failed_write_leaves_table_unchanged(spark, store):
    table = store.table("notes", "day")
    table.append(days(spark, (1, MONDAY, "a"), (2, TUESDAY, "b")))
    failing_df = table.read().withColumn(
        "note", F.when(F.col("id") == 2, F.raise_error("stop")).otherwise("changed")
    )
    with pytest.raises(SPARK_ERRORS):
        table.replace(failing_df)
    assert content(table) == [(1, "a"), (2, "b")]


def test_read_preserves_empty_table_schema_and_raises_for_missing_table(spark, store):
    table = store.table("notes", "day")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(days(spark))
    assert table.read().columns == ["id", "day", "note"] and content(table) == []


def test_second_concurrent_commit_fails(spark, tmp_path):
    output = VersionedOutput(spark, str(tmp_path))
    with pytest.raises(FileExistsError), output.publishing():
        with output.publishing() as committed_folder:
            pass
    assert output.current_folder() == committed_folder
