"""A table merged step by step holds the newest row of each key, whatever the order of the steps."""

import random

import pytest

from starforge.sources.versions import current_folders, merge_newest, read_current, read_folders

BY = ["state", "month"]
SCHEMA = "id INT, left_on INT, note STRING, state STRING, month INT"


@pytest.mark.parametrize("seed", [0, 1])
def test_merges_keep_the_newest_row(spark, tmp_path, seed):
    rng, path = random.Random(seed), str(tmp_path / "fact")
    rows = [(i % 25, rng.choice([None, None, 1, 2, 3]), f"n{i}", rng.choice(["TX", "99", "A b"]), rng.choice([1, 2])) for i in range(90)]
    steps = [rows[:30], rows[30:60], rows[60:], rows[30:60]]
    schema, seen, first = spark.createDataFrame([], SCHEMA).schema, {}, None
    for step in steps:
        merge_newest(spark, path, schema, BY, spark.createDataFrame(step, SCHEMA), "id", "left_on")
        for row in step:
            seen.setdefault(row[0], []).append(row)
        stored = [tuple(row) for row in read_current(spark, path, schema).collect()]
        assert sorted(row[0] for row in stored) == sorted(seen)
        for row in stored:
            assert row in seen[row[0]] and (row[1] or 0) == max(other[1] or 0 for other in seen[row[0]])
        first = first or (current_folders(spark, path), stored)
    # Readers of the first version still find it unchanged.
    folders, stored = first
    assert sorted(map(str, stored)) == sorted(str(tuple(r)) for r in read_folders(spark, path, schema, folders).select(*schema.names).collect())


def test_folders_without_replaced_rows_stay(spark, tmp_path):
    path = str(tmp_path / "fact")
    schema = spark.createDataFrame([], SCHEMA).schema
    merge_newest(spark, path, schema, BY, spark.createDataFrame([(1, None, "a", "TX", 1), (2, None, "b", "NY", 1)], SCHEMA), "id", "left_on")
    before = set(current_folders(spark, path))
    merge_newest(spark, path, schema, BY, spark.createDataFrame([(1, 5, "c", "CA", 1)], SCHEMA), "id", "left_on")
    after = set(current_folders(spark, path))
    assert len(before & after) == 1 and "state=NY" in (before & after).pop()
    assert {(r.id, r.state) for r in read_current(spark, path, schema).collect()} == {(1, "CA"), (2, "NY")}


def test_many_folders_are_listed_in_few_tasks(spark, tmp_path):
    path, group = str(tmp_path / "fact"), "listing of many folders"
    schema = spark.createDataFrame([], SCHEMA).schema
    rows = spark.createDataFrame([(i, None, "a", f"S{i}", 1) for i in range(60)], SCHEMA)
    merge_newest(spark, path, schema, BY, rows, "id", "left_on")
    folders = current_folders(spark, path)
    spark.sparkContext.setJobGroup(group, group)
    try:
        stored = read_folders(spark, path, schema, folders)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup(group) for stage in tracker.getJobInfo(job).stageIds]
    assert len(folders) == 60 and all(tracker.getStageInfo(stage).numTasks <= 32 for stage in stages)
    assert stored.count() == 60
