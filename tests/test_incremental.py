"""Incremental jobs: any split, order, restart or replay ends in the batch result."""

import os
import random

import pyarrow.parquet as pq
import pytest

from reelstats.operators import ingest
from reelstats.sources import read_table
from reelstats.streaming import jobs


def land(table, folder, pieces, seed):
    """Write the table's rows as ``pieces`` files in a shuffled order of rows."""
    os.makedirs(folder, exist_ok=True)
    t = pq.read_table(table)
    idx = list(range(t.num_rows))
    random.Random(seed).shuffle(idx)
    size = -(-len(idx) // pieces)
    paths = []
    for i in range(pieces):
        part = t.take(idx[i * size:(i + 1) * size])
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(part, path)
        paths.append(path)
    return paths


def same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture()
def root(data_root):
    return os.path.join(data_root, "odd")


def test_comment_merge_survives_restart_and_replay(spark, root, tmp_path):
    source = tmp_path / "landing"
    staging = tmp_path / "staging"
    paths = land(os.path.join(root, "thread_pages.parquet"), str(staging), 5, seed=7)
    os.makedirs(source)
    # first run sees three files, one micro-batch per file
    for p in paths[:3]:
        os.rename(p, source / os.path.basename(p))
    table_path, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    jobs.merge_comment_pages(spark, str(source), table_path, ck, max_files=1)
    # restart after the rest lands
    for p in paths[3:]:
        os.rename(p, source / os.path.basename(p))
    table = jobs.merge_comment_pages(spark, str(source), table_path, ck, max_files=2)
    first = ingest.comment_table(table.current())
    expected = ingest.flat_comments(read_table(spark, root, "thread_pages"))
    assert same(first, expected)
    # a run with a fresh checkpoint takes every file again and changes nothing
    again = jobs.merge_comment_pages(spark, str(source), table_path, str(tmp_path / "ck2"), max_files=2)
    assert same(ingest.comment_table(again.current()), expected)
    compacted = again.compact(str(tmp_path / "compacted"))
    assert same(ingest.comment_table(compacted.current()), expected)


def test_second_source_with_its_own_checkpoint_is_not_lost(spark, root, tmp_path):
    """Two landing folders feed one table, each job with batches numbered from 0."""
    for k, path in enumerate(land(os.path.join(root, "thread_pages.parquet"), str(tmp_path / "staging"), 2, seed=9)):
        os.makedirs(tmp_path / f"landing{k}")
        os.rename(path, tmp_path / f"landing{k}" / "pages.parquet")
        table = jobs.merge_comment_pages(
            spark, str(tmp_path / f"landing{k}"), str(tmp_path / "table"), str(tmp_path / f"ck{k}")
        )
    expected = ingest.flat_comments(read_table(spark, root, "thread_pages"))
    assert same(ingest.comment_table(table.current()), expected)


def test_video_merge_matches_batch(spark, root, tmp_path):
    source = tmp_path / "landing"
    land(os.path.join(root, "video_items.parquet"), str(source), 4, seed=3)
    table = jobs.merge_video_fetches(spark, str(source), str(tmp_path / "t"), str(tmp_path / "ck"), max_files=1)
    listed = ingest.listed_video_ids(read_table(spark, root, "upload_pages"))
    got = table.current().join(listed, "video_id", "left_semi").drop("fetched_at")
    expected = ingest.video_details(read_table(spark, root, "video_items"), read_table(spark, root, "upload_pages"))
    assert same(got, expected)


def test_comment_count_stream_ignores_recrawls(spark, root, tmp_path):
    from pyspark.sql import functions as F

    source = tmp_path / "landing"
    land(os.path.join(root, "thread_pages.parquet"), str(source), 3, seed=5)
    got = jobs.stream_comment_counts(spark, str(source), str(tmp_path / "t"), str(tmp_path / "ck"), max_files=1)
    pages = read_table(spark, root, "thread_pages")
    flat = ingest.flat_comments(pages)
    expected = (
        pages.select("video_id").distinct()
        .join(
            flat.groupBy("video_id").agg(
                F.count("*").alias("n_comments"),
                F.count_if(F.col("parent_id").isNull()).alias("n_top_level"),
                F.count_if(F.col("parent_id").isNotNull()).alias("n_replies"),
                F.max("published_at").alias("last_published_at"),
            ),
            "video_id",
            "left",
        )
        .fillna(0, ["n_comments", "n_top_level", "n_replies"])
    )
    assert same(got, expected)


def test_batches_add_files_and_never_rewrite_old_ones(spark, tmp_path):
    from pyspark.sql import functions as F

    from reelstats.streaming.store import NewestRows

    table = NewestRows(spark, str(tmp_path / "t"), lambda rows: rows.groupBy("k").agg(F.max("v").alias("v")))
    assert table.current() is None
    table.add(spark.createDataFrame([("a", 1), ("b", 1), ("b", 0)], "k string, v int"))
    before = {p: p.stat().st_mtime_ns for p in (tmp_path / "t").glob("part-*")}
    table.add(spark.createDataFrame([("a", 2)], "k string, v int"))
    assert before.items() <= {p: p.stat().st_mtime_ns for p in (tmp_path / "t").glob("part-*")}.items()
    assert sorted(map(tuple, table.current().collect())) == [("a", 2), ("b", 1)]
