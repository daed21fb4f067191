"""Plans and results that must hold at any size."""

import os

import pytest
from reelstats.plans import comments, videos


@pytest.fixture()
def root(data_root):
    return os.path.join(data_root, "sf0.001")


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_queries_read_only_what_they_use(spark, root):
    assert "description" not in plan_of(videos.top_by_views(spark, root))
    assert "textDisplay" not in plan_of(comments.reply_coverage(spark, root))
