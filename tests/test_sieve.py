"""Tests that the Bloom filter has no false negatives and most unmatched rows skip the shuffle."""

import pytest

from kerbstone.operators import sieve
from kerbstone.plans import ingest
from kerbstone.plans.queries import LAST_LOAD
from kerbstone.releases.merge import ReadingPlan, drop_orphan_lines
from kerbstone.releases.store import store_lines
from kerbstone.schema import CRASH
from kerbstone.sources.landing import read_releases
from tests.support import assert_rows, get_data_dir, get_executed_plan


@pytest.mark.parametrize(("max_pages", "most_doubtful"), [(100, 3_000), (1, 10_000)])
def test_no_false_negatives_even_when_saturated(
    spark, monkeypatch, max_pages, most_doubtful
):
    monkeypatch.setattr(sieve, "_MAX_PAGES", max_pages)
    df = spark.range(20_000).selectExpr("id", "nullif(string(id), '0') AS key")
    splits = sieve.BloomFilter.of(df.where("id < 2000"), "key").split(df)
    candidate_ids, unmatched_ids = (
        [row.id for row in split_df.collect()] for split_df in splits
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(20_000))
    assert min(unmatched_ids) >= 2_000 and len(candidate_ids) < most_doubtful


def test_incremental_update_avoids_shuffling_most_unaffected_rows(spark, warehouse):
    releases = read_releases(spark, get_data_dir("sf0.01"))
    prior_plan = ReadingPlan.resolve(releases.landed_before(LAST_LOAD)).of(CRASH)
    ingest.load_releases(prior_plan, warehouse)
    plan = store_lines(ReadingPlan.resolve(releases).of(CRASH), warehouse)
    plan = plan.narrowed({CRASH: prior_plan.inputs(CRASH)})
    stored_df = warehouse.read("raw_crash")
    affected_rows = drop_orphan_lines(stored_df, plan.reports).collect()
    _, unaffected_df = plan.sift(stored_df)
    assert "hashpartitioning" not in get_executed_plan(unaffected_df)
    assert unaffected_df.count() > 0.9 * (stored_df.count() - len(affected_rows)) > 0
    assert_rows(plan.own_rows(stored_df), affected_rows)
