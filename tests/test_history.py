"""Type-2 history: transitions, replay equals run-by-run, resume and as-of views."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from rows import listing_rows

from leadlens.operators import history
from leadlens.plans.history import history_after, skipped_keys, snapshot_step

D = dt.date
T = dt.datetime


def three_runs(spark):
    base = {"property_type": "apartment", "region": "North", "created_at": "2024-01-01", "updated_at": "2024-01-01"}
    return listing_rows(
        spark,
        [
            # run 1: two keys
            {**base, "listing_id": "a", "price": "100", "feed_date": D(2024, 1, 1)},
            {**base, "listing_id": "b", "price": "200", "city": "X", "feed_date": D(2024, 1, 1)},
            {**base, "listing_id": "gone", "price": "5", "feed_date": D(2024, 1, 1)},
            # run 2: price change on a, city set to NULL on b, agent-only change on gone is absent
            {**base, "listing_id": "a", "price": "110", "feed_date": D(2024, 1, 2)},
            {**base, "listing_id": "b", "price": "200", "city": None, "feed_date": D(2024, 1, 2)},
            {**base, "listing_id": "c", "price": "1", "feed_date": D(2024, 1, 2)},
            # run 3: agent-only change on a; conflicting rows for c; a repeated identical row for b
            {**base, "listing_id": "a", "price": "110", "agent_id": "A9", "feed_date": D(2024, 1, 3)},
            {**base, "listing_id": "b", "price": "200", "city": None, "feed_date": D(2024, 1, 3)},
            {**base, "listing_id": "b", "price": "200", "city": None, "feed_date": D(2024, 1, 3)},
            {**base, "listing_id": "c", "price": "2", "feed_date": D(2024, 1, 3)},
            {**base, "listing_id": "c", "price": "3", "feed_date": D(2024, 1, 3)},
        ],
    )


def versions(df):
    rows = [(r["listing_id"], r["price"], r["city"], r["agent_id"], r["valid_from"], r["valid_to"]) for r in df.collect()]
    return sorted(rows, key=repr)


EXPECTED = sorted([
    ("a", 100, "Somewhere", "A1", T(2024, 1, 1), T(2024, 1, 2)),
    ("a", 110, "Somewhere", "A1", T(2024, 1, 2), None),
    ("b", 200, "X", "A1", T(2024, 1, 1), T(2024, 1, 2)),
    ("b", 200, None, "A1", T(2024, 1, 2), None),
    ("c", 1, "Somewhere", "A1", T(2024, 1, 2), None),
    ("gone", 5, "Somewhere", "A1", T(2024, 1, 1), None),
], key=repr)


def test_replay_gives_expected_versions(spark):
    raw = three_runs(spark)
    root = tempfile.mkdtemp(prefix="history-")
    assert versions(snapshot_step(spark, raw, root)) == EXPECTED
    assert [(r["listing_id"], r["run_date"], r["rows"]) for r in skipped_keys(spark, root).collect()] == [("c", D(2024, 1, 3), 2)]


def test_run_by_run_equals_replay_and_repeats_change_nothing(spark):
    raw = three_runs(spark)
    root = tempfile.mkdtemp(prefix="history-")
    for day in (D(2024, 1, 1), D(2024, 1, 2)):
        snapshot_step(spark, raw.where(raw.feed_date <= day), root)
    snapshot_step(spark, raw.where(raw.feed_date <= D(2024, 1, 2)), root)
    assert versions(snapshot_step(spark, raw, root)) == EXPECTED
    assert versions(snapshot_step(spark, raw, root)) == EXPECTED


def test_as_of_and_price_changes(spark):
    hist = snapshot_step(spark, three_runs(spark), tempfile.mkdtemp(prefix="history-"))
    as_of = {r["listing_id"]: r["price"] for r in history.listing_history_as_of(hist, T(2024, 1, 1, 12)).collect()}
    assert as_of == {"a": 100, "b": 200, "gone": 5}
    changes = [(r["listing_id"], r["previous_price"], r["price"], r["price_change"]) for r in history.listing_price_changes(hist).collect()]
    assert changes == [("a", 100, 110, 10)]


def test_run_at_a_time_replay_stores_each_run(spark):
    from leadlens.plans.history import replay_history
    from leadlens.sources.buckets import bucket_versions

    root = tempfile.mkdtemp(prefix="history-")
    assert versions(replay_history(spark, three_runs(spark), root, runs_per_step=1)) == EXPECTED
    assert bucket_versions(spark, f"{root}/history") == [1, 2, 3]


def test_rows_in_any_order_give_the_same_history(spark):
    """Two batches of one day, and a day that arrives after later ones, equal one full replay."""
    raw = three_runs(spark)
    root = tempfile.mkdtemp(prefix="history-")
    for part in ("feed_date = '2024-01-03' AND listing_id < 'c'", "feed_date = '2024-01-01' AND listing_id = 'a'", "feed_date = '2024-01-03'", "feed_date <= '2024-01-02'"):
        snapshot_step(spark, raw.where(part), root)
    assert versions(snapshot_step(spark, raw, root)) == EXPECTED
    assert [(r["listing_id"], r["run_date"], r["rows"]) for r in skipped_keys(spark, root).collect()] == [("c", D(2024, 1, 3), 2)]


def test_a_step_stopped_before_its_commit_can_be_repeated(spark, monkeypatch):
    from leadlens.plans import history as plan

    raw = three_runs(spark)
    root = tempfile.mkdtemp(prefix="history-")
    snapshot_step(spark, raw.where("feed_date = '2024-01-01'"), root)

    def stopped(*_):
        raise RuntimeError("stopped")

    for part in ("merge_buckets", "_store_runs"):
        with monkeypatch.context() as patch:
            patch.setattr(plan, part, stopped)
            with pytest.raises(RuntimeError):
                snapshot_step(spark, raw, root)
    assert versions(snapshot_step(spark, raw, root)) == EXPECTED
    assert versions(history_after(spark, root, D(2024, 1, 3))) == EXPECTED


def test_the_history_after_each_run_stays_readable(spark):
    raw = three_runs(spark)
    days = [D(2024, 1, 1), D(2024, 1, 2), D(2024, 1, 3)]
    whole, stepwise = (tempfile.mkdtemp(prefix="history-") for _ in range(2))
    snapshot_step(spark, raw, whole)
    for day in days:
        after = versions(snapshot_step(spark, raw.where(raw.feed_date <= day), stepwise))
        assert versions(history_after(spark, whole, day)) == versions(history_after(spark, stepwise, day)) == after
    # A late row of an earlier run changes that run and the following ones.
    late = raw.where("feed_date = '2024-01-01' AND listing_id = 'b'").replace("b", "late", "listing_id")
    snapshot_step(spark, late, stepwise)
    assert [len(versions(history_after(spark, stepwise, day))) for day in days] == [4, 7, 7]
