"""Streamed verdicts follow everything that lands later, whatever the batches; small made-up deliveries."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from leadlens.operators import deliveries
from leadlens.streaming import gate
from rows import contact_rows, listing_rows

HEADER = "contact_id,listing_id,contact_source,contact_timestamp"


def at(hour: int) -> dt.datetime:
    return dt.datetime(2025, 1, 2) + dt.timedelta(hours=hour)


def contacts_file(file_id, day, hour, source="s1"):
    return file_id, f"contacts/2025-01-{day:02d}/{source}-1.csv", "contacts", source, f"2025-01-{day:02d}", HEADER, 9, at(hour)


def control(day, hour, files, rows, source="s1"):
    return f"contacts/2025-01-{day:02d}/{source}/control.json", "contacts", source, f"2025-01-{day:02d}", "v1", files, rows, "UTC", at(hour)


def tables(spark, files, controls, lines):
    """``lines``: file, number of lines, hour at which they land."""
    rows = [{"contact_id": f"C{f}-{h}-{i}", "file_id": f, "landed_at": at(h)} for f, n, h in lines for i in range(n)]
    return {
        "files": spark.createDataFrame(files, gate.LANDED["files"]),
        "controls": spark.createDataFrame(controls, gate.LANDED["controls"]),
        "listings": listing_rows(spark, []),
        "contacts": contact_rows(spark, rows),
    }


def expected(landed):
    """Verdicts and rows of the gate over whole tables."""
    stats = deliveries.file_line_stats(landed["listings"], landed["contacts"])
    checks = deliveries.check_manifest(landed["files"], landed["controls"], stats), deliveries.check_headers(landed["files"], stats), deliveries.check_volume(landed["files"], stats)
    verdicts = deliveries.gate_deliveries(landed["files"], *checks)
    split = deliveries.split_rows(landed["contacts"], deliveries.file_verdicts(landed["files"], verdicts))
    return sorted(map(tuple, verdicts.collect())), *[sorted(r["contact_id"] for r in rows.collect()) for rows in split]


def stored(spark, root):
    ids = [sorted(r["contact_id"] for r in gate.routed_rows(spark, root, "contacts", accepted).collect()) for accepted in (True, False)]
    return sorted(map(tuple, gate.verdicts(spark, root).drop("batch").collect())), *ids


def test_a_late_control_moves_the_rows(spark, tmp_path):
    root = f"{tmp_path}/gate"
    steps = [
        ([contacts_file(1, 1, 0)], [control(1, 0, 1, 2)], [(1, 2, 0)]),
        ([], [control(1, 1, 1, 3)], []),  # now a line is missing
        ([], [], [(1, 1, 2)]),  # and here it is
    ]
    one = ("contacts", "s1", "2025-01-01")
    seen = []
    for n, step in enumerate(steps):
        landed = gate.arrivals(tables(spark, *step))
        gate.take_in(landed, n, root)
        if n == 1:  # the batch runs again after a restart
            gate.take_in(landed, n, root)
        seen.append(stored(spark, root))
    first, all_ids = ["C1-0-0", "C1-0-1"], ["C1-0-0", "C1-0-1", "C1-2-0"]
    assert seen == [([(*one, True, [])], first, []), ([(*one, False, ["manifest"])], [], first), ([(*one, True, [])], all_ids, [])]


@pytest.mark.parametrize("seed", [1, 2])
def test_any_cut_ends_like_the_whole_tables(spark, tmp_path, seed):
    pick = random.Random(seed)
    files, controls, lines = [], [], []
    for n in range(1, 13):
        day, source = 1 + n // 2, f"s{n % 2}"
        files.append(contacts_file(n, day, pick.randint(0, 40), source))
        size = pick.choice([0, 4, 5, 6, 20])
        lines += [(n, size - size // 2, pick.randint(0, 40)), (n, size // 2, pick.randint(0, 40))]
        controls += [control(day, pick.randint(0, 40), pick.choice([1, 1, 1, 2]), pick.choice([size, size, 5]), source) for _ in range(pick.randint(0, 2))]
    # Controls of one delivery land at different times, so that the latest one is known.
    controls = list({(c[0], c[-1]): c for c in controls}.values())
    landed = tables(spark, files, controls, lines)
    cuts = [-1, *sorted(pick.sample(range(40), 3)), 40]
    for n, (low, high) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)):
        some = {kind: t.where((t.landed_at > at(low)) & (t.landed_at <= at(high))) for kind, t in landed.items()}
        gate.take_in(gate.arrivals(some), n, f"{tmp_path}/gate")
    gate.judge_pending(spark, f"{tmp_path}/gate")
    assert stored(spark, f"{tmp_path}/gate") == expected(landed)
