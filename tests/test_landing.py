"""Loads from a small hand-written landing area: binding by header, history, strict and dry runs."""

from __future__ import annotations

import os
import tempfile

from leadlens.sources import landing

HEADER = "listing_id,property_type,city,region,price,created_at,updated_at,agent_id"


def write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(text)


def landing_area():
    # Made-up deliveries: one clean, one reordered and upper-cased, one missing a column,
    # one with a bad price, a header-only file and a zero-byte file.
    root = tempfile.mkdtemp(prefix="landing-")
    write(root, "listings/2024-01-01/s1-001.csv", HEADER + '\nL1,house,"Val, north",North,100,2024-01-01,2024-01-02,A1\n')
    write(root, "listings/2024-01-02/s1-001.csv", "AGENT_ID,LISTING_ID,PROPERTY_TYPE,CITY,REGION,PRICE,CREATED_AT,UPDATED_AT\nA2,L2,flat, Town ,South,200,2024-01-02,2024-01-02\n")
    write(root, "listings/2024-01-03/s2-001.csv", "listing_id,property_type,city,region,price,created_at,agent_id\nL3,house,C,R,300,2024-01-03,A3\n")
    write(root, "listings/2024-01-03/s1-001.csv", HEADER + "\nL4,house,C,R,n/a,2024-01-03,2024-01-03,A4\n")
    write(root, "listings/2024-01-03/s1-002.csv", HEADER + "\n")
    write(root, "listings/latest/s3-001.csv", "")
    return root


def test_binding_by_header(spark):
    rows = {r["listing_id"]: r for r in landing.load_feed(spark, landing_area(), "listings").collect()}
    assert set(rows) == {"L1", "L2", "L3", "L4"}
    assert rows["L1"]["city"] == "Val, north"
    assert rows["L2"]["agent_id"] == "A2" and rows["L2"]["city"] == " Town "
    assert rows["L3"]["updated_at"] is None
    assert rows["L1"]["file_path"] == "listings/2024-01-01/s1-001.csv"
    assert str(rows["L1"]["data_date"]) == "2024-01-01"


def test_quoted_names_and_line_breaks(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    names = ",".join(f'"{n}"' for n in [*HEADER.upper().split(","), 'Address, ""full""'])
    records = ['"L1","house","A ""b"", c","line one\nline two","","2024-01-01",,"A1","x\r\ny"', '"L2"," House ","","R","1",,,"A2","\n"']
    write(root, "listings/2024-01-01/s1-001.csv", "\ufeff" + "\n".join([names, *records]) + "\n")
    # Windows line ends, and a header without any record or final line break.
    write(root, "listings/2024-01-01/s1-002.csv", "\r\n".join([HEADER, "L3,house,C,R,1,2024-01-01,2024-01-02,A3", ""]))
    write(root, "listings/2024-01-01/s1-003.csv", '"listing_id"')
    loaded = landing.load_feed(spark, root, "listings", also=('address, "full"',))
    rows = {r[0]: tuple(r)[1:9] for r in loaded.collect()}
    assert rows == {
        "L1": ("house", 'A "b", c', "line one\nline two", "", "2024-01-01", None, "A1", "x\r\ny"),
        "L2": (" House ", "", "R", "1", None, None, "A2", "\n"),
        "L3": ("house", "C", "R", "1", "2024-01-01", "2024-01-02", "A3", None),
    }


def test_many_files_are_looked_up_in_few_tasks(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    for i in range(100):
        write(root, f"listings/2024-01-{i % 5 + 1:02d}/s1-{i:03d}.csv", HEADER + "\n")
    context = spark.sparkContext
    context.setJobGroup("lookup", "files are looked up")
    try:
        landing.load_feed(spark, root, "listings")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("lookup") for s in tracker.getJobInfo(job).stageIds]
    assert 0 < max(s.numTasks for s in stages if s) <= int(landing.LOOKUP_TASKS[1])


def test_folders_are_read_whole_only_where_most_files_are_wanted(spark, tmp_path):
    text = "contact_id,listing_id,contact_source,contact_timestamp\n{0},L1,paid,2025-01-01 00:00:00\n"
    for folder, count in (("2025-01-01", 3), ("2025-01-02", 5)):
        (tmp_path / "contacts" / folder).mkdir(parents=True)
        for i in range(count):
            (tmp_path / "contacts" / folder / f"s1-{i}.csv").write_text(text.format(f"{folder}/{i}"))
        (tmp_path / "contacts" / folder / "control.json").write_text("{}")
    wanted = [f"file:{tmp_path}/contacts/{name}.csv" for name in ("2025-01-01/s1-0", "2025-01-01/s1-2", "2025-01-02/s1-0", "2025-01-02/s1-4")]
    assert sorted(landing.whole_folders(spark, wanted)) == [f"file:{tmp_path}/contacts/2025-01-01", *wanted[2:]]
    rows = landing.load_feed(spark, str(tmp_path), "contacts", wanted).collect()
    assert sorted(r["contact_id"] for r in rows) == ["2025-01-01/0", "2025-01-01/2", "2025-01-02/0", "2025-01-02/4"]
