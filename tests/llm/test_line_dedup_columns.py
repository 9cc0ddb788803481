"""Line dedup on tables whose columns have awkward names; the texts are made up."""

from __future__ import annotations

from leadlens.llm.line_dedup import remove_shared_blocks


def test_columns_may_have_any_name(spark):
    block = "\n".join(f"line {i} of a block that two documents share" for i in range(6))
    rows = [(1, f"first\n{block}", "p", 1, "u", 5, "x"), (2, f"second\n{block}\nend", "q", 2, "v", 6, "y"), (None, None, None, None, None, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, _id string, `a.b` int, _version string, removed_lines int, _lines string")
    got = remove_shared_blocks(table)
    assert got.columns == ["doc_id", "text", "_id", "a.b", "_version", "_lines", "removed_lines"]
    assert sorted(map(tuple, got.collect()), key=str) == [(1, f"first\n{block}", "p", 1, "u", "x", 0), (2, "second\nend", "q", 2, "v", "y", 6), (None, None, None, None, None, None, 0)]
