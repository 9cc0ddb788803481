"""Schemas of Parquet deliveries, on small files that the test writes."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq

from leadlens.operators.deliveries import check_parquet_headers
from leadlens.sources.parquet_files import file_schemas
from leadlens.sources.tables import CONTACT_COLUMNS, LISTING_COLUMNS

DAY = dt.date(2025, 1, 2)
LISTING = dict(zip(LISTING_COLUMNS, (["L1"], ["house"], ["A"], ["B"], [5], [DAY], [DAY], ["A1"]), strict=True))


def test_every_fault_is_named(spark, tmp_path):
    folder = tmp_path / "listings" / "2025-01-02"
    folder.mkdir(parents=True)

    def write(name, columns):
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")

    write("a-good", LISTING | {"furnished_flag": ["yes"]})
    write("b-upper", {c.upper(): v for c, v in reversed(LISTING.items())})
    write("c-text", LISTING | {"price": ["5"], "updated_at": ["2025-01-02"]})
    write("d-columns", {c: v for c, v in LISTING.items() if c not in ("city", "price")} | {"Note ": ["x"]})
    write("e-empty-column", LISTING | {"price": pa.nulls(1)})
    write("f-no-rows", {c: pa.array([], pa.array(v).type) for c, v in LISTING.items()})
    (folder / "g-zero.parquet").touch()
    (folder / "h-junk.parquet").write_bytes(b"no Parquet file at all")
    whole = (folder / "a-good.parquet").read_bytes()
    (folder / "i-cut.parquet").write_bytes(whole[: len(whole) // 2])

    rows = check_parquet_headers(file_schemas(spark, f"file://{tmp_path}", "listings")).collect()
    got = {r["file_path"].split("/")[2][0]: tuple(r)[1:] for r in rows}
    everything = list(LISTING_COLUMNS)
    assert got == {
        "a": (True, [], [], True, [], True),
        "b": (True, [], [], False, [], True),
        "c": (True, [], [], True, ["price", "updated_at"], False),
        "d": (True, ["city", "price"], ["note"], True, [], False),
        "e": (True, [], [], True, [], True),
        "f": (True, [], [], True, [], True),
        "g": (False, everything, [], True, [], False),
        "h": (False, everything, [], True, [], False),
        "i": (False, everything, [], True, [], False),
    }
    assert {r["file_path"].rsplit("/", 1)[0] for r in rows} == {"listings/2025-01-02"}


def test_contact_files_have_their_own_contract(spark, tmp_path):
    folder = tmp_path / "contacts" / "2025-01-02"
    folder.mkdir(parents=True)
    row = dict(zip(CONTACT_COLUMNS, (["C1"], ["L1"], ["paid"], [dt.datetime(2025, 1, 2, 3)]), strict=True))
    pq.write_table(pa.table(row), folder / "a.parquet")
    pq.write_table(pa.table(row | {"contact_timestamp": ["2025-01-02"], "furnished_flag": ["1"]}), folder / "b.parquet")
    rows = check_parquet_headers(file_schemas(spark, str(tmp_path), "contacts")).orderBy("file_path").collect()
    assert [tuple(r)[1:] for r in rows] == [(True, [], [], True, [], True), (True, [], ["furnished_flag"], True, ["contact_timestamp"], False)]
    assert check_parquet_headers(file_schemas(spark, str(tmp_path), "listings")).count() == 0
