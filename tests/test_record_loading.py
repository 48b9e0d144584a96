"""Loading by a declared schema, and the folder service. The CSV files below are made up for the test."""

import csv
import io
import re
from decimal import Decimal

import pandas as pd
import pytest

from tabfit.operators.run_store import RunStore
from tabfit.plans import folder_service, upload_jobs
from tabfit.plans.record_loading import FILES, HEADERS, SET_ASIDE, load_files, loaded_records, load_waiting_uploads

HEADER = "ID,Name,year,reclat,reclong,mass\n"
MADE_UP = {
    1: HEADER + '7,"a, b",1987.0,1.5,2,NaN\n9223372036854775807,,1e3,-Infinity,,3e-2\n1.5,x,1900,1,1,1\n2,x,3000000000,1,1,1\n3,x,n/a,1,1, 1\n4,x,1,1,1\n5,x,1,1,1,1,1\n',
    2: "year,reclat,mass\n1,2,3\n",
    3: "",
    4: "mass,reclong,reclat,YEAR,notes,other\n1,2,3,4,,x",
}


def test_records_are_loaded_or_set_aside(spark, tmp_path):
    store = RunStore(spark, str(tmp_path))
    files = spark.createDataFrame([(i, bytearray(t.encode())) for i, t in MADE_UP.items()], "upload_id long, content binary")
    load_files(store, files.where("upload_id < 3"))
    load_files(store, files)
    load_files(store, files)  # nothing is new
    got = {(r.upload_id, r.line_no): r for r in loaded_records(store).collect()}
    assert sorted(got) == [(1, 2), (1, 3), (4, 2)]
    assert (got[1, 2].record_id, got[1, 2].name, got[1, 2].year, str(got[1, 2].mass)) == (7, "a, b", 1987, "nan")
    assert (got[1, 3].record_id, got[1, 3].name, got[1, 3].year, got[1, 3].reclat, got[1, 3].reclong, got[1, 3].mass) == (2**63 - 1, None, 1000, float("-inf"), None, 0.03)
    assert (got[4, 2].mass, got[4, 2].year, got[4, 2].notes, got[4, 2].name) == (1.0, 4, None, None)
    aside = {line: list(wrong) for line, wrong in store.read("set_aside", SET_ASIDE).select("line_no", "columns").collect()}
    assert aside == {4: ["record_id"], 5: ["year"], 6: ["mass", "year"], 7: [], 8: []}
    refused = {r.upload_id: list(r.missing_columns) for r in store.read("files", FILES).collect()}
    assert refused == {1: [], 2: ["reclong"], 3: ["year", "reclat", "reclong", "mass"], 4: []}


def whole(text, bits):
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII):
        return None
    value = Decimal(text)
    return int(value) if value == int(value) and -(2 ** (bits - 1)) <= value < 2 ** (bits - 1) else None


def test_all_waiting_files(spark, odd):
    """Which records of the given files are loaded, by Python's own csv and decimal modules."""
    want = {}
    for upload, content in pd.read_parquet(f"{odd}/inbox_files.parquet")[["upload_id", "content"]].itertuples(index=False):
        rows = list(csv.reader(io.StringIO(content.decode("utf-8-sig"), newline="")))
        names = [c.lower() for c in rows[0]] if rows else []
        if not {"year", "reclat", "reclong", "mass"} <= set(names):
            continue
        for line, cells in enumerate(rows[1:], 2):
            cell = dict(zip(reversed(names), reversed(cells), strict=False)) if len(cells) == len(names) else None
            if cell is None:
                continue
            ids = [whole(cell.get(c) or "0", bits) for c, bits in (("id", 64), ("year", 32))]
            numbers = [cell[c] in ("", "NaN", "Infinity", "-Infinity") or re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", cell[c], re.ASCII) for c in ("mass", "reclat", "reclong")]
            if None not in ids and all(numbers):
                want[upload, line] = (ids[0] if cell.get("id") else None, cell.get("name") or None, ids[1] if cell["year"] else None)
    got = {(r.upload_id, r.line_no): (r.record_id, r["name"], r.year) for r in load_waiting_uploads(spark, odd).collect()}
    assert got == want and len(HEADERS) == 11


@pytest.fixture(scope="module")
def dropped(spark, odd):
    files = spark.read.parquet(f"{odd}/inbox_files.parquet").join(spark.read.parquet(f"{odd}/uploads.parquet").select("upload_id", "file_name", "received_at"), "upload_id")
    return files.orderBy("received_at", "upload_id").collect()


def test_rounds_streams_and_single_runs_give_the_same_reports(spark, odd, dropped, tmp_path):
    uploads = spark.createDataFrame([(r.path, r.upload_id, r.file_name, r.received_at) for r in dropped], "path string, upload_id long, file_name string, received_at timestamp")
    folder = tmp_path / "landing"
    for part in (dropped[::2], dropped[1::2], []):  # the last round is a restart without new files
        for r in part:
            (folder / r.path).parent.mkdir(parents=True, exist_ok=True)
            (folder / r.path).write_bytes(bytes(r.content))
        folder_service.process_arriving(spark, str(folder), uploads, str(tmp_path / "stream"), str(tmp_path / "checkpoint"), files_at_a_time=20)
    folder_service.process_all(spark, str(folder), uploads, str(tmp_path / "once"))
    folder_service.process_all(spark, str(folder), uploads, str(tmp_path / "once"))
    streamed, once = (sorted(map(tuple, folder_service.fetch_reports(spark, str(tmp_path / s)).select("file_name", "upload_id", "line_no").collect())) for s in ("stream", "once"))
    assert streamed == once and streamed

    log = {r.upload_id: r.status for r in folder_service.outcomes(spark, str(tmp_path / "stream")).collect()}
    assert len(log) == len(dropped) == folder_service.outcomes(spark, str(tmp_path / "stream")).count()
    scored = upload_jobs.scored_files(spark.read.parquet(f"{odd}/inbox_files.parquet"))[0].select("upload_id", "line_no").collect()
    valid = {}
    for r in dropped:
        if log[r.upload_id] == "ok":
            valid[r.file_name] = r.upload_id
    assert streamed == sorted((name, u, r.line_no) for name, u in valid.items() for r in scored if r.upload_id == u)
    longest = max(valid, key=len)
    assert folder_service.fetch_report(spark, str(tmp_path / "stream"), longest).count() == sum(s[0] == longest for s in streamed)
    for name in ("", "../x", "a*"):
        with pytest.raises(ValueError):
            folder_service.fetch_report(spark, str(tmp_path / "stream"), name)
