"""Streams that must see each line once: any order, any batch size, restarts and repeated batches."""

import random

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tabfit.operators.run_store import RunStore
from tabfit.sources.tables import LANDINGS
from tabfit.streaming import exact_lines, jobs


@pytest.fixture(scope="module")
def shuffled(odd):
    """The landings in random order, with further copies of a tenth of the rows."""
    table = pq.read_table(f"{odd}/landings.parquet")
    at = list(range(table.num_rows))
    at += random.Random(1).sample(at, len(at) // 10)
    random.Random(2).shuffle(at)
    return table.take(pa.array(at))


def deliver(table, folder, parts, wanted):
    for i in wanted:
        low, high = i * table.num_rows // parts, (i + 1) * table.num_rows // parts
        pq.write_table(table.slice(low, high - low), folder / f"part-{i}.parquet")


def test_each_row_is_kept_once(spark, odd, shuffled, tmp_path, monkeypatch):
    monkeypatch.setattr(exact_lines, "SPAN", 64)
    (tmp_path / "in").mkdir()
    for wanted in ([0, 1], [2, 3]):  # the second round is a restart
        deliver(shuffled, tmp_path / "in", 4, wanted)
        exact_lines.drop_retries(jobs.folder_stream(spark, str(tmp_path / "in"), LANDINGS, max_files=1), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    want = spark.read.parquet(f"{odd}/landings.parquet").dropDuplicates(["upload_id", "line_no"])
    got = exact_lines.kept_rows(spark, str(tmp_path / "out"))
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0

    store = RunStore(spark, str(tmp_path / "out"))
    exact_lines.keep_new_lines(store, spark.read.parquet(str(tmp_path / "in" / "part-3.parquet")), 3)  # the last batch again
    assert exact_lines.kept_rows(spark, str(tmp_path / "out")).count() == want.count()


def test_ranges_of_neighbours_merge(spark):
    known = spark.createDataFrame([(1, 0, [(2, 4), (9, 9)])], exact_lines._SEEN)
    lines = spark.createDataFrame([(1, 5), (1, 8), (1, 12), (2, 3)], "upload_id bigint, line_no int")
    got = {(r.upload_id, r.part): [tuple(x) for x in r.ranges] for r in exact_lines.merged_ranges(known, lines).collect()}
    assert got == {(1, 0): [(2, 5), (8, 9), (12, 12)], (2, 0): [(3, 3)]}


@pytest.mark.parametrize("parts", [1, 3])
def test_notices_for_any_batches(spark, odd, shuffled, tmp_path, parts):
    uploads = spark.read.parquet(f"{odd}/uploads.parquet")
    (tmp_path / "in").mkdir()
    for i in range(parts):
        deliver(shuffled, tmp_path / "in", parts, [i])
        exact_lines.completion_notices(jobs.folder_stream(spark, str(tmp_path / "in"), LANDINGS, max_files=1), uploads, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    got = exact_lines.published_notices(spark, str(tmp_path / "out"), uploads).toPandas().set_index("upload_id").sort_index()

    lines = pd.read_parquet(f"{odd}/landings.parquet").drop_duplicates(["upload_id", "line_no"])
    times = {u: sorted(t) for u, t in lines.groupby("upload_id").received_at}
    sent = pd.read_parquet(f"{odd}/uploads.parquet").dropna(subset=["declared_rows"])
    want = {u: (int(n), times[u][int(n) - 1], at) for u, n, at in zip(sent.upload_id, sent.declared_rows, sent.received_at) if n >= 1 and len(times.get(u, [])) >= n}
    assert len(want) > 10 and list(got.index) == sorted(want)
    for u, r in got.iterrows():
        n, moment, at = want[u]
        assert r.declared_rows == n
        assert r.completed_at.tz_localize(None) == moment.tz_localize(None)
        assert r.wait_seconds == pytest.approx((moment - at).total_seconds(), abs=1e-6)
