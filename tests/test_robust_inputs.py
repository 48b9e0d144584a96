"""Inputs that once stopped a job or gave a wrong result. All rows are made up for the test."""

import glob
import os
from datetime import datetime

import numpy as np
import pytest

from tabfit.functions.fernet import with_fernet_plaintext, with_fernet_token
from tabfit.operators.least_squares import fit_groups
from tabfit.plans import streaming_jobs, upload_jobs
from tabfit.sources.tables import LANDINGS


def test_streams_read_tables_stored_as_folders(spark, odd, tmp_path):
    for name in ("landings", "uploads"):
        spark.read.parquet(f"{odd}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (streaming_jobs.streaming_clean_append, streaming_jobs.streaming_hourly_arrivals):
        one, many = (sorted(map(str, job(spark, where).collect())) for where in (odd, str(tmp_path)))
        assert one == many and one
    assert spark.read.schema(LANDINGS).parquet(f"{tmp_path}/landings.parquet").count() > 0


def test_constant_feature_is_singular(spark):
    rows = [(g, 1900.0 + i % 40, 0.1 + g / 7, float(i * i % 97), float(i % 13)) for g in range(40) for i in range(60)]
    frame = spark.createDataFrame(rows, "g int, year double, reclat double, reclong double, label double").repartition(7)
    fits = fit_groups(frame, ["year", "reclat", "reclong"], "label", by=["g"]).collect()
    assert len(fits) == 40 and {r.status for r in fits} == {"failed"}


@pytest.fixture
def shop(spark, tmp_path):
    big = 10**12
    customers = [(big + i, None if i == 0 else f"c{i}", 1) for i in range(6)]
    orders = [(i, big + i % 6, 10.0, datetime(2026, 1 + i % 3, 5)) for i in range(24)] + [(99, 5, 1.0, datetime(2026, 1, 5))]
    lines = [(o[0], big + (o[0] * 7 + k) % 15, 1.0 + k, 5.0, 0.0) for o in orders for k in range(2)]
    spark.createDataFrame(customers, "c_custkey long, c_name string, c_nationkey int").write.parquet(f"{tmp_path}/customer.parquet")
    spark.createDataFrame(orders, "o_orderkey long, o_custkey long, o_totalprice double, o_orderdate timestamp").write.parquet(f"{tmp_path}/orders.parquet")
    spark.createDataFrame(lines, "l_orderkey long, l_partkey long, l_quantity double, l_extendedprice double, l_discount double").write.parquet(f"{tmp_path}/lineitem.parquet")
    return str(tmp_path), {(o[1], x[1]) for o in orders for x in lines if x[0] == o[0]}


def test_key_rotation(spark, tmp_path):
    """The keys are made up. A token that can't be read under its old key stays in the archive."""
    keys = spark.createDataFrame([(1, "A" * 43 + "="), (2, "B" * 42 + "A=")], "key_id long, fernet_key string")
    plain = spark.createDataFrame([(1, b"one", "A" * 43 + "="), (2, b"two", "B" * 42 + "A=")], "upload_id long, content binary, k string")
    with_fernet_token(plain, "content", "k").selectExpr("upload_id", "1L as key_id", "token").write.parquet(f"{tmp_path}/old")
    old = spark.read.parquet(f"{tmp_path}/old")
    after = upload_jobs.reencrypt(old, old.selectExpr("upload_id", "2L as new_key_id"), keys, f"{tmp_path}/work")
    assert sorted((r.upload_id, r.old_key_id, r.key_id) for r in after.collect()) == [(1, 1, 2), (2, None, 1)]
    opened = with_fernet_plaintext(after.join(keys, "key_id"), "token", "fernet_key", out="p", valid="ok").where("upload_id = 1").first()
    assert bytes(opened.p) == b"one" and opened.ok
    stored = {c for part in ("staging", "archive") for c in spark.read.parquet(f"{tmp_path}/work/{part}").columns}
    assert stored == {"upload_id", "new_key_id", "new_token", "old_key_id", "key_id", "token"}
