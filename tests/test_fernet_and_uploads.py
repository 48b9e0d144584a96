import csv
import io

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tabfit.functions.fernet import token_length, with_fernet_plaintext, with_fernet_token
from tabfit.plans import upload_jobs

# Published Fernet test key and vector (public specification), not a real secret.
TEST_KEY = "cw_0x689RpI-jtRR7oE8h_eQsKImvJapLeSbXpwF4e4="
OTHER_KEY = "Vl41Hj-5MYefO4R7W-wHePx3x4JE41rNmwpIIfC8EBA="
VECTOR = "gAAAAAAdwJ6wAAECAwQFBgcICQoLDA0ODy021cpGVWKZ_eEwCGM4BLLF_5CV9dOPmrhuVUPgJobwOz7JcbmrR64jVmpU4IwqDA=="


def test_fernet_vector(spark):
    df = spark.createDataFrame([(bytearray(b"hello"), TEST_KEY)], "p binary, k string")
    iv = F.unhex(F.lit("000102030405060708090a0b0c0d0e0f"))
    assert with_fernet_token(df, "p", "k", at=F.lit(499162800), iv=iv).first().token == VECTOR


def test_round_trip_lengths_and_rejections(spark):
    payloads = [b"", b"x" * 16, "nön-ascii ✓".encode(), bytes(range(256)) * 4, None]
    df = spark.createDataFrame([(i, bytearray(p) if p is not None else None, TEST_KEY, OTHER_KEY) for i, p in enumerate(payloads)],
                               "i int, p binary, k string, k2 string")
    tok = with_fernet_token(df, "p", "k")
    back = with_fernet_plaintext(tok, "token", "k", out="back").toPandas().sort_values("i")
    for p, row in zip(payloads, back.itertuples()):
        if p is None:
            assert row.token is None and not row.valid
        else:
            assert row.valid and bytes(row.back) == p
            assert len(row.token) == token_length(len(p)) and "\n" not in row.token
    wrong = with_fernet_plaintext(tok.where("p is not null"), "token", "k2", out="back").toPandas()
    assert not wrong.valid.any() and wrong.back.isna().all()
    other = F.when(F.substring("token", 20, 1) == "A", F.lit("B")).otherwise(F.lit("A"))
    changed = tok.where("p is not null").withColumn("token", F.overlay("token", other, 20, 1))
    assert not with_fernet_plaintext(changed, "token", "k", out="back").toPandas().valid.any()
    ivs = tok.where("p is not null").select(F.substring("token", 13, 22)).distinct().count()
    assert ivs == 4


def _files(spark, items):
    # Made-up upload files for the test, covering odd layouts.
    rows = [(i, f"landing/{i}.csv", bytearray(c), pd.Timestamp("2026-01-01", tz="UTC").to_pydatetime()) for i, c in items]
    return spark.createDataFrame(rows, "upload_id long, path string, content binary, modified_at timestamp")


ODD_FILES = [
    (1, b"\xef\xbb\xbfname,Year,RecLat,reclong,Mass,notes\r\n\"A, b\",1987.0,1.5,2.5,10,\"say \"\"hi\"\"\nthere\"\r\nB,,NaN,Infinity,-Infinity,x"),
    (2, b"year,reclat,reclong\n1990,1,2\n"),
    (3, b""),
    (4, b"year,reclat,reclong,mass\n"),
    (5, b"year,reclat,reclong,mass\nn/a,1,2,3\n1999,1,2,3"),
    (6, b"mass,reclong,reclat,year\n5,6,7,2001"),
]


def test_outcomes_and_per_file_models(spark, sf001):
    out = upload_jobs.upload_outcome_log(spark, sf001).toPandas()
    assert set(out.status) <= {"ok", "failed"}
    assert (out.status == "failed").sum() > 0 and (out.status == "ok").sum() > 0
    early = out[out.reason.isin(["empty file", "missing column", "non-numeric value"])]
    assert early.clean_rows.isna().all()


def test_archive_round_trip_is_byte_exact(spark, sf001):
    files = spark.read.parquet(f"{sf001}/inbox_files.parquet")
    key = upload_jobs.caller_key(spark, sf001)
    enc = upload_jobs.fernet_encrypt(spark, sf001)
    back = upload_jobs.decrypt_tokens(enc, key).join(files.select("upload_id", F.md5("content").alias("want")), "upload_id")
    got = back.select("valid", (F.md5("content") == F.col("want")).alias("same")).toPandas()
    assert got.valid.all() and got.same.all()
