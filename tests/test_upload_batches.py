from datetime import datetime

import pyarrow as pa

from tabfit.plans import upload_jobs
from tabfit.sources.tables import INBOX_FILES, SUBMITTER_KEYS


def test_archived_tokens_are_dealt_out_by_upload(spark, tmp_path, capsys):
    """However few the paths are, the tokens aren't joined with them as they were scanned. The key is made up for the test."""
    files = [(i, f"{i}.csv", bytearray(b"a\n" * i), datetime(2026, 1, 1)) for i in range(3)]
    spark.createDataFrame(files, INBOX_FILES).write.parquet(f"{tmp_path}/inbox_files.parquet")
    key = (1, 1, "MDEyMzQ1Njc4OTAxMjM0NTY3ODkwMTIzNDU2Nzg5MDE=", datetime(2026, 1, 1), None)
    spark.createDataFrame([key], SUBMITTER_KEYS).write.parquet(f"{tmp_path}/submitter_keys.parquet")
    archive = upload_jobs.encrypted_input_archive(spark, str(tmp_path))
    archive.explain()
    joins = [line for line in capsys.readouterr().out.splitlines() if "Join [upload_id" in line]
    assert joins and not [line for line in joins if "Broadcast" in line]
    assert sorted((r.upload_id, r.path, len(r.token)) for r in archive.collect()) == [(0, "0.csv", 100), (1, "1.csv", 100), (2, "2.csv", 100)]
