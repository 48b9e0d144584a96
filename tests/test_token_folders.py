import os

from tabfit.plans.upload_jobs import read_archive
from tabfit.sources.token_folders import write_tokens

TOKENS = "upload_id long, token string"


def _tokens(spark, rows):
    return spark.createDataFrame(rows, TOKENS).repartition("upload_id")


def _stored(spark, path):
    return sorted(tuple(r) for r in read_archive(spark, path).collect())


def test_each_upload_has_one_plain_file(spark, tmp_path):
    """No checksum file stands beside it: each further file would cost a process that sets its rights. The tokens are made up."""
    path = f"file://{tmp_path}/archive"
    write_tokens(_tokens(spark, [(1, "a"), (2, "b"), (1, "c"), (-3, "d")]), path)
    assert {d: os.listdir(tmp_path / "archive" / d) for d in os.listdir(tmp_path / "archive") if "=" in d} == {
        "upload_id=1": ["tokens.txt"], "upload_id=2": ["tokens.txt"], "upload_id=-3": ["tokens.txt"],
    }
    assert _stored(spark, path) == [(-3, "d"), (1, "a"), (1, "c"), (2, "b")]


def test_a_rerun_replaces_only_the_uploads_it_writes(spark, tmp_path):
    """Also where Spark's writer filled the folder before. The tokens are made up."""
    plain, filled = f"{tmp_path}/plain", f"{tmp_path}/filled"
    first = _tokens(spark, [(1, "a"), (1, "b"), (2, "c")])
    write_tokens(first, plain)
    first.write.partitionBy("upload_id").text(filled)
    for path in (plain, filled):
        write_tokens(_tokens(spark, [(1, "new"), (3, "d")]), path)
        assert _stored(spark, path) == [(1, "new"), (2, "c"), (3, "d")]
