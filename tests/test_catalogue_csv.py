from tabfit.sources.files import read_catalogue_csv


def test_one_file_is_read_in_blocks(spark, tmp_path):
    """Records with line breaks, commas and quotes stay whole wherever a block ends. The notes are made up for the test."""
    notes = ["plain", 'a "quoted", word', "two\nlines", "\n\n", "crlf\r\nend", "long\n" * 300, None]
    want = [(i, i / 4, notes[i % 7]) for i in range(700)]
    cells = (f'{i},{x},' + ("" if n is None else '"' + n.replace('"', '""') + '"') for i, x, n in want)
    (tmp_path / "one.csv").write_bytes("\n".join(["id,x,Notes", *cells, ""]).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = read_catalogue_csv(spark, str(tmp_path))
        assert rows.dtypes == [("id", "int"), ("x", "double"), ("Notes", "string")]
        assert sorted(map(tuple, rows.collect())) == want
        assert rows.rdd.getNumPartitions() > 1
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
