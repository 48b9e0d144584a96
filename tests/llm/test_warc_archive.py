"""Archives read back against the pages written, magic inside payloads included."""

from hashlib import sha256

from tabfit.llm.warc_archive import read_archive, write_archive

#: Made-up payloads that imitate records, whole and broken.
FAKE = "WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
LONG = "Une page répétée. " * 20
PAGES = [
    (1, "http://a/1", "x" + FAKE + "tail"), (2, None, None), (3, "u\r\nWARC-Type: fake", ""), (4, "http://a/4", LONG), (5, "http://a/5", LONG), (6, "http://a/6", "short"), (7, "http://a/7", "short"),
    (8, "http://a/8", FAKE * 30), (9, "http://a/9", "WARC/1.0\r\n"), (10, "http://a/10", "\r\n\r\nWARC/1.0\r\nContent-Length: 999999\r\n\r\n"), (11, "http://a/11", "é🙂" * 100_000), (12, "http://a/12", FAKE * 30), (13, "h", "end\r\n\r\n"),
]


def check(spark, path, pages, **options):
    frame = spark.createDataFrame([(*p, "x") for p in pages], "page_id long, url string, html string, digest string").coalesce(2)
    write_archive(frame, path, **options)
    got = sorted((int(r.record_id[10:-1]), r.record_type, r.refers_to, r.payload_bytes, r.payload_digest) for r in read_archive(spark, path).collect())
    want, seen = [], {}
    for page_id, _, html in sorted(pages, key=lambda p: p[0]):
        data = (html or "").encode()
        first = seen.setdefault(data, page_id) if len(data) >= 100 else page_id
        again = first != page_id
        want.append((page_id, "revisit" if again else "response", f"<urn:page:{first}>" if again else None, len(data), sha256(data).hexdigest()))
    assert got == want


def test_round_trip(spark, tmp_path):
    check(spark, f"{tmp_path}/packed", [*PAGES, PAGES[3]])
    check(spark, f"{tmp_path}/none", [])


def test_files_read_in_splits(spark, tmp_path):
    """Records and magic lines that straddle input splits are found all the same."""
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        check(spark, f"{tmp_path}/plain", [p for p in PAGES if p[0] != 11] + [(100 + i, "u", f"{i} {FAKE * (i % 3)}") for i in range(50)], compression="none")
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
