"""Web archives written and read back, on made-up pages."""

import base64
import hashlib

from parcelframe.llm import warc
from parcelframe.session import run_dir

# A whole record that a page quotes; it must stay part of the page.
QUOTED = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"


def archived(spark, pages, **options):
    path = f"{run_dir(spark, 'archive')}/pages"
    warc.write_warc(warc.with_revisits(spark, pages, **options), path)
    return path


def check(spark, rows, path, min_bytes=0):
    found, first = {r.page_id: r for r in warc.archived_pages(warc.read_warc(spark, path)).collect()}, {}
    assert len(found) == len(rows)
    for page, _, html, _ in sorted(rows):
        data = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        to = first.setdefault(digest, page) if len(data) >= min_bytes else page
        expected = (page, len(data), digest, "response" if to == page else "revisit", None if to == page else to)
        assert tuple(found[page]) == expected


def test_pages_survive_with_quoted_records_and_copies(spark):
    texts = ["a", None, "", "a", QUOTED * 3, "WARC/1.", f"x{QUOTED}WARC/1.WARC/1.", QUOTED, "é\r\n\r\n", "\r\n\r\n", "a"]
    texts += [f"p{i} " * 400 + (QUOTED if i % 7 == 0 else "") for i in range(300)]
    rows = [(i, None if i % 5 == 0 else f"http://x/{i} \r\n", t, "made up") for i, t in enumerate(texts)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, payload string").coalesce(1)
    settings = {"spark.sql.files.maxPartitionBytes": "50000", "spark.sql.files.openCostInBytes": "1000"}
    before = {key: spark.conf.get(key) for key in settings}
    try:  # small parts, so that records and quotations cross the places where the file is cut
        for key, value in settings.items():
            spark.conf.set(key, value)
        check(spark, rows, archived(spark, pages))
        check(spark, rows, archived(spark, pages, min_bytes=2), min_bytes=2)
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_damaged_files_and_empty_tables(spark):
    record = QUOTED.replace("hello", "{}")
    folder = run_dir(spark, "damaged")
    files = ["".join(record.format(f"{a}{i}xxx") for i in range(4)) for a in "abc"]
    files[1] = files[1][:-20]  # cut off in its last record
    files[2] = "no record" + files[2]
    for text in files:
        spark.createDataFrame([(text.removesuffix("\r\n\r\n"),)], "value string").coalesce(1).write.mode("append").option("lineSep", "\r\n\r\n").text(folder)
    read = sorted(bytes(r.payload) for r in warc.read_warc(spark, folder).collect())
    assert read == [b"a0xxx", b"a1xxx", b"a2xxx", b"a3xxx", b"b0xxx", b"b1xxx", b"b2xxx"]
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.archived_pages(warc.read_warc(spark, archived(spark, none))).count() == 0
