import re
from hashlib import sha1

import pytest

from crease.llm.warc import archived_pages, read_archive, write_archive

LONG = "é" * 400 + "x" * 200  # 1000 bytes
PAGES = [
    (1, "http://a/1", LONG), (2, "http://a/2 b", LONG), (9, None, LONG), (9, "http://a/9", LONG),
    (None, "http://a/none", LONG), (3, "u", LONG[:-1]), (4, "u", LONG[:-1]), (5, "u", None), (6, "u", ""),
    (7, "u\r\nWARC-Type: revisit", "a\r\nWARC-Type: revisit\r\n"),
]


@pytest.fixture(scope="module")
def table(spark):
    return spark.createDataFrame([(*p, "extra") for p in PAGES], "page_id long, url string, html string, digest string")


def parse(record):
    head, block = record.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    assert head.startswith(b"WARC/1.1\r\n") and block.endswith(b"\r\n\r\n")
    assert int(fields["Content-Length"]) == len(block) - 4
    return fields, block[:-4].split(b"\r\n\r\n", 1)[1]


def test_records_hold_what_was_archived(spark, table, scratch):
    write_archive(table, f"{scratch}/archive")
    rows = read_archive(spark, f"{scratch}/archive").collect()
    assert sorted((r.record_key or "", bytes(r.payload)) for r in rows) == sorted(
        (str(k or ""), (html or "").encode()) for k, _, html in PAGES
    )
    ids = set()
    for r in rows:
        fields, payload = parse(bytes(r.record))
        ids.add(fields["WARC-Record-ID"])
        assert fields["WARC-Type"] == r.record_type
        assert payload == (b"" if r.record_type == "revisit" else bytes(r.payload))
        assert fields["WARC-Payload-Digest"] == "sha1:" + sha1(r.payload).hexdigest()
    assert len(ids) == len(PAGES)
    assert spark.read.parquet(f"{scratch}/archive/payloads").count() == len({html or "" for *_, html in PAGES})


def test_the_largest_key_answers_for_equal_payloads(spark, table, scratch):
    table.write.parquet(f"{scratch}/pages.parquet")
    rows = archived_pages(spark, scratch).collect()
    shared = [r for r in rows if r.payload_bytes == 1000]
    assert sorted(r.record_type for r in shared) == ["response"] + ["revisit"] * 4
    assert {r.page_id for r in shared if r.record_type == "response"} == {9}
    assert all(r.refers_to == (9 if r.record_type == "revisit" else None) for r in rows)
    assert all(re.fullmatch("[0-9a-f]{40}", r.payload_digest) for r in rows)
    write_archive(spark.read.parquet(f"{scratch}/pages.parquet"), f"{scratch}/archive")
    records = read_archive(spark, f"{scratch}/archive").select("record").collect()
    assert sorted(r.record_digest for r in rows) == sorted(sha1(r.record).hexdigest() for r in records)


def test_a_damaged_payload_is_noticed(spark, table, scratch):
    write_archive(table, f"{scratch}/archive")
    damaged = spark.read.parquet(f"{scratch}/archive/payloads").selectExpr("digest", "concat(payload, X'00') as payload")
    damaged.write.parquet(f"{scratch}/copy/payloads")
    spark.read.parquet(f"{scratch}/archive/headers").write.parquet(f"{scratch}/copy/headers")
    with pytest.raises(Exception, match="damaged payload"):
        read_archive(spark, f"{scratch}/copy").select("payload_bytes").collect()


def test_no_pages(spark, table, scratch):
    write_archive(table.limit(0), f"{scratch}/archive")
    assert read_archive(spark, f"{scratch}/archive").count() == 0
