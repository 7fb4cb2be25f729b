import gzip
import hashlib

import pytest

from batchflow.llm import warc

COLUMNS = "page_id bigint, url string, html string, payload string"


@pytest.fixture()
def archive(spark, tmp_path):
    """Writes pages to a new archive; gives its folder."""
    warc.register(spark)

    def write(rows):
        pages = spark.createDataFrame([(*row, "x") for row in rows], COLUMNS).repartition(3)
        warc.archived(pages, "page_id").write.format("warc").mode("append").save(str(tmp_path / "archive"))
        return str(tmp_path / "archive")

    return write


PAGES = [
    (1, "http://a.example/1", "é" * 600), (2, "http://a.example/2", "é" * 600), (7, None, "é" * 600),
    (3, "http://b.example/\r\nX: y", "short"), (4, "http://b.example/4", "short"), (5, "http://b.example/5", None),
    (6, "http://c.example/6", "WARC/1.1\r\n\r\n" * 30_000), (8, "http://c.example/ü", ""),
]


def test_payloads_come_back_and_equal_ones_are_revisits(spark, archive):
    rows = {row["record_id"]: row for row in spark.read.format("warc").load(archive(PAGES)).collect()}
    assert len(rows) == len(PAGES)
    for page_id, url, html in PAGES:
        row, payload = rows[f"<urn:page_id:{page_id}>"], (html or "").encode()
        revisit = page_id in (1, 2)
        assert row["record_type"] == ("revisit" if revisit else "response")
        assert row["refers_to"] == ("<urn:page_id:7>" if revisit else None)
        assert row["payload"] == (None if revisit else payload)
        assert row["payload_length"] == len(payload)
        assert row["payload_digest"] == "sha1:" + hashlib.sha1(payload).hexdigest()
        assert row["target_uri"] == (url and url.replace("\r\n", "%0D%0A"))


def test_filters_on_headers_agree_with_filters_after_reading(spark, archive):
    records = spark.read.format("warc").load(archive(PAGES))
    plain = spark.createDataFrame(records.collect(), records.schema)
    for condition in ["record_type = 'revisit'", "record_type <> 'revisit'", "target_uri like 'http://b%'",
                      "record_id in ('<urn:page_id:1>', '<urn:page_id:5>')", "refers_to is null", "refers_to is not null",
                      "payload_length > 1000 and record_type = 'response'", "target_uri >= 'http://b'"]:
        ids = [sorted(row["record_id"] for row in df.where(condition).collect()) for df in (records, plain)]
        assert ids[0] == ids[1], condition


def test_unwanted_payloads_are_not_read(tmp_path):
    whole = warc.member_of(warc.record_of({"record_type": "response", "record_id": "<a>", "payload": b"x" * 100}))
    # Made up for the test: the second record's payload is damaged, which only reading it can notice.
    other = bytearray(warc.member_of(warc.record_of({"record_type": "other", "record_id": "<b>", "payload": bytes(range(256)) * 999})))
    other[-600:-8] = bytes(592)
    path = tmp_path / "made.warc.gz"
    path.write_bytes(whole + bytes(other) + whole)
    with path.open("rb") as file:
        reader = warc.WarcReader(str(path), ["record_id"])
        assert [row["record_id"] for row in reader.records(file, path.stat().st_size)] == ["<a>", "<b>", "<a>"]
        with pytest.raises(Exception):
            list(warc.WarcReader(str(path), ["payload"]).records(file, path.stat().st_size))


def test_archives_of_other_writers(spark, tmp_path):
    record = b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <r>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    (tmp_path / "other.warc.gz").write_bytes(gzip.compress(record) * 3)
    warc.register(spark)
    rows = spark.read.format("warc").load(str(tmp_path)).select("record_type", "payload", "payload_length").collect()
    assert [tuple(row) for row in rows] == [("resource", b"hello", 5)] * 3


def test_empty_table(spark, archive):
    assert spark.read.format("warc").load(archive([])).count() == 0
