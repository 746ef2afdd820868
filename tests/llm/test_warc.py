import gzip
import os

from eventide.llm import warc


def test_round_trip_and_pushed_filters(spark):
    pages = [(1, "http://a/ü x", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b", None), (4, "http://b", ""), (5, "u", "long " * 100000),
             (2, None, "<p>é</p>"), (None, "n", "<p>é</p>"), (6, "h" * 20000, "end")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    records = warc.archived(table.repartition(3))
    rows = records.collect()
    assert len(rows) == len(pages)
    kinds = sorted((r.record_id, r.record_type, r.refers_to, r.payload_bytes) for r in rows)
    name = "<urn:page:{}>".format
    assert kinds == sorted(
        [(name(1), "response", None, 9), (name(2), "revisit", name(1), 9), (name(2), "revisit", name(1), 9), (name(""), "response", None, 9),
         (name(3), "response", None, 0), (name(4), "revisit", name(3), 0), (name(5), "response", None, 500000), (name(6), "response", None, 3)],
        key=lambda r: (r[0], r[1]))
    assert {bytes(r.payload).decode() for r in rows if r.payload is not None} == {"<p>é</p>", "", "long " * 100000, "end"}
    revisits = records.filter("record_type = 'revisit'")
    assert "= revisit" not in revisits._jdf.queryExecution().executedPlan().toString() and revisits.count() == 3
    assert records.filter("record_id in ('<urn:page:5>', '<urn:page:6>')").count() == 2


def test_empty_table(spark):
    assert warc.archived(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_archives_of_other_tools(spark, tmp_path):
    # Made up for the test.
    def record(kind, number, block, http=True):
        lines = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:{number}>", f"WARC-Target-URI: http://a/{number}", f"Content-Length: {len(block)}"]
        lines += ["Content-Type: application/http; msgtype=response"] if http else ["Content-Type: application/warc-fields"]
        return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    body = lambda i: b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + b"\r\n\r\npage %d " % i + os.urandom(10) * (300_000 if i == 2 else 1)
    records = [record("warcinfo", 0, b"software: x\r\n", http=False)] + [record("response" if i % 3 else "request", i, body(i)) for i in range(1, 9)]
    (tmp_path / "more").mkdir()
    (tmp_path / "plain.warc").write_bytes(b"".join(records[:5]))
    (tmp_path / "more" / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records[5:])))
    (tmp_path / "notes.txt").write_text("not an archive")
    warc.register(spark)
    found = spark.read.format("warc").load(str(tmp_path))
    rows = {r.record_id: r for r in found.collect()}
    assert sorted(rows) == [f"<urn:{i}>" for i in range(9)]
    assert bytes(rows["<urn:0>"].payload) == b"software: x\r\n"
    assert all(bytes(rows[f"<urn:{i}>"].payload).startswith(b"\r\n\r\npage %d " % i) for i in range(1, 9)) and rows["<urn:2>"].payload_bytes > 3_000_000
    assert {r.record_id for r in found.filter("record_type = 'response'").collect()} == {f"<urn:{i}>" for i in (1, 2, 4, 5, 7, 8)}
    assert spark.read.format("warc").load(str(tmp_path / "more" / "packed.warc.gz")).count() == 4
