"""ARC files of both versions through the conversion and back, on made-up records."""

import gzip
import hashlib
import os

import pytest

from loanlake.llm import archives
from loanlake.llm.archives import convert_arcs, read_warcs

FIELDS = {1: "URL IP-address Archive-date Content-type Archive-length", 2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"}


def arc(version, records):
    block = f"{version} 0 Crawler\n{FIELDS[version]}\n".encode()
    out = b"filedesc://x.arc 0.0.0.0 20010101000000 text/plain %d\n" % len(block) + block + b"\n"
    for url, date, content in records:
        middle = b"" if version == 1 else b"200 abc - 17 x.arc "
        out += f"{url} 1.2.3.4 {date} text/html ".encode() + middle + b"%d\n" % len(content) + content + b"\n"
    return out


def test_round_trip_with_revisits(spark, scratch):
    os.makedirs(f"{scratch}/arcs")
    http = b"HTTP/1.1 200 OK\r\nX-N: %d\r\n\r\n"
    long = ("é\r\n\r\nWARC/1.1\r\n" * 20).encode()
    one = [("http://a/", "20020101000000", http % 1 + long), ("http://b/", "20010101000000", http % 2 + long), ("http://c/", "20010101000000", http % 3)]
    two = [("http://d/", "20030101000000", http % 4 + long), ("dns:e", "20030101000000", b"plain record"), ("http://f/", "20030101000000", http % 5 + b"short"), ("http://g/", "20030101000000", http % 6 + b"short")]
    with open(f"{scratch}/arcs/one.arc", "wb") as f:
        f.write(arc(1, one))
    with gzip.open(f"{scratch}/arcs/two.arc.gz", "wb") as f:
        f.write(arc(2, two))
    convert_arcs(spark, f"{scratch}/arcs", f"{scratch}/warcs")
    rows = {r.http.partition("X-N: ")[2]: r for r in read_warcs(spark, f"{scratch}/warcs").collect()}
    assert {n: r.record_type for n, r in rows.items()} == {"1": "revisit", "2": "response", "3": "response", "4": "revisit", "": "resource", "5": "response", "6": "response"}
    assert rows["1"].refers_to == rows["4"].refers_to == rows["2"].record_id
    assert rows["1"].digest == rows["2"].digest == hashlib.sha256(long).hexdigest()
    assert rows["2"].length == len(long) and rows["1"].length is None and rows["3"].length == 0


def test_truncated_file_is_an_error(spark, scratch):
    os.makedirs(f"{scratch}/arcs")
    with open(f"{scratch}/arcs/one.arc", "wb") as f:
        f.write(arc(1, [("http://a/", "20020101000000", b"x" * 50)])[:-20])
    with pytest.raises(Exception, match="cut short"):
        convert_arcs(spark, f"{scratch}/arcs", f"{scratch}/warcs")


def test_bytes_of_any_kind_stay_and_repeated_records_share_an_id(spark, scratch):
    os.makedirs(f"{scratch}/arcs")
    http = b"HTTP/1.1 200 OK\r\nX-N: %d\r\n\r\n"
    # Made up: a Latin-1 page, the start of an image, and a record that was written twice.
    latin, image, page = "für später ".encode("latin-1") * 20, bytes(range(256)) * 3, b"page " * 50
    records = [("http://a/", "20020101000000", http % 1 + latin), ("http://b/", "20020101000000", http % 2 + image), *[("http://c/", "20020101000000", http % 3 + page)] * 2]
    with open(f"{scratch}/arcs/one.arc", "wb") as f:
        f.write(arc(1, records))
    convert_arcs(spark, f"{scratch}/arcs", f"{scratch}/warcs")
    rows = read_warcs(spark, f"{scratch}/warcs").collect()
    assert sorted((r.http.partition("X-N: ")[2], r.record_type, r.digest, r.length) for r in rows) == sorted(
        (str(n), "response", hashlib.sha256(p).hexdigest(), len(p)) for n, p in ((1, latin), (2, image), (3, page), (3, page)))


def test_no_files(spark, scratch):
    os.makedirs(f"{scratch}/arcs")
    convert_arcs(spark, f"{scratch}/arcs", f"{scratch}/warcs")
    assert read_warcs(spark, f"{scratch}/warcs").count() == 0


def test_files_are_parsed_once_for_digests_and_once_for_payloads(spark, scratch, monkeypatch):
    os.makedirs(f"{scratch}/arcs")
    http = b"HTTP/1.1 200 OK\r\n\r\n"
    with open(f"{scratch}/arcs/one.arc", "wb") as f:
        f.write(arc(1, [(f"http://{host}/", "20020101000000", http + b"same page " * 20) for host in "abc"]))
    parse, log = archives._parse, f"{scratch}/parsed"

    def logged(with_payload):
        inner = parse(with_payload)

        def run(batches):
            def seen():
                for batch in batches:
                    with open(log, "a") as f:
                        f.write(f"{with_payload}\n" * batch.num_rows)
                    yield batch

            return inner(seen())

        return run

    monkeypatch.setattr(archives, "_parse", logged)
    convert_arcs(spark, f"{scratch}/arcs", f"{scratch}/warcs")
    with open(log) as f:
        assert sorted(f.read().split()) == ["False", "True"]
    assert read_warcs(spark, f"{scratch}/warcs").where("record_type = 'revisit'").count() == 2
