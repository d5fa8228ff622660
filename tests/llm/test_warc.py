"""Archives written and read back.  All pages are made up for the tests."""

import base64
import gzip
import hashlib
import os
import random

import pytest

from candela.llm import warc

COPY = "<p>The same page under many addresses.</p>"


@pytest.fixture(scope="module")
def pages():
    rng = random.Random(4)
    noise = "".join(chr(rng.randrange(32, 0x2FFF)) for _ in range(200_000))
    rows = [(i, f"http://site{i % 3}.example/{i} ü", COPY) for i in range(300)]
    rows += [(400 + i, "http://x.example/", f"{i}\r\n\r\n{noise[: i * 37]}") for i in range(60)]
    return rows + [(900, None, None), (901, "http://y.example/", ""), (902, "http://z.example/", noise), (903, "a\r\nb", "\x1f\x0b\x08 WARC/1.1")]


@pytest.fixture(scope="module")
def archives(spark, pages, tmp_path_factory):
    table = spark.createDataFrame([(html, i, url, "x") for i, url, html in pages], "html string, page_id long, url string, digest string")
    path = str(tmp_path_factory.mktemp("archives") / "all")
    assert warc.write_archives(table.repartition(3), path) == len(pages)
    return path


@pytest.mark.parametrize("range_bytes", [1000, 70_001, 1 << 25])
def test_every_range_size_reads_each_record_once(spark, pages, archives, range_bytes):
    found = {int(r.record_id.split(":")[-1]): r for r in warc.read_archives(spark, archives, range_bytes).collect()}
    assert len(found) == len(pages)
    holder = {}
    for i, _, html in pages:
        holder[html or ""] = max(i, holder.get(html or "", i))
    for i, url, html in pages:
        r, data = found[i], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        if holder[html or ""] == i:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, data)
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", f"urn:page:{holder[html or '']}", None)
        assert (r.target_uri is None) == (url is None)


def test_files_are_valid_archives(archives):
    for name in os.listdir(archives):
        if name.endswith(".warc.gz"):
            with gzip.open(os.path.join(archives, name)) as file:
                content = file.read()
            assert content.startswith(b"WARC/1.1\r\n") and content.endswith(b"\r\n\r\n") or not content
        else:
            assert name.startswith(".")


def test_small_payloads_and_repeated_rows(spark, tmp_path):
    rows = [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "long enough"), (3, "u", "long enough"), (None, "u", "long enough")]
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "a"), least_bytes=5)
    found = sorted((r.record_type, r.record_id, r.refers_to or "") for r in warc.read_archives(spark, str(tmp_path / "a")).collect())
    assert found == [
        ("response", "urn:page:1", ""),
        ("response", "urn:page:2", ""),
        ("response", "urn:page:3", ""),
        ("revisit", "urn:page:", "urn:page:3"),
        ("revisit", "urn:page:3", "urn:page:3"),
    ]


def test_damaged_member_costs_only_itself(spark, tmp_path):
    noise = random.Random(1).randbytes(3000)
    members = [warc._member(warc.record(i, "u", noise[i:], 3000 - i, "x", None, "2020-01-01T00:00:00Z")) for i in range(5)]
    members[2] = members[2][:1000] + b"\0" * 20 + members[2][1020:]
    (tmp_path / "cut.warc.gz").write_bytes(b"".join(members)[:-9])
    found = warc.read_archives(spark, str(tmp_path)).orderBy("position").collect()
    assert [r.record_type for r in found] == ["response", "response", "damaged", "response", "damaged"]


def test_empty_table(spark, tmp_path):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.write_archives(empty, str(tmp_path / "none")) == 0
    assert warc.read_archives(spark, str(tmp_path / "none")).count() == 0
