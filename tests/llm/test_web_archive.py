"""Archives against the pages they were made from."""

import base64
import hashlib
import io
import os
from collections import Counter

import zstandard

from casetrail.llm.web_archive import BundleReader, BundleWriter, archive_index, find_page, parse_records, read_archives, record, write_archives

SCHEMA = "page_id long, url string, html string, sha string, same string"
PAGES = [(i, f"http://example.org/{i} \r\n", "<p>é" + "x" * (i % 7) * 300, "s", "t") for i in range(60)]
PAGES += [(100, None, None, "s", "t"), (101, "", "", "s", "t"), (102, "u", "WARC/1.1\r\n\r\n", "s", "t")]


def _expected(pages, min_bytes=0):
    groups = {}
    for page_id, _, html, *_ in pages:
        groups.setdefault((html or "").encode(), []).append(page_id)
    out = Counter()
    for payload, ids in groups.items():
        digest, ids = base64.b32encode(hashlib.sha1(payload).digest()).decode(), sorted(ids, key=lambda i: (i is not None, i))
        for k, i in enumerate(ids):
            whole = k == len(ids) - 1 or len(payload) < min_bytes
            out[i, len(payload), digest, "response" if whole else "revisit", None if whole else ids[-1]] += 1
    return out


def test_pages_come_back(spark, tmp_path):
    pages = PAGES + [PAGES[59], PAGES[59], (None, "u", "no id", "s", "t"), (None, "u", PAGES[3][2], "s", "t")]
    for k, min_bytes in enumerate((0, 500)):
        out = f"{tmp_path}/{k}"
        write_archives(spark.createDataFrame(pages, SCHEMA).repartition(3), out, min_bytes, frame_bytes=2000)
        assert Counter(map(tuple, read_archives(spark, out).collect())) == _expected(pages, min_bytes)
    assert [payload.decode() for fields, payload in find_page(spark, out, 102)] == [PAGES[-1][2]]
    assert archive_index(spark, out).where("frame > 0").count() > 0


def test_any_zstandard_reader_reads_whole_files(spark, tmp_path):
    write_archives(spark.createDataFrame(PAGES, SCHEMA), str(tmp_path), frame_bytes=3000, date="2020-01-01T00:00:00Z")
    found = []
    for name in (n for n in os.listdir(tmp_path) if n.endswith(".warc.zst")):
        with open(tmp_path / name, "rb") as f:
            found += parse_records(zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True).read())
    assert len(found) == len(PAGES)
    assert all(" " not in fields["WARC-Target-URI"] and fields["WARC-Date"] == "2020-01-01T00:00:00Z" for fields, _, _ in found)


def test_frames_are_found_by_the_seek_table(tmp_path):
    data, stream = [record(i, "u", b"z" * 50 * i, "d") for i in range(30)], io.BytesIO()
    bundle = BundleWriter(stream, 1500)
    places = [bundle.add(d) for d in data]
    bundle.close()
    (tmp_path / "a.warc.zst").write_bytes(stream.getvalue())
    reader = BundleReader(str(tmp_path / "a.warc.zst"))
    assert len(reader.places) == places[-1][0] + 1 > 3
    for (frame, offset), d in zip(reversed(places), reversed(data)):
        assert reader.frame(frame)[offset:offset + len(d)] == d


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], SCHEMA), str(tmp_path))
    assert read_archives(spark, str(tmp_path)).count() == 0
