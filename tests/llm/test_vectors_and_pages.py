"""Vector links and web archives on small built rows, held against plain Python."""

from __future__ import annotations

import gzip
import hashlib
import zlib
from pathlib import Path

import numpy as np

from spendrisk.llm.vector_links import vector_links
from spendrisk.llm.warc import captures, parse_archive, read_records, write_pages


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 8))
    rows = [(k, (centres[k % 6] * 9 + rng.normal(size=8) * 0.9).tolist(), k % 2) for k in range(300)]
    rows += [(300, None, 1), (301, [], 1), (302, [0.0] * 8, 1), (303, [float("nan")] * 8, 1), (304, [None] * 8, 1), (305, rows[0][1], None), (306, rows[0][1], 0), (307, [1.0], 0)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in vector_links(frame, block=16).collect()}
    unit = np.array([r[1] for r in [*rows[:300], rows[306]]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    ids, label = np.array([*range(300), 306]), np.array([*(k % 2 for k in range(300)), 0])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    assert len(found) == len(rows) and near.any()
    assert {k: found[k].n_links for k in found} == {**dict.fromkeys(found, 0), **dict(zip(ids.tolist(), near.sum(axis=1).tolist()))}
    smallest = np.arange(len(ids))
    while (lower := np.where(near, smallest, len(ids)).min(axis=1, initial=len(ids)).clip(max=smallest)).tolist() != smallest.tolist():
        smallest = lower
    assert {k: found[k].component_id for k in found} == {**{k: k for k in found}, **dict(zip(ids.tolist(), ids[smallest].tolist()))}
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())
    assert vector_links(frame.limit(0)).count() == 0


def test_archives_round_trip(spark, scratch_dir):
    page = "<p>é</p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 5
    rows = [(1, "http://a.example/x?y", page), (2, "http://b.example", page), (2, "http://b.example", page), (3, None, None), (4, "http://c.example/\r\nz", "short"), (5, "http://d.example", "short")]
    path = f"{scratch_dir}/archives"
    write_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), path, date="2024-01-01T00:00:00Z")
    found = {int(r.metadata[0].fields.split(":")[1]): r for r in captures(read_records(spark, path)).collect()}
    assert sorted(found) == [1, 2, 3, 4, 5]
    for page_id, _, html in rows:
        data = (html or "").encode()
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert [r.record_id for r in found[page_id].requests]
    assert [found[k].type for k in range(1, 6)] == ["response", "revisit", "response", "response", "response"]
    assert found[2].refers_to == found[1].record_id and found[2].payload is None and bytes(found[1].payload) == page.encode()


def test_every_row_is_archived(spark, scratch_dir):
    page = "<p>words</p>" * 20
    rows = [(1, "http://b.example", page), (1, "http://a.example", page), (1, "http://a.example", page), (2, "http://c.example", page), (2, None, page), (2, "", page), (None, None, page), (None, None, page)]
    path = f"{scratch_dir}/repeated"
    write_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), path, date="2024-01-01T00:00:00Z")
    found = captures(read_records(spark, path)).collect()
    assert len({r.record_id for r in found}) == len(found) == len(rows)
    assert sorted(r.uri or "" for r in found) == sorted(url or "" for _, url, _ in rows)
    responses = {r.record_id for r in found if r.type == "response"}
    assert len(responses) == 5 and all(r.refers_to in responses for r in found if r.type == "revisit")


def _made_up_record(kind, record_id, body, concurrent_to=None):
    head = [f"WARC-Type: {kind}", f"WARC-Record-ID: {record_id}", f"Content-Length: {len(body)}"]
    head += [f"WARC-Concurrent-To: {concurrent_to}"] if concurrent_to else []
    head += ["Content-Type: " + ("application/warc-fields" if kind == "metadata" else "application/http")]
    return "\r\n".join(["WARC/1.1", *head, "", ""]).encode() + body + b"\r\n\r\n"


def test_a_capture_is_one_row_with_all_its_records(spark, scratch_dir):
    # Made up for the test: several metadata records, in other files and before their response.
    folder = Path(scratch_dir) / "several"
    folder.mkdir()
    http = b"HTTP/1.1 200 OK\r\n\r\n"
    first = [_made_up_record("metadata", f"<m{k}>", b"n: %d" % k, "<a>") for k in (2, 1)] + [_made_up_record("metadata", "<lost>", b"n: 0", "<nowhere>")]
    second = [_made_up_record("response", "<a>", http + b"one"), _made_up_record("response", "<b>", http), _made_up_record("request", "<q>", b"GET / HTTP/1.1\r\n\r\n", "<a>")]
    (folder / "0.warc").write_bytes(b"".join(first))
    (folder / "1.warc.gz").write_bytes(gzip.compress(b"".join(second)))  # all in one member
    (folder / "2.warc.gz").write_bytes(gzip.compress(second[0]))  # again
    found = {r.record_id: r for r in captures(read_records(spark, str(folder))).collect()}
    assert sorted(found) == ["<a>", "<b>"]
    assert [m.fields for m in found["<a>"].metadata] == ["n: 1", "n: 2"] and [q.record_id for q in found["<a>"].requests] == ["<q>"]
    assert bytes(found["<a>"].payload) == b"one" and found["<b>"].payload_bytes == 0 and found["<b>"].metadata == []


def test_each_record_is_a_gzip_member_and_files_follow_page_sizes(spark, scratch_dir):
    rows = [(k, f"http://a.example/{k}", chr(97 + k) * 20_000_000 if k == 0 else chr(97 + k) * 1_000_000) for k in range(12)]
    path = f"{scratch_dir}/large"
    write_pages(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), path, date="2024-01-01T00:00:00Z", bytes_per_file=6_000_000)
    files = [f.read_bytes() for f in Path(path).glob("part-*")]
    assert len(files) >= 5
    members = 0
    for data in files:
        while data:
            unpacked = zlib.decompressobj(wbits=31)
            record = unpacked.decompress(data)
            assert unpacked.eof and record.startswith(b"WARC/1.1") and len(list(parse_archive(record))) == 1
            data, members = unpacked.unused_data, members + 1
    assert members == 3 * len(rows)
    found = captures(read_records(spark, path)).select("payload_bytes", "payload_digest").collect()
    assert sorted(r.payload_digest for r in found) == sorted(hashlib.sha256(html.encode()).hexdigest() for _, _, html in rows)
