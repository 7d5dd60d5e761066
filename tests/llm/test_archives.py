"""ARC files of both versions become WARC files that read back alike.  All pages are made up."""

import gzip

from roster_engine.llm import archives

BLOCKS = {1: b"1 0 Example Crawler\nURL IP-address Archive-date Content-type Archive-length\n", 2: b"2 0 Example Crawler\n"}


def arc(version, pages):
    more = b" 200 - - 0 some.arc" if version == 2 else b""
    out = b""
    for url, kind, block in [(b"filedesc://some.arc", b"text/plain", BLOCKS[version]), *pages]:
        out += b"%s 192.0.2.7 20010203040506 %s%s %d\n%s\n" % (url, kind, more, len(block), block)
    return out


def page(body):
    return b"HTTP/1.0 200 OK\r\nServer: x\r\n\r\n" + body


PAGES = [
    (b"http://a.example/with space", b"text/html", page(b"one\r\n\r\nWARC/1.1\r\n\r\nnot a record")),
    (b"http://b.example/", b"image/png", page(bytes(range(256)))),
    (b"http://c.example/", b"text/html", page(b"")),
    (b"dns:a.example", b"text/dns", b"20010203040506\na.example. 1 IN A 192.0.2.7\n"),
]


def test_both_versions_convert_and_read_back(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "old.arc").write_bytes(arc(1, PAGES))
    members = arc(2, [*PAGES[1:3], (b"http://d.example/", b"text/html", page(b"four"))])
    (tmp_path / "in" / "new.arc.gz").write_bytes(gzip.compress(members[:300]) + gzip.compress(members[300:]))
    (tmp_path / "in" / "none.arc").write_bytes(b"")
    archives.convert(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    rows = archives.read_warc(spark, str(tmp_path / "out"))
    got = archives.with_originals(rows, "payload").collect()
    assert sorted(r.type for r in got) == ["resource", *["response"] * 4, *["revisit"] * 2, "warcinfo", "warcinfo"]
    whole = sorted((r.url, bytes(r.payload if r.payload is not None else r.original.payload)) for r in got if r.type != "warcinfo")
    want = [(u.decode(), b.partition(b"\r\n\r\n")[2] if b.startswith(b"HTTP") else b) for u, _, b in [*PAGES, *PAGES[1:3]]]
    assert whole == sorted([*want, ("http://d.example/", b"four")])
    for r in got:
        assert r.date == "2001-02-03T04:05:06Z" and r.address == "192.0.2.7"
        assert r.type == "warcinfo" or r.payload_digest == archives.digest(bytes(r.payload if r.payload is not None else r.original.payload))
        assert r.type not in ("response", "revisit") or r.http == "HTTP/1.0 200 OK\r\nServer: x"
    assert len({r.record_id for r in got}) == len(got)


def test_damage_costs_only_the_record_it_hits():
    whole = arc(1, PAGES)
    at = whole.index(b"http://b.example/")
    urls = [r["url"] for r in archives.arc_records("x", whole[:at] + b"?" + whole[at:].replace(b"20010203040506 image", b"2001 image", 1))]
    assert urls == [None, "http://a.example/with space", "http://c.example/", "dns:a.example"]
    assert [r["payload"] for r in archives.arc_records("x", whole[:-20])][-1] == PAGES[3][2][:-19]


def test_equal_archives_give_equal_records():
    assert list(archives.arc_records("x", arc(2, PAGES))) == list(archives.arc_records("x", arc(2, PAGES)))
