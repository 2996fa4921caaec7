import hashlib

from tessitura.llm.scratch import Scratch
from tessitura.llm.web_archive import look_up, url_key, write_archives, write_index


def test_url_keys():
    assert url_key("http://www.Example.com:80/A?b=C#d") == "com,example)/a?b=c"
    assert url_key("https://a.b.org:8080") == "org,b,a:8080)/"
    assert url_key(None) == "-" and url_key("http://[bad") == "-http://[bad" and url_key("") == "-"


def test_all_captures_are_found_again(spark):
    page = "<p>é</p>" * 20
    rows = [(i, f"http://host{i % 7}.org/{i % 400}", f"page {i} " * 20) for i in range(1500)]
    rows += [(3001, "http://x.org/", page), (3000, "http://y.org/ü\r\nWARC-Type: x", page), (3002, None, page), (3003, "", "short"), (3004, "a", "short"),
             (3005, "http://z.org", None), (None, "http://z.org", ""), (3002, None, page)]
    pages = spark.createDataFrame([(*r, "mine") for r in rows], "page_id long, url string, html string, digest string")
    scratch = Scratch(spark)
    captures = scratch.save(write_archives(pages, f"{scratch.folder}/a"))
    index = scratch.save(write_index(captures, f"{scratch.folder}/a", 4))
    found = sorted(((r.page_id or 0, r.url or "", r.record_type, r.refers_to, r.payload_digest, r.payload_bytes, r.payload and bytes(r.payload))
                    for r in look_up(pages.select("url"), index, scratch.folder).collect()), key=str)
    first = {}
    for i, _, html in sorted(rows, key=lambda r: r[0] or 0):
        first.setdefault(html, i)
    want = []
    for i, url, html in rows:
        data = (html or "").encode()
        again = len(data) >= 100 and first[html] != i
        want.append((i or 0, url or "", "revisit" if again else "response", first[html] if again else None,
                     hashlib.sha256(data).hexdigest(), len(data), None if again else data))
    assert found == sorted(want, key=str)
    asked = spark.createDataFrame([("http://HOST3.org/3",), ("http://nowhere.org",)], "url string")
    assert {r.page_id for r in look_up(asked, index, scratch.folder).collect()} == {r[0] for r in rows if r[1] == "http://host3.org/3"}


def test_empty_table(spark):
    pages, scratch = spark.createDataFrame([], "page_id long, url string, html string"), Scratch(spark)
    captures = scratch.save(write_archives(pages, f"{scratch.folder}/a"))
    assert look_up(pages.select("url"), scratch.save(write_index(captures, f"{scratch.folder}/a")), scratch.folder).count() == 0
