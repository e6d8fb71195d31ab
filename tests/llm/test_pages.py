"""Archives by exact round trip, and the URL filter on a small made-up web."""

from __future__ import annotations

from profileflow.llm import url_filter, warc
from profileflow.session import new_run_dir


def test_archives_give_pages_back(spark):
    """Some of these made-up pages hold text that looks like the start of a record."""
    fake = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = [None, "", "short", "x" * 150, "x" * 150, fake, f"{fake}{fake}" + "é" * 80, "WARC/1.", "\r\n\r\n", fake * 3 + "WARC/1.0\r\n\r\n"]
    df = spark.createDataFrame([(i, f"http://h/{i}\n", p, "r") for i, p in enumerate(pages)], "page_id bigint, url string, html string, type string")
    for compression in (None, "gzip"):
        path = new_run_dir(spark, "archives")
        warc.write_archives(df.repartition(2), path, compression=compression)
        found = {r.record_id: r for r in warc.read_archives(spark, path).collect()}
        assert len(found) == len(pages)
        for i, page in enumerate(pages):
            row = found[f"<urn:page:{i}>"]
            again = i == 4
            assert row.type == ("revisit" if again else "response")
            assert bytes(row.payload).decode() == ("" if again else page or "")
        assert found["<urn:page:4>"].refers_to == "<urn:page:3>"
        slim = warc.read_archives(spark, path, with_payload=False)
        assert {(r.record_id, r.payload_digest) for r in slim.collect()} == {(k, r.payload_digest) for k, r in found.items()}


def test_urls_by_rule_and_by_links(spark):
    """A made-up web: good links to its friend, a shady host links to a blocked one."""
    urls = ["http://good.org/a", "https://friend.net/x?y", "http://SHADY.net/#z", "ftp://bad.com/de/1", "http://sub.bad.com/de", None, "no url", "http://alone.net"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    links = spark.createDataFrame([(urls[0], urls[1]), (urls[2], urls[3]), (urls[2], urls[2]), (None, urls[0])], "source_url string, target_url string")
    rules = [("allow", "org", "/"), ("block", "com", "/de/"), ("allow", "bad.com", "/de/2")]
    found = {r["id"]: r for r in url_filter.judge_urls(pages, links, rules).collect()}
    assert [found[i].verdict for i in range(8)] == ["allow", "allow", "block", "block", "allow", "allow", "allow", "allow"]
    assert [found[i].rule for i in range(4)] == ["org/", None, None, "com/de/"]
    assert (found[2].host, found[2].path) == ("shady.net", "/") and (found[6].host, found[6].path) == ("", "")
    assert url_filter.judge_urls(pages.limit(0), links.limit(0), rules).count() == 0


def test_distrust_reaches_distant_hosts(spark):
    """A made-up chain of 15 hosts that ends at a blocked one; all of them are blocked, and a host beside it is not."""
    html = [f'<p><A class="x" HREF="//h{k + 1}.net/a">next</A> <a href=/own>own</a>' for k in range(14)] + ["<a href='http://bad.com/'>", None, "<b href='http://h3.net'>", ""]
    urls = [f"http://h{k}.net/" for k in range(15)] + ["http://bad.com/", "http://beside.net/", "http://h20.net/"]
    pages = spark.createDataFrame([(k, u, h) for k, (u, h) in enumerate(zip(urls, html, strict=True))], "page_id int, url string, html string")
    links = url_filter.page_links(pages)
    assert links.count() == 15
    found = {r["id"]: r.verdict for r in url_filter.judge_urls(pages, links, [("block", "bad.com", "/")]).collect()}
    assert [found[k] for k in range(18)] == ["block"] * 16 + ["allow"] * 2
