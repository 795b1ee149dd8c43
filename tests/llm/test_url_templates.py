"""URL verdicts by rule and by path template; all urls are made up."""

from cambio.llm.url_templates import Rule, judged, path_templates

PAGES = "page_id long, url string, host string, verdict int"


def _verdicts(spark, urls: list, *rules) -> list[tuple]:
    pages = spark.createDataFrame([(i, url, "x", 0) for i, url in enumerate(urls)], PAGES)
    return [(r.host, r.path, r.rule, r.verdict) for r in judged(pages, *rules).orderBy("page_id").collect()]


def test_longest_rule_decides(spark):
    urls = ["http://Blog.Example.COM/en/1?q=/x", "https://www.example.com/en/1#a", "http://m.www.example.com/en/", "http://example.com/en",
            "http://notexample.com/en/1", "http://a.net/es/1", "http://a.net/ES/1", "http://com/x", "http://a.com", None, "a.com/en/",
            "x://y?z://w", "http://É.com:80/é//"]
    assert _verdicts(spark, urls) == [
        ("blog.example.com", "/en/1", "example.com/en/", "block"),
        ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("m.www.example.com", "/en/", "www.example.com/en/", "allow"),
        ("example.com", "/en", "com/", "allow"),
        ("notexample.com", "/en/1", "com/", "allow"),
        ("a.net", "/es/1", "net/es/", "block"),
        ("a.net", "/ES/1", None, "allow"),
        ("com", "/x", "com/", "allow"),
        ("a.com", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("y", "", None, "allow"),
        ("É.com:80", "/é//", None, "allow"),
    ]


def test_pages_without_a_rule_follow_their_template(spark):
    offers = [f"http://shop.org/offers/{'abcdefghijklmnopqrstuvwxyz'[i % 26]}x{'yz'[i // 26]}/{i}" for i in range(50)]
    news = [f"http://shop.org/news/{i}" for i in range(50)]
    rules = tuple(Rule("block", "shop.org", f"/offers/{c}") for c in "abcdefghijklmnopqrst") + (Rule("allow", "shop.org", "/news/1"),)
    found = _verdicts(spark, offers + news, rules)
    assert {(r[2] is None, r[3]) for r in found[:50]} == {(False, "block"), (True, "block")}
    assert {r[3] for r in found[50:]} == {"allow"}


def test_branches_that_look_alike_are_one(spark):
    pages = [("h", f"/{lang}/{i}", bad) for lang, bad in (("de", False), ("fr", False), ("en", True)) for i in range(40)]
    pages += [("h", f"/about/team/{i}/x.html", False) for i in range(40)] + [("h", f"/{'abcdefgh'[i]}/1", False) for i in range(8)]
    pages += [("h", "/" + "x/" * 50_000, None), ("h", "", None)]
    found = path_templates(spark.createDataFrame(pages, "host string, path string, unwanted boolean")).collect()
    templates = {r["shape"]: r.template for r in found if len(r["shape"]) < 100}
    assert templates["/de/0"] == templates["/fr/0"] == "/de|fr/0" and templates["/en/0"] == "/en/0"
    assert templates["/about/team/0/x.html"].startswith("/about/team/") and templates["/a/0"] == "/*/0" and templates[""] == ""
    assert sum(r.pages for r in found) == len(pages)


def test_no_pages(spark):
    assert _verdicts(spark, []) == []
