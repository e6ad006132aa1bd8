"""The automaton against regular expressions, and URL rules against plain string tests."""

from __future__ import annotations

import random
import re

from kitledger.llm.url_filter import RULES, Automaton, judge_urls, judged_pages
from kitledger.sources.tables import read_table


def test_globs_equal_regular_expressions():
    rng = random.Random(11)
    globs = ["".join(rng.choice(["a", "b", "/", "é", "*", "**", "?"]) for _ in range(rng.randrange(1, 12))) for _ in range(60)]
    texts = ["".join(rng.choice("ab/é") for _ in range(rng.randrange(0, 14))) for _ in range(400)]
    shapes = [re.compile("".join({"**": "(?s:.*)", "*": "[^/]*", "?": "[^/]"}.get(part, re.escape(part))
                                 for part in re.findall(r"\*\*|.", glob))) for glob in globs]
    got = Automaton(globs).first_match([t.encode() for t in texts])
    assert got.tolist() == [next((k for k, shape in enumerate(shapes) if shape.fullmatch(t)), -1) for t in texts]


def plain(url: str | None) -> tuple[str, str, str | None, str]:
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return host, path, best and best.host + best.path, best.verdict if best else "allow"


def test_pages(spark, sf):
    urls = {r.page_id: r.url for r in read_table(spark, sf, "pages").collect()}
    got = judged_pages(spark, sf).collect()
    assert len(got) == len(urls) and {r.verdict for r in got} == {"allow", "block"}
    assert all((r.host, r.path, r.rule, r.verdict) == plain(urls[r.page_id]) for r in got)


def test_odd_urls(spark):
    urls = [None, "", "example.org/es/", "http://EXAMPLE.org/es/x", "http://notexample.org/es/", "http://org", "http://org/",
            "http://x.com/a.example.org/es/", "a://b://example.org/es/", "http://example.org?/es/", "http://a.example.org/en/1?q",
            "http://a.com/de/#x", "http://a.com/de", "http://É.com/fr/", "http://a.org/" + "x" * 50_000, "://example.org/en/1\n2"]
    rows = [(k, u, "other") for k, u in enumerate(urls)] * 2
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string, rule string")).collect()
    assert len(got) == len(rows)
    assert all((r.host, r.path, r.rule, r.verdict) == plain(urls[r.page_id]) for r in got)
    assert judge_urls(spark.createDataFrame([], "page_id long, url string")).collect() == []
