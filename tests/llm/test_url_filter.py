"""URL parts and rules against plain Python; learned verdicts on invented URLs that no rule decides."""

import random

import numpy as np

from pitwall.llm.url_filter import RULES, filter_urls, log_ratios, url_scores


def plain(url):
    if url is None or "://" not in url:
        return "", "", None
    rest = url.split("://", 1)[1]
    end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
    host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
    path = rest[end:].split("?")[0].split("#")[0]
    fits = [r for _, r in RULES if ("." + host).endswith("." + r.split("/")[0]) and path.startswith("/" + r.split("/", 1)[1])]
    return host, path, max(fits, key=len, default=None)


def test_parts_and_rules(spark):
    urls = ["http://WWW.Example.com/en/a?b#c", "https://x.example.com/en/", "https://example.com", "//x.com/", None, "", "ftp://É.NET/fr/é#x?y",
            "http://net/es/", "http://xnet/es/", "a://b://c/d", "http://h?x/y", "http://h#x", "http://com/\n/en", "http://com//", "x\n://com/"]
    rows = filter_urls(spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id long, url string, part string")).collect()
    assert len(rows) == len(urls)
    for r in rows:
        assert (r.host, r.path, r.rule) == plain(urls[r.page_id]), urls[r.page_id]
        assert r.part == "kept" and r.verdict in ("allow", "block")
        if r.rule:
            assert r.verdict == next(v for v, x in RULES if x == r.rule)


def test_learned_verdicts(spark):
    """Invented pages: blocked ones sell pills, allowed ones are articles; half have hosts that no rule knows."""
    pick = random.Random(1)
    rows, truth = [], {}
    for i in range(3000):
        good = pick.random() < 0.6
        path = pick.choice(["articles/history", "science/news", "library/index"] if good else ["cheap-pills/buy", "casino/bonus", "buy-now/pills"])
        host = pick.choice(["com", "org"]) if good else pick.choice(["net", "org"])
        start = "" if good else "es/" if host == "net" else ""
        rows.append((i, f"http://site{pick.randint(0, 99)}.{host}/{start}{path}/{pick.randint(0, 9999)}"))
        truth[i] = "allow" if good else "block"
    got = [r for r in filter_urls(spark.createDataFrame(rows, "page_id long, url string")).collect() if r.rule is None]
    assert len(got) > 500 and np.mean([r.verdict == truth[r.page_id] for r in got]) > 0.97


def test_ratios_by_hand():
    """One context of three characters, seen with one following character in each model."""
    gram = lambda text: np.uint64(int.from_bytes(text.encode(), "big"))
    seen = np.array([gram("abcdex"), gram("abcdey")])
    got = log_ratios(seen, np.array([3, 0]), np.array([0, 3]), np.array([gram("abcdex"), gram("zzzzzz")]))
    yes = no = 1 / 96
    for _ in range(3):
        yes, no = (3 + 4 * yes) / 7, 4 * no / 7
    assert np.allclose(got, [np.log(yes / no), 0])


def test_new_contexts_still_tell(spark):
    """Invented URLs whose contexts of three characters no model has seen."""
    rows = [("abcdefgh", 1), ("12345678", 0), ("hgfedcba", None), ("87654321", None), ("?!?!", None)]
    score = {r.url: r.score for r in url_scores(spark.createDataFrame(rows, "url string, trains int")).collect()}
    assert score["hgfedcba"] > 0.1 and score["87654321"] < -0.1 and abs(score["?!?!"]) < 1e-9


def test_empty_table(spark):
    assert filter_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_input_columns_named_like_results_keep_their_values(spark):
    names = ("Host", "path", "rule", "score", "verdict")
    rows = [(1, "http://a.com/x", *names), (2, None, *names)]
    got = filter_urls(spark.createDataFrame(rows, ["page_id", "url", *names])).collect()
    assert len(got) == 2 and all(r[f"input_{name}"] == name for r in got for name in names)
    assert {r.host for r in got} == {"a.com", ""}
