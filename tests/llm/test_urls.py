"""Addresses are split and matched as plain Python does it, and the trees follow what the rules teach."""

import random
import re

from cardlens.llm import urls

RULES = [("org/", urls.ALLOW), ("example.org/es/", urls.BLOCK), ("example.org/en/1", urls.BLOCK), ("com/fr/", urls.ALLOW), ("com/de/", urls.BLOCK)]


def pages(spark, addresses):
    return spark.createDataFrame([(i, a, "h", 1, "s", 0.5) for i, a in enumerate(addresses)],
                                 "page_id bigint, url string, host string, label int, suffix string, features double").repartition(3)


def split(url):
    if url is None or "://" not in url:
        return "", ""
    rest = url.split("://", 1)[1]
    host = re.match(r"[^/?#]*", rest)[0]
    return re.sub("[A-Z]", lambda m: m[0].lower(), host), re.match(r"[^?#]*", rest[len(host):])[0]


def rule(host, path):
    fitting = [(len(name), name, verdict) for name, verdict in RULES for domain, _, begin in [name.partition("/")]
               if (host == domain or host.endswith("." + domain)) and path.startswith("/" + begin)]
    return max(fitting, default=(0, None, None))[1:]


def test_parts_and_rules(spark):
    dice = random.Random(4)
    parts = ["http", "://", "/", "?", "#", ".", "org", "com", "example", "Example.ORG", "/es/", "/en/1", "/de/", "É", "\n", "a=1&b", " "]
    urls_made = ["".join(dice.choices(parts, k=dice.randrange(1, 10))) for _ in range(2000)]
    urls_made += [f"https://{h}{p}" for h in ("org", "xorg", "x.org", "a.example.org", "example.com") for p in ("", "/", "/es", "/es/x", "/en/12", "/fr/1", "/de/")]
    urls_made += [None, "", "no scheme", "://", "x://" + "a" * 50_000 + "/" + "b" * 50_000]
    rows = urls.judge_urls(pages(spark, urls_made), RULES).collect()
    assert len(rows) == len(urls_made)
    for r in rows:
        url = urls_made[r["page_id"]]
        assert (r["host"], r["path"]) == split(url), url
        name, verdict = rule(r["host"], r["path"])
        assert r["rule"] == name and r["verdict"] in ([verdict] if name else [urls.ALLOW, urls.BLOCK]), url


def test_trees_learn_from_the_ruled_pages(spark):
    """Blocked hosts have many digits and parameters; so have the bad ones among the pages without a rule."""
    dice = random.Random(8)

    def address(bad, known):
        name = "".join(dice.choices("0123456789" if bad else "abcdefgh", k=12))
        tail = "?" + "&".join(f"p{i}={dice.randrange(999)}" for i in range(4)) if bad else ".html"
        return f"http://{name}.{('bad' if bad else 'good') if known else 'net'}/x/{tail}"

    made = [(bad, address(bad, known)) for known in (True, False) for bad in (True, False) for _ in range(300)]
    rules = [("bad/", urls.BLOCK), ("good/", urls.ALLOW)]
    rows = urls.judge_urls(pages(spark, [a for _, a in made]), rules).where("rule is null").collect()
    right = sum((r["verdict"] == urls.BLOCK) == made[r["page_id"]][0] for r in rows)
    assert len(rows) == 600 and right >= 570


def test_unknown_sites_are_judged_by_their_looks(spark):
    """Known sites are wholly good or bad, but a tenth of their pages look otherwise; pages without a rule are on other sites.

    The endings have the same letters, so only the looks tell pages apart.
    """
    dice = random.Random(5)

    def address(bad, ending):
        name = "".join(dice.choices("0123456789" if bad else "abcdefgh", k=12))
        return f"http://{name}.site{dice.randrange(10)}.{ending}/x/{dice.randrange(99)}"

    made = [(bad, address(bad != (ending != "adb" and i % 10 == 0), ending))
            for bad, ending in ((True, "bad"), (False, "dab"), (True, "adb"), (False, "adb")) for i in range(300)]
    rows = urls.judge_urls(pages(spark, [a for _, a in made]), [("bad/", urls.BLOCK), ("dab/", urls.ALLOW)]).where("rule is null").collect()
    assert len(rows) == 600 and sum((r["verdict"] == urls.BLOCK) == made[r["page_id"]][0] for r in rows) >= 570


def test_nothing_to_learn_from(spark):
    only = urls.judge_urls(pages(spark, ["http://a.org/", "http://b.net/"]), RULES).collect()
    assert {r["verdict"] for r in only} == {urls.ALLOW}
    assert urls.judge_urls(pages(spark, ["x"]).limit(0), RULES).count() == 0
