"""Rules against their definition, and the models' verdicts on made-up hosts."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tabfit.llm.url_model import ORDER, TRUST, Rule, judge

RULES = (Rule("allow", "com"), Rule("block", "bad.com", "/en/"), Rule("allow", "www.bad.com", "/en/"), Rule("block", "net", "/x"))


def parts(url):
    found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    return (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")


def rule_of(host, path):
    fit = [r for r in RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    return max(fit, key=lambda r: len(r.name), default=None)


def test_rules_and_models(spark):
    rng = random.Random(6)
    word = lambda letters: "".join(rng.choice(letters) for _ in range(8))
    odd = [None, "", "no scheme", "http://", "HTTP://WWW.Bad.COM/en/a?b#c", "http://bad.com/en", "http://bad.com/en/1", "x://a://b.net/x", "http://com/", "http://xcom/", "http://É.com/ü", "http://a.com?x=/", "http://a.net/x#y", "u://" + "q" * 200_000]
    good = [f"http://{word('abcd')}.com/{word('efgh')}" for _ in range(300)]
    bad = [f"http://{word('wxyz')}.net/x{word('stuv')}" for _ in range(300)]
    new = [(f"http://{word('abcd')}.org/{word('efgh')}", "allow") for _ in range(50)] + [(f"http://{word('wxyz')}.org/x{word('stuv')}", "block") for _ in range(50)]
    urls = [*odd, *good, *bad, *(u for u, _ in new), good[0]]
    frame = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string").repartition(3)
    got = {r.page_id: r for r in judge(frame, RULES).collect()}
    for i, url in enumerate(urls):
        host, path = parts(url)
        rule = rule_of(host, path)
        assert (got[i].host, got[i].path, got[i].rule) == (host, path, rule and rule.name), url
        assert got[i].verdict == rule.verdict if rule else got[i].verdict in ("allow", "block")
    first = len(odd) + 600
    assert sum(got[first + i].verdict == want for i, (_, want) in enumerate(new)) >= 97
    assert judge(frame.limit(0), RULES).count() == 0
    assert {r.verdict for r in judge(frame.where("page_id = 2"), RULES).collect()} == {"allow"}


def test_ratios_equal_exact_counts(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz0123456789") for _ in range(24))
    urls = [f"http://{word()}.{end}{word()}" for end in ("com/", "net/x", "org/") for _ in range(1500)]
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").repartition(3)
    learned = {r.page_id for r in frame.where(F.xxhash64("url") % 4 != 0).collect()}

    def steps(url):
        padded = b"\0" * ORDER + url.encode()
        for i in range(ORDER, len(padded)):
            yield [(padded[i - order : i], padded[i]) for order in range(ORDER + 1)]

    seen = {"allow": Counter(), "block": Counter()}
    for i, url in enumerate(urls):
        rule = rule_of(*parts(url))
        if rule and i in learned:
            for step in steps(url):
                for context, byte in step:
                    seen[rule.verdict].update([context, (context, byte)])

    def score(url, counts):
        total = 0
        for step in steps(url):
            chance = 1 / 256
            for context, byte in step:
                chance = (counts[context, byte] + TRUST * chance) / (counts[context] + TRUST)
            total += math.log(chance)
        return total / len(url)

    got = {r.page_id: r.ratio for r in judge(frame, RULES).collect()}
    assert len(got) == len(urls)
    assert max(abs(got[i] - score(url, seen["allow"]) + score(url, seen["block"])) for i, url in enumerate(urls)) < 1e-9
