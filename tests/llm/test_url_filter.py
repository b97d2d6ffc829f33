"""URL verdicts against a plain reading of the list log."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from erpmeld.llm.url_filter import judge

START = datetime(2024, 1, 1)


def verdict(host: str | None, at: datetime | None, log: list[tuple]) -> tuple[str | None, str | None]:
    if host is None or at is None:
        return None, None
    labels = host.split(".")
    for k in range(len(labels)):
        key = ".".join(labels[k:])
        past = [(t, a) for h, a, t in log if h is not None and t is not None and h.lower() == key and t <= at]
        if past:
            last = max(t for t, _ in past)
            actions = [a for t, a in past if t == last and a is not None]
            if actions:
                return key, max(actions)
    return None, None


def test_captures_are_judged_by_the_entries_of_their_day(spark):
    rng = random.Random(1)
    hosts = ["a.com", "www.a.com", "x.www.a.com", "b.org", "B.org", "c.b.org", "a.com.b.org"]
    log = [(rng.choice([*hosts, None]), rng.choice(["block", "allow", None]), START + timedelta(days=rng.randrange(30))) for _ in range(40)] + [("a.com", "block", None)]
    forms = {"https://{}/x?u=http://b.org/": None, "HTTP://user@{}:80": None, "ftp://{}./": None, "http://{}#b.org": None}
    rows = []
    for i in range(400):
        host = rng.choice(hosts)
        rows.append((i, rng.choice(list(forms)).format(host), rng.choice([START + timedelta(days=rng.randrange(35)), None]), host.lower()))
    odd = [(500, None, START, None), (501, "", START, None), (502, "no url", START, None)]
    endless = "a." * 200 + "com"
    odd += [(503 + k, f"http://{endless}/", START + timedelta(days=k), endless) for k in range(35)]
    rows += odd + rows[:3]
    captures = spark.createDataFrame([(i, u, t, "old") for i, u, t, _ in rows], "page_id long, url string, fetched_at timestamp, action string")
    entries = spark.createDataFrame(log, "key string, action string, listed_at timestamp")
    got = judge(captures, entries).collect()
    want = [(i, *verdict(h, t, log)) for i, _, t, h in rows]
    assert sum(w[2] is not None for w in want) > 100
    assert any(i >= 503 and action for i, _, action in want)
    assert sorted(((r.page_id, r.listed_host, r.action) for r in got), key=str) == sorted(want, key=str)
    assert judge(captures.limit(0), entries).count() == 0
    assert all(r.action is None for r in judge(captures, entries.limit(0)).collect())
