"""Profile versions and outages against plain loops over the same rows."""

import datetime as dt
from collections import Counter, defaultdict

from rivulet.plans import feeds, jobs
from rivulet.sources.tables import read_log


def test_profile_history(spark, root_small):
    rows = read_log(spark, root_small, "profile_updates").collect()
    by_key = defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["ts"], r["seq"])):
        if r["key"] is not None:
            by_key[r["key"]].append(r)
    expected = []
    for key, changes in by_key.items():
        version, before = None, None
        for r in changes:
            if before is not None and before["value"] == r["value"]:
                before = r
                continue
            if version:
                expected.append((*version, r["ts"]))
            version = (r["seq"], key, r["value"], r["ts"]) if r["value"] is not None else None
            before = r
        if version:
            expected.append((*version, None))
    found = jobs.profile_history_job(spark, root_small)
    assert found.columns == ["seq", "key", "profile", "valid_from", "valid_to"]
    assert Counter(map(tuple, found.collect())) == Counter(expected)


def test_outages(spark, root_small):
    beats, minute = Counter(), dt.timedelta(minutes=1)
    for r in feeds.timed(spark, root_small, "heartbeat_feed").select("key", "event_time").collect():
        beats[r["key"], r["event_time"].replace(second=0, microsecond=0)] += 1
    minutes = defaultdict(list)
    for key, m in beats:
        minutes[key].append(m)
    expected = []
    for key, of_key in minutes.items():
        run, m = [], min(of_key) + minute
        while m <= max(of_key):
            if m < max(of_key) and beats[key, m] <= 2:
                run.append(beats[key, m])
            elif run:
                expected.append((key, m - len(run) * minute, m, len(run), run.count(0), sum(run)))
                run = []
            m += minute
    found = jobs.app_outage_job(spark, root_small)
    assert found.columns == ["key", "outage_start", "outage_end", "minutes", "silent_minutes", "beats"]
    assert Counter(map(tuple, found.collect())) == Counter(expected) and expected
