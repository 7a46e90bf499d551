"""Versions of rows over several deliveries against a plain version."""

import datetime as dt
import random

import pytest

from reelhouse.plans.history import RowHistory


def test_versions_of_rows(spark, tmp_path, monkeypatch):
    rng, days = random.Random(1), [dt.date(2026, m, 1) for m in range(1, 6)]
    deliveries = [{k: rng.choice(["a", "b", None]) for k in "pqrstuvwxyz" if rng.random() < 0.7} for _ in days]
    versions, opened = [], {}
    for day, rows in zip(days, deliveries):
        for k in list(opened):
            if k not in rows or rows[k] != opened[k][0]:
                versions.append((k, *opened.pop(k), day))
        for k, value in rows.items():
            opened.setdefault(k, (value, day))
    versions += [(k, *v, None) for k, v in opened.items()]

    history = RowHistory(spark, str(tmp_path), "k")
    with pytest.raises(LookupError):
        history.read()
    frames = [spark.createDataFrame([*d.items(), (None, "no key")], "k string, v string") for d in deliveries]
    for n, (day, rows) in enumerate(zip(days, frames)):
        if n == 3:  # a load that stops before its last step leaves the history as it was
            before = sorted(map(str, history.read().collect()))
            with monkeypatch.context() as m:
                m.setattr("reelhouse.plans.history.sink_parquet", lambda *a: 1 / 0)
                with pytest.raises(ZeroDivisionError):
                    history.load(rows, day)
            assert sorted(map(str, history.read().collect())) == before
        history.load(rows, day)
    history.load(frames[-1], days[-1])
    assert sorted(map(tuple, history.read().collect()), key=str) == sorted(versions, key=str)
    with pytest.raises(ValueError):
        history.load(frames[0], days[0])
