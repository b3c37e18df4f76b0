"""Lost-contact alerts, the delay board and the model backtest, against plain recomputation."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from contrail.plans import models
from contrail.plans.history import staged_flights
from contrail.schemas import STATE_POLL_SCHEMA
from contrail.streaming import alerts, board
from contrail.streaming.jobs import landed_stream

UTC = dt.timezone.utc
START = dt.datetime(2026, 3, 1, tzinfo=UTC)


def land(rows: list[dict], folder: str, name: str, template: str) -> None:
    os.makedirs(folder, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, pq.read_schema(template)), f"{folder}/{name}")


def made_up_polls(seed: int) -> list[dict]:
    """Made-up polls over nine days; some failed, some at the same time, aircraft come and go."""
    random.seed(seed)
    hours = sorted(random.sample(range(0, 216, 3), 40)) + [30, 30, 215]
    polls = []
    for i, hour in enumerate(hours):
        states = [[name, f"{random.choice('AB')}CD{n} ", "United States", 1, 1, -90.0 - random.randrange(5), 40.0, 1.0, False,
                   1.0, 1.0, 1.0, None, 1.0, None, False, 0]
                  for n, name in enumerate([None, "a1", "b2", "c3", "d4", "d4"]) if random.random() < 0.25 + n / 20]
        body = "no json" if i in (5, len(hours) - 1) else json.dumps({"time": 1, "states": states})
        polls.append({"poll_id": i, "fetched_at": START + dt.timedelta(hours=hour), "body": body})
    return polls


def silent(polls: list[dict], hours: int) -> set[tuple]:
    seen: dict[str, dict] = {}
    for poll in polls:
        if poll["body"] != "no json":
            for s in json.loads(poll["body"])["states"]:
                if s[0]:
                    spot = (s[1].strip(), s[6], s[5])
                    at = seen.setdefault(s[0], {})
                    at[poll["fetched_at"]] = max(at.get(poll["fetched_at"], spot), spot)
    now, gap = max(p["fetched_at"] for p in polls), dt.timedelta(hours=hours)
    return {(name, t, t + gap, *spot) for name, times in seen.items() for t, spot in times.items()
            if t + gap < now and not any(t < other <= t + gap for other in times)}


@pytest.mark.parametrize("hours", [24, 6, 30])
def test_alerts_whatever_the_landing_order(spark, small_dir, scratch, hours):
    polls = made_up_polls(hours)
    shuffled = random.sample(polls, len(polls))
    template, landed = f"{small_dir}/state_polls.parquet", []
    for n, part in enumerate([shuffled[:20], shuffled[15:30], shuffled[30:], shuffled[:3]]):
        land(part, f"{scratch}/in", f"{n}.parquet", template)
        landed += part
        stream = landed_stream(spark, f"{scratch}/in", STATE_POLL_SCHEMA)
        alerts.start_lost_contact_stream(stream, f"{scratch}/out", f"{scratch}/ckpt", hours).awaitTermination()
        got = [(r.icao24, r.last_seen.astimezone(UTC), r.alert_at.astimezone(UTC), *r[3:])
               for r in alerts.read_lost_contacts(spark, f"{scratch}/out").collect()]
        assert len(got) == len(set(got)) and set(got) == silent(landed, hours)
    assert got


def test_no_alerts_without_polls(spark, small_dir, scratch):
    land([], scratch, "state_polls.parquet", f"{small_dir}/state_polls.parquet")
    assert alerts.lost_contact_alerts(spark, scratch).count() == 0


def test_backtest_months(spark, small_dir):
    staged = staged_flights(spark, small_dir).select("year", "month", "is_delayed").toPandas()
    first = dt.date(*max(zip(staged.year, staged.month)), 1)
    got = models.backtest_delay_model(spark, small_dir, first).collect()
    now = (staged.year == first.year) & (staged.month == first.month)
    assert [tuple(r)[:5] for r in got] == [(first.year, first.month, (~now).sum(), now.sum(), staged.is_delayed[now].sum())]
    assert 0 < got[0].brier < 1 and got[0].baseline_brier == pytest.approx(
        ((staged.is_delayed[now] - staged.is_delayed[~now].mean()) ** 2).mean())
