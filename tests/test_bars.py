"""Hourly price bars of made-up ticks: late ones, copies and restarts."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from profileflow.session import new_run_dir
from profileflow.sources.topic import publish, stream_topic
from profileflow.streaming.bars import TICK_SCHEMA, read_bars, run_price_bars, tick_messages


def bars_of(ticks: list[tuple]) -> set[tuple]:
    """(symbol, hour, open, high, low, close, ticks, previous close), one hour after the other."""
    hours: dict[tuple, list] = {}
    for tick_id, symbol, ts, price in ticks:
        if symbol is not None and ts is not None and price is not None and price == price:
            hours.setdefault((symbol, ts.replace(minute=0, second=0, microsecond=0)), []).append((ts, tick_id, price))
    found, closes = set(), {}
    for (symbol, hour), own in sorted(hours.items()):
        prices = [p for _, _, p in own]
        found.add((symbol, hour, min(own)[2], max(prices), min(prices), max(own)[2], len(own), closes.get(symbol)))
        closes[symbol] = max(own)[2]
    return found


def test_bars_do_not_depend_on_order_copies_or_restarts(spark):
    draw, start = random.Random(5), datetime(1969, 12, 30, 22)
    ticks = [(k, draw.choice(["A", "a", ""]), start + timedelta(minutes=draw.randrange(3000), microseconds=draw.randrange(3)), draw.uniform(-5, 5)) for k in range(600)]
    ticks += [(600, "A", start, 1.5), (600, "A", start, 0.1), (601, None, start, 1.0), (602, "A", None, 1.0), (603, "A", start, None), (604, "A", start, float("nan"))]
    draw.shuffle(ticks)
    run = new_run_dir(spark, "bars-test")
    for part in range(3):
        rows = spark.createDataFrame(ticks[part::3], TICK_SCHEMA)
        publish(tick_messages(rows), f"{run}/topic", f"part-{part}", "ticks")
        if part == 1:
            # The same messages in new files, as a publisher leaves them that was started again.
            publish(tick_messages(rows), f"{run}/topic", f"part-{part}", "ticks")
        run_price_bars(stream_topic(spark, f"{run}/topic", "ticks", max_files_per_trigger=3), f"{run}/bars", f"{run}/checkpoint")
        run_price_bars(stream_topic(spark, f"{run}/topic", "ticks"), f"{run}/bars", f"{run}/checkpoint")
    found = [tuple(r) for r in read_bars(spark, f"{run}/bars").collect()]
    assert set(found) == bars_of(ticks) and len(found) == len(set(found))
