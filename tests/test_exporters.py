"""Reports on exporting devices, over flows made up for the tests that last for days or pause for days."""

from datetime import datetime, timedelta, timezone
from fractions import Fraction

import numpy as np
import pytest

from flowlane.operators import exporters

T0 = datetime(2026, 3, 2, 23, 50, tzinfo=timezone.utc)
SLOT = timedelta(minutes=5)


def text(at):
    return at.strftime("%Y-%m-%d %H:%M:%S.%f")


def test_rates_of_flows_that_last_for_days(spark):
    rng = np.random.default_rng(3)
    flows = [("long", T0 + timedelta(hours=int(h)), T0 + timedelta(hours=int(h), seconds=int(s)), int(b)) for h, s, b in zip(rng.integers(0, 90, 40), rng.integers(-50, 300_000, 40), rng.integers(0, 10**12, 40))]
    flows += [("short", T0, T0 + timedelta(seconds=1), 700), ("whole", T0, T0 + 2 * SLOT, 600), ("idle", T0, T0, 0)]
    origin = datetime(1970, 1, 1, tzinfo=timezone.utc)
    slots = {}
    for device, start, end, size in flows:
        if start >= end:
            slots.setdefault(device, {}).setdefault((end - origin) // SLOT, []).append(Fraction(size))
            continue
        for slot in range((start - origin) // SLOT, (end - timedelta(microseconds=1) - origin) // SLOT + 1):
            inside = min(end, origin + (slot + 1) * SLOT) - max(start, origin + slot * SLOT)
            slots.setdefault(device, {}).setdefault(slot, []).append(Fraction(size) * Fraction(inside // timedelta(microseconds=1), (end - start) // timedelta(microseconds=1)))
    used = [s for own in slots.values() for s in own]
    n = max(used) - min(used) + 1

    found = exporters.exporter_p95_rate(spark.createDataFrame([(d, text(s), text(e), b) for d, s, e, b in flows], "peer_ip_src string, timestamp_start string, timestamp_end string, bytes long")).collect()
    assert {r.peer_ip_src for r in found} == set(slots)
    for r in found:
        rates = sorted((sum(v) * 8 / 300 for v in slots[r.peer_ip_src].values()), reverse=True) + [0] * n
        assert r.bytes == sum(b for d, _, _, b in flows if d == r.peer_ip_src)
        assert r.peak_bps == pytest.approx(float(rates[0])) and r.p95_bps == pytest.approx(float(rates[n // 20]))


@pytest.mark.parametrize("slots_per_stretch", [2, 1024])
def test_silences_within_and_across_stretches(spark, monkeypatch, slots_per_stretch):
    monkeypatch.setattr(exporters, "SLOTS_PER_STRETCH", slots_per_stretch)
    rng = np.random.default_rng(4)
    heard = {d: sorted({T0 + timedelta(seconds=int(s)) for s in np.cumsum(rng.integers(0, 1800, 60))}) for d in "abc"}
    heard |= {"once": [T0], "pause": [T0, T0 + 3 * SLOT, T0 + timedelta(days=9)]}
    latest = T0 + timedelta(days=9)
    plain = {(d, s, u) for d, own in heard.items() for s, u in zip(own, [*own[1:], None]) if (u or latest) - s > 3 * SLOT}
    rows = [(d, text(t)) for d, own in heard.items() for t in own * 2] + [(None, text(T0)), ("never", "soon")]
    found = exporters.exporter_silences(spark.createDataFrame(rows, "peer_ip_src string, timestamp_arrival string").repartition(4)).collect()
    utc = lambda t: t and t.astimezone(timezone.utc)
    assert {(r.peer_ip_src, utc(r.silent_from), utc(r.silent_until)) for r in found} == plain and len(found) == len(plain)
    assert all(r.silent_us == ((utc(r.silent_until) or latest) - utc(r.silent_from)) // timedelta(microseconds=1) for r in found)
