"""Made-up courses of treatment for rules that are easy to get wrong: spells, overlaps, as-of results, ranges."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from careday.plans.ranges import RANGE, ReferenceRanges
from careday.plans.treatment import latest_labs_at_orders, overlapping_drugs
from tests.helpers import frame, ts


def chart(spark, rows):
    return frame(spark, "chartevents", [{"subject_id": 1, "hadm_id": 10, "itemid": 5, "charttime": ts(t), "valuenum": float(x)} for t, x in rows])


def test_overlaps_equal_a_count_of_minutes(spark):
    rng = random.Random(3)
    minute = lambda k: f"2150-01-{1 + k // 1440:02d} {k // 60 % 24:02d}:{k % 60:02d}"
    orders, active = [], defaultdict(set)
    for _ in range(60):
        hadm, drug, start = rng.randrange(3), rng.choice("abcd"), rng.randrange(4000)
        stop = start + rng.choice([-5, 0, 1, 30, 700, 3000])
        orders.append({"subject_id": 1, "hadm_id": hadm, "drug": rng.choice([drug, f" {drug.upper()}\n"]), "starttime": ts(minute(start)), "stoptime": ts(minute(max(stop, 0)))})
        active[hadm, drug].update(range(start, stop))
    wanted = {(h, a, b): len(times & active[h, b]) for (h, a), times in active.items() for b in "abcd" if a < b and times & active[h, b]}
    found = overlapping_drugs(frame(spark, "prescriptions", orders * 2))
    assert {(r.hadm_id, r.drug_a, r.drug_b): r.overlap_minutes for r in found.collect()} == wanted


def test_results_up_to_the_order_count(spark):
    labs = [{"subject_id": 1, "itemid": item, "labevent_id": k, "charttime": t and ts(t), "value": value} for k, (item, t, value) in enumerate(
        [(7, "2150-01-01 08:00", "1"), (7, "2150-01-02 08:00", "2"), (7, "2150-01-02 08:00", "3"), (7, "2150-01-02 08:01", "4"),
         (7, "2150-01-02 07:59", "none"), (7, None, "5"), (8, "2150-01-03 08:00", "6")])]
    orders = [{"subject_id": 1, "drug": d, "starttime": ts(t)} for d, t in [("x", "2150-01-02 08:00"), ("x", "2150-01-02 08:00"), ("y", "2150-01-01 07:00")]]
    found = latest_labs_at_orders(frame(spark, "prescriptions", orders), frame(spark, "labevents", labs)).collect()
    assert [(r.drug, r.itemid, r.labevent_id, r.value_num) for r in found] == [("x", 7, 2, 3.0)]


def test_ranges_stay_within_their_error_in_any_split(spark, scratch):
    rng = random.Random(5)
    rows = [{"itemid": item, "valueuom": unit, "valuenum": round(rng.gauss(50, 20), rng.choice([0, 3])), "labevent_id": k}
            for item, unit, n in [(1, "mg", 20_000), (1, None, 3), (2, "mg", 1), (3, "U", 40)] for k in range(n)]
    rows.append({"itemid": 4, "value": "none"})
    rng.shuffle(rows)
    ranges = ReferenceRanges(spark, f"{scratch}/ranges")
    cuts = [0, 5, 9_000, 9_001, len(rows)]
    for batch in (2, 0, 3, 1, 2):  # in any order, one of them twice
        ranges.add(batch, frame(spark, "labevents", rows[cuts[batch]:cuts[batch + 1]]))
    groups = defaultdict(list)
    for r in rows[:-1] if "value" in rows[-1] else rows:
        if "valuenum" in r:
            groups[r["itemid"], r["valueuom"]].append(r["valuenum"])
    found = ranges.read().collect()
    assert Counter({(r.itemid, r.valueuom): r.n_results for r in found}) == Counter({k: len(v) for k, v in groups.items()})
    for r in found:
        numbers = groups[r.itemid, r.valueuom]
        assert min(numbers) <= r.p025 <= r.p500 <= r.p975 <= max(numbers)
        for name, q in RANGE.items():
            assert sum(x < r[name] for x in numbers) / len(numbers) <= q + 0.01
            assert sum(x <= r[name] for x in numbers) / len(numbers) >= q - 0.01
