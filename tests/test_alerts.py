"""Alerts, withdrawn deliveries and the index's foresight against plain searches, on small made-up tables."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelterspark import config as C
from shelterspark.operators import  cleaning, marts
from shelterspark.plans import jobs
from shelterspark.plans.pipeline import Layers, refresh_all_layers, withdraw_loads
from shelterspark.sources.layers import new_work_folder, read_layer
from shelterspark.sources.workbooks import read_table

MADE_UP_COLUMNS = [*C.BUSINESS_KEY, C.ACTUAL, C.OCCUPIED, C.UNAVAILABLE, *C.LINEAGE_COLUMNS]


def deliveries(seed):
    """Made-up bronze rows of eight deliveries, two of which landed together."""
    rng = random.Random(seed)
    found = []
    for load in range(8):
        landed = f"2024-02-{max(1, load):02d} 00:00:00"
        rows = [
            (f"2024-01-0{rng.randint(1, 3)}", rng.choice(["Z1A 1A1", "Z1B 1B1", " ", None]), rng.choice(["Men", "Women"]), "Shelter", "Emergency",
             "Base", "Bed Based", "10", str(rng.randint(7, 11)), "0", landed, f"l{load}", "f", i)
            for i in range(6)
        ]
        found.append(rows)
    return found


def bronze(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{n} {'long' if n == C.SOURCE_ROW else 'string'}" for n in MADE_UP_COLUMNS))


def plain_alerts(spark, parts):
    """Alerts by building the totals anew after each moment at which something landed."""
    moments = sorted({rows[0][10] for rows in parts})
    standing, found = {}, []
    for moment in moments:
        so_far = [row for rows in parts for row in rows if row[10] <= moment]
        totals = marts.location_day_totals(cleaning.build_silver(bronze(spark, so_far))).collect()
        full = {(r[C.LOCATION], r[C.DATE]): r.utilization for r in totals if r.full_flag_95}
        at = datetime.fromisoformat(moment)
        for day in set(full) - set(standing):
            standing[day] = [*day, at, full[day], None]
            found.append(standing[day])
        for day in set(standing) - set(full):
            standing.pop(day)[4] = at
    return sorted(map(tuple, found), key=str)


def test_withdrawn_deliveries_leave_no_trace(spark, odd):
    rows, log = read_table(spark, odd, jobs.ROWS), read_table(spark, odd, jobs.DELIVERIES)
    since, until = datetime(2025, 3, 1, tzinfo=timezone.utc), datetime(2025, 9, 1, tzinfo=timezone.utc)
    layers = Layers(new_work_folder(spark, "layers"))
    sizes = refresh_all_layers(spark, rows, log, layers.root).collect()
    mart = lambda root: sorted(map(str, read_layer(spark, Layers(root).location_day).collect()))
    before = mart(layers.root)
    withdraw_loads(spark, layers, until, until)
    assert mart(layers.root) == before
    withdraw_loads(spark, layers, since, until)
    other = new_work_folder(spark, "layers")
    remaining = log.where((F.col("received_at") < F.lit(since)) | (F.col("received_at") >= F.lit(until)))
    refresh_all_layers(spark, rows, remaining, other)
    assert mart(layers.root) == mart(other) != before
    # A later refresh leaves bronze as it is and the withdrawn deliveries out.
    again = refresh_all_layers(spark, rows, log, layers.root).collect()
    assert again[0] == sizes[0] and mart(layers.root) == mart(other)
