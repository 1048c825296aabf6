"""Quality bounds of the approximate and learned queries, and properties."""

import datetime as dt
import math
import os

import pandas as pd
from hypothesis import strategies as st
from pyspark.sql import functions as F
from meterflow.functions.keys import household_key
from meterflow.functions.parsing import parse_readings
from meterflow.plans import feeds as PF
from meterflow.plans import models as PM
from meterflow.plans.common import parsed_messages
from meterflow.plans.exports import hourly_load_profile
from tests.conftest import data_dir

TABLES = os.environ.get("QUALITY_SF", "sf0.01")


def test_clusters_are_a_fixed_point(spark):
    d = data_dir(TABLES)
    got = PM.load_profile_clusters(spark, d).toPandas()
    profiles = PM.household_profiles(hourly_load_profile(spark, d)).toPandas()
    df = profiles.merge(got, on="user_id")
    assert len(df) == len(profiles) >= 4
    assert df["cluster"].nunique() == 4
    centroids = {c: [sum(p[h] for p in g["profile"]) / len(g) for h in range(24)]
                 for c, g in df.groupby("cluster")}
    for _, row in df.iterrows():
        dists = {c: sum((a - b) ** 2 for a, b in zip(row["profile"], v)) for c, v in centroids.items()}
        assert math.isclose(dists[row["cluster"]], row["distance"], rel_tol=1e-6, abs_tol=1e-9)
        assert dists[row["cluster"]] <= min(dists.values()) + 1e-9


def test_forecast_beats_or_ties_naive(spark):
    d = data_dir(TABLES)
    fc = PM.window_average_forecast(spark, d).toPandas()
    assert len(fc) > 0
    from meterflow.plans.windows import window_average
    avg = window_average(spark, d).where(F.col("window_start_ms") < PM.FORECAST_CUTOFF_MS).toPandas()
    last = avg.sort_values("window_start_ms").groupby("household_key")["avg_power"].last()
    naive = (fc["household_key"].map(last) - fc["actual"]).abs().mean()
    ours = (fc["forecast"] - fc["actual"]).abs().mean()
    assert ours <= naive + 1e-9


def test_classifier_not_worse_than_majority(spark):
    d = data_dir("sf0.1")
    pred = PM.home_type_classifier(spark, d)
    feats = PM._household_features(spark, d).select("user_id", "label").toPandas()
    df = pred.toPandas().merge(feats, on="user_id")
    train = df[df["label"].notna() & ~df["held_out"]]
    held = df[df["held_out"]]
    majority = train["label"].value_counts().sort_index().sort_values(ascending=False, kind="stable").index[0]
    if len(held):
        accuracy = (held["predicted_home_type"] == held["label"]).mean()
        assert accuracy >= (held["label"] == majority).mean() - 1e-12


def _exact_rank_ok(values, v, pct):
    values = sorted(values)
    n = len(values)
    k = math.ceil(pct * n / 100)
    lo = values.index(v) + 1
    hi = n - values[::-1].index(v)
    return min(abs(r - k) for r in (lo, hi, min(max(k, lo), hi))) <= 0.01 * n


def test_approx_quantiles_within_rank_bound(spark):
    d = data_dir(TABLES)
    r = parsed_messages(spark, d, with_home_type=False).where(
        F.col("failed_at").isNull() | (F.col("failed_at") >= 8))
    r = r.withColumn("w", F.col("ts_ms") - F.pmod("ts_ms", F.lit(240000)))
    groups = r.groupBy("w").agg(F.collect_list("power").alias("v")).toPandas().set_index("w")["v"]
    for row in PF.approx_power_quantiles(spark, d).collect():
        values = groups[row["window_start_ms"]]
        assert row["readings"] == len(values)
        assert _exact_rank_ok(values, row["p50_power"], 50)
        assert _exact_rank_ok(values, row["p95_power"], 95)


def test_approx_distinct_households_within_bound(spark):
    d = data_dir(TABLES)
    r = parsed_messages(spark, d, with_home_type=False)
    exact = r.groupBy("topic", (F.col("ts_ms") - F.pmod("ts_ms", F.lit(240000))).alias("window_start_ms")).agg(
        F.count_distinct(household_key("user_id")).alias("exact"))
    got = PF.approx_distinct_households(spark, d).join(exact, ["topic", "window_start_ms"]).toPandas()
    assert len(got) == exact.count()
    small = got[got["exact"] <= 10]
    assert (small["households"] == small["exact"]).all()
    assert ((got["households"] - got["exact"]).abs() <= 0.05 * got["exact"]).all()


def test_frequent_households_thresholds(spark):
    d = data_dir(TABLES)
    r = parsed_messages(spark, d, with_home_type=False).withColumn("k", household_key("user_id")).toPandas()
    share = r.groupby(["topic", "k"]).size() / r.groupby("topic").size()
    got = {(x["topic"], x["household_key"]) for x in PF.frequent_households(spark, d).collect()}
    must = {key for key, s in share.items() if s >= 0.05}
    never = {key for key, s in share.items() if s < 0.04}
    assert must <= got and not (got & never)


TEXT = st.text(alphabet=st.characters(blacklist_characters=",\r\n", min_codepoint=32, max_codepoint=0x2FF),
               max_size=12)


def test_arrival_delay_quantiles_within_rank_bound(spark):
    d = data_dir(TABLES)
    r = parsed_messages(spark, d, with_home_type=False, keep=("seq", "topic", "arrived_at")).where(
        F.col("failed_at").isNull() | (F.col("failed_at") >= 2))
    r = r.withColumn("delay", F.unix_millis("arrived_at") - F.col("ts_ms"))
    groups = r.groupBy("topic").agg(F.collect_list("delay").alias("v")).toPandas().set_index("topic")["v"]
    for row in PF.arrival_delay_quantiles(spark, d).collect():
        values = groups[row["topic"]]
        assert row["readings"] == len(values)
        for col, pct in (("p50_ms", 50), ("p95_ms", 95), ("p99_ms", 99)):
            assert _exact_rank_ok(values, int(row[col]), pct)


def test_window_laws(spark):
    from meterflow.plans import windows as PW
    d = data_dir("odd")
    s = PW.window_power_summary(spark, d)
    assert s.where("NOT (min_power <= avg_power AND avg_power <= peak_power)").count() == 0
    assert s.where("NOT (window_start_ms <= first_ts_ms AND first_ts_ms <= last_ts_ms "
                   "AND last_ts_ms < window_start_ms + 240000)").count() == 0
    avg = PW.window_average(spark, d).select("household_key", "window_start_ms", "avg_power")
    peak = PW.window_peak(spark, d).select("household_key", "window_start_ms", "power", "ts_ms", "window_end_ms")
    both = avg.join(peak, ["household_key", "window_start_ms"])
    assert both.count() == avg.count() == peak.count()
    assert both.where("power < avg_power OR ts_ms < window_start_ms OR ts_ms >= window_end_ms").count() == 0
    summary = s.select("household_key", "window_start_ms", "avg_power", "peak_power")
    joined = summary.join(both, ["household_key", "window_start_ms"])
    assert joined.where("peak_power != power").count() == 0


def test_daily_energy_use_matches_brute_force(spark):
    from meterflow.plans.exports import daily_energy_use, distinct_accepted_exports
    d = data_dir("odd")
    rows = distinct_accepted_exports(spark, d).where("ts_ms IS NOT NULL AND energy IS NOT NULL") \
        .select("user_id", "ts_ms", "energy").toPandas()
    want = {}
    for uid, g in rows.groupby("user_id"):
        g = g.sort_values(["ts_ms", "energy"], kind="stable")
        prev = None
        for ts, energy in zip(g["ts_ms"], g["energy"]):
            day = dt.datetime.fromtimestamp(ts / 1000, dt.timezone.utc).date()
            key = (uid, day)
            n, used, resets = want.get(key, (0, 0, 0))
            if prev is not None and energy < prev:
                resets += 1
            elif prev is not None:
                used += energy - prev
            want[key] = (n + 1, used, resets)
            prev = energy
    got = {(r["user_id"], r["day"]): (r["readings"], r["energy_used"], r["resets"])
           for r in daily_energy_use(spark, d).collect()}
    assert got == want
