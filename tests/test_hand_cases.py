"""Hand-computed cases for the feature job and the small rules behind it."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from chartlytics.functions.dates import month_end
from chartlytics.functions.scaling import min_max_scale
from chartlytics.operators import artists as A
from chartlytics.operators import lifecycle as L
from chartlytics.operators import timeseries as TS
from chartlytics.operators.features import prepare_chart_features
from chartlytics.sources.feed import valid_credits
from helpers import empty_releases, raw_rows

PIPELINE_ROWS = [
    dict(src_pos=1, id="t1", title="Alpha", artists="A, B", artist="A", date="2023-01-31", rank=1, points_ind=100.0),
    dict(src_pos=2, id="t1", title="Alpha", artists="A, B", artist="B", date="2023-01-31", rank=1, points_ind=100.0),
    dict(src_pos=3, id="t1", title="Alpha", artists="A, B", artist="A", date="2023-02-01", rank=51, points_ind=75.0),
    dict(src_pos=4, id="t1", title="Alpha", artists="A, B", artist="B", date="2023-02-01", rank=51, points_ind=75.0),
    dict(src_pos=5, id="t2", title="Beta", artists="C", artist="C", date="2023-01-31", rank=50, points_ind=151.0),
    dict(src_pos=6, id="t2", title="Beta", artists="C", artist="C", date="2023-01-31", rank=50, points_ind=151.0),
    dict(src_pos=7, id="t2", title="Beta", artists="C", artist="C", date="2023-03-01", rank=101, points_ind=100.0),
    dict(src_pos=8, id="t3", title="Alpha", artists="D", artist="D", date="2023-02-01", rank=181, points_ind=20.0),
    dict(src_pos=9, id="t4", title="Gamma", artists="E", artist="E", date="2023-05-31", rank=2, points_ind=199.0),
    dict(src_pos=10, id="t5", title="Delta", artists="F", artist="F", date="2023-01-31", rank=200, points_ind=1.0),
    dict(src_pos=11, id="t5", title="Delta", artists="F", artist="F", date="2023-02-01", rank=199, points_ind=2.0),
]

# src_pos of the kept entry: superstar, top50_counts, artist_points, popularity, lag_1, lag_2, target
PIPELINE_EXPECTED = {
    1: (True, 1, 350.0, 1, 0, 0, 1),
    3: (True, 1, 350.0, 1, 1, 0, 0),
    5: (False, 2, 268.0, 1, 0, 0, 0),
    7: (False, 2, 268.0, 1, 0, 1, 0),
    8: (False, 0, 20.0, 1, 0, 0, 0),
    9: (False, 0, 199.0, 1, 0, 0, 0),
    10: (False, 0, 3.0, 0, 0, 0, 0),
    11: (False, 0, 3.0, 0, 0, 0, 0),
}


def test_feature_job_hand_case(spark):
    valid = valid_credits(raw_rows(spark, PIPELINE_ROWS))
    out = prepare_chart_features(valid, empty_releases(spark), cutoff="2023-05-31")
    kept = {}
    for r in PIPELINE_ROWS:
        key = (r["id"], r["date"])
        kept[key] = min(kept.get(key, r["src_pos"]), r["src_pos"])
    got = {}
    for r in out.collect():
        pos = kept[(r["id"], r["chart_date"].isoformat())]
        got[pos] = (
            r["superstar"],
            r["top50_counts"],
            r["artist_points"],
            r["popularity"],
            r["popularity_lag_1"],
            r["popularity_lag_2"],
            r["target"],
        )
        assert r["popularity_lag_3"] == 0
    assert got == PIPELINE_EXPECTED


def test_superstar_split_does_not_match_own_name(spark):
    valid = valid_credits(
        raw_rows(spark, [dict(artist="X, Y", artists="X, Y", date="2023-01-01", rank=1)])
    )
    row = A.superstar_flags(valid, "2023-05-31").collect()[0]
    assert row["superstar"] is False


def test_null_credit_string_has_no_average(spark):
    valid = valid_credits(
        raw_rows(
            spark,
            [
                dict(artist="A", artists=None, date="2023-01-01", rank=3, id="a"),
                dict(artist="B", artists="B", date="2023-01-01", rank=4, id="b"),
            ],
        )
    )
    avg = A.artist_avg_points(valid)
    assert [r["artists"] for r in avg.collect()] == ["B"]
    points = {r["id"]: r["artist_points"] for r in A.track_artist_points(valid).collect()}
    assert points == {"a": 0.0, "b": 197.0}


def test_mean_rank_rounds_half_to_even(spark):
    rows = [
        dict(title="p", rank=1, date="2023-01-01"),
        dict(title="p", rank=2, date="2023-01-02"),
        dict(title="q", rank=2, date="2023-01-01"),
        dict(title="q", rank=3, date="2023-01-02"),
    ]
    dist = L.mean_rank_distribution(valid_credits(raw_rows(spark, rows))).collect()
    assert [(r["mean_rank"], r["n"]) for r in dist] == [(2, 2)]


def test_appearance_histogram_last_bin_holds_maximum(spark):
    rows = []
    for title, n in (("a", 1), ("b", 2), ("c", 3), ("d", 4)):
        rows += [dict(title=title, rank=10, date=f"2023-01-{d + 1:02d}") for d in range(n)]
    hist = L.appearance_histogram(valid_credits(raw_rows(spark, rows))).orderBy("bin_start").collect()
    assert [(r["bin_start"], r["n_titles"]) for r in hist] == [(1, 1), (2, 1), (3, 2)]


def test_yearly_buckets_right_closed_and_capped(spark):
    rows = []
    for title, n in (("a", 10), ("b", 11), ("c", 361)):
        start = dt.date(2021, 1, 1)
        rows += [
            dict(title=title, rank=10, date=(start + dt.timedelta(days=i % 365)).isoformat(), artist=f"x{i // 365}")
            for i in range(n)
        ]
    out = L.yearly_appearance_buckets(valid_credits(raw_rows(spark, rows))).collect()
    counts = {r["lower"]: r["n_titles"] for r in out}
    assert len(counts) == 36
    assert counts[0] == 1 and counts[10] == 1 and sum(counts.values()) == 2


def test_month_end_keeps_a_month_end(spark):
    df = spark.createDataFrame([(dt.date(2020, 2, 1),), (dt.date(2020, 2, 29),)], "d date")
    assert [r[0] for r in df.select(month_end("d")).collect()] == [dt.date(2020, 2, 29)] * 2


def test_min_max_of_constant_column_is_zero(spark):
    df = spark.createDataFrame([(3.0,), (3.0,), (None,)], "x double")
    assert [r[0] for r in min_max_scale(df, ["x"]).collect()] == [0.0, 0.0, None]


def test_acf_of_short_series(spark):
    series = spark.createDataFrame(
        [("m", dt.date(2020, i, 28), float(i)) for i in range(1, 5)], "market string, period date, value double"
    )
    got = {r["lag"]: r["acf"] for r in TS.acf(series, ["market"]).collect()}
    assert got == pytest.approx({0: 1.0, 1: 0.25, 2: -0.3, 3: -0.45})


def test_track_lifecycle_summary_hand_case(spark):
    valid = valid_credits(raw_rows(spark, PIPELINE_ROWS))
    got = {
        r["id"]: (
            r["first_date"].isoformat(),
            r["last_date"].isoformat(),
            r["span_days"],
            r["days_charted"],
            r["best_rank"],
            r["top50_days"],
        )
        for r in L.track_lifecycle_summary(valid).collect()
    }
    # A two-artist day and a repeated row each count as one chart day.
    assert got == {
        "t1": ("2023-01-31", "2023-02-01", 1, 2, 1, 1),
        "t2": ("2023-01-31", "2023-03-01", 29, 2, 50, 1),
        "t3": ("2023-02-01", "2023-02-01", 0, 1, 181, 0),
        "t4": ("2023-05-31", "2023-05-31", 0, 1, 2, 1),
        "t5": ("2023-01-31", "2023-02-01", 1, 2, 199, 0),
    }


def test_shares_keep_a_null_group(spark):
    from chartlytics.operators import profile as PR

    df = spark.createDataFrame(
        [("m1", "EU"), ("m1", "EU"), ("m1", None), (None, "NA"), (None, "NA"), (None, "EU")],
        "market string, continent string",
    )
    got = {(r["market"], r["continent"]): (r["n"], r["share"]) for r in PR.frequency(df, "continent", ["market"]).collect()}
    assert got == {
        ("m1", "EU"): (2, pytest.approx(2 / 3)),
        ("m1", None): (1, pytest.approx(1 / 3)),
        (None, "NA"): (2, pytest.approx(2 / 3)),
        (None, "EU"): (1, pytest.approx(1 / 3)),
    }
    overall = {r["continent"]: r["share"] for r in PR.frequency(df, "continent").collect()}
    assert overall == {"EU": pytest.approx(0.5), "NA": pytest.approx(1 / 3), None: pytest.approx(1 / 6)}
