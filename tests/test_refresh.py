"""A feature table that is brought up to date equals one made from all rows."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from chartlytics.operators.entries import ENTRY_KEYS
from chartlytics.operators.features import model_entries, prepare_chart_features, read_prepared_features
from chartlytics.operators.refresh import table_changes
from chartlytics.plans import modeling, refresh
from chartlytics.sources import feed, releases
from conftest import exact, same_rows


def rows(df, columns):
    return [tuple(exact(v) for v in r) for r in df.select(*columns).collect()]


def by_key(df):
    return {tuple(r[k] for k in ENTRY_KEYS): r.asDict() for r in df.collect()}


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9) or (math.isnan(a) and math.isnan(b))
    return a == b


@pytest.mark.parametrize("folder", ["odd", "small"])
def test_an_update_equals_a_full_run(spark, request, folder):
    folder = request.getfixturevalue(folder)
    credits, crawls = feed.chart_credits(spark, folder), releases.track_releases(spark, folder)
    # The last tenth of the rows arrives later, and so do the crawls of that time.
    micros = credits.agg(F.percentile_approx(F.unix_micros("ingested_at"), 0.9)).first()[0]
    cutoff = dt.datetime.fromtimestamp(micros / 1e6, dt.timezone.utc)
    late, crawled = F.col("ingested_at") >= cutoff, F.col("crawled_at") >= cutoff
    first = refresh.first_version(spark, credits.filter(~late), crawls.filter(~crawled))
    second, tracks = refresh.next_version(spark, first, credits.filter(late), crawls.filter(crawled))
    full = refresh.first_version(spark, credits, crawls)
    old, new, expected = (read_prepared_features(spark, v.prepared) for v in (first, second, full))
    assert new.columns == expected.columns
    assert same_rows(rows(new, new.columns), rows(expected, new.columns))

    changes = {tuple(r[k] for k in ENTRY_KEYS): (r.change, r.changed_columns) for r in table_changes(old, new).collect()}
    a, b = by_key(old), by_key(expected)
    wanted = {k: ("added", []) for k in b.keys() - a.keys()} | {k: ("removed", []) for k in a.keys() - b.keys()}
    for k in a.keys() & b.keys():
        names = sorted(c for c in {*a[k], *b[k]} if not same(a[k].get(c, False), b[k].get(c, False)))
        if names:
            wanted[k] = ("changed", names)
    assert changes == wanted
    assert {k[0::2] for k in changes} <= {(r.market, r.id) for r in tracks.collect()}


def test_nothing_late_changes_nothing(spark, odd):
    assert refresh.refresh_chart_features(spark, odd, dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)).isEmpty()


def test_fold_jobs_take_a_written_table(spark, small, monkeypatch):
    table = refresh.first_version(spark, feed.chart_credits(spark, small), releases.track_releases(spark, small)).prepared
    monkeypatch.setattr(refresh, "first_version", None)
    folds = modeling.expanding_row_folds(spark, small, table)
    assert folds.select("fold").distinct().count() == 5


def test_features_are_made_from_entries_that_were_written(spark, odd, tmp_path):
    valid = feed.valid_credits(feed.chart_credits(spark, odd))
    dates = releases.upsert_release_dates(releases.track_releases(spark, odd))
    entries = refresh.written_entries(spark, valid, str(tmp_path / "entries"))
    assert same_rows(rows(entries, ENTRY_KEYS), rows(model_entries(valid), ENTRY_KEYS))
    few = entries.orderBy(*ENTRY_KEYS).limit(3).persist()
    assert same_rows(rows(prepare_chart_features(valid, dates, entries=few), ENTRY_KEYS), rows(few, ENTRY_KEYS))
