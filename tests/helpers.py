"""Builders of small raw feeds for hand-computed tests."""

from __future__ import annotations

import datetime as dt

from chartlytics.schema import RAW_CREDIT_SCHEMA, RELEASE_SCHEMA

_DEFAULTS = {
    "market": "M1",
    "danceability": 0.5,
    "energy": 0.5,
    "loudness": -5.0,
    "speechiness": 0.1,
    "acousticness": 0.2,
    "instrumentalness": 0.0,
    "valence": 0.4,
    "artist_slot": "Artist 1",
    "nationality_slot": "Nationality 1",
    "nationality": "Nowhere",
    "continent": "Europe",
    "song_url": None,
    "ingested_at": dt.datetime(2023, 6, 1, 0, 0, 0),
}


def raw_rows(spark, rows: list[dict]):
    """A raw feed DataFrame; ``date`` may be given as ISO text and is printed dd/MM/yyyy."""
    out = []
    for i, r in enumerate(rows):
        full = dict(_DEFAULTS)
        full.update(r)
        full.setdefault("src_pos", i + 1)
        d = full.get("date")
        if isinstance(d, str) and len(d) == 10 and d[4] == "-" and full.pop("_keep_date", False) is False:
            y, m, day = d.split("-")
            full["date"] = f"{day}/{m}/{y}"
        if "rank" in full and full.get("points_total") is None and full["rank"] is not None:
            full["points_total"] = 201 - full["rank"]
        full.setdefault("points_ind", float(full.get("points_total") or 0))
        full.setdefault("artists", full.get("artist"))
        full.setdefault("title", "T")
        full.setdefault("id", "x")
        out.append(tuple(full.get(f.name) for f in RAW_CREDIT_SCHEMA.fields))
    return spark.createDataFrame(out, RAW_CREDIT_SCHEMA)


def empty_releases(spark):
    return spark.createDataFrame([], RELEASE_SCHEMA)
