"""Shared pieces of the reference SQL (DuckDB dialect) that state job results.

The views are the raw tables under their own names: ``chart_credits``,
``track_releases``, ``holdout_scores`` and ``chart_files``.
"""

# Valid credit rows: exact repeats collapsed, strict dd/MM/yyyy day, rank 1-200, keys present.
VALID_CREDITS_CTE = """
valid AS (
  SELECT market, src_pos, rank, title, artists,
         CAST(try_strptime(date, '%d/%m/%Y') AS DATE) AS chart_date,
         danceability, energy, loudness, speechiness, acousticness, instrumentalness, valence,
         artist_slot, artist, nationality_slot, nationality, continent,
         points_total, points_ind, id, song_url, ingested_at
  FROM (SELECT DISTINCT * FROM chart_credits) AS d
  WHERE regexp_full_match(date, '[0-9]{2}/[0-9]{2}/[0-9]{4}')
    AND try_strptime(date, '%d/%m/%Y') IS NOT NULL
    AND rank BETWEEN 1 AND 200
    AND market IS NOT NULL AND id IS NOT NULL AND title IS NOT NULL
)"""

# Valid rows of charts delivered as CSV records; a record's fields follow its file's header.
CHART_FILES_CTE = r"""
split AS (
  SELECT line_id, market,
    CASE WHEN contains(header, ';') THEN string_split(header, ';') ELSE string_split(header, ',') END AS theirs,
    CASE WHEN contains(header, ';')
      THEN CASE WHEN regexp_full_match(';' || line, '(;("([^"]|"")*"|[^";]*))*')
           THEN regexp_extract_all(';' || line, ';("(?:[^"]|"")*"|[^";]*)', 1) END
      ELSE CASE WHEN regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",]*))*')
           THEN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^",]*)', 1) END
    END AS parts
  FROM chart_files
),
cells AS (
  SELECT line_id, market, map_from_entries(list_zip(
    list_transform(theirs, lambda n: lower(trim(n))),
    list_transform(parts, lambda p: nullif(
      CASE WHEN p[1] = '"' THEN replace(p[2:-2], '""', '"') ELSE p END, '')))) AS f
  FROM split WHERE len(theirs) = len(parts)
),
typed AS (
  SELECT line_id, market, try_cast(f['rank'] AS INTEGER) AS rank, f['title'] AS title, f['artists'] AS artists,
    CASE WHEN regexp_full_match(f['date'], '[0-9]{2}/[0-9]{2}/[0-9]{4}')
      THEN CAST(try_strptime(f['date'], '%d/%m/%Y') AS DATE) END AS chart_date,
    try_cast(f['danceability'] AS DOUBLE) AS danceability, try_cast(f['energy'] AS DOUBLE) AS energy,
    try_cast(f['loudness'] AS DOUBLE) AS loudness, try_cast(f['speechiness'] AS DOUBLE) AS speechiness,
    try_cast(f['acousticness'] AS DOUBLE) AS acousticness,
    try_cast(f['instrumentalness'] AS DOUBLE) AS instrumentalness, try_cast(f['valence'] AS DOUBLE) AS valence,
    f['# of artist'] AS artist_slot, f['artist (ind.)'] AS artist, f['# of nationality'] AS nationality_slot,
    f['nationality'] AS nationality, f['continent'] AS continent,
    CAST(201 - try_cast(f['rank'] AS INTEGER) AS INTEGER) AS points_total,
    try_cast(f['points (ind for each artist/nat)'] AS DOUBLE) AS points_ind,
    f['id'] AS id, f['song url'] AS song_url, try_cast(f['release_date'] AS DATE) AS release_date
  FROM cells
),
delivered AS (
  SELECT * FROM typed
  WHERE chart_date IS NOT NULL AND rank BETWEEN 1 AND 200
    AND market IS NOT NULL AND id IS NOT NULL AND title IS NOT NULL
)"""


# First credit per (market, id, day, artist), then first per (market, title, id, day).
ENTRIES_CTE = """
firsts AS (
  SELECT * FROM valid
  QUALIFY row_number() OVER (PARTITION BY market, id, chart_date, artist ORDER BY src_pos) = 1
),
entries AS (
  SELECT * FROM firsts
  QUALIFY row_number() OVER (PARTITION BY market, title, id, chart_date ORDER BY src_pos) = 1
)"""

# Entries with their title's popularity.
POPULAR_ENTRIES_CTE = """
titles AS (
  SELECT market, title, max(points_total) AS max_points,
         CASE WHEN max(points_total) >= 151 THEN 1 ELSE 0 END AS popularity
  FROM entries GROUP BY market, title
),
pop AS (
  SELECT e.*, t.popularity FROM entries e JOIN titles t USING (market, title)
)"""


def with_ctes(*ctes: str, body: str) -> str:
    """``WITH`` the given CTEs, then the final query."""
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n" + body.strip() + "\n"
