"""Plain SQL statements of what the pipeline's tables contain.

They state the results declaratively, one query each, over views named after
the input tables (``film_log``, ``series_log``, ``titles``, ``episodes``,
``ratings``, ``crew``, ``principals``, ``people``), in the DuckDB dialect. The
tests run them on small tables and compare them with the Spark operators. The
as-of date is 2024-03-01.
"""

AS_OF = "DATE '2024-03-01'"

_TRIM = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


def _field(x: str) -> str:
    t = _TRIM.format(x=x)
    return f"CASE WHEN {t} IN ('', 'NA') THEN NULL ELSE {t} END"


def _title_field(x: str) -> str:
    return f"CASE WHEN {x} IN ('', 'NA', '\\N', ' ') THEN NULL ELSE {x} END"


def _strict_int(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END"


def _lenient_int(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
            f"THEN TRY_CAST(trunc(TRY_CAST({x} AS DOUBLE)) AS INTEGER) END")


def _decimal(x: str) -> str:
    return (f"CASE WHEN regexp_full_match({x}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
            f"THEN TRY_CAST({x} AS DOUBLE) END")


CLEAN_TITLES = f"""
SELECT {_title_field('tconst')} AS imdb_title_id,
       {_title_field('primaryTitle')} AS imdb_name,
       {_strict_int(_title_field('startYear'))} AS title_start_year,
       {_strict_int(_title_field('endYear'))} AS title_end_year,
       {_strict_int(_title_field('runtimeMinutes'))} AS runtime,
       {_title_field('genres')} AS genres,
       {_title_field('titleType')} AS title_type
FROM titles
"""

CLEAN_EPISODES = f"""
SELECT {_field('tconst')} AS imdb_episode_id,
       {_field('parentTconst')} AS imdb_title_id,
       {_lenient_int(_field('seasonNumber'))} AS imdb_season,
       {_lenient_int(_field('episodeNumber'))} AS imdb_episode_number
FROM episodes
"""

CLEAN_RATINGS = f"""
SELECT {_field('tconst')} AS imdb_id, {_decimal(_field('averageRating'))} AS imdb_rating
FROM ratings
"""

CLEAN_CREW = f"""
SELECT {_field('tconst')} AS imdb_id, {_field('directors')} AS director_ids,
       {_field('writers')} AS writer_ids
FROM crew
"""

CLEAN_CAST = f"""
SELECT {_field('tconst')} AS imdb_id, {_field('nconst')} AS cast_id
FROM principals
WHERE {_field('category')} IN ('actor', 'actress')
"""

CLEAN_PEOPLE = f"""
SELECT {_field('nconst')} AS crew_id, {_field('primaryName')} AS crew_name
FROM people
"""

CLEAN_FILM_LOG = """
SELECT 'Film' AS type,
       CAST(timezone('UTC', watch_date) AS DATE) AS watch_date,
       name,
       TRY_CAST(trunc(rating) AS INTEGER) AS my_rating,
       CASE WHEN cinema = 'Yes' THEN TRUE WHEN cinema IS NULL THEN FALSE END AS cinema_flag,
       CASE WHEN first_watch = 'Yes' THEN TRUE WHEN first_watch IS NULL THEN FALSE END AS first_watch_flag,
       imdb AS imdb_title_id
FROM film_log
"""

CLEAN_SERIES_LOG = f"""
SELECT 'Series' AS type,
       log_seq AS watched_season_id,
       start_date, end_date,
       CAST(coalesce(end_date, {AS_OF}) - start_date AS INTEGER) AS watch_duration_days,
       show_name AS name,
       TRY_CAST(trunc(season) AS INTEGER) AS season,
       TRY_CAST(trunc(latest_episode) AS INTEGER) AS latest_episode,
       imdb AS imdb_title_id
FROM series_log
"""

# The cleaned tables as common table expressions, shared by the queries below.
_CLEANED = f"""
WITH t AS ({CLEAN_TITLES}),
e AS ({CLEAN_EPISODES}),
r AS ({CLEAN_RATINGS}),
cr AS ({CLEAN_CREW}),
ca AS ({CLEAN_CAST}),
p AS ({CLEAN_PEOPLE}),
f AS ({CLEAN_FILM_LOG}),
s AS ({CLEAN_SERIES_LOG}),
lengths AS (
  SELECT e.imdb_title_id,
         CASE WHEN count(e.imdb_season) = count(*) THEN max(e.imdb_season) END AS series_length
  FROM e WHERE e.imdb_title_id IN (SELECT imdb_title_id FROM s)
  GROUP BY e.imdb_title_id
),
expanded AS (
  SELECT s.*, e.imdb_episode_id, e.imdb_episode_number
  FROM s LEFT JOIN e
    ON s.imdb_title_id = e.imdb_title_id AND s.season IS NOT DISTINCT FROM e.imdb_season
),
kept AS (
  SELECT * FROM expanded
  WHERE latest_episode IS NULL OR imdb_episode_number <= latest_episode
),
sized AS (
  SELECT kept.*,
         CASE WHEN count(imdb_episode_number) OVER (PARTITION BY watched_season_id)
                   = count(*) OVER (PARTITION BY watched_season_id)
              THEN max(imdb_episode_number) OVER (PARTITION BY watched_season_id) END AS season_length
  FROM kept
),
films AS (
  SELECT f.type, f.watch_date, t.imdb_name AS name, f.my_rating, f.cinema_flag, f.first_watch_flag,
         t.title_start_year AS release_year, t.runtime, t.genres, r.imdb_rating, f.imdb_title_id
  FROM f LEFT JOIN t ON f.imdb_title_id = t.imdb_title_id
         LEFT JOIN r ON f.imdb_title_id = r.imdb_id
),
eps AS (
  SELECT x.type,
         x.start_date + CAST(round_even((x.imdb_episode_number - 1) * x.watch_duration_days
                                        / nullif(x.season_length - 1, 0), 0) AS INTEGER) AS watch_date,
         t.imdb_name AS name,
         CASE WHEN t.title_start_year = t.title_end_year THEN t.title_start_year
              WHEN l.series_length = 1 THEN t.title_start_year
              ELSE CAST(t.title_start_year + round_even(
                     (CAST(x.season AS DOUBLE) - 1)
                     * (coalesce(t.title_end_year, CAST(year({AS_OF}) AS INTEGER)) - t.title_start_year)
                     / nullif(l.series_length - 1, 0), 0) AS INTEGER) END AS release_year,
         CASE WHEN x.imdb_title_id = 'tt0397150' THEN t.runtime
              WHEN t.title_type = 'tvMiniSeries'
                THEN CAST(round_even(t.runtime / nullif(CAST(x.season_length AS DOUBLE), 0), 0) AS INTEGER)
              ELSE t.runtime END AS runtime,
         t.genres, r.imdb_rating, x.season, x.imdb_episode_number AS episode_number,
         x.imdb_title_id, x.imdb_episode_id
  FROM sized x
    LEFT JOIN lengths l ON x.imdb_title_id = l.imdb_title_id
    LEFT JOIN r ON x.imdb_episode_id = r.imdb_id
    LEFT JOIN t ON x.imdb_title_id = t.imdb_title_id
),
wl AS (
  SELECT type, watch_date, name, my_rating, cinema_flag, first_watch_flag, release_year, runtime,
         genres, imdb_rating, imdb_title_id, NULL::INTEGER AS season, NULL::INTEGER AS episode_number,
         NULL::VARCHAR AS imdb_episode_id,
         'https://www.imdb.com/title/' || coalesce(imdb_title_id, 'NA') AS imdb_title_url,
         imdb_title_id AS imdb_id
  FROM films
  UNION ALL
  SELECT type, watch_date, name, NULL::INTEGER, NULL::BOOLEAN, NULL::BOOLEAN, release_year, runtime,
         genres, imdb_rating, imdb_title_id, season, episode_number, imdb_episode_id,
         'https://www.imdb.com/title/' || coalesce(imdb_title_id, 'NA'),
         coalesce(imdb_episode_id, imdb_title_id)
  FROM eps
),
listed AS (
  SELECT cr.imdb_id, 'Director' AS crew_type, unnest(coalesce(
           string_split(regexp_replace(cr.director_ids, ',$', ''), ','), [NULL])) AS crew_id
  FROM cr
  UNION ALL
  SELECT cr.imdb_id, 'Writer', unnest(coalesce(
           string_split(regexp_replace(cr.writer_ids, ',$', ''), ','), [NULL]))
  FROM cr
  UNION ALL
  SELECT imdb_id, 'Cast', cast_id FROM ca
),
crewrows AS (
  SELECT w.type, c.crew_type, p.crew_name, c.crew_id, w.name, w.my_rating, w.cinema_flag,
         w.first_watch_flag, w.runtime, w.season, w.episode_number, w.imdb_title_id,
         w.imdb_episode_id, w.imdb_title_url,
         CASE WHEN c.crew_type <> 'Director' THEN w.imdb_id END AS imdb_id
  FROM listed c JOIN wl w ON c.imdb_id = w.imdb_id
    LEFT JOIN p ON c.crew_id = p.crew_id
)
"""

ENRICH_FILMS = _CLEANED + "SELECT * FROM films"
ENRICH_EPISODES = _CLEANED + "SELECT * FROM eps"
EXPAND_SEASONS = _CLEANED + """
SELECT watched_season_id, imdb_title_id, season, imdb_episode_id,
       imdb_episode_number AS episode_number, CAST(season_length AS INTEGER) AS season_length
FROM sized
"""
SERIES_LENGTHS = _CLEANED + "SELECT imdb_title_id, CAST(series_length AS INTEGER) AS series_length FROM lengths"
WATCHLIST = _CLEANED + "SELECT * FROM wl"
CREWLIST = _CLEANED + "SELECT * FROM crewrows"
DIRECTOR_CREDITS = _CLEANED + "SELECT * FROM crewrows WHERE crew_type = 'Director'"
WRITER_CREDITS = _CLEANED + "SELECT * FROM crewrows WHERE crew_type = 'Writer'"
CAST_CREDITS = _CLEANED + "SELECT * FROM crewrows WHERE crew_type = 'Cast'"

# Reports and checks ---------------------------------------------------------------

_MIN = "CAST(coalesce(sum(runtime), 0) AS BIGINT)"

YEAR_IN_REVIEW = _CLEANED + f"""
SELECT CAST(year(watch_date) AS INTEGER) AS watch_year,
       count(*) FILTER (WHERE type = 'Film') AS films,
       count(*) FILTER (WHERE type = 'Series') AS episodes,
       count(DISTINCT imdb_title_id) FILTER (WHERE type = 'Series') AS series,
       {_MIN} AS minutes,
       avg(my_rating) FILTER (WHERE type = 'Film') AS mean_my_rating,
       count(*) FILTER (WHERE type = 'Film' AND cinema_flag) AS cinema_visits,
       count(*) FILTER (WHERE type = 'Film' AND first_watch_flag) AS first_watches
FROM wl WHERE watch_date IS NOT NULL GROUP BY 1
"""

MONTHLY_MINUTES = _CLEANED + """
SELECT CAST(date_trunc('month', watch_date) AS DATE) AS month,
       CAST(coalesce(sum(runtime) FILTER (WHERE type = 'Film'), 0) AS BIGINT) AS film_minutes,
       CAST(coalesce(sum(runtime) FILTER (WHERE type = 'Series'), 0) AS BIGINT) AS series_minutes,
       count(*) AS viewings
FROM wl WHERE watch_date IS NOT NULL GROUP BY 1
"""

DAILY_ACTIVITY = _CLEANED + f"""
SELECT watch_date, count(*) FILTER (WHERE type = 'Film') AS films,
       count(*) FILTER (WHERE type = 'Series') AS episodes, {_MIN} AS minutes
FROM wl WHERE watch_date IS NOT NULL GROUP BY 1
"""

WEEKDAY_PROFILE = _CLEANED + f"""
SELECT CAST(isodow(watch_date) AS INTEGER) AS weekday, count(*) AS viewings, {_MIN} AS minutes,
       count(DISTINCT watch_date) AS days, {_MIN} / count(DISTINCT watch_date) AS minutes_per_day
FROM wl WHERE watch_date IS NOT NULL GROUP BY 1
"""

DECADE_PROFILE = _CLEANED + f"""
SELECT CAST(floor(release_year / 10) * 10 AS INTEGER) AS decade, type, count(*) AS viewings,
       count(DISTINCT imdb_title_id) AS titles, {_MIN} AS minutes
FROM wl GROUP BY 1, 2
"""

GENRE_BREAKDOWN = _CLEANED + f"""
, g AS (
  SELECT type, runtime, my_rating,
         unnest(list_distinct(list_filter(string_split(genres, ','), lambda x: x <> ''))) AS genre
  FROM wl WHERE genres IS NOT NULL
)
SELECT genre, count(*) AS viewings, count(*) FILTER (WHERE type = 'Film') AS films,
       count(*) FILTER (WHERE type = 'Series') AS episodes, {_MIN} AS minutes,
       avg(my_rating) FILTER (WHERE type = 'Film') AS mean_my_rating
FROM g GROUP BY 1
"""

RELEASE_AGE_PROFILE = _CLEANED + """
SELECT CAST(year(watch_date) AS INTEGER) AS watch_year, type, count(*) AS rows,
       avg(year(watch_date) - release_year) AS mean_age,
       CAST(max(year(watch_date) - release_year) AS INTEGER) AS max_age
FROM wl WHERE watch_date IS NOT NULL AND release_year IS NOT NULL GROUP BY 1, 2
"""

RATING_GAP = _CLEANED + """
SELECT imdb_title_id, max(name) AS name, count(*) AS viewings, avg(my_rating) AS mean_my_rating,
       max(imdb_rating) AS imdb_rating, 2 * avg(my_rating) - max(imdb_rating) AS gap
FROM films
WHERE imdb_title_id IS NOT NULL AND imdb_rating IS NOT NULL AND my_rating BETWEEN 1 AND 5
GROUP BY 1
"""

REWATCHES = _CLEANED + """
, per AS (
  SELECT imdb_title_id, count(*) AS viewings, min(watch_date) AS first_date,
         max(watch_date) AS last_date, count(DISTINCT watch_date) AS distinct_days
  FROM f WHERE imdb_title_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
)
SELECT per.imdb_title_id, (SELECT max(imdb_name) FROM t WHERE t.imdb_title_id = per.imdb_title_id) AS name,
       viewings, first_date, last_date, distinct_days
FROM per
"""

BINGE_DAYS = _CLEANED + """
SELECT watch_date, imdb_title_id, max(name) AS name, count(DISTINCT imdb_episode_id) AS episodes
FROM wl WHERE type = 'Series' AND watch_date IS NOT NULL AND imdb_episode_id IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT imdb_episode_id) >= 3
"""

TOP_SERIES = _CLEANED + f"""
, per AS (
  SELECT imdb_title_id, max(name) AS name, count(*) AS episodes, {_MIN} AS minutes
  FROM wl WHERE type = 'Series' AND imdb_episode_id IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY episodes DESC, minutes DESC, imdb_title_id) AS INTEGER) AS rank,
       imdb_title_id, name, episodes, minutes
FROM per ORDER BY rank LIMIT 20
"""

SEASON_RATINGS = _CLEANED + """
, e1 AS (
  SELECT imdb_title_id, season, imdb_episode_id, max(name) AS name, max(imdb_rating) AS r
  FROM wl WHERE type = 'Series' AND imdb_episode_id IS NOT NULL AND imdb_rating IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT imdb_title_id, season, max(name) AS name, count(*) AS episodes, avg(r) AS mean_rating,
       min(r) AS min_rating, max(r) AS max_rating
FROM e1 GROUP BY 1, 2
"""

PERSON_LEADERBOARD = _CLEANED + """
SELECT crew_type, crew_id, max(crew_name) AS crew_name, count(*) AS viewings,
       count(DISTINCT coalesce(imdb_episode_id, imdb_title_id)) AS titles,
       count(DISTINCT imdb_title_id) FILTER (WHERE type = 'Film') AS films,
       count(DISTINCT imdb_title_id) FILTER (WHERE type = 'Series') AS series
FROM crewrows WHERE crew_id IS NOT NULL GROUP BY 1, 2
"""

FAVORITE_PEOPLE_BY_RATING = _CLEANED + """
SELECT crew_type, crew_id, max(crew_name) AS crew_name, count(DISTINCT imdb_title_id) AS films,
       avg(my_rating) AS mean_rating
FROM crewrows
WHERE type = 'Film' AND my_rating BETWEEN 1 AND 5 AND crew_id IS NOT NULL AND crew_id <> '\\N'
GROUP BY 1, 2 HAVING count(DISTINCT imdb_title_id) >= 3
"""

PEOPLE_ACROSS_FILMS_AND_SERIES = _CLEANED + """
SELECT crew_id, max(crew_name) AS crew_name,
       count(DISTINCT imdb_title_id) FILTER (WHERE type = 'Film') AS film_titles,
       count(DISTINCT imdb_title_id) FILTER (WHERE type = 'Series') AS series_titles
FROM crewrows WHERE crew_id IS NOT NULL AND crew_id <> '\\N'
GROUP BY 1
HAVING count(*) FILTER (WHERE type = 'Film') > 0 AND count(*) FILTER (WHERE type = 'Series') > 0
"""

ORPHAN_EPISODES = _CLEANED + """
SELECT imdb_episode_id, imdb_title_id, imdb_season, imdb_episode_number FROM e
WHERE imdb_title_id IS NULL OR imdb_title_id NOT IN (SELECT imdb_title_id FROM t WHERE imdb_title_id IS NOT NULL)
"""

SERIES_STRUCTURE = _CLEANED + """
SELECT imdb_title_id, count(*) AS episodes, count(DISTINCT imdb_season) AS seasons,
       CAST(max(imdb_season) AS INTEGER) AS max_season,
       count(*) FILTER (WHERE imdb_episode_number IS NULL) AS unnumbered,
       count(*) FILTER (WHERE imdb_season IS NULL) AS no_season,
       (SELECT max(title_type) FROM t WHERE t.imdb_title_id = e.imdb_title_id) AS title_type
FROM e GROUP BY imdb_title_id
"""

TITLE_CREDIT_PROFILE = f"""
SELECT {_TRIM.format(x='tconst')} AS imdb_id, {_TRIM.format(x='category')} AS category, count(*) AS credits,
       count(DISTINCT {_TRIM.format(x='nconst')}) AS people
FROM principals GROUP BY 1, 2
"""

SEASON_NOT_IN_CATALOG = _CLEANED + """
SELECT s.watched_season_id AS log_seq, s.imdb_title_id, s.season, CAST(l.series_length AS INTEGER) AS series_length,
       s.latest_episode
FROM s LEFT JOIN lengths l ON s.imdb_title_id = l.imdb_title_id
WHERE s.season IS NOT NULL
  AND s.imdb_title_id IN (SELECT imdb_title_id FROM e WHERE imdb_title_id IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM e WHERE e.imdb_title_id = s.imdb_title_id AND e.imdb_season = s.season)
"""

SEASON_PACE = _CLEANED + """
SELECT watched_season_id AS log_seq, max(imdb_title_id) AS imdb_title_id, max(season) AS season,
       count(imdb_episode_id) AS episodes, max(watch_duration_days) AS watch_duration_days,
       CASE WHEN max(watch_duration_days) + 1 > 0
            THEN count(imdb_episode_id) / (max(watch_duration_days) + 1) END AS episodes_per_day
FROM sized GROUP BY watched_season_id
"""

FIRST_WATCH_CONFLICTS = _CLEANED + """
, days AS (
  SELECT imdb_title_id, watch_date, count(*) AS n FROM f
  WHERE imdb_title_id IS NOT NULL AND watch_date IS NOT NULL GROUP BY 1, 2
),
hist AS (
  SELECT a.imdb_title_id, a.watch_date, CAST(sum(b.n) AS BIGINT) AS earlier_views,
         max(b.watch_date) AS last_earlier
  FROM days a JOIN days b ON a.imdb_title_id = b.imdb_title_id AND b.watch_date < a.watch_date
  GROUP BY 1, 2
)
SELECT f.imdb_title_id, f.watch_date, h.earlier_views, h.last_earlier
FROM f JOIN hist h ON f.imdb_title_id = h.imdb_title_id AND f.watch_date = h.watch_date
WHERE f.first_watch_flag
"""

DATE_ANOMALIES = _CLEANED + f"""
, fl AS (SELECT imdb, CAST(timezone('UTC', watch_date) AS DATE) AS day, watch_date FROM film_log)
SELECT 'film' AS log, NULL::BIGINT AS log_seq, imdb, day, 'no_date' AS issue FROM fl WHERE watch_date IS NULL
UNION ALL SELECT 'film', NULL, imdb, day, 'after_as_of' FROM fl WHERE day > {AS_OF}
UNION ALL SELECT 'series', log_seq, imdb, start_date, 'no_date' FROM series_log WHERE start_date IS NULL
UNION ALL SELECT 'series', log_seq, imdb, start_date, 'after_as_of' FROM series_log
  WHERE start_date > {AS_OF} OR end_date > {AS_OF}
UNION ALL SELECT 'series', log_seq, imdb, start_date, 'end_before_start' FROM series_log WHERE end_date < start_date
"""

TITLE_ID_AUDIT = _CLEANED + """
, logged AS (
  SELECT 'film' AS log, NULL::BIGINT AS log_seq, name, imdb_title_id AS imdb FROM f
  UNION ALL SELECT 'series', watched_season_id, name, imdb_title_id FROM s
)
SELECT l.log, l.log_seq, l.name, l.imdb, t.imdb_name AS catalog_name,
       CASE WHEN t.imdb_title_id IS NULL THEN 'not_found' WHEN l.name = t.imdb_name THEN 'match'
            ELSE 'differs' END AS status
FROM logged l LEFT JOIN t ON l.imdb = t.imdb_title_id
"""

NUMBER_SERIES_VIEWINGS = """
SELECT log_seq, CAST(row_number() OVER (ORDER BY log_seq) AS BIGINT) AS watched_season_id FROM series_log
"""

LOGGED_SERIES_EPISODES = _CLEANED + "SELECT * FROM e WHERE imdb_title_id IN (SELECT imdb_title_id FROM s)"

SEASON_LENGTHS = _CLEANED + """
SELECT watched_season_id, CAST(max(season_length) AS INTEGER) AS season_length FROM sized GROUP BY 1
"""

EPISODE_WATCH_DATES = _CLEANED + """
SELECT watched_season_id, imdb_episode_id,
       start_date + CAST(round_even((imdb_episode_number - 1) * watch_duration_days
                                    / nullif(season_length - 1, 0), 0) AS INTEGER) AS watch_date
FROM sized
"""

SEASON_RELEASE_YEARS = _CLEANED + f"""
, seasons AS (SELECT DISTINCT imdb_title_id, season FROM s WHERE imdb_title_id IS NOT NULL),
t1 AS (SELECT imdb_title_id, max(title_start_year) AS sy, max(title_end_year) AS ey FROM t GROUP BY 1)
SELECT x.imdb_title_id, x.season,
       CASE WHEN t1.sy = t1.ey THEN t1.sy
            WHEN l.series_length = 1 THEN t1.sy
            ELSE CAST(t1.sy + round_even((CAST(x.season AS DOUBLE) - 1)
                   * (coalesce(t1.ey, CAST(year({AS_OF}) AS INTEGER)) - t1.sy)
                   / nullif(l.series_length - 1, 0), 0) AS INTEGER) END AS release_year
FROM seasons x LEFT JOIN t1 ON x.imdb_title_id = t1.imdb_title_id
  LEFT JOIN lengths l ON x.imdb_title_id = l.imdb_title_id
"""

EPISODE_RUNTIMES = _CLEANED + """
, v AS (SELECT DISTINCT watched_season_id, imdb_title_id, season_length FROM sized),
t1 AS (SELECT imdb_title_id, max(title_type) AS title_type, max(runtime) AS runtime FROM t GROUP BY 1)
SELECT v.watched_season_id,
       CASE WHEN v.imdb_title_id = 'tt0397150' THEN t1.runtime
            WHEN t1.title_type = 'tvMiniSeries'
              THEN CAST(round_even(t1.runtime / nullif(CAST(v.season_length AS DOUBLE), 0), 0) AS INTEGER)
            ELSE t1.runtime END AS runtime
FROM v LEFT JOIN t1 ON v.imdb_title_id = t1.imdb_title_id
"""

_FLAT = """
, lists AS (
  SELECT imdb_id, 'Director' AS crew_type, string_split(regexp_replace(director_ids, ',$', ''), ',') AS l FROM cr
  UNION ALL
  SELECT imdb_id, 'Writer', string_split(regexp_replace(writer_ids, ',$', ''), ',') FROM cr
),
flat AS (
  SELECT imdb_id, crew_type, CAST(generate_subscripts(l, 1) AS INTEGER) AS position, unnest(l) AS crew_id
  FROM lists WHERE l IS NOT NULL
  UNION ALL
  SELECT imdb_id, crew_type, NULL, NULL FROM lists WHERE l IS NULL
)
"""

CREW_CREDITS_FLAT = _CLEANED + _FLAT + """
SELECT flat.imdb_id, crew_type, position, flat.crew_id, p.crew_name
FROM flat LEFT JOIN p ON flat.crew_id = p.crew_id
"""

DANGLING_CREDITS = _CLEANED + _FLAT + f"""
, credits AS (
  SELECT crew_id, imdb_id, 1 AS c, 0 AS pr FROM flat WHERE crew_id IS NOT NULL
  UNION ALL
  SELECT {_TRIM.format(x='nconst')}, {_TRIM.format(x='tconst')}, 0, 1 FROM principals
)
SELECT crew_id, CAST(sum(c) AS BIGINT) AS crew_credits, CAST(sum(pr) AS BIGINT) AS principal_credits,
       count(DISTINCT imdb_id) AS titles
FROM credits
WHERE crew_id IS NOT NULL AND crew_id NOT IN (SELECT nconst FROM people WHERE nconst IS NOT NULL)
GROUP BY 1
"""


def _dupes(table: str, key: str, cols) -> str:
    whole = "{" + ", ".join(f"'{c}': {c}" for c in cols) + "}"
    return (f"SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS copies, "
            f"count(DISTINCT {whole}) = 1 AS identical FROM {table} GROUP BY {key} HAVING count(*) >= 2")


DUPLICATE_CATALOG_ROWS = "\nUNION ALL\n".join([
    _dupes("titles", "tconst", ["tconst", "titleType", "primaryTitle", "originalTitle", "isAdult", "startYear",
                                "endYear", "runtimeMinutes", "genres"]),
    _dupes("episodes", "tconst", ["tconst", "parentTconst", "seasonNumber", "episodeNumber"]),
    _dupes("ratings", "tconst", ["tconst", "averageRating", "numVotes"]),
    _dupes("crew", "tconst", ["tconst", "directors", "writers"]),
    _dupes("principals", "tconst || '|' || ordering",
           ["tconst", "ordering", "nconst", "category", "job", "characters"]),
    _dupes("people", "nconst", ["nconst", "primaryName", "birthYear", "deathYear", "primaryProfession",
                                "knownForTitles"]),
])

_TITLE_IDS = f"(SELECT DISTINCT {_title_field('tconst')} AS id FROM titles WHERE {_title_field('tconst')} IS NOT NULL)"

UNMATCHED_LOG_IDS = f"""
WITH ids AS {_TITLE_IDS},
logged AS (
  SELECT 'film' AS log, NULL::BIGINT AS log_seq, imdb, name FROM film_log
  UNION ALL SELECT 'series', log_seq, imdb, show_name FROM series_log
)
SELECT l.log, l.log_seq, l.imdb, l.name, CASE WHEN l.imdb IS NULL THEN 'missing' ELSE 'unknown' END AS reason,
       ids.id AS suggestion
FROM logged l LEFT JOIN ids ON lower({_TRIM.format(x='l.imdb')}) = ids.id
WHERE l.imdb IS NULL OR l.imdb NOT IN (SELECT id FROM ids)
"""

TYPE_MISMATCHES = f"""
WITH kinds AS (
  SELECT DISTINCT {_title_field('tconst')} AS imdb, {_title_field('titleType')} AS title_type FROM titles
)
SELECT 'film' AS log, NULL::BIGINT AS log_seq, f.imdb, k.title_type
FROM film_log f JOIN kinds k ON f.imdb = k.imdb
WHERE k.title_type IN ('tvSeries', 'tvMiniSeries', 'tvEpisode')
UNION ALL
SELECT 'series', s.log_seq, s.imdb, k.title_type
FROM series_log s JOIN kinds k ON s.imdb = k.imdb
WHERE k.title_type IS NULL OR k.title_type NOT IN ('tvSeries', 'tvMiniSeries')
"""

DUPLICATE_LOG_ROWS = """
SELECT 'film' AS log, imdb, CAST(timezone('UTC', watch_date) AS DATE) AS day, count(*) AS copies,
       []::BIGINT[] AS log_seqs
FROM film_log GROUP BY watch_date, name, rating, cinema, first_watch, imdb, watched_with HAVING count(*) >= 2
UNION ALL
SELECT 'series', imdb, start_date, count(*), list_sort(list(log_seq))
FROM series_log
GROUP BY show_name, season, start_date, end_date, imdb, watched_with, latest_episode
HAVING count(*) >= 2
"""

SERIES_PROGRESS = _CLEANED + """
, per AS (
  SELECT imdb_title_id, count(*) AS viewings, count(DISTINCT season) AS seasons_watched,
         max(start_date) AS last_start
  FROM s WHERE imdb_title_id IS NOT NULL GROUP BY 1
),
done AS (
  SELECT x.imdb_title_id, count(DISTINCT x.season) AS n
  FROM s x JOIN lengths l ON x.imdb_title_id = l.imdb_title_id
  WHERE x.end_date IS NOT NULL AND x.season BETWEEN 1 AND l.series_length
  GROUP BY 1
)
SELECT per.imdb_title_id, (SELECT max(imdb_name) FROM t WHERE t.imdb_title_id = per.imdb_title_id) AS name,
       viewings, seasons_watched, CAST(l.series_length AS INTEGER) AS series_length, last_start,
       coalesce(l.series_length IS NOT NULL AND coalesce(done.n, 0) = greatest(l.series_length, 0), FALSE)
         AS all_seasons
FROM per LEFT JOIN lengths l ON per.imdb_title_id = l.imdb_title_id
  LEFT JOIN done ON per.imdb_title_id = done.imdb_title_id
"""

UNFINISHED_SEASONS = _CLEANED + f"""
SELECT x.watched_season_id AS log_seq, x.imdb_title_id,
       (SELECT max(imdb_name) FROM t WHERE t.imdb_title_id = x.imdb_title_id) AS name, x.season, x.start_date,
       CAST({AS_OF} - x.start_date AS INTEGER) AS days_open, x.latest_episode,
       (SELECT count(DISTINCT imdb_episode_id) FROM e WHERE e.imdb_title_id = x.imdb_title_id
          AND e.imdb_season = x.season AND e.imdb_episode_number IS NOT NULL) AS season_episodes,
       (SELECT count(DISTINCT imdb_episode_id) FROM e WHERE e.imdb_title_id = x.imdb_title_id
          AND e.imdb_season = x.season AND e.imdb_episode_number IS NOT NULL) - x.latest_episode AS remaining
FROM s x WHERE x.end_date IS NULL
"""

WATCH_STREAKS = _CLEANED + """
, days AS (SELECT watch_date, count(*) AS n FROM wl WHERE watch_date IS NOT NULL GROUP BY 1),
g AS (SELECT watch_date, n, watch_date - CAST(row_number() OVER (ORDER BY watch_date) AS INTEGER) AS grp FROM days)
SELECT min(watch_date) AS start_day, max(watch_date) AS end_day, CAST(count(*) AS INTEGER) AS days,
       CAST(sum(n) AS BIGINT) AS viewings
FROM g GROUP BY grp
"""

TOP_PEOPLE_BY_ROLE = _CLEANED + """
, board AS (
  SELECT crew_type, crew_id, max(crew_name) AS crew_name, count(*) AS viewings,
         count(DISTINCT coalesce(imdb_episode_id, imdb_title_id)) AS titles
  FROM crewrows WHERE crew_id IS NOT NULL AND crew_id <> '\\N' GROUP BY 1, 2
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY crew_type ORDER BY titles DESC, viewings DESC, crew_id)
                 AS INTEGER) AS rank
  FROM board
)
SELECT crew_type, rank, crew_id, crew_name, titles, viewings FROM ranked WHERE rank <= 10
"""

PEOPLE_FIRST_SEEN = _CLEANED + """
, dated AS (
  SELECT c.crew_id, c.crew_type, w.watch_date
  FROM listed c JOIN wl w ON c.imdb_id = w.imdb_id
  WHERE c.crew_id IS NOT NULL AND c.crew_id <> '\\N'
)
SELECT crew_id, min(watch_date) AS first_seen, max(watch_date) AS last_seen,
       list_sort(list_distinct(list(crew_type))) AS roles
FROM dated GROUP BY 1
"""

COSTAR_PAIRS = _CLEANED + """
, m AS (
  SELECT DISTINCT ca.imdb_id, ca.cast_id FROM ca
  WHERE ca.cast_id IS NOT NULL AND ca.imdb_id IN (SELECT imdb_id FROM wl WHERE imdb_id IS NOT NULL)
),
pairs AS (
  SELECT a.cast_id AS cast_a, b.cast_id AS cast_b, count(*) AS shared
  FROM m a JOIN m b ON a.imdb_id = b.imdb_id AND a.cast_id < b.cast_id
  GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT cast_a, cast_b, shared, pa.crew_name AS name_a, pb.crew_name AS name_b
FROM pairs LEFT JOIN p pa ON pa.crew_id = cast_a LEFT JOIN p pb ON pb.crew_id = cast_b
"""

LOG_QUARANTINE = f"""
WITH ids AS {_TITLE_IDS},
fr AS (
  SELECT 'film' AS log, NULL::BIGINT AS log_seq, imdb, list_sort(list_filter([
    CASE WHEN imdb IS NULL THEN 'missing_id' END,
    CASE WHEN imdb IS NOT NULL AND imdb NOT IN (SELECT id FROM ids) THEN 'unknown_id' END,
    CASE WHEN watch_date IS NULL THEN 'no_date' END,
    CASE WHEN rating IS NOT NULL AND NOT (rating = floor(rating) AND rating BETWEEN 1 AND 5) THEN 'bad_rating' END,
    CASE WHEN (cinema IS NOT NULL AND cinema <> 'Yes') OR (first_watch IS NOT NULL AND first_watch <> 'Yes')
         THEN 'bad_flag' END], lambda x: x IS NOT NULL)) AS reasons
  FROM film_log
),
sr AS (
  SELECT 'series' AS log, log_seq, imdb, list_sort(list_filter([
    CASE WHEN imdb IS NULL THEN 'missing_id' END,
    CASE WHEN imdb IS NOT NULL AND imdb NOT IN (SELECT id FROM ids) THEN 'unknown_id' END,
    CASE WHEN season IS NULL THEN 'no_season' END,
    CASE WHEN end_date < start_date THEN 'end_before_start' END,
    CASE WHEN end_date IS NOT NULL AND latest_episode IS NOT NULL THEN 'progress_on_finished' END],
    lambda x: x IS NOT NULL)) AS reasons
  FROM series_log
)
SELECT * FROM fr WHERE len(reasons) > 0 UNION ALL SELECT * FROM sr WHERE len(reasons) > 0
"""


def _parse_report() -> str:
    from viewlog.operators.audits import NUMERIC_COLUMNS
    from viewlog.sources import CATALOG_COLUMNS

    parts = []
    for table, columns in CATALOG_COLUMNS.items():
        for c in columns:
            if table == "titles":
                field, is_null = c, f"({c} IS NULL OR {c} IN ('', 'NA', '\\N', ' '))"
            else:
                field = _TRIM.format(x=c)
                is_null = f"({c} IS NULL OR {field} IN ('', 'NA'))"
            if c in NUMERIC_COLUMNS:
                pattern = NUMERIC_COLUMNS[c].lstrip("^").rstrip("$")
                bad = f"count(*) FILTER (WHERE NOT {is_null} AND NOT regexp_full_match({field}, '{pattern}'))"
            else:
                bad = "CAST(0 AS BIGINT)"
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
                         f"count(*) FILTER (WHERE {is_null}) AS null_tokens, {bad} AS unparsable FROM {table}")
    return "\nUNION ALL\n".join(parts)


CATALOG_PARSE_REPORT = _parse_report()

PERSON_TIMELINE = _CLEANED + """
, dated AS (
  SELECT c.crew_id, c.crew_type, p.crew_name, w.watch_date, coalesce(w.imdb_episode_id, w.imdb_title_id) AS item
  FROM listed c JOIN wl w ON c.imdb_id = w.imdb_id LEFT JOIN p ON c.crew_id = p.crew_id
  WHERE c.crew_id IS NOT NULL AND c.crew_id <> '\\N' AND w.watch_date IS NOT NULL
)
SELECT crew_id, crew_type, CAST(year(watch_date) AS INTEGER) AS watch_year, max(crew_name) AS crew_name,
       count(*) AS viewings, count(DISTINCT item) AS titles
FROM dated GROUP BY 1, 2, 3
"""


def _plain_name(x: str) -> str:
    return f"trim(regexp_replace(lower({x}), ' +', ' ', 'g'), ' ')"


# Titles by the log that keeps them, one row an id, and the logged names with all titles that they can mean.
_NAMED = _CLEANED + f"""
, kinds AS (
  SELECT DISTINCT ON (imdb_title_id) imdb_title_id AS id, imdb_name, {_plain_name('imdb_name')} AS plain,
         CASE WHEN title_type IN ('tvSeries', 'tvMiniSeries') THEN 'series' ELSE 'film' END AS log
  FROM t WHERE imdb_title_id IS NOT NULL AND title_type IS DISTINCT FROM 'tvEpisode'
),
names AS (
  SELECT DISTINCT 'film' AS log, {_plain_name('name')} AS name FROM film_log
  UNION
  SELECT DISTINCT 'series', {_plain_name('show_name')} FROM series_log
),
votes AS (SELECT {_field('tconst')} AS id, {_strict_int(_field('numVotes'))} AS votes FROM ratings),
matches AS (
  SELECT n.log, n.name, k.id, k.imdb_name,
         row_number() OVER (PARTITION BY n.log, n.name
                            ORDER BY k.plain <> n.name, coalesce(v.votes, -1) DESC, k.id) AS place,
         count(k.id) OVER (PARTITION BY n.log, n.name) AS candidates
  FROM names n LEFT JOIN kinds k ON k.log = n.log AND (k.plain = n.name OR starts_with(k.plain, n.name || ' '))
               LEFT JOIN votes v ON v.id = k.id
  WHERE n.name <> ''
),
lookup AS (SELECT log, name, id AS suggestion, imdb_name AS catalog_name, candidates FROM matches WHERE place = 1)
"""

TITLE_ID_LOOKUP = _NAMED + "SELECT * FROM lookup"

LOG_ID_REPAIR = _NAMED + f"""
, entries AS (
  SELECT 'film' AS log, NULL::BIGINT AS log_seq, CAST(timezone('UTC', watch_date) AS DATE) AS day, name, imdb FROM film_log
  UNION ALL
  SELECT 'series', log_seq, start_date, show_name, imdb FROM series_log
),
evidence AS (
  SELECT e.log, e.name, min(e.imdb) AS id FROM entries e JOIN kinds k ON k.log = e.log AND k.id = e.imdb
  WHERE e.name IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT e.imdb) = 1
),
ways AS (
  SELECT e.*, (SELECT id FROM kinds k WHERE k.log = e.log AND k.id = e.imdb) AS own,
         (SELECT id FROM kinds k WHERE k.log = e.log AND k.id = lower({_TRIM.format(x='e.imdb')})) AS spelled,
         (SELECT max(k.id) FROM kinds k JOIN e AS ep ON k.id = ep.imdb_title_id
          WHERE e.log = 'series' AND k.log = 'series' AND ep.imdb_episode_id = lower({_TRIM.format(x='e.imdb')})) AS parent,
         v.id AS logged, l.suggestion AS found
  FROM entries e LEFT JOIN evidence v ON v.log = e.log AND v.name = e.name
    LEFT JOIN lookup l ON l.log = e.log AND l.name = {_plain_name('e.name')} AND l.candidates = 1
)
SELECT log, log_seq, day, name, imdb, coalesce(own, spelled, parent, logged, found, imdb),
       CASE WHEN own IS NOT NULL THEN 'kept' WHEN spelled IS NOT NULL THEN 'spelling' WHEN parent IS NOT NULL THEN 'episode'
            WHEN logged IS NOT NULL THEN 'log' WHEN found IS NOT NULL THEN 'catalog' ELSE 'none' END
FROM ways
"""

_ONE_TITLE = "t1 AS (SELECT DISTINCT ON (imdb_title_id) * FROM t WHERE imdb_title_id IS NOT NULL)"

ESTIMATE_ERRORS = _CLEANED + f"""
, {_ONE_TITLE}
SELECT x.imdb_title_id, x.season, count(DISTINCT x.imdb_episode_id), max(x.release_year),
       avg(x.release_year - o.title_start_year), avg(x.runtime - o.runtime)
FROM (SELECT * FROM wl WHERE type = 'Series' AND imdb_episode_id IS NOT NULL) x
  LEFT JOIN t1 o ON o.imdb_title_id = x.imdb_episode_id
GROUP BY 1, 2
"""

MISSING_ESTIMATES = _CLEANED + f"""
, {_ONE_TITLE},
v AS (
  SELECT watched_season_id AS log_seq, any_value(imdb_title_id) AS id, any_value(season) AS season,
         any_value(start_date) AS start_date, max(season_length) AS length, count(imdb_episode_id) AS episodes,
         count(*) FILTER (imdb_episode_id IS NOT NULL AND imdb_episode_number IS NULL) AS unnumbered
  FROM sized GROUP BY 1
),
causes AS (
  SELECT v.log_seq, v.id, v.season, unnest([
    {{'field': 'watch_date', 'causes': [CASE WHEN episodes = 0 THEN 'no_episode' END,
      CASE WHEN start_date IS NULL THEN 'no_start_date' END, CASE WHEN length = 1 THEN 'single_episode' END,
      CASE WHEN unnumbered > 0 THEN 'unnumbered_episode' END]}},
    {{'field': 'release_year', 'causes': CASE WHEN title_start_year = title_end_year OR series_length = 1
        AND title_start_year IS NOT NULL THEN [] ELSE [CASE WHEN season IS NULL THEN 'no_season' END,
      CASE WHEN series_length IS NULL THEN 'no_series_length' END,
      CASE WHEN o.imdb_title_id IS NOT NULL AND title_start_year IS NULL THEN 'no_start_year' END,
      CASE WHEN o.imdb_title_id IS NULL THEN 'unknown_title' END] END}},
    {{'field': 'runtime', 'causes': [CASE WHEN o.imdb_title_id IS NOT NULL AND runtime IS NULL THEN 'no_runtime' END,
      CASE WHEN title_type = 'tvMiniSeries' AND v.id <> 'tt0397150' AND coalesce(length, 0) = 0 THEN 'no_season_length' END,
      CASE WHEN o.imdb_title_id IS NULL THEN 'unknown_title' END]}}]) AS found
  FROM v LEFT JOIN t1 o ON o.imdb_title_id = v.id LEFT JOIN lengths l ON l.imdb_title_id = v.id
)
SELECT log_seq, id, season, found.field, list_filter(found.causes, lambda c: c IS NOT NULL) AS causes
FROM causes WHERE len(list_filter(found.causes, lambda c: c IS NOT NULL)) > 0
"""

SERIES_BACKLOG = _CLEANED + f"""
, {_ONE_TITLE},
seasons AS (
  SELECT e.imdb_title_id AS id, e.imdb_season AS season, count(*) AS episodes,
         count(*) FILTER (e.imdb_episode_id NOT IN (SELECT imdb_episode_id FROM kept WHERE imdb_episode_id IS NOT NULL)) AS unwatched,
         CASE WHEN count(e.imdb_episode_number) = count(*) THEN max(e.imdb_episode_number) END AS length
  FROM e WHERE e.imdb_title_id IN (SELECT imdb_title_id FROM s WHERE imdb_title_id IS NOT NULL) GROUP BY 1, 2
)
SELECT id, season, imdb_name, episodes, unwatched, CAST(unwatched * CASE
         WHEN title_type = 'tvMiniSeries' AND id <> 'tt0397150'
         THEN CAST(round_even(runtime / nullif(CAST(length AS DOUBLE), 0), 0) AS INTEGER) ELSE runtime END AS BIGINT)
FROM seasons LEFT JOIN t1 ON imdb_title_id = id WHERE unwatched > 0
"""

FILMOGRAPHY_COVERAGE = _CLEANED + """
, known AS (
  SELECT t.imdb_title_id AS id, bool_or(t.imdb_title_id IN (SELECT imdb_title_id FROM f WHERE imdb_title_id IS NOT NULL)) AS seen,
         max(r.imdb_rating) AS rating
  FROM t LEFT JOIN r ON r.imdb_id = t.imdb_title_id
  WHERE coalesce(title_type, '') NOT IN ('tvSeries', 'tvMiniSeries', 'tvEpisode') GROUP BY 1
),
credited AS (SELECT DISTINCT crew_type, crew_id, imdb_id FROM listed WHERE crew_id NOT IN ('', '\\N')),
counted AS (
  SELECT crew_type, crew_id, count(*) AS films, count(*) FILTER (seen) AS watched,
         first(id ORDER BY rating DESC, id) FILTER (NOT seen AND rating IS NOT NULL) AS next_film
  FROM credited JOIN known ON id = imdb_id GROUP BY 1, 2
)
SELECT crew_type, c.crew_id, crew_name, films, watched, watched / films, next_film
FROM counted c LEFT JOIN p ON p.crew_id = c.crew_id WHERE watched > 0
"""

FAMILIAR_FACES = _CLEANED + f"""
, {_ONE_TITLE},
seen AS (
  SELECT DISTINCT w.imdb_title_id AS title, ca.cast_id, w.watch_date AS day
  FROM wl w JOIN ca ON ca.imdb_id = w.imdb_id WHERE w.watch_date IS NOT NULL AND ca.cast_id <> '\\N'
),
firsts AS (SELECT title, cast_id, min(day) AS first_day FROM seen GROUP BY 1, 2),
known AS (
  SELECT a.title, a.cast_id, a.first_day, first(b.title ORDER BY b.day DESC, b.title) AS known_from, max(b.day) AS known_day,
         count(DISTINCT b.title) AS earlier_titles
  FROM firsts a JOIN seen b ON b.cast_id = a.cast_id AND b.day < a.first_day GROUP BY 1, 2, 3
)
SELECT k.title, k.cast_id, t1.imdb_name, p.crew_name, first_day, known_from, o.imdb_name, known_day, earlier_titles
FROM known k LEFT JOIN t1 ON t1.imdb_title_id = k.title LEFT JOIN t1 o ON o.imdb_title_id = known_from
  LEFT JOIN p ON p.crew_id = k.cast_id
"""
