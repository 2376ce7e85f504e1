"""A small hand-checked case covering the estimates' odd corners.

Every row here is made up for the test. Expected values follow the rules by
hand: half-even rounding, NULL on a zero divisor, strict maxima, null-safe
season matching, the progress filter after the expansion, and no
deduplication.
"""

import collections
import datetime

import pytest

from viewlog.operators import catalog, credits, logs, watch

AS_OF = datetime.date(2021, 1, 10)

FILM_LOG = """2020-01-05|Harbor|5|Yes|Yes|tt01
2020-02-01|harbor lights|4|||tt01
2020-02-10|Open Quote|3|No|Yes|tt02
2020-02-11|Typo|2|||tt99
2020-02-12|No Id|1||Yes|"""

SERIES_LOG = """1|Long Road|2|2020-03-01|2020-03-06|tt10|
2|Still Running|2|2021-01-04||tt11|2
3|Short Story|1|2020-05-01|2020-05-03|tt12|
4|Short Story|1|2021-01-08||tt12|2
5|Exempt Mini|1|2020-06-01|2020-06-02|tt0397150|
6|Loose Ends|1|2020-07-01|2020-07-02|tt13|
7|Long Road|9|2020-08-01|2020-08-05|tt10|
8|Long Road|8|2020-08-06||tt10|1
9|Loose Ends||2020-09-01|2020-09-02|tt13|
10|One Season|1|2020-10-10|2020-10-13|tt14|"""

TITLES = """tt01|movie|Harbor Lights|1999|\\N|120|Drama,Romance
tt02|movie|"Open Quote|2019|\\N|\\N|NA
tt10|tvSeries|Long Road|2011|2016|45|Drama
tt11|tvSeries|Still Running|2018|\\N|30|Comedy
tt12|tvMiniSeries|Short Story|2019|2019|250|History
tt0397150|tvMiniSeries|Exempt Mini|2004|2004|25|Comedy
tt13|tvSeries|Loose Ends|2000|2004|50|Crime
tt14|tvSeries|One Season|2015|\\N|40|Drama"""

EPISODES = """tt1011|tt10|1|1
tt1021|tt10|2|1
tt1022|tt10|2|2
tt1023|tt10|2|3
tt1031|tt10|3|1
tt1111|tt11|1|1
tt1121|tt11|2|1
tt1122|tt11|2|2
tt1123|tt11|2|3
tt1211|tt12|1|1
tt1212|tt12|1|2
tt1213|tt12|1|3
tt1214|tt12|1|4
tt1511|tt0397150|1|1
tt1512|tt0397150|1|2
tt1311|tt13|1|1
tt1300|tt13|\\N|\\N
tt1410|tt14|1|0
tt1411|tt14|1|1
tt1412|tt14|1|2"""

RATINGS = "tt01|7.5\ntt10|9.0\ntt1021|8.1\ntt1022|8.2\ntt1211|6.4"
CREW = "tt01|nm1|nm1,nm2\ntt02|\\N|\\N\ntt1021|nm2,nm9|nm3\ntt10|nm3|\\N\ntt14|nm1|nm1"
PRINCIPALS = ("tt01|nm3|actor\ntt01|nm4|actress\ntt01|nm1|director\ntt1021|nm4|actress\n"
              "tt1021|nm4|actress\ntt1022|nm3|self")
PEOPLE = "nm1|Person One\nnm2|Person Two\nnm3|Person Three\nnm4|Person Four"

EXPECTED_FILMS = """2020-01-05|Harbor Lights|5|true|true|1999|120|Drama,Romance|7.5|tt01
2020-02-01|Harbor Lights|4|false|false|1999|120|Drama,Romance|7.5|tt01
2020-02-10|"Open Quote|3||true|2019||||tt02
2020-02-11||2|false|false|||||tt99
2020-02-12||1|false|true|||||"""

EXPECTED_SERIES = """2020-03-01|Long Road|2013|45|Drama|8.1|2|1|tt10|tt1021
2020-03-03|Long Road|2013|45|Drama|8.2|2|2|tt10|tt1022
2020-03-06|Long Road|2013|45|Drama||2|3|tt10|tt1023
2021-01-04|Still Running|2021|30|Comedy||2|1|tt11|tt1121
2021-01-10|Still Running|2021|30|Comedy||2|2|tt11|tt1122
2020-05-01|Short Story|2019|62|History|6.4|1|1|tt12|tt1211
2020-05-02|Short Story|2019|62|History||1|2|tt12|tt1212
2020-05-02|Short Story|2019|62|History||1|3|tt12|tt1213
2020-05-03|Short Story|2019|62|History||1|4|tt12|tt1214
2021-01-08|Short Story|2019|125|History|6.4|1|1|tt12|tt1211
2021-01-10|Short Story|2019|125|History||1|2|tt12|tt1212
2020-06-01|Exempt Mini|2004|25|Comedy||1|1|tt0397150|tt1511
2020-06-02|Exempt Mini|2004|25|Comedy||1|2|tt0397150|tt1512
|Loose Ends||50|Crime||1|1|tt13|tt1311
|Long Road|2031|45|Drama||9||tt10|
|Loose Ends||50|Crime||||tt13|tt1300
2020-10-07|One Season|2015|40|Drama||1|0|tt14|tt1410
2020-10-10|One Season|2015|40|Drama||1|1|tt14|tt1411
2020-10-13|One Season|2015|40|Drama||1|2|tt14|tt1412"""

EXPECTED_CREDITS = """Director|nm1|Person One|tt01|||2
Director|\\N||tt02|||1
Director|nm2|Person Two|tt10|tt1021||1
Director|nm9||tt10|tt1021||1
Director|nm3|Person Three|tt10|||1
Writer|nm1|Person One|tt01||tt01|2
Writer|nm2|Person Two|tt01||tt01|2
Writer|\\N||tt02||tt02|1
Writer|nm3|Person Three|tt10|tt1021|tt1021|1
Writer|\\N||tt10||tt10|1
Cast|nm3|Person Three|tt01||tt01|2
Cast|nm4|Person Four|tt01||tt01|2
Cast|nm4|Person Four|tt10|tt1021|tt1021|2"""


def _rows(text):
    return [[None if f == "" else f for f in line.split("|")] for line in text.split("\n")]


def _text_table(spark, text, columns):
    return spark.createDataFrame(_rows(text), ", ".join(f"{c} string" for c in columns))


def _date(s):
    return None if s is None else datetime.date.fromisoformat(s)


@pytest.fixture(scope="module")
def tables(spark):
    films = [(datetime.datetime.combine(_date(r[0]), datetime.time(), datetime.timezone.utc), r[1],
              float(r[2]), r[3], r[4], r[5], None) for r in _rows(FILM_LOG)]
    film_log = spark.createDataFrame(films, "watch_date timestamp, name string, rating double, cinema string, "
                                            "first_watch string, imdb string, watched_with string")
    series = [(int(r[0]), r[1], None if r[2] is None else float(r[2]), _date(r[3]), _date(r[4]), r[5], None,
               None if r[6] is None else float(r[6])) for r in _rows(SERIES_LOG)]
    series_log = spark.createDataFrame(series, "log_seq bigint, show_name string, season double, start_date date, "
                                               "end_date date, imdb string, watched_with string, "
                                               "latest_episode double")
    titles = _text_table(spark, TITLES, ["tconst", "titleType", "primaryTitle", "startYear", "endYear",
                                         "runtimeMinutes", "genres"])
    episodes = _text_table(spark, EPISODES, ["tconst", "parentTconst", "seasonNumber", "episodeNumber"])
    ratings = _text_table(spark, RATINGS, ["tconst", "averageRating"])
    crew = _text_table(spark, CREW, ["tconst", "directors", "writers"])
    principals = _text_table(spark, PRINCIPALS, ["tconst", "nconst", "category"])
    people = _text_table(spark, PEOPLE, ["nconst", "primaryName"])
    f = watch.enrich_films(logs.clean_film_log(film_log), catalog.clean_titles(titles),
                           catalog.clean_ratings(ratings))
    e = watch.enrich_episodes(logs.clean_series_log(series_log, AS_OF), catalog.clean_episodes(episodes),
                              catalog.clean_titles(titles), catalog.clean_ratings(ratings), AS_OF)
    wl = watch.watchlist(f, e)
    cl = credits.crewlist(catalog.clean_crew(crew), catalog.clean_cast(principals), wl,
                          catalog.clean_people(people))
    return wl, cl


def _typed(row, kinds):
    out = []
    for v, k in zip(row, kinds):
        if v is None:
            out.append(None)
        elif k == "d":
            out.append(_date(v))
        elif k == "i":
            out.append(int(v))
        elif k == "f":
            out.append(float(v))
        elif k == "b":
            out.append(v == "true")
        else:
            out.append(v)
    return tuple(out)


def test_golden_watchlist(tables):
    wl, _ = tables
    films = [("Film",) + _typed(r, "dsibbiisfs") for r in _rows(EXPECTED_FILMS)]
    series = [("Series",) + _typed(r, "dsiisfiiss") for r in _rows(EXPECTED_SERIES)]
    want = collections.Counter()
    for t, d, n, m, c, fw, y, rt, g, ir, tid in films:
        url = "https://www.imdb.com/title/" + (tid or "NA")
        want[(t, d, n, m, c, fw, y, rt, g, ir, tid, None, None, None, url, tid)] += 1
    for t, d, n, y, rt, g, ir, s, ep, tid, eid in series:
        url = "https://www.imdb.com/title/" + (tid or "NA")
        want[(t, d, n, None, None, None, y, rt, g, ir, tid, s, ep, eid, url, eid or tid)] += 1
    got = collections.Counter(tuple(r) for r in wl.collect())
    assert sum(got.values()) == 24
    assert got == want


def test_golden_crewlist(tables):
    _, cl = tables
    want = {}
    for r in _rows(EXPECTED_CREDITS):
        want[tuple(r[:6])] = int(r[6])
    got = collections.Counter((r.crew_type, r.crew_id, r.crew_name, r.imdb_title_id, r.imdb_episode_id, r.imdb_id)
                              for r in cl.collect())
    assert dict(got) == want
    assert sum(got.values()) == 19
