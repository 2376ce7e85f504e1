"""Readers and the sink on files written by the test."""

import datetime
import gzip
import os
import tempfile

import pytest

from viewlog.operators import catalog
from viewlog.plans import jobs
from viewlog.sources import publish, read_table


def _write(path, text, gz=False):
    if gz:
        with gzip.open(path, "wt", encoding="utf-8") as f:
            f.write(text)
    else:
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)


def test_title_text_keeps_quotes_and_reads_null_tokens(spark):
    d = tempfile.mkdtemp(prefix="viewlog-src-")
    # Made-up catalog rows: a name starting with a quote, each null token, and junk numbers.
    rows = [
        "extra\tgenres\ttconst\ttitleType\tprimaryTitle\toriginalTitle\tisAdult\tstartYear\tendYear\truntimeMinutes",
        'x\tDrama\ttt1\tmovie\t"Quoted start\t"Quoted start\t0\t1999\t\\N\t90',
        "x\t\\N\ttt2\tmovie\tNA\tNA\t0\t \t\t90 min",
        "x\tComedy,Drama\ttt3\ttvSeries\tTrailing \tTrailing \t\\N\t2001\t2003\t45.5",
    ]
    _write(os.path.join(d, "titles.tsv.gz"), "\n".join(rows) + "\n", gz=True)
    out = catalog.clean_titles(read_table(spark, d, "titles")).orderBy("imdb_title_id").collect()
    assert [tuple(r) for r in out] == [
        ("tt1", '"Quoted start', 1999, None, 90, "Drama", "movie"),
        ("tt2", None, None, None, None, None, "movie"),
        ("tt3", "Trailing ", 2001, 2003, None, "Comedy,Drama", "tvSeries"),
    ]


def test_other_catalog_text_trims_and_keeps_backslash_n(spark):
    d = tempfile.mkdtemp(prefix="viewlog-src-")
    _write(os.path.join(d, "crew.tsv"), "tconst\twriters\tdirectors\n tt1 \tnm1,\t\\N\ntt2\t\tNA\n")
    out = catalog.clean_crew(read_table(spark, d, "crew")).orderBy("imdb_id").collect()
    assert [tuple(r) for r in out] == [("tt1", "\\N", "nm1,"), ("tt2", None, None)]


def test_film_log_from_spreadsheet_headers(spark):
    d = tempfile.mkdtemp(prefix="viewlog-src-")
    # Made-up log rows with the spreadsheet's own headers.
    _write(os.path.join(d, "film_log.csv"),
           "Date,Name,Rating,Cinema,First Watch,IMDb,With\n2020-01-02,heat,4,Yes,,tt1,Sam\n")
    r = read_table(spark, d, "film_log").first()
    assert (r.name, r.rating, r.cinema, r.first_watch, r.imdb, r.watched_with) == \
        ("heat", 4.0, "Yes", None, "tt1", "Sam")
    assert r.watch_date.date() == datetime.date(2020, 1, 2)


def test_publish_replaces_the_table(spark):
    d = tempfile.mkdtemp(prefix="viewlog-sink-")
    path = os.path.join(d, "t")
    publish(spark.range(10), path)
    publish(spark.range(3), path)
    assert spark.read.parquet(path).count() == 3


def test_text_log_dates_keep_their_day_and_bad_cells_are_null(spark):
    d = tempfile.mkdtemp(prefix="viewlog-src-")
    # Made-up log rows, the second with cells that do not parse.
    _write(os.path.join(d, "film_log.csv"), "Date,Name,Rating,IMDb\n2020-01-02,heat,4,tt1\nsoon,ran,4?,tt2\n")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        rows = {r.name: r for r in read_table(spark, d, "film_log").selectExpr(
            "name", "rating", "unix_seconds(watch_date) AS at").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (rows["heat"].at, rows["heat"].rating) == (1577923200, 4.0)
    assert (rows["ran"].at, rows["ran"].rating) == (None, None)


def test_comma_separated_catalog_table(spark):
    d = tempfile.mkdtemp(prefix="viewlog-src-")
    _write(os.path.join(d, "crew.csv"), 'tconst,directors,writers\ntt1,"nm1,nm2",nm3\n')
    assert [tuple(r) for r in read_table(spark, d, "crew").collect()] == [("tt1", "nm1,nm2", "nm3")]


@pytest.mark.parametrize("zone", ["Asia/Tokyo", "America/Los_Angeles"])
def test_logs_kept_as_text_report_unreadable_cells(spark, zone):
    d = tempfile.mkdtemp(prefix="viewlog-src-")
    # Made-up log rows: quotes, commas and line breaks inside cells, blank and unreadable ones.
    _write(os.path.join(d, "film_log.csv"),
           'Date,Name,Rating,Cinema,First Watch,IMDb,With\n'
           '2020-01-02,"say ""hi"", ok",4,Yes,,tt1,"Sam,\r\nKim"\n'
           '"2020-01-02?"," NA ",4d,,,tt77,""\n'
           ',NA,.5,"",No,,\n')
    os.mkdir(os.path.join(d, "series_log.csv"))
    head = "Show,Season,Start Date,End Date,IMDb,Latest Episode\n"
    _write(os.path.join(d, "series_log.csv", "a.csv"), head + '"one\ntwo",1.0,2021-05-06,,tt5,3?\n' + "x,2,1999-12-31,soon,,\n" * 3)
    _write(os.path.join(d, "series_log.csv", "b.csv"), head + "last,two,2021-05-06,2021-05-07,tt5,\n")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = jobs.text_log_import(spark, d).collect()
        order = read_table(spark, d, "series_log").orderBy("log_seq").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    day = datetime.date
    films = [tuple(r)[2:10] + (r.bad_cells,) for r in rows if r.log == "film"]
    assert films == [
        (day(2020, 1, 2), None, 'say "hi", ok', "tt1", "Sam,\r\nKim", 4.0, "Yes", None, []),
        (None, None, " NA ", "tt77", None, None, None, None, ["Date", "Rating"]),
        (None, None, "NA", None, None, 0.5, None, "No", [])]
    series = {(r.name, r.day, r.end_day, r.season, r.latest_episode, *r.bad_cells) for r in rows if r.log == "series"}
    assert series == {("one\ntwo", day(2021, 5, 6), None, 1.0, None, "Latest Episode"),
                      ("x", day(1999, 12, 31), None, 2.0, None, "End Date"),
                      ("last", day(2021, 5, 6), day(2021, 5, 7), None, None, "Season")}
    assert [r.show_name for r in order] == ["one\ntwo", "x", "x", "x", "last"]
    assert len({r.log_seq for r in order}) == 5
