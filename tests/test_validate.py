"""Rule checks on made-up hourly and page records."""

from __future__ import annotations

import datetime as dt

from treelab.functions.schemas import HOUR_RECORD_COLUMNS, PAGE_NUMERIC, PAGE_RECORD_COLUMNS
from treelab.operators.validate import hour_violations, page_violations

T0 = dt.datetime(2011, 1, 1, 5)


def _hour(instant, **over):
    # A made-up hourly delivery; 2011-01-01 is a Saturday.
    base = dict(instant=instant, dteday="2011-01-01", season=1.0, yr=0.0, mnth=1.0, hr=5.0, holiday=0.0,
                weekday=6.0, workingday=0.0, weathersit=1.0, temp=0.2, atemp=0.2, hum=0.5, windspeed=0.1,
                casual=1.0, registered=2.0, cnt=3.0, station_id=1, loaded_at=T0)
    base.update(over)
    return tuple(base[c] for c in HOUR_RECORD_COLUMNS)


def test_hour_rules(spark):
    schema = ("instant bigint, dteday string, season double, yr double, mnth double, hr double, holiday double, "
              "weekday double, workingday double, weathersit double, temp double, atemp double, hum double, "
              "windspeed double, casual double, registered double, cnt double, station_id bigint, "
              "loaded_at timestamp_ntz")
    rows = [_hour(1), _hour(2, hum=None), _hour(3, dteday=" 2011-01-01"), _hour(4, hr=24.0, windspeed=-0.1),
            _hour(5, cnt=9.0), _hour(6, weekday=2.0), _hour(7, season=1.5), _hour(7, season=1.5)]
    got = {(r["instant"], r["rule"], r["column"]) for r in hour_violations(spark.createDataFrame(rows, schema)).collect()}
    assert got == {(2, "missing", "hum"), (3, "bad_date", "dteday"), (4, "out_of_range", "hr"),
                   (4, "out_of_range", "windspeed"), (5, "bad_total", "cnt"), (6, "calendar", "weekday"),
                   (7, "out_of_range", "season")}


def _page(urlid, **over):
    # A made-up page delivery.
    base = dict(url=f"http://h{urlid}.example/p", urlid=urlid, boilerplate="{}", alchemy_category="news",
                fetched_at=dt.datetime(2013, 1, 1), label=1.0)
    base.update({c: 0.5 for c in PAGE_NUMERIC})
    base.update(dict(has_domain_link=0.0, lengthy_link_domain=1.0, framebased=0.0, news_front_page=0.0,
                     is_news=1.0, avglinksize=2.5, linkwordscore=40.0, non_markup_alphanum_characters=100.0,
                     number_of_links=10.0, numwords_in_url=3.0))
    base.update(over)
    return tuple(base[c] for c in PAGE_RECORD_COLUMNS)


def test_page_rules(spark):
    from treelab.functions.schemas import PAGE_LINE_COLUMNS
    schema = ", ".join(["url string", "urlid bigint", "boilerplate string", "alchemy_category string"]
                       + [f"{c} double" for c in PAGE_LINE_COLUMNS[4:]] + ["fetched_at timestamp_ntz"])
    rows = [_page(1), _page(2, label=2.0), _page(3, is_news=0.0), _page(4, embed_ratio=-1.0),
            _page(5, image_ratio=1.5), _page(6, number_of_links=2.5), _page(7, alchemy_category=None),
            _page(8, alchemy_category="?"), _page(9, url="ftp://x")]
    got = {(r["urlid"], r["rule"], r["column"]) for r in page_violations(spark.createDataFrame(rows, schema)).collect()}
    assert got == {(2, "bad_label", "label"), (3, "bad_flag", "is_news"), (5, "bad_share", "image_ratio"),
                   (6, "bad_count", "number_of_links"), (7, "missing_category", "alchemy_category"),
                   (8, "score_mismatch", "alchemy_category_score"), (9, "bad_url", "url")}
