"""The CSV line parser agrees with Python's csv module on good lines."""

import csv
import re

from gridpulse.sources import city_feed

# Made-up master-data lines, good and bad.
LINES = [
    '1,40,50.5,8.25,"Südhafen, Ost",600\r',
    '2,77.5,51,9.5,Lindenau,300\r',
    '3,12,48.25,11,"Der ""Alte"" Hof",\r',
    '4,,,,,\r',
    '\r',
    'id,area,lat,lon,name,population\r',
    '5,10,50,8,Kurzdorf\r',
    '6,10,50,8,Feld,n/a\r',
    '7,10,50,9,8,Komma,5\r',
    '8,10,50,8,Extra,5,x\r',
    'abc,10,50,8,Nirgends,5\r',
    '9,10,50,8,"  Rand ",99999999999\r',
    '10,1.5,-33.25,151.0,"Möwenort (See)",100\r',
]


def expected(line):
    text = line[:-1] if line.endswith("\r") else line
    if not text.strip():
        return None
    fields = next(csv.reader([text]))
    if len(fields) != 6:
        return None
    cid, area, lat, lon, name, pop = [f if f != "" else None for f in fields]
    if cid is None or not re.fullmatch(r"[+-]?\d+", cid):
        return None
    num = r"[+-]?(\d+(\.\d*)?|\.\d+)"
    if any(v is not None and not re.fullmatch(num, v) for v in (area, lat, lon)):
        return None
    if pop is not None and (not re.fullmatch(r"[+-]?\d+", pop) or not -2**31 <= int(pop) < 2**31):
        return None
    return (int(cid), name, pop and int(pop))


def test_parser_matches_csv_module(spark):
    feed = spark.createDataFrame([("f1.csv", i + 1, line) for i, line in enumerate(LINES)],
                                 "file_name string, line_no int, line string")
    good, bad = city_feed.load_city_feed(feed)
    got = {r.line_no: (r.city_id, r.name, r.population) for r in good.collect()}
    want = {i + 1: e for i, line in enumerate(LINES) if (e := expected(line)) is not None}
    assert got == want
    assert {r.line_no for r in bad.collect()} == {i + 1 for i in range(len(LINES))} - set(want)
    assert all(r.reason for r in bad.collect())


def test_refresh_latest_line_wins_and_clears(spark):
    cities = spark.createDataFrame([(1, "Alt", 1.0, 2.0, 10, 3.0), (2, "Bleibt", 1.0, 2.0, 20, 3.0)],
                                   "city_id long, name string, lat float, lon float, population int, area float")
    feed = spark.createDataFrame([("a.csv", 1, "1,5,1,2,Neu,11\r"), ("b.csv", 1, "1,,1,2,Neuer,\r"),
                                  ("b.csv", 2, "3,1,1,1,Zugang,1\r")],
                                 "file_name string, line_no int, line string")
    good, _ = city_feed.load_city_feed(feed)
    out = {r.city_id: r for r in city_feed.refresh_cities(cities, good).collect()}
    assert out[1].name == "Neuer" and out[1].population is None and out[1].area is None
    assert out[2].name == "Bleibt" and out[3].name == "Zugang"
    again = city_feed.refresh_cities(city_feed.refresh_cities(cities, good), good)
    assert sorted(again.collect()) == sorted(out.values())
