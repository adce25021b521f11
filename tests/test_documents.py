"""Document exports agree with the single-key documents; CSV master files load."""

import json
import os
import tempfile
from gridpulse.sources import city_feed


def _parsed(doc):
    def clean(x):
        if isinstance(x, dict):
            return {k: clean(v) for k, v in x.items() if v is not None}
        if isinstance(x, list):
            return [clean(v) for v in x]
        if isinstance(x, float):
            return round(x, 4)
        return x
    return clean(json.loads(doc))


def test_city_csv_file_uses_file_field_order(spark):
    folder = tempfile.mkdtemp()
    # Made-up master data in the files' field order: id, area, lat, lon, name, population.
    text = '1,40,50.5,8.25,"Südhafen, Ost",600\r\n2,77.5,51,9.5,Lindenau,300\r\n3,12,48.25,11,"Der ""Alte"" Hof",0\r\n4,zwölf,48,11,Moor,5\r\n'
    with open(os.path.join(folder, "cities.csv"), "w", encoding="utf-8", newline="") as f:
        f.write(text)
    good, bad = city_feed.read_city_csv(spark, folder)
    assert [(r.line, r.reason) for r in bad.collect()] == [("4,zwölf,48,11,Moor,5", "bad_number")]
    rows = {r.city_id: r for r in good.collect()}
    assert rows[1].name == "Südhafen, Ost" and rows[1].population == 600 and rows[1].area == 40.0
    assert rows[2].lat == 51.0 and rows[2].lon == 9.5
    assert rows[3].name == 'Der "Alte" Hof' and rows[3].population == 0
