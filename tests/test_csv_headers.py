"""CSV files are read by the header that each of them has."""

import datetime as dt
import os
from aerolens.sources import lookups


def put(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_airports_with_moved_columns(spark, scratch):
    folder = os.path.join(scratch, "new airports é")
    put(folder, "a file.csv", 'id,iata_code,continent,latitude_deg,longitude_deg,name\r\n1,AAA,NA,10.5,-20,"Big, ""old""\r\nfield"\r\n')
    put(folder, "b.csv", '﻿longitude_deg,latitude_deg,note,continent,iata_code,id,id\n 7 ,8,"x\ny",EU,BBB,2,9\n,,,EU,CCC,3,9\n')
    put(folder, "c.csv", "id,ident\n4,X\nbad,Y\n")
    put(folder, "empty.csv", "")
    rows = lookups.read_airports(spark, folder, "csv").orderBy("id").collect()
    assert [tuple(r) for r in rows] == [(1, "AAA", "NA", 10.5, -20.0), (2, "BBB", "EU", 8.0, 7.0), (3, "CCC", "EU", None, None)]
    full = {r.ident or r.id: r for r in lookups.import_airports(spark, folder).collect()}
    assert full[1].name == 'Big, "old"\nfield' and full[1].continent == "NA"
    assert full[2].longitude_deg == " 7 " and full[3].longitude_deg is None
    assert full["X"].id == 4 and full["Y"].id is None


# Made-up callsigns that CSV files must quote or escape.
TEXTS = ["a;b", 'say "hi"', '"', "line\nbreak", "old\r\nbreak", "lone\rreturn", " blanks ", "", None, "back\\slash", "ünï ✈", "'", ";", "\t"]
