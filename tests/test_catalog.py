"""Flattening the nested aircraft catalogue and exporting it as CSV."""

from __future__ import annotations

import datetime as dt
import json

from skyledger.sources.catalog import catalog_parse_report, export_csv, flatten_models, parsed_documents
from tests.fixtures import raw

T0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2025, 6, 1, tzinfo=dt.timezone.utc)


def test_flatten_edge_cases(spark):
    docs = raw(spark, "aircraft_catalog", [
        (1, "a.json", json.dumps({"Aero": {"S1": {"max_seats": 9, "max_weight": "5200", "cruise": 310},
                                           "S2": {"max_seats": 44}}}), T0),
        (2, "dup.json", '{"Zed": {"Z1": {"max_seats": 50}, "Z1": {"max_seats": 60, "engine_type": " jet "}}}', T0),
        (3, "empty_maker.json", '{"Quorra": {}}', T0),
        (4, "empty.json", "{}", T0),
        (5, "broken.json", '{"Pel": {"P1": {"max_seats": 12, "max_weight"', T0),
        (6, "later.json", json.dumps({"Aero": {"S2": {"max_seats": 48, "max_distance": 900}}}), T1),
        (7, "tie_low.json", json.dumps({"Tie": {"T": {"max_seats": 1}}}), T1),
        (8, "tie_high.json", json.dumps({"Tie": {"T": {"max_seats": 2}}}), T1),
        (9, "array.json", "[1, 2]", T0),
        (10, "spaces.json", json.dumps({" Pad ": {"M 1 ": {"engine_type": "x"}}}), T0),
    ])
    rows = {(r.manufacturer, r.aircraft_model): (r.max_seats, r.max_weight, r.max_distance, r.engine_type)
            for r in flatten_models(docs).collect()}
    assert rows == {
        ("Aero", "S1"): ("9", "5200", None, None),
        ("Aero", "S2"): ("48", None, "900", None),
        ("Zed", "Z1"): ("60", None, None, " jet "),
        ("Tie", "T"): ("2", None, None, None),
        (" Pad ", "M 1 "): (None, None, None, "x"),
    }
    report = catalog_parse_report(docs).first()
    assert (report.documents, report.unparsed_documents) == (10, 2)


def test_export_csv_keeps_spaces_and_header(spark, scratch):
    docs = raw(spark, "aircraft_catalog", [
        (1, "a.json", json.dumps({" Pad ": {"M1": {"max_seats": 3, "engine_type": " turbo "}}}), T0)])
    path = export_csv(flatten_models(docs), f"{scratch}/csv")
    back = (spark.read.option("header", True).option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(path).collect())
    assert [r.asDict() for r in back] == [{"manufacturer": " Pad ", "aircraft_model": "M1", "max_seats": "3",
                                           "max_weight": None, "max_distance": None, "engine_type": " turbo "}]


def test_only_whole_json_objects_are_parsed(spark):
    bodies = ['{"A": {"m": {"max_seats": 4}}}', "{'A': {'m': {'max_seats': 4}}}", '{"A": {"m": {}}} more', '{"A": {}}, {"B": {}}', "[1]"]
    docs = spark.createDataFrame(list(enumerate(bodies)), "doc_id long, body string")
    assert [r.parsed for r in parsed_documents(docs).orderBy("doc_id").collect()] == [True, False, False, False, False]


def test_export_csv_doubles_quotes(spark, scratch):
    import csv
    import glob
    rows = spark.createDataFrame([('The "Jet", large', "a")], "aircraft_model string, engine_type string")
    path = export_csv(rows, f"{scratch}/csv").removeprefix("file:")
    lines = []
    for part in glob.glob(f"{path}/part-*.csv"):
        with open(part, newline="") as file:
            lines += csv.reader(file)
    # A part may hold the header only.
    assert [line for line in lines if line != rows.columns] == [['The "Jet", large', "a"]]
