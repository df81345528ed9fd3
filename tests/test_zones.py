"""Zone lookups: differing lines for one id, and lookups published as CSV files."""

from __future__ import annotations

import datetime as dt
import logging

from starloom.sources.zones import clean_zone_lines, conflicting_zones, read_zone_csv, scan_zone_lookup

SCHEMA = "published_on date, locationid int, borough string, zone string, service_zone string"
DAY = dt.date(2025, 3, 14)


def test_the_greatest_of_differing_lines_is_taken_whole_and_reported(spark, caplog):
    rows = [
        (DAY, 1, "B", None, "Z"), (DAY, 1, "B", "a", None), (DAY, 1, "A", "z", "z"), (DAY, 1, "B", "N/A", "z"),
        (DAY, 2, "é", "x", "x"), (DAY, 2, "z", "x", "x"), (DAY, 3, "same", "", "NA"), (DAY, 3, "same", None, None), (DAY, None, "q", "q", "q"),
    ]
    for order in (rows, rows[::-1]):
        lines = spark.createDataFrame(order, SCHEMA).repartition(3)
        with caplog.at_level(logging.WARNING):
            found = {tuple(r) for r in scan_zone_lookup(lines, DAY).collect()}
        assert found == {(1, "B", "a", None), (2, "é", "x", "x"), (3, "same", None, None)}
        assert "[1, 2]" in caplog.text
        assert {(r["location_id"], r["variants"]) for r in conflicting_zones(lines).collect()} == {(1, 4), (2, 2)}


def test_csv_files_with_their_own_headers_quotes_and_line_breaks(spark, tmp_path):
    """Made-up zone names with commas, quotes, line breaks and outer white space."""
    (tmp_path / "zones-2025-03-14.csv").write_text(
        'LocationID,Borough,Zone,service_zone\n1," East, side ","He said ""no""\nand left",Z\n2,N/A,  Trailing  ,\n2,N/A,  Trailing  ,\n,,,\n', encoding="utf-8"
    )
    (tmp_path / "zones-2025-05-09.csv").write_text('﻿SERVICE_ZONE,zone,locationid,BOROUGH\r\nZ,Crème,1,B\r\nx,,3,"NA"\r\n', encoding="utf-8")
    found = {tuple(r) for r in clean_zone_lines(read_zone_csv(spark, str(tmp_path))).collect()}
    assert found == {
        (DAY, 1, " East, side ", 'He said "no"\nand left', "Z"), (DAY, 2, None, "  Trailing  ", None),
        (dt.date(2025, 5, 9), 1, "B", "Crème", "Z"), (dt.date(2025, 5, 9), 3, None, None, "x"),
    }
