"""Parsing raw CSV ball files: header binding, lenient numbers, rejects, once-only loads."""

from __future__ import annotations

import datetime
import os

from pyspark.sql import types as T

from crease.plans.ingest import FeedTable
from crease.sources.feed import REJECT_FIELD_COUNT, REJECT_QUOTING

FEED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)
AT = datetime.datetime(2024, 4, 1, 12, 0, 0)

# Made-up ball files for the test, with the faults real feeds show.
FILE_A = [
    "﻿match_id,innings,over,batter,runs_batter,wicket_kind,win_outcome\r",
    '7,1,0,"Smith, J",4.0,,29 runs\r',
    "7,1,0,Ngata,NA,caught,NA\r",
    "7,1,-4.7,Ngata,4.7,,\r",
    "7,1,1,Too,Few\r",
    "\r",
    "match_id,innings,over,batter,runs_batter,wicket_kind,win_outcome\r",
    '7,1,2,"bad "quote",1,,\r',
    '7,1,3,Joe "JJ" Roe,4.9999999999,"run ""out""",',
]
FILE_B = [
    "runs_batter,batter,match_id,extra_col",
    "6, Rēwi-Ōtaki ,8,ignored",
    "6, Rēwi-Ōtaki ,8,ignored",
    "",
]


def _feed(spark):
    rows = [("a.csv", i + 1, AT, line) for i, line in enumerate(FILE_A)]
    rows += [("b.csv", i + 1, AT, line) for i, line in enumerate(FILE_B)]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_lines_bind_by_header_and_cast_leniently(spark, scratch):
    table = FeedTable(spark, os.path.join(scratch, "feed"))
    table.load(_feed(spark))
    got = {
        (r.source_file, r.line_no): (r.match_id, r.innings, r.over, r.batter, r.runs_batter, r.wicket_kind, r.win_outcome, r.bowler)
        for r in table.accepted().collect()
    }
    assert got == {
        ("a.csv", 2): (7, 1, 0, "Smith, J", 4, None, "29 runs", None),
        ("a.csv", 3): (7, 1, 0, "Ngata", None, "caught", "NA", None),
        ("a.csv", 4): (7, 1, -4, "Ngata", 4, None, None, None),
        ("a.csv", 9): (7, 1, 3, 'Joe "JJ" Roe', 4, 'run "out"', None, None),
        ("b.csv", 2): (8, None, None, " Rēwi-Ōtaki ", 6, None, None, None),
        ("b.csv", 3): (8, None, None, " Rēwi-Ōtaki ", 6, None, None, None),
    }
    rejected = {(r.source_file, r.line_no): r.reason for r in table.rejected().collect()}
    assert rejected == {("a.csv", 5): REJECT_FIELD_COUNT, ("a.csv", 8): REJECT_QUOTING}


def test_a_file_is_loaded_once(spark, scratch):
    table = FeedTable(spark, os.path.join(scratch, "feed"))
    table.load(_feed(spark))
    table.load(_feed(spark))
    assert table.accepted().count() == 6
    assert table.rejected().count() == 2
