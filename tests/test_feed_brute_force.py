"""The feed parser against a line-by-line Python parse of the same files."""

from __future__ import annotations

import os
from decimal import Decimal, InvalidOperation

import pandas as pd
import pytest

from crease import jobs
from crease.schema import FEED_COLUMNS
from tests.conftest import rows_of, sf_dir

INT_RANGE = {"int": 2**31, "bigint": 2**63}


def split(text: str) -> list[str] | None:
    """Fields of one line, read character by character; None when text follows a closing quote."""
    out, field, state = [], "", "start"
    for c in text + ",":
        if state == "start" and c == '"':
            state = "quoted"
        elif state == "quoted":
            if c == '"':
                state = "closed"
            else:
                field += c
        elif state == "closed" and c == '"':
            field, state = field + c, "quoted"
        elif c == ",":
            out.append(field)
            field, state = "", "start"
        elif state == "closed":
            return None
        else:
            field, state = field + c, "plain"
    return None if state == "quoted" else out


def as_int(text: str | None, kind: str):
    if text is None or text == "":
        return None
    try:
        v = int(Decimal(text.strip()))
    except (InvalidOperation, ValueError):
        return None
    return v if -INT_RANGE[kind] <= v < INT_RANGE[kind] else None


def expected_rows(feed: pd.DataFrame):
    accepted, rejected = {}, set()
    for name, f in feed.groupby("source_file"):
        lines = {int(n): (t[:-1] if t.endswith("\r") else t) for n, t in zip(f["line_no"], f["line"])}
        if 1 not in lines:
            rejected |= {(name, n) for n, t in lines.items() if t != ""}
            continue
        header_text = lines[1].removeprefix("﻿")
        header = split(header_text)
        for n, t in lines.items():
            if n == 1 or t == "" or t == header_text:
                continue
            fields = split(t)
            if fields is None or len(fields) != len(header):
                rejected.add((name, n))
                continue
            row = dict(zip(header, fields))
            values = []
            for col, dtype in FEED_COLUMNS:
                raw = row.get(col)
                if dtype.simpleString() == "string":
                    values.append(raw if raw not in (None, "") else None)
                else:
                    values.append(as_int(raw, dtype.simpleString()))
            accepted[(name, n)] = tuple(values)
    return accepted, rejected


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_feed_parse_matches_python(spark, folder):
    feed = pd.read_parquet(os.path.join(sf_dir(folder), "delivery_feed.parquet"))
    accepted, _ = expected_rows(feed)
    got = {(r[0], r[1]): tuple(r[2:]) for r in rows_of(jobs.ingest_delivery_feed(spark, sf_dir(folder)))}
    assert got.keys() == accepted.keys()
    for key, values in accepted.items():
        assert got[key] == values, key
