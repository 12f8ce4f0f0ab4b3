"""The landing parser against a plain Python reading of the same rules, on real lines."""
import math
import re

import pyarrow.parquet as pq
import pytest

from frostguard.sources import landing as L
from frostguard.sources.schemas import READING_LINES

COLUMNS = ["reading_id", "ts", "date", "time", "fridge_temperature", "temp_condition", "type", "label"]
INT_RE = re.compile(r"[+-]?[0-9]+")
NUM_RE = re.compile(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)")


def split_fields(text):
    fields, i, n = [], 0, len(text)
    while True:
        if text.startswith('"', i):
            j, closed = i + 1, None
            while j < n:
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        j += 2
                        continue
                    closed = j
                    break
                j += 1
            if closed is not None and (closed + 1 == n or text[closed + 1] == ","):
                fields.append(text[i + 1:closed].replace('""', '"'))
                if closed + 1 == n:
                    return fields
                i = closed + 2
                continue
        k = text.find(",", i)
        if k < 0:
            fields.append(text[i:])
            return fields
        fields.append(text[i:k])
        i = k + 1


def parse_value(name, raw):
    if raw is None:
        return None, False
    if name in ("reading_id", "ts"):
        if INT_RE.fullmatch(raw) and -(2**63) <= int(raw) < 2**63:
            return int(raw), False
        return None, True
    if name == "fridge_temperature":
        if raw == "NaN":
            return float("nan"), False
        if NUM_RE.fullmatch(raw):
            return float(raw), False
        return None, True
    return raw, False


def brute_force(rows):
    files = {}
    for r in rows:
        files.setdefault(r["file_name"], []).append(r)
    accepted, quarantined, lenient, summary = {}, {}, {}, {}
    for name, lines in files.items():
        lines.sort(key=lambda r: r["line_no"])
        header = None
        counts = {"accepted": 0, "quarantined": 0, "skipped": 0}
        for r in lines:
            text = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
            if r["line_no"] == 1:
                header = text[1:] if text.startswith("\ufeff") else text
                continue
            if text == header or text == "" or text.startswith("#"):
                counts["skipped"] += 1
                continue
            fields = split_fields(text)
            hfields = split_fields(header) if header is not None else []
            values, bad = {}, 0
            for c in COLUMNS:
                raw = fields[hfields.index(c)] if c in hfields and hfields.index(c) < len(fields) else None
                raw = None if raw == "" else raw
                v, failed = parse_value(c, raw)
                values[c] = v
                bad += failed
            mismatch = len(fields) != len(hfields)
            key = r["line_id"]
            lenient[key] = tuple(values[c] for c in COLUMNS) + (bad + int(mismatch),)
            if mismatch or bad:
                quarantined[key] = True
                counts["quarantined"] += 1
            else:
                accepted[key] = tuple(values[c] for c in COLUMNS)
                counts["accepted"] += 1
        summary[name] = (header, len(lines), counts["accepted"], counts["quarantined"], counts["skipped"],
                         lines[0]["line"].startswith("\ufeff") if lines[0]["line_no"] == 1 else False,
                         any(r["line"].endswith("\r") for r in lines))
    return accepted, quarantined, lenient, summary


def norm(t):
    return tuple("nan" if isinstance(v, float) and math.isnan(v) else v for v in t)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_parser_matches_brute_force(spark, data_root, tables):
    path = f"{data_root}/{tables}/reading_lines.parquet"
    rows = pq.read_table(path).to_pylist()
    accepted, quarantined, lenient, summary = brute_force(rows)
    lines = spark.read.schema(READING_LINES).parquet(path)
    data = L.accepted_and_quarantined(lines)
    got_acc = {r["line_id"]: norm(tuple(r[c] for c in COLUMNS)) for r in L.typed_readings(data).collect()}
    want_acc = {k: norm(v) for k, v in accepted.items()}
    diff = [(k, got_acc.get(k), want_acc.get(k)) for k in set(got_acc) | set(want_acc) if got_acc.get(k) != want_acc.get(k)]
    assert not diff, diff[:5]
    assert {r["line_id"] for r in L.quarantined_lines(data).collect()} == set(quarantined)
    got_len = {r["line_id"]: norm(tuple(r[c] for c in COLUMNS) + (r["bad_fields"],)) for r in L.lenient_rows(lines).collect()}
    assert got_len == {k: norm(v) for k, v in lenient.items()}
    got_sum = {r["file_name"]: (r["header"], r["lines"], r["accepted"], r["quarantined"], r["skipped"], r["has_bom"], r["crlf"])
               for r in L.file_summary(lines).collect()}
    assert got_sum == summary
