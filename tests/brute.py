"""Brute-force versions of the export rules in plain Python, for tests.

They restate the documented rules with Python's csv module, `re`, `datetime`
and `decimal`, independently of the Spark plans, and run on small tables.
"""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import io
import re
from collections import defaultdict

import pyarrow.parquet as pq

from promolens.config import (
    LOAD_REQUIRED, MISSING_TOKENS, PREAMBLE_ALIASES, STANDARD_ALIASES,
)

CANON = ("offer_id", "activity_date", "views", "leads", "revenue", "purchases",
         "offer_name", "provider_name", "category1", "category2", "category3")
WS = "".join(chr(i) for i in range(0x110000) if chr(i).isspace())
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
TIME = r"(?:[ T](?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,9})?)?)?"


def clean(v):
    if v is None or v in MISSING_TOKENS:
        return None
    return v.replace('"', "").strip(WS)


def key(v):
    c = clean(v)
    return "" if c is None else c


def attr(v):
    c = clean(v)
    return c if c else None


def parse_date(v):
    c = clean(v)
    if c is None:
        return None
    patterns = [
        (r"(\d{4})-(\d{2})-(\d{2})", (1, 2, 3)), (r"(\d{4})/(\d{1,2})/(\d{1,2})", (1, 2, 3)),
        (r"(\d{4})\.(\d{1,2})\.(\d{1,2})", (1, 2, 3)), (r"(\d{4})(\d{2})(\d{2})", (1, 2, 3)),
    ]
    for pat, (y, m, d) in patterns:
        mt = re.fullmatch(pat + TIME, c)
        if mt:
            try:
                return dt.date(int(mt.group(y)), int(mt.group(m)), int(mt.group(d)))
            except ValueError:
                return None
    mt = re.fullmatch(r"(" + "|".join(MONTHS) + r") (\d{1,2}), (\d{4})" + TIME, c)
    if mt:
        try:
            return dt.date(int(mt.group(3)), MONTHS.index(mt.group(1)) + 1, int(mt.group(2)))
        except ValueError:
            return None
    return None


def metric(v):
    if v is not None and re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", v):
        return decimal.Decimal(v)
    return decimal.Decimal(0)


def round_even(x: decimal.Decimal) -> int:
    return int(x.quantize(decimal.Decimal(1), rounding=decimal.ROUND_HALF_EVEN))


def _hclean(c: str) -> str:
    return c.replace('"', "").strip(WS)


def std_resolve(header):
    pos = {}
    for c, aliases in STANDARD_ALIASES.items():
        for a in aliases:
            if a in header:
                pos[c] = header.index(a)
                break
    return pos


def pre_resolve(header):
    pos = {}
    lower = {h.lower(): h for h in header if h}
    for c, aliases in PREAMBLE_ALIASES.items():
        for a in aliases:
            if a in header:
                pos[c] = header.index(a)
                break
            if a.lower() in lower:
                pos[c] = header.index(lower[a.lower()])
                break
    return pos


def parse_files(data_dir: str):
    """{file_name: dict(layout, loadable, missing, header, pos, records=[cells...])}."""
    table = pq.read_table(f"{data_dir}/export_lines.parquet").to_pylist()
    by_file = defaultdict(list)
    for r in table:
        by_file[r["file_name"]].append((r["line_no"], r["line"]))
    out = {}
    for name, lines in by_file.items():
        lines.sort()
        texts = [t[:-1] if t.endswith("\r") else t for _, t in lines]
        if texts and lines[0][0] == 1 and texts[0].startswith("\ufeff"):
            texts[0] = texts[0][1:]
        numbered = dict(zip([n for n, _ in lines], texts))
        h1 = [_hclean(c) for c in next(csv.reader([numbered[1]]))] if 1 in numbered else None
        h4 = [_hclean(c) for c in next(csv.reader([numbered[4]]))] if 4 in numbered else None
        std = std_resolve(h1) if h1 is not None else {}
        pre = pre_resolve(h4) if h4 is not None else {}
        if "offer_id" in std and "activity_date" in std:
            layout, pos, header_line, header = "standard", std, 1, h1
        elif "offer_id" in pre and "activity_date" in pre:
            layout, pos, header_line, header = "preamble", pre, 4, h4
        else:
            layout, pos, header_line, header = None, {}, None, None
        judged = std if layout is None else pos
        missing = sorted(c for c in LOAD_REQUIRED if c not in judged)
        loadable = layout is not None and not missing
        recs = []
        if layout is not None:
            body = "\n".join(t for n, t in lines if n > header_line for t in [numbered[n]])
            for cells in csv.reader(io.StringIO(body, newline="")):
                if cells:
                    recs.append(cells)
        out[name] = dict(layout=layout, loadable=loadable, missing=missing, header=header, pos=pos, records=recs)
    return out


def raw_cell(f, cells, c):
    p = f["pos"].get(c)
    if p is None or p >= len(cells):
        return None
    return cells[p]


def export_rows(data_dir: str):
    """Canonical cleaned rows of profilable files: (order, loadable, row dict)."""
    rows = []
    for name, f in parse_files(data_dir).items():
        for i, cells in enumerate(f["records"], start=1):
            raw = {c: raw_cell(f, cells, c) for c in CANON}
            row = {"offer_id": key(raw["offer_id"]), "activity_date": parse_date(raw["activity_date"])}
            for m in ("views", "leads", "revenue", "purchases"):
                row[m] = metric(raw[m])
            for a in ("offer_name", "provider_name", "category1", "category2", "category3"):
                row[a] = attr(raw[a])
            rows.append(((name, i), f["loadable"], row))
    return rows


def daily_facts(rows):
    """Rounded daily sums and first attributes over (order, row) pairs."""
    sums = defaultdict(lambda: [decimal.Decimal(0)] * 4)
    firsts = {}
    for order, row in sorted(rows, key=lambda t: t[0]):
        if row["activity_date"] is None:
            continue
        s = sums[(row["offer_id"], row["activity_date"])]
        for i, m in enumerate(("views", "leads", "revenue", "purchases")):
            s[i] += row[m]
        f = firsts.setdefault(row["offer_id"], {})
        for a in ("offer_name", "provider_name", "category1", "category2", "category3"):
            if a not in f and row[a] is not None:
                f[a] = row[a]
    out = []
    for (oid, d), s in sums.items():
        f = firsts.get(oid, {})
        out.append((oid, d, *[round_even(x) for x in s],
                    *[f.get(a) for a in ("offer_name", "provider_name", "category1", "category2", "category3")]))
    return out


def catalog(rows):
    firsts = {}
    for order, row in sorted(rows, key=lambda t: t[0]):
        f = firsts.setdefault(row["offer_id"], {})
        for a in ("offer_name", "provider_name"):
            if a not in f and row[a] is not None:
                f[a] = row[a]
    return [(k, v.get("offer_name"), v.get("provider_name")) for k, v in firsts.items()]
