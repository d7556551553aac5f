"""A plain-Python statement of the ingest and load rules, for checking the Spark jobs.

It reads the tables with pyarrow and applies every rule row by row with Python's
csv module, the way one would check a small case by hand. It is slow and only
meant for test-sized tables.
"""

from __future__ import annotations

import csv
import datetime as dt
import decimal
import hashlib
import io
import os
import re
from collections import defaultdict
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

FACT = [
    "controlno", "childid", "trackingnumber", "accountnumber", "invoicenumber", "invoicedate",
    "shipdate", "zone", "servicetypecode", "servicetypedescription", "packagecode", "groundservicecode",
    "weightunit", "billedweight", "pieces", "payortype", "shipperstate", "shippercountry",
    "recipientstate", "recipientcountry", "currency", "chargecategory", "chargedescription",
    "chargeamount", "bundleno", "freightamt", "voldiscamt", "earneddiscamt", "autodiscamt",
    "perfpriceamt", "billeddiscountpct", "billeddiscountamt", "billednetfreightcharge", "loadtimestamp",
]
SOURCE = FACT[2:]
MEASURES = [
    "billedweight", "chargeamount", "freightamt", "voldiscamt", "earneddiscamt", "autodiscamt",
    "perfpriceamt", "billeddiscountpct", "billeddiscountamt", "billednetfreightcharge",
]
TOKENS = {
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
}
RUN_TS = dt.datetime(2025, 1, 15, 12, 0, 0, tzinfo=dt.timezone.utc)
IDS = (11816, 11817)
EXCLUDED = ("clienta", "clientb", "clientc")


def load_tables(folder: str) -> dict[str, list[dict]]:
    names = ["carrier_clients", "landing_files", "staged_blobs", "raw_blobs", "control_master", "ebill_facts"]
    return {n: pq.read_table(os.path.join(folder, f"{n}.parquet")).to_pylist() for n in names}


# ---------------------------------------------------------------- text

def parse_csv(data: bytes, encoding: str):
    """(header, records) or None for an empty file; records exclude blank lines."""
    if data.startswith(b"\xef\xbb\xbf"):
        data = data[3:]
    text = data.decode("latin-1") if encoding == "latin1" else data.decode("utf-8", "replace")
    rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    if not rows:
        return None
    return rows[0], rows[1:]


def norm(name: str) -> str:
    return name.strip().lower()


def field(rec, names, col):
    if col not in names:
        return None
    i = names.index(col)
    return rec[i] if i < len(rec) else None


# ---------------------------------------------------------------- values

NUM = re.compile(r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$")
STRIPPED = re.compile(r"^-?(?:[0-9]+\.?[0-9]*|\.[0-9]+)$")


def strip_non_numeric(v):
    return re.sub(r"[^0-9.\-]", "", "" if v is None else v)


def zero_fill(s):
    if s == "":
        return 0.0
    return float(s) if STRIPPED.match(s) else None


def round4(x):
    return round(x * 10000.0) / 10000.0 + 0.0


def clean_measure(v):
    if v is None or v in TOKENS:
        x = 0.0
    elif NUM.match(v):
        x = float(NUM.match(v).group(1))
    else:
        x = zero_fill(strip_non_numeric(v))
    return None if x is None else round4(x)


def cast_key(v):
    if v is None or not NUM.match(v):
        return None
    d = decimal.Decimal(NUM.match(v).group(1))
    if d != d.to_integral_value():
        return None
    i = int(d)
    return i if -(2 ** 63) <= i < 2 ** 63 else None


def cast_int(v):
    m = re.match(r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))\s*$", v or "")
    if not m:
        return None
    d = decimal.Decimal(m.group(1))
    if d != d.to_integral_value():
        return None
    i = int(d)
    return i if -(2 ** 31) <= i < 2 ** 31 else None


def parse_date(v):
    for pat, order in ((r"(\d{4})-(\d{2})-(\d{2})", (1, 2, 3)), (r"(\d{4})(\d{2})(\d{2})", (1, 2, 3)),
                       (r"(\d{1,2})/(\d{1,2})/(\d{4})", (3, 1, 2))):
        m = re.fullmatch(pat, v)
        if m:
            try:
                return dt.date(*(int(m.group(i)) for i in order))
            except ValueError:
                return None
    return None


def parse_ts(v):
    m = re.fullmatch(r"(.+) (\d{1,2}):(\d{2})(?::(\d{2}))?", v)
    if not m:
        return None
    d = parse_date(m.group(1))
    h, mi, s = int(m.group(2)), int(m.group(3)), int(m.group(4) or 0)
    if d is None or h > 23 or mi > 59 or s > 59:
        return None
    return dt.datetime(d.year, d.month, d.day, h, mi, s)


def typed(col, v):
    """(value, invalid) of one fact column."""
    if col == "controlno":
        x = cast_key(v)
        return x, x is None
    if col == "childid":
        x = cast_key(v)
        x = x if x is not None and -(2 ** 31) <= x < 2 ** 31 else None
        return x, x is None
    if col in MEASURES:
        x = clean_measure(v)
        return x, x is None
    if col in ("invoicedate", "shipdate", "loadtimestamp"):
        if v is None or v in TOKENS:
            return None, False
        x = parse_date(v) if col != "loadtimestamp" else parse_ts(v)
        return x, x is None
    if col == "pieces":
        if v is None or v in TOKENS:
            return None, False
        x = cast_int(v)
        return x, x is None
    return (None if v is None or v in TOKENS else v), False


def eastern(ts: dt.datetime) -> dt.datetime:
    return ts.astimezone(ZoneInfo("America/New_York")).replace(tzinfo=None, microsecond=0)


# ---------------------------------------------------------------- ingest

def current_files(landing):
    best = {}
    for r in landing:
        key = (r["modified_at"], r["listed_at"], r["content"])
        if r["path"] not in best or key > best[r["path"]][0]:
            best[r["path"]] = (key, r)
    return {p: v[1] for p, v in best.items()}


def classify_ingest(tables, run_ts=RUN_TS, current=None):
    """path -> dict(outcome, ...) for every current file."""
    clients = {c["client_name"]: c for c in tables["carrier_clients"]}
    raw = {r["blob_name"] for r in tables["raw_blobs"]}
    ledger = defaultdict(list)
    for m in tables["control_master"]:
        ledger[(m["filename"], m["clientid"])].append(m)
    cur = current if current is not None else current_files(tables["landing_files"])
    out = {}
    stamp = run_ts.strftime("%Y%m%d_%H%M%S")
    for path, f in cur.items():
        c = clients.get(f["client_folder"])
        d = {"path": path, "file": f, "client": c}
        if c is None:
            d["outcome"] = "unregistered_client"
        elif f["file_name"].startswith("transformed"):
            d["outcome"] = "skipped_transformed"
        elif f"{c['client_name'].lower()}_{f['file_name']}" in raw:
            d["outcome"] = "already_archived"
        else:
            parsed = parse_csv(f["content"], "latin1")
            header, recs = parsed if parsed else (None, [])
            d["header"], d["records"] = header, recs
            names = [norm(h) for h in header] if header else []
            rejected = any(len(r) > len(header) for r in recs) if header else False
            d["rejected"] = rejected
            if not recs:
                d["outcome"] = "empty_file"
            elif rejected or "controlno" in names or "clientid" in names:
                d["outcome"] = "quarantined"
            elif ledger.get((f["file_name"], c["clientid"])):
                d["outcome"] = "restaged"
                rows = sorted(ledger[(f["file_name"], c["clientid"])], key=lambda m: m["controlno"])
                d["controlno"] = rows[0]["controlno"]
                d["ledger_hash"] = rows[0]["filehash"]
            else:
                d["outcome"] = "registered"
            d["staged_name"] = f"{c['client_name'].lower()}_transformed_{stamp}_{f['file_name']}"
            d["raw_name"] = f"{c['client_name'].lower()}_{f['file_name']}"
            d["filehash"] = hashlib.sha256(f["content"]).hexdigest()
        out[path] = d
    # one handled file per raw name: the first by path; the others find it archived
    taken = {}
    for d in sorted(out.values(), key=lambda d: d["path"].encode("utf-8")):
        if d["outcome"] in ("registered", "restaged"):
            if d["raw_name"] in taken:
                d["outcome"] = "already_archived"
            else:
                taken[d["raw_name"]] = d["path"]
    nos = [m["controlno"] for m in tables["control_master"] if m["controlno"] is not None]
    nxt = max(nos) + 1 if nos else 1000
    reg = sorted((d for d in out.values() if d["outcome"] == "registered"),
                 key=lambda d: (d["client"]["client_order"], d["file"]["file_name"].encode("utf-8")))
    for i, d in enumerate(reg):
        d["controlno"] = nxt + i
    return out


def ingest_rows(tables, run_ts=RUN_TS):
    out = []
    loadts = eastern(run_ts)
    for d in classify_ingest(tables, run_ts).values():
        if d["outcome"] in ("registered", "restaged"):
            out.append((d["controlno"], d["client"]["clientid"], d["file"]["file_name"], len(d["records"]),
                        loadts, "pipeline transfer", d["filehash"], "FDX", d["staged_name"], d["outcome"]))
    return out


def staged_text(d, carrier="FDX"):
    """The staged CSV the ingest writes for a decided file."""
    header, recs = d["header"], d["records"]
    keep = [i for i, h in enumerate(header) if norm(h) != "carrier"]
    buf = io.StringIO()
    w = csv.writer(buf, lineterminator="\n")
    w.writerow(["controlno", "clientid"] + [header[i] for i in keep] + ["carrier"])
    for r in recs:
        w.writerow([str(d["controlno"]), str(d["client"]["clientid"])]
                   + [r[i] if i < len(r) else "" for i in keep] + [carrier])
    return buf.getvalue()


# ---------------------------------------------------------------- load

def parse_staged(blob):
    """dict(header, names, records, rejected) for a '.csv' blob."""
    parsed = parse_csv(blob["content"], "utf8")
    if parsed is None:
        return {"header": None, "names": [], "records": [], "rejected": False}
    header, recs = parsed
    names = ["childid" if norm(h) == "clientid" else norm(h) for h in header]
    rejected = any(len(r) > len(header) for r in recs) or len(set(names)) < len(names)
    return {"header": header, "names": names, "records": recs, "rejected": rejected}


def staged_records(staged):
    """(blob_name, record_no, {column: text}) for scan_staged_csv."""
    out = []
    for b in staged:
        if not b["blob_name"].endswith(".csv"):
            continue
        p = parse_staged(b)
        if p["rejected"]:
            continue
        cols = ["controlno", "childid", "carrier"] + SOURCE
        for i, r in enumerate(p["records"], start=1):
            out.append((b["blob_name"], i, {c: field(r, p["names"], c) for c in cols}))
    return out


def classify_load(tables, require_unloaded=True, one_per_number=True):
    ledger_names = {m["filename"] for m in tables["control_master"]}
    loaded_nos = {f["controlno"] for f in tables["ebill_facts"]}
    out = {}
    for b in tables["staged_blobs"]:
        name = b["blob_name"]
        d = {"blob": b, "controlno": None}
        out[name] = d
        if not name.endswith(".csv"):
            d["outcome"] = "not_csv"
            continue
        if any(t in name.lower() for t in EXCLUDED):
            d["outcome"] = "excluded_client"
            continue
        if name in ledger_names:
            d["outcome"] = "ledger_name"
            continue
        p = parse_staged(b)
        d.update(p)
        if p["rejected"] or not p["records"]:
            d["outcome"] = "empty_file"
            continue
        if not all(c in p["names"] for c in ("controlno", "childid", "carrier")):
            d["outcome"] = "missing_columns"
            continue
        first = p["records"][0]
        carrier = field(first, p["names"], "carrier")
        carrier = carrier.strip().upper() if carrier is not None else None
        child = cast_key(field(first, p["names"], "childid"))
        no = cast_key(field(first, p["names"], "controlno"))
        d["first_controlno"] = no
        if carrier != "FDX" or child not in IDS:
            d["outcome"] = "not_carrier_client"
            continue
        d["controlno"] = no
        if require_unloaded and no in loaded_nos:
            d["outcome"] = "already_loaded"
            continue
        d["outcome"] = "candidate"
    groups = defaultdict(list)
    for name, d in out.items():
        if d["outcome"] == "candidate":
            groups[d["controlno"]].append(name)
    for no, names in groups.items():
        first = min(names, key=lambda s: s.encode("utf-8"))
        for name in names:
            d = out[name]
            if one_per_number and name != first:
                d["outcome"] = "duplicate_controlno"
                continue
            rows = [[typed(c, field(r, d["names"], c)) for c in FACT] for r in d["records"]]
            nos = {v[0][0] for v in rows if v[0][0] is not None}
            if not all(c in d["names"] for c in FACT) or len(nos) > 1 or any(x[1] for r in rows for x in r):
                d["outcome"] = "quarantined"
            else:
                d["outcome"] = "loaded"
                d["rows"] = [tuple(x[0] for x in r) for r in rows]
    return out


def load_rows(tables):
    return [r for d in classify_load(tables).values() if d["outcome"] == "loaded" for r in d["rows"]]
