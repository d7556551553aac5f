"""The Spark queries agree with the plain-Python statement of the rules in model.py.

Run on the sf0.01 tables and on the odd tables (nulls, repeated rows and keys).
"""

from __future__ import annotations

import os

import pytest

import model
from billflow import queries as Q
from rows import data_root, normalized_rows, spark_rows

DATASETS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=DATASETS)
def case(request):
    folder = os.path.join(data_root(), request.param)
    return folder, model.load_tables(folder)


def test_scan_source_csv(spark, case):
    folder, t = case
    clients = {c["client_name"] for c in t["carrier_clients"]}
    expected = []
    for path, f in model.current_files(t["landing_files"]).items():
        if f["client_folder"] not in clients or f["file_name"].startswith("transformed"):
            continue
        parsed = model.parse_csv(f["content"], "latin1")
        if not parsed:
            continue
        header, recs = parsed
        if any(len(r) > len(header) for r in recs):
            continue
        names = [model.norm(h) for h in header]
        for i, r in enumerate(recs, start=1):
            expected.append((path, i, *[model.field(r, names, c) for c in model.SOURCE]))
    assert spark_rows(Q.scan_source_csv(spark, folder)) == normalized_rows(expected)


def test_count_records(spark, case):
    folder, t = case
    clients = {c["client_name"] for c in t["carrier_clients"]}
    expected = []
    for path, f in model.current_files(t["landing_files"]).items():
        if f["client_folder"] not in clients or f["file_name"].startswith("transformed"):
            continue
        parsed = model.parse_csv(f["content"], "latin1")
        if not parsed:
            expected.append((path, 0))
            continue
        header, recs = parsed
        expected.append((path, None if any(len(r) > len(header) for r in recs) else len(recs)))
    assert spark_rows(Q.count_records(spark, folder)) == normalized_rows(expected)


def test_scan_staged_csv(spark, case):
    folder, t = case
    cols = ["controlno", "childid", "carrier"] + model.SOURCE
    expected = [(b, i, *[v[c] for c in cols]) for b, i, v in model.staged_records(t["staged_blobs"])]
    assert spark_rows(Q.scan_staged_csv(spark, folder)) == normalized_rows(expected)


def test_build_ledger_rows_and_numbers(spark, case):
    folder, t = case
    expected = [r[:8] for r in model.ingest_rows(t) if r[9] == "registered"]
    assert spark_rows(Q.build_ledger_rows(spark, folder)) == normalized_rows(expected)
    numbers = [(d["path"], d["client"]["clientid"], d["file"]["file_name"], d["controlno"])
               for d in model.classify_ingest(t).values() if d["outcome"] == "registered"]
    assert spark_rows(Q.assign_controlnos(spark, folder)) == normalized_rows(numbers)


def test_load_invoices(spark, case):
    folder, t = case
    assert spark_rows(Q.load_invoices(spark, folder)) == normalized_rows(model.load_rows(t))


def test_conform_and_clean(spark, case):
    folder, t = case
    conformed, cleaned = [], []
    for b in t["staged_blobs"]:
        if not b["blob_name"].endswith(".csv"):
            continue
        p = model.parse_staged(b)
        if p["rejected"]:
            continue
        for i, r in enumerate(p["records"], start=1):
            cleaned.append((b["blob_name"], i, *[
                model.clean_measure(model.field(r, p["names"], c)) if c in p["names"] else None
                for c in model.MEASURES
            ]))
            if all(c in p["names"] for c in model.FACT):
                vals = [model.typed(c, model.field(r, p["names"], c)) for c in model.FACT]
                conformed.append((b["blob_name"], i, *[v[0] for v in vals], any(v[1] for v in vals)))
    assert spark_rows(Q.clean_measures(spark, folder)) == normalized_rows(cleaned)
    assert spark_rows(Q.conform_fact_schema(spark, folder)) == normalized_rows(conformed)


def test_key_and_carrier_texts(spark, case):
    folder, t = case
    recs = model.staged_records(t["staged_blobs"])
    keys = {v[c] for _, _, v in recs for c in ("controlno", "childid")}
    assert spark_rows(Q.cast_keys(spark, folder)) == normalized_rows([(k, model.cast_key(k)) for k in keys])
    carriers = {v["carrier"] for _, _, v in recs}
    expected = [(c, None if c is None else c.strip().upper()) for c in carriers]
    assert spark_rows(Q.normalize_carrier(spark, folder)) == normalized_rows(expected)


def test_first_row_and_gate(spark, case):
    folder, t = case
    first, gate = [], []
    for b in t["staged_blobs"]:
        if not b["blob_name"].endswith(".csv"):
            continue
        p = model.parse_staged(b)
        if p["rejected"] or not p["records"]:
            continue
        r = p["records"][0]
        vals = [model.field(r, p["names"], c) for c in ("controlno", "childid", "carrier")]
        first.append((b["blob_name"], *vals))
        if all(c in p["names"] for c in ("controlno", "childid", "carrier")):
            carrier = vals[2].strip().upper() if vals[2] is not None else None
            child = model.cast_key(vals[1])
            if carrier == "FDX" and child in model.IDS:
                gate.append((b["blob_name"], model.cast_key(vals[0]), child, carrier))
    assert spark_rows(Q.first_row_per_file(spark, folder)) == normalized_rows(first)
    assert spark_rows(Q.gate_carrier_client(spark, folder)) == normalized_rows(gate)


def test_staged_count_mismatches(spark, case):
    folder, t = case
    counts = {}
    for m in t["control_master"]:
        if m["controlno"] is not None and m["recordcount"] is not None:
            counts.setdefault(m["controlno"], m["recordcount"])
    expected = []
    for b in t["staged_blobs"]:
        if not b["blob_name"].endswith(".csv"):
            continue
        p = model.parse_staged(b)
        if p["rejected"] or not p["records"]:
            continue
        no = model.cast_key(model.field(p["records"][0], p["names"], "controlno"))
        if no in counts and counts[no] != len(p["records"]):
            expected.append((b["blob_name"], no, len(p["records"]), counts[no]))
    assert spark_rows(Q.staged_count_mismatches(spark, folder)) == normalized_rows(expected)


def test_header_variants(spark, case):
    folder, t = case
    counts = {}
    for f in model.current_files(t["landing_files"]).values():
        if not f["content"]:
            continue
        parsed = model.parse_csv(f["content"], "latin1")
        header = tuple(parsed[0]) if parsed else ("",)
        counts[header] = counts.get(header, 0) + 1
    expected = []
    for header, n in counts.items():
        norm = [model.norm(h) for h in header]
        present = [c for c in dict.fromkeys(norm) if c in model.SOURCE]
        expected.append((header, n, norm, [c for c in model.SOURCE if c not in norm],
                         [c for c in norm if c not in model.SOURCE],
                         present != [c for c in model.SOURCE if c in norm]))
    assert spark_rows(Q.header_variants(spark, folder)) == normalized_rows(expected)


def test_stamp_lineage_and_assign_carrier(spark, case):
    folder, t = case
    lineage, carriers = [], []
    for d in model.classify_ingest(t).values():
        if d["outcome"] in ("registered", "restaged"):
            names = [model.norm(h) for h in d["header"]]
            for i, r in enumerate(d["records"], start=1):
                lineage.append((d["controlno"], d["client"]["clientid"], d["path"], i,
                                *[model.field(r, names, c) for c in model.SOURCE]))
    clients = {c["client_name"] for c in t["carrier_clients"]}
    for path, f in model.current_files(t["landing_files"]).items():
        if f["client_folder"] not in clients or f["file_name"].startswith("transformed"):
            continue
        parsed = model.parse_csv(f["content"], "latin1")
        if not parsed or any(len(r) > len(parsed[0]) for r in parsed[1]):
            continue
        names = [model.norm(h) for h in parsed[0]]
        for i, r in enumerate(parsed[1], start=1):
            carriers.append((path, i, "FDX", model.field(r, names, "carrier")))
    assert spark_rows(Q.stamp_lineage(spark, folder)) == normalized_rows(lineage)
    assert spark_rows(Q.assign_carrier(spark, folder)) == normalized_rows(carriers)


def test_staged_file_reports(spark, case):
    folder, t = case
    missing, multi, mixed, failures, headers = [], [], [], {}, []
    for b in t["staged_blobs"]:
        if not b["blob_name"].endswith(".csv"):
            continue
        p = model.parse_staged(b)
        name = b["blob_name"]
        if p["header"] is not None:
            need = model.FACT + ["carrier"]
            absent = [c for c in need if c not in p["names"]]
            if absent:
                missing.append((name, absent, any(c in ("controlno", "childid", "carrier") for c in absent)))
            for i, h in enumerate(p["header"], start=1):
                headers.append((name, i, h, h.strip().lower()))
        if p["rejected"]:
            continue
        nos = sorted({model.cast_key(model.field(r, p["names"], "controlno")) for r in p["records"]} - {None})
        if len(nos) >= 2:
            multi.append((name, nos, len(p["records"])))
        for r in p["records"]:
            for c in model.MEASURES:
                if c in p["names"]:
                    v = model.field(r, p["names"], c)
                    if model.clean_measure(v) is None:
                        failures[(name, c, v)] = failures.get((name, c, v), 0) + 1
        if "carrier" in p["names"] and "childid" in p["names"] and p["records"]:
            def keys(r):
                c = model.field(r, p["names"], "carrier")
                k = model.cast_key(model.field(r, p["names"], "childid"))
                return (c.strip().upper() if c is not None else None,
                        k if k is not None and -(2 ** 31) <= k < 2 ** 31 else None)
            first = keys(p["records"][0])
            for i, r in enumerate(p["records"][1:], start=2):
                if keys(r) != first:
                    mixed.append((name, i, *keys(r), *first))
    assert spark_rows(Q.missing_columns_report(spark, folder)) == normalized_rows(missing)
    assert spark_rows(Q.multi_controlno_files(spark, folder)) == normalized_rows(multi)
    assert spark_rows(Q.mixed_key_rows(spark, folder)) == normalized_rows(mixed)
    assert spark_rows(Q.measure_parse_failures(spark, folder)) == normalized_rows(
        [(*k, n) for k, n in failures.items()])
    assert spark_rows(Q.normalize_headers(spark, folder)) == normalized_rows(headers)


def test_load_gates_and_header_reports(spark, case):
    folder, t = case
    issued = {m["controlno"] for m in t["control_master"]}
    required, renamed, dropped, orphans, tokens = [], [], [], {}, set()
    kept_unloaded = []
    for b in t["staged_blobs"]:
        name = b["blob_name"]
        if not name.endswith(".csv"):
            continue
        p = model.parse_staged(b)
        if p["header"] is not None:
            renamed.append((name, p["names"], len(set(p["names"])) < len(p["names"])))
            dropped.append((name, [n for n in p["names"] if n != "carrier"], "carrier" in p["names"]))
        if all(c in p["names"] for c in ("controlno", "childid", "carrier")):
            required.append((name,))
        if p["rejected"]:
            continue
        excluded = any(x in name.lower() for x in model.EXCLUDED)
        for r in p["records"]:
            no = model.cast_key(model.field(r, p["names"], "controlno"))
            if not excluded and no is not None and no not in issued:
                orphans[(name, no)] = orphans.get((name, no), 0) + 1
            for c in model.FACT:
                if c not in ["controlno", "childid"] + model.MEASURES:
                    tokens.add((c, model.field(r, p["names"], c)))
        d = model.classify_load(t)[name]
        if d["outcome"] in ("candidate", "duplicate_controlno", "quarantined", "loaded"):
            kept_unloaded.append((name, d["controlno"]))
    assert spark_rows(Q.require_columns(spark, folder)) == normalized_rows(required)
    assert spark_rows(Q.rename_client_key(spark, folder)) == normalized_rows(renamed)
    assert spark_rows(Q.drop_carrier(spark, folder)) == normalized_rows(dropped)
    assert spark_rows(Q.orphan_staged_blobs(spark, folder)) == normalized_rows([(*k, n) for k, n in orphans.items()])
    assert spark_rows(Q.null_tokens(spark, folder)) == normalized_rows(
        [(c, v, v is None or v in model.TOKENS) for c, v in tokens])
    assert spark_rows(Q.skip_loaded_controlnos(spark, folder)) == normalized_rows(kept_unloaded)
    firsts = {}
    for name, no in kept_unloaded:
        best, n = firsts.get(no, (None, 0))
        firsts[no] = (name if best is None or name.encode() < best.encode() else best, n + 1)
    assert spark_rows(Q.first_file_per_controlno(spark, folder)) == normalized_rows(
        [(no, b, n) for no, (b, n) in firsts.items()])
