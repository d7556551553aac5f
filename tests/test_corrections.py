"""Corrected files, files with the same lines, and misread amounts, on small files made up for these tests."""

from __future__ import annotations

import csv as csv_module
import datetime as dt
import io
import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

import model
from billflow.operators import audit, formats, lines
from billflow.plans.corrections import run_corrections
from billflow.plans.load_job import run_load
from billflow.plans.zones import Zones, state
from billflow.queries import corrected_file_changes
from billflow.schemas import LEDGER_SCHEMA, SOURCE_COLUMNS
from test_edges import DAY, csv, invoices, staged, table

PLAIN = {"invoicedate": "2025-01-02", "shipdate": "2025-01-01", "pieces": "1", "loadtimestamp": "2025-01-03 10:00"}


def upload(name, *charges, day=0, names=SOURCE_COLUMNS, client="clientG", **values):
    """A listing row of an invoice file with one line for each charge."""
    records = [[{**PLAIN, **values, "chargeamount": c}.get(n, "5") for n in names] for c in charges]
    content, at = csv(names, *records), DAY + dt.timedelta(day)
    return {
        "path": f"landing/{client}/uploads/{name}", "client_folder": client, "file_name": name, "length": len(content),
        "modified_at": at, "listed_at": at, "content": content,
    }


def charges(spark, t, zones):
    """The loaded charges of each file, by its name in the ledger."""
    now = state(spark, t, zones)
    rows = now.facts.join(now.ledger, "controlno").select("filename", "chargeamount").collect()
    found = defaultdict(list)
    for r in rows:
        found[r.filename].append(r.chargeamount)
    return {name: sorted(values) for name, values in found.items()}


def test_a_stopped_load_leaves_its_files_to_the_stream(spark, scratch_dir, monkeypatch):
    t, zones = invoices(spark, [staged("a.csv", "5")]), Zones(scratch_dir)
    append = Zones.append

    def stopping(self, df, name, partition_by=None):
        if name == "facts":
            raise OSError("stopped")
        append(self, df, name, partition_by)

    monkeypatch.setattr(Zones, "append", stopping)
    with pytest.raises(OSError):
        run_load(spark, t, zones)
    monkeypatch.undo()
    assert run_load(spark, t, zones, staged=t.staged, arrival_order=True, batch="0").rows.count() == 2


def test_same_lines_in_any_order(spark):
    columns = list(reversed(SOURCE_COLUMNS)) + ["notes"]
    rows = [
        upload("a.csv", "1", "2", "2"), upload("b.csv", "2", "1", "2", names=columns), upload("c.csv", "1", "2", "1"),
        upload("d.csv", "1", "2"), upload("e.csv", "1", "2", "2"), upload("f.csv"), upload("g.csv"), upload("transformed.csv", "1", "2", "2"),
    ]
    t = invoices(spark, landing_rows=rows)
    found = sorted((r.path[-5:], r.same_lines_as[-5:], r.records, r.same_bytes) for r in lines.same_lines_registrations(t.landing, t.clients).collect())
    assert found == [("b.csv", "a.csv", 3, False), ("e.csv", "a.csv", 3, True)]


def plain_changes(old: list[tuple], new: list[tuple]) -> dict:
    """Changes between two files' lines, by trying every pairing."""
    removed, added = Counter(old) - Counter(new), Counter(new) - Counter(old)
    places = [SOURCE_COLUMNS.index(c) for c in lines.CHARGE]
    groups = defaultdict(lambda: ([], []))
    for side, left in enumerate((removed, added)):
        for line in left.elements():
            groups[tuple(line[i] for i in places)][side].append(line)
    out = {}
    for key, (a, b) in groups.items():
        changed = min(len(a), len(b))
        short, long = sorted((a, b), key=len)
        cost = min(sum(x != y for p, q in zip(short, order) for x, y in zip(p, q)) for order in permutations(long, changed))
        out[key] = (len(b) - changed, len(a) - changed, changed, cost)
    return out


def test_changes_equal_the_best_of_all_pairings(spark):
    draw = random.Random(3)
    texts = []
    for _ in range(4):
        made = [["5"] * len(SOURCE_COLUMNS) for _ in range(14)]
        for line in made:
            line[0] = draw.choice(["s1", "s2", ""])
            for i in (5, 6, 7, 8):
                line[i] = draw.choice("xyz")
        texts.append([tuple(line) for line in made])
    texts.insert(2, [])
    rows = []
    for i, made in enumerate(texts):
        out = io.StringIO()
        csv_module.writer(out).writerows([SOURCE_COLUMNS, *made])
        rows.append({**upload("a.csv", day=i), "content": bytearray(out.getvalue().encode())})
    long = {**upload("a.csv", day=9), "content": bytearray(b"zone\n1,2\n")}  # a record longer than its header
    t = invoices(spark, landing_rows=[*rows, long, {**rows[0], "modified_at": DAY + dt.timedelta(12)}])
    found = defaultdict(dict)
    for r in lines.corrected_file_changes(t.landing, t.clients).collect():
        found[r.version][tuple(r)[2:5]] = tuple(r)[5:]
    assert found == {v: plain_changes(texts[v - 2], texts[v - 1]) for v in range(2, 6)}


def test_changes_on_the_tables(spark, tables_dir):
    t = model.load_tables(tables_dir)
    clients, current = {c["client_name"] for c in t["carrier_clients"]}, model.current_files(t["landing_files"])
    versions = defaultdict(dict)
    for r in t["landing_files"]:
        key = r["content"]
        versions[r["path"]][key] = min(r["modified_at"], versions[r["path"]].get(key, r["modified_at"]))
    expected = Counter()
    for path, contents in versions.items():
        f = current[path]
        if len(contents) < 2 or f["client_folder"] not in clients or f["file_name"].startswith("transformed"):
            continue
        parsed = []
        for content in sorted(contents, key=lambda c: (contents[c], c)):
            header, records = model.parse_csv(content, "latin1") or ([], [])
            names = [model.norm(h) for h in header]
            rejected = any(len(r) > len(header) for r in records)
            parsed.append(None if rejected else Counter(tuple(model.field(r, names, c) or "" for c in SOURCE_COLUMNS) for r in records))
        for i, (old, new) in enumerate(zip(parsed, parsed[1:]), start=2):
            if old is not None and new is not None:
                expected[path, i] = sum((new - old).values()) - sum((old - new).values())
    got = Counter()
    for r in corrected_file_changes(spark, tables_dir).collect():
        got[r.path, r.version] += r.added - r.removed
    assert expected and got == expected


def test_amounts_that_agree_only_when_read_otherwise(spark):
    line = lambda blob, *amounts: (blob, *amounts)
    rows = [
        line("comma", "1.234,50", "34,50", "1.200,00"), line("comma", "10,00", "1,00", "9,00"), line("comma", "x", "1", "7"),
        line("brackets", "(12.50)", "2.50", "(15.00)"), line("brackets", "5.00", "0", "5.00"),
        line("both", "(1.000,5)", "0,5", "(1.001,0)"), line("plain", "$1,234.50", "34.50", "1200"), line("plain", "1", "", None),
        line("none", "1,5", "3", "9"), line("discount", "10.00", "(2.00)", "12.00"),
    ]
    records = spark.createDataFrame(rows, ["blob_name", *formats.AMOUNTS])
    found = {r.blob_name: tuple(r)[1:] for r in formats.measure_format_conflicts(records).collect()}
    assert found == {
        "comma": (True, False, 3, 2, 0), "brackets": (False, True, 2, 2, 1), "both": (True, True, 1, 1, 0), "discount": (False, True, 1, 1, 0),
    }


def test_names_that_a_database_takes_for_one(spark):
    ledger = table(spark, LEDGER_SCHEMA, *[{"controlno": i, "clientid": c, "filename": n} for i, (c, n) in enumerate(
        [(1, "Ä.csv"), (1, "ä.csv "), (1, "a.csv"), (2, "A.csv"), (1, " a.csv"), (1, "a.csv"), (3, "x"), (3, "X"), (3, "x  ")])])
    files = spark.createDataFrame([(1, "A.CSV"), (3, "x")], "clientid int, file_name string")
    found = {tuple(r) for r in audit.name_collisions(ledger, files).collect()}
    assert found == {
        (1, "Ä.csv", "ä.csv ", True, True), (1, "A.CSV", "a.csv", False, True),
        (3, "X", "x", True, True), (3, "X", "x  ", True, True), (3, "x", "x  ", True, True),
    }
