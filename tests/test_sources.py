"""Reading landing folders from disk with Spark's binary-file source."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import functions as F

from billflow.sources.landing import landing_from_folder, list_landing_files
from billflow.sources.csvscan import parse_source_files, source_records


def test_landing_from_folder(spark, scratch_dir):
    # made-up upload folders: two clients, a name with a space and a non-ASCII letter
    files = {
        ("clientG", "ebill 01.csv"): "trackingnumber,accountnumber\n000000000011,000000123\n",
        ("clientH", "ebill_réf.csv"): "trackingnumber\n000000000012\n000000000013\n".encode("latin-1"),
    }
    for (client, name), body in files.items():
        folder = os.path.join(scratch_dir, client, "uploads")
        os.makedirs(folder, exist_ok=True)
        data = body.encode("latin-1") if isinstance(body, str) else body
        with open(os.path.join(folder, name), "wb") as f:
            f.write(data)
    listing = landing_from_folder(spark, scratch_dir)
    rows = {(r["client_folder"], r["file_name"]): r for r in list_landing_files(listing).collect()}
    assert set(rows) == set(files)
    got = listing.select("client_folder", "file_name", F.sha2("content", 256).alias("h")).collect()
    for r in got:
        body = files[(r["client_folder"], r["file_name"])]
        data = body.encode("latin-1") if isinstance(body, str) else body
        assert r["h"] == hashlib.sha256(data).hexdigest()
    recs = source_records(parse_source_files(listing.select("path", "content"))).collect()
    assert sorted(r["trackingnumber"] for r in recs) == ["000000000011", "000000000012", "000000000013"]
