"""Names, hashes and times the ingest stamps on each file."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from billflow.schemas import LEDGER_TIME_ZONE


def as_utc(run_ts: datetime | str) -> datetime:
    """A run time as an aware UTC datetime; naive values and strings are read as UTC."""
    if isinstance(run_ts, str):
        run_ts = datetime.fromisoformat(run_ts)
    if run_ts.tzinfo is None:
        run_ts = run_ts.replace(tzinfo=timezone.utc)
    return run_ts.astimezone(timezone.utc)


def run_stamp(run_ts: datetime | str) -> str:
    """The run time in UTC as yyyyMMdd_HHmmss, used in staged names."""
    return as_utc(run_ts).strftime("%Y%m%d_%H%M%S")


def staged_name(client_name: Column, file_name: Column, run_ts: datetime | str) -> Column:
    """'<lower client>_transformed_<yyyyMMdd_HHmmss>_<file name>'."""
    return F.concat(
        F.lower(client_name), F.lit(f"_transformed_{run_stamp(run_ts)}_"), file_name
    )


def raw_name(client_name: Column, file_name: Column) -> Column:
    """'<lower client>_<file name>', the file name kept exactly."""
    return F.concat(F.lower(client_name), F.lit("_"), file_name)


def file_sha256(content: Column) -> Column:
    """SHA-256 of the exact bytes as 64 lower-case hex digits."""
    return F.sha2(F.coalesce(content, F.lit(b"")), 256)


def eastern_wall_clock(instant: Column, session_tz: str) -> Column:
    """US/Eastern wall-clock time of an instant, truncated to whole seconds, without zone.

    ``session_tz`` is the session time zone, in which Spark renders a TIMESTAMP as
    local time when casting it to TIMESTAMP_NTZ.
    """
    whole = F.timestamp_seconds(F.unix_seconds(instant))
    return F.convert_timezone(
        F.lit(session_tz), F.lit(LEDGER_TIME_ZONE), whole.cast("timestamp_ntz")
    )


def run_instant(run_ts: datetime | str, session_tz: str) -> Column:
    """The run time as a TIMESTAMP instant, independent of the session time zone."""
    utc_wall = F.lit(as_utc(run_ts).strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")
    local_wall = F.convert_timezone(F.lit("UTC"), F.lit(session_tz), utc_wall)
    return local_wall.cast("timestamp")


def ledger_timestamp(run_ts: datetime | str, session_tz: str) -> Column:
    """The ledger's load time for a run: US/Eastern wall clock of the run time."""
    return eastern_wall_clock(run_instant(run_ts, session_tz), session_tz)
