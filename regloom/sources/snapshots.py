"""Publishing register periods as Parquet snapshots.

Layout under a register root::

    <root>/<table>/period=<P>/attempt=<A>/part-*.parquet
    <root>/publish_log/               append-only publish log (Parquet)

A publish of period P writes all five tables of P into folders of a fresh
attempt, then appends a 'commit' record to the log; the commit is the
completion marker and is written last.  Readers follow the log: a period is
visible through its latest commit unless a later 'delete' record (a
tombstone) removes it.  Until a commit lands, readers keep seeing the
previous complete set, so no reader ever sees a mixture of two publishes.

A publish that stopped part-way leaves a 'begin' record without a commit.
The next publish of that period detects it, records which attempt it
supersedes, and writes a complete new attempt; the stopped attempt's folders
are never read.  Nothing is ever deleted: replacing and removing periods are
log records, so a publish is safe to rerun after any failure.

The log holds one small record per publish action; it is metadata, so it is
read to the driver to resolve which folder each reader scans.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regloom.config import PUBLISHED_TABLES
from regloom.sources.tables import write_rows

LOG_SCHEMA = T.StructType([
    T.StructField("period", T.StringType()),
    T.StructField("attempt", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("at", T.TimestampType()),
    T.StructField("note", T.StringType()),
    T.StructField("tables", T.ArrayType(T.StringType())),  # null: all five
])


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def table_path(root: str, table: str, period: str, attempt: str) -> str:
    return f"{root.rstrip('/')}/{table}/period={period}/attempt={attempt}"


def _log_path(root: str) -> str:
    return f"{root.rstrip('/')}/publish_log"


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """The publish log as a DataFrame (empty when nothing was published)."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(_log_path(root))
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LOG_SCHEMA)


def _append_log(spark: SparkSession, root: str, period: str, attempt: str, action: str,
                note: str | None = None, tables: list[str] | None = None) -> None:
    rec = spark.createDataFrame([(period, attempt, action, _now(), note, tables)], LOG_SCHEMA)
    rec.coalesce(1).write.mode("append").parquet(_log_path(root))


@dataclass(frozen=True)
class PeriodState:
    """What the log says about one period."""

    period: str
    attempts: dict[str, str]         # table -> attempt readers see, empty when not visible
    unfinished: tuple[str, ...]      # begun after the last commit, never committed


def period_states(spark: SparkSession, root: str) -> dict[str, PeriodState]:
    """Resolve the log into the state of every period it mentions."""
    rows = read_log(spark, root).orderBy("at").collect()
    begun: dict[str, list[str]] = {}
    visible: dict[str, dict[str, str]] = {}
    for r in rows:
        if r.action == "begin":
            begun.setdefault(r.period, []).append(r.attempt)
        elif r.action == "commit":
            visible[r.period] = {**visible.get(r.period, {}),
                                 **dict.fromkeys(r.tables or PUBLISHED_TABLES, r.attempt)}
            begun[r.period] = []
        elif r.action == "delete":
            visible[r.period] = {}
        elif r.action == "supersede":
            begun[r.period] = [a for a in begun.get(r.period, []) if a != r.attempt]
    periods = set(begun) | set(visible)
    return {p: PeriodState(p, visible.get(p, {}), tuple(begun.get(p, ()))) for p in periods}


def begin_publish(spark: SparkSession, root: str, period: str) -> str:
    """Start a publish of ``period``: supersede stopped attempts, log a new one."""
    state = period_states(spark, root).get(period)
    for stopped in (state.unfinished if state else ()):
        _append_log(spark, root, period, stopped, "supersede", "stopped before commit")
    attempt = _now().strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    _append_log(spark, root, period, attempt, "begin")
    return attempt


def write_table(root: str, table: str, period: str, attempt: str, df: DataFrame) -> None:
    """Write one table of an attempt into its own new folder."""
    write_rows(df, table_path(root, table, period, attempt))


def commit_publish(spark: SparkSession, root: str, period: str, attempt: str,
                   tables: list[str] | None = None) -> None:
    """Write the completion marker: from now on readers see this attempt.

    ``tables`` names the tables that it replaces, by default all five.
    """
    _append_log(spark, root, period, attempt, "commit", tables=tables)


def publish_period(spark: SparkSession, root: str, period: str,
                   tables: dict[str, DataFrame]) -> str:
    """Publish the five tables of ``period`` as one complete set; returns the attempt.

    All tables are staged in the attempt's folders before the commit record
    is appended, so other periods and the previous state of this period stay
    as they were until the very last step.
    """
    missing = [t for t in PUBLISHED_TABLES if t not in tables]
    if missing:
        raise ValueError(f"a publish needs all five tables; missing {missing}")
    attempt = begin_publish(spark, root, period)
    for name in PUBLISHED_TABLES:
        write_table(root, name, period, attempt, tables[name])
    commit_publish(spark, root, period, attempt)
    return attempt


def replace_tables(spark: SparkSession, root: str, period: str,
                   tables: dict[str, DataFrame]) -> str:
    """Replace some tables of a published period together; returns the attempt.

    Readers see the previous tables until one commit record shows all the new
    ones.  The period's other tables stay as they are.
    """
    state = period_states(spark, root).get(period)
    if not state or not state.attempts:
        raise ValueError(f"period {period} is not published")
    attempt = begin_publish(spark, root, period)
    for name, df in tables.items():
        write_table(root, name, period, attempt, df)
    commit_publish(spark, root, period, attempt, [t for t in tables if t in PUBLISHED_TABLES])
    return attempt


def last_period(spark: SparkSession, root: str, before: str) -> str | None:
    """The latest published period before ``before``, if there is one."""
    return max((p for p, s in period_states(spark, root).items() if s.attempts and p < before),
               default=None)


def delete_period(spark: SparkSession, root: str, period: str) -> bool:
    """Remove ``period`` from every published table with a tombstone record.

    Returns False (and writes nothing) when the period is not published.
    """
    state = period_states(spark, root).get(period)
    if not state or not state.attempts:
        return False
    _append_log(spark, root, period, max(state.attempts.values()), "delete")
    return True


def read_published(spark: SparkSession, root: str, table: str, period: str) -> DataFrame | None:
    """One published table of one period, as readers honouring the log see it."""
    state = period_states(spark, root).get(period)
    if not state or table not in state.attempts:
        return None
    return spark.read.parquet(table_path(root, table, period, state.attempts[table]))


def published_counts(spark: SparkSession, root: str,
                     periods: list[str] | None = None) -> DataFrame:
    """(table_name, period, row_count) for every visible published table."""
    states = period_states(spark, root)
    frames = []
    for p, st in sorted(states.items()):
        if not st.attempts or (periods is not None and p not in periods):
            continue
        for name in PUBLISHED_TABLES:
            df = spark.read.parquet(table_path(root, name, p, st.attempts[name]))
            frames.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                          .select(F.lit(name).alias("table_name"), F.lit(p).alias("period"),
                                  "row_count"))
    if not frames:
        schema = "table_name string, period string, row_count bigint"
        return spark.createDataFrame([], schema)
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def previous_period(period: str) -> str:
    """The calendar month before a 'yyyyMM' period ('202401' gives '202312')."""
    year, month = int(period[:4]), int(period[4:])
    year, month = (year - 1, 12) if month == 1 else (year, month - 1)
    return f"{year:04d}{month:02d}"


def copy_period(spark: SparkSession, root: str, side_root: str, target_period: str,
                tables=("enterprise", "links", "local_unit")) -> DataFrame:
    """Copy the previous period's tables to a side folder before building ``target_period``.

    Returns (table_name, period, row_count) for each copy, read back.  The
    published tables are only read.
    """
    prev = previous_period(target_period)
    frames = []
    for name in tables:
        src = read_published(spark, root, name, prev)
        if src is None:
            raise ValueError(f"period {prev} of {name} is not published")
        dest = f"{side_root.rstrip('/')}/{name}/period={prev}"
        src.write.mode("errorifexists").parquet(dest)
        frames.append(spark.read.parquet(dest).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), F.lit(prev).alias("period"),
                              "row_count"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
