"""Keeping stored feedback results current as late lines land.

A new log row can change the feedback-with-SQL answer of a vote ECID group
in three ways: it is itself a vote of the group; it shares the ECID prefix
of one of the group's votes (a request row); or it is a SQL line of a
group vote's user within the lookback before that vote.  Only those groups
are recomputed (against the full detail rows), and the stored table is
upserted by feedback_ecid; every other stored row is kept as it is.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.joins import interval_join
from feedlens.plans.details import sql_lines
from feedlens.plans.feedback import (ECID_PREFIX, LOOKBACK_SECONDS, LSQL_COLUMNS,
                                     feedback_for_votes, vote_rows)
from feedlens.session import store
from feedlens.sources.files import read_latest_snapshot, write_snapshot
from feedlens.sources.parted import PARTS, PartedTable

GROUP = "feedback_ecid"
_TYPES = {"elapsed_time": "double", "request_time": "timestamp", "feedback_time": "timestamp"}
STORED_SCHEMA = ", ".join(f"{c} {_TYPES.get(c, 'string')}" for c in [*LSQL_COLUMNS, GROUP])


def _null_safe(left: DataFrame, right: DataFrame, how: str, col: str = GROUP) -> DataFrame:
    r = right.select(F.col(col).alias("__g")).distinct()
    return left.join(r, left[col].eqNullSafe(r["__g"]), how).drop("__g")


def affected_groups(details: DataFrame, new_details: DataFrame,
                    lookback_seconds: float = LOOKBACK_SECONDS,
                    prefix_length: int = ECID_PREFIX) -> DataFrame:
    """Distinct feedback_ecid values (NULL included) whose answer may change
    when ``new_details`` are added to ``details`` (which already holds them)."""
    votes = vote_rows(details).select(GROUP, "parent_ecid", "user_id", "feedback_time")
    own = vote_rows(new_details).select(GROUP)
    prefixes = (new_details.where(F.col("ecid").isNotNull())
                .select(F.substring("ecid", 1, prefix_length).alias("__k")).distinct())
    by_request = (votes.where(F.col("parent_ecid").isNotNull())
                  .join(prefixes, F.substring("parent_ecid", 1, prefix_length) == F.col("__k"),
                        "left_semi").select(GROUP))
    new_sql = sql_lines(new_details).select("user_id", "event_time")
    by_sql = (interval_join(votes.select(GROUP, "user_id", "feedback_time"), new_sql,
                            by="user_id", left_time="feedback_time", right_time="event_time",
                            lookback_seconds=lookback_seconds,
                            right_columns={"__sql_time": "event_time"})
              .where(F.col("__sql_time").isNotNull()).select(GROUP))
    return own.unionByName(by_request).unionByName(by_sql).distinct()


def recompute_groups(details: DataFrame, groups: DataFrame,
                     prefix_length: int = ECID_PREFIX, **kwargs) -> DataFrame:
    """feedback_with_lsql rows (with feedback_ecid) of the given groups only.

    Request rows are first cut to the ECID prefixes these votes point at and
    SQL lines to these votes' users, so only their share of the detail rows
    is shuffled and aggregated.
    """
    votes = _null_safe(vote_rows(details), groups, "left_semi")
    prefixes = (votes.where(F.col("parent_ecid").isNotNull())
                .select(F.substring("parent_ecid", 1, prefix_length).alias("__k")).distinct())
    requests = (details.where(F.col("ecid").isNotNull())
                .join(prefixes, F.substring("ecid", 1, prefix_length) == F.col("__k"), "left_semi"))
    users = votes.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    sql = sql_lines(details).join(users, "user_id", "left_semi")
    return feedback_for_votes(votes, requests, with_ecid=True, sql=sql,
                              prefix_length=prefix_length, **kwargs)


def refresh_feedback(stored: DataFrame, details: DataFrame, new_details: DataFrame,
                     **kwargs) -> DataFrame:
    """The stored feedback table (with feedback_ecid) after new rows landed.

    ``details`` are all detail rows including ``new_details``.
    """
    groups = affected_groups(details, new_details)
    kept = _null_safe(stored, groups, "left_anti")
    return kept.unionByName(recompute_groups(details, groups, **kwargs).select(*stored.columns))


def stored_feedback(spark: SparkSession, root: str, parts: int = PARTS) -> PartedTable:
    """The feedback table kept under ``root``: feedback_with_lsql and its
    feedback_ecid, cut by that."""
    return PartedTable(spark, root, STORED_SCHEMA, [GROUP], parts)


def refresh_table(table: PartedTable, details: DataFrame, new_details: DataFrame, version: int) -> tuple[DataFrame, DataFrame]:
    """Brings a stored feedback table to ``version``, in which ``new_details``
    have landed; ``details`` hold them already.

    Only the parts that hold an affected group are read and written.  Returns
    the affected groups' rows before and after.
    """
    groups = store(affected_groups(details, new_details), "affected-groups")
    parts = table.parts_of(groups)
    stored = table.read(parts, before=version)
    new = store(recompute_groups(details, groups), "changed-feedback")
    table.replace(_null_safe(stored, groups, "left_anti").unionByName(new), parts, version)
    return _null_safe(stored, groups, "left_semi"), new


def lsql_changes(old_details: DataFrame, new_details: DataFrame) -> DataFrame:
    """Groups whose feedback_with_lsql row changes or appears when
    ``new_details`` are added: feedback_ecid, status ('new' or 'changed'),
    old/new lsql_hash and whether old/new lsql is NULL."""
    details = old_details.unionByName(new_details)
    groups = affected_groups(details, new_details)
    old = recompute_groups(old_details, groups)
    new = recompute_groups(details, groups)
    cols = LSQL_COLUMNS
    o = old.select(F.col(GROUP).alias("__og"), F.struct(*cols).alias("o"))
    n = new.select(F.col(GROUP).alias(GROUP), F.struct(*cols).alias("n"))
    both = n.join(o, n[GROUP].eqNullSafe(o["__og"]), "left")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
    changed = F.col("o").isNull() | ~same
    return (both.where(changed)
            .select(GROUP,
                    F.when(F.col("o").isNull(), F.lit("new")).otherwise(F.lit("changed")).alias("status"),
                    F.col("o.lsql_hash").alias("old_lsql_hash"),
                    F.col("n.lsql_hash").alias("new_lsql_hash"),
                    F.col("o.lsql").isNull().alias("old_lsql_null"),
                    F.col("n.lsql").isNull().alias("new_lsql_null")))


def register_views(spark: SparkSession, raw: DataFrame, payload_col: str = "data") -> list[str]:
    """Register log_details, feedback_analysis and feedback_with_lsql over
    ``raw`` as temporary views (computed on each query, like database views)
    so SQL and BI users can query them by name."""
    from feedlens.plans.details import log_details
    from feedlens.plans.feedback import feedback_analysis, feedback_with_lsql
    details = log_details(raw, payload_col)
    views = {"log_details": details, "feedback_analysis": feedback_analysis(details),
             "feedback_with_lsql": feedback_with_lsql(details)}
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)


def publish_tables(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                   version: int) -> DataFrame:
    """Write each result as snapshot ``version`` under ``root/<name>`` and
    point the catalog view of that name at it.  Returns (table_name, row_count).

    The views outlast the session and are open to others.  A view switches in
    one step, once its snapshot is complete; readers of an earlier snapshot
    are unaffected.
    """
    counts = []
    for name, df in tables.items():
        path = os.path.join(root, name)
        write_snapshot(df, path, version)
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}/snapshot={version}`")
        counts.append((name, read_latest_snapshot(spark, path).count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
