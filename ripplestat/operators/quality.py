"""Declared data checks on the staging tables.

Each check counts its failures in one aggregation over its table; a
uniqueness check first counts rows per value, and partial aggregation keeps
a heavily repeated value from landing in one task.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNIQUE = "unique"
NOT_NULL = "not_null"

# The six declared checks: (table, column, checks on that column).
DECLARED_CHECKS = [
    ("stg_users", "user_id", (UNIQUE, NOT_NULL)),
    ("stg_posts", "post_id", (UNIQUE, NOT_NULL)),
    ("stg_post_tags", "post_id", (NOT_NULL,)),
    ("stg_comments", "post_id", (NOT_NULL,)),
]

REPORT_SCHEMA = "table_name string, column_name string, check_name string, failures bigint, passed boolean"


class DataQualityError(RuntimeError):
    """A run ended in failure because at least one data check failed."""

    def __init__(self, failed: list[tuple[str, str, str, int]]):
        self.failed = failed
        names = ", ".join(f"{t}.{c} {k} ({n})" for t, c, k, n in failed)
        super().__init__(f"data checks failed: {names}")


def duplicate_values(df: DataFrame, column: str, table_name: str) -> DataFrame:
    """Non-NULL values of ``column`` held by more than one row, with their row counts."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(
        F.count(F.lit(1)).alias("n_records")
    )
    return counts.where(F.col("n_records") > 1).select(
        F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
        F.col(column).alias("value"), "n_records",
    )


def check_unique(tables: dict[str, DataFrame], columns: Iterable[tuple[str, str]]) -> DataFrame:
    """Violations of every declared unique column: (table, column, value, n_records)."""
    parts = [duplicate_values(tables[t], c, t) for t, c in columns]
    return reduce(DataFrame.unionByName, parts)


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """The rows whose ``column`` is NULL, unchanged; no rows means the check passes."""
    return df.where(F.col(column).isNull())


def check_not_empty(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Row count of each named table, and whether it holds any row."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", (F.col("row_count") > 0).alias("passed")
        )
        for name, df in tables
    ]
    return reduce(DataFrame.unionByName, parts)


def _column_checks(df: DataFrame, table: str, column: str, checks: Sequence[str]) -> DataFrame:
    key = F.col(column)
    if UNIQUE in checks:
        per_value = df.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
        measures = per_value.agg(
            F.coalesce(F.sum(F.when(key.isNull(), F.col("_n"))), F.lit(0)).alias(NOT_NULL),
            F.count(F.when(key.isNotNull() & (F.col("_n") > 1), F.lit(1))).alias(UNIQUE),
        )
    else:
        measures = df.agg(F.count(F.when(key.isNull(), F.lit(1))).alias(NOT_NULL))
    rows = [
        measures.select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.lit(check).alias("check_name"), F.col(check).cast("long").alias("failures"),
        )
        for check in checks
    ]
    return reduce(DataFrame.unionByName, rows)


def quality_report(tables: dict[str, DataFrame], checks=DECLARED_CHECKS) -> DataFrame:
    """One row per check: table, column, check name, failures and whether it passed.

    For 'unique', failures counts distinct non-NULL values held by more than
    one row; for 'not_null', rows whose column is NULL.
    """
    parts = [_column_checks(tables[t], t, c, ks) for t, c, ks in checks]
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("passed", F.col("failures") == 0)


def failed_checks(report: DataFrame) -> list[tuple[str, str, str, int]]:
    """The failed rows of a (small, one row per check) report."""
    rows = report.where(~F.col("passed")).collect()
    return [(r.table_name, r.column_name, r.check_name, r.failures) for r in rows]


def enforce(report: DataFrame) -> None:
    """Raise DataQualityError when any check of ``report`` failed."""
    failed = failed_checks(report)
    if failed:
        raise DataQualityError(failed)


# References between the staging tables: table, column, and the table whose key it names.
REFERENCES = [
    ("stg_posts", "user_id", "stg_users", "user_id"),
    ("stg_comments", "comment_user_id", "stg_users", "user_id"),
    ("stg_post_tags", "post_id", "stg_posts", "post_id"),
    ("stg_comments", "post_id", "stg_posts", "post_id"),
]


def orphan_references(tables: dict[str, DataFrame], references=REFERENCES) -> DataFrame:
    """Per reference: rows that name something, and rows and distinct values that name nothing stored.

    Rows are counted per value before the join, so a value that very many rows share is one row in it.
    """
    parts = []
    for table, column, target, key in references:
        values = tables[table].where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("n"))
        known = tables[target].select(F.col(key).alias("value"), F.lit(True).alias("known")).where("value is not null").distinct()
        parts.append(values.join(known, "value", "left").agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("filled_rows"),
            F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("orphan_rows"),
            F.count(F.when(F.col("known").isNull(), F.lit(1))).alias("orphan_values"),
        ).select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "filled_rows", "orphan_rows", "orphan_values"))
    return reduce(DataFrame.unionByName, parts)


# -- reference SQL (DuckDB) over the staging tables ------------------------------

ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count({c}) AS filled_rows, "
    f"count(*) FILTER (WHERE {c} NOT IN (SELECT {k} FROM {target} WHERE {k} IS NOT NULL)) AS orphan_rows, "
    f"count(DISTINCT {c}) FILTER (WHERE {c} NOT IN (SELECT {k} FROM {target} WHERE {k} IS NOT NULL)) AS orphan_values FROM {t}"
    for t, c, target, k in REFERENCES)

CHECK_UNIQUE_SQL = """
SELECT 'stg_users' AS table_name, 'user_id' AS column_name, user_id AS value, count(*) AS n_records
FROM stg_users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_posts', 'post_id', post_id, count(*)
FROM stg_posts WHERE post_id IS NOT NULL GROUP BY post_id HAVING count(*) > 1
"""

CHECK_NOT_NULL_SQL = "SELECT * FROM stg_posts WHERE post_id IS NULL"

QUALITY_REPORT_SQL = """
WITH r AS (
    SELECT 'stg_users' AS table_name, 'user_id' AS column_name, 'unique' AS check_name,
           (SELECT count(*) FROM (SELECT user_id FROM stg_users WHERE user_id IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'stg_users', 'user_id', 'not_null',
           (SELECT count(*) FROM stg_users WHERE user_id IS NULL)
    UNION ALL SELECT 'stg_posts', 'post_id', 'unique',
           (SELECT count(*) FROM (SELECT post_id FROM stg_posts WHERE post_id IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'stg_posts', 'post_id', 'not_null',
           (SELECT count(*) FROM stg_posts WHERE post_id IS NULL)
    UNION ALL SELECT 'stg_post_tags', 'post_id', 'not_null',
           (SELECT count(*) FROM stg_post_tags WHERE post_id IS NULL)
    UNION ALL SELECT 'stg_comments', 'post_id', 'not_null',
           (SELECT count(*) FROM stg_comments WHERE post_id IS NULL)
)
SELECT table_name, column_name, check_name, failures::BIGINT AS failures, failures = 0 AS passed
FROM r
"""


CHECK_NOT_EMPTY_SQL = """
SELECT table_name, row_count::BIGINT AS row_count, row_count > 0 AS passed FROM (
    SELECT 'user_engagement' AS table_name, (SELECT count(*) FROM user_engagement) AS row_count
    UNION ALL SELECT 'content_performance', (SELECT count(*) FROM content_performance)
    UNION ALL SELECT 'tag_analysis', (SELECT count(DISTINCT tag) FROM stg_post_tags JOIN stg_posts USING (post_id))
    UNION ALL SELECT 'location_analysis', (SELECT count(DISTINCT coalesce(location, 'Unknown')) FROM stg_posts)
    UNION ALL SELECT 'stg_posts', (SELECT count(*) FROM stg_posts))
"""
