"""References between the stored tables, which declare no constraints."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.operators.companies import RATIO_COLUMNS
from marketframe.operators.technicals import SHAREHOLDING_COLUMNS
from marketframe.sources.tables import distinct_requests

# (referring table, column, table that holds the key, key column)
REFERENCES = [
    ("holdings", "co_code", "listings", "co_code"), ("statements", "co_code", "listings", "co_code"),
    ("ratios", "co_code", "listings", "co_code"), ("company_analysis", "co_code", "listings", "co_code"),
    ("shareholding", "co_code", "listings", "co_code"), ("technicals", "script_id", "listings", "script_id"),
    ("view_events", "script_id", "listings", "script_id"), ("api_requests", "script_id", "listings", "script_id"),
    ("subscriptions", "user_id", "app_users", "id"), ("view_events", "user_id", "app_users", "id"),
    ("api_requests", "user_id", "app_users", "id"), ("subscriptions", "plan_id", "plans", "id"),
    ("api_requests", "plan_id", "plans", "id"), ("api_requests", "scanner_id", "scanners", "scanner_id"),
]
LOGS = ("view_events", "api_requests")


def referring_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Every distinct key of every reference: table_name, column_name, key, rows, found.

    ``rows`` counts the referring rows; copies of a logged request count once.  ``found`` tells
    whether the key exists where it should.  Each reference has a row for the NULL key, if only with
    0 rows.

    Referring and existing keys are tagged and grouped together, so all references take one shuffle
    of distinct keys and no join.
    """
    def tag(owner: str, key_column: str, key, table: str | None = None, column: str | None = None):
        return F.struct(F.lit(f"{owner}.{key_column}").alias("domain"), key.cast("long").alias("key"),
                        F.lit(table).cast("string").alias("table_name"), F.lit(column).cast("string").alias("column_name"))

    def tagged(df: DataFrame, tags: list, n: int) -> DataFrame:
        return df.select(F.inline(F.array(*tags))).withColumn("n", F.lit(n).cast("long"))

    parts = []
    for name in dict.fromkeys(r[0] for r in REFERENCES):
        refs = [r for r in REFERENCES if r[0] == name]
        rows = tables[name].select(*(["request_id"] if name in LOGS else []), *(r[1] for r in refs))
        rows = distinct_requests(rows) if name in LOGS else rows
        parts.append(tagged(rows, [tag(r[2], r[3], F.col(r[1]), r[0], r[1]) for r in refs], 1))
    for owner, key_column in dict.fromkeys(r[2:] for r in REFERENCES):
        parts.append(tagged(tables[owner].select(key_column), [tag(owner, key_column, F.col(key_column))], 0))
    one = tables["plans"].sparkSession.range(1)
    parts.append(tagged(one, [tag(r[2], r[3], F.lit(None), r[0], r[1]) for r in REFERENCES], 0))

    counted = reduce(DataFrame.unionByName, parts).groupBy("domain", "key", "table_name", "column_name").agg(F.sum("n").alias("rows"))
    referring = F.when(F.col("table_name").isNotNull(), F.struct("table_name", "column_name", "rows"))
    return (counted.groupBy("domain", "key")  # at most one row per reference and key is left
            .agg(F.collect_list(referring).alias("refs"), F.bool_or(F.col("table_name").isNull()).alias("found"))
            .select("key", "found", F.inline("refs")).select("table_name", "column_name", "key", "rows", "found"))


def orphans(keys: DataFrame) -> DataFrame:
    """Keys that lead nowhere, with the number of rows that use them; 0 is a key like any other."""
    return keys.filter("key is not null and not found").select("table_name", "column_name", "key", "rows")


def audit_references(keys: DataFrame) -> DataFrame:
    """One row per reference: total, NULL and orphan rows, and distinct orphan keys."""
    lost = F.col("key").isNotNull() & ~F.col("found")
    return keys.groupBy("table_name", "column_name").agg(
        F.sum("rows").alias("total_rows"), F.sum(F.when(F.col("key").isNull(), F.col("rows")).otherwise(0)).alias("null_rows"),
        F.sum(F.when(lost, F.col("rows")).otherwise(0)).alias("orphan_rows"), F.count_if(lost).alias("orphan_keys"))


def conflicting_figures(statements: DataFrame, ratios: DataFrame, shareholding: DataFrame) -> DataFrame:
    """Company figures that are stored more than once with different values, NULL being one of them.

    Every figure of the three tables becomes one row, and equal ones are counted together before they
    are compared, so exact repeats are cheap at any number.
    """
    def figures(name: str, df: DataFrame, period: str, items: list[str]) -> DataFrame:
        each = F.inline(F.array(*[F.struct(F.lit(c).alias("item"), F.col(c).alias("value")) for c in items]))
        return df.select(F.lit(name).alias("table_name"), "co_code", F.lit(None).cast("string").alias("basis"),
                         F.col(period).alias("period"), each)

    cells = statements.select(F.lit("statements").alias("table_name"), "co_code", "basis", F.col("year").alias("period"),
                              F.col("section").alias("item"), "value")
    every = (cells.unionByName(figures("ratios", ratios, "yearend", RATIO_COLUMNS))
             .unionByName(figures("shareholding", shareholding, "yearandmonth", SHAREHOLDING_COLUMNS)))
    figure = ["table_name", "co_code", "basis", "period", "item"]
    return (every.groupBy(*figure, "value").agg(F.count("*").alias("n"))
            .groupBy(*figure).agg(F.sum("n").alias("stored_rows"), F.count("*").alias("distinct_values"),
                                  F.min("value").cast("double").alias("lowest"), F.max("value").cast("double").alias("highest"))
            .filter("distinct_values > 1"))


def _reference_sql(table: str, column: str, owner: str, key: str) -> str:
    rows = f"(SELECT DISTINCT request_id, {column} FROM {table})" if table in LOGS else table
    lost = f"{column} IS NOT NULL AND {column} NOT IN (SELECT {key} FROM {owner} WHERE {key} IS NOT NULL)"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, COUNT(*) AS total_rows, "
            f"COUNT(*) - COUNT({column}) AS null_rows, COUNT(*) FILTER (WHERE {lost}) AS orphan_rows, "
            f"COUNT(DISTINCT {column}) FILTER (WHERE {lost}) AS orphan_keys FROM {rows}")


# Reference SQL (DuckDB): one count per reference.
AUDIT_REFERENCES_SQL = "\nUNION ALL\n".join(_reference_sql(*r) for r in REFERENCES)

# Reference SQL (DuckDB): every figure as a row, compared within its company and period.
CONFLICTING_FIGURES_SQL = f"""
WITH f AS (
  SELECT 'statements' AS table_name, co_code, basis, year AS period, section AS item, value FROM statements
  UNION ALL SELECT 'ratios', co_code, NULL, yearend, unnest({RATIO_COLUMNS}), unnest([{", ".join(RATIO_COLUMNS)}]) FROM ratios
  UNION ALL SELECT 'shareholding', co_code, NULL, yearandmonth, unnest({SHAREHOLDING_COLUMNS}),
                   unnest([{", ".join(SHAREHOLDING_COLUMNS)}]) FROM shareholding)
SELECT table_name, co_code, basis, period, item, COUNT(*) AS stored_rows,
       COUNT(DISTINCT value) + CAST(COUNT(*) > COUNT(value) AS INT) AS distinct_values,
       CAST(MIN(value) AS DOUBLE) AS lowest, CAST(MAX(value) AS DOUBLE) AS highest
FROM f GROUP BY ALL HAVING distinct_values > 1
"""
