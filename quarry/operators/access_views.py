"""Tables and cells as the access policies let users see them.

Which user may read which column is decided once per column and joined back, so the rows are read
once however many users there are.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.core import stored
from quarry.operators import access


def permitted_users(resources: DataFrame, permission: str, users: DataFrame, grants: DataFrame,
                    memberships: DataFrame) -> DataFrame:
    """``user_name, service, resource`` for every one of ``users`` who has ``permission``.

    Starts from the grants, so only pairs that are allowed are ever formed.
    """
    active = grants.where(F.col("enabled") & F.lower("permission").isin(permission.lower(), "all"))
    held = active.select("service", F.col("resource").alias("pattern"), "recursive",
                         "principal_type", "principal").distinct()
    return (access.matching_patterns(resources, active)
            .join(held, ["service", "pattern", "recursive"])
            .join(access.user_principals(users.select("user_name").distinct(), memberships)
                  .join(users.select("user_name").distinct(), "user_name", "left_semi"),
                  ["principal_type", "principal"])
            .select("user_name", "service", "resource").distinct())


def column_decisions(table: str, columns: list[str], user: str, grants: DataFrame,
                     memberships: DataFrame, service: str = "hive",
                     permission: str = "select") -> DataFrame:
    """``user_name, resource, allowed, policy`` for each requested column of ``table``.

    ``table`` is the resource that the columns belong to, such as ``database/table``.
    """
    requests = grants.sparkSession.createDataFrame(
        [(i, user, service, f"{table}/{c}", permission) for i, c in enumerate(columns)],
        "request_id bigint, user_name string, service string, resource string, permission string")
    return requests.join(access.decide(requests, grants, memberships), "request_id").select(
        "user_name", "resource", "allowed", "policy")


def select_as_user(rows: DataFrame, columns: list[str], decisions: DataFrame) -> DataFrame:
    """``columns`` of ``rows`` if all ``decisions`` allow it, otherwise no rows.

    The answer is a scalar subquery, so the rows never pass through the driver.
    """
    allowed = decisions.agg(F.bool_and("allowed")).scalar()
    return rows.where(F.coalesce(allowed, F.lit(False))).select(*columns)


def select_all_as_users(tables: dict[str, DataFrame], database: str, users: DataFrame,
                        grants: DataFrame, memberships: DataFrame) -> DataFrame:
    """``user_name, table_name, allowed, denied_columns, row_count`` for each user and table.

    A user gets all rows of a table if they may select every column, otherwise none.
    """
    spark = grants.sparkSession
    columns = spark.createDataFrame(
        [(name, c, "hive", f"{database}/{name}/{c}") for name, t in tables.items() for c in t.columns],
        "table_name string, column string, service string, resource string")
    granted = (permitted_users(columns, "select", users, grants, memberships)
               .join(columns, ["service", "resource"])
               .groupBy("user_name", "table_name").agg(F.collect_set("column").alias("granted")))
    sizes = functools.reduce(DataFrame.unionByName, [
        t.agg(F.count(F.lit(1)).alias("size")).select(
            F.lit(name).alias("table_name"),
            F.array(*[F.lit(c) for c in t.columns]).alias("columns"), "size")
        for name, t in tables.items()])
    asked = users.select("user_name", F.explode(F.array(*[F.lit(n) for n in tables]))
                         .alias("table_name")).where("user_name IS NOT NULL").distinct()
    denied = F.array_except("columns", F.coalesce("granted", F.array().cast("array<string>")))
    return (asked.join(stored(sizes, "table-sizes"), "table_name")
            .join(granted, ["user_name", "table_name"], "left")
            .select("user_name", "table_name", (F.size(denied) == 0).alias("allowed"),
                    denied.alias("denied_columns"),
                    F.when(F.size(denied) == 0, F.col("size")).otherwise(0).alias("row_count")))


def cells_as_users(cells: DataFrame, users: DataFrame, grants: DataFrame,
                   memberships: DataFrame) -> DataFrame:
    """The ``cells`` of wide-column tables that each of ``users`` may read, with ``user_name``.

    Cells that a user may not read are left out and do not hide the others of their row.
    """
    key = ["table_name", "family", "qualifier"]
    columns = stored(cells.select(*key).distinct().select(
        *key, F.lit("hbase").alias("service"), F.concat_ws("/", *key).alias("resource")), "columns")
    readers = (permitted_users(columns, "read", users, grants, memberships)
               .join(columns, ["service", "resource"]).select("user_name", *key))
    return cells.join(stored(readers, "readers"), key).select("user_name", *cells.columns)
