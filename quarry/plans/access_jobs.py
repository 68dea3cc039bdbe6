"""Access-policy jobs over ``policy_docs``, ``memberships`` and ``access_requests``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.core import read_table, scratch_path
from quarry.operators import access, access_views
from quarry.plans import warehouse_jobs, wide_jobs
from quarry.sources.policies import parse_policies

PATH_SERVICES = ["hdfs"]
OBJECT_SERVICES = ["hive", "hbase", "knox"]


def _grants(spark: SparkSession, data_dir: str) -> DataFrame:
    return access.policy_grants(parse_policies(read_table(spark, data_dir, "policy_docs")))


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_requests")


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "memberships")


def policy_grants(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the policies as a table with one row per resource, principal and permission.

    The table replaces an earlier one in ``output_dir`` (default: a fresh scratch folder).
    """
    output_dir = output_dir or scratch_path(spark, "grants")
    _grants(spark, data_dir).write.mode("overwrite").parquet(output_dir)
    return spark.read.parquet(output_dir)


def decide_path_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or deny each file-system path request."""
    reqs = _requests(spark, data_dir).where(F.col("service").isin(PATH_SERVICES))
    return access.decide(reqs, _grants(spark, data_dir), _members(spark, data_dir))


def decide_object_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or deny each table, column, family, function or gateway request."""
    reqs = _requests(spark, data_dir).where(F.col("service").isin(OBJECT_SERVICES))
    return access.decide(reqs, _grants(spark, data_dir), _members(spark, data_dir))


def _all_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    reqs = _requests(spark, data_dir).where(F.col("service").isin(PATH_SERVICES + OBJECT_SERVICES))
    return access.decide(reqs, _grants(spark, data_dir), _members(spark, data_dir))


def access_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decisions on requests covered by an enabled, audited policy."""
    reqs = _requests(spark, data_dir)
    audited = access.audited_requests(reqs, _grants(spark, data_dir)).select(
        "request_id", "service", "requested_at")
    return audited.join(_all_decisions(spark, data_dir), "request_id").select(
        "request_id", "service", "allowed", "requested_at")


def access_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allowed and denied counts per user and service."""
    return access.access_summary(_requests(spark, data_dir), _all_decisions(spark, data_dir))


def access_denied_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """The resources with the most denied requests per service and permission."""
    return access.denied_hotspots(_requests(spark, data_dir), _all_decisions(spark, data_dir))


def run_access_audit(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Write the audit rows partitioned by service."""
    access_audit(spark, data_dir).write.mode("overwrite").partitionBy("service").parquet(
        output_dir)


def grant_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and when last each enabled grant let a request through."""
    return access.grant_usage(_requests(spark, data_dir), _grants(spark, data_dir),
                              _members(spark, data_dir))


def policy_activation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests denied today that each disabled policy would let through."""
    return access.activation_impact(_requests(spark, data_dir), _grants(spark, data_dir),
                                    _members(spark, data_dir))


def _column_decisions(spark: SparkSession, data_dir: str, table: str, user: str,
                      columns: list[str]) -> DataFrame:
    return access_views.column_decisions(f"{warehouse_jobs.DATABASE}/{table}", columns, user,
                                         _grants(spark, data_dir), _members(spark, data_dir))


def select_as_user(spark: SparkSession, data_dir: str, user: str = "mktg_gia",
                   columns=("phone_number", "plan"), table: str = "customer_details") -> DataFrame:
    """A warehouse table projected to ``columns`` if ``user`` may select all of them."""
    return access_views.select_as_user(
        warehouse_jobs.table_rows(spark, data_dir)[table], list(columns),
        _column_decisions(spark, data_dir, table, user, list(columns)))


def run_select_as_user(spark: SparkSession, data_dir: str, output_dir: str,
                       user: str = "mktg_gia", columns=("phone_number", "plan"),
                       table: str = "customer_details") -> DataFrame:
    """Record each column decision, then write the permitted projection (or nothing)."""
    root = output_dir.rstrip("/")
    _column_decisions(spark, data_dir, table, user, list(columns)).write.mode("append").parquet(
        f"{root}/decisions")
    rows = select_as_user(spark, data_dir, user, columns, table)
    rows.write.mode("overwrite").parquet(f"{root}/rows")
    return rows


def select_all_as_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who gets the rows of each warehouse table, and which columns stand in the way."""
    members = _members(spark, data_dir)
    return access_views.select_all_as_users(
        warehouse_jobs.table_rows(spark, data_dir), warehouse_jobs.DATABASE, members,
        _grants(spark, data_dir), members)


def wide_scan_as_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current cells of the wide-column tables that each user may read."""
    members = _members(spark, data_dir)
    cells = wide_jobs.current_cells(spark, data_dir).drop("version")
    return access_views.cells_as_users(cells, members, _grants(spark, data_dir), members)
