"""Access policy documents (JSON text) parsed with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_S = T.StringType()
PERM_MAP = T.StructType([
    T.StructField("userList", T.ArrayType(_S)),
    T.StructField("groupList", T.ArrayType(_S)),
    T.StructField("permList", T.ArrayType(_S)),
])
POLICY_SCHEMA = T.StructType([
    T.StructField("policyName", _S), T.StructField("resourceName", _S),
    T.StructField("description", _S), T.StructField("repositoryName", _S),
    T.StructField("repositoryType", _S), T.StructField("permMapList", T.ArrayType(PERM_MAP)),
    T.StructField("isEnabled", T.BooleanType()), T.StructField("isAuditEnabled", T.BooleanType()),
    T.StructField("isRecursive", T.BooleanType()),
    T.StructField("databases", _S), T.StructField("tables", _S), T.StructField("columns", _S),
    T.StructField("udfs", _S), T.StructField("tableType", _S), T.StructField("columnType", _S),
    T.StructField("columnFamilies", _S), T.StructField("topologies", _S),
    T.StructField("services", _S),
])


def parse_policies(docs: DataFrame, body: str = "body") -> DataFrame:
    """One row per policy document with the fields of ``POLICY_SCHEMA``."""
    return docs.select(F.from_json(F.col(body), POLICY_SCHEMA).alias("p")).select("p.*")


def read_policy_files(spark, path: str) -> DataFrame:
    """Read pretty-printed policy JSON files (one document per file)."""
    return spark.read.schema(POLICY_SCHEMA).option("multiLine", True).json(path)
