"""Access policies as data: grants, allow/deny decisions, audit selection, summaries.

A request is allowed when an enabled policy of its service grants its permission
(or 'All') to the user, one of the user's groups, or the group 'public', on a
resource pattern that matches the requested resource.

Resources meet patterns through an index.  A pattern is filed under its leading path parts without
wildcards, and a resource looks up each of its own leading parts, so only patterns from the same
branch are compared.  Requests that ask the same are decided once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.core import stored

PUBLIC_GROUP = "public"
#: What a request asks for, and what tells grants apart.
QUESTION = ["service", "resource", "user_name", "permission"]
GRANT = ["policy_name", "service", "resource", "principal_type", "principal", "permission"]


def _items(col: Column) -> Column:
    """Comma-separated alternatives as an array, empty items dropped."""
    return F.filter(F.split(F.coalesce(col, F.lit("")), ",", -1), lambda x: x != "")


def _prefix_all(prefix: Column, items: Column) -> Column:
    return F.transform(items, lambda b: F.concat(prefix, F.lit("/"), b))


def _product(*arrays: Column) -> Column:
    """'/'-joined combinations of the items of several arrays."""
    out = arrays[0]
    for nxt in arrays[1:]:
        out = F.flatten(F.transform(out, lambda a: _prefix_all(a, nxt)))
    return out


def policy_grants(policies: DataFrame) -> DataFrame:
    """One row per policy, resource, principal and permission (repeats collapsed)."""
    service = F.lower("repositoryType")
    resources = (
        F.when(service == "hdfs", _items(F.col("resourceName")))
         .when(service == "hive", F.concat(
             _product(_items(F.col("databases")), _items(F.col("tables")),
                      _items(F.col("columns"))),
             _product(_items(F.col("databases")), _items(F.col("udfs")))))
         .when(service == "hbase", _product(_items(F.col("tables")),
                                            _items(F.col("columnFamilies")),
                                            _items(F.col("columns"))))
         .when(service == "knox", _product(_items(F.col("topologies")),
                                           _items(F.col("services"))))
         .otherwise(F.array().cast("array<string>")))
    per_resource = policies.select("*", F.explode(resources).alias("resource"))
    base = per_resource.select(
        F.col("policyName").alias("policy_name"), service.alias("service"), "resource",
        F.explode("permMapList").alias("pm"),
        F.col("isEnabled").alias("enabled"),
        F.coalesce("isAuditEnabled", F.lit(True)).alias("audited"),
        F.coalesce("isRecursive", F.lit(False)).alias("recursive"))
    principals = F.concat(
        F.transform(F.coalesce("pm.userList", F.array().cast("array<string>")),
                    lambda u: F.struct(F.lit("user").alias("t"), u.alias("p"))),
        F.transform(F.coalesce("pm.groupList", F.array().cast("array<string>")),
                    lambda g: F.struct(F.lit("group").alias("t"), g.alias("p"))))
    per_principal = base.select("*", F.explode(principals).alias("who"))
    grants = per_principal.select(
        "policy_name", "service", "resource", "who",
        F.explode(F.coalesce("pm.permList", F.array().cast("array<string>"))).alias("permission"),
        "enabled", "audited", "recursive")
    return grants.select(
        "policy_name", "service", "resource", F.col("who.t").alias("principal_type"),
        F.col("who.p").alias("principal"), "permission", "enabled", "audited",
        "recursive").distinct()


def _like_pattern(resource: Column) -> Column:
    """The grant resource as a LIKE pattern: '*' matches any run, other text literally."""
    escaped = F.regexp_replace(resource, "([\\\\%_])", "\\\\$1")
    return F.regexp_replace(escaped, "\\*", "%")


def _resource_matches() -> Column:
    """Path rules for 'hdfs', part-wise object rules for every other service."""
    r, g = F.col("resource"), F.col("pattern")
    path = ((r == g) | (g.contains("*") & F.expr("resource LIKE like"))
            | (F.col("recursive") & ((g == "/") | r.startswith(F.concat(g, F.lit("/"))))))
    parts = [F.size(F.split(c, "/", -1)) for c in (r, g)]
    return F.when(F.col("service") == "hdfs", path).otherwise(
        (parts[0] == parts[1]) & F.expr("resource LIKE like"))


def matching_patterns(resources: DataFrame, grants: DataFrame) -> DataFrame:
    """``service, resource, pattern, recursive``: the grant patterns that cover each resource."""
    pattern = F.col("pattern")
    branch = (F.when(pattern.contains("*"), F.regexp_replace(
                  F.substring_index(pattern, "*", 1), "/?[^/]*$", ""))
              .when(F.col("recursive") & (pattern == "/"), "").otherwise(pattern))
    index = (grants.select("service", F.col("resource").alias("pattern"), "recursive").distinct()
             .select("*", branch.alias("branch"), _like_pattern(pattern).alias("like")))
    depth = F.size(F.split("resource", "/", -1))
    leading = F.transform(F.sequence(F.lit(1), depth),
                          lambda n: F.call_function("substring_index", "resource", F.lit("/"), n))
    probes = resources.select("service", "resource").distinct().select(
        "*", F.explode(F.array_distinct(F.concat(F.array(F.lit("")), leading))).alias("branch"))
    return (probes.join(index, ["service", "branch"]).where(_resource_matches())
            .select("service", "resource", "pattern", "recursive"))


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request id (retries repeat a request identically)."""
    return requests.dropDuplicates(["request_id"])


def user_principals(users: DataFrame, memberships: DataFrame) -> DataFrame:
    """``user_name, principal_type, principal``: each user, their groups, and 'public'."""
    def principal(kind: str, name: Column) -> Column:
        return F.struct(F.lit(kind).alias("principal_type"), name.alias("principal"))

    own = users.select("user_name", F.inline(F.array(
        principal("user", F.col("user_name")), principal("group", F.lit(PUBLIC_GROUP)))))
    groups = memberships.select("user_name", F.lit("group").alias("principal_type"),
                                F.col("group_name").alias("principal"))
    return own.unionByName(groups).distinct().where(F.col("user_name").isNotNull())


def used_grants(asked: DataFrame, grants: DataFrame, memberships: DataFrame) -> DataFrame:
    """The rows of ``asked`` with every grant that allows them (none for those denied).

    ``asked`` has the columns ``QUESTION``, its permissions in lower case.  Adds ``policy_name,
    pattern, recursive, principal_type, principal, granted``.
    """
    held = grants.select("policy_name", "service", F.col("resource").alias("pattern"), "recursive",
                         "principal_type", "principal", F.col("permission").alias("granted"),
                         F.lower("permission").alias("covers"))
    users = asked.select("user_name").distinct()
    covers = F.explode(F.array_distinct(F.array("permission", F.lit("all")))).alias("covers")
    return (asked.select("*", covers).join(matching_patterns(asked, grants), ["service", "resource"])
            .join(user_principals(users, memberships), "user_name")
            .join(held, ["service", "pattern", "recursive", "principal_type", "principal", "covers"])
            .drop("covers"))


def _asked(requests: DataFrame) -> DataFrame:
    """``requests`` once each, with their permission in lower case."""
    return distinct_requests(requests).withColumn("permission", F.lower("permission"))


def decide(requests: DataFrame, grants: DataFrame, memberships: DataFrame) -> DataFrame:
    """``(request_id, allowed, policy)`` for every distinct request.

    ``policy`` is the smallest matching policy name (byte order), NULL when denied.  The answers
    are stored, which lets the last join split the requests that ask for the same.
    """
    asked = _asked(requests).select("request_id", *QUESTION)
    answers = stored(used_grants(asked.select(*QUESTION).distinct(), grants.where("enabled"),
                                 memberships)
                     .groupBy(*QUESTION).agg(F.min("policy_name").alias("policy")), "answers")
    return asked.join(answers, QUESTION, "left").select(
        "request_id", F.col("policy").isNotNull().alias("allowed"), "policy")


def audited_requests(requests: DataFrame, grants: DataFrame) -> DataFrame:
    """Distinct requests whose resource is covered by an enabled, audited policy."""
    reqs = distinct_requests(requests)
    covered = stored(matching_patterns(reqs, grants.where("enabled AND audited"))
                     .select("service", "resource").distinct(), "audited-resources")
    return reqs.join(covered, ["service", "resource"], "left_semi")


def grant_usage(requests: DataFrame, grants: DataFrame, memberships: DataFrame) -> DataFrame:
    """Every enabled grant with the number of distinct requests it allows and the latest of them.

    Grants that differ only in reaching into subfolders are one.  A request counts for every
    grant that would be enough for it.
    """
    asked = (_asked(requests).groupBy(*QUESTION)
             .agg(F.count(F.lit(1)).alias("requests"), F.max("requested_at").alias("last_used")))
    active = grants.where("enabled")
    used = (used_grants(asked, active, memberships)
            .select("policy_name", "service", F.col("pattern").alias("resource"), "principal_type",
                    "principal", F.col("granted").alias("permission"), "requests", "last_used",
                    F.struct("resource", "user_name", "permission").alias("question"))
            .distinct().groupBy(*GRANT)
            .agg(F.sum("requests").alias("requests"), F.max("last_used").alias("last_used")))
    return active.select(*GRANT).distinct().join(used, GRANT, "left").select(
        *GRANT, F.coalesce("requests", F.lit(0)).alias("requests"), "last_used")


def activation_impact(requests: DataFrame, grants: DataFrame, memberships: DataFrame) -> DataFrame:
    """What each disabled policy would open: requests denied today, and their users.

    One row per policy and service with a grant that is not enabled; each is judged alone.
    """
    reqs = _asked(requests)
    denied = reqs.join(decide(requests, grants, memberships).where("NOT allowed"), "request_id",
                       "left_semi")
    asked = denied.groupBy(*QUESTION).agg(F.count(F.lit(1)).alias("requests"))
    policy, disabled = ["policy_name", "service"], grants.where("NOT enabled")
    opened = (used_grants(asked, disabled, memberships)
              .select(*policy, "resource", "user_name", "permission", "requests").distinct()
              .groupBy(*policy, "user_name").agg(F.sum("requests").alias("requests"))
              .groupBy(*policy).agg(F.sum("requests").alias("opened_requests"),
                                    F.count(F.lit(1)).alias("opened_users")))
    return disabled.select(*policy).distinct().join(opened, policy, "left").select(
        *policy, *[F.coalesce(c, F.lit(0)).alias(c) for c in ("opened_requests", "opened_users")])


def access_summary(requests: DataFrame, decisions: DataFrame) -> DataFrame:
    """Allowed and denied counts per user (NULL user kept) and service."""
    reqs = distinct_requests(requests).select("request_id", "user_name", "service")
    joined = reqs.join(decisions, "request_id")
    return joined.groupBy("user_name", "service").agg(
        F.count_if(F.col("allowed")).alias("allowed"),
        F.count_if(~F.col("allowed")).alias("denied"))


def denied_hotspots(requests: DataFrame, decisions: DataFrame) -> DataFrame:
    """Resources with denied requests, ranked within their service and permission.

    Repeated requests count once.  The rank comes from the distinct numbers of denials, a much
    shorter list than the resources.
    """
    per = ["service", "permission"]
    once = requests.dropDuplicates(["request_id"]).select(
        "request_id", "service", F.lower("permission").alias("permission"), "resource")
    counts = (once.join(decisions.select("request_id", "allowed"), "request_id")
              .groupBy(*per, "resource")
              .agg(F.count_if(~F.col("allowed")).alias("denied"),
                   F.count(F.lit(1)).alias("requests")).where("denied > 0"))
    more = Window.partitionBy(*per).orderBy(F.desc("denied")).rowsBetween(
        Window.unboundedPreceding, -1)
    ranks = counts.groupBy(*per, "denied").agg(F.count(F.lit(1)).alias("n")).select(
        *per, "denied", (F.coalesce(F.sum("n").over(more), F.lit(0)) + 1).alias("hotspot_rank"))
    return counts.join(ranks, [*per, "denied"]).select(
        *per, "resource", "denied", "requests", "hotspot_rank")
