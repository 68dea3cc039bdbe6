"""Policy flattening and allow/deny rules on hand-made policies and requests."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import Counter

import pytest

from quarry.operators import access
from quarry.plans import access_jobs, warehouse_jobs, wide_jobs
from quarry.sources.policies import parse_policies
from tests.conftest import data_root

# Made-up policy documents for the test.
POLICIES = [
    {"policyName": "p-rec", "resourceName": "/a,/data/x*", "repositoryType": "HDFS",
     "permMapList": [{"groupList": ["G"], "permList": ["Read"]}], "isEnabled": True,
     "isRecursive": True},
    {"policyName": "p-all", "resourceName": "/b", "repositoryType": "HDFS",
     "permMapList": [{"userList": ["u2"], "groupList": [], "permList": ["All"]}],
     "isEnabled": True, "isAuditEnabled": False},
    {"policyName": "p-off", "resourceName": "/", "repositoryType": "HDFS",
     "permMapList": [{"groupList": ["public"], "permList": ["Read"]}], "isEnabled": False,
     "isRecursive": True},
    {"policyName": "h-tab", "repositoryType": "Hive", "databases": "db", "tables": "t*",
     "columns": "c1,c2", "udfs": "fn", "permMapList": [{"groupList": ["public"],
                                                        "permList": ["Select"]}],
     "isEnabled": True},
]
MEMBERS = [("u1", "G"), ("u1", "G")]
# Made-up requests: id, user, service, resource, permission.
REQUESTS = [
    (1, "u1", "hdfs", "/a", "read"),          # exact, via group
    (2, "u1", "hdfs", "/a/b/c", "READ"),      # recursive below /a
    (3, "u1", "hdfs", "/ab", "read"),         # not below /a
    (4, "u1", "hdfs", "/data/x1/y", "read"),  # wildcard crosses '/'
    (5, "u2", "hdfs", "/b", "write"),         # All covers write
    (6, "u2", "hdfs", "/b/c", "write"),       # /b is not recursive
    (7, None, "hdfs", "/a", "read"),          # no user
    (8, "u3", "hdfs", "/z", "read"),          # only a disabled policy would match
    (9, "u3", "hive", "db/t1/c1", "select"),  # public grant, wildcard table
    (10, "u3", "hive", "db/t1", "select"),    # wrong number of parts
    (11, "u3", "hive", "db/fn", "select"),    # function grant
    (12, "u3", "hive", "db/t1/c3", "select"),
    (1, "u1", "hdfs", "/a", "read"),          # retry of request 1
]


def frames(spark):
    docs = spark.createDataFrame([(f"d{i}", json.dumps(p)) for i, p in enumerate(POLICIES)],
                                 "doc_name string, body string")
    grants = access.policy_grants(parse_policies(docs))
    members = spark.createDataFrame(MEMBERS, "user_name string, group_name string")
    now = dt.datetime(2031, 1, 1)
    reqs = spark.createDataFrame([(i, now, u, s, r, p) for i, u, s, r, p in REQUESTS],
                                 "request_id long, requested_at timestamp, user_name string, "
                                 "service string, resource string, permission string")
    return grants, members, reqs


def test_grants(spark):
    grants, _, _ = frames(spark)
    hive = {r.resource for r in grants.where("service = 'hive'").collect()}
    assert hive == {"db/t*/c1", "db/t*/c2", "db/fn"}
    rows = grants.where("policy_name = 'p-all'").collect()
    assert [(r.principal_type, r.principal, r.audited, r.recursive) for r in rows] == [
        ("user", "u2", False, False)]


def test_decisions(spark):
    grants, members, reqs = frames(spark)
    got = {r.request_id: (r.allowed, r.policy)
           for r in access.decide(reqs, grants, members).collect()}
    assert got == {1: (True, "p-rec"), 2: (True, "p-rec"), 3: (False, None),
                   4: (True, "p-rec"), 5: (True, "p-all"), 6: (False, None),
                   7: (False, None), 8: (False, None), 9: (True, "h-tab"),
                   10: (False, None), 11: (True, "h-tab"), 12: (False, None)}


def test_audit_and_summary(spark):
    grants, members, reqs = frames(spark)
    audited = {r.request_id for r in access.audited_requests(reqs, grants).collect()}
    assert audited == {1, 2, 4, 7, 9, 11}
    decisions = access.decide(reqs, grants, members)
    summary = {(r.user_name, r.service): (r.allowed, r.denied)
               for r in access.access_summary(reqs, decisions).collect()}
    assert summary[("u1", "hdfs")] == (3, 1)
    assert summary[(None, "hdfs")] == (0, 1)


def test_denied_hotspots_add_up_to_the_summary(spark):
    data = f"{data_root()}/sf0.01"
    rows = access_jobs.access_denied_hotspots(spark, data).collect()
    denied = access_jobs.access_summary(spark, data).agg({"denied": "sum"}).first()[0]
    assert sum(r.denied for r in rows) == denied and rows
    for r in rows[:50]:
        assert r.hotspot_rank == 1 + sum((o.service, o.permission) == (r.service, r.permission)
                                         and o.denied > r.denied for o in rows)


def like(pattern, text):
    return re.fullmatch(".*".join(map(re.escape, pattern.split("*"))), text, re.S) is not None


def covers(g, service, resource):
    if service == "hdfs":
        return (g.resource == resource or ("*" in g.resource and like(g.resource, resource))
                or (g.recursive and (g.resource == "/" or resource.startswith(g.resource + "/"))))
    a, b = g.resource.split("/"), resource.split("/")
    return len(a) == len(b) and all(map(like, a, b))


def allows(g, groups, service, resource, user, permission):
    return (g.service == service and g.permission.lower() in (permission.lower(), "all")
            and (g.principal == user if g.principal_type == "user"
                 else g.principal in {"public", *groups.get(user, ())}) and user is not None
            and covers(g, service, resource))


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark):
    """Data folder, all grants, groups of each user, and the distinct requests."""
    data = f"{data_root()}/{request.param}"
    groups, requests = {}, {}
    for m in spark.read.parquet(f"{data}/memberships.parquet").collect():
        groups.setdefault(m.user_name, set()).add(m.group_name)
    for r in spark.read.parquet(f"{data}/access_requests.parquet").collect():
        requests[r.request_id] = r
    return data, access_jobs.policy_grants(spark, data).collect(), groups, requests


def question(r):
    return r.service, r.resource, r.user_name, r.permission


def test_requests_against_every_grant(spark, tables):
    data, grants, groups, requests = tables
    allowed = {i: {g for g in grants if g.enabled and allows(g, groups, *question(r))}
               for i, r in requests.items()}
    decided = [r for job in (access_jobs.decide_path_access, access_jobs.decide_object_access)
               for r in job(spark, data).collect()]
    assert {r.request_id: r.policy for r in decided} == {
        i: min((g.policy_name for g in gs), default=None, key=str.encode)
        for i, gs in allowed.items()}
    audited = {r.request_id: r.allowed for r in access_jobs.access_audit(spark, data).collect()}
    assert audited == {i: bool(allowed[i]) for i, r in requests.items() if any(
        g.enabled and g.audited and g.service == r.service and covers(g, r.service, r.resource)
        for g in grants)}
    usage = {tuple(g)[:6]: set() for g in grants if g.enabled}
    for i, gs in allowed.items():
        for g in gs:
            usage[tuple(g)[:6]].add((requests[i].requested_at, i))
    found = access_jobs.grant_usage(spark, data).collect()
    assert {tuple(r)[:6]: tuple(r)[6:] for r in found} == {
        k: (len(v), max(v)[0] if v else None) for k, v in usage.items()}
    opened = {(g.policy_name, g.service): set() for g in grants if not g.enabled}
    for g in grants:
        if not g.enabled:
            opened[g.policy_name, g.service] |= {i for i, r in requests.items() if not allowed[i]
                                                 and allows(g, groups, *question(r))}
    found = access_jobs.policy_activation_impact(spark, data).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == {
        k: (len(v), len({requests[i].user_name for i in v})) for k, v in opened.items()}


def test_tables_and_cells_as_every_user(spark, tables):
    data, grants, groups, _ = tables
    active = [g for g in grants if g.enabled]

    def may(user, service, resource, permission):
        return any(allows(g, groups, service, resource, user, permission) for g in active)

    expected = {}
    for name, rows in warehouse_jobs.table_rows(spark, data).items():
        size = rows.count()
        for user in groups:
            denied = [c for c in rows.columns if not may(user, "hive", f"xademo/{name}/{c}", "select")]
            expected[user, name] = (not denied, denied, 0 if denied else size)
    found = access_jobs.select_all_as_users(spark, data).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == expected and len(found) == len(expected)

    cells = wide_jobs.wide_put(spark, data).drop("version").collect()
    expected = Counter((u, *c) for u in groups for c in cells if may(
        u, "hbase", f"{c.table_name}/{c.family}/{c.qualifier}", "read"))
    assert Counter(map(tuple, access_jobs.wide_scan_as_users(spark, data).collect())) == expected


def test_patterns_with_odd_places_of_wildcards(spark):
    # Made-up grants; each meets every resource.
    patterns = ["/", "/*", "*", "/a", "/a/", "/a*/b", "/a/*", "*/b", "/a_b", "a/b", "", "/a//b", "/%"]
    resources = ["/", "", "/a", "/a/", "/a/b", "/a*/b/c", "/axb", "/a_b", "a/b", "/a//b", "/ab/c/b", "x"]
    grants = [("p", s, g, "group", "public", "Read", True, True, r) for g in patterns
              for s in ("hdfs", "knox") for r in (True, False)]
    frame = spark.createDataFrame(grants, "policy_name string, service string, resource string, "
                                          "principal_type string, principal string, permission string, "
                                          "enabled boolean, audited boolean, recursive boolean")
    asked = spark.createDataFrame([(s, r) for s in ("hdfs", "knox") for r in resources],
                                  "service string, resource string")
    found = Counter(map(tuple, access.matching_patterns(asked, frame).collect()))
    assert found == Counter((g.service, r, g.resource, g.recursive) for g in frame.collect()
                            for r in resources if covers(g, g.service, r))


def test_selection_is_recorded_and_denied_as_a_whole(spark, scratch_dir):
    data = f"{data_root()}/sf0.001"
    rows = access_jobs.run_select_as_user(spark, data, scratch_dir)
    assert rows.columns == ["phone_number", "plan"]
    decided = {r.resource: r.allowed for r in spark.read.parquet(f"{scratch_dir}/decisions").collect()}
    assert set(decided) == {"xademo/customer_details/phone_number", "xademo/customer_details/plan"}
    assert (rows.count() > 0) == all(decided.values())
    assert access_jobs.select_as_user(spark, data, "nobody", ["imei"]).count() == 0


def test_grants_table_is_written(spark, scratch_dir):
    data = f"{data_root()}/sf0.001"
    for _ in range(2):  # a second run replaces the table
        found = access_jobs.policy_grants(spark, data, f"{scratch_dir}/grants")
    assert found.count() == found.distinct().count() == spark.read.parquet(
        f"{scratch_dir}/grants").count() > 0
