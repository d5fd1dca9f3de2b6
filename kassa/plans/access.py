"""Access review: who holds which privilege, directly or through nested roles.

Grant and revoke records are reduced to the latest record per
(grantee, kind, granted, object); a record holds when it is a grant.  Role
membership is closed transitively with a semi-naive iteration: each round
joins only the pairs discovered in the previous round to the membership
edges, so the number of rounds is the depth of the role graph, cycles
included.  The report enforces nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.operators.relational import latest_per_key
from kassa.session import checkpointed
from kassa.sources.tables import read_table


def held_records(grants: DataFrame) -> DataFrame:
    """Latest record per (grantee, kind, granted, object) that is a grant; names lower-cased."""
    norm = grants.select(
        F.lower("grantee").alias("grantee"), "kind", F.lower("granted").alias("granted"),
        F.lower("object_name").alias("object_name"), "action", "recorded_at", "record_id")
    latest = latest_per_key(norm, ["grantee", "kind", "granted", "object_name"], ["recorded_at", "record_id"])
    return latest.filter(F.col("action") == "grant")


def role_closure(edges: DataFrame) -> DataFrame:
    """All (member, role) pairs reachable through one or more membership edges."""
    edges = edges.select("member", "role").distinct()
    closure = checkpointed(edges)
    delta = closure
    step = edges.select(F.col("member").alias("role"), F.col("role").alias("next_role"))
    while True:
        found = delta.join(step, "role").select("member", F.col("next_role").alias("role")).distinct()
        delta = checkpointed(found.join(closure, ["member", "role"], "left_anti"))
        if delta.limit(1).count() == 0:
            return closure
        closure = checkpointed(closure.unionByName(delta))


def privileges(grants: DataFrame) -> DataFrame:
    held = held_records(grants)
    members = held.filter(F.col("kind") == "member").select(F.col("grantee").alias("member"),
                                                            F.col("granted").alias("role"))
    direct = held.filter(F.col("kind") == "privilege").select(
        "grantee", F.upper("granted").alias("privilege"), "object_name")
    names = grants.select(F.lower("grantee").alias("grantee")).distinct()
    own = names.join(direct, "grantee")
    via = role_closure(members).join(direct.withColumnRenamed("grantee", "role"), "role").select(
        F.col("member").alias("grantee"), "privilege", "object_name")
    return own.unionByName(via).distinct()


def effective_privileges(spark: SparkSession, root: str) -> DataFrame:
    return privileges(read_table(spark, root, "access_grants"))


EFFECTIVE_PRIVILEGES_SQL = """
WITH RECURSIVE r AS (
  SELECT lower(grantee) AS g, kind, lower(granted) AS gr, lower(object_name) AS o, action,
         ROW_NUMBER() OVER (PARTITION BY lower(grantee), kind, lower(granted), lower(object_name)
                            ORDER BY recorded_at DESC, record_id DESC) AS rn
  FROM access_grants),
h AS (SELECT * FROM r WHERE rn = 1 AND action = 'grant'),
m AS (SELECT g, gr AS role FROM h WHERE kind = 'member'),
c(g, role) AS (SELECT g, role FROM m UNION SELECT c.g, m.role FROM c JOIN m ON m.g = c.role),
p AS (SELECT g, upper(gr) AS privilege, o FROM h WHERE kind = 'privilege'),
n AS (SELECT DISTINCT lower(grantee) AS g FROM access_grants)
SELECT n.g AS grantee, p.privilege, p.o AS object_name FROM n JOIN p ON p.g = n.g
UNION
SELECT c.g, p.privilege, p.o FROM c JOIN p ON p.g = c.role
"""
