"""Distances in the graph that shared groups form between members."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import materialize, new_work_dir


def store_in_buckets(df: DataFrame, key: str) -> str:
    """Store ``df`` as a table bucketed by ``key`` and return its name; joins on ``key`` then leave its rows in place."""
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"links_{uuid.uuid4().hex[:12]}"
    df.repartition(buckets, key).write.bucketBy(buckets, key).option("path", new_work_dir(spark, "links")).saveAsTable(name)
    return name


def shared_group_distances(memberships: DataFrame, member: str, group: str, start: str) -> DataFrame:
    """The fewest steps between ``start`` and every member, a step leading to all who share a group.

    ``memberships`` holds one row per member and group; repeated rows change nothing.
    The search goes from members to their groups and back, breadth first: a group is
    entered once, from the first members that reach it, and never expanded into pairs.
    So a group or member with very many links costs no more than its rows. The links are
    stored by member and by group, so a step shuffles only what it reaches. Output:
    ``member`` and ``distance``, NULL for members that no chain reaches.
    """
    spark = memberships.sparkSession
    links = memberships.select(F.col(member).alias("member"), F.col(group).alias("group"))
    everyone = links.select("member").dropna().distinct()
    newest = materialize(everyone.where(F.col("member") == start).withColumn("distance", F.lit(0)))
    found, entered, step = newest, None, 0
    tables = [store_in_buckets(links.dropna(), key) for key in ("member", "group")]
    by_member, by_group = map(spark.table, tables)
    try:
        while not newest.isEmpty():
            step += 1
            # Members of one group are at most a step apart, so what is met again was met in the last step.
            groups = by_member.join(newest.select("member").hint("shuffle_hash"), "member", "left_semi").select("group").distinct()
            entered = materialize(groups if entered is None else groups.join(entered, "group", "left_anti"))
            near = by_group.join(entered.hint("shuffle_hash"), "group", "left_semi").select("member").distinct()
            newest = materialize(near.join(newest, "member", "left_anti").withColumn("distance", F.lit(step)))
            found = found.union(newest)
    finally:
        for name in tables:
            spark.sql(f"DROP TABLE {name}")  # only the names: the rows lie in the work folder
    return everyone.join(found, "member", "left").select(F.col("member").alias(member), "distance")
