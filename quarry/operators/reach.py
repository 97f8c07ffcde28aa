"""Breadth-first reachability over a bipartite (group, member) edge table.

Used for fewest-transfers journeys: members are stops, groups are services.
Each round is a pair of semi/anti joins on the edge table; the reached set
and used groups are checkpointed to the shared folder every round so the
plan stays short. The number of rounds is the graph's radius from the
origin, and only the size of the new frontier is looked at on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fewest_groups(edges: DataFrame, group: Sequence[str], member: str, origin) -> DataFrame:
    """(member, hops): the least number of groups needed to go from ``origin`` to each member.

    Riding one group moves between any two of its members. The origin has 0
    when it belongs to a group; otherwise the result is empty.
    """
    group = list(group)
    edges = edges.select(*group, member).distinct().checkpoint(eager=True)
    reached = edges.where(F.col(member) == origin).select(member).distinct().withColumn("hops", F.lit(0))
    reached = reached.checkpoint(eager=True)
    frontier = reached.select(member)
    used = edges.limit(0).select(*group)
    hops = 0
    while True:
        new_groups = (edges.join(frontier, member, "left_semi").select(*group).distinct()
                      .join(used, group, "left_anti")).checkpoint(eager=True)
        if new_groups.isEmpty():
            break
        hops += 1
        used = used.unionByName(new_groups).checkpoint(eager=True)
        new_members = (edges.join(new_groups, group, "left_semi").select(member).distinct()
                       .join(reached.select(member), member, "left_anti")).checkpoint(eager=True)
        if new_members.isEmpty():
            break
        reached = reached.unionByName(new_members.withColumn("hops", F.lit(hops))).checkpoint(eager=True)
        frontier = new_members
    return reached.select(member, F.col("hops").cast("int"))
