"""Links between members of hash buckets, found without listing the pairs of a bucket.

Similar items share buckets, and a bucket may hold thousands of copies of one text. Here a few
leaders of each bucket are compared with all its members; what they link becomes one component.
A bucket whose members all belong to one component is finished. From the others the leaders
leave, since they have met everyone, and the rest goes on with more leaders. So every two members
of a bucket are either compared or already known to be connected, and a bucket of near copies
costs a few comparisons per member.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stridelake.llm.common import stage
from stridelake.llm.components import connected_components

FIRST_LEADERS = 8
MORE_LEADERS = 16


def link_buckets(
    members: DataFrame, confirm: Callable[[DataFrame], DataFrame], compare: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Rows (node, component) of the members linked with others.

    `members(bucket, node)` may repeat. `confirm` takes distinct pairs (a, b), a < b, and returns
    those that are really linked. A bucket's order of leaders is drawn from the nodes' hashes, the
    same in all buckets, so that buckets sharing members mostly propose the same pairs. If `compare`
    is given, it settles all buckets that two turns leave unfinished, large ones with stragglers that
    few leaders meet: it takes their members (bucket, node, component) and returns links that, with those
    of the components, connect all that is connected in each bucket.
    """
    members, labels, links, leaders = members.select("bucket", "node"), None, None, 0
    while True:
        if labels is None:
            marked = members.withColumn("component", F.col("node"))
        else:
            marked = members.join(labels, "node", "left").select(
                "bucket", "node", F.coalesce("component", "node").alias("component")
            )
        # Stored first, so that the join reads it plainly and Spark can split the members of a large bucket.
        unfinished = stage(
            marked.groupBy("bucket")
            .agg(
                F.count("*").alias("size"),
                F.min("component").alias("low"),
                F.max("component").alias("high"),
                F.min(F.struct(F.xxhash64("node"), F.col("node"))).alias("first"),
            )
            .where("low < high")
            .select("bucket", "size", F.col("first.node").alias("first"))
        )
        drawn = F.pmod(F.xxhash64("node", F.lit(leaders)), F.lit(1 << 30)) * F.col("size") < leaders * (1 << 30)
        active = stage(
            marked.join(unfinished, "bucket").select("bucket", "node", "component", ((F.col("node") == F.col("first")) | drawn).alias("leads"))
        )
        if active.isEmpty():
            break
        if compare is not None and leaders > FIRST_LEADERS:
            return connected_components(links.unionByName(stage(compare(active.select("bucket", "node", "component")))))
        lead = active.where("leads").select("bucket", F.col("node").alias("leader"), F.col("component").alias("its"))
        pairs = (
            active.join(lead, "bucket")
            .where("component <> its")
            .select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b"))
            .distinct()
        )
        found = stage(confirm(pairs).select("a", "b"))
        links = found if links is None else links.unionByName(found)
        labels = connected_components(links)
        members = active.where("NOT leads").select("bucket", "node")
        leaders = FIRST_LEADERS if not leaders else leaders * MORE_LEADERS
    if labels is None:
        return active.select("node", "component")
    return labels
