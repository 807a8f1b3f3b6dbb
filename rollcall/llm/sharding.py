"""Deal documents over shards of equal size by balanced label propagation."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollcall.llm.hot_keys import join_hot
from rollcall.session import checkpointed

BUCKETS = 4096  # parts of each size of group, in which arrivals are summed side by side
LARGE = 16      # groups above this fraction of a shard choose first


def _choice(free: list[int], turn: int) -> Column:
    """The shard a group moves to: among those with room for all of it, the one that holds most of it.

    Between equals a hash decides, in proportion to their room.
    """
    def luck(shard: int) -> Column:
        drawn = F.pmod(F.xxhash64("group", F.lit(shard), F.lit(turn)), F.lit(1 << 30)) + 1
        return F.log(drawn / float((1 << 30) + 1)) / float(free[shard])

    options = [F.when(F.col("size") <= room, F.struct(
        F.get("votes", F.lit(s)).alias("votes"), luck(s).alias("luck"), F.lit(s).alias("shard")))
        for s, room in enumerate(free) if room]
    return F.array_max(F.array(*options))["shard"]


def _arrivals(groups: DataFrame) -> DataFrame:
    """``groups`` (shard, group, size) with ``upto``: the documents that arrive in the shard up to each group, large groups first."""
    groups = groups.withColumns({"level": -F.floor(F.log2("size")).cast("int"),
                                 "bucket": F.pmod(F.xxhash64("group"), F.lit(BUCKETS)).cast("int")})
    key = ["shard", "level", "bucket"]
    earlier = Window.partitionBy("shard").orderBy("level", "bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = groups.groupBy(*key).agg(F.sum("size").alias("n")).select(
        *key, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = F.sum("size").over(Window.partitionBy(*key).orderBy("group").rowsBetween(Window.unboundedPreceding, 0))
    return (groups.withColumn("within", within).join(offsets, key)
            .withColumn("upto", F.col("before") + F.col("within")).drop("level", "bucket", "within", "before"))


def _propagated(groups: DataFrame, free: list[int]) -> tuple[list[DataFrame], DataFrame]:
    """Tables of the groups (group, shard) that found a shard, and the groups that fit into none.

    ``free`` has the room of each shard and is brought up to date. Every round
    admits at least the first arrival of a shard, so the rounds come to an end.
    """
    settled, turn = [], 0
    while any(free):
        moves = groups.withColumn("shard", _choice(free, turn))
        moves = checkpointed(_arrivals(moves.where("shard is not null")).unionByName(
            moves.where("shard is null").withColumn("upto", F.lit(None).cast("long"))))
        admitted = F.coalesce(F.col("upto") <= F.get(F.array(*map(F.lit, free)), "shard"), F.lit(False))
        taken = moves.where(admitted).groupBy("shard").agg(F.sum("size").alias("n")).collect()
        if not taken:
            break
        settled.append(moves.where(admitted).select("group", "shard"))
        groups = moves.where(~admitted).drop("shard", "upto")
        for row in taken:
            free[row.shard] -= row.n
        turn += 1
    return settled, groups


def _numbered(rows: DataFrame, by: str) -> DataFrame:
    """``rows`` with ``number``, from 0 without gaps for each value of ``by``.

    Rows are numbered within the stored partition they come from (the upper
    bits of ``row``), and the counts of earlier partitions are added.
    """
    rows = rows.withColumn("part", F.shiftrightunsigned("row", 33))
    within = Window.partitionBy(by, "part").orderBy("row")
    counts = rows.groupBy(by, "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy(by).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(by, "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return (rows.withColumn("within", F.row_number().over(within)).join(offsets, [by, "part"])
            .withColumn("number", F.col("within") - 1 + F.col("before")).drop("part", "within", "before"))


def balanced_shards(docs: DataFrame, group: str, shards: int = 8) -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (its number there, from 0 without gaps).

    The numbers of documents in the shards differ by one at most. Documents
    with equal ``group`` (a long, not null) are linked. All documents start in
    a hashed shard. In each round the linked ones move to the shard that holds
    most of their neighbours, as far as its quota admits whole groups; who
    finds it full turns to the next one, until no group fits anywhere.

    What is left are fewer groups than shards, each larger than any room left.
    They are laid over the free places one after the other, and documents
    without links, which lose nothing by a move, fill the shards up. So fewer
    groups than ``shards`` are cut, however large the table is.

    Every row counts, also repeated ones. The columns row, shard, slot and
    number of ``docs`` are replaced. An empty table stays empty.
    """
    names = [c for c in docs.columns if c not in ("row", "shard", "slot", "number")]
    rows = checkpointed(docs.select(*names, F.monotonically_increasing_id().alias("row")))
    total = rows.count()
    free = [total // shards + (s < total % shards) for s in range(shards)]
    large = free[0] // LARGE
    start = F.pmod(F.xxhash64("row"), F.lit(shards))
    groups = checkpointed(
        rows.groupBy(F.col(group).alias("group")).agg(
            F.count("*").alias("size"), F.array(*[F.count_if(start == s) for s in range(shards)]).alias("votes"))
        .where("size > 1"))
    first, left = _propagated(groups.where(F.col("size") > large), free)
    others, left = _propagated(left.unionByName(groups.where(F.col("size") <= large)), free)
    order = Window.orderBy(F.desc("size"), "group")  # over fewer groups than there are shards
    left = checkpointed(left.select("group", "size", (-F.row_number().over(order)).alias("shard")))
    over = [r["size"] for r in left.orderBy(F.desc("shard")).collect()]
    homes = reduce(DataFrame.unionByName, [*first, *others], left.select("group", "shard"))
    linked = checkpointed(join_hot(rows.select("row", F.col(group).alias("group")), homes, "group", "row")
                          .select("row", "shard"))

    # Places left: those of shard 0 first, then those of shard 1, and so on
    ends = [sum(free[:s + 1]) for s in range(shards)]
    begins = [sum(over[:i]) for i in range(len(over) + 1)]
    rest = rows.select("row").join(linked, "row", "left_anti").withColumn("shard", F.lit(-1 - len(over)))
    rest = _numbered(linked.where("shard < 0").unionByName(rest), "shard")
    place = F.col("number") + F.get(F.array(*map(F.lit, begins)), -1 - F.col("shard"))
    rest = rest.select("row", F.size(F.filter(F.array(*map(F.lit, ends)), lambda end: end <= place)).alias("shard"))
    placed = _numbered(linked.where("shard >= 0").unionByName(rest), "shard")
    return rows.join(placed, "row").select(*names, "shard", F.col("number").cast("long").alias("slot"))
