"""Prefix trie of conversations, with subtree figures read off its Euler tour.

A node is a distinct sequence of first turns.  It is named by the smallest
conversation that starts with it and by its depth; the nodes named after one
conversation form a downward path.  The tour enters and leaves every node once.
Along a path it runs without a break until a branch hangs on it, so the list that
has to be ranked holds two runs of arcs per path instead of two arcs per node.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketpulse.llm.common import staged

BLOCK = 4096  # rows of one order that a task takes at once


def running(rows: DataFrame, group: list[str], order: str, totals: dict[str, Column], add=F.sum) -> DataFrame:
    """Adds running totals along the whole-number column ``order`` within each ``group``.

    A group is cut into blocks of ``order``.  Every block starts with a row that
    holds the total of the blocks before it, so no task needs a whole group.
    """
    rows = rows.withColumn("block", F.floor(F.coalesce(F.col(order), F.lit(-1)) / BLOCK)).withColumns(totals)
    earlier = Window.partitionBy(*group).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*group, "block").agg(*[add(t).alias(t) for t in totals])
    before = blocks.select(*group, "block", F.lit(True).alias("before"), *[add(t).over(earlier).alias(t) for t in totals])
    both = rows.withColumn("before", F.lit(False)).unionByName(
        before.where(F.col(next(iter(totals))).isNotNull()), allowMissingColumns=True)
    ties = [c for c in rows.columns if c not in (*group, "block", order, *totals)]
    within = (Window.partitionBy(*group, "block").orderBy(F.desc("before"), F.asc_nulls_first(order), *ties)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return both.withColumns({t: add(t).over(within) for t in totals}).where("not before").drop("before", "block")


def numbered_turns(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """Every turn as ``conv``, ``depth`` (1 for the first), ``content`` and ``size``.

    ``content`` is a 128-bit digest of role and text, so texts are read once and
    never moved; ``size`` counts the text's UTF-8 bytes.  Turns are in the order of
    ``turn``, null first and equal ones by digest.  A null role or text counts as
    empty.  Turns without a conversation are left out.
    """
    who, what = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    rows = turns.where(F.col(conversation).isNotNull()).select(
        F.col(conversation).alias("conv"), F.col(turn).alias("turn"),
        F.unhex(F.md5(F.concat_ws(":", F.octet_length(who), who, what))).alias("content"),
        F.octet_length(what).cast("bigint").alias("size"))
    return running(staged(rows, "turns"), ["conv"], "turn", {"depth": F.lit(1)}).drop("turn")


def with_prefixes(turns: DataFrame) -> DataFrame:
    """Adds keys of the turns up to each one (``k1``, ``k2``) and before it (``p1``, ``p2``), and rows of depth 0.

    A key combines hashes of depth and content with exclusive or, which can be
    carried over blocks.  128 bits keep different prefixes apart.
    """
    own = turns.where("depth > 0").withColumns({"o1": F.xxhash64("depth", "content"),
                                               "o2": F.xxhash64("content", "size", "depth")})
    keyed = running(own, ["conv"], "depth", {"k1": F.col("o1"), "k2": F.col("o2")}, F.bit_xor)
    zero = F.lit(0).cast("bigint")
    root = turns.select("conv").distinct().select(
        "conv", zero.alias("depth"), zero.alias("size"), *[zero.alias(c) for c in ("k1", "k2", "p1", "p2")])
    return root.unionByName(keyed.select("conv", "depth", "size", "k1", "k2", F.expr("k1 ^ o1 as p1"), F.expr("k2 ^ o2 as p2")))


def next_branches(paths: DataFrame) -> DataFrame:
    """Adds ``then``: the branch that follows on the same parent path, deepest first; null behind the last.

    Branches are ordered in ranges, each of which also sees the first branch of
    the range behind it, so the branches of a busy node may spread over many tasks.
    """
    place = F.struct("parent", (-F.col("top")).alias("rise"), "path")
    ranges = staged(paths.where("top > 0").withColumn("place", place).repartitionByRange("place")
                    .withColumn("part", F.spark_partition_id()), "branches")
    firsts = ranges.groupBy("part").agg(F.min("place").alias("place"))  # one row per range
    borrowed = firsts.select(F.lag("part").over(Window.orderBy("part")).alias("part"), "place").where("part is not null")
    both = ranges.unionByName(borrowed, allowMissingColumns=True)
    follower = F.lead("place").over(Window.partitionBy("part").orderBy("place", F.asc_nulls_last("path")))
    return (both.withColumn("then", follower).where("path is not null")
            .withColumn("then", F.when(F.col("then.parent") == F.col("parent"), F.col("then"))).drop("place", "part"))


def tour_runs(paths: DataFrame) -> DataFrame:
    """The tour as a linked list of runs.

    The run (``path``, ``back`` false) enters the whole path and leaves its lowest
    nodes, up to the first one with a branch.  The run (``path``, ``back`` true)
    follows the path's own visit: it leaves nodes of the parent path up to the next
    branch.  ``owner`` is the path left, from depth ``low`` up to ``high``.
    """
    branches = next_branches(paths)
    first = branches.groupBy(F.col("parent").alias("path")).agg(F.min(F.struct((-F.col("top")).alias("rise"), "path")).alias("first"))
    down = paths.join(first, "path", "left").select(
        "path", F.lit(False).alias("back"), F.col("path").alias("owner"), (F.col("bottom") - F.col("top") + 1).alias("enters"),
        F.col("bottom").alias("low"), F.coalesce(-F.col("first.rise"), "top").alias("high"),
        F.coalesce("first.path", F.when(F.col("top") > 0, F.col("path"))).alias("next_path"),
        F.col("first").isNull().alias("next_back"))
    parents = paths.select(F.col("path").alias("parent"), F.col("top").alias("parent_top"))
    up = branches.join(parents, "parent").select(
        "path", F.lit(True).alias("back"), F.col("parent").alias("owner"), F.lit(0).cast("bigint").alias("enters"),
        (F.col("top") - 1).alias("low"), F.coalesce(-F.col("then.rise"), "parent_top").alias("high"),
        F.coalesce("then.path", F.when(F.col("parent_top") > 0, F.col("parent"))).alias("next_path"),
        F.col("then").isNull().alias("next_back"))
    return down.unionByName(up)


def ranked(runs: DataFrame) -> DataFrame:
    """Adds ``rest``: the arcs from each run's start to the end of the tour.

    Every round a run adds what its successor knows and points to the successor's
    successor, so the distance doubles.  No two runs share a successor, so no join
    key is hot.
    """
    length = F.col("enters") + F.col("low") - F.col("high") + 1
    state = staged(runs.select("path", "back", "next_path", "next_back", length.alias("rest")), "tour")
    while not state.where("next_path is not null").isEmpty():
        ahead = state.select(F.col("path").alias("next_path"), F.col("back").alias("next_back"),
                             F.col("next_path").alias("then_path"), F.col("next_back").alias("then_back"), F.col("rest").alias("more"))
        moved = state.where("next_path is not null").join(ahead, ["next_path", "next_back"]).select(
            "path", "back", F.col("then_path").alias("next_path"), F.col("then_back").alias("next_back"),
            (F.col("rest") + F.col("more")).alias("rest"))
        state = staged(moved.unionByName(state.where("next_path is null")), "tour")
    return runs.join(state.select("path", "back", "rest"), ["path", "back"])


def prefix_trie(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes of the trie of all conversations, and the node at which each conversation ends.

    ``turns`` is as from :func:`numbered_turns`; depths run from 1 without gaps, and a
    row of depth 0 stands for a conversation without turns.  Nodes have ``path`` (the
    smallest conversation with this beginning), ``depth``, ``parent`` (the parent
    node's ``path``), ``n_convs``, ``n_children``, ``n_leaves`` and ``saved``: bytes
    of turns that need not be stored again, over the whole subtree.  Ends have
    ``conv``, ``path`` and ``depth``.  No conversations give no nodes, not even a root.
    """
    rows = staged(with_prefixes(turns), "prefixes")
    nodes = staged(rows.groupBy("depth", "k1", "k2").agg(
        F.min("conv").alias("path"), F.count("*").alias("n_convs"), F.max("size").alias("size"),
        F.max("p1").alias("p1"), F.max("p2").alias("p2")), "trie-nodes")
    last = rows.groupBy("conv").agg(F.max(F.struct("depth", "k1", "k2")).alias("last")).select("conv", "last.*")
    ends = last.join(nodes.select("depth", "k1", "k2", "path"), ["depth", "k1", "k2"]).select("conv", "path", "depth")

    above = nodes.select((F.col("depth") + 1).alias("top"), F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("path").alias("parent"))
    paths = staged(nodes.groupBy("path").agg(
        F.min("depth").alias("top"), F.max("depth").alias("bottom"), F.min_by(F.struct("p1", "p2"), "depth").alias("p"))
        .select("path", "top", "bottom", "p.*").join(above, ["top", "p1", "p2"], "left")
        .select("path", "top", "bottom", "parent"), "trie-paths")

    runs = staged(tour_runs(paths), "tour-runs")
    runs = staged(ranked(runs), "tour-ranks")
    arcs = 2 * nodes.count()
    start = F.lit(arcs) - F.col("rest")
    down = runs.where("not back").select("path", start.alias("start"), (F.col("high") > F.col("low")).alias("branched"))
    zero = F.lit(0).cast("bigint")
    entered = nodes.join(paths.join(down, "path"), "path").select(
        "path", "depth", (F.col("start") + F.col("depth") - F.col("top")).alias("at"),
        F.when((F.col("depth") == F.col("bottom")) & ~F.col("branched"), 1).otherwise(0).cast("bigint").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved"), F.lit(True).alias("enter"),
        F.when(F.col("depth") > F.col("top"), F.col("path")).otherwise(F.col("parent")).alias("parent"),
        "n_convs", (F.col("depth") < F.col("bottom")).cast("bigint").alias("children"))
    left = runs.where("low >= high").select(
        F.col("owner").alias("path"), F.explode(F.sequence("low", "high", F.lit(-1))).alias("depth"),
        (start + F.col("enters") + F.col("low")).alias("at")).select(
        "path", "depth", (F.col("at") - F.col("depth")).alias("at"), zero.alias("leaves"), zero.alias("saved"), F.lit(False).alias("enter"))
    tour = staged(entered.unionByName(left, allowMissingColumns=True), "tour-arcs")

    summed = running(tour, [], "at", {"leaves_to": F.col("leaves"), "saved_to": F.col("saved")})
    hung = paths.where("top > 0").select(F.col("parent").alias("path"), (F.col("top") - 1).alias("depth"), F.lit(1).alias("children"))

    def below(total: str, own: str) -> Column:
        """The total at the exit arc without the total before the enter arc."""
        return F.sum(F.when(F.col("enter"), F.col(own) - F.col(total)).otherwise(F.col(total)))

    figures = summed.unionByName(hung, allowMissingColumns=True).groupBy("path", "depth").agg(
        F.max("parent").alias("parent"), F.max("n_convs").alias("n_convs"), F.sum("children").alias("n_children"),
        below("leaves_to", "leaves").alias("n_leaves"), below("saved_to", "saved").alias("saved"))
    return figures, ends
