"""Bot-script paths: step transitions, depth funnels and step importance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.config import DEFAULT, ReportConfig
from chatlens.functions.classify import flow_step_count, flow_steps


def flow_step_transitions(chats: DataFrame, config: ReportConfig = DEFAULT) -> DataFrame:
    """Per client, recipe name and (from, to) step pair: how often a step is directly
    followed by another (trimmed steps, empty ones kept) and in how many chats.

    Paths are first counted per distinct (client, recipe, path), so a common path is
    cut into pairs once, however many chats took it."""
    paths = (
        chats.filter(F.col("flow").isNotNull())
        .groupBy("client_id", "recipe_name", "flow")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    steps = F.transform(flow_steps("flow", config), lambda s: F.trim(s))
    with_steps = paths.select("client_id", "recipe_name", "n", steps.alias("steps"))
    n_pairs = F.size("steps") - 1
    pairs = F.when(
        n_pairs > 0,
        F.transform(
            F.sequence(F.lit(1), n_pairs),
            lambda i: F.struct(F.element_at("steps", i).alias("a"), F.element_at("steps", i + 1).alias("b")),
        ),
    )
    # No filter on the pairs: it would be pushed below the aggregate and evaluated per
    # raw row. A path with one step has NULL pairs, which explode turns into no rows.
    with_pairs = with_steps.select("client_id", "recipe_name", "n", pairs.alias("pairs"))
    exploded = with_pairs.select(
        "client_id",
        "recipe_name",
        "n",
        "pairs",
        F.explode(F.array_distinct("pairs")).alias("p"),
    )
    per_path = exploded.select(
        "client_id",
        "recipe_name",
        F.col("p.a").alias("from_step"),
        F.col("p.b").alias("to_step"),
        "n",
        F.size(F.filter("pairs", lambda q: q == F.col("p"))).alias("occ"),
    )
    return per_path.groupBy("client_id", "recipe_name", "from_step", "to_step").agg(
        F.sum(F.col("occ") * F.col("n")).cast("bigint").alias("transitions"),
        F.sum("n").cast("bigint").alias("chats"),
    )


def flow_depth_funnel(chats: DataFrame, config: ReportConfig = DEFAULT) -> DataFrame:
    """Per client, recipe name and depth d: bot-closed chats whose path reached d
    steps and those that stopped at exactly d steps.

    Chats are counted per depth first; each depth count then fans out to the depths
    it reached (at most the path length), so the funnel needs no join or window."""
    per_depth = (
        chats.filter((F.col("closed_by") == config.bot_closer) & F.col("flow").isNotNull())
        .groupBy("client_id", "recipe_name", flow_step_count("flow", config).alias("depth"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    fanned = per_depth.select(
        "client_id", "recipe_name", "depth", "n", F.explode(F.sequence(F.lit(1), F.col("depth"))).alias("d")
    )
    return fanned.groupBy("client_id", "recipe_name", F.col("d").alias("depth")).agg(
        F.sum("n").cast("bigint").alias("reached"),
        F.sum(F.when(F.col("depth") == F.col("d"), F.col("n")).otherwise(0)).cast("bigint").alias("stopped"),
    )


def flow_step_importance(
    transitions: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    max_iterations: int = 200,
    check_every: int = 10,
) -> DataFrame:
    """PageRank of steps in each client's step-transition graph.

    Edge weights are transitions summed over recipe names. Each iteration is a join
    of ranks to edges and an aggregate per target step; a node without outgoing
    edges spreads its rank evenly over the client's nodes. Lineage is cut with
    ``checkpoint()`` at every convergence check, which runs every ``check_every``
    iterations until the largest change is below ``tolerance``."""
    edges = (
        transitions.groupBy("client_id", F.col("from_step").alias("src"), F.col("to_step").alias("dst"))
        .agg(F.sum("transitions").alias("w"))
    )
    out_w = edges.groupBy("client_id", "src").agg(F.sum("w").alias("out_weight"))
    nodes = (
        edges.select("client_id", F.col("src").alias("step"))
        .union(edges.select("client_id", F.col("dst").alias("step")))
        .distinct()
    )
    nodes = nodes.join(
        out_w.withColumnRenamed("src", "step"), ["client_id", "step"], "left"
    ).select("client_id", "step", F.coalesce("out_weight", F.lit(0)).cast("bigint").alias("out_weight"))
    sizes = nodes.groupBy("client_id").agg(F.count(F.lit(1)).alias("S"))
    nodes = nodes.join(sizes, "client_id").checkpoint()
    links = edges.join(out_w, ["client_id", "src"]).select(
        "client_id", "src", "dst", (F.col("w") / F.col("out_weight")).alias("share")
    ).checkpoint()

    ranks = nodes.select("client_id", "step", "S", "out_weight", (1.0 / F.col("S")).alias("rank"))
    for i in range(1, max_iterations + 1):
        new = _pagerank_step(ranks, links, damping)
        if i % check_every == 0 or i == max_iterations:
            new = new.checkpoint()
            delta = new.agg(F.max(F.abs(F.col("rank") - F.col("old")))).first()[0]
            ranks = new.drop("old")
            if delta is None or delta < tolerance:
                break
            if i == max_iterations:
                raise RuntimeError(f"ranks still change by {delta} after {max_iterations} iterations")
        else:
            ranks = new.drop("old")
    return ranks.select("client_id", "step", "rank", "out_weight")


def _pagerank_step(ranks: DataFrame, links: DataFrame, damping: float) -> DataFrame:
    """One power iteration that reads ``ranks`` once, so stacked iterations grow the
    plan linearly. Every joined row sends its rank share to the edge target and its
    own rank back to itself (as ``old``); a node without edges sends its rank to the
    client's dangling pool, which a window spreads over all its nodes."""
    joined = ranks.withColumnRenamed("step", "src").join(links, ["client_id", "src"], "left")
    to_target = F.when(
        F.col("dst").isNotNull(),
        F.struct(F.col("dst").alias("key"), (F.col("rank") * F.col("share")).alias("v"),
                 F.lit(None).cast("double").alias("old"), F.lit(None).cast("double").alias("dang"),
                 F.lit(None).cast("bigint").alias("S"), F.lit(None).cast("bigint").alias("out_weight")),
    ).otherwise(
        F.struct(F.lit(None).cast("string").alias("key"), F.lit(0.0).alias("v"),
                 F.lit(None).cast("double").alias("old"), F.col("rank").alias("dang"),
                 F.lit(None).cast("bigint").alias("S"), F.lit(None).cast("bigint").alias("out_weight"))
    )
    to_self = F.struct(F.col("src").alias("key"), F.lit(0.0).alias("v"), F.col("rank").alias("old"),
                       F.lit(None).cast("double").alias("dang"), F.col("S").cast("bigint").alias("S"),
                       F.col("out_weight").cast("bigint").alias("out_weight"))
    msgs = joined.select("client_id", F.explode(F.array(to_target, to_self)).alias("m")).select("client_id", "m.*")
    per_key = msgs.groupBy("client_id", "key").agg(
        F.sum("v").alias("inflow"), F.max("old").alias("old"), F.sum("dang").alias("dang"),
        F.max("S").alias("S"), F.max("out_weight").alias("out_weight"),
    )
    pool = F.coalesce(F.sum("dang").over(Window.partitionBy("client_id")), F.lit(0.0))
    spread = per_key.withColumn("pool", pool).filter(F.col("key").isNotNull())
    rank = (1 - damping) / F.col("S") + damping * (F.col("inflow") + F.col("pool") / F.col("S"))
    return spread.select(
        "client_id", F.col("key").alias("step"), "S", "out_weight", "old", rank.alias("rank")
    )
