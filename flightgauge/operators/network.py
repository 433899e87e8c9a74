"""The route network: airports as nodes, flight rows as weighted routes.

Both algorithms iterate over small DataFrames (one row per airport code, one
per route) with joins and aggregates; Spark distributes every step, and the
driver only decides when to stop. Lineage is cut with ``checkpoint()`` into
the shared checkpoint folder at every step, so a lost executor recomputes at
most one step and the plans stay small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAMPING = 0.85
CHECKPOINT_EVERY = 10

# Node counts up to which the per-node table (ranks, labels) is broadcast.
BROADCAST_NODES = 1_000_000


def _side(df: DataFrame, nodes: int) -> DataFrame:
    """The per-node table, broadcast when the counted node count is within the limit."""
    return F.broadcast(df) if nodes <= BROADCAST_NODES else df


def route_counts(flights: DataFrame) -> DataFrame:
    """Rows per directed (departure, arrival) pair, self-routes included; one scan of the flights.

    Everything else in the network jobs is derived from this table, whose size
    follows the number of routes, not the number of flights.
    """
    return (flights.groupBy(F.col("departure_iata").alias("src"), F.col("arrival_iata").alias("dst"))
            .agg(F.count(F.lit(1)).cast("double").alias("w")))


def _nodes(pairs: DataFrame) -> DataFrame:
    return (pairs.select(F.explode(F.array("src", "dst")).alias("iata"))
            .where(F.col("iata").isNotNull()).distinct())


def route_weights(pairs: DataFrame) -> DataFrame:
    """Rows per directed route (u, v), self-routes excluded."""
    return pairs.where(F.col("src") != F.col("dst"))


def airport_rank(flights: DataFrame, damping: float = DAMPING, tolerance: float = 1e-11,
                 max_iterations: int = 500) -> DataFrame:
    """Weighted PageRank of airports: the fixed point of
    p(v) = (1-d)/N + d * (sum_u p(u) w(u,v)/W(u) + sum of dangling p / N).

    Power iteration from the uniform vector. Each step is one aggregate:
    every route carries p(u) * share to its destination, every dangling node
    carries its whole p to a NULL destination (the mass spread evenly), and a
    zero row per node keeps nodes without incoming routes. Each step's sums
    are checkpointed, so every plan reads only the previous step; the spread
    mass is the one number the driver reads per step. Iteration stops when
    the largest change of any node in one step is below ``tolerance``; ranks
    that have not settled after ``max_iterations`` steps are an error.
    """
    pairs = route_counts(flights).checkpoint()
    nodes = _nodes(pairs).checkpoint()
    n = nodes.count()
    if n == 0:
        return nodes.select("iata", F.lit(None).cast("double").alias("pagerank"))
    routes = route_weights(pairs)
    out_weight = routes.groupBy("src").agg(F.sum("w").alias("out_w"))
    links = (routes.join(out_weight, "src")
             .select("src", "dst", (F.col("w") / F.col("out_w")).alias("share")))
    dangling = (nodes.join(out_weight, nodes["iata"] == out_weight["src"], "left_anti")
                .select(F.col("iata").alias("src"), F.lit(None).cast("string").alias("dst"),
                        F.lit(1.0).alias("share")))
    keep = nodes.select(F.col("iata").alias("src"), F.col("iata").alias("dst"), F.lit(0.0).alias("share"))
    flows = links.unionByName(dangling).unionByName(keep).checkpoint()
    base, spread = (1.0 - damping) / n, damping / n
    ranks = nodes.select("iata", F.lit(1.0 / n).alias("p"))
    for i in range(1, max_iterations + 1):
        side = _side(ranks, n)
        sums = (flows.join(side, flows["src"] == side["iata"])
                .groupBy("dst").agg(F.sum(F.col("p") * F.col("share")).alias("c"))
                .checkpoint())
        mass = sums.where(F.col("dst").isNull()).agg(F.sum("c")).first()[0] or 0.0
        new = sums.where(F.col("dst").isNotNull()).select(
            F.col("dst").alias("iata"),
            (F.lit(base) + F.lit(damping) * F.col("c") + F.lit(spread * mass)).alias("p"))
        done = False
        if i % CHECKPOINT_EVERY == 0 or i == max_iterations:
            change = (new.join(ranks.withColumnRenamed("p", "_old"), "iata")
                      .agg(F.max(F.abs(F.col("p") - F.col("_old")))).first()[0])
            done = change is None or change < tolerance
        ranks = new
        if done:
            break
    else:
        raise RuntimeError(f"airport ranks still change by {tolerance} or more after {max_iterations} steps")
    return ranks.select("iata", F.col("p").alias("pagerank"))


def route_components(flights: DataFrame) -> DataFrame:
    """Connected groups of airports (routes undirected), labelled by their smallest code.

    Every node takes the smallest label among itself and its neighbours, then
    the label of the node it is labelled with, until no label changes. The
    second step doubles the reach each time, so long chains need few rounds.
    """
    routes = route_counts(flights).checkpoint()
    pairs = routes.select(F.col("src").alias("a"), F.col("dst").alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b")))
    edges = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = _nodes(routes).select("iata", F.col("iata").alias("component")).checkpoint()
    n = labels.count()
    while True:
        side = _side(labels, n)
        offers = (edges.join(side, edges["a"] == side["iata"])
                  .groupBy(F.col("b").alias("iata")).agg(F.min("component").alias("offer")))
        new = (labels.join(offers, "iata", "left")
               .select("iata", F.least("component", F.coalesce("offer", "component")).alias("component"))
               .checkpoint())
        jump = _side(new.select(F.col("iata").alias("component"), F.col("component").alias("next")), n)
        new = new.join(jump, "component").select("iata", F.col("next").alias("component")).checkpoint()
        changed = (new.join(labels.withColumnRenamed("component", "old"), "iata")
                   .where(F.col("component") != F.col("old")).limit(1).count())
        labels = new
        if changed == 0:
            break
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("iata", "component", "component_size")
