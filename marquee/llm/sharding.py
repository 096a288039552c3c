"""Evenly sized shards that co-locate linked documents, using balanced label propagation."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.rows import unpack_row
from marquee.operators.joins import lookup_join, union_all
from marquee.runtime import materialize, materialize_all, get_task_count

# Bytes moved between shards, indexed as [source][target].
FlowMatrix = list[list[float]]


def build_group_links(docs: DataFrame, group_col: str) -> DataFrame:
    """Link each document to its group's smallest id, giving a star graph instead of all pairs."""
    members = docs.select(docs["doc_id"], docs[group_col].alias("group"))
    groups = members.groupBy("group").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    linked = lookup_join(members, groups.where("n > 1"), "group")
    return linked.where("doc_id != first").select("doc_id", "first")


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    n_shards: int,
    slack: float = 0.005,
    max_rounds: int = 10,
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns to ``docs``, which must have ``doc_id`` and ``size``.

    ``links`` is an edge list with two id columns. Linked documents start evenly distributed. In
    each round they move to the shard that holds most of their neighbours, subject to quotas: no
    move may push a shard more than ``slack`` above the mean size (based on Ugander and Backstrom,
    2013). Unlinked documents do not affect the edge cut, so they are assigned last to balance the
    shards. Slots are numbered consecutively from 0 in a deterministic pseudo-random order.

    A null or negative size is treated as 0. Links to unknown, null or duplicate ids are ignored,
    and rows with such ids are assigned individually.
    """
    directed = links.toDF("a", "b").where("a != b").selectExpr("stack(2, a, b, b, a)")
    full_rows, edges = materialize_all(
        _to_nodes(docs), directed.toDF("node", "other").distinct()
    )
    nodes = full_rows.drop("row")
    total_size, mean_size = nodes.agg(F.sum("size"), F.avg("size")).fillna(0).first()
    linked = lookup_join(nodes, edges.select("node").distinct(), "node", "left_semi")
    labels, loads = _fill_lightest_shards(materialize(linked), [0] * n_shards)
    for _ in range(max_rounds):
        moves, loads = _accept_moves(
            _propose_moves(labels, edges), loads, (1 + slack) * total_size / n_shards
        )
        if moves is None:
            break
        moved = labels.join(moves, "node", "left").withColumn(
            "shard", F.nvl("target", "shard")
        )
        labels = materialize(moved.drop("target"))

    assignments = [labels]
    unlinked = materialize(nodes.join(labels, "number", "left_anti"))
    # Assign large documents first so that the small ones can even out the remaining imbalance.
    for size_filter in (F.col("size") > mean_size, F.col("size") <= mean_size):
        assigned, loads = _fill_lightest_shards(unlinked.where(size_filter), loads)
        assignments.append(assigned)
    slotted = _with_prefix_sum(union_all(assignments), F.lit(1), ["shard"])
    result_columns = {"shard": F.col("shard"), "slot": F.col("before")}
    return unpack_row(
        full_rows.join(slotted.hint("shuffle_hash"), "number"), result_columns
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard. Reading a shard's files by name yields slot order."""
    sorted_df = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _to_nodes(docs: DataFrame) -> DataFrame:
    """Return ``row, size, number``, ``node`` (the id, if unique) and ``lot`` (a hash sort key)."""
    duplicate_ids = materialize(
        docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1")
    )
    size = F.greatest(docs["size"].cast("bigint"), F.lit(0))
    packed = docs.select(F.struct("*").alias("row"), docs["doc_id"], size.alias("size"))
    return (
        lookup_join(packed, duplicate_ids, "doc_id", "left")
        .selectExpr("row", "size", "bigint(if(n is null, doc_id, null)) as node")
        .withColumn("number", F.monotonically_increasing_id())
        .withColumn("lot", F.xxhash64(F.coalesce("node", "number")))
    )


def _propose_moves(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the nodes that would reduce the edge cut by ``gain`` by moving to a ``target`` shard.

    Neighbours that move to each other's shards would just oscillate. A move is therefore deferred
    if its gain depends on higher-ranked neighbours that also propose to move.
    """
    neighbour_labels = labels.selectExpr("node as other", "shard as target")
    proposals = materialize(
        lookup_join(edges, neighbour_labels, "other")
        .groupBy("node", "target")
        .agg(F.count("*").alias("votes"))
        .join(labels, "node")
        .groupBy(labels.columns)
        .agg(
            F.expr("max_by(target, struct(votes, xxhash64(lot, target))) as target"),
            F.expr("max(votes) - sum(if(target = shard, votes, 0)) as gain"),
            F.expr("struct(sum(votes) as degree, lot) as rank"),
        )
        .where("gain > 0")
    )
    outgoing = proposals.selectExpr(
        "node as other", "shard as target", "rank as their_rank"
    )
    deferred = (
        lookup_join(
            lookup_join(edges, proposals, "node"), outgoing, ["other", "target"]
        )
        .where("their_rank > rank")
        .groupBy("node", "gain")
        .count()
        .where("count >= gain")
    )
    return materialize(proposals.join(deferred.select("node"), "node", "left_anti"))


def _accept_moves(
    proposals: DataFrame, loads: list[int], capacity: float
) -> tuple[DataFrame | None, list[int]]:
    """Return the ``node, target`` moves that fit the quotas (or None) and the updated loads.

    For each pair of shards, the moves with the highest gain per byte are accepted first.
    """
    demand = _build_flow_matrix(proposals, len(loads))
    if demand is None:
        return None, loads
    with_cost = proposals.withColumn("price", F.expr("floor(log2((size + 1) / gain))"))
    ranked = _with_prefix_sum(with_cost, F.col("size"), ["shard", "target"], ["price"])
    # Swapping documents of unequal size can overflow a shard. Retrying without swaps cannot.
    for with_swaps in (True, False):
        quotas_json = json.dumps(_compute_quotas(demand, loads, capacity, with_swaps))
        quota = f"from_json('{quotas_json}', 'array<array<double>>')[shard][target]"
        moves = materialize(ranked.where(f"before + size <= {quota}"))
        if (flows := _build_flow_matrix(moves, len(loads))) is None:
            break
        new_loads = [
            load + sum(inflow) - sum(outflow)
            for load, inflow, outflow in zip(loads, zip(*flows), flows)
        ]
        if all(new <= max(old, capacity) for new, old in zip(new_loads, loads)):
            return moves.select("node", "target"), new_loads
    return None, loads


def _build_flow_matrix(moves: DataFrame, n_shards: int) -> FlowMatrix | None:
    totals = moves.groupBy("shard", "target").agg(F.sum("size")).collect()
    flows = [[0] * n_shards for _ in range(n_shards)]
    for shard, target, size in totals:
        flows[shard][target] = size
    return flows if totals else None


def _compute_quotas(
    demand: FlowMatrix, loads: list[int], capacity: float, with_swaps: bool
) -> FlowMatrix:
    """Allot each shard pair its swap volume plus the target's headroom, largest demand first."""
    shards = range(len(loads))
    quotas = [
        [with_swaps * min(demand[i][j], demand[j][i]) for j in shards] for i in shards
    ]
    for target, load in enumerate(loads):
        headroom = max(capacity - load, 0)
        unmet = [
            (demand[shard][target] - quotas[shard][target], shard) for shard in shards
        ]
        for requested, shard in sorted(unmet, reverse=True):
            quotas[shard][target] += min(requested, headroom)
            headroom -= min(requested, headroom)
    return quotas


def _fill_lightest_shards(
    df: DataFrame, loads: list[int]
) -> tuple[DataFrame, list[int]]:
    """Assign rows to the least-loaded shards by water-filling; return them and the new loads."""
    total_size = df.agg(F.sum("size")).first()[0] or 0
    target_load = min(
        (total_size + acc) / n for n, acc in enumerate(accumulate(sorted(loads)), 1)
    )
    bounds = F.lit(
        list(accumulate(max(target_load - load, 0.0) for load in loads[:-1]))
    )
    midpoint = F.col("before") + F.col("size") / 2
    shard = F.size(
        F.filter(bounds.cast("array<double>"), lambda bound: bound <= midpoint)
    )
    assigned = materialize(
        _with_prefix_sum(df, F.col("size")).withColumn("shard", shard).drop("before")
    )
    added = dict(assigned.groupBy("shard").agg(F.sum("size")).collect())
    return assigned, [
        load + added.get(shard_id, 0) for shard_id, load in enumerate(loads)
    ]


def _with_prefix_sum(
    df: DataFrame,
    weight: Column,
    keys: Sequence[str] = (),
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``weight`` within each group of ``keys``.

    Rows are ordered by ``order_by``, then ``lot``. Since ``lot`` is a uniform hash, its leading
    bits split any group into evenly sized buckets. Only the bucket totals, a few per task, are
    summed in a single partition.
    """
    n_bits = (8 * get_task_count(df.sparkSession)).bit_length()
    bucketed = df.withColumn("pile", F.shiftright("lot", 64 - n_bits))
    bucket_keys = [*keys, *order_by, "pile"]
    running_total = F.sum("total").over(
        Window.partitionBy(*keys).orderBy(*order_by, "pile")
    )
    offsets = (
        bucketed.groupBy(bucket_keys)
        .agg(F.sum(weight).alias("total"))
        .select(*bucket_keys, (running_total - F.col("total")).alias("earlier"))
    )
    bucket_window = (
        Window.partitionBy(bucket_keys)
        .orderBy("lot")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_sum = F.col("earlier") + F.sum(weight).over(bucket_window) - weight
    return (
        bucketed.join(offsets, bucket_keys)
        .withColumn("before", prefix_sum)
        .drop("pile", "earlier")
    )
