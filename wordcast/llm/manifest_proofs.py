"""Verify rows against a manifest by building Merkle inclusion proofs with a recursive CTE.

The query traverses from each leaf to the root. Each node's sibling is appended to the proof and
hashed into a running digest, which starts as the hash of the row's current content. The row is
verified if the final digest equals the root.

Spark shuffles the growing proofs on every iteration, so advancing one level at a time is quadratic
in the tree depth. Parent links are therefore precomputed into multi-level ancestor jumps, and the
traversal runs in two phases. In the lower levels, jumps are joined on the node, salted with a leaf
range (`slice`) to avoid hot keys. The top 16 levels have at most 2 ** 17 nodes for any dataset, so
their jumps are broadcast, which avoids a shuffle join where the proofs are longest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    lit,
    struct,
    transform,
    when,
)

from wordcast.llm.manifest import ROOT_NODE, Manifest, to_hex
from wordcast.operators.joins import skew_safe_join
from wordcast.runtime.scratch import materialize

_SLICES_PER_PARTITION = 16
_BROADCAST_DEPTH = 16

_PROOF_STEP_SQL = """
  SELECT here.id, here.leaf, here.subroot, here.slice, stride.ancestor AS node,
         concat(here.proof, stride.steps) AS proof,
         aggregate(
           stride.steps, here.folded,
           (below, step) ->
             sha2(concat_ws('', lower(hex(step.left)), below, lower(hex(step.right))), 256)
         ) AS folded
  FROM %s AS here JOIN {strides} AS stride USING (node, slice)
"""
# `LIMIT ALL` disables Spark's one-million-row limit on recursive CTEs.
_RECURSIVE_PROOF_SQL = f"""
WITH RECURSIVE climb AS (
  SELECT * FROM {{starts}}
  UNION ALL
  {_PROOF_STEP_SQL % "climb"} WHERE here.node > {{last_node}}
)
SELECT * FROM climb WHERE node <= {{last_node}} LIMIT ALL
"""


def verify_rows(
    df: DataFrame, manifest: Manifest, levels_per_step: int = 8
) -> DataFrame:
    """Verify each row and return its id and `leaf, subroot, root, proof, folded_root, verified`.

    `leaf`, `subroot`, `root` and `proof` come from the manifest. The proof has one entry per level,
    holding the `left` or `right` sibling, if any. `folded_root` is the root recomputed from the
    proof and the row's current content, and `verified` is true if it equals `root`. Digests are
    hex-encoded.

    Each row is matched to the first leaf with the same id and content, falling back to the first
    with the same id, so duplicate rows get the same result. Id matching is null-safe. A row whose
    id is not in the manifest fails verification, and its only digest is `root`. Text is hashed
    without truncation, columns outside the layout are ignored, and empty input returns an empty
    result. `levels_per_step` affects only the query plan.
    """
    spark = df.sparkSession
    n_slices = _SLICES_PER_PARTITION * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    leaves_per_slice = manifest.n_rows // n_slices + 1

    joined = materialize(_join_leaf_entries(df, manifest))
    initial_proofs = joined.where("entry IS NOT NULL").select(
        "id",
        col("entry.digest").alias("leaf"),
        "entry.subroot",
        "entry.node",
        expr(f"entry.leaf_no div {leaves_per_slice}").alias("slice"),
        array().alias("proof"),
        to_hex("digest").alias("folded"),
    )
    slice_ids = expr(
        f"sequence(first_leaf div {leaves_per_slice}, last_leaf div {leaves_per_slice})"
    )

    def salt_jumps(jumps: DataFrame, salt: Column) -> DataFrame:
        return materialize(
            jumps.select("node", "ancestor", "steps", salt.alias("slice"))
        )

    leaf_jumps, internal_jumps = _build_ancestor_jumps(manifest, levels_per_step)
    broadcast_depth = _BROADCAST_DEPTH - _BROADCAST_DEPTH % levels_per_step
    max_broadcast_node = (2 << broadcast_depth) - 1
    lower_jumps = salt_jumps(
        internal_jumps.where(col("node") > max_broadcast_node), explode(slice_ids)
    )
    upper_jumps = broadcast(
        salt_jumps(internal_jumps.where(col("node") <= max_broadcast_node), lit(0))
    )

    first_jumps = salt_jumps(leaf_jumps, explode(slice_ids))
    proofs = spark.sql(
        _PROOF_STEP_SQL % "{starts}", starts=initial_proofs, strides=first_jumps
    )
    if not lower_jumps.isEmpty():
        proofs = spark.sql(
            _RECURSIVE_PROOF_SQL,
            starts=proofs,
            strides=lower_jumps,
            last_node=max_broadcast_node,
        )
    unsalted_proofs = proofs.withColumn("slice", lit(0))
    proofs = spark.sql(
        _RECURSIVE_PROOF_SQL,
        starts=unsalted_proofs,
        strides=upper_jumps,
        last_node=ROOT_NODE,
    )

    unmatched_ids = joined.where("entry IS NULL").select("id")
    root = lit(manifest.root).cast("string")
    return proofs.unionByName(unmatched_ids, allowMissingColumns=True).select(
        col("id").alias(manifest.layout.id_col),
        to_hex("leaf").alias("leaf"),
        to_hex("subroot").alias("subroot"),
        root.alias("root"),
        transform("proof", _proof_step_to_hex).alias("proof"),
        col("folded").alias("folded_root"),
        coalesce(col("folded") == root, lit(False)).alias("verified"),
    )


def find_missing_ids(df: DataFrame, manifest: Manifest) -> DataFrame:
    """Return the id of each leaf that is missing from `df`, which `verify_rows` cannot detect."""
    present_ids = df.select(col(manifest.layout.id_col).alias("id")).distinct()
    missing_ids = skew_safe_join(
        manifest.leaves.select("id"), present_ids, ["id"], "left_anti"
    )
    return missing_ids.toDF(manifest.layout.id_col)


def _join_leaf_entries(df: DataFrame, manifest: Manifest) -> DataFrame:
    """Return each row's `id`, current `digest`, and matching leaf `entry` (null if unmatched)."""
    layout = manifest.layout
    hashed = df.select(
        col(layout.id_col).alias("id"), layout.leaf_digest().alias("digest")
    )
    first_entry = F.min(struct("leaf_no", "node", "digest", "subroot"))
    for match_col, join_keys in {"same": ["id", "digest"], "namesake": ["id"]}.items():
        hashed = skew_safe_join(
            hashed,
            manifest.leaves.groupBy(*join_keys).agg(first_entry.alias(match_col)),
            join_keys,
            "left",
        )
    return hashed.select("id", "digest", coalesce("same", "namesake").alias("entry"))


def _build_ancestor_jumps(
    manifest: Manifest, jump_length: int
) -> tuple[DataFrame, DataFrame]:
    """Link each node to its nearest `ancestor` whose depth is a multiple of `jump_length`.

    Returns the jumps that start at a leaf and the jumps that start where another ends. `steps`
    holds the sibling digests along the path. In a single-node tree, the root's jump has no steps.
    """
    node, sibling = col("node"), col("sibling")
    step = struct(
        when(node % 2 == 1, sibling).alias("left"),
        when(node % 2 == 0, sibling).alias("right"),
    )
    parent_links = manifest.nodes.select(
        "node",
        coalesce("parent", "node").alias("ancestor"),
        when(node == ROOT_NODE, array()).otherwise(array(step)).alias("steps"),
        "first_leaf",
        "last_leaf",
        (greatest(col("depth") - 1, lit(0)) % jump_length).alias("n_further"),
    )
    longest_jumps = jumps = parent_links.where("n_further = 0")
    for n_remaining in range(1, jump_length):
        parent_jumps = longest_jumps.selectExpr(
            "node AS via", "ancestor AS last", "steps AS more"
        )
        longest_jumps = materialize(
            parent_links.where(col("n_further") == n_remaining)
            .join(parent_jumps, col("ancestor") == col("via"))
            .withColumns({"ancestor": col("last"), "steps": concat("steps", "more")})
            .select(*parent_links.columns)
        )
        jumps = jumps.union(longest_jumps)
    return jumps.join(manifest.leaves, "node", "left_semi"), longest_jumps.where(
        node != ROOT_NODE
    )


def _proof_step_to_hex(step: Column) -> Column:
    return struct(*(to_hex(step[side]).alias(side) for side in ("left", "right")))
