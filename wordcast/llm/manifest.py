"""A Merkle tree over the rows of a dataset, stored as an adjacency list of nodes.

The rows of each group (e.g. a language) form the leaves of a binary subtree with its own subroot,
and the subroots form the leaves of a top-level tree. Given the root, a single row can be verified
from a few dozen digests, and a changed subroot identifies the group in which two releases differ.

All digests are SHA-256. A parent's digest is the hash of its children's concatenated lowercase hex
digests; the last parent in a level may have only one child. Nodes use binary heap numbering: the
root is 1, and the children of `n` are `2n` and `2n + 1`.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    lower,
    octet_length,
    sha2,
    shiftright,
    unhex,
    when,
)

from wordcast.operators.joins import skew_safe_join
from wordcast.operators.ranking import with_global_index
from wordcast.runtime import files
from wordcast.runtime.scratch import materialize, resolve_output_path, release

ROOT_NODE = 1
_MAX_DEPTH = 62
_SUMMARY_FILE = "manifest.json"


@dataclass(frozen=True)
class ManifestLayout:
    """The columns hashed into each leaf, and the columns used to sort and group the leaves."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    id_col: str = "doc_id"
    group_col: str = "lang"

    def leaf_digest(self) -> Column:
        """Hash the fields as strings, each encoded as `<byte length>:<value>`, or `-` if null."""
        values = [col(name).cast("string") for name in self.fields]
        parts = [
            coalesce(concat(octet_length(v), lit(":"), v), lit("-")) for v in values
        ]
        return unhex(sha2(concat(*parts), 256))


DOCUMENT_LAYOUT = ManifestLayout()


@dataclass(frozen=True)
class Manifest:
    """A persisted Merkle tree. `root` is a hex digest, or None for an empty dataset.

    `leaves` has columns `id, leaf_no, node, digest, subroot`, and `groups` has
    `group, n_rows, subroot`. `nodes` has `node, parent, depth, digest`, the `sibling` digest (if
    any), and the `first_leaf` and `last_leaf` indices of the node's subtree.
    """

    layout: ManifestLayout
    root: str | None
    n_rows: int
    leaves: DataFrame
    groups: DataFrame
    nodes: DataFrame


def build_manifest(
    df: DataFrame, layout: ManifestLayout = DOCUMENT_LAYOUT, output: str | None = None
) -> Manifest:
    """Build a Merkle tree over `df` and write it to the new directory `output` or to scratch space.

    Groups are sorted by value and their leaves by id (ascending, nulls first, strings in byte
    order). Every row becomes a leaf, including duplicates, and id ties are broken by digest, so the
    root is independent of row order and partitioning. Text is hashed without truncation, and null
    hashes differently from an empty string. Columns outside `layout` are ignored. Empty input
    produces empty tables and no root.
    """
    spark = df.sparkSession
    output_dir = resolve_output_path(spark, output)
    hashed = df.select(
        col(layout.group_col).alias("group"),
        col(layout.id_col).alias("id"),
        layout.leaf_digest().alias("digest"),
    )
    leaves, groups, leaf_depths = _assign_tree_positions(
        with_global_index(hashed, ["group", "id", "digest"], "leaf_no")
    )
    levels = _build_tree_levels(leaves, leaf_depths)
    nodes = files.write_table(
        _add_parent_and_sibling(reduce(DataFrame.union, levels)), f"{output_dir}/nodes"
    )

    subroots = skew_safe_join(
        nodes.selectExpr("node AS top", "digest AS subroot"), groups, ["top"]
    )
    subroots = files.write_table(
        subroots.select("group", "n_rows", "subroot"), f"{output_dir}/groups"
    )
    leaf_entries = skew_safe_join(leaves, subroots, ["group"]).drop(
        "group", "n_rows", "depth"
    )
    files.write_table(leaf_entries, f"{output_dir}/leaves")

    root_row = levels[-1].first()
    summary = {
        "root": root_row and root_row.digest.hex(),
        "n_rows": leaves.count(),
        "layout": asdict(layout),
    }
    files.write_text_atomic(
        spark, files.join_path(output_dir, _SUMMARY_FILE), json.dumps(summary)
    )
    release(leaves, groups, *levels)
    return read_manifest(spark, output_dir)


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """Load a manifest written by `build_manifest`.

    The summary file is written last, so a partially written manifest cannot be loaded.
    """
    summary = json.loads(
        files.read_text_file(spark, files.join_path(path, _SUMMARY_FILE))
    )
    tables = (
        spark.read.parquet(f"{path}/{name}") for name in ("leaves", "groups", "nodes")
    )
    return Manifest(
        ManifestLayout(**summary["layout"]), summary["root"], summary["n_rows"], *tables
    )


def to_hex(digest: Column | str) -> Column:
    """Encode a binary digest as lowercase hex."""
    return lower(F.hex(digest))


def _assign_tree_positions(leaves: DataFrame) -> tuple[DataFrame, DataFrame, set[int]]:
    """Return leaves with `node` and `depth`, groups with their `top` node, and the leaf depths."""
    group_sizes = leaves.groupBy("group").agg(
        F.min("leaf_no").alias("first"), count("*").alias("n_rows")
    )
    indexed_groups = with_global_index(group_sizes, ["first"], "group_no")
    subroot_depth = max(indexed_groups.count() - 1, 0).bit_length()
    height = expr("if(n_rows = 1, 0, length(bin(n_rows - 1)))")
    groups = materialize(
        indexed_groups.withColumns(
            {"top": col("group_no") + (ROOT_NODE << subroot_depth), "height": height}
        )
    )
    leaf_depths = {
        subroot_depth + row.height
        for row in groups.select("height").distinct().collect()
    }
    if max(leaf_depths, default=0) > _MAX_DEPTH:
        raise ValueError(
            "the number of groups times the largest one's rows must be below 2 ** 62"
        )
    positioned_leaves = skew_safe_join(leaves, groups, ["group"]).select(
        *leaves.columns,
        expr("shiftleft(top, height) + leaf_no - first").alias("node"),
        (col("height") + subroot_depth).alias("depth"),
    )
    return materialize(positioned_leaves), groups, leaf_depths


def _build_tree_levels(leaves: DataFrame, leaf_depths: set[int]) -> list[DataFrame]:
    """Return one DataFrame of nodes per depth, deepest first.

    Nodes are aggregated by sibling pair, so no task has to hash an entire group.
    """
    leaf_nodes = leaves.selectExpr(
        "node", "depth", "digest", "leaf_no AS first_leaf", "leaf_no AS last_leaf"
    )
    max_depth = max(leaf_depths, default=0)
    levels = [leaf_nodes.where(col("depth") == max_depth)]
    for depth in reversed(range(max_depth)):
        level = _compute_parent_level(levels[-1])
        if depth in leaf_depths:
            level = level.union(leaf_nodes.where(col("depth") == depth))
        levels.append(materialize(level))
    return levels


def _compute_parent_level(level: DataFrame) -> DataFrame:
    child_digests = (
        to_hex(expr(f"max(digest) FILTER (WHERE node % 2 = {side})")) for side in (0, 1)
    )
    return level.groupBy(
        shiftright("node", 1).alias("node"), (col("depth") - 1).alias("depth")
    ).agg(
        unhex(sha2(concat_ws("", *child_digests), 256)).alias("digest"),
        F.min("first_leaf").alias("first_leaf"),
        F.max("last_leaf").alias("last_leaf"),
    )


def _add_parent_and_sibling(nodes: DataFrame) -> DataFrame:
    siblings = nodes.selectExpr("node ^ 1 AS node", "digest AS sibling")
    parent = when(col("node") != ROOT_NODE, shiftright("node", 1))
    return nodes.withColumn("parent", parent).join(siblings, "node", "left")
