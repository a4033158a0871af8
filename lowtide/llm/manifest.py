"""Build a Merkle manifest for a dataset: a root hash that commits to every row, and a short inclusion proof per row.

The rows of each source form a tree, and the per-source subroots form a top-level tree. Each level is built with a
self-join: the node in slot 0 of each sibling group computes its siblings' indices, joins to them, and emits their
parent. The join key includes the node index, so a dominant source does not cause skew. Proofs are then propagated down
to the leaf level and stored once per sibling group. Texts are hashed map-side and never shuffled.

All digests are lowercase hex SHA-256, and a parent is the digest of its children's concatenated digests.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lowtide.llm.tables import Workspace
from lowtide.operators.ordering import with_running_total
from lowtide.operators.skew import salted_join
from lowtide.session import checkpointed

HASHED_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
FAN_OUT = 16

_SIBLING_GROUP_KEY = ["tree", "run_no"]
_PROOF_SCHEMA = "array<struct<left: string, right: string>>"


class Manifest(NamedTuple):
    """Two tables stored alongside a dataset, joined on ``tree`` (a struct wrapping the source) and ``run_no``.

    ``leaves`` holds each row's ``doc_id``, ``leaf`` hash and ``slot`` within its sibling group. ``runs`` holds each
    sibling group's ``members``, the ``proof`` of their parent, and the ``subroot`` and ``root`` that proof leads to.
    """

    leaves: DataFrame
    runs: DataFrame


def build_manifest(
    docs: DataFrame, fields: Sequence[str] = HASHED_FIELDS, fan_out: int = FAN_OUT
) -> Manifest:
    """Build a Merkle manifest over the ``fields`` of every row. Requires ``doc_id`` and ``source`` columns.

    Leaves are sorted by id within each source, and subroots by source in byte order. Each group of ``fan_out``
    consecutive nodes gets a parent, including a smaller final group, until one node remains. A source with a single
    leaf therefore has that leaf as its subroot.

    The result is independent of row order and partitioning. Null hashes differently from every value, including the
    empty string, and texts may be any length. Null ids and sources sort first, ties on id are broken by leaf hash, and
    each duplicate row gets its own leaf. Other columns are ignored, regardless of name. Empty input has no root and
    returns two empty tables.
    """
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    tree = F.struct(F.col("source").cast("string").alias("source")).alias("tree")
    hashed = docs.select(
        tree,
        F.col("doc_id").cast("long").alias("doc_id"),
        leaf_hash(fields).alias("hash"),
    )
    with Workspace(docs.sparkSession) as workspace:
        leaves = workspace.table(
            _add_node_index(workspace.table(hashed), ["doc_id", "hash"])
        )
        lower_levels = _build_tree_levels(leaves, fan_out, workspace)
        source_roots = _compute_parent_nodes(lower_levels[-1]).select(
            F.lit(0).alias("tree"), F.col("tree").alias("subtree"), "hash"
        )
        subroots = workspace.table(_add_node_index(source_roots, ["subtree"]))
        upper_levels = _build_tree_levels(subroots, fan_out, workspace)

        root = (
            _compute_parent_nodes(upper_levels[-1])
            .withColumnRenamed("hash", "root")
            .withColumn("proof", F.array().cast(_PROOF_SCHEMA))
        )
        subroot_proofs = _children(_propagate_proofs(upper_levels, root)).join(
            subroots, ["tree", "index"]
        )
        subroot_cols = [
            F.col("subtree").alias("tree"),
            F.lit(0).alias("index"),
            F.col("hash").alias("subroot"),
        ]
        sibling_groups = _propagate_proofs(
            lower_levels, subroot_proofs.select(*subroot_cols, "root", "proof")
        )
        position_cols = [
            F.expr(f"index div {fan_out}").alias("run_no"),
            (F.col("index") % fan_out).cast("int").alias("slot"),
        ]
        leaf_positions = leaves.select(
            "doc_id", F.col("hash").alias("leaf"), "tree", *position_cols
        )
        return Manifest(
            checkpointed(leaf_positions),
            checkpointed(sibling_groups.drop("first_index")),
        )


def build_inclusion_proofs(manifest: Manifest) -> DataFrame:
    """Return the ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` of every row.

    A proof has one step per level from leaf to root, each holding the ``left`` and ``right`` sibling digests.
    """
    joined = manifest.leaves.join(manifest.runs.hint("merge"), _SIBLING_GROUP_KEY)
    return joined.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        _build_member_proof(F.col("slot")).alias("proof"),
    )


def verify_documents(
    docs: DataFrame, manifest: Manifest, fields: Sequence[str] = HASHED_FIELDS
) -> DataFrame:
    """Verify rows against a manifest to detect modified or added rows.

    For each distinct row, returns the ``build_inclusion_proofs`` columns as recorded in the manifest; ``folded_root``,
    the root recomputed from that proof and the row's current fields; and ``verified``, whether it equals ``root``. If
    several leaves share the row's id, the one with a matching hash is used, falling back to the smallest. A row with an
    unknown id, or a null id and no matching leaf, gets nulls and fails verification. Other columns are dropped, and
    empty input returns an empty result.
    """
    current_leaves = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), leaf_hash(fields).alias("leaf")
    ).distinct()
    min_entry = F.min(F.struct("leaf", *_SIBLING_GROUP_KEY, "slot"))
    by_id, by_leaf = (
        manifest.leaves.groupBy(key).agg(min_entry.alias(f"by_{key}"))
        for key in ("doc_id", "leaf")
    )
    return (
        salted_join(
            checkpointed(current_leaves),
            by_id.hint("merge"),
            ["doc_id"],
            "leaf",
            "left",
        )
        .join(by_leaf.hint("merge"), "leaf", "left")
        .select(
            "doc_id",
            F.col("leaf").alias("present"),
            F.coalesce("by_leaf", "by_doc_id").alias("entry"),
        )
        .select("doc_id", "present", "entry.*")
        .join(manifest.runs.hint("merge"), _SIBLING_GROUP_KEY, "left")
        .withColumn("proof", _build_member_proof(F.col("slot")))
        .select(
            "doc_id",
            "leaf",
            "subroot",
            "root",
            "proof",
            compute_root_from_proof(F.col("present"), F.col("proof")),
        )
        .withColumn(
            "verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
        )
    )


def leaf_hash(fields: Sequence[str] = HASHED_FIELDS) -> Column:
    """Return the digest of a row. Each field is encoded as ``<byte length>:<value>``, or ``-`` if null."""
    values = (F.col(name).cast("string") for name in fields)
    length_prefixed = (
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    )
    return F.sha2(
        F.concat(*(F.coalesce(value, F.lit("-")) for value in length_prefixed)), 256
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root from a leaf and its proof. Compare the result with a root kept in tamper-proof storage."""
    computed_root = F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )
    return computed_root.alias("folded_root")


def _add_node_index(nodes: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a 0-based ``index`` per tree. Range partitions may split identical nodes, whose order does not matter."""
    with_tiebreaker = nodes.withColumn("copy_no", F.monotonically_increasing_id())
    numbered = with_running_total(
        with_tiebreaker, ["tree"], [*order_by, "copy_no"], F.lit(1), "index"
    )
    return numbered.withColumn("index", F.col("index") - 1).drop("copy_no")


def _build_tree_levels(
    leaves: DataFrame, fan_out: int, workspace: Workspace
) -> list[DataFrame]:
    """Build the sibling groups of each level bottom-up, until the largest tree has a single group."""
    last_index = leaves.agg(F.max("index")).first()[0] or 0
    levels = [workspace.table(_group_siblings(leaves, fan_out))]
    while last_index := last_index // fan_out:
        levels.append(
            workspace.table(_group_siblings(_compute_parent_nodes(levels[-1]), fan_out))
        )
    return levels


def _group_siblings(nodes: DataFrame, fan_out: int) -> DataFrame:
    """Join each node in slot 0 to its siblings and collect the group's hashes, in order, as ``members``."""
    index = F.col("index")
    sibling_index = (
        index.bitwiseXOR(1)
        if fan_out == 2
        else F.explode(F.sequence(index + 1, index + fan_out - 1))
    )
    first_nodes = nodes.filter(index % fan_out == 0).select(
        "tree", "index", "hash", sibling_index.alias("sibling_index")
    )
    siblings = nodes.select(
        "tree", index.alias("sibling_index"), F.struct("index", "hash").alias("sibling")
    )
    members = F.concat(F.array("hash"), F.sort_array(F.collect_list("sibling"))["hash"])
    return (
        first_nodes.join(siblings.hint("merge"), ["tree", "sibling_index"], "left")
        .groupBy("tree", "index", "hash")
        .agg(members.alias("members"))
        .select(
            "tree",
            F.expr(f"index div {fan_out}").alias("run_no"),
            index.alias("first_index"),
            "members",
        )
    )


def _is_tree_root() -> Column:
    """Check whether a group holds only its tree's root, which is carried up unchanged while larger trees finish."""
    return (F.col("run_no") == 0) & (F.size("members") == 1)


def _compute_parent_nodes(sibling_groups: DataFrame) -> DataFrame:
    digest = F.when(_is_tree_root(), F.col("members")[0]).otherwise(
        F.sha2(F.array_join("members", ""), 256)
    )
    return sibling_groups.select(
        "tree", F.col("run_no").alias("index"), digest.alias("hash")
    )


def _propagate_proofs(levels: Sequence[DataFrame], roots: DataFrame) -> DataFrame:
    """Return the bottom-level sibling groups with their parent's ``proof`` and the per-tree columns of ``roots``."""
    parents = _children(_propagate_proofs(levels[1:], roots)) if levels[1:] else roots
    return levels[0].join(
        parents.withColumnRenamed("index", "run_no").hint("merge"), _SIBLING_GROUP_KEY
    )


def _children(sibling_groups: DataFrame) -> DataFrame:
    exploded = sibling_groups.withColumn(
        "slot", F.explode(F.sequence(F.lit(0), F.size("members") - 1))
    )
    child_cols = {
        "index": F.col("first_index") + F.col("slot"),
        "proof": _build_member_proof(F.col("slot")),
    }
    return exploded.withColumns(child_cols).drop(
        "run_no", "first_index", "slot", "members"
    )


def _build_member_proof(slot: Column) -> Column:
    left = F.slice("members", 1, slot)
    right = F.slice("members", slot + 2, F.size("members"))
    step = F.struct(
        F.array_join(left, "").alias("left"), F.array_join(right, "").alias("right")
    )
    return F.when(_is_tree_root(), F.col("proof")).otherwise(
        F.concat(F.array(step), "proof")
    )
