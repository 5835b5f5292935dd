"""A manifest that proves which documents a data set holds, as a hash tree.

Every document is a leaf. The leaves of a group, such as a language, lie in the
order of their ids; eight consecutive nodes at a time are hashed into a parent
until one node is left, the group's subroot. The subroots are joined into
the root in the same way.

A level is one aggregate: each parent's children are spread over eight columns
by their slot. The columns in a row are what the parent hashes; all but a
child's own column are its siblings. Whoever knows the root can check a single
document with the siblings on its way up.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.functions.ranking import number_rows
from tallyflow.session import broadcast_if_small, reliable_checkpoint

FANOUT = 8
DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_PATH = "array<struct<before:string,after:string>>"
_SLOTS = [f"_{k}" for k in range(FANOUT)]


def _hash(*parts: Column) -> Column:
    """The lowercase hex SHA-256 of texts put together; null parts are left out."""
    return F.sha2(F.concat_ws("", *parts).cast("binary"), 256)


def leaf_digest(*values: Column) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and its text, or ``-`` for null."""
    texts = [value.cast("string") for value in values]
    return _hash(*(F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-")) for text in texts))


def fold_path(digest: Column, path: Column) -> Column:
    """The root that a leaf leads to with the siblings on its path."""
    return F.aggregate(path, digest, lambda node, level: _hash(level["before"], node, level["after"]))


def path_digest(path: Column) -> Column:
    """The digest of all siblings on a path, from the leaf's to the root's, left to right."""
    return _hash(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""))


def _parents(nodes: DataFrame, item: str) -> DataFrame:
    """The next level: per parent its children's digests by slot, what they stand for, and its own digest.

    ``item`` is what each child carries; ``nodes`` has tree, position (from 0
    within the tree), size (the tree's nodes on this level) and digest.
    """
    spread = [F.expr(f"max(if(position % {FANOUT} = {k}, struct(digest, {item} AS item), NULL)) AS {name}") for k, name in enumerate(_SLOTS)]
    parent = F.expr(f"position div {FANOUT} AS position")
    rows = nodes.groupBy("tree", parent, F.expr(f"(size + {FANOUT - 1}) div {FANOUT} AS size")).agg(*spread)
    return rows.withColumn("digest", F.expr(f"sha2({_joined(_SLOTS)}, 256)"))


def _joined(slots: list[str]) -> str:
    """SQL for the digests of several slots put together; empty slots count for nothing."""
    return f"concat_ws('', {', '.join([*(f'{name}.digest' for name in slots), repr('')])})"


def _children(parents: DataFrame) -> DataFrame:
    """Each child of ``parents`` with its siblings put before the parent's own path."""
    child = [
        f"if({name} IS NULL, NULL, struct({name}.digest, {name}.item,"
        f" struct({_joined(_SLOTS[:k])} AS before, {_joined(_SLOTS[k + 1 :])} AS after) AS level))"
        for k, name in enumerate(_SLOTS)
    ]
    found = parents.select("tree", "top", "path", F.expr(f"inline(array_compact(array({', '.join(child)})))"))
    return found.select("tree", "digest", "item", "top", F.expr("concat(array(level), path) AS path"))


def hash_tree(leaves: DataFrame) -> DataFrame:
    """Build one tree per value of ``tree`` over its leaves, in the order of ``place`` (nulls first).

    ``leaves`` has tree (not null), place, digest and item, a struct that is
    carried along. Leaves of equal place are ordered by digest. Returns tree,
    digest, item, ``top`` (the tree's last node) and ``path``: per level the
    siblings before and after. A single leaf is its own top and has no path.
    """
    numbered = number_rows(leaves, [F.col("tree"), F.asc_nulls_first("place"), F.col("digest")], position_type="long")
    sizes = reliable_checkpoint(numbered.groupBy("tree").agg(F.count("*").alias("size"), F.min("position").alias("first")))
    nodes = numbered.join(broadcast_if_small(sizes), "tree").selectExpr("tree", "position - first AS position", "size", "digest", "item")
    top = "digest AS top", f"CAST(array() AS {_PATH}) AS path"

    levels, largest = [], sizes.agg(F.max("size")).first()[0] or 1
    rows, item = nodes, "item"
    while largest > 1:
        levels.append(reliable_checkpoint(_parents(rows.where("size > 1"), item)))
        rows, item, largest = levels[-1], "position", math.ceil(largest / FANOUT)
    above = None
    for parents in reversed(levels):
        known = parents.where("size = 1").selectExpr("*", *top)
        if above is not None:
            paths = _children(above).selectExpr("tree", "item AS position", "top", "path")
            known = known.unionByName(parents.where("size > 1").join(paths, ["tree", "position"]))
        above = known
    alone = nodes.where("size = 1").selectExpr("tree", "digest", "item", *top)
    return alone if above is None else _children(above).unionByName(alone)


def build_manifest(
    docs: DataFrame,
    columns: tuple[str, ...] = DOCUMENT_COLUMNS,
    group_column: str = "lang",
    id_column: str = "doc_id",
    carried: dict[str, Column] | None = None,
) -> DataFrame:
    """The hash tree over all rows of ``docs``, with a proof for each.

    Returns per row the id, ``leaf`` (the digest of ``columns``), ``subroot``
    (of its group), ``root`` (of the data set) and ``path``, from which
    :func:`fold_path` leads back to the root. ``carried`` adds columns computed
    from the row.

    Nulls are part of a digest like any value; null groups and null ids come
    first. Rows may repeat, each is a leaf. An empty table has no root and
    gives no rows.
    """
    id_, group = F.col(f"`{id_column}`"), F.col(f"`{group_column}`").cast("string")
    leaves = docs.select(
        F.coalesce(F.concat(F.lit("="), group), F.lit("")).alias("tree"),
        id_.alias("place"),
        leaf_digest(*(F.col(f"`{name}`") for name in columns)).alias("digest"),
        F.struct(id_.alias("id"), *(value.alias(name) for name, value in (carried or {}).items())).alias("item"),
    )
    leaves = hash_tree(leaves)
    subroots = leaves.groupBy(F.col("tree").alias("place")).agg(F.first("top").alias("digest"))
    joined = hash_tree(subroots.select(F.lit("").alias("tree"), "place", "digest", F.struct("place").alias("item")))
    groups = joined.select(F.col("item.place").alias("tree"), F.col("top").alias("root"), F.col("path").alias("rest"))
    found = leaves.join(broadcast_if_small(reliable_checkpoint(groups)), "tree")
    return found.select(
        F.col("item.id").alias(id_column), F.col("digest").alias("leaf"), F.col("top").alias("subroot"), "root",
        F.concat("path", "rest").alias("path"), *(F.col(f"item.{name}").alias(name) for name in carried or {}),
    )
