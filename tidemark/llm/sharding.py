"""Placement of documents in weighted shards, by draws down a tree of regions and racks.

At each level every branch draws an exponential number with its weight as the
rate, made from a hash of the document's key and the branch's place in the tree,
and the least draw takes the document. A branch weighs what its shards weigh
together. Draws of branches that did not change stay what they were, so a change
of weight moves documents only between a changed branch and its neighbours at each
level above the shard, and inside the changed branches. A new shard that comes as
a region and rack of its own takes documents only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Region -> rack -> shard -> weight.
Tree = dict[str, dict[str, dict[int, float]]]


def balanced_tree(shards: int, racks: int = 4, regions: int = 2) -> Tree:
    """Shards 0 to ``shards`` - 1 of weight 1, dealt in turn to the racks of the regions."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard % racks
        tree.setdefault(f"region{rack % regions}", {}).setdefault(f"rack{rack}", {})[shard] = 1.0
    return tree


def grown(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """``tree`` with one more shard, in a region and rack named after it."""
    return tree | {f"region of {shard}": {f"rack of {shard}": {shard: weight}}}


def _weight(branch: dict | float) -> float:
    return sum(map(_weight, branch.values())) if isinstance(branch, dict) else branch


def _descend(key: Column, branch: dict, path: tuple = ()) -> Column:
    """The names on the way to the shard that takes ``key``, as a struct."""
    options = []
    for name, below in branch.items():
        if (weight := _weight(below)) > 0:
            own = (*path, name)
            uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit("/".join(map(str, own)))), 11).cast("double") + 0.5) / float(1 << 53)
            spot = _descend(key, below, own) if isinstance(below, dict) else F.struct(*[F.lit(n).alias(c) for n, c in zip(own, ("region", "rack", "shard"), strict=True)])
            options.append(F.struct((-F.log(uniform) / weight).alias("draw"), spot.alias("spot")))
    return (F.least(*options) if len(options) > 1 else options[0])["spot"]


def placed(key: Column, tree: Tree) -> Column:
    """A struct of ``region``, ``rack`` and ``shard`` for a document with this key.

    A NULL key is a key like any other. Branches of weight 0 take nothing, and
    equal draws go to the first name. Some shard must have a weight.
    """
    return _descend(key, tree)


def assign_shards(docs: DataFrame, tree: Tree, key: str = "doc_id") -> DataFrame:
    """``docs`` with ``shard``, ``rack`` and ``region`` (replacing columns of these names); rows of one key stay together.

    Only the key decides, so texts may be NULL, empty or long. An empty table
    stays empty.
    """
    spot = placed(F.col(key), tree)
    return docs.withColumns({name: spot[name] for name in ("shard", "rack", "region")})


def write_shards(docs: DataFrame, tree: Tree, path: str, files: int = 1, key: str = "doc_id") -> None:
    """Write ``docs`` to ``path``, one folder a shard with about ``files`` files, so that a large shard takes several tasks.

    NULL texts are written as they are, and an empty table leaves no shard's folder.
    """
    part = F.pmod(F.xxhash64(F.lit("file"), F.col(key)), F.lit(files))
    assign_shards(docs, tree, key).repartition("shard", part).write.partitionBy("shard").parquet(path)
