"""A Merkle manifest of a dataset: one root for all records, and a proof for each.

The records of a source, in order, are the leaves of a tree in which every 16 neighbours
have one parent; the roots of all sources are the leaves of one more tree.  A record's proof
holds its siblings on every level, so whoever knows the root can check the record alone.

Proofs are made for many neighbouring leaves at once.  Each part of the leaves lists the
nodes that it can't derive from its own: at most one run at either end on every level.  One
join fetches them for all parts.  Then each part derives the nodes that its leaves share and
writes out the proof of every leaf.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rivulet.operators.ordered import number_rows

FANOUT = 16
#: Neighbouring leaves that one part proves.
PART = 2048
#: Levels that one shuffle hashes, for 16 ** 3 neighbours.
LEVELS = 3
#: The tree whose leaves are the roots of the sources; those count from 0.
TOP = -1
HEX = 64

PROOF = T.ArrayType(T.StructType([T.StructField("before", T.StringType()), T.StructField("after", T.StringType())]))


def record_hash(*fields: Column) -> Column:
    """SHA-256 of a record: each field as its UTF-8 size, a colon and its value, or - if null."""
    values = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-"))
                             for v in values]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its siblings lead to."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_hash(proof: Column) -> Column:
    """SHA-256 of all siblings in a proof, from the leaf's level upwards."""
    return F.sha2(F.concat_ws("", F.transform(proof, lambda level: F.concat(level["before"], level["after"]))), 256)


def width(size: Column, level: Column | int) -> Column:
    """How many nodes a tree of ``size`` leaves has on a level."""
    per_node = F.pow(F.lit(float(FANOUT)), F.lit(level) if isinstance(level, int) else level).cast("long")
    return F.floor((size + per_node - 1) / per_node)


def tree_nodes(leaves: DataFrame) -> DataFrame:
    """All nodes (tree, size, level, at, hash) of the trees with these leaves.

    ``leaves`` has tree, size (its number of leaves), at (the leaf's place) and hash.
    """
    def parents(nodes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT)), lambda run: F.sha2(
            F.concat_ws("", F.slice(nodes, (run * FANOUT + 1).cast("int"), FANOUT)), 256))

    span, level = FANOUT ** LEVELS, 0
    nodes = lowest = leaves.select("tree", "size", F.lit(0).alias("level"), "at", "hash")
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while largest > FANOUT ** level:
        levels = lowest.where(width(F.col("size"), level) > 1).groupBy(
            "tree", "size", F.floor(F.col("at") / span).alias("chunk")).agg(
            F.transform(F.array_sort(F.collect_list(F.struct("at", "hash"))), lambda n: n["hash"]).alias("n0"))
        for up in range(1, LEVELS + 1):
            levels = levels.withColumn(f"n{up}", parents(F.col(f"n{up - 1}")))
        above = levels.select("tree", "size", "chunk", F.posexplode(F.array(
            *[F.col(f"n{up}") for up in range(1, LEVELS + 1)])).alias("up", "hashes")).select(
            "tree", "size", "chunk", "up", F.posexplode("hashes").alias("k", "hash")).select(
            "tree", "size", (F.col("up") + 1 + level).alias("level"),
            (F.col("chunk") * F.pow(F.lit(float(FANOUT)), LEVELS - 1 - F.col("up")).cast("long") + F.col("k")).alias("at"),
            "hash").where(width(F.col("size"), F.col("level") - 1) > 1).checkpoint()
        level += LEVELS
        lowest = above.where(F.col("level") == level)
        nodes = nodes.unionByName(above)
    return nodes


def missing_nodes(pieces: DataFrame) -> DataFrame:
    """The nodes (part, tree, level, at) that each part can't derive from its own leaves.

    A piece is the leaves from ``low`` to ``high`` of a tree that a part holds.
    """
    level = F.col("level")
    levels = F.sequence(F.lit(0), F.ceil(F.log(float(FANOUT), F.col("size"))).cast("int"))
    at_level = pieces.select("part", "tree", "size", "low", "high", F.explode(levels).alias("level")).where(
        width(F.col("size"), level) > 1).select(
        "part", "tree", "level", width(F.col("size"), level).alias("width"),
        *[F.floor(F.col(end) / F.pow(F.lit(float(FANOUT)), level)).alias(end) for end in ("low", "high")])

    def run(end: str) -> Column:
        first = F.floor(F.col(end) / FANOUT) * FANOUT
        return F.sequence(first, first + FANOUT - 1)

    return at_level.select("part", "tree", "level", F.explode(F.concat(
        F.filter(run("low"), lambda at: at < F.col("low")),
        F.filter(run("high"), lambda at: (at > F.col("high")) & (at < F.col("width"))))).alias("at"))


class Climb:
    """The nodes of a tree that are derived from some of its leaves and fetched siblings."""

    def __init__(self, own: dict[int, str], size: int, fetched: list[dict[int, str]]):
        self.runs, level = [], 0
        while size > 1:
            if level < len(fetched):
                own = own | fetched[level]
            joined = {run: "".join([own[at] for at in range(run * FANOUT, min(run * FANOUT + FANOUT, size))])
                      for run in {at // FANOUT for at in own}}
            self.runs.append(joined)
            own = {run: sha256(text.encode()).hexdigest() for run, text in joined.items()}
            size, level = -(-size // FANOUT), level + 1
        self.root = own[0]

    def siblings(self, at: int) -> Iterator[tuple[str, str]]:
        """What stands before and after a leaf and its ancestors in their runs."""
        for joined in self.runs:
            text, cut = joined[at // FANOUT], at % FANOUT * HEX
            yield text[:cut], text[cut + HEX:]
            at //= FANOUT


def prove_part(leaves: pa.Table, fetched: pa.Table) -> pa.Table:
    """The rows of a part with subroot, root and proof."""
    known: dict[int, list[dict[int, str]]] = {}
    for tree, level, at, node in zip(*[fetched[name].to_pylist() for name in ("tree", "level", "at", "hash")]):
        levels = known.setdefault(tree, [])
        levels.extend({} for _ in range(level + 1 - len(levels)))
        levels[level][at] = node
    trees, places = leaves["tree"].to_pylist(), leaves["at"].to_pylist()
    own: dict[int, dict[int, str]] = {}
    for tree, at, leaf in zip(trees, places, leaves["hash"].to_pylist()):
        own.setdefault(tree, {})[at] = leaf
    sizes = dict(zip(trees, leaves["size"].to_pylist()))
    climbs = {tree: Climb(nodes, sizes[tree], known.get(tree, [])) for tree, nodes in own.items()}
    top = Climb({tree: climb.root for tree, climb in climbs.items()}, leaves["trees"][0].as_py(), known.get(TOP, []))
    to_root = {tree: list(top.siblings(tree)) for tree in climbs}
    before, after, ends = [], [], [0]
    for tree, at in zip(trees, places):
        for left, right in [*climbs[tree].siblings(at), *to_root[tree]]:
            before.append(left)
            after.append(right)
        ends.append(len(before))
    proofs = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
        [pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"]))
    return pa.table({"row": leaves["row"], "subroot": pa.array([climbs[tree].root for tree in trees], pa.string()),
                     "root": pa.array([top.root] * len(trees), pa.string()), "proof": proofs})


def inclusion_proofs(leaves: DataFrame) -> DataFrame:
    """Adds subroot (of the source), root and proof to records with source, doc_id and leaf.

    ``leaf`` is the record's hash.  Sources ascend by their UTF-8 bytes, a null one first;
    their records by doc_id, then by leaf, so repeated rows are leaves of their own and
    reruns agree.  ``proof`` lists, from the leaf's level up to the root, the joined hashes
    of the siblings before and after.  The only record of a dataset has an empty proof and
    is its own root; no records give no rows.  Other columns are passed on, but those named
    subroot, root or proof are replaced.
    """
    passed = [name for name in leaves.columns if name not in ("subroot", "root", "proof")]
    placed = number_rows(leaves.select(
        F.col("source").alias("source"), F.col("doc_id").alias("doc_id"), F.col("leaf").alias("hash"),
        F.struct(*passed).alias("row")), [F.col("source").asc_nulls_first(), F.col("doc_id").asc_nulls_first(), F.col("hash").asc()])
    sources = number_rows(placed.groupBy("source").agg(
        F.min("number").alias("first"), F.count(F.lit(1)).alias("size")), [F.col("source").asc_nulls_first()], "tree")
    trees = sources.count()
    named = sources.withColumnRenamed("source", "own_source")
    rows = placed.join(named, F.col("source").eqNullSafe(F.col("own_source"))).select(
        F.floor(F.col("number") / PART).alias("part"), "tree", "size", F.lit(trees).cast("long").alias("trees"),
        (F.col("number") - F.col("first")).alias("at"), "hash", "row").checkpoint()

    nodes = tree_nodes(rows.select("tree", "size", "at", "hash"))
    roots = nodes.where((width(F.col("size"), F.col("level")) == 1)).select(
        F.lit(TOP).cast("long").alias("tree"), F.lit(trees).cast("long").alias("size"), F.col("tree").alias("at"), "hash")
    nodes = nodes.unionByName(tree_nodes(roots))

    pieces = rows.groupBy("part", "tree", "size").agg(F.min("at").alias("low"), F.max("at").alias("high"))
    pieces = pieces.unionByName(rows.groupBy("part", F.lit(TOP).cast("long").alias("tree"), F.col("trees").alias("size")).agg(
        F.min("tree").alias("low"), F.max("tree").alias("high")))
    fetched = missing_nodes(pieces).join(nodes.drop("size"), ["tree", "level", "at"]).select(
        F.col("part").alias("asked_by"), *[F.col(name).alias(name) for name in ("tree", "level", "at", "hash")])
    schema = T.StructType([T.StructField("row", rows.schema["row"].dataType), T.StructField("subroot", T.StringType()),
                           T.StructField("root", T.StringType()), T.StructField("proof", PROOF)])
    proved = rows.groupBy("part").cogroup(fetched.groupBy("asked_by")).applyInArrow(prove_part, schema)
    return proved.select("row.*", "subroot", "root", "proof")
