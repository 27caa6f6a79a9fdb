"""Near duplicates: documents linked by the overlap of their shingle sets.

1. Each text becomes a set of shingles and a SetSketch of it.  Documents with the same set
   are one node from here on, so a group of copies costs one row.
2. Bands of registers are bucket keys.  Two sets that overlap by 0.8 share one of the 40
   bands of 5 registers but for one pair in ten million.
3. In each bucket the node that meets most others is compared with the rest; most groups
   are then connected.
4. Buckets that still hold several components are put together by their largest one.  The
   nodes outside it meet all others in blocks of bounded size, and only links leave a
   block, so no link is lost and no table of pairs is made.
5. A pair is first judged by the likelihood of its registers, then confirmed on the full
   sets.  Links are joined to components.
"""

from __future__ import annotations

from collections import OrderedDict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet.llm.components import connected_components
from rivulet.llm.shingles import registers, shingle_set, surely_apart
from rivulet.session import ensure_checkpoint_dir
from rivulet.sources.tables import table_path

BANDS, BAND_ROWS = 40, 5
#: Texts are sketched so many at a time.
TEXTS = 256
#: Sets meet in blocks of about so many shingles on either side.
BLOCK_SHINGLES = 2_000_000


def sketched(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, n_shingles, set_key (a 128-bit hash of the set) and sketch of each text."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import hashlib
        with np.errstate(over="ignore"):
            for batch in batches:
                for at in range(0, len(batch), TEXTS):
                    part = batch.slice(at, TEXTS)
                    texts = part.column(1).cast(pa.binary()).to_pylist()
                    sets = [shingle_set(text or b"", shingle_words) for text in texts]
                    full = [k for k, one in enumerate(sets) if len(one)]
                    sketches: list[bytes | None] = [None] * len(sets)
                    for k, row in zip(full, registers([sets[k] for k in full], BANDS * BAND_ROWS)):
                        sketches[k] = row.tobytes()
                    yield pa.RecordBatch.from_arrays([
                        part.column(0), pa.array(map(len, sets), pa.int64()),
                        pa.array([hashlib.blake2b(one, digest_size=16).digest() for one in sets]),
                        pa.array(sketches, pa.binary())], ["doc_id", "n_shingles", "set_key", "sketch"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_key binary, sketch binary")


def confirm(shingle_words: int, percent: int) -> Callable:
    """Keeps the pairs whose full sets overlap by ``percent`` or more."""
    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recent: OrderedDict[int, np.ndarray] = OrderedDict()

        def full_set(node: int, text: bytes) -> np.ndarray:
            if node not in recent:
                recent[node] = shingle_set(text, shingle_words)
                if len(recent) > 64:
                    recent.popitem(last=False)
            recent.move_to_end(node)
            return recent[node]

        with np.errstate(over="ignore"):
            for batch in batches:
                if not len(batch):
                    continue
                pairs = batch.to_pydict()
                first, second = (np.frombuffer(b"".join(pairs[c]), np.uint16).reshape(len(batch), -1)
                                 for c in ("sketch_a", "sketch_b"))
                sizes = np.column_stack([pairs["size_a"], pairs["size_b"]]).astype(float)
                linked = []
                for k in np.flatnonzero(~surely_apart(first, second, sizes, percent / 100)):
                    a, b = (full_set(pairs[f"{c}"][k], pairs[f"text_{c}"][k]) for c in "ab")
                    common = len(np.intersect1d(a, b, assume_unique=True))
                    if 100 * common >= percent * (len(a) + len(b) - common):
                        linked.append(k)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(c).take(pa.array(linked, pa.int64())) for c in ("a", "b")], ["a", "b"])
    return confirmed


def meet(shingle_words: int, percent: int) -> Callable:
    """Links between the outer nodes of a block and its nodes of other components.

    One link from a node to each other component is enough to join them.
    """
    def met(block: pa.Table) -> pa.Table:
        node, component, size = (block.column(c).to_numpy() for c in ("node", "component", "size"))
        outer, texts = block.column("outer").to_numpy(), block.column("text")
        sketch = np.frombuffer(b"".join(block.column("sketch").to_pylist()), np.uint16).reshape(len(block), -1)
        inner = np.flatnonzero(~outer)
        sets: dict[int, np.ndarray] = {}

        def full_set(k: int) -> np.ndarray:
            if k not in sets:
                sets[k] = shingle_set(texts[k].as_py(), shingle_words)
            return sets[k]

        links = []
        with np.errstate(over="ignore"):
            for x in np.flatnonzero(outer):
                others = inner[component[inner] != component[x]]
                sizes = np.column_stack([np.full(len(others), size[x]), size[others]]).astype(float)
                near = others[~surely_apart(sketch[x], sketch[others], sizes, percent / 100)]
                if not len(near):
                    continue
                own, found = full_set(x), [full_set(k) for k in near]
                lengths = np.array([len(one) for one in found])
                values = np.concatenate(found)
                at = np.minimum(np.searchsorted(own, values), len(own) - 1)
                common = np.add.reduceat(own[at] == values, np.cumsum(lengths) - lengths, dtype=np.int64)
                linked = near[100 * common >= percent * (len(own) + lengths - common)]
                links += [(node[x], node[k]) for k in linked[np.unique(component[linked], return_index=True)[1]]]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()),
                         "b": pa.array([b for _, b in links], pa.int64())})
    return met


def links_between(apart: DataFrame, known: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links (a, b) between components that share buckets.

    ``apart``: main (a component), node and component; ``known``: node, size, sketch, text.
    """
    members = apart.join(known.select("node", "size"), "node")
    outer = F.col("component") != F.col("main")
    blocks = members.groupBy("main").agg(*[
        F.ceil(F.sum(F.when(kept, F.col("size")).otherwise(0)) / BLOCK_SHINGLES).alias(name)
        for name, kept in (("outer_blocks", outer), ("blocks", F.lit(True)))])
    placed = apart.join(blocks, "main").join(known, "node")

    def side(is_outer: bool, own: str, other: str) -> DataFrame:
        """Each node in its own block of one side, once for each block of the other."""
        count = {"outer_block": "outer_blocks", "block": "blocks"}
        return placed.where(outer if is_outer else F.lit(True)).select(
            "main", "node", "component", "size", "sketch", "text", F.lit(is_outer).alias("outer"),
            F.pmod(F.xxhash64("node"), F.col(count[own])).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(count[other]) - 1)).alias(other))

    both = side(True, "outer_block", "block").unionByName(side(False, "block", "outer_block"))
    return both.groupBy("main", "outer_block", "block").applyInArrow(
        meet(shingle_words, percent), "a long, b long")


def linked_nodes(docs: DataFrame, nodes: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """node and component of the nodes that have a link.  ``nodes``: node, size, sketch."""
    width = 2 * BAND_ROWS
    bands = F.array(*[F.xxhash64(F.lit(k), F.substring("sketch", k * width + 1, width)) for k in range(BANDS)])
    keyed = nodes.select("node", F.explode(bands).alias("key"))
    crowded = keyed.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high"),
                                       F.count(F.lit(1)).alias("size")).where("low < high")
    buckets = keyed.join(crowded.select("key", F.col("size").alias("bucket")), "key").checkpoint()
    # A node's meetings with others, over all its buckets: the centre of a group has most.
    met = buckets.groupBy("node").agg(F.sum("bucket").alias("met"))
    known = nodes.join(met, "node").join(
        docs.select(F.col("doc_id").alias("node"), F.col("text").cast("binary").alias("text")), "node").checkpoint()
    sides = [known.select(F.col("node").alias(c), F.col("size").alias(f"size_{c}"),
                          F.col("sketch").alias(f"sketch_{c}"), F.col("text").alias(f"text_{c}")) for c in "ab"]

    def compared(pairs: DataFrame) -> DataFrame:
        pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
        return pairs.join(sides[0], "a").join(sides[1], "b").mapInArrow(
            confirm(shingle_words, percent), "a long, b long").distinct().checkpoint()

    placed = buckets.join(met, "node")
    centre = placed.groupBy("key").agg(F.max_by("node", F.struct("met", -F.col("node"))).alias("b"))
    links = compared(placed.join(centre, "key").where("node <> b").select(F.col("node").alias("a"), "b"))
    components = connected_components(links)
    labelled = buckets.join(components, "node", "left").select(
        "key", "node", F.coalesce("component", "node").alias("component"))
    parts = labelled.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
    main = parts.groupBy("key").agg(F.max_by("component", F.struct("n", "component")).alias("main"),
                                    F.count(F.lit(1)).alias("parts")).where("parts > 1")
    apart = labelled.join(main, "key").select("main", "node", "component").distinct().checkpoint()
    more = links_between(apart, known, shingle_words, percent).checkpoint()
    return components if more.isEmpty() else connected_components(links.unionByName(more))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that are linked by overlapping shingle sets.

    Two documents are linked when 100 times the size of the intersection of their sets is
    at least ``percent`` times that of the union.  Returns for each row of ``docs``
    (``doc_id``, ``text``): doc_id, n_shingles, component_id (the smallest doc_id that is
    reachable over links, its own included) and kept (whether that is its own).

    Null and empty texts have no shingles and no links.  Rows that share a doc_id count as
    one document with several texts.  A row without doc_id has no component and is kept.
    Other columns are not read; an empty table gives no rows.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    sketches = sketched(docs, shingle_words).checkpoint()
    linkable = F.col("n_shingles") > 0
    nodes = sketches.where(linkable & F.col("doc_id").isNotNull()).groupBy(
        "set_key", "n_shingles", "sketch").agg(F.min("doc_id").alias("node"))
    nodes = nodes.withColumnRenamed("n_shingles", "size").checkpoint()
    components = linked_nodes(docs, nodes.select("node", "size", "sketch"), shingle_words, percent)
    groups = nodes.select("set_key", "node").join(components, "node", "left").select(
        "set_key", F.coalesce("component", "node").alias("component_id"))
    found = sketches.select("doc_id", "n_shingles", F.when(linkable, F.col("set_key")).alias("set_key")).join(
        groups, "set_key", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.col("doc_id").eqNullSafe(component).alias("kept"))


def near_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's group of near duplicates, by runs of two words."""
    return near_duplicates(spark.read.parquet(table_path(base_dir, "documents")), shingle_words=2)
