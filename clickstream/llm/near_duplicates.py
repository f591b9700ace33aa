"""Groups of documents whose word shingles overlap.

Each document gets a signature by one-permutation hashing: its shingles are
hashed once and split into bins by their leading bits, and a bin keeps its
smallest hash. Empty bins borrow from a random filled bin, drawn anew for
each bin (optimal densification). Documents that agree in a band of
``BAND_ROWS`` bins become candidates, not as all pairs of a bucket but as a
star: each member with the bucket's first, and with the two before it.
Candidates are confirmed on their full sets of shingles, and confirmed links
joined to components.

A star misses links between members that are both unlike its centre. So each
larger bucket that confirmed links leave in several components is compared
again, in blocks that all hold its most central node; a bucket of one block is
so compared whole. The nodes of larger buckets then meet once more in buckets
of those that agree in a second band. Work grows with a bucket's members, not
with their pairs: two sets of similarity 0.8 whose only link lies in a bucket of
several blocks, and that neither a centre nor another text joins, are missed
with a probability of 1.4%.

Documents with equal sets are one node throughout, and of each bucket a batch
sends at most ``SENT_ON`` nodes to meet those of other batches; the others get
their star at once. So large groups of copies send few rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from clickstream.llm.repeated_passages import run_hashes, word_hashes
from clickstream.operators.graph import connected_components
from clickstream.operators.joins import join_replicated
from clickstream.sources.storage import ensure_checkpoint_dir
from clickstream.sources.tables import read_table

#: Two sets of similarity 0.8 miss all bands with a probability of 5 in a million.
BANDS = 40
BAND_ROWS = 6
BINS = BANDS * BAND_ROWS
MEMBERS_PER_TASK = 1000
SENT_ON = 8
#: In a star of so many nodes each has met each.
ALL_MET = 4
BLOCK = 250
#: How many bands further the second bands are with which large buckets are divided.
FINER_BANDS = (1, 7, 13)

_random = np.random.default_rng(17)
BORROW_FROM = np.array([_random.permutation(BINS) for _ in range(BINS)])
BIN_STARTS = (np.arange(BINS, dtype=object) * 2**64 // BINS).astype(np.uint64)
Batches = Iterable[pa.RecordBatch]


def shingle_set(text: str | None, words_each: int) -> np.ndarray:
    """Sorted hashes of the distinct shingles; a shorter text is one shingle, an empty one has none.

    A-Z are lower-cased; words end at a space or at a control from tab to carriage return.
    """
    hashes = word_hashes((text or "").encode().lower().split())
    return np.unique(run_hashes(hashes, min(words_each, len(hashes)))) if len(hashes) else hashes


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """A key per band of the signature of a non-empty shingle set."""
    at = np.searchsorted(shingles, BIN_STARTS)
    filled = at < np.append(at[1:], len(shingles))
    source = BORROW_FROM[np.arange(BINS), filled[BORROW_FROM].argmax(axis=1)]
    source = np.where(filled, np.arange(BINS), source)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in shingles[at[source]].reshape(BANDS, BAND_ROWS).T:
        keys = (keys ^ column) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the sets' intersection is at least ``percent`` of their union."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


def sketches(documents: DataFrame, words_each: int) -> DataFrame:
    """``doc_id, n_shingles, set_high, set_low, bands``: two halves of the set's digest, and its band keys."""
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_high", pa.int64()),
                        ("set_low", pa.int64()), ("bands", pa.list_(pa.int64()))])

    def sketch(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), words_each) for text in batch.column(1)]
            digests = np.array([np.frombuffer(xxh3_128_digest(s.tobytes()), np.int64) for s in sets]).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(digests[:, 0]),
                pa.array(digests[:, 1]), pa.array([band_keys(s) if len(s) else None for s in sets], schema.field(4).type),
            ], schema=schema)

    return documents.select("doc_id", "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_high long, set_low long, bands array<long>")


def _stars(keys: np.ndarray, nodes: np.ndarray, from_rank: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of rows sorted by key: each row's rank in its bucket, and the edges of those from ``from_rank`` on.

    An edge goes to the bucket's first node and to each of the two before.
    """
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    place = np.arange(len(keys))
    first = np.maximum.accumulate(np.where(new, place, 0))
    later = np.flatnonzero(place - first >= from_rank)
    ends = [np.stack([nodes[np.maximum(first[later], before)], nodes[later]]) for before in (0, later - 1, later - 2)]
    return place - first, *np.unique(np.concatenate(ends, axis=1), axis=1)


def stars_in_batch(batches: Batches) -> Iterator[pa.RecordBatch]:
    """From ``node, bands``: the nodes to send on under their keys, and candidates among the others (with ``other``)."""
    for batch in batches:
        nodes = np.repeat(batch.column(0).to_numpy(), BANDS)
        keys = batch.column(1).flatten().to_numpy()
        order = np.lexsort((nodes, keys))
        keys, nodes = keys[order], nodes[order]
        rank, left, right = _stars(keys, nodes, SENT_ON)
        sent = rank < SENT_ON
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate([keys[sent], left ^ right])), pa.array(np.concatenate([nodes[sent], left])),
            pa.array(np.concatenate([np.zeros(sent.sum(), np.int64), right]), mask=np.arange(sent.sum() + len(left)) < sent.sum())],
            names=["key", "node", "other"])


def stars_between_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Candidates from the rows of ``stars_in_batch`` sorted by key; a bucket may span batches."""
    key, open_nodes = None, np.zeros(0, np.int64)
    for batch in batches:
        settled = batch.column(2).is_valid().to_numpy(zero_copy_only=False)
        others = batch.column(2).fill_null(0).to_numpy()[settled]
        keys, nodes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        mine, keys, nodes = nodes[settled], keys[~settled], nodes[~settled]
        left = right = np.zeros(0, np.int64)
        if len(keys):
            if key == keys[0]:
                keys, nodes = np.concatenate([np.full(len(open_nodes), key), keys]), np.concatenate([open_nodes, nodes])
            rank, left, right = _stars(keys, nodes)
            bucket = nodes[len(nodes) - 1 - rank[-1]:]
            key, open_nodes = keys[-1], np.concatenate([bucket[:1], bucket[1:][-2:]])
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([mine, left])), pa.array(np.concatenate([others, right]))],
                                         names=["a", "b"])


def confirmed(documents: DataFrame, candidates: DataFrame, words_each: int, percent: int) -> DataFrame:
    """The ``a, b`` of ``candidates`` whose shingle sets are similar enough.

    Each ``b`` travels to its ``a``; an ``a`` with many partners gets a copy per
    ``MEMBERS_PER_TASK`` of them, so that no task has to take them all.
    """
    groups = (F.count(F.lit(1)) / MEMBERS_PER_TASK).cast("long")
    centers = candidates.groupBy("a").agg(groups.alias("groups"))
    members = candidates.join(centers, "a").select(
        F.col("b").alias("node"), "a", F.pmod(F.xxhash64("b"), F.col("groups") + 1).alias("part"), F.lit(True).alias("member"))
    routes = members.union(centers.select(
        F.col("a").alias("node"), "a", F.explode(F.sequence(F.lit(0), F.col("groups"))).alias("part"), F.lit(False)))
    texts = documents.select(F.col("doc_id").alias("node"), "text").where("node is not null")
    sent = (routes.join(texts, "node").select("a", "part", "member", "node", "text")
            .repartition("a", "part").sortWithinPartitions("a", "part", "member"))

    def compare(batches: Batches) -> Iterator[pa.RecordBatch]:
        center = np.zeros(0, np.uint64)
        for batch in batches:
            left, right = [], []
            for i in range(batch.num_rows):
                shingles = shingle_set(batch.column(4)[i].as_py(), words_each)
                if not batch.column(2)[i].as_py():
                    center = shingles
                elif similar(center, shingles, percent):
                    left.append(batch.column(0)[i].as_py())
                    right.append(batch.column(3)[i].as_py())
            yield pa.RecordBatch.from_arrays([pa.array(left, pa.int64()), pa.array(right, pa.int64())], names=["a", "b"])

    return sent.mapInArrow(compare, "a long, b long")


def merged(rows: DataFrame, components: DataFrame) -> DataFrame:
    """``rows`` with each ``component`` replaced by the one that it is now part of."""
    into = components.select(F.col("node").alias("component"), F.col("component").alias("_into"))
    return (rows.join(into, "component", "left")
            .withColumn("component", F.coalesce("_into", "component")).drop("_into"))


def in_buckets(nodes: DataFrame) -> DataFrame:
    """``key, node, component, finer`` for each band of ``node, component, bands``; ``finer`` are some other bands' keys."""
    def at(place: Column, key: Column) -> Column:
        others = [F.get("bands", (place + step) % BANDS) for step in FINER_BANDS]
        return F.struct(key.alias("key"), F.array(*others).alias("finer"))

    bands = F.explode(F.transform("bands", lambda key, place: at(place, key))).alias("band")
    return nodes.select("node", "component", bands).select("band.key", "node", "component", "band.finer")


def unsettled_buckets(rows: DataFrame, least: int) -> DataFrame:
    """The ``rows`` of buckets of ``least`` nodes or more in several components.

    ``blocks`` is the number of blocks for the bucket, ``places`` that of such buckets with the node.
    """
    mixed = (rows.groupBy("key").agg(F.count(F.lit(1)).alias("size"), (F.min("component") < F.max("component")).alias("mixed"))
             .where(F.col("mixed") & (F.col("size") >= least)).select("key", F.ceil(F.col("size") / BLOCK).alias("blocks")).checkpoint())
    return join_replicated(rows, mixed, "key").withColumn("places", F.count(F.lit(1)).over(Window.partitionBy("node")))


def blocks_of(members: DataFrame) -> DataFrame:
    """``key, block, node, component, central``: each bucket in blocks of about ``BLOCK`` nodes that all hold its centre.

    The centre is the node that is in most buckets, as the original of many variants is.
    """
    mine = members.select("key", F.pmod(F.xxhash64("node"), F.col("blocks")).alias("block"), "node", "component", F.lit(False).alias("central"))
    centres = members.groupBy("key", "blocks").agg(F.max(F.struct("places", "node", "component")).alias("centre"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block")
    return mine.union(centres.select("key", every, "centre.node", "centre.component", F.lit(True)))


def finer_buckets(members: DataFrame, components: DataFrame) -> DataFrame:
    """The nodes of buckets of several blocks, in buckets of those that agree in a second band too."""
    finer = F.explode(F.transform("finer", lambda other: F.xxhash64("key", other))).alias("key")
    return merged(members.where("blocks > 1"), components).select(finer, "node", "component", "finer")


def joining_links(sets: list[np.ndarray], components: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Pairs of components that similar non-empty sets join, none of them twice."""
    components, links = components.copy(), []
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    distinct, shingles = np.unique(np.concatenate(sets), return_inverse=True)
    for i in range(len(sets) - 1):
        apart = components[i + 1:] != components[i]
        if not apart.any():
            continue
        held = np.zeros(len(distinct), np.int64)
        held[shingles[starts[i]:starts[i + 1]]] = 1
        both = np.add.reduceat(held[shingles[starts[i + 1]:]], starts[i + 1:] - starts[i + 1])
        near = apart & (100 * both >= percent * (sizes[i] + sizes[i + 1:] - both))
        for other in np.unique(components[i + 1:][near]).tolist():
            links.append((int(components[i]), other))
            components[components == other] = components[i]
    return links


def settled(documents: DataFrame, blocks: DataFrame, words_each: int, percent: int) -> DataFrame:
    """``a, b``: the components that similar documents within a block join."""
    texts = documents.select(F.col("doc_id").alias("node"), "text").where("node is not null")

    def compare(block: pa.Table) -> pa.Table:
        block = block.sort_by([("central", "descending"), ("node", "ascending")])
        sets = [shingle_set(text.as_py(), words_each) for text in block["text"]]
        filled = np.flatnonzero([len(s) for s in sets])
        links = joining_links([sets[i] for i in filled], block["component"].to_numpy()[filled], percent) if len(filled) else []
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    # A text meets its node once, with the blocks it belongs to; a centre's many blocks are split over several rows.
    part = F.when(F.col("central"), F.floor(F.col("block") / 1000)).otherwise(F.lit(-1))
    places = blocks.groupBy("node", part.alias("part")).agg(F.collect_list(F.struct("key", "block", "component", "central")).alias("places"))
    sent = join_replicated(texts, places, "node").select("node", "text", F.explode("places").alias("place"))
    return sent.select("node", "text", "place.*").groupBy("key", "block").applyInArrow(compare, "a long, b long").distinct()


def group_near_duplicates(documents: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``doc_id, text``.

    ``component_id`` is the smallest ``doc_id`` that links lead to, and only
    that document is ``kept``. Documents without words link with nothing, and
    neither do rows without a ``doc_id``, which are kept. Rows that share a
    ``doc_id`` are taken for copies of one document.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    sketched = sketches(documents, words_each).checkpoint()
    nodes = (sketched.where("n_shingles > 0 and doc_id is not null").groupBy("set_high", "set_low")
             .agg(F.min("doc_id").alias("node"), F.any_value("bands").alias("bands")))
    candidates = (nodes.select("node", "bands").mapInArrow(stars_in_batch, "key long, node long, other long")
                  .repartition("key").sortWithinPartitions("key", "node")
                  .mapInArrow(stars_between_batches, "a long, b long").where("a <> b").distinct().checkpoint())
    links = confirmed(documents, candidates, words_each, percent)
    components = connected_components(links, "a", "b")
    groups = merged(nodes.withColumn("component", F.col("node")), components).checkpoint()
    buckets = in_buckets(groups)
    for least in (ALL_MET + 1, 2):
        members = unsettled_buckets(buckets, least).checkpoint()
        if members.isEmpty():
            break
        components = connected_components(settled(documents, blocks_of(members), words_each, percent), "a", "b")
        groups, buckets = merged(groups, components), finer_buckets(members, components)
    groups = groups.select("set_high", "set_low", "component")
    component = F.when(F.col("n_shingles") > 0, F.col("component"))
    return (sketched.drop("bands").join(groups, ["set_high", "set_low"], "left")
            .select("doc_id", "n_shingles", F.coalesce(component, "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of the stored documents by shingles of two words."""
    return group_near_duplicates(read_table(spark, root, "documents"), words_each=2)
