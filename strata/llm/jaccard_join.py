"""Exact n-gram Jaccard self-join of documents through signature trees.

Two documents link when their sets of distinct word 5-grams overlap by at least
three quarters of their union. The join is exact and runs in four steps:

1. *Shared n-grams.* Unrelated documents share almost nothing, so n-grams found
   in one set only are dropped first. A set whose n-grams are too often its own
   cannot link with any other and leaves the search. A share of all n-grams decides
   that for most sets, then all n-grams of the others.
2. *Keys.* The rest are ordered from rare to common. Linked sets must share one of
   their first few n-grams (the prefix-filter rule), which become tree roots.
3. *First links.* Each set is compared with the smallest set under its roots, then
   with one more; that joins groups of copies, however large, with a few comparisons
   a set.
4. *Signature trees.* Sets that meet under roots and are not yet connected form
   blocks of bounded size, with OR-combined n-gram bitmaps and size ranges. Pairs of
   blocks are followed only while their largest possible overlap suffices. Then one
   task counts the overlaps of all their sets at once and returns only the links that
   connect them, so no table of pairs arises, however large a group is.

Equal sets are handled once, so copies are never expanded into pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import connected_components
from strata.llm.packing import PACKED_SCHEMA, pack, received
from strata.llm.storage import shuffle_partitions, stored
from strata.llm.text_arrays import distinct_per_document, find_words, mix, ngram_hashes, span_hashes, text_slices

NGRAM_WORDS = 5
#: Share of all n-gram hashes that every set sends to the first search for shared ones.
#: It exceeds the quarter that a prefix needs.
SENT_SHARE = 0.3
#: 64-bit words of a signature bitmap.
SIGNATURE_WORDS = 32
#: Sets of one block, of which a task compares two at a time.
BLOCK_SETS = 256
#: Bits of the filter that tells tasks which documents' sets the comparison needs.
FILTER_BITS = 2**27
_BITS = [f"bits{i}" for i in range(SIGNATURE_WORDS)]
_SENT_BELOW = int(SENT_SHARE * 2**32)


def needed_overlap(a: F.Column, b: F.Column) -> F.Column:
    """Smallest overlap of linked sets with these sizes: 100 * overlap >= 75 * union."""
    return F.ceil((a + b) * 3 / 7)


class _Sets:
    """Distinct n-grams of a slice's documents, with each document's size and set id."""

    def __init__(self, part):
        words = find_words(part)
        values, bounds = ngram_hashes(span_hashes(part.data, words.starts, words.ends), words.bounds, NGRAM_WORDS)
        self.values, self.bounds = distinct_per_document(values, bounds)
        self.sizes = np.diff(self.bounds)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(self.values ^ np.uint64(0x5BD1E995)), dtype=np.uint64)])
        self.ids = mix(sums[self.bounds[1:]] - sums[self.bounds[:-1]] + self.sizes.astype(np.uint64)).view(np.int64)
        prefix = self.sizes - (3 * self.sizes + 3) // 4 + 1
        rank = np.arange(len(self.values)) - np.repeat(self.bounds[:-1], self.sizes)
        self.sent = ((self.values >> np.uint64(32)) < _SENT_BELOW) | (rank < np.repeat(prefix, self.sizes))
        sent = np.concatenate([[0], np.cumsum(self.sent)])
        #: N-grams of its own with which a set still has room for one shared n-gram in its prefix.
        self.spare = sent[self.bounds[1:]] - sent[self.bounds[:-1]] - prefix

    def marked(self, wanted: np.ndarray, doc_ids: np.ndarray) -> np.ndarray:
        """Which documents' places in the filter are marked."""
        spot = (self.ids ^ doc_ids) & (FILTER_BITS - 1)
        return (wanted[spot >> 6] >> (spot & 63)) & 1 > 0


def _set_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column("text")):
            sets = _Sets(part)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(part.first, part.last - part.first), pa.array(sets.sizes),
                 pa.array(sets.ids, mask=sets.sizes == 0), pa.array(sets.spare)],
                ["doc_id", "n_shingles", "set_id", "spare"])


def _sent_ngrams(buckets: int, wanted=None):
    """N-grams with their sets, packed by bucket: a share of every set's, or with a filter all of the marked documents'."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                sets = _Sets(part)
                sent = sets.sent if wanted is None else np.repeat(sets.marked(wanted.value, batch.column("doc_id").to_numpy()[part.first:part.last]), sets.sizes)
                values = sets.values[sent]
                owners = np.repeat(sets.ids, sets.sizes)[sent]
                values, owners = _distinct_pairs(values, owners)
                bucket = ((values & np.uint64(0xFFFFFFFF)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
                # Two entries prove an n-gram shared; further ones of this slice need no
                # particular bucket, so a very common n-gram does not fill its own.
                again = np.zeros(len(values), bool)
                again[2:] = (values[2:] == values[1:-1]) & (values[2:] == values[:-2])
                bucket[again] = np.arange(again.sum()) * 2654435761 % buckets
                yield pack(bucket, [values, owners, again], buckets)
    return run


def _distinct_pairs(values: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((owners, values))
    values, owners = values[order], owners[order]
    keep = np.ones(len(values), bool)
    keep[1:] = (values[1:] != values[:-1]) | (owners[1:] != owners[:-1])
    return values[keep], owners[keep]


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The n-grams of this task's buckets that several sets have, with each of these sets."""
    values, owners, known = received(batches, ["u8", "i8", "?"])
    if not len(values):
        return
    yield _distinct_pairs(values[known], owners[known])
    values, owners = _distinct_pairs(values[~known], owners[~known])
    same = values[1:] == values[:-1]
    shared = np.concatenate([[False], same]) | np.concatenate([same, [False]]) if len(values) else np.zeros(0, bool)
    yield values[shared], owners[shared]


def _shared_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for _, owners in _shared(batches):
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(owners, return_counts=True)], ["set_id", "n"])


def _shared_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for v, o in _shared(batches):
        for at in range(0, len(v), 1 << 17):
            yield pa.RecordBatch.from_arrays([pa.array(v[at:at + (1 << 17)].view(np.int64)), pa.array(o[at:at + (1 << 17)])], ["ngram", "set_id"])


def _set_contents(wanted):
    """Contents of the documents whose place in the filter is marked; a few others pass by chance and are never joined."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for part in text_slices(batch.column("text")):
                sets = _Sets(part)
                chosen = sets.marked(wanted.value, ids[part.first:part.last])
                members = np.repeat(chosen, sets.sizes)
                values, sizes = sets.values[members], sets.sizes[chosen]
                bits = np.zeros((len(sizes), SIGNATURE_WORDS), np.uint64)
                bit = mix(values) >> np.uint64(32)
                np.bitwise_or.at(bits, (np.repeat(np.arange(len(sizes)), sizes), (bit >> np.uint64(6)) % np.uint64(SIGNATURE_WORDS)),
                                 np.uint64(1) << (bit & np.uint64(63)))
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values.view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(sets.ids[chosen]), pa.array(sizes), lists, *(pa.array(bits[:, i].view(np.int64)) for i in range(SIGNATURE_WORDS))],
                    ["set_id", "size", "ngrams", *_BITS])
    return run


def _filter_of(owners: DataFrame) -> np.ndarray:
    """A bitmap of fixed size with the places of ``owners(set_id, doc_id)``."""
    spot = F.col("set_id").bitwiseXOR(F.col("doc_id")).bitwiseAND(FILTER_BITS - 1)
    rows = (owners.select(F.shiftright(spot, 6).alias("word"), F.expr("shiftleft(1L, cast((set_id ^ doc_id) & 63 as int))").alias("bit"))
            .groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow())
    bitmap = np.zeros(FILTER_BITS // 64, np.int64)
    bitmap[rows.column("word").to_numpy()] = rows.column("bits").to_numpy()
    return bitmap


def jaccard_components(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``documents(doc_id, text)``.

    ``n_shingles`` is the number of distinct word 5-grams; a text of fewer words
    counts as one, a text without words (or null) as none, and such a document
    links with nothing. ``component_id`` is the smallest doc_id reachable through
    links. Rows with a null doc_id link with nothing and have no component.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sets = stored(texts.mapInArrow(_set_rows, "doc_id long, n_shingles long, set_id long, spare long"), "sets")
    linkable = sets.where("doc_id is not null and set_id is not null")
    distinct = linkable.groupBy("set_id").agg(F.min("doc_id").alias("doc_id"), F.min("n_shingles").alias("size"), F.min("spare").alias("spare"))

    roots, contents = _roots_and_contents(texts.where("doc_id is not null"), distinct)
    links = _first_links(roots, contents)
    groups = connected_components(links)
    for search in (_second_links, _tree_links):
        more = stored(search(_open_leaves(roots, groups), contents), "links")
        if not more.isEmpty():
            groups = connected_components(groups.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(more))

    member = distinct.join(groups.withColumnRenamed("id", "set_id"), "set_id", "left").select(
        "set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
    smallest = member.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = member.join(smallest, "component").select("set_id", "component_id")
    return sets.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def _roots_and_contents(texts: DataFrame, distinct: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sets that may link: ``(ngram, set_id, size, rest)`` for their root n-grams, and their contents with bitmaps.

    ``rest`` counts the shared n-grams from this one on: the largest overlap with a set that has none of those before it.
    """
    buckets = shuffle_partitions(texts)
    context = texts.sparkSession.sparkContext

    def gathered(wanted, run, schema: str) -> DataFrame:
        return texts.mapInArrow(_sent_ngrams(buckets, wanted), PACKED_SCHEMA).repartitionById(buckets, F.col("bucket")).mapInArrow(run, schema)

    # A repeated entry may count twice here, which only keeps a set in the search.
    likely = gathered(None, _shared_counts, "set_id long, n long").groupBy("set_id").agg(F.sum("n").alias("n")).join(distinct, "set_id").where("n > spare")
    likely = context.broadcast(_filter_of(likely.select("set_id", "doc_id")))
    # Of all its n-grams, a linked set shares three quarters.
    found = (gathered(likely, _shared_ngrams, "ngram long, set_id long").groupBy("set_id").agg(F.collect_set("ngram").alias("ngrams")).join(distinct, "set_id")
             .withColumn("take", F.size("ngrams") - F.ceil(F.col("size") * 3 / 4) + 1).where("take > 0"))
    found = stored(found.select("set_id", "doc_id", "size", "take", "ngrams"), "candidates")

    ngrams = found.select("set_id", "size", "take", F.explode("ngrams").alias("ngram"))
    common = ngrams.groupBy("ngram").agg(F.count("*").alias("sets")).where("sets > 1")
    ordered = (ngrams.join(common, "ngram", "left").groupBy("set_id", "size", "take")
               .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("sets", F.lit(1)).alias("place"), "ngram", "sets"))).alias("ngrams")))
    roots = ordered.select("set_id", "size", F.size("ngrams").alias("shared"), F.posexplode(F.slice("ngrams", 1, F.col("take").cast("int"))).alias("place", "r"))
    roots = stored(roots.where("r.sets > 1").select(F.col("r.ngram").alias("ngram"), "set_id", "size", (F.col("shared") - F.col("place")).alias("rest")), "roots")
    owners = found.join(roots.select("set_id").distinct(), "set_id", "left_semi").select("set_id", "doc_id")
    wanted = context.broadcast(_filter_of(owners))
    contents = texts.mapInArrow(_set_contents(wanted), "set_id long, size long, ngrams array<long>, " + ", ".join(f"{b} long" for b in _BITS))
    return roots, stored(contents, "contents")


def _signatures(contents: DataFrame) -> DataFrame:
    """Bitmap and size range of each set; ``hidden`` counts the n-grams that share another's bit."""
    return contents.select("set_id", F.col("size").alias("least"), F.col("size").alias("most"),
                           (F.col("size") - sum(F.bit_count(b) for b in _BITS)).alias("hidden"), *_BITS)


def _possible(pairs: DataFrame, signatures: DataFrame, key: str) -> DataFrame:
    """The pairs ``(a, b)`` of nodes or sets whose largest possible overlap, by bitmaps and sizes, suffices."""
    side = lambda name: signatures.select(F.col(key).alias(name), F.struct("least", "most", "hidden", *_BITS).alias(f"node_{name}"))
    common = sum(F.bit_count(F.col(f"node_a.{b}").bitwiseAND(F.col(f"node_b.{b}"))) for b in _BITS)
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where("4 * node_a.most >= 3 * node_b.least and 4 * node_b.most >= 3 * node_a.least")
            .where(common + F.least("node_a.hidden", "node_b.hidden") >= needed_overlap(F.col("node_a.least"), F.col("node_b.least"))).select("a", "b"))


def _compared(pairs: DataFrame, contents: DataFrame) -> DataFrame:
    """The pairs of sets ``(a, b)`` that link: those that can, by exact comparison."""
    pairs = stored(_possible(pairs, _signatures(contents), "set_id"), "pairs")
    members = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    needed = contents.select("set_id", "size", "ngrams").join(members, "set_id", "left_semi")
    side = lambda name: needed.select(F.col("set_id").alias(name), F.col("size").alias(f"size_{name}"), F.col("ngrams").alias(f"ngrams_{name}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .where(F.size(F.array_intersect("ngrams_a", "ngrams_b")) >= needed_overlap(F.col("size_a"), F.col("size_b"))).select("a", "b"))


def _first_links(roots: DataFrame, contents: DataFrame) -> DataFrame:
    heads = roots.groupBy("ngram").agg(F.min("set_id").alias("a"))
    pairs = roots.join(heads, "ngram").where("a < set_id").select("a", F.col("set_id").alias("b")).distinct()
    return _compared(pairs, contents)


def _open_leaves(roots: DataFrame, groups: DataFrame) -> DataFrame:
    """``(ngram, set_id, size, rest, node)`` under roots whose sets are not all connected yet; a node is a connected group.

    The smallest set under each root has met all others already, so it stays out.
    """
    heads = roots.groupBy("ngram").agg(F.min("set_id").alias("head"), F.count("*").alias("sets")).where("sets > 2").drop("sets")
    placed = roots.join(heads, "ngram").where("set_id > head").join(groups.withColumnRenamed("id", "set_id"), "set_id", "left").select(
        "ngram", "set_id", "size", "rest", F.coalesce("component", "set_id").alias("node"))
    open_roots = placed.groupBy("ngram").agg(F.min("node").alias("x"), F.max("node").alias("y")).where("x < y").select("ngram")
    return stored(placed.join(open_roots, "ngram"), "leaves")


def _second_links(leaves: DataFrame, contents: DataFrame) -> DataFrame:
    """Links to one more set of each root, another one for each, which connects most of what is left of large groups."""
    place = F.xxhash64("set_id", "ngram")
    heads = leaves.groupBy("ngram").agg(F.min_by(F.struct("set_id", "node"), place).alias("head"))
    pairs = leaves.join(heads, "ngram").where("node <> head.node").select(
        F.greatest("set_id", "head.set_id").alias("a"), F.least("set_id", "head.set_id").alias("b")).distinct()
    return _compared(pairs, contents)


def _blocks(leaves: DataFrame) -> DataFrame:
    """``set_id, cluster, level, inside, part``: the sets that meet under open roots, directly or through others, in blocks.

    Linked sets have the same level of size or neighbouring ones. A node with more sets
    than a block holds has blocks of its own, which ``inside`` names.
    """
    heads = leaves.groupBy("ngram").agg(F.min("set_id").alias("b"))
    clusters = connected_components(leaves.join(heads, "ngram").select(F.col("set_id").alias("a"), "b"))
    members = leaves.select("set_id", "size", "node").distinct()
    large = members.groupBy("node").agg(F.count("*").alias("sets")).where(F.col("sets") > BLOCK_SETS).select("node", F.col("node").alias("inside"))
    placed = stored(members.join(clusters.withColumnRenamed("id", "set_id"), "set_id").join(large, "node", "left").select(
        "set_id", F.col("component").alias("cluster"), F.floor(F.log("size") / math.log(4 / 3)).alias("level"), F.coalesce("inside", F.lit(0)).alias("inside")), "members")
    parts = placed.groupBy("cluster", "level", "inside").agg(F.ceil(F.count("*") / BLOCK_SETS).alias("parts"))
    return placed.join(parts, ["cluster", "level", "inside"]).select("set_id", "cluster", "level", "inside", F.pmod(F.xxhash64("set_id"), "parts").alias("part"))


def _tree_links(leaves: DataFrame, contents: DataFrame) -> DataFrame:
    """Links between sets of different nodes that meet under open roots, by dual traversal of blocks and then their sets."""
    blocks = stored(_blocks(leaves).select("*", F.xxhash64("cluster", "level", "inside", "part").alias("block")), "blocks")
    signatures = blocks.select("set_id", "block").join(_signatures(contents), "set_id").groupBy("block").agg(
        F.min("least").alias("least"), F.max("most").alias("most"), F.max("hidden").alias("hidden"), *(F.bit_or(b).alias(b) for b in _BITS))
    one = blocks.select("cluster", "level", "inside", F.col("block").alias("a")).distinct()
    other = one.select("cluster", F.explode(F.array("level", F.col("level") - 1)).alias("level"), F.col("level").alias("own"), F.col("inside").alias("of"), F.col("a").alias("b"))
    pairs = one.join(other, ["cluster", "level"]).where("(own > level or a <= b) and (inside = 0 or inside <> of)").select("a", "b")
    pairs = stored(_possible(pairs, signatures, "block"), "block_pairs")
    asked = pairs.select("a", "b", F.explode(F.array_distinct(F.array("a", "b"))).alias("block"))
    return (asked.join(blocks.select("block", "set_id"), "block").join(contents.select("set_id", "ngrams").dropDuplicates(["set_id"]), "set_id")
            .select("a", "b", "set_id", "ngrams").groupBy("a", "b").applyInArrow(_linked_sets, "a long, b long"))


def _linked_sets(rows: pa.Table) -> pa.Table:
    """Links that connect all linked sets of two blocks: each set with the smallest one that it reaches."""
    ids = rows.column("set_id").to_numpy()
    lists = rows.column("ngrams").combine_chunks()
    sizes = lists.value_lengths().to_numpy().astype(np.int64)
    overlap = overlaps(lists.flatten().to_numpy(), np.repeat(np.arange(len(ids)), sizes), len(ids))
    near = 7 * overlap >= 3 * (sizes[:, None] + sizes[None, :])
    lowest = ids
    while True:
        lower = np.where(near, lowest[None, :], lowest[:, None]).min(axis=1)
        if (lower == lowest).all():
            break
        lowest = lower
    found = np.flatnonzero(lowest < ids)
    return pa.table([pa.array(ids[found]), pa.array(lowest[found])], ["a", "b"])


def overlaps(values: np.ndarray, owners: np.ndarray, sets: int) -> np.ndarray:
    """How many values each two of the sets have in common; ``owners`` numbers the set of each value."""
    _, column, times = np.unique(values, return_inverse=True, return_counts=True)
    shared = times > 1
    column, owners = (np.cumsum(shared) - 1)[column[shared[column]]], owners[shared[column]]
    order = np.argsort(column, kind="stable")
    column, owners = column[order], owners[order]
    total = np.zeros((sets, sets), np.float32)
    for first in range(0, int(shared.sum()), 4096):
        some = slice(*np.searchsorted(column, [first, first + 4096]))
        has = np.zeros((sets, 4096), np.float32)
        has[owners[some], column[some] - first] = 1
        total += has @ has.T
    return total.astype(np.int64)


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their word 5-grams."""
    return jaccard_components(spark.read.parquet(f"{tables_dir}/documents.parquet"))
