"""Near-duplicate documents by fast similarity sketching, banding and exact checks.

A document is its set of distinct five-word shingles. Its sketch has a fixed
number of bins. In each round every shingle falls into one hashed bin and the
smallest hash stays; after as many rounds as there are bins, round k puts all
shingles into bin k. So every bin is filled, mostly within a round or two, and
the share of equal bins of two sketches is concentrated around the similarity
of the sets. Documents that agree on all bins of a band are compared.

Documents with equal sets are one class. In each group of classes that share a
band, all are compared with the group's smallest one, which joins most of a
large group in one step. Members that stay outside the group's largest
component are then compared with the others, in blocks: first by sketch, then,
where these are alike, by whole sets. So a large group costs its size times
the blocks of such outsiders. Only links that join components come out. No
link is given up to save work.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotledger.llm import textbytes as tb
from lotledger.llm.components import connected_components
from lotledger.session import materialize

SHINGLE_WORDS = 5
#: Linked if at least this share, in hundredths, of the joint shingles is common.
SIMILAR_PERCENT = 75
BINS = 128
#: 32 bands of 4 bins: a pair of similarity 0.75 shares none with a chance of 5 in a million.
BAND_BINS = 4
#: Equal bins (of 128) below which a pair is taken to be unlike. At similarity 0.75 it has 96,
#: with a standard deviation of 5.
ALIKE_BINS = 64
#: Most classes of a block on average, and most distinct shingles.
BLOCK_CLASSES, BLOCK_SHINGLES = 1024, 1 << 21

_FULL = np.uint64(0xFFFFFFFFFFFFFFFF)
_LOW = np.uint64((1 << 56) - 1)


def fast_sketch(doc: np.ndarray, elements: np.ndarray, n_docs: int) -> np.ndarray:
    """Bins of every document's set; documents without elements keep all bits set."""
    bins = np.full((n_docs, BINS), _FULL)
    flat = bins.reshape(-1)
    for turn in range(2 * BINS):
        if not len(doc):
            break
        hashed = tb.mix(elements + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))
        value = (hashed & _LOW) | np.uint64(turn << 56)
        at = (hashed >> np.uint64(57)).astype(np.int64) if turn < BINS else turn - BINS
        np.minimum.at(flat, doc * BINS + at, value)
        open_docs = (bins == _FULL).any(1)
        left = open_docs[doc]
        doc, elements = doc[left], elements[left]
    return bins


def _shingle_sets(data: np.ndarray, offsets: np.ndarray):
    data = tb.LOWER[data]
    starts, ends, bounds = tb.words(data, offsets, tb.SPACE)
    hashes, doc, _ = tb.shingles(tb.word_hashes(data, starts, ends), bounds, SHINGLE_WORDS, whole_if_short=True)
    return tb.distinct_per_text(hashes, doc)


SKETCHES = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("n_shingles", T.LongType()),
    T.StructField("set_a", T.LongType()), T.StructField("set_b", T.LongType()),
    T.StructField("bands", T.ArrayType(T.LongType())), T.StructField("sketch", T.BinaryType())])


MEMBERS = T.StructType([
    T.StructField("band", T.LongType()), T.StructField("block", T.IntegerType()), T.StructField("probe_block", T.IntegerType()),
    T.StructField("place", T.IntegerType()), T.StructField("rep", T.LongType()), T.StructField("component", T.LongType()),
    T.StructField("sketch", T.BinaryType()), T.StructField("bands", T.ArrayType(T.LongType())),
    T.StructField("probe", T.BooleanType()), T.StructField("outside", T.BooleanType())])


def _sketch_batches(batches):
    multipliers = tb.mix(np.arange(1, BAND_BINS + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        for first, offsets, data in tb.text_chunks(batch.column("text")):
            n = len(offsets) - 1
            doc, elements = _shingle_sets(data, offsets)
            digest = np.zeros((2, n), np.uint64)
            for i in range(2):
                np.add.at(digest[i], doc, tb.mix(elements + np.uint64(i + 1)))
            bins = fast_sketch(doc, elements, n)
            grouped = bins.reshape(n, BINS // BAND_BINS, BAND_BINS)
            bands = tb.mix((grouped * multipliers).sum(2, dtype=np.uint64)
                           + np.arange(BINS // BAND_BINS, dtype=np.uint64))
            low = (bins & np.uint64(0xFF)).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id")[first:first + n].cast(pa.int64()),
                pa.array(np.bincount(doc, minlength=n).astype(np.int64)),
                pa.array(digest[0].view(np.int64)), pa.array(digest[1].view(np.int64)),
                pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * bands.shape[1], pa.int32()),
                                         pa.array(bands.view(np.int64).reshape(-1))),
                pa.array([row.tobytes() for row in low], pa.binary())], SKETCHES.names)
        tb.release_memory()


@F.arrow_udf(T.BooleanType())
@tb.memory_released
def _linked(left: pa.Array, right: pa.Array) -> pa.Array:
    """Whether the two texts' whole shingle sets are similar enough."""
    out = []
    for i in range(0, len(left), 256):
        n, sizes, keys = len(left[i:i + 256]), 0, []
        for column in (left, right):
            for first, offsets, data in tb.text_chunks(column[i:i + 256]):
                doc, elements = _shingle_sets(data, offsets)
                sizes = sizes + np.bincount(doc + first, minlength=n)
                keys.append(((doc + first).astype(np.uint64) << np.uint64(52)) | elements)
        keys = np.sort(np.concatenate(keys))
        common = np.bincount((keys[1:][keys[1:] == keys[:-1]] >> np.uint64(52)).astype(np.int64), minlength=n)
        out.append((common > 0) & (100 * common >= SIMILAR_PERCENT * (sizes - common)))
    return pa.array(np.concatenate(out) if out else np.zeros(0, bool))


def _confirmed(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (a, b) of document ids whose texts are linked."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = texts.join(wanted, "doc_id").select("doc_id", "text")
    return (pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("left")), "a")
            .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("right")), "b")
            .where(_linked("left", "right")).select("a", "b"))


def _alike(table: pa.Table):
    """Yields each probe with the members of other components whose sketches are alike, each pair in one group only."""
    sketches = np.array([np.frombuffer(s, np.uint8) for s in table.column("sketch").to_pylist()])
    # Groups are formed by these; sketches hold only the bins' low bytes, which may agree where bands do not.
    bands = table.column("bands").combine_chunks().flatten().to_numpy().reshape(len(sketches), -1)
    rep, component = table.column("rep").to_numpy(), table.column("component").to_numpy()
    probe, outside = (table.column(c).to_numpy(zero_copy_only=False) for c in ("probe", "outside"))
    place = table.column("place")[0].as_py()
    for i in np.flatnonzero(probe).tolist():
        others = np.flatnonzero(~probe & (component != component[i]) & (~outside | (rep > rep[i])))
        others = others[(sketches[others] == sketches[i]).sum(1) >= ALIKE_BINS]
        yield i, others[(bands[others] == bands[i]).argmax(1) == place]


@tb.memory_released
def _possible_links(table: pa.Table) -> pa.Table:
    """The rows of a block that sketches leave in question."""
    wanted = np.zeros(table.num_rows, bool)
    for i, others in _alike(table):
        wanted[others] = True
        wanted[i] |= len(others) > 0
    return table.filter(pa.array(wanted))


@tb.memory_released
def _links_in_block(table: pa.Table) -> pa.Table:
    """Links that join components, by whole sets. Pairs that a link found here has joined are done."""
    rep, component = table.column("rep").to_numpy(), table.column("component").to_numpy().copy()
    parts = [(doc + first, elements) for first, offsets, data in tb.text_chunks(table.column("text"))
             for doc, elements in [_shingle_sets(data, offsets)]]
    doc, elements = (np.concatenate(x) for x in zip(*parts))
    bounds = np.searchsorted(doc, np.arange(len(rep) + 1))
    sizes, links = np.diff(bounds), []
    for i, others in _alike(table):
        others = others[component[others] != component[i]]
        least, most = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
        others = others[100 * least >= SIMILAR_PERCENT * most]
        if not len(others):
            continue
        own = elements[bounds[i]:bounds[i + 1]]
        theirs = elements[tb.ranges(bounds[others], sizes[others])]
        held = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
        common = np.add.reduceat(held.astype(np.int64), np.cumsum(sizes[others]) - sizes[others])
        for j in others[100 * common >= SIMILAR_PERCENT * (sizes[i] + sizes[others] - common)].tolist():
            if component[j] != component[i]:
                links.append((rep[i], rep[j]))
                component[component == component[j]] = component[i]
    return pa.table({"a": pa.array([x for x, _ in links], pa.int64()), "b": pa.array([x for _, x in links], pa.int64())})


def dealt_members(groups: DataFrame, classes: DataFrame, components: DataFrame) -> DataFrame:
    """The members of groups that still hold several components, dealt to blocks for comparison.

    Members of a group's largest component are never compared with each
    other. All others are probes: each block of probes meets each block of
    members. Blocks are bounded in members and in shingles.
    """
    placed = (groups.join(components, F.col("rep") == F.col("node"), "left")
              .select("band", "place", "rep", F.coalesce("component", "rep").alias("component"))
              .join(classes.select("rep", "n_shingles"), "rep"))
    parts = placed.groupBy("band", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size"))
    mixed = (parts.groupBy("band").agg(F.sum("n").alias("n"), F.sum("size").alias("size"),
                                       F.max(F.struct("n", "component", "size")).alias("most"))
             .where(F.col("n") > F.col("most.n")))

    def blocks(n, size):
        return F.ceil(F.greatest(n / BLOCK_CLASSES, size / BLOCK_SHINGLES)).cast("int")
    mixed = mixed.select("band", F.col("most.component").alias("main"), blocks(F.col("n"), F.col("size")).alias("blocks"),
                         blocks(F.col("n") - F.col("most.n"), F.col("size") - F.col("most.size")).alias("probe_blocks"))
    members = placed.join(mixed, "band").join(classes.select("rep", "sketch", "bands"), "rep").withColumn(
        "outside", F.col("component") != F.col("main"))

    def dealt(rows, probe, own, own_blocks, other, other_blocks):
        return rows.withColumns({"probe": F.lit(probe), own: F.pmod(F.xxhash64("rep"), F.col(own_blocks)).cast("int")}).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.col(other_blocks) - 1))).select(*MEMBERS.fieldNames())
    return dealt(members, False, "block", "blocks", "probe_block", "probe_blocks").union(
        dealt(members.where("outside"), True, "probe_block", "probe_blocks", "block", "blocks"))


def _remaining_links(groups: DataFrame, classes: DataFrame, components: DataFrame, texts: DataFrame) -> DataFrame:
    """Links between components that share a group and are still apart. Only possible ones get their texts."""
    block = ["band", "block", "probe_block"]
    possible = dealt_members(groups, classes, components).groupBy(*block).applyInArrow(_possible_links, MEMBERS)
    return (possible.join(texts.select(F.col("doc_id").alias("rep"), "text"), "rep")
            .groupBy(*block).applyInArrow(_links_in_block, "a long, b long"))


def near_duplicate_components(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Shingle count, component and kept flag of every document (doc_id, text).

    Documents are linked if their distinct five-word shingles (A-Z
    lower-cased; of fewer words, the whole sequence) are similar enough.
    ``component_id`` is the smallest id reachable over links; the document
    that has it is ``kept``. Texts without words, nulls included, are linked
    with nothing. Rows without an id form no links and are kept, with a null
    component. Rows that repeat an id share its component. Other columns of
    ``docs`` are not looked at.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = materialize(spark, docs.mapInArrow(_sketch_batches, SKETCHES), "sketches")
    classes = materialize(spark, sketches.where("n_shingles > 0 and doc_id is not null")
                          .groupBy("set_a", "set_b").agg(F.min("doc_id").alias("rep"),
                                                         F.first("n_shingles").alias("n_shingles"),
                                                         F.first("bands").alias("bands"),
                                                         F.first("sketch").alias("sketch")), "text-classes")
    banded = classes.select("rep", F.posexplode("bands").alias("place", "band"))
    hubs = banded.groupBy("band").agg(F.min("rep").alias("hub"), F.count("*").alias("n")).where("n > 1")
    groups = materialize(spark, banded.join(hubs, "band").select("band", "place", "rep", "hub"), "band-groups")
    stars = groups.where("rep != hub").select(F.col("hub").alias("a"), F.col("rep").alias("b")).distinct()
    texts = materialize(spark, docs.join(groups.select(F.col("rep").alias("doc_id")).distinct(), "doc_id")
                        .select("doc_id", "text"), "candidate-texts")
    links = materialize(spark, _confirmed(texts, stars), "links")
    components = connected_components(spark, links)
    more = materialize(spark, _remaining_links(groups, classes, components, texts), "more-links")
    components = connected_components(spark, links.union(more))
    named = (classes.join(components, F.col("rep") == F.col("node"), "left")
             .select("set_a", "set_b", F.coalesce("component", "rep").alias("component")))
    found = sketches.where("n_shingles > 0 and doc_id is not null").join(named, ["set_a", "set_b"])
    alone = sketches.where("n_shingles = 0 or doc_id is null").withColumn("component", F.col("doc_id"))
    return (found.select("doc_id", "n_shingles", "component").union(alone.select("doc_id", "n_shingles", "component"))
            .select("doc_id", "n_shingles", F.col("component").alias("component_id"),
                    F.col("doc_id").eqNullSafe(F.col("component")).alias("kept")))
