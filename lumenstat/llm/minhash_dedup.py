"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

A document is the set of its 5-word shingles.  Shingles are dealt to 16 buckets in each
of 8 independent rounds, and a bucket's register keeps the smallest hash as its number of
leading zeros and its next ten bits.  Four registers of different rounds form a band.
Documents that agree in a band are candidates.  Each is first compared with one centre of
its band; once the confirmed links have joined most of a group, only members of the
same band that are still apart are compared, block by block.  There the registers estimate
the similarity, corrected for accidental matches, and documents that may reach the limit
with any other are compared on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lumenstat.llm.common import Stage, block_links, connected_components, likely, text_chunks, whole_groups
from lumenstat.llm.words import Words, mix, part_hashes
from lumenstat.sources.tables import read_table

#: Words of a shingle, and shared per cent of the union that link two documents.
SHINGLE, PERCENT = 5, 75

ROUNDS, BUCKETS, MANTISSA = 8, 16, 10
BANDS = ROUNDS * BUCKETS // 4

#: Standard deviations below the limit that an estimate may be.
MARGIN = 5

#: Members of a band that are compared with each other at once, and partners of a centre in a task.
BLOCK = 1024

#: For each round and bucket, the order in which an empty bucket asks the others.
_ASK = np.random.default_rng(5).permuted(np.tile(np.arange(BUCKETS), (ROUNDS, BUCKETS, 1)), axis=2)


def shingle_sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts in order, and where each text's begin.

    Upper-case ASCII letters count as lower-case.  A text with fewer words than a shingle
    has its whole sequence as the only one, and a text without words has none.
    """
    words = Words(texts, lower=True)
    count = np.diff(words.bounds)
    starts = words.starts(SHINGLE)
    short = np.flatnonzero((count > 0) & (count < SHINGLE))
    hashes = np.concatenate((
        words.grams(starts, SHINGLE),
        part_hashes(words.hashes, words.bounds[short], words.bounds[short + 1], 1)))
    owner = np.concatenate((words.owner[starts], short))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.append(True, (np.diff(hashes) != 0) | (np.diff(owner) != 0))[:len(hashes)]
    hashes, owner = hashes[new], owner[new]
    return hashes, np.searchsorted(owner, np.arange(len(texts) + 1))


def registers(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """HyperMinHash registers of each non-empty set, four of a band side by side."""
    n = len(bounds) - 1
    owner = np.repeat(np.arange(n), np.diff(bounds))
    least = np.full((n, ROUNDS, BUCKETS), 2**64 - 1, np.uint64)
    flat = least.reshape(-1)
    for turn in range(ROUNDS):
        drawn = mix(hashes, 300 + turn)
        bucket = (drawn >> np.uint64(60)).astype(np.int64)
        np.minimum.at(flat, (owner * ROUNDS + turn) * BUCKETS + bucket, drawn << np.uint64(4))
    filled = least != 2**64 - 1
    doc, turn, bucket = np.nonzero(~filled & filled.any(axis=2, keepdims=True))
    for k in range(BUCKETS):                     # an empty bucket copies the first filled one that it asks
        other = _ASK[turn, bucket, k]
        hit = filled[doc, turn, other]
        least[doc[hit], turn[hit], bucket[hit]] = least[doc[hit], turn[hit], other[hit]]
        doc, turn, bucket = doc[~hit], turn[~hit], bucket[~hit]
    bits = np.maximum(least, 1).astype(np.float64).view(np.int64)
    code = ((1023 + 63 - (bits >> 52)) << MANTISSA) | ((bits >> (52 - MANTISSA)) & ((1 << MANTISSA) - 1))
    return (np.clip(code, 0, 2**16 - 1).astype("<u2").reshape(n, 2, 4, BUCKETS)
            .transpose(0, 1, 3, 2).reshape(n, ROUNDS * BUCKETS))


def accidental(sizes: np.ndarray) -> np.ndarray:
    """Chance of each number of leading zeros in a register of sets of these sizes."""
    at_least = 1 - (1 - 0.5 ** np.arange(62)) ** np.maximum(sizes / BUCKETS, 1)[:, None]
    return at_least[:, :-1] - at_least[:, 1:]


def may_link(regs: np.ndarray, size: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which of the pairs (a, b) of rows may be similar enough, as far as registers can tell."""
    fits = np.zeros(len(a), bool)
    for at in range(0, len(a), 100_000):
        x, y = a[at:at + 100_000], b[at:at + 100_000]
        small, large = np.minimum(size[x], size[y]), np.maximum(size[x], size[y])
        same = (regs[x] == regs[y]).mean(axis=1)
        chance = (accidental(small) * accidental(large)).sum(axis=1) / 2**MANTISSA
        limit = PERCENT / 100
        drawn = ROUNDS * BUCKETS * (1 - np.exp(-small / BUCKETS))       # registers that small sets really fill
        fits[at:at + 100_000] = (100 * small >= PERCENT * large) & (
            (same - chance) / (1 - chance) >= limit - MARGIN * np.sqrt(limit * (1 - limit) / drawn))
    return fits


def pairs_apart(block: np.ndarray, own: np.ndarray, inner: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of the same block and different groups; blocks lie together.

    A block that joins two parts of a band (not ``inner``) pairs rows of different parts only.
    """
    ends = np.append(np.flatnonzero(np.diff(block)) + 1, len(block))
    after = ends[np.searchsorted(ends, np.arange(len(block)), "right")] - np.arange(len(block)) - 1
    a = np.repeat(np.arange(len(block)), after)
    b = a + 1 + np.arange(len(a)) - np.repeat(np.cumsum(after) - after, after)
    wanted = (group[a] != group[b]) & (inner[a] | (own[a] != own[b]))
    return a[wanted], b[wanted]


def sketch(texts: DataFrame) -> DataFrame:
    """``(doc_id, n_shingles, set_a, set_b, registers)``; equal sets have equal set_a and set_b."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, part in text_chunks(batches):
            hashes, bounds = shingle_sets(part)
            regs = registers(hashes, bounds)
            sums = [np.append(np.uint64(0), np.cumsum(mix(hashes, seed))) for seed in (401, 402)]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_shingles": pa.array(np.diff(bounds)),
                **{name: pa.array((s[bounds[1:]] - s[bounds[:-1]]).view(np.int64))
                   for name, s in zip(("set_a", "set_b"), sums, strict=True)},
                "registers": pa.array([r.tobytes() for r in regs], pa.binary())})

    return texts.mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long, registers binary")


def confirm(texts: DataFrame, pairs: DataFrame, stage: Stage, name: str) -> DataFrame:
    """Keep the pairs ``(a, b)`` whose full shingle sets are similar enough.

    The partners of each a are dealt to parts of bounded size, and a joins every part.
    """
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / BLOCK).alias("parts"))
    dealt = stage(pairs.join(parts, "a").select("a", "b", F.pmod(F.xxhash64("b"), F.col("parts")).alias("part")),
                  f"{name}-pairs")
    wanted = dealt.select("a", "part", F.col("b").alias("doc_id"), F.lit(1).alias("role")).unionByName(
        dealt.select("a", "part", F.col("a").alias("doc_id"), F.lit(0).alias("role")).distinct())
    near = likely(texts, wanted.select("doc_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centre, own = None, None
        for batch, part in text_chunks(batches):
            hashes, bounds = shingle_sets(part)
            a, b = (batch.column(c).to_numpy() for c in ("a", "doc_id"))
            linked = np.zeros(len(a), bool)
            for i, role in enumerate(batch.column("role").to_pylist()):
                other = hashes[bounds[i]:bounds[i + 1]]
                if role == 0:
                    centre, own = a[i], other.copy()
                    continue
                assert centre == a[i], "a centre comes before its partners"
                at = np.searchsorted(own, other)
                both = int((own[np.minimum(at, len(own) - 1)] == other).sum())
                linked[i] = 100 * both >= PERCENT * (len(own) + len(other) - both)
            yield pa.record_batch({"a": pa.array(a[linked]), "b": pa.array(b[linked])})

    return stage(near.join(wanted, "doc_id").repartition("a", "part").sortWithinPartitions("a", "part", "role")
                 .select("a", "doc_id", "role", "text").mapInArrow(run, "a long, b long"), f"{name}-links")


def band_centres(bands: DataFrame) -> DataFrame:
    """Each member of a band with the band's smallest id."""
    centres = bands.groupBy("band").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).where("a < last")
    return bands.join(centres.drop("last"), "band").where("doc_id <> a").select("a", F.col("doc_id").alias("b")).distinct()


def apart(texts: DataFrame, bands: DataFrame, groups: DataFrame, sets: DataFrame, stage: Stage) -> DataFrame:
    """Links between documents that share a band but are in different groups.

    Bands with several groups are cut into blocks.  Registers first tell which documents
    of a block may have a partner in it; only their texts are then sent to the block.
    """
    grouped = (bands.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
               .withColumn("group", F.coalesce("component_id", "doc_id")).drop("component_id"))
    mixed = (grouped.groupBy("band").agg(F.count("*").alias("members"), F.min("group").alias("g"), F.max("group").alias("h"))
             .where("g < h").select("band", F.ceil(F.col("members") / BLOCK).cast("int").alias("blocks")))
    low, high = F.least("own", "other"), F.greatest("own", "other")
    placed = (grouped.join(mixed, "band").withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select(F.xxhash64("band", low, high).alias("block"), "own", (low == high).alias("inner"), "doc_id", "group")
              .join(sets.select("doc_id", "n_shingles", "registers"), "doc_id"))
    fields = ["own", "inner", "group", "doc_id"]

    def hopeful(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "block"):
            regs = np.frombuffer(b"".join(rows.column("registers").to_pylist()), "<u2").reshape(len(rows), -1)
            own, inner, group = (rows.column(c).to_numpy(zero_copy_only=False) for c in fields[:3])
            a, b = pairs_apart(rows.column("block").to_numpy(), own, inner, group)
            near = may_link(regs, rows.column("n_shingles").to_numpy(), a, b)
            yield rows.select(["block", *fields]).take(pa.array(np.union1d(a[near], b[near])))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "block"):
            block = rows.column("block").to_numpy()
            edges = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(block)]
            for start, stop in zip(edges, edges[1:], strict=False):
                part = rows.slice(start, stop - start)
                # Sets are made from slices of text, which take far more memory than the sets.
                sets = [shingle_sets(texts) for _, texts in text_chunks(iter([part]))]
                hashes = np.concatenate([h for h, _ in sets])
                bounds = np.cumsum([0, *np.concatenate([np.diff(b) for _, b in sets])])
                own, inner, group, doc = (part.column(c).to_numpy(zero_copy_only=False) for c in fields)
                a, b = pairs_apart(block[start:stop], own, inner, group)
                both, size = shared_shingles(hashes, bounds)[a, b], np.diff(bounds)
                near = 100 * both >= PERCENT * (size[a] + size[b] - both)
                yield pa.RecordBatch.from_pandas(block_links(doc[a[near]], doc[b[near]]), preserve_index=False)

    some = stage(placed.repartition("block").sortWithinPartitions("block").mapInArrow(
        hopeful, "block long, own int, inner boolean, group long, doc_id long"), "apart")
    near = likely(texts, some.select("doc_id"))
    return stage(near.join(some, "doc_id").repartition("block").sortWithinPartitions("block")
                 .mapInArrow(compare, "a long, b long"), "apart-links")


def shared_shingles(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Number of shingles that each two of the sets have in common."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    _, code, count = np.unique(hashes, return_inverse=True, return_counts=True)
    code = np.cumsum(count > 1)[code] * (count > 1)[code]        # from 1 on; 0: in one set only
    order = np.argsort(code, kind="stable")
    code, owner = code[order], owner[order]
    both = np.zeros((len(bounds) - 1,) * 2, np.float64)
    for first in range(1, int(code.max(initial=0)) + 1, 4096):
        part = slice(*np.searchsorted(code, (first, first + 4096)))
        has = np.zeros((len(both), 4096), np.float32)
        has[owner[part], code[part] - first] = 1
        both += has @ has.T
    return both.astype(np.int64)


def near_duplicates(docs: DataFrame, stage: Stage) -> DataFrame:
    """Group documents that are linked directly or through others.

    Returns for every row ``doc_id``, ``n_shingles``, ``component_id`` (the smallest
    ``doc_id`` of its group) and ``kept`` (whether it is that one).  Null texts and texts
    without words are linked with nothing.  Rows without ``doc_id`` are left out.
    """
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    sketches = stage(sketch(texts), "sketches")
    same = ["set_a", "set_b", "n_shingles"]
    # Equal sets act as one document, the one with the smallest id.
    sets = stage(sketches.where("n_shingles > 0").groupBy(*same)
                 .agg(F.min("doc_id").alias("doc_id"), F.first("registers").alias("registers")), "sets")
    bands = stage(sets.select("doc_id", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.substring("registers", 8 * i + 1, 8)) for i in range(BANDS)])).alias("band")), "bands")

    links = confirm(texts, band_centres(bands), stage, "centre")
    groups = connected_components(stage, links, "first")
    more = apart(texts, bands, groups, sets, stage)
    groups = connected_components(stage, links.unionByName(more), "all")

    best = (sets.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
            .select(*same, F.coalesce("component_id", "doc_id").alias("component_id")))
    return (sketches.join(best, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id") == F.col("component_id")))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shingles, group and survivor flag for every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"), Stage(spark, "minhash-dedup"))
