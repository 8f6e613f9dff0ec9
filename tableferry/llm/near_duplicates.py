"""Group near-duplicate documents using b-bit MinHash and locality-sensitive hashing (LSH).

1. Sketch every text in one pass. Documents with identical shingle sets collapse into one *node*.
2. Bucket nodes by LSH band. Boilerplate shared by many texts creates oversized buckets, so prune
   those of any nodes with too much unique text to match another.
3. Within each bucket, estimate similarity from the packed signatures and connect candidate
   matches into clusters.
4. Within each cluster, verify matches on the full shingle sets and build connected components.

Only the texts of cluster members are shuffled, and no step materializes all pairs in a group.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from tableferry.llm.batches import SMALL_BATCH_CONF, map_text_chunks
from tableferry.llm.columns import row_key, temp_column_name, sanitize_text
from tableferry.llm.group_links import connect_similar
from tableferry.llm.minhash import SKETCH_SCHEMA, MinHash
from tableferry.operators.lookup import Lookup
from tableferry.session import apply_default_settings
from tableferry.sources.workspace import materialize

# Block size in documents. A document counts once per 8 KB of text, rounded up.
BLOCK_DOCUMENTS = 256
_BYTES_PER_WEIGHT = 8 << 10
# At this bucket size and above, counting the members' shingles is cheaper than comparing members.
CROWDED_BUCKET = 16 * BLOCK_DOCUMENTS


def label_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each input row.

    ``component_id`` is the minimum ``doc_id`` in the row's connected component, and ``kept`` is
    true if it equals the row's id. The similarity threshold is inclusive. A null or blank text has
    no shingles and no matches. ``component_id`` is null only if all ids in the component are null.
    Duplicate rows get the same result. Other columns are ignored.
    """
    return _assign_components(docs, minhash).select(
        col("key.id").alias("doc_id"),
        "n_shingles",
        col("first.id").alias("component_id"),
        col("key.id").eqNullSafe(col("first.id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Deduplicate to exactly one row per component, keeping the minimum ``doc_id``.

    Rows with no words are always kept, and all columns are preserved. Ties on the minimum id are
    broken arbitrarily but deterministically.
    """
    key_col = temp_column_name()
    is_first_col = temp_column_name()
    duplicates = Lookup(
        _assign_components(docs, minhash)
        .filter("has_copies")
        .groupBy(
            col("key").alias(key_col), (col("key") == col("first")).alias(is_first_col)
        )
        .count()
        .filter(~col(is_first_col) | (col("count") > 1))
        .drop("count"),
        key_col,
    )
    keyed_docs = docs.withColumn(key_col, row_key())
    deduplicated = duplicates.join(keyed_docs, "left_anti")
    tied_keys = Lookup(duplicates.table.filter(is_first_col).select(key_col), key_col)
    if not tied_keys.is_empty():
        canonical_row = min_by(struct("*"), to_json(struct("*"))).alias("row")
        deduplicated = deduplicated.union(
            tied_keys.join(keyed_docs, "left_semi")
            .groupBy(key_col)
            .agg(canonical_row)
            .select("row.*")
        )
    return deduplicated.drop(key_col)


class _EstimatedComparator:
    """Matches on the similarity estimated from signatures, without exact verification."""

    def __init__(self, minhash: MinHash, members: pa.StructArray):
        self.minhash = minhash
        self.least_estimate = minhash.least_estimate()
        packed = b"".join(members.field("signature").to_pylist())
        self.signatures = np.frombuffer(packed, np.uint64).reshape(len(members), -1)

    def candidates(self, one: int, others: np.ndarray) -> np.ndarray:
        estimates = self.minhash.estimates(
            self.signatures[one], self.signatures[others]
        )
        return others[estimates >= self.least_estimate]

    def confirms(self, one: int, other: int) -> bool:
        return True


class _ExactComparator(_EstimatedComparator):
    """Verifies candidates against the full shingle sets, which are built lazily."""

    def __init__(self, minhash: MinHash, members: pa.StructArray):
        super().__init__(minhash, members)
        self.texts, self.sets = members.field("text"), {}

    def confirms(self, one: int, other: int) -> bool:
        for member in {one, other} - self.sets.keys():
            self.sets[member] = self.minhash.shingles(self.texts[member].as_py())
        return self.minhash.are_similar(self.sets[one], self.sets[other])


def _assign_components(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return each row's ``key, n_shingles, has_copies`` and its component's ``first`` key."""
    apply_default_settings(docs.sparkSession, SMALL_BATCH_CONF)
    sketch = map_text_chunks(minhash.sketch, SKETCH_SCHEMA, sanitize_text())
    row_id = monotonically_increasing_id()
    sketched = docs.select(row_key().alias("key"), sketch.alias("sketch"))
    sketches = materialize(sketched.select(row_id.alias("row"), "key", "sketch.*"))
    duplicate_fingerprints = (
        sketches.filter("n_shingles > 0")
        .groupBy("fingerprint")
        .agg(F.min("row").alias("original"), count("*").alias("n"))
        .filter("n > 1")
    )
    rows = Lookup(duplicate_fingerprints.drop("n"), "fingerprint").join(
        sketches, "left"
    )
    rows = rows.withColumn("node", coalesce("original", "row"))
    nodes = rows.filter("n_shingles > 0 AND node = row")

    clusters = connect_similar(
        _bucket_members(nodes, docs, minhash),
        partial(_EstimatedComparator, minhash),
        BLOCK_DOCUMENTS,
    )
    members = _cluster_members(clusters, nodes, docs)
    components = connect_similar(
        members, partial(_ExactComparator, minhash), BLOCK_DOCUMENTS
    )

    rows = Lookup(components, "node").join(rows, "left")
    rows = rows.select(
        "key",
        "n_shingles",
        coalesce("component", "node").alias("component"),
        isnotnull(coalesce("component", "original")).alias("has_copies"),
    )
    first_key = min_by("key", struct(isnull("key.id"), "key")).alias("first")
    first_key_lookup = Lookup(
        rows.filter("has_copies").groupBy("component").agg(first_key), "component"
    )
    return first_key_lookup.join(rows, "left").withColumn(
        "first", coalesce("first", "key")
    )


def _bucket_members(nodes: DataFrame, docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the members of multi-node LSH buckets, deduplicating buckets with the same members."""
    assignments = nodes.select("node", explode("bands").alias("group"))
    shared_buckets = Lookup(
        assignments.groupBy("group")
        .agg(
            F.min("node").alias("least"),
            bit_xor(xxhash64("node")).alias("members"),
            count("*").alias("size"),
        )
        .filter("size > 1")
        .groupBy("least", "members", "size")
        .agg(F.min("group").alias("group"))
        .select("group", (col("size") >= CROWDED_BUCKET).alias("is_crowded")),
        "group",
    )
    members = shared_buckets.join(assignments)
    if not shared_buckets.table.filter("is_crowded").isEmpty():
        members = materialize(members)
        pruned_members = _prune_bucket_members(
            members.filter("is_crowded"), nodes, docs, minhash
        )
        members = members.filter("NOT is_crowded").unionByName(pruned_members)
    return (
        members.drop("is_crowded")
        .join(nodes.select("node", struct("signature").alias("payload")), "node")
        .withColumn("weight", lit(1))
    )


def _prune_bucket_members(
    members: DataFrame, nodes: DataFrame, docs: DataFrame, minhash: MinHash
) -> DataFrame:
    """Drop members that cannot match any other in their bucket. No true match is lost.

    Shingles unique to a node count towards all of its unions and none of its intersections. This
    gives an upper bound on its Jaccard similarity to every other member, in linear time.
    """
    member_nodes = nodes.join(members.select("node").distinct(), "node", "left_semi")
    member_nodes = Lookup(member_nodes.select("node", "key", "n_shingles"), "key")
    shingles = map_text_chunks(minhash.hashed_shingles, "array<bigint>", col("text"))
    unique_counts = (
        member_nodes.join(
            docs.select(row_key().alias("key"), sanitize_text().alias("text"))
        )
        .select("node", explode(shingles).alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("node").alias("node"), F.max("node").alias("last"))
        .filter("node = last")
        .groupBy("node")
        .agg(count("*").alias("n_own"))
    )
    shingle_counts = (
        member_nodes.table.drop("key")
        .join(unique_counts, "node", "left")
        .fillna(0, "n_own")
    )
    member_stats = Lookup(shingle_counts, "node").join(members)
    bucket_minima = Lookup(
        member_stats.groupBy("group").agg(F.min("n_own").alias("least_own")), "group"
    )
    max_intersection = col("n_shingles") - col("n_own")
    min_union = col("n_shingles") + col("least_own")
    is_candidate = 100 * max_intersection >= minhash.min_percent * min_union
    return (
        bucket_minima.join(member_stats).filter(is_candidate).select(*members.columns)
    )


def _cluster_members(
    clusters: DataFrame, nodes: DataFrame, docs: DataFrame
) -> DataFrame:
    clustered_nodes = nodes.select("node", "key", "signature").join(
        clusters.toDF("node", "group"), "node"
    )
    texts = docs.select(
        row_key().alias("key"), sanitize_text().cast("binary").alias("text")
    )
    return (
        Lookup(clustered_nodes, "key")
        .join(texts)
        .distinct()
        .select(
            "group",
            "node",
            ceil(length("text") / _BYTES_PER_WEIGHT).alias("weight"),
            struct("signature", "text").alias("payload"),
        )
    )
