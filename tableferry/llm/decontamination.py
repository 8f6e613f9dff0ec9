"""Detect short benchmark items in long documents using size-partitioned MinHash.

An item's *containment* in a document is the fraction of its word shingles found in that document.
A contained item has a very low Jaccard similarity with a long document, so no single signature
length fits all pairs. Documents and items are therefore partitioned by size, and the signature
length for each partition pair is derived from its size bounds (Zhu et al., "LSH Ensemble", 2016).

A signature is the minimum shingle hash in each of 2^bits equal bins (Li, Owen and Zhang, "One
permutation hashing", 2012). Splitting the bins in half preserves every minimum, so one list of
minima serves all signature lengths. Pairs that share a minimum become candidates, which are then
verified against the shingle text.

Items often share a template, such as "which of the following is true". Its shingles would match all
those items to every document containing the phrase, so they are excluded from candidate generation,
as long as any document containing the item must still match one of the remaining shingles.
Everything runs as DataFrame expressions.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    arrays_zip,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    log2,
    lower,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tableferry.llm.columns import (
    find_matches,
    evaluate_once,
    phrase,
    row_key,
    temp_column_name,
    sanitize_text,
    sliding_windows,
)
from tableferry.operators import bloom
from tableferry.operators.lookup import Lookup
from tableferry.sources.workspace import empty_table, materialize

# Words are lowercased runs of letters and digits, so matching ignores punctuation and formatting.
_WORD_PATTERN = r"[\p{L}\p{N}]+"
# Caps the broadcast Bloom filter at 32 MB.
_MAX_BLOOM_BLOCKS = 1 << 19
_OVERLAP_SCHEMA = (
    "doc struct<id: bigint, hash: bigint>, item_id bigint, containment double"
)


@dataclass(frozen=True)
class ContaminationConfig:
    """Containment criteria and the false negative rate for items right at the threshold.

    A shingle shared by at least ``template_items`` items is treated as part of a template. It still
    counts towards containment, so this setting affects performance but not the result.
    """

    shingle_words: int = 5
    min_containment: float = 0.5
    miss_rate: float = 1e-4
    template_items: int = 8

    def least_shared(self, item_size: Column) -> Column:
        """Return the minimum number of shingles a document must match, allowing for float error."""
        return greatest(ceil(self.min_containment * item_size - 1e-6), lit(1)).cast(
            "int"
        )

    def shingles_per_bin(self, n_shared: int) -> float:
        """Return a bin load at which the chance of no shared bin minimum is at most ``miss_rate``."""
        load = float(n_shared)
        while (1 + math.expm1(-load) / load) ** n_shared > self.miss_rate:
            load *= 0.9
        return load


def flag_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Flag documents that contain any of ``items``, a DataFrame of ``item_id, text``.

    Adds ``contaminated``, the sorted distinct ``item_ids``, and the maximum ``containment`` among
    the matched items (0 if there are none). The containment threshold is inclusive.

    An item shorter than one shingle is matched as a single phrase. Texts that are null or have no
    words never match. An item with a null ``item_id`` flags the document but is omitted from
    ``item_ids``. Duplicate rows get the same result, and existing output columns are overwritten.
    """
    key_col = temp_column_name()
    matches_col = temp_column_name()
    match_summary = struct(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("containment").alias("containment"),
    )
    overlaps = (
        _find_overlaps(docs, items, config)
        .groupBy("doc")
        .agg(match_summary)
        .toDF(key_col, matches_col)
    )
    output_columns = {
        "contaminated": isnotnull(matches_col),
        "item_ids": coalesce(col(matches_col)["item_ids"], array()),
        "containment": coalesce(col(matches_col)["containment"], lit(0.0)),
    }
    joined = Lookup(overlaps, key_col).join(docs.withColumn(key_col, row_key()), "left")
    return joined.withColumns(output_columns).drop(key_col, matches_col)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag and return the rest unchanged."""
    key_col = temp_column_name()
    contaminated_keys = Lookup(
        _find_overlaps(docs, items, config).select("doc").distinct().toDF(key_col),
        key_col,
    )
    return contaminated_keys.join(
        docs.withColumn(key_col, row_key()), "left_anti"
    ).drop(key_col)


def _find_overlaps(
    docs: DataFrame, items: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return ``doc, item_id, containment`` for pairs that meet the containment threshold."""
    docs = docs.select(row_key().alias("doc"), sanitize_text().alias("text"))
    items = _with_template_hashes(
        materialize(_shingle_items(items, config.shingle_words)), config
    )
    required_matches = config.least_shared(col("size")) - F.size("template")
    partitions = (
        items.groupBy("width", "partition")
        .agg(F.min(required_matches).alias("needed"), F.max("size").alias("largest"))
        .collect()
    )
    overlap_dfs = [empty_table(docs.sparkSession, _OVERLAP_SCHEMA)]
    for width in sorted({partition.width for partition in partitions}):
        width_items = items.filter(col("width") == width)
        width_partitions = [
            partition for partition in partitions if partition.width == width
        ]
        overlap_dfs.append(
            _verify(
                _find_candidate_pairs(docs, width_items, width_partitions, config),
                docs,
                width_items,
                width,
            )
        )
    return reduce(DataFrame.union, overlap_dfs).filter(
        col("containment") >= config.min_containment
    )


def _extract_words() -> Column:
    return evaluate_once(find_matches(lower("text"), _WORD_PATTERN)).alias("words")


def _size_partition(size: Column) -> Column:
    """Round ``size`` up to a power of two, the upper bound of its partition."""
    return F.pow(2, ceil(log2(size))).cast("long")


def _shingle_items(items: DataFrame, shingle_words: int) -> DataFrame:
    words, n_words = col("words"), F.size("words")
    shingles = when(n_words < shingle_words, array(array_join(words, " "))).otherwise(
        array_distinct(sliding_windows(words, shingle_words, phrase))
    )
    return (
        items.select(col("item_id").cast("long"), sanitize_text().alias("text"))
        .distinct()
        .select("item_id", _extract_words())
        .filter(n_words > 0)
        .withColumns(
            {"width": least(n_words, lit(shingle_words)), "shingles": shingles}
        )
        .withColumn("size", F.size("shingles"))
        .withColumn("partition", _size_partition(col("size")))
        .withColumn("item", monotonically_increasing_id())
    )


def _shingle_hashes(width: int) -> Column:
    return sliding_windows(col("words"), width, xxhash64)


def _with_template_hashes(items: DataFrame, config: ContaminationConfig) -> DataFrame:
    """Add ``template``: each item's most common hashes, capped below the containment threshold."""
    hashes = explode(array_distinct(_shingle_hashes(config.shingle_words)))
    item_hashes = items.select("item", hashes.alias("hash"))
    hash_counts = item_hashes.groupBy("hash").count()
    common_hashes = Lookup(
        hash_counts.filter(col("count") >= config.template_items), "hash"
    )
    empty_array = array().cast("array<bigint>")
    if common_hashes.is_empty():
        return items.withColumn("template", empty_array)
    by_count_desc = sort_array(collect_list(struct("count", "hash")), asc=False)
    templates = (
        common_hashes.join(item_hashes)
        .groupBy("item")
        .agg(by_count_desc["hash"].alias("template"))
    )
    capped_template = F.slice(
        coalesce("template", empty_array), 1, config.least_shared(col("size")) - 1
    )
    return materialize(
        items.join(templates, "item", "left").withColumn("template", capped_template)
    )


def _explode_minhashes(rows: DataFrame, hashes: Column, *kept: str) -> DataFrame:
    """Explode hashes into ``minimum``, with the XOR of each and its sorted predecessor as ``apart``."""
    with_previous = arrays_zip(
        "hashes", concat(array(lit(None)), "hashes").alias("lower")
    )
    diff_bits = coalesce(col("hashes").bitwiseXOR(col("lower")), lit(-1))
    return (
        rows.select(*kept, evaluate_once(hashes).alias("hashes"))
        .select(*kept, evaluate_once(sort_array("hashes")).alias("hashes"))
        .select(*kept, inline(with_previous))
        .select(*kept, col("hashes").alias("minimum"), diff_bits.alias("apart"))
        .filter(isnotnull("minimum"))
    )


def _is_in_signature(diff_col: str, bits: Column) -> Column:
    """Check whether a hash is its bin's minimum: its leading bits differ from its predecessor's."""
    return call_function("shiftrightunsigned", col(diff_col), 64 - bits) != 0


def _find_candidate_pairs(
    docs: DataFrame,
    items: DataFrame,
    partitions: list[Row],
    config: ContaminationConfig,
) -> DataFrame:
    """Return ``doc, item`` pairs that share a MinHash value at their partitions' signature length."""
    width = partitions[0].width

    def get_signature_bits(partition: Row) -> Column:
        union_size = _size_partition(F.size("words")) + partition.largest
        n_bins = union_size / config.shingles_per_bin(partition.needed)
        return greatest(ceil(log2(n_bins)), lit(1)).cast("int")

    partition_position = array_position(
        lit([row.partition for row in partitions]), col("partition")
    )
    non_template_hashes = array_except(_shingle_hashes(width), "template")
    item_minhashes = _explode_minhashes(
        items.withColumn("place", partition_position.cast("int")),
        non_template_hashes,
        "item",
        "place",
    )
    index = Lookup(item_minhashes.withColumnRenamed("apart", "item_apart"), "minimum")

    bits_columns = {
        f"bits_{i}": get_signature_bits(partition)
        for i, partition in enumerate(partitions)
    }
    tokenized_docs = docs.select("doc", _extract_words()).withColumns(bits_columns)
    signatures = _explode_minhashes(
        tokenized_docs, _shingle_hashes(width), "doc", *bits_columns
    )
    signatures = signatures.filter(
        _is_in_signature("apart", greatest(lit(1), *bits_columns))
    )
    if not index.is_broadcast:
        signatures = _apply_bloom_filter(signatures, index)
    bits = reduce(
        lambda acc, entry: when(col("place") == entry[0], col(entry[1])).otherwise(acc),
        enumerate(bits_columns, start=1),
        lit(None),
    )
    return (
        index.join(signatures)
        .filter(_is_in_signature("apart", bits) & _is_in_signature("item_apart", bits))
        .select("doc", "item")
        .distinct()
    )


def _apply_bloom_filter(rows: DataFrame, index: Lookup) -> DataFrame:
    """Use a size-capped Bloom filter to drop most hashes not in ``index`` before the shuffle."""
    n_blocks = min(bloom.required_blocks(index.n_rows), _MAX_BLOOM_BLOCKS)
    layout = bloom.BloomLayout(col(index.keys[0]), n_blocks)
    blocks = broadcast(layout.build(index.table))
    probed = layout.place(rows).join(blocks, bloom.BLOCK_COLUMN)
    return probed.filter(bloom.might_contain()).select(*rows.columns)


def _quoted_shingles(docs: DataFrame, items: DataFrame, width: int) -> DataFrame:
    """Return ``doc, shingle`` for all shingles that occur in an item, plus a few false positives.

    Documents are filtered without a shuffle, so the cost of verifying a long document depends only
    on its matching passages.
    """
    shingle_hash = xxhash64("shingle").alias("hash")
    item_shingles = items.select(explode("shingles").alias("shingle"))
    item_hashes = Lookup(item_shingles.select(shingle_hash).distinct(), "hash")
    doc_shingles = (
        docs.select("doc", _extract_words())
        .select(
            "doc",
            explode(sliding_windows(col("words"), width, phrase)).alias("shingle"),
        )
        .select("*", shingle_hash)
    )
    matched = (
        item_hashes.join(doc_shingles, "left_semi")
        if item_hashes.is_broadcast
        else _apply_bloom_filter(doc_shingles, item_hashes)
    )
    return matched.drop("hash")


def _verify(
    candidates: DataFrame, docs: DataFrame, items: DataFrame, width: int
) -> DataFrame:
    """Compute each candidate pair's exact containment, re-tokenizing only candidate documents."""
    candidates = materialize(candidates)
    candidate_docs = Lookup(candidates.select("doc").distinct(), "doc").join(
        docs, "left_semi"
    )
    doc_shingles = _quoted_shingles(candidate_docs, items, width)
    return (
        Lookup(items.select("item", "item_id", "size", "shingles"), "item")
        .join(candidates)
        .select("doc", "item", "item_id", "size", explode("shingles").alias("shingle"))
        .join(doc_shingles.distinct(), ["doc", "shingle"], "left_semi")
        .groupBy("doc", "item", "item_id", "size")
        .count()
        .select("doc", "item_id", (col("count") / col("size")).alias("containment"))
    )
