"""Near-duplicate detection by an exact Jaccard join on word shingles, with PartEnum signatures.

1. Documents with identical shingle sets are deduplicated. A set is pruned if it provably has too
   many *private* shingles, meaning shingles that occur in no other document.
2. The signatures of the remaining sets are counted across the corpus. Sets that share a selected
   signature are grouped into candidate *clusters*, without enumerating pairs. Every matching pair
   lies within one cluster.
3. Tasks verify candidates in *tiles* of bounded size and emit only which components to merge.
   A small cluster is one tile. A large one is split into blocks, each compared with the first,
   which connects large groups of near duplicates in linear time. Sets still outside the cluster's
   largest component are then compared with every block they could match, so no match is missed.
4. Pages that share a template form a large cluster without being similar. A set's private shingles
   bound the size of any set it can match (``reach``). Two sets that both exceed their own bound
   (``aloof``) cannot match, so these comparisons are skipped.
5. If those pages come in several versions, they have no private shingles. So when many sets remain
   to be compared, each is first merged with its nearest neighbours. The shingles private to the
   resulting component then bound the match size of all its members.

Shingles are compared by their 64-bit hashes, and whole sets by 128-bit ones.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from panelscore.functions.rounding import div
from panelscore.llm.arrays import (
    binary_array,
    chunk_bounds,
    flat_values,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    rebatch_by_group,
)
from panelscore.llm.components import connected_components
from panelscore.llm.partenum import PartEnum
from panelscore.llm.shingles import (
    count_private_shingles,
    count_shareable_shingles,
    shingled_chunks,
    stored_chunks,
)
from panelscore.operators.joins import join_lookup, join_salted, get_shuffle_partitions
from panelscore.sources.scratch import materialize_to_parquet

_SHINGLES_PER_CHUNK = 2**16
_MIN_BLOCK_SHINGLES = 2**13
# Fixed cost added to each set's weight, which also bounds the number of sets per tile.
_SET_OVERHEAD = 100
# Replicating sets to this many blocks costs about as much as merging nearest neighbours first.
_FEW_BLOCKS = 16


def near_duplicate_components(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    block_shingles: int = 2**18,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (lowest connected id).

    Two documents match if the Jaccard similarity of their shingle sets is at least ``threshold``,
    and matches are grouped transitively. Texts are split on ASCII whitespace, with A to Z
    lowercased. A text with too few words is one shingle. A null text, or one without words, has no
    shingles and matches nothing. Every row is a document, even with a null or duplicate id;
    ``component_id`` is null only if all ids in the component are. Other columns are ignored. A task
    compares two blocks of up to ``block_shingles`` at a time, which doesn't affect the result.
    """
    grouped = _with_representatives(docs, threshold, shingle_words, block_shingles)
    return grouped.select(
        "doc.doc_id", "n_shingles", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.75,
    shingle_words: int = 5,
    block_shingles: int = 2**18,
) -> DataFrame:
    """Keep the lowest-id row of each component of :func:`near_duplicate_components`, unchanged.

    Texts without words are always kept. Other rows with the same id and text are deduplicated.
    """
    grouped = _with_representatives(docs, threshold, shingle_words, block_shingles)
    counts = grouped.groupBy("doc").agg(
        F.count_if(F.expr("doc = keeper")).alias("keepers")
    )
    duplicate_keys = materialize_to_parquet(counts.filter("keepers != 1"))
    keyed = docs.select(F.struct("*").alias("row"), _document_key().alias("doc"))
    result = join_lookup(keyed, duplicate_keys, ["doc"], "left_anti")
    tied_keys = duplicate_keys.filter("keepers > 1")
    if not tied_keys.isEmpty():
        deduplicated = join_lookup(
            keyed, tied_keys, ["doc"], "left_semi"
        ).dropDuplicates(["doc"])
        result = result.unionByName(deduplicated)
    return result.select("row.*")


def _document_key() -> Column:
    """Return a composite key of id and text hash that sorts by id, nulls last."""
    is_null_id = F.isnull("doc_id").alias("unnamed")
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        is_null_id, doc_id.alias("doc_id"), F.xxhash64("text").alias("variant")
    )


def _with_representatives(
    docs: DataFrame, threshold: float, width: int, max_block_size: int
) -> DataFrame:
    """Return each row's ``doc``, ``n_shingles`` and ``keeper`` (its component's lowest ``doc``)."""
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words positive"
        )
    scheme = PartEnum(Fraction(threshold).limit_denominator(10_000))
    texts = docs.select(_document_key().alias("doc"), "text").withColumn(
        "owner", F.coalesce("doc.doc_id", "doc.variant")
    )
    digests = materialize_to_parquet(_shingle_texts(texts, width, keep_sets=False))
    distinct_sets = materialize_to_parquet(
        digests.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc").alias("doc"))
    )

    candidate_ids = distinct_sets.select(
        F.coalesce("doc.doc_id", "doc.variant").alias("owner")
    ).join(
        _find_isolated_documents(texts, digests, scheme, width), "owner", "left_anti"
    )
    candidates = join_lookup(
        texts.select("owner", "text"),
        materialize_to_parquet(candidate_ids),
        ["owner"],
        "left_semi",
    )
    sets = _shingle_texts(candidates.select("text"), width, keep_sets=True).filter(
        "n_shingles > 0"
    )
    sets = materialize_to_parquet(
        sets.withColumn("node", F.monotonically_increasing_id())
    )

    labels = sets.join(
        _label_similar_sets(sets, scheme, max_block_size), "node"
    ).select("digest", "label")
    set_labels = materialize_to_parquet(
        distinct_sets.join(labels.distinct(), "digest", "left")
    )
    labelled = set_labels.filter("label is not null")
    representatives = materialize_to_parquet(
        labelled.groupBy("label").agg(F.min("doc").alias("keeper"))
    )
    representatives_by_digest = materialize_to_parquet(
        join_lookup(labelled, representatives, ["label"])
        .select("digest", "keeper")
        .union(set_labels.filter("label is null").select("digest", "doc"))
    )
    return join_salted(digests, representatives_by_digest, ["digest"], "left").select(
        "doc", "n_shingles", F.coalesce("keeper", "doc").alias("keeper")
    )


def _shingle_texts(texts: DataFrame, width: int, keep_sets: bool) -> DataFrame:
    """Replace ``text`` with ``n_shingles``, ``digest`` and, if ``keep_sets``, ``shingles``."""

    def shingle_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk, shingles, offsets in shingled_chunks(batches, width):
            digests = [
                xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets.tolist())
            ]
            chunk = chunk.drop_columns("text").append_column(
                "n_shingles", np.diff(offsets)
            )
            chunk = chunk.append_column("digest", pa.array(digests, pa.binary()))
            if keep_sets:
                chunk = chunk.append_column("shingles", binary_array(shingles, offsets))
            yield chunk

    added_ddl = "n_shingles long, digest binary" + ", shingles binary" * keep_sets
    fields = texts.drop("text").schema.fields
    return texts.mapInArrow(
        shingle_partition, StructType([*fields, *StructType.fromDDL(added_ddl).fields])
    )


def _find_isolated_documents(
    texts: DataFrame, digests: DataFrame, scheme: PartEnum, width: int
) -> DataFrame:
    """Return each single-row ``owner`` with too many private shingles to match any other."""
    numerator, denominator = scheme.threshold.as_integer_ratio()
    stats = digests.groupBy("owner").agg(
        F.count("*").alias("rows"), F.sum("n_shingles").alias("n")
    )
    total = digests.agg(F.sum("n_shingles")).first()[0] or 0
    # Checking 1.5x the minimum fraction of the hash domain prunes most texts with no similar text.
    domain_fraction = min(1.0, 1.5 * float(1 - scheme.threshold))
    chunker = partial(shingled_chunks, width=width)
    private_counts = count_private_shingles(
        texts.select("owner", "text"), chunker, domain_fraction, total
    )
    is_isolated = (
        f"rows = 1 and {denominator} * private > {denominator - numerator} * n"
    )
    return stats.join(private_counts, "owner").filter(is_isolated)


def _label_similar_sets(
    sets: DataFrame, scheme: PartEnum, max_block_size: int
) -> DataFrame:
    """Assign a connected component ``label`` to each ``node`` that has candidate matches."""
    clusters = connected_components(_candidate_edges(sets, scheme)).toDF(
        "node", "cluster"
    )
    members = join_lookup(sets, clusters, ["node"]).withColumns(
        {"weight": F.col("n_shingles") + _SET_OVERHEAD, "label": F.col("node")}
    )
    # Size blocks so that a two-block tile fits within the average weight per task.
    weight_per_task = (
        members.agg(F.sum("weight")).first()[0] or 0
    ) // get_shuffle_partitions(sets)
    block_size = min(max_block_size, max(_MIN_BLOCK_SHINGLES, weight_per_task // 2))
    large_clusters = _large_clusters(members, block_size)
    members = _with_max_match_size(members, large_clusters, scheme, block_size)

    members = _relabel(
        members,
        _verify(_tile_against_first_block(members, large_clusters), scheme, block_size),
    )
    if not large_clusters.isEmpty():
        unmerged = _count_unmerged_blocks(
            _filter_by_clusters(members, large_clusters), block_size, max_block_size
        )
        high_fanout = unmerged.filter(F.col("open_blocks") > _FEW_BLOCKS)
        if not high_fanout.isEmpty():
            members = _relabel(
                members,
                _rare_signature_edges(
                    _filter_by_clusters(members, high_fanout), scheme, block_size
                ),
            )
            members = _with_cross_label_match_size(
                members, high_fanout, scheme, max_block_size
            )
            unmerged = _count_unmerged_blocks(
                _filter_by_clusters(members, large_clusters), block_size, max_block_size
            )
        members = _relabel(
            members, _verify(_tile_unmerged_sets(members, unmerged), scheme, block_size)
        )
    return members.select("node", "label")


def _large_clusters(members: DataFrame, block_size: int) -> DataFrame:
    """Return each ``cluster`` that is too large for one tile, with its number of ``blocks``."""
    num_blocks = F.ceil(F.sum("weight") / block_size).alias("blocks")
    return materialize_to_parquet(
        members.groupBy("cluster").agg(num_blocks).filter("blocks > 2")
    )


def _filter_by_clusters(members: DataFrame, clusters: DataFrame) -> DataFrame:
    return join_lookup(members, clusters, ["cluster"], "left_semi")


def _max_match_size(max_overlap: Column, scheme: PartEnum) -> Column:
    numerator, denominator = scheme.threshold.as_integer_ratio()
    return div(max_overlap * (denominator + numerator), numerator) - F.col("n_shingles")


def _with_max_match_size(
    members: DataFrame, large_clusters: DataFrame, scheme: PartEnum, block_size: int
) -> DataFrame:
    """Add ``reach``, an upper bound on the size of any set that each member can match.

    A match requires an overlap proportional to both set sizes, and private shingles cannot
    contribute to it. They are counted within ``large_clusters`` and assumed to be zero elsewhere.
    """
    max_overlap = F.col("n_shingles")
    if num_blocks := large_clusters.agg(F.sum("blocks")).first()[0]:
        sets = _filter_by_clusters(members, large_clusters).select(
            F.col("node").alias("owner"), "shingles"
        )
        counts = materialize_to_parquet(
            count_private_shingles(sets, stored_chunks, 1.0, num_blocks * block_size)
        )
        members = join_lookup(
            members, counts.withColumnRenamed("owner", "node"), ["node"], "left"
        )
        max_overlap -= F.zeroifnull("private")
    return members.withColumn("reach", _max_match_size(max_overlap, scheme)).drop(
        "private"
    )


def _rare_signature_edges(
    members: DataFrame, scheme: PartEnum, block_size: int
) -> DataFrame:
    """Find verified edges among the sets that share the most rare signatures, in linear time."""
    nearest_neighbours = (
        _shared_signatures(members, scheme)
        .groupBy(F.col("node").alias("a"), "first")
        .agg(F.sum(1 / F.col("holders")).alias("kinship"))
        .groupBy("a")
        .agg(F.max_by("first", "kinship").alias("b"))
    )
    subclusters = connected_components(nearest_neighbours).toDF("node", "cluster")
    reclustered = join_lookup(members.drop("cluster"), subclusters, ["node"])
    return _verify(
        _tile_against_first_block(
            reclustered, _large_clusters(reclustered, block_size)
        ),
        scheme,
        block_size,
    )


def _with_cross_label_match_size(
    members: DataFrame, clusters: DataFrame, scheme: PartEnum, max_block_size: int
) -> DataFrame:
    """Tighten ``reach`` in ``clusters`` to the largest possible match with a different label.

    If a label's sets don't fit in one tile, each is treated as having its own label.
    """
    sets = _filter_by_clusters(members, clusters)
    weights = sets.groupBy("label").agg(F.sum("weight").alias("heavy"))
    oversized_labels = materialize_to_parquet(
        weights.filter(F.col("heavy") > 2 * max_block_size)
    )
    owner = F.when(F.isnull("heavy"), F.col("label")).otherwise(F.col("node"))
    sets = join_lookup(sets, oversized_labels, ["label"], "left").withColumn(
        "owner", owner
    )
    counts = sets.select("node", "owner").join(count_shareable_shingles(sets), "owner")
    size_bound = F.least("reach", _max_match_size(F.col("shareable"), scheme))
    members = join_lookup(
        members, materialize_to_parquet(counts.drop("owner")), ["node"], "left"
    )
    return members.withColumn("reach", size_bound).drop("shareable")


def _tile_against_first_block(
    members: DataFrame, large_clusters: DataFrame
) -> DataFrame:
    """Assign tiles pairing each block of a large cluster with its first. Others get one tile."""
    members = join_lookup(members, large_clusters, ["cluster"], "left")
    block_id = F.pmod(F.xxhash64("node"), F.col("blocks"))
    first_block_tiles = F.when(block_id == 0, F.sequence(F.lit(1), F.col("blocks") - 1))
    return members.withColumn(
        "tile", F.explode(first_block_tiles.otherwise(F.array(block_id)))
    )


def _exceeds_max_match_size() -> Column:
    return F.col("n_shingles") > F.col("reach")


def _count_unmerged_blocks(
    members: DataFrame, min_block_size: int, max_block_size: int
) -> DataFrame:
    """Return the largest component (``main``) and block counts of each cluster not fully merged."""
    main = F.max(F.struct("weight", "label", "aloof"))
    merged = main["weight"]
    total = F.sum("weight")
    over_bound = F.sum("aloof") - main["aloof"]
    # Larger blocks need less replication, so use the largest size that keeps every task busy.
    target_size = F.sqrt((total - merged) / get_shuffle_partitions(members) * total / 2)
    block_size = F.least(
        F.greatest(target_size, F.lit(min_block_size)), F.lit(max_block_size)
    )
    return materialize_to_parquet(
        members.groupBy("cluster", "label")
        .agg(
            F.sum("weight").alias("weight"),
            F.sum(
                F.when(_exceeds_max_match_size(), F.col("weight")).otherwise(0)
            ).alias("aloof"),
        )
        .groupBy("cluster")
        .agg(
            main["label"].alias("main"),
            F.ceil((total - merged - over_bound) / block_size).alias("open_blocks"),
            F.ceil(over_bound / block_size).alias("aloof_blocks"),
            F.ceil(merged / block_size).alias("main_blocks"),
        )
        .filter("open_blocks + aloof_blocks > 0")
    )


def _tile_unmerged_sets(members: DataFrame, block_counts: DataFrame) -> DataFrame:
    """Assign tiles that compare unmerged sets with their cluster's main component and each other.

    A cluster's blocks are numbered consecutively: unmerged sets within their match size bound
    (``open_blocks``), those exceeding it (``aloof_blocks``), then the main component.
    """
    in_main = F.col("label") == F.col("main")
    num_open = F.col("open_blocks")
    num_unmerged = num_open + F.col("aloof_blocks")
    last_block_id = num_unmerged + F.col("main_blocks") - 1

    def hash_bucket(count_col: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(count_col))

    block_id = (
        F.when(in_main, num_unmerged + hash_bucket("main_blocks"))
        .when(_exceeds_max_match_size(), num_open + hash_bucket("aloof_blocks"))
        .otherwise(hash_bucket("open_blocks"))
    )
    # Ids past the last block wrap around to the ``open_blocks`` range.
    paired_blocks = (
        F.when(in_main, F.sequence(F.lit(0), num_unmerged - 1))
        .when(
            _exceeds_max_match_size(),
            F.sequence(num_unmerged, last_block_id + num_open),
        )
        .otherwise(F.sequence(F.lit(0), last_block_id))
    )
    return (
        join_lookup(members, block_counts, ["cluster"])
        .withColumn("partner", F.explode(paired_blocks))
        .withColumn("partner", F.col("partner") % (last_block_id + 1))
        .filter(block_id != F.col("partner"))
        .withColumn(
            "tile",
            F.greatest(block_id, "partner") * num_unmerged
            + F.least(block_id, "partner"),
        )
    )


def _set_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in chunk_bounds(
            batch["n_shingles"].to_numpy(), _SHINGLES_PER_CHUNK
        ):
            yield batch[start:end]


def _shared_signatures(sets: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return each set's shared signatures, with count (``holders``) and lowest node (``first``)."""

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _set_chunks(batches):
            counts = scheme.signature_counts(chunk["n_shingles"].to_numpy())
            signatures = scheme.signatures(*flat_values(chunk["shingles"], np.uint64))
            exploded = chunk.select(["node", "n_shingles"]).take(segment_ids(counts))
            exploded = exploded.append_column("slot", concat_ranges(0, counts))
            yield exploded.append_column("signature", signatures.view(np.int64))

    set_signatures = sets.select("node", "n_shingles", "shingles").mapInArrow(
        compute_signatures, "node long, n_shingles long, slot long, signature long"
    )
    aggs = F.count("*").alias("holders"), F.min("node").alias("first")
    shared = materialize_to_parquet(
        set_signatures.groupBy("signature").agg(*aggs).filter("holders > 1")
    )
    return join_salted(set_signatures, shared, ["signature"])


def _candidate_edges(sets: DataFrame, scheme: PartEnum) -> DataFrame:
    """Return edges from each set to the lowest node sharing each of its selected signatures."""

    def select_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _set_chunks(batches):
            sizes = chunk["n_shingles"].to_numpy()
            counts = scheme.signature_counts(sizes)
            slots, *stats = (
                field.to_numpy() for field in chunk["shared"].flatten().flatten()
            )
            idx = (
                np.repeat(
                    lengths_to_offsets(counts)[:-1], chunk["shared"].value_lengths()
                )
                + slots
            )
            frequencies, min_nodes = np.ones((2, counts.sum()), np.int64)
            frequencies[idx], min_nodes[idx] = stats
            selected = scheme.telling(sizes, frequencies, min_nodes)
            nodes = np.repeat(chunk["node"].to_numpy(), counts)
            edges = pa.table({"a": nodes[selected], "b": min_nodes[selected]})
            yield from edges.group_by(["a", "b"], use_threads=False).aggregate(
                []
            ).to_batches()

    return (
        _shared_signatures(sets, scheme)
        .groupBy("node", "n_shingles")
        .agg(F.collect_list(F.struct("slot", "holders", "first")).alias("shared"))
        .mapInArrow(select_edges, "a long, b long")
    )


def _verify(tiled: DataFrame, scheme: PartEnum, block_size: int) -> DataFrame:
    """Verify the candidates in each tile and return edges between the labels of matching sets."""

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in rebatch_by_group(batches, "tile", "weight", block_size // 4 + 1):
            labels = tiles["label"].to_numpy()
            sets = flat_values(tiles["shingles"], np.uint64)
            new_labels = scheme.connect(*sets, labels, tiles["reach"].to_numpy())
            yield pa.record_batch({"a": labels, "b": new_labels}).filter(
                labels != new_labels
            )

    # Give a cluster's tiles consecutive ids to spread them across partitions.
    tile_id = F.shiftrightunsigned(F.xxhash64("cluster"), 2) + F.zeroifnull("tile")
    num_partitions = get_shuffle_partitions(tiled)
    return (
        tiled.select(tile_id.alias("tile"), "label", "weight", "reach", "shingles")
        .repartitionById(num_partitions, (F.col("tile") % num_partitions).cast("int"))
        .sortWithinPartitions("tile")
        .mapInArrow(verify_partition, "a long, b long")
    )


def _relabel(members: DataFrame, edges: DataFrame) -> DataFrame:
    label_mapping = connected_components(edges).toDF("label", "merged")
    relabelled = join_lookup(members, label_mapping, ["label"], "left")
    return relabelled.withColumn("label", F.coalesce("merged", "label")).drop("merged")
