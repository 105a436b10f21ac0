"""Jaccard similarity self-join on word n-gram sets, using MinHash LSH.

1. Compute each text's fingerprint and band hashes in one pass. Exact duplicates become one node.
2. Shuffle the band hashes. Nodes that share no bucket with another node need no comparison. Each
   remaining node is assigned to its largest bucket, its ``home``.
3. In hot buckets, move texts that are provably all linked into a ``clique``, a home that needs no
   internal comparisons. A large group of near-duplicates therefore costs one comparison per text.
4. Split homes into blocks of bounded size. A node is a ``host`` (build side) in its own block and
   a ``visitor`` (probe side) in each earlier block with a node that shares one of its buckets. Each
   candidate pair is thus compared exactly once, however many bands it shares, and a text is
   shuffled per block rather than per pair.
5. Verify candidates by comparing hosts and visitors on their full n-gram sets.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cutover.functions.joins import hint_if_small, splittable_join, union_all
from cutover.llm import ngram_sets
from cutover.llm.expressions import row_key
from cutover.llm.links import (
    LINK_STATS_SCHEMA,
    collapse_exact_duplicates,
    assign_duplicate_clusters,
)
from cutover.llm.ngram_sets import SKETCH_SCHEMA, Banding, consensus_ngrams
from cutover.storage.scratch import as_table

# Upper bounds on the average number of documents and n-grams per block.
BLOCK_DOCS = 2_048
BLOCK_NGRAMS = 2_000_000
# With few candidates, the block size shrinks to the candidates per task, down to this minimum.
MIN_BLOCK_DOCS = 64
# A bucket larger than this many blocks is considered hot (skewed).
HOT_BUCKET_BLOCKS = 4

# Approximate number of texts sampled to build a hot-bucket group's consensus n-gram set. A poor
# consensus affects only performance, not results.
_CONSENSUS_SAMPLE_SIZE = 16
# Homes sort by rank (negated bucket size), so nodes in large homes stay in place and only those in
# smaller homes are replicated. This rank sorts cliques first.
_CLIQUE_RANK = -(2**62)


def jaccard_join(
    docs: DataFrame,
    threshold: float = 0.8,
    n: int = 5,
    recall: float = 0.9999,
    max_hashes: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Return ``(doc_id, class_id, n_links, kept, row_key)`` for each ``(doc_id, text)`` row.

    Two rows are linked if their sets of lowercased word ``n``-grams have a Jaccard similarity of
    at least ``threshold``. There are no false positives, and a pair exactly at the threshold is
    found with probability ``recall``. ``n_links`` counts the other rows linked directly,
    ``class_id`` is the smallest id in the connected component, and the row with that id is ``kept``.

    A text of fewer than ``n`` words is a single n-gram, so null and blank texts are duplicates of
    each other. Texts are never truncated. Repeated rows are exact duplicates and each gets an
    output row. Null ids sort last. Other columns are ignored, and empty input gives empty output.
    """
    banding = Banding.for_recall(threshold, recall, max_hashes)
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("id"),
        _document_key().alias("row_key"),
        "text",
    )
    sketch_fn = partial(ngram_sets.sketch, n=n, banding=banding, seed=seed)
    sketches = as_table(texts.mapInArrow(sketch_fn, SKETCH_SCHEMA), "sketches")
    nodes = as_table(
        collapse_exact_duplicates(sketches, "n_ngrams", "buckets"), "nodes"
    )
    candidates = as_table(_find_lsh_candidates(nodes), "candidates")
    candidate_keys = hint_if_small(candidates.select("row_key", "node", "n_copies"))
    candidate_texts = splittable_join(texts, candidate_keys, ["row_key"]).select(
        "node", "n_copies", "text"
    )
    candidate_texts = as_table(candidate_texts, "candidate-texts")

    n_candidates, max_bucket_size = candidates.agg(
        F.count("*"), -F.zeroifnull(F.min("home.rank"))
    ).first()
    n_tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    block_docs = min(max(n_candidates // n_tasks, MIN_BLOCK_DOCS), BLOCK_DOCS)
    link_stats = []
    if max_bucket_size > HOT_BUCKET_BLOCKS * block_docs:
        hot_groups = _group_hot_bucket_members(
            candidates, HOT_BUCKET_BLOCKS * block_docs
        )
        cliques = _find_cliques(
            candidate_texts.join(hint_if_small(hot_groups), "node"), n, threshold
        )
        link_stats.append(_count_clique_links(cliques))
        with_cliques = candidates.join(cliques.drop("n_copies"), "node", "left")
        candidates = with_cliques.withColumn("home", F.coalesce("clique", "home"))
    link_stats.append(
        candidate_texts.dropDuplicates(["node"])
        .join(_seats(_assign_blocks(candidates, block_docs), block_docs), "node")
        .repartition("tile")
        .sortWithinPartitions("tile", "role", "node")
        .mapInArrow(
            partial(ngram_sets.verify, n=n, threshold=threshold), LINK_STATS_SCHEMA
        )
    )
    return assign_duplicate_clusters(sketches, nodes, union_all(link_stats)).select(
        F.col("id").alias("doc_id"), "class_id", "n_links", "kept", "row_key"
    )


def drop_near_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """Keep the row with the smallest id in each ``jaccard_join`` cluster, with all its columns.

    Repeated rows are deduplicated to a single row, as are all rows with a null or blank text.
    """
    linked = jaccard_join(docs, **settings).filter(F.col("n_links") > 0)
    key_counts = linked.groupBy("row_key", "kept").count()
    duplicate_keys = as_table(
        key_counts.filter(~F.col("kept") | (F.col("count") > 1)), "surplus"
    )
    keyed = docs.select(F.struct("*").alias("row"), _document_key().alias("row_key"))
    deduplicated = splittable_join(
        keyed, hint_if_small(duplicate_keys.select("row_key")), ["row_key"], "anti"
    )
    repeated_keys = duplicate_keys.filter("kept").select("row_key")
    if not repeated_keys.isEmpty():
        repeated_rows = splittable_join(
            keyed, hint_if_small(repeated_keys), ["row_key"], "semi"
        )
        deduplicated = deduplicated.union(repeated_rows.dropDuplicates(["row_key"]))
    return deduplicated.select("row.*")


def _document_key() -> Column:
    return row_key("doc_id", "text")


def _find_lsh_candidates(nodes: DataFrame) -> DataFrame:
    """Return the nodes that share ``buckets`` with others, with the largest one as ``home``."""
    members = nodes.withColumn("bucket", F.explode("buckets"))
    bucket_ranks = members.groupBy("bucket").agg((-F.count("*")).alias("rank"))
    shared_buckets = hint_if_small(
        as_table(bucket_ranks.filter(F.col("rank") < -1), "buckets")
    )
    return (
        splittable_join(members, shared_buckets, ["bucket"])
        .groupBy("node", "n_copies", "n_ngrams", "first.row_key")
        .agg(F.collect_list(F.struct("rank", "bucket")).alias("buckets"))
        .withColumn("home", F.array_min("buckets"))
    )


def _group_hot_bucket_members(candidates: DataFrame, size_threshold: int) -> DataFrame:
    """Return ``(node, crowd)`` for the members of buckets larger than ``size_threshold``.

    The group key ``crowd`` is the minimum ``home`` over all members of the node's hot buckets.
    Near-duplicates differ in a few bands and so in their homes, but nearly all get the same key.
    """
    members = candidates.select("node", "home", F.inline("buckets")).filter(
        -F.col("rank") > size_threshold
    )
    min_homes = members.groupBy("bucket").agg(F.min("home").alias("crowd"))
    by_node = splittable_join(members, min_homes, ["bucket"]).groupBy("node")
    return as_table(by_node.agg(F.min("crowd").alias("crowd")), "crowds")


def _find_cliques(members: DataFrame, n: int, threshold: float) -> DataFrame:
    """Return ``(node, n_copies, clique)`` for members close to their group's consensus n-grams."""

    def compute_consensus(group: pa.Table) -> pa.Table:
        common_ngrams = pa.array(
            [consensus_ngrams(group["text"].combine_chunks(), n)], pa.binary()
        )
        return pa.table({"crowd": group["crowd"][:1], "consensus": common_ngrams})

    members = members.dropDuplicates(["node"])
    sample = members.filter(
        F.pmod(F.xxhash64("node"), -F.col("crowd.rank")) < _CONSENSUS_SAMPLE_SIZE
    )
    schema = "crowd struct<rank: bigint, bucket: bigint>, consensus binary"
    consensus = sample.groupBy("crowd").applyInArrow(compute_consensus, schema)
    clique_members = splittable_join(members, consensus, ["crowd"]).mapInArrow(
        partial(ngram_sets.close_to_consensus, n=n, threshold=threshold),
        members.select("crowd", "node", "n_copies").schema,
    )
    clique = F.col("crowd").withField("rank", F.lit(_CLIQUE_RANK)).alias("clique")
    return as_table(clique_members.select("node", "n_copies", clique), "cliques")


def _count_clique_links(cliques: DataFrame) -> DataFrame:
    sizes = cliques.groupBy("clique").agg(
        F.sum("n_copies").alias("n"), F.min("node").alias("root")
    )
    n_links = (F.col("n") - F.col("n_copies")).alias("n_links")
    return splittable_join(cliques, sizes, ["clique"]).select("node", n_links, "root")


def _assign_blocks(candidates: DataFrame, block_docs: int) -> DataFrame:
    """Hash-partition each home into blocks and return ``(node, buckets, block)``.

    ``block`` is a struct of the ``home`` (including its ``n_blocks``) and a block ``number``.
    """
    blocks_needed = F.greatest(
        F.count("*") / block_docs, F.sum("n_ngrams") / BLOCK_NGRAMS
    )
    block_counts = candidates.groupBy("home").agg(
        F.ceil(blocks_needed).alias("n_blocks")
    )
    home = F.col("home").withField("n_blocks", F.col("n_blocks")).alias("home")
    block = F.struct(home, F.pmod(F.xxhash64("node"), "n_blocks").alias("number"))
    with_block_counts = splittable_join(candidates, block_counts, ["home"])
    return as_table(
        with_block_counts.select("node", "buckets", block.alias("block")), "blocks"
    )


def _visits(placed: DataFrame, block_docs: int) -> DataFrame:
    """Return ``(node, block)`` for each earlier block that may contain a candidate for the node.

    A bucket larger than a block has members in nearly every block of their homes, so it is mapped
    to whole homes rather than individual blocks. This keeps the join linear in the bucket size.
    """
    members = placed.select("node", "block", F.inline("buckets"))
    number_if_small = F.when(-F.col("rank") <= block_docs, F.col("block.number")).alias(
        "number"
    )
    bucket_blocks = members.select("bucket", "block.home", number_if_small).distinct()
    target_home = F.col("home")
    own_home = F.col("block.home")
    all_blocks = F.sequence(F.lit(0), target_home["n_blocks"] - 1)
    block_numbers = F.when(F.bool_or(F.isnull("number")), all_blocks).otherwise(
        F.collect_set("number")
    )
    return (
        splittable_join(members, bucket_blocks, ["bucket"])
        .filter(
            (target_home < own_home)
            | ((target_home == own_home) & (target_home["rank"] != _CLIQUE_RANK))
        )
        .groupBy("node", "block", "home")
        .agg(block_numbers.alias("numbers"))
        .withColumn("number", F.explode("numbers"))
        .filter(F.struct("home", "number") < F.col("block"))
        .select("node", F.struct("home", "number").alias("block"))
    )


def _seats(placed: DataFrame, block_docs: int) -> DataFrame:
    """Assign nodes to comparison tiles and return ``(node, tile, role)``.

    A block's visitors are salted by ``lane`` into block-sized groups, and its hosts are replicated
    to every lane to form one tile each. In lane 0 of a non-clique block, hosts get the role
    ``peer`` and are also compared with each other.
    """
    visits = as_table(_visits(placed, block_docs), "visits")
    lane_counts = visits.groupBy("block").agg(
        F.ceil(F.count("*") / block_docs).alias("n_lanes")
    )
    n_lanes = F.coalesce("n_lanes", F.lit(1))
    is_visitor = F.col("is_visitor")
    block_members = union_all(
        [placed.drop("buckets"), visits.withColumn("is_visitor", F.lit(True))]
    )
    visitor_lane = F.array(F.pmod(F.xxhash64("node", "block"), n_lanes))
    lane = F.explode(
        F.when(is_visitor, visitor_lane).otherwise(F.sequence(F.lit(0), n_lanes - 1))
    )
    is_peer = (F.col("lane") == 0) & (F.col("block.home.rank") != _CLIQUE_RANK)
    role = F.when(is_visitor, "visitor").when(is_peer, "peer").otherwise("host")
    tile = F.concat_ws(
        "/", "block.home.rank", "block.home.bucket", "block.number", "lane"
    )
    return (
        splittable_join(block_members, lane_counts, ["block"], "left")
        .withColumn("lane", lane)
        .select("node", tile.alias("tile"), role.alias("role"))
    )
