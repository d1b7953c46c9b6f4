"""Near-duplicate detection with bottom-k MinHash (the k smallest values of one hash function).

1. Sketch every text and deduplicate identical shingle sets, keeping the smallest id.
2. Build an inverted index of the sketch values to find overlapping sketches.
3. Estimate each pair's similarity from its union sketch and prune unlikely matches.
4. Verify the rest on their full shingle sets and compute connected components over the matches.

Verification works on *pools*: a hub document and its candidates, with texts co-located in one task.
A short posting list is expanded into pairs, and those that pass step 3 are added to a pool. A long
one is added whole and goes through step 3 there, so no list is dropped or gives quadratic output.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    first,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    rank,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from apron.llm.batches import lengths_to_offsets, slice_batches
from apron.llm.disjoint_sets import DisjointSets
from apron.llm.expressions import unique_column_name
from apron.llm.shingles import (
    SimilarityConfig,
    link_similar_texts,
    compute_shingle_sets,
)
from apron.operators.graphs import connected_components
from apron.operators.joins import lookup_join
from apron.scratch import materialize

# Posting lists of up to this many documents are expanded into pairs.
_SHORT_POSTING_LIST_SIZE = 8

# Each sketch indexes enough values for a true match to share this many; random pairs rarely do.
_MIN_SHARED_POSTINGS = 3

# A pool is partitioned into stripes of about this much text. Each member adds a fixed overhead,
# which also limits the number of members per stripe.
STRIPE_BYTES = 6 << 20
_BYTES_PER_MEMBER = 2048


def find_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    stripe_bytes: int = STRIPE_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and ``kept`` marks that
    document. A null text or one without words has no matches. Neither does a row with a null id,
    which is kept with a null component. Rows that share an id are treated as one document, which
    has the matches of all its texts.
    """
    sketches = materialize(_compute_sketches(documents, similarity))
    valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
    shared_columns = (first(name).alias(name) for name in ("n_shingles", "sketch"))
    distinct_sets = materialize(
        valid_sketches.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"),
            F.max("bytes").alias("bytes"),
            *shared_columns,
        )
    )
    canonical_ids = distinct_sets.select("fingerprint", col("doc_id").alias("dst"))
    exact_matches = lookup_join(
        valid_sketches, canonical_ids, ["fingerprint"], "inner"
    ).select("doc_id", "dst")

    members = _assign_stripes(
        _build_candidate_pools(distinct_sets, similarity), distinct_sets, stripe_bytes
    )
    edges = _verify_candidates(
        members, documents.select("doc_id", "text"), similarity
    ).union(exact_matches)
    components = connected_components(
        materialize(edges.toDF("src", "dst").filter("src != dst"))
    )

    component_id = coalesce("component", "doc_id")
    return sketches.join(components, col("doc_id") == col("node"), "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents that ``find_near_duplicates`` marks as kept, with all their columns.

    The result is also deduplicated on id and text.
    """
    join_key = unique_column_name(documents, "_duplicate")
    duplicate_ids = (
        find_near_duplicates(documents, similarity)
        .filter("NOT kept")
        .select("doc_id")
        .toDF(join_key)
    )
    deduplicated = documents.join(duplicate_ids, col("doc_id") == col(join_key), "anti")
    return deduplicated.dropDuplicates(["doc_id", "text"])


def _compute_sketches(documents: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    @arrow_udf("n_shingles long, fingerprint binary, sketch array<long>")
    def sketch_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches):
            shingle_sets = compute_shingle_sets(texts, similarity.shingle_words)
            sizes = np.fromiter(map(len, shingle_sets), np.int64)
            fingerprints = [
                xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets
            ]
            sketches = pa.ListArray.from_arrays(
                lengths_to_offsets(np.minimum(sizes, similarity.sketch_size)),
                np.concatenate(
                    [hashes[: similarity.sketch_size] for hashes in shingle_sets]
                ),
            )
            columns = [pa.array(sizes), pa.array(fingerprints, pa.binary()), sketches]
            yield pa.StructArray.from_arrays(
                columns, ["n_shingles", "fingerprint", "sketch"]
            )

    return documents.select(
        col("doc_id").cast("long"),
        octet_length("text").alias("bytes"),
        sketch_texts("text").alias("set"),
    ).select("doc_id", "bytes", "set.*")


def _required_overlap(n_shingles: Column, similarity: SimilarityConfig) -> Column:
    """Return how many sketch values a set of this size must share with a candidate match."""
    full_set_overlap = ceil(n_shingles * similarity.min_percent / 100)
    return least(full_set_overlap, lit(similarity.min_agreement)).cast("int")


def _build_postings(
    distinct_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build the inverted index, as rows of ``value`` and ``doc_id``.

    Sketches that share n values still overlap if each omits its n - 1 most frequent, so prefix
    filtering drops common shingles without losing recall. Values unique to one sketch are skipped.
    ``typicality`` is highest for the most central document in a cluster of near-duplicates.
    """
    min_overlap = _required_overlap(col("n_shingles"), similarity)
    sketch_values = distinct_sets.select(
        "doc_id", min_overlap.alias("needed"), explode("sketch").alias("value")
    )
    shared_values = sketch_values.groupBy("value").count().filter("count > 1")
    doc_window = Window.partitionBy("doc_id")
    frequency_rank = rank().over(doc_window.orderBy(desc("count"), desc("value")))
    return (
        lookup_join(sketch_values, shared_values, ["value"], "inner")
        .withColumn("commonness", frequency_rank)
        .filter(col("commonness") > col("needed") - _MIN_SHARED_POSTINGS)
        .select(
            "value",
            "doc_id",
            "needed",
            F.sum("count").over(doc_window).alias("typicality"),
        )
    )


def _build_candidate_pools(
    distinct_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return rows of ``hub`` and ``doc_id`` such that every candidate pair shares a pool."""
    postings = materialize(_build_postings(distinct_sets, similarity))
    entry = struct("typicality", "doc_id", "needed")
    list_stats = postings.groupBy("value").agg(
        count("*").alias("length"), F.max(entry)["doc_id"].alias("hub")
    )
    shared_postings = materialize(
        lookup_join(postings, list_stats.filter("length > 1"), ["value"], "inner")
    )
    is_short = col("length") <= _SHORT_POSTING_LIST_SIZE

    short_lists = (
        shared_postings.filter(is_short)
        .groupBy("value")
        .agg(collect_list(entry).alias("list"))
    )
    overlaps = (
        short_lists.select("list", explode("list").alias("one"))
        .select(
            "one", explode(F.filter("list", lambda e: e < col("one"))).alias("other")
        )
        .groupBy(col("one.doc_id").alias("hub"), col("other.doc_id").alias("doc_id"))
        .agg(count("*").alias("meetings"), F.min("one.needed").alias("needed"))
        .filter(col("meetings") >= least("needed", lit(_MIN_SHARED_POSTINGS)))
    )
    candidates = _filter_candidate_pairs(
        overlaps, distinct_sets, similarity
    ).unionByName(shared_postings.filter(~is_short).select("hub", "doc_id"))
    return candidates.select(
        "hub", explode(array("hub", "doc_id")).alias("doc_id")
    ).distinct()


def _filter_candidate_pairs(
    pairs: DataFrame, distinct_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep similarly sized pairs that share enough of their union sketch (k smallest values)."""
    sketches = distinct_sets.select("doc_id", "n_shingles", "sketch")
    pair_sketches = pairs.join(sketches, "doc_id").join(
        sketches.toDF("hub", "n_hub", "of_hub"), "hub"
    )
    union_sketch = F.slice(
        sort_array(array_union("sketch", "of_hub")), 1, similarity.sketch_size
    )
    overlap = size(array_intersect(union_sketch, array_intersect("sketch", "of_hub")))
    min_size = least("n_shingles", "n_hub")
    max_size = greatest("n_shingles", "n_hub")
    return pair_sketches.filter(
        (100 * min_size >= similarity.min_percent * max_size)
        & (overlap >= _required_overlap(max_size, similarity))
    ).select("hub", "doc_id")


def _assign_stripes(
    pools: DataFrame, distinct_sets: DataFrame, stripe_bytes: int
) -> DataFrame:
    """Add each member's ``load`` (a fraction of a stripe) and its pool's number of ``stripes``."""
    load = (F.sum("bytes") + _BYTES_PER_MEMBER) / stripe_bytes
    members = materialize(
        pools.join(distinct_sets.groupBy("doc_id").agg(load.alias("load")), "doc_id")
    )
    stripe_counts = members.groupBy("hub").agg(ceil(F.sum("load")).alias("stripes"))
    return materialize(lookup_join(members, stripe_counts, ["hub"]))


def _verify_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified edges, as ``doc_id`` and ``root``, that span each pool's components.

    The first pass verifies each stripe with a copy of the hub. Members connected to the hub are
    *settled* and need no comparison with each other, so a large cluster of near-duplicates takes
    linear work. The second compares unsettled stripes with all in their pool, one pair per task.
    """
    is_hub = col("doc_id") == col("hub")
    all_stripes = sequence(lit(0), col("stripes") - 1)
    assigned_stripes = when(is_hub, all_stripes).otherwise(
        array(_stripe_id(col("stripes")))
    )
    # Build the hash table on the narrow side to stream the corpus; a sort-merge join would sort it.
    striped = (
        texts.join(members.hint("shuffle_hash"), "doc_id")
        .dropDuplicates(["doc_id", "hub", "text"])
        .withColumns({"root": col("doc_id").cast("long"), "probes": lit(True)})
        .withColumn("stripe", explode(assigned_stripes))
    )
    first_pass = _link_groups(striped, ["hub", "stripe"], similarity)
    first_pass = materialize(
        first_pass.withColumn("text", when(col("stripes") > 1, col("text")))
    )
    tiles = _replicate_to_tiles(first_pass.filter((col("stripes") > 1) & ~is_hub))
    second_pass = _link_groups(tiles, ["hub", "low", "high"], similarity)
    # Deduplicate the second pass: it emits each member once per tile, usually with the same root.
    return first_pass.select("doc_id", "root").union(
        second_pass.select("doc_id", "root").distinct()
    )


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to every tile (stripe pair ``low``, ``high``) that has its stripe.

    A pool's unsettled members are assigned to its first stripes and the settled ones to the rest.
    A tile's lower stripe is the probe side, flagged by ``probes``, and is always unsettled.
    """
    is_settled = col("root") == col("hub")
    stripe_counts = members.groupBy("hub").agg(
        ceil(F.sum(when(~is_settled, col("load")))).alias("unsettled"),
        ceil(F.sum(when(is_settled, col("load")).otherwise(0))).alias("settled"),
    )
    num_unsettled = col("unsettled")
    num_settled = col("settled")
    stripe = when(is_settled, num_unsettled + _stripe_id(num_settled)).otherwise(
        _stripe_id(num_unsettled)
    )
    num_partners = when(is_settled, num_unsettled).otherwise(
        num_unsettled + num_settled
    )
    return (
        lookup_join(
            members,
            materialize(stripe_counts.filter("unsettled > 0")),
            ["hub"],
            "inner",
        )
        .withColumn("stripe", stripe)
        .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .select(
            *("hub", "doc_id", "text", "root"),
            least("stripe", "partner").alias("low"),
            greatest("stripe", "partner").alias("high"),
            (col("stripe") <= col("partner")).alias("probes"),
        )
    )


def _stripe_id(num_stripes: Column) -> Column:
    return pmod(xxhash64("doc_id"), num_stripes)


def _link_groups(
    members: DataFrame, group_keys: list[str], similarity: SimilarityConfig
) -> DataFrame:
    """Assign one ``root`` per connected component in each group, using the hub if it is reachable."""

    def link_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("probes", "descending"), ("doc_id", "ascending")])
        roots = group["root"].to_numpy()
        hub = group["hub"][0].as_py()
        _, first_indices, root_codes = np.unique(
            roots, return_index=True, return_inverse=True
        )
        components = DisjointSets(len(roots))
        components.union(np.arange(len(roots)), first_indices[root_codes])
        num_probes = int(group["probes"].to_numpy().sum())
        link_similar_texts(
            group["text"].combine_chunks(), num_probes, components, similarity
        )
        reaches_hub = np.isin(components.root, components.root[roots == hub])
        new_roots = pa.array(np.where(reaches_hub, hub, roots[components.root]))
        return group.drop_columns("root").append_column("root", new_roots)

    return members.groupBy(*group_keys).applyInArrow(
        link_group, members.schema.toNullable()
    )
