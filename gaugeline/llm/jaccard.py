"""Exact Jaccard self-join on word n-grams using vertical partitioning (based on Rong et al., ICDE 2017).

N-grams are range-partitioned into fragments by a 64-bit fingerprint, which splits each document's set into one
segment per fragment. Fragments are processed independently: first to discard n-grams that occur in only one
document, and later to count the partial overlaps of candidate pairs, which are summed per pair.

Candidates are generated by prefix filtering: two similar sets must share one of their rarest n-grams. Identical sets
are deduplicated to one representative, and pairs already in the same connected component are skipped. A cluster of
near-duplicates therefore needs about one comparison per member, and the components still match those of the full
similarity graph. Use `all_jaccard_links` to verify every candidate and return all links.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.arrays import (
    to_list_array,
    pack_blocks,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    run_starts,
    hash_strings,
    unpack_blocks,
)
from gaugeline.llm.tables import (
    prepare_texts,
    lean_writes,
    deduplicate_by_id,
    with_shuffle_hash_hint,
    materialise_table,
    task_count,
)
from gaugeline.llm.texts import chunk_slices, split_on_whitespace
from gaugeline.operators.components import connected_components
from gaugeline.operators.frames import empty_table
from gaugeline.operators.joins import lookup_join

NGRAMS_PER_FRAGMENT = 1 << 20

# Overlap counting uses coarser fragments because each candidate pair produces one row per fragment.
OVERLAP_FRAGMENTS = 8

# Verify all unresolved pairs in one pass once there are at most this many per prefix index entry.
PAIRS_PER_ENTRY = 4

_BLOCK_SCHEMA = "destination int, grams array<bigint>, doc_ids array<bigint>"
_LINK_SCHEMA = "a bigint, b bigint, overlap bigint, jaccard double"


class SimilarityJoin(NamedTuple):
    """Join result. `documents` contains (doc_id, n_shingles, representative_id, component_id) for every document.

    `representative_id` is the lowest id with an identical set; `component_id` is the lowest in the connected component.
    `links` (a, b, overlap, jaccard) contains the verified pairs of representatives that connect each component.
    """

    documents: DataFrame
    links: DataFrame


def _build_shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """Return the distinct n-gram fingerprints of each text in ascending order."""
    words = split_on_whitespace(pc.ascii_lower(texts))
    word_hashes = hash_strings(words.distinct)[words.codes]
    lengths = np.diff(words.offsets)
    counts = np.where(lengths > 0, np.maximum(lengths - n + 1, 1), 0)
    gram_starts = concat_ranges(words.offsets[:-1], counts)
    text_ends = np.repeat(words.offsets[1:], counts)
    grams = np.zeros(len(gram_starts), np.uint64)
    for offset in range(n):
        grams = mix64(
            grams
            + word_hashes.take(gram_starts + offset, mode="clip")
            * (gram_starts + offset < text_ends)
        )
    sorted_grams = (
        np.sort(grams[start:stop].view(np.int64))
        for start, stop in pairwise(lengths_to_offsets(counts).tolist())
    )
    return [
        np.concatenate([grams[:1], grams[1:][grams[1:] != grams[:-1]]])
        for grams in sorted_grams
    ]


def _summarise_shingle_sets(
    n: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in chunk_slices(batch["text"]):
            sets = _build_shingle_sets(batch["text"][rows], n)
            columns = [
                batch["doc_id"][rows],
                list(map(len, sets)),
                list(map(xxhash.xxh3_128_digest, sets)),
            ]
            yield pa.record_batch(columns, names=["doc_id", "n_shingles", "digest"])


def _partition_ngrams(
    n: int, fragments: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Partition the n-grams of each document chunk into fragments, salting hot n-grams to avoid skew.

    A fragment only needs to detect whether an n-gram occurs at least twice. When a chunk has four or more
    occurrences, two go to the n-gram's own fragment and the rest go together to a salted one. Both groups have at
    least two occurrences, so both are still detected as shared.
    """
    for batch in batches:
        for rows in chunk_slices(batch["text"], times=2):
            sets = _build_shingle_sets(batch["text"][rows], n)
            grams = np.concatenate(sets)
            doc_ids = np.repeat(batch["doc_id"][rows].to_numpy(), list(map(len, sets)))
            order = np.argsort(grams)
            runs = run_offsets(grams[order])
            hot_runs = np.flatnonzero(np.diff(runs) >= 4)
            sizes = np.diff(runs)[hot_runs]
            hot_idx = order[concat_ranges(runs[hot_runs], sizes)]
            hot_idx = hot_idx[np.lexsort((hot_idx, grams[hot_idx]))]
            salted_idx = hot_idx[concat_ranges(np.zeros_like(sizes), sizes) >= 2]
            partition_keys = grams.astype(np.uint64)
            partition_keys[salted_idx] = mix64(
                partition_keys[salted_idx] + doc_ids[:1].astype(np.uint64)
            )
            yield pack_blocks(
                (partition_keys >> 32) * np.uint64(fragments) >> 32,
                grams=grams,
                doc_ids=doc_ids,
            )


def _find_shared_ngrams(texts: DataFrame, n: int, fragments: int) -> DataFrame:
    """Return (doc_id, grams), keeping only the n-grams that also occur in another document."""

    def drop_unique_ngrams(fragment: pa.Table) -> pa.Table:
        grams, doc_ids = unpack_blocks(fragment)
        order = np.argsort(grams)
        is_run_start = run_starts(grams[order])
        shared_idx = order[~is_run_start | np.roll(~is_run_start, -1)]
        shared_idx = shared_idx[np.argsort(doc_ids[shared_idx])]
        bucket = mix64(doc_ids[shared_idx].astype(np.uint64)) % np.uint64(fragments)
        return pa.table(
            pack_blocks(bucket, grams=grams[shared_idx], doc_ids=doc_ids[shared_idx])
        )

    def group_by_document(bucket: pa.Table) -> pa.Table:
        grams, doc_ids = unpack_blocks(bucket)
        order = np.argsort(doc_ids)
        doc_offsets = run_offsets(doc_ids[order])
        return pa.table(
            {
                "doc_id": doc_ids[order[doc_offsets[:-1]]],
                "grams": to_list_array(grams[order], doc_offsets),
            }
        )

    return (
        texts.mapInArrow(partial(_partition_ngrams, n, fragments), _BLOCK_SCHEMA)
        .groupBy("destination")
        .applyInArrow(drop_unique_ngrams, _BLOCK_SCHEMA)
        .groupBy("destination")
        .applyInArrow(group_by_document, "doc_id bigint, grams array<bigint>")
    )


def _assign_representatives(summaries: DataFrame) -> DataFrame:
    """Return (doc_id, n_shingles, representative_id), using the lowest id among identical non-empty sets."""
    groups = (
        summaries.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("lowest"), F.count("*").alias("n"))
    )
    duplicates = materialise_table(groups.filter("n > 1"))
    representative_sql = "coalesce(lowest, doc_id) AS representative_id"
    return materialise_table(
        summaries.join(duplicates, "digest", "left").selectExpr(
            "doc_id", "n_shingles", representative_sql
        )
    )


def _build_candidate_sets(
    texts: DataFrame, assignments: DataFrame, n: int, percent: int
) -> DataFrame:
    """Return (doc_id, size, grams) for representatives with enough shared n-grams to reach the similarity threshold.

    `grams` contains the shared n-grams in ascending frequency order. `size` is the size of the full set.
    """
    total_shingles = assignments.agg(F.sum("n_shingles")).first()[0] or 0
    fragments = max(
        2 * task_count(texts.sparkSession), total_shingles // NGRAMS_PER_FRAGMENT
    )
    sizes = assignments.filter("doc_id = representative_id").selectExpr(
        "doc_id", "n_shingles AS size"
    )
    min_shared_sql = f"100L * size(grams) >= {percent} * size"
    shared = materialise_table(
        _find_shared_ngrams(texts, n, fragments)
        .join(with_shuffle_hash_hint(sizes), "doc_id")
        .filter(min_shared_sql)
    )
    postings = shared.selectExpr("doc_id", "size", "explode(grams) AS gram")
    frequencies = (
        postings.groupBy("gram")
        .agg(F.count("*").alias("frequency"))
        .filter("frequency > 1")
    )
    grams_by_frequency = F.expr(
        "sort_array(collect_list(struct(frequency, gram))).gram AS grams"
    )
    ranked = (
        lookup_join(postings, frequencies, ["gram"])
        .groupBy("doc_id", "size")
        .agg(grams_by_frequency)
    )
    return materialise_table(ranked.filter(min_shared_sql))


def _can_meet_threshold_sql(
    percent: int, overlap: str, size_a: str, size_b: str
) -> str:
    """Build a SQL predicate that checks whether two sets sharing `overlap` n-grams meet the Jaccard threshold."""
    return f"{100 + percent}L * {overlap} >= {percent} * ({size_a} + {size_b})"


def _build_prefix_index(sets: DataFrame, percent: int) -> DataFrame:
    """Build an inverted index of each set's prefix n-grams. `rest` counts the n-gram and all that follow it."""
    prefix = f"slice(grams, 1, int(size(grams) - ({percent} * size + 99) div 100 + 1))"
    entries = sets.selectExpr(
        "doc_id",
        "size",
        "size(grams) AS shared",
        f"posexplode({prefix}) AS (place, gram)",
    )
    return entries.selectExpr(
        "gram", "doc_id", "size", "shared - place AS rest", "doc_id AS component"
    )


def _filter_unresolved_entries(entries: DataFrame, percent: int) -> DataFrame:
    """Keep the prefix entries for n-grams that could still connect two components.

    Entries not in an n-gram's largest component are flagged `outside`; every unresolved pair includes at least one.
    Ties for largest go to the component with the lowest `merit`, so higher-scoring entries can be selected as leaders.
    """
    component_stats = entries.groupBy("gram", "component").agg(
        F.count("*").alias("members"),
        F.expr("max(rest / size) AS merit"),
        F.expr(
            f"min(IF({_can_meet_threshold_sql(percent, 'rest', 'size', 'size')}, size, NULL)) AS smallest"
        ),
    )
    gram_stats = component_stats.groupBy("gram").agg(
        F.count("*").alias("components"),
        F.expr(
            "max(struct(members, -merit, ~component, component)).component AS largest"
        ),
        F.min("smallest").alias("smallest"),
    )
    # The smaller set in a similar pair must also be able to meet the threshold against a set of its own size.
    unresolved = entries.join(
        gram_stats.filter("components > 1 AND smallest IS NOT NULL").hint("rebalance"),
        "gram",
    )
    candidates = unresolved.filter(
        _can_meet_threshold_sql(percent, "rest", "size", "smallest")
    )
    return materialise_table(
        candidates.selectExpr(
            "gram",
            "doc_id",
            "size",
            "rest",
            "component",
            "component != largest AS outside",
        )
    )


def _select_leaders(outside_entries: DataFrame) -> DataFrame:
    """Select the entry with the highest `rest / size` ratio per n-gram, as it is most likely to match the others."""
    best_entry = F.expr(
        "max(struct(rest / size AS merit, -size AS brevity, doc_id, size, rest, component)) AS best"
    )
    return outside_entries.groupBy("gram").agg(best_entry).select("gram", "best.*")


def _generate_candidate_pairs(
    entries: DataFrame, probes: DataFrame, percent: int
) -> DataFrame:
    """Join probes to entries on n-gram, keeping pairs from different components that pass the positional filter."""
    probe_structs = probes.selectExpr(
        "gram", "struct(doc_id, size, rest, component) AS other"
    )
    return (
        entries.join(probe_structs.hint("rebalance"), "gram")
        .filter("component != other.component")
        .filter(
            _can_meet_threshold_sql(
                percent, "least(rest, other.rest)", "size", "other.size"
            )
        )
        .selectExpr(
            "least(doc_id, other.doc_id) AS a",
            "greatest(doc_id, other.doc_id) AS b",
            "size + other.size AS sizes",
        )
        .distinct()
    )


def _split_into_segments(sets: DataFrame) -> DataFrame:
    """Split each set into (doc_id, fragment, segment) rows, omitting empty segments."""
    segment = (
        f"filter(grams, gram -> (gram >>> 32) * {OVERLAP_FRAGMENTS} >>> 32 = fragment)"
    )
    explode_sql = f"posexplode(transform(sequence(0, {OVERLAP_FRAGMENTS - 1}), fragment -> {segment})) AS (fragment, segment)"
    return materialise_table(
        sets.selectExpr("doc_id", explode_sql).filter("size(segment) > 0")
    )


def _verified(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """Sum each pair's overlap across fragments and keep the pairs that meet the Jaccard threshold."""
    return (
        pairs.join(segments.toDF("a", "fragment", "segment_a"), "a")
        .join(segments.toDF("b", "fragment", "segment_b"), ["b", "fragment"])
        .groupBy("a", "b", "sizes")
        .agg(F.expr("sum(size(array_intersect(segment_a, segment_b))) AS overlap"))
        .filter(f"100 * overlap >= {percent} * (sizes - overlap)")
        .selectExpr("a", "b", "overlap", "overlap / (sizes - overlap) AS jaccard")
    )


def _find_links_and_components(
    sets: DataFrame, percent: int, every_link: bool
) -> tuple[DataFrame, DataFrame]:
    """Return the verified links, and (doc_id, component) for each set with at least one link.

    Each iteration compares one leader per n-gram with the other entries, as long as this halves the unresolved pairs.
    A final pass verifies all remaining pairs so that none are missed. If `every_link` is set, only that pass runs.
    """
    spark = sets.sparkSession
    segments = _split_into_segments(sets)
    entries = _build_prefix_index(sets, percent)
    links = empty_table(spark, _LINK_SCHEMA)
    components = empty_table(spark, "doc_id bigint, component bigint")
    prev_num_pairs = float("inf")
    while True:
        entries = _filter_unresolved_entries(entries, percent)
        gram_stats = entries.groupBy("gram").agg(
            F.count("*").alias("members"), F.count_if("outside").alias("outsiders")
        )
        num_entries, num_pairs = gram_stats.selectExpr(
            "sum(members)", "sum(double(members) * outsiders)"
        ).first()
        if not num_pairs:
            return links, components
        is_final_pass = (
            every_link
            or num_pairs <= PAIRS_PER_ENTRY * num_entries
            or 2 * num_pairs > prev_num_pairs
        )
        probes = (
            entries.filter("outside")
            if is_final_pass
            else _select_leaders(entries.filter("outside"))
        )
        new_links = materialise_table(
            _verified(
                _generate_candidate_pairs(entries, probes, percent), segments, percent
            )
        )
        if not new_links.isEmpty():
            links = links.unionByName(new_links)
            components = materialise_table(
                connected_components(links).selectExpr("node AS doc_id", "component")
            )
        if is_final_pass:
            return links, components
        relabelled = entries.drop("component").join(components, "doc_id", "left")
        entries = relabelled.withColumn("component", F.coalesce("component", "doc_id"))
        prev_num_pairs = num_pairs


def _run_similarity_join(
    docs: DataFrame, n: int, percent: int, every_link: bool
) -> SimilarityJoin:
    if n < 1 or not 0 < percent <= 100:
        raise ValueError("n must be positive, and percent from 1 to 100.")
    texts = prepare_texts(docs)
    with lean_writes(docs.sparkSession):
        summaries = texts.mapInArrow(
            partial(_summarise_shingle_sets, n),
            "doc_id bigint, n_shingles bigint, digest binary",
        )
        assignments = _assign_representatives(materialise_table(summaries))
        links, components = _find_links_and_components(
            _build_candidate_sets(texts, assignments, n, percent), percent, every_link
        )
    documents = assignments.join(
        components.toDF("representative_id", "component"), "representative_id", "left"
    )
    component_sql = "coalesce(component, representative_id) AS component_id"
    return SimilarityJoin(
        documents.selectExpr(
            "doc_id", "n_shingles", "representative_id", component_sql
        ),
        links,
    )


def jaccard_join(docs: DataFrame, n: int = 5, percent: int = 80) -> SimilarityJoin:
    """Link documents whose word n-gram sets have a Jaccard similarity of at least `percent` percent.

    Texts are ASCII-lowercased and tokenised on ASCII whitespace. A text with fewer than `n` words forms a single
    n-gram. Null and blank texts have empty sets and never match, even each other. Rows with a null id are dropped,
    and rows that share an id are treated as one document (see `deduplicate_by_id`).
    """
    return _run_similarity_join(docs, n, percent, every_link=False)


def all_jaccard_links(docs: DataFrame, n: int = 5, percent: int = 80) -> SimilarityJoin:
    """Like `jaccard_join`, but return all links between representatives and add an `n_links` column to `documents`.

    `n_links` counts the other documents that meet the threshold, and is 0 for an empty set. Identical sets are counted
    without pairing, but a cluster of m distinct near-duplicates produces up to m * (m - 1) / 2 links and comparisons.
    """
    documents, links = _run_similarity_join(docs, n, percent, every_link=True)
    group_sizes = materialise_table(
        documents.groupBy("representative_id").agg(F.count("*").alias("copies"))
    )
    symmetric_links = links.selectExpr(
        "stack(2, a, b, b, a) AS (representative_id, other)"
    )
    neighbours = lookup_join(
        symmetric_links, group_sizes.toDF("other", "copies"), ["other"]
    ).drop("other")
    counts = (
        neighbours.unionByName(group_sizes)
        .groupBy("representative_id")
        .agg(F.expr("sum(copies) - 1 AS n_links"))
    )
    docs_with_counts = lookup_join(
        documents, materialise_table(counts), ["representative_id"]
    )
    return SimilarityJoin(docs_with_counts.select(*documents.columns, "n_links"), links)


def drop_near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Keep the row with the lowest id in each `jaccard_join` component, preserving all columns."""
    duplicate_ids = materialise_table(
        jaccard_join(docs, n, percent)
        .documents.filter("doc_id != component_id")
        .select("doc_id")
    )
    unique_docs = deduplicate_by_id(docs)
    return unique_docs.join(
        with_shuffle_hash_hint(duplicate_ids),
        unique_docs["doc_id"] == duplicate_ids["doc_id"],
        "left_anti",
    )
