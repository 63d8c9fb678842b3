"""SimHash near-deduplication, with candidate pairs generated by Golay-code fuzzy hashing.

Each fingerprint is split into three segments. If two fingerprints differ in at most two bits, one segment matches
exactly and the next one (cyclically) differs in at most one bit. The binary Golay code is perfect: every 23-bit word
decodes to exactly one of 4,096 codewords, and a word and its 23 neighbours decode to either one or six codewords.
Each fingerprint is therefore bucketed by (segment, Golay index of the next segment) and probes the nearby indices.
"""

import functools
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    explode,
    expr,
    min_by,
    size,
    sort_array,
    struct,
)

from reeltally.llm.batches import map_batches, with_row_columns
from reeltally.llm.documents import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    materialize_and_free_shuffle,
    sanitised_text,
    exclude_by_keys,
)
from reeltally.operators.graphs import connected_components
from reeltally.operators.skew import join_dimension

MAX_DISTANCE = 2

_SEED = 42
_SHINGLES_PER_STEP = 50_000
_SEGMENTS = ((0, 22), (22, 21), (43, 21))

# The (23, 12) Golay code and its generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_CODE_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
_GOLAY_GENERATOR = 0b1100_0111_0101


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = MAX_DISTANCE,
    bucket_limit: int = 32,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance `max_distance`.

    Returns one row per input row with `doc_id`, the 64-bit `fingerprint`, `component_id` (the group's minimum id,
    null if all are null), `representative` (true for the group's first document) and the `document_key` columns.
    Null, empty and blank texts have fingerprint zero and are linked like any other. Duplicate rows belong to the
    same group. `bucket_limit` is the hot bucket threshold; it affects the search strategy but never the result.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"The keys find links of up to {MAX_DISTANCE} bits, not {max_distance}."
        )
    fingerprints = docs.select("doc_id", "text", *document_key())
    fingerprints = with_row_columns(
        fingerprints,
        sanitised_text(),
        lambda text: (fingerprint(text, shingle_words),),
        "node long",
    )
    fingerprints = materialize_and_free_shuffle(
        fingerprints.drop("text"), "fingerprints"
    )

    # Exact duplicates share a fingerprint, so any number of them collapse into a single graph node.
    first_doc = F.min(struct(struct(*DOCUMENT_KEY_COLUMNS).alias("key"), "doc_id"))
    nodes = materialize_and_free_shuffle(
        fingerprints.groupBy("node").agg(first_doc.alias("first")),
        "distinct-fingerprints",
    )
    edges = find_near_duplicate_edges(nodes.select("node"), max_distance, bucket_limit)
    components = materialize_and_free_shuffle(
        connected_components(nodes, edges), "labelled-fingerprints"
    )
    representatives = components.groupBy("label").agg(F.min("first").alias("leader"))
    return join_dimension(
        fingerprints, join_dimension(components, representatives, ["label"]), ["node"]
    ).select(
        "doc_id",
        col("node").alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
        (struct(*DOCUMENT_KEY_COLUMNS) == col("leader.key")).alias("representative"),
        *DOCUMENT_KEY_COLUMNS,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep exactly one row per group from `group_near_duplicates`: the representative document's row, unchanged.

    If several rows share that document's key, keep the one that sorts first when cast to a string.
    """
    groups = group_near_duplicates(docs, shingle_words, max_distance)
    key_counts = groups.groupBy(*DOCUMENT_KEY_COLUMNS, "representative").count()
    duplicate_keys = materialize_and_free_shuffle(
        key_counts.filter(~col("representative") | (col("count") > 1)),
        "surplus-documents",
    )
    repeated_representatives = duplicate_keys.filter("representative")
    if repeated_representatives.isEmpty():
        return exclude_by_keys(docs, duplicate_keys)
    rows = join_dimension(
        docs.select(*document_key(), struct("*").alias("row")),
        repeated_representatives,
        DOCUMENT_KEY_COLUMNS,
        "left_semi",
    )
    deduplicated = rows.groupBy(*DOCUMENT_KEY_COLUMNS).agg(
        min_by("row", col("row").cast("string")).alias("row")
    )
    return exclude_by_keys(docs, duplicate_keys).union(deduplicated.select("row.*"))


def fingerprint(text: str, shingle_words: int) -> int:
    """Compute the SimHash of `text` as a signed integer: the bitwise majority of its shingles' XXH64 hashes.

    Words are split on ASCII whitespace and only A-Z is lowercased. A text with too few words forms one shingle.
    """
    words = text.encode().lower().split()
    shingles = zip(
        *(islice(words, shift, None) for shift in range(min(shingle_words, len(words))))
    )
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while hashes := [
        xxhash.xxh64_digest(b" ".join(shingle), _SEED)
        for shingle in islice(shingles, _SHINGLES_PER_STEP)
    ]:
        bit_counts += (
            np.unpackbits(np.frombuffer(b"".join(hashes), np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def find_near_duplicate_edges(
    nodes: DataFrame, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return edges (`node`, `other`) between the distinct fingerprints in `nodes`.

    The edges give the same connected components as the full set of pairs within `max_distance` bits.
    """
    bucket_keys = materialize_and_free_shuffle(
        map_batches(
            nodes, _compute_bucket_keys, "node long, bucket long, home boolean"
        ),
        "fuzzy-keys",
    )
    bucket_members = bucket_keys.filter("home").select(
        "bucket", col("node").alias("other")
    )
    hot_buckets = materialize_and_free_shuffle(
        bucket_members.groupBy("bucket").count().filter(col("count") > bucket_limit),
        "crowded-buckets",
    )

    candidates = join_dimension(
        bucket_keys,
        join_dimension(bucket_members, hot_buckets, ["bucket"], "left_anti"),
        ["bucket"],
    ).select("node", "other")
    hot_bucket_nodes = (
        join_dimension(bucket_keys, hot_buckets, ["bucket"], "left_semi")
        .select("node")
        .distinct()
    )
    distance = _hamming_distance(col("node"), col("other"))
    return candidates.unionByName(_find_hot_bucket_candidates(hot_bucket_nodes)).filter(
        distance.between(1, max_distance)
    )


def _find_hot_bucket_candidates(nodes: DataFrame) -> DataFrame:
    """Generate candidate pairs for fingerprints that belong to or probe a hot bucket, without an all-pairs join.

    Two fingerprints at Hamming distance two share a one-bit variant. Each variant is within one bit of at most 65
    fingerprints, and one edge from each of those to the one closest to the variant connects them all.
    """
    flip_masks = expr(
        "array_append(transform(sequence(0, 63), bit -> shiftleft(1L, bit)), 0L)"
    )
    exploded = nodes.select("node", explode(flip_masks).alias("flip"))
    variant = col("node").bitwiseXOR(col("flip"))
    member = struct((col("flip") != 0).alias("off_centre"), "node")
    hamming_balls = exploded.groupBy(variant).agg(
        sort_array(collect_list(member)).alias("circle")
    )
    return hamming_balls.filter(size("circle") > 1).select(
        explode("circle.node").alias("node"), col("circle")[0]["node"].alias("other")
    )


def _hamming_distance(left: Column, right: Column) -> Column:
    return bit_count(left.bitwiseXOR(right))


def _compute_bucket_keys(batch: pa.RecordBatch) -> dict:
    """Compute up to six probe buckets per fingerprint and segment; `home` marks the bucket it is indexed in."""
    nodes = batch["node"].to_numpy()
    segments = np.stack(
        [(nodes >> start) & ((1 << width) - 1) for start, width in _SEGMENTS], axis=1
    )
    flip_masks = np.array([0, *(1 << bit for bit in range(_CODE_BITS))])
    indices = golay_index(np.roll(segments, -1, axis=1)[:, :, None] ^ flip_masks)
    buckets = ((segments * len(_SEGMENTS) + np.arange(len(_SEGMENTS))) << _INDEX_BITS)[
        :, :, None
    ] | indices
    sorted_buckets = np.sort(buckets, axis=2)
    is_distinct = np.diff(sorted_buckets, axis=2, prepend=-1) != 0
    return {
        "node": nodes[is_distinct.nonzero()[0]],
        "bucket": sorted_buckets[is_distinct],
        "home": (sorted_buckets == buckets[:, :, :1])[is_distinct],
    }


def golay_index(words: np.ndarray) -> np.ndarray:
    """Decode each 23-bit word to the 12 data bits of the unique codeword within Hamming distance three."""
    return (words ^ _build_error_patterns()[_compute_syndromes(words)]) >> _CHECK_BITS


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Compute each word's syndrome: its remainder after division by the generator polynomial."""
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ ((words >> (shift + _CHECK_BITS)) * (_GOLAY_GENERATOR << shift))
    return words


@functools.cache
def _build_error_patterns() -> np.ndarray:
    """Build the lookup table of all 2,048 error patterns of up to three bits, indexed by their unique syndromes."""
    bit_combinations = (
        bits for weight in range(4) for bits in combinations(range(_CODE_BITS), weight)
    )
    patterns = np.array([sum(1 << bit for bit in bits) for bits in bit_combinations])
    return patterns[np.argsort(_compute_syndromes(patterns))]
