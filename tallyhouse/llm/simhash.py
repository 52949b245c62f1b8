"""Detect near-duplicate documents using SimHash and exact, tiled fingerprint comparison.

Fingerprints are deduplicated, then grouped into tiles by population count (popcount). Each pair
of tiles is compared exhaustively by Hamming distance unless their popcounts differ by more than
the radius: flipping one bit changes the popcount by one, so such a pair cannot contain a match.

A single popcount per fingerprint would leave a third of all tile pairs to compare, so popcounts
are computed per segment and their differences summed. Larger inputs use more segments to keep the
tile size stable. The number of segments does not affect which fingerprints match.
"""

from __future__ import annotations

import functools
import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tallyhouse.llm.batches import split_text_batches
from tallyhouse.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_star_edges,
)
from tallyhouse.llm.expressions import null_to_empty
from tallyhouse.llm.tables import content_hash, select_id_and_text, take_copies
from tallyhouse.operators.joins import salted_join
from tallyhouse.plans.sizing import parallelism
from tallyhouse.sources.parquet import set_aside

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 65_535
_MAX_SEGMENTS = 16
_TILE_SIZE = 1024


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and the SimHash ``fingerprint`` as a signed 64-bit integer.

    A bit is set if it is set in more than half of the XXH64 hashes of the text's shingles. Words
    are split on ASCII whitespace, and only A to Z are lowercased. Text with fewer than
    ``shingle_words`` words forms one shingle. Null or blank text has fingerprint 0.
    """
    return _with_fingerprint(select_id_and_text(docs), shingle_words)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the component's smallest id.

    Fingerprints are connected if their Hamming distance is at most ``radius``. Returns one row per
    input row, including duplicates, so empty input gives empty output. Null and empty texts count
    as duplicates of each other. Null ids are included, but ``component_id`` is null only if the
    component has no other id. Other columns are ignored.
    """
    return group_fingerprints(
        set_aside(compute_fingerprints(docs, shingle_words)), radius
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest id and preserving all columns.

    Null ids sort last. Rows that share an id are grouped by their own text, so every group keeps
    a row even if ids are null or reused. Ties within a group are broken by content hash.
    """
    doc_id = col("doc_id").cast("long").alias("doc_id")
    texts = docs.select(doc_id, content_hash(docs), null_to_empty("text").alias("text"))
    sort_key = struct(
        col("doc_id").isNull().alias("lacks_id"), "doc_id", "content_hash"
    )
    by_fingerprint = _with_fingerprint(texts, shingle_words).groupBy("fingerprint")
    distinct = set_aside(by_fingerprint.agg(F.min(sort_key).alias("first")))
    roots = connected_components(
        _build_similarity_edges(distinct.select("fingerprint"), radius, _TILE_SIZE)
    )
    representatives = (
        _with_root(distinct, roots).groupBy("root").agg(F.min("first").alias("first"))
    )
    return take_copies(docs, representatives.select("first.*", lit(1).alias("copies")))


def group_fingerprints(
    fingerprints: DataFrame, radius: int, tile_size: int = _TILE_SIZE
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and ``fingerprint``."""
    distinct = set_aside(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    roots = connected_components(
        _build_similarity_edges(distinct.select("fingerprint"), radius, tile_size)
    )
    with_roots = _with_root(distinct, roots)
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    labeled = salted_join(
        with_roots, component_ids, ["root"], spread_by="fingerprint", keys_like=roots
    )
    groups = salted_join(fingerprints, labeled, ["fingerprint"], spread_by="doc_id")
    return groups.select("doc_id", "fingerprint", "component_id")


def _with_root(distinct: DataFrame, roots: DataFrame) -> DataFrame:
    """Add each fingerprint's component ``root``, defaulting to the fingerprint itself."""
    joined = distinct.join(roots, col("fingerprint") == col("node"), "left")
    return joined.select(
        *distinct.columns, coalesce("root", "fingerprint").alias("root")
    )


def _with_fingerprint(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Replace the ``text`` column with its SimHash ``fingerprint``."""

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            encoded = batch["text"].cast(pa.large_binary()).to_pylist()
            packed = b"".join(_compute_simhash(text, shingle_words) for text in encoded)
            values = pa.array(np.frombuffer(packed, "<i8"))
            yield batch.drop_columns("text").append_column("fingerprint", values)

    schema = texts.drop("text").withColumn("fingerprint", lit(None).cast("long")).schema
    return texts.mapInArrow(fingerprint_batches, schema)


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted = (
        itertools.islice(words, n, None) for n in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted)), itertools.repeat(_HASH_SEED)
    )
    votes = np.zeros(64, np.int64)
    while len(
        batch := np.fromiter(itertools.islice(hashes, _SHINGLES_PER_BATCH), "<u8")
    ):
        bits = np.unpackbits(batch.view(np.uint8)).reshape(-1, 64)
        votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(batch)
    return np.packbits(votes > 0).tobytes()


def _build_similarity_edges(
    distinct: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Build edges that connect exactly the fingerprints within Hamming distance ``radius``.

    A profile packs the popcounts of all segments into one integer. Profiles with more fingerprints
    than fit in one tile are split into parts, and each tile pair becomes one row.
    """
    widths = _segment_widths(distinct.count(), tile_size)
    profiled = distinct.withColumn(
        "profile", _popcount_profile(col("fingerprint"), widths)
    )
    part_counts = set_aside(
        profiled.groupBy("profile").agg(ceil(count("*") / tile_size).alias("parts"))
    )
    tiles = (
        salted_join(profiled, part_counts, ["profile"], spread_by="fingerprint")
        .groupBy("profile", pmod(xxhash64("fingerprint"), "parts").alias("part"))
        .agg(collect_list("fingerprint").alias("tile"))
    )
    left_keys = ["profile", "part"]
    right_keys = ["other_profile", "other_part"]
    tile_ids = part_counts.select(
        "profile", explode(sequence(lit(0), col("parts") - 1))
    )
    deltas = lit(np.array(_profile_deltas(widths, radius), np.int64))
    pairs = (
        tile_ids.toDF(*left_keys)
        .select(*left_keys, explode(deltas).alias("step"))
        .select(*left_keys, (col("profile") + col("step")).alias("other_profile"))
        .join(tile_ids.toDF(*right_keys), "other_profile")
        .filter(
            (col("profile") < col("other_profile")) | (col("part") <= col("other_part"))
        )
    )
    # Comparison costs far more than the data size suggests, so set the partition count explicitly.
    num_partitions = parallelism(distinct.sparkSession)
    with_left_tile = pairs.join(tiles, left_keys).repartition(
        num_partitions, *right_keys
    )
    tile_pairs = with_left_tile.join(tiles.toDF(*right_keys, "other_tile"), right_keys)
    compare = functools.partial(_compare_tiles, radius=radius)
    return tile_pairs.select("tile", "other_tile").mapInArrow(compare, EDGE_SCHEMA)


def _compare_tiles(
    batches: Iterable[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edges = [np.empty((2, 0), np.int64)]
        for tile, other_tile in zip(batch["tile"], batch["other_tile"]):
            left = tile.values.to_numpy()
            right = other_tile.values.to_numpy()
            distances = np.bitwise_count(
                left.view(np.uint64)[:, None] ^ right.view(np.uint64)
            )
            rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
            edges.append(np.stack([left[rows], right[columns]]))
        yield build_star_edges(*np.concatenate(edges, axis=1))


def _segment_widths(num_fingerprints: int, tile_size: int) -> list[int]:
    """Return widths for the fewest segments that limit the expected profile size to half a tile."""
    for num_segments in range(1, _MAX_SEGMENTS + 1):
        widths = [(64 + segment) // num_segments for segment in range(num_segments)]
        collision_prob = math.prod(
            math.comb(2 * width, width) / 4**width for width in widths
        )
        if num_fingerprints * collision_prob <= tile_size / 2:
            break
    return widths


def _place_values(widths: list[int]) -> list[int]:
    return [math.prod(width + 1 for width in widths[:n]) for n in range(len(widths))]


def _popcount_profile(fingerprint: Column, widths: list[int]) -> Column:
    profile = lit(0).cast("long")
    for end, width, place_value in zip(
        itertools.accumulate(widths), widths, _place_values(widths)
    ):
        segment = shiftrightunsigned(shiftleft(fingerprint, 64 - end), 64 - width)
        profile += bit_count(segment).cast("long") * place_value
    return profile


def _profile_deltas(widths: list[int], radius: int) -> list[int]:
    """Return the non-negative profile deltas reachable by flipping up to ``radius`` bits."""
    deltas = {0}
    for _ in range(radius):
        deltas |= {
            d + sign * v
            for d in deltas
            for v in _place_values(widths)
            for sign in (1, -1)
        }
    return sorted(delta for delta in deltas if delta >= 0)
