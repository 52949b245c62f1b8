"""Batch evaluation of array and JSON containment queries.

Documents and searches are flattened into features: tags, plus JSON scalars and containers with
their paths. A matching document must have every feature of the search. This is sufficient unless
the fragment nests a container in an array, whose contents must all match within a single element.
"""

from __future__ import annotations

import hashlib
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    lit,
    pandas_udf,
    size,
    transform,
    when,
)

from tallyhouse.documents import trees
from tallyhouse.functions.nested import contains_all
from tallyhouse.operators.joins import lookup_join, probe_join
from tallyhouse.operators.windows import first_per_group
from tallyhouse.plans.lineage import materialize, with_columns_evaluated_once
from tallyhouse.search.anchors import candidates
from tallyhouse.search.scoring import HIT

_MATCH_ALL_FEATURE = "any"


def find_containing_documents(docs: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the pairs where a document contains a search's ``tags`` and JSON ``fragment``.

    Documents have ``tags`` and a JSON string ``content``, which is parsed once. Each search uses
    its rarest feature as the join key, so it is compared with every document only if all of its
    features occur in every document.
    """
    features_udf = pandas_udf(
        _parse_json_features, "features array<string>, has_groups boolean"
    )
    doc_features = materialize(
        docs.withColumn("json", features_udf("content")).select(
            "doc_id", "content", _build_features_column()
        )
    )
    is_malformed = col("fragment").isNotNull() & (size("json.features") == 0)
    required_features = when(~is_malformed, _build_features_column()).alias("wanted")
    parsed = searches.withColumn("json", features_udf("fragment"))
    search_features = materialize(
        parsed.select("search_id", "fragment", "json.has_groups", required_features)
    )
    probes = materialize(
        search_features.join(
            _select_rarest_features(search_features, doc_features), "search_id"
        )
    )

    def match_all_features(probe_subset: DataFrame) -> DataFrame:
        pairs = candidates(doc_features, col("features"), probe_subset, "feature")
        has_all = contains_all(col("features"), col("wanted"))
        return with_columns_evaluated_once(pairs, has_all=has_all).where("has_all")

    contains_udf = pandas_udf(_json_contains, "boolean")
    verified = match_all_features(probes.where("has_groups")).where(
        contains_udf("content", "fragment")
    )
    return (
        match_all_features(probes.where("NOT has_groups"))
        .select(*HIT)
        .union(verified.select(*HIT))
    )


def _select_rarest_features(
    search_features: DataFrame, doc_features: DataFrame
) -> DataFrame:
    required = search_features.select("search_id", explode("wanted").alias("feature"))
    occurrences = doc_features.select(explode("features").alias("feature"))
    matched = probe_join(
        occurrences, required.select("feature").distinct(), ["feature"]
    )
    doc_frequencies = lookup_join(
        required, matched.groupBy("feature").count(), ["feature"]
    ).fillna(0, ["count"])
    return first_per_group(doc_frequencies, ["search_id"], ["count", "feature"])


def _build_features_column() -> Column:
    tags = array_distinct(array_compact(coalesce("tags", array())))
    tag_features = transform(tags, lambda tag: concat(lit("tag:"), tag))
    return concat(tag_features, "json.features", array(lit(_MATCH_ALL_FEATURE))).alias(
        "features"
    )


def _parse_json_features(texts: pd.Series) -> pd.DataFrame:
    features_by_text = {
        text: _extract_tree_features(trees.parse(text)) for text in set(texts)
    }
    return pd.DataFrame(
        [features_by_text[text] for text in texts], columns=["features", "has_groups"]
    )


def _extract_tree_features(tree: object) -> tuple[list[str], bool]:
    """Return each node's hash, chained from its parent's, and whether any array has a container."""
    features, has_groups = set(), False
    stack = [] if tree is trees.INVALID_JSON else [(b"", None, tree)]
    while stack:
        parent_digest, name, value = stack.pop()
        encoded_node = ascii((name, _canonicalize_value(value))).encode()
        features.add(
            digest := hashlib.blake2b(
                parent_digest + encoded_node, digest_size=16
            ).digest()
        )
        if isinstance(value, dict):
            stack.extend(
                [(digest, member_name, member) for member_name, member in value.items()]
            )
        elif isinstance(value, list):
            stack.extend([(digest, None, element) for element in value])
            has_groups |= any(isinstance(element, dict | list) for element in value)
    return sorted(map(bytes.hex, features)), has_groups


def _canonicalize_value(value: object) -> object:
    """Reduce containers to empty instances and normalize equal numbers to one representation."""
    if isinstance(value, dict | list):
        return type(value)()
    if isinstance(value, int | Decimal) and not isinstance(value, bool):
        return trees.EXACT_DECIMAL_CONTEXT.normalize(value or 0)
    return value


def _json_contains(contents: pd.Series, fragments: pd.Series) -> pd.Series:
    parsed = {text: trees.parse(text) for text in {*contents, *fragments}}
    pairs = zip(contents, fragments)
    return pd.Series(
        [trees.contains(parsed[a], parsed[b]) for a, b in pairs], dtype=bool
    )
