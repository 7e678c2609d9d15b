"""SimHash near-duplicate detection: texts sharing most shingles differ in few fingerprint bits.

See Manku et al., "Detecting Near-Duplicates for Web Crawling" (WWW 2007).
"""

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, struct

from orderlens.llm.columns import make_text_udf
from orderlens.llm.gray_index import find_hamming_edges
from orderlens.llm.groups import document_key, deduplicate_by_key
from orderlens.llm.shingles import shingle_hashes
from orderlens.operators.components import connected_components
from orderlens.operators.joins import join_salted, join_materialized
from orderlens.sources.scratch import materialize


def _simhash(text: str | None, shingle_words: int) -> int:
    counts, n_shingles = np.zeros(64, np.int64), 0
    for hashes in shingle_hashes(text, shingle_words):
        counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int.from_bytes(
        np.packbits(2 * counts > n_shingles).tobytes(), "big", signed=True
    )


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text, or 0 if it has no words.

    A bit is set if it is set in more than half of the shingle hashes.
    """
    return make_text_udf(partial(_simhash, shingle_words=shingle_words), "bigint")(text)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's ``key``, its ``fingerprint``, and the key of its group's ``leader``.

    Groups are the connected components formed by linking fingerprints within Hamming distance
    ``max_distance``. Keys come from ``document_key("text")``, and the leader is the row with the
    minimum ``doc_id``. Fingerprints are deduplicated first, so exact duplicates add no search cost.

    Null and empty texts have fingerprint 0 and are linked like any other. Duplicate rows are
    preserved. Null ids sort last when choosing the leader, and ties between equal ids are broken
    by text hash. Other columns are ignored, and empty input gives empty output.
    """
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    rows = materialize(docs.select(document_key("text").alias("key"), fingerprint))
    sort_key = struct(isnull("key.doc_id").alias("unnamed"), "key")
    distinct = materialize(
        rows.groupBy("fingerprint").agg(F.min(sort_key).alias("senior"))
    )

    components = connected_components(
        find_hamming_edges(distinct, max_distance), "a", "b"
    )
    members = distinct.join(components.toDF("fingerprint", "component"), "fingerprint")
    leaders = materialize(
        members.groupBy("component").agg(F.min("senior").alias("leader"))
    )
    node_leaders = join_materialized(components, leaders, "component", ["node"])
    lookup = distinct.join(
        node_leaders.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    lookup = lookup.select(
        "fingerprint", coalesce("leader", "senior")["key"].alias("leader")
    )
    return join_salted(rows, lookup, "fingerprint", ["key"]).select(
        "key", "fingerprint", "leader"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep only the leader of each group from ``find_near_duplicate_groups``, with all columns.

    If several rows share the leader's id and text, only one is kept. Texts are shuffled once.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    leaders = groups.select(col("leader").alias("key")).distinct()
    return (
        deduplicate_by_key(docs, document_key("text"))
        .join(leaders, "key", "semi")
        .select("row.*")
    )
