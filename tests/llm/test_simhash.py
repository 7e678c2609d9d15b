"""Test SimHash clustering and the Gray-order index against brute-force pairwise comparison."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import expr

from orderlens.llm.gray_index import (
    choose_leading_blocks,
    find_hamming_edges,
    with_gray_rank,
)
from orderlens.llm.queries import simhash_components
from orderlens.llm.simhash import drop_near_duplicates
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    LONG_TEXT,
    UNUSUAL_DOCS,
    index_by_doc_id,
    make_doc,
    generate_text,
    read_table_by_id,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_near_duplicate_pairs(fingerprints, max_distance):
    ids = list(fingerprints)
    bits = np.array([value % 2**64 for value in fingerprints.values()], np.uint64)
    is_close = np.triu(np.bitwise_count(bits[:, None] ^ bits) <= max_distance, 1)
    return [(ids[a], ids[b]) for a, b in np.argwhere(is_close)]


def test_gray_rank_inverts_gray_code(spark):
    positions = spark.range(-500, 500).selectExpr(
        "if(id % 2 = 0, id, xxhash64(id)) AS place"
    )
    ranked = with_gray_rank(positions, expr("place ^ (place >>> 1)"))
    assert ranked.filter("rank != place").isEmpty()


@pytest.mark.parametrize(
    ("max_distance", "page_size", "leading_blocks"),
    [
        (4, 2048, None),
        (4, 13, None),
        (7, 100, None),
        (1, 2, None),
        (0, 9, None),
        (4, 100, 2),
        (4, 512, 4),
        (1, 64, 3),
    ],
)
def test_index_components_match_brute_force(
    spark, max_distance, page_size, leading_blocks
):
    rng = random.Random(page_size)

    def flip_bits(value, count, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, count))

    values = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(300))]
    for _ in range(500):
        values.append(flip_bits(rng.choice(values), max_distance + rng.randint(0, 1)))
    values += [
        flip_bits(values[9], rng.randint(0, 7), range(0, 64, 3)) for _ in range(500)
    ]
    signed = {(value + 2**63) % 2**64 - 2**63 for value in values}
    fingerprints = spark.createDataFrame(zip(signed), "fingerprint long")

    edges = collect_rows(
        find_hamming_edges(fingerprints, max_distance, page_size, leading_blocks)
    )
    expected = reference_near_duplicate_pairs(dict(zip(signed, signed)), max_distance)
    assert reference_connected_components(
        signed, edges
    ) == reference_connected_components(signed, expected)


def test_buckets_stay_within_two_pages_up_to_a_trillion_fingerprints():
    blocks_by_count = {
        2**power: choose_leading_blocks(2**power, 4) for power in range(41)
    }
    assert all(
        n / 2 ** (64 * leading / (4 + leading)) < 4096
        for n, leading in blocks_by_count.items()
    )
    assert choose_leading_blocks(0, 4) == blocks_by_count[2**20] == 1


def test_dense_cluster_yields_far_fewer_edges_than_near_duplicate_pairs(spark):
    # Each fingerprint has 793 neighbors within Hamming distance 4.
    edges = collect_rows(find_hamming_edges(spark.range(4096).toDF("fingerprint"), 4))
    assert len(edges) < 20 * 4096 and set(
        reference_connected_components(range(4096), edges).values()
    ) == {0}


def test_fingerprints_and_components_match_brute_force(spark, shop_tables, tmp_path):
    texts = read_table_by_id(shop_tables, "documents", "text") | {
        row[0]: row[1] for row in UNUSUAL_DOCS
    }
    texts |= {
        5000 + n: f"{generate_text('base', 600)} {generate_text(n, n % 9)}"
        for n in range(100)
    }
    texts |= {6000: LONG_TEXT, 6001: "a b c d e", 6002: "A  b\tc"}
    corpus_dir = write_corpus(
        tmp_path, documents=[make_doc(*entry) for entry in texts.items()]
    )
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    component_ids = reference_connected_components(
        fingerprints, reference_near_duplicate_pairs(fingerprints, 4)
    )
    expected = {
        doc_id: (f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in texts
    }
    assert (
        index_by_doc_id(
            simhash_components(spark, corpus_dir), "fingerprint", "component_id"
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    duplicates = [
        make_doc(9100, f"{LONG_TEXT} and more"),
        make_doc(None, LONG_TEXT),
        make_doc(9101, "ONE "),
    ]
    docs = with_conflicting_columns(
        table(spark, EDGE_CASE_DOCS + duplicates), "fingerprint", "place", "leader"
    )
    result = drop_near_duplicates(docs)
    blank_duplicates = {
        row for row in EDGE_CASE_DOCS if not (row[1] or "").strip() and row[0] != -7
    }
    assert result.columns == docs.columns
    assert_same_rows(
        [row[:5] for row in collect_rows(result)],
        list(set(EDGE_CASE_DOCS) - blank_duplicates),
    )
