import random
import re

import pytest
import xxhash

from coursetally.llm import simhash
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    generate_words,
)
from tests.support import assert_rows, get_executed_plan


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return components


def cluster_by_hamming_distance(hashes, distance):
    return reference_components(
        hashes,
        ((a, b) for a in hashes for b in hashes if (a ^ b).bit_count() <= distance),
    )


def expected_groups(rows):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = cluster_by_hamming_distance({bits for _, bits in doc_fingerprints}, 2)

    def get_min_doc_id(group):
        return min(
            (i for i, bits in doc_fingerprints if i is not None and bits in group),
            default=None,
        )

    return [
        (doc_id, bits, get_min_doc_id(groups[bits]))
        for doc_id, bits in doc_fingerprints
    ]


def test_near_duplicate_groups_match_brute_force(spark, spread_out):
    near_duplicates = [
        (100 + i, " ".join(generate_words(1, 900) + generate_words(i, 2)))
        for i in range(40)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *near_duplicates,
        (1, "A b C d"),
        (2, "a  B\nc d"),
        *((200 + i, generate_text(5)) for i in range(30)),
    ]
    result_df = simhash.near_duplicate_groups(make_documents_df(spark, rows))
    expected = [
        (doc_id, to_signed_int64(bits), component_id)
        for doc_id, bits, component_id in expected_groups(rows)
    ]
    assert len({bits for _, bits, component_id in expected if component_id == 100}) > 3
    assert_rows(result_df.select("doc_id", "fingerprint", "component_id"), expected)


@pytest.mark.parametrize(
    ("distance", "bucket_size"), [(0, 8), (1, 8), (2, 8), (2, 1024), (3, 64)]
)
def test_oversized_buckets_preserve_connected_components(spark, distance, bucket_size):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(60):
        bits = rng.getrandbits(64)
        for _ in range(8):
            bits ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            fingerprints.add(bits)
    fingerprints |= {bits ^ rng.getrandbits(18) << 23 for _ in range(300)}
    df = spark.createDataFrame(
        [(to_signed_int64(bits),) for bits in fingerprints], "fingerprint long"
    )
    edges = simhash.link_fingerprints(df, distance, bucket_size).collect()
    assert reference_components(
        fingerprints, ((a % 2**64, b % 2**64) for a, b in edges)
    ) == cluster_by_hamming_distance(fingerprints, distance)


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_schema(spark):
    expected = [
        (1, generate_text(1)),
        (1, generate_text(2)),
        (None, generate_text(3)),
        (4, None),
    ]
    docs_df = make_documents_df(
        spark,
        [
            *expected,
            *expected,
            (2, generate_text(1).replace("a", "A")),
            (None, generate_text(2)),
            (5, ""),
        ],
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_handles_empty_input(spark):
    assert simhash.near_duplicate_groups(make_documents_df(spark, [])).collect() == []


def test_deduplicates_map_side_before_single_text_shuffle(spark, spread_out):
    deduplicated_df = simhash.drop_near_duplicates(
        make_documents_df(
            spark, [(None, generate_text(1))] * 90 + [(1, generate_text(2))]
        )
    )
    plan = [
        line
        for line in get_executed_plan(deduplicated_df).splitlines()
        if re.search("Exchange|Limit|Scan", line)
    ]
    assert [re.search("Exchange|Final|Partial|Scan", line)[0] for line in plan[:4]] == [
        "Final",
        "Exchange",
        "Partial",
        "Scan",
    ]
    assert_rows(deduplicated_df.select("doc_id"), [(None,), (1,)])
