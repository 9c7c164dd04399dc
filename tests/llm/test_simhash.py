import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from coachlake.llm.bk_tree import BKTree
from coachlake.llm.hamming_search import find_hamming_links
from coachlake.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    assert_extra_columns_unchanged,
    documents,
    prose,
    reference_components,
    words,
)
from tests.support import df_from_tuples, sort_tuples, rows, sorted_rows


def reference_simhash(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [tokens[n : n + 3] for n in range(max(len(tokens) - 2, bool(tokens)))]
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(s).encode(), 42):064b}" for s in shingles
    ]
    majority_bits = (
        "01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)
    )
    return int("".join(majority_bits) or "0", 2)


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def make_clustered_fingerprints(seed, num_clusters, walk_length):
    """Generate clusters of signed fingerprints using random walks of 1 or 2 bit flips per step."""
    rng = random.Random(seed)
    fingerprints = {0, 2**64 - 1}
    for _ in range(num_clusters):
        walk = [rng.getrandbits(64)]
        while len(walk) < walk_length:
            walk.append(
                rng.choice(walk) ^ (1 << rng.randrange(64) | 1 << rng.randrange(64))
            )
        fingerprints.update(walk[::2])
    return [value - 2**63 for value in fingerprints]


@pytest.mark.parametrize("radius", [0, 2, 5, 64])
def test_bk_tree_search_matches_brute_force(radius):
    indexed = make_clustered_fingerprints(1, 20, 30)
    probes = make_clustered_fingerprints(1, 25, 30)
    tree = BKTree.from_bytes(BKTree.build(np.array(indexed)).to_bytes())
    actual = zip(*(side.tolist() for side in tree.search(np.array(probes), radius)))
    assert sorted(actual) == sorted(
        (a, b) for a in probes for b in indexed if hamming_distance(a, b) <= radius
    )


@pytest.mark.parametrize("cell_size, broadcast_nodes", [(4096, 10**6), (16, 0)])
def test_connected_components_match_brute_force(
    spark, monkeypatch, cell_size, broadcast_nodes
):
    monkeypatch.setattr(
        "coachlake.llm.hamming_search._BROADCAST_NODES", broadcast_nodes
    )
    hashes = list(
        {
            *make_clustered_fingerprints(2, 60, 20),
            *make_clustered_fingerprints(3, 1, 400),
        }
    )
    edges = find_hamming_links(
        df_from_tuples(spark, [(h,) for h in hashes], "fingerprint"), 2, cell_size
    )
    pairs = [(a, b) for a, b in combinations(hashes, 2) if hamming_distance(a, b) <= 2]
    assert reference_components(hashes, rows(edges)) == reference_components(
        hashes, pairs
    )


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(4)
    texts = [
        None,
        "",
        " \n",
        "One",
        "one",
        "one\ttwo",
        "É b c",
        "é B c",
        "a b c d\x0be",
    ]
    for _ in range(12):
        tokens = words(rng, 400)
        for _ in range(6):
            tokens[rng.randrange(400)] = "edit"
            texts.append(" ".join(tokens))
    texts += [texts[20]] * 30 + [prose(rng, 100_000)]
    hashes = [reference_simhash(text) for text in texts]
    ids = range(len(texts))
    components = reference_components(
        ids,
        [
            (a, b)
            for a, b in combinations(ids, 2)
            if hamming_distance(hashes[a], hashes[b]) <= 2
        ],
    )
    assert len(set(components.values())) < len(set(hashes))
    actual = sorted_rows(
        near_duplicate_groups(documents(spark, list(enumerate(texts))))
    )
    assert [(n, bits % 2**64, c) for n, bits, c in actual] == [
        (n, hashes[n], components[n]) for n in ids
    ]


def test_handles_null_ids_duplicate_rows_and_empty_input(spark, as_if_large):
    docs = [
        (5, "a b c"),
        (5, "a b c"),
        (None, "A B C"),
        (None, "alone"),
        (7, None),
        (8, ""),
    ]
    groups = sorted_rows(
        near_duplicate_groups(documents(spark, docs)), "doc_id", "component_id"
    )
    assert groups == sort_tuples(
        [(5, 5), (5, 5), (None, 5), (None, None), (7, 7), (8, 7)]
    )
    deduped = drop_near_duplicates(documents(spark, docs)).toArrow()
    assert sorted_rows(deduped, "doc_id", "text") == [
        (5, "a b c"),
        (7, None),
        (None, "alone"),
    ]
    assert_extra_columns_unchanged(deduped)
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
