"""Simple, unoptimized reference implementations used to verify several operators."""

import xxhash


def reference_simhash(features):
    hashes = [xxhash.xxh64_intdigest(feature.encode(), seed=42) for feature in features]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
