"""Slow, simple reference implementations used to verify the operators and reports."""

import math
import re
from collections import Counter
from itertools import combinations

from xxhash import xxh64_intdigest

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def naive_max_entropy(text, window):
    window_counts = [
        Counter(text[i : i + window]) for i in range(len(text) - window + 1)
    ]
    return max(
        -sum(n / window * math.log2(n / window) for n in counts.values())
        for counts in window_counts
    )


def is_high_entropy(value, rules):
    threshold = next(
        char_class.min_entropy
        for char_class in rules.classes
        if re.search(char_class.pattern, value)
    )
    allowed = any(re.search(pattern, value) for pattern in rules.allow_list)
    return not allowed and naive_max_entropy(value, rules.window) >= threshold


def naive_jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def naive_shard(doc_id, n_shards):
    return naive_jump_hash(
        42 if doc_id is None else xxh64_intdigest(str(doc_id).encode(), 42), n_shards
    )


def naive_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowered)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hash_counts = Counter(
        xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    )
    bit_counts = [
        sum(n for digest, n in hash_counts.items() if digest >> bit & 1)
        for bit in range(64)
    ]
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(shingles))


def naive_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def naive_close_pairs(fingerprints, max_bits):
    pairs = combinations(range(len(fingerprints)), 2)
    return {
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_bits
    }
