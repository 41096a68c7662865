import random

import numpy as np
import pytest
import xxhash

from starmart.llm.simhash import fingerprint, near_duplicates, near_fingerprints


def plain_fingerprint(text):
    words = [w.decode() for w in (text or "").encode().lower().split()]
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(bits, most):
    """Smallest member of each one's group, comparing all pairs."""
    left, out = set(bits), {}
    while left:
        queue = [min(left)]
        left.discard(queue[0])
        group = []
        while queue:
            one = queue.pop()
            group.append(one)
            near = {x for x in left if (x ^ one).bit_count() <= most}
            left -= near
            queue += near
        out |= {x: group[0] if False else min(group) for x in group}
    return out


def test_fingerprints_and_groups(documents):
    rows = {(r.doc_id, r.text) for r in documents.collect()}
    prints = {(d, plain_fingerprint(t)) for d, t in rows}
    assert all(fingerprint(t) % 2**64 == plain_fingerprint(t) for _, t in rows)
    group = groups({p for _, p in prints}, 2)
    least = {}
    for d, p in prints:
        least[group[p]] = min(d, least.get(group[p], d))
    expected = sorted((d, f"{p:016x}", least[group[p]]) for d, p in prints)
    assert sorted({tuple(r) for r in near_duplicates(documents).collect()}) == expected


@pytest.mark.parametrize("most", [0, 1, 2])
def test_links_connect_what_all_pairs_connect(spark, most):
    rng = random.Random(most)
    bits = {rng.getrandbits(64) for _ in range(300)}
    for start in list(bits)[:40]:
        for _ in range(rng.choice([1, 3, 30])):
            bits.add(start ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 3))))
    signed = lambda x: int(np.uint64(x).view(np.int64))
    frame = spark.createDataFrame([(signed(b),) for b in bits], "bits long")
    parent = {signed(b): signed(b) for b in bits}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for r in near_fingerprints(frame, most).collect():
        assert ((r.a ^ r.b) % 2**64).bit_count() <= most
        parent[root(r.a)] = root(r.b)
    expected = groups(bits, most)
    found = {}
    for b in bits:
        found.setdefault(root(signed(b)), set()).add(expected[b])
    assert all(len(g) == 1 for g in found.values()) and len(found) == len(set(expected.values()))


def test_no_documents(no_documents):
    assert near_duplicates(no_documents).count() == 0
