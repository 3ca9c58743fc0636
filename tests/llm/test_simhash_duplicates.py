"""SimHash groups equal a comparison of all fingerprints, on made-up texts."""

from __future__ import annotations

import itertools
import re

import numpy as np
import pyarrow as pa
import xxhash

from reviewlab.llm.golay import golay_keys
from reviewlab.llm.simhash_duplicates import SMALL_BUCKET, _links, bucket_keys, simhash_duplicates

SCHEMA = "doc_id long, text string, fingerprint string, component_id string"


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [words[i:i + 4] for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def all_pairs(prints):
    """Smallest place that links of at most four different bits lead to."""
    group = list(range(len(prints)))
    for i, j in itertools.combinations(range(len(prints)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
            a, b = sorted((group[i], group[j]))
            group = [a if g == b else g for g in group]
    return group


def test_words_two_bits_apart_share_a_golay_key():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1 << 23, 3000)
    flips = 1 << rng.integers(0, 23, (2, 3000))
    keys, counts = golay_keys(np.concatenate((words, words ^ flips[0], words ^ flips[0] ^ flips[1])))
    sets = [set(k[:n].tolist()) for k, n in zip(keys, counts)]
    assert all(sets[i] & sets[i + 3000] and sets[i] & sets[i + 6000] for i in range(3000))
    assert 1 == counts.min() < counts.max() == 6


def test_links_connect_what_is_near_however_many(spark):
    rng = np.random.default_rng(2)
    centre, prints = int(rng.integers(1 << 62)), {int(x) for x in rng.integers(0, 1 << 62, 200)}
    while len(prints) < 700:  # one large family and a chain of steps away from it
        prints.add(centre ^ sum(1 << int(b) for b in set(rng.integers(0, 64, 3))))
    for _ in range(20):
        centre ^= sum(1 << int(b) for b in set(rng.integers(0, 64, 4)))
        prints.add(centre)
    prints = sorted(prints)
    values = np.array(prints, np.uint64)
    keys, owners = bucket_keys(values)
    assert np.unique(keys, return_counts=True)[1].max() > SMALL_BUCKET
    order = np.argsort(keys, kind="stable")
    rows = pa.record_batch([pa.array(keys[order]), pa.array(values[owners[order]].view(np.int64))], ["key", "print"])
    place, group = {p: i for i, p in enumerate(prints)}, list(range(len(prints)))
    for batch in _links(rows.slice(i, 1000) for i in range(0, rows.num_rows, 1000)):
        for one, two in zip(*(c.to_numpy().view(np.uint64).tolist() for c in batch.columns)):
            a, b = sorted((group[place[one]], group[place[two]]))
            group = [a if g == b else g for g in group]
    assert group == all_pairs(prints)


def test_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(7)
    base = list(rng.choice([f"word{i}" for i in range(300)] + ["Éa", "ñu"], 400))
    texts = []
    for step in range(60):
        base[step * 5] = f"new{step}"
        texts.append(" ".join(base))
    texts += [texts[3], texts[3].upper(), None, "", " \n\t", "One", "one", "two Words", " ".join(base * 300)]
    docs = spark.createDataFrame([(i + 10, t, "x", "y") for i, t in enumerate(texts)], SCHEMA)
    prints = [plain_fingerprint(t) for t in texts]
    want = {i + 10: (f"{p:016x}", g + 10) for i, (p, g) in enumerate(zip(prints, all_pairs(prints)))}
    found = simhash_duplicates(spark, docs.repartition(3)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == want and len(found) == len(texts)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)
    assert len({g for _, g in want.values()}) < len(texts) - 20
    assert simhash_duplicates(spark, docs.limit(0)).count() == 0
    twice = simhash_duplicates(spark, docs.where("doc_id < 12").union(docs.where("doc_id = 11")))
    assert twice.count() == 3
