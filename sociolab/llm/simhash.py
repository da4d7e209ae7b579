"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Two 64-bit fingerprints within ``distance`` bits agree closely on at least one of
several groups of bits: if group i may differ in t_i bits and the t_i + 1 add up to
``distance + 1``, every such pair is within t_i on some group.  Bits that tend to
agree are put into the same group, and the t_i (-1 leaves a group out) are chosen by
dynamic programming on the estimated work: probes sent plus candidates met.  The
estimates come from how often each pair of bits agrees over all fingerprints.

Equal fingerprints are one node.  Each group value gathers its fingerprints and
the probes that reach it; candidates are verified on all 64 bits, and a bucket
reports only enough links to keep its linked fingerprints connected, not all pairs.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sociolab.llm.components import connected_components
from sociolab.llm.texts import complete_groups, map_texts, read_table
from sociolab.session import ensure_checkpoint_dir

BITS = 64
SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
# Relative cost of sending one probe to a bucket against comparing one pair there.
PROBE_COST = 100.0
# Pairs compared at once inside a task.
PAIRS_AT_ONCE = 4_000_000


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a text: per bit, whether more than half of its shingles' hashes have it set.

    A-Z are lower-cased and words end at ASCII white space.  A text with fewer words
    than a shingle is one shingle; one without words has fingerprint zero.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b - 1], SEED) for a, b in zip([0, *ends[:-k]], ends[k - 1:], strict=True)],
                      dtype="<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little")


def add_fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, text: str = "text") -> DataFrame:
    """Add ``fingerprint``, the 64 bits as a signed long."""
    def make():
        return lambda texts: [np.array([simhash(t, shingle_words) for t in texts], dtype=np.uint64).view(np.int64)]
    return map_texts(documents, make, [("fingerprint", "long", pa.int64())], text)


def count_agreement(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Over all fingerprints: their number, and how often each pair of bits is set together."""
    def run(batches):
        total, n = np.zeros((BITS, BITS)), 0
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint8).reshape(-1, 8)
            bits = np.unpackbits(values, axis=1, bitorder="little").astype(np.float32)
            total += bits.T @ bits
            n += len(bits)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(BITS * BITS + 1), type=pa.int32()), pa.array([*total.ravel(), n], type=pa.float64())], ["i", "n"])

    sums = prints.select("fingerprint").mapInArrow(run, "i int, n double").groupBy("i").agg(F.sum("n").alias("n")).collect()
    together = np.zeros(BITS * BITS + 1)
    for row in sums:
        together[row["i"]] = row["n"]
    return int(together[-1]), together[:-1].reshape(BITS, BITS)


def group_bits(together: np.ndarray, n: int, groups: int) -> list[list[int]]:
    """Split the bits into equally large groups, each grown from one bit by its most correlated free bits."""
    share = np.diag(together) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-12))
    correlation = np.abs((together / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread))
    free, result = set(range(BITS)), []
    for i in range(groups):
        size = len(free) // (groups - i)
        members = [min(free)]
        free.remove(members[0])
        while len(members) < size:
            best = max(sorted(free), key=lambda b: correlation[b, members].mean())
            members.append(best)
            free.remove(best)
        result.append(sorted(members))
    return result


def plan_probes(together: np.ndarray, n: int, distance: int = MAX_DISTANCE) -> list[tuple[list[int], int]]:
    """Choose the groups of bits and how many bits may differ in each, at the least estimated cost."""
    share = np.diag(together) / max(n, 1)
    differ = 2 * share * (1 - share)
    best: tuple[float, list] = (float("inf"), [])
    for count in range(1, distance + 2):
        groups = group_bits(together, n, count)
        # table[s]: cheapest way for the groups so far to use s of the distance + 1 units
        table: dict[int, tuple[float, list]] = {0: (0.0, [])}
        for bits in groups:
            near = np.zeros(distance + 1)  # chance that two fingerprints differ in 0, 1, ... bits of the group
            near[0] = 1
            for p in differ[bits]:
                near[1:] = near[1:] * (1 - p) + near[:-1] * p
                near[0] *= 1 - p
            longer: dict[int, tuple[float, list]] = {}
            for used, (cost, chosen) in table.items():
                for t in range(-1, distance + 1 - used):
                    probes = sum(comb(len(bits), k) for k in range(t + 1))
                    price = cost + PROBE_COST * n * probes + n * n / 2 * near[:t + 1].sum()
                    if price < longer.get(used + t + 1, (float("inf"),))[0]:
                        longer[used + t + 1] = (price, [*chosen, (bits, t)])
            table = longer
        if distance + 1 in table and table[distance + 1][0] < best[0]:
            best = table[distance + 1]
    return [(bits, t) for bits, t in best[1] if t >= 0]


def link_bucket(home: np.ndarray, visitors: np.ndarray, distance: int) -> np.ndarray:
    """Links that connect what is within ``distance`` in a bucket: home to home, and visitor to home.

    Searches breadth first from one fingerprint at a time and compares only with
    those not reached yet, so each fingerprint gets at most one link from the search.
    """
    everyone = np.concatenate([home, visitors])
    at_home = np.arange(len(everyone)) < len(home)
    free = np.arange(len(everyone))
    links = []
    while len(free):
        front, free = free[:1], free[1:]
        while len(front) and len(free):
            step = max(1, PAIRS_AT_ONCE // len(free))
            now, front = front[:step], front[step:]
            near = np.bitwise_count(everyone[now][:, None] ^ everyone[free][None, :]) <= distance
            near &= at_home[now][:, None] | at_home[free][None, :]
            reached = near.any(axis=0)
            if reached.any():
                links.append(np.stack([everyone[now[near[:, reached].argmax(axis=0)]], everyone[free[reached]]], axis=1))
                front = np.concatenate([front, free[reached]])
                free = free[~reached]
    return np.concatenate(links) if links else np.zeros((0, 2), dtype=np.uint64)


def link_fingerprints(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (``u``, ``v``) that join exactly the fingerprints connected by steps of at most ``distance`` bits.

    ``prints`` has one row per distinct ``fingerprint`` and must be stored.  A bucket
    is held by one task at 9 bytes per distinct fingerprint.
    """
    n, together = count_agreement(prints)
    plan = plan_probes(together, n, distance)
    masks = []
    for bits, t in plan:
        flips = [0] + [sum(1 << b for b in c) for k in range(1, t + 1) for c in combinations(bits, k)]
        masks.append((np.uint64(sum(1 << b for b in bits)), np.array(flips, dtype=np.uint64)))

    def probe(batches):
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for i, (mask, flips) in enumerate(masks):
                for flip in flips:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(values), i, dtype=np.int32)), pa.array(((values ^ flip) & mask).view(np.int64)),
                         pa.array(np.full(len(values), flip == 0)), pa.array(values.view(np.int64))],
                        names=["part", "key", "home", "fingerprint"])

    def verify(batches):
        for table in complete_groups(batches, ["part", "key"]):
            yield from _link_sorted([table.column(c).to_numpy() for c in table.column_names], distance)

    probes = prints.select("fingerprint").mapInArrow(probe, "part int, key long, home boolean, fingerprint long")
    return (probes.repartition("part", "key").sortWithinPartitions("part", "key")
            .mapInArrow(verify, "u long, v long"))


def _link_sorted(columns: list[np.ndarray], distance: int):
    """Links of complete buckets that lie one after another."""
    part, key, home, values = columns
    values = values.view(np.uint64)
    starts = np.flatnonzero(np.concatenate([[True], (part[1:] != part[:-1]) | (key[1:] != key[:-1])]))
    sizes = np.diff([*starts, len(part)])
    found = []
    # small buckets together: compare each row with the one d places further on
    small = np.repeat(sizes <= 32, sizes)
    ends = np.repeat(starts + sizes, sizes)
    rows = np.flatnonzero(small)
    for d in range(1, int(sizes[sizes <= 32].max(initial=1))):
        rows = rows[rows + d < ends[rows]]
        ok = (np.bitwise_count(values[rows] ^ values[rows + d]) <= distance) & (home[rows] | home[rows + d])
        found.append(np.stack([values[rows[ok]], values[rows[ok] + d]], axis=1))
    for start, size in zip(starts[sizes > 32], sizes[sizes > 32], strict=True):
        own, here = values[start:start + size], home[start:start + size].astype(bool)
        found.append(link_bucket(own[here], own[~here], distance))
    links = np.concatenate(found) if found else np.zeros((0, 2), dtype=np.uint64)
    links = links[links[:, 0] != links[:, 1]]
    if len(links):
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(links[:, i]).view(np.int64)) for i in (0, 1)], ["u", "v"])


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row its ``key``, ``fingerprint`` and ``component_id``, the smallest key reachable by links.

    Fingerprints that differ in at most ``distance`` bits link.  Null and empty texts
    and texts without words have fingerprint zero and link like any other.  Repeated
    rows stay; a null key is kept, and a component without any key has a null id.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    rows = add_fingerprints(documents.select(key, text), shingle_words, text).drop(text).checkpoint()
    prints = rows.groupBy("fingerprint").agg(F.min(key).alias("_first")).checkpoint()
    reached = connected_components(link_fingerprints(prints, distance))
    members = prints.join(reached, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "_first", F.coalesce("component", "fingerprint").alias("_component"))
    smallest = members.groupBy("_component").agg(F.min("_first").alias("component_id"))
    named = members.join(smallest, "_component").select("fingerprint", "component_id")
    return rows.join(named, "fingerprint").select(key, "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE,
                         key: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep the document with the smallest key of each group; its repeated rows count as one document.

    Different texts under one key are different documents: each stays unless its own
    group has a smaller one.  Rows without a key stay, as they can't be told apart.
    """
    name = F.when(F.col(key).isNotNull(), F.struct(F.col(key), F.xxhash64(text)))
    rows = documents.select(F.struct(*documents.columns).alias("_row"), name.alias("_name"), F.col(text).alias("_text"))
    groups = near_duplicates(rows, shingle_words, distance, "_name", "_text")
    kept = groups.where("_name = component_id").select("_name").distinct()
    with_key = rows.select("_row", "_name").join(kept, "_name", "left_semi").dropDuplicates(["_name"]).select("_row.*")
    return with_key.unionByName(documents.where(F.col(key).isNull()))


def run_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
