"""Near-duplicate documents by SimHash fingerprints and pigeonhole blocks.

A document's 64-bit fingerprint takes, for each bit, the majority over the
hashes of its word shingles. Two fingerprints that differ in at most ``d`` bits
agree in at least ``blocks - d`` of the blocks they are split into, so joining on
every choice of that many blocks finds every close pair; the Hamming distance is
then checked. Equal fingerprints are joined once, not once per document.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leito.llm.common import map_rows, store
from leito.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 2
BLOCKS = 8
SEED = 42


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a whole text; 0 without any word, and for null.

    A-Z is lower-cased, words end at ASCII white space, and repeated shingles
    count as often as they occur. A text with fewer words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array(
        [digest(joined[a:b], SEED) for a, b in zip(starts.tolist(), ends[last:].tolist())], np.uint64
    )
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        octets = hashes[part : part + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and ``fingerprint`` (long, the 64 bits as they are) of every document."""
    kind = documents.schema["doc_id"].dataType.simpleString()

    def hashed(columns: dict) -> dict:
        bits = np.array([fingerprint(text, shingle_words) for text in columns["text"]], np.uint64)
        return {"doc_id": columns["doc_id"], "fingerprint": bits.view(np.int64)}

    return map_rows(documents.select("doc_id", "text"), hashed, f"doc_id {kind}, fingerprint long")


def spanning_links(values: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Checked links that connect what close pairs among ``values`` connect.

    Every link joins two values at most ``max_bits`` apart. Of a tangle of close
    values only the links of a tree over it are returned, so their number stays
    below the number of values.
    """
    rest, links = values.view(np.uint64), []
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            at = reached.pop()
            near = np.bitwise_count(rest ^ at) <= max_bits
            if near.any():
                reached += list(rest[near])
                links += [(int(at.view(np.int64)), int(v)) for v in rest[near].view(np.int64)]
                rest = rest[~near]
    return links


def close_links(distinct: DataFrame, max_bits: int = MAX_BITS, blocks: int = BLOCKS) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints at most ``max_bits`` apart.

    The fingerprints of one bucket agree in all but ``max_bits`` blocks, so a
    bucket holds at most ``2 ** (64 / blocks * max_bits)`` of them (65,536 by
    default) whatever the size of the table, and can be compared in one task.
    """
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), blocks - max_bits):
        mask = sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    choice = F.explode(F.array(*[F.struct(F.lit(i).alias("choice"), F.lit(m).alias("mask")) for i, m in enumerate(masks)]))
    # Each row becomes as many as there are masks, so the few megabytes of input are spread out first. Not by
    # fingerprint: they are dealt by it already, and Spark would leave the step out and the rows in a task or two.
    parts = int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = (
        distinct.repartition(parts)
        .select("fingerprint", choice.alias("c"))
        .groupBy("c.choice", F.col("fingerprint").bitwiseAND(F.col("c.mask")).alias("bucket"))
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
    )

    def link(columns: dict) -> dict:
        found = {pair for members in columns["members"] for pair in spanning_links(np.array(members, np.int64), max_bits)}
        return {"a": [a for a, _ in found], "b": [b for _, b in found]}

    return map_rows(buckets.select("members"), link, "a long, b long")


def near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, blocks: int = BLOCKS
) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest doc_id that links of at most ``max_bits``
    differing bits reach, the document's own included. Texts without words share
    fingerprint 0 and are linked like any other. A null doc_id is passed over in
    the minimum (a component of such rows alone has a null id); repeated rows are
    each returned; other columns are ignored.
    """
    signed = store(fingerprints(documents, shingle_words), "fingerprints")
    classes = signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    components = connected_components(close_links(classes.select("fingerprint"), max_bits, blocks))
    grouped = store(
        classes.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
            "component", F.coalesce("component", "fingerprint")
        ),
        "classes",
    )
    least = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = grouped.join(least, "component").select("fingerprint", "component_id")
    return signed.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, blocks: int = BLOCKS
) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group, with all its columns.

    Rows that repeat a doc_id are one document and stay or go together. Rows
    without a doc_id are kept.
    """
    found = near_duplicates(documents, shingle_words, max_bits, blocks)
    surplus = found.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return documents.join(surplus, "doc_id", "left_anti")
