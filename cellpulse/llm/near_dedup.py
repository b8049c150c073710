"""Near duplicates: documents whose sets of word shingles are similar, found by SuperMinHash signatures.

Documents with the same set form one class, so copies are never compared.
Classes that share a band of their signatures are candidates; each link is
confirmed on the full sets, and linked classes are grouped by union-find.
"""

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import likely_among, stored
from .words import Memo, spaced_words

GOLDEN = np.uint64(0x9E3779B97F4A7C15)
#: Odd multipliers of the words of a shingle, by their place in it.
PLACES = np.random.default_rng(7).integers(1 << 62, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit numbers, different ones for different ones."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class ShingleSets:
    """A text's set of shingles of ``size`` words, as sorted 64-bit hashes."""

    def __init__(self, size: int):
        self.size, self.hashes = size, Memo(xxhash.xxh3_64_intdigest)

    def __call__(self, text: str | None) -> np.ndarray:
        words = spaced_words(text)
        codes = np.fromiter(map(self.hashes.__getitem__, words), np.uint64, len(words))
        size = min(self.size, len(words))
        if not size:
            return codes
        shingles = np.full(len(codes) - size + 1, size, np.uint64)
        for place in range(size):
            shingles += codes[place : len(codes) - size + 1 + place] * PLACES[place]
        return np.unique(mixed(shingles))


def super_minhash(elements: np.ndarray, slots: int, block: int = 8192) -> np.ndarray:
    """The SuperMinHash signature of a set of 64-bit hashes.

    Each element visits all slots in a random order of its own and leaves its
    rank plus a random fraction; a slot keeps the least.  Once every slot holds
    less than the next rank, later visits change nothing and are left out.
    """
    signature = np.full(slots, np.inf)
    for start in range(0, len(elements), block):
        state = elements[start : start + block]
        rows = np.arange(len(state))
        order = np.tile(np.arange(slots, dtype=np.uint8 if slots <= 256 else np.uint16), (len(state), 1))
        for rank in range(slots):
            if rank and signature.max() < rank:
                break
            state = mixed(state + GOLDEN)
            pick = rank + ((state >> np.uint64(40)) % np.uint64(slots - rank)).astype(np.int64)
            slot = order[rows, pick]
            order[rows, pick] = order[:, rank]
            np.minimum.at(signature, slot, rank + (state & np.uint64((1 << 40) - 1)) / float(1 << 40))
    return signature


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key for each band of the signature; keys of different bands differ."""
    parts = signature.view(np.uint64).reshape(bands, -1)
    keys = np.arange(1, bands + 1, dtype=np.uint64) * GOLDEN
    for column in parts.T:
        keys = mixed(keys + column)
    return keys.view(np.int64)


#: The bits of a number that hold prints: seven for each slot, six for the one that shares its byte with the sign.
PRINT_BITS = 0x3F7F7F7F7F7F7F7F
#: The bit next to each print.
PRINT_FLAGS = 0x4080808080808080


def slot_prints(signature: np.ndarray) -> np.ndarray:
    """A few bits of each slot, eight slots to a number, for a quick count of equal slots."""
    prints = (mixed(signature.view(np.uint64)) >> np.uint64(56)).astype(np.uint8)
    return np.pad(prints, (0, -len(prints) % 8)).view(np.int64) & PRINT_BITS


def differing_slots(a: Column, b: Column) -> Column:
    """How many slots differ, by their prints: adding all ones to a print that is not zero sets its flag."""
    flags = F.zip_with(a, b, lambda x, y: F.bit_count((x.bitwiseXOR(y) + F.lit(PRINT_BITS)).bitwiseAND(F.lit(PRINT_FLAGS))))
    return F.aggregate(flags, F.lit(0), lambda total, n: total + n)


def sketches(docs: DataFrame, shingle_words: int, bands: int, band_slots: int) -> DataFrame:
    """(doc_id, text_key, n_shingles, node, bands) per row; ``node`` is the same for equal sets and null for empty ones."""

    @F.pandas_udf("n_shingles long, node binary, bands array<long>")
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        shingles = ShingleSets(shingle_words)
        for texts in batches:
            rows = []
            for text in texts:
                elements = shingles(text)
                if len(elements):
                    signature = super_minhash(elements, bands * band_slots)
                    node = xxhash.xxh3_128_digest(elements.tobytes())
                    rows.append((len(elements), node, band_keys(signature, bands)))
                else:
                    rows.append((0, None, None))
            yield pd.DataFrame(rows, columns=["n_shingles", "node", "bands"])

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), sketch("text").alias("s")).select("doc_id", "text_key", "s.*")


def confirmed(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Those ``pairs`` (a, b) of nodes whose full sets are similar enough."""

    @F.pandas_udf("boolean")
    def similar(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        shingles = lru_cache(64)(ShingleSets(shingle_words))
        for left, right in batches:
            verdicts = []
            for a, b in zip(left, right, strict=True):
                a, b = shingles(a), shingles(b)
                common = len(np.intersect1d(a, b, assume_unique=True))
                verdicts.append(100 * common >= percent * (len(a) + len(b) - common))
            yield pd.Series(verdicts, dtype=bool)

    left, right = (texts.select(F.col("node").alias(side), F.col("text").alias(f"text_{side}")) for side in "ab")
    return pairs.join(right, "b").join(left, "a").where(similar("text_a", "text_b")).select("a", "b")


def class_texts(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """(node, text): the text of each class's least document; few other texts are moved to find them."""
    wanted = classes.select("node", "least.doc_id", "least.text_key")
    found = docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"), "text")
    found = likely_among(found, "key", wanted.select(F.col("text_key").alias("key")))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key"))
    return found.join(wanted, same).select("node", "text").dropDuplicates(["node"])


def fine_prints(texts: DataFrame, shingle_words: int, slots: int) -> DataFrame:
    """(node, prints) of longer signatures, which tell more surely how similar two texts can be."""

    @F.pandas_udf("array<long>")
    def prints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        shingles = ShingleSets(shingle_words)
        for batch in batches:
            yield pd.Series([slot_prints(super_minhash(shingles(text), slots, block=2048)) for text in batch], dtype=object)

    return texts.select("node", prints("text").alias("prints"))


def pairs_apart(shared: DataFrame, members: DataFrame, groups: DataFrame, texts: DataFrame, shingle_words: int, percent: int, slots: int) -> DataFrame:
    """Pairs (a, b) of a bucket's classes that no link joins yet and that can still be similar enough.

    The bucket's largest group needs no pairs within it, its hub has met all
    others, and a pair is formed only in the first bucket that its classes share.  A pair is left out
    where the sizes of the sets rule it out, or where more of ``slots`` slots differ than
    the least similarity gives by five standard deviations.  These signatures are
    made only for the classes that are left here.
    """
    share = percent / 100
    most_differing = math.floor(slots * (1 - share) + 5 * math.sqrt(slots * share * (1 - share)))
    placed = shared.join(groups, "node", "left").withColumn("label", F.coalesce("label", "node"))
    sizes = placed.groupBy("bucket", "label").agg(F.count(F.lit(1)).alias("n"))
    main = sizes.groupBy("bucket").agg(F.max(F.struct("n", "label")).alias("main"))
    flagged = placed.where("node != hub").join(main, "bucket").withColumn("apart", F.col("label") != F.col("main.label"))
    apart = flagged.where("apart")
    mixed_buckets = stored(flagged.join(apart.select("bucket").distinct(), "bucket", "left_semi"), "mixed_buckets")
    prints = stored(fine_prints(texts.join(mixed_buckets, "node", "left_semi"), shingle_words, slots), "fine_prints")
    members = members.select("node", "n_shingles", "bands").join(prints, "node")
    sides = [
        side.join(members, "node").select(
            "bucket", *(F.col(c).alias(f"{c}_{name}") for c in ("node", "label", "apart", "n_shingles", "prints", "bands"))
        )
        for side, name in ((mixed_buckets.where("apart"), "a"), (mixed_buckets, "b"))
    ]
    possible = (
        (F.col("label_a") != F.col("label_b"))
        & (~F.col("apart_b") | (F.col("node_a") < F.col("node_b")))
        & (F.least("n_shingles_a", "n_shingles_b") * 100 >= F.greatest("n_shingles_a", "n_shingles_b") * percent)
        & (F.array_intersect("bands_a", "bands_b")[0] == F.col("bucket"))
        & (differing_slots(F.col("prints_a"), F.col("prints_b")) <= most_differing)
    )
    pairs = sides[0].join(sides[1].withColumnRenamed("bucket", "same_bucket"), (F.col("bucket") == F.col("same_bucket")) & possible)
    return pairs.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, bands: int = 30, band_slots: int = 5, fine_slots: int = 1024
) -> DataFrame:
    """Groups of documents linked by a similarity of at least ``percent`` of their joint shingles.

    ``docs`` is (doc_id, text).  Words are what stands between ASCII white space,
    with A-Z in lower case; a text of fewer than ``shingle_words`` words has its
    whole sequence as one shingle.  Returns per row: doc_id, n_shingles,
    component_id (the least doc_id reachable over links) and kept, true for the
    row with that id.  A text that is null or without words is linked with
    nothing.  Rows that share the least doc_id of their group are all kept.  A null
    doc_id never is the least while its group has others.

    At a similarity of 80 %, 30 bands of 5 slots miss a pair in about 7 of a
    million cases, and more similar ones more rarely.  Within a band's bucket,
    every class is first compared with the hub, the class that meets most others
    in all its buckets: of near copies, the one changed least.  Then only classes
    that are still in different groups are compared, so most members of a large
    group of near copies cost one comparison each.
    """
    drawn = stored(sketches(docs, shingle_words, bands, band_slots), "signatures")
    classes = drawn.where("node is not null").groupBy("node").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_key")).alias("least"), *(F.first(c).alias(c) for c in ("n_shingles", "bands"))
    )
    members = stored(classes, "shingle_classes")
    in_bands = members.select("node", F.explode("bands").alias("bucket"))
    sizes = in_bands.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    filled = stored(in_bands.join(sizes, "bucket"), "filled_buckets")
    reach = filled.groupBy("node").agg(F.sum("size").alias("reach"))
    hubs = filled.join(reach, "node").groupBy("bucket").agg(F.max(F.struct("reach", "node")).alias("widest"))
    shared = stored(filled.join(hubs, "bucket").select("node", "bucket", F.col("widest.node").alias("hub")), "shared_buckets")
    texts = stored(class_texts(docs, members.join(shared, "node", "left_semi")), "candidate_texts")

    first = shared.where("node != hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    groups = grouped(stored(confirmed(first, texts, shingle_words, percent), "links"))
    second = stored(confirmed(pairs_apart(shared, members, groups, texts, shingle_words, percent, fine_slots), texts, shingle_words, percent), "links")
    wider = grouped(stored(relabelled(second, groups).coalesce(1 + second.count() // 1_000_000), "links")).select(F.col("node").alias("label"), F.col("label").alias("wider"))

    labelled = members.select("node", "least.doc_id").join(groups, "node", "left").withColumn("label", F.coalesce("label", "node"))
    labelled = labelled.join(wider, "label", "left").withColumn("label", F.coalesce("wider", "label"))
    least = labelled.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    components = labelled.join(least, "label").select("node", "component_id")
    return drawn.join(components, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), F.coalesce("component_id", "doc_id").eqNullSafe(F.col("doc_id")).alias("kept")
    )


def relabelled(links: DataFrame, labels: DataFrame) -> DataFrame:
    """``links`` (a, b) between the labels of their ends; those within one label are left out."""
    for side in "ab":
        of_side = labels.select(F.col("node").alias(side), F.col("label").alias(f"label_{side}"))
        links = links.join(of_side, side, "left").withColumn(side, F.coalesce(f"label_{side}", side)).drop(f"label_{side}")
    return links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def grouped(links: DataFrame) -> DataFrame:
    """(node, label) of every node with a link: the same label throughout a group.

    Union-find in rounds: every node joins its least neighbour, then that one's
    own choice, and links are drawn anew between the merged nodes.  Each round
    leaves fewer nodes and links, until no link is left.  The tables of a round
    have a file for each million links.
    """
    rounds = []
    while not links.isEmpty():
        tasks = 1 + links.count() // 1_000_000
        both = links.select("a", "b").union(links.select("b", "a"))
        joined = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select("node", F.least("node", "least").alias("label"))
        onward = joined.select(F.col("node").alias("label"), F.col("label").alias("further"))
        merged = joined.join(onward, "label").select("node", F.col("further").alias("label"))
        rounds.append(stored(merged.coalesce(tasks), "merged_nodes"))
        links = stored(relabelled(links, rounds[-1]).coalesce(tasks), "links_left")
    labels = rounds[0] if rounds else links.select(F.col("a").alias("node"), F.col("b").alias("label"))
    for merged in rounds[1:]:
        further = merged.select(F.col("node").alias("label"), F.col("label").alias("further"))
        labels = labels.join(further, "label", "left").select("node", F.coalesce("further", "label").alias("label"))
    return labels
