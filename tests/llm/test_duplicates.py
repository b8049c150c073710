"""Exact and near duplicates against brute force over all pairs."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellpulse.llm.exact_dedup import EXACT_DUPLICATES_SQL, exact_duplicates
from cellpulse.llm.near_dedup import differing_slots, near_duplicates, slot_prints
from cellpulse.llm.tables import likely_among

SCHEMA = "doc_id long, text string, name string, row string, n int"


def documents(spark, rows):
    """Rows of (doc_id, text) with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(*row, None, "x", 1) for row in rows], SCHEMA)


def table_rows(spark, folder):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]


def exact_by_hand(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    ids = lambda text: [i for i in groups[text or ""] if i is not None]
    return sorted((i, max(ids(t), default=None), len(groups[t or ""]), hashlib.sha256((t or "").encode()).hexdigest()) for i, t in rows if i is not None)


ODD = [(1, "same words"), (2, "same words"), (2, "same words"), (3, None), (4, ""), (5, "Same words"), (6, "x" * 300), (7, "x" * 300), (8, "x" * 299), (9, "é" * 33), (10, "x" * 300 + "y")]


@pytest.mark.parametrize("block", [1, 7, 65_536])
def test_exact_duplicates_of_odd_rows(spark, block):
    got = exact_duplicates(documents(spark, ODD), block_chars=block).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == exact_by_hand(ODD)
    assert sorted(r.doc_id for r in got if r.kept) == [2, 4, 5, 7, 8, 9, 10]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_exact_duplicates_of_the_tables(spark, data_root, folder):
    rows = table_rows(spark, f"{data_root}/{folder}")
    got = exact_duplicates(spark.read.parquet(f"{data_root}/{folder}/documents.parquet"), block_chars=500).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got if r.doc_id is not None) == exact_by_hand(rows)
    assert sum(r.kept for r in got) == len({text or "" for _, text in rows})


def test_exact_duplicates_match_their_statement(spark, data_root):
    import duckdb

    path = f"{data_root}/sf0.01/documents.parquet"
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}')")
    got = exact_duplicates(spark.read.parquet(path))
    assert sorted(tuple(r) for r in got.collect()) == sorted(con.execute(EXACT_DUPLICATES_SQL).fetchall())


def shingles(text, size):
    words = (text or "").encode().lower().split()
    size = min(size, len(words))
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if size else set()


def near_by_hand(rows, size, percent):
    sets = [shingles(text, size) for _, text in rows]
    label = list(range(len(rows)))

    def top(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * min(len(a), len(b)) >= percent * max(len(a), len(b)) and 100 * len(a & b) >= percent * len(a | b):
                label[top(i)] = top(j)
    least = defaultdict(list)
    for i, (doc_id, _) in enumerate(rows):
        least[top(i)].append(doc_id)
    return sorted((doc_id, len(sets[i]), min(least[top(i)])) for i, (doc_id, _) in enumerate(rows))


def test_near_duplicates_of_odd_rows(spark):
    base = [f"w{i}" for i in range(100)]
    changed = lambda *places: " ".join("new" if i in places else word for i, word in enumerate(base))
    rows = [(1, changed()), (2, changed(50)), (3, changed(50, 51)), (4, changed(0)), (5, " ".join(base[:60])), (6, None), (7, ""), (8, " \n"), (9, "two words"), (10, "TWO\twords"), (11, "one"), (12, changed(*range(0, 100, 3))), (9, "two words")]
    got = near_duplicates(documents(spark, rows), shingle_words=4).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == near_by_hand(rows, 4, 80)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_near_duplicates_of_the_tables(spark, data_root, folder):
    rows = table_rows(spark, f"{data_root}/{folder}")
    got = near_duplicates(spark.read.parquet(f"{data_root}/{folder}/documents.parquet"), shingle_words=4).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == near_by_hand(rows, 4, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


@pytest.mark.parametrize("find", [exact_duplicates, near_duplicates])
def test_an_empty_table_has_no_duplicates(spark, find):
    assert find(documents(spark, [])).count() == 0


def test_a_null_id_costs_its_group_no_link(spark):
    text = " ".join(f"w{i}" for i in range(50))
    rows = [(None, text), (3, text), (2, text + " more"), (9, text + " more"), (None, "alone here")]
    got = near_duplicates(documents(spark, rows), shingle_words=4).collect()
    assert sorted((str(r.doc_id), str(r.component_id), r.kept) for r in got) == [("2", "2", True), ("3", "2", False), ("9", "2", False), ("None", "2", False), ("None", "None", True)]


@pytest.mark.parametrize("most_bits", [1 << 10, 1 << 28])
def test_the_key_filter_loses_no_wanted_row(spark, most_bits):
    rows = spark.range(20_000).selectExpr("id", "xxhash64(id) AS hash")
    wanted = rows.where("id % 10 = 0").selectExpr("hash AS key")
    kept = likely_among(rows, "hash", wanted, most_bits)
    assert kept.columns == ["id", "hash"] and kept.where("id % 10 = 0").count() == 2000
    assert most_bits == 1 << 10 or kept.count() < 6000


def test_differing_slots_are_counted(spark):
    draw = np.random.default_rng(2)
    signatures = draw.random((20, 1024))
    for i in range(1, 20):
        signatures[i, 50 * i :] = signatures[0, 50 * i :]
    rows = [(i, slot_prints(signatures[0]).tolist(), slot_prints(signatures[i]).tolist()) for i in range(20)]
    got = spark.createDataFrame(rows, "i int, a array<long>, b array<long>").select("i", differing_slots(F.col("a"), F.col("b")).alias("n")).collect()
    assert all(0.95 * 50 * r.i <= r.n <= 50 * r.i for r in got)
