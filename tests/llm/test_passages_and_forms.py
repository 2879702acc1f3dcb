"""Passage removal, source distances and fill-in-the-middle against plain versions of each.

All texts are made up for the tests.
"""

import hashlib
import os
import random
import re

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import infill, jobs, passage_graph, source_audit
from shelfwise.llm.batches import BATCH_ROWS

SCHEMA = "doc_id long, text string, lang string, source string, row string, n long, anchor int"
WORDS = "river stone cloud amber quiet lantern meadow copper Window harvest silver thread été".split()


def with_clashing_columns(spark, rows):
    """Documents that also have columns named like the operators' own."""
    return spark.createDataFrame([(*row, "r", 1, 2) for row in rows], SCHEMA)


@pytest.fixture
def batch_rows(spark, request):
    usual = spark.conf.get(BATCH_ROWS, "10000")
    spark.conf.set(BATCH_ROWS, str(request.param))
    yield
    spark.conf.set(BATCH_ROWS, usual)


def without_known(rows, length):
    """(doc_id, words, removed, kept) by comparing every run of words with all others."""
    first = {}
    order = [(-1 if d is None else d, (t or "").split()) for d, t in rows]
    for doc, words in order:
        for i in range(len(words) - length + 1):
            run = tuple(words[i:i + length])
            first[run] = min(doc, first.get(run, doc))
    for (doc, words), (doc_id, _) in zip(order, rows):
        gone = set()
        for i in range(len(words) - length + 1):
            if first[tuple(words[i:i + length])] < doc:
                gone.update(range(i, i + length))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        yield doc_id, len(words), len(gone), kept


@pytest.mark.parametrize("batch_rows", [3, 512], indirect=True)
def test_passages_of_earlier_documents_are_removed(spark, batch_rows):
    rng = random.Random(7)
    parts = [" ".join(rng.choice("ab") for _ in range(rng.randrange(1, 40))) for _ in range(12)]
    texts = [" ".join(rng.choice(parts) for _ in range(rng.randrange(7))) for _ in range(80)]
    texts += [None, "", " \n\t", "a " * 700, texts[5], texts[5]]
    # One passage in most texts, with other words around it.
    texts += [f"{i} {i} {parts[0]} {parts[1]} c d e f g h {i}\n{i}" for i in range(60)]
    rows = [(rng.randrange(10 ** 6), t) for t in texts] + [(None, texts[6]), (None, texts[7])]
    rows += [rows[3], rows[4], (rows[8][0], texts[9])]  # repeated rows, and one id with two texts
    docs = with_clashing_columns(spark, [(d, t, "en", "s") for d, t in rows])
    found = passage_graph.remove_known_passages(docs, 12, 4).collect()
    assert sorted([tuple(r)[:4] for r in found], key=str) == sorted(without_known(rows, 12), key=str)
    words = {}
    for doc_id, text in rows:
        words.setdefault(doc_id, []).append((text or "").split())
    for row in found:
        for p in row["passages"]:
            run = p["end"] - p["start"]
            there = [w[p["source_start"]:p["source_start"] + run] for w in words[p["source"]]]
            assert any(w[p["start"]:p["end"]] in there for w in words[row["doc_id"]])


def test_passage_removal_of_no_rows(spark):
    assert passage_graph.remove_known_passages(with_clashing_columns(spark, []).limit(0)).count() == 0


@pytest.mark.parametrize("unit", ["character", "word", "line"])
def test_cuts_fall_between_units(unit):
    rng = random.Random(2)
    text = "".join(rng.choice(["é", "a", " ", "\n", "word ", "日本", "\t"]) for _ in range(3000))
    pattern = {"character": r"(?s).", "word": r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*",
               "line": r"[^\n]*\n|[^\n]+$"}[unit]
    ends = [0, *(m.end() for m in re.finditer(pattern, text))]
    tree = infill.BlockTree(text.encode(), unit)
    assert tree.n_units == len(ends) - 1 and tree.n_characters == len(text)
    for units, end in enumerate(ends):
        assert tree.after(units) == (len(text[:end].encode()), end)


def formed(doc_id, text):
    """Form, cuts and output of a document, straight from the definition."""
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, other, third, fourth = (int(digest[8 * i:8 * i + 8], 16) for i in range(4))
    text = text or ""
    if not text or re.search("<[PSM]>", text) or third % 100 >= 90:
        return len(text), "plain", None, None, text
    a, b = sorted((one % (len(text) + 1), other % (len(text) + 1)))
    if fourth % 100 < 20:
        return len(text), "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return len(text), "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_infill_forms_match_the_definition_and_restore(spark):
    rng = random.Random(4)
    signs = ["<", "P", "S", ">", "é", "😀", "\n", "word "]
    texts = ["".join(rng.choice(signs) for _ in range(rng.randrange(1, 90))) for _ in range(300)]
    texts += [None, "", "x", "a <M> b", "long é " * 40000]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    docs = with_clashing_columns(spark, [(d, t, None, None) for d, t in rows])
    made = infill.transform(docs)
    made = made.withColumn("restored", infill.restore(F.col("output"), F.col("form"))).collect()
    assert sorted([tuple(r) for r in made], key=str) == sorted(
        [(d, *formed(d, t), t or "") for d, t in rows], key=str)
    assert {r["form"] for r in made} == {"plain", "psm", "spm"}
    assert infill.transform(docs.limit(0)).count() == 0


def sql_rows(tables, sql):
    con = duckdb.connect()
    for name, path in tables.items():
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchall()


def test_source_distances_match_sql(spark, table_dir):
    got = [tuple(r) for r in jobs.source_distances(spark, table_dir).collect()]
    path = os.path.join(table_dir, "documents.parquet")
    assert sorted(got) == sorted(sql_rows({"documents": path}, jobs.SOURCE_DISTANCES_SQL))


def test_source_distances_of_odd_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(source_audit, "BLOCK_COUNTS", 8)  # several blocks for a few terms
    rng = random.Random(9)
    rows = [(i, " ".join(rng.choice(WORDS) for _ in range(rng.randrange(30))), rng.choice("xyz"),
             rng.choice("abcd")) for i in range(80)]
    rows += [(90, None, None, None), (91, "", None, "b"), (92, "123 !", "q", "a"), rows[0], rows[0],
             (93, None, "x", "without words"), (94, "ÉTÉ Été été", "y", "a")]
    docs = with_clashing_columns(spark, rows)
    docs.write.parquet(str(tmp_path / "docs"))
    want = sql_rows({"documents": tmp_path / "docs" / "*.parquet"}, jobs.SOURCE_DISTANCES_SQL)
    assert sorted(tuple(r) for r in source_audit.audit(docs).collect()) == sorted(want)
    assert source_audit.audit(docs.limit(0)).count() == 0


def test_shares_are_exact_for_large_counts():
    counts = np.array([0, 1, 10 ** 12, 3 * 10 ** 14])
    total = 7 * 10 ** 14 + 3
    assert source_audit.share(counts, total).tolist() == [
        1 + 10 ** 9 * (int(c) + 1) // total for c in counts]


def test_equal_subtrees_are_one_node():
    counts = np.array([[1, 0, 0, 0, 1, 0, 0, 0], [1, 0, 0, 0, 0, 0, 0, 0]])
    forest = source_audit.Forest(counts)
    assert [len(low) for _, low, _ in forest.levels] == [2, 2, 2]
    other, mine, theirs, times = forest.compare(0, np.array([1]))
    assert sorted(zip(mine, theirs, times)) == [(0, 0, 6), (1, 0, 1), (1, 1, 1)]
