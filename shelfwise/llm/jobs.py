"""Jobs that apply the corpus operators to stored tables.

Each takes (spark, base_dir), where base_dir holds ``documents.parquet``,
``labels.parquet``, ``embeddings.parquet`` and ``conversations.parquet``, and works on
all rows and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import (byte_bpe, divergence, infill, licenses, mixing, passage_graph, quality,
                           secret_tags, simhash, source_audit, suffix_dedup, topk_search)
from shelfwise.sources.tables import read_table

# One in so many vectors is a query of the vector search.
QUERY_EVERY = 20
VOCABULARY = "byte_bpe_multi_50k.tiktoken"


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    vectors = read_table(spark, base_dir, "embeddings").select(
        F.col("vec_id").alias("id"), topk_search.integer_weights(F.col("embedding")).alias("weights"))
    return topk_search.top_k(vectors, vectors.where(F.col("id") % QUERY_EVERY == 0)) \
        .select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
                        .alias("fingerprint"), "component_id")


def balanced_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents replicated so that small sources weigh more, in random order."""
    docs = read_table(spark, base_dir, "documents")
    return mixing.mix(docs, mixing.even_weights(docs))


def quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, distance from the language and verdict of every document."""
    return divergence.judge(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "character_distance", "word_distance")


def license_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases and notices of every document, summed up."""
    found = licenses.scan(read_table(spark, base_dir, "documents"))
    labels = F.transform("places", lambda p: p["label"])
    noticed = F.transform("notices", lambda n: n["label"])
    words = F.transform("places", lambda p: p["word"])

    def listed(names: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(names)), ",")

    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
        listed(labels).alias("base_labels"), listed(F.concat(labels, noticed)).alias("labels"),
        F.when(F.size("places") > 0, F.lit(1.0)).otherwise(F.coalesce(
            F.array_max(F.transform("notices", lambda n: n["share"])), F.lit(0.0))).alias("score"))


def secrets_found(spark: SparkSession, base_dir: str) -> DataFrame:
    """The secrets of every document: counts of each pattern and all spans."""
    docs = read_table(spark, base_dir, "documents")
    found = secret_tags.secret_spans(docs, secret_tags.train(docs))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    known = F.filter("spans", lambda s: s["kind"] != secret_tags.KINDS[-1])
    return found.select("doc_id", count("assign").alias("n_assign"),
                        count("access").alias("n_access"), count("hex").alias("n_hex"),
                        _sha256(joined(known)).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels that aren't held out."""
    docs = read_table(spark, base_dir, "documents")
    model = quality.train(docs, read_table(spark, base_dir, "labels"))
    return quality.score(docs, model).select(
        "doc_id", quality.is_held_out().alias("held_out"), "score",
        (F.col("score") >= quality.KEEP_FROM).cast("int").alias("predicted"))


def token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """The length and digest of every document's token ids, and of the text they decode to."""
    vocabulary = byte_bpe.read_vocabulary(vocabulary_path())
    encoded = byte_bpe.encode(read_table(spark, base_dir, "documents"), vocabulary)
    return byte_bpe.decode(encoded, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the long passages that stand elsewhere too."""
    kept = suffix_dedup.remove_repeats(read_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))


def without_known_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the long passages of earlier documents."""
    kept = passage_graph.remove_known_passages(read_table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", _sha256(F.col("kept")).alias("kept_sha256"))


def source_distances(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set each apart."""
    return source_audit.audit(read_table(spark, base_dir, "documents"))


SOURCE_DISTANCES_SQL = r"""
WITH docs AS (
  SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
         coalesce(text, '') AS text
  FROM documents),
terms AS (
  SELECT doc, lang, source, translate(unnest(regexp_extract_all(
           text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
           'abcdefghijklmnopqrstuvwxyz') AS term
  FROM docs),
kept AS (
  SELECT lang, term, count(*)::HUGEINT AS n FROM terms GROUP BY ALL HAVING count(DISTINCT doc) >= 3),
groups AS (SELECT DISTINCT lang, source FROM docs),
counts AS (
  SELECT lang, source, term, count(t.doc)::HUGEINT AS n
  FROM groups JOIN kept USING (lang) LEFT JOIN terms t USING (lang, source, term) GROUP BY ALL),
shares AS (
  SELECT lang, source, term, n, 1 + 1000000000 * (n + 1) // (
           sum(n) OVER (PARTITION BY lang, source) + count(*) OVER (PARTITION BY lang, source)) AS p
  FROM counts),
language AS (
  SELECT lang, term, 1 + 1000000000 * (n + 1) // (
           sum(n) OVER (PARTITION BY lang) + count(*) OVER (PARTITION BY lang)) AS q
  FROM kept),
pairs AS (
  SELECT a.lang, a.source, b.source AS item,
         coalesce(sum((x.p - y.p) * (x.p - y.p) // y.p), 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
  LEFT JOIN shares x ON x.lang = a.lang AND x.source = a.source
  LEFT JOIN shares y ON y.lang = b.lang AND y.source = b.source AND y.term = x.term
  WHERE x.term IS NULL OR y.term IS NOT NULL GROUP BY ALL),
found AS (
  SELECT lang, source, 'pair' AS part, item, value FROM pairs
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // q
  FROM shares JOIN language USING (lang, term) WHERE n > 0 AND p > q)
SELECT lang, source, part, item, value::BIGINT AS value, row_number() OVER (
         PARTITION BY lang, source, part ORDER BY value DESC, item)::INT AS rank
FROM found QUALIFY part = 'pair' OR rank <= 200
"""


def infill_forms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document made ready for fill-in-the-middle training, and restored from that."""
    made = infill.transform(read_table(spark, base_dir, "documents"))
    return made.select("doc_id", F.col("n_units").alias("n"), "form", "prefix_chars",
                       "middle_chars", _sha256(F.col("output")).alias("output_sha256"),
                       _sha256(infill.restore(F.col("output"), F.col("form")))
                       .alias("restored_sha256"))
