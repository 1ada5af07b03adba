"""Predefined queries. Each applies one operator to a full table in a dataset and returns a per-row summary.

A dataset is a directory containing the Parquet tables ``documents``, ``labels``, ``benchmark``, ``pages`` and
``conversations``. Queries that can be expressed in SQL have a DuckDB equivalent in an adjacent constant.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    inline,
    length,
    lit,
    lower,
    lpad,
    octet_length,
    regexp_extract,
    sha2,
    size,
    struct,
    transform,
)

from pingtrail.llm import (
    decontamination,
    language,
    lines,
    packing,
    quality,
    simhash,
    substrings,
    urls,
)
from pingtrail.llm.documents import text_or_empty
from pingtrail.llm.pii import detector, examples, patterns
from pingtrail.sources.scratch import scratch_scope

# Manually curated URL allow/block list: (host, path prefix, verdict).
URL_LIST = (
    ("com", "/", urls.ALLOW),
    ("example.com", "/en/", urls.BLOCK),
    ("www.example.com", "/en/", urls.ALLOW),
    ("net", "/es/", urls.BLOCK),
    ("net", "/fr/", urls.BLOCK),
)
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the dataset directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer() -> str:
    """Return the path under ``TOKENIZER_DIR`` of the tokenizer used by the packing jobs."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def classify_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL list, falling back to mined rules when no entry matches.

    Rules are mined from pages that match the list, and from unmatched pages whose path references a labeled document.
    The latter are treated as blocked if the document is toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    entries = array(*(struct(*map(lit, entry)) for entry in URL_LIST))
    url_list_df = (
        spark.range(1, numPartitions=1)
        .select(inline(entries))
        .toDF("host", "path", "verdict")
    )
    doc_id = regexp_extract(urls.url_path(col("url")), "[0-9]+", 0).try_cast("long")
    is_bad = (col("quality") == 0) | (col("toxic") == 1)
    labels = (
        read_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.max(is_bad).alias("is_bad"))
    )
    examples = (
        pages.withColumn("doc_id", doc_id)
        .join(labels.hint("shuffle_hash"), "doc_id", "left")
        .join(urls.match_list(pages, url_list_df).hint("shuffle_hash"), "url", "left")
        .select(
            "url", coalesce(col("verdict") == urls.BLOCK, "is_bad").alias("blocked")
        )
    )
    return urls.filter_urls(pages, url_list_df, urls.mine_rules(examples)).drop("url")


def find_duplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document deduplication stats, keeping only the first occurrence of each 100-byte substring."""
    n_bytes = octet_length(text_or_empty()).cast("long")
    return substrings.find_duplicate_substrings(_read_texts(spark, data_dir)).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def detect_document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the IDs are held out of training to evaluate accuracy."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = language.identify_language(
        docs, language.fit_language_model(docs.filter(~is_holdout))
    )
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def find_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document deduplication stats, keeping each line of 10+ characters only in its first document."""
    deduplicated = lines.dedup_lines(_read_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


_ASCII_LOWER_SQL = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

DUPLICATE_LINES_SQL = rf"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
numbered AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split),
stripped AS (SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare FROM numbered),
judged AS (
    SELECT *, length(bare) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY {_ASCII_LOWER_SQL.format("bare")}) AS goes
    FROM stripped
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def find_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, or by a full match of a shorter benchmark item."""
    overlaps = decontamination.decontaminate(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


_WORDS_SQL = rf"""regexp_extract_all(
    {_ASCII_LOWER_SQL.format("coalesce(text, '')")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_OVERLAP_SQL = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id::VARCHAR AS item_id, {_WORDS_SQL} AS words, least(len(words), 10) AS width FROM benchmark),
windows AS (
    SELECT item_id, unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM items WHERE width > 0
),
passages AS (
    SELECT doc_id, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([words[i:i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS passage
    FROM (SELECT *, unnest((SELECT list(DISTINCT width) FROM items WHERE width > 0)) AS width FROM docs)
),
hit_words AS (
    SELECT doc_id, item_id, unnest(range(start, start + len(passage))) AS word
    FROM passages JOIN windows USING (passage)
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list(DISTINCT item_id)) AS item_ids
    FROM hit_words GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
"""


def detect_pii(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document, returning counts and a hash of the strict matches, plus all detected spans."""
    docs = _read_texts(spark, data_dir)
    with scratch_scope():
        model = detector.fit_detector(examples.generate_synthetic_examples(docs))
    base_spans = F.filter("pii_spans", lambda span: span["is_base"])

    def count_base_spans(kind: str) -> Column:
        return (
            size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return detector.redact(docs, model).select(
        "doc_id",
        *map(count_base_spans, patterns.BASE_KINDS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("pii_spans")).alias("spans"),
    )


def pack_document_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences, returning each chunk's position and token ID checksum."""
    chunks = packing.tokenize_and_chunk(
        _read_texts(spark, data_dir), default_tokenizer(), END_OF_DOCUMENT_ID
    )
    chunk_metadata = chunks.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.assign_chunks_to_sequences(chunk_metadata)


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and the minimum ID in its connected component.

    Documents are connected when their fingerprints are within a Hamming distance of 3.
    """
    groups = simhash.group_near_duplicates(_read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def classify_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the fixed rules and a model trained on ``labels``."""
    docs = _read_texts(spark, data_dir)
    scored_docs = quality.evaluate_quality(
        docs, quality.fit_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored_docs.select(
        "doc_id", *metric_columns, "base_failed", "kept", "quality_score"
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")
