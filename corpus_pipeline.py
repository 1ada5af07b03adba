"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the dataset directory. Every stage except the
last returns only the ``documents`` columns. See ``pingtrail.llm`` for how null texts, duplicate rows, null ids and
empty tables are handled; each stage documents how this affects its output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, when

from pingtrail.llm import decontamination, language, lines, packing, simhash
from pingtrail.llm.queries import END_OF_DOCUMENT_ID, default_tokenizer, read_table
from pingtrail.session import build_session
from pingtrail.sources.folders import Folder
from pingtrail.sources.scratch import materialize, release_materialized, scratch_scope

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
# Above this fraction of contaminated words, a document is treated as a copy of the benchmark, not a quotation.
MAX_BENCHMARK_SHARE = 0.5
_SOURCE_METADATA_FILE = "_source"


def filter_by_language_confidence(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters or has an ambiguous language.

    The model is trained on the input's ``lang`` column. Null ``lang`` values are filled with the prediction.
    """
    predictions = language.identify_language(docs, language.fit_language_model(docs))
    confident_docs = predictions.filter(~col("ambiguous"))
    return confident_docs.withColumn("lang", coalesce("lang", "lang_pred")).select(
        *DOCUMENT_COLUMNS
    )


def drop_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each line only in the first document containing it. No rows are dropped, even if left with empty text."""
    return _update_char_counts(
        lines.dedup_lines(docs.select(*DOCUMENT_COLUMNS)), "n_dropped"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster. Exact duplicates share a cluster, as do all empty texts."""
    return simhash.drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, radius=3
    )


def drop_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop documents that mostly consist of them. Empty texts are kept."""
    cleaned = decontamination.decontaminate(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )
    return _update_char_counts(
        cleaned.filter(col("n_hit") <= MAX_BENCHMARK_SHARE * col("n_words")), "n_hit"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a 2,048-token sequence.

    An empty text yields a chunk with only the end-of-document id. Use ``packing.assemble_sequences`` to
    concatenate and pad the chunks.
    """
    chunks = packing.tokenize_and_chunk(docs, default_tokenizer(), END_OF_DOCUMENT_ID)
    return packing.assign_chunks_to_sequences(chunks).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", filter_by_language_confidence),
    ("line_dedup", drop_duplicate_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        result = materialize(stage(spark, docs, sf_dir))
        release_materialized(docs)
        docs = result
    return docs


def build(spark: SparkSession, sf_dir: str, output_dir: str) -> dict[str, DataFrame]:
    """Like :func:`run`, but save each stage's output to ``<output_dir>/<number>-<stage>`` and return all outputs.

    Outputs are committed atomically and completed stages are skipped, so a rerun resumes an interrupted job.
    The dataset must not change between runs. Raises ``ValueError`` if ``output_dir`` belongs to another dataset.
    """
    output = Folder.at(spark, output_dir).create()
    source_uri = Folder.at(spark, sf_dir).uri
    if not (output / _SOURCE_METADATA_FILE).exists():
        output.write_note(_SOURCE_METADATA_FILE, source_uri)
    if output.read_note(_SOURCE_METADATA_FILE) != source_uri:
        raise ValueError(f"{output_dir} holds the results of another data set")
    docs = read_table(spark, sf_dir, "documents")
    results = {}
    for number, (name, stage) in enumerate(STAGES, start=1):
        target_dir = output / f"{number}-{name}"
        if not target_dir.exists():
            staging_dir = output.temporary_child("_draft-")
            with scratch_scope():
                stage(spark, docs, sf_dir).write.parquet((staging_dir / "rows").path)
            (staging_dir / "rows").move_to(target_dir)
            staging_dir.remove()
        docs = results[name] = spark.read.parquet(target_dir.path)
    return results


def main(argv: list[str] | None = None) -> None:
    """Clean and pack a corpus, keeping each stage's result. A rerun skips the stages that are finished."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with the tables documents and benchmark"
    )
    parser.add_argument("--output", required=True, help="folder for the results")
    args = parser.parse_args(argv)
    for name, result in build(
        build_session("corpus pipeline"), args.data, args.output
    ).items():
        print(f"{name}: {result.count()} rows")


def _update_char_counts(docs: DataFrame, removed_count_col: str) -> DataFrame:
    """Recompute ``n_chars`` for rows that had text removed, and select the ``documents`` columns."""
    n_chars = when(col(removed_count_col) > 0, length("text")).otherwise(col("n_chars"))
    return docs.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


if __name__ == "__main__":
    main()
