"""Reports on landed files, computed from a DataFrame of numbered lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat_ws,
    conv,
    count,
    count_distinct,
    explode,
    inline,
    octet_length,
    reverse,
    sequence,
    sha2,
    struct,
    substring,
    timestamp_seconds,
    xxhash64,
)

from pingtrail.functions.instants import HOUR, period_index, seconds_between
from pingtrail.functions.json_lines import with_field_types
from pingtrail.operators.joins import join_lookup
from pingtrail.operators.ranks import with_row_number
from pingtrail.sources.scratch import materialize


def compute_field_usage(lines: DataFrame) -> DataFrame:
    """Compute the line count and earliest landing time per file, top-level field name and JSON type.

    A file has few distinct line schemas, so lines are aggregated by schema before the fields are exploded.
    """
    schema_counts = (
        with_field_types(lines)
        .groupBy("source_file", "fields")
        .agg(count("*").alias("n_lines"), F.min("landed_at").alias("first_landed_at"))
    )
    reversed_fields = reverse("fields")

    def is_last_occurrence(field: Column, index: Column) -> Column:
        return (
            array_position(reversed_fields["field_name"], field["field_name"])
            == index + 1
        )

    return (
        schema_counts.select("*", inline(F.filter(reversed_fields, is_last_occurrence)))
        .groupBy("source_file", "field_name", "json_type")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.min("first_landed_at").alias("first_landed_at"),
        )
    )


def compute_hourly_throughput(lines: DataFrame) -> DataFrame:
    """Count files, lines and bytes per UTC hour from the first landing to the last, with zeros for idle hours."""
    stats = lines.groupBy(period_index("landed_at", HOUR).alias("busy_hour")).agg(
        count_distinct("source_file").alias("n_files"),
        count("*").alias("n_lines"),
        F.sum(octet_length("raw_line").cast("long") + 1).alias("n_bytes"),
    )
    bounds = lines.agg(
        F.min("landed_at").alias("first"), F.max("landed_at").alias("last")
    )
    hours = bounds.select(
        explode(
            sequence(period_index("first", HOUR), period_index("last", HOUR))
        ).alias("hour")
    )
    return (
        hours.join(stats, col("hour") == col("busy_hour"), "left")
        .select(
            timestamp_seconds(col("hour") * HOUR).alias("hour_start"),
            "n_files",
            "n_lines",
            "n_bytes",
        )
        .fillna(0)
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Find files with the same lines, in the same order, as a file that landed earlier.

    A cheap sum of line hashes rules out files with a unique signature without shuffling the lines.
    Only the remaining candidates are sorted and fingerprinted with SHA-256.
    """
    hash_sum = F.sum(xxhash64("raw_line").cast("decimal(28)"))
    signature = struct(count("*").alias("n_lines"), hash_sum.alias("hashes")).alias(
        "signature"
    )
    files = materialize(
        lines.groupBy("source_file").agg(
            F.min("landed_at").alias("landed_at"), signature
        )
    )
    duplicate_signatures = files.groupBy("signature").count().filter(col("count") > 1)
    candidates = materialize(
        join_lookup(
            files, duplicate_signatures, ["signature"], ["source_file"], "left_semi"
        )
    )

    candidate_lines = join_lookup(
        lines,
        candidates.select("source_file"),
        ["source_file"],
        ["line_no"],
        "left_semi",
    )
    fingerprinted = materialize(
        candidates.join(_compute_file_fingerprints(candidate_lines), "source_file")
    )
    originals = fingerprinted.groupBy("fingerprint").agg(
        F.min(struct("landed_at", "source_file")).alias("original")
    )
    return (
        join_lookup(fingerprinted, originals, ["fingerprint"], ["source_file"], "inner")
        .filter(col("source_file") != col("original.source_file"))
        .select(
            "source_file",
            col("original.source_file").alias("original_file"),
            "signature.n_lines",
            seconds_between("original.landed_at", "landed_at").alias("delay_seconds"),
        )
    )


def _compute_file_fingerprints(lines: DataFrame) -> DataFrame:
    """Fingerprint each file by summing 240 bits of each (position, line) digest, so no task needs the whole file."""
    digests = lines.select(
        "source_file", "line_no", sha2("raw_line", 256).alias("digest")
    )
    numbered = with_row_number(digests, ["source_file"], "line_no", "position")
    rehashed = numbered.select(
        "source_file", sha2(concat_ws(":", "position", "digest"), 256).alias("digest")
    )
    chunks = (
        conv(substring("digest", start, 15), 16, 10).cast("decimal(28)")
        for start in (1, 16, 31, 46)
    )
    return rehashed.groupBy("source_file").agg(
        array(*map(F.sum, chunks)).alias("fingerprint")
    )
