"""Tests that a large backlog is read once, in tasks of bounded size. Pings and field names are synthetic."""

import json
from dataclasses import replace

import pytest
from pyspark.sql.functions import concat, concat_ws, lit, sha2, spark_partition_id

from pingtrail.settings import override_conf
from pingtrail.streaming.cleaning import cleaning_stage
from pingtrail.streaming.ingestion import ingestion_stage, get_known_fields_table
from tests.builders import land_file
from tests.comparison import rows


def ingest_and_count_lines_read(env):
    """Run ingestion and return the total number of lines read from the landed files."""
    stage = ingestion_stage(env)
    lines_read = env.spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            lines_read.add(batch.num_rows)
            yield batch

    replace(
        stage,
        handle=lambda df, label: stage.handle(
            df.mapInArrow(count_rows, df.schema), label
        ),
    ).run()
    return lines_read.value


def get_known_field_names(env):
    return {name for name, _ in rows(get_known_fields_table(env).read())}


def test_discovers_new_field_names_without_rereading_files(env):
    batches = [
        [{"a": 1, "b": 2}, {"c": 1}, {}, {"": 1}],
        [{"a": 1}, {'é,"\0': 1, "b": 1}, {"d": {"inner": 1}}],
    ]
    for i, records in enumerate(batches):
        land_file(env, f"{i}.json", *map(json.dumps, records), '{"broken": ')
        assert ingest_and_count_lines_read(env) == len(records) + 1
    assert get_known_field_names(env) == {"a", "b", "c", "", 'é,"\0', "d"}


@pytest.mark.parametrize(
    "names",
    [
        [f"n{i}" for i in range(300)],
        [f"n{i}" for i in range(5000)] + [f"n{i % 150}" for i in range(20_000)],
        ["short", "long" * 1000],
    ],
    ids=["more_than_reported", "more_than_tracked", "too_long"],
)
def test_discovers_all_field_names_when_write_metrics_are_incomplete(env, names):
    land_file(env, "1.json", *(json.dumps({name: 1}) for name in names))
    ingestion_stage(env).run()
    assert get_known_field_names(env) == set(names)


def test_cleaning_splits_large_write_into_multiple_tasks_regardless_of_core_count(
    spark, env
):
    truck_id = concat(
        *(sha2(concat_ws(" ", "id", lit(part)), 512) for part in range(2))
    )
    nulls_df = spark.range(160_000).withColumns(
        {field.name: lit(None).cast(field.dataType) for field in env.raw.schema}
    )
    env.raw.append(nulls_df.withColumn("truck_id", truck_id))

    def count_tasks(raw_df, label):
        return {"n_tasks": raw_df.select(spark_partition_id()).distinct().count()}

    with override_conf(spark, {"spark.sql.files.minPartitionNum": "1"}):
        assert (
            replace(cleaning_stage(env), handle=count_tasks).run().counts["n_tasks"] > 1
        )
