"""Typed loading: the schema is checked before rows are read, extras pass through."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketframe.sources.tables import TABLE_SCHEMAS, check_schema, conform, read_table


def test_declared_columns_are_cast_and_extras_kept(spark):
    # Made-up rows: int ids, double prices and an extra column.
    df = spark.createDataFrame([(1, 2, 10.5, "x")],
                               "script_id int, co_code int, latest_price double, note string")
    for field in TABLE_SCHEMAS["listings"].fields:
        if field.name not in df.columns:
            df = df.withColumn(field.name, F.lit(None).cast(field.dataType))
    out = conform(df, "listings")
    assert out.schema["script_id"].dataType.typeName() == "long"
    assert out.schema["latest_price"].dataType.simpleString() == "decimal(18,6)"
    assert out.columns[-1] == "note"


def test_missing_or_mistyped_columns_fail_before_reading(spark):
    df = spark.createDataFrame([("a", True)], "request_id string, ts boolean")
    with pytest.raises(ValueError) as err:
        check_schema("view_events", df.schema)
    text = str(err.value)
    assert "column request_id is string" in text and "missing column user_id" in text


def test_every_table_reads_with_its_schema(spark, small_dir):
    for name in TABLE_SCHEMAS:
        df = read_table(spark, small_dir, name)
        assert [f.name for f in df.schema.fields][:len(TABLE_SCHEMAS[name].fields)] == \
            TABLE_SCHEMAS[name].names
