"""Typed table loading and writing.

Each table has a declared schema of required columns.  Loading checks the
file's schema against it before any row is read, casts every declared column
to its declared type, and passes extra columns through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEC = T.DecimalType(18, 6)
TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "listings": _schema(
        ("script_id", T.LongType()), ("co_code", T.LongType()),
        ("companyname", T.StringType()), ("companyshortname", T.StringType()),
        ("exchange", T.StringType()), ("company_size", T.StringType()),
        ("sector", T.StringType()), ("sectorname", T.StringType()), ("sectorcode", T.StringType()),
        ("latest_price", DEC), ("changed_percentage", DEC), ("price_difference", DEC),
        ("market_cap", DEC), ("volume", T.LongType()), ("volume_moving_average", DEC),
        ("alltime_high", DEC), ("alltime_high_date", TS), ("alltime_low", DEC),
        ("alltime_low_date", TS), ("updated_at", TS)),
    "sector_averages": _schema(
        ("sectorcode", T.IntegerType()), ("sectorname", T.StringType()),
        ("dma10", DEC), ("dma20", DEC), ("dma50", DEC), ("dma100", DEC), ("dma200", DEC),
        ("current_value", DEC), ("trend", T.StringType())),
    "holdings": _schema(
        ("co_code", T.LongType()), ("Investor", T.StringType()), ("InvestorType", T.StringType()),
        ("InvestorCategory", T.StringType()), ("Shares", T.LongType()),
        ("PortfolioValueInCr", DEC)),
    "statements": _schema(
        ("co_code", T.LongType()), ("basis", T.StringType()), ("year", T.IntegerType()),
        ("section", T.StringType()), ("value", DEC)),
    "ratios": _schema(
        ("co_code", T.LongType()), ("yearend", T.IntegerType()),
        *[(c, DEC) for c in ("pe", "pbv", "pricetosalesratio", "pegratio", "debt_equity",
                             "interestcover", "roe", "roce", "roa", "netprofitmargin_perc",
                             "operatingmargin_perc")]),
    "shareholding": _schema(
        ("co_code", T.LongType()), ("yearandmonth", T.IntegerType()),
        *[(c, DEC) for c in ("promoters", "dii", "fii", "public")]),
    "technicals": _schema(
        ("script_id", T.LongType()),
        *[(c, DEC) for c in ("alltime_high", "alltime_low", "high_52_week", "low_52_week")],
        ("result_json", T.StringType())),
    "indicators": _schema(
        ("id", T.LongType()), ("indicator", T.StringType()), ("indicator_type", T.StringType()),
        ("indicator_description", T.StringType())),
    "scanners": _schema(("scanner_id", T.LongType()), ("scanner_name", T.StringType())),
    "company_analysis": _schema(("co_code", T.LongType()), ("analysis_json", T.StringType())),
    "app_users": _schema(
        ("id", T.LongType()), ("email", T.StringType()), ("phone_number", T.StringType()),
        ("first_name", T.StringType()), ("last_name", T.StringType()),
        ("provider", T.StringType()), ("provider_user_id", T.StringType()),
        ("analysis_views", T.LongType()), ("jwt_iat", TS), ("jwt_exp", TS),
        ("created_at", TS), ("updated_at", TS), ("is_blocked", T.BooleanType()),
        ("is_deleted", T.BooleanType())),
    "subscriptions": _schema(
        ("user_id", T.LongType()), ("plan_id", T.LongType()), ("plan_type", T.StringType()),
        ("payment_id", T.StringType()), ("start_date", T.DateType()), ("end_date", T.DateType()),
        ("created_at", TS), ("is_active", T.BooleanType())),
    "plans": _schema(
        ("id", T.LongType()), ("plan_name", T.StringType()), ("product_id", T.StringType()),
        ("device_type", T.StringType()), ("features", T.StringType()),
        ("duration_days", T.IntegerType()), ("original_price", DEC), ("discount_percent", DEC),
        ("price_before_tax", DEC), ("gst_percent", DEC), ("gst_amount", DEC),
        ("final_price", DEC), ("is_trial", T.BooleanType()), ("is_active", T.BooleanType()),
        ("created_at", TS), ("updated_at", TS)),
    "promo_codes": _schema(
        ("promocode", T.StringType()), ("status", T.StringType()),
        ("applicable_plan", T.StringType()), ("promocode_type", T.StringType()),
        ("promocode_value", DEC), ("valid_from", TS), ("valid_to", TS)),
    "view_events": _schema(
        ("request_id", T.LongType()), ("ts", TS), ("received_at", TS), ("user_id", T.LongType()),
        ("script_id", T.LongType()), ("platform", T.StringType()), ("appversion", T.StringType())),
    "api_requests": _schema(
        ("request_id", T.LongType()), ("ts", TS), ("received_at", TS), ("user_id", T.LongType()),
        ("endpoint", T.StringType()), ("watchlist_id", T.LongType()),
        ("watchlist_name", T.StringType()), ("new_name", T.StringType()),
        ("script_id", T.LongType()), ("script_ids", T.ArrayType(T.LongType())),
        ("body_user_id", T.LongType()), ("scanner_id", T.LongType()),
        ("email", T.StringType()), ("phone_number", T.StringType()),
        ("first_name", T.StringType()), ("last_name", T.StringType()),
        ("platform", T.StringType()), ("appversion", T.StringType()),
        ("provider_user_id", T.StringType()), ("otp", T.StringType()),
        ("plan_id", T.LongType()), ("promocode", T.StringType()),
        ("device_type", T.StringType()), ("plan_type", T.StringType()),
        ("order_id", T.StringType()), ("payment_id", T.StringType()),
        ("signature", T.StringType()), ("receipt", T.StringType()),
        ("contact", T.StringType()), ("amount", T.DoubleType())),
}

# Type families that may be cast into one another when a file's physical type
# differs from the declared one (for example int32 ids or a wider decimal).
_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.DecimalType,
            T.FloatType, T.DoubleType)
_TIME = (T.TimestampType, T.TimestampNTZType, T.DateType)


def _castable(found: T.DataType, declared: T.DataType) -> bool:
    if type(found) is type(declared):
        if isinstance(declared, T.ArrayType):
            return _castable(found.elementType, declared.elementType)
        return True
    if isinstance(declared, _NUMERIC) and isinstance(found, _NUMERIC):
        return True
    if isinstance(declared, _TIME) and isinstance(found, _TIME):
        return True
    return isinstance(found, T.NullType)


def check_schema(name: str, found: T.StructType, declared: T.StructType | None = None) -> None:
    """Raise ``ValueError`` when a declared column is missing or has an incompatible type."""
    declared = declared or TABLE_SCHEMAS[name]
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
        elif not _castable(have[field.name], field.dataType):
            problems.append(f"column {field.name} is {have[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise ValueError(f"table {name}: " + "; ".join(problems))


def conform(df: DataFrame, name: str, declared: T.StructType | None = None) -> DataFrame:
    """Cast declared columns to their declared types, keeping extra columns after them."""
    declared = declared or TABLE_SCHEMAS[name]
    check_schema(name, df.schema, declared)
    names = {f.name for f in declared.fields}
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in declared.fields]
    cols += [F.col(c) for c in df.columns if c not in names]
    return df.select(*cols)


def table_path(location: str, name: str, fmt: str = "parquet") -> str:
    """Path of table ``name`` stored as one ``<name>.<fmt>`` entry under ``location``."""
    return f"{location.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, location: str, name: str, fmt: str = "parquet",
               options: dict[str, str] | None = None) -> DataFrame:
    """Read table ``name`` under ``location`` and conform it to its declared schema.

    The schema check uses only file metadata, so a wrong file fails before any
    row is read.  ``fmt="jdbc"`` reads ``name`` as a database table with the
    given connection ``options`` (``url``, ``user``...).
    """
    if fmt == "jdbc":
        df = spark.read.format("jdbc").options(**(options or {})).option("dbtable", name).load()
    else:
        df = spark.read.format(fmt).options(**(options or {})).load(table_path(location, name, fmt))
    return conform(df, name) if name in TABLE_SCHEMAS else df


def read_tables(spark: SparkSession, location: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, location, n) for n in names]


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None, fmt: str = "parquet", compression: str | None = None) -> None:
    """Write ``df`` to ``path``.  Snapshots go to a new path; logs use ``mode='append'``."""
    writer = df.write.mode(mode).format(fmt)
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def completed(spark: SparkSession, path: str) -> bool:
    """Whether a finished write (its ``_SUCCESS`` marker) is already at ``path``."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def finished_writes(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching ``pattern`` (with ``*``) that hold a finished write."""
    jvm = spark.sparkContext._jvm
    markers = jvm.org.apache.hadoop.fs.Path(f"{pattern.rstrip('/')}/_SUCCESS")
    fs = markers.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [str(found.getPath().getParent()) for found in fs.globStatus(markers) or []]


def write_once(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` to ``path`` unless a finished write is already there.

    Stream sinks write one folder per micro-batch.  A micro-batch replayed
    after a failure produces the same rows, so when its folder is complete it
    is left as it is; when an earlier attempt died before committing, only its
    hidden temporary files are there and the rows are appended beside them.
    Nothing is deleted.
    """
    if not completed(df.sparkSession, path):
        write_table(df, path, mode="append", partition_by=partition_by)


def distinct_requests(df: DataFrame, key: str = "request_id") -> DataFrame:
    """Count redelivered copies once: rows sharing ``key`` are identical copies.

    Copies agree on their endpoint too.  With it among the grouping keys, a later filter on the
    endpoint is pushed below this step and into the scan, so only the wanted requests are shuffled.
    """
    return df.dropDuplicates([key, "endpoint"] if "endpoint" in df.columns else [key])
