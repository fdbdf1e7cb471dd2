"""Declared schemas of the inputs and of the report outputs."""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.DecimalType(38, 0)

LOSS_SCHEMA = T.StructType(
    [
        T.StructField("PeriodId", T.LongType()),
        T.StructField("EventId", T.LongType()),
        T.StructField("EventDate", T.TimestampType()),
        T.StructField("LossDate", T.TimestampType()),
        T.StructField("Loss", T.DoubleType()),
        T.StructField("Region", T.StringType()),
        T.StructField("Peril", T.StringType()),
        T.StructField("Weight", T.DoubleType()),
        T.StructField("LobId", T.LongType()),
        T.StructField("LobName", T.StringType()),
        T.StructField("LocationName", T.StringType()),
        T.StructField("LocationId", T.LongType()),
    ]
)

# Columns a loss table must have; LocationId is optional.
LOSS_REQUIRED = [f.name for f in LOSS_SCHEMA.fields if f.name != "LocationId"]

COVERAGE_COLUMNS = {
    1: ("EQCV1VAL", "EQCV2VAL", "EQCV3VAL"),
    2: ("WSCV1VAL", "WSCV2VAL", "WSCV3VAL"),
}

LOCATION_SCHEMA = T.StructType(
    [
        T.StructField("LOCNUM", T.LongType()),
        T.StructField("ACCNTNUM", T.StringType()),
        T.StructField("LOCNAME", T.StringType()),
        T.StructField("CNTRYCODE", T.StringType()),
        T.StructField("POSTALCODE", T.StringType()),
        T.StructField("LATITUDE", T.DoubleType()),
        T.StructField("LONGITUDE", T.DoubleType()),
        T.StructField("BLDGCLASS", T.StringType()),
        T.StructField("OCCTYPE", T.IntegerType()),
        T.StructField("YEARBUILT", T.IntegerType()),
        T.StructField("NUMSTORIES", T.IntegerType()),
    ]
    + [T.StructField(c, T.DoubleType()) for p in (1, 2) for c in COVERAGE_COLUMNS[p]]
)

LOCATION_REQUIRED = ["LOCNUM", *COVERAGE_COLUMNS[1], *COVERAGE_COLUMNS[2]]

# Event losses delivered by an outside system, headerless, in this column order.
EXTERNAL_EVENT_SCHEMA = T.StructType(
    [
        T.StructField("LobName", T.StringType()),
        T.StructField("LobId", T.LongType()),
        T.StructField("EventId", T.LongType()),
        T.StructField("PeriodId", T.LongType()),
        T.StructField("Weight", T.DoubleType()),
        T.StructField("EventDate", T.TimestampType()),
        T.StructField("LossDate", T.TimestampType()),
        T.StructField("Region", T.StringType()),
        T.StructField("Peril", T.StringType()),
        T.StructField("Loss", T.DoubleType()),
    ]
)

LOAD_COLUMNS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
        T.StructField("data_type", T.StringType()),
        T.StructField("is_foreign_key", T.BooleanType()),
        T.StructField("is_nullable", T.BooleanType()),
    ]
)

# Period loss table key columns (the nine-key rollup), in output order.
PLT_KEYS = ["PeriodId", "EventId", "EventDate", "LossDate", "Region", "Peril", "Weight", "LobId", "LobName"]
PLT_PORTFOLIO_KEYS = PLT_KEYS[:7]
