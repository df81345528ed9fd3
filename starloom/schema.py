"""Column lists, warehouse schemas and the fixed business vocabularies.

The warehouse is a star: one trip fact table keyed to a calendar dimension
(one member per distinct timestamp), a Type 2 location dimension, and small
vendor, payment-type and rate-code dimensions, plus a ledger of finished
monthly periods.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Trip columns of a landed line, lower case, in landing order.
TRIP_COLUMNS = [
    "vendorid",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "ratecodeid",
    "store_and_fwd_flag",
    "pulocationid",
    "dolocationid",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
]

# Lineage columns: the landed file and the 0-based line number within it.
LINEAGE_COLUMNS = ["source_file", "source_row"]

RAW_TRIP_COLUMNS = TRIP_COLUMNS + LINEAGE_COLUMNS

# Derived per-trip metrics added by the preparation step.
METRIC_COLUMNS = ["trip_duration_minutes", "avg_speed_mph", "is_tipped"]

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

RAW_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("vendorid", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("ratecodeid", T.LongType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("pulocationid", T.IntegerType()),
        T.StructField("dolocationid", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("airport_fee", T.DoubleType()),
        T.StructField("cbd_congestion_fee", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("source_row", T.LongType()),
    ]
)

# Money columns that must not be negative (the other charges pass as given).
NON_NEGATIVE_MONEY = ["fare_amount", "total_amount", "tip_amount", "tolls_amount", "extra"]

# All money columns of the fact table, stored as decimal(8,2).
FACT_MONEY_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
    "total_amount",
]

# Trip measures stored as decimal(6,2).
FACT_MEASURE_COLUMNS = ["trip_distance", "trip_duration_minutes", "avg_speed_mph"]

VALID_RATECODES = [1, 2, 3, 4, 5, 6]

# Vendor names by meter vendor id; any other id is named "Unknown".
VENDOR_NAMES = {1: "Creative Mobile Technologies", 2: "VeriFone"}
UNKNOWN = "Unknown"

# Payment type descriptions, seeded into payment_dim.
PAYMENT_TYPES = [
    (0, "Flex Fare trip"),
    (1, "Credit Card"),
    (2, "Cash"),
    (3, "No Charge"),
    (4, "Dispute"),
    (5, "Unknown"),
    (6, "Voided trip"),
]

# Rate code descriptions, seeded into ratecode_dim.
RATE_CODES = [
    (1, "Standard rate"),
    (2, "JFK"),
    (3, "Newark"),
    (4, "Nassau or Westchester"),
    (5, "Negotiated fare"),
    (6, "Group ride"),
]

# Text values a published zone lookup uses for "missing"; they read as null.
# These are the tokens a CSV reader commonly treats as NA, plus the empty string.
ZONE_NULL_TOKENS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

ZONE_ATTRIBUTES = ["borough", "zone", "service_zone"]

# Weekday names, Monday first, as used by the calendar dimension.
WEEKDAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

VENDOR_DIM_SCHEMA = T.StructType(
    [T.StructField("vendor_id", T.ShortType()), T.StructField("vendor_name", T.StringType())]
)
PAYMENT_DIM_SCHEMA = T.StructType(
    [
        T.StructField("payment_type_id", T.ShortType()),
        T.StructField("payment_description", T.StringType()),
    ]
)
RATECODE_DIM_SCHEMA = T.StructType(
    [T.StructField("ratecode_id", T.ShortType()), T.StructField("rate_description", T.StringType())]
)

DATETIME_ATTRIBUTE_FIELDS = [
    T.StructField("minute", T.ShortType()),
    T.StructField("hour", T.ShortType()),
    T.StructField("day", T.ShortType()),
    T.StructField("month", T.ShortType()),
    T.StructField("year", T.ShortType()),
    T.StructField("weekday", T.ShortType()),
    T.StructField("weekday_name", T.StringType()),
    T.StructField("is_weekend", T.BooleanType()),
    T.StructField("time_of_day", T.StringType()),
]
DATETIME_DIM_SCHEMA = T.StructType(
    [T.StructField("datetime_id", T.LongType()), T.StructField("full_datetime", T.TimestampNTZType())]
    + DATETIME_ATTRIBUTE_FIELDS
)

# Stored form of the location history: append-only versions. Closing dates
# and the current flag are derived when the dimension is read.
LOCATION_VERSION_SCHEMA = T.StructType(
    [
        T.StructField("location_sk", T.LongType()),
        T.StructField("location_id", T.IntegerType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
        T.StructField("valid_from", T.TimestampNTZType()),
    ]
)
LOCATION_DIM_SCHEMA = T.StructType(
    list(LOCATION_VERSION_SCHEMA.fields)
    + [
        T.StructField("valid_to", T.TimestampNTZType()),
        T.StructField("is_current", T.BooleanType()),
    ]
)
LOCATION_DIM_COLUMNS = [f.name for f in LOCATION_DIM_SCHEMA.fields]

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

# Landed lines that give no fact, kept with the period that they landed in.
REJECTED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("source_row", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("load_year", T.IntegerType()),
        T.StructField("load_month", T.IntegerType()),
    ]
)

FACT_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("pickup_datetime_id", T.LongType()),
        T.StructField("dropoff_datetime_id", T.LongType()),
        T.StructField("pickup_location_sk", T.LongType()),
        T.StructField("dropoff_location_sk", T.LongType()),
        T.StructField("payment_type_id", T.ShortType()),
        T.StructField("vendor_id", T.ShortType()),
        T.StructField("ratecode_id", T.ShortType()),
        T.StructField("passenger_count", T.ShortType()),
    ]
    + [T.StructField(c, T.DecimalType(6, 2)) for c in FACT_MEASURE_COLUMNS]
    + [
        T.StructField(c, T.DecimalType(8, 2))
        for c in [
            "fare_amount",
            "extra",
            "mta_tax",
            "tip_amount",
            "tolls_amount",
            "improvement_surcharge",
            "congestion_surcharge",
            "airport_fee",
            "cbd_congestion_fee",
            "total_amount",
        ]
    ]
    + [
        T.StructField("is_tipped", T.BooleanType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("load_year", T.IntegerType()),
        T.StructField("load_month", T.IntegerType()),
    ]
)
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

# Trip columns stored as doubles (NaN is a missing value for these).
DOUBLE_TRIP_COLUMNS = [f.name for f in RAW_TRIP_SCHEMA.fields if isinstance(f.dataType, T.DoubleType)]

# Type of money totals in reports.
MONEY_SUM_TYPE = "decimal(18,2)"
