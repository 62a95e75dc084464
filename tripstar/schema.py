"""Trip-specific values: the staging schema, source column names, labels and defaults.

Every other module takes these as arguments or imports them from here, so a
different trip feed only needs a different copy of this module.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

MEASURE_TYPE = T.DecimalType(18, 4)
DURATION_TYPE = T.DecimalType(18, 2)

# The staging table: 19 conformed trip columns, then the file tag and the load stamp.
STAGING_SCHEMA = T.StructType(
    [
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", MEASURE_TYPE),
        T.StructField("trip_distance", MEASURE_TYPE),
        T.StructField("ratecode_id", MEASURE_TYPE),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("pickup_location_id", T.IntegerType()),
        T.StructField("dropoff_location_id", T.IntegerType()),
        T.StructField("payment_type_id", T.IntegerType()),
        T.StructField("fare_amount", MEASURE_TYPE),
        T.StructField("extra", MEASURE_TYPE),
        T.StructField("mta_tax", MEASURE_TYPE),
        T.StructField("tip_amount", MEASURE_TYPE),
        T.StructField("tolls_amount", MEASURE_TYPE),
        T.StructField("improvement_surcharge", MEASURE_TYPE),
        T.StructField("total_amount", MEASURE_TYPE),
        T.StructField("congestion_surcharge", MEASURE_TYPE),
        T.StructField("airport_fee", MEASURE_TYPE),
        T.StructField("source_file", T.StringType()),
        T.StructField("load_datetime", T.TimestampNTZType()),
    ]
)
STAGING_COLUMNS = [f.name for f in STAGING_SCHEMA.fields]
# The columns a trip file feeds; source_file and load_datetime are added by the load.
CONFORMED_COLUMNS = STAGING_COLUMNS[:-2]

# Source column names that differ from the staging names (matched exactly, case included).
SOURCE_RENAMES = {
    "VendorID": "vendor_id",
    "RatecodeID": "ratecode_id",
    "PULocationID": "pickup_location_id",
    "DOLocationID": "dropoff_location_id",
    "payment_type": "payment_type_id",
    "Airport_fee": "airport_fee",
    "airport_fee": "airport_fee",
}

ID_COLUMNS = ["vendor_id", "pickup_location_id", "dropoff_location_id", "payment_type_id"]
TIME_COLUMNS = ["tpep_pickup_datetime", "tpep_dropoff_datetime"]
FLAG_COLUMN = "store_and_fwd_flag"
FLAG_MAX_LENGTH = 10
MEASURE_COLUMNS = [
    f.name for f in STAGING_SCHEMA.fields if isinstance(f.dataType, T.DecimalType)
]

# Default load window [start, end) and row cap of the monthly load.
DEFAULT_WINDOW = (dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1))
DEFAULT_ROW_CAP = 200_000

# Vendor labels by id; any other id is labelled with VENDOR_FALLBACK_PREFIX and the id.
VENDOR_LABELS = {1: "Creative Mobile Technologies", 2: "VeriFone Inc."}
VENDOR_FALLBACK_PREFIX = "Unknown vendor "

# Payment type labels by id; any other id, 0 included, is PAYMENT_FALLBACK.
PAYMENT_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}
PAYMENT_FALLBACK = "Other"

# Attribute value for a location the lookup does not describe.
UNKNOWN = "Unknown"

# Zone lookup source columns and their warehouse names.
LOOKUP_RENAMES = {
    "LocationID": "location_id",
    "Borough": "borough",
    "Zone": "zone",
    "service_zone": "service_zone",
}
LOOKUP_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.IntegerType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("service_zone", T.StringType()),
    ]
)

# Text tokens that the lookup load reads as a missing value (pandas' default NA tokens).
NA_TOKENS = [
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

# Service zone value that marks an airport location.
AIRPORT_SERVICE_ZONE = "Airports"

# The ten staging columns, in order, that identify a source row in the fact's row hash.
ROW_HASH_COLUMNS = [
    "vendor_id",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "pickup_location_id",
    "dropoff_location_id",
    "payment_type_id",
    "fare_amount",
    "total_amount",
]
ROW_HASH_SEPARATOR = "|"

FACT_SCHEMA = T.StructType(
    [
        T.StructField("trip_id", T.LongType()),
        T.StructField("vendor_id", T.IntegerType()),
        T.StructField("pickup_date_id", T.IntegerType()),
        T.StructField("dropoff_date_id", T.IntegerType()),
        T.StructField("payment_type_id", T.IntegerType()),
        T.StructField("pickup_location_id", T.IntegerType()),
        T.StructField("dropoff_location_id", T.IntegerType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", MEASURE_TYPE),
        T.StructField("trip_distance", MEASURE_TYPE),
        T.StructField("fare_amount", MEASURE_TYPE),
        T.StructField("tip_amount", MEASURE_TYPE),
        T.StructField("tolls_amount", MEASURE_TYPE),
        T.StructField("total_amount", MEASURE_TYPE),
        T.StructField("trip_duration_minutes", DURATION_TYPE),
        T.StructField("source_row_hash", T.StringType()),
        T.StructField("load_datetime", T.TimestampNTZType()),
    ]
)
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]

# File kinds read as streams, with their schemas fixed in advance.
RAW_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("Airport_fee", T.DoubleType()),
    ]
)
TEXT_TRIP_SCHEMA = T.StructType(
    [
        T.StructField(name, T.StringType())
        for name in [
            "VendorID",
            "tpep_pickup_datetime",
            "tpep_dropoff_datetime",
            "passenger_count",
            "trip_distance",
            "RatecodeID",
            "store_and_fwd_flag",
            "PULocationID",
            "DOLocationID",
            "payment_type",
            "fare_amount",
            "extra",
            "mta_tax",
            "tip_amount",
            "tolls_amount",
            "improvement_surcharge",
            "total_amount",
            "airport_fee",
            "dispatch_note",
        ]
    ]
)
