"""Columns and schemas of the tables that the library reads and writes."""

from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DURATION_COLUMNS = ("duree_appel", "duree_prise_en_charge", "duree_post_travail_agent")
INTEGER_COLUMNS = (*DURATION_COLUMNS, "indice", "raccrochage", "numero_court")
COMMENT_COLUMN = "commentaire"

# Sanitized names of the columns that a delivered file may contain.
RAW_COLUMNS = (
    "date_appel",
    "heure_appel",
    *INTEGER_COLUMNS,
    "numero_telephone",
    "campagne",
    "agent",
    COMMENT_COLUMN,
)
EXPECTED_COLUMNS = tuple(name for name in RAW_COLUMNS if name != COMMENT_COLUMN)

CALL_SCHEMA = StructType(
    [
        StructField("ingest_file", StringType()),
        StructField("date_appel", TimestampNTZType()),
        StructField("heure_appel", StringType()),
        StructField("datetime_appel", TimestampNTZType()),
        StructField("semaine", IntegerType()),
        *(StructField(name, LongType()) for name in INTEGER_COLUMNS),
        StructField("numero_telephone", StringType()),
        StructField("numero_telephone_clean", StringType()),
        StructField("campagne", StringType()),
        StructField("agent", StringType()),
        StructField(COMMENT_COLUMN, StringType()),
    ]
)
CALL_COLUMNS = tuple(CALL_SCHEMA.names)

# Deduplication key: rows are the same call if they match on every column except the source file.
CALL_KEY_COLUMNS = tuple(name for name in CALL_COLUMNS if name != "ingest_file")

# High-cardinality columns, hashed as a salt to spread a large file's rows across partitions.
CALL_SALT_COLUMNS = ("heure_appel", "duree_appel")

LEDGER_SCHEMA = StructType(
    [
        StructField("import_id", LongType()),
        StructField("file_name", StringType()),
        StructField("imported_at", TimestampNTZType()),
    ]
)

LANDING_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("channel", StringType()),
        StructField("modified_at", TimestampNTZType()),
        StructField("content", BinaryType()),
    ]
)

RAW_CALL_SCHEMA = StructType(
    [
        StructField("row_id", LongType()),
        StructField("file_name", StringType()),
        StructField("received_at", TimestampNTZType()),
        *(StructField(name, StringType()) for name in RAW_COLUMNS),
    ]
)
