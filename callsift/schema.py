"""Column names and schemas of the call-log data model.

Names are French because they are the data contract of the call-centre files.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw call fields, by their sanitised header names, in fact-table order.
RAW_CALL_COLUMNS = (
    "date_appel",
    "heure_appel",
    "numero_telephone",
    "numero_court",
    "duree_appel",
    "duree_prise_en_charge",
    "duree_post_travail_agent",
    "indice",
    "raccrochage",
    "nom_agent",
    "type_appel",
)

# Fields typed as 64-bit integers.
INTEGER_COLUMNS = (
    "numero_court",
    "duree_appel",
    "duree_prise_en_charge",
    "duree_post_travail_agent",
    "indice",
    "raccrochage",
)

# Fields kept as trimmed text.
TEXT_COLUMNS = ("heure_appel", "numero_telephone", "nom_agent", "type_appel")

# Free-text comment column: parsed but never loaded.
COMMENT_COLUMN = "commentaire"

# Staged raw text columns of a call line (the raw call fields plus the comment).
STAGED_TEXT_COLUMNS = RAW_CALL_COLUMNS + (COMMENT_COLUMN,)

# Columns the cleaner adds, in this order.
DERIVED_COLUMNS = ("semaine", "datetime_appel", "numero_telephone_clean")

CLEAN_CALL_COLUMNS = RAW_CALL_COLUMNS + DERIVED_COLUMNS

FACT_COLUMNS = CLEAN_CALL_COLUMNS + ("source_file",)

# Partition columns of the fact table: one directory per call date and loaded file,
# so that a re-load of one file replaces exactly its own rows.
FACT_PARTITION_COLUMNS = ("date_appel", "source_file")

_TYPES = {
    "date_appel": T.DateType(),
    "semaine": T.IntegerType(),
    "datetime_appel": T.TimestampNTZType(),
    **{c: T.LongType() for c in INTEGER_COLUMNS},
}

FACT_SCHEMA = T.StructType(
    [T.StructField(c, _TYPES.get(c, T.StringType()), True) for c in FACT_COLUMNS]
)

# The fact table of loads that keep the comment: the comment follows the raw fields.
FACT_WITH_COMMENT_COLUMNS = RAW_CALL_COLUMNS + (COMMENT_COLUMN,) + DERIVED_COLUMNS + ("source_file",)
FACT_WITH_COMMENT_SCHEMA = T.StructType(
    [T.StructField(c, _TYPES.get(c, T.StringType()), True) for c in FACT_WITH_COMMENT_COLUMNS]
)

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("imported_at", T.TimestampType(), False),
    ]
)

LOAD_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType(), True),
        T.StructField("file", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("rows", T.LongType(), True),
        T.StructField("encoding", T.StringType(), True),
        T.StructField("message", T.StringType(), True),
    ]
)

# A table of landed files: one row per file, its bytes in ``content``.
LANDED_FILE_COLUMNS = ("file_id", "folder", "file_name", "landed_at", "length", "content")

STAGED_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("source_file", T.StringType(), True),
        T.StructField("line_no", T.LongType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
        *[T.StructField(c, T.StringType(), True) for c in STAGED_TEXT_COLUMNS],
    ]
)

LANDED_FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType(), True),
        T.StructField("folder", T.StringType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
        T.StructField("length", T.LongType(), True),
        T.StructField("content", T.BinaryType(), True),
    ]
)
