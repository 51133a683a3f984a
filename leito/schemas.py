"""Column names and schemas of every relation the package reads or writes."""

from __future__ import annotations

from pyspark.sql import types as T

# The 25 raw columns of a monthly admission file, in file order.
RAW_COLUMNS = [
    "N_AIH", "IDENT", "CEP", "MUNIC_RES", "NASC", "SEXO", "UTI_MES_TO",
    "VAL_SH", "VAL_SP", "VAL_TOT", "DT_INTER", "DT_SAIDA", "DIAG_PRINC",
    "DIAG_SECUN", "PROC_REA", "CAR_INT", "ESPEC", "IDADE", "DIAS_PERM",
    "MORTE", "CID_MORTE", "CNES", "MUNIC_MOV", "COMPLEX", "RACA_COR",
]

# Landed admission table: file identity, the path keys, then the raw text.
ADMISSION_COLUMNS = ["source_key", "year", "state", *RAW_COLUMNS]

ADMISSION_SCHEMA = T.StructType(
    [
        T.StructField("source_key", T.StringType()),
        T.StructField("year", T.LongType()),
        T.StructField("state", T.StringType()),
    ]
    + [T.StructField(c, T.StringType()) for c in RAW_COLUMNS]
)

# Decoded records of one file before the path keys are attached.
RAW_RECORD_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS])

PARTITION_COLUMNS = ["year", "state"]

CHAPTER_SCHEMA = T.StructType(
    [
        T.StructField("chapter", T.StringType()),
        T.StructField("range_start", T.StringType()),
        T.StructField("range_end", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

# Staged admissions (stg_sih_rd), in output order.
STAGED_COLUMNS = [
    "year", "state", "diag_princ", "dias_perm", "val_tot", "morte", "idade",
    "sexo", "munic_res",
]

# Enriched admissions (int_internacoes): staging plus three derived columns.
ENRICHED_COLUMNS = [*STAGED_COLUMNS, "cost_per_day", "length_category", "description"]

ENRICHED_SCHEMA = T.StructType(
    [
        T.StructField("year", T.LongType()),
        T.StructField("state", T.StringType()),
        T.StructField("diag_princ", T.StringType()),
        T.StructField("dias_perm", T.LongType()),
        T.StructField("val_tot", T.DoubleType()),
        T.StructField("morte", T.LongType()),
        T.StructField("idade", T.LongType()),
        T.StructField("sexo", T.StringType()),
        T.StructField("munic_res", T.StringType()),
        T.StructField("cost_per_day", T.DoubleType()),
        T.StructField("length_category", T.StringType()),
        T.StructField("description", T.StringType()),
    ]
)

# Grain shared by the three marts.
MART_KEYS = ["year", "state", "diag_princ", "description"]

# Landing listing: one row per file, as a binaryFile scan or a stored listing.
LISTING_COLUMNS = ["path", "file_name", "modification_time", "length", "content"]

MANIFEST_COLUMNS = ["path", "file_name", "state", "year", "source_key"]

QUALITY_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("relation", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("failures", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)

LISTING_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)
