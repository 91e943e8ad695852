"""Column names, rule limits, bin edges and missing-value tokens of the compound data set.

Everything a job needs to know about the shape of the data lives here, so the
operators themselves stay generic (they take column names and thresholds).
"""

from __future__ import annotations

from pyspark.sql import types as T

# Text that a CSV reader with pandas defaults treats as "missing", matched exactly
# and case-sensitively on the whole cell. The empty string is one of them.
MISSING_TOKENS = (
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
)

# Header of a raw compound CSV file, in file order.
CSV_COLUMNS = ("name", "smiles", "pIC50", "logP", "logS", "MW", "TPSA", "HBA", "HBD", "target")
RAW_TEXT_COLUMNS = ("name", "smiles", "target")
RAW_MEASURES = ("pIC50", "logP", "logS", "MW", "TPSA", "HBA", "HBD")

# Landing metadata kept next to the CSV fields: the file key, the line position
# (from 1, header not counted) and the landing time. (src_file, src_line) is the
# file order that "first" refers to.
ORDER_COLUMNS = ("src_file", "src_line")
LANDING_COLUMNS = ("src_file", "src_line", "landed_at")

# Measures after column-name normalisation.
MEASURES = ("pic50", "logp", "logs", "mw", "tpsa", "hba", "hbd")
SUMMARY_MEASURES = ("pic50", "logp", "logs", "mw", "tpsa")
OUTLIER_MEASURES = ("pic50", "logp", "logs", "mw")
IQR_MULTIPLIER = 1.5

# Rule of five: a violation is a value strictly above its limit.
LIPINSKI_LIMITS = (("mw", 500.0), ("logp", 5.0), ("hba", 10.0), ("hbd", 5.0))

# Right-closed bins: a value equal to an edge belongs to the lower bin.
SOLUBILITY_EDGES = (-6.0, -4.0, -2.0)
SOLUBILITY_LABELS = ("Insoluble", "Poorly Soluble", "Moderately Soluble", "Soluble")
POTENCY_EDGES = (7.0, 8.0)
POTENCY_LABELS = ("Low", "Moderate", "High")

# Ligand efficiency = pic50 * 1.37 / mw * 1000, evaluated left to right.
LE_FACTOR = 1.37
LE_SCALE = 1000.0

HIGH_POTENCY = 8.0
VALIDATED = "validated"
RECORD_ID_FORMAT = "MOL_%04d"

# Length limits of the published table's string columns, in code points.
LENGTH_LIMITS = (
    ("name", 100),
    ("smiles", 500),
    ("target", 50),
    ("solubility_class", 30),
    ("potency_class", 20),
    ("data_quality", 20),
)

PARSED_SCHEMA = T.StructType(
    [
        T.StructField("src_file", T.StringType()),
        T.StructField("src_line", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("name", T.StringType()),
        T.StructField("smiles", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in RAW_MEASURES]
    + [T.StructField("target", T.StringType())]
)

CLEANED_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("smiles", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in MEASURES]
    + [
        T.StructField("target", T.StringType()),
        T.StructField("lipinski_violations", T.IntegerType()),
        T.StructField("lipinski_compliant", T.IntegerType()),
        T.StructField("ligand_efficiency", T.DoubleType()),
        T.StructField("solubility_class", T.StringType()),
        T.StructField("potency_class", T.StringType()),
    ]
    + [T.StructField(f"{c}_outlier", T.IntegerType()) for c in OUTLIER_MEASURES]
    + [
        T.StructField("record_id", T.StringType()),
        T.StructField("data_quality", T.StringType()),
    ]
)
CLEANED_COLUMNS = tuple(f.name for f in CLEANED_SCHEMA.fields)

PUBLISHED_COLUMNS = (
    "record_id",
    "name",
    "smiles",
    "target",
    "pic50",
    "logp",
    "logs",
    "mw",
    "tpsa",
    "hba",
    "hbd",
    "lipinski_violations",
    "lipinski_compliant",
    "ligand_efficiency",
    "solubility_class",
    "potency_class",
    "pic50_outlier",
    "logp_outlier",
    "logs_outlier",
    "mw_outlier",
    "data_quality",
    "load_timestamp",
)

PUBLISHED_DDL = """
    record_id STRING, name STRING, smiles STRING, target STRING,
    pic50 DOUBLE, logp DOUBLE, logs DOUBLE, mw DOUBLE, tpsa DOUBLE, hba INT, hbd INT,
    lipinski_violations INT, lipinski_compliant INT, ligand_efficiency DOUBLE,
    solubility_class STRING, potency_class STRING,
    pic50_outlier INT, logp_outlier INT, logs_outlier INT, mw_outlier INT,
    data_quality STRING, load_timestamp TIMESTAMP
"""
