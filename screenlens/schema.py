"""Column roles and table schemas of the screening registry."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight clinical features, in table order.
FEATURES = [
    "pregnancies",
    "glucose",
    "blood_pressure",
    "skin_thickness",
    "insulin",
    "bmi",
    "diabetes_pedigree",
    "age",
]

# Features whose zero means "not measured".
SENTINEL_FEATURES = ["glucose", "blood_pressure", "skin_thickness", "insulin", "bmi"]

# Features stored as floating point in the raw tables; the others are integers.
DOUBLE_FEATURES = ["bmi", "diabetes_pedigree"]

LABEL = "outcome"
KEY = "screening_id"

# Header names of the CSV export files, in their usual order, mapped to feature names.
EXPORT_HEADER = {
    "Pregnancies": "pregnancies",
    "Glucose": "glucose",
    "BloodPressure": "blood_pressure",
    "SkinThickness": "skin_thickness",
    "Insulin": "insulin",
    "BMI": "bmi",
    "DiabetesPedigreeFunction": "diabetes_pedigree",
    "Age": "age",
    "Outcome": "outcome",
}


def scaled(feature: str) -> str:
    """Name of the standardised copy of a feature column."""
    return f"{feature}_scaled"


def _features_schema() -> list[T.StructField]:
    return [
        T.StructField(f, T.DoubleType() if f in DOUBLE_FEATURES else T.LongType())
        for f in FEATURES
    ]


SCREENINGS = T.StructType(
    [
        T.StructField("screening_id", T.LongType(), False),
        T.StructField("site_id", T.LongType(), False),
        T.StructField("batch_id", T.LongType(), False),
        T.StructField("measured_at", T.TimestampType(), False),
        T.StructField("received_at", T.TimestampType(), False),
        *_features_schema(),
        T.StructField("outcome", T.IntegerType()),
        T.StructField("source_file", T.StringType(), False),
    ]
)

SCORING_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("site_id", T.LongType(), False),
        T.StructField("channel", T.StringType()),
        T.StructField("measured_at", T.TimestampType(), False),
        T.StructField("submitted_at", T.TimestampType(), False),
        *_features_schema(),
    ]
)

EXPORT_LINES = T.StructType(
    [
        T.StructField("file_id", T.LongType(), False),
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

SITES = T.StructType(
    [
        T.StructField("site_id", T.LongType(), False),
        T.StructField("site_code", T.StringType(), False),
        T.StructField("site_name", T.StringType(), False),
        T.StructField("country", T.StringType()),
        T.StructField("opened_on", T.DateType(), False),
    ]
)

PREPROCESSORS = T.StructType(
    [
        T.StructField("preprocessor", T.StringType(), False),
        T.StructField("feature", T.StringType(), False),
        T.StructField("position", T.IntegerType(), False),
        T.StructField("zero_is_missing", T.BooleanType(), False),
        T.StructField("fill_value", T.DoubleType(), False),
        T.StructField("center", T.DoubleType(), False),
        T.StructField("scale", T.DoubleType(), False),
    ]
)

MODEL_TERMS = T.StructType(
    [
        T.StructField("model_name", T.StringType(), False),
        T.StructField("preprocessor", T.StringType(), False),
        T.StructField("term", T.StringType(), False),
        T.StructField("weight", T.DoubleType(), False),
    ]
)

MODEL_NODES = T.StructType(
    [
        T.StructField("model_name", T.StringType(), False),
        T.StructField("preprocessor", T.StringType(), False),
        T.StructField("tree_id", T.IntegerType(), False),
        T.StructField("node_id", T.IntegerType(), False),
        T.StructField("feature", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left_id", T.IntegerType()),
        T.StructField("right_id", T.IntegerType()),
        T.StructField("p1", T.DoubleType()),
    ]
)

TABLE_SCHEMAS = {
    "screenings": SCREENINGS,
    "scoring_requests": SCORING_REQUESTS,
    "export_lines": EXPORT_LINES,
    "sites": SITES,
    "preprocessors": PREPROCESSORS,
    "model_terms": MODEL_TERMS,
    "model_nodes": MODEL_NODES,
}
