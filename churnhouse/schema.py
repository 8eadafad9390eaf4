"""Column definitions and table schemas for the customer export."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
FLAG = BooleanType()
PRICE = DecimalType(10, 2)
BILLED = DecimalType(12, 2)
REVENUE = DecimalType(22, 2)


@dataclass(frozen=True)
class CustomerColumn:
    """Maps a CSV header in the export to its silver column name, data type and maximum length."""

    header: str
    name: str
    dtype: DataType
    max_length: int | None = None

    @property
    def raw(self) -> str:
        """The column's name in raw tables, where values are still unparsed strings."""
        return self.header.lower()


# The export's columns in file order.
CUSTOMER_COLUMNS = (
    CustomerColumn("customerID", "customer_id", TEXT, 50),
    CustomerColumn("gender", "gender", TEXT, 10),
    CustomerColumn("SeniorCitizen", "senior_citizen", FLAG),
    CustomerColumn("Partner", "partner", FLAG),
    CustomerColumn("Dependents", "dependents", FLAG),
    CustomerColumn("tenure", "tenure", IntegerType()),
    CustomerColumn("PhoneService", "phone_service", FLAG),
    CustomerColumn("MultipleLines", "multiple_lines", TEXT, 20),
    CustomerColumn("InternetService", "internet_service", TEXT, 20),
    CustomerColumn("OnlineSecurity", "online_security", TEXT, 20),
    CustomerColumn("OnlineBackup", "online_backup", TEXT, 20),
    CustomerColumn("DeviceProtection", "device_protection", TEXT, 20),
    CustomerColumn("TechSupport", "tech_support", TEXT, 20),
    CustomerColumn("StreamingTV", "streaming_tv", TEXT, 20),
    CustomerColumn("StreamingMovies", "streaming_movies", TEXT, 20),
    CustomerColumn("Contract", "contract_type", TEXT, 30),
    CustomerColumn("PaperlessBilling", "paperless_billing", FLAG),
    CustomerColumn("PaymentMethod", "payment_method", TEXT, 50),
    CustomerColumn("MonthlyCharges", "monthly_charges", PRICE),
    CustomerColumn("TotalCharges", "total_charges", BILLED),
    CustomerColumn("Churn", "churned", FLAG),
)

HEADER_NAMES = tuple(column.header for column in CUSTOMER_COLUMNS)
RAW_NAMES = tuple(column.raw for column in CUSTOMER_COLUMNS)
CUSTOMER_NAMES = tuple(column.name for column in CUSTOMER_COLUMNS)
RAW_NAME_BY_COLUMN = dict(zip(CUSTOMER_NAMES, RAW_NAMES))

MEASURES = ("tenure", "monthly_charges", "total_charges")
DETAIL_NAMES = tuple(name for name in CUSTOMER_NAMES if name != "customer_id")
ATTRIBUTES = tuple(name for name in DETAIL_NAMES if name not in (*MEASURES, "churned"))
ADD_ONS = (
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
)
YES_NO_FLAGS = ("partner", "dependents", "phone_service", "paperless_billing")

# Values used in the export's flag and service columns.
YES = "Yes"
NO = "No"
NO_PHONE = "No phone service"
NO_INTERNET = "No internet service"

# Inclusive upper bound on tenure (months) for each lifecycle segment, and the label for out-of-range tenures.
SEGMENT_UPPER_BOUNDS = {"New": 12, "Growing": 36, "Loyal": 100}
NO_SEGMENT = "nan"


def _struct(**field_types: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in field_types.items()])


_RAW_TYPES = dict.fromkeys(RAW_NAMES, TEXT)
_TYPES_BEFORE_LABEL = {
    column.name: column.dtype for column in CUSTOMER_COLUMNS if column.name != "churned"
}

DOWNLOADS = _struct(
    download_id=LongType(),
    dataset_source=TEXT,
    dataset_slug=TEXT,
    downloaded_at=TimestampType(),
)
LANDING_LINES = _struct(
    download_id=LongType(), file_name=TEXT, line_no=LongType(), line_text=TEXT
)
RAW_CUSTOMERS = _struct(row_id=LongType(), source_file=TEXT, **_RAW_TYPES)
BRONZE_HISTORY = _struct(
    row_id=LongType(),
    snapshot_date=DateType(),
    source_file=TEXT,
    landed_at=TimestampType(),
    **_RAW_TYPES,
)
STAGED_CUSTOMERS = _struct(
    **_TYPES_BEFORE_LABEL, churned=FLAG, ingestion_timestamp=TimestampType()
)
SILVER_CUSTOMERS = _struct(
    **_TYPES_BEFORE_LABEL,
    avg_monthly_revenue=PRICE,
    customer_segment=TEXT,
    churned=FLAG,
    ingestion_timestamp=TimestampType(),
)
