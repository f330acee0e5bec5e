"""Declared schemas of every table the library reads or writes.

Nothing is read with an inferred schema.  Operational tables keep the types of the operational
snapshot (generated keys widened to ``bigint``); the tables normalisation builds keep the extract's
``int`` table number.  Money is ``decimal(10,2)``, times ``timestamp_ntz``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

BIGINT = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
DOUBLE = T.DoubleType()
MONEY = T.DecimalType(10, 2)
WIDE_MONEY = T.DecimalType(12, 2)
TS = T.TimestampNTZType()
DATE = T.DateType()


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# The flat extract as exported: times and the payment date are text, money is decimal(12,2).
EXTRACT = struct(
    ("session_id", BIGINT),
    ("customer_name", STR),
    ("customer_email", STR),
    ("customer_phone", STR),
    ("staff_name", STR),
    ("staff_role", STR),
    ("table_number", INT),
    ("table_type", STR),
    ("hourly_rate", WIDE_MONEY),
    ("start_time", STR),
    ("end_time", STR),
    ("total_time_hours", DOUBLE),
    ("amount_billed", WIDE_MONEY),
    ("service_name", STR),
    ("service_cost", WIDE_MONEY),
    ("payment_date", STR),
    ("payment_amount", WIDE_MONEY),
    ("payment_status", STR),
)

# Staging: conforming extract rows with typed times and money.
STAGING = struct(
    ("session_id", BIGINT),
    ("customer_name", STR),
    ("customer_email", STR),
    ("customer_phone", STR),
    ("staff_name", STR),
    ("staff_role", STR),
    ("table_number", INT),
    ("table_type", STR),
    ("hourly_rate", MONEY),
    ("start_time", TS),
    ("end_time", TS),
    ("total_time_hours", DOUBLE),
    ("amount_billed", MONEY),
    ("service_name", STR),
    ("service_cost", MONEY),
    ("payment_date", TS),
    ("payment_amount", MONEY),
    ("payment_status", STR),
)

QUARANTINE = T.StructType(EXTRACT.fields + [T.StructField("failed", T.ArrayType(STR), True)])


@dataclass(frozen=True)
class TableSpec:
    """A managed table: declared schema, primary key and, where relevant, its change stamp."""

    name: str
    schema: T.StructType
    key: tuple[str, ...]
    stamped: bool = False
    text_limits: dict[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def values(self) -> list[str]:
        """Non-key columns other than the change stamp."""
        return [c for c in self.columns if c not in self.key and c != "modifiedon"]


# Operational (3NF) tables, as the operational snapshot stores them.
OLTP: dict[str, TableSpec] = {
    "customers": TableSpec(
        "customers",
        struct(
            ("customerid", BIGINT),
            ("customername", STR),
            ("customeremail", STR),
            ("customerphone", STR),
            ("modifiedon", TS),
        ),
        ("customerid",),
        stamped=True,
        text_limits={"customername": 255, "customeremail": 255, "customerphone": 50},
    ),
    "staff": TableSpec(
        "staff",
        struct(("staffid", BIGINT), ("staffname", STR), ("staffrole", STR), ("modifiedon", TS)),
        ("staffid",),
        stamped=True,
        text_limits={"staffname": 255, "staffrole": 100},
    ),
    "tabletypes": TableSpec(
        "tabletypes",
        struct(("tabletypeid", BIGINT), ("typename", STR), ("modifiedon", TS)),
        ("tabletypeid",),
        text_limits={"typename": 50},
    ),
    "billiardtables": TableSpec(
        "billiardtables",
        struct(
            ("tablenumber", BIGINT),
            ("tabletypeid", BIGINT),
            ("hourlyrate", MONEY),
            ("modifiedon", TS),
        ),
        ("tablenumber",),
        stamped=True,
    ),
    "services": TableSpec(
        "services",
        struct(("serviceid", BIGINT), ("servicename", STR), ("servicecost", MONEY), ("modifiedon", TS)),
        ("serviceid",),
        stamped=True,
        text_limits={"servicename": 100},
    ),
    "sessions": TableSpec(
        "sessions",
        struct(
            ("sessionid", BIGINT),
            ("customerid", BIGINT),
            ("tablenumber", BIGINT),
            ("staffid", BIGINT),
            ("starttime", TS),
            ("endtime", TS),
            ("totaltimehours", DOUBLE),
            ("amountbilled", MONEY),
            ("modifiedon", TS),
        ),
        ("sessionid",),
        stamped=True,
    ),
    "session_services": TableSpec(
        "session_services",
        struct(("sessionid", BIGINT), ("serviceid", BIGINT), ("modifiedon", TS)),
        ("sessionid", "serviceid"),
    ),
    "payments": TableSpec(
        "payments",
        struct(
            ("paymentid", BIGINT),
            ("sessionid", BIGINT),
            ("paymentdate", DATE),
            ("paymentamount", MONEY),
            ("paymentstatus", STR),
            ("modifiedon", TS),
        ),
        ("paymentid",),
        stamped=True,
        text_limits={"paymentstatus": 50},
    ),
}

OLTP_ORDER = [
    "customers",
    "staff",
    "tabletypes",
    "billiardtables",
    "services",
    "sessions",
    "session_services",
    "payments",
]

# References between operational tables: (child, column, parent, parent column).
OLTP_REFERENCES = [
    ("billiardtables", "tabletypeid", "tabletypes", "tabletypeid"),
    ("sessions", "customerid", "customers", "customerid"),
    ("sessions", "tablenumber", "billiardtables", "tablenumber"),
    ("sessions", "staffid", "staff", "staffid"),
    ("session_services", "sessionid", "sessions", "sessionid"),
    ("session_services", "serviceid", "services", "serviceid"),
    ("payments", "sessionid", "sessions", "sessionid"),
]

# Columns normalisation builds; the table number keeps the extract's int type.
NORMALISED: dict[str, T.StructType] = {
    name: (
        T.StructType(
            [
                T.StructField(f.name, INT if f.name == "tablenumber" else f.dataType, True)
                for f in spec.schema.fields
            ]
        )
        if name in ("billiardtables", "sessions")
        else spec.schema
    )
    for name, spec in OLTP.items()
}

# Warehouse tables.
WAREHOUSE: dict[str, TableSpec] = {
    "dim_customer": TableSpec(
        "dim_customer",
        struct(
            ("customer_key", BIGINT),
            ("customer_id", BIGINT),
            ("customer_name", STR),
            ("customer_email", STR),
            ("customer_phone", STR),
        ),
        ("customer_key",),
    ),
    "dim_staff": TableSpec(
        "dim_staff",
        struct(("staff_key", BIGINT), ("staff_id", BIGINT), ("staff_name", STR), ("staff_role", STR)),
        ("staff_key",),
    ),
    "dim_billiardtable": TableSpec(
        "dim_billiardtable",
        struct(
            ("table_key", BIGINT),
            ("table_number", BIGINT),
            ("table_type", STR),
            ("hourly_rate", MONEY),
        ),
        ("table_key",),
    ),
    "dim_service": TableSpec(
        "dim_service",
        struct(
            ("service_key", BIGINT),
            ("service_id", BIGINT),
            ("service_name", STR),
            ("service_cost", MONEY),
        ),
        ("service_key",),
    ),
    "dim_date": TableSpec(
        "dim_date",
        struct(
            ("date_key", INT),
            ("full_date", DATE),
            ("cal_year", INT),
            ("cal_month", INT),
            ("cal_day", INT),
        ),
        ("date_key",),
    ),
    "fact_session": TableSpec(
        "fact_session",
        struct(
            ("session_key", BIGINT),
            ("session_id", BIGINT),
            ("customer_key", BIGINT),
            ("table_key", BIGINT),
            ("staff_key", BIGINT),
            ("start_date_key", INT),
            ("end_date_key", INT),
            ("total_time_hours", DOUBLE),
            ("amount_billed", MONEY),
        ),
        ("session_key",),
    ),
    "fact_payment": TableSpec(
        "fact_payment",
        struct(
            ("payment_key", BIGINT),
            ("payment_id", BIGINT),
            ("session_key", BIGINT),
            ("payment_date_key", INT),
            ("payment_amount", MONEY),
            ("payment_status", STR),
        ),
        ("payment_key",),
    ),
    "fact_session_service": TableSpec(
        "fact_session_service",
        struct(("session_key", BIGINT), ("service_key", BIGINT), ("service_cost", MONEY)),
        ("session_key", "service_key"),
    ),
}

WAREHOUSE_ORDER = [
    "dim_customer",
    "dim_staff",
    "dim_billiardtable",
    "dim_service",
    "dim_date",
    "fact_session",
    "fact_payment",
    "fact_session_service",
]

# Surrogate-keyed warehouse tables: table → (surrogate key, natural key).
SURROGATE = {
    "dim_customer": ("customer_key", "customer_id"),
    "dim_staff": ("staff_key", "staff_id"),
    "dim_billiardtable": ("table_key", "table_number"),
    "dim_service": ("service_key", "service_id"),
    "fact_session": ("session_key", "session_id"),
    "fact_payment": ("payment_key", "payment_id"),
}

# References inside the warehouse: (child, column, parent, parent column).
WAREHOUSE_REFERENCES = [
    ("fact_session", "customer_key", "dim_customer", "customer_key"),
    ("fact_session", "table_key", "dim_billiardtable", "table_key"),
    ("fact_session", "staff_key", "dim_staff", "staff_key"),
    ("fact_session", "start_date_key", "dim_date", "date_key"),
    ("fact_session", "end_date_key", "dim_date", "date_key"),
    ("fact_payment", "session_key", "fact_session", "session_key"),
    ("fact_payment", "payment_date_key", "dim_date", "date_key"),
    ("fact_session_service", "session_key", "fact_session", "session_key"),
    ("fact_session_service", "service_key", "dim_service", "service_key"),
]

# The change log.
IMAGE = struct(
    ("customername", STR),
    ("customeremail", STR),
    ("customerphone", STR),
    ("staffname", STR),
    ("staffrole", STR),
    ("typename", STR),
    ("tabletypeid", BIGINT),
    ("hourlyrate", MONEY),
    ("servicename", STR),
    ("servicecost", MONEY),
    ("customerid", BIGINT),
    ("tablenumber", BIGINT),
    ("staffid", BIGINT),
    ("starttime", TS),
    ("endtime", TS),
    ("totaltimehours", DOUBLE),
    ("amountbilled", MONEY),
    ("sessionid", BIGINT),
    ("serviceid", BIGINT),
    ("paymentdate", DATE),
    ("paymentamount", MONEY),
    ("paymentstatus", STR),
)

CHANGES = struct(
    ("change_id", BIGINT),
    ("batch_id", BIGINT),
    ("batch_time", TS),
    ("received_at", TS),
    ("table_name", STR),
    ("op", STR),
    ("key_id", BIGINT),
    ("key_id2", BIGINT),
    ("image", IMAGE),
)


def conform(df, schema: T.StructType):
    """Select ``schema``'s columns in order, cast to their declared types."""
    from pyspark.sql import functions as F

    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
