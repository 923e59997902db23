"""Declared schemas and constraints of the hospital tables.

Each table has a fixed Spark schema, a primary key, the columns that must not
be null, string length limits and references to parent tables.  Parquet does
not enforce any of these, so the audits in :mod:`clinic_analytics.plans.quality`
check them as whole-table jobs.

``doctor``, ``nurse`` and ``receptionist`` are not stored tables: they are the
``staff`` rows with that role, and references to them are checked against the
staff ``person_id`` values holding the role.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STRING = T.StringType()
DATE = T.DateType()
TIMESTAMP = T.TimestampNTZType()


@dataclass(frozen=True)
class Reference:
    """``column`` of the child table must name a row of ``parent``."""

    column: str
    parent: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: tuple[str, ...]
    required: tuple[str, ...]
    lengths: tuple[tuple[str, int], ...] = ()
    references: tuple[Reference, ...] = ()
    partition_by: tuple[str, ...] = field(default=())

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(n, t, True) for n, t in self.columns])

    @property
    def column_names(self) -> list[str]:
        return [n for n, _ in self.columns]


# Staff roles; a person may hold several of them.
ROLES = ("doctor", "nurse", "receptionist", "accountant", "storekeeper")

TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (
        TableSpec(
            "person",
            (
                ("person_id", LONG),
                ("ssn", STRING),
                ("address", STRING),
                ("name", STRING),
                ("surname", STRING),
                ("date_of_birth", DATE),
                ("sex", STRING),
            ),
            key=("person_id",),
            required=("person_id", "name", "surname", "date_of_birth", "sex"),
            lengths=(("ssn", 11), ("address", 100), ("name", 20), ("surname", 20), ("sex", 1)),
        ),
        TableSpec(
            "patient",
            (("person_id", LONG),),
            key=("person_id",),
            required=("person_id",),
            references=(Reference("person_id", "person"),),
        ),
        TableSpec(
            "staff",
            (
                ("person_id", LONG),
                ("role", STRING),
                ("length_of_service", INT),
                ("salary", INT),
            ),
            key=("person_id", "role"),
            required=("person_id", "role", "salary"),
            references=(Reference("person_id", "person"),),
        ),
        TableSpec(
            "medicine",
            (
                ("medicine_id", LONG),
                ("price", INT),
                ("name", STRING),
                ("description", STRING),
            ),
            key=("medicine_id",),
            required=("medicine_id", "price", "name"),
            lengths=(("name", 50), ("description", 100)),
        ),
        TableSpec(
            "service",
            (
                ("service_id", LONG),
                ("name", STRING),
                ("description", STRING),
                ("price", INT),
            ),
            key=("service_id",),
            required=("service_id", "name", "price"),
            lengths=(("name", 20), ("description", 100)),
        ),
        TableSpec(
            "appointment",
            (
                ("app_id", LONG),
                ("app_time", TIMESTAMP),
                ("room", STRING),
                ("patient_id", LONG),
                ("doctor_id", LONG),
                ("nurse_id", LONG),
                ("rec_id", LONG),
            ),
            key=("app_id",),
            required=("app_id", "app_time", "room"),
            lengths=(("room", 50),),
            references=(
                Reference("patient_id", "patient"),
                Reference("doctor_id", "doctor"),
                Reference("nurse_id", "nurse"),
                Reference("rec_id", "receptionist"),
            ),
            partition_by=("app_month",),
        ),
        TableSpec(
            "medical_chart",
            (("chart_id", LONG), ("start_date", STRING)),
            key=("chart_id",),
            required=("chart_id", "start_date"),
            references=(Reference("chart_id", "patient"),),
        ),
        TableSpec(
            "report",
            (
                ("report_id", LONG),
                ("chart_id", LONG),
                ("doctor_id", LONG),
                ("nurse_id", LONG),
                ("create_time", TIMESTAMP),
                ("results_of_consultation", STRING),
            ),
            key=("report_id",),
            required=("report_id", "create_time", "results_of_consultation"),
            references=(
                Reference("chart_id", "medical_chart"),
                Reference("doctor_id", "doctor"),
                Reference("nurse_id", "nurse"),
            ),
        ),
        TableSpec(
            "med_order",
            (("order_id", LONG), ("doc_id", LONG)),
            key=("order_id",),
            required=("order_id",),
            references=(Reference("doc_id", "doctor"),),
        ),
        TableSpec(
            "order_medicine",
            (("ord_med_id", LONG), ("order_id", LONG), ("medicine", LONG)),
            key=("ord_med_id",),
            required=("ord_med_id",),
            references=(Reference("order_id", "med_order"), Reference("medicine", "medicine")),
        ),
        TableSpec(
            "order_service",
            (("ord_ser_id", LONG), ("order_id", LONG), ("service", LONG)),
            key=("ord_ser_id",),
            required=("ord_ser_id",),
            references=(Reference("order_id", "med_order"), Reference("service", "service")),
        ),
        TableSpec(
            "invoice",
            (
                ("inv_id", LONG),
                ("patient_id", LONG),
                ("invoice_date", TIMESTAMP),
                ("payment_due_date", TIMESTAMP),
                ("tax_amount", INT),
                ("total_amount", INT),
            ),
            key=("inv_id",),
            required=("inv_id", "invoice_date", "payment_due_date", "tax_amount", "total_amount"),
            references=(Reference("inv_id", "med_order"), Reference("patient_id", "patient")),
        ),
        TableSpec(
            "payment",
            (("pay_id", LONG), ("inv_id", LONG), ("paid_date", DATE), ("amount", INT)),
            key=("pay_id",),
            required=("pay_id", "paid_date", "amount"),
            references=(Reference("inv_id", "invoice"),),
        ),
    )
}

# Further tables of the full hospital schema, which an extract may lack:
# qualifications, internal mail and the link tables between staff, orders,
# invoices, medicines and services.  Writers, audits and the generator handle
# them whenever they are present.
EXTENDED_TABLES: dict[str, TableSpec] = {
    spec.name: spec
    for spec in (
        TableSpec(
            "doctor_qualifications",
            (("descrip", STRING), ("person_id", LONG)),
            key=("descrip", "person_id"),
            required=("descrip", "person_id"),
            lengths=(("descrip", 255),),
            references=(Reference("person_id", "doctor"),),
        ),
        TableSpec(
            "nurse_qualifications",
            (("descrip", STRING), ("person_id", LONG)),
            key=("descrip", "person_id"),
            required=("descrip", "person_id"),
            lengths=(("descrip", 255),),
            references=(Reference("person_id", "nurse"),),
        ),
        TableSpec(
            "mail",
            (
                ("msg_id", LONG),
                ("subject", STRING),
                ("message", STRING),
                ("write_time", STRING),
                ("sender", LONG),
                ("reciever", LONG),
            ),
            key=("msg_id",),
            required=("msg_id", "message", "write_time"),
            lengths=(("subject", 100), ("message", 500)),
            references=(Reference("sender", "person"), Reference("reciever", "person")),
        ),
        TableSpec(
            "manage_invoice",
            (("man_inv_id", LONG), ("acc_id", LONG), ("inv_id", LONG)),
            key=("man_inv_id",),
            required=("man_inv_id",),
            references=(Reference("acc_id", "accountant"), Reference("inv_id", "invoice")),
        ),
        TableSpec(
            "complete_order",
            (("com_ord_id", LONG), ("order_id", LONG), ("stk_id", LONG)),
            key=("com_ord_id",),
            required=("com_ord_id",),
            references=(Reference("order_id", "med_order"), Reference("stk_id", "storekeeper")),
        ),
        TableSpec(
            "request_medicine",
            (("req_med_id", LONG), ("doctor_id", LONG), ("nurse_id", LONG), ("medicine_id", LONG)),
            key=("req_med_id",),
            required=("req_med_id",),
            references=(
                Reference("doctor_id", "doctor"),
                Reference("nurse_id", "nurse"),
                Reference("medicine_id", "medicine"),
            ),
        ),
        TableSpec(
            "nurse_assigned",
            (("nurse_doctor_id", LONG), ("doc_id", LONG), ("nurse_id", LONG)),
            key=("nurse_doctor_id",),
            required=("nurse_doctor_id",),
            references=(Reference("doc_id", "doctor"), Reference("nurse_id", "nurse")),
        ),
        TableSpec(
            "provide_service",
            (("prov_serv_id", LONG), ("doctor_id", LONG), ("nurse_id", LONG), ("ser_id", LONG)),
            key=("prov_serv_id",),
            required=("prov_serv_id",),
            references=(
                Reference("doctor_id", "doctor"),
                Reference("nurse_id", "nurse"),
                Reference("ser_id", "service"),
            ),
        ),
    )
}
TABLES.update(EXTENDED_TABLES)

# The extended tables, parents first.
EXTENDED_ORDER = tuple(EXTENDED_TABLES)

# Columns that typed ingest converts: the stored type may be the raw one or this.
TYPED_ALTERNATIVES = {("medical_chart", "start_date"): DATE, ("mail", "write_time"): TIMESTAMP}

# Tables in an order where every parent precedes its children.
LOAD_ORDER = (
    "person",
    "patient",
    "staff",
    "medicine",
    "service",
    "appointment",
    "medical_chart",
    "report",
    "med_order",
    "order_medicine",
    "order_service",
    "invoice",
)

# Parent names that are roles of staff rather than stored tables.
ROLE_PARENTS = ("doctor", "nurse", "receptionist", "accountant", "storekeeper")

