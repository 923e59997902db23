"""A referentially consistent synthetic hospital data set of any size.

Every table is built from ``spark.range`` with column expressions: each value
is a function of (seed, field, row id) through a 64-bit hash, so the output
does not depend on partitioning, executors never talk to the driver, and the
same seed gives the same tables at any parallelism.  Children draw their
parents' keys from dense id ranges, so no lookup table is needed; invoices
are priced from the generated order lines with :func:`billing.order_totals`.

First names and surnames come from a pool: either the names of an existing
``person`` table or names composed from syllables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinic_analytics.functions.dates import REPORT_DATE, as_date, ts_literal
from clinic_analytics.operators.indexing import dense_index
from clinic_analytics.plans import billing
from clinic_analytics.schema import EXTENDED_ORDER, LOAD_ORDER, TABLES


@dataclass(frozen=True)
class Volumes:
    """Rows per unit of scale, and fixed price-list sizes."""

    staff: int = 5_100
    patients: int = 242_000
    appointments: int = 3_800_000
    reports: int = 420_000
    orders: int = 180_000
    medicine_lines: int = 396_000
    service_lines: int = 180_000
    medicines: int = 2_000
    services: int = 150
    invoiced_percent: int = 88


# Shares of staff per role, in id order.
ROLE_SHARES = (("doctor", 0.28), ("nurse", 0.57), ("receptionist", 0.08), ("accountant", 0.04), ("storekeeper", 0.03))

# Syllables composing pool names when no name table is given.
SYLLABLES = ("ka", "lo", "mi", "ra", "te", "su", "an", "vel", "dor", "li", "ma", "no", "ser", "ta", "bel", "ro")
SURNAME_ENDINGS = ("son", "berg", "ström", "ez", "ova", "ini", "ford", "well")
STREET_NAMES = ("Pine", "Oak", "Cedar", "Maple", "Elm", "Birch", "Willow", "Aspen")
STREET_KINDS = ("Street", "Road", "Way", "Avenue", "Lane")
FORMS = ("tablet", "capsule", "syrup", "injection", "cream")
SYMPTOMS = ("headache", "fever", "cough", "back pain", "dizziness", "a rash", "sore throat", "fatigue")
# Qualification labels; each doctor and nurse holds zero to two of them.
QUALIFICATIONS = ("board certified", "advanced life support", "paediatric care")
ADVICE = (
    "Follow-up in {n} weeks.",
    "Prescribed rest and fluids.",
    "Lab results within normal range.",
    "Referred for further assessment.",
    "No acute distress noted.",
)


def _h(seed: int, field: str, key: Column) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(field), key)


def pick(seed: int, field: str, key: Column, n: int | Column) -> Column:
    """A pseudo-random integer in [0, n) determined by (seed, field, key)."""
    return F.pmod(_h(seed, field, key), n if isinstance(n, Column) else F.lit(n))


def _choice(seed: int, field: str, key: Column, values: tuple[str, ...]) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), (pick(seed, field, key, len(values)) + 1).cast("int"))


def _ts(base: dt.datetime, seconds: Column) -> Column:
    return ts_literal(base) + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def _syllable_name(seed: int, field: str, key: Column, ending: tuple[str, ...] | None = None) -> Column:
    parts = [_choice(seed, f"{field}{i}", key, SYLLABLES) for i in range(2)]
    if ending:
        parts.append(_choice(seed, f"{field}e", key, ending))
    return F.initcap(F.concat(*parts))


def _counts(scale: float, v: Volumes) -> dict[str, int]:
    def n(x: int, low: int) -> int:
        return max(low, round(x * scale))

    return {
        "staff": n(v.staff, len(ROLE_SHARES) * 2),
        "patients": n(v.patients, 10),
        "appointments": n(v.appointments, 100),
        "reports": n(v.reports, 10),
        "orders": n(v.orders, 10),
        "medicine_lines": n(v.medicine_lines, 10),
        "service_lines": n(v.service_lines, 10),
    }


def _role_ranges(n_staff: int) -> dict[str, tuple[int, int]]:
    """(first id, count) per role; every role gets at least one person and
    the rounding remainder goes to nurses."""
    sizes = {role: max(1, int(n_staff * share)) for role, share in ROLE_SHARES}
    sizes["nurse"] += max(0, n_staff - sum(sizes.values()))
    ranges, start = {}, 1
    for role, _ in ROLE_SHARES:
        ranges[role] = (start, sizes[role])
        start += sizes[role]
    return ranges


def _person_names(spark: SparkSession, people: DataFrame, seed: int, pool: DataFrame | None) -> DataFrame:
    key = F.col("person_id")
    if pool is None:
        return people.withColumn("name", _syllable_name(seed, "name", key)).withColumn(
            "surname", _syllable_name(seed, "surname", key, SURNAME_ENDINGS)
        )
    names = pool.where(F.col("name").isNotNull() & F.col("surname").isNotNull()).select("name", "surname")
    indexed = dense_index(names, [F.col("name"), F.col("surname")])
    size = indexed.count()
    drawn = people.withColumn("_row", pick(seed, "pool", key, size))
    return drawn.join(indexed, "_row", "inner").drop("_row")


@dataclass(frozen=True)
class GenerationPlan:
    """Sizes, id ranges and the time span shared by the generation steps."""

    spark: SparkSession
    seed: int
    as_of: dt.date
    counts: dict
    roles: dict
    volumes: Volumes

    @property
    def end(self) -> dt.datetime:
        return dt.datetime(self.as_of.year, self.as_of.month, self.as_of.day)

    @property
    def start(self) -> dt.datetime:
        return self.end.replace(year=self.end.year - 13)

    @property
    def span(self) -> float:
        return (self.end - self.start).total_seconds()

    @property
    def staff_count(self) -> int:
        return sum(size for _, size in self.roles.values())

    @property
    def first_patient(self) -> int:
        return self.staff_count + 1

    def role_id(self, role: str, field: str, key: Column) -> Column:
        """A pseudo-random id of a person holding ``role``."""
        lo, size = self.roles[role]
        return pick(self.seed, field, key, size) + lo

    def patient_id(self, field: str, key: Column) -> Column:
        return pick(self.seed, field, key, self.counts["patients"]) + self.first_patient


def plan_generation(
    spark: SparkSession, scale: float = 1.0, seed: int = 42, as_of: dt.date | None = None, volumes: Volumes = Volumes()
) -> GenerationPlan:
    counts = _counts(scale, volumes)
    return GenerationPlan(spark, seed, as_of_date(as_of), counts, _role_ranges(counts["staff"]), volumes)


def as_of_date(as_of) -> dt.date:
    return as_date(as_of) if as_of else REPORT_DATE


def gen_people(plan: GenerationPlan, name_pool: DataFrame | None = None) -> DataFrame:
    """Everyone: staff ids first, then patients; id number, address, birth date, sex and names."""
    seed = plan.seed
    ids = plan.spark.range(1, plan.staff_count + plan.counts["patients"] + 1).select(F.col("id").alias("person_id"))
    pid = F.col("person_id")
    is_staff = pid <= plan.staff_count
    age_days = F.when(is_staff, 25 * 365 + pick(seed, "age", pid, 40 * 365)).otherwise(15 * 366 + pick(seed, "age", pid, 100 * 365))
    people = ids.select(
        "person_id",
        F.format_string(
            "9%02d-%02d-%04d", pick(seed, "ssn1", pid, 100), pick(seed, "ssn2", pid, 100), pick(seed, "ssn3", pid, 10000)
        ).alias("ssn"),
        F.format_string(
            "%d %s %s, %s, %s %05d",
            pick(seed, "num", pid, 9000) + 1,
            _choice(seed, "street", pid, STREET_NAMES),
            _choice(seed, "kind", pid, STREET_KINDS),
            _syllable_name(seed, "city", pid, ("ton", "ville", "field", " Falls")),
            F.concat(F.char(pick(seed, "st1", pid, 26) + 65), F.char(pick(seed, "st2", pid, 26) + 65)),
            pick(seed, "zip", pid, 100000),
        ).alias("address"),
        F.date_sub(F.lit(plan.as_of), age_days.cast("int")).alias("date_of_birth"),
        F.when(pick(seed, "sex", pid, 2) == 0, F.lit("f")).otherwise(F.lit("m")).alias("sex"),
    )
    return _person_names(plan.spark, people, seed, name_pool).select(*TABLES["person"].column_names)


def gen_roles(plan: GenerationPlan) -> dict[str, DataFrame]:
    """``staff`` (tenure and salary per role, in steps of 2,000) and ``patient``."""
    seed, spark = plan.seed, plan.spark
    staff = reduce(
        lambda a, b: a.unionByName(b),
        [
            spark.range(lo, lo + size).select(
                F.col("id").alias("person_id"),
                F.lit(role).alias("role"),
                (pick(seed, "tenure", F.col("id"), 20) + 1).cast("int").alias("length_of_service"),
                (
                    F.lit(40000 if role == "doctor" else 20000)
                    + pick(seed, "salary", F.col("id"), 21 if role == "doctor" else 11) * 2000
                )
                .cast("int")
                .alias("salary"),
            )
            for role, (lo, size) in plan.roles.items()
        ],
    )
    first = plan.first_patient
    patient = spark.range(first, first + plan.counts["patients"]).select(F.col("id").alias("person_id"))
    return {"staff": staff, "patient": patient}


def gen_price_lists(plan: GenerationPlan) -> dict[str, DataFrame]:
    """``medicine`` (prices 100-500 in steps of 10) and ``service`` (1,000-3,000 in steps of 500)."""
    seed, spark, mid = plan.seed, plan.spark, F.col("id")
    medicine = spark.range(1, plan.volumes.medicines + 1).select(
        mid.alias("medicine_id"),
        (pick(seed, "mprice", mid, 41) * 10 + 100).cast("int").alias("price"),
        F.format_string(
            "%s %d mg %s",
            _syllable_name(seed, "brand", mid),
            (pick(seed, "dose", mid, 50) + 1) * 10,
            _choice(seed, "form", mid, FORMS),
        ).alias("name"),
        F.when(pick(seed, "mdesc", mid, 5) == 0, F.lit(None)).otherwise(F.lit("Take as directed.")).alias("description"),
    )
    service = spark.range(1, plan.volumes.services + 1).select(
        mid.alias("service_id"),
        F.format_string("Service %s", _syllable_name(seed, "svc", mid)).alias("name"),
        F.lit(None).cast("string").alias("description"),
        (pick(seed, "sprice", mid, 5) * 500 + 1000).cast("int").alias("price"),
    )
    return {"medicine": medicine, "service": service}


def gen_appointments(plan: GenerationPlan) -> DataFrame:
    """Appointments in order of entry over 13 years; a tenth in the emergency room with doctor 1.

    In the last 90 days half of the visits are those of a few patients who come
    about daily.
    """
    seed, aid, n_app = plan.seed, F.col("id"), plan.counts["appointments"]
    app_seconds = (aid - 1) * F.lit(plan.span / n_app) + pick(seed, "jit", aid, 3600)
    emergency = pick(seed, "er", aid, 10) == 0
    recent = 90 * 86_400
    regulars = max(1, int(n_app * recent / plan.span / 2 / 90))
    regular = (app_seconds > plan.span - recent) & (pick(seed, "regular", aid, 2) == 0)
    return plan.spark.range(1, n_app + 1).select(
        aid.alias("app_id"),
        _ts(plan.start, F.floor(app_seconds / 900) * 900).alias("app_time"),
        F.when(emergency, F.lit("ER"))
        .otherwise(F.format_string("%d%02d", pick(seed, "floor", aid, 6) + 1, pick(seed, "room", aid, 30) + 1))
        .alias("room"),
        plan.patient_id("patient", F.when(regular, -1 - pick(seed, "which", aid, regulars)).otherwise(aid)).alias("patient_id"),
        F.when(emergency, F.lit(1).cast("long")).otherwise(plan.role_id("doctor", "doctor", aid)).alias("doctor_id"),
        F.when(pick(seed, "hasnurse", aid, 100) < 65, plan.role_id("nurse", "nurse", aid)).alias("nurse_id"),
        F.when(pick(seed, "hasrec", aid, 100) < 88, plan.role_id("receptionist", "rec", aid)).alias("rec_id"),
    )


def gen_charts(plan: GenerationPlan, patient: DataFrame, person: DataFrame) -> DataFrame:
    """One chart per patient, opened between birth and the first visits and notes (one equi-join for births)."""
    births = person.select(F.col("person_id").alias("chart_id"), "date_of_birth")
    days_alive = F.greatest(F.lit(1), F.datediff(F.lit(plan.start.date()), "date_of_birth"))
    opened = F.date_add("date_of_birth", pick(plan.seed, "chart", F.col("chart_id"), days_alive).cast("int"))
    return patient.select(F.col("person_id").alias("chart_id")).join(births, "chart_id").select(
        "chart_id", F.date_format(opened, "yyyy-MM-dd").alias("start_date")
    )


def gen_reports(plan: GenerationPlan) -> DataFrame:
    """Consultation notes of one to three sentences on random charts."""
    seed, rid = plan.seed, F.col("id")
    sentences = F.array(
        F.format_string("Patient reports %s for %d days.", _choice(seed, "sym", rid, SYMPTOMS), pick(seed, "days", rid, 14) + 1),
        F.format_string(
            "BP %d/%d, temperature %.1f °C.",
            pick(seed, "sys", rid, 60) + 100,
            pick(seed, "dia", rid, 40) + 60,
            F.lit(36.0) + pick(seed, "temp", rid, 30) / 10.0,
        ),
        F.regexp_replace(_choice(seed, "adv", rid, ADVICE), r"\{n\}", (pick(seed, "wk", rid, 8) + 1).cast("string")),
    )
    return plan.spark.range(1, plan.counts["reports"] + 1).select(
        rid.alias("report_id"),
        plan.patient_id("rchart", rid).alias("chart_id"),
        plan.role_id("doctor", "rdoc", rid).alias("doctor_id"),
        F.when(pick(seed, "rnurse", rid, 100) < 60, plan.role_id("nurse", "rnur", rid)).alias("nurse_id"),
        _ts(plan.start, pick(seed, "rtime", rid, int(plan.span))).alias("create_time"),
        F.array_join(F.slice(sentences, 1, (pick(seed, "len", rid, 3) + 1).cast("int")), " ").alias(
            "results_of_consultation"
        ),
    )


def gen_activity(plan: GenerationPlan, extended: bool = False) -> dict[str, DataFrame]:
    """Orders by random doctors; with ``extended`` also medicine requests and service provisions."""
    seed, spark, oid, n_orders = plan.seed, plan.spark, F.col("id"), plan.counts["orders"]
    out = {
        "med_order": spark.range(1, n_orders + 1).select(
            oid.alias("order_id"), plan.role_id("doctor", "odoc", oid).alias("doc_id")
        )
    }
    if extended:
        n_links = max(10, n_orders // 4)
        out["request_medicine"] = spark.range(1, n_links + 1).select(
            oid.alias("req_med_id"),
            plan.role_id("doctor", "reqdoc", oid).alias("doctor_id"),
            plan.role_id("nurse", "reqnur", oid).alias("nurse_id"),
            (pick(seed, "reqmed", oid, plan.volumes.medicines) + 1).alias("medicine_id"),
        )
        out["provide_service"] = spark.range(1, n_links + 1).select(
            oid.alias("prov_serv_id"),
            plan.role_id("doctor", "provdoc", oid).alias("doctor_id"),
            plan.role_id("nurse", "provnur", oid).alias("nurse_id"),
            (pick(seed, "provser", oid, plan.volumes.services) + 1).alias("ser_id"),
        )
    return out


def gen_links(plan: GenerationPlan, extended: bool = False) -> dict[str, DataFrame]:
    """Order lines of medicines and services; with ``extended`` also one assigned nurse per
    doctor and one completing storekeeper per order."""
    seed, spark, oid, n_orders = plan.seed, plan.spark, F.col("id"), plan.counts["orders"]
    out = {
        "order_medicine": spark.range(1, plan.counts["medicine_lines"] + 1).select(
            oid.alias("ord_med_id"),
            (pick(seed, "omorder", oid, n_orders) + 1).alias("order_id"),
            (pick(seed, "ommed", oid, plan.volumes.medicines) + 1).alias("medicine"),
        ),
        "order_service": spark.range(1, plan.counts["service_lines"] + 1).select(
            oid.alias("ord_ser_id"),
            (pick(seed, "osorder", oid, n_orders) + 1).alias("order_id"),
            (pick(seed, "osser", oid, plan.volumes.services) + 1).alias("service"),
        ),
    }
    if extended:
        doctors_lo, doctors = plan.roles["doctor"]
        out["nurse_assigned"] = spark.range(doctors_lo, doctors_lo + doctors).select(
            (oid - doctors_lo + 1).alias("nurse_doctor_id"),
            oid.alias("doc_id"),
            plan.role_id("nurse", "assign", oid).alias("nurse_id"),
        )
        out["complete_order"] = spark.range(1, n_orders + 1).select(
            oid.alias("com_ord_id"), oid.alias("order_id"), plan.role_id("storekeeper", "stk", oid).alias("stk_id")
        )
    return out


def gen_invoices(plan: GenerationPlan, tables: dict[str, DataFrame], extended: bool = False) -> dict[str, DataFrame]:
    """One invoice for most orders, billed at the priced order lines, due 30 days after issue;
    with ``extended`` also one managing accountant per invoice."""
    seed, inv = plan.seed, F.col("order_id")
    totals = billing.order_totals(
        tables["med_order"], tables["order_medicine"], tables["order_service"], tables["medicine"], tables["service"]
    )
    issued = _ts(plan.start, pick(seed, "idate", inv, int(plan.span)))
    invoice = totals.where(pick(seed, "invoiced", inv, 100) < plan.volumes.invoiced_percent).select(
        inv.alias("inv_id"),
        plan.patient_id("ipat", inv).alias("patient_id"),
        issued.alias("invoice_date"),
        (issued + F.make_dt_interval(days=F.lit(30))).alias("payment_due_date"),
        (pick(seed, "tax", inv, 30) + 1).cast("int").alias("tax_amount"),
        F.col("total_amount").cast("int").alias("total_amount"),
    )
    out = {"invoice": invoice}
    if extended:
        out["manage_invoice"] = invoice.select(
            F.col("inv_id").alias("man_inv_id"), plan.role_id("accountant", "acc", F.col("inv_id")).alias("acc_id"), "inv_id"
        )
    return out


def gen_qualifications(plan: GenerationPlan) -> dict[str, DataFrame]:
    """Zero to two distinct qualification labels per doctor and per nurse."""

    def held(role: str) -> DataFrame:
        lo, size = plan.roles[role]
        pid = F.col("id")
        ranked = F.array_sort(
            F.array(*[F.struct(_h(plan.seed, f"q{i}", pid).alias("h"), F.lit(q).alias("q")) for i, q in enumerate(QUALIFICATIONS)])
        )
        chosen = F.slice(ranked, 1, pick(plan.seed, f"{role}-quals", pid, 3).cast("int"))
        return plan.spark.range(lo, lo + size).select(F.explode(chosen).alias("x"), pid.alias("person_id")).select(
            F.col("x.q").alias("descrip"), "person_id"
        )

    return {"doctor_qualifications": held("doctor"), "nurse_qualifications": held("nurse")}


def generate(
    spark: SparkSession,
    scale: float = 1.0,
    seed: int = 42,
    as_of: dt.date | None = None,
    volumes: Volumes = Volumes(),
    name_pool: DataFrame | None = None,
    extended: bool = False,
) -> dict[str, DataFrame]:
    """The twelve hospital tables at ``scale`` (1.0 is about 3.8 million appointments).

    With ``extended`` the qualification, mail and link tables are added:
    zero to two qualifications per doctor and nurse, one nurse assigned per
    doctor, one managing accountant per invoice, one storekeeper per order,
    medicine requests and service provisions (a quarter as many as orders
    each), and an empty mail table.
    """
    plan = plan_generation(spark, scale, seed, as_of, volumes)
    tables: dict[str, DataFrame] = {"person": gen_people(plan, name_pool)}
    tables.update(gen_roles(plan))
    tables.update(gen_price_lists(plan))
    tables["appointment"] = gen_appointments(plan)
    tables["medical_chart"] = gen_charts(plan, tables["patient"], tables["person"])
    tables["report"] = gen_reports(plan)
    tables.update(gen_activity(plan, extended))
    tables.update(gen_links(plan, extended))
    tables.update(gen_invoices(plan, tables, extended))
    names = LOAD_ORDER
    if extended:
        tables.update(gen_qualifications(plan))
        tables["mail"] = spark.createDataFrame([], TABLES["mail"].schema)
        names = LOAD_ORDER + EXTENDED_ORDER
    return {name: tables[name].select(*TABLES[name].column_names) for name in names}


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, rows) for each generated table."""
    frames = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in tables.items()]
    return reduce(lambda a, b: a.unionByName(b), frames)
