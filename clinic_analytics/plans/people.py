"""People: households, likely duplicate registrations and care teams.

Duplicate candidates come from two equi-joins (birth date with id number,
birth date with normalised full name), never from comparing everyone with
everyone.  Identity clusters link each member of a matching group to the
group's smallest id (a star), so a large group adds one edge per member, not
one per pair, before the connected-components rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinic_analytics.functions.text import fold_and_squash, name_key
from clinic_analytics.operators.components import connected_components, with_component_size
from clinic_analytics.operators.core import spread
from clinic_analytics.session import checkpoint_root


def shared_addresses(person: DataFrame) -> DataFrame:
    """Normalised addresses held by two or more people, with the distinct surnames there."""
    keyed = spread(person.where(F.col("address").isNotNull()).select("address", "person_id", "surname")).select(
        fold_and_squash(F.col("address")).alias("address_key"), "person_id", "surname"
    )
    return (
        keyed.groupBy("address_key")
        .agg(F.countDistinct("person_id").alias("persons"), F.countDistinct("surname").alias("surnames"))
        .where(F.col("persons") >= 2)
    )


def _identity_keys(person: DataFrame) -> DataFrame:
    """The fields that duplicates are matched on, computed once for all joins over them."""
    checkpoint_root(person.sparkSession)
    cols = ("person_id", "date_of_birth", "ssn", "name", "surname")
    rows = person.where(F.col("person_id").isNotNull() & F.col("date_of_birth").isNotNull()).select(*cols)
    return spread(rows).select(
        "person_id",
        "date_of_birth",
        "ssn",
        name_key(F.col("name")).alias("nn"),
        name_key(F.col("surname")).alias("ns"),
    ).checkpoint()


def duplicate_patient_candidates(person: DataFrame) -> DataFrame:
    """Pairs (a < b) with the same birth date and the same id number or normalised full name."""
    keys = _identity_keys(person)
    a = keys.select(*[F.col(c).alias(f"a_{c}") for c in keys.columns])
    b = keys.select(*[F.col(c).alias(f"b_{c}") for c in keys.columns])
    same_ssn = F.coalesce(F.col("a_ssn") == F.col("b_ssn"), F.lit(False))
    same_name = F.coalesce((F.col("a_nn") == F.col("b_nn")) & (F.col("a_ns") == F.col("b_ns")), F.lit(False))
    ordered = F.col("a_person_id") < F.col("b_person_id")
    by_ssn = a.where(F.col("a_ssn").isNotNull()).join(
        b.where(F.col("b_ssn").isNotNull()),
        (F.col("a_date_of_birth") == F.col("b_date_of_birth")) & (F.col("a_ssn") == F.col("b_ssn")) & ordered,
    )
    by_name = a.where(F.col("a_nn").isNotNull() & F.col("a_ns").isNotNull()).join(
        b.where(F.col("b_nn").isNotNull() & F.col("b_ns").isNotNull()),
        (F.col("a_date_of_birth") == F.col("b_date_of_birth"))
        & (F.col("a_nn") == F.col("b_nn"))
        & (F.col("a_ns") == F.col("b_ns"))
        & ordered,
    )
    cols = [
        F.col("a_person_id").alias("person_a"),
        F.col("b_person_id").alias("person_b"),
        same_ssn.alias("same_ssn"),
        same_name.alias("same_name"),
    ]
    return by_ssn.select(*cols).unionByName(by_name.select(*cols)).dropDuplicates(["person_a", "person_b"])


def identity_links(person: DataFrame) -> DataFrame:
    """Star edges (src, dst): each member of a matching group to the group's smallest id."""
    keys = _identity_keys(person)

    def stars(df: DataFrame, cols: list[str]) -> DataFrame:
        groups = df.groupBy(*cols).agg(F.min("person_id").alias("hub"))
        return df.join(groups, cols, "inner").select(F.col("person_id").alias("src"), F.col("hub").alias("dst"))

    by_ssn = stars(keys.where(F.col("ssn").isNotNull()), ["date_of_birth", "ssn"])
    by_name = stars(keys.where(F.col("nn").isNotNull() & F.col("ns").isNotNull()), ["date_of_birth", "nn", "ns"])
    return by_ssn.unionByName(by_name).where(F.col("src") != F.col("dst"))


def person_identity_clusters(person: DataFrame) -> DataFrame:
    """Persons in clusters of two or more linked records: person_id, cluster, size."""
    links = identity_links(person)
    nodes = links.select(F.col("src").alias("id")).unionByName(links.select(F.col("dst").alias("id")))
    comps = with_component_size(connected_components(nodes, links))
    return comps.where(F.col("size") >= 2).select(
        F.col("id").alias("person_id"), F.col("component").alias("cluster"), "size"
    )


def care_team_components(appointment: DataFrame) -> DataFrame:
    """Doctors and nurses grouped by shared appointments: person_id, component, size."""
    pairs = (
        appointment.where(F.col("doctor_id").isNotNull() & F.col("nurse_id").isNotNull())
        .select(F.col("doctor_id").alias("src"), F.col("nurse_id").alias("dst"))
        .distinct()
    )
    nodes = (
        appointment.select(F.explode(F.array("doctor_id", "nurse_id")).alias("id"))
        .where(F.col("id").isNotNull())
        .distinct()
    )
    comps = with_component_size(connected_components(nodes, pairs))
    return comps.select(F.col("id").alias("person_id"), "component", "size")
