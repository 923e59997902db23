"""Double registrations with planted typing errors."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from clinic_analytics.plans import linkage, people
from clinic_analytics.schema import TABLES
from conftest import data_dir


def _mistyped(dice, row):
    """A made-up second registration of a person with one typing error."""
    copy = dict(row)
    field = dice.choice([f for f in ("name", "surname", "ssn", "date_of_birth") if row[f]])
    if field == "date_of_birth":
        while copy[field] == row[field]:
            text = list(str(row[field]))
            text[dice.choice([2, 3, 5, 6, 8, 9])] = dice.choice("0123456789")
            try:
                copy[field] = dt.date.fromisoformat("".join(text))
            except ValueError:
                pass
        return copy
    text, letters = row[field], "0123456789" if field == "ssn" else "abcdefghijklmnopqrstuvwxyz"
    k = dice.randrange(len(text))
    swapped = text[:k] + text[k + 1 : k + 2] + text[k] + text[k + 2 :]
    copy[field] = dice.choice([text[:k] + dice.choice(letters) + text[k + 1 :], text[:k] + text[k + 1 :], text[:k] + dice.choice(letters) + text[k:], swapped])
    return copy


def test_copies_with_typing_errors_are_found(spark):
    person = spark.read.parquet(f"{data_dir('sf0.1')}/person.parquet")
    rows = [r.asDict() for r in person.collect()]
    dice, top = random.Random(11), max(r["person_id"] for r in rows)
    copies = [_mistyped(dice, r) | {"person_id": top + 1 + k, "source": r["person_id"]} for k, r in enumerate(dice.sample(rows, len(rows) // 100))]
    human = {r.person_id: r.cluster for r in people.person_identity_clusters(person).collect()}
    human |= {c["person_id"]: human.get(c["source"], c["source"]) for c in copies}
    columns = TABLES["person"].column_names
    frame = spark.createDataFrame([tuple(r[c] for c in columns) for r in rows + copies], TABLES["person"].schema)
    found = [tuple(r) for r in linkage.likely_same_person(frame).collect()]
    pairs = {(a, b) for a, b, _ in found}
    assert len(pairs) == len(found) and all(a < b and 0.5 <= s <= 1 for a, b, s in found)
    whole = [c for c in copies if c["name"] and c["surname"] and c["ssn"]]
    assert sum((c["source"], c["person_id"]) in pairs for c in whole) >= 0.9 * len(whole)
    assert sum(human.get(a, a) != human.get(b, b) for a, b in pairs) <= 0.05 * len(pairs)


def test_writing_does_not_matter(spark):
    born = dt.date(1980, 5, 17)
    # Made-up people; the first two are one, the others share only a birth date or a surname.
    rows = [(1, "912-00-1234", None, "José", "Núñez", born, "m"), (2, "912001234", None, " JOSE ", "nunez", dt.date(1980, 5, 12), "M")]
    rows += [(k, f"9{k:02}-55-{k * 37 % 10000:04}", None, f"N{k}x", f"F{k * 7 % 50}y", dt.date(1950 + k % 50, 1 + k % 12, 1 + k % 28), "f") for k in range(10, 99)]
    frame = spark.createDataFrame(rows, TABLES["person"].schema)
    assert [(r.person_a, r.person_b) for r in linkage.likely_same_person(frame).collect()] == [(1, 2)]
    assert linkage.likely_same_person(frame.where(F.lit(False))).count() == 0
