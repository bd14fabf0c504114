"""Matched controls against the largest possible matching, and predictions by
their error and by what they must not know.  All patients are made up."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from itemsight.plans import controls, prediction
from itemsight.sources.tables import SCHEMAS


def write(spark, folder, patients, expression):
    spark.createDataFrame(patients, SCHEMAS["patients"]).write.parquet(f"{folder}/patients.parquet")
    spark.createDataFrame(expression, SCHEMAS["gene_expression"]).write.parquet(f"{folder}/gene_expression.parquet")


def largest_matching(cases, others, gap):
    """Number of cases that can have a control, by augmenting paths."""
    taken = {}

    def place(case, seen):
        for i, (sex, age) in enumerate(others):
            if i not in seen and sex == case[0] and abs(age - case[1]) <= gap:
                seen.add(i)
                if i not in taken or place(taken[i], seen):
                    taken[i] = case
                    return True
        return False

    return sum(place(case, set()) for case in cases)


@pytest.mark.parametrize("seed,gap", [(0, 2), (1, 1), (2, 0), (3, 5)])
def test_as_many_cases_as_possible_get_a_control(spark, seed, gap):
    rng = random.Random(seed)
    people = [(f"p{i}", rng.choice("FM"), rng.randint(40, 40 + 15 * (1 + seed)), rng.random() < 0.5) for i in range(90)]
    found = controls.match_by_age(spark.createDataFrame(people, "patient_id string, sex string, age int, is_case boolean"), gap).collect()
    known = {p: (sex, age, case) for p, sex, age, case in people}
    assert sorted(r["case_id"] for r in found) == sorted(p for p in known if known[p][2])
    pairs = [r for r in found if r["control_id"] is not None]
    assert len({r["control_id"] for r in pairs}) == len(pairs)
    for r in found:
        assert (r["sex"], r["age"], True) == known[r["case_id"]]
    for r in pairs:
        assert known[r["control_id"]] == (r["sex"], r["control_age"], False) and abs(r["age"] - r["control_age"]) <= gap
    cases, others = ([(s, a) for s, a, case in known.values() if case == role] for role in (True, False))
    assert len(pairs) == largest_matching(cases, others, gap)


def test_who_takes_part_in_matching(spark, scratch):
    patients = [
        ("id", 0, "sex", "", "leukemia", "response"),
        (" a\t", 50, " female", "", "x leukemia", "r"),
        ("a", None, None, "", "diabetes", "r"),
        ("b", 52, "f", "", None, "r"),
        ("c", 50, "F", "", "Leukemia", None),  # a short line
        ("d", 50, "F", "", "", "r"),
        ("d", 51, "F", "", "", "r"),  # two ages
        ("e", 50, "U", "", "", "r"),
        ("f", 50, "M", "", "lymphoma", "r"),
        ("g", 50, "F", "", "lymphoma", "r"),  # not measured
        ("h", 50, "F", "", "melanoma", "r"),  # not measured
    ]
    write(spark, scratch, patients, [(p, 1, None) for p in ["a", "a", " b", "c", "d", "e", "f", "id"]])
    found = sorted(map(tuple, controls.matched_controls(spark, scratch).collect()))
    assert found == [("a", "F", 50, "b", 52), ("f", "M", 50, None, None)]


def study(rng, n):
    """Patients of whom those with gene 7 high mostly have cancer."""
    patients, expression = [], []
    for i in range(n):
        high = rng.random() < 0.5
        sick = rng.random() < (0.8 if high else 0.3)
        patients.append([f"p{i}", 50, "F", "", "leukemia" if sick else "asthma", "r" if i % 10 else None])
        expression.append((f"p{i}", 7, 2e6 if high else 1e6))
        expression += [(f"p{i}", rng.randint(8, 300), rng.choice([1e6, 2e6, None, float("nan")])) for _ in range(5)]
    return patients, expression


def test_prediction_beats_the_share_and_ignores_the_own_diagnosis(spark, scratch):
    patients, expression = study(random.Random(4), 2300)
    write(spark, f"{scratch}/one", patients, expression)
    first = {r["patient_id"]: r for r in prediction.cancer_prediction(spark, f"{scratch}/one", report=f"{scratch}/report").collect()}
    assert len(first) == 2300 and all(0 <= r["probability"] <= 1 for r in first.values())
    assert all((first[p[0]]["has_cancer"] is None) == (p[5] is None) for p in patients)
    report = spark.read.parquet(f"{scratch}/report").first()
    assert report["n_known"] == 2070 and report["model_error"] < 0.9 * report["share_error"]
    patients[1][4] = "asthma" if patients[1][4] == "leukemia" else "leukemia"
    write(spark, f"{scratch}/two", patients, expression)
    second = {r["patient_id"]: r for r in prediction.cancer_prediction(spark, f"{scratch}/two").collect()}
    assert first["p1"]["has_cancer"] != second["p1"]["has_cancer"]
    assert first["p1"]["probability"] == pytest.approx(second["p1"]["probability"], abs=1e-6)


@pytest.mark.parametrize("known", [0, 1, 3])
def test_prediction_with_few_or_no_diagnoses(spark, scratch, known):
    patients = [(f"p{i}", 50, "F", "", "leukemia", "r" if i < known else None) for i in range(5)]
    write(spark, scratch, patients, [(f"p{i}", 1, 1.0) for i in range(6)] + [("p7", 1, None), ("p8", 1, float("nan"))])
    found = {r["patient_id"]: r for r in prediction.cancer_prediction(spark, scratch).collect()}
    assert sorted(found) == [f"p{i}" for i in range(6)]
    assert [found[f"p{i}"]["has_cancer"] for i in range(6)] == [True] * known + [None] * (6 - known)
    assert all((r["probability"] is None) == (known == 0) for r in found.values())


def test_without_measurements(spark, scratch):
    write(spark, scratch, [("p", 50, "F", "", "leukemia", "r")], [])
    assert prediction.cancer_prediction(spark, scratch).collect() == []
    assert controls.matched_controls(spark, scratch).collect() == []


def test_on_generated_tables(spark, data_dir, scratch):
    folder = os.path.join(data_dir, "sf0.01")
    prediction.cancer_prediction(spark, folder, report=f"{scratch}/report")
    report = spark.read.parquet(f"{scratch}/report").first()
    assert report["model_error"] < 0.97 * report["share_error"]
    pairs = controls.matched_controls(spark, os.path.join(data_dir, "odd")).cache()
    assert pairs.count() == pairs.select("case_id").distinct().count() > 0
    assert pairs.where(F.abs(F.col("age") - F.col("control_age")) > 2).isEmpty()
