"""Cancer-free controls for the patients of the cancer cohort."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from itemsight.functions.text import trim_control, whitespace_tokens
from itemsight.operators.ranking import global_rank
from itemsight.session import materialize
from itemsight.sources import readers
from itemsight.sources.readers import CANCERS
from itemsight.sources.tables import read_table


def people_of(patients: DataFrame, diseases=CANCERS) -> DataFrame:
    """``patient_id, sex, age, is_case`` of the patients whose well-formed
    metadata rows agree on one known sex (``F`` or ``M``) and one age; a case
    has a row that names one of ``diseases``."""
    letter = F.upper(F.regexp_extract("sex", r"^\s*([FfMm])", 1))
    named = F.arrays_overlap(whitespace_tokens("diseases"), F.array(*map(F.lit, diseases)))
    rows = patients.where(readers.valid_patient_rows(patients)).select(
        trim_control("patient_id").alias("patient_id"), F.when(letter != "", letter).alias("sex"), "age", F.coalesce(named, F.lit(False)).alias("named")
    )
    known = rows.groupBy("patient_id").agg(
        F.min("sex").alias("sex"), F.max("sex").alias("_sex"), F.min("age").alias("age"), F.max("age").alias("_age"), F.bool_or("named").alias("is_case")
    )
    return known.where("sex = _sex AND age = _age").drop("_sex", "_age")


def match_by_age(people: DataFrame, max_gap: int) -> DataFrame:
    """``case_id, sex, age, control_id, control_age``: every case with a control
    of its own, of the same sex and at most ``max_gap`` years older or younger,
    or with nulls.  No other pairing gives more cases a control.

    All people stand in one order by sex, role and age.  How many of which age
    meet is settled on the head counts per age alone, oldest last, where each
    case takes the youngest control left that is near enough; the people then
    find each other by their places in the order.
    """
    placed = materialize(global_rank(people, [("sex", False), ("is_case", False), ("age", False), ("patient_id", False)], "place"), "people")
    ages = placed.groupBy("sex", "is_case", "age").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))

    def meet(ages: pd.DataFrame) -> pd.DataFrame:
        ages = ages.sort_values("age")
        controls = [list(row) for row in ages.loc[~ages["is_case"], ["age", "first", "n"]].itertuples(index=False)]
        met, youngest = [], 0
        for sex, age, first, n in ages.loc[ages["is_case"], ["sex", "age", "first", "n"]].itertuples(index=False):
            while n and youngest < len(controls) and controls[youngest][0] <= age + max_gap:
                control_age, control, left = controls[youngest]
                taken = min(n, left) if control_age >= age - max_gap else 0
                if taken:
                    met.append((sex, age, first, control, taken))
                    first, n = first + taken, n - taken
                controls[youngest][1:] = control + taken, left - taken
                if n:  # this age is used up, or too young for this case and all later ones
                    youngest += 1
        return pd.DataFrame(met, columns=["sex", "age", "first", "control", "n"])

    # A few rows per age: small enough to be broadcast by its written size.
    met = materialize(ages.groupBy("sex").applyInPandas(meet, "sex string, age int, first long, control long, n long"), "ages-met")
    cases, controls = placed.where("is_case").alias("c"), placed.where("NOT is_case")
    near = F.expr("c.sex = m.sex AND c.age = m.age AND place >= first AND place < first + n")
    # Cases left alone ask for a place that nobody has, each another one.
    asking = cases.join(met.alias("m"), near, "left").select(
        F.col("patient_id").alias("case_id"), "c.sex", "c.age", F.coalesce(F.expr("place - first + control"), -F.col("place")).alias("asked")
    )
    found = controls.select(F.col("place").cast("long").alias("asked"), F.col("patient_id").alias("control_id"), F.col("age").alias("control_age"))
    return asking.join(found, "asked", "left").drop("asked")


def matched_controls(spark: SparkSession, folder: str, max_gap: int = 2, diseases=CANCERS) -> DataFrame:
    """Measured cancer patients, each beside a measured cancer-free patient of
    the same sex and similar age, for as many of them as possible."""
    measured = readers.read_expression(spark, folder).select("patient_id").distinct()
    people = people_of(read_table(spark, folder, "patients"), diseases)
    return match_by_age(people.join(measured, "patient_id", "left_semi"), max_gap)
