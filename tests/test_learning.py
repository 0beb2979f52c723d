"""Learned fill-ins must beat naive baselines on held-out rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from jobmart.plans.learning import (
    country_model,
    fit_text_classifier,
    location_examples,
    salary_features,
    salary_model,
    title_family_model,
    title_family_training,
)
from jobmart.plans.raw import jobs_raw, nulled_export
from jobmart.plans.warehouse import model_graph
from jobmart.sources.files import read_table


@pytest.fixture(scope="module")
def sf(data_root):
    return str(data_root / "sf0.01")


def test_title_family_accuracy(spark, sf):
    lines = nulled_export(read_table(spark, sf, "job_export"))
    labelled = title_family_training(lines, read_table(spark, sf, "accepted_values"))
    train, test = labelled.randomSplit([0.8, 0.2], seed=11)
    clf = fit_text_classifier(train, "job_title", "job_title_short", "title")
    scored = clf.score(test, "predicted")
    acc = scored.agg(F.avg((F.col("predicted") == F.col("job_title_short")).cast("double"))).first()[0]
    majority = test.groupBy("job_title_short").count().agg(F.max("count")).first()[0] / test.count()
    assert acc > 0.8 and acc > majority + 0.3
    out = title_family_model(lines, read_table(spark, sf, "accepted_values")).predictions
    assert out.filter(F.col("predicted_title_short").isNull()).count() == 0


def test_country_model_accuracy(spark, sf):
    stg = model_graph(jobs_raw(read_table(spark, sf, "job_export"), "2024-01-01 00:00:00")).stg_jobs.cache()
    labelled = location_examples(stg).filter(F.col("label_country").isNotNull())
    train, test = labelled.randomSplit([0.8, 0.2], seed=5)
    clf = fit_text_classifier(train, "job_location", "label_country", "loc", 1 << 14)
    scored = clf.score(test, "predicted")
    acc = scored.agg(F.avg((F.col("predicted") == F.col("label_country")).cast("double"))).first()[0]
    assert acc > 0.7
    assert country_model(stg).predictions.count() == location_examples(stg).filter(
        F.col("label_country").isNull()).count()


def _held_out_errors(stg, dim_locations, seed=3):
    rows = salary_features(stg, dim_locations).filter(F.col("salary_year_avg").isNotNull())
    train, test = rows.randomSplit([0.8, 0.2], seed=seed)
    fitted = salary_model(stg, dim_locations, train=train).model
    pred = fitted.transform(test)
    mean_log = train.agg(F.avg(F.log("salary_year_avg"))).first()[0]
    model_err = pred.agg(F.sqrt(F.avg((F.col("prediction") - F.log("salary_year_avg")) ** 2))).first()[0]
    base_err = test.agg(F.sqrt(F.avg((F.lit(mean_log) - F.log("salary_year_avg")) ** 2))).first()[0]
    return model_err, base_err


def test_salary_model_on_the_export(spark, sf):
    """The export's salaries barely depend on the attributes: the model must not do worse than the mean."""
    wh = model_graph(jobs_raw(read_table(spark, sf, "job_export"), "2024-01-01 00:00:00"))
    stg = wh.stg_jobs.cache()
    model_err, base_err = _held_out_errors(stg, wh.dim_locations)
    assert model_err <= base_err * 1.02
    assert salary_model(stg, wh.dim_locations).predictions.filter(F.col("predicted_salary_year") <= 0).count() == 0


def test_salary_model_learns_real_effects(spark):
    """Made-up postings whose pay depends on family, country and one skill: the model must find it."""
    import random

    rnd = random.Random(1)
    families = {"Data Analyst": 80_000, "Data Engineer": 120_000, "Cloud Engineer": 140_000}
    countries = {"Austin, TX": 1.3, "Berlin, Germany": 1.0, "Pune, India": 0.5}
    rows = []
    for i in range(1500):
        fam, loc = rnd.choice(list(families)), rnd.choice(list(countries))
        spark_skill = rnd.random() < 0.5
        pay = families[fam] * countries[loc] * (1.2 if spark_skill else 1.0) * math.exp(rnd.gauss(0, 0.05))
        skills = {"libraries": ["spark"]} if spark_skill else {"programming": ["sql"]}
        rows.append((i, fam, loc, "Full-time", True, False, True, pay if i % 3 else None, skills))
    stg = spark.createDataFrame(rows, "raw_id long, job_title_short string, job_location string, "
                                      "job_schedule_type string, job_work_from_home boolean, "
                                      "job_no_degree_mention boolean, job_health_insurance boolean, "
                                      "salary_year_avg double, job_type_skills map<string,array<string>>")
    locations = spark.createDataFrame([(k, v) for k, v in
                                       {"Austin, TX": "United States", "Berlin, Germany": "Germany",
                                        "Pune, India": "India"}.items()], "job_location string, job_country string")
    model_err, base_err = _held_out_errors(stg, locations)
    assert model_err < 0.3 * base_err
