"""Learned fill-ins where the rules and the data leave gaps, with Spark ML.

* :func:`title_family_model` learns the title family from the free-text
  title and assigns one to lines whose family is missing or not accepted.
* :func:`country_model` learns a location's country from its text and
  proposes one where the ordered rules fall back to the scraper's country.
* :func:`salary_model` learns yearly salary from title family, corrected
  country, schedule, flags and skills, and predicts it where it is missing.

Training and scoring are distributed Spark ML jobs (feature hashing or
vocabularies with bounded size, tree-aggregated gradient steps); no table
passes through the driver. Each function returns the fitted pipeline and the
scored rows, so callers can evaluate the model on held-out rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    CountVectorizer,
    HashingTF,
    IDF,
    IndexToString,
    NGram,
    OneHotEncoder,
    RegexTokenizer,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobmart.functions.text import COUNTRY_RULES, classify_by_rules
from jobmart.plans.analytics import skill_set
from jobmart.sources.sinks import shared_root


@dataclass
class Scored:
    model: object
    predictions: DataFrame


def _text_features(input_col: str, prefix: str, vocabulary: int | None = None) -> list:
    """Lower-cased word tokens plus word bigrams, IDF-weighted.

    By default terms are hashed: every one counts, however rare, and the
    model's size does not grow with the texts. With few training rows, where
    terms of a single row would only be learnt by heart, give the largest
    ``vocabulary`` instead: it keeps the terms of at least two rows.
    """
    terms, counts = f"{prefix}_terms", f"{prefix}_tf"
    counted = (HashingTF(inputCol=terms, outputCol=counts, numFeatures=1 << 17) if vocabulary is None
               else CountVectorizer(inputCol=terms, outputCol=counts, vocabSize=vocabulary, minDF=2.0))
    return [
        RegexTokenizer(inputCol=input_col, outputCol=f"{prefix}_words", pattern=r"[^\p{L}\p{N}]+",
                       toLowercase=True, minTokenLength=1),
        NGram(n=2, inputCol=f"{prefix}_words", outputCol=f"{prefix}_bigrams"),
        SQLTransformer(statement=f"SELECT *, concat({prefix}_words, {prefix}_bigrams) AS {prefix}_terms FROM __THIS__"),
        counted,
        IDF(inputCol=f"{prefix}_tf", outputCol=f"{prefix}_features", minDocFreq=1),
    ]


@dataclass
class Classifier:
    """A text pipeline plus the label names its class indices stand for."""

    model: PipelineModel
    labels: list[str]

    def score(self, rows: DataFrame, out_col: str) -> DataFrame:
        scored = self.model.transform(rows)
        named = IndexToString(inputCol="prediction", outputCol=out_col, labels=self.labels).transform(scored)
        return named.withColumn("confidence", F.array_max(vector_to_array("probability")))


def fit_text_classifier(train: DataFrame, text_col: str, label_col: str, prefix: str,
                        vocabulary: int | None = None) -> Classifier:
    """Multinomial logistic regression on the text features of ``text_col``.

    Labels are indexed on the training rows only, outside the scoring
    pipeline, so scoring never drops rows whose own label is missing or new.
    """
    indexer = StringIndexer(inputCol=label_col, outputCol="label", handleInvalid="skip").fit(train)
    indexed = indexer.transform(train)
    pipeline = Pipeline(stages=[
        *_text_features(text_col, prefix, vocabulary),
        LogisticRegression(featuresCol=f"{prefix}_features", labelCol="label", maxIter=50, regParam=0.001,
                           elasticNetParam=0.0, family="multinomial"),
    ])
    return Classifier(pipeline.fit(indexed), list(indexer.labels))


# --- title family ----------------------------------------------------------------

def title_family_training(lines: DataFrame, accepted: DataFrame) -> DataFrame:
    """Titled lines whose family is one of the accepted families (exact)."""
    families = accepted.filter(F.col("column_name") == "job_title_short").select(F.col("value").alias("__f"))
    titled = lines.filter(F.col("job_title").isNotNull())
    return titled.join(F.broadcast(families.distinct()), F.col("job_title_short") == F.col("__f"), "left_semi")


def title_family_model(lines: DataFrame, accepted: DataFrame, train: DataFrame | None = None) -> Scored:
    """Fit on lines with an accepted family; score titled lines whose family is missing or not accepted.

    ``lines`` are export lines with ``line_no``, ``job_title`` and
    ``job_title_short``; ``train`` overrides the training rows (e.g. a split).
    """
    train = title_family_training(lines, accepted) if train is None else train
    clf = fit_text_classifier(train, "job_title", "job_title_short", "title")
    known = title_family_training(lines, accepted).select("line_no")
    todo = lines.filter(F.col("job_title").isNotNull()).join(known, "line_no", "left_anti")
    scored = clf.score(todo, "predicted_title_short")
    return Scored(clf, scored.select("line_no", "job_title", "job_title_short", "predicted_title_short",
                                     "confidence"))


# --- country of a location ---------------------------------------------------------

def location_examples(stg: DataFrame) -> DataFrame:
    """Distinct locations with the rule country (NULL when the rules fall back) and a label.

    A location is labelled by a text rule when one fires, else by a scraper
    country that the location text itself names (case ignored); other
    locations are unlabelled and are what the model is for.
    """
    per_location = stg.filter(F.col("job_location").isNotNull()).groupBy("job_location").agg(
        F.min("job_country").alias("source_country")
    )
    rule = classify_by_rules("job_location", COUNTRY_RULES, F.lit(None).cast("string"))
    corroborated = F.when(
        F.col("source_country").isNotNull()
        & F.lower("job_location").contains(F.lower("source_country")), F.col("source_country")
    )
    return per_location.select(
        "job_location", "source_country", rule.alias("rule_country"),
        F.coalesce(rule, corroborated).alias("label_country"),
    )


def country_model(stg: DataFrame, train: DataFrame | None = None) -> Scored:
    """Fit on labelled locations; propose a country for locations the rules leave to the scraper."""
    examples = location_examples(stg)
    train = examples.filter(F.col("label_country").isNotNull()) if train is None else train
    clf = fit_text_classifier(train, "job_location", "label_country", "loc", 1 << 20)
    todo = examples.filter(F.col("label_country").isNull())
    scored = clf.score(todo, "predicted_country")
    return Scored(clf, scored.select("job_location", "source_country", "predicted_country", "confidence"))


# --- yearly salary ----------------------------------------------------------------------

CATEGORICAL = ("job_title_short", "country", "job_schedule_type")
FLAGS = ("job_work_from_home", "job_no_degree_mention", "job_health_insurance")


def salary_features(stg: DataFrame, dim_locations: DataFrame) -> DataFrame:
    """One row per staged posting: categorical attributes, flags, skill set and salary."""
    countries = dim_locations.select("job_location", F.col("job_country").alias("country"))
    return stg.join(countries, "job_location", "left").select(
        "raw_id", "salary_year_avg",
        *[F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in ("job_title_short", "country", "job_schedule_type")],
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.5)).alias(c) for c in FLAGS],
        skill_set(F.col("job_type_skills")).alias("skills"),
    )


def salary_model(stg: DataFrame, dim_locations: DataFrame, train: DataFrame | None = None) -> Scored:
    """Fit a regularised linear model of log salary on postings with a yearly salary; predict the rest.

    Working on the log scale keeps predictions positive and makes effects
    multiplicative (a country or skill raises pay by a share, not an amount).
    The ridge penalty is chosen on a held-out fifth of the training rows, so
    where the attributes carry little signal the model shrinks towards the
    average instead of fitting noise.
    """
    rows = salary_features(stg, dim_locations)
    train = rows.filter(F.col("salary_year_avg").isNotNull()) if train is None else train
    stages = []
    for c in CATEGORICAL:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_idx", outputCol=f"{c}_vec", handleInvalid="keep"))
    stages.append(HashingTF(inputCol="skills", outputCol="skills_vec", binary=True, numFeatures=1 << 11))
    stages.append(VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + list(FLAGS) + ["skills_vec"],
                                  outputCol="features"))
    regression = LinearRegression(featuresCol="features", labelCol="log_salary", elasticNetParam=0.0, maxIter=100)
    stages.append(regression)
    grid = ParamGridBuilder().addGrid(regression.regParam, [0.01, 0.1, 1.0, 10.0]).build()
    search = TrainValidationSplit(
        estimator=Pipeline(stages=stages), estimatorParamMaps=grid, trainRatio=0.8, seed=17,
        evaluator=RegressionEvaluator(labelCol="log_salary", predictionCol="prediction", metricName="rmse"),
    )
    shared_root(stg.sparkSession)
    # Stored once: rows computed anew could fall on both sides of the search's random split.
    examples = train.filter(F.col("salary_year_avg") > 0).withColumn("log_salary", F.log("salary_year_avg")).checkpoint()
    model = search.fit(examples).bestModel
    todo = rows.filter(F.col("salary_year_avg").isNull())
    scored = model.transform(todo).withColumn("predicted_salary_year", F.exp("prediction"))
    return Scored(model, scored.select("raw_id", "job_title_short", "country", "job_schedule_type",
                                       "predicted_salary_year"))
