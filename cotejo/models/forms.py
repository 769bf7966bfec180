"""Models trained on application form data."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, FeatureHasher
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, split, tanh, year

from cotejo.catalog import PERSON
from cotejo.functions.labels import any_flag_set
from cotejo.functions.text import fold
from cotejo.models.training import (
    held_out,
    build_logistic_regression,
    predict_label,
    predict_probability,
    collapse_to_weighted_examples,
)
from cotejo.operators.groups import keep_first
from cotejo.operators.joins import drop_null_keys
from cotejo.plans.identity import compute_declaration_distances, known_birth_date
from cotejo.plans.screening import evaluate_rules
from cotejo.rules import CURRENT_LIMITS, RULES, Limits
from cotejo.sinks.scratch import materialize
from cotejo.sources.delivery import StoredDelivery

_WORD_HASH_BUCKETS = 2**16


def predict_risk(
    delivery: StoredDelivery, limits: Limits = CURRENT_LIMITS
) -> DataFrame:
    """Return each held-out member's screening outcome and failure probability given their form.

    Forms are deduplicated to one per member so that every member has equal weight.
    """
    birth_year = year(known_birth_date("fnac_orig"))
    features = {
        "age": coalesce(tanh((1975 - birth_year) / 40), lit(0.0)),
        "kind": fold("tipo_ef"),
        "activity": fold("cod_actividad"),
        "occupation": fold("ocupacion"),
        "province": fold("prov_orig"),
        "sex": fold("sexo_origen"),
        "in_cooperative": col("coop_proyecto").isNotNull(),
    }
    forms = (
        drop_null_keys(delivery.roster, PERSON)
        .withColumns(features)
        .select(PERSON, *features)
    )
    labels = evaluate_rules(delivery, limits).select(
        PERSON, any_flag_set(RULES).cast("int").alias("label")
    )
    members = materialize(
        keep_first(
            forms, [PERSON], f"struct(isnull(activity), {', '.join(features)})"
        ).join(labels, PERSON)
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=2**12
    )
    scored = predict_probability(
        hasher.transform(
            collapse_to_weighted_examples(members.where(~held_out(PERSON)), *features)
        ),
        hasher.transform(members.where(held_out(PERSON))),
        penalty=0.003,
    )
    return scored.select(PERSON, "label", "score")


def predict_grade(delivery: StoredDelivery) -> DataFrame:
    """Predict reliability grades for held-out and ungraded members from identity edit distances."""
    grades = delivery.identities.groupBy(PERSON).agg(
        F.min("grado_confiab").alias("label")
    )
    features = {
        field: expr(f"string(coalesce({field}_distance, -1))")
        for field in ("name", "birth", "document")
    }
    distances = compute_declaration_distances(delivery, limit=2)
    members = materialize(distances.join(grades, PERSON).withColumns(features))
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=2**10
    )
    is_target = held_out(PERSON) | col("label").isNull()
    predictions = predict_label(
        hasher.transform(
            collapse_to_weighted_examples(members.where(~is_target), *features)
        ),
        hasher.transform(members.where(is_target)),
        build_logistic_regression(penalty=0.0003),
        "predicted_grade",
    )
    return predictions.select(PERSON, "label", "predicted_grade")


def predict_activity(roster: DataFrame) -> DataFrame:
    """Predict activity codes for held-out and uncoded forms from their work descriptions.

    Words are hashed into buckets before aggregation, which bounds the size of each form's word set
    regardless of its row count.
    """
    words = split(coalesce(fold("descr_trabajo"), lit("")), " ")
    forms = materialize(
        drop_null_keys(roster, "qid", "descr_trabajo")
        .select("qid", "cod_actividad", explode(words).alias("word"))
        .groupBy("qid")
        .agg(
            F.min("cod_actividad").alias("label"),
            lit(1).alias("weight"),
            expr(
                f"collect_set(string(pmod(xxhash64(word), {_WORD_HASH_BUCKETS}))) AS words"
            ),
        )
    )
    vectorizer = CountVectorizer(
        inputCol="words", outputCol="features", vocabSize=_WORD_HASH_BUCKETS
    )
    is_target = held_out("qid") | col("label").isNull()
    forms = vectorizer.fit(forms.where(~is_target)).transform(forms)
    predictions = predict_label(
        forms.where(~is_target),
        forms.where(is_target),
        NaiveBayes(smoothing=0.5),
        "predicted_code",
    )
    return predictions.select("qid", "label", "predicted_code")


def screen_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability of failing screening from form data alone, to prioritise reviews."""
    return predict_risk(StoredDelivery(spark, folder))


def identity_grade_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict reliability grades from the agreement between declared and registered data."""
    return predict_grade(StoredDelivery(spark, folder))


def activity_code_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict activity codes from free-text work descriptions."""
    return predict_activity(StoredDelivery(spark, folder).roster)
