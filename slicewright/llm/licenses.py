"""Licence detection using only built-in Spark functions.

Each paragraph's word n-grams are joined to the features of a logistic regression model, whose size is
bounded by its training sample. A paragraph is labelled with every licence family of probability at least 0.5,
or ``unknown`` if there is none. A family is confirmed if the paragraph also contains most of one of its templates.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slicewright.llm.license_model import (
    LENGTH_CLASSES,
    WORD,
    LicenseModel,
    standard_model,
)
from slicewright.llm.license_texts import PROPRIETARY, UNKNOWN
from slicewright.llm.rows import DOC_KEY, key_columns, select_keyed_text

# A paragraph ends at a blank line, or at a line break after a sentence. Wrapped lines stay together.
PARAGRAPH_END = r"\n(?:\s*\n|(?<=[.!?]\n)|(?<=[.!?]\r\n))"
MIN_PROBABILITY = 0.5
MIN_TEMPLATE_SHARE = 0.8


def classify_paragraphs(
    docs: DataFrame, model: LicenseModel | None = None
) -> DataFrame:
    """Classify paragraphs by licence family, returning one row per paragraph and predicted family.

    Rows contain ``DOC_KEY``, ``paragraph`` (zero-based), ``family``, ``probability`` and the template match:
    ``template_share`` is the largest fraction of a template's bigrams found in the paragraph, ``confirmed`` is
    whether any template reaches ``MIN_TEMPLATE_SHARE``, and ``n_matched`` is the most bigrams matched in one that does.
    Paragraphs with no features are omitted, as they are ``unknown``. Duplicate rows are counted once.
    """
    model, spark = model or standard_model(), docs.sparkSession
    features = _create_literal_df(
        spark,
        "feature int, gram string, weights array<double>",
        zip(range(len(model.features)), model.features, model.weights.tolist()),
    )
    paragraph_key = [*DOC_KEY, "paragraph", "length"]
    words = F.split("gram", " ")
    feature_hashes = features.select(
        "feature", F.xxhash64(F.get(words, 0), F.get(words, 1)).alias("hash")
    )
    weight_sums = [F.sum(F.col("weights")[i]) for i in range(model.weights.shape[1])]
    biases = F.lit(model.bias.tolist())[F.col("length")]
    logits = F.zip_with(
        "sums", biases, lambda total, bias: total / F.sqrt(F.size("features")) + bias
    )
    license_prob = F.col("chances")[0]
    family_probs = F.slice("chances", 2, len(model.families))
    scored = (
        _hashed_ngrams(docs)
        .join(F.broadcast(feature_hashes), "hash")
        .groupBy(paragraph_key)
        .agg(F.explode(F.sort_array(F.collect_set("feature"))).alias("feature"))
        .join(F.broadcast(features.drop("gram")), "feature")
        .groupBy(paragraph_key)
        .agg(
            F.array(*weight_sums).alias("sums"),
            F.collect_list("feature").alias("features"),
        )
        .withColumn(
            "chances", F.transform(logits, lambda logit: 1 / (1 + F.exp(-logit)))
        )
        .withColumn(
            "probability", F.transform(family_probs, lambda prob: license_prob * prob)
        )
        .withColumn("family", F.lit(model.families))
    )
    likely_families = F.filter(
        F.arrays_zip("family", "probability"),
        lambda x: x["probability"] >= MIN_PROBABILITY,
    )
    unknown_prob = (
        1
        - license_prob
        + F.aggregate(family_probs, license_prob, lambda acc, prob: acc * (1 - prob))
    )
    unknown = F.array(
        F.struct(F.lit(UNKNOWN).alias("family"), unknown_prob.alias("probability"))
    )
    predictions = F.when(
        F.array_max("probability") >= MIN_PROBABILITY, likely_families
    ).otherwise(unknown)

    def compute_overlap(template: Column) -> Column:
        n_shared = F.size(F.array_intersect(template, "features"))
        return F.struct(
            (n_shared / F.size(template)).alias("share"), n_shared.alias("n")
        )

    templates = _create_literal_df(
        spark, "family string, templates array<array<int>>", model.templates.items()
    )
    n_matched = F.array_max(
        F.filter("compared", lambda overlap: overlap["share"] >= MIN_TEMPLATE_SHARE)[
            "n"
        ]
    )
    metrics = {
        "template_share": F.zeroifnull(F.array_max("compared.share")),
        "n_matched": F.zeroifnull(n_matched),
    }
    return (
        scored.select(*DOC_KEY, "paragraph", "features", F.inline(predictions))
        .join(F.broadcast(templates), "family", "left")
        .withColumn("compared", F.transform("templates", compute_overlap))
        .withColumns(metrics)
        .select(
            *DOC_KEY,
            "paragraph",
            "family",
            "probability",
            *metrics,
            (F.col("n_matched") > 0).alias("confirmed"),
        )
    )


def scan(docs: DataFrame, model: LicenseModel | None = None) -> DataFrame:
    """Return one row per document with ``doc_id``, its primary ``license`` and all confirmed ``licenses``.

    The primary licence has the most matched bigrams across all paragraphs, with ties going to the earliest.
    ``PROPRIETARY`` is reported only if no other licence is confirmed. ``probability``, ``template_share`` and
    ``paragraph`` come from the primary licence's highest-probability confirmed paragraph. They are null for
    documents with no confirmed licence, including null or empty ones, which are labelled ``unknown``.
    ``n_unconfirmed`` counts the classifier's predictions that no template confirmed.
    """
    is_confirmed = F.col("confirmed")
    ranked_licenses = F.col("stated")
    finding = F.struct(
        "probability", -F.col("paragraph"), "paragraph", "template_share"
    )
    family_stats = (
        classify_paragraphs(docs, model)
        .where(F.col("family") != UNKNOWN)
        .groupBy(*DOC_KEY, "family")
        .agg(
            F.sum("n_matched").alias("n_matched"),
            F.max(F.when(is_confirmed, -F.col("paragraph"))).alias("earliness"),
            F.max(F.when(is_confirmed, finding)).alias("best"),
            F.count_if(~is_confirmed).alias("n_unconfirmed"),
        )
    )
    sort_key = F.struct(
        F.col("family") != PROPRIETARY, "n_matched", "earliness", "best", "family"
    )
    findings = family_stats.groupBy(F.struct(*DOC_KEY).alias("key")).agg(
        F.sort_array(
            F.collect_list(F.when(F.isnotnull("best"), sort_key)), asc=False
        ).alias("stated"),
        F.sum("n_unconfirmed").alias("n_unconfirmed"),
    )
    primary = F.get(ranked_licenses, 0)
    families = F.when(
        F.size(ranked_licenses) > 1,
        F.array_remove(ranked_licenses["family"], PROPRIETARY),
    ).otherwise(ranked_licenses["family"])
    doc_keys = docs.select(F.struct(*key_columns()).alias("key"))
    return doc_keys.join(findings, "key", "left").select(
        "key.doc_id",
        F.coalesce(primary["family"], F.lit(UNKNOWN)).alias("license"),
        F.coalesce(F.sort_array(families), F.array()).alias("licenses"),
        *(
            primary["best"][name].alias(name)
            for name in ("probability", "template_share", "paragraph")
        ),
        F.zeroifnull("n_unconfirmed").alias("n_unconfirmed"),
    )


def _hashed_ngrams(docs: DataFrame) -> DataFrame:
    """Return each unigram and bigram's ``hash``, with ``DOC_KEY``, ``paragraph`` and its ``length`` bucket."""
    paragraphs = select_keyed_text(docs).select(
        *DOC_KEY,
        F.posexplode(F.split("text", PARAGRAPH_END)).alias("paragraph", "text"),
    )
    words = paragraphs.withColumn(
        "word", F.regexp_extract_all(F.lower("text"), F.lit(WORD), 0)
    )
    shifted = words.withColumn("next", F.slice("word", 2, F.size("word")))
    shifted = shifted.withColumn(
        "length", F.least(F.length(F.bin(F.size("word"))), F.lit(LENGTH_CLASSES)) - 1
    )
    bigrams = shifted.select(
        *DOC_KEY, "paragraph", "length", F.inline(F.arrays_zip("word", "next"))
    )
    hashes = F.explode(F.array(F.xxhash64("word"), F.xxhash64("word", "next")))
    return bigrams.select(*DOC_KEY, "paragraph", "length", hashes.alias("hash"))


def _create_literal_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Embed a small table in the query plan as a literal, so executors can read it without a Python worker."""
    names = [field.split()[0] for field in schema.split(",")]
    literal = F.lit(json.dumps([dict(zip(names, row)) for row in rows]))
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(literal, f"array<struct<{schema}>>"))
    )
