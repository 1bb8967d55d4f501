"""Learned analyses with Spark ML: an intervention-type classifier and
message themes.

Both train distributed estimators (logistic regression, LDA) on features
built by Spark ML transformers, so training data never passes through the
driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    NGram,
    RegexTokenizer,
    StopWordsRemover,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordlens.functions.lists import split_items
from recordlens.plans.emails import load_unique
from recordlens.plans.trials import load_registry
from recordlens.session import checkpoint_dir, materialize

# --------------------------------------------------------------------------
# Intervention type from its name
# --------------------------------------------------------------------------

TYPED_ITEM = r"^\s*([A-Z][A-Z_ ]*[A-Z])\s*:\s*(.+?)\s*$"


def labelled_interventions(raw: DataFrame) -> DataFrame:
    """Distinct (name, type) pairs from items written ``TYPE: name``."""
    items = raw.select(F.explode(split_items(F.col("interventions"))).alias("item"))
    typed = items.select(
        F.regexp_extract("item", TYPED_ITEM, 1).alias("type"), F.regexp_extract("item", TYPED_ITEM, 2).alias("name")
    ).where((F.col("type") != "") & (F.col("name") != ""))
    return typed.groupBy("name", "type").agg(F.count(F.lit(1)).alias("mentions"))


def _split(names: DataFrame, test_share: float, seed: int):
    # split by a hash of the name, so a name is never both trained on and tested
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("name")), F.lit(1000)) / F.lit(1000.0)
    return names.where(u >= test_share), names.where(u < test_share)


def intervention_classifier_pipeline() -> Pipeline:
    """Word and character 3-gram features, TF-IDF, multinomial logistic regression."""
    words = RegexTokenizer(inputCol="name", outputCol="words", pattern=r"[^\p{L}\p{Nd}]+", toLowercase=True)
    chars = RegexTokenizer(inputCol="padded", outputCol="chars", pattern="", toLowercase=True, minTokenLength=1)
    grams = NGram(n=3, inputCol="chars", outputCol="char3")
    tf_w = HashingTF(inputCol="words", outputCol="tf_w", numFeatures=1 << 14)
    tf_c = HashingTF(inputCol="char3", outputCol="tf_c", numFeatures=1 << 14)
    both = VectorAssembler(inputCols=["tf_w", "tf_c"], outputCol="tf")
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=2)
    label = StringIndexer(inputCol="type", outputCol="label", handleInvalid="keep")
    lr = LogisticRegression(maxIter=20, regParam=0.01, elasticNetParam=0.0, family="multinomial", weightCol="w")
    return Pipeline(stages=[words, chars, grams, tf_w, tf_c, both, idf, label, lr])


def _prepare(df: DataFrame) -> DataFrame:
    return df.withColumn("padded", F.concat(F.lit(" "), F.lower("name"), F.lit(" "))).withColumn(
        "w", F.log1p(F.col("mentions").cast("double"))
    )


def train_intervention_classifier(raw: DataFrame, test_share: float = 0.2, seed: int = 17):
    """Fit the classifier on most names; return the model and the held-out names."""
    train, test = _split(labelled_interventions(raw), test_share, seed)
    model = intervention_classifier_pipeline().fit(_prepare(train))
    return model, _prepare(test)


def intervention_classifier_report(raw: DataFrame, test_share: float = 0.2, seed: int = 17) -> DataFrame:
    """Held-out quality per intervention type and overall.

    One row per type seen in the held-out names, plus an ``ALL`` row:
    ``names`` tested, ``correct`` predictions, ``precision``, ``recall``.
    """
    model, test = train_intervention_classifier(raw, test_share, seed)
    labels = model.stages[-2].labels
    pred = model.transform(test).withColumn(
        "predicted", F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1)
    )
    hit = (F.col("predicted") == F.col("type")).cast("int")
    per_type = pred.groupBy("type").agg(F.count(F.lit(1)).alias("names"), F.sum(hit).alias("correct"))
    predicted = pred.groupBy(F.col("predicted").alias("type")).agg(F.count(F.lit(1)).alias("predicted_as"))
    rows = per_type.join(predicted, "type", "left").select(
        "type",
        "names",
        "correct",
        (F.col("correct") / F.col("predicted_as")).alias("precision"),
        (F.col("correct") / F.col("names")).alias("recall"),
    )
    overall = pred.agg(
        F.lit("ALL").alias("type"),
        F.count(F.lit(1)).alias("names"),
        F.sum(hit).alias("correct"),
        (F.sum(hit) / F.count(F.lit(1))).alias("precision"),
        (F.sum(hit) / F.count(F.lit(1))).alias("recall"),
    )
    return rows.unionByName(overall)


# --------------------------------------------------------------------------
# Message themes
# --------------------------------------------------------------------------


TOPIC_FEATURES = 1 << 17


def message_topics(
    messages: DataFrame, k: int = 8, max_iter: int = 10, seed: int = 5
) -> DataFrame:
    """Assign every message its dominant LDA theme over subject and body words.

    Returns ``file``, ``topic``, ``weight`` (the theme's share of the
    message) and ``top_terms`` (the theme's eight heaviest words).  The
    topic table has ``k`` rows, so attaching its terms is a small broadcast.
    Every word and every message takes part in each iteration; a message
    without words has no theme (NULL).

    Words are hashed to ``TOPIC_FEATURES`` numbers, so the model has the same
    size for any archive.  Of words with the same number, the most frequent
    one stands for it in ``top_terms``.
    """
    checkpoint_dir(messages.sparkSession)
    # the texts feed the word counts and the count vectors: parse once
    docs = messages.select(
        "file", F.concat_ws(" ", F.coalesce("subject", F.lit("")), F.coalesce("body", F.lit(""))).alias("text")
    ).transform(materialize)
    tok = RegexTokenizer(inputCol="text", outputCol="tokens", pattern=r"[^\p{L}]+", minTokenLength=3)
    stop = StopWordsRemover(inputCol="tokens", outputCol="words")
    hashed = HashingTF(inputCol="words", outputCol="features", numFeatures=TOPIC_FEATURES)
    worded = stop.transform(tok.transform(docs))
    # every LDA iteration reads the documents: write their count vectors once
    # to the shared checkpoint folder instead of parsing the archive again
    features = hashed.transform(worded).select("file", "features", (F.size("words") > 0).alias("has_words"))
    features = features.transform(materialize)
    if features.where("has_words").isEmpty():
        return docs.selectExpr("file", "int(NULL) AS topic", "double(NULL) AS weight", "CAST(NULL AS array<string>) AS top_terms")
    lda = LDA(k=k, maxIter=max_iter, seed=seed, optimizer="online", subsamplingRate=1.0, featuresCol="features")
    lda_model = lda.fit(features.where("has_words"))
    # explode() would first look for texts without words, which splits every text into words again
    terms = worded.select(F.explode_outer("words").alias("term")).where(F.col("term").isNotNull())
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    # the vector of a single word reads (size,[number],[1.0])
    number = F.regexp_extract(F.col("features").cast("string"), r"\[(\d+)\]", 1).cast("int")
    words = hashed.transform(counts.withColumn("words", F.array("term"))).groupBy(number.alias("idx")).agg(
        F.max_by("term", F.struct("n", "term")).alias("term")
    )
    # numbers without a word keep some weight, so the words are ranked after the join
    topics = lda_model.describeTopics(TOPIC_FEATURES).select(
        F.col("topic").cast("int").alias("topic"), F.posexplode("termIndices").alias("rank", "idx")
    )
    topic_terms = (
        topics.join(words, "idx")
        .withColumn("place", F.row_number().over(Window.partitionBy("topic").orderBy("rank")))
        .where("place <= 8")
        .groupBy("topic")
        .agg(F.array_sort(F.collect_list(F.struct("rank", "term"))).alias("_t"))
        .select("topic", F.col("_t.term").alias("top_terms"))
    )
    dist = lda_model.transform(features).select(
        "file", F.when(F.col("has_words"), vector_to_array("topicDistribution")).alias("d")
    )
    best = dist.select(
        "file",
        (F.array_position("d", F.array_max("d")) - 1).cast("int").alias("topic"),
        F.array_max("d").alias("weight"),
    )
    return best.join(F.broadcast(topic_terms), "topic", "left").select("file", "topic", "weight", "top_terms")


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------


def intervention_type_classifier_job(spark: SparkSession, root: str) -> DataFrame:
    return intervention_classifier_report(load_registry(spark, root))


def subject_topics_job(spark: SparkSession, root: str) -> DataFrame:
    return message_topics(load_unique(spark, root))
