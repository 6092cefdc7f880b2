"""Learning jobs with Spark ML: view-count regression, tag suggestion and learned watch-next."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import CountVectorizer, HashingTF, IDF, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lectern.functions.parsing import parse_duration_seconds, publish_year
from lectern.operators import catalog as cat
from lectern.operators import graph as gr
from lectern.operators import tags as tg
from lectern.operators.ordering import number_rows
from lectern.sources.tables import Sources


def view_examples(src: Sources) -> DataFrame:
    """Talks with a view count and their features: tag list, duration seconds, publication year."""
    ids = tg.talk_ids(src.table("talks", ["id"]))
    views = cat.talk_view_counts(src.table("related_videos", ["id", "viewedCount"])).where(
        F.col("viewedCount").isNotNull()).select("id", "viewedCount")
    tags = (tg.tag_members(src.table("tags", ["id", "tag"]), src.table("talks", ["id"]))
            .where(F.col("tag").isNotNull()).groupBy("id").agg(F.collect_list("tag").alias("tag_list")))
    det = cat.chosen_details(src.table("details", ["id", "description", "duration", "publishedAt"])).select(
        "id", parse_duration_seconds(F.col("duration")).alias("seconds"), publish_year(F.col("publishedAt")).alias("year"))
    ex = ids.join(views, "id").join(tags, "id", "left").join(det, "id", "left")
    return ex.select(
        "id", F.log1p(F.greatest(F.col("viewedCount"), F.lit(0)).cast("double")).alias("label"),
        F.coalesce("tag_list", F.array().cast("array<string>")).alias("tag_list"),
        F.coalesce(F.col("seconds").cast("double"), F.lit(-1.0)).alias("seconds"),
        F.coalesce(F.col("year").cast("double"), F.lit(-1.0)).alias("year"))


def held_out(id_col: str = "id"):
    """Examples whose id ends in 0 or 5 are held out for evaluation."""
    return F.col(id_col).rlike("[05]$")


#: Penalties that the view-count regression chooses from, each by its error on training talks left out in turn.
PENALTIES, FOLDS = [0.01, 0.1, 1.0, 10.0, 100.0], 3


def predict_view_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted view counts for held-out talks from a ridge regression of ln(1 + views) on
    tags (one indicator per tag), duration and publication year, trained on the other talks.

    The penalty is chosen by cross-validation: weak where the features carry
    information, and so strong that predictions stay near the training mean
    where they carry none.
    """
    ex = view_examples(Sources(spark, source_dir)).withColumn("fold", F.pmod(F.xxhash64("id"), F.lit(FOLDS)).cast("int"))
    features = Pipeline(stages=[
        CountVectorizer(inputCol="tag_list", outputCol="tag_vec", binary=True),
        VectorAssembler(inputCols=["tag_vec", "seconds", "year"], outputCol="features"),
    ])
    train, test = ex.where(~held_out()), ex.where(held_out())
    prepared = features.fit(train)
    regression = LinearRegression(labelCol="label", elasticNetParam=0.0)
    choice = CrossValidator(estimator=regression, evaluator=RegressionEvaluator(labelCol="label"), foldCol="fold", numFolds=FOLDS,
                            estimatorParamMaps=ParamGridBuilder().addGrid(regression.regParam, PENALTIES).build(), parallelism=4)
    model = choice.fit(prepared.transform(train).select("label", "features", "fold").checkpoint())
    pred = model.transform(prepared.transform(test))
    return pred.select("id", F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_views"))


def talk_texts(src: Sources) -> DataFrame:
    """``id, text``: title and description of each catalogue talk (the chosen rows), whole."""
    talks = cat.chosen_talks(src.table("talks")).where(F.col("id").isNotNull())
    det = cat.chosen_details(src.table("details", ["id", "description", "duration", "publishedAt"]))
    return talks.join(det, "id", "left").select(
        "id", F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("description", F.lit(""))).alias("text"))


def fit_tag_suggester(texts: DataFrame, postings: DataFrame, smoothing: float = 1.0, idf: bool = True,
                      model_type: str = "multinomial"):
    """Train a naive Bayes model of tags given words of title and description (``texts``: id,
    text), one example per tagged talk and tag (``postings``: tag, id). Tags are indexed with
    ``StringIndexer`` (the tag vocabulary is the label list). Returns ``(features, model, labels)``
    where ``labels`` maps ``label_id`` to ``tag``."""
    indexer = StringIndexer(inputCol="tag", outputCol="label", stringOrderType="alphabetAsc").fit(postings)
    spark = postings.sparkSession
    labels = spark.createDataFrame(list(enumerate(indexer.labels)), "label_id int, tag string")
    tagged = texts.join(postings.select("id").distinct(), "id", "left_semi")
    examples = indexer.transform(tagged.join(postings, "id")).select("id", "text", "label")
    stages = [RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
              HashingTF(inputCol="words", outputCol="tf" if idf else "features", numFeatures=1 << 14,
                        binary=model_type == "bernoulli")]
    if idf:
        stages.append(IDF(inputCol="tf", outputCol="features", minDocFreq=2))
    feats = Pipeline(stages=stages).fit(tagged)
    model = NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing, modelType=model_type).fit(
        feats.transform(examples))
    return feats, model, labels


def suggest_tags(fitted, texts: DataFrame, top: int = 3) -> DataFrame:
    """``id, rank, tag, score``: the ``top`` most likely tags for each talk of ``texts``."""
    feats, model, labels = fitted
    scored = model.transform(feats.transform(texts)).select("id", "probability")
    probs = scored.select("id", F.posexplode(vector_to_array("probability")).alias("label_id", "score"))
    w = Window.partitionBy("id").orderBy(F.col("score").desc(), F.col("label_id").asc())
    best = probs.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return best.join(labels, "label_id").select("id", F.col("rank").cast("int"), "tag", "score")


def suggest_tags_for_untagged(spark: SparkSession, source_dir: str, top: int = 3) -> DataFrame:
    """For talks without tags, the ``top`` tags a multinomial naive Bayes model (trained on the
    title and description words of tagged talks, one example per talk and tag) finds most likely."""
    src = Sources(spark, source_dir)
    texts = talk_texts(src)
    postings = tg.tag_members(src.table("tags", ["id", "tag"]), src.table("talks", ["id"])).where(
        F.col("tag").isNotNull())
    untagged = texts.join(postings.select("id").distinct(), "id", "left_anti")
    return suggest_tags(fit_tag_suggester(texts, postings), untagged, top)


def learned_watch_next(spark: SparkSession, source_dir: str, top: int = 5) -> DataFrame:
    """Per talk, ``top`` talks it does not already recommend, ranked by implicit-feedback ALS
    factors learned from the watch-next edges (each talk is both a 'user' and an 'item').

    Candidates are the talks two steps away in the graph (not already
    recommended, not the talk itself); each candidate is scored by the dot
    product of the two talks' factors. Scoring only graph candidates avoids
    scoring every pair of talks.
    """
    src = Sources(spark, source_dir)
    pairs = cat.resolved_edge_pairs(src.table("talks", ["id", "slug"]),
                                    src.table("related_videos", ["id", "related_id", "slug"]))
    # Numbers in the order of the ids stand for the talks until the end, as they are smaller to move and compare.
    index = number_rows(tg.talk_ids(src.table("talks", ["id"])), order=["id"], name="ix").checkpoint()
    edges = (pairs.where(F.col("src") != F.col("dst"))
             .join(index.select(F.col("id").alias("src"), F.col("ix").alias("user")), "src")
             .join(index.select(F.col("id").alias("dst"), F.col("ix").alias("item")), "dst")
             .select("user", "item").distinct().checkpoint())
    model = ALS(userCol="user", itemCol="item", ratingCol="rating", implicitPrefs=True, rank=16, maxIter=10,
                regParam=0.05, alpha=10.0, seed=11, coldStartStrategy="drop").fit(edges.withColumn("rating", F.lit(1.0)))
    scored = gr.two_hop_paths(
        edges.select(F.col("user").alias("src"), F.col("item").alias("dst")),
        starts=model.userFactors.select("id", F.col("features").alias("_u")),
        ends=model.itemFactors.select(F.col("id").alias("candidate"), F.col("features").alias("_i")),
        value=F.aggregate(F.zip_with("_u", "_i", lambda x, y: x * y), F.lit(0.0), lambda acc, v: acc + v))
    w = Window.partitionBy("id").orderBy(F.col("value").desc(), F.col("candidate").asc())
    best = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top).select(
        F.col("id").alias("_u"), F.col("candidate").alias("_i"), F.col("rank").cast("int"), F.col("value").alias("score"))
    return (best.join(index.select(F.col("ix").alias("_u"), "id"), "_u")
            .join(index.select(F.col("ix").alias("_i"), F.col("id").alias("candidate")), "_i")
            .select("id", "rank", "candidate", "score"))
