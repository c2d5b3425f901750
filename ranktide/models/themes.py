"""Content themes, found by clustering videos on the words in their titles and descriptions."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    avg,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    isnull,
    lit,
    regexp_replace,
    sort_array,
    struct,
    try_divide,
    unwrap_udt,
    xxhash64,
)

from ranktide.functions.ranks import TOP_TEN
from ranktide.functions.text import words
from ranktide.models.holdout import SEED
from ranktide.operators.entries import get_entries
from ranktide.operators.groups import top_n_per_group
from ranktide.operators.joins import join_lookup
from ranktide.storage import Scratch, checkpoint_to_parquet

NO_THEME = -1
N_KEYWORDS = 8
URL_PATTERN = r"https?://\S+"


def _text_key() -> Column:
    return xxhash64("video_id", isnull("title"), "title", "description").alias(
        "text_key"
    )


def tokenize_texts(videos: DataFrame) -> DataFrame:
    """Return one row per ``word`` in each version of a video's text, excluding URLs and numbers.

    Title words are emitted twice and description words once.
    """
    texts = videos.select("video_id", "title", "description").distinct()
    title = words("title")
    description = words(regexp_replace("description", URL_PATTERN, " "))
    tokens = texts.select(
        _text_key(), explode(concat(title, title, description)).alias("word")
    )
    return tokens.filter(col("word").rlike(r"\p{L}"))


def collect_shared_words(tokens: DataFrame) -> DataFrame:
    """Collect each document's ``words`` that also occur in another, omitting documents with none."""
    vocabulary = tokens.groupBy("word").agg(
        expr("min(text_key) != max(text_key) AS is_shared")
    )
    shared_tokens = join_lookup(
        tokens, vocabulary.filter("is_shared"), ["word"], "left_semi"
    )
    return shared_tokens.groupBy("text_key").agg(collect_list("word").alias("words"))


def assign_themes(
    documents: DataFrame, n_themes: int, max_buckets: int, max_iterations: int
) -> DataFrame:
    """Assign each document a ``theme`` using k-means with cosine distance on TF-IDF vectors."""
    (vocab_size,) = (
        documents.select(explode("words")).agg(count_distinct("col")).first()
    )
    if not vocab_size:
        return documents.withColumn("theme", lit(NO_THEME))
    n_buckets = min(max_buckets, max(2**14, 4 * vocab_size))
    hashing_tf = HashingTF(inputCol="words", outputCol="counts", numFeatures=n_buckets)
    tfidf = Pipeline(stages=[hashing_tf, IDF(inputCol="counts", outputCol="features")])
    vectors = tfidf.fit(documents).transform(documents)
    # Words found in every document have zero IDF, and cosine distance is undefined for zero vectors.
    vectors = vectors.filter(array_max(unwrap_udt("features")["values"]) > 0)
    if vectors.isEmpty():
        return documents.withColumn("theme", lit(0))
    k_means = KMeans(
        k=n_themes, distanceMeasure="cosine", solver="row", seed=SEED, tol=1e-3
    )
    model = k_means.setMaxIter(max_iterations + 1).fit(vectors)
    if model.summary.numIter > max_iterations:
        raise ArithmeticError(
            f"the themes did not settle in {max_iterations} iterations"
        )
    return model.transform(vectors).selectExpr(
        *documents.columns, "prediction AS theme"
    )


def extract_theme_keywords(clustered: DataFrame) -> DataFrame:
    """Return each theme's top words by frequency and exclusivity, as a comma-separated string."""
    counts = (
        clustered.select("theme", explode(array_distinct("words")).alias("word"))
        .groupBy("theme", "word")
        .count()
    )
    exclusivity = col("count") / F.sum("count").over(Window.partitionBy("word"))
    scored = counts.withColumn("score", col("count") * exclusivity**2)
    top_words = top_n_per_group(
        scored, ["theme"], [desc("score"), "word"], N_KEYWORDS, "place"
    )
    sorted_words = sort_array(collect_list(struct("place", "word")))["word"]
    return top_words.groupBy("theme").agg(
        array_join(sorted_words, ", ").alias("keywords")
    )


def compute_theme_ranking(
    videos: DataFrame,
    n_themes: int = 20,
    top_n: int = TOP_TEN,
    max_buckets: int = 2**18,
    max_iterations: int = 200,
) -> DataFrame:
    """Compute daily rank metrics for each theme across all searches.

    An entry's theme is based on its video's text on that day. ``top_lift`` is the share of the
    theme's entries in the top ``top_n``, divided by the same share for all entries that day.
    Documents that share no word with another are assigned ``NO_THEME``.

    Common words are down-weighted rather than removed. Feature hashing uses four buckets per
    vocabulary word, capped at ``max_buckets``. Raises ``ArithmeticError`` if k-means does not
    converge within ``max_iterations``.
    """
    with Scratch() as scratch:
        documents = scratch.store(
            "words",
            collect_shared_words(scratch.store("words", tokenize_texts(videos))),
        )
        clustered = checkpoint_to_parquet(
            assign_themes(documents, n_themes, max_buckets, max_iterations)
        )
    entries = get_entries(videos.select("*", _text_key()), "text_key")
    daily = (
        join_lookup(
            entries, clustered.select("text_key", "theme"), ["text_key"], "left"
        )
        .fillna({"theme": NO_THEME})
        .groupBy("theme", "date_extract")
        .agg(
            count_distinct("video_id").alias("n_videos"),
            count("*").alias("n_entries"),
            count_if(col("rank") <= top_n).alias("n_top"),
            avg("rank").alias("mean_rank"),
        )
    )
    day_window = Window.partitionBy("date_extract")
    base_rate = F.sum("n_top").over(day_window) / F.sum("n_entries").over(day_window)
    return (
        daily.withColumn("top_lift", try_divide(expr("n_top / n_entries"), base_rate))
        .join(extract_theme_keywords(clustered), "theme", "left")
        .fillna({"keywords": ""})
    )
