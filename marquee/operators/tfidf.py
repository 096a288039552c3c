"""TF-IDF weights for movies, in long format."""

from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.operators.joins import lookup_join
from marquee.runtime import materialize

N_HASHED_FEATURES = 50


def count_terms(documents: DataFrame, terms: Column) -> DataFrame:
    """Return term frequencies as (mid, term, tf) from the array column ``terms``."""
    return (
        documents.select("mid", F.explode(terms).alias("term"))
        .groupBy("mid", "term")
        .agg(F.count("*").alias("tf"))
    )


def count_hashed_terms(
    movies: DataFrame, terms: Column, n_features: int = N_HASHED_FEATURES
) -> DataFrame:
    """Return (mid, term, tf), where ``term`` is one of ``n_features`` MurmurHash3 buckets."""
    tokenized = movies.select("mid", terms.alias("terms")).where("terms is not null")
    hashing_tf = HashingTF(inputCol="terms", outputCol="counts", numFeatures=n_features)
    return (
        hashing_tf.transform(tokenized)
        .select("mid", F.posexplode(vector_to_array("counts")).alias("term", "tf"))
        .where("tf > 0")
        .withColumn("tf", F.col("tf").cast("bigint"))
    )


def compute_tfidf(term_counts: DataFrame, n_movies: int) -> DataFrame:
    """Add ``df`` and ``weight`` = tf * ln((N + 1) / (df + 1)), where N is the total movie count."""
    term_counts = materialize(term_counts)
    doc_frequencies = term_counts.groupBy("term").agg(F.count("tf").alias("df"))
    return lookup_join(term_counts, doc_frequencies, "term").selectExpr(
        "mid", "term", "tf", "df", f"tf * ln({n_movies + 1} / (df + 1)) as weight"
    )
