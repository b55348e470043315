"""Text features: tokens, stop-word removal, hashed term frequency and IDF, in long form.

The model's own MLlib stages compute every feature, so the inspectable tables agree with what
the classifier sees.  Sparse vectors are unpacked on the JVM: ``to_json`` writes a vector as its
(type, size, indices, values) struct, which ``from_json`` reads back as plain arrays, so only
the non-zero entries are ever materialized.
"""

from __future__ import annotations

from pyspark.ml.feature import IDF, HashingTF, StopWordsRemover, Tokenizer
from pyspark.ml.feature import IDFModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NUM_FEATURES = 10_000

#: Text to a partition where each text comes in many rows.  Parquet writes a repeated value once for each group of rows
#: while the distinct ones take less than 1 MB; beyond that, a text of n words is written about n times.
REPEATED_TEXT_BYTES = 768 << 10

# The 181 English stop words the model removes (Spark's default English list), in order;
# negations (no, nor, not) are among them.
ENGLISH_STOP_WORDS = [
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours", "yourself",
    "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself", "it", "its",
    "itself", "they", "them", "their", "theirs", "themselves", "what", "which", "who", "whom", "this",
    "that", "these", "those", "am", "is", "are", "was", "were", "be", "been", "being", "have", "has",
    "had", "having", "do", "does", "did", "doing", "a", "an", "the", "and", "but", "if", "or",
    "because", "as", "until", "while", "of", "at", "by", "for", "with", "about", "against", "between",
    "into", "through", "during", "before", "after", "above", "below", "to", "from", "up", "down", "in",
    "out", "on", "off", "over", "under", "again", "further", "then", "once", "here", "there", "when",
    "where", "why", "how", "all", "any", "both", "each", "few", "more", "most", "other", "some",
    "such", "no", "nor", "not", "only", "own", "same", "so", "than", "too", "very", "s", "t", "can",
    "will", "just", "don", "should", "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll",
    "i'd", "you'd", "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's", "it's",
    "we're", "they're", "i've", "we've", "you've", "they've", "isn't", "aren't", "wasn't", "weren't",
    "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't", "wouldn't", "shan't",
    "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could", "here's", "how's", "let's",
    "ought", "that's", "there's", "what's", "when's", "where's", "who's", "why's", "would",
]

def tokenizer(input_col: str = "reviewText", output_col: str = "words") -> Tokenizer:
    """Lower-case, then split at every single whitespace character; punctuation stays."""
    return Tokenizer(inputCol=input_col, outputCol=output_col)


def stop_words_remover(input_col: str = "words", output_col: str = "filtered",
                       stop_words: list[str] | None = None) -> StopWordsRemover:
    """Case-insensitive removal of whole-word stop words under English rules; order kept."""
    return StopWordsRemover(
        inputCol=input_col,
        outputCol=output_col,
        stopWords=list(stop_words if stop_words is not None else ENGLISH_STOP_WORDS),
        caseSensitive=False,
        locale="en_US",
    )


def hashing_tf(input_col: str = "filtered", output_col: str = "rawFeatures",
               num_features: int = NUM_FEATURES) -> HashingTF:
    """MurmurHash3 (x86, 32-bit, seed 42) bucket counts; colliding words add up."""
    return HashingTF(inputCol=input_col, outputCol=output_col, numFeatures=num_features, binary=False)


def tokenize(df: DataFrame, text_col: str = "reviewText", out: str = "words") -> DataFrame:
    """Word lists for rows with non-null text.

    The tokenizer rejects null, and the optimizer may evaluate it before the null filter, so it
    reads a null-safe copy of the text.
    """
    safe = df.where(F.col(text_col).isNotNull()).withColumn("__text", F.coalesce(F.col(text_col), F.lit("")))
    return tokenizer("__text", out).transform(safe).drop("__text")


def filtered_words(df: DataFrame, text_col: str = "reviewText", out: str = "filtered") -> DataFrame:
    """Tokens minus stop words, for rows with non-null text."""
    words = tokenize(df, text_col, "__words")
    return stop_words_remover("__words", out).transform(words).drop("__words")


def sparse_entries(vector_col: str) -> F.Column:
    """A vector column as ``array<struct<bucket:int, value:double>>`` of its non-zero entries."""
    parsed = F.unwrap_udt(vector_col)
    return F.arrays_zip(parsed["indices"].alias("bucket"), parsed["values"].alias("value"))


def explode_vector(df: DataFrame, vector_col: str, keep: list[str],
                   index_col: str = "bucket", value_col: str = "value") -> DataFrame:
    """One row per non-zero vector entry, with the ``keep`` columns."""
    entries = df.select(*keep, F.explode(sparse_entries(vector_col)).alias("__e"))
    return entries.select(*keep, F.col("__e.bucket").alias(index_col), F.col("__e.value").alias(value_col))


def term_frequency_vectors(texts: DataFrame, text_col: str = "reviewText",
                           num_features: int = NUM_FEATURES, out: str = "rawFeatures") -> DataFrame:
    filtered = filtered_words(texts, text_col, "__filtered")
    return hashing_tf("__filtered", out, num_features).transform(filtered).drop("__filtered")


def hashed_term_frequency(df: DataFrame, text_col: str = "reviewText",
                          num_features: int = NUM_FEATURES) -> DataFrame:
    """``(reviewText, bucket, tf)`` for every distinct non-null text and bucket its words reach.

    Texts are de-duplicated first (one shuffle), so a text repeated across many rows is
    tokenized and hashed once.  Partitions are small enough for writers to store each text once.
    """
    texts = df.select(text_col).where(F.col(text_col).isNotNull())
    size = texts.agg(F.sum(F.octet_length(text_col) + 4)).first()[0] or 0
    # By a hash, as Spark would drop a repartition like the one before it, and then merge small partitions.
    texts = texts.distinct().repartition(size // REPEATED_TEXT_BYTES + 1, F.xxhash64(text_col))
    vectors = term_frequency_vectors(texts, text_col, num_features, "__tf")
    return explode_vector(vectors, "__tf", [text_col], "bucket", "tf")


def fit_idf_model(docs: DataFrame, text_col: str = "reviewText", num_features: int = NUM_FEATURES) -> IDFModel:
    """MLlib IDF over one document per row: idf = ln((N + 1) / (df + 1))."""
    vectors = term_frequency_vectors(docs, text_col, num_features, "rawFeatures")
    return IDF(inputCol="rawFeatures", outputCol="features", minDocFreq=0).fit(vectors)


def idf_table(spark: SparkSession, model: IDFModel) -> DataFrame:
    """The fitted IDF as ``(bucket, doc_freq, idf)``, one row per bucket.

    Its size is the feature width, fixed by a parameter rather than by the data.
    """
    idf = [float(x) for x in model.idf.toArray()]
    doc_freq = [int(x) for x in model.docFreq]
    one_row = spark.createDataFrame([(doc_freq, idf)], "doc_freq array<bigint>, idf array<double>")
    return one_row.select(F.posexplode(F.arrays_zip("doc_freq", "idf")).alias("bucket", "e")).select(
        F.col("bucket").cast("int"), F.col("e.doc_freq").alias("doc_freq"), F.col("e.idf").alias("idf")
    )


def tfidf_long(tf: DataFrame, idf: DataFrame, text_col: str = "reviewText") -> DataFrame:
    """Weight long-form counts by the IDF table: ``weight = tf * idf`` (no length normalization).

    The IDF table has one row per bucket, bounded by the feature width, so it is broadcast.
    """
    return (
        tf.join(F.broadcast(idf.select("bucket", "idf")), "bucket")
        .select(text_col, "bucket", "tf", (F.col("tf") * F.col("idf")).alias("weight"))
    )


def top_terms_per_class(labelled: DataFrame, k: int = 20, text_col: str = "reviewText",
                        label_col: str = "label") -> DataFrame:
    """Per label, the k words found in the most rows (doc_freq), ties by word byte order.

    Words are de-duplicated within each row, counted with map-side combine, and ranked with a
    row_number filter that Spark plans as a per-partition group limit before the shuffle.
    """
    from pyspark.sql import Window

    words = filtered_words(labelled.select(label_col, text_col), text_col, "__filtered")
    pairs = words.select(label_col, F.explode(F.array_distinct("__filtered")).alias("token")).where(
        F.col("token") != ""
    )
    counts = pairs.groupBy(label_col, "token").agg(F.count(F.lit(1)).alias("doc_freq"))
    w = Window.partitionBy(label_col).orderBy(F.col("doc_freq").desc(), F.col("token").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(F.col(label_col).cast("int").alias("label"), F.col("rank").cast("int"), "token", "doc_freq")
    )


def word_counts(df: DataFrame, text_col: str = "reviewText", out: str = "n_words") -> DataFrame:
    """Rows with non-null text plus their token count (empty tokens included)."""
    words = tokenize(df, text_col, "__words")
    return words.withColumn(out, F.size("__words").cast("int")).drop("__words")
