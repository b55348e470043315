"""DuckDB statements that state what the exact jobs return, used to test them.

Each ``<name>.sql`` file beside the job modules reads the data folder's tables as views under
their own names (``review_corpus``, ``review_feed``, ``prediction_log``).  The text-feature
statements need the stop-word list, so they are built here from the same list the model uses.
"""

from __future__ import annotations

from importlib import resources

from sentiflow.operators.features import ENGLISH_STOP_WORDS


def load(name: str) -> str:
    """The statement in ``<name>.sql``."""
    return (resources.files("sentiflow.plans") / f"{name}.sql").read_text(encoding="utf-8")


def _sql_list(words) -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]"


# Tokens as the model's tokenizer makes them: lower-case, split at each single ASCII whitespace
# character, trailing empty tokens dropped.
_TOKENS = """CASE WHEN reviewText = '' THEN ['']
            WHEN regexp_full_match(reviewText, '[\\s\\x0B]+') THEN []
            ELSE regexp_split_to_array(regexp_replace(lower(reviewText), '[\\s\\x0B]+$', ''), '[\\s\\x0B]') END"""

WORD_LISTS_SQL = f"""
SELECT reviewText, {_TOKENS} AS words
FROM review_corpus
WHERE reviewText IS NOT NULL
"""

FILTERED_WORDS_SQL = f"""
SELECT reviewText,
       list_filter({_TOKENS}, lambda t: NOT list_contains({_sql_list(ENGLISH_STOP_WORDS)}, t)) AS filtered
FROM review_corpus
WHERE reviewText IS NOT NULL
"""

REVIEW_LENGTH_SQL = f"""
WITH w AS (
  SELECT CASE WHEN overall IS NULL OR isnan(overall) THEN NULL
              WHEN overall < 3 THEN 0 WHEN overall = 3 THEN 1 ELSE 2 END AS label,
         len({_TOKENS}) AS n_words, length(reviewText) AS n_chars
  FROM review_corpus
  WHERE reviewText IS NOT NULL)
SELECT label, count(*) AS n_rows, avg(n_words) AS mean_words, CAST(min(n_words) AS INTEGER) AS min_words,
       CAST(max(n_words) AS INTEGER) AS max_words, avg(n_chars) AS mean_chars
FROM w
GROUP BY label
"""

TOP_TERMS_SQL = f"""
WITH rows AS (
  SELECT CASE WHEN overall < 3 THEN 0 WHEN overall = 3 THEN 1 ELSE 2 END AS label,
         list_distinct(list_filter({_TOKENS}, lambda t: NOT list_contains({_sql_list(ENGLISH_STOP_WORDS)}, t))) AS words
  FROM review_corpus
  WHERE reviewText IS NOT NULL AND overall IS NOT NULL AND NOT isnan(overall)),
pairs AS (SELECT label, unnest(words) AS token FROM rows),
counts AS (SELECT label, token, count(*) AS doc_freq FROM pairs WHERE token <> '' GROUP BY label, token),
ranked AS (
  SELECT label, token, doc_freq,
         row_number() OVER (PARTITION BY label ORDER BY doc_freq DESC, encode(token) ASC) AS rank
  FROM counts)
SELECT CAST(label AS INTEGER) AS label, CAST(rank AS INTEGER) AS rank, token, doc_freq
FROM ranked
WHERE rank <= 20
"""

FREQUENT_TERMS_SQL = f"""
WITH docs AS (
  SELECT list_distinct(list_filter({_TOKENS}, lambda t: NOT list_contains({_sql_list(ENGLISH_STOP_WORDS)}, t))) AS words
  FROM review_corpus
  WHERE reviewText IS NOT NULL),
pairs AS (SELECT unnest(words) AS token FROM docs),
counts AS (SELECT token, count(*) AS doc_freq FROM pairs WHERE token <> '' GROUP BY token)
SELECT token, doc_freq AS approx_doc_freq
FROM counts
WHERE doc_freq >= 0.005 * (SELECT count(*) FROM docs)
"""


COMPLAINT_TERMS_SQL = f"""
WITH once AS (
  SELECT DISTINCT reviewer_id, product_id, reviewer_name, helpfulness_votes, review_text AS reviewText, rating,
         review_summary, prediction_timestamp
  FROM prediction_log
  WHERE predicted_sentiment = 0 AND product_id IS NOT NULL AND review_text IS NOT NULL),
words AS (
  SELECT product_id, unnest(list_distinct(list_filter({_TOKENS},
                            lambda t: NOT list_contains({_sql_list(ENGLISH_STOP_WORDS)}, t)))) AS token
  FROM once),
sizes AS (SELECT product_id, count(*) AS n_negative FROM once GROUP BY product_id),
counts AS (SELECT product_id, token, count(*) AS n_with FROM words WHERE token <> '' GROUP BY product_id, token),
cells AS (
  SELECT product_id, token, n_with, n_negative, sum(n_with) OVER (PARTITION BY token) AS w, (SELECT count(*) FROM once) AS n
  FROM counts JOIN sizes USING (product_id)),
scored AS (
  SELECT product_id, token, n_with, n_negative, 2 * list_sum(list_transform(
           [[n_with, n_negative * w / n], [n_negative - n_with, n_negative * (n - w) / n],
            [w - n_with, (n - n_negative) * w / n], [n - n_negative - w + n_with, (n - n_negative) * (n - w) / n]],
           lambda c: CASE WHEN c[1] > 0 THEN c[1] * ln(c[1] / c[2]) ELSE 0 END)) AS score
  FROM cells
  WHERE n_with >= 2 AND (n = n_negative OR n_with / n_negative > (w - n_with) / (n - n_negative))),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY round(score, 9) DESC, encode(token)) AS rank FROM scored)
SELECT product_id, CAST(rank AS INTEGER) AS rank, token, n_with, n_negative, score
FROM ranked
WHERE rank <= 10
"""


# Filtered words of each distinct labelled (or non-null) text, one row per word occurrence.
def _word_rows(where: str) -> str:
    return f"""
words AS (
  SELECT reviewText, unnest(list_filter({_TOKENS},
                     lambda t: NOT list_contains({_sql_list(ENGLISH_STOP_WORDS)}, t))) AS token
  FROM (SELECT DISTINCT reviewText FROM review_corpus WHERE {where})),"""


# MurmurHash3 (x86, 32-bit, seed 42) of a word's UTF-8 bytes as a signed int, modulo 10,000,
# written with 64-bit integer arithmetic: blocks of four little-endian bytes, then the tail.
_BUCKETS = """
hx AS (SELECT DISTINCT token, hex(encode(token)) AS h, octet_length(encode(token)) AS n FROM words),
blocks AS (
  SELECT token, n, list_transform(range(n // 4 + 1), lambda i:
           (CAST(('0x0' || substr(h, 8 * i + 7, 2) || substr(h, 8 * i + 5, 2)
                         || substr(h, 8 * i + 3, 2) || substr(h, 8 * i + 1, 2)) AS BIGINT)::HUGEINT
            * 3432918353) % 4294967296) AS k1
  FROM hx),
mixed AS (
  SELECT token, n, list_transform(k1, lambda x: ((x * 32768) % 4294967296 + x // 131072) * 461845907 % 4294967296) AS k
  FROM blocks),
folded AS (
  SELECT token, xor(xor(list_reduce([42::HUGEINT] || k[1:n // 4], lambda s, x:
           ((xor(s, x) * 8192 % 4294967296 + xor(s, x) // 524288) * 5 + 3864292196) % 4294967296),
           k[n // 4 + 1]), n::HUGEINT) AS h1
  FROM mixed),
f1 AS (SELECT token, xor(h1, h1 >> 16) * 2246822507 % 4294967296 AS h2 FROM folded),
f2 AS (SELECT token, xor(h2, h2 >> 13) * 3266489909 % 4294967296 AS h3 FROM f1),
f3 AS (SELECT token, xor(h3, h3 >> 16) AS h FROM f2),
buckets AS (
  SELECT token, CAST(((h - CASE WHEN h >= 2147483648 THEN 4294967296 ELSE 0 END) % 10000 + 10000) % 10000
                     AS INTEGER) AS bucket
  FROM f3),"""

_LABELLED = "reviewText IS NOT NULL AND overall IS NOT NULL AND NOT isnan(overall)"

HASHED_TF_SQL = f"""
WITH {_word_rows("reviewText IS NOT NULL")}{_BUCKETS}
tf AS (SELECT w.reviewText, b.bucket, count(*) AS n FROM words w JOIN buckets b USING (token)
       GROUP BY w.reviewText, b.bucket)
SELECT reviewText, bucket, CAST(n AS DOUBLE) AS tf FROM tf
"""

IDF_SQL = f"""
WITH {_word_rows(_LABELLED)}{_BUCKETS}
docs AS (SELECT count(*) AS n FROM review_corpus WHERE {_LABELLED}),
per_text AS (SELECT DISTINCT w.reviewText, b.bucket FROM words w JOIN buckets b USING (token)),
copies AS (SELECT reviewText, count(*) AS c FROM review_corpus WHERE {_LABELLED} GROUP BY reviewText),
df AS (SELECT p.bucket, sum(c.c) AS doc_freq FROM per_text p JOIN copies c USING (reviewText) GROUP BY p.bucket),
all_buckets AS (SELECT CAST(range AS INTEGER) AS bucket FROM range(10000))
SELECT a.bucket, CAST(coalesce(df.doc_freq, 0) AS BIGINT) AS doc_freq,
       ln(((SELECT n FROM docs) + 1.0) / (coalesce(df.doc_freq, 0) + 1.0)) AS idf
FROM all_buckets a LEFT JOIN df USING (bucket)
"""

TFIDF_SQL = f"""
WITH {_word_rows(_LABELLED)}{_BUCKETS}
docs AS (SELECT count(*) AS n FROM review_corpus WHERE {_LABELLED}),
tf AS (SELECT w.reviewText, b.bucket, count(*) AS n FROM words w JOIN buckets b USING (token)
       GROUP BY w.reviewText, b.bucket),
per_text AS (SELECT DISTINCT w.reviewText, b.bucket FROM words w JOIN buckets b USING (token)),
copies AS (SELECT reviewText, count(*) AS c FROM review_corpus WHERE {_LABELLED} GROUP BY reviewText),
df AS (SELECT p.bucket, sum(c.c) AS doc_freq FROM per_text p JOIN copies c USING (reviewText) GROUP BY p.bucket)
SELECT tf.reviewText, tf.bucket, CAST(tf.n AS DOUBLE) AS tf,
       tf.n * ln(((SELECT n FROM docs) + 1.0) / (df.doc_freq + 1.0)) AS weight
FROM tf JOIN df USING (bucket)
"""
