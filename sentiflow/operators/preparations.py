"""Ways to turn a review into the classifier's words, each a chain of MLlib stages that is saved with its model."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import Pipeline
from pyspark.ml.feature import IDF, NGram, SQLTransformer

from sentiflow.operators.features import ENGLISH_STOP_WORDS, hashing_tf, stop_words_remover, tokenizer
from sentiflow.operators.model import TUNED_WINNER, ModelSettings, logistic_regression

OTHER_STOP_WORDS = [w for w in ENGLISH_STOP_WORDS if w not in ("no", "nor", "not", "cannot") and not w.endswith("n't")]
#: Word pairs are many more than words, so they get more buckets.
PAIR_BUCKETS = 40_000


def _plain() -> list:
    return [tokenizer("reviewText", "words"), stop_words_remover("words", "prepared")]


def _negations() -> list:
    return [tokenizer("reviewText", "words"), stop_words_remover("words", "prepared", OTHER_STOP_WORDS)]


def _word_pairs() -> list:
    return [
        tokenizer("reviewText", "words"), stop_words_remover("words", "single", OTHER_STOP_WORDS),
        NGram(n=2, inputCol="single", outputCol="pairs"), SQLTransformer(statement="SELECT *, concat(single, pairs) AS prepared FROM __THIS__"),
    ]


def _headline() -> list:
    return [
        tokenizer("reviewText", "words"), stop_words_remover("words", "body"),
        SQLTransformer(statement="SELECT *, coalesce(summary, '') AS headline FROM __THIS__"),
        tokenizer("headline", "headline_words"), stop_words_remover("headline_words", "head"),
        SQLTransformer(statement="SELECT *, if(summary IS NULL, body, concat(body, head)) AS prepared FROM __THIS__"),
    ]


#: Stages that make the column ``prepared`` of ``reviewText`` and ``summary``: the usual words; the same with negations;
#: those and each two neighbours among them; the usual words and those of the headline.
PREPARATIONS = {"reference": _plain, "negations": _negations, "word_pairs": _word_pairs, "headline": _headline}


def pipeline(name: str, settings: ModelSettings = TUNED_WINNER) -> Pipeline:
    """The classifier behind one of the preparations; rows need a text that isn't null."""
    if name == "word_pairs":
        settings = replace(settings, num_features=PAIR_BUCKETS)
    weigh = [hashing_tf("prepared", "rawFeatures", settings.num_features), IDF(inputCol="rawFeatures", outputCol="features")]
    return Pipeline(stages=[*PREPARATIONS[name](), *weigh, logistic_regression(settings)])
