"""Detect toxic passages as maximum-scoring segments of token log-odds.

The toxic-versus-clean log-odds of each word and stem are estimated from labelled documents under a
Dirichlet prior. Statistically significant ones become cues; all other tokens share one negative
score. A linear scan finds every maximal segment, so a short insult counts in a text of any length.
An extreme-value distribution fitted on clean text converts segment scores to p-values, and logistic
regression maps the combined p-values to a document score.

Calibration is cross-fitted: each training document is scanned with cues learnt from other folds.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    log,
    size,
    when,
)

from tallywatch.llm.expressions import sanitized_text
from tallywatch.llm.rows import seeded_sample
from tallywatch.llm.segments import ExtremeValueLaw, Segment, find_maximal_segments
from tallywatch.llm.shards import map_shards
from tallywatch.sources.scratch import materialize

_TOKEN_PATTERN = re.compile(r"\w+")
_STEM_LENGTHS, _STEM_MARK = (7, 5, 4), "-"
_SHINGLE_WORDS = 5
_SCORE_SCHEMA = (
    "score double, n_tokens long, "
    "passages array<struct<start: long, end: long, score: double, p_value: double>>"
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the toxicity model.

    Attributes:
        max_training_rows: the maximum number of labelled documents to sample.
        prior_share: the weight of the Dirichlet prior, which is centred on the tokens' overall
            frequencies, as a fraction of the total token count.
        min_log_odds, min_evidence: the minimum log-odds and likelihood-ratio statistic for a cue;
            15.1 corresponds to a significance level of 0.0001.
        max_cues: the maximum number of cues, ranked by evidence. Bounds the broadcast size.
        folds: the number of cross-fitting folds.
    """

    max_training_rows: int = 50_000
    prior_share: float = 0.005
    min_log_odds: float = 1.5
    min_evidence: float = 15.1
    max_cues: int = 100_000
    folds: int = 4
    seed: int = 42


@dataclass(frozen=True)
class Lexicon:
    """The log-odds of the cue words and stems, and the ``background`` score of other tokens."""

    words: dict[str, float]
    stems: dict[str, float]
    background: float

    def scan(self, text: str) -> tuple[int, list[Segment]]:
        """Return the token count and all maximal segments."""
        tokens = _tokenize(text)
        get_score = self.words.get
        prefixes = self._heads
        prefix_len = min(_STEM_LENGTHS)
        cue_scores = [
            (position, score)
            for position, token in enumerate(tokens)
            if (
                score := get_score(token)
                or token[:prefix_len] in prefixes
                and self._stem_score(token)
            )
        ]
        return len(tokens), find_maximal_segments(cue_scores, self.background)

    @cached_property
    def _heads(self) -> set[str]:
        return {stem[: min(_STEM_LENGTHS)] for stem in self.stems}

    def _stem_score(self, token: str) -> float:
        """Return the score of the token's longest cue stem, the fallback for non-cue words."""
        for length in _STEM_LENGTHS:
            if length < len(token) and (score := self.stems.get(token[:length])):
                return score
        return 0.0


@dataclass(frozen=True)
class ToxicityModel:
    """A cue lexicon, the null distribution of segment scores, and logistic calibration weights."""

    lexicon: Lexicon
    law: ExtremeValueLaw
    intercept: float
    slope: float


def train_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on at most ``max_training_rows`` labelled documents.

    A label that is not 0 or 1, or has no document, is ignored. Texts are deduplicated and a token
    counts once per text, so ordinary words in frequently repeated text do not become cues. Unless
    both classes occur there are no cues, and every text gets the same score.

    Args:
        labels: ``doc_id`` and ``toxic``.
    """
    examples = _sample_training_examples(docs, labels, settings)
    *fold_lexicons, lexicon = _build_fold_lexicons(examples, settings)
    lexicons_bc = docs.sparkSession.sparkContext.broadcast(
        [vars(lex) for lex in fold_lexicons]
    )

    def scan_batch(texts: pa.Array) -> tuple[list, list]:
        lexicons = [Lexicon(**attrs) for attrs in lexicons_bc.value]
        scans = [
            lexicons[_assign_fold(text, settings)].scan(text)
            for text in texts.to_pylist()
        ]
        return [n_tokens for n_tokens, _ in scans], [
            [seg.score for seg in segments] for _, segments in scans
        ]

    schema = "n_tokens long, scores array<double>"
    scans = materialize(
        map_shards(examples, col("text"), scan_batch, schema, ["toxic"])
    )
    null_dist = _fit_null_distribution(scans.filter("NOT toxic"))

    def compute_evidence(rows: pa.Array) -> list[list[float]]:
        return [
            [
                _combine_p_values(null_dist, scores, n_tokens)
                for n_tokens, *scores in rows.to_pylist()
            ]
        ]

    length_and_scores = array_prepend("scores", col("n_tokens").cast("double"))
    calibration = map_shards(
        scans, length_and_scores, compute_evidence, "evidence double", ["toxic"]
    ).toArrow()
    calibration = calibration.sort_by(
        [("evidence", "ascending"), ("toxic", "ascending")]
    )
    weights = _fit_logistic(
        calibration["evidence"].to_numpy(), calibration["toxic"].to_numpy()
    )
    return ToxicityModel(lexicon, null_dist, *weights)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    significance: float = 0.01,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns, ``score`` (0 to 1), ``n_tokens`` and ``passages`` for each row.

    A passage is a segment whose ``p_value`` is at most ``significance``; ``start`` and ``end``
    (exclusive) are code point offsets. Scoring uses only the text. Null and empty texts get the
    lowest score and no passages. Duplicate rows are preserved, and empty input gives empty output.
    """

    def score_text(text: str) -> tuple[float, int, list[tuple]]:
        n_tokens, segments = model.lexicon.scan(text)
        p_values = [
            math.exp(-model.law.surprise(seg.score, n_tokens)) for seg in segments
        ]
        significant = [
            (seg, p) for seg, p in zip(segments, p_values) if p <= significance
        ]
        spans = (
            [token.span() for token in _TOKEN_PATTERN.finditer(text)]
            if significant
            else []
        )
        passages = [
            (spans[seg.first][0], spans[seg.last][1], seg.score, p)
            for seg, p in significant
        ]
        evidence = _combine_p_values(
            model.law, [seg.score for seg in segments], n_tokens
        )
        return (
            float(_sigmoid(model.intercept + model.slope * evidence)),
            n_tokens,
            passages,
        )

    def score_batch(texts: pa.Array) -> list[tuple]:
        return list(zip(*map(score_text, texts.to_pylist())))

    return map_shards(docs, sanitized_text(), score_batch, _SCORE_SCHEMA, keep)


def _tokenize(text: str) -> list[str]:
    return list(map(str.lower, _TOKEN_PATTERN.findall(text)))


def _extract_features(text: str) -> list[str]:
    words = set(_tokenize(text))
    stems = {
        word[:length]
        for length in _STEM_LENGTHS
        for word in words
        if length < len(word)
    }
    return [*words, *(stem + _STEM_MARK for stem in stems)]


def _minhash(text: str) -> int:
    """Return the minimum shingle hash, shared by exact duplicates and most near-duplicates."""
    words = text.lower().encode().split()
    shifted = (words[shift:] for shift in range(min(_SHINGLE_WORDS, len(words))))
    return (
        min(map(xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted))), default=0) >> 1
    )


def _assign_fold(text: str, settings: ToxicitySettings) -> int:
    return xxhash.xxh64_intdigest(text.encode()) % settings.folds


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    """Sample texts, deduplicated by MinHash and label. Broadcasts only the bounded label sample."""

    def minhash_batch(texts: pa.Array) -> list[list[int]]:
        return [list(map(_minhash, texts.to_pylist()))]

    valid_labels = labels.select("doc_id", col("toxic").cast("double")).filter(
        "toxic IN (0, 1)"
    )
    valid_labels = (
        valid_labels.dropna()
        .groupBy("doc_id")
        .agg((F.max("toxic") == 1).alias("toxic"))
    )
    sample = seeded_sample(
        valid_labels, col("doc_id"), settings.max_training_rows, settings.seed
    )
    texts = docs.select("doc_id", sanitized_text().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    hashed = map_shards(
        texts, col("text"), minhash_batch, "family long", ["text", "toxic"]
    )
    return materialize(
        hashed.groupBy("family", "toxic").agg(F.min("text").alias("text"))
    )


def _build_fold_lexicons(
    examples: DataFrame, settings: ToxicitySettings
) -> list[Lexicon]:
    """Build one lexicon per held-out fold, followed by one trained on all examples."""

    def featurize_batch(texts: pa.Array) -> tuple[list, list]:
        texts = texts.to_pylist()
        return list(map(_extract_features, texts)), [
            _assign_fold(text, settings) for text in texts
        ]

    schema = "features array<string>, fold int"
    folds = range(settings.folds + 1)
    counts = materialize(
        map_shards(examples, col("text"), featurize_batch, schema, ["toxic"])
        .select("toxic", "fold", explode("features").alias("feature"))
        .groupBy("feature")
        .agg(
            *(
                expr(f"count_if(toxic AND fold != {fold}) AS toxic_{fold}")
                for fold in folds
            ),
            *(
                expr(f"count_if(NOT toxic AND fold != {fold}) AS clean_{fold}")
                for fold in folds
            ),
        )
    )
    is_stem = col("feature").endswith(_STEM_MARK)
    sums = [F.sum(name).alias(name) for name in counts.drop("feature").columns]
    totals = counts.filter(~is_stem).agg(*sums).first()
    return [
        _build_lexicon(
            counts.selectExpr(
                "feature", f"toxic_{fold} AS toxic", f"clean_{fold} AS clean"
            ),
            totals[f"toxic_{fold}"],
            totals[f"clean_{fold}"],
            settings,
        )
        for fold in folds
    ]


def _build_lexicon(
    counts: DataFrame,
    total_toxic: int | None,
    total_clean: int | None,
    settings: ToxicitySettings,
) -> Lexicon:
    if not total_toxic or not total_clean:
        return Lexicon({}, {}, 0.0)
    toxic = col("toxic")
    clean = col("clean")
    total_tokens = total_toxic + total_clean
    prior = settings.prior_share * (toxic + clean)
    prior_mass = settings.prior_share * total_tokens

    def log_prob(count: Column, total: int) -> Column:
        return log((count + prior) / (total + prior_mass))

    def deviance(count: Column, total: int) -> Column:
        expected = (toxic + clean) * (total / total_tokens)
        return when(count > 0, 2 * count * log(count / expected)).otherwise(0)

    log_odds = log_prob(toxic, total_toxic) - log_prob(clean, total_clean)
    evidence = deviance(toxic, total_toxic) + deviance(clean, total_clean)
    cues = (
        counts.withColumns({"log_odds": log_odds, "evidence": evidence})
        .filter(
            (log_odds >= settings.min_log_odds) & (evidence >= settings.min_evidence)
        )
        .orderBy(desc("evidence"), "feature")
        .limit(settings.max_cues)
        .collect()
    )
    words = [cue for cue in cues if not cue.feature.endswith(_STEM_MARK)]
    stems = {
        cue.feature[:-1]: cue.log_odds
        for cue in cues
        if cue.feature.endswith(_STEM_MARK)
    }
    toxic_non_cue_rate = (total_toxic - sum(cue.toxic for cue in words) + 1) / (
        total_toxic + 1
    )
    clean_non_cue_rate = (total_clean - sum(cue.clean for cue in words) + 1) / (
        total_clean + 1
    )
    background = min(math.log(toxic_non_cue_rate / clean_non_cue_rate), 0.0)
    return Lexicon({cue.feature: cue.log_odds for cue in words}, stems, background)


def _fit_null_distribution(clean_scans: DataFrame) -> ExtremeValueLaw:
    # Decimal sums are order-independent, so the fit is deterministic across runs.
    doc_total = aggregate("scores", lit(0.0), lambda acc, score: acc + score)
    sums = (
        F.sum("n_tokens"),
        F.sum(size("scores")),
        F.sum(doc_total.cast("decimal(24,6)")),
    )
    return ExtremeValueLaw.fit(
        *(float(value or 0) for value in clean_scans.agg(*sums).first())
    )


def _combine_p_values(
    null_dist: ExtremeValueLaw, scores: Sequence[float], n_tokens: int
) -> float:
    """Combine segment p-values as in Fisher's method and return the statistic on a log scale."""
    return math.log1p(sum(null_dist.surprise(score, n_tokens) for score in scores))


def _sigmoid(logit):
    return (1 + np.tanh(logit / 2)) / 2


def _fit_logistic(evidence: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit intercept and slope by Newton's method. A weak prior keeps both finite for any labels."""
    inputs = np.column_stack([np.ones(len(evidence)), evidence])
    prior_mean = np.array([-2.0, 1.0])
    prior_precision = 0.1
    weights = np.zeros(2)
    for _ in range(100):
        probs = _sigmoid(inputs @ weights)
        gradient = inputs.T @ (probs - is_toxic) + prior_precision * (
            weights - prior_mean
        )
        hessian = (inputs.T * probs * (1 - probs)) @ inputs + prior_precision * np.eye(
            2
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1.0, np.abs(step).max())
    return float(weights[0]), max(float(weights[1]), 0.0)
