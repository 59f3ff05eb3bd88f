"""Word-list sentiment scoring as native column expressions.

A word hits when it occurs anywhere in the lower-cased text as a substring,
and each listed word counts at most once.  The score maps the balance of
positive and negative hits onto [0, 1]; 0.5 means no signal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinewire.functions.numeric import round_half_even

# Default word lists of the scorer, alphabetical.
POSITIVE_WORDS = [
    "achievement", "advantageous", "beneficial", "boost", "breakthrough",
    "efficient", "excellent", "expansion", "growth", "impressive", "increase",
    "innovative", "leading", "optimistic", "outstanding", "positive", "profit",
    "promising", "remarkable", "resilient", "robust", "strategic", "strong",
    "success", "thriving",
]
NEGATIVE_WORDS = [
    "challenge", "challenging", "concern", "concerning", "crisis", "decline",
    "decrease", "difficulty", "disappointing", "drop", "fall", "issue", "loss",
    "problem", "risk", "struggle", "uncertainty", "volatile", "weak", "weakness",
]
NEUTRAL_WORDS = [
    "analysis", "announce", "business", "company", "data", "development",
    "industry", "information", "investment", "launch", "market", "news",
    "partnership", "report", "research", "sector", "statement", "strategy",
    "update",
]

# Label thresholds on the unrounded score, and the confidence rule.
POSITIVE_ABOVE = 0.6
NEGATIVE_BELOW = 0.4
CONFIDENCE_CAP = 0.95
NEUTRAL_CONFIDENCE = 0.7
SCORE_NOISE = 0.05
CONFIDENCE_NOISE = 0.1


def scoring_text(title: Column | str, body: Column | str) -> Column:
    """Title, one space, body; null parts count as ''; lower-cased."""
    t = F.col(title) if isinstance(title, str) else title
    b = F.col(body) if isinstance(body, str) else body
    return F.lower(F.concat(F.coalesce(t, F.lit("")), F.lit(" "), F.coalesce(b, F.lit(""))))


def lexicon_hits(lowered: Column, words: Sequence[str]) -> Column:
    """Number of distinct listed words occurring in ``lowered``.

    Pass a column reference as ``lowered`` (see :func:`add_scores`): the
    sum is one codegen'd expression with one substring test per word.
    """
    tests = [F.when(F.instr(lowered, F.lit(w.lower())) > 0, 1).otherwise(0)
             for w in dict.fromkeys(words)]
    total = tests[0]
    for t in tests[1:]:
        total = total + t
    return total.cast("int")


def polarity_score(positive: Column, negative: Column) -> Column:
    """((p - n) / (p + n) + 1) / 2, or 0.5 when there are no hits."""
    total = positive + negative
    ratio = (positive - negative).cast("double") / total.cast("double")
    return F.when(total > 0, (ratio + F.lit(1.0)) / F.lit(2.0)).otherwise(F.lit(0.5))


def unit_noise(seed: int, key: Column, salt: str) -> Column:
    """A repeatable draw in [-1, 1) from a hash of seed, salt and key."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.lit(salt), key), F.lit(1 << 30))
    return bucket.cast("double") / F.lit(float(1 << 29)) - F.lit(1.0)


def jitter_score(score: Column, key: Column, seed: int, spread: float = SCORE_NOISE) -> Column:
    """Add repeatable uniform noise of up to ``spread`` and clamp to [0, 1]."""
    noisy = score + unit_noise(seed, key, "score") * F.lit(spread)
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), noisy))


def sentiment_label(score: Column) -> Column:
    return (F.when(score > POSITIVE_ABOVE, "positive")
            .when(score < NEGATIVE_BELOW, "negative")
            .otherwise("neutral"))


def sentiment_confidence(score: Column, neutral_noise: Column | None = None) -> Column:
    """Confidence of the label from the unrounded score."""
    polar = F.least(F.lit(CONFIDENCE_CAP), F.lit(0.6) + F.lit(0.8) * F.abs(score - F.lit(0.5)))
    neutral = F.lit(NEUTRAL_CONFIDENCE)
    if neutral_noise is not None:
        neutral = neutral + neutral_noise * F.lit(CONFIDENCE_NOISE)
    is_polar = (score > POSITIVE_ABOVE) | (score < NEGATIVE_BELOW)
    return F.when(is_polar, polar).otherwise(neutral)


def add_scores(df: DataFrame, title: str = "title", body: str = "full_text",
               positive: Sequence[str] = POSITIVE_WORDS,
               negative: Sequence[str] = NEGATIVE_WORDS,
               noise_seed: int | None = None,
               noise_key: Column | None = None,
               keep_base: bool = False) -> DataFrame:
    """``df`` plus sentiment_score, sentiment_label, sentiment_confidence
    (and ``base_score``, the score before noise, when ``keep_base``).

    The lower-cased text, the hit counts and the raw score are staged as
    columns, so each is computed once per row rather than once per use.
    Noise is off unless ``noise_seed`` is given; then it is a hash of the
    seed and ``noise_key``, so a rerun gives the same scores.
    """
    staged = df.withColumn("_text", scoring_text(title, body))
    staged = staged.withColumns({"_p": lexicon_hits(F.col("_text"), positive),
                                 "_n": lexicon_hits(F.col("_text"), negative)})
    raw = polarity_score(F.col("_p"), F.col("_n"))
    if keep_base:
        staged = staged.withColumn("base_score", round_half_even(raw, 3))
    neutral_noise = None
    if noise_seed is not None:
        if noise_key is None:
            raise ValueError("noise needs a key column")
        raw = jitter_score(raw, noise_key, noise_seed)
        staged = staged.withColumn("_cn", unit_noise(noise_seed, noise_key, "confidence"))
        neutral_noise = F.col("_cn")
    staged = staged.withColumn("_s", raw)
    s = F.col("_s")
    scored = staged.withColumns({
        "sentiment_score": round_half_even(s, 3),
        "sentiment_label": sentiment_label(s),
        "sentiment_confidence": round_half_even(sentiment_confidence(s, neutral_noise), 3),
    })
    return scored.drop("_text", "_p", "_n", "_s", "_cn")
