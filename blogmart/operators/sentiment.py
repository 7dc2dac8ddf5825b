"""Lexicon sentiment scoring and labelling as a Spark table job.

The rules, applied to the lower-cased text:

1. Split on white space; strip edge ASCII punctuation from each piece unless
   fewer than two code points would remain (so ':)' survives).
2. A token found in the lexicon has valence ``v``.
3. Looking back 1, 2 and 3 tokens (weights 1, 0.95, 0.9), every booster adds
   ``sign(v) * 0.293 * weight`` and every dampener subtracts it; then every
   negator among those three tokens multiplies the valence by -0.74.
4. With a contrast token ('but'), valences before its first occurrence count
   half and valences after it one and a half times.
5. Sum to ``s``.  A non-zero ``s`` is pushed away from zero by 0.292 per '!'
   (four at most) and, for two or three '?', by 0.18 each, for more by 0.96.
6. ``score = round(s / sqrt(s*s + 15), 4)``; no lexicon token gives 0 and a
   NULL text a NULL score.  Labels: POSITIVE at >= 0.05, NEGATIVE at <= -0.05,
   NEUTRAL otherwise (NaN included), NULL for a NULL score.

Plan.  The lexicon and the modifier list are reference lists: they are read once
and travel with the plan as one constant, an array of small maps that a token's
hash picks from.  Looking a token up costs the same however long the lists are,
and scoring is one projection of native array functions over each row: no
shuffle, no Python worker, and the work grows only with the text.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blogmart.functions.text import edge_stripped, raw_pieces

# Modifier roles understood by the rules.
BOOSTER, DAMPENER, NEGATOR, CONTRAST = "booster", "dampener", "negator", "contrast"
POSITIVE, NEGATIVE, NEUTRAL = "POSITIVE", "NEGATIVE", "NEUTRAL"


@dataclass(frozen=True)
class SentimentRules:
    """Constants of the scoring rules, kept as named parameters."""
    booster_step: float = 0.293
    lookback_weights: tuple[float, ...] = (1.0, 0.95, 0.9)
    negation_factor: float = -0.74
    before_contrast: float = 0.5
    after_contrast: float = 1.5
    exclamation_step: float = 0.292
    max_exclamations: int = 4
    question_step: float = 0.18
    many_questions: float = 0.96
    normaliser: float = 15.0
    positive_at: float = 0.05
    negative_at: float = -0.05


@dataclass(frozen=True)
class SentimentModel:
    """The word lists, and the same lists as a column for lookups inside a plan."""
    lexicon: dict[str, float]
    roles: dict[str, str]
    words: Column
    n_buckets: int
    rules: SentimentRules = field(default_factory=SentimentRules)

    def word(self, token: Column) -> Column:
        """``struct(valence, role)`` of a token, NULL for a token in neither list."""
        bucket = F.get(self.words, F.pmod(F.hash(token), F.lit(self.n_buckets)))
        return F.try_element_at(bucket, token)


def load_model(lexicon: DataFrame, modifiers: DataFrame,
               rules: SentimentRules | None = None) -> SentimentModel:
    """Prepare a scorer from ``(token, valence)`` and ``(token, role)`` tables."""
    valences = lexicon.select("token", "valence", F.hash("token").alias("hash")).collect()
    roles = modifiers.select("token", "role", F.hash("token").alias("hash")).collect()
    n_buckets = max(1, len(valences) + len(roles))
    buckets: list[dict] = [{} for _ in range(n_buckets)]
    for row in valences:
        buckets[row["hash"] % n_buckets][row["token"]] = {"valence": row["valence"]}
    for row in roles:
        buckets[row["hash"] % n_buckets].setdefault(row["token"], {})["role"] = row["role"]
    words = F.from_json(F.lit(json.dumps(buckets)),
                        "array<map<string, struct<valence: double, role: string>>>")
    return SentimentModel({r["token"]: r["valence"] for r in valences},
                          {r["token"]: r["role"] for r in roles}, words, n_buckets,
                          rules or SentimentRules())


def _count_char(text: Column, ch: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit("")))


def _token_contribution(valence: Column, pos: Column, roles: Column, contrast_pos: Column,
                        rules: SentimentRules) -> Column:
    """Weighted valence of the token at 0-based ``pos`` (0 when it has none)."""
    boost = F.lit(0.0)
    negations = F.lit(0)
    for d, weight in enumerate(rules.lookback_weights, start=1):
        role = F.when(pos >= d, F.element_at(roles, pos - d + 1))
        boost = boost + (F.when(role == BOOSTER, F.lit(weight))
                         .when(role == DAMPENER, F.lit(-weight)).otherwise(F.lit(0.0)))
        negations = negations + F.when(role == NEGATOR, 1).otherwise(0)
    boosted = valence + F.signum(valence) * rules.booster_step * boost
    negated = boosted * F.pow(F.lit(rules.negation_factor), negations)
    weight = (F.when(contrast_pos < 0, F.lit(1.0))
              .when(pos < contrast_pos, F.lit(rules.before_contrast))
              .when(pos > contrast_pos, F.lit(rules.after_contrast))
              .otherwise(F.lit(1.0)))
    return F.coalesce(negated * weight, F.lit(0.0))


def _emphasised_score(text: Column, total: Column, rules: SentimentRules) -> Column:
    bangs = F.least(_count_char(text, "!"), F.lit(rules.max_exclamations))
    questions = _count_char(text, "?")
    push = (bangs * rules.exclamation_step
            + F.when(questions.between(2, 3), questions * rules.question_step)
            .when(questions > 3, F.lit(rules.many_questions)).otherwise(F.lit(0.0)))
    s = F.when(total != 0, total + F.signum(total) * push).otherwise(total)
    return F.when(text.isNotNull(), F.round(s / F.sqrt(s * s + rules.normaliser), 4))


def _score_steps(df: DataFrame, text: Column, model: SentimentModel, score_col: str) -> DataFrame:
    """Add ``score_col`` in staged projections.

    Tokens and what the lists say about them are materialised as columns before
    the per-token pass, so looking back reads them instead of splitting the text
    or searching the lists again.
    """
    rules = model.rules
    staged = df.withColumn("_sent_text", F.lower(text))
    staged = staged.withColumn("_sent_pieces", raw_pieces(F.col("_sent_text")))
    staged = staged.withColumn("_sent_cores", edge_stripped(F.col("_sent_pieces")))
    staged = staged.withColumn("_sent_tokens", F.transform("_sent_cores", lambda core, i: F.when(
        F.length(core) < 2, F.get("_sent_pieces", i)).otherwise(core)))
    staged = staged.withColumn("_sent_words", F.transform("_sent_tokens", model.word))
    staged = staged.withColumn("_sent_roles", F.transform("_sent_words", lambda w: w["role"]))
    staged = staged.withColumn("_sent_contrast", F.array_position("_sent_roles", CONTRAST) - 1)

    def contribution(word: Column, i: Column) -> Column:
        return F.when(word["valence"].isNotNull(), _token_contribution(
            word["valence"], i, F.col("_sent_roles"), F.col("_sent_contrast"), rules)).otherwise(
            F.lit(0.0))
    total = F.aggregate(F.transform("_sent_words", contribution), F.lit(0.0), lambda acc, x: acc + x)
    staged = staged.withColumn("_sent_total", total)
    staged = staged.withColumn(score_col, _emphasised_score(F.col("_sent_text"),
                                                            F.col("_sent_total"), rules))
    return staged.drop("_sent_text", "_sent_pieces", "_sent_cores", "_sent_tokens", "_sent_words", "_sent_roles",
                       "_sent_contrast", "_sent_total")


def label_column(score: Column, rules: SentimentRules | None = None) -> Column:
    """Three-way label of a score; NaN is NEUTRAL and NULL stays NULL."""
    rules = rules or SentimentRules()
    return (F.when(score.isNull(), F.lit(None).cast("string"))
            .when(F.isnan(score), F.lit(NEUTRAL))
            .when(score >= rules.positive_at, F.lit(POSITIVE))
            .when(score <= rules.negative_at, F.lit(NEGATIVE))
            .otherwise(F.lit(NEUTRAL)))


def with_sentiment(df: DataFrame, text_col: str, model: SentimentModel,
                   score_col: str = "score", label_col: str = "label") -> DataFrame:
    """Add score and label columns for ``text_col`` to every row of ``df``."""
    scored = _score_steps(df, F.col(text_col), model, score_col)
    return scored.withColumn(label_col, label_column(F.col(score_col), model.rules))
