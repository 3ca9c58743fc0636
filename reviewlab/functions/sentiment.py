"""Lexicon-based sentiment as column expressions.

Text is tokenised once into maximal runs of Unicode letters and apostrophes
(lower-cased for lookup); each token is looked up in the lexicon, held as a
map column, and the review is scored by one left fold (``aggregate``). The
fold's state carries what came shortly before (for negation and boosters),
whether a contrast word was seen and running sums, so a review is scored
inside its own row: no explode, no join, no shuffle. Because every intermediate value is a lambda
variable of the fold, the optimiser can push a filter on the scores below
other operators without duplicating the scoring.

Two rules are offered:

* :func:`lexicon_scores`: the plain rule. A word's valence counts with
  weight -0.5 when one of the three tokens before it is a negation;
  polarity = s / sqrt(s^2 + alpha) and subjectivity is the mean
  subjectivity of the matched words.
* :func:`review_scores`: a richer rule in the spirit of Hutto and Gilbert's
  VADER (ICWSM 2014): boosters before a word strengthen or soften it,
  capitalised words in mixed-case text are emphasised, negation flips and
  dampens, the clause after the first contrast word ("but") outweighs the
  one before it, and exclamation marks add emphasis.

Empty text or text without lexicon words scores 0 and 0; null text scores
null. Words whose valence or subjectivity is missing contribute nothing to
that measure.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOKEN_PATTERN = r"[\p{L}']+"
REACH = 3  # how many tokens after it a booster or negation has an effect

ENTRY = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("valence", T.DoubleType()),
    T.StructField("subjectivity", T.DoubleType()),
])


@dataclass(frozen=True)
class ReviewRule:
    """Weights of :func:`review_scores` (VADER's published constants)."""
    alpha: float = 15.0
    negation_scale: float = -0.74
    caps_boost: float = 0.733
    booster_decay: tuple[float, float, float] = (1.0, 0.95, 0.9)
    before_contrast: float = 0.5
    after_contrast: float = 1.5
    exclamation_boost: float = 0.292
    max_exclamations: int = 4
    boosted_subjectivity: bool = True  # boosters change a word's subjectivity too


# Spark looks a key up in a map by scanning its keys, but goes straight to an
# element of an array. So the lexicon is held as an array of small maps by hash
# bucket: a lookup compares one bucket's terms, about N / B instead of N.
LEXICON_BUCKETS = 1024


def _bucket(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(LEXICON_BUCKETS)).cast("int")


def lexicon_map(lexicon: DataFrame) -> Column:
    """The lexicon as array by bucket of map term -> struct(kind, valence, subjectivity).

    It is a scalar subquery: Spark evaluates it once per query and ships the
    value to every task, as with a broadcast. The lexicon is a fixed word
    list of at most a few thousand entries, so its size is bounded.
    """
    entry = F.struct(F.col("kind").cast("string").alias("kind"),
                     F.col("valence").cast("double").alias("valence"),
                     F.col("subjectivity").cast("double").alias("subjectivity"))
    buckets = (lexicon.groupBy(_bucket(F.col("term")).alias("bucket"))
               .agg(F.map_from_entries(F.collect_list(F.struct(F.col("term"), entry))).alias("terms")))
    by_bucket = buckets.select(F.map_from_entries(F.collect_list(F.struct("bucket", "terms"))).alias("found"))
    return by_bucket.select(F.transform(F.sequence(F.lit(0), F.lit(LEXICON_BUCKETS - 1)),
                                        lambda bucket: F.try_element_at("found", bucket))).scalar()


def lookup(lex: Column, term: Column) -> Column:
    """The lexicon entry of a lower-cased term, or null."""
    return F.try_element_at(F.get(lex, _bucket(term)), term)


def tokens(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def looked_up_tokens(text: Column, lex: Column) -> Column:
    """Array of struct(o: original token, at: its number, e: lexicon entry or null)."""
    return F.transform(tokens(text), lambda o, i: F.struct(o.alias("o"), i.alias("at"), lookup(lex, F.lower(o)).alias("e")))


def _kind_is(entry: Column, kind: str) -> Column:
    return F.coalesce(entry.getField("kind") == F.lit(kind), F.lit(False))


def _null_entry() -> Column:
    return F.lit(None).cast(ENTRY)


def _polarity(s: Column, alpha: float) -> Column:
    return s / F.sqrt(s * s + F.lit(float(alpha)))


def _mean(total: Column, n: Column) -> Column:
    return F.when(n > 0, total / n).otherwise(F.lit(0.0))


def plain_score(text: Column, lex: Column, alpha: float = 15.0,
                negation_weight: float = -0.5) -> Column:
    """struct(polarity, subjectivity) by the plain lexicon rule."""
    init = F.struct(_null_entry().alias("e1"), _null_entry().alias("e2"), _null_entry().alias("e3"),
                    F.lit(0.0).alias("s"), F.lit(0.0).alias("ssum"), F.lit(0).alias("sn"))

    def step(acc, x):
        e = x.getField("e")
        word = _kind_is(e, "word")
        negated = (_kind_is(acc.getField("e1"), "negation") | _kind_is(acc.getField("e2"), "negation")
                   | _kind_is(acc.getField("e3"), "negation"))
        weight = F.when(negated, F.lit(negation_weight)).otherwise(F.lit(1.0))
        v = F.when(word, F.coalesce(e.getField("valence") * weight, F.lit(0.0))).otherwise(F.lit(0.0))
        subj = e.getField("subjectivity")
        has_subj = word & subj.isNotNull()
        return F.struct(
            e.alias("e1"), acc.getField("e1").alias("e2"), acc.getField("e2").alias("e3"),
            (acc.getField("s") + v).alias("s"),
            (acc.getField("ssum") + F.when(has_subj, subj).otherwise(F.lit(0.0))).alias("ssum"),
            (acc.getField("sn") + F.when(has_subj, F.lit(1)).otherwise(F.lit(0))).alias("sn"))

    def finish(acc):
        return F.struct(_polarity(acc.getField("s"), alpha).alias("polarity"),
                        _mean(acc.getField("ssum"), acc.getField("sn")).alias("subjectivity"))

    return F.aggregate(looked_up_tokens(text, lex), init, step, finish)


def review_score(text: Column, lex: Column, rule: ReviewRule = ReviewRule()) -> Column:
    """struct(polarity, subjectivity) by the richer review rule.

    A word's value is (valence + sign * (boosters + caps)) * negation, and
    the clause weights apply to the sums before and after the first contrast
    word. Only terms of the lexicon are folded; their places in the text tell
    which boosters and negations are near enough. Caps emphasis counts only when
    the text also has lower-case tokens, so the fold keeps the caps share apart
    and adds it at the end.
    """
    zero, far = F.lit(0.0), F.lit(-REACH - 1)
    no_booster = F.struct(far.alias("at"), zero.alias("valence"))
    init = F.struct(F.struct(*[no_booster.alias(b) for b in ("b1", "b2", "b3")]).alias("boosters"),
                    far.alias("negation_at"), F.lit(False).alias("contrast"),
                    F.struct(*[zero.alias(c) for c in ("base_before", "caps_before", "base", "caps", "ssum")],
                             F.lit(0).alias("sn")).alias("sums"))

    def step(acc, x):
        o, at, e = x.getField("o"), x.getField("at"), x.getField("e")
        boosters, sums, kind = acc.getField("boosters"), acc.getField("sums"), e.getField("kind")
        last = [boosters.getField(b) for b in ("b1", "b2", "b3")]
        v0 = F.coalesce(e.getField("valence"), zero)
        sign = F.signum(v0)

        def boost_of(booster: Column) -> Column:
            distance = at - booster.getField("at")
            decay = F.when(distance == 1, rule.booster_decay[0]).when(distance == 2, rule.booster_decay[1])
            return F.when(distance <= REACH, booster.getField("valence") * decay.otherwise(rule.booster_decay[2])) \
                    .otherwise(zero)

        boost = F.when(at - last[0].getField("at") <= REACH, boost_of(last[0]) + boost_of(last[1]) + boost_of(last[2])) \
                 .otherwise(zero)
        negf = F.when(at - acc.getField("negation_at") <= REACH, F.lit(rule.negation_scale)).otherwise(F.lit(1.0))
        caps_token = (o == F.upper(o)) & (o != F.lower(o))
        subj = e.getField("subjectivity")
        subj_v = subj
        if rule.boosted_subjectivity:
            subj_v = F.least(F.greatest(subj * (1 + boost), zero), F.lit(1.0))
        with_word = F.struct(
            sums.getField("base_before").alias("base_before"), sums.getField("caps_before").alias("caps_before"),
            (sums.getField("base") + (v0 + sign * boost) * negf).alias("base"),
            (sums.getField("caps") + F.when(caps_token, sign * F.lit(rule.caps_boost) * negf).otherwise(zero)).alias("caps"),
            (sums.getField("ssum") + F.when(subj.isNotNull(), subj_v).otherwise(zero)).alias("ssum"),
            (sums.getField("sn") + F.when(subj.isNotNull(), F.lit(1)).otherwise(F.lit(0))).alias("sn"))
        new_clause = F.struct(
            sums.getField("base").alias("base_before"), sums.getField("caps").alias("caps_before"),
            zero.alias("base"), zero.alias("caps"), sums.getField("ssum").alias("ssum"), sums.getField("sn").alias("sn"))
        return F.struct(
            F.when(kind == "booster", F.struct(F.struct(at.alias("at"), v0.alias("valence")).alias("b1"),
                                               last[0].alias("b2"), last[1].alias("b3")))
             .otherwise(boosters).alias("boosters"),
            F.when(kind == "negation", at).otherwise(acc.getField("negation_at")).alias("negation_at"),
            (acc.getField("contrast") | (kind == "contrast")).alias("contrast"),
            F.when(kind == "word", with_word).when((kind == "contrast") & ~acc.getField("contrast"), new_clause)
             .otherwise(sums).alias("sums"))

    bangs = F.length(text) - F.length(F.replace(text, F.lit("!")))
    emphasis = F.least(bangs, F.lit(rule.max_exclamations)) * F.lit(rule.exclamation_boost)

    def finish(acc):
        contrast, sums = acc.getField("contrast"), acc.getField("sums")
        emphasised = (sums.getField("caps_before") != 0) | (sums.getField("caps") != 0)
        mixed = F.exists(tokens(text), lambda o: o != F.upper(o))
        caps_on = F.when(emphasised & mixed, F.lit(1.0)).otherwise(zero)
        before = sums.getField("base_before") + sums.getField("caps_before") * caps_on
        after = sums.getField("base") + sums.getField("caps") * caps_on
        s = F.when(contrast, before * F.lit(rule.before_contrast) + after * F.lit(rule.after_contrast)).otherwise(after)
        s = F.when(F.abs(s) > 1e-9, s).otherwise(zero)  # what cancels out but for rounding has no sign
        return F.struct(s.alias("s"), _mean(sums.getField("ssum"), sums.getField("sn")).alias("subjectivity"))

    known = F.filter(looked_up_tokens(text, lex), lambda x: x.getField("e").getField("kind").isNotNull())
    raw = F.aggregate(known, init, step, finish)
    # Bind the fold's result once more so the emphasis adds to ``s`` without
    # repeating the fold.
    return F.aggregate(F.array(raw), F.lit(None).cast("struct<polarity:double,subjectivity:double>"),
                       lambda _acc, r: F.struct(
                           _polarity(r.getField("s") + F.signum(r.getField("s")) * emphasis,
                                     rule.alpha).alias("polarity"),
                           r.getField("subjectivity").alias("subjectivity")))


def _with_scores(df: DataFrame, text: str, score: Column) -> DataFrame:
    # A null text gives a null fold result (the token array is null).
    return (df.withColumn("_score", F.when(F.col(text).isNotNull(), score))
            .withColumn("polarity", F.col("_score").getField("polarity"))
            .withColumn("subjectivity", F.col("_score").getField("subjectivity"))
            .drop("_score"))


def lexicon_scores(df: DataFrame, text: str, lexicon: DataFrame, alpha: float = 15.0,
                   negation_weight: float = -0.5) -> DataFrame:
    """Append ``polarity`` and ``subjectivity`` by the plain lexicon rule."""
    df = df.withColumn("_lex", lexicon_map(lexicon))
    out = _with_scores(df, text, plain_score(F.col(text), F.col("_lex"), alpha, negation_weight))
    return out.drop("_lex")


def review_scores(df: DataFrame, text: str, lexicon: DataFrame,
                  rule: ReviewRule = ReviewRule()) -> DataFrame:
    """Append ``polarity`` and ``subjectivity`` by the richer review rule."""
    df = df.withColumn("_lex", lexicon_map(lexicon))
    return _with_scores(df, text, review_score(F.col(text), F.col("_lex"), rule)).drop("_lex")
