"""English opinion words about food, service and places, for data without a sentiment lexicon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Words by how good (above 0) or bad (below 0) they are.
OPINIONS = {
    3.0: "amazing awesome best excellent exceptional fantastic incredible outstanding perfect phenomenal "
         "superb wonderful",
    2.0: "beautiful delicious delightful enjoyed flavorful fresh friendly generous great happy impressed "
         "love loved lovely recommend tasty tender",
    1.0: "affordable attentive clean comfortable cozy crispy decent fair good helpful juicy liked nice "
         "pleasant polite quick reasonable satisfied warm welcoming",
    -1.0: "boring cramped dry expensive greasy loud mediocre noisy overpriced slow soggy stale tough waited",
    -2.0: "bad bland burnt cold dirty disappointed disappointing forgot ignored poor rude tasteless "
          "undercooked unfriendly unpleasant wrong",
    -3.0: "atrocious awful disgusting filthy gross hate hated horrible inedible nasty terrible worst",
}
NEGATIONS = ("aren't can't cannot didn't doesn't don't hardly isn't neither never no nor not wasn't weren't "
             "without won't wouldn't")
# By how much a word makes the opinion after it stronger or weaker.
BOOSTERS = {0.3: "absolutely completely extremely incredibly really so totally very",
            -0.3: "fairly rather slightly somewhat"}
CONTRASTS = "although but however yet"


def opinion_lexicon(spark: SparkSession) -> DataFrame:
    """The words as a lexicon table: term, valence, subjectivity, kind. Strong words are more subjective."""
    rows = [(w, v, 0.4 + abs(v) / 6, "word") for v, words in OPINIONS.items() for w in words.split()]
    rows += [(w, v, None, "booster") for v, words in BOOSTERS.items() for w in words.split()]
    rows += [(w, None, None, kind) for words, kind in ((NEGATIONS, "negation"), (CONTRASTS, "contrast"))
             for w in words.split()]
    return spark.createDataFrame(rows, "term string, valence double, subjectivity double, kind string")
