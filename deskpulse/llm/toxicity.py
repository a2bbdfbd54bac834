"""Score texts for toxicity with a classifier trained by weak supervision."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.llm.common import stored, text_key
from deskpulse.llm.decontamination import words_of

#: Words that speak for toxicity, by what they say. Each list is one voter.
LEXICONS = {
    "stupidity": "idiot idiots idiotic moron morons moronic stupid dumb dumbass imbecile fool dimwit halfwit retard brainless",
    "worthlessness": "loser losers worthless pathetic useless failure nobody waste pitiful",
    "filth": "scum trash garbage filth vermin parasite disgusting vile repulsive gross rat pig",
    "mockery": "clown clowns joke freak weirdo creep laughable ridiculous coward crybaby",
    "profanity": "fuck fucking fucker shit shitty bullshit bitch bastard asshole dick crap damn cunt",
    "hostility": "hate kill die hurt destroy despise threaten slap punch burn",
    "german": "idiot idiotin trottel depp arschloch schlampe missgeburt abschaum dumm dummkopf versager scheiße",
    "french": "idiot idiote imbécile connard connasse salope ordure débile crétin merde raté",
    "spanish": "idiota imbécil estúpido estúpida basura mierda cabrón puta inútil gilipollas asqueroso",
}
#: Patterns that may speak for toxicity. Which of them do is for the label model to find out.
PATTERNS = {
    "shouting": r"\b\p{Lu}{2,}\W+\p{Lu}{2,}\W+\p{Lu}{2,}\b",
    "exclamation": r"!{2,}",
    "attack": r"(?i)\byou(?:'re| are)? (?:a |an |all |so |such )?\w+ ?(?:!|\.|,)",
    "masked": r"\b\p{L}+[*@#$]{2,}\p{L}*",
}
SAMPLE_DOCUMENTS = 20_000
#: The words and word beginnings that tell most about the label are the classifier's features.
VOCABULARY = 4_000
#: Those that speak for toxicity almost always make up further lexicons, dealt out over so many voters.
MINED_VOTERS = 8
MINED_WORDS = 400
_STEM = 5
_ROUNDS = 25


def terms_of(text: Column) -> Column:
    """The distinct words of a text, and the first letters of the longer ones, marked by a dash."""
    words = F.array_distinct(words_of(text))
    stems = F.transform(F.filter(words, lambda w: F.char_length(w) > _STEM), lambda w: F.concat(F.substring(w, 1, _STEM), F.lit("-")))
    return F.concat(words, F.array_distinct(stems))


def votes(text: Column, terms: Column, mined: list[list[str]]) -> dict[str, Column]:
    """What each voter says about a text: 1, or 0 for no opinion."""
    lexicons = {name: words.split() for name, words in LEXICONS.items()}
    lexicons |= {f"mined_{i}": words for i, words in enumerate(mined) if words}
    said = {name: F.arrays_overlap(terms, F.array(*map(F.lit, words))) for name, words in lexicons.items()}
    said |= {name: text.rlike(pattern) for name, pattern in PATTERNS.items()}
    return {name: F.coalesce(vote, F.lit(False)).cast("int") for name, vote in said.items()}


@dataclass
class LabelModel:
    """How likely each voter speaks up on clean and on toxic texts, and how much it repeats others."""

    prior: float
    rates: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(cls, cast: np.ndarray, counts: np.ndarray, first: np.ndarray) -> LabelModel:
        """From the distinct rows of votes, how often each occurs, and a first guess at their labels.

        Expectation maximisation: labels from rates, then rates from labels. Voters that agree more
        than the label explains share their weight.
        """
        toxic = first
        for _ in range(_ROUNDS):
            shares = np.stack([counts * (1 - toxic), counts * toxic])
            rates = (shares @ cast + 0.5) / (shares.sum(axis=1, keepdims=True) + 1)
            rest = [(cast - rates[y]) * np.sqrt(shares[y])[:, None] for y in (0, 1)]
            together = sum(r.T @ r for r in rest)
            spread = np.sqrt(np.diag(together)) + 1e-9
            agreement = np.clip(together / np.outer(spread, spread), 0, 1)
            np.fill_diagonal(agreement, 0)
            model = cls(float(np.clip(shares[1].sum() / counts.sum(), 1e-4, 1 - 1e-4)), rates, 1 / (1 + agreement.sum(axis=1)))
            toxic = model.label(cast)
        return model

    def label(self, cast: np.ndarray) -> np.ndarray:
        """The probability that texts with these votes are toxic."""
        said = np.log(self.rates[1] / self.rates[0])
        silent = np.log((1 - self.rates[1]) / (1 - self.rates[0]))
        odds = np.log(self.prior / (1 - self.prior)) + (np.where(cast, said, silent) * self.weights).sum(axis=1)
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _telling_terms(known: DataFrame) -> tuple[list[str], list[list[str]]]:
    """The terms that tell most about ``marked``, and of these the lexicons that speak for toxicity."""
    terms = known.select("marked", F.explode("terms").alias("term"))
    counts = terms.groupBy("term").agg(F.sum("marked").alias("toxic"), F.count("*").alias("n")).where("n >= 5")
    share = known.agg(F.avg("marked")).first()[0]
    # How far the toxic documents among those with the term are from what chance gives, in standard deviations.
    surprise = (F.col("toxic") - F.col("n") * share) / F.sqrt(F.col("n") * share * (1 - share))
    top = counts.withColumn("surprise", surprise).orderBy(F.abs("surprise").desc(), "term").limit(VOCABULARY).collect()
    sure = [r["term"] for r in top if r["toxic"] >= 0.9 * r["n"]][:MINED_WORDS]
    return [r["term"] for r in top], [sure[i::MINED_VOTERS] for i in range(MINED_VOTERS)]


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> PipelineModel | None:
    """A linear classifier of words, trained on what the label model makes of the voters.

    ``docs`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1, nulls are left out). About
    ``sample`` labelled documents, drawn by a hash of doc_id, are used, each text once. Their labels
    are one more voter, and show which words make up the mined lexicons. None if there are no
    labelled texts, or only toxic or only clean ones.
    """
    marked = labels.where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("marked"))
    steps = 1 << 20
    share = int(steps * min(1.0, sample / max(1, marked.count())))
    drawn = F.pmod(F.xxhash64("doc_id", F.lit("toxicity sample")), F.lit(steps)) < share
    texts = docs.where("text is not null").where(drawn).select("doc_id", "text").join(marked.where(drawn), "doc_id")
    texts = texts.withColumn("_key", text_key(F.col("text"))).dropDuplicates(["_key"])
    known = stored(texts.select("text", "marked", terms_of(F.col("text")).alias("terms")), "toxicity_sample")
    if known.select("marked").distinct().count() < 2:
        return None
    vocabulary, mined = _telling_terms(known)
    if not vocabulary:
        return None
    said = votes(F.col("text"), F.col("terms"), mined)
    voters = [*said, "marked"]
    words = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="terms", outputCol="_counts", minTF=1.0).setBinary(True)
    known = stored(words.transform(known.withColumns(said)).select("_counts", *voters), "toxicity_votes")
    cast = known.groupBy(*voters).count().toPandas()
    rows = cast[voters].to_numpy(np.int64)
    model = LabelModel.fit(rows, cast["count"].to_numpy(float), np.where(cast["marked"], 0.95, 0.05))
    cast["toxic"] = model.label(rows)
    labelled = known.join(F.broadcast(known.sparkSession.createDataFrame(cast[[*voters, "toxic"]])), voters)
    # Each document counts as toxic and as clean, by the probability of either.
    sides = [F.struct(F.lit(label).alias("label"), weight.alias("weight")) for label, weight in ((1.0, F.col("toxic")), (0.0, 1 - F.col("toxic")))]
    training = labelled.select("_counts", F.explode(F.array(*sides)).alias("side")).select("_counts", "side.*").where("weight > 0.001")
    linear = LogisticRegression(
        featuresCol="_counts", weightCol="weight", probabilityCol="_chance", rawPredictionCol="_raw", predictionCol="_class",
        regParam=1e-5, elasticNetParam=0.5, standardization=False, maxIter=50,
    )
    return PipelineModel([words, linear.fit(stored(training, "toxicity_training"))])


def score_toxicity(docs: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1, in place of a column of this name.

    Null and empty texts, and others without known words, score what is usual. Without a model all score 0.
    """
    if model is None:
        return docs.withColumn("toxicity", F.lit(0.0))
    row = F.struct(*[c for c in docs.columns if c != "toxicity"]).alias("_row")
    scored = model.transform(docs.select(row, terms_of(F.col("text")).alias("terms")))
    return scored.select("_row.*", vector_to_array("_chance")[1].alias("toxicity"))
