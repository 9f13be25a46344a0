"""Toxicity scores from a weighted grammar of clauses.

Words are read as insults, threats, targets, negations, reporting verbs or plain
words.  Three finite-state transducers, composed into one, then rewrite each
clause: a negation denies the insult after it, a reporting verb turns what
follows into reported speech, and a target makes an insult or threat directed.
What the clause says in the end, and with which weight, is summed for the
document and weighed by a logistic model.

Beside short general word lists, insults are learned from labelled documents:
words and word stems found in many different surroundings, nearly all of them in
toxic documents.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.llm.folds import about_each
from cardrisk.llm.text import text_slices
from cardrisk.session import materialize

PLAIN, INSULT, THREAT, TARGET, NOT, SAID, DENIED, REPORTED, DIRECTED, THREATENED = range(10)
SPOKEN = (INSULT, DENIED, REPORTED, DIRECTED, THREATENED)

#: General word lists; the weight of their insults and threats is that of a well-attested learned word.
WORDS = {
    INSULT: "idiot idiots moron morons imbecile scum loser losers stupid pathetic worthless disgusting trash clown "
    "dumb dumbass bastard bitch asshole retard retarded vermin filth degenerate scumbag lowlife jerk "
    "connard salaud ordure crétin abruti imbécile pendejo cabrón escoria estúpido basura arschloch idioten "
    "dummkopf abschaum wichser",
    THREAT: "kill murder hurt beat stab shoot strangle destroy hunt burn tuer frapper matar golpear töten umbringen",
    TARGET: "you your you're yourself u ur they them he him she her tu toi te vous vos usted ustedes ti du dich dir euch",
    NOT: "not no never nobody isn't aren't wasn't don't doesn't ne pas jamais nunca nicht kein keine nie",
    SAID: "said says say called calls wrote writes claimed reported quoted according dit écrit dijo escribió sagte schrieb",
}
LIST_WEIGHT = 4.0

CLAUSE_END = re.compile(r"[.!?;:,]['\")\]]*$")
EDGES = " .,;:!?\"'()[]{}<>*#&%$|-_/\\"
STEMS = (4, 5, 6)
MIN_SURROUNDINGS = 6
MIN_TOXIC_SHARE = 0.9
#: What an utterance of weight 1 adds before training, in the order of SPOKEN, and the constant.
PRIOR = np.array([1.2, -0.5, 0.2, 2.0, 2.5, -3.0])


class Transducer(NamedTuple):
    """(state, symbol) -> (next state, symbol written); other symbols keep the state and are copied."""

    moves: dict[tuple[object, int], tuple[object, int]]
    start: object

    def step(self, state: object, symbol: int) -> tuple[object, int]:
        return self.moves.get((state, symbol), (state, symbol))

    def then(self, other: Transducer) -> Transducer:
        """The transducer that feeds what this one writes to ``other``."""
        start, moves = (self.start, other.start), {}
        reached = [start]
        for state in reached:
            for symbol in range(len(WORDS) + 5):
                own, written = self.step(state[0], symbol)
                others, written = other.step(state[1], written)
                moves[state, symbol] = ((own, others), written)
                if (own, others) not in reached:
                    reached.append((own, others))
        return Transducer(moves, start)


#: "not" reaches over the next three words; the words of a list are denied one by one.
NEGATION = Transducer(
    {(k, NOT): (3, NOT) for k in range(4)}
    | {(k, PLAIN): (k - 1, PLAIN) for k in range(1, 4)}
    | {(k, symbol): (k, DENIED) for k in range(1, 4) for symbol in (INSULT, THREAT)},
    0,
)
REPORTED_SPEECH = Transducer(
    {("own", SAID): ("said", SAID)} | {("said", symbol): ("said", REPORTED) for symbol in (INSULT, THREAT)}, "own"
)
#: A target may stand before or after the insult or threat; a threat without one says nothing.
DIRECTION = Transducer(
    {
        ("none", TARGET): ("target", PLAIN),
        ("target", INSULT): ("target", DIRECTED),
        ("target", THREAT): ("target", THREATENED),
        ("none", THREAT): ("threat", PLAIN),
        ("threat", TARGET): ("target", THREATENED),
        ("threat", INSULT): ("threat", INSULT),
    },
    "none",
)
GRAMMAR = NEGATION.then(REPORTED_SPEECH).then(DIRECTION)


class ToxicityModel(NamedTuple):
    """Learned words and stems (these end in ``*``) with their weights, and the logistic model."""

    insults: dict[str, float]
    coefficients: np.ndarray


class _Lexicon(dict):
    """Maps a word to its place in ``symbols`` and ``weights``; place 0 is for plain words."""

    def __init__(self, insults: dict[str, float]) -> None:
        super().__init__()
        self.insults, self.symbols, self.weights = insults, [PLAIN], [0.0]
        self.listed = {word: symbol for symbol, words in WORDS.items() for word in words.split()}

    def __missing__(self, token: str) -> int:
        if len(self) > 300_000:
            self.clear()
        word = token.strip(EDGES)
        weight = max([self.insults.get(word, 0.0), *(self.insults.get(word[:n] + "*", 0.0) for n in STEMS if len(word) >= n)])
        symbol = INSULT if weight else self.listed.get(word, PLAIN)
        place = 0
        if symbol != PLAIN:
            place = len(self.symbols)
            self.symbols.append(symbol)
            self.weights.append(weight or LIST_WEIGHT)
        self[token] = place
        return place


def _spoken(texts: list[bytes], lexicon: _Lexicon) -> np.ndarray:
    """For each text, the logarithm of one plus the summed weight of each kind of utterance."""
    out, kinds = np.zeros((len(texts), len(SPOKEN))), {symbol: i for i, symbol in enumerate(SPOKEN)}
    for row, text in enumerate(texts):
        words = text.decode().lower().split()
        places = np.fromiter(map(lexicon.__getitem__, words), np.int64, len(words))
        symbols, after = lexicon.symbols, 0
        for at in np.flatnonzero(places).tolist():
            if at < after or symbols[places[at]] not in (INSULT, THREAT):
                continue
            begin = at
            while begin > after and not CLAUSE_END.search(words[begin - 1]):
                begin -= 1
            state, after, heaviest = GRAMMAR.start, begin, 0.0
            while after < len(words):
                place = places[after]
                heaviest = max(heaviest, lexicon.weights[place] if symbols[place] in (INSULT, THREAT) else 0.0)
                state, said = GRAMMAR.step(state, symbols[place])
                if said in kinds:
                    out[row, kinds[said]] += lexicon.weights[place] if symbols[place] != TARGET else heaviest
                after += 1
                if CLAUSE_END.search(words[after - 1]):
                    break
    return np.log1p(out)


def _spoken_column(insults: dict[str, float]) -> Callable:
    @F.arrow_udf("array<double>")
    def spoken(texts: pa.Array) -> pa.Array:
        lexicon = _Lexicon(insults)
        rows = [_spoken(part, lexicon) for _, part in text_slices(texts)]
        flat = np.concatenate([np.empty((0, len(SPOKEN))), *rows])
        return pa.ListArray.from_arrays(pa.array(np.arange(len(flat) + 1) * len(SPOKEN), pa.int32()), pa.array(flat.reshape(-1)))

    return spoken


def learned_insults(labelled: DataFrame, clean_weight: float = 1.0) -> dict[str, float]:
    """Words and stems that nearly always stand in toxic texts, from (text, toxic) rows.

    Every surrounding, that is the word before, counts once, so that copies of a
    toxic text don't turn all its words into insults.  A clean surrounding counts
    ``clean_weight`` times, for samples that hold another share of clean texts.
    All such terms are returned, so their number is bounded by the sample's words.
    """
    words = F.filter(F.split(F.lower("text"), r"\s+"), lambda word: word != "")
    clean = F.transform(words, lambda word: F.btrim(word, F.lit(EDGES)))
    placed = labelled.select("toxic", F.posexplode(F.arrays_zip(clean.alias("word"), F.concat(F.array(F.lit("")), clean).alias("before"))))
    placed = placed.select("toxic", F.xxhash64("col.before").alias("before"), F.col("col.word").alias("word"))
    stems = [F.when(F.char_length("word") >= n, F.concat(F.substring("word", 1, n), F.lit("*"))) for n in STEMS]
    terms = placed.select("toxic", "before", F.explode(F.array("word", *stems)).alias("term")).where(F.char_length("term") > 2)
    surroundings = lambda rows, name: rows.select("before", "term").distinct().groupBy("term").agg(F.count(F.lit(1)).alias(name))
    toxic = surroundings(terms.where(F.col("toxic") == 1), "toxic").where(F.col("toxic") >= MIN_SURROUNDINGS)
    toxic = materialize(toxic, "toxic-terms")  # few, so that most terms of clean texts needn't be shuffled
    clean = surroundings(terms.where(F.col("toxic") == 0).join(toxic.select("term"), "term", "left_semi"), "clean")
    n = F.col("toxic") + clean_weight * F.coalesce("clean", F.lit(0))
    found = toxic.join(clean, "term", "left").select("term", "toxic", n.alias("n")).where(F.col("toxic") >= MIN_TOXIC_SHARE * F.col("n"))
    return {row.term: float(np.log((row.toxic + 0.5) / (row.n - row.toxic + 0.5))) for row in found.collect()}


def fit_logistic(features: np.ndarray, labels: np.ndarray, prior: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Coefficients, with the constant last, drawn towards ``prior`` where the rows say little; a row counts ``counts`` times."""
    x, weights = np.column_stack((features, np.ones(len(features)))), prior.copy()
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (counts * (labels - chance)) - (weights - prior)
        curve = (x * (counts * chance * (1 - chance))[:, None]).T @ x + np.eye(len(prior))
        weights = weights + np.linalg.solve(curve, slope)
    return weights


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, *, rows: int = 10_000, id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic"
) -> ToxicityModel:
    """Learn insults and the logistic model from about ``rows`` documents of each label, or all if it has fewer.

    Rows are weighted so that both labels keep their shares among all labels.
    Labels that are NULL and texts that are NULL teach nothing.  Without any
    labelled document, the general word lists and prior weights remain.
    """
    known = labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("int").alias("toxic")).where(F.col("toxic").isNotNull())
    chosen, counts = about_each(known, rows, "id", "toxic")
    stands_for = [max(1.0, counts.get(label, 0) / rows) for label in (0, 1)]
    clean_weight = stands_for[0] / stands_for[1]
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where(F.col("text").isNotNull())
    labelled = materialize(texts.join(chosen, "id").select("text", "toxic"), "labelled-texts")
    insults = learned_insults(labelled, clean_weight)
    seen = labelled.select("toxic", _spoken_column(insults)(F.col("text")).alias("spoken")).collect()
    features = np.array([row.spoken for row in seen]).reshape(-1, len(SPOKEN))
    toxic = np.array([row.toxic for row in seen], float)
    return ToxicityModel(insults, fit_logistic(features, toxic, PRIOR, np.where(toxic == 1, 1.0, clean_weight)))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """The chance, from 0 to 1, that a text is toxic; NULL and empty texts say nothing and score lowest."""
    *weights, constant = (float(x) for x in model.coefficients)
    spoken = _spoken_column(model.insults)(text)
    total = F.aggregate(F.zip_with(spoken, F.array(*map(F.lit, weights)), lambda x, w: x * w), F.lit(constant), lambda a, b: a + b)
    return 1 / (1 + F.exp(-total))
