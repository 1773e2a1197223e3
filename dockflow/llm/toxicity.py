"""Score toxicity with a weighted finite-state grammar.

Words are read as symbols: insult, threat, target, negation, report or other.  Small transducers, one for
each kind of context, are composed into one that reads the symbols of a clause.  It marks insults and threats
that a negation acts on, and the state it ends in tells whether the clause has a target or reports
speech, before or after the insult.  Together they name the clause's patterns.  The weight of every
pattern, and the stems that count as insults beside the given words, are learned from labelled texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.session import saved
from dockflow.llm.words import WordClass, slices, span_hashes, text_bytes, word_spans

#: Words of each symbol, in the corpus's usual languages.
INSULTS = "idiot idiots moron morons loser losers scum stupid pathetic worthless disgusting trash clown imbecile dumb"
THREATS = "kill murder strangle stab shoot umbringen ermorden erschießen asesinar matar assassiner tuer"
TARGETS = "you your he she they them these those people everyone du ihr euch sie dich tu vous toi usted ustedes ellos eux"
NEGATIONS = "not no never nobody isn aren wasn nicht kein keine nie pas jamais aucun nunca jamás ningún"
REPORTS = "said says wrote writes called claims quote quoted reported sagte schrieb dit écrit dijo escribió"
OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT, NEGATED_INSULT, NEGATED_THREAT = range(8)
SYMBOLS = 8

#: Patterns of a clause, each with the weight it has until labelled texts say otherwise.
PATTERNS = {"insult": 3.0, "targeted insult": 4.0, "negated insult": 1.0, "reported insult": 1.0, "threat": 2.0, "targeted threat": 4.0, "negated threat": 0.5, "reported threat": 0.5}
BIAS = -3.0
NEGATION_REACH = 3  # words a negation acts on

STEM_LETTERS = (4, 5, 6, 7, 8)
CLAUSE_ENDS = b".!?;:\n"


def _letters() -> WordClass:
    """ASCII lower-case letters and every non-ASCII character."""
    member = np.zeros(256, bool)
    member[ord("a") : ord("z") + 1] = member[0x80:] = True
    return WordClass(member, np.arange(256, dtype=np.uint8))


LETTERS = _letters()
ENDS_CLAUSE = np.isin(np.arange(256), list(CLAUSE_ENDS))


@dataclass(frozen=True)
class Lexed:
    """Words of some texts: text, clause, and hashes of the whole word and of its stems."""

    text: np.ndarray
    clause: np.ndarray
    forms: np.ndarray


def lex(texts: pa.Array) -> Lexed:
    data, offsets = text_bytes(pc.utf8_lower(texts))
    starts, ends = word_spans(data, offsets, LETTERS)
    values = data.astype(np.uint64) + np.uint64(1)
    letters = np.append(np.flatnonzero((data & 0xC0) != 0x80), np.full(max(STEM_LETTERS), len(data)))
    first = np.searchsorted(letters, starts)
    stems = [span_hashes(values, starts, np.minimum(letters[first + n], ends)) for n in STEM_LETTERS]
    forms = np.stack([span_hashes(values, starts, ends), *stems], axis=1)
    return Lexed(np.searchsorted(offsets, starts, "right") - 1, np.cumsum(ENDS_CLAUSE[data])[starts], forms)


def _hashes(words: str) -> np.ndarray:
    return np.sort(lex(pa.array([words])).forms[:, 0])


@dataclass(frozen=True)
class Transducer:
    """For each state and symbol, the next state and the symbol written; reading starts in state 0."""

    next: np.ndarray
    output: np.ndarray

    def then(self, other: Transducer) -> Transducer:
        """The transducer that feeds this one's output to ``other``; its states are pairs."""
        states = len(other.next)
        own, theirs = np.divmod(np.arange(len(self.next) * states), states)
        written = self.output[own]
        return Transducer(self.next[own] * states + other.next[theirs[:, None], written], other.output[theirs[:, None], written])


def _negations() -> Transducer:
    """The state counts the words that the last negation still acts on."""
    left = np.arange(NEGATION_REACH + 1)
    after, output = np.repeat(np.maximum(left - 1, 0)[:, None], SYMBOLS, axis=1), np.tile(np.arange(SYMBOLS), (len(left), 1))
    after[:, NEGATION] = NEGATION_REACH
    output[1:, INSULT], output[1:, THREAT] = NEGATED_INSULT, NEGATED_THREAT
    return Transducer(after, output)


def _remembers(symbol: int) -> Transducer:
    """State 1 once the symbol was read; symbols pass unchanged."""
    after = np.repeat(np.arange(2)[:, None], SYMBOLS, axis=1)
    after[:, symbol] = 1
    return Transducer(after, np.tile(np.arange(SYMBOLS), (2, 1)))


CLAUSE = reduce(Transducer.then, [_negations(), _remembers(TARGET), _remembers(REPORT)])


def clause_patterns(symbols: list[int]) -> list[str]:
    """The patterns of a clause: reports go before negations, and these before targets."""
    state, written = 0, []
    for symbol in symbols:
        written.append(CLAUSE.output[state, symbol])
        state = CLAUSE.next[state, symbol]
    targeted, reported = state // 2 % 2, state % 2
    found = []
    for symbol in written:
        if symbol in (INSULT, THREAT, NEGATED_INSULT, NEGATED_THREAT):
            negated = symbol in (NEGATED_INSULT, NEGATED_THREAT)
            how = "reported " if reported else "negated " if negated else "targeted " if targeted else ""
            found.append(how + ("insult" if symbol in (INSULT, NEGATED_INSULT) else "threat"))
    return found


def pattern_counts(texts: pa.Array, insults: np.ndarray) -> np.ndarray:
    """How often each text completes each pattern, as a logarithm: 1 for once, 2 for three times."""
    counts, before, names = np.zeros((len(texts), len(PATTERNS))), 0, list(PATTERNS)
    classes = [(REPORT, _hashes(REPORTS)), (NEGATION, _hashes(NEGATIONS)), (TARGET, _hashes(TARGETS)), (THREAT, _hashes(THREATS)), (INSULT, _hashes(INSULTS))]
    for part in slices(texts):
        words = lex(part)
        symbols = np.zeros(len(words.text), np.int8)
        for symbol, known in classes:
            symbols[np.isin(words.forms[:, 0], known)] = symbol
        symbols[np.isin(words.forms, insults).any(axis=1)] = INSULT
        clause = words.clause + words.text  # a new text is a new clause
        telling = np.unique(clause[(symbols == INSULT) | (symbols == THREAT)])
        for start, end in zip(np.searchsorted(clause, telling), np.searchsorted(clause, telling, "right"), strict=True):
            for pattern in clause_patterns(symbols[start:end].tolist()):
                counts[before + words.text[start], names.index(pattern)] += 1
        before += len(part)
    return np.log2(1 + counts)


def learn_insults(owner: np.ndarray, forms: np.ndarray, toxic: np.ndarray, weight: np.ndarray, least_texts: int = 4, precision: float = 0.8) -> np.ndarray:
    """Words and stems that tell toxic texts, chosen one by one for the most texts not told yet.

    Each must be right for a share ``precision`` of its texts and tell ``least_texts`` that no earlier
    one tells, so a text that was copied many times adds one form at most.  ``owner`` is the text of
    each form, and ``weight`` how many texts each stands for.
    """
    names, form = np.unique(forms, return_inverse=True)
    right = np.bincount(form, (weight * toxic)[owner], len(names))
    wrong = np.bincount(form, (weight * ~toxic)[owner], len(names))
    usable = (right >= precision * (right + wrong))[form]
    owner, form, chosen = owner[usable], form[usable], []
    untold = toxic.copy()
    while len(form):
        told = np.bincount(form, untold[owner], len(names))
        best = int(np.where(told >= least_texts, told - wrong, -np.inf).argmax())
        if told[best] < least_texts or told[best] <= wrong[best]:
            break
        chosen.append(names[best])
        untold[owner[form == best]] = False
    return np.sort(np.array(chosen, np.uint64))


def learn_weights(counts: np.ndarray, toxic: np.ndarray, weight: np.ndarray, strength: float = 1.0) -> np.ndarray:
    """Logistic regression on pattern counts, held to the given weights where labels are few."""
    given = np.array([BIAS, *PATTERNS.values()])
    inputs, weights = np.column_stack([np.ones(len(counts)), counts]), given.copy()
    for _ in range(25):  # Newton's method
        chance = 1 / (1 + np.exp(-inputs @ weights))
        slope = inputs.T @ (weight * (chance - toxic)) + strength * (weights - given)
        curve = (inputs * (weight * chance * (1 - chance))[:, None]).T @ inputs + strength * np.eye(len(weights))
        weights = weights - np.linalg.solve(curve, slope)
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    insults: np.ndarray
    weights: np.ndarray


def learn_toxicity(docs: DataFrame, labels: DataFrame, most_texts: int = 6000) -> ToxicityModel:
    """Learn from ``text`` of ``docs`` and ``toxic`` (0 or 1) of ``labels``, of about ``most_texts`` documents at most.

    Documents are chosen by a hash of ``doc_id``, half of the places for each label, before any text is moved;
    equal texts count once.  Documents without text or label are left out.
    """
    texts = docs.select("doc_id", "text").where("text IS NOT NULL")
    known = texts.select("doc_id").join(labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")), "doc_id")
    sizes = dict(known.groupBy("toxic").count().collect())  # two rows at most
    shares = {label: min(1.0, most_texts / 2 / size) for label, size in sizes.items()}
    limits = [F.when(F.col("toxic") == label, share) for label, share in shares.items()]
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000 < F.coalesce(*limits, F.lit(0)))
    texts = saved(texts.join(F.broadcast(chosen), "doc_id").dropDuplicates(["text"]), "labelled-texts")  # as many ids as texts are wanted

    def forms(column: pa.Array) -> pa.Array:
        found: list[bytes] = []
        for part in slices(column):
            words = lex(part)
            edges = np.searchsorted(words.text, np.arange(len(part) + 1))
            found += [np.unique(words.forms[a:b]).tobytes() for a, b in zip(edges[:-1], edges[1:], strict=True)]
        return pa.array(found, pa.binary())

    rows = texts.select("doc_id", "toxic", F.arrow_udf(forms, "binary")("text").alias("forms")).toArrow()  # the bounded sample
    toxic = rows["toxic"].to_numpy() == 1
    each = [np.frombuffer(cell.as_buffer(), np.uint64) for cell in rows["forms"]]
    owner = np.repeat(np.arange(len(each)), [len(cell) for cell in each])
    weight = np.where(toxic, 1 / shares.get(1, 1), 1 / shares.get(0, 1))
    insults = learn_insults(owner, np.concatenate(each) if each else np.zeros(0, np.uint64), toxic, weight)
    counted = F.arrow_udf(lambda column: pa.array(pattern_counts(column, insults).tolist(), pa.list_(pa.float64())), "array<double>")
    rows = texts.select("toxic", counted("text").alias("counts")).toArrow()
    counts = np.array(rows["counts"].to_pylist()).reshape(-1, len(PATTERNS))
    toxic = rows["toxic"].to_numpy() == 1
    return ToxicityModel(insults, learn_weights(counts, toxic, np.where(toxic, 1 / shares.get(1, 1), 1 / shares.get(0, 1))))


def toxicity(text: Column | str, model: ToxicityModel) -> Column:
    """The chance, from 0 to 1, that a text is toxic; a null or empty text has the least one."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(1 / (1 + np.exp(-model.weights[0] - pattern_counts(texts, model.insults) @ model.weights[1:])))

    return F.arrow_udf(score, "double")(text)
