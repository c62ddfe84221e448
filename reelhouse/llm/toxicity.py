"""Score texts for toxicity with a weighted finite-state grammar over clauses.

A lexicon turns a clause into word classes: insults, threats, targets, negations and reporting
verbs.  Each rule of the grammar is a small transducer over these classes.  One reads the
clause from its end and tells threats that somebody is the target of from others.  The rest
read it from its beginning, composed into one machine: what follows a negation or a reporting
verb weighs less, what follows a target more.  A clause weighs what its insults and threats do.

The insults, as word beginnings so that inflected forms match, and the step from clause weights
to a probability are learned from labelled texts.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.columns import with_computed

#: Word classes of the grammar in English, German, Spanish and French.
THREATS = frozenset("kill hurt stab shoot beat destroy murder töten umbringen schlagen matar golpear destruir tuer frapper détruire".split())
TARGETS = frozenset("you your he she they them these those this du dich ihr euch dieser diese tú usted ustedes ellos este esta tu toi vous ils elles cette".split())
NEGATIONS = frozenset("not no never isn aren wasn nicht kein keine nie nunca jamás jamais aucun pas".split())
REPORTS = frozenset("said says wrote claimed called quoted sagte schrieb behauptete dijo escribió llamó écrit déclaré".split())
NEGATED, REPORTED, TARGETED, THREAT = 0.5, 0.5, 1.2, 4.0
#: How many words a negation reaches, and how far behind a threat its target may stand.
SCOPE, REACH = 3, 5

CLAUSE = re.compile(r"[.!?;\n]+")
WORD = re.compile(r"\w+n['’]t\b|\w+")
STEM = range(4, 9)  # lengths of the word beginnings that are learned


def stems(word: str) -> list[str]:
    """The word's beginnings and the word itself, marked by a final ``$``."""
    return [word[:k] for k in STEM if k <= len(word)] + [f"{word}$"]


CLASSES = ("insult", "threat", "aimed threat", "target", "negation", "report", "other")


class Transducer:
    """For each state and word class: the next state, the class put out, and a factor.

    It starts in state 0.  Where ``rules`` has nothing, the state passes to ``fade`` of it and
    the class goes through as it is.
    """

    def __init__(self, states: int, rules: dict[tuple[int, str], tuple[int, str, float]], fade: Iterable[int]) -> None:
        after = list(fade)
        self.states = states
        self.steps = {(s, c): rules.get((s, c), (after[s], c, 1.0)) for s in range(states) for c in CLASSES}

    def then(self, other: Transducer) -> Transducer:
        """The composition: ``other`` reads what this one puts out."""
        rules = {}
        for (mine, read), (after, between, factor) in self.steps.items():
            for its in range(other.states):
                its_after, out, its_factor = other.steps[its, between]
                rules[mine * other.states + its, read] = after * other.states + its_after, out, factor * its_factor
        count = self.states * other.states
        return Transducer(count, rules, range(count))

    def read(self, classes: Iterable[str]) -> list[tuple[str, float]]:
        state, out = 0, []
        for one in classes:
            state, put, factor = self.steps[state, one]
            out.append((put, factor))
        return out


def within(opener: str, length: int, rules: dict[str, tuple[str, float]]) -> Transducer:
    """Applies ``rules`` (class: class put out, factor) to the next ``length`` words after an ``opener``."""
    steps = {(s, opener): (length, opener, 1.0) for s in range(length + 1)}
    steps |= {(s, read): (s - 1, *rule) for s in range(1, length + 1) for read, rule in rules.items()}
    return Transducer(length + 1, steps, [max(0, s - 1) for s in range(length + 1)])


def from_then_on(opener: str, factor: float) -> Transducer:
    """Gives insults and threats a factor once an ``opener`` has been read."""
    steps = {(s, opener): (1, opener, 1.0) for s in (0, 1)}
    steps |= {(1, read): (1, read, factor) for read in ("insult", "aimed threat")}
    return Transducer(2, steps, (0, 1))


#: Read from the clause's end, so that a threat comes after its target.
AIM = within("target", REACH, {"threat": ("aimed threat", 1.0)})
GRAMMAR = within("negation", SCOPE, {c: (c, NEGATED) for c in ("insult", "aimed threat")}).then(from_then_on("report", REPORTED)).then(from_then_on("target", TARGETED))


def word_class(word: str) -> str:
    """The class of a word that is no insult."""
    if word in NEGATIONS or word.endswith(("n't", "n’t")):
        return "negation"
    return "threat" if word in THREATS else "target" if word in TARGETS else "report" if word in REPORTS else "other"


@dataclass
class Grammar:
    """Insult weights by stem, and coefficients that turn clause weights into a probability."""

    insults: dict[str, float]
    coefficients: np.ndarray = field(default_factory=lambda: np.array([-2.0, 1.0, 0.0, 0.0]))

    def clause_weight(self, words: list[str], found: dict[str, float]) -> float:
        """What the grammar makes of a clause; ``found`` has the insults among its words."""
        classes = ["insult" if word in found else word_class(word) for word in words]
        aimed = [put for put, _ in AIM.read(reversed(classes))][::-1]
        weights = {"aimed threat": THREAT}
        return sum(factor * (found[word] if put == "insult" else weights.get(put, 0.0)) for word, (put, factor) in zip(words, GRAMMAR.read(aimed), strict=True))

    def features(self, text: str, insults: dict[str, float] | None = None) -> np.ndarray:
        """1, the clause weights' sum, that sum per 100 words, and how many clauses matched."""
        known = self.insults if insults is None else insults
        begins = self.begins if insults is None else {s[: STEM[0]] for s in known}
        total, n, matched = 0.0, 0, 0
        for clause in CLAUSE.split(text.lower()):
            words = WORD.findall(clause)
            n += len(words)
            found = {}
            for word in words:
                if word[: STEM[0]] in begins and (weight := max(known.get(s, 0.0) for s in stems(word))):
                    found[word] = weight
            if found or not THREATS.isdisjoint(words):
                weight = self.clause_weight(words, found)
                total += weight
                matched += weight > 0
        return np.array([1.0, math.log1p(total), math.log1p(100 * total / (n + 20)), math.log1p(matched)])

    def __post_init__(self):
        self.begins = {s[: STEM[0]] for s in self.insults} | {s.rstrip("$") for s in self.insults if len(s) <= STEM[0]}

    def score(self, text: str | None) -> float:
        """The probability that the text is toxic; the labelled texts' base rate without a match."""
        return float(1 / (1 + np.exp(-np.clip(self.features(text or "") @ self.coefficients, -30, 30))))


def learn_grammar(texts: list[str], toxic: list[int]) -> Grammar:
    """Learns insults from how many toxic and how many other texts have a stem.

    A stem must be so much more frequent in toxic texts that chance would hardly give one
    such stem.  To fit the coefficients, each text is read with the weights it would have
    if it weren't among the labelled texts itself.
    """
    toxic_n, clean_n = sum(toxic), len(toxic) - sum(toxic)
    bad: Counter = Counter()
    for length in range(len(STEM) + 1):  # one length at a time, so that rare stems don't pile up
        some: Counter = Counter()
        for text, y in zip(texts, toxic, strict=True):
            if y:
                some.update({s for w in set(WORD.findall(text.lower())) for s in stems(w)[length : length + 1]})
        bad.update({s: n for s, n in some.items() if n >= 3})
    good: Counter = Counter()
    for text, y in zip(texts, toxic, strict=True):
        if not y:
            good.update(bad.keys() & {s for w in set(WORD.findall(text.lower())) for s in stems(w)})
    if not toxic_n or not clean_n:
        return Grammar({})
    surprise = math.log(len(bad) + 1) + 2

    def weight(stem: str, less: int, less_good: int) -> float:
        p, q = bad[stem] - less, good[stem] - less_good
        if p < 2:
            return 0.0
        share, base = p / (p + q), toxic_n / (toxic_n + clean_n)
        if share <= base or p * math.log(share / base) + (q * math.log((1 - share) / (1 - base)) if q else 0) < surprise:
            return 0.0
        return math.log((p + 0.5) / (toxic_n + 1) * (clean_n + 1) / (q + 0.5))

    insults = {s: w for s in bad if (w := weight(s, 0, 0)) > 1}
    grammar = Grammar(insults)
    rows = []
    for text, y in zip(texts, toxic, strict=True):
        met = {s for w in set(WORD.findall(text.lower())) if w[: STEM[0]] in grammar.begins for s in stems(w)} & insults.keys()
        rows.append(grammar.features(text, {s: w for s in met if (w := weight(s, y, 1 - y)) > 0}))
    x, y = np.array(rows), np.array(toxic, float)
    b = np.zeros(x.shape[1])
    for _ in range(30):  # Newton steps of a logistic regression with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        b += np.linalg.solve(x.T * (p * (1 - p)) @ x + 0.1 * np.eye(len(b)), x.T @ (y - p) - 0.1 * b)
    grammar.coefficients = b
    return grammar


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 1000) -> Grammar:
    """Learns a grammar from at most ``sample_rows`` texts of either label, picked by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (1 or 0; rows with null are left out).
    """
    known = labels.where("doc_id is not null").select("doc_id", "toxic")
    picked = [known.where(F.col("toxic") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows) for y in (0, 1)]
    rows = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id").select("text", "toxic").collect()
    rows.sort()
    return learn_grammar([r.text for r in rows], [r.toxic for r in rows])


def score_toxicity(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """``docs`` with ``score``: the probability (0 to 1) that ``text`` is toxic.

    Reads whole texts; null and empty ones are scored as a text without any match.  Rows are
    neither dropped nor merged.
    """
    return with_computed(docs, "text", lambda text: (grammar.score(text),), "score double")
