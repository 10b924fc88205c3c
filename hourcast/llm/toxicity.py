"""Toxicity by a weighted finite-state grammar over clauses.

Each word of a clause becomes a symbol: insult, threat, target, negation,
reporting verb, or other.  Small transducers over these symbols recognise
threats, insults at someone, plain, reported and negated insults, in that order
of precedence.  Labelled documents teach the insult stems and each pattern's weight.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from hourcast.llm.samples import id_remainder, labelled_sample
from hourcast.sources.tables import read_table

#: Word classes of the grammar.
INSULTS = ("idiot", "moron", "imbecile", "bastard", "scumbag")
THREATS = ("kill", "hurt", "destroy", "murder", "strangle")
TARGETS = ("you", "your", "yourself", "he", "she", "they", "him", "her", "them", "du", "dich", "ihr", "tu", "vous", "usted")
NEGATIONS = ("not", "never", "no", "isn", "aren", "nicht", "kein", "pas", "jamais", "nunca")
REPORTS = ("said", "says", "wrote", "called", "quoted", "claimed", "sagte", "disait", "dijo")

#: (name, pattern over clause symbols, weight before any label is seen), strongest first.
#: I insult, K threat, T target, N negation, R reporting verb, o other.
PATTERNS = (
    ("negated_threat", r"No{0,2}K[oT]{0,3}", 0.2),
    ("threat", r"K[oT]{0,2}T", 0.9),
    ("reported", r"RT?o{0,6}T?o{0,3}I", 0.5),
    ("negated", r"No{0,2}I", 0.4),
    ("targeted", r"To{0,4}I|Io{0,1}T", 0.95),
    ("insult", r"I", 0.85),
)
_CLAUSES = re.compile("|".join(f"(?P<{name}>{pattern})" for name, pattern, _ in PATTERNS))
_WORD = re.compile(r"[^\W\d_]+")
_BREAK = re.compile(r"[.!?;:\n]+")
_HEAD = 4


@dataclass
class ClauseGrammar:
    """Weights of insults (whole words, and stems ending in `*`) and of patterns, and the odds where nothing matches."""

    insults: dict[str, float]
    weights: dict[str, float] = field(default_factory=lambda: {name: w for name, _, w in PATTERNS})
    clean: float = 0.02

    def __post_init__(self):
        self.insults = {**dict.fromkeys(INSULTS, 0.9), **self.insults}
        self.stems = sorted((s[:-1] for s in self.insults if s[-1] == "*"), key=len, reverse=True)
        self.heads = {w.rstrip("*")[:_HEAD] for w in (*self.insults, *THREATS)}
        plain = (("K", THREATS), ("T", TARGETS), ("N", NEGATIONS), ("R", REPORTS))
        self.symbols = {word: symbol for symbol, words in plain for word in words}

    def insult(self, word: str) -> float:
        """Weight of a word as an insult; 0 if it is none."""
        if word[:_HEAD] not in self.heads:
            return 0.0
        return self.insults.get(word) or next((self.insults[s + "*"] for s in self.stems if word.startswith(s)), 0.0)

    def clauses(self, text: str) -> list[tuple[str, float]]:
        """(pattern, weight of its insult or 1) of each match, clause by clause."""
        text, heads = text.lower(), self.heads
        if not any(w[:_HEAD] in heads for w in _WORD.findall(text)):
            return []
        found = []
        for clause in _BREAK.split(text):
            words = _WORD.findall(clause)
            if any(w[:_HEAD] in heads for w in words):
                weights = [self.insult(w) for w in words]
                symbols = "".join("I" if w else self.symbols.get(word, "o") for w, word in zip(weights, words))
                found += [(m.lastgroup, max(weights[m.start():m.end()]) or 1.0) for m in _CLAUSES.finditer(symbols)]
        return found

    def score(self, text: str | None) -> float:
        """Chance that any matched clause is toxic; the clean share where none matches."""
        spared = 1 - self.clean
        for (name, weight), times in Counter(self.clauses(text or "")).items():
            spared *= (1 - weight * self.weights[name]) ** min(times, 2)
        return float(1 - spared)


def _family(text: str) -> int:
    """A value that near copies of a text mostly share: the least checksum of three words in a row."""
    words = text.lower().split()
    return min(zlib.crc32(" ".join(words[i:i + 3]).encode()) for i in range(max(1, len(words) - 2)))


def learn_insults(texts: list[str], toxic: np.ndarray, least: int = 4, stem_share: float = 0.03) -> dict[str, float]:
    """Weights of words that occur in toxic documents almost only.

    Near copies of a document count once.  A beginning that several such words
    share is a stem if no clean document has it and `stem_share` of the toxic ones do.
    """
    documents: dict[tuple[int, int], set] = {}
    for text, label in zip(texts, toxic):
        documents.setdefault((_family(text), int(label)), set()).update(w for w in _WORD.findall(text.lower()) if len(w) >= _HEAD)
    bad = Counter(w for (_, label), words in documents.items() if label for w in words)
    bad = Counter({w: n for w, n in bad.items() if n >= least})
    good = Counter(w for (_, label), words in documents.items() if not label for w in words if w in bad)
    weights = {w: n / (n + 2 * good[w] + 0.3) for w, n in bad.items()}
    weights = {w: x for w, x in weights.items() if x >= 0.65}

    starts = Counter(w[:n] for w in weights for n in range(_HEAD, len(w)))
    starts = {s for s, n in starts.items() if n >= 4}
    begun: Counter = Counter()
    for (_, label), words in documents.items():
        for s in {w[:n] for w in words for n in range(_HEAD, len(w) + 1)} & starts:
            begun[s, label] += 1
    toxic_documents = sum(label for _, label in documents)
    stems = {s for s in starts if not begun[s, 0] and begun[s, 1] >= max(2 * least, stem_share * toxic_documents)}
    shortest = {s for s in stems if s[:-1] not in stems}
    return weights | {s + "*": begun[s, 1] / (begun[s, 1] + 0.3) for s in shortest}


def fit(texts: list[str], toxic: np.ndarray, prior_documents: float = 3.0) -> ClauseGrammar:
    """Learn insults, then each pattern's weight: the smoothed toxic share of the documents that it matches."""
    grammar = ClauseGrammar(learn_insults(texts, toxic))
    matched = [{name for name, _ in grammar.clauses(t)} for t in texts]
    for name, _, weight in PATTERNS:
        labels = [int(label) for found, label in zip(matched, toxic) if name in found]
        grammar.weights[name] = (sum(labels) + prior_documents * weight) / (len(labels) + prior_documents)
    free = [int(label) for found, label in zip(matched, toxic) if not found]
    grammar.clean = min(0.3, (sum(free) + 0.02) / (len(free) + 1))
    return grammar


def score_documents(docs: DataFrame, grammar: ClauseGrammar, column: str = "toxicity") -> DataFrame:
    """Add each whole text's toxicity, 0 to 1; null and empty texts get the clean share.

    A column of the same name is replaced.
    """
    docs = docs.drop(column)

    def score(batches):
        for batch in batches:
            values = pa.array([grammar.score(t.as_py()) for t in batch.column("text")], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, column])

    return docs.mapInArrow(score, StructType([*docs.schema.fields, StructField(column, DoubleType())]))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 8000) -> ClauseGrammar:
    """Fit on at most `sample_rows` labelled documents, none of the held-out third."""
    sample = labelled_sample(docs, labels, "toxic", id_remainder(3) != 1, sample_rows)
    return fit(sample["text"].tolist(), sample["label"].to_numpy())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; label 1 is predicted from 0.7 on."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_documents(docs, train(docs, read_table(spark, data_dir, "labels")), "score")
    return scored.select("doc_id", F.coalesce(id_remainder(3) == 1, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
