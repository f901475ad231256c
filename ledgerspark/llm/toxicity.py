"""Toxicity scores from a weighted grammar of abusive clauses.

Five small finite-state transducers read a clause word by word and watch for
insults, threats, who is addressed, negation and reported speech.  Run
together, they describe each abusive word by its setting: aimed at somebody or
not, denied or not, quoted or not.  Every such pattern has a weight, the share
of toxic texts among labelled texts that hold it; a text's score combines the
weights of the patterns in it.  A word list alone would treat "he never called
you an idiot" like "you idiot".
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_ROWS = 12_000  # most labelled texts that a model is fitted on
LEARNED_WORDS = 500  # most words and stems taken from them
HINT_LIFT = 8  # how much more often toxic texts use a hint
HINT_CHARS, MOST_HINTS = 2500, 8  # hints count by their number in so many characters, up to a most
STEM_LENGTHS = 4, 5, 6, 7
THRESHOLD = 0.3

# Words of the grammar in English, German, French and Spanish.
WORDS = {
    "insult": """idiot idiots idiotic moron morons stupid loser losers scum trash garbage pathetic worthless disgusting
        clown imbecile dumbass bastard bitch asshole retard vermin subhuman
        idioten dummkopf arschloch abschaum trottel schwachkopf widerlich wertlos
        imbécile connard connasse salope ordure crétin abruti débile
        idiota idiotas imbécil estúpido estúpida basura escoria cabrón gilipollas""",
    "threat": """kill murder hurt beat stab shoot strangle hang burn destroy
        töten umbringen verprügeln erschießen tuer frapper égorger matar golpear apuñalar""",
    "target": """you your yourself he she they him them his her their these those people
        du dich dir ihr euch sie ihn tu te toi vous ils elles lui tú usted ustedes ellos ellas""",
    "negation": "not no never nor without isn't aren't don't nicht kein keine nie ne pas jamais sin nunca tampoco",
    "report": """said says say called calls wrote writes quoted claimed reported
        sagte schrieb nannte dit écrit appelé dijo escribió llamó""",
}
CLAUSE_END = regex.compile(r"[.!?;:\n]+")
WORD = regex.compile(r"[\p{L}\p{N}']+")


class Pattern(NamedTuple):
    """What the transducers report at an abusive word."""

    kind: str
    aimed: bool
    negated: bool
    reported: bool


# Toxic share of a pattern before any label is seen, worth as many texts as PRIOR_TEXTS.
PRIOR_TEXTS = 4


def prior(pattern: Pattern) -> float:
    if pattern.kind.startswith("hint"):
        return 0.05
    if pattern.negated or pattern.reported:
        return 0.2
    return 0.9 if pattern.kind == "insult" or pattern.aimed else 0.1


def memory(tag: str, span: int):
    """A transducer that says whether ``tag`` was read among the last ``span`` words.

    Its states count down from ``span``; at 0 the word is forgotten.
    """
    return lambda state, read: (span if read == tag else max(state - 1, 0), state > 0)


TARGETS, NEGATIONS, REPORTS = memory("target", 4), memory("negation", 3), memory("report", 8)


def threats(state: int, read: str) -> tuple[int, bool]:
    """Reports a threat once a target follows a violent verb within three words."""
    if read == "threat":
        return 3, False
    return (0, True) if read == "target" and state else (max(state - 1, 0), False)


@functools.cache
def step(state: tuple[int, int, int, int], read: str) -> tuple[tuple[int, int, int, int], Pattern | None]:
    """One transition of all transducers run together on the tag of the next word."""
    target, negation, report, threat = state
    target, aimed = TARGETS(target, read)
    negation, negated = NEGATIONS(negation, read)
    report, reported = REPORTS(report, read)
    threat, threatened = threats(threat, read)
    after = target, negation, report, threat
    if read == "insult":
        return after, Pattern("insult", aimed, negated, reported)
    return after, Pattern("threat", True, negated, reported) if threatened else None


class Grammar:
    """Finds the abusive clauses of a text."""

    def __init__(self, learned: list[str]):
        self.tags = {word: tag for tag, words in WORDS.items() for word in words.split()}
        self.stems = tuple(word[:-1] for word in learned if word.endswith("*"))
        self.hints = {word[:-1] for word in learned if word.endswith("?")}
        self.tags |= dict.fromkeys((word for word in learned if word[-1] not in "*?"), "insult")
        self.automaton = ahocorasick.Automaton()
        for word in (*(w for w, tag in self.tags.items() if tag in ("insult", "threat")), *self.stems, *self.hints):
            self.automaton.add_word(word, (word, word in self.stems, word in self.hints))
        self.automaton.make_automaton()

    def tag(self, word: str) -> str:
        return self.tags.get(word) or ("insult" if word.startswith(self.stems) else "")

    def patterns(self, text: str) -> set[Pattern]:
        """The patterns that occur in ``text``; only clauses with an abusive word are read."""
        text, found, read_to, hints = text.lower(), set(), 0, set()
        for last, (word, is_stem, is_hint) in self.automaton.iter(text):
            first = last + 1 - len(word)
            if first and text[first - 1].isalnum():
                continue
            if is_hint:
                hints.add(first)
            goes_on = text[last + 1:last + 2].isalnum() and not is_stem
            if first < read_to or goes_on or is_hint and self.tag(word) != "insult":
                continue
            begins = max((text.rfind(mark, read_to, first) + 1 for mark in ".!?;:\n"), default=0)
            ends = CLAUSE_END.search(text, last)
            read_to = ends.start() if ends else len(text)
            state = 0, 0, 0, 0
            for word in WORD.finditer(text, max(begins, 0), read_to):
                state, pattern = step(state, self.tag(word[0]))
                if pattern:
                    found.add(pattern)
        if len(hints) > 1:  # one alone is chance
            density = min(len(hints) * HINT_CHARS // len(text), MOST_HINTS)
            found.add(Pattern(f"hint{density}", False, False, False))
        return found


class Model(NamedTuple):
    """What is learned from labels: further insults, a weight per pattern, and the toxic share without any."""

    learned: list[str]
    weights: dict[Pattern, float]
    base: float

    def score(self, patterns: set[Pattern]) -> float:
        """One minus the chance that no pattern makes the text toxic."""
        clean = 1 - self.base
        for pattern in patterns:
            clean *= 1 - self.weights.get(pattern, prior(pattern))
        return 1 - clean


@functools.lru_cache(maxsize=4)
def _grammar(learned: tuple[str, ...]) -> Grammar:
    return Grammar(list(learned))


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are kept for testing."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def learned_insults(sample: DataFrame, least_settings: int = 15) -> list[str]:
    """Words that labelled toxic texts use in many different settings and other texts hardly do.

    A setting is the word before and the word after.  Counting settings, not
    texts, keeps the vocabulary of a text that was copied many times out.
    Beginnings that several such words share are returned too, marked with an
    asterisk, so that other endings of the same word are known.  Beginnings
    that toxic texts use much more often than others, though not alone, are
    marked with a question mark: they are hints, which only count where they are frequent.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    settings = (sample.select("toxic", words.alias("w")).where(F.size("w") > 2)
                .select("toxic", F.explode(F.arrays_zip(
                    F.col("w").alias("before"), F.expr("slice(w, 2, size(w))").alias("word"),
                    F.expr("slice(w, 3, size(w))").alias("after"))).alias("s"))
                .select("toxic", "s.*").where("after is not null").distinct())
    counts = settings.groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).persist()
    stems = (counts.select("*", F.explode(F.array(*map(F.lit, STEM_LENGTHS))).alias("size")).where(F.length("word") > F.col("size"))
             .groupBy(F.concat(F.expr("left(word, size)"), F.lit("*")).alias("word"))
             .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.count("*").alias("words")).where("words >= 3"))
    total = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).first()
    often = F.col("toxic") * (total.clean or 0) >= F.col("clean") * (total.toxic or 0) * HINT_LIFT
    hints = stems.where("clean > 0").where(often & (F.col("toxic") >= 2 * least_settings)).withColumn("word", F.translate("word", "*", "?"))
    telling = (F.col("toxic") >= least_settings) & (F.col("clean") * 20 <= F.col("toxic"))
    chosen = counts.unionByName(stems.where("clean = 0").drop("words")).where(telling).unionByName(hints.drop("words"))
    chosen = chosen.orderBy(F.desc("toxic"), "word").limit(LEARNED_WORDS).collect()
    counts.unpersist()
    return [row.word for row in chosen]


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Model:
    """Learn a model from at most ``rows`` labelled documents outside the held-out part.

    The rows are those with the smallest hashes of their ids.  Labels that are
    null or belong to no document are passed over; with none left, the priors hold.
    """
    chosen = (labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id"))).groupBy("doc_id")
              .agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    sample = (docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
              .select("toxic", "text").persist())
    learned = learned_insults(sample)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = _grammar(tuple(learned))
        for batch in batches:
            found = [[list(map(str, p)) for p in grammar.patterns(t.as_py())] for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found, pa.list_(pa.list_(pa.string())))],
                                             ["toxic", "patterns"])

    found = sample.mapInArrow(read, "toxic int, patterns array<array<string>>")
    counts = found.select("toxic", F.explode_outer("patterns").alias("p")).groupBy("p").agg(
        F.sum("toxic").alias("toxic"), F.count("*").alias("texts")).collect()
    sample.unpersist()
    weights, base = {}, 0.05
    for p, toxic, texts in counts:
        if p is None:
            base = (toxic + base * PRIOR_TEXTS) / (texts + PRIOR_TEXTS)
        else:
            pattern = Pattern(p[0], *(flag == "True" for flag in p[1:]))
            weights[pattern] = (toxic + prior(pattern) * PRIOR_TEXTS) / (texts + PRIOR_TEXTS)
    return Model(learned, weights, base)


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``toxicity``, from 0 to 1, and ``abusive_patterns``, the number of patterns found.

    Whole texts are read; an empty or null one gets the share of toxic texts
    without any pattern.  Columns of those two names are replaced.
    """
    names = [c for c in docs.columns if c not in ("toxicity", "abusive_patterns")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grammar = _grammar(tuple(model.learned))
        for batch in batches:
            found = [grammar.patterns(t.as_py() or "") for t in batch.column("text")]
            scores = pa.array(list(map(model.score, found)), pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, scores, pa.array(list(map(len, found)), pa.int32())],
                                             [*batch.schema.names, "toxicity", "abusive_patterns"])

    kept = docs.select(*names)
    return kept.mapInArrow(run, kept.withColumns({"toxicity": F.lit(0.0), "abusive_patterns": F.lit(0)}).schema)
