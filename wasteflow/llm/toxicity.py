"""Score texts for toxicity with a learned lexicon that also catches misspellings.

The lexicon is learned from labelled texts: words, and beginnings of words, that
toxic texts hold far more often than others. It forms a trie, and this trie is
intersected with Levenshtein automata, which gives one automaton that accepts
every spelling within a few edits of an entry. All words of a block of texts run
through it side by side, one character at a time.

A slur that is quoted or reported isn't abuse. The words around each hit are
therefore scored as well, by how often such surroundings occur in toxic texts
and in others that hold lexicon entries. A small logistic model over the
strength of a text's hits gives the final score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wasteflow.llm.letterwords import LetterWords
from wasteflow.llm.samples import one_of_each_copy, remainder, sample_by_class
from wasteflow.llm.wordarrays import blocks, lists, mix
from wasteflow.session import new_output_dir

# Labelled documents of each class from which the model learns, about.
SAMPLE_ROWS = 6_000
# Entries of one automaton. Its states grow faster than its entries, so a larger lexicon has several.
ENTRIES_AT_ONCE = 50
# Lengths of word beginnings that can be an entry.
MIN_LETTERS, MAX_LETTERS = 4, 12
# An entry occurs this many times as often in toxic texts as in others, and chance
# would explain its counts exp(MIN_SURPRISE) times worse.
MIN_RATIO, MIN_SURPRISE = 4.0, 14.0
# Allowed edits by length: none below 5 letters, then one, then two from 10 on.
EDITS_FROM = (5, 10)
CONTEXT_WORDS = 5
CONTEXT_PLACES = 1 << 12
# Fewest hits of each kind from which contexts are learned.
MIN_HITS = 20
QUOTES = "\"'«»“”„‘’‹›"


@dataclass
class Automaton:
    """Accepts words near a lexicon entry: ``steps[state, letter]``, and ``entry`` and ``edits`` by state."""

    letters: np.ndarray  # sorted code points; any other letter has the last column
    steps: np.ndarray
    entry: np.ndarray  # -1: not accepted
    edits: np.ndarray


def build_automaton(entries: list[tuple[str, bool]], edits_from: tuple[int, ...] = EDITS_FROM) -> Automaton:
    """Intersect the trie of ``entries`` with Levenshtein automata.

    An entry is a text and whether it is a whole word; otherwise any word that
    begins with it, or with a misspelling of it, is accepted. A state is the set
    of trie nodes that can be reached, each with the fewest edits; a beginning
    that is complete has a node of its own (a negative number) that any further
    letter leaves as it is. An entry with the fewest edits wins.
    """
    children: list[dict[str, int]] = [{}]
    ends: dict[int, tuple[int, bool]] = {}
    allowed = [0]  # edits that the longest entry below a node allows
    for number, (text, whole) in enumerate(entries):
        node, edits = 0, sum(len(text) >= n for n in edits_from)
        allowed[0] = max(allowed[0], edits)
        for letter in text:
            if letter not in children[node]:
                children[node][letter] = len(children)
                children.append({})
                allowed.append(0)
            node = children[node][letter]
            allowed[node] = max(allowed[node], edits)
        ends[node] = (number, whole)

    limits = [sum(len(text) >= n for n in edits_from) for text, _ in entries]

    def closed(reached: dict[int, int]) -> frozenset:
        """Add the nodes that are reached by leaving out letters of an entry, and complete beginnings."""
        todo = sorted(reached.items(), key=lambda x: x[1])
        for node, edits in todo:
            if node >= 0 and reached[node] == edits:
                for child in children[node].values():
                    if edits + 1 <= allowed[child] and edits + 1 < reached.get(child, 99):
                        reached[child] = edits + 1
                        todo.append((child, edits + 1))
        complete = [(edits, ends[node][0]) for node, edits in reached.items() if node in ends and not ends[node][1] and edits <= limits[ends[node][0]]]
        complete += [(edits, -node - 1) for node, edits in reached.items() if node < 0]
        if not complete:
            return frozenset(reached.items())
        edits, number = min(complete)
        # Only nodes that can still do better matter.
        return frozenset({(-number - 1, edits), *((node, e) for node, e in reached.items() if node >= 0 and e < edits)})

    letters = sorted({letter for text, _ in entries for letter in text})
    start = closed({0: 0})
    numbers, states, steps = {start: 0}, [start], []
    for state in states:  # grows while it is read
        row = []
        for letter in [*letters, None]:
            reached: dict[int, int] = {}
            for node, edits in state:
                options = [(node, edits)] if node < 0 else [(child, edits + (own != letter)) for own, child in children[node].items()] + [(node, edits + 1)]
                for target, cost in options:
                    if (target < 0 or cost <= allowed[target]) and cost < reached.get(target, 99):
                        reached[target] = cost
            following = closed(reached)
            if following not in numbers:
                numbers[following] = len(states)
                states.append(following)
            row.append(numbers[following])
        steps.append(row)

    def accepted(state: frozenset) -> tuple[int, int]:
        found = [(edits, -node - 1 if node < 0 else ends[node][0]) for node, edits in state if node < 0 or node in ends and edits <= limits[ends[node][0]]]
        return min(found, default=(0, -1))

    final = [accepted(state) for state in states]
    return Automaton(
        np.array([ord(x) for x in letters], dtype=np.uint32), np.array(steps, dtype=np.int32),
        np.array([x[1] for x in final], dtype=np.int32), np.array([x[0] for x in final], dtype=np.int8),
    )


def look_up(automaton: Automaton, words: LetterWords) -> np.ndarray:
    """The state in which the automaton ends for each word."""
    column = np.full(0x110000, len(automaton.letters), dtype=np.int32)
    column[automaton.letters] = np.arange(len(automaton.letters))
    letters = column[words.letters]
    final = np.zeros(len(words), dtype=np.int32)
    running, state, step = np.arange(len(words)), np.zeros(len(words), dtype=np.int32), 0
    dead = automaton.steps == np.arange(len(automaton.steps))[:, None]
    dead = dead.all(axis=1)  # states that are never left
    while len(running):
        state = automaton.steps[state, letters[words.starts[running] + step]]
        step += 1
        over = (words.ends[running] - words.starts[running] == step) | dead[state]
        final[running[over]] = state[over]
        running, state = running[~over], state[~over]
    return final


def build_automata(entries: list[tuple[str, bool]]) -> list[Automaton]:
    """Automata that together accept what one for all ``entries`` would."""
    automata = []
    for start in range(0, len(entries), ENTRIES_AT_ONCE):
        automaton = build_automaton(entries[start : start + ENTRIES_AT_ONCE])
        automaton.entry[automaton.entry >= 0] += start
        automata.append(automaton)
    return automata


def nearest_entries(automata: list[Automaton], words: LetterWords) -> tuple[np.ndarray, np.ndarray]:
    """For each word the entry that it differs from least, -1 if none is near, and the number of edits."""
    entry, edits = np.full(len(words), -1, dtype=np.int32), np.full(len(words), 99, dtype=np.int8)
    for automaton in automata:
        state = look_up(automaton, words)
        better = (automaton.entry[state] >= 0) & (automaton.edits[state] < edits)
        entry[better], edits[better] = automaton.entry[state[better]], automaton.edits[state[better]]
    return entry, edits


@dataclass
class ToxicityModel:
    entries: list[tuple[str, bool]]
    automata: list[Automaton]
    strength: np.ndarray  # log-odds by entry and whether it is misspelled
    context: np.ndarray = field(default_factory=lambda: np.zeros(CONTEXT_PLACES + 1))  # log-odds by word near a hit; the last for quotation marks
    weights: np.ndarray = field(default_factory=lambda: np.zeros(3))


@dataclass
class Hits:
    """Words that the lexicon accepts: their text, entry, whether misspelled, and the places of their context."""

    text: np.ndarray
    word: np.ndarray
    entry: np.ndarray
    edited: np.ndarray
    context: np.ndarray


def find_hits(words: LetterWords, automata: list[Automaton]) -> Hits:
    entry, edits = nearest_entries(automata, words)
    found = np.flatnonzero(entry >= 0)
    text = np.searchsorted(words.first, found, side="right") - 1
    beside = np.r_[-CONTEXT_WORDS:0, 1 : CONTEXT_WORDS + 1]
    near = found[:, None] + beside
    within = (near >= words.first[text][:, None]) & (near < words.first[text + 1][:, None])
    near = np.where(within, near, found[:, None])
    # A word of the context is known by its first letters, its last one and its length.
    starts, ends = words.starts[near], words.ends[near]
    codes = sum(words.letters[np.minimum(starts + i, ends - 1)].astype(np.uint64) << np.uint64(16 * i) for i in range(3))
    codes = mix(codes ^ mix(words.letters[ends - 1].astype(np.uint64) + ((ends - starts).astype(np.uint64) << np.uint64(32))))
    places = np.where(within, (codes % np.uint64(CONTEXT_PLACES)).astype(np.int64), -1)
    # Quoted: a quotation mark within the window on both sides, in the same text.
    marks = np.r_[0, np.cumsum(np.isin(words.characters, [ord(q) for q in QUOTES]))]
    left = np.maximum(found - CONTEXT_WORDS, words.first[text])
    right = np.minimum(found + CONTEXT_WORDS, words.first[text + 1] - 1)
    from_ = np.where(left == words.first[text], words.offsets[text], words.starts[left])
    to = np.where(right == words.first[text + 1] - 1, words.offsets[text + 1], words.ends[right])
    quoted = (marks[words.starts[found]] > marks[from_]) & (marks[to] > marks[words.ends[found]])
    return Hits(
        text, found, entry[found], (edits[found] > 0).astype(np.int64),
        np.c_[places, np.where(quoted, CONTEXT_PLACES, -1)],
    )


def _strengths(hits: Hits, model: ToxicityModel) -> np.ndarray:
    around = np.where(hits.context >= 0, model.context[hits.context], 0)
    # The most telling sign for abuse and the one against it.
    return np.maximum(model.strength[hits.entry, hits.edited] + around.max(axis=1, initial=0) + around.min(axis=1, initial=0), 0)


def _features(hits: Hits, model: ToxicityModel, n: int) -> np.ndarray:
    """The strongest hit of each text, and the logarithm of the sum of all."""
    strengths, most = _strengths(hits, model), np.zeros(n)
    np.maximum.at(most, hits.text, strengths)
    return np.c_[most, np.log1p(np.bincount(hits.text, strengths, n))]


def learn_lexicon(sample: DataFrame, totals: dict[int, int]) -> list[tuple[str, bool]]:
    """Entries that toxic texts hold far more often; ``sample`` has ``text`` and ``toxic``."""
    n_toxic, n_clean = (max(totals.get(k, 0), 1) for k in (1, 0))
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)")))
    long_enough = F.filter(words, lambda w: F.length(w) >= MIN_LETTERS)
    begins = F.transform(long_enough, lambda w: F.transform(F.sequence(F.lit(MIN_LETTERS), F.least(F.length(w), F.lit(MAX_LETTERS))), lambda n: F.substring(w, F.lit(1), n)))
    # A beginning that is also a whole word of the text is marked with a space.
    marked = F.array_distinct(F.concat(F.flatten(begins), F.transform(long_enough, lambda w: F.concat(w, F.lit(" ")))))
    counted = sample.select("toxic", F.explode(marked).alias("stem")).groupBy("stem").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    clean, expected = F.col("n") - F.col("toxic"), F.col("n") * n_toxic / (n_toxic + n_clean)
    # How much less likely the count would be if the entry had nothing to do with toxicity.
    surprise = F.col("toxic") * F.ln(F.col("toxic") / expected) + F.when(clean > 0, clean * F.ln(clean / (F.col("n") - expected))).otherwise(0)
    often = (F.col("toxic") / n_toxic) / ((clean + 0.5) / n_clean) >= MIN_RATIO
    found = counted.where((F.col("toxic") > 0) & often & (surprise >= MIN_SURPRISE)).collect()
    by_stem = {r["stem"]: r for r in found}
    longer: dict[str, list[str]] = {}
    for stem in by_stem:
        longer.setdefault(stem[:-1], []).append(stem)
    entries = []
    for stem in sorted(by_stem, key=lambda s: (-by_stem[s]["toxic"], s)):
        if stem[:-1] in by_stem or stem.endswith(" "):
            continue
        # Lengthen the beginning as long as nearly all of its words go on the same way.
        while same := [s for s in longer.get(stem, []) if by_stem[s]["toxic"] >= 0.9 * by_stem[stem]["toxic"]]:
            stem = same[0]
        entries.append((stem.rstrip(), stem.endswith(" ")))
    # Words that no entry covers yet, such as those that also begin an ordinary word.
    known = set(entries)
    for word in sorted((s[:-1] for s in by_stem if s.endswith(" ")), key=lambda w: (-by_stem[w + " "]["toxic"], w)):
        if (word, True) not in known and not any((word[:n], False) in known for n in range(MIN_LETTERS, len(word) + 1)):
            entries.append((word, True))
    return entries


HIT_ROWS = "id bigint, toxic int, entry int, edited int, context array<int>"


def _hit_rows(automata: list[Automaton]):
    """For each hit of the labelled sample, its text's number and label, and what was found."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels = batch["id"].to_numpy(), batch["toxic"].to_numpy()
            for row, data, offsets in blocks(batch["text"]):
                hits = find_hits(LetterWords(data, offsets), automata)
                at = row + hits.text
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[at]), pa.array(labels[at].astype(np.int32)), pa.array(hits.entry), pa.array(hits.edited.astype(np.int32)),
                     lists(hits.context.ravel().astype(np.int32), np.full(len(at), hits.context.shape[1]))],
                    names=["id", "toxic", "entry", "edited", "context"],
                )

    return rows


def _varied(sample: DataFrame, entries: list[tuple[str, bool]]) -> list[tuple[str, bool]]:
    """Leave out entries that nearly always stand between the same words: they come from one passage that many texts repeat."""
    exact = build_automaton(entries, edits_from=())
    hits = sample.where("toxic = 1").mapInArrow(_hit_rows([exact]), HIT_ROWS)
    neighbours = F.countDistinct(F.col("context")[CONTEXT_WORDS - 1], F.col("context")[CONTEXT_WORDS])
    found = hits.groupBy("entry").agg(neighbours.alias("around"), F.countDistinct("id").alias("texts")).where("around >= 0.5 * texts").collect()
    return [entries[k] for k in sorted(r["entry"] for r in found)]


def _fit(features: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method with a small ridge; ``counts`` repeats rows."""
    x = np.c_[np.ones(len(features)), features]
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (counts * (labels - p)) - 0.1 * w
        hessian = (x * (counts * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        step = np.linalg.solve(hessian, gradient)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Fit a model to about ``rows`` labelled texts of each class.

    Labels other than 0 and 1, and labels without a text, are left out. Copies of
    a text count once: otherwise all words of a toxic text with many copies would
    look toxic, and hide the words that really are.
    """
    known = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id"), F.col(label_col).cast("int").alias("toxic"))
    chosen = sample_by_class(known, "toxic", "id", rows).groupBy("id").agg(F.max("toxic").alias("toxic"))
    # The chosen ids are bounded by ``rows`` for each of the two classes.
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text")).join(F.broadcast(chosen), "id").where("text is not null")
    texts = texts.withColumn("row", F.monotonically_increasing_id())
    path = new_output_dir(docs.sparkSession, "toxicity_sample")
    texts.write.parquet(path)
    sample = one_of_each_copy(docs.sparkSession.read.schema(texts.schema).parquet(path), "toxic")
    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    entries = _varied(sample, learn_lexicon(sample, totals))
    model = ToxicityModel(entries, build_automata(entries), np.zeros((max(len(entries), 1), 2)))

    hits = sample.mapInArrow(_hit_rows(model.automata), HIT_ROWS)
    texts_with = np.zeros((2, *model.strength.shape))
    for r in hits.groupBy("toxic", "entry", "edited").agg(F.countDistinct("id").alias("n")).collect():
        texts_with[r.toxic, r.entry, r.edited] = r.n
    rates = (texts_with + 0.5) / (np.array([totals.get(0, 0), totals.get(1, 0)]) + 1.0)[:, None, None]
    model.strength = np.log(rates[1] / rates[0])

    near = np.zeros((2, CONTEXT_PLACES + 1))
    exact = hits.where("edited = 0")
    for r in exact.select("toxic", F.explode("context").alias("place")).where("place >= 0").groupBy("toxic", "place").count().collect():
        near[r.toxic, r.place] = r["count"]
    numbers = {r["toxic"]: r["count"] for r in exact.groupBy("toxic").count().collect()}
    if min(numbers.get(0, 0), numbers.get(1, 0)) >= MIN_HITS:
        shares = (near + 2.0) / (np.array([numbers[0], numbers[1]]) + 4.0)[:, None]
        model.context = np.clip(np.log(shares[1] / shares[0]), -4, 1) * (near.sum(axis=0) >= 5)

    measured = sample.mapInArrow(_measure(model), "toxic int, most double, total double")
    table = measured.groupBy("toxic", F.round("most", 1).alias("most"), F.round("total", 1).alias("total")).count().toPandas()
    if table["toxic"].nunique() == 2:
        model.weights = _fit(table[["most", "total"]].to_numpy(), table["toxic"].to_numpy(), table["count"].to_numpy(dtype=float))
    else:
        model.weights = np.array([-3.0 if totals.get(1, 0) == 0 else 3.0, 0.0, 0.0])
    return model


def _measure(model: ToxicityModel):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in blocks(batch["text"]):
                n = len(offsets) - 1
                most, total = _features(find_hits(LetterWords(data, offsets), model.automata), model, n).T
                yield pa.RecordBatch.from_arrays([batch["toxic"].slice(row, n), pa.array(most), pa.array(total)], names=["toxic", "most", "total"])

    return measure


def toxicity(text: str | Column, model: ToxicityModel) -> Column:
    """Struct of ``score`` (0 to 1) and ``hits`` for a string column.

    ``hits`` are the lexicon entries found: start and end in code points, the
    entry, and the strength that its spelling and surroundings give it. NULL
    and empty texts get the score of a text without hits.
    """

    @F.arrow_udf("struct<score:double,hits:array<struct<start:int,end:int,entry:string,strength:double>>>")
    def score(texts: pa.Array) -> pa.Array:
        names = pa.array([e[0] for e in model.entries] or [""], pa.string())
        parts = []
        for _, data, offsets in blocks(texts):
            words, n = LetterWords(data, offsets), len(offsets) - 1
            hits = find_hits(words, model.automata)
            scores = 1 / (1 + np.exp(-np.clip(model.weights[0] + _features(hits, model, n) @ model.weights[1:], -30, 30)))
            begin = words.offsets[hits.text]
            found = pa.StructArray.from_arrays(
                [pa.array((words.starts[hits.word] - begin).astype(np.int32)), pa.array((words.ends[hits.word] - begin).astype(np.int32)),
                 names.take(pa.array(hits.entry)), pa.array(_strengths(hits, model))],
                names=["start", "end", "entry", "strength"],
            )
            parts.append(pa.StructArray.from_arrays([pa.array(scores), lists(found, np.bincount(hits.text, minlength=n))], names=["score", "hits"]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("score", pa.float64()), ("hits", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("entry", pa.string()), ("strength", pa.float64())])))]))

    return score(text)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels stays unused, to measure the accuracy with."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = remainder("doc_id", 5) == 0
    model = learn_toxicity(docs, labels.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), toxicity("text", model).alias("found"))
    score = F.col("found.score")
    return found.select("doc_id", "held_out", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"), F.size("found.hits").alias("n_hits"))


def drop_toxic(docs: DataFrame, labels: DataFrame, text_col: str = "text", limit: float = 0.5) -> DataFrame:
    """``docs`` without the texts that score ``limit`` or more; all other rows stay as they are."""
    return docs.where(toxicity(F.col(text_col).cast("string"), learn_toxicity(docs, labels, text_col=text_col))["score"] < limit)
