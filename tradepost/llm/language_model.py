"""A hierarchical Pitman-Yor language model of a whole corpus.

The word before a token names its restaurant; the tokens that follow it are the
customers, and each table's dish is a word.  Every table is a customer of one
parent that all restaurants share, whose own parent is an even distribution
over the vocabulary.  Seatings are sampled by Gibbs steps, each of which seats
all customers of one (restaurant, word) anew, given all others.

Texts are counted in batches.  A batch's different (word, restaurant) pairs are
dealt out by word, so that a word's customers in the parent are known where it
is seated.  Frequent words are dealt out by pair instead, and only figures of
bounded number (per restaurant and per frequent word) are summed up between the
parts and shared.  Probabilities go back to the batches, one for each pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradepost.llm.learning import fold
from tradepost.llm.shared_files import fresh_folder, new_file, written
from tradepost.llm.text_bytes import LOWER, RUN_BYTES, VISIBLE, flat, mix, runs, sums_by_text, word_hashes, words
from tradepost.llm.worker_memory import freeing

#: Bytes of text counted at once, and tokens for each part of the counts.
BATCH_BYTES = 12 << 20
PART_TOKENS = 2_000_000
#: Restaurants; a word's is drawn from its hash, so rare words may share one.
RESTAURANTS = 1 << 16
#: A word that makes one in so many tokens is frequent.
FREQUENT = 2000
#: Concentration of the restaurants and of their parent.
STRENGTH = 1.0
#: Times that the parts share their figures, sweeps before the first sample each
#: time, and samples whose probabilities are averaged.
ROUNDS = 2
BURN_IN = 1
SAMPLES = 3
#: Stands for the end of a text.
END = np.uint64(0x9D5C0F3A7B21E64D)


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of all texts, each closed by END, and the number of tokens of each."""
    data, offsets = flat(texts)
    data = LOWER[data]
    begins, ends, starts = words(data, offsets, VISIBLE)
    codes = np.zeros(len(begins), np.uint64)
    first = 0
    while first < len(begins):
        last = max(first + 1, int(np.searchsorted(begins, begins[first] + RUN_BYTES)))
        a, b = begins[first], ends[last - 1]
        codes[first:last] = word_hashes(data[a:b], begins[first:last] - a, ends[first:last] - a)
        first = last
    return np.insert(codes, starts[1:], END), np.diff(starts) + 1


def restaurants(before: np.ndarray) -> np.ndarray:
    return (mix(before ^ END) % np.uint64(RESTAURANTS)).astype(np.uint16)


class Layout:
    """Which part of the counts a pair of word and restaurant belongs to."""

    def __init__(self, tokens: int, frequent: np.ndarray):
        self.parts = -(-tokens // PART_TOKENS) or 1
        self.frequent = np.sort(frequent)

    def index(self, word: np.ndarray) -> np.ndarray:
        """Each word's number among the frequent ones, or -1."""
        if not len(self.frequent):
            return np.full(len(word), -1)
        at = np.minimum(np.searchsorted(self.frequent, word), len(self.frequent) - 1)
        return np.where(self.frequent[at] == word, at, -1)

    def part_of(self, word: np.ndarray, place: np.ndarray) -> np.ndarray:
        key = np.where(self.index(word) >= 0, word + (place.astype(np.uint64) + np.uint64(1)) * END, word)
        return (mix(key) % np.uint64(self.parts)).astype(np.int32)


def seat(customers: np.ndarray, open_rate: np.ndarray, growth: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Numbers of tables for ``customers`` who eat the same dish.

    A new table is opened at ``open_rate`` plus ``growth`` for each of the dish's
    tables.  Seatings are proposed customer by customer (beyond the 32nd in
    groups of a sixteenth), and a second one replaces the first by the Metropolis
    rule, which makes up for what coming in one by one gets wrong."""

    def proposed() -> tuple[np.ndarray, np.ndarray]:
        tables, weight = np.minimum(customers, 1).astype(np.float64), np.zeros(len(customers))
        at = np.flatnonzero(customers > 1)
        seated, total, t, w = np.ones(len(at)), customers[at].astype(np.float64), np.ones(len(at)), np.zeros(len(at))
        rate, more = open_rate[at], growth[at]
        while len(at):
            group = np.minimum(np.maximum(seated // 16, 1), total - seated)
            new = rate + more * t
            every = new + seated + (group - 1) / 2 - discount * t
            if group.max() == 1:
                t = t + (rng.random(len(at)) * every < new)
            else:
                t = t + rng.binomial(group.astype(np.int64), new / every)
            w, seated = w + group * np.log(every), seated + group
            done = seated >= total
            tables[at[done]], weight[at[done]] = t[done], w[done]
            at, seated, total, t, w, rate, more = (x[~done] for x in (at, seated, total, t, w, rate, more))
        return tables, weight

    first, weight = proposed()
    second, other = proposed()
    # Equal for up to two customers, so most pairs keep either.
    return np.where(np.log(rng.random(len(customers)) + 1e-300) < other - weight, second, first)


@dataclass
class State:
    """One sample's figures from all parts."""

    tables: np.ndarray  # of each restaurant
    customers: np.ndarray  # of each frequent word in the parent
    roots: np.ndarray  # tables of each frequent word in the parent
    all_customers: float  # in the parent
    all_roots: float


class Facts:
    """What every part needs to know of the others."""

    def __init__(self, sums: np.ndarray, layout: Layout):
        f = RESTAURANTS + len(layout.frequent)
        (self.seated, self.types), words, last = sums[:, :RESTAURANTS], sums[:, RESTAURANTS:f], sums[:, f:]
        self.tokens, self.frequent_counts = int(self.seated.sum()), words[0].astype(np.int64)
        self.vocabulary = int(last[0, 2]) + int((words[0] > 0).sum())
        # The usual estimate of a discount from what occurs once and twice.
        self.discount, self.root_discount = (min(max(one / max(one + 2 * two, 1), 0.05), 0.95) for one, two in last[:, :2].T)
        self.state = State(self.types, words[1], np.minimum(words[1], 1), self.types.sum(), self.vocabulary)
        self.after: list[State] = []

    def even(self, state: State) -> float:
        """The weight of a new table in the parent that any one word gets."""
        return (STRENGTH + self.root_discount * state.all_roots) / (self.vocabulary + 1)

    def parent(self, customers: np.ndarray, roots: np.ndarray, state: State) -> np.ndarray:
        """Each word's probability in the parent."""
        return (customers - self.root_discount * roots + self.even(state)) / (STRENGTH + state.all_customers)

    def root_tables(self, customers: np.ndarray, state: State, rng: np.random.Generator) -> np.ndarray:
        return seat(customers, np.full(len(customers), self.even(state)), np.zeros(len(customers)), self.root_discount, rng)

    def add(self, sums: np.ndarray, layout: Layout, round: int) -> None:
        """Take over the samples of a round."""
        rng = np.random.default_rng(round)
        self.after = []
        for row in sums:
            tables, customers, (all_customers, all_roots, _) = np.split(row, [RESTAURANTS, RESTAURANTS + len(layout.frequent)])
            roots = self.root_tables(customers, self.state, rng)
            self.after.append(State(tables, customers, roots, all_customers + customers.sum(), all_roots + roots.sum()))


class Part:
    """The pairs of one part and how often training texts have them."""

    def __init__(self, row: dict, layout: Layout):
        self.layout, self.seed = layout, row["part"]
        self.words = np.frombuffer(row["words"], np.uint64)
        self.word_of = np.repeat(np.arange(len(self.words)), np.frombuffer(row["sizes"], np.int32))
        self.places = np.frombuffer(row["places"], np.uint16).astype(np.int64)
        self.counts = np.frombuffer(row["counts"], np.int64)
        self.frequent = layout.index(self.words)
        self.shared = self.frequent >= 0

    def by_word(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.word_of, values, minlength=len(self.words))

    def figures(self, per_pair: np.ndarray, per_word: np.ndarray, *rest: float) -> np.ndarray:
        """This part's share of a figure: for each restaurant, each frequent word, and in all."""
        words = np.bincount(self.frequent[self.shared], per_word[self.shared], minlength=len(self.layout.frequent))
        return np.concatenate([np.bincount(self.places, per_pair, minlength=RESTAURANTS), words, rest])

    def counted(self) -> np.ndarray:
        """Customers, and different words, with the counts of words and pairs that occur once or twice."""
        own, types = ~self.shared, self.by_word(self.counts > 0)
        customers = self.by_word(self.counts)
        return np.stack([
            self.figures(self.counts, customers, (self.counts == 1).sum(), (types[own] == 1).sum(), (customers[own] > 0).sum()),
            self.figures(self.counts > 0, types, (self.counts == 2).sum(), (types[own] == 2).sum(), 0),
        ])

    def samples(self, facts: Facts) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Tables of every pair, and each word's customers and tables in the
        parent; the same ones each time they are asked for."""
        rng = np.random.default_rng([self.seed, 7])
        state, discount = facts.state, facts.discount
        # All tables of the restaurant but this word's, which are about the mean of its words.
        others = (state.tables * (1 - 1 / np.maximum(facts.types, 1)))[self.places]
        tables = np.minimum(self.counts, 1)
        for sweep in range(BURN_IN + SAMPLES):
            customers = np.where(self.shared, state.customers[self.frequent] if self.shared.any() else 0, self.by_word(tables))
            roots = facts.root_tables(customers, state, rng)
            chance = facts.parent(customers, roots, state)[self.word_of]
            tables = seat(self.counts, (STRENGTH + discount * others) * chance, discount * chance, discount, rng)
            if sweep >= BURN_IN:
                customers = self.by_word(tables)
                yield tables, customers, facts.root_tables(customers, state, rng)

    def sampled(self, facts: Facts) -> np.ndarray:
        own = ~self.shared
        return np.stack([self.figures(t, c, c[own].sum(), r[own].sum(), 0) for t, c, r in self.samples(facts)])

    def chances(self, facts: Facts) -> np.ndarray:
        """Each pair's predictive probability, averaged over the samples."""
        total = np.zeros(len(self.counts))
        for (tables, customers, roots), state in zip(self.samples(facts), facts.after, strict=True):
            if self.shared.any():
                customers = np.where(self.shared, state.customers[self.frequent], customers)
                roots = np.where(self.shared, state.roots[self.frequent], roots)
            parent = facts.parent(customers, roots, state)[self.word_of]
            rest = (STRENGTH + facts.discount * state.tables)[self.places] * parent
            total += (self.counts - facts.discount * tables + rest) / (STRENGTH + facts.seated)[self.places]
        return total / SAMPLES


def _layout(texts: DataFrame) -> Layout:
    """How to deal out the pairs of all texts.

    A word that makes one in FREQUENT tokens of all texts makes as many in some
    batch, so only these counts leave a task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in runs(batch.column(0), BATCH_BYTES, batch.num_rows):
                tokens = tokens_of(batch.column(0).slice(first, last - first))[0]
                found, times = np.unique(tokens, return_counts=True)
                often = times * FREQUENT >= len(tokens)
                yield pa.RecordBatch.from_arrays([pa.array(found[often].view(np.int64)), pa.array(times[often])], ["word", "n"])
                yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), pa.array([len(tokens)])], ["word", "n"])

    counts = texts.mapInArrow(freeing(count), "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = written(counts, fresh_folder(texts.sparkSession, "frequent-words"))
    tokens = counts.where("word is null").agg(F.sum("n")).first()[0] or 0
    frequent = counts.where((F.col("n") * FREQUENT >= tokens) & F.col("word").isNotNull()).select("word").toArrow()
    return Layout(tokens, frequent["word"].to_numpy().view(np.uint64))


def _count_pairs(shared, folder: str):
    """Writes each batch's ids and tokens to a file of its own (tokens as numbers
    of the batch's pairs) and gives every part its share of the pairs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in runs(batch.column(2), BATCH_BYTES, batch.num_rows):
                yield one(batch.slice(first, last - first))

    def one(batch: pa.RecordBatch) -> pa.RecordBatch:
        layout = shared.value
        tokens, lengths = tokens_of(batch.column(2))
        distinct, word = np.unique(tokens, return_inverse=True)
        pairs, number = np.unique(word * RESTAURANTS + restaurants(np.append(END, tokens[:-1])), return_inverse=True)
        learn = np.repeat(batch.column(1).to_numpy(zero_copy_only=False), lengths)
        counts = np.bincount(number[learn], minlength=len(pairs))
        codes, places = distinct[pairs // RESTAURANTS], (pairs % RESTAURANTS).astype(np.uint16)
        part = layout.part_of(codes, places)
        order = np.argsort(part, kind="stable")
        turn = np.empty(len(order), np.int32)
        turn[order] = np.arange(len(order), dtype=np.int32)
        name, store, path = new_file(folder, ".parquet")
        ends = pa.array(np.append(0, np.cumsum(lengths)), pa.int64())
        table = pa.table([batch.column(0), pa.LargeListArray.from_arrays(ends, pa.array(turn[number]))], ["id", "tokens"])
        with store.open_output_stream(path) as file:
            pq.write_table(table, file, compression="zstd", use_dictionary=False)
        rows = []
        edges = np.flatnonzero(np.diff(part[order], prepend=-1, append=-1))
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            some = order[a:b]
            words, sizes = np.unique(codes[some], return_counts=True)
            rows.append({
                "part": int(part[some[0]]), "file": name, "words": words.tobytes(), "sizes": sizes.astype(np.int32).tobytes(),
                "places": places[some].tobytes(), "counts": counts[some].tobytes(),
            })
        return pa.RecordBatch.from_pylist(rows)

    return count


def _merge_pairs(key: tuple[pa.Scalar], shares: pa.Table) -> pa.Table:
    """All batches' pairs of one part as one list, and where each batch's stand in it."""
    rows = shares.to_pylist()
    codes = [np.repeat(np.frombuffer(r["words"], np.uint64), np.frombuffer(r["sizes"], np.int32)) for r in rows]
    distinct, word = np.unique(np.concatenate(codes), return_inverse=True)
    places = np.concatenate([np.frombuffer(r["places"], np.uint16) for r in rows])
    pairs, at = np.unique(word * RESTAURANTS + places, return_inverse=True)
    counts = np.concatenate([np.frombuffer(r["counts"], np.int64) for r in rows])
    # Places rise within each batch: their differences are small numbers.
    return pa.Table.from_pylist([{
        "part": key[0].as_py(), "words": distinct.tobytes(),
        "sizes": np.bincount(pairs // RESTAURANTS).astype(np.int32).tobytes(),
        "places": (pairs % RESTAURANTS).astype(np.uint16).tobytes(),
        "counts": np.bincount(at, counts, minlength=len(pairs)).astype(np.int64).tobytes(),
        "files": [r["file"] for r in rows], "shares": [len(c) for c in codes],
        "at": np.diff(at, prepend=0).astype(np.int32).tobytes(),
    }])


def _summed(parts: DataFrame, shared, figures: Callable[[Part], np.ndarray], many: int, size: int) -> np.ndarray:
    """``many`` figures of every part, summed over the parts; ``size`` bounds what reaches the driver."""
    names = [f"f{k}" for k in range(many)]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((many, size))
        for batch in batches:
            for row in batch.to_pylist():
                total += figures(Part(row, shared.value))
        used = np.flatnonzero(total.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), *(pa.array(t[used]) for t in total)], ["key", *names])

    rows = parts.select("part", "words", "sizes", "places", "counts")
    rows = rows.mapInArrow(freeing(measure), ", ".join(["key long", *(f"{n} double" for n in names)]))
    found = rows.groupBy("key").agg(*(F.sum(n).alias(n) for n in names)).toArrow()
    out = np.zeros((many, size))
    out[:, found["key"].to_numpy()] = [found[n].to_numpy() for n in names]
    return out


def _answer(shared, facts: Facts):
    """For each batch and part: log10 probability and training count of the word, for each of its pairs."""

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                part = Part(row, shared.value)
                chances = np.log10(part.chances(facts)).astype(np.float32)
                words = part.by_word(part.counts).astype(np.int64)
                if part.shared.any():
                    words = np.where(part.shared, facts.frequent_counts[part.frequent], words)
                words = words[part.word_of]
                at = np.cumsum(np.frombuffer(row["at"], np.int32), dtype=np.int64)
                ends = np.cumsum(row["shares"])
                for file, a, b in zip(row["files"], ends - row["shares"], ends, strict=True):
                    some = at[a:b]
                    yield pa.RecordBatch.from_pylist(
                        [{"file": file, "part": row["part"], "chances": chances[some].tobytes(), "seen": words[some].tobytes()}]
                    )

    return answer


def _score(folder: str, tokens: int, vocabulary: int, names: list[str]):
    """The texts of one batch, scored by the answers to its pairs."""

    def score(key: tuple[pa.Scalar], answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("part")
        chances = np.frombuffer(b"".join(answers["chances"].to_pylist()), np.float32).astype(np.float64)
        seen = np.frombuffer(b"".join(answers["seen"].to_pylist()), np.int64)
        store, path = fs.FileSystem.from_uri(folder)
        with store.open_input_file(f"{path}/{key[0].as_py()}") as file:
            table = pq.read_table(file).combine_chunks()
        texts = table["tokens"].chunk(0)
        pairs, starts = texts.flatten().to_numpy(), np.asarray(texts.offsets)
        base = np.log10((seen + 0.1) / (tokens + 0.1 * (vocabulary + 1)))
        return pa.Table.from_arrays(
            [
                table["id"], pa.array(np.diff(starts)), pa.array(sums_by_text(seen[pairs] > 0, starts)),
                pa.array(np.add.reduceat(base[pairs], starts[:-1])), pa.array(np.add.reduceat(chances[pairs], starts[:-1])),
            ],
            names,
        )

    return score


def score_texts(docs: DataFrame, learn: str = "learn", id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column``, n_tokens, n_known (tokens that training texts have),
    train_tokens, base_score (log10 probability of the text by smoothed word
    counts) and score (that by the model); a text's perplexity is
    10 ** (-score / n_tokens).

    The model learns from all rows whose boolean column ``learn`` is true; null
    counts as false.  Tokens are the words between white space, with A-Z in lower
    case, and the end of the text.  Null and empty texts are their end alone.
    Repeated rows are learned and scored as often as they come, rows without an
    id too.  Without training texts every score is 0; an empty table gives no
    rows.  Other columns do not matter.
    """
    spark = docs.sparkSession
    folder = fresh_folder(spark, "language-model")
    rows = docs.select(
        F.col(id_column).alias("id"), F.coalesce(F.col(learn), F.lit(False)).alias("learn"), F.col(text_column).cast("string").alias("text")
    )
    layout = _layout(rows.select("text"))
    shared = spark.sparkContext.broadcast(layout)
    kinds = "words binary, sizes binary, places binary, counts binary"
    pairs = written(rows.mapInArrow(freeing(_count_pairs(shared, f"{folder}/tokens")), f"part long, file string, {kinds}"), f"{folder}/pairs", compression="zstd")
    parts = pairs.groupBy("part").applyInArrow(_merge_pairs, f"part long, {kinds}, files array<string>, shares array<long>, at binary")
    parts = written(parts, f"{folder}/parts", compression="zstd")

    size = RESTAURANTS + len(layout.frequent) + 3
    facts = Facts(_summed(parts, shared, Part.counted, 2, size), layout)
    for turn in range(ROUNDS):
        if facts.after:
            facts.state = facts.after[-1]
        facts.add(_summed(parts, shared, lambda part, now=facts: part.sampled(now), SAMPLES, size), layout, turn)

    answers = parts.mapInArrow(freeing(_answer(shared, facts)), "file string, part long, chances binary, seen binary")
    names = ["id", "n_tokens", "n_known", "base_score", "score"]
    schema = StructType([*rows.select("id").schema, *StructType.fromDDL("n_tokens long, n_known long, base_score double, score double")])
    scored = answers.groupBy("file").applyInArrow(_score(f"{folder}/tokens", facts.tokens, facts.vocabulary, names), schema)
    return scored.select(
        F.col("id").alias(id_column), "n_tokens", "n_known", F.lit(facts.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a model of nine tenths of all documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumn("learn", fold("doc_id", 10) != 0)
    scored = score_texts(docs)
    return scored.select("doc_id", (fold("doc_id", 10) == 0).alias("held_out"), *scored.columns[1:])
